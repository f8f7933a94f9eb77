"""Helpers to avoid repeated evaluation of expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, stack


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap named columns for a `select` so each is evaluated once per row despite later filters.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which
    repeats expensive parsing. It cannot do so through a generator, so this uses a single-row one.
    """
    return stack(lit(1), *columns.values()).alias(*columns)
