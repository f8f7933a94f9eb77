"""Deduplication by key and primary key validation.

These operators use aggregations rather than window functions, so duplicates are combined map-side
before the shuffle and a key with millions of them does not cause skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, max_by, min_by, struct, when


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the first row per key by `order_by`, plus `agg_exprs` over all of the key's rows."""
    return _select_row_per_key(df, keys, order_by, agg_exprs, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the last row per key by `order_by`, plus `agg_exprs` over all of the key's rows."""
    return _select_row_per_key(df, keys, order_by, agg_exprs, max_by)


def find_key_violations(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the key values that violate a primary key, with `violation`, `n_rows` and `agg_exprs`.

    `violation` is 'null_key' if any key column is null, otherwise 'repeated_key'.
    """
    has_null = expr(" OR ".join(f"{key} IS NULL" for key in keys))
    violation = when(has_null, "null_key").when(count("*") > 1, "repeated_key")
    return (
        df.groupBy(*keys)
        .agg(violation.alias("violation"), count("*").alias("n_rows"), *agg_exprs)
        .where(col("violation").isNotNull())
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_exprs: Sequence[Column],
    select_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        select_fn(struct(*value_cols), struct(*order_by)).alias("_row"), *agg_exprs
    )
    columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return deduplicated.select(*columns, *deduplicated.columns[len(keys) + 1 :])
