"""Row-level diff between two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, struct, when


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Compare two tables on `columns` and return one row per key that differs.

    `diff_type` is 'added', 'removed' or 'changed'. For changed rows, `changed_columns` lists the
    columns that differ under null-safe comparison. `old` and `new` are structs of the compared
    columns, and are null on the side where the key is missing.
    """
    before = old_df.select(key, struct(*columns).alias("old"))
    after = new_df.select(key, struct(*columns).alias("new"))
    changed_columns = concat_ws(
        ",", *(when(expr(f"NOT old.{name} <=> new.{name}"), name) for name in columns)
    )
    diff_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("old") != col("new"), "changed")
    )
    return (
        before.join(after, key, "full")
        .withColumn("diff_type", diff_type)
        .where(col("diff_type").isNotNull())
        .withColumn(
            "changed_columns", when(col("diff_type") == "changed", changed_columns)
        )
        .select(key, "diff_type", "changed_columns", "old", "new")
    )
