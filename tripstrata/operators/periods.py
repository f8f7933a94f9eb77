"""Reporting at day, month, year and all-time grains in a single table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, trunc

PERIOD_KEYS = ("grain", "period_start")


def with_periods(df: DataFrame, date_col: str, grains: Sequence[str]) -> DataFrame:
    """Explode each row into one per grain ('day', 'month', 'year', 'all') with its `period_start`.

    Rows with a null date appear only in 'all', whose `period_start` is null. That grain also gets
    a placeholder row of nulls, so it appears in aggregates even when the input is empty.
    """
    starts = {
        "day": col(date_col),
        "month": trunc(date_col, "month"),
        "year": trunc(date_col, "year"),
        "all": lit(None).cast("date"),
    }
    periods = (
        struct(lit(grain).alias("grain"), starts[grain].alias("period_start"))
        for grain in grains
    )
    if "all" in grains:
        placeholder = df.sparkSession.range(1, numPartitions=1).select(
            starts["all"].alias(date_col)
        )
        df = df.unionByName(placeholder, allowMissingColumns=True)
    exploded = df.select("*", inline(array(*periods)))
    return exploded.where("grain = 'all' OR period_start IS NOT NULL")
