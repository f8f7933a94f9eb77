"""As-of and time range joins.

Both joins use time buckets as wide as the tolerance and replicate each right-side row into the next
bucket. All matches for a row then fall in its own bucket, and hot keys are spread across buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    last,
    struct,
    when,
)

from tripstrata.functions.times import seconds, window_start
from tripstrata.operators.joins import grid_join


def asof_join(
    df: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    time_col: str,
    reading_order: Sequence[str],
    tolerance_seconds: int,
) -> DataFrame:
    """Join each row to the latest reading for its key at or before `time_col`.

    The reading columns are null if there is no reading within the tolerance. `reading_order` starts
    with the reading's timestamp column; any further columns break ties, highest value first. The
    two sides must not share column names other than the join keys.
    """
    reading_time_col = reading_order[0]
    value_cols = [
        name for name in readings.columns if name not in (*keys, *reading_order)
    ]
    bucketed_readings = _explode_time_buckets(
        readings, reading_time_col, tolerance_seconds
    ).select(
        *keys,
        "_cell",
        col(reading_time_col).alias(time_col),
        struct(*reading_order, *value_cols).alias("_reading"),
    )
    bucketed_rows = df.withColumn("_cell", window_start(time_col, tolerance_seconds))
    running_window = (
        Window.partitionBy(*keys, "_cell")
        .orderBy(time_col, asc_nulls_last("_reading"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = col("_latest")
    is_recent = _is_within_lookback(
        latest[reading_time_col], col(time_col), tolerance_seconds
    )
    return (
        bucketed_rows.unionByName(bucketed_readings, allowMissingColumns=True)
        .withColumn("_latest", last("_reading", ignorenulls=True).over(running_window))
        .where(col("_reading").isNull())
        .select(
            *df.columns,
            *(
                when(is_recent, latest[name]).alias(name)
                for name in (*reading_order, *value_cols)
            ),
        )
    )


def join_preceding(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    tolerance_seconds: int,
) -> DataFrame:
    """Join each `left` row, by key, to the `right` rows 0 to `tolerance_seconds` before it.

    Skewed buckets are spread across many tasks. Both inputs are scanned multiple times.
    """
    bucketed_left = left.withColumn(
        "_cell", window_start(left_time_col, tolerance_seconds)
    )
    bucketed_right = _explode_time_buckets(right, right_time_col, tolerance_seconds)
    is_recent = _is_within_lookback(
        col(right_time_col), col(left_time_col), tolerance_seconds
    )
    return (
        grid_join(bucketed_left, bucketed_right, [*keys, "_cell"])
        .where(is_recent)
        .drop("_cell")
    )


def _explode_time_buckets(
    df: DataFrame, time_col: str, bucket_seconds: int
) -> DataFrame:
    bucket = col("_cell")
    return df.withColumn("_cell", window_start(time_col, bucket_seconds)).withColumn(
        "_cell", explode(array(bucket, bucket + seconds(bucket_seconds)))
    )


def _is_within_lookback(
    earlier: Column, later: Column, tolerance_seconds: int
) -> Column:
    return earlier.between(later - seconds(tolerance_seconds), later)
