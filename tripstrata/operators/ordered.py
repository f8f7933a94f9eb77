"""Rank and lag operators for groups of any size.

A window function sorts an entire group in one task. These operators range-partition each group
into slices, apply the window function within each slice, and combine the results with a second
window that processes only one or two rows per slice.
"""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, row_number, struct

from tripstrata.session import get_shuffle_partitions

MAX_SLICES = 4096


def with_quantile_slices(
    df: DataFrame, value: Column, name: str, n_slices: int | None = None
) -> DataFrame:
    """Add a zero-based slice index that buckets rows by approximate quantiles of `value`.

    Requires a pass over `df`. Use it when the sort key has no natural bucket, such as the hour.
    """
    n_slices = n_slices or min(4 * get_shuffle_partitions(df.sparkSession), MAX_SLICES)
    input_df = df.withColumn("_slice_value", value.cast("double"))
    probabilities = [i / n_slices for i in range(1, n_slices)]
    bounds = input_df.approxQuantile("_slice_value", probabilities, 0.1 / n_slices)
    if not bounds:
        return df.withColumn(name, lit(0))
    splits = sorted({float("-inf"), *bounds, float("inf")})
    sliced = Bucketizer(
        splits=splits, inputCol="_slice_value", outputCol=name
    ).transform(input_df)
    return sliced.withColumn(name, col(name).cast("int")).drop("_slice_value")


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    slice_by: Column,
    order_by: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add a one-based row number within each group, ordered by `slice_by`, then by `order_by`.

    Null keys are grouped like any other value. `df` is read twice, so should be cheap to compute.
    """
    sliced = df.withColumn("_slice", struct(slice_by.alias("_position"), *keys))
    slice_window = Window.partitionBy("_slice").orderBy(*order_by)
    group_window = Window.partitionBy(*(f"_slice.{key}" for key in keys)).orderBy(
        "_slice._position"
    )
    offset = F.sum("count").over(group_window) - col("count")
    offsets = sliced.groupBy("_slice").count().select("_slice", offset.alias("_offset"))
    return (
        sliced.withColumn(name, row_number().over(slice_window))
        # The sort-merge join reuses the window's partitioning and sort order.
        .join(offsets.hint("merge"), "_slice")
        .withColumn(name, col(name) + col("_offset"))
        .drop("_slice", "_offset")
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    slice_by: Column | None,
    order_by: Sequence[Column | str],
    column: str,
    name: str,
) -> DataFrame:
    """Add the value of `column` from the previous row in each group.

    `slice_by` must be consistent with the sort order. Pass None for groups known to be small,
    which takes a single shuffle and leaves each group in one partition.
    """
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    if slice_by is None:
        return df.withColumn(name, lag(column).over(group_window))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    lagged = df.withColumn("_slice", slice_by).withColumns(
        {
            name: lag(column).over(slice_window),
            "_first": lag(lit(False), 1, True).over(slice_window),
            "_last": lead(lit(False), 1, True).over(slice_window),
        }
    )
    first_rows = (
        lagged.where("_first OR _last")
        .withColumn(name, lag(column).over(group_window))
        .where("_first")
    )
    return (
        lagged.where("NOT _first")
        .unionByName(first_rows)
        .drop("_slice", "_first", "_last")
    )
