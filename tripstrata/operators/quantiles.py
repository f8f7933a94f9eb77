"""Exact quantiles for groups of any size, without sorting an entire group."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, count, when

from tripstrata.operators.joins import join_lookup

MEDIAN = Fraction(1, 2)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    slice_by: Column,
    quantiles: Mapping[str, Fraction],
    count_name: str,
) -> DataFrame:
    """Return each group's row count n and nearest-rank quantiles, at ascending rank ceil(q * n).

    The first pass counts rows per slice of the value range to find the slices that contain the
    target ranks. The second pass processes only those slices. `slice_by` must be non-decreasing
    in `value`. Keys and values must not be null.
    """
    sliced = df.select(*keys, value, slice_by.alias("_slice"))
    group_window = Window.partitionBy(*keys)
    slice_counts = sliced.groupBy(*keys, "_slice").agg(count("*").alias("_rows"))
    slice_counts = slice_counts.withColumns(
        {
            count_name: F.sum("_rows").over(group_window),
            "_before": F.sum("_rows").over(group_window.orderBy("_slice"))
            - col("_rows"),
        }
    )

    def reaches_quantile(rank: Column, quantile: Fraction) -> Column:
        return rank * quantile.denominator >= col(count_name) * quantile.numerator

    offset = col("_before")
    end_rank = col("_before") + col("_rows")
    has_quantile = [
        reaches_quantile(end_rank, q) & ~reaches_quantile(offset, q)
        for q in quantiles.values()
    ]
    target_slices = slice_counts.where(array_contains(array(*has_quantile), True)).drop(
        "_rows"
    )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(value)
    value_counts = (
        join_lookup(sliced, target_slices, [*keys, "_slice"])
        .groupBy(*keys, "_slice", count_name, "_before", value)
        .agg(count("*").alias("_rows"))
        .withColumn("_position", offset + F.sum("_rows").over(slice_window))
    )
    return value_counts.groupBy(*keys, count_name).agg(
        *(
            F.min(when(reaches_quantile(col("_position"), quantile), col(value))).alias(
                name
            )
            for name, quantile in quantiles.items()
        )
    )
