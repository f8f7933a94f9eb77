"""Column profiles for the catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from tripstrata.functions.times import MICROS_PER_SECOND, epoch_micros
from tripstrata.schemas import TRIP_COLUMNS
from tripstrata.sources.datasets import load


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null count, exact distinct count, min, max and mean in one scan.

    Supports numeric and `timestamp_ntz` columns; timestamps are reported in epoch seconds. Values
    are pre-aggregated before the shuffle, so low-cardinality columns are cheap to profile.
    """
    dtypes = dict(df.dtypes)
    timestamp_indices = [
        index for index, name in enumerate(columns) if dtypes[name] == "timestamp_ntz"
    ]

    def build_cell_struct(index: int, name: str):
        # Integers and timestamps use a bigint field, as a cast to double could merge distinct values.
        value = epoch_micros(name) if index in timestamp_indices else col(name)
        long_value, double_value = (
            (lit(None), value) if dtypes[name] == "double" else (value, lit(None))
        )
        return struct(
            lit(index).alias("number"),
            long_value.cast("bigint").alias("whole"),
            double_value.cast("double").alias("real"),
        )

    unpivoted = df.select(
        inline(array(*(build_cell_struct(*entry) for entry in enumerate(columns))))
    )
    # Add a zero-count null row per column, so even an empty table yields all its profile rows.
    placeholder_rows = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id)", "NULL", "NULL", "0L"
    )
    frequencies = (
        unpivoted.groupBy("number", "whole", "real").count().union(placeholder_rows)
    )
    divisor = when(col("number").isin(timestamp_indices), MICROS_PER_SECOND).otherwise(
        1
    )
    value = coalesce(col("whole") / divisor, "real")
    count = col("count")
    return (
        frequencies.groupBy("number")
        .agg(
            lit(list(columns))[col("number")].alias("column_name"),
            F.sum(count).alias("n_rows"),
            F.sum(when(value.isNull(), count)).alias("n_null"),
            F.count(value).alias("n_distinct"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            (F.sum(value * count) / F.sum(when(value.isNotNull(), count))).alias(
                "mean_value"
            ),
        )
        .drop("number")
    )


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile row per trip column."""
    return profile_columns(load(spark, data_dir, "raw_trips"), TRIP_COLUMNS)
