"""Partitioning helpers that control how rows are distributed across tasks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tripstrata.operators.joins import join_lookup
from tripstrata.session import get_shuffle_partitions
from tripstrata.sources.scratch import materialize

NUM_MERGE_GROUPS = 256
MIN_TASK_ROWS = 10_000


def ensure_min_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan by `keys` if it has fewer partitions than there are cores.

    Production-sized inputs already have enough partitions and are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= n_cores else df.repartition(n_cores, *keys)
    )


def with_merge_group(df: DataFrame) -> DataFrame:
    """Add a `bundle` column that groups input partitions for a two-stage sketch merge.

    In a single-stage merge, one task would receive a sketch from every partition containing a key.
    """
    return df.withColumn("bundle", pmod(spark_partition_id(), lit(NUM_MERGE_GROUPS)))


def repartition_by_day(
    df: DataFrame, day: Column, id_col: str, *daily_aggs: Column
) -> DataFrame:
    """Repartition so that each day has dedicated partitions in proportion to its row count.

    Writing the result produces a few evenly sized files that never mix days. `daily_aggs` are
    added as extra columns. The unpartitioned window processes only one row per calendar day.
    """
    dated = df.withColumn("_day", day)
    running_window = Window.orderBy("_day")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target_rows = F.sum("_rows").over(full_window) / get_shuffle_partitions(
        df.sparkSession
    )
    daily_stats = materialize(
        dated.groupBy("_day")
        .agg(count("*").alias("_rows"), *daily_aggs)
        .withColumn(
            "_tasks", ceil(col("_rows") / greatest(target_rows, lit(MIN_TASK_ROWS)))
        )
        .withColumn("_end", F.sum("_tasks").over(running_window)),
        tasks=coalesce(F.sum("_tasks"), lit(1)),
    )
    partition_id = col("_end") - 1 - pmod(xxhash64(id_col), "_tasks")
    return (
        join_lookup(dated, daily_stats, ["_day"])
        .repartitionById(daily_stats.metrics["tasks"], partition_id.cast("int"))
        .drop("_day", "_rows", "_tasks", "_end")
    )
