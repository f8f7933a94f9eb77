"""Metric store that downsamples old samples into five-minute rollups.

Raw samples and rollups share one table, so downsampling is a single atomic commit: the rollup
files are written first, then the commit adds them and removes the samples they replace.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    lit,
    max_by,
    sort_array,
)

from tripstrata.functions.times import (
    timestamp_ntz_literal,
    date_of,
    is_in_dates,
    window_start,
)
from tripstrata.operators.keys import last_per_key
from tripstrata.plans.metrics.samples import clean_samples
from tripstrata.schemas import SERIES_KEYS
from tripstrata.sources.datasets import load
from tripstrata.sources.merge import fold
from tripstrata.sources.scratch import materialize
from tripstrata.sources.table import Table
from tripstrata.sources.versions import Version
from tripstrata.sources.warehouse import Warehouse

STORE_PARTITION_COLUMNS = ("resolution", "day")
VALUE_COLUMNS = ("min_value", "max_value", "avg_value", "last_value")
DOWNSAMPLE_WINDOW_SECONDS = 300


def store_samples(store: Table, raw_samples: DataFrame) -> None:
    """Clean the samples and upsert each into the store as a single-sample aggregate.

    Rollups track their sample timestamps, so a redelivered sample is only counted once. If the
    stored sample is still at raw resolution, the larger value is kept.
    """
    samples = clean_samples(raw_samples).select(
        *SERIES_KEYS,
        "ts",
        lit("raw").alias("resolution"),
        date_of("ts").alias("day"),
        lit(1).cast("bigint").alias("n_samples"),
        *(col("sample_value").alias(name) for name in VALUE_COLUMNS),
        array("ts").alias("sample_times"),
    )
    if not store.exists():
        store.append(samples)
        return
    merge_keys = [*SERIES_KEYS, "ts", *STORE_PARTITION_COLUMNS]
    with materialize(samples, days=collect_set("day")) as batch:
        day_filter = is_in_dates("day", batch.metrics["days"])
        rollups = store.read().where(day_filter & (col("resolution") != "raw"))
        rolled_up_keys = rollups.select(
            *SERIES_KEYS, explode("sample_times").alias("ts")
        )
        updates = batch.rows.join(rolled_up_keys, [*SERIES_KEYS, "ts"], "left_anti")
        fold(
            store,
            updates,
            merge_keys,
            lambda df: last_per_key(df, merge_keys, ["max_value"]),
        )


def downsample(store: Table, keep_raw_from: str) -> None:
    """Roll up raw samples before `keep_raw_from`, merging late arrivals into existing rollups."""
    is_old = col("ts") < timestamp_ntz_literal(keep_raw_from)

    def plan_rewrite(version: Version):
        old_samples = store.rows_in(version).where(
            is_old & (col("resolution") == "raw")
        )
        days = old_samples.agg(collect_set("day")).first()[0]
        if not days:
            return None
        files = store.files_with(
            version, lambda df: df.where(is_old & col("day").isin(days))
        )
        df = store.rows_in(version, files)
        return files, df.where(~is_old).unionByName(
            _aggregate_windows(df.where(is_old))
        )

    store.change("downsample", plan_rewrite)


def metric_downsample_retention(
    spark: SparkSession, data_dir: str, keep_raw_from: str = "2024-03-15"
) -> DataFrame:
    """Store the samples, downsample those before `keep_raw_from`, and return the stored rows."""
    store = Warehouse.for_run(spark, "retention").table(
        "metric_store", STORE_PARTITION_COLUMNS
    )
    store_samples(store, load(spark, data_dir, "scrape_samples"))
    downsample(store, keep_raw_from)
    return store.read().select(
        *SERIES_KEYS, "ts", "resolution", "n_samples", *VALUE_COLUMNS
    )


def _aggregate_windows(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("ts", window_start("ts", DOWNSAMPLE_WINDOW_SECONDS))
        .groupBy(*SERIES_KEYS, "ts", "day")
        .agg(
            lit("5m").alias("resolution"),
            F.sum("n_samples").alias("n_samples"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            expr("sum(avg_value * n_samples) / sum(n_samples)").alias("avg_value"),
            max_by("last_value", array_max("sample_times")).alias("last_value"),
            sort_array(flatten(collect_list("sample_times"))).alias("sample_times"),
        )
    )
