"""Silver table layout: monthly partitioning, backfills, compaction and schema evolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from tripstrata.functions.measures import total_revenue, total_trips
from tripstrata.functions.times import timestamp_ntz_literal, date_of
from tripstrata.operators.joins import null_safe_full_join
from tripstrata.operators.parallel import repartition_by_day
from tripstrata.plans.silver.cleaning import deduplicate_trips
from tripstrata.plans.silver.csv_ingest import parse_csv_records, load_csv_lines
from tripstrata.plans.silver.edits import create_silver_table
from tripstrata.plans.silver.ingest import (
    MONTH_PARTITION_COLUMNS,
    enrich_trips,
    load_trips,
)
from tripstrata.schemas import PICKUP, TRIP_COLUMNS, TRIP_FIELDS
from tripstrata.sources.compaction import compact
from tripstrata.sources.datasets import load
from tripstrata.sources.scratch import materialize
from tripstrata.sources.table import Table
from tripstrata.sources.versions import ShapeMismatch
from tripstrata.sources.warehouse import AnyTable


def backfill_month(
    silver: AnyTable, raw_trips: DataFrame, year: int, month: int
) -> None:
    """Overwrite one month's partition with deduplicated bronze trips; other files are untouched."""
    if (
        isinstance(silver, Table)
        and tuple(silver.version().partition_by) != MONTH_PARTITION_COLUMNS
    ):
        raise ShapeMismatch("the table is not partitioned by month")
    start = timestamp_ntz_literal(f"{year:04d}-{month:02d}-01")
    # A range filter on the raw pickup time is pushed down to Parquet; year and month filters aren't.
    is_in_month = (col(PICKUP) >= start) & (
        col(PICKUP) < start + expr("INTERVAL 1 MONTH")
    )
    trips = enrich_trips(
        deduplicate_trips(raw_trips.where(is_in_month)).drop("n_copies")
    )
    silver.replace_partitions(f"pickup_year = {year} AND pickup_month = {month}", trips)


def silver_partition_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create silver partitioned by pickup year and month, and summarize each partition."""
    silver = create_silver_table(
        load_trips(spark, data_dir), "partition", MONTH_PARTITION_COLUMNS
    )
    return (
        silver.read()
        .groupBy(*MONTH_PARTITION_COLUMNS)
        .agg(
            total_trips(),
            F.min("trip_date").alias("first_date"),
            F.max("trip_date").alias("last_date"),
            total_revenue(),
        )
    )


def silver_backfill_month(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 2
) -> DataFrame:
    """Create month-partitioned silver, backfill one month with deduplication, and return it."""
    raw_trips = load(spark, data_dir, "raw_trips")
    silver = create_silver_table(
        enrich_trips(raw_trips), "backfill", MONTH_PARTITION_COLUMNS
    )
    backfill_month(silver, raw_trips, year, month)
    return silver.read().select("record_id", *TRIP_COLUMNS, *MONTH_PARTITION_COLUMNS)


def silver_compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate small files from daily loads, compact silver, and report per-partition stats."""
    raw_trips = load(spark, data_dir, "raw_trips")
    daily_loads = repartition_by_day(raw_trips, date_of("landed_at"), "record_id")
    silver = create_silver_table(
        enrich_trips(daily_loads), "compact", MONTH_PARTITION_COLUMNS
    )

    def count_files(alias: str) -> DataFrame:
        return (
            silver.files()
            .groupBy(*MONTH_PARTITION_COLUMNS)
            .agg(count("*").alias(alias))
        )

    files_before = materialize(count_files("files_before")).rows
    compact(silver)
    silver.discard_own_retired_files()
    landing_days = count_distinct(date_of("landed_at")).alias("landing_days")
    partition_stats = (
        silver.read()
        .groupBy(*MONTH_PARTITION_COLUMNS)
        .agg(total_trips(), total_revenue(), landing_days)
    )
    return null_safe_full_join(
        MONTH_PARTITION_COLUMNS,
        partition_stats,
        files_before,
        count_files("files_after"),
    )


def silver_add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `service_fee` to the silver schema, append the CSV trips, and sum the fees per day."""
    silver = create_silver_table(load_trips(spark, data_dir), "add_column")
    silver.add_column("service_fee", "double")
    records = parse_csv_records(
        load_csv_lines(spark, data_dir), TRIP_FIELDS | {"service_fee": "double"}
    )
    silver.append(enrich_trips(records.drop("line_no")))
    return (
        silver.read()
        .groupBy("trip_date")
        .agg(
            total_trips(),
            count("service_fee").alias("trips_with_fee"),
            F.sum("service_fee").alias("total_fees"),
            total_revenue(),
        )
    )
