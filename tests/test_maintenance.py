"""Tests that table maintenance jobs preserve unrelated data and are idempotent."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from tests.awkward import write_datasets
from tests.compare import assert_matches_sql, assert_rows_equal
from tripstrata.plans.catalog.assets import upsert_crawls
from tripstrata.plans.catalog.inventory import asset_inventory, crawl_tables
from tripstrata.plans.catalog.sql import CATALOG_CURRENT_ASSETS
from tripstrata.plans.metrics import retention
from tripstrata.plans.metrics.sql import METRIC_DOWNSAMPLE_RETENTION
from tripstrata.plans.silver.edits import create_silver_table
from tripstrata.plans.silver.history import silver_time_travel
from tripstrata.plans.silver.ingest import MONTH_PARTITION_COLUMNS, load_trips
from tripstrata.plans.silver.layout import backfill_month, silver_compact_files
from tripstrata.plans.silver.sql import PICKUP_MONTH, PICKUP_YEAR
from tripstrata.schemas import DATASETS
from tripstrata.sources.datasets import dataset_path, load


def test_time_travel_has_four_versions_even_without_refunds(spark, tmp_path):
    trip = {"record_id": 1, "landed_at": datetime(2024, 1, 1), "total_amount": 2.0}
    versions_df = silver_time_travel(
        spark, write_datasets(tmp_path, {"raw_trips": [trip]})
    )
    assert_rows_equal(
        versions_df, [(version, None, 1, 2.0) for version in (1, 2, 3, 4)]
    )


def test_backfill_rewrites_only_target_month_partition(spark, awkward_dir):
    silver_table = create_silver_table(
        load_trips(spark, awkward_dir), "test", MONTH_PARTITION_COLUMNS
    )
    backfill_month(silver_table, load(spark, awkward_dir, "raw_trips"), 2023, 12)
    changed_files = set(silver_table.read(1).inputFiles()) ^ set(
        silver_table.read().inputFiles()
    )
    assert changed_files and all(
        "/pickup_year=2023/pickup_month=12/" in file for file in changed_files
    )


def test_compaction_report(spark, filled_dir):
    report_df = silver_compact_files(spark, filled_dir)
    expected_sql = f"""
        SELECT {PICKUP_YEAR}, {PICKUP_MONTH}, count(*) AS total_trips,
               sum(total_amount) AS total_revenue, count(DISTINCT landed_at::DATE) AS landing_days,
               landing_days AS files_before, 1::BIGINT AS files_after
        FROM raw_trips GROUP BY pickup_year, pickup_month
    """
    assert_matches_sql(report_df, expected_sql, filled_dir)


def test_downsample_merges_late_samples_and_is_idempotent(
    spark, awkward_dir, warehouse
):
    samples_df = load(spark, awkward_dir, "scrape_samples")
    store = warehouse.table("store", retention.STORE_PARTITION_COLUMNS)
    for batch_filter in ("second(ts) >= 30", "second(ts) < 30"):
        retention.store_samples(store, samples_df.where(batch_filter))
        retention.downsample(store, "2024-03-15")
    retention.downsample(store, "2024-03-15")
    assert store.version().number == 4
    stored_df = store.read().drop("day", "sample_times")
    assert_matches_sql(stored_df, METRIC_DOWNSAMPLE_RETENTION, awkward_dir)


def test_overlapping_batches_do_not_double_count_samples(spark, awkward_dir, warehouse):
    samples_df = load(spark, awkward_dir, "scrape_samples")
    store = warehouse.table("store", retention.STORE_PARTITION_COLUMNS)
    for batch_filter in ("second(ts) >= 30", "true", "true"):
        retention.store_samples(store, samples_df.where(batch_filter))
        retention.downsample(store, "2024-03-15")
    stored_df = store.read().drop("day", "sample_times")
    assert_matches_sql(stored_df, METRIC_DOWNSAMPLE_RETENTION, awkward_dir)


def test_upsert_keeps_latest_state_with_stale_and_duplicate_crawls(
    spark, awkward_dir, warehouse
):
    crawls_df = load(spark, awkward_dir, "catalog_crawls")
    catalog = warehouse.table("assets")
    crawl_log = warehouse.table("crawl_log")
    for batch_filter in ("hour(crawled_at) >= 2", "hour(crawled_at) <= 3"):
        upsert_crawls(catalog, crawl_log, crawls_df.where(batch_filter))
    active_df = (
        catalog.read()
        .where("NOT is_deleted")
        .withColumnRenamed("crawled_at", "last_seen")
    )
    columns = ["asset_id", "owner_team", "n_crawls", "first_seen", "last_seen"]
    expected_sql = f"SELECT {', '.join(columns)} FROM ({CATALOG_CURRENT_ASSETS})"
    assert_matches_sql(active_df.select(columns), expected_sql, awkward_dir)


def test_inventory_matches_parquet_footers(spark, sample_dir):
    expected = []
    for name in DATASETS:
        path = Path(dataset_path(sample_dir, name))
        row_count = pq.read_metadata(path).num_rows
        columns = pq.read_schema(path).names
        expected.append(
            (name, row_count, len(columns), ",".join(columns), 1, path.stat().st_size)
        )
    assert_rows_equal(asset_inventory(spark, sample_dir), expected)


def test_inventory_counts_data_files_only(spark, tmp_path):
    df = spark.range(10, numPartitions=2).selectExpr(
        "struct(id, 1) AS pair", "id < 3 AS early"
    )
    df.write.partitionBy("early").parquet(str(tmp_path / "t"))
    total_bytes = sum(file.stat().st_size for file in tmp_path.rglob("part-*.parquet"))
    inventory_df = crawl_tables(spark, {"t": str(tmp_path / "t")})
    assert_rows_equal(inventory_df, [("t", 10, 2, "pair,early", 3, total_bytes)])
