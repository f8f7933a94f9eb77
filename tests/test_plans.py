"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tripstrata.jobs import JOBS
from tripstrata.plans.silver.edits import create_silver_table
from tripstrata.plans.silver.ingest import MONTH_PARTITION_COLUMNS, load_trips
from tripstrata.plans.telemetry.routing import select_events, with_index_name
from tripstrata.session import get_shuffle_partitions
from tripstrata.sources.datasets import load
from tripstrata.sources.merge import merge
from tripstrata.sources.scratch import materialize
from tripstrata.sources.table import FILE, file_names

# Jobs that run as a single plan, mapped to (expected scans, maximum shuffles).
PLAN_BUDGETS = {
    "manifest_urls": (1, 0),
    "trip_total_check": (1, 0),
    "telemetry_select_range": (1, 0),
    "hour_of_week_demand": (1, 1),
    "late_trip_arrivals": (1, 1),
    "payment_tip_stats": (1, 1),
    "trip_key_violations": (1, 1),
    "approx_fare_quantiles": (1, 2),
    "approx_frequent_log_messages": (1, 2),
    "calendar_rollup": (1, 2),
    "container_resource_rollup": (1, 2),
    "daily_revenue_trend": (1, 2),
    "etl_run_outcomes": (1, 2),
    "metric_range_grid": (1, 2),
    "trip_column_profile": (1, 2),
    "container_health_episodes": (1, 3),
    "container_io_totals": (1, 3),
    "counter_rates": (1, 3),
    "database_load_stats": (1, 3),
    "database_writer_stats": (1, 3),
    "host_container_counts": (1, 3),
    "statement_digest": (1, 3),
    "error_logs_with_cpu": (2, 3),
    "peak_concurrent_trips": (1, 4),
    "target_availability": (1, 4),
}


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_job_meets_plan_budget_and_runs_in_jvm(spark, tiny_dir, plan_of, name):
    plan, (expected_scans, max_shuffles) = (
        plan_of(JOBS[name](spark, tiny_dir)),
        PLAN_BUDGETS[name],
    )
    assert plan.count("FileScan") == expected_scans
    assert len(re.findall(r"\bExchange", plan)) <= max_shuffles
    assert plan.count("parseJson") <= expected_scans
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan)


def test_month_filter_prunes_partitions(spark, tiny_dir, plan_of):
    silver = create_silver_table(
        load_trips(spark, tiny_dir), "test", MONTH_PARTITION_COLUMNS
    )
    plan = plan_of(silver.read().where("pickup_year = 2024 AND pickup_month = 2"))
    assert re.search(
        r"PartitionFilters: \[.*pickup_year#\d+ = 2024.*pickup_month#\d+ = 2", plan
    )


def test_dashboard_query_prunes_indices_and_pushes_down_time_range(
    spark, tiny_dir, warehouse, plan_of
):
    indices = warehouse.table("indices", ["index_name"])
    indices.replace(with_index_name(load(spark, tiny_dir, "beat_events")))
    plan = plan_of(
        select_events(indices.read(), "metricbeat-*", "2024-03-14", "2024-03-15")
    )
    assert re.search(
        r"PartitionFilters: \[.*StartsWith\(index_name#\d+, metricbeat-\)", plan
    )
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(event_ts.*LessThan\(event_ts", plan
    )
    assert select_events(
        indices.read(), "metricbea_-%", "2024-03-14", "2024-03-15"
    ).isEmpty()


def test_top_routes_applies_group_limit_before_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(JOBS["top_routes_by_month"](spark, tiny_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_merge_file_lookup_does_not_shuffle_string_keys_or_coalesce_partitions(
    spark, warehouse, as_if_large, monkeypatch, plan_of
):
    shuffle_inputs, partition_counts = [], []

    def spy_file_names(df):
        plan = plan_of(df.select(FILE), "formatted")
        shuffle_inputs.extend(re.findall(r"\) Exchange\nInput.*", plan))
        partition_counts.append(df.select(FILE).rdd.getNumPartitions())
        return file_names(df)

    monkeypatch.setattr("tripstrata.sources.table.file_names", spy_file_names)
    table = warehouse.table("names")
    df = spark.range(5).selectExpr("string(id) AS label")
    table.replace(df)
    merge(table, df, ["label"])
    assert shuffle_inputs and not any(
        "label" in columns or "_key" in columns for columns in shuffle_inputs
    )
    assert partition_counts == [get_shuffle_partitions(spark)]


def test_incoming_samples_are_not_shuffled_before_merge(
    spark, tiny_dir, monkeypatch, plan_of
):
    staged_plans = []

    def spy_materialize(df, **metrics):
        staged_plans.append(plan_of(df))
        return materialize(df, **metrics)

    monkeypatch.setattr("tripstrata.sources.merge.materialize", spy_materialize)
    JOBS["stream_metric_sampling"](spark, tiny_dir)
    assert staged_plans and all(
        "Scan" in plan and "Exchange" not in plan for plan in staged_plans
    )


def test_crawls_are_shuffled_once_except_for_hot_keys(spark, tiny_dir, plan_of):
    plan = plan_of(JOBS["catalog_schema_changes"](spark, tiny_dir))
    regular_plan, _, hot_key_plan = plan.partition("FileScan")
    assert regular_plan.count("Exchange") == 1
    assert re.search(r"Exchange hashpartitioning\(asset_id#\w+, _slice", hot_key_plan)
