"""Test reports against manually calculated results. All input rows are synthetic."""

import json
import math
from datetime import date, datetime, timedelta

import pytest

from tests.awkward import MIDNIGHT, write_datasets
from tests.compare import assert_rows_equal
from tripstrata.jobs import JOBS
from tripstrata.plans.quality.layers import reconcile_layers
from tripstrata.schemas import DROPOFF, PICKUP

TODAY = MIDNIGHT.date()


@pytest.fixture
def report(spark, tmp_path):
    """Run a job on the given rows, assigning sequential IDs where they are missing."""

    def run_job(job: str, **datasets: list[dict]):
        datasets_with_ids = {
            name: [{"record_id": n, "event_id": n} | row for n, row in enumerate(rows)]
            for name, rows in datasets.items()
        }
        return JOBS[job](spark, write_datasets(tmp_path, datasets_with_ids))

    return run_job


def at(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def make_samples(
    metric: str, values: list[tuple], labels: str = "", endpoint: str = "e"
) -> list[dict]:
    series = {"job": "j", "endpoint": endpoint, "metric": metric, "label_set": labels}
    return [
        series | {"ts": at(second), "sample_value": value} for second, value in values
    ]


def make_event(dataset: str, second: float, container: str = "c", **payload) -> dict:
    metadata = {"host_name": "h", "container": {"name": container}, "dataset": dataset}
    return metadata | {"event_ts": at(second), "payload": json.dumps(payload)}


def make_crawl_record(asset_id: int, second: int, **overrides) -> dict:
    defaults = {"service": "s", "asset_name": f"asset {asset_id}", "is_deleted": False}
    return defaults | {"asset_id": asset_id, "crawled_at": at(second)} | overrides


def test_counter_rates(report):
    values = [(280, 10), (290, 14), (290, 12), (295, math.nan), (300, 3), (320, 9)]
    counter = make_samples("x_total", values)
    gauge = make_samples("x", values)
    rates = report("counter_rates", scrape_samples=counter + gauge)
    expected = [(at(0), 4.0, 0.4, 0), (at(300), 9.0, 0.3, 1)]
    assert_rows_equal(rates.drop("job", "endpoint", "metric", "label_set"), expected)


def test_request_latency_quantiles(report):
    increases = {
        "/a": {"0.1": 50, "0.5": 100, "+Inf": 100},
        "/slow": {"2": 9, "+Inf": 10},
    }
    buckets = [
        sample
        for handler, by_bound in increases.items()
        for bound, increase in by_bound.items()
        for labels in [f'handler="{handler}",le="{bound}"']
        for sample in make_samples(
            "http_request_seconds_bucket", [(0, 7), (15, 7 + increase)], labels
        )
    ]
    quantiles = report("request_latency_quantiles", scrape_samples=buckets)
    assert_rows_equal(
        quantiles, [("/a", at(0), 100.0, 0.46), ("/slow", at(0), 10.0, 2.0)]
    )


def test_target_availability(report):
    scrapes = [(0, 1), (15, 0), (37.5, 0), (400, 0), (415, 0), (415, 1), (430, 0)]
    availability = report(
        "target_availability", scrape_samples=make_samples("up", scrapes)
    )
    assert_rows_equal(availability, [("j", "e", 6, 1 / 3, 2, 3, 1, 362.5)])


def test_metric_label_cardinality(report):
    rows = make_samples("m", [(0, 1), (15, 1)], 'a="1"') + make_samples(
        "m", [(0, 1)], 'a="2"', "other"
    )
    counts = report("metric_label_cardinality", scrape_samples=rows).drop("metric")
    assert_rows_equal(
        counts, [("a", 2, 2, 3), ("__job", 1, 2, 3), ("__endpoint", 2, 2, 3)]
    )


def test_refund_matching(report):
    trips = [
        {PICKUP: at(0), "total_amount": amount} for amount in (-9, 9, -9, 8, 9, -9)
    ]
    matches = report("refund_matching", raw_trips=trips)
    assert_rows_equal(
        matches, [(0, TODAY, -9.0, 1), (2, TODAY, -9.0, 4), (5, TODAY, -9.0, None)]
    )


def test_peak_concurrent_trips(report):
    intervals = [(-60, 100), (10, 20), (20, 50), (30, 40), (35, 35), (45, 60)]
    trips = [{PICKUP: at(start), DROPOFF: at(end)} for start, end in intervals]
    peaks = report("peak_concurrent_trips", raw_trips=trips)
    assert_rows_equal(peaks, [(at(-60).date(), 1, at(-60)), (TODAY, 3, at(30))])


def test_trip_distribution_drift(report):
    payments = {1: [1, 2], 2: [1, 1, 1, 2], 4: [1]}
    trips = [
        {PICKUP: datetime(2024, month, 9), "payment_type": payment}
        for month in payments
        for payment in payments[month]
    ]
    drifted = report("trip_distribution_drift", raw_trips=trips).where(
        "stability_index != 0"
    )
    assert_rows_equal(
        drifted, [(date(2024, 2, 1), "payment_type", 4, 2, math.log(3) / 4)]
    )


def test_telemetry_delivery_health(report):
    events = [
        make_event("any", 0) | {"event_id": n, "received_at": at(lag)}
        for n, lag in [(1, 61), (1, 61), (2, 60), (3, -1)]
    ]
    health = report("telemetry_delivery_health", beat_events=events)
    assert_rows_equal(
        health, [("h", "unknown-unknown", 3, 1, 1, 1, 40.0, 61.0, at(61))]
    )


def test_container_memory_outlook(report):
    events = [
        make_event("docker.memory", s, usage={"total": 100 + 5 * s}, limit=400)
        for s in (0, 20)
    ]
    forecast = report("container_memory_outlook", beat_events=events)
    assert_rows_equal(forecast, [("h", "c", at(0), 2, 200.0, 400.0, 0.5, 5.0, 40.0)])


def test_log_volume_by_level(report):
    levels = [(0, "WARN"), (59, "warn"), (60, 7)]
    events = [
        make_event("container.log", second, level=level) for second, level in levels
    ]
    volume = report("log_volume_by_level", beat_events=events).drop(
        "host_name", "container_name"
    )
    assert_rows_equal(volume, [(at(0), "warn", 2, 34), (at(60), "unknown", 1, 12)])


def test_database_writer_stats(report):
    samples = [(280, 5, 100), (290, 6, 150), (310, 1, 20), (320, 2, 10), (330, "3", 99)]
    events = [
        make_event(
            "postgresql.bgwriter",
            s,
            checkpoints={"scheduled": c},
            buffers={"allocated": b},
        )
        for s, c, b in samples
    ]
    stats = report("database_writer_stats", beat_events=events)
    assert_rows_equal(
        stats, [("h", at(0), 1, 50, 5.0, 0), ("h", at(300), 2, 30, 1.0, 2)]
    )


def test_host_container_counts(report):
    samples = [(0, 5, 0), (10, 3, 2), (10, 4, 1), (900, 2, 3), (910, 1, None)]
    events = [
        make_event(
            "docker.info", second, containers={"running": running, "stopped": stopped}
        )
        for second, running, stopped in samples
    ]
    counts = report("host_container_counts", beat_events=events).drop("host_name")
    assert_rows_equal(
        counts, [(at(0), 3, 3, 4.0, 2, 4, 1, 1), (at(900), 1, 2, 2.0, 3, 2, 3, 1)]
    )


def test_etl_run_resource_usage(report):
    long_duration = 100 * 86_400
    runs = [
        ("long", 0, long_duration, "c"),
        ("touching", -9, 0, "c"),
        ("elsewhere", 0, 9, "other"),
    ]
    events = [
        *(
            make_event("docker.cpu", s, total={"pct": pct})
            for s, pct in [(0, 1), (long_duration / 2, 4)]
        ),
        *(
            make_event("docker.memory", s, usage={"total": s})
            for s in (long_duration, long_duration + 1)
        ),
    ]
    for run_id, start, end, container in runs:
        for phase, second in (("start", start), ("finish", end)):
            run = {"id": run_id, "phase": phase}
            events.append(make_event("container.log", second, container, run=run))
    usage = report("etl_run_resource_usage", beat_events=events)
    assert_rows_equal(
        usage.select("run_id", *usage.columns[-6:]),
        [
            ("long", 2, 2.5, 4.0, 1, float(long_duration), 1),
            ("touching", 1, 1.0, 1.0, 0, None, 1),
            ("elsewhere", 0, None, None, 0, None, 0),
        ],
    )


def test_catalog_governance_coverage(report):
    crawls = [
        make_crawl_record(1, 0, owner_team="left"),
        make_crawl_record(1, 1, tags=["sensitive"], description=" "),
        make_crawl_record(
            2, 0, owner_team="team", description="Trips", tags=[None], schema_fields=[]
        ),
        make_crawl_record(3, 0, owner_team="team", is_deleted=True),
    ]
    coverage = report("catalog_governance_coverage", catalog_crawls=crawls)
    assert_rows_equal(coverage, [("s", 2, 1, 1, 1, 1, 1, 1)])


@pytest.mark.parametrize("hot_above", [0, 6, 100])
def test_schema_changes_handle_edge_cases_and_duplicates_at_any_skew_threshold(
    report, monkeypatch, hot_above
):
    def make_fields(*fields: tuple | None) -> list[dict | None]:
        return [field and dict(zip(("name", "data_type"), field)) for field in fields]

    monkeypatch.setattr("tripstrata.operators.joins.ROWS_PER_SALT", hot_above)
    crawls = [
        make_crawl_record(
            1, 0, schema_fields=make_fields(("a", "int"), ("A", "text"), ("b", None))
        ),
        make_crawl_record(1, 1, schema_fields=None),
        make_crawl_record(1, 2, schema_fields=[], is_deleted=True),
        make_crawl_record(1, 3, schema_fields=[], is_deleted=None),
        make_crawl_record(1, 4, schema_fields=[], crawled_at=None),
        make_crawl_record(
            1,
            5,
            schema_fields=make_fields(("B", None), None, ("A", "text"), ("a", "int")),
        ),
        make_crawl_record(
            1, 7200, schema_fields=make_fields((None, "int"), ("a", None))
        ),
        make_crawl_record(None, 0, schema_fields=[]),
        make_crawl_record(None, 7200, schema_fields=make_fields(("", ""))),
        make_crawl_record(2, 0, schema_fields=make_fields(("a", "int"))),
    ]
    expected = [
        (1, at(5), "a", "retyped", "int", "text"),
        (1, at(7200), "a", "retyped", "text", None),
        (1, at(7200), "b", "dropped", None, None),
        (None, at(7200), "", "added", None, ""),
    ]
    assert_rows_equal(
        report("catalog_schema_changes", catalog_crawls=crawls * 3), expected
    )


def test_lineage_breaking_changes(report):
    def make_fields(**types: str) -> list[dict]:
        return [
            {"name": name, "data_type": data_type} for name, data_type in types.items()
        ]

    crawls = [
        make_crawl_record(1, 0, schema_fields=make_fields(a="int", b="int")),
        make_crawl_record(1, 5, schema_fields=make_fields(a="text", c="int")),
        *(
            make_crawl_record(downstream_id, 0, owner_team="team")
            for downstream_id in (2, 3)
        ),
    ]
    edges = [
        {"from_asset_id": a, "to_asset_id": b}
        for a, b in [(1, 2), (1, 2), (1, 1), (2, 3)]
    ]
    warnings = report(
        "lineage_breaking_changes", catalog_crawls=crawls, lineage_edges=edges
    )
    assert_rows_equal(warnings, [(2, "asset 2", "team", 1, 1, 1, at(5))])


def test_reconciliation_classifies_current_stale_and_missing_days(spark):
    days = [TODAY + timedelta(days=n) for n in range(3)]
    silver = spark.createDataFrame([(str(day),) for day in days], [PICKUP])
    gold = spark.createDataFrame(zip(days, [1, 5]), ["trip_date", "total_trips"])
    statuses = [(1, "current"), (5, "stale"), (None, "missing")]
    expected = [(day, 2, 1, *status) for day, status in zip(days, statuses)]
    assert_rows_equal(reconcile_layers(silver.union(silver), silver, gold), expected)
