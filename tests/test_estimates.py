"""Tests that compare sketch estimates and samples with exact results."""

import json
import math

import numpy as np
import pytest

from tests.awkward import MIDNIGHT, write_datasets
from tests.compare import assert_rows_equal, collect_rows, run_sql
from tripstrata.plans.analytics import estimates
from tripstrata.plans.telemetry.logs import approx_frequent_log_messages
from tripstrata.schemas import PICKUP

PERIODS_SQL = f"""
(SELECT *, unnest(['day', 'month']) AS grain, date_trunc(grain, {PICKUP})::DATE AS period_start
 FROM raw_trips WHERE {PICKUP} IS NOT NULL)
"""


def index_by_period(result) -> dict[tuple, tuple]:
    return {row[:2]: row[2:] for row in collect_rows(result)}


def test_fare_quantile_rank_error_is_within_half_a_percent(spark, filled_dir):
    exact_sql = f"""
        SELECT grain, period_start, list(total_amount ORDER BY total_amount)
        FROM {PERIODS_SQL} WHERE total_amount IS NOT NULL GROUP BY ALL
    """
    expected = index_by_period(run_sql(exact_sql, filled_dir))
    estimated = index_by_period(estimates.approx_fare_quantiles(spark, filled_dir))
    assert estimated.keys() == expected.keys()
    for period, (amounts,) in expected.items():
        n, *quantiles = estimated[period]
        assert n == len(amounts) and quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(1, math.floor((q - 0.005) * n))
            max_rank = min(n, math.ceil((q + 0.005) * n))
            assert amounts[min_rank - 1] <= estimate <= amounts[max_rank - 1]


def test_distinct_route_counts_are_within_five_percent(spark, filled_dir):
    exact_sql = f"""
        SELECT grain, period_start, count(*), count(DISTINCT (pulocationid, dolocationid))
        FROM (FROM {PERIODS_SQL} UNION ALL SELECT *, 'all', NULL FROM raw_trips)
        WHERE {PICKUP} IS NOT NULL AND pulocationid + dolocationid IS NOT NULL GROUP BY ALL
    """
    expected = index_by_period(run_sql(exact_sql, filled_dir))
    estimated = index_by_period(estimates.approx_distinct_routes(spark, filled_dir))
    assert estimated.keys() == expected.keys()
    for period, (trip_count, route_count) in expected.items():
        assert estimated[period] == (
            trip_count,
            pytest.approx(route_count, rel=0.05, abs=2),
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    message_counts = {"disk full": 9000, "Disk full": 600, "just too rare": 299}
    messages = [f"once {i}" for i in range(60_000 - sum(message_counts.values()))]
    messages += [
        message for message, count in message_counts.items() for _ in range(count)
    ]
    np.random.default_rng(0).shuffle(messages)
    events = [
        {
            "event_ts": MIDNIGHT,
            "dataset": "container.log",
            "payload": json.dumps({"message": text}),
        }
        for text in [*messages, None, 5]
    ]
    data_dir = write_datasets(tmp_path, {"beat_events": events})
    heavy_hitters = approx_frequent_log_messages(spark, data_dir).collect()
    assert {row.message for row in heavy_hitters} == {"disk full", "Disk full"}
    for message, estimated_count, n_logs in heavy_hitters:
        assert n_logs == 60_000 and estimated_count == pytest.approx(
            message_counts[message], abs=60
        )


def test_stratified_sample_has_exact_counts_and_weights(spark, filled_dir):
    trips_pdf = (
        run_sql("FROM raw_trips", filled_dir)
        .to_pandas()
        .fillna(-1)
        .set_index("record_id")
    )
    sample_pdf = (
        estimates.stratified_trip_sample(spark, filled_dir).toPandas().fillna(-1)
    )
    stratum_sizes = trips_pdf.pulocationid.value_counts()
    assert (
        set(sample_pdf.pulocationid) == set(stratum_sizes.index)
        and sample_pdf.record_id.is_unique
    )
    for zone, zone_sample_pdf in sample_pdf.groupby("pulocationid"):
        n = stratum_sizes[zone]
        k = math.ceil(stratum_sizes[zone] / 100)
        assert sorted(zone_sample_pdf.draw_no) == list(range(1, k + 1))
        assert set(zone_sample_pdf.stratum_rows) == {n} and set(
            zone_sample_pdf.sample_weight
        ) == {n / k}
    source_columns = ["pulocationid", "total_amount"]
    assert np.array_equal(
        trips_pdf.loc[sample_pdf.record_id, source_columns], sample_pdf[source_columns]
    )


def test_stratified_sample_is_uniform_and_ignores_row_order(spark):
    df = spark.range(200_000).selectExpr("id", "0 AS stratum")
    sample_df = estimates.stratified_sample(df, "stratum", "id", 100)
    reordered_df = df.repartition(7).sortWithinPartitions("id", ascending=False)
    assert_rows_equal(
        estimates.stratified_sample(reordered_df, "stratum", "id", 100),
        collect_rows(sample_df),
    )
    decile_counts = np.bincount(sample_df.toPandas()["id"] // 20_000)
    assert (
        decile_counts.sum() == 2000
        and decile_counts.min() > 150
        and decile_counts.max() < 250
    )
