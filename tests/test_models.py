"""Tests for model accuracy on held-out data."""

import json
import logging

import numpy as np
import pandas as pd
import pytest

from tests.awkward import MIDNIGHT, write_datasets
from tests.compare import assert_rows_equal, collect_rows, run_sql
from tripstrata.plans.analytics.zones import zone_flow_rank
from tripstrata.plans.models.trips import (
    fare_model,
    trip_anomaly_scores,
    trip_duration_model,
)
from tripstrata.plans.models.zones import zone_demand_forecast, zone_profile_clusters
from tripstrata.plans.telemetry.logs import log_template_mining
from tripstrata.schemas import DROPOFF, PICKUP

VALID_TRIPS_SQL = f"""
SELECT *, epoch({DROPOFF} - {PICKUP}) AS seconds, {PICKUP} < '2024-03-01' AS training
FROM raw_trips WHERE seconds > 0 AND seconds <= 10800 AND trip_distance > 0 AND trip_distance <= 100
"""


@pytest.fixture(params=["tiny_dir", "sample_dir"])
def realistic_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def write_datasets_with_trips(sql: str, data_dir: str, output_dir) -> str:
    queries = {"raw_trips": sql, "taxi_zones": "FROM taxi_zones"}
    return write_datasets(
        output_dir, {n: run_sql(q, data_dir).to_pylist() for n, q in queries.items()}
    )


def held_out(
    predictions_df, valid_pdf: pd.DataFrame
) -> tuple[pd.DataFrame, pd.DataFrame]:
    train_pdf = valid_pdf[valid_pdf.training]
    test_pdf = valid_pdf[~valid_pdf.training]
    predictions_pdf = predictions_df.toPandas()
    assert sorted(predictions_pdf.record_id) == sorted(test_pdf.record_id)
    assert np.isfinite(predictions_pdf.iloc[:, -1]).all()
    return train_pdf, test_pdf.merge(predictions_pdf)


def assert_logged_metrics(caplog, model_error: float, baseline_error: float) -> None:
    [metrics] = (
        record.args for record in caplog.records if record.msg.startswith("median")
    )
    assert metrics == pytest.approx(
        {"model": model_error, "baseline": baseline_error}, rel=0.02
    )


def test_fare_model_outperforms_median_baseline(spark, realistic_dir, caplog):
    caplog.set_level(logging.INFO, "tripstrata")
    valid_pdf = query_to_pandas(f"{VALID_TRIPS_SQL} AND fare_amount > 0", realistic_dir)
    train_pdf, test_pdf = held_out(fare_model(spark, realistic_dir), valid_pdf)
    baseline_error = (
        (test_pdf.fare_amount - train_pdf.fare_amount.median()).abs().median()
    )
    assert (
        test_pdf.fare_amount - test_pdf.predicted_fare
    ).abs().median() < 0.1 * baseline_error
    assert_logged_metrics(
        caplog,
        (test_pdf.fare_amount - test_pdf.predicted_fare).abs().median(),
        baseline_error,
    )


def test_duration_model_outperforms_constant_speed_baseline(
    spark, realistic_dir, caplog
):
    caplog.set_level(logging.INFO, "tripstrata")
    valid_pdf = query_to_pandas(VALID_TRIPS_SQL, realistic_dir)
    train_pdf, test_pdf = held_out(trip_duration_model(spark, realistic_dir), valid_pdf)
    seconds_per_mile = train_pdf.seconds.sum() / train_pdf.trip_distance.sum()
    baseline_error = (
        (test_pdf.seconds - seconds_per_mile * test_pdf.trip_distance).abs().median()
    )
    assert (
        test_pdf.seconds - test_pdf.predicted_seconds
    ).abs().median() < 0.6 * baseline_error
    assert (test_pdf.seconds == test_pdf.duration_seconds).all()
    assert_logged_metrics(
        caplog,
        (test_pdf.seconds - test_pdf.predicted_seconds).abs().median(),
        baseline_error,
    )


def test_models_predict_all_valid_edge_case_trips(spark, awkward_dir):
    held_out(
        fare_model(spark, awkward_dir),
        query_to_pandas(f"{VALID_TRIPS_SQL} AND fare_amount > 0", awkward_dir),
    )
    _, test_pdf = held_out(
        trip_duration_model(spark, awkward_dir),
        query_to_pandas(VALID_TRIPS_SQL, awkward_dir),
    )
    assert (test_pdf.predicted_seconds > 0).all()


@pytest.mark.parametrize(
    ("job", "truth", "since", "change"),
    [
        (fare_model, "fare_amount", "2024-03-01", "fare_amount * 9 AS fare_amount"),
        (trip_duration_model, "duration_seconds", "2024-03-01", "0.0 AS fare_amount"),
        (zone_demand_forecast, "actual_trips", "2024-03-25", "1 AS pulocationid"),
    ],
)
def test_predictions_have_no_data_leakage(
    spark, tiny_dir, tmp_path, job, truth, since, change
):
    altered_sql = f"""
        SELECT * REPLACE ({change}) FROM raw_trips WHERE {PICKUP} >= '{since}'
        UNION ALL FROM raw_trips WHERE {PICKUP} < '{since}'
    """
    expected = collect_rows(job(spark, tiny_dir).drop(truth))
    assert_rows_equal(
        job(spark, write_datasets_with_trips(altered_sql, tiny_dir, tmp_path)).drop(
            truth
        ),
        expected,
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, realistic_dir):
    counts_sql = (
        f"SELECT pulocationid, {PICKUP}::DATE, count(*) FROM raw_trips GROUP BY ALL"
    )
    counts = {
        (zone, day): n
        for zone, day, n in collect_rows(run_sql(counts_sql, realistic_dir))
    }
    forecasts = zone_demand_forecast(spark, realistic_dir).collect()
    zones = query_to_pandas("FROM taxi_zones", realistic_dir).location_id
    forecast_dates = pd.date_range("2024-03-25", "2024-03-31").date
    assert sorted(row[:2] for row in forecasts) == sorted(
        (z, day) for z in zones for day in forecast_dates
    )
    model_sse = naive_sse = 0
    for zone, day, actual, forecast in forecasts:
        assert actual == counts.get((zone, day), 0) and forecast >= 0
        model_sse += (forecast - actual) ** 2
        naive_sse += (counts.get((zone, day - pd.Timedelta(days=7)), 0) - actual) ** 2
    assert model_sse < 0.7 * naive_sse


def test_zone_clusters_converge_and_explain_profile_variance(spark, realistic_dir):
    trips_pdf = query_to_pandas(
        f"SELECT pulocationid, hour({PICKUP}) AS hour FROM raw_trips", realistic_dir
    )
    counts = pd.crosstab(trips_pdf.pulocationid, trips_pdf.hour)
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    clusters_pdf = (
        zone_profile_clusters(spark, realistic_dir).orderBy("pulocationid").toPandas()
    )
    assert list(clusters_pdf.pulocationid) == list(counts.index)
    assert list(clusters_pdf.total_trips) == list(counts.sum(axis=1))
    assert list(clusters_pdf.peak_hour) == list(counts.idxmax(axis=1))
    assert list(clusters_pdf.cluster_no.unique()) == [1, 2, 3, 4]
    centroids = np.array(
        [
            profiles[clusters_pdf.cluster_no == cluster].mean(axis=0)
            for cluster in (1, 2, 3, 4)
        ]
    )
    min_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2).min(axis=1)
    assert list(clusters_pdf.centre_distance) == pytest.approx(min_distances)
    assert (min_distances**2).sum() <= 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_flow_rank_matches_pagerank_power_iteration(spark, filled_dir):
    zones = sorted(query_to_pandas("FROM taxi_zones", filled_dir).location_id)
    trips_pdf = query_to_pandas("FROM raw_trips", filled_dir)
    flows = pd.crosstab(trips_pdf.pulocationid, trips_pdf.dolocationid)
    flows = flows.reindex(index=zones, columns=zones, fill_value=0)
    transition_matrix = (
        flows.div(flows.sum(axis=1), axis=0).fillna(1 / len(zones)).to_numpy()
    )
    scores = np.full(len(zones), 1 / len(zones))
    for _ in range(300):
        scores = 0.15 / len(zones) + 0.85 * scores @ transition_matrix
    assert_rows_equal(zone_flow_rank(spark, filled_dir), zip(zones, scores))


def test_injected_anomalies_are_flagged_and_attributed_to_correct_feature(
    spark, sample_dir, tmp_path
):
    # Each synthetic trip lists its record ID, distance (miles), duration (minutes), fare and total.
    trips_sql = f"""
        FROM raw_trips UNION ALL BY NAME
        SELECT * EXCLUDE (length), TIMESTAMP '2024-01-05' AS {PICKUP},
               {PICKUP} + to_minutes(length) AS {DROPOFF}
        FROM (VALUES (-1, 3, 15, 15, 17), (-2, 3000, 15, 15, 17), (-3, 3, 4000, 15, 17),
                     (-4, 3, 15, 15, 1700), (-5, NULL, 15, 15, 1700), (-6, NULL, NULL, NULL, NULL))
             AS faults(record_id, trip_distance, length, fare_amount, total_amount)
    """
    scores_df = trip_anomaly_scores(
        spark, write_datasets_with_trips(trips_sql, sample_dir, tmp_path)
    )
    injected_df = scores_df.where("record_id < 0")
    assert_rows_equal(
        injected_df.select("record_id", "is_anomaly", "suspect", "missing_traits"),
        [
            (-1, False, None, 0),
            (-2, True, "distance", 0),
            (-3, True, "duration", 0),
            (-4, True, "total", 0),
            (-5, True, "total", 1),
            (-6, False, None, 4),
        ],
    )
    scored_pdf = scores_df.toPandas().merge(
        query_to_pandas("FROM raw_trips", sample_dir), how="right"
    )
    assert (
        np.isfinite(scored_pdf.anomaly_score).all()
        and scored_pdf.is_anomaly.mean() < 0.04
    )
    assert scored_pdf.suspect[scored_pdf.total_amount < 0].isin(["fare", "total"]).all()


def test_log_templates_mask_variables_without_merging_message_types(spark, tmp_path):
    teams = ["ash", "elm", "fir", "oak", "yew"]
    towns = ["Ayr", "Ely", "Rye", "Usk", "Wem"]
    messages = [
        *(f"team {team} moved to {town}" for team in teams for town in towns),
        *(f"served request {i:x}1  in {i} ms" for i in range(9)),
        "served request beef in 4 ms",
        *(
            "failed\n" + "\tat unit.step(line:7)\n" * depth + "giving up"
            for depth in (1, 5000)
        ),
        *("nightly load has started", "nightly load has finished", *teams),
    ]
    events = [
        {
            "event_id": i,
            "event_ts": MIDNIGHT,
            "host_name": "host",
            "container": {"name": "worker"},
            "dataset": "container.log",
            "payload": json.dumps({"message": message}),
        }
        for i, message in enumerate(messages)
    ]
    templates_df = log_template_mining(
        spark, write_datasets(tmp_path, {"beat_events": events * 2})
    )
    assert_rows_equal(
        templates_df.select("template", "n_logs"),
        [
            ("team <*> moved to <*>", 25),
            ("served request <*> in <*> ms", 10),
            ("failed at <*> giving up", 2),
            ("nightly load has started", 1),
            ("nightly load has finished", 1),
            *((team, 1) for team in teams),
        ],
    )
