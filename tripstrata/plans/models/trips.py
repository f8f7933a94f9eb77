"""Trip-level models: fare prediction, duration prediction and anomaly scoring."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    hour,
    percentile_approx,
    weekday,
    when,
    zeroifnull,
)

from tripstrata.functions.evaluation import with_pushdown_barrier
from tripstrata.functions.times import timestamp_ntz_literal, seconds, seconds_between
from tripstrata.operators.fitting import (
    fit_ellipsoid,
    fit_linear,
    compute_group_effects,
)
from tripstrata.operators.joins import join_lookup
from tripstrata.schemas import DROPOFF, PICKUP
from tripstrata.sources.datasets import load
from tripstrata.sources.scratch import materialize

log = logging.getLogger(__name__)

TRAIN_UNTIL = "2024-03-01"
MAX_SECONDS, MAX_MILES = 3 * 3600, 100
# Categorical duration factors and their priors: the trip count at which an effect shrinks by half.
DURATION_FACTORS = {"time_slot": 3, "pulocationid": 200, "dolocationid": 200}
# Features for anomaly scoring, in units where 1 is a small value.
TRIP_FEATURES = {
    "distance": "trip_distance",
    "duration": "duration_seconds / 60",
    "fare": "fare_amount",
    "total": "total_amount",
}


def with_duration(trips: DataFrame) -> DataFrame:
    return trips.withColumn("duration_seconds", seconds_between(PICKUP, DROPOFF))


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with a non-null, in-range duration and distance, and add `duration_seconds`."""
    pickup = col(PICKUP)
    dropoff = col(DROPOFF)
    miles = col("trip_distance")
    has_valid_duration = (dropoff > pickup) & (dropoff <= pickup + seconds(MAX_SECONDS))
    return with_duration(
        trips.where(has_valid_duration & (miles > 0) & (miles <= MAX_MILES))
    )


def split_by_pickup(trips: DataFrame, train_until: str) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col(PICKUP) < timestamp_ntz_literal(train_until)
    return trips.where(is_before_cutoff), trips.where(~is_before_cutoff)


def predict_fares(train_trips: DataFrame, trips: DataFrame) -> DataFrame:
    """Add `predicted_fare` from a linear model: a base fare plus per-mile and per-minute rates."""
    features = ["trip_distance", "duration_seconds / 60"]
    model = fit_linear(train_trips, features, "fare_amount", usual_error=1.0)
    log.info(
        "learned a fare of %.2f plus %.2f per mile and %.2f per minute",
        *model.coefficients,
    )
    return trips.withColumn("predicted_fare", F.expr(model.sql))


def predict_durations(train_trips: DataFrame, trips: DataFrame) -> DataFrame:
    """Add `predicted_seconds` from a regression on distance, scaled by time slot and zone effects.

    Zones not seen in training get a multiplier of 1.
    """
    features = ["log1p(trip_distance)", "pow(log1p(trip_distance), 2)"]
    model = fit_linear(train_trips, features, "ln(duration_seconds)", usual_error=0.3)
    base_columns = {
        "time_slot": hour(PICKUP) + when(weekday(PICKUP) >= 5, 24).otherwise(0),
        "log_seconds": F.expr(model.sql),
    }
    train_trips, predictions = train_trips.withColumns(base_columns), trips.withColumns(
        base_columns
    )
    clipped_residual = "greatest(-1, least(1, ln(duration_seconds) - log_seconds))"
    adjusted_log_seconds = col("log_seconds") + zeroifnull("effect")
    for factor, prior_rows in DURATION_FACTORS.items():
        effects = materialize(
            compute_group_effects(train_trips, factor, clipped_residual, prior_rows)
        )
        train_trips, predictions = (
            join_lookup(df, effects, [factor], "left")
            .withColumn("log_seconds", adjusted_log_seconds)
            .drop("effect")
            for df in (train_trips, predictions)
        )
    clipped_seconds = f"greatest(1, least(exp(log_seconds), {MAX_SECONDS}))"
    return predictions.selectExpr(
        *trips.columns, f"{clipped_seconds} AS predicted_seconds"
    )


def compute_median_absolute_errors(
    df: DataFrame, label_column: str, **prediction_exprs: str
) -> dict[str, float | None]:
    """Return the approximate median absolute error of each named SQL prediction expression."""
    error_aggs = (
        percentile_approx(F.expr(f"abs({expr} - {label_column})"), 0.5).alias(name)
        for name, expr in prediction_exprs.items()
    )
    return df.agg(*error_aggs).first().asDict()


def score_trip_anomalies(trips: DataFrame, threshold: float) -> DataFrame:
    """Fit an ellipsoid to the trip features and score each trip by its distance from the center.

    Features are scaled with asinh, which is log-like but accepts zero and negative values, so
    refunds and reversed timestamps are scored too. Trips scoring above `threshold` are flagged as
    anomalies, with their most anomalous feature in `suspect`.
    """
    scaled_features = {
        name: asinh(F.expr(expr)) for name, expr in TRIP_FEATURES.items()
    }
    output_columns = (
        "record_id",
        "trip_distance",
        "duration_seconds",
        "fare_amount",
        "total_amount",
    )
    features = with_duration(trips).select(
        *output_columns, with_pushdown_barrier(**scaled_features)
    )
    model = fit_ellipsoid(features.dropna(), list(TRIP_FEATURES))
    is_anomaly = col("anomaly_score") > threshold
    return model.score(features).select(
        *output_columns,
        "anomaly_score",
        is_anomaly.alias("is_anomaly"),
        when(is_anomaly, col("suspect")).alias("suspect"),
        sum(col(name).isNull().cast("int") for name in TRIP_FEATURES).alias(
            "missing_traits"
        ),
    )


def fare_model(
    spark: SparkSession, data_dir: str, train_until: str = TRAIN_UNTIL
) -> DataFrame:
    """Train on trips before `train_until` and predict later fares, as a check on metered fares."""
    valid_trips = filter_valid_trips(load(spark, data_dir, "raw_trips")).where(
        "fare_amount > 0"
    )
    train_trips, test_trips = split_by_pickup(valid_trips, train_until)
    predictions = predict_fares(train_trips, test_trips)
    median_fare = train_trips.agg(percentile_approx("fare_amount", 0.5)).first()[0] or 0
    prediction_exprs = {"model": "predicted_fare", "baseline": f"{median_fare}D"}
    errors = compute_median_absolute_errors(
        predictions, "fare_amount", **prediction_exprs
    )
    log.info(
        "median fare error: %(model)s, against %(baseline)s for the median fare", errors
    )
    return predictions.select("record_id", "fare_amount", "predicted_fare")


def trip_duration_model(
    spark: SparkSession, data_dir: str, train_until: str = TRAIN_UNTIL
) -> DataFrame:
    """Train on trips before `train_until` and predict the duration of later trips."""
    valid_trips = filter_valid_trips(load(spark, data_dir, "raw_trips"))
    train_trips, test_trips = split_by_pickup(valid_trips, train_until)
    predictions = predict_durations(train_trips, test_trips)
    seconds_per_mile = (
        train_trips.agg(F.sum("duration_seconds") / F.sum("trip_distance")).first()[0]
        or 0
    )
    prediction_exprs = {
        "model": "predicted_seconds",
        "baseline": f"{seconds_per_mile}D * trip_distance",
    }
    errors = compute_median_absolute_errors(
        predictions, "duration_seconds", **prediction_exprs
    )
    log.info(
        "median error in seconds: %(model)s, against %(baseline)s at a constant pace",
        errors,
    )
    return predictions.select("record_id", "duration_seconds", "predicted_seconds")


def trip_anomaly_scores(
    spark: SparkSession, data_dir: str, threshold: float = 12.0
) -> DataFrame:
    """Compute an anomaly score for every trip from its distance, duration, fare and total."""
    return score_trip_anomalies(load(spark, data_dir, "raw_trips"), threshold)
