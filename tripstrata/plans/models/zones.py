"""Pickup zone models: week-ahead demand forecasts and clustering by hourly demand profile."""

from collections.abc import Mapping
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from tripstrata.functions.measures import total_trips
from tripstrata.functions.times import timestamp_ntz_literal, date_of
from tripstrata.operators.clustering import kmeans
from tripstrata.schemas import PICKUP
from tripstrata.sources.datasets import load
from tripstrata.sources.scratch import materialize

DAYS_PER_WEEK = 7
# Smoothing prior: the trip count at which zone and citywide weekly seasonality have equal weight.
PRIOR_TRIPS = 10


def forecast_city_demand(
    daily_totals: Mapping[date, int], forecast_dates: list[date]
) -> list[float]:
    """Forecast citywide trips for `forecast_dates` as a linear trend times a weekday factor.

    Dates missing from `daily_totals` are treated as gaps in the feed, not as zero demand.
    """
    if not daily_totals:
        return [0.0] * len(forecast_dates)
    day_offsets = np.array([(day - forecast_dates[0]).days for day in daily_totals])
    counts = np.array(list(daily_totals.values()), float)
    weekdays = np.array([day.weekday() for day in daily_totals])
    weekday_means = np.array(
        [
            counts[weekdays == d].mean() if d in weekdays else 0
            for d in range(DAYS_PER_WEEK)
        ]
    )
    degree = 1 if len(daily_totals) >= 4 * DAYS_PER_WEEK else 0
    trend = np.poly1d(np.polyfit(day_offsets, counts / weekday_means[weekdays], degree))
    return [
        max(
            0.0,
            float(weekday_means[day.weekday()] * trend((day - forecast_dates[0]).days)),
        )
        for day in forecast_dates
    ]


def forecast_demand(
    history: DataFrame, zones: DataFrame, forecast_dates: list[date]
) -> DataFrame:
    """Return `forecast_trips` per zone and day from a history of `location_id`, `day` and `trips`.

    The citywide forecast is allocated by each zone's share of trips on that weekday. For small
    samples, that share is shrunk toward the zone's overall share.
    """
    daily_totals = dict(history.groupBy("day").sum("trips").orderBy("day").collect())
    grand_total = sum(daily_totals.values()) or 1
    weekday_sums = (
        F.sum(when(F.weekday("day") == weekday, col("trips"))).alias(f"on_{weekday}")
        for weekday in range(DAYS_PER_WEEK)
    )
    zone_totals = history.groupBy("location_id").agg(
        F.sum("trips").alias("trips"), *weekday_sums
    )

    def build_forecast_struct(day: date, city_trips: float):
        zone_share = col("trips") / grand_total
        expected_trips = zone_share * sum(
            n
            for past_day, n in daily_totals.items()
            if past_day.weekday() == day.weekday()
        )
        lift = (col(f"on_{day.weekday()}") + PRIOR_TRIPS) / (
            expected_trips + PRIOR_TRIPS
        )
        return struct(
            lit(str(day)).cast("date").alias("forecast_date"),
            (city_trips * zone_share * lift).alias("forecast_trips"),
        )

    forecasts = array(
        *map(
            build_forecast_struct,
            forecast_dates,
            forecast_city_demand(daily_totals, forecast_dates),
        )
    )
    return (
        zones.select("location_id")
        .join(zone_totals, "location_id", "left")
        .fillna(0)
        .select("location_id", inline(forecasts))
    )


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    history_from: str = "2024-01-01",
    forecast_from: str = "2024-03-25",
) -> DataFrame:
    """Forecast a week of daily trips for every zone, alongside the actual counts."""
    start_date = date.fromisoformat(forecast_from)
    *forecast_dates, end_date = (
        start_date + timedelta(offset) for offset in range(DAYS_PER_WEEK + 1)
    )
    pickup = col(PICKUP)
    daily_counts = materialize(
        load(spark, data_dir, "raw_trips")
        .where(
            (pickup >= timestamp_ntz_literal(history_from))
            & (pickup < timestamp_ntz_literal(str(end_date)))
        )
        .groupBy(col("pulocationid").alias("location_id"), date_of(pickup).alias("day"))
        .agg(count("*").alias("trips"))
    ).rows
    history = daily_counts.where(
        col("day") < date_of(timestamp_ntz_literal(forecast_from))
    )
    actuals = daily_counts.toDF("location_id", "forecast_date", "actual_trips")
    return (
        forecast_demand(history, load(spark, data_dir, "taxi_zones"), forecast_dates)
        .join(actuals, ["location_id", "forecast_date"], "left")
        .fillna(0, "actual_trips")
        .select(*actuals.columns, "forecast_trips")
    )


def zone_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Cluster pickup zones by their hour-of-day pickup distribution using k-means."""
    hourly_sums_sql = ", ".join(
        f"sum(IF(hour = {hour}, total_trips, 0))" for hour in range(24)
    )
    zone_profiles = (
        load(spark, data_dir, "raw_trips")
        .dropna(subset=[PICKUP, "pulocationid"])
        .groupBy("pulocationid", F.hour(PICKUP).alias("hour"))
        .agg(total_trips())
        .groupBy("pulocationid")
        .agg(
            F.sum("total_trips").alias("total_trips"),
            expr(f"array({hourly_sums_sql}) AS by_hour"),
        )
        .where(col("total_trips") >= min_trips)
        .selectExpr(
            "pulocationid",
            "total_trips",
            "int(array_position(by_hour, array_max(by_hour)) - 1) AS peak_hour",
            "transform(by_hour, trips -> trips / total_trips) AS profile",
        )
    )
    return kmeans(
        materialize(zone_profiles).rows, "pulocationid", "profile", clusters
    ).drop("profile")
