"""Trip duration and concurrency reports."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    floor,
    hour,
    lit,
    log2,
    make_date,
    min_by,
    sequence,
    stack,
    struct,
    when,
)

from tripstrata.functions.times import date_of, seconds_between, window_start
from tripstrata.operators.quantiles import MEDIAN, exact_quantiles
from tripstrata.plans.silver.zones import with_route_zones
from tripstrata.schemas import DROPOFF, PICKUP, ROUTE_KEYS
from tripstrata.sources.datasets import load

SLICE_SECONDS = 900


def compute_daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute each day's peak trip concurrency, measured at pickups, and when it first occurred.

    Concurrency is the running total of pickup and drop-off deltas. Each 15-minute slice computes a
    local peak relative to its start, so only its net change enters the running total for the year.
    """
    concurrency = col("peak_trips")
    delta = col("step")
    sort_key = when(concurrency.isNotNull(), struct(-concurrency, "peak_at"))
    aggs = [
        F.max(concurrency).alias("peak_trips"),
        min_by("peak_at", sort_key).alias("peak_at"),
    ]

    def running_total(partition_col: str, order_col: str) -> Column:
        return F.sum(delta).over(Window.partitionBy(partition_col).orderBy(order_col))

    return (
        _compute_concurrency_deltas(trips)
        .withColumnRenamed("instant", "peak_at")
        .withColumn("slice", window_start("peak_at", SLICE_SECONDS))
        .withColumn(
            "peak_trips", when(col("is_pickup"), running_total("slice", "peak_at"))
        )
        .groupBy(F.year("slice").alias("year"), "slice")
        .agg(F.sum(delta).alias("step"), *aggs)
        .withColumn("peak_trips", concurrency + running_total("year", "slice") - delta)
        .dropna(subset="peak_trips")
        .groupBy(date_of("slice").alias("trip_date"))
        .agg(*aggs)
    )


def compute_travel_time_quantiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute exact quantiles of positive trip durations. Missing boroughs default to 'Unknown'."""
    durations = trips.where(col(DROPOFF) > col(PICKUP)).select(
        *ROUTE_KEYS,
        hour(PICKUP).alias("hour_of_day"),
        seconds_between(PICKUP, DROPOFF).alias("seconds"),
    )
    borough_cols = ["pickup_borough", "dropoff_borough"]
    return exact_quantiles(
        with_route_zones(durations, zones, "borough").fillna("Unknown", borough_cols),
        keys=[*borough_cols, "hour_of_day"],
        value="seconds",
        slice_by=floor(16 * log2("seconds")),
        quantiles={"median_seconds": MEDIAN, "p90_seconds": Fraction(9, 10)},
        count_name="total_trips",
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's peak number of concurrent trips and when it occurred."""
    return compute_daily_peak_concurrency(load(spark, data_dir, "raw_trips"))


def borough_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact median and 90th percentile travel time per borough pair and hour of day."""
    trips = load(spark, data_dir, "raw_trips")
    zones = load(spark, data_dir, "taxi_zones")
    return compute_travel_time_quantiles(trips, zones)


def _compute_concurrency_deltas(trips: DataFrame) -> DataFrame:
    """Compute the net change in active trips (`step`) at each timestamp (`instant`).

    `is_pickup` flags timestamps with at least one pickup. A trip that crosses a year boundary emits
    another +1 at the start of the new year, so years can be processed independently.
    """
    pickup = col(PICKUP)
    dropoff = col(DROPOFF)
    year = col("year")
    starts_in_year = F.year(pickup) == year
    ends_in_year = F.year(dropoff) == year
    year_start = make_date(year, lit(1), lit(1)).cast("timestamp_ntz")
    start_event = (
        when(starts_in_year, pickup).otherwise(year_start),
        lit(1),
        starts_in_year,
    )
    end_event = (when(ends_in_year, dropoff), lit(-1), lit(False))
    return (
        trips.where(dropoff > pickup)
        .withColumn("year", explode(sequence(F.year(pickup), F.year(dropoff))))
        .select(
            stack(lit(2), *start_event, *end_event).alias(
                "instant", "step", "is_pickup"
            )
        )
        .dropna(subset="instant")
        .groupBy("instant")
        .agg(F.sum("step").alias("step"), bool_or("is_pickup").alias("is_pickup"))
    )
