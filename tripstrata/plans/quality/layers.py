"""Completeness checks: late-arriving data and row count reconciliation across layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, when, zeroifnull

from tripstrata.functions.measures import total_trips
from tripstrata.functions.times import date_of
from tripstrata.operators.joins import null_safe_full_join
from tripstrata.plans.silver.ingest import load_trips
from tripstrata.schemas import PICKUP


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Compare trip counts per pickup date across bronze, silver and gold.

    `status` is 'missing' if gold lacks the date, 'current' if it matches silver, else 'stale'.
    """

    def count_rows_by_date(trips: DataFrame, alias: str) -> DataFrame:
        return trips.groupBy(date_of(PICKUP).alias("trip_date")).agg(
            count("*").alias(alias)
        )

    counts = null_safe_full_join(
        ["trip_date"],
        count_rows_by_date(bronze, "bronze_rows"),
        count_rows_by_date(silver, "silver_rows"),
        gold.selectExpr("trip_date", "bigint(total_trips) AS gold_trips"),
    ).fillna(0, ["bronze_rows", "silver_rows"])
    status = (
        when(col("gold_trips").isNull(), "missing")
        .when(col("gold_trips") == col("silver_rows"), "current")
        .otherwise("stale")
    )
    return counts.withColumn("status", status)


def compute_arrival_lags(trips: DataFrame, late_after_days: int) -> DataFrame:
    """Summarize arrival lag per pickup date; a lag of `late_after_days` or more counts as late."""
    lag_days = datediff(date_of("landed_at"), "trip_date")
    is_late = lag_days >= late_after_days
    return (
        trips.dropna(subset="trip_date")
        .groupBy("trip_date")
        .agg(
            total_trips(),
            count_if(is_late).alias("late_trips"),
            zeroifnull(F.sum(when(is_late, col("total_amount")))).alias("late_revenue"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )


def late_trip_arrivals(
    spark: SparkSession, data_dir: str, late_after_days: int = 2
) -> DataFrame:
    """Report landing times and late-arriving trips missed by the next daily load, per day."""
    return compute_arrival_lags(load_trips(spark, data_dir), late_after_days)
