"""Delivery health metrics for the agents that all other telemetry reports depend on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from tripstrata.functions.times import seconds_between
from tripstrata.plans.telemetry.routing import with_index_name
from tripstrata.sources.datasets import load

AGENT_KEYS = ("host_name", "index_name")


def compute_delivery_health(events: DataFrame, late_after_seconds: int) -> DataFrame:
    """Compute event counts, redeliveries and delivery lag per host and agent version.

    A negative lag means the agent's clock is running ahead (clock skew).
    """
    lag = col("lag")
    return (
        with_index_name(events)
        .groupBy(*AGENT_KEYS, "event_id", "event_ts")
        .agg(count("*").alias("count"), F.min("received_at").alias("received_at"))
        .withColumn("lag", seconds_between("event_ts", "received_at"))
        .groupBy(*AGENT_KEYS)
        .agg(
            count("*").alias("n_events"),
            F.sum(col("count") - 1).alias("n_redelivered"),
            count_if(lag > late_after_seconds).alias("n_late"),
            count_if(lag < 0).alias("n_from_fast_clock"),
            avg(lag).alias("avg_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def telemetry_delivery_health(
    spark: SparkSession, data_dir: str, late_after_seconds: int = 60
) -> DataFrame:
    """Report late events, redeliveries, clock skew and the last delivery time for each agent."""
    return compute_delivery_health(
        load(spark, data_dir, "beat_events"), late_after_seconds
    )
