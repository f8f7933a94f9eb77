"""Database reports: load, background writer activity and statement statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, expr, when

from tripstrata.functions.documents import integer_at, number_at, text_at
from tripstrata.functions.text import statement_shape
from tripstrata.operators.counters import compute_counter_increases
from tripstrata.plans.telemetry.events import (
    EVENT_ORDER,
    deduplicate_events,
    read_payloads,
)
from tripstrata.sources.datasets import load

DATABASE_KEYS = ("host_name", "database_name")
# Maps each load counter to its payload path.
LOAD_COUNTERS = {
    "commits": "transactions.commit",
    "rollbacks": "transactions.rollback",
    "blocks_hit": "blocks.hit",
    "blocks_read": "blocks.read",
}
WRITER_COUNTERS = {
    "checkpoints": "checkpoints.scheduled",
    "buffers": "buffers.allocated",
}


def aggregate_load_counters(events: DataFrame) -> DataFrame:
    """Compute load counter increases per database and window, skipping incomplete readings."""
    counters = {name: integer_at(path) for name, path in LOAD_COUNTERS.items()}
    parsed_events = read_payloads(
        events, "postgresql.database", database_name=text_at("name"), **counters
    )
    readings = deduplicate_events(parsed_events, *DATABASE_KEYS, *counters).dropna()
    return (
        compute_counter_increases(readings, DATABASE_KEYS, EVENT_ORDER, list(counters))
        .selectExpr(
            *DATABASE_KEYS,
            "window_start",
            *(f"{name}.increase AS {name}" for name in counters),
        )
        .withColumn(
            "hit_ratio", expr("try_divide(blocks_hit, blocks_hit + blocks_read)")
        )
    )


def aggregate_writer_counters(events: DataFrame) -> DataFrame:
    """Compute bgwriter counter increases per server and window, skipping incomplete readings."""
    counters = {name: integer_at(path) for name, path in WRITER_COUNTERS.items()}
    parsed_events = read_payloads(events, "postgresql.bgwriter", **counters)
    readings = deduplicate_events(parsed_events, "host_name", *counters).dropna()
    return compute_counter_increases(
        readings, ["host_name"], EVENT_ORDER, list(counters)
    ).selectExpr(
        "host_name",
        "window_start",
        "checkpoints.increase AS checkpoints",
        "buffers.increase AS buffers_allocated",
        "try_divide(buffers.increase, seconds) AS buffers_per_second",
        "any_restarts AS restarts",
    )


def compute_statement_digests(events: DataFrame) -> DataFrame:
    """Compute sample count, host count and elapsed time of active statements by normalized text."""
    activity = read_payloads(
        events,
        "postgresql.activity",
        shape=when(text_at("state") == "active", statement_shape(text_at("query"))),
        elapsed_ms=number_at("elapsed_ms"),
    )
    samples = deduplicate_events(
        activity.dropna(subset="shape"), "shape", "host_name", "elapsed_ms"
    )
    return samples.groupBy("shape").agg(
        count("*").alias("sightings"),
        count_distinct("host_name").alias("n_hosts"),
        avg("elapsed_ms").alias("avg_elapsed_ms"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )


def database_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report commits, rollbacks and cache hit ratio per database and five-minute window."""
    return aggregate_load_counters(load(spark, data_dir, "beat_events"))


def database_writer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scheduled checkpoints and allocated buffers per server and five-minute window."""
    return aggregate_writer_counters(load(spark, data_dir, "beat_events"))


def statement_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group statements by normalized text (literals masked) to find frequent and slow queries."""
    return compute_statement_digests(load(spark, data_dir, "beat_events"))
