"""Container reports: resource usage, I/O, health checks and CPU usage at the time of errors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    regr_slope,
    struct,
    when,
)

from tripstrata.functions.documents import integer_at, number_at
from tripstrata.functions.times import seconds_between, window_start
from tripstrata.operators.counters import compute_counter_increases
from tripstrata.operators.runs import Runs
from tripstrata.operators.temporal import asof_join
from tripstrata.plans.telemetry.events import (
    CPU,
    EVENT_ORDER,
    extract_cpu_readings,
    deduplicate_events,
    extract_error_logs,
    extract_health_checks,
    filter_container_events,
    read_payloads,
)
from tripstrata.schemas import CONTAINER_KEYS
from tripstrata.sources.datasets import load

MEMORY_DATASET = "docker.memory"
# Maps each I/O direction to the dataset that reports its byte counter.
IO_DIRECTIONS = {
    "inbound": "docker.network",
    "outbound": "docker.network",
    "read": "docker.diskio",
    "write": "docker.diskio",
}


def extract_resource_readings(events: DataFrame) -> DataFrame:
    """Return deduplicated container readings, each with either `cpu` or `memory` set."""
    readings = read_payloads(
        filter_container_events(events),
        CPU,
        MEMORY_DATASET,
        cpu=when(col("dataset") == CPU, number_at("total.pct")),
        memory=when(col("dataset") == MEMORY_DATASET, number_at("usage.total")),
    ).dropna(how="all", subset=["cpu", "memory"])
    return deduplicate_events(readings, *CONTAINER_KEYS, "cpu", "memory")


def aggregate_resource_usage(events: DataFrame, window_seconds: int) -> DataFrame:
    """Compute the count, mean and maximum of CPU and memory readings per container and window."""
    return (
        extract_resource_readings(events)
        .groupBy(
            *CONTAINER_KEYS,
            window_start("event_ts", window_seconds).alias("window_start"),
        )
        .agg(
            count("cpu").alias("cpu_readings"),
            avg("cpu").alias("avg_cpu"),
            F.max("cpu").alias("max_cpu"),
            count("memory").alias("memory_readings"),
            avg("memory").alias("avg_memory_bytes"),
            F.max("memory").alias("max_memory_bytes"),
        )
    )


def forecast_memory_usage(events: DataFrame, window_seconds: int) -> DataFrame:
    """Compute the latest memory usage, growth rate and time to limit per container and window.

    `bytes_per_second` is the slope of a least-squares fit to the window's readings.
    `seconds_to_limit` is null unless memory grows by at least one byte per second.
    """
    readings = read_payloads(
        filter_container_events(events),
        MEMORY_DATASET,
        used=number_at("usage.total"),
        allowed=number_at("limit"),
    ).where("used IS NOT NULL AND allowed > 0")
    sort_key = struct(*EVENT_ORDER)
    slope = col("bytes_per_second")
    headroom = greatest(col("limit_bytes") - col("used_bytes"), lit(0))
    return (
        deduplicate_events(readings, *CONTAINER_KEYS, "used", "allowed")
        .withColumn("window_start", window_start("event_ts", window_seconds))
        .withColumn("elapsed", seconds_between("window_start", "event_ts"))
        .groupBy(*CONTAINER_KEYS, "window_start")
        .agg(
            count("*").alias("n_readings"),
            max_by("used", sort_key).alias("used_bytes"),
            max_by("allowed", sort_key).alias("limit_bytes"),
            F.max(col("used") / col("allowed")).alias("peak_share"),
            regr_slope("used", "elapsed").alias("bytes_per_second"),
        )
        .withColumn("seconds_to_limit", when(slope >= 1, headroom / slope))
    )


def aggregate_container_counts(events: DataFrame, window_seconds: int) -> DataFrame:
    """Aggregate running and stopped container counts per host and window.

    `n_drops` counts decreases in the running count. Readings are sorted only within each window,
    and a window's first reading is compared with the previous window's last.
    """
    counts = {name: integer_at(f"containers.{name}") for name in ("running", "stopped")}
    readings = deduplicate_events(
        read_payloads(events, "docker.info", **counts), "host_name", *counts
    )
    group_keys = ("host_name", "window_start")
    sort_key = struct(*EVENT_ORDER)
    prev_running = lag("running").over(
        Window.partitionBy(*group_keys).orderBy(*EVENT_ORDER)
    )
    prev_window_running = lag("last_running").over(
        Window.partitionBy(group_keys[0]).orderBy(group_keys[1])
    )
    boundary_drop = when(col("first_running") < prev_window_running, 1).otherwise(0)
    return (
        readings.dropna()
        .withColumn("window_start", window_start("event_ts", window_seconds))
        .withColumn("is_drop", col("running") < prev_running)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_readings"),
            F.min("running").alias("min_running"),
            avg("running").alias("avg_running"),
            F.max("stopped").alias("max_stopped"),
            max_by("running", sort_key).alias("last_running"),
            max_by("stopped", sort_key).alias("last_stopped"),
            count_if("is_drop").alias("n_drops"),
            min_by("running", sort_key).alias("first_running"),
        )
        .withColumn("n_drops", col("n_drops") + boundary_drop)
        .drop("first_running")
    )


def aggregate_hourly_io(events: DataFrame) -> DataFrame:
    """Sum the increases and resets of each container's I/O byte counters per clock hour."""
    counters = {
        direction: when(col("dataset") == dataset, integer_at(f"{direction}.bytes"))
        for direction, dataset in IO_DIRECTIONS.items()
    }
    series_keys = [*CONTAINER_KEYS, "counter_name"]
    readings = (
        read_payloads(
            filter_container_events(events), *IO_DIRECTIONS.values(), **counters
        )
        .unpivot([*CONTAINER_KEYS, *EVENT_ORDER], list(counters), "direction", "bytes")
        .dropna(subset="bytes")
        .withColumn("counter_name", concat("direction", lit(".bytes")))
    )
    return (
        compute_counter_increases(
            deduplicate_events(readings, *series_keys, "bytes"),
            series_keys,
            EVENT_ORDER,
            ["bytes"],
        )
        .groupBy(*series_keys, window_start("window_start", 3600).alias("hour_start"))
        .agg(
            F.sum("bytes.increase").alias("bytes_moved"),
            F.sum("bytes.restarts").alias("restarts"),
        )
    )


def find_unhealthy_episodes(events: DataFrame) -> DataFrame:
    """Find runs of consecutive 'unhealthy' checks per container. Time gaps do not end a run."""
    status_runs = Runs(
        CONTAINER_KEYS,
        EVENT_ORDER,
        lambda previous, current: previous["status"] == current["status"],
    )
    return (
        status_runs.find(extract_health_checks(events))
        .where("first.status = 'unhealthy'")
        .selectExpr(
            *CONTAINER_KEYS,
            "first.event_id AS first_event_id",
            "first.event_ts AS started_at",
            "last.event_ts AS last_failed_at",
            "length AS failed_checks",
            "next_time AS ended_at",
        )
    )


def join_errors_with_cpu(events: DataFrame, max_age_seconds: int) -> DataFrame:
    """As-of join each error log to the latest CPU reading at most `max_age_seconds` before it."""
    readings = extract_cpu_readings(events).withColumnsRenamed(
        {"event_ts": "cpu_ts", "event_id": "cpu_id"}
    )
    return asof_join(
        extract_error_logs(events),
        readings,
        CONTAINER_KEYS,
        "event_ts",
        ["cpu_ts", "cpu_id"],
        max_age_seconds,
    ).select("event_id", *CONTAINER_KEYS, "event_ts", "cpu_ts", "cpu_pct")


def container_resource_rollup(
    spark: SparkSession, data_dir: str, window_seconds: int = 300
) -> DataFrame:
    """Report CPU and memory usage per container and window (five minutes by default)."""
    return aggregate_resource_usage(
        load(spark, data_dir, "beat_events"), window_seconds
    )


def container_memory_outlook(
    spark: SparkSession, data_dir: str, window_seconds: int = 900
) -> DataFrame:
    """Report each container's memory utilization and projected time to reach its limit."""
    return forecast_memory_usage(load(spark, data_dir, "beat_events"), window_seconds)


def host_container_counts(
    spark: SparkSession, data_dir: str, window_seconds: int = 300
) -> DataFrame:
    """Report container counts and decreases in the running count per host and window."""
    return aggregate_container_counts(
        load(spark, data_dir, "beat_events"), window_seconds
    )


def container_io_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report network and disk I/O bytes per container and hour, accounting for counter resets."""
    return aggregate_hourly_io(load(spark, data_dir, "beat_events"))


def container_health_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each period in which a container failed its health checks, and when it ended."""
    return find_unhealthy_episodes(load(spark, data_dir, "beat_events"))


def error_logs_with_cpu(
    spark: SparkSession, data_dir: str, max_age_seconds: int = 60
) -> DataFrame:
    """Report every error log line with its container's CPU usage at the time."""
    return join_errors_with_cpu(load(spark, data_dir, "beat_events"), max_age_seconds)
