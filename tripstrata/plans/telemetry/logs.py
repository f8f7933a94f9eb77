"""Container log reports: volume, batch job runs, frequent messages and message templates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    lower,
    max_by,
    min_by,
    octet_length,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tripstrata.functions.documents import text_at
from tripstrata.functions.times import seconds_between, window_start
from tripstrata.operators.joins import join_lookup
from tripstrata.operators.parallel import with_merge_group
from tripstrata.operators.templates import learn_templates, mask_values
from tripstrata.plans.telemetry.events import (
    EVENT_ORDER,
    LOGS,
    deduplicate_events,
    read_payloads,
)
from tripstrata.schemas import CONTAINER_KEYS
from tripstrata.sources.datasets import load
from tripstrata.sources.scratch import materialize

# Maps a run's last logged phase to its outcome.
OUTCOMES = {"start": "open", "finish": "succeeded", "fail": "failed"}
# Maximum number of distinct messages tracked by a frequent-items sketch.
MAX_ITEMS_TRACKED = 3000


def aggregate_log_volume(events: DataFrame, window_seconds: int) -> DataFrame:
    """Count log lines and payload bytes per container, window and lowercased level.

    A missing or unparsable level becomes 'unknown'. Unnamed containers are grouped under null.
    """
    logs = deduplicate_events(
        read_payloads(
            events, LOGS, level=coalesce(lower(text_at("level")), lit("unknown"))
        ),
        "host_name",
        col("container.name").alias("container_name"),
        "level",
        zeroifnull(octet_length("payload")).alias("n_bytes"),
    )
    window = window_start("event_ts", window_seconds).alias("window_start")
    return logs.groupBy(*CONTAINER_KEYS, window, "level").agg(
        count("*").alias("n_logs"), F.sum("n_bytes").alias("n_bytes")
    )


def extract_job_runs(events: DataFrame) -> DataFrame:
    """Return one row per logged `run.id` across hosts, with the container where it first started.

    The last logged phase determines the outcome.
    """
    logs = read_payloads(
        events,
        LOGS,
        run_id=text_at("run.id"),
        job=text_at("run.job"),
        phase=text_at("run.phase"),
    ).where(col("run_id").isNotNull() & col("phase").isin(*OUTCOMES))
    sort_key = struct(*EVENT_ORDER)
    is_start = col("phase") == "start"
    last_phase = max_by("phase", sort_key)
    container = struct("host_name", col("container.name").alias("container_name"))
    return (
        deduplicate_events(logs, "run_id", "job", "phase", container.alias("container"))
        .groupBy("run_id")
        .agg(
            min_by("job", sort_key).alias("job_name"),
            count_if(is_start).alias("attempts"),
            F.min(when(is_start, col("event_ts"))).alias("started_at"),
            when(last_phase != "start", F.max("event_ts")).alias("ended_at"),
            last_phase.alias("outcome"),
            min_by("container", when(is_start, sort_key)).alias("container"),
        )
        .replace(OUTCOMES, subset="outcome")
        .withColumn("duration_seconds", seconds_between("started_at", "ended_at"))
    )


def find_frequent_messages(events: DataFrame, min_share: float) -> DataFrame:
    """Find messages estimated to make up at least `min_share` of log lines, duplicates included.

    Uses a fixed-size frequent-items sketch in a single pass. The count error is below 0.1% of
    the total line count, regardless of message cardinality.
    """
    logs = read_payloads(events, LOGS, message=text_at("message")).dropna(
        subset="message"
    )
    sketch_expr = f"approx_top_k_accumulate(message, {MAX_ITEMS_TRACKED})"
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_ITEMS_TRACKED}), {MAX_ITEMS_TRACKED})"
    return (
        with_merge_group(logs)
        .groupBy("dataset", "bundle")
        .agg(expr(sketch_expr).alias("sketch"), count("*").alias("n_logs"))
        .groupBy("dataset")
        .agg(expr(top_k_expr).alias("top"), F.sum("n_logs").alias("n_logs"))
        .select(inline("top").alias("message", "estimated_count"), "n_logs")
        .where(col("estimated_count") >= min_share * col("n_logs"))
    )


def count_by_template(events: DataFrame) -> DataFrame:
    """Count log lines per container and template, where `<*>` marks a variable part.

    Templates are learned across all containers, and `template_id` is a hash of the template text.
    Unnamed containers are grouped under null.
    """
    logs = read_payloads(events, LOGS, pattern=mask_values(text_at("message")))
    container_name = col("container.name").alias("container_name")
    pattern_counts = materialize(
        deduplicate_events(
            logs.dropna(subset="pattern"), "host_name", container_name, "pattern"
        )
        .groupBy(*CONTAINER_KEYS, "pattern")
        .agg(
            count("*").alias("n_logs"),
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
        )
    ).rows
    return (
        join_lookup(pattern_counts, learn_templates(pattern_counts), ["pattern"])
        .groupBy(*CONTAINER_KEYS, xxhash64("template").alias("template_id"), "template")
        .agg(
            F.sum("n_logs").alias("n_logs"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def log_volume_by_level(
    spark: SparkSession, data_dir: str, window_seconds: int = 60
) -> DataFrame:
    """Report log volume per container, level and window for a dashboard histogram."""
    return aggregate_log_volume(load(spark, data_dir, "beat_events"), window_seconds)


def etl_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the attempts, outcome and duration of each batch job run, derived from its logs."""
    return extract_job_runs(load(spark, data_dir, "beat_events")).drop("container")


def approx_frequent_log_messages(
    spark: SparkSession, data_dir: str, min_share: float = 0.0075
) -> DataFrame:
    """Report frequent messages: by default, all with at least 1% of lines and none below 0.5%."""
    return find_frequent_messages(load(spark, data_dir, "beat_events"), min_share)


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine templates from log messages and count their occurrences per container."""
    return count_by_template(load(spark, data_dir, "beat_events"))
