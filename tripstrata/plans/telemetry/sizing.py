"""Container resource usage per batch run, for sizing workers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, try_divide

from tripstrata.functions.times import epoch_micros
from tripstrata.operators.spans import MIN_TIME_MICROS, join_range_blocks
from tripstrata.plans.telemetry.containers import extract_resource_readings
from tripstrata.plans.telemetry.logs import extract_job_runs
from tripstrata.schemas import CONTAINER_KEYS
from tripstrata.sources.datasets import load
from tripstrata.sources.scratch import materialize

RUN_COLUMNS = (
    "run_id",
    "job_name",
    "outcome",
    *CONTAINER_KEYS,
    "started_at",
    "ended_at",
)


def compute_run_resource_usage(events: DataFrame) -> DataFrame:
    """Aggregate container readings during each ended run and count overlapping runs.

    To avoid a pairwise self-join, overlaps are counted like readings: the runs in the same
    container that started by this run's end, minus those that ended before its start, minus
    the run itself.
    """
    job_runs = extract_job_runs(events).select("*", "container.*").select(*RUN_COLUMNS)
    ended_runs = job_runs.dropna(subset=["container_name", "started_at", "ended_at"])
    bounds_micros = {
        "began": epoch_micros("started_at"),
        "ended": epoch_micros("ended_at"),
    }
    runs = materialize(ended_runs.withColumns(bounds_micros)).rows
    intervals = runs.selectExpr(
        "run_id",
        *CONTAINER_KEYS,
        f"""stack(3, 'reading', began, ended, 'start', {MIN_TIME_MICROS}L, ended,
                     'end', {MIN_TIME_MICROS}L, began - 1) AS (kind, start, end)""",
    )
    readings = extract_resource_readings(events).withColumns(
        {"kind": lit("reading"), "time": epoch_micros("event_ts")}
    )
    run_deltas_expr = (
        "stack(2, 'start', began, 1, 'end', ended, -1) AS (kind, time, running)"
    )
    block_aggregates = join_range_blocks(
        intervals,
        readings.unionByName(
            runs.selectExpr(*CONTAINER_KEYS, run_deltas_expr), allowMissingColumns=True
        ),
        [*CONTAINER_KEYS, "kind"],
        count("cpu").alias("n_cpu"),
        F.sum("cpu").alias("cpu"),
        F.max("cpu").alias("max_cpu"),
        count("memory").alias("n_memory"),
        F.max("memory").alias("max_memory"),
        F.sum("running").alias("running"),
    )
    usage = block_aggregates.groupBy("run_id").agg(
        F.sum("n_cpu").alias("cpu_readings"),
        try_divide(F.sum("cpu"), F.sum("n_cpu")).alias("avg_cpu"),
        F.max("max_cpu").alias("max_cpu"),
        F.sum("n_memory").alias("memory_readings"),
        F.max("max_memory").alias("max_memory_bytes"),
        (F.sum("running") - 1).alias("overlapping_runs"),
    )
    return runs.select(*RUN_COLUMNS).join(usage, "run_id")


def etl_run_resource_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report container CPU and memory usage and the number of overlapping runs per batch run."""
    return compute_run_resource_usage(load(spark, data_dir, "beat_events"))
