"""Sessionize the stream of container status reports into uptime sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, session_window
from pyspark.sql.streaming import DataStreamWriter

from tripstrata.functions.times import window_start
from tripstrata.operators.runs import SLICE_SECONDS, merge_intervals
from tripstrata.plans.telemetry.events import EVENT_ORDER, filter_container_events
from tripstrata.schemas import CONTAINER_KEYS
from tripstrata.sources.merge import upsert_and_delete, find_new_rows
from tripstrata.sources.scratch import materialize
from tripstrata.sources.table import Table
from tripstrata.sources.versions import Mark
from tripstrata.sources.warehouse import Warehouse
from tripstrata.streaming.delivery import each_batch, replay
from tripstrata.streaming.memory import (
    DAY_PARTITION_COLUMNS,
    INTERVAL_DAY_COLUMNS,
    get_daily_time_ranges,
    explode_ranges_by_day,
    read_overlapping_intervals,
    with_day,
    with_interval_days,
)

SESSIONS_TABLE = "container_sessions"
INTERVAL_COLUMNS = ("started_at", "last_seen_at")


def maintain_sessions(
    events: DataFrame, warehouse: Warehouse, gap_seconds: int = 30
) -> DataStreamWriter:
    """Update sessions incrementally, starting a new one after a gap longer than `gap_seconds`.

    A late report can merge two sessions. Processed reports are tracked in a state table so that
    duplicates are counted only once.
    """
    state_table, sessions_table = (
        warehouse.table(name, DAY_PARTITION_COLUMNS)
        for name in ("counted_reports", SESSIONS_TABLE)
    )

    def process_batch(batch_df: DataFrame, mark: Mark) -> None:
        # Write the state table last so that a retried batch still treats its reports as new.
        with materialize(
            _build_partial_sessions(find_new_rows(state_table, batch_df), gap_seconds)
        ) as partial_sessions:
            _merge_sessions(sessions_table, partial_sessions.rows, gap_seconds, mark)
        state_table.append(batch_df, mark)

    reports_df = filter_container_events(
        events.where(col("dataset") == "docker.container")
    )
    return each_batch(
        with_day(reports_df.select(*CONTAINER_KEYS, *EVENT_ORDER)), process_batch
    )


def stream_container_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the container status reports and return the final uptime sessions."""
    sessions_table = replay(spark, data_dir, "beat_events", maintain_sessions).table(
        SESSIONS_TABLE
    )
    return sessions_table.read().drop(*INTERVAL_DAY_COLUMNS)


def _merge_sessions(
    sessions_table: Table, partial_sessions_df: DataFrame, gap_seconds: int, mark: Mark
) -> None:
    """Merge partial sessions with stored ones within `gap_seconds`, leaving the rest unchanged."""
    with explode_ranges_by_day(
        get_daily_time_ranges(partial_sessions_df, *INTERVAL_COLUMNS, gap_seconds)
    ) as time_ranges:
        partial_sessions_df = with_interval_days(partial_sessions_df, *INTERVAL_COLUMNS)
        overlapping_df = (
            read_overlapping_intervals(sessions_table, time_ranges, *INTERVAL_COLUMNS)
            if sessions_table.exists()
            else partial_sessions_df.limit(0)
        )
        report_count = F.sum("n_reports").alias("n_reports")
        merged_df = merge_intervals(
            overlapping_df.unionByName(partial_sessions_df),
            CONTAINER_KEYS,
            *INTERVAL_COLUMNS,
            gap_seconds,
            report_count,
        )
        stale_keys_df = overlapping_df.select(*CONTAINER_KEYS, "started_at", "day")
        upsert_and_delete(
            sessions_table,
            stale_keys_df,
            with_interval_days(merged_df, *INTERVAL_COLUMNS),
            mark,
        )


def _build_partial_sessions(reports_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize within time slices to spread a high-volume container's reports across tasks."""
    return (
        reports_df.withColumn("slice", window_start("event_ts", SLICE_SECONDS))
        .groupBy(
            *CONTAINER_KEYS,
            "slice",
            session_window("event_ts", f"{gap_seconds} seconds"),
        )
        .agg(
            F.min("event_ts").alias("started_at"),
            F.max("event_ts").alias("last_seen_at"),
            count("*").alias("n_reports"),
        )
        .drop("slice", "session_window")
    )
