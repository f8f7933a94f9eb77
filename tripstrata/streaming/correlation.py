"""Correlate failed health checks with preceding error logs from the same container."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tripstrata.functions.documents import text_at
from tripstrata.operators.temporal import join_preceding
from tripstrata.plans.telemetry.events import (
    EVENT_ORDER,
    HEALTH,
    LOGS,
    is_error_level,
    filter_container_events,
    read_payloads,
)
from tripstrata.schemas import CONTAINER_KEYS
from tripstrata.sources.scratch import materialize
from tripstrata.sources.versions import Mark
from tripstrata.sources.warehouse import Warehouse
from tripstrata.streaming.delivery import each_batch, replay
from tripstrata.streaming.memory import (
    DAY_PARTITION_COLUMNS,
    get_daily_time_ranges,
    read_events_in_ranges,
    explode_ranges_by_day,
    with_day,
)

CORRELATIONS_TABLE = "errors_near_unhealthy"


def match_errors_to_checks(
    events: DataFrame, warehouse: Warehouse, max_lead_seconds: int = 30
) -> DataStreamWriter:
    """Append each (failed check, error) pair exactly once, as soon as both events have arrived."""
    state_table = warehouse.table("failure_signals", DAY_PARTITION_COLUMNS)
    correlations_table = warehouse.table(CORRELATIONS_TABLE)

    def process_batch(batch_df: DataFrame, mark: Mark) -> None:
        with ExitStack() as stack:
            incoming = stack.enter_context(materialize(batch_df))
            candidates_df = incoming.rows.withColumn("is_new", lit(True))
            if state_table.exists():
                ranges_df = get_daily_time_ranges(
                    incoming.rows, "event_ts", "event_ts", max_lead_seconds
                )
                stored_df = read_events_in_ranges(
                    state_table, stack.enter_context(explode_ranges_by_day(ranges_df))
                )
                candidates_df = candidates_df.union(
                    stored_df.select(*batch_df.columns, lit(False))
                )
            deduplicated_df = candidates_df.groupBy(*batch_df.columns).agg(
                bool_and("is_new").alias("is_new")
            )
            signals = stack.enter_context(materialize(deduplicated_df))
            # Write the state table last so that a retried batch still treats its signals as new.
            correlations_table.append(
                _find_new_pairs(signals.rows, max_lead_seconds), mark
            )
            state_table.append(incoming.rows, mark)

    return each_batch(with_day(_extract_failure_signals(events)), process_batch)


def stream_errors_near_unhealthy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event stream and return all pairs of failed health checks and preceding errors."""
    return (
        replay(spark, data_dir, "beat_events", match_errors_to_checks)
        .table(CORRELATIONS_TABLE)
        .read()
    )


def _extract_failure_signals(events: DataFrame) -> DataFrame:
    is_check = col("dataset") == HEALTH
    is_failure = when(is_check, text_at("status") == "unhealthy").otherwise(
        is_error_level()
    )
    signals_df = read_payloads(
        filter_container_events(events), HEALTH, LOGS, failed=is_failure
    ).where("failed")
    return signals_df.select(*CONTAINER_KEYS, *EVENT_ORDER, is_check.alias("is_check"))


def _find_new_pairs(signals_df: DataFrame, max_lead_seconds: int) -> DataFrame:
    checks_df, errors_df = (
        signals_df.where(condition).selectExpr(
            *CONTAINER_KEYS,
            f"event_id AS {prefix}_event_id",
            f"event_ts AS {prefix}_ts",
            f"is_new AS {prefix}_is_new",
        )
        for prefix, condition in (("check", "is_check"), ("error", "NOT is_check"))
    )
    return (
        join_preceding(
            checks_df,
            errors_df,
            CONTAINER_KEYS,
            "check_ts",
            "error_ts",
            max_lead_seconds,
        )
        .where("check_is_new OR error_is_new")
        .select(
            "check_event_id", "error_event_id", *CONTAINER_KEYS, "check_ts", "error_ts"
        )
    )
