"""Alerts on containers whose CPU usage stays high for several consecutive readings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from tripstrata.functions.times import seconds
from tripstrata.operators.runs import Runs
from tripstrata.plans.telemetry.events import (
    CPU,
    EVENT_ORDER,
    extract_cpu_readings,
    filter_container_events,
)
from tripstrata.schemas import CONTAINER_KEYS
from tripstrata.sources.merge import upsert_and_delete
from tripstrata.sources.scratch import materialize
from tripstrata.sources.table import Table
from tripstrata.sources.versions import Mark
from tripstrata.sources.warehouse import Warehouse
from tripstrata.streaming.delivery import each_batch, replay
from tripstrata.streaming.memory import (
    DAY_PARTITION_COLUMNS,
    INTERVAL_DAY_COLUMNS,
    get_daily_time_ranges,
    read_events_in_ranges,
    explode_ranges_by_day,
    filter_overlapping_intervals,
    read_overlapping_intervals,
    with_day,
    with_interval_days,
)

CPU_ALERTS_TABLE = "cpu_alerts"
INTERVAL_COLUMNS = ("started_at", "last_high_at")


@dataclass(frozen=True)
class CpuAlertRule:
    """Fire after `n_readings` consecutive readings above `threshold`, at most `gap_seconds` apart."""

    threshold: float = 0.9
    n_readings: int = 3
    gap_seconds: int = 30

    def alerts(self, readings_df: DataFrame) -> DataFrame:
        """Return one alert per run of consecutive high readings that triggers the rule."""
        runs_df = Runs(
            CONTAINER_KEYS,
            EVENT_ORDER,
            self._continues,
            maxima={"peak_cpu": lambda _, current: current["cpu_pct"]},
            nth=self.n_readings,
        ).find(readings_df.select(*CONTAINER_KEYS, *EVENT_ORDER, "cpu_pct").distinct())
        is_triggered = (col("peak_cpu") > self.threshold) & col("nth_time").isNotNull()
        return runs_df.where(is_triggered).selectExpr(
            *CONTAINER_KEYS,
            "first.event_id AS first_event_id",
            "first.event_ts AS started_at",
            "nth_time AS fired_at",
            "last.event_ts AS last_high_at",
            "length AS n_readings",
            "peak_cpu",
        )

    def _continues(self, previous: Column, current: Column) -> Column:
        was_high, is_high = (
            event["cpu_pct"] > self.threshold for event in (previous, current)
        )
        within_gap = current["event_ts"] <= previous["event_ts"] + seconds(
            self.gap_seconds
        )
        return when(is_high, was_high & within_gap).otherwise(~was_high)


DEFAULT_RULE = CpuAlertRule()


def maintain_cpu_alerts(
    events: DataFrame, warehouse: Warehouse, rule: CpuAlertRule = DEFAULT_RULE
) -> DataStreamWriter:
    """Incrementally update the alerts table. A late reading can extend, merge or split runs."""
    readings_table, alerts_table = (
        warehouse.table(name, DAY_PARTITION_COLUMNS)
        for name in ("cpu_readings", CPU_ALERTS_TABLE)
    )

    def process_batch(batch_df: DataFrame, mark: Mark) -> None:
        readings_table.append(with_day(extract_cpu_readings(batch_df)), mark)
        if alerts_table.exists():
            _recompute_alerts(
                alerts_table,
                readings_table,
                filter_container_events(batch_df),
                rule,
                mark,
            )
        else:
            alerts_table.append(
                with_interval_days(
                    rule.alerts(readings_table.read()), *INTERVAL_COLUMNS
                ),
                mark,
            )

    return each_batch(events.where(col("dataset") == CPU), process_batch)


def stream_cpu_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert whenever a container's CPU stays high, and return the final alerts."""
    alerts_table = replay(spark, data_dir, "beat_events", maintain_cpu_alerts).table(
        CPU_ALERTS_TABLE
    )
    return alerts_table.read().drop(*INTERVAL_DAY_COLUMNS)


def _recompute_alerts(
    alerts_table: Table,
    readings_table: Table,
    events: DataFrame,
    rule: CpuAlertRule,
    mark: Mark,
) -> None:
    """Recompute the alerts within `rule.gap_seconds` of the time ranges covered by `events`.

    An affected run consists of readings in those ranges, adjacent stored alerts, and runs that were
    too short to trigger an alert, which fall within a bounded margin. Other runs in the scanned
    readings may be truncated at the scan boundaries, so they are ignored.
    """
    gap = rule.gap_seconds
    time_columns = ("event_ts", "event_ts")
    with (
        explode_ranges_by_day(
            get_daily_time_ranges(events, *time_columns, gap)
        ) as affected_ranges,
        materialize(
            read_overlapping_intervals(alerts_table, affected_ranges, *INTERVAL_COLUMNS)
        ) as stale_alerts,
    ):
        padded_ranges_df = get_daily_time_ranges(
            events, *time_columns, rule.n_readings * gap
        )
        with explode_ranges_by_day(
            padded_ranges_df.union(
                get_daily_time_ranges(stale_alerts.rows, *INTERVAL_COLUMNS, gap)
            )
        ) as scan_ranges:
            recomputed_df = filter_overlapping_intervals(
                rule.alerts(read_events_in_ranges(readings_table, scan_ranges)),
                affected_ranges,
                *INTERVAL_COLUMNS,
            )
            upsert_and_delete(
                alerts_table,
                stale_alerts.rows.select("first_event_id", "day"),
                recomputed_df,
                mark,
            )
