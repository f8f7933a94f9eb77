"""Typed views of agent events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tripstrata.functions.documents import number_at, text_at, with_json_fields
from tripstrata.schemas import CONTAINER_KEYS

EVENT_ORDER = ("event_ts", "event_id")
CPU = "docker.cpu"
HEALTH = "docker.healthcheck"
LOGS = "container.log"


def read_payloads(events: DataFrame, *datasets: str, **fields: Column) -> DataFrame:
    """Filter events to `datasets` and add the given payload fields as columns."""
    return with_json_fields(
        events.where(col("dataset").isin(*datasets)), "payload", **fields
    )


def filter_container_events(events: DataFrame) -> DataFrame:
    """Keep events that have a container name and add it as `container_name`."""
    name = col("container.name")
    return events.where(name.isNotNull()).withColumn("container_name", name)


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` plus event time and ID, dropping duplicates from at-least-once delivery."""
    return events.select(*columns, *EVENT_ORDER).distinct()


def extract_container_values(
    events: DataFrame, dataset: str, column_name: str, value: Column
) -> DataFrame:
    """Return one row per container event in `dataset` whose payload has a non-null `value`."""
    parsed_events = read_payloads(
        filter_container_events(events), dataset, **{column_name: value}
    )
    return deduplicate_events(
        parsed_events.dropna(subset=column_name), *CONTAINER_KEYS, column_name
    )


def extract_cpu_readings(events: DataFrame) -> DataFrame:
    """Extract container CPU usage as `cpu_pct`, where 1 means one full core."""
    return extract_container_values(events, CPU, "cpu_pct", number_at("total.pct"))


def extract_health_checks(events: DataFrame) -> DataFrame:
    return extract_container_values(events, HEALTH, "status", text_at("status"))


def is_error_level() -> Column:
    return text_at("level").rlike(r"(?i)\Aerror\z")


def extract_error_logs(events: DataFrame) -> DataFrame:
    """Return container log lines whose level is 'error' (case-insensitive)."""
    return extract_container_values(
        events, LOGS, "error", when(is_error_level(), True)
    ).drop("error")
