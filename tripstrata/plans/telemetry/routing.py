"""Event tagging and index routing for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_like,
    when,
)

from tripstrata.functions.text import matches_wildcard
from tripstrata.functions.times import timestamp_ntz_literal, date_of
from tripstrata.sources.datasets import load


def tag_events(
    events: DataFrame, field: Column | str, pattern: str, tag: str
) -> DataFrame:
    """Append `tag` to the `tags` of events whose `field` contains a match for the regex `pattern`.

    All other events, including those where the field is null, are unchanged.
    """
    updated_tags = array_append(coalesce("tags", array()), tag)
    is_match = regexp_like(field, lit(pattern))
    return events.withColumn(
        "tags", when(is_match, updated_tags).otherwise(col("tags"))
    )


def with_index_name(events: DataFrame) -> DataFrame:
    """Add `index_name` as `<agent>-<version>`, using 'unknown' for a missing part."""
    parts = (
        coalesce(part, lit("unknown")) for part in ("metadata.beat", "metadata.version")
    )
    return events.withColumn("index_name", concat_ws("-", *parts))


def select_events(events: DataFrame, pattern: str, start: str, end: str) -> DataFrame:
    """Return events in [`start`, `end`) whose `index_name` matches the wildcard `pattern`.

    If the table is partitioned by `day`, partitions outside the range are pruned.
    """
    in_range = (col("event_ts") >= timestamp_ntz_literal(start)) & (
        col("event_ts") < timestamp_ntz_literal(end)
    )
    if "day" in events.columns:
        in_range &= col("day").between(
            date_of(timestamp_ntz_literal(start)), date_of(timestamp_ntz_literal(end))
        )
    return events.where(matches_wildcard(col("index_name"), pattern) & in_range)


def telemetry_select_range(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "metricbeat-*",
    start: str = "2024-03-14 23:00:00",
    end: str = "2024-03-15 00:00:00",
) -> DataFrame:
    """Return events from all matching indices within a time range, for dashboard queries."""
    indexed_events = with_index_name(load(spark, data_dir, "beat_events"))
    return select_events(indexed_events, pattern, start, end).select(
        "event_id", "event_ts", "index_name", "host_name", "dataset", "payload"
    )
