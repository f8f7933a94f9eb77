"""Time-range lookups on streaming state stored in tables partitioned by day.

Only the days and containers affected by a micro-batch are read, so a very late event costs no more
to process than an on-time one.
"""

from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    date_from_unix_date,
    explode,
    sequence,
    transform,
    unix_date,
)

from tripstrata.functions.times import date_of, is_in_dates, seconds
from tripstrata.operators.joins import join_lookup
from tripstrata.schemas import CONTAINER_KEYS
from tripstrata.sources.scratch import Materialized, materialize
from tripstrata.sources.table import Table

DAY_PARTITION_COLUMNS = ("day",)
INTERVAL_DAY_COLUMNS = ("day", "last_day")


def with_day(df: DataFrame, timestamp_col: str = "event_ts") -> DataFrame:
    return df.withColumn("day", date_of(timestamp_col))


def with_interval_days(
    intervals_df: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    return intervals_df.withColumns(
        dict(zip(INTERVAL_DAY_COLUMNS, (date_of(start_col), date_of(end_col))))
    )


def get_daily_time_ranges(
    df: DataFrame, start_col: str, end_col: str, margin_seconds: int
) -> DataFrame:
    """Return the `since` and `until` bounds per container and day, padded by `margin_seconds`."""
    margin = seconds(margin_seconds)
    bounds = (F.min(start_col) - margin).alias("since"), (
        F.max(end_col) + margin
    ).alias("until")
    return (
        with_day(df, start_col).groupBy(*CONTAINER_KEYS, "day").agg(*bounds).drop("day")
    )


def explode_ranges_by_day(ranges_df: DataFrame) -> Materialized:
    """Explode each time range into one row per `day` it spans and materialize the result."""
    return materialize(
        _explode_by_day(ranges_df, "since", "until"), days=collect_set("day")
    )


def read_events_in_ranges(table: Table, time_ranges: Materialized) -> DataFrame:
    """Join each stored event to every time range that contains it for the same container."""
    pruned_df = table.read().where(is_in_dates("day", time_ranges.metrics["days"]))
    joined_df = join_lookup(pruned_df, time_ranges, [*CONTAINER_KEYS, "day"])
    return joined_df.where("event_ts BETWEEN since AND until")


def read_overlapping_intervals(
    table: Table, time_ranges: Materialized, start_col: str, end_col: str
) -> DataFrame:
    """Read the stored intervals that overlap a time range for the same container.

    Intervals are partitioned by their start `day`. Files in earlier partitions are skipped using
    `last_day` statistics, unless they contain an interval that extends into a requested day.
    """
    stored_df = table.read()
    candidates_df = stored_df.limit(0)
    indexed_days = enumerate(sorted(time_ranges.metrics["days"]))
    for _, consecutive_days in groupby(
        indexed_days, lambda entry: entry[1].toordinal() - entry[0]
    ):
        days = [day for _, day in consecutive_days]
        overlap_condition = f"day <= DATE '{days[-1]}' AND last_day >= DATE '{days[0]}'"
        candidates_df = candidates_df.union(stored_df.where(overlap_condition))
    return filter_overlapping_intervals(
        candidates_df.drop(*INTERVAL_DAY_COLUMNS), time_ranges, start_col, end_col
    )


def filter_overlapping_intervals(
    intervals_df: DataFrame, time_ranges: Materialized, start_col: str, end_col: str
) -> DataFrame:
    """Keep intervals that overlap a time range for the same container, and add day columns."""
    joined_df = join_lookup(
        _explode_by_day(intervals_df, start_col, end_col),
        time_ranges,
        [*CONTAINER_KEYS, "day"],
    )
    overlapping_df = joined_df.where(
        f"{start_col} <= until AND since <= {end_col}"
    ).select(intervals_df.columns)
    return with_interval_days(overlapping_df.distinct(), start_col, end_col)


def _explode_by_day(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    epoch_days = sequence(unix_date(date_of(start_col)), unix_date(date_of(end_col)))
    return df.withColumn("day", explode(transform(epoch_days, date_from_unix_date)))
