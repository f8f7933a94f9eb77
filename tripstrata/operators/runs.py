"""Run detection (gaps and islands) and interval merging for time series of any length."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    greatest,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tripstrata.functions.times import seconds, window_start

SLICE_SECONDS = 300

AdjacentRowsFn = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Runs:
    """Finds maximal runs in a series where every pair of adjacent events satisfies `continues`.

    `order_by` must start with the timestamp column and order each series without ties. `continues`
    and the functions in `sums` and `maxima` take the previous and current events as structs.
    """

    keys: Sequence[str]
    order_by: Sequence[str]
    continues: AdjacentRowsFn
    sums: Mapping[str, AdjacentRowsFn] = field(default_factory=dict)
    maxima: Mapping[str, AdjacentRowsFn] = field(default_factory=dict)
    nth: int = 1

    def find(self, events: DataFrame) -> DataFrame:
        """Return one row per run with its `length`, `first` and `last` events, sums and maxima.

        `nth_time` is the timestamp of the run's n-th event, and `next_time` is the timestamp of the
        first event after the run.

        Events are sorted only within time slices, producing run fragments. Only the first and last
        fragments of each slice are then considered for merging across the slices of a series.
        """
        return self._joined(self._fragments(events))

    def _fragments(self, events: DataFrame) -> DataFrame:
        time = col(self.order_by[0])
        position = col("_place")
        previous = col("_previous")
        value_cols = (
            name for name in events.columns if name not in (*self.keys, *self.order_by)
        )
        event = struct(*self.order_by, *value_cols)
        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order_by)
        window_cols = {
            "_place": row_number().over(slice_window),
            "_previous": lag(event).over(slice_window),
            "next_time": lead(time).over(slice_window),
        }
        first_times = [
            F.max(when(position == col("_run") + i, time)) for i in range(self.nth)
        ]

        def apply_in_slice(fn: AdjacentRowsFn) -> Column:
            return when(position > 1, fn(previous, event))

        return (
            events.withColumn("_slice", window_start(time, SLICE_SECONDS))
            .withColumns(window_cols)
            .withColumn("_run", self._run_start(event, slice_window))
            .groupBy(*self.keys, "_slice", "_run")
            .agg(
                (col("_run") == 1).alias("_opens_slice"),
                count("*").alias("length"),
                F.min(event).alias("first"),
                F.max(event).alias("last"),
                array(first_times).alias("_first_times"),
                max_by("next_time", position).alias("next_time"),
                *(
                    F.sum(apply_in_slice(fn)).alias(name)
                    for name, fn in self.sums.items()
                ),
                *(
                    F.max(apply_in_slice(fn)).alias(name)
                    for name, fn in self.maxima.items()
                ),
            )
        )

    def _joined(self, fragments: DataFrame) -> DataFrame:
        first = col("first")
        position = col("_place")
        starts_slice = col("_opens_slice")
        # Interior fragments are already complete runs, so they stay partitioned by slice.
        merge_key = when(~starts_slice & col("next_time").isNotNull(), col("_slice"))
        merge_window = Window.partitionBy(*self.keys, "_lane").orderBy(first)
        window_cols = {
            "_place": F.sum("length").over(merge_window) - col("length"),
            "_previous": when(starts_slice, lag("last").over(merge_window)),
            "next_time": coalesce(
                "next_time", lead(first[self.order_by[0]]).over(merge_window)
            ),
        }
        nth_time = get(
            "_first_times", (col("_run") + self.nth - 1 - position).try_cast("int")
        )

        def apply_at_boundary(fn: AdjacentRowsFn) -> Column:
            return when(starts_slice, fn(col("_previous"), first))

        return (
            fragments.withColumn("_lane", merge_key)
            .withColumns(window_cols)
            .withColumn("_run", self._run_start(first, merge_window))
            .groupBy(*self.keys, "_lane", "_run")
            .agg(
                F.sum("length").alias("length"),
                F.min(first).alias("first"),
                F.max("last").alias("last"),
                F.max(nth_time).alias("nth_time"),
                max_by("next_time", position).alias("next_time"),
                *(
                    F.sum(zeroifnull(name) + zeroifnull(apply_at_boundary(fn))).alias(
                        name
                    )
                    for name, fn in self.sums.items()
                ),
                *(
                    F.max(greatest(name, apply_at_boundary(fn))).alias(name)
                    for name, fn in self.maxima.items()
                ),
            )
            .drop("_lane", "_run")
        )

    def _run_start(self, current: Column, window_spec: WindowSpec) -> Column:
        """Return the start position (`_place`) of the run containing `current`, used as its id."""
        previous = col("_previous")
        continues_run = previous.isNotNull() & self.continues(previous, current)
        running_window = window_spec.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.max(when(continues_run, None).otherwise(col("_place"))).over(
            running_window
        )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_seconds: float,
    *agg_exprs: Column,
) -> DataFrame:
    """Merge intervals within each group that overlap or are at most `gap_seconds` apart.

    `agg_exprs` are evaluated over the input rows of each merged interval.
    """
    group_window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    max_prev_end = F.max(end_col).over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = max_prev_end.isNull() | (
        col(start_col) > max_prev_end + seconds(gap_seconds)
    )
    return (
        intervals.withColumn("_own_start", when(is_new_interval, col(start_col)))
        .withColumn(start_col, F.max("_own_start").over(group_window))
        .groupBy(*keys, start_col)
        .agg(F.max(end_col).alias(end_col), *agg_exprs)
    )
