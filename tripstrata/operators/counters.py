"""Windowed increases of cumulative counters that reset to zero on restart."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tripstrata.functions.times import seconds_between, window_start


def compute_counter_increases(
    readings: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    counters: Sequence[str],
    window_seconds: int = 300,
) -> DataFrame:
    """Sum the deltas between consecutive readings per series and tumbling window.

    `order_by` must start with the timestamp column and order each series without ties. A delta is
    assigned to the window of its later reading. If the value decreased (a counter reset), the later
    value is used as the increase. Windows without a delta are omitted. The result contains the
    keys, `window_start`, the `seconds` spanned by the deltas, a struct of `increase` and `restarts`
    per counter, and `any_restarts`, the number of readings at which any counter reset.

    Readings are sorted only within their window. Deltas across window boundaries are added from
    each window's first and last readings, so no task ever holds an entire series.
    """
    time_col = order_by[0]
    window_spec = Window.partitionBy(*keys, "window_start").orderBy(*order_by)
    lagged = readings.withColumn(
        "window_start", window_start(time_col, window_seconds)
    ).withColumns(
        {
            "_first": lag(lit(False), 1, True).over(window_spec),
            "_last": lead(lit(False), 1, True).over(window_spec),
            **{f"_before_{name}": lag(name).over(window_spec) for name in counters},
        }
    )
    window_stats = lagged.groupBy(*keys, "window_start").agg(
        count("*").alias("_readings"),
        F.min(time_col).alias("_first_time"),
        F.max(time_col).alias("_last_time"),
        F.sum(_any_reset_flag(counters, lambda c: (col(f"_before_{c}"), col(c)))).alias(
            "_any"
        ),
        *(agg_expr for name in counters for agg_expr in _window_measures(name)),
    )

    series_window = Window.partitionBy(*keys).orderBy("window_start")

    def get_boundary_values(name: str) -> tuple[Column, Column]:
        return lag(f"_last_{name}").over(series_window), col(f"_first_{name}")

    def build_totals(name: str) -> Column:
        previous, first = get_boundary_values(name)
        return struct(
            (col(f"_increase_{name}") + _increase(previous, first)).alias("increase"),
            (col(f"_restarts_{name}") + _reset_flag(previous, first)).alias("restarts"),
        ).alias(name)

    prev_time = lag("_last_time").over(series_window)
    return (
        window_stats.select(
            *keys,
            "window_start",
            seconds_between(coalesce(prev_time, "_first_time"), "_last_time").alias(
                "seconds"
            ),
            *map(build_totals, counters),
            (col("_any") + _any_reset_flag(counters, get_boundary_values)).alias(
                "any_restarts"
            ),
            (prev_time.isNotNull() | (col("_readings") > 1)).alias("_has_step"),
        )
        .where("_has_step")
        .drop("_has_step")
    )


def _window_measures(name: str) -> list[Column]:
    previous = col(f"_before_{name}")
    value = col(name)
    return [
        F.max(when(col("_first"), value)).alias(f"_first_{name}"),
        F.max(when(col("_last"), value)).alias(f"_last_{name}"),
        F.sum(_increase(previous, value)).alias(f"_increase_{name}"),
        F.sum(_reset_flag(previous, value)).alias(f"_restarts_{name}"),
    ]


def _increase(previous: Column, value: Column) -> Column:
    return (
        when(value < previous, value)
        .when(value >= previous, value - previous)
        .otherwise(0)
    )


def _reset_flag(previous: Column, value: Column) -> Column:
    return when(value < previous, 1).otherwise(0)


def _any_reset_flag(
    counters: Sequence[str], get_values: Callable[[str], tuple[Column, Column]]
) -> Column:
    return greatest(lit(0), *(_reset_flag(*get_values(name)) for name in counters))
