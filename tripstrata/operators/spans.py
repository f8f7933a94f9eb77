"""Range aggregation over time intervals of any length, without a full interval-to-point join."""

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, explode

from tripstrata.operators.joins import join_lookup

# Block widths in microseconds: 1 microsecond, 1 minute, 1 hour, 1 day, 32 days and all time.
BLOCK_MICROS = (1, 60 * 10**6, 3600 * 10**6, 86_400 * 10**6, 32 * 86_400 * 10**6, 2**62)
# Lower bound on any valid timestamp, in microseconds since the Unix epoch.
MIN_TIME_MICROS = -(2**60)


def join_range_blocks(
    spans: DataFrame, points: DataFrame, keys: Sequence[str], *partial_aggs: Column
) -> DataFrame:
    """Join each span, by key, to pre-aggregated time blocks that exactly cover its points.

    Spans have inclusive `start` and `end` columns and points have a `time` column, all in
    microseconds. `partial_aggs` are computed per timestamp, minute, hour and so on. Each span uses
    the largest blocks it contains, so it only joins to blocks near its boundaries: at most a few
    hundred rows, plus the distinct timestamps in its first and last minute. Spans with no points
    are dropped.
    """
    levels = list(enumerate(pairwise(BLOCK_MICROS)))

    def block_id(time_col: str, width: int) -> str:
        return f"({time_col} - {MIN_TIME_MICROS}L) DIV {width}"

    def stack_expr(aliases: str, values: Iterable[str]) -> str:
        return f"stack({len(levels)}, {', '.join(values)}) AS ({aliases})"

    point_blocks = (
        f"{n}, {block_id('time', parent)}, {block_id('time', child)}"
        for n, (child, parent) in levels
    )
    block_aggs = (
        points.selectExpr("*", stack_expr("_level, _parent, _block", point_blocks))
        .groupBy(*keys, "_level", "_parent", "_block")
        .agg(*partial_aggs)
    )
    span_blocks = (
        f"{n}, array({block_id('start', parent)}, {block_id('end', parent)}), "
        f"{block_id('start', child)} + {min(n, 1)}, {block_id('end', child)} - {min(n, 1)}"
        for n, (child, parent) in levels
    )
    block_ranges = (
        spans.selectExpr(
            "*", stack_expr("_level, _parents, _first, _last", span_blocks)
        )
        .where("_first <= _last")
        .withColumn("_parent", explode(array_distinct("_parents")))
    )
    joined = join_lookup(block_ranges, block_aggs, [*keys, "_level", "_parent"])
    temp_columns = ("_level", "_parents", "_parent", "_block", "_first", "_last")
    return joined.where("_block BETWEEN _first AND _last").drop(*temp_columns)
