"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Among the sampling rates that meet each source's target word count, those closest in relative
entropy to a uniform rate of 1 are exponentially tilted: `min(exp(tilt * size), max_copies)`,
with one tilt per source. The tilts minimize a convex dual whose gradient is the excess word count
and whose Hessian is diagonal, because each document has one source. The dual is solved by Newton's
method, with one Spark aggregation per iteration. Rates are then rounded to integer copy counts.

Downsampling favours keeping short documents and upsampling favours repeating long ones, which
affects the fewest documents.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    expr,
    get,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tripstrata.llm.frames import constant_array
from tripstrata.llm.words import word_count
from tripstrata.session import get_shuffle_partitions
from tripstrata.sources.scratch import materialize

MAX_SOURCES = 100_000
MAX_ITERATIONS = 100
TOLERANCE = 1e-5
WORDS_PER_GROUP = 1_000_000
DOCUMENTS_PER_GROUP = 50_000

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix.

    `weights` is either a mapping from source to weight, which excludes unlisted sources, or a
    function from the sources (sorted by code point, null last) to their weights. The target word
    count is `volume` times that of the input, subject to a cap of `max_copies` per document.
    """

    weights: Weights
    volume: float = 1.0
    max_copies: int = 3
    seed: int = 0

    def targets(self, sources: list[str | None], sizes: np.ndarray) -> np.ndarray:
        """Return target word counts per source, redistributing any shortfall by weight."""
        if callable(self.weights):
            weights = np.array(self.weights(sources), float)
        else:
            weights = np.array(
                [self.weights.get(source, 0) for source in sources], float
            )
        if not (weights >= 0).all() or self.volume < 0 or self.max_copies < 1:
            raise ValueError(
                "weights and volume must not be negative, and max_copies at least 1"
            )
        limits = self.max_copies * sizes.astype(float)
        total = self.volume * sizes.sum()
        is_capped = np.zeros(len(sources), bool)
        while True:
            words_per_weight = (total - limits[is_capped].sum()) / (
                weights[~is_capped].sum() or math.inf
            )
            targets = np.where(is_capped, limits, weights * words_per_weight)
            if not (targets > limits).any():
                return targets
            is_capped |= targets > limits


def mix_documents(documents: DataFrame, recipe: Recipe) -> DataFrame:
    """Return the mixed corpus, with all columns and as many copies per row as `plan_mix` assigns.

    If `doc_id` is unique and non-null, words are counted once and planning skips the text.
    Otherwise planning runs on full rows, with the same result.
    """
    size = word_count(col("text")).alias("size")
    sized_docs = documents.select(
        struct("*").alias("document"), "doc_id", "source", size
    )
    copies = explode(array_repeat("document", col("copies"))).alias("document")
    if (
        documents.groupBy("doc_id")
        .count()
        .where("count > 1 OR doc_id IS NULL")
        .isEmpty()
    ):
        with materialize(sized_docs.drop("document")) as sizes:
            copy_counts = (
                plan_mix(sizes.rows, recipe)
                .where("copies > 0")
                .select("doc_id", "copies")
            )
            planned = sized_docs.join(materialize(copy_counts).rows, "doc_id")
    else:
        planned = plan_mix(sized_docs, recipe)
    return planned.select(copies).select("document.*")


def plan_mix(sized_docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute a copy count for each row from its `doc_id`, `source` and `size` in words.

    Adds the per-source `source_size` and `target`, the sampling `rate`, and `copies`: the rate
    rounded up or down to keep each source close to its target. Existing columns with these names
    are replaced. The input is read twice.

    A null source is treated as its own source. Rows with zero or null size add no words and get
    one copy, unless their source's target is zero. Duplicate rows are counted individually. Ties
    in size are broken by a hash of `doc_id` and the seed, so results are deterministic. Empty input
    gives empty output. Exceeding `MAX_SOURCES` raises an error, as source statistics are broadcast.
    """
    rows = sized_docs.drop("source_size", "target", "rate", "copies").select(
        struct("*").alias("row"),
        col("source").cast("string"),
        coalesce(col("size").cast("bigint"), lit(0)).alias("size"),
        xxhash64("doc_id", lit(recipe.seed)).alias("lot"),
    )
    grouped = rows.groupBy("source", "size", "lot").count().groupBy("source", "size")
    size_counts = grouped.agg(
        F.sum("count").alias("count"), expr("max(count) > 1 AS has_repeats")
    )
    with materialize(size_counts, has_repeats=bool_or("has_repeats")) as histogram:
        sources = _Sources.of(histogram.rows)
        targets = recipe.targets(sources.names, sources.sizes)
        tilts = _solve_dual(
            sources.numbered(histogram.rows), sources, targets, recipe.max_copies
        )
    n_groups = 1 + np.maximum(
        sources.sizes // WORDS_PER_GROUP, sources.n_documents // DOCUMENTS_PER_GROUP
    )
    target = _lookup_by_source(targets, "double")
    rated = sources.numbered(rows).withColumns(
        {
            "source_size": _lookup_by_source(sources.sizes, "bigint"),
            "target": target,
            "rate": when(
                target > 0, _sampling_rate(tilts, recipe.max_copies)
            ).otherwise(0.0),
            "group": pmod(
                xxhash64("lot", "size"), _lookup_by_source(n_groups, "bigint")
            ),
        }
    )
    if histogram.metrics["has_repeats"]:
        # Duplicates hash to the same group, so pre-aggregate them into one row with a count.
        rounded = _expand_duplicate_rows(
            _rounded(rated.groupBy(*rated.columns).count())
        )
    else:
        rounded = _rounded(rated.withColumn("count", lit(1)))
    return rounded.select(
        "row.*", "source_size", "target", "rate", col("copies").cast("int")
    )


@dataclass(frozen=True)
class _Sources:
    names: list[str | None]
    sizes: np.ndarray
    n_documents: np.ndarray
    shortest: np.ndarray

    @classmethod
    def of(cls, histogram: DataFrame) -> "_Sources":
        totals = histogram.groupBy("source").agg(
            expr("sum(size * count) AS size"),
            expr("sum(count) AS n_documents"),
            expr("coalesce(min(nullif(size, 0)), 1) AS shortest"),
        )
        names, *stats = (
            totals.limit(MAX_SOURCES + 1).toArrow().sort_by("source").columns
        )
        if len(names) > MAX_SOURCES:
            raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
        return cls(names.to_pylist(), *(column.to_numpy() for column in stats))

    def numbered(self, df: DataFrame) -> DataFrame:
        """Replace the `source` column with its integer index, `number`."""
        indices = np.arange(len(self.names), dtype=np.int32)
        table = pa.table({"name": pa.array(self.names, pa.string()), "number": indices})
        lookup = broadcast(df.sparkSession.createDataFrame(table))
        return df.join(lookup, expr("source <=> name")).drop("source", "name")


def _lookup_by_source(values: np.ndarray, element_type: str) -> Column:
    return get(constant_array(values, element_type), "number")


def _sampling_rate(tilts: np.ndarray, max_copies: int) -> Column:
    return least(
        exp(_lookup_by_source(tilts, "double") * col("size")), lit(float(max_copies))
    )


def _solve_dual(
    histogram: DataFrame, sources: _Sources, targets: np.ndarray, max_copies: int
) -> np.ndarray:
    """Solve for each source's tilt by Newton's method, bisecting if a step leaves the bracket."""
    is_excluded = targets == 0
    is_capped = targets >= max_copies * sources.sizes
    target_ratios = np.where(is_excluded, 1, targets / np.maximum(sources.sizes, 1))
    low = (np.minimum(np.log(target_ratios), 0) - 1) / sources.shortest
    high = (np.log(max_copies) + 1) / sources.shortest
    tilts = np.where(is_capped, high, 0.0)
    for _ in range(MAX_ITERATIONS):
        expected_words, curvature = _compute_moments(histogram, tilts, max_copies)
        is_unconverged = ~is_excluded & (
            np.abs(expected_words - targets) > TOLERANCE * targets
        )
        if not is_unconverged.any():
            return tilts
        low = np.where(expected_words < targets, tilts, low)
        high = np.where(expected_words > targets, tilts, high)
        # Solve the constraint in log space, where it is nearly linear in the tilt.
        with np.errstate(divide="ignore", invalid="ignore"):
            next_tilts = (
                tilts + np.log(targets / expected_words) * expected_words / curvature
            )
        next_tilts = np.where(
            (low < next_tilts) & (next_tilts < high), next_tilts, (low + high) / 2
        )
        # Round to float32 to mask differences caused by the summation order across tasks.
        tilts = np.where(is_unconverged, next_tilts.astype(np.float32), tilts)
    raise ArithmeticError(f"the rates did not converge in {MAX_ITERATIONS} iterations")


def _compute_moments(
    histogram: DataFrame, tilts: np.ndarray, max_copies: int
) -> list[np.ndarray]:
    """Return each source's expected word count and its derivative with respect to the tilt."""
    moments = (
        histogram.withColumn("rate", _sampling_rate(tilts, max_copies))
        .groupBy("number")
        .agg(
            expr("sum(rate * count * size) AS words"),
            expr(
                f"sum(IF(rate < {max_copies}, rate * count * size * size, 0)) AS curvature"
            ),
        )
    )
    return [
        column.to_numpy() for column in moments.toArrow().sort_by("number").columns[1:]
    ]


def _rounded(rated: DataFrame) -> DataFrame:
    """Add `copies`, the total copy count across the `count` duplicates each row represents."""
    with_placeholder = rated.withColumn("copies", lit(None).cast("bigint"))
    return with_placeholder.groupBy("number", "group").applyInArrow(
        _round_copy_counts, with_placeholder.schema
    )


def _expand_duplicate_rows(rounded: DataFrame) -> DataFrame:
    """Explode each row into `count` rows in group-sized chunks, splitting `copies` among them."""
    chunk_end = f"least(first + {DOCUMENTS_PER_GROUP}, count) - 1"
    return (
        rounded.withColumn(
            "first", expr(f"explode(sequence(0, count - 1, {DOCUMENTS_PER_GROUP}))")
        )
        .repartition(get_shuffle_partitions(rounded.sparkSession), "lot", "first")
        .withColumn("place", expr(f"explode(sequence(first, {chunk_end}))"))
        .withColumn("copies", expr("(copies + place) DIV count"))
    )


def _round_copy_counts(group: pa.Table) -> pa.Table:
    """Round copy counts by error diffusion, from the longest document to the shortest.

    A rounding direction is flipped if the remaining documents can only offset the opposite one.
    """
    group = group.sort_by([("size", "descending"), ("lot", "ascending")])
    fractions, base_copies = np.modf(
        group["rate"].to_numpy() * group["count"].to_numpy()
    )
    sizes = np.where(fractions > 0, group["size"].to_numpy(), 0)
    fractional_words = fractions * sizes
    deficit = float(fractional_words.sum())
    extra_copies = []
    remaining_demand = deficit - np.cumsum(fractional_words)
    remaining_capacity = sizes.sum() - np.cumsum(sizes)
    for size, demand, capacity in zip(
        sizes.tolist(), remaining_demand.tolist(), remaining_capacity.tolist()
    ):
        overshoot = size - deficit
        shortfall = deficit - capacity
        is_forced = max(overshoot, shortfall) > 0
        round_up = size > 0 and (
            overshoot < shortfall if is_forced else deficit - demand > size / 2
        )
        deficit -= round_up * size
        extra_copies.append(round_up)
    copies = pa.array((base_copies + extra_copies).astype(np.int64))
    return group.drop_columns("copies").append_column("copies", copies)
