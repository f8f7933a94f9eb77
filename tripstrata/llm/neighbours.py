"""Approximate maximum inner product search (MIPS) using shifted Hilbert curves.

Each curve orders the vectors and partitions them into ranges with equal row counts. On every curve,
a query searches a window: its own range and a few on either side. Each task reranks one range for
its assigned queries using the original vectors, and the top candidates are merged per query.

The required window size depends on the data, so it is calibrated: a sample of probe queries is
evaluated by brute force, and the smallest window that meets the target recall is used.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    expr,
    flatten,
    forall,
    inline,
    lit,
    row_number,
    sort_array,
    sqrt,
    xxhash64,
)

from tripstrata.llm.arrays import Ragged, lengths_to_offsets, ranges
from tripstrata.llm.hilbert import Curves, project_to_unit_sphere
from tripstrata.sources.scratch import materialize

log = logging.getLogger(__name__)

NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
CANDIDATES_SCHEMA = (
    "query_id bigint, curve int, best array<struct<distance: double, vec_id: bigint>>"
)
SAMPLES_PER_RANGE = 32
SCORES_PER_BATCH = 2**15


@dataclass(frozen=True)
class SearchSettings:
    """Index parameters and sample size limits for fitting the index.

    Grids are scaled using `grid_sample` vectors, range boundaries are estimated from 32 to 64
    vectors per range, and recall is measured on `probes` queries. Every row is indexed: once
    `max_ranges` is reached, ranges grow and each is searched in chunks of about `range_rows` rows.
    """

    n_curves: int = 16
    range_rows: int = 512
    max_ranges: int = 8192
    task_queries: int = 4096
    recall: float = 0.95
    grid_sample: int = 2048
    probes: int = 256
    seed: int = 0


class SearchResult(NamedTuple):
    """The `neighbours`, the fraction of each curve a window covers, and recall on probe queries."""

    neighbours: DataFrame
    window_share: float
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> SearchResult:
    """Find the approximate top `k` vectors by inner product for each query.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The output has `query_id`,
    `rank` (1-based, ties broken by smaller id), `vec_id` and the exact `score` in double precision.
    Vectors with the same id as the query are excluded.

    Rows are dropped if the id or vector is null, or the vector is zero or has a null or non-finite
    component. Shorter vectors are zero-padded. Neighbours are deduplicated by id, keeping the
    highest score. The result is empty if either input is empty.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    n_rows, dimension, radius = vectors.agg(
        count("*"), F.max(F.size("embedding")), sqrt(F.max(squared_norm))
    ).first()
    probes = _sample(queries, settings.probes, settings.seed)
    if not n_rows or not probes:
        return SearchResult(
            vectors.sparkSession.createDataFrame([], NEIGHBOURS_SCHEMA), 1.0, 1.0
        )

    range_rows = max(settings.range_rows, 4 * k)
    n_ranges = min(max(n_rows // range_rows, 1), settings.max_ranges)
    index = _Index.fit(vectors, n_rows, n_ranges, dimension, radius, settings)
    distances = np.sort(_measure_neighbour_range_distances(vectors, probes, index, k))
    window_radius = (
        int(distances[math.ceil(settings.recall * len(distances)) - 1])
        if len(distances)
        else 0
    )
    recall = float(np.mean(distances <= window_radius)) if len(distances) else 1.0
    log.info(
        "windows of %d in %d ranges have a recall of %.3f",
        2 * window_radius + 1,
        n_ranges,
        recall,
    )

    n_parts = max(n_rows // (n_ranges * range_rows), 1)
    candidates = _rerank(
        _assign_queries_to_ranges(queries, index, window_radius),
        vectors,
        index,
        n_parts,
        k,
        settings,
    )
    # Ranges on one curve are disjoint, so it is safe to take each curve's top k before deduplicating.
    top_k = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
    by_curve = (
        candidates.groupBy("query_id", "curve")
        .agg(top_k)
        .select("query_id", inline("best"))
    )
    merged = by_curve.groupBy("query_id", "vec_id").agg(
        (0 - F.min("distance")).alias("score")
    )
    neighbours = _rank_top_k(merged, k).select("query_id", "rank", "vec_id", "score")
    return SearchResult(
        neighbours, min((2 * window_radius + 1) / n_ranges, 1.0), recall
    )


@dataclass(frozen=True)
class _Index:
    """Maps a vector to its range on each curve.

    Each boundary in `cuts` is a (key, id) pair, stored as a complex number to sort lexicographically.
    Duplicate vectors can therefore span many ranges, and a query for them starts at the lowest ids.
    """

    dimension: int
    radius: float
    curves: Curves
    cuts: np.ndarray | None = None

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        n_rows: int,
        n_ranges: int,
        dimension: int,
        radius: float,
        settings: SearchSettings,
    ) -> "_Index":
        grid_sample = _sample(vectors, settings.grid_sample, settings.seed)
        points = project_to_unit_sphere(
            _to_matrix(grid_sample["embedding"], dimension), radius
        )
        base_index = cls(
            dimension, radius, Curves.around(points, settings.n_curves, settings.seed)
        )

        @arrow_udf("array<bigint>")
        def curve_keys(embeddings: pa.Array) -> pa.Array:
            return Ragged.from_matrix(
                base_index.keys(embeddings).astype(np.int64)
            ).to_lists()

        sample_modulus = max(n_rows // (SAMPLES_PER_RANGE * n_ranges), 1)
        sampled = vectors.where(
            xxhash64("vec_id", "embedding", lit(settings.seed)) % sample_modulus == 0
        )
        key_sample = (
            sampled.select("vec_id", curve_keys("embedding").alias("keys"))
            .distinct()
            .toArrow()
        )
        keys = (
            _to_matrix(key_sample["keys"], settings.n_curves).T
            + 1j * key_sample["vec_id"].to_numpy()
        )
        split_indices = np.unique(np.arange(1, n_ranges) * len(key_sample) // n_ranges)
        return replace(
            base_index, cuts=np.sort(keys)[:, split_indices[split_indices > 0]]
        )

    def keys(self, embeddings: pa.Array, are_queries: bool = False) -> np.ndarray:
        matrix = _to_matrix(embeddings, self.dimension)
        radius = (
            np.linalg.norm(matrix, axis=1, keepdims=True)
            if are_queries
            else self.radius
        )
        return self.curves.keys(project_to_unit_sphere(matrix, radius))

    def ranges(self, embeddings: pa.Array, ids: pa.Array | None = None) -> np.ndarray:
        """Return range indices, shaped (vectors, curves). Without `ids`, treat vectors as queries."""
        sort_keys = self.keys(embeddings, are_queries=ids is None).T.astype(complex)
        sort_keys.imag = -np.inf if ids is None else ids.to_numpy()
        range_indices = [
            np.searchsorted(bounds, keys, "right")
            for bounds, keys in zip(self.cuts, sort_keys)
        ]
        return np.column_stack(range_indices).astype(np.int32)

    def ranges_column(self, *embedding_and_id: str) -> Column:
        @arrow_udf("array<int>")
        def curve_ranges(*columns: pa.Array) -> pa.Array:
            return Ragged.from_matrix(self.ranges(*columns)).to_lists()

        return curve_ranges(*embedding_and_id)


def _measure_neighbour_range_distances(
    vectors: DataFrame, probes: pa.Table, index: _Index, k: int
) -> np.ndarray:
    """Return each true neighbour's distance from its probe in ranges, minimized over all curves."""
    probe_ranges = index.ranges(probes["embedding"])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probe_idx, row_idx, scores = _find_top_k_pairs(
                probes, batch, index.dimension, k
            )
            distances = np.abs(
                index.ranges(batch["embedding"], batch["vec_id"])[row_idx]
                - probe_ranges[probe_idx]
            )
            yield pa.record_batch(
                {
                    "query_id": probes["vec_id"].to_numpy()[probe_idx],
                    "vec_id": batch["vec_id"].take(row_idx),
                    "score": scores,
                    "reach": distances.min(axis=1),
                }
            )

    scored = vectors.mapInArrow(
        score_batches, "query_id bigint, vec_id bigint, score double, reach int"
    )
    return _rank_top_k(scored, k).select("reach").toArrow()["reach"].to_numpy()


def _assign_queries_to_ranges(
    queries: DataFrame, index: _Index, window_radius: int
) -> DataFrame:
    """Explode each query into one row per `curve` and `range` in its search windows."""
    with_ranges = queries.distinct().withColumn(
        "homes", index.ranges_column("embedding")
    )
    query_ranges = materialize(with_ranges).rows
    window = f"sequence(greatest(home - {window_radius}, 0), least(home + {window_radius}, {index.cuts.shape[1]}))"
    by_curve = query_ranges.selectExpr(
        "vec_id", "embedding", "posexplode(homes) AS (curve, home)"
    )
    return by_curve.withColumn("range", explode(expr(window)))


def _rerank(
    assignments: DataFrame,
    vectors: DataFrame,
    index: _Index,
    n_parts: int,
    k: int,
    settings: SearchSettings,
) -> DataFrame:
    """Return each range's top candidates, as `best`, for every query assigned to it.

    Hot ranges are salted to limit skew: each replica (`crowd`) handles a subset of the queries.
    """
    n_salts = ceil(count("*") / settings.task_queries).cast("int")
    # Small enough to broadcast: at most one row per curve and range.
    salt_counts = broadcast(
        assignments.groupBy("curve", "range").agg(n_salts.alias("crowds"))
    )
    salted_vectors = (
        vectors.withColumn("ranges", index.ranges_column("embedding", "vec_id"))
        .selectExpr("vec_id", "embedding", "posexplode_outer(ranges) AS (curve, range)")
        .join(salt_counts, ["curve", "range"])
        .withColumn("crowd", expr("explode(sequence(0, crowds - 1))"))
        .withColumn("part", expr(f"pmod(hash(vec_id), {n_parts})"))
    )
    salted_queries = (
        assignments.join(salt_counts, ["curve", "range"])
        .withColumn("crowd", expr("pmod(hash(vec_id), crowds)"))
        .withColumn("part", expr(f"explode(sequence(0, {n_parts - 1}))"))
    )
    dimension = index.dimension
    group_keys = ["curve", "range", "part", "crowd"]

    def rerank(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_idx, row_idx, scores = _find_top_k_pairs(
            queries, candidates, dimension, k
        )
        ids = candidates["vec_id"].to_numpy()[row_idx]
        pairs = pa.StructArray.from_arrays([-scores, ids], ["distance", "vec_id"])
        offsets = lengths_to_offsets(
            np.bincount(query_idx, minlength=len(queries))
        ).astype(np.int32)
        top_k = pa.ListArray.from_arrays(offsets, pairs)
        return pa.table(
            {"query_id": queries["vec_id"], "curve": queries["curve"], "best": top_k}
        )

    query_df, vector_df = (
        df.select(*group_keys, "vec_id", "embedding")
        for df in (salted_queries, salted_vectors)
    )
    return (
        query_df.groupBy(*group_keys)
        .cogroup(vector_df.groupBy(*group_keys))
        .applyInArrow(rerank, CANDIDATES_SCHEMA)
    )


def _find_top_k_pairs(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, dimension: int, k: int
) -> list[np.ndarray]:
    """Return the query indices, candidate row indices and scores of each query's top `k` matches.

    A matrix product selects a shortlist. Its rounding error depends on row position, so the
    shortlist is rescored pairwise to give identical vectors identical scores.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if not len(candidates) or not len(queries):
        return list(results[0])
    query_matrix = _to_matrix(queries["embedding"], dimension)
    candidate_matrix = _to_matrix(candidates["embedding"], dimension)
    query_ids = queries["vec_id"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    is_duplicate = _flag_duplicates(ids, candidate_matrix)
    tolerance = (
        1e-12
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(candidate_matrix, axis=1).max()
    )
    batch_size = max(SCORES_PER_BATCH // len(ids), 1)
    kth = max(len(ids) - k, 0)
    for start in range(0, len(query_matrix), batch_size):
        batch = slice(start, start + batch_size)
        is_eligible = (query_ids[batch, None] != ids) & ~is_duplicate
        approx_scores = np.where(
            is_eligible, query_matrix[batch] @ candidate_matrix.T, -np.inf
        )
        threshold = np.partition(approx_scores, kth)[:, kth] - tolerance[batch]
        query_idx, row_idx = np.nonzero(
            is_eligible & (approx_scores >= threshold[:, None])
        )
        scores = np.einsum(
            "ij,ij->i", query_matrix[batch][query_idx], candidate_matrix[row_idx]
        )
        order = np.lexsort((ids[row_idx], -scores, query_idx))[
            ranges(0, np.bincount(query_idx)) < k
        ]
        results.append((start + query_idx[order], row_idx[order], scores[order]))
    return [np.concatenate(column) for column in zip(*results)]


def _flag_duplicates(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return a mask of duplicate (id, vector) rows, leaving one occurrence of each unflagged."""
    order = np.lexsort((vectors.sum(axis=1), ids))
    curr, prev = order[1:], order[:-1]
    is_duplicate = np.zeros(len(ids), bool)
    is_duplicate[curr] = (ids[curr] == ids[prev]) & (
        vectors[curr] == vectors[prev]
    ).all(axis=1)
    return is_duplicate


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return scored.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(col("vec_id").cast("bigint"), "embedding").where(
        col("vec_id").isNotNull()
        & forall("embedding", lambda x: F.abs(x) < math.inf)
        & exists("embedding", lambda x: x != 0)
    )


def _sample(vectors: DataFrame, size: int, seed: int) -> pa.Table:
    return vectors.orderBy(xxhash64("vec_id", lit(seed))).limit(size).toArrow()


def _to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Zero-pad or truncate lists to `width` doubles; dropped values would only multiply zeros."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix[:, :width]
