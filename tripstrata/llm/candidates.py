"""Candidate generation: group documents that share a PartEnum signature without enumerating pairs.

Among documents sharing a signature, the one with the smallest id is the leader and the rest are
followers. Leaders are chosen within each batch and then across batches, so even a skewed signature
shared by a third of the corpus is shuffled only once per batch. A leader and its followers form a
cell (candidate group); any two documents that share a signature share at least one cell.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from tripstrata.llm.arrays import Ragged, lengths_to_offsets, mix64, run_starts
from tripstrata.llm.partenum import PartEnum
from tripstrata.llm.words import shingle_sets, text_slices
from tripstrata.operators.joins import join_lookup
from tripstrata.session import get_shuffle_partitions
from tripstrata.sources.scratch import materialize

SIGNATURES_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, leaders array<bigint>, signatures binary"
SHUFFLE_BUCKETS_SCHEMA = "route bigint, keys binary, values binary"
BATCH_BYTES = 8 * 1024**2
SIGNATURES_PER_TASK = 2**20
MIN_HOME_CELL_SIZE = 64

MAX_COMMON_SHINGLES = 2**17
MIN_DOCUMENT_FREQUENCY = 3
FILTER_BITS = 22
UNCOMMON_WEIGHT = 64


def compute_signatures(
    documents_df: DataFrame, shingle_size: int, scheme: PartEnum
) -> DataFrame:
    """Compute each document's `n_shingles`, 128-bit shingle set `digest` and batch-local leaders.

    Within its batch, `leaders` lists the documents it follows and `signatures` holds those it leads.
    """
    common_slots = _get_filter_slots(_find_common_shingles(documents_df, shingle_size))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.full(2**FILTER_BITS, UNCOMMON_WEIGHT, np.int8)
        weights[common_slots] = 1
        for batch in batches:
            for rows in text_slices(batch["text"], BATCH_BYTES):
                yield _compute_batch_signatures(
                    batch[rows].sort_by("doc_id"), shingle_size, scheme, weights
                )

    return documents_df.mapInArrow(process_batches, SIGNATURES_SCHEMA)


def assign_leaders(signatures_df: DataFrame, n_signatures: int) -> DataFrame:
    """Return (`doc_id`, `leader`) edges, found within a batch (`in_batch`) or among batch leaders.

    Signatures are shuffled as one packed row per batch and hash bucket, which is much cheaper than
    one row each. A duplicate document finds the same leader in the bucket of each of its signatures,
    so edges are shuffled again by follower and deduplicated before being expanded into rows.
    """
    n_buckets = max(
        get_shuffle_partitions(signatures_df.sparkSession),
        n_signatures // SIGNATURES_PER_TASK,
    )

    def bucket_by_signature(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["signatures"], BATCH_BYTES):
                signatures = Ragged.from_binary(batch["signatures"][rows], np.int64)
                doc_ids = np.repeat(
                    batch["doc_id"][rows].to_numpy(), signatures.lengths
                )
                yield _pack_buckets(signatures.values, doc_ids, n_buckets)

    def bucket_by_follower(buckets: pa.Table) -> pa.Table:
        signatures, doc_ids = _unpack_buckets(buckets)
        leaders = _find_leaders(signatures, doc_ids)
        is_follower = leaders != doc_ids
        return pa.table(
            _pack_buckets(
                *_deduplicate_pairs(doc_ids[is_follower], leaders[is_follower]),
                n_buckets
            )
        )

    def deduplicate_edges(buckets: pa.Table) -> pa.Table:
        return pa.table(
            _deduplicate_pairs(*_unpack_buckets(buckets)), ["doc_id", "leader"]
        )

    cross_batch_df = (
        signatures_df.where("doc_id IS NOT NULL")
        .select("doc_id", "signatures")
        .mapInArrow(bucket_by_signature, SHUFFLE_BUCKETS_SCHEMA)
        .groupBy("route")
        .applyInArrow(bucket_by_follower, SHUFFLE_BUCKETS_SCHEMA)
        .groupBy("route")
        .applyInArrow(deduplicate_edges, "doc_id bigint, leader bigint")
    )
    in_batch_df = signatures_df.select("doc_id", explode("leaders").alias("leader"))
    return in_batch_df.withColumn("in_batch", lit(True)).union(
        cross_batch_df.withColumn("in_batch", lit(False))
    )


def assign_cells(edges_df: DataFrame) -> DataFrame:
    """Assign documents to cells, returning distinct (`doc_id`, `cell`) rows.

    Near-duplicates have many leaders, whose cells would contain almost the same documents. To limit
    this overlap, each leader's cell is merged into that of the smallest leader it follows.
    """
    leaders_df = edges_df.selectExpr("leader", "leader AS cell", "true AS leads")
    followers_df = edges_df.selectExpr("doc_id", "leader", "false")
    leader_cells_df = (
        leaders_df.union(followers_df)
        .groupBy("leader")
        .agg(F.min("cell").alias("cell"), bool_or("leads").alias("leads"))
        .where("leads")
        .select("leader", "cell")
    )

    def add_followers(members_df: DataFrame, condition: str) -> DataFrame:
        new_members_df = (
            edges_df.where(condition)
            .join(members_df, "leader")
            .select("doc_id", "cell")
        )
        return members_df.union(new_members_df).distinct()

    members_df = add_followers(
        add_followers(leader_cells_df, "NOT in_batch"), "in_batch"
    )
    return members_df.toDF("doc_id", "cell")


def merge_overlapping_cells(members_df: DataFrame) -> DataFrame:
    """Merge cells that contain mostly the same documents. Documents that shared a `cell` still do.

    The larger a near-duplicate cluster, the more cells it spans, and comparisons would be repeated
    in each. A document's `home` is the largest cell that contains it. Cells in which a majority of
    members have the same large home are merged, provided this reduces the number of candidate pairs.
    """
    cell_sizes_df = (
        members_df.groupBy("cell").agg(count("*").alias("size")).where("size > 1")
    )
    is_large = col("size") >= MIN_HOME_CELL_SIZE
    with materialize(cell_sizes_df, large=count_if(is_large)) as cell_sizes:
        if not cell_sizes.metrics["large"]:
            return members_df
        with_size = materialize(join_lookup(members_df, cell_sizes, ["cell"]))
    home_cell = max_by("cell", struct("size", "cell")).alias("home")
    home_cells_df = with_size.rows.where(is_large).groupBy("doc_id").agg(home_cell)
    home_counts_df = (
        with_size.rows.join(home_cells_df, "doc_id")
        .groupBy("cell", "size", "home")
        .count()
    )
    with with_size, materialize(
        home_counts_df.where("2 * count > size").select("cell", "home")
    ) as merge_targets:
        with_target = materialize(
            join_lookup(with_size.rows, merge_targets, ["cell"], "left")
        )
    saves_pairs = (count_distinct("doc_id") ** 2 < F.sum("size")).alias("saves_pairs")
    with with_target, materialize(
        with_target.rows.groupBy("home").agg(saves_pairs)
    ) as merge_decisions:
        merged_cell = when(col("saves_pairs"), col("home")).otherwise(col("cell"))
        merged_df = join_lookup(
            with_target.rows, merge_decisions, ["home"], "left"
        ).withColumn("cell", merged_cell)
        return materialize(merged_df.select(*members_df.columns).distinct()).rows


def _find_common_shingles(documents_df: DataFrame, shingle_size: int) -> np.ndarray:
    """Return the shingles most often shared within slices of a few hundred adjacent documents.

    These only guide signature selection: any list produces the same final near-duplicate links.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                doc_shingles = shingle_sets(batch["text"][rows], shingle_size)
                shingles, doc_counts = np.unique_counts(
                    doc_shingles.values.view(np.int64)
                )
                is_common = doc_counts >= MIN_DOCUMENT_FREQUENCY
                yield pa.record_batch(
                    {"shingle": shingles[is_common], "holders": doc_counts[is_common]}
                )

    counts_df = documents_df.select("text").mapInArrow(
        count_shingles, "shingle bigint, holders bigint"
    )
    totals_df = counts_df.groupBy("shingle").agg(F.sum("holders").alias("holders"))
    top_shingles = (
        totals_df.orderBy(desc("holders"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
        .toArrow()
    )
    return top_shingles["shingle"].to_numpy().view(np.uint64)


def _get_filter_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> 64 - FILTER_BITS).astype(np.int32)


def _compute_batch_signatures(
    batch: pa.RecordBatch, shingle_size: int, scheme: PartEnum, weights: np.ndarray
) -> pa.RecordBatch:
    """Compute signatures for a batch sorted by id. Null ids must come last and get no signatures."""
    n_shingles = np.zeros(len(batch), np.int64)
    digests = np.zeros((len(batch), 2), np.uint64)
    doc_ids = batch["doc_id"].drop_null().to_numpy()
    signature_chunks = []
    for rows in text_slices(batch["text"]):
        shingles = shingle_sets(batch["text"][rows], shingle_size)
        n_shingles[rows] = shingles.lengths
        digests[rows, 0], digests[rows, 1] = (
            shingles.sums(),
            shingles.with_values(mix64(shingles.values)).sums(),
        )
        selectivity = weights[_get_filter_slots(shingles.values)].astype(np.int64)
        local_indices, signatures = scheme.signatures(shingles, selectivity)
        has_id = rows.start + local_indices < len(doc_ids)
        signature_chunks.append(
            (rows.start + local_indices[has_id], signatures[has_id])
        )
    row_indices, signatures = map(np.concatenate, zip(*signature_chunks))
    leaders = _find_leaders(signatures, row_indices)
    is_leader = leaders == row_indices
    follower_rows, leader_rows = _deduplicate_pairs(
        row_indices[~is_leader], leaders[~is_leader]
    )

    def group_by_row(rows: np.ndarray, values: np.ndarray) -> Ragged:
        lengths = np.bincount(rows, minlength=len(batch))
        return Ragged(
            values[np.argsort(rows, kind="stable")], lengths_to_offsets(lengths)
        )

    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_shingles": n_shingles,
            "digest": Ragged.from_matrix(digests).to_binary(),
            "leaders": group_by_row(follower_rows, doc_ids[leader_rows]).to_lists(),
            "signatures": group_by_row(
                row_indices[is_leader], signatures[is_leader]
            ).to_binary(),
        }
    )


def _pack_buckets(
    keys: np.ndarray, values: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Hash-partition pairs of 64-bit integers by key, packing each bucket into one row."""
    buckets = (mix64(keys.view(np.uint64)) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order, (unique_buckets, counts) = np.argsort(buckets, kind="stable"), np.unique(
        buckets, return_counts=True
    )
    packed = (
        Ragged(column[order], lengths_to_offsets(counts)).to_binary()
        for column in (keys, values)
    )
    return pa.record_batch(
        [unique_buckets.astype(np.int64), *packed], ["route", "keys", "values"]
    )


def _unpack_buckets(buckets: pa.Table) -> list[np.ndarray]:
    return [
        Ragged.from_binary(buckets[name], np.int64).values
        for name in ("keys", "values")
    ]


def _find_leaders(signatures: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return, for each entry, the minimum id among entries with the same signature."""
    order = np.argsort(signatures)
    group_starts = np.flatnonzero(run_starts(signatures[order]))
    min_ids = np.minimum.reduceat(ids[order], group_starts)
    leaders = np.empty_like(ids)
    leaders[order] = np.repeat(min_ids, np.diff(group_starts, append=len(order)))
    return leaders


def _deduplicate_pairs(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    order = np.lexsort((right, left))
    unique_indices = order[run_starts(left[order]) | run_starts(right[order])]
    return [left[unique_indices], right[unique_indices]]
