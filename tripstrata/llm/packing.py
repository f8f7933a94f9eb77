"""Best-fit bin packing of documents into training sequences, in bulk-synchronous supersteps.

Each superstep sorts the unassigned pieces together with the gaps (remaining capacity) of the open
sequences by descending size, then range-partitions them so that tasks can scan in parallel. The
scan pushes each gap onto a stack and pops one for each piece, which gives the piece the smallest
free gap that fits it. Pieces competing for a gap are assigned by rank to successively larger gaps.

The stack is never materialized. Its depth is a running sum, and each piece is matched to the gap
most recently pushed at its depth. Gap sizes are then updated for the next superstep.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    crc32,
    desc,
    explode,
    expr,
    get,
    lag,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tripstrata.llm.arrays import Ragged, lengths_to_offsets, ranges
from tripstrata.llm.frames import constant_array, select_id_and_text
from tripstrata.llm.tokens import DocumentEncoder
from tripstrata.operators.joins import salted_join
from tripstrata.operators.ordered import with_quantile_slices
from tripstrata.sources.scratch import materialize

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# Each state row is a gap (null `item`), an unassigned piece or a placed piece.
IS_UNASSIGNED = "sequence_id IS NULL"
IS_PLACED = "offset IS NOT NULL"


def pack_documents(
    documents: DataFrame, encoder: DocumentEncoder, capacity: int
) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` tokens using best fit.

    Returns one row per piece: `doc_id`, `piece`, `start`, `length`, the checksum `ids_crc32`,
    `sequence_id` and `offset`. Token ids are dropped before packing; `assemble_sequences` joins
    them back in.

    Every input row is packed, including duplicates and rows with a null `doc_id`. Null or empty
    text encodes to a single end token. Other columns are ignored. Empty input returns no rows.
    """
    return pack_best_fit(
        split_into_pieces(documents, encoder, capacity).drop("ids"), capacity
    )


def assemble_sequences(
    placements: DataFrame, documents: DataFrame, encoder: DocumentEncoder, capacity: int
) -> DataFrame:
    """Build the sequences from the placements returned by `pack_documents`.

    Returns `sequence_id`, `doc_ids`, `offsets` and `ids` (little-endian uint32). `offsets` holds
    the start of each piece, which is needed to build an attention mask.
    """
    join_key = struct("doc_id", "piece", "length", "ids_crc32").alias("key")
    piece_tokens = (
        split_into_pieces(documents, encoder, capacity)
        .select(join_key, "ids")
        .distinct()
    )
    joined = salted_join(
        placements.select(join_key, "sequence_id", "offset"), piece_tokens, ["key"]
    )
    sorted_pieces = sort_array(collect_list(struct("offset", "key.doc_id", "ids")))
    return (
        joined.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
        )
    )


def split_into_pieces(
    documents: DataFrame, encoder: DocumentEncoder, capacity: int
) -> DataFrame:
    """Tokenize documents and split long ones into pieces of `capacity` tokens plus a remainder."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids in encoder.encode(batches):
            piece_counts = -(-ids.lengths // capacity)
            doc_idx = np.repeat(np.arange(len(ids)), piece_counts)
            piece_idx = ranges(0, piece_counts)
            lengths = np.minimum(ids.lengths[doc_idx] - piece_idx * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": Ragged(ids.values, lengths_to_offsets(lengths)).to_binary(),
                }
            )

    return (
        select_id_and_text(documents)
        .mapInArrow(split_batches, PIECES_SCHEMA)
        .withColumn("ids_crc32", crc32("ids"))
    )


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a zero-based `sequence_id` and a contiguous `offset` based on its `length`.

    Existing columns with those names are replaced. Ties in length are broken by a row hash, so the
    result is independent of partitioning. Raises ValueError for a length outside 1 to `capacity`.
    """
    items = pieces.drop("sequence_id", "offset").select(struct("*").alias("item"))
    entries = items.selectExpr(
        "item",
        "bigint(item.length) AS size",
        "xxhash64(item) AS tie",
        "bigint(NULL) AS sequence_id",
        "bigint(NULL) AS offset",
    )
    n_unassigned = count_if(expr(IS_UNASSIGNED))
    n_invalid = count_if(expr(f"(size BETWEEN 1 AND {capacity}) IS NOT TRUE"))
    states = [materialize(entries, waiting=n_unassigned, misfits=n_invalid)]
    if states[0].metrics["misfits"]:
        raise ValueError(
            f"every length must be between 1 and the capacity of {capacity}"
        )
    n_sequences = 0
    while states[-1].metrics["waiting"]:
        entries = _range_partition_and_sort(states[-1].rows.where(f"NOT ({IS_PLACED})"))
        step = _Superstep.plan(entries, capacity, n_sequences)
        states.append(
            materialize(step.update_gaps(step.match(entries)), waiting=n_unassigned)
        )
        n_sequences += step.n_new
    placed = reduce(
        lambda a, b: a.union(b), (state.rows.where(IS_PLACED) for state in states)
    )
    return placed.select("item.*", "sequence_id", "offset")


def min_additional_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, given piece and gap counts by size.

    Pieces of at least a given size only fit gaps of at least that size, which gives one bound by
    total volume and another by count.
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(len(piece_counts))
    excess_volume, n_pieces, n_gaps = (
        np.cumsum(by_size[::-1])[::-1]
        for by_size in ((piece_counts - gap_counts) * sizes, piece_counts, gap_counts)
    )
    count_bounds = (
        -((n_gaps[size::size].sum() - n_pieces[size]) // (capacity // size))
        for size in np.flatnonzero(piece_counts)
    )
    return int(max(0, -(-excess_volume.max() // capacity), *count_bounds))


def _range_partition_and_sort(entries: DataFrame) -> DataFrame:
    """Add the sort key `position` and its `range`. A frequent size spans several ranges."""
    position = expr("int(item IS NOT NULL) - 2 * size + pmod(tie, 1048576) / 1048576D")
    return with_quantile_slices(
        entries.withColumn("position", position), col("position"), "range"
    )


@dataclass(frozen=True)
class _Superstep:
    """Shared parameters that let tasks scan their ranges independently in one superstep."""

    capacity: int
    smallest: int
    largest: int
    max_slots: int
    first_new: int
    n_new: int
    depth_before_range: np.ndarray

    @classmethod
    def plan(cls, entries: DataFrame, capacity: int, first_new_id: int) -> "_Superstep":
        """Plan a superstep from entry counts. Collects at most two rows per size plus one per range."""
        is_piece_col = col("item").isNotNull().alias("is_piece")
        histogram = entries.groupBy("range", "size", is_piece_col).count().toArrow()
        range_id, size, is_piece, count = (
            column.to_numpy() for column in histogram.columns
        )
        piece_counts, gap_counts = np.zeros((2, capacity + 1), np.int64)
        np.add.at(piece_counts, size[is_piece], count[is_piece])
        np.add.at(gap_counts, size[~is_piece], count[~is_piece])
        smallest, largest = np.flatnonzero(piece_counts)[[0, -1]].tolist()
        # Give a gap one slot per multiple of the largest piece size, so that short pieces don't
        # each need a superstep. Cap the slots, since any beyond the piece count would go unused.
        max_slots = int(-(-piece_counts.sum() // max(gap_counts[largest:].sum(), 1)))
        slots = np.clip(size // largest, 1, max_slots) * (size >= smallest)
        depth_deltas = np.zeros(range_id.max() + 1, np.int64)
        np.add.at(depth_deltas, range_id, count * np.where(is_piece, -1, slots))
        n_new = min_additional_sequences(piece_counts, gap_counts)
        return cls(
            capacity,
            smallest,
            largest,
            max_slots,
            first_new_id,
            n_new,
            lengths_to_offsets(depth_deltas),
        )

    def match(self, entries: DataFrame) -> DataFrame:
        """Match pieces to gaps, adding the gap's `sequence_id` and `room`. Keeps one row per gap.

        Stack depths of 0 and below represent the slots of newly opened sequences.
        """
        is_gap = col("item").isNull()
        size = col("size")
        top = col("top")
        depth = col("depth")
        slots = expr(f"least(greatest(size DIV {self.largest}, 1), {self.max_slots})")
        range_window = Window.partitionBy("range").orderBy("position", "tie")
        base_depth = get(constant_array(self.depth_before_range, "bigint"), "range")
        depth_delta = F.sum(when(is_gap, slots).otherwise(-1))
        with_stack_top = entries.where(size >= self.smallest).withColumn(
            "top",
            base_depth
            + depth_delta.over(range_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        depths = when(is_gap, sequence(top - slots + 1, top)).otherwise(array(top + 1))
        # Each depth partition contains at most one gap and one piece of each size.
        depth_window = Window.partitionBy("depth").orderBy("position")
        gap = struct("sequence_id", size.alias("room"))
        new_gap = struct(
            (self.first_new + -depth % max(self.n_new, 1)).alias("sequence_id"),
            lit(self.capacity).cast("bigint").alias("room"),
        )
        has_new_slot = -depth < self.n_new * (self.capacity // self.largest)
        best_fit_gap = coalesce(
            lag(gap).over(depth_window), when(has_new_slot, new_gap)
        )
        return (
            with_stack_top.withColumn("depth", explode(depths))
            .withColumn("gap", when(is_gap, gap).otherwise(best_fit_gap))
            .where(~is_gap | (depth == top))
            .select(
                "item", when(is_gap, 0).otherwise(size).alias("size"), "tie", "gap.*"
            )
        )

    def update_gaps(self, matched: DataFrame) -> DataFrame:
        """Return the next state: the pieces with their offsets, and the remaining gaps."""
        unassigned_salt = when(expr(IS_UNASSIGNED), col("tie"))
        sequence_window = Window.partitionBy("sequence_id", unassigned_salt).orderBy(
            desc("size"), "tie"
        )
        running_window = sequence_window.rowsBetween(Window.unboundedPreceding, 0)
        with_free_space = matched.withColumns(
            {
                "free": col("room") - F.sum("size").over(running_window),
                "is_last": lead("size").over(sequence_window).isNull(),
            }
        )
        return with_free_space.selectExpr(f"""stack(2,
                item, size, tie, sequence_id, {self.capacity} - free - size,
                NULL, IF(is_last, free, 0L), xxhash64(sequence_id), sequence_id, NULL
            ) AS (item, size, tie, sequence_id, offset)""").where("size > 0")
