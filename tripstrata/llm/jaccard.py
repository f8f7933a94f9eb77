"""An exact Jaccard self-join on word shingles, returning connected components or similar pairs.

Documents with identical shingle sets share one representative. PartEnum signatures assign the
representatives to candidate cells, which are verified against the full sets. A task emits only
component membership, so a cluster of n near-duplicates produces n rows rather than n squared.

A cell too large for one task is verified in blocks. Its highest-degree document (the hub) is then
replicated to every block, which resolves most members of a near-duplicate cluster. Only the
unresolved documents are compared against all blocks, so no connection is missed.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tripstrata.llm.arrays import Ragged, run_starts
from tripstrata.llm.candidates import (
    assign_cells,
    assign_leaders,
    merge_overlapping_cells,
    compute_signatures,
)
from tripstrata.llm.frames import select_id_and_text
from tripstrata.llm.partenum import PartEnum
from tripstrata.llm.words import shingle_sets, text_slices
from tripstrata.operators.graph import connected_components
from tripstrata.operators.joins import join_lookup
from tripstrata.schemas import to_ddl
from tripstrata.sources.scratch import Materialized, materialize

COMPONENT_COLUMN_TYPES = {
    "cell": "bigint",
    "doc_id": "bigint",
    "root": "bigint",
    "n_links": "bigint",
}
PAIR_COLUMN_TYPES = {"doc_id": "bigint", "other_id": "bigint", "similarity": "double"}
FEATURES_PER_BATCH = 2048


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the similarity join.

    Documents match if their sets of `width`-word shingles have a Jaccard similarity of at least
    `threshold`.

    A block holds about `block_documents` documents or `block_shingles` shingles, whichever is
    smaller, with a minimum of two documents. A task holds at most two blocks. Block size does not
    affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    block_documents: int = 1024
    block_shingles: int = 2**19

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "the width must be at least 1, the threshold above 0 and at most 1"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def n_blocks(self, n_shingles: Column) -> Column:
        """Return an aggregate for the number of blocks needed by rows with non-null `n_shingles`."""
        n_documents = count(n_shingles)
        blocks_by_shingles = least(
            F.sum(n_shingles) / self.block_shingles, n_documents / 2
        )
        return ceil(greatest(n_documents / self.block_documents, blocks_by_shingles))


class SimilarityGraph(NamedTuple):
    """Matching `pairs` of representatives, and `members` mapping documents to a `representative`."""

    pairs: DataFrame
    members: DataFrame


def find_similarity_components(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, the smallest id in its component.

    Words are case-folded. A text shorter than the shingle width forms a single shingle; a null or
    wordless text has no shingles and matches nothing. The threshold is inclusive. Each input row
    produces one output row: rows with the same id share a component, and a null id gets a null
    component. Other columns are ignored, and empty input produces empty output.
    """
    representatives, blocks = _generate_candidates(documents, settings)
    with blocks:
        local_components = _connect(blocks.rows, settings, "block")
        if blocks.metrics["split"]:
            split_members = blocks.rows.where("blocks > 1")
            local_components = local_components.union(
                _compare_across_blocks(split_members, local_components, settings)
            )
    similarity_edges = local_components.selectExpr("doc_id AS src", "root AS dst")
    edges = similarity_edges.union(
        representatives.select("doc_id", "representative")
    ).where("src != dst")
    components = connected_components(edges, edges.selectExpr("src AS node"))
    labelled = join_lookup(
        representatives,
        components.withColumnRenamed("node", "doc_id"),
        ["doc_id"],
        "left",
    )
    component_id = coalesce("component", "doc_id").alias("component_id")
    return labelled.select("doc_id", "n_shingles", component_id)


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each component, preserving all columns.

    Ties on that id are broken by a hash of the text. All rows with a null id are kept.
    """
    id_counts = (
        find_similarity_components(documents, settings)
        .groupBy("doc_id", "component_id")
        .count()
    )
    affected_ids = materialize(
        id_counts.where("doc_id != component_id OR count > 1")
    ).rows
    duplicate_ids = affected_ids.where("doc_id = component_id").select("doc_id")
    rows = documents.select("doc_id", struct("*").alias("row"))
    # Spark selects the first row per id within each task, before the shuffle.
    id_window = Window.partitionBy("doc_id").orderBy(xxhash64("row.text"))
    deduplicated = (
        join_lookup(rows, duplicate_ids, ["doc_id"], "left_semi")
        .withColumn("number", row_number().over(id_window))
        .where("number = 1")
    )
    unaffected = rows.join(affected_ids, "doc_id", "left_anti")
    return unaffected.select("row.*").union(deduplicated.select("row.*"))


def find_similar_pairs(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> SimilarityGraph:
    """Find all pairs of distinct shingle sets that match, as in `find_similarity_components`.

    Exact duplicates are not expanded into pairs. Near-duplicates can still produce a quadratic
    number of pairs, so prefer that function when only the components are needed.
    """
    representatives, blocks = _generate_candidates(documents, settings)
    width = settings.width
    threshold = settings.exact_threshold

    def verify_pairs(group: pa.Table) -> pa.Table:
        overlaps, sizes = _count_shared_shingles(group["text"], width)
        doc_ids = group["doc_id"].to_numpy()
        left, right = np.nonzero(
            _meets_threshold(overlaps, sizes, threshold) & (doc_ids[:, None] < doc_ids)
        )
        intersection = overlaps[left, right]
        similarity = intersection / (sizes[left] + sizes[right] - intersection)
        return pa.table(
            [doc_ids[left], doc_ids[right], similarity], list(PAIR_COLUMN_TYPES)
        )

    block_pairs = _replicate_to_block_pairs(
        blocks.rows, lit(0), col("blocks") - 1
    ).groupBy("cell", "low", "high")
    return SimilarityGraph(
        block_pairs.applyInArrow(verify_pairs, to_ddl(PAIR_COLUMN_TYPES)).distinct(),
        representatives,
    )


def _generate_candidates(
    documents: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, Materialized]:
    """Return each document's representative, and the candidate texts by `cell` and `block`."""
    texts = select_id_and_text(documents)
    with materialize(
        compute_signatures(texts, settings.width, PartEnum(settings.exact_threshold))
    ) as signatures:
        representatives = materialize(_with_representatives(signatures.rows)).rows
        leader_assignments = materialize(
            assign_leaders(signatures.rows, signatures.column_bytes["signatures"] // 8)
        )
    cell_assignments = assign_cells(leader_assignments.rows).join(
        _representative_sizes(representatives), "doc_id"
    )
    with leader_assignments, materialize(
        cell_assignments, has_repeats=bool_or("is_repeated")
    ) as members:
        # All rows with the same id go to one block, so they must be deduplicated first.
        distinct_texts = texts.distinct() if members.metrics["has_repeats"] else texts
        merged = merge_overlapping_cells(members.rows)
        cell_sizes = merged.groupBy("cell").agg(
            count("*").alias("count"),
            settings.n_blocks(col("n_shingles")).alias("blocks"),
        )
        candidates = join_lookup(
            merged, cell_sizes.where("count > 1").drop("count"), ["cell"]
        )
        block = pmod(xxhash64("doc_id"), "blocks")
        block_members = candidates.join(distinct_texts, "doc_id").withColumn(
            "block", block
        )
        return representatives, materialize(
            block_members, split=count_if(col("blocks") > 1)
        )


def _with_representatives(signatures: DataFrame) -> DataFrame:
    """Add `representative`, the smallest id among documents with the same shingle set."""
    digests = signatures.select("doc_id", "n_shingles", "digest")
    duplicate_digests = (
        digests.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last")
        .drop("last")
    )
    return join_lookup(digests, duplicate_digests, ["digest"], "left").selectExpr(
        "doc_id", "n_shingles", "IF(first < doc_id, first, doc_id) AS representative"
    )


def _representative_sizes(representatives: DataFrame) -> DataFrame:
    """Return each representative's `doc_id` and `n_shingles`; `is_repeated` flags duplicate ids."""
    return (
        representatives.groupBy("doc_id")
        .agg(
            expr(
                "sum(DISTINCT IF(doc_id = representative, n_shingles, NULL)) AS n_shingles"
            ),
            expr("count(*) > 1 AS is_repeated"),
        )
        .dropna(subset="n_shingles")
    )


def _compare_across_blocks(
    members: DataFrame, block_components: DataFrame, settings: JoinSettings
) -> DataFrame:
    hub = max_by("doc_id", struct("n_links", "doc_id")).alias("hub")
    split_cells = members.select("cell").distinct()
    hubs = materialize(
        block_components.groupBy("cell").agg(hub).join(split_cells, "cell")
    )
    is_hub = expr("doc_id <=> hub")
    target_blocks = when(is_hub, expr("sequence(0L, blocks - 1)")).otherwise(
        array("block")
    )
    with_replicated_hubs = join_lookup(members, hubs, ["cell"]).withColumn(
        "block", explode(target_blocks)
    )
    hub_components = _connect(with_replicated_hubs, settings, "block", first=is_hub)

    resolved = join_lookup(hub_components, hubs, ["cell"]).where("root = hub")
    resolved = resolved.selectExpr("cell", "doc_id", "true AS is_settled").distinct()
    with materialize(members.join(resolved, ["cell", "doc_id"], "left")) as flagged:
        is_unresolved = col("is_settled").isNull()
        n_unresolved_blocks = settings.n_blocks(
            when(is_unresolved, col("n_shingles"))
        ).alias("loose_blocks")
        last_resolved_block = F.max(
            when(is_unresolved, -1).otherwise(col("block"))
        ).alias("last_settled")
        cell_stats = flagged.rows.groupBy("cell").agg(
            n_unresolved_blocks, last_resolved_block
        )
        unresolved_cells = cell_stats.where("loose_blocks > 0")
        # Unresolved documents get their own negatively numbered blocks, paired with every block.
        unresolved_block = -1 - pmod(xxhash64("doc_id"), "loose_blocks")
        last_block = when(is_unresolved, col("last_settled")).otherwise(-1)
        block = when(is_unresolved, unresolved_block).otherwise(col("block"))
        regrouped = join_lookup(flagged.rows, unresolved_cells, ["cell"]).withColumn(
            "block", block
        )
        block_pairs = _replicate_to_block_pairs(
            regrouped, -col("loose_blocks"), last_block
        )
        return hub_components.union(_connect(block_pairs, settings, "low", "high"))


def _replicate_to_block_pairs(
    members: DataFrame, first_block: Column, last_block: Column
) -> DataFrame:
    """Replicate each member per block in the inclusive range; `low` and `high` identify the pair."""
    return members.withColumn(
        "met", explode(sequence(first_block, last_block))
    ).withColumns({"low": least("block", "met"), "high": greatest("block", "met")})


def _connect(
    members: DataFrame, settings: JoinSettings, *keys: str, first: Column | None = None
) -> DataFrame:
    """Find connected components within each group of `cell` and `keys`, omitting unmatched members.

    A component's `root` is the member for which `first` is true, or otherwise the smallest id.
    """
    width = settings.width
    threshold = settings.exact_threshold

    def find_local_components(group: pa.Table) -> pa.Table:
        order = np.lexsort((group["doc_id"].to_numpy(), ~group["first"].to_numpy()))
        adjacency = _meets_threshold(
            *_count_shared_shingles(group["text"].take(order), width), threshold
        )
        doc_ids = group["doc_id"].to_numpy()[order]
        degrees = adjacency.sum(axis=1)
        columns = (
            group["cell"].to_numpy(),
            doc_ids,
            doc_ids[_find_component_roots(adjacency)],
            degrees,
        )
        return pa.table(
            [column[degrees > 0] for column in columns], list(COMPONENT_COLUMN_TYPES)
        )

    is_preferred_root = (lit(False) if first is None else first).alias("first")
    groups = members.select("cell", *keys, "doc_id", "text", is_preferred_root).groupBy(
        "cell", *keys
    )
    return materialize(
        groups.applyInArrow(find_local_components, to_ddl(COMPONENT_COLUMN_TYPES))
    ).rows


def _count_shared_shingles(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise shingle overlap matrix (zero diagonal) and each text's shingle count."""
    shingle_batches = (
        shingle_sets(texts[row_slice], width) for row_slice in text_slices(texts)
    )
    shingles = Ragged.concat(shingle_batches, np.uint64)
    order = np.argsort(shingles.values)
    is_run_start = run_starts(shingles.values[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    feature_ids = np.cumsum(is_run_start[is_shared]) - 1
    text_indices = shingles.owners[order[is_shared]]
    overlaps = np.zeros((len(shingles), len(shingles)), np.int32)
    split_points = np.flatnonzero(run_starts(feature_ids // FEATURES_PER_BATCH))[1:]
    for rows, columns in zip(
        np.split(text_indices, split_points),
        np.split(feature_ids % FEATURES_PER_BATCH, split_points),
    ):
        incidence = np.zeros((len(shingles), columns.max(initial=0) + 1), np.float32)
        incidence[rows, columns] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(overlaps, 0)
    return overlaps, shingles.lengths


def _meets_threshold(
    overlaps: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether each pair's Jaccard similarity meets the threshold, using integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    required_overlaps = (
        np.maximum(-(-numerator * (size + sizes) // (numerator + denominator)), 1)
        for size in sizes
    )
    return np.array(
        [row >= min_overlaps for row, min_overlaps in zip(overlaps, required_overlaps)]
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, using breadth-first search."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
