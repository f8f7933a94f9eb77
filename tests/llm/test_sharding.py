from collections import Counter

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import read_stored_rows
from tripstrata.llm.jobs import SHARDS, document_shards
from tripstrata.llm.sharding import assign_shards, build_lookup_table, write_shards

SHARD_NAMES = [f"shard {number}" for number in range(10)]


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    lookup_table = build_lookup_table(SHARD_NAMES, 1009)
    assert set(Counter(lookup_table).values()) == {100, 101}
    assert lookup_table == build_lookup_table(SHARD_NAMES[::-1], 1009)


def test_removing_shard_reassigns_few_slots_among_remaining_shards():
    before = build_lookup_table(SHARD_NAMES, 10_007)
    after = build_lookup_table(SHARD_NAMES[1:], 10_007)
    assert sum(
        old not in (new, SHARD_NAMES[0]) for old, new in zip(before, after)
    ) < 0.02 * len(before)


@pytest.mark.parametrize(
    ("shards", "size"),
    [(SHARD_NAMES, 1000), (SHARD_NAMES, 7), ([], 7), (["a", "a"], 7)],
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_document_shards_match_lookup_table(spark, sample_dir):
    lookup_table = build_lookup_table(SHARDS)
    sharded_rows = document_shards(spark, sample_dir).collect()
    documents = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected_sizes = sorted((doc_id, len(text.encode())) for doc_id, text in documents)
    assert sorted((row.doc_id, row.n_bytes) for row in sharded_rows) == expected_sizes
    assert all(row.shard == lookup_table[row.slot] for row in sharded_rows)
    assert max(Counter(row.shard for row in sharded_rows).values()) < 2.5 * len(
        sharded_rows
    ) / len(SHARDS)


def test_edge_case_rows_are_preserved_and_shard_assignment_avoids_shuffle(
    odd_documents, tmp_path
):
    stored_df = write_shards(
        odd_documents, str(tmp_path / "shards"), SHARD_NAMES, table_size=101
    )
    assert_rows_equal(
        stored_df.drop("slot", "shard"), collect_rows(odd_documents.drop("slot"))
    )
    assert stored_df.where("doc_id = 50").select("shard").distinct().count() == 1
    plan = (
        assign_shards(odd_documents, SHARD_NAMES, table_size=101)
        ._jdf.queryExecution()
        .toString()
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_empty_input_returns_no_shards(no_documents, tmp_path):
    assert write_shards(
        no_documents, str(tmp_path / "shards"), SHARD_NAMES, table_size=101
    ).isEmpty()
