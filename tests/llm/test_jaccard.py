from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    TextGenerator,
    create_documents_df,
    get_shingles,
    read_stored_rows,
)
from tripstrata.llm import jaccard
from tripstrata.llm.arrays import Ragged, lengths_to_offsets
from tripstrata.llm.candidates import merge_overlapping_cells
from tripstrata.llm.jaccard import (
    JoinSettings,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from tripstrata.llm.jobs import near_copy_components
from tripstrata.llm.partenum import PartEnum


def brute_force_components(rows, width: int, threshold: Fraction) -> list[tuple]:
    shingle_sets = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for (id_a, a), (id_b, b) in combinations(
        (s for s in shingle_sets if s[0] is not None and s[1]), 2
    ):
        if components[id_a] is not components[id_b]:
            n_shared = len(a & b)
            if n_shared >= threshold * (len(a) + len(b) - n_shared):
                merged = components[id_a] | components[id_b]
                components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles), min(components[doc_id]))
        for doc_id, shingles in shingle_sets
    ]


@given(
    threshold=st.sampled_from(["1/3", "4/5", "9/10", "1"]).map(Fraction),
    shape=st.sampled_from([(2, 1), (3, 1), (4, 2)]),
    n_shared=st.integers(1, 300),
    split_ratio=st.floats(0, 1),
    seed=st.integers(0, 2**32),
)
@settings(deadline=None, max_examples=1000)
def test_sets_at_threshold_share_a_signature(
    threshold, shape, n_shared, split_ratio, seed
):
    n_different = int(n_shared / threshold) - n_shared
    features = np.random.default_rng(seed).integers(
        2**64, size=n_shared + n_different, dtype="u8"
    )
    n_first_only = int(split_ratio * n_different)
    sets = [
        np.sort(features[: n_first_only + n_shared]),
        np.sort(features[n_first_only:]),
    ]
    ragged = Ragged(
        np.concatenate(sets),
        lengths_to_offsets(np.array([len(features) for features in sets])),
    )
    weights = np.where(ragged.values % 3, 64, 1)
    rows, signatures = PartEnum(threshold, *shape).signatures(ragged, weights)
    assert set(signatures[rows == 0]) & set(signatures[rows == 1])


def test_unrelated_sets_with_common_boilerplate_share_no_signature():
    features = np.random.default_rng(0).integers(2**64, size=(500, 200), dtype="u8")
    features[:, :100] = features[0, :100]
    sets = Ragged.from_matrix(np.sort(features))
    weights = np.where(np.isin(sets.values, features[0, :100]), 1, 64)
    _, signatures = PartEnum(Fraction(4, 5)).signatures(sets, weights)
    assert len(set(signatures)) == len(signatures)


def test_corpus_components_match_brute_force(spark, tiny_dir):
    rows = read_stored_rows(tiny_dir, "documents", "doc_id", "text")
    expected = brute_force_components(rows, 3, Fraction(9, 10))
    assert_rows_equal(near_copy_components(spark, tiny_dir), expected)


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8")])
def test_small_blocks_preserve_large_components_near_threshold(spark, width, threshold):
    generator = TextGenerator(width)
    original = generator.text(120)
    shared_prefix = generator.text(60)
    chain = [generator.text(100)]
    for _ in range(30):
        chain.append(generator.edited(chain[-1], 1))
    texts = [
        *[original] * 100,
        *(generator.edited(original, generator.randint(1, 5)) for _ in range(250)),
        *(
            f"{shared_prefix} {generator.text(generator.randint(1, 20))}"
            for _ in range(80)
        ),
        *(generator.text(generator.randint(1, 2)) for _ in range(80)),
        *chain,
        generator.edited(LONG_TEXT, 200),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *zip(generator.sample(range(100, 10**6), len(texts)), texts),
    ]
    generator.shuffle(rows)
    join_settings = JoinSettings(width, float(threshold), block_documents=24)
    actual = find_similarity_components(
        create_documents_df(spark, rows, partitions=4), join_settings
    )
    expected = brute_force_components(rows, width, Fraction(threshold))
    assert_rows_equal(actual, expected)
    assert 150 < max(Counter(component for *_, component in expected).values()) < 340


def test_finds_all_similar_pairs_of_representatives(spark):
    generator = TextGenerator(0)
    original = generator.text(100)
    texts = [original, original.upper().replace("É", "é").replace("Ü", "ü"), None]
    texts += [generator.edited(original, 2) for _ in range(40)]
    result = find_similar_pairs(
        create_documents_df(spark, enumerate(texts)), JoinSettings(block_documents=8)
    )
    shingle_sets = [get_shingles(text, 5) for text in texts]
    members = [
        (i, len(shingles), shingle_sets.index(shingles))
        for i, shingles in enumerate(shingle_sets)
    ]
    similarities = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(
            sorted({representative for *_, representative in members}), 2
        )
    )
    assert_rows_equal(result.members, members)
    assert_rows_equal(result.pairs, [pair for pair in similarities if pair[2] >= 0.8])


def test_keeps_one_complete_row_per_component(spark):
    duplicates = [
        (60, "a b c d e f"),
        (60, "u v w x y z"),
        (59, "A B C D E F"),
        (61, "u v w x y z"),
    ]
    documents = create_documents_df(
        spark, [*EDGE_CASE_ROWS, *duplicates, (None, "one")]
    )
    deduplicated = drop_near_duplicates(documents)
    expected = set(
        collect_rows(
            documents.where("(doc_id IN (60, 61) OR text = 'ONE') IS NOT TRUE")
        )
    )
    assert deduplicated.columns == documents.columns
    assert_rows_equal(deduplicated, expected)


def test_heavily_duplicated_row_is_compared_and_kept_once(spark, monkeypatch):
    generator = TextGenerator(1)
    original = generator.text(200)
    other_rows = [(9, generator.edited(original, 1)), (11, generator.text(200))]
    documents = create_documents_df(
        spark, [*[(7, original)] * 600, *other_rows], partitions=3
    )
    compared_ids = []
    original_connect = jaccard._connect

    def connect_spy(members, *args, **kwargs):
        compared_ids.extend(row.doc_id for row in members.select("doc_id").collect())
        return original_connect(members, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_connect", connect_spy)
    assert_rows_equal(drop_near_duplicates(documents).select("doc_id"), [(7,), (11,)])
    assert sorted(compared_ids) == [7, 9]


def test_large_near_duplicate_group_averages_about_one_cell_per_document(
    spark, monkeypatch
):
    generator = TextGenerator(2)
    original = generator.text(200)
    rows = list(
        enumerate(
            generator.edited(original, generator.randint(1, 16)) for _ in range(600)
        )
    )
    member_counts = []
    original_connect = jaccard._connect

    def connect_spy(members, *args, **kwargs):
        member_counts.append(members.count())
        return original_connect(members, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_connect", connect_spy)
    actual = find_similarity_components(create_documents_df(spark, rows, partitions=4))
    assert_rows_equal(actual, brute_force_components(rows, 5, Fraction(4, 5)))
    assert sum(member_counts) < 1.5 * len(rows)


def test_merges_cells_only_when_it_reduces_comparisons(spark):
    mergeable = {1: range(100), 2: range(10, 105), 3: [0, 1]}
    unmerged = {4: [0, 500], 5: range(1000, 1100)}
    unmerged |= {10 + n: [1000 + n, 1001 + n, 2000 + n] for n in range(90)}

    def to_rows(cells: dict) -> list[tuple]:
        return [(doc_id, cell) for cell, doc_ids in cells.items() for doc_id in doc_ids]

    cells = spark.createDataFrame(
        to_rows(mergeable | unmerged), "doc_id bigint, cell bigint"
    )
    assert_rows_equal(
        merge_overlapping_cells(cells), to_rows({1: range(105)} | unmerged)
    )


def test_empty_input_returns_no_components(no_documents):
    assert find_similarity_components(no_documents).isEmpty()


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JoinSettings(threshold=0)
