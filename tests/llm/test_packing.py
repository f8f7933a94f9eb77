import bisect
import random
import zlib
from collections import Counter

import pandas as pd
import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, as_bytes, ids_of, read_stored_rows
from tripstrata.llm.jobs import packed_documents
from tripstrata.llm.packing import assemble_sequences, pack_best_fit, pack_documents

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def compute_reference_pieces(rows, capacity: int) -> list[tuple]:
    return [
        (doc_id, start // capacity, start, len(token_ids), as_bytes(token_ids))
        for doc_id, text in rows
        for start in range(0, len(ids_of(text)), capacity)
        for token_ids in [ids_of(text)[start : start + capacity]]
    ]


def assert_pieces_match(packed, rows, capacity: int) -> None:
    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in compute_reference_pieces(rows, capacity)
    ]
    assert_rows_equal(packed.select(PIECE_COLUMNS), expected)


def count_sequences(packed_pdf: pd.DataFrame, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, then return their count."""
    for _, pieces in packed_pdf.sort_values("offset").groupby("sequence_id"):
        assert list(pieces.offset) == list(pieces.length.cumsum() - pieces.length)
        assert pieces.length.sum() <= capacity
    return packed_pdf.sequence_id.nunique()


def count_best_fit_bins(lengths, capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def test_corpus_packing_is_close_to_sequential_best_fit(spark, tiny_dir):
    packed_table = packed_documents(spark, tiny_dir).toArrow()
    assert_pieces_match(
        packed_table, read_stored_rows(tiny_dir, "documents", "doc_id", "text"), 4096
    )
    n_reference_bins = count_best_fit_bins(packed_table["length"].to_pylist(), 4096)
    assert count_sequences(packed_table.to_pandas(), 4096) <= n_reference_bins + 1


def test_edge_case_rows_are_packed_and_assembled_losslessly(odd_documents, encoder):
    packed_df = pack_documents(odd_documents, encoder, 64)
    assert_pieces_match(packed_df, EDGE_CASE_ROWS, 64)
    sequences = assemble_sequences(packed_df, odd_documents, encoder, 64).collect()
    assert len(sequences) == count_sequences(packed_df.toPandas(), 64)
    actual = Counter(
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in sequences
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 64])
    )
    assert actual == Counter(
        (doc_id, token_bytes)
        for doc_id, *_, token_bytes in compute_reference_pieces(EDGE_CASE_ROWS, 64)
    )


def test_pieces_use_best_fit_bin_and_fall_back_to_next_on_conflict(spark):
    pieces_df = spark.createDataFrame(
        enumerate([55, 60, 70, 80, 30, 29, 28, 20]), ["id", "length"]
    )
    sequences = (
        pack_best_fit(pieces_df, 100)
        .toPandas()
        .groupby("sequence_id")
        .length.apply(sorted)
    )
    assert sorted(sequences) == [[20, 80], [28, 55], [29, 60], [30, 70]]


def test_skewed_lengths_pack_efficiently_and_independently_of_partitioning(
    spark, configure
):
    rng = random.Random(0)
    lengths = [3] * 2000 + [rng.randint(1, 50) for _ in range(3000)]
    pieces_df = spark.createDataFrame(enumerate(lengths), ["size", "length"])
    packed_table = pack_best_fit(pieces_df, 50).toArrow()
    assert_rows_equal(packed_table.select(["size", "length"]), enumerate(lengths))
    assert count_sequences(packed_table.to_pandas(), 50) <= 1.01 * count_best_fit_bins(
        lengths, 50
    )
    configure("spark.sql.shuffle.partitions", 7)
    assert_rows_equal(
        pack_best_fit(pieces_df.repartition(3), 50), collect_rows(packed_table)
    )


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and"):
        pack_best_fit(spark.createDataFrame([(length,)], "length int"), 10)


def test_empty_input_returns_no_pieces(no_documents, encoder):
    packed_df = pack_documents(no_documents, encoder, 64)
    assert (
        packed_df.columns == [*PIECE_COLUMNS, "sequence_id", "offset"]
        and packed_df.isEmpty()
    )
