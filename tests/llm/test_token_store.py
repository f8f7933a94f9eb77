import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, as_bytes, ids_of, read_stored_rows
from tripstrata.llm.addressable import TokenFile, encode_file
from tripstrata.llm.arrays import Ragged
from tripstrata.llm.jobs import stored_token_ids
from tripstrata.llm.token_store import TokenStore


def build_reference_store(rows) -> list[tuple]:
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    offsets = accumulate((len(ids_of(text)) for _, text in sorted_rows), initial=0)
    return [
        (doc_id, offset, len(ids_of(text)), as_bytes(ids_of(text)))
        for (doc_id, text), offset in zip(sorted_rows, offsets)
    ]


@pytest.mark.parametrize("n_ids", [1, 256, 257, 70_000])
def test_tokens_round_trip_via_bulk_and_random_access_at_any_code_depth(
    n_ids, tmp_path
):
    rng = np.random.default_rng(0)
    token_ids = (
        rng.permutation(np.r_[:n_ids, rng.zipf(1.3, 1000) % n_ids]).astype("<u4") * 3
    )
    tokens = Ragged(token_ids, np.array([0, 1, 500, len(token_ids)]))
    (tmp_path / "file").write_bytes(
        b"".join(encode_file(pa.array([None, -1, 7]), tokens))
    )
    token_file = TokenFile(np.memmap(tmp_path / "file", mode="r"))
    positions = rng.permutation(len(token_ids))
    assert token_file.doc_ids.to_pylist() == [None, -1, 7]
    assert np.array_equal(token_file.at(positions), token_ids[positions])
    assert all(map(np.array_equal, token_file.documents(), tokens))
    with pytest.raises(IndexError):
        token_file.at([len(token_ids)])


def test_token_file_rejects_invalid_format():
    with pytest.raises(ValueError, match="not a file"):
        TokenFile(b"PAR1" * 30)


def test_corpus_round_trips_through_token_store(spark, tiny_dir):
    expected = build_reference_store(
        read_stored_rows(tiny_dir, "documents", "doc_id", "text")
    )
    checksums = [
        (*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in expected
    ]
    assert_rows_equal(stored_token_ids(spark, tiny_dir), checksums)


def test_edge_case_rows_round_trip_across_files_with_random_access(
    spark, odd_documents, encoder, tmp_path
):
    store = TokenStore(spark, str(tmp_path))
    store.write(odd_documents, encoder, file_tokens=5)
    # Simulate a partial file orphaned by a task whose executor was lost.
    (tmp_path / "files/000000-000000000000-lost.dac").write_bytes(b"half a file")
    expected = build_reference_store(EDGE_CASE_ROWS)
    assert store.manifest().count() > 4
    assert_rows_equal(store.documents(), expected)

    token_ids = np.frombuffer(
        b"".join(token_bytes for *_, token_bytes in expected), "<u4"
    ).tolist()
    stored_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.dac"))
    assert stored_bytes < 1.5 * len(token_ids)
    valid_positions = [0, 0, *range(1, len(token_ids), 97), len(token_ids) - 1]
    positions_df = spark.createDataFrame(
        zip([*valid_positions, -1, len(token_ids), None]), "position bigint"
    )
    assert_rows_equal(
        store.tokens_at(positions_df),
        [(pos, token_ids[pos]) for pos in valid_positions],
    )
    with pytest.raises(FileExistsError):
        store.write(odd_documents, encoder)


def test_empty_input_writes_empty_store(spark, no_documents, encoder, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(no_documents, encoder)
    assert store.documents().isEmpty()
