from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, read_stored_rows, split_words
from tests.llm.test_jaccard import brute_force_components
from tests.llm.test_packing import assert_pieces_match, count_sequences
from tripstrata.sources.datasets import dataset_path


@pytest.fixture
def inputs_of_stages(monkeypatch) -> list[pa.Table]:
    """Capture each pipeline stage's input documents as an Arrow table."""
    captured_inputs = []

    def spy_on(stage):
        def wrapper(spark, documents_df, sf_dir):
            captured_inputs.append(documents_df.toArrow())
            return stage(spark, documents_df, sf_dir)

        return wrapper

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return captured_inputs


def write_corpus(output_dir, documents: pa.Table, data_dir: str) -> str:
    pq.write_table(documents, output_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(dataset_path(data_dir, "labels")), output_dir / "labels.parquet"
    )
    return str(output_dir)


def test_each_stage_consumes_previous_stage_output(
    spark, sample_dir, tmp_path, inputs_of_stages
):
    stored_table = pq.read_table(dataset_path(sample_dir, "documents"))
    edge_cases = [
        {"doc_id": n if n is None else n + 10**6, "text": text}
        for n, text in EDGE_CASE_ROWS
    ]
    documents = pa.concat_tables(
        [stored_table, pa.Table.from_pylist(edge_cases, stored_table.schema)]
    )
    documents = documents.append_column("size", documents["lang"])
    packed_table = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents, sample_dir)
    ).toArrow()
    assert all(
        table.column_names == documents.column_names for table in inputs_of_stages
    )
    raw, filtered, deduplicated, mixed = (
        Counter(collect_rows(table)) for table in inputs_of_stages
    )

    removed_ids = {row[0] for row in raw - filtered}
    labels = read_stored_rows(sample_dir, "labels", "doc_id", "toxic")
    toxic_ids, clean_ids = (
        {doc_id for doc_id, label in labels if label == value} for value in (1, 0)
    )
    assert filtered < raw
    assert len(removed_ids & toxic_ids) >= 0.8 * len(toxic_ids) and len(
        removed_ids & clean_ids
    ) <= 0.02 * len(clean_ids)

    components = brute_force_components(
        [row[:2] for row in filtered], 5, Fraction(4, 5)
    )
    assert deduplicated < filtered
    assert Counter(row[0] for row in deduplicated.elements()) == Counter(
        {row[2] for row in components}
    )

    words_in, words_out = (
        sum(len(split_words(row[1])) for row in rows.elements())
        for rows in (deduplicated, mixed)
    )
    assert mixed.keys() < deduplicated.keys() and 1 < max(mixed.values()) <= 3
    assert words_out == pytest.approx(words_in, rel=0.05)

    assert_pieces_match(packed_table, [row[:2] for row in mixed.elements()], 4096)
    n_tokens = sum(packed_table["length"].to_pylist())
    assert count_sequences(packed_table.to_pandas(), 4096) < 1.02 * n_tokens / 4096


def test_empty_corpus_passes_all_stages(spark, sample_dir, tmp_path):
    documents = pq.read_schema(dataset_path(sample_dir, "documents")).empty_table()
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents, sample_dir)
    ).isEmpty()
