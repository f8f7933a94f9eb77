"""Tests for toxicity scoring. The insults are synthetic test data."""

import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TextGenerator,
    create_documents_df,
    assign_fold,
    read_stored_rows,
)
from tripstrata.llm.dictionaries import (
    Dictionaries,
    DictionarySettings,
    train_dictionaries,
)
from tripstrata.llm.jobs import toxicity_scores
from tripstrata.llm.toxicity import drop_toxic, score_toxicity

INSULTS = ["fopdoodle", "gobermouch", "jackanape", "quisby", "zounderkite"]
LABELS_SCHEMA = "doc_id bigint, toxic int, text string"


def create_labels_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "extra") for row in rows], LABELS_SCHEMA
    ).coalesce(1)


def test_held_out_f1_score_meets_threshold(spark, sample_dir):
    labels_pdf = pd.DataFrame(read_stored_rows(sample_dir, "labels", "doc_id", "toxic"))
    scores_pdf = toxicity_scores(spark, sample_dir).toPandas()
    assert list(scores_pdf.held_out) == [
        assign_fold(doc_id, 3) == 1 for doc_id in scores_pdf.doc_id
    ]
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.7)).all()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        labels_pdf.set_axis(["doc_id", "toxic"], axis=1)
    )
    true_positives = held_out_pdf.predicted @ held_out_pdf.toxic
    assert (
        2 * true_positives / (held_out_pdf.predicted.sum() + held_out_pdf.toxic.sum())
        >= 0.8
    )


def test_drops_only_toxic_rows_regardless_of_insult_position(spark):
    generator = TextGenerator(2)

    def make_text(n_words: int, n_insults: int) -> str:
        words = generator.words(n_words) + generator.choices(INSULTS, k=n_insults)
        return " ".join(generator.sample(words, len(words)))

    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100, 400)]
    labelled = [
        (n, make_text(generator.choice([9, 80, 600]), 3 * toxic)) for n, toxic in labels
    ]
    unlabelled = [
        (500, generator.text(3000) + " JACKANAPE, Fopdoodle! quisby...zounderkite"),
        (None, make_text(40, 4)),
        (50, make_text(40, 4)),
    ]
    documents_df = create_documents_df(spark, [*EDGE_CASE_ROWS, *labelled, *unlabelled])
    edge_case_labels = [(None, 1), (101, None), (104, 0), (9999, 1)]
    settings = DictionarySettings(sample_documents=60)
    filtered_df = drop_toxic(
        documents_df,
        create_labels_df(spark, labels + edge_case_labels),
        settings=settings,
    )
    clean_rows = [*EDGE_CASE_ROWS, *(row for row in labelled if row[0] % 4)]
    assert_rows_equal(filtered_df, collect_rows(create_documents_df(spark, clean_rows)))


def test_duplicate_rows_do_not_change_dictionaries(spark):
    generator = TextGenerator(3)
    rows = [(n, generator.text(40) + " fopdoodle" * (n % 2)) for n in range(80)]
    labels_df = spark.createDataFrame(
        [(n, n % 2 == 1) for n in range(80)], ["doc_id", "toxic"]
    )
    baseline, with_duplicates = (
        train_dictionaries(
            create_documents_df(spark, training_rows).select("doc_id", "text"),
            labels_df,
        )
        for training_rows in (rows, rows + [rows[1]] * 200)
    )
    assert b"fopdoodle" in baseline.toxic and with_duplicates == baseline


def test_detects_short_insult_regardless_of_prefix_and_window_offset(spark):
    common_entry = b" over and over again \0"
    dictionaries = Dictionaries(b" dolt \0" + common_entry, common_entry)
    prefixes = [
        f"{'x' * (n % 7)} {'over and over again ' * (n // 7)}" for n in range(150)
    ]
    texts = [prefix + suffix for prefix in prefixes for suffix in ("dolt", "colt")]
    profile = dictionaries.gain_profile(col("text"))
    hits_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", profile["hits"][0]
    )
    assert_rows_equal(
        hits_df, [(n, text.count("dolt")) for n, text in enumerate(texts)]
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_scores_are_zero_without_positive_labels(spark, odd_documents, labels):
    scores_df = score_toxicity(odd_documents, create_labels_df(spark, labels)).select(
        "doc_id", "score"
    )
    assert_rows_equal(scores_df, [(doc_id, 0.0) for doc_id, _ in EDGE_CASE_ROWS])


def test_empty_input_returns_no_scores(spark, no_documents):
    assert score_toxicity(no_documents, create_labels_df(spark, [(1, 1)])).isEmpty()
