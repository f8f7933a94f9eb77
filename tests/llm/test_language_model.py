import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    assign_fold,
    read_stored_rows,
    split_words,
)
from tripstrata.llm.arrays import Ragged, lengths_to_offsets
from tripstrata.llm.jobs import language_model_scores
from tripstrata.llm.language_model import TrainingSettings, train_language_model
from tripstrata.llm.markov import Counts, HiddenMarkovModel

END_TOKEN = " "


def compute_reference_scores(train_rows, rows) -> list[tuple]:
    counts = Counter(
        token for _, text in train_rows for token in [*split_words(text), END_TOKEN]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        )
        for doc_id, text in rows
        for tokens in [[*split_words(text), END_TOKEN]]
    ]


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    start_probs, *transitions = rng.dirichlet(np.ones(3), 4)
    model = HiddenMarkovModel(
        start_probs, np.array(transitions), rng.uniform(0.1, 3, (4, 3))
    )
    sequences = [[2], [0, 1, 3, 3, 1], [1, 0], [3, 2, 1, 0, 0]]
    expected, lifts = np.zeros(Counts.size(4, 3)), []
    counts = Counts.view(expected, 3)
    for symbols in sequences:
        weights = {
            path: model.starts[path[0]]
            * math.prod(model.transitions[step] for step in pairwise(path))
            * math.prod(model.lifts[pair] for pair in zip(symbols, path))
            for path in product(range(3), repeat=len(symbols))
        }
        lifts.append(sum(weights.values()))
        for path, weight in weights.items():
            counts.starts[path[0]] += weight / lifts[-1]
            for step in pairwise(path):
                counts.transitions[step] += weight / lifts[-1]
            np.add.at(counts.emissions, (symbols, path), weight / lifts[-1])
    counts.log10_lift[:] = np.log10(lifts).sum()

    ragged = Ragged(
        np.concatenate(sequences),
        lengths_to_offsets(np.array(list(map(len, sequences)))),
    )
    actual = np.zeros_like(expected)
    model.add_expected_counts(ragged, Counts.view(actual, 3))
    assert actual == pytest.approx(expected)
    assert model.log10_lifts(ragged) == pytest.approx(np.log10(lifts))


def test_unigram_scores_match_reference_and_hmm_improves_held_out_scores(
    spark, sample_dir
):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    train_rows = [row for row in rows if assign_fold(row[0], 10)]
    scores = language_model_scores(spark, sample_dir).toArrow()
    unigram_scores = scores.select(["doc_id", "n_tokens", "n_known", "base_score"])
    assert_rows_equal(unigram_scores, compute_reference_scores(train_rows, rows))
    train, held_out = (split for _, split in scores.to_pandas().groupby("held_out"))
    assert sorted(train.doc_id) == [doc_id for doc_id, _ in train_rows]
    assert set(held_out.train_tokens) == {train.n_tokens.sum()}
    assert (held_out.score - held_out.base_score).sum() > 0.25 * held_out.n_tokens.sum()


def test_text_probabilities_sum_to_one(spark):
    texts = [""] * 60 + ["a"] * 6 + ["a b"]
    settings = TrainingSettings(n_states=2, n_symbols=3, tolerance=1)
    model = train_language_model(create_documents_df(spark, enumerate(texts)), settings)
    all_texts = [
        " ".join(words) for n in range(8) for words in product("ab?", repeat=n)
    ]
    scores = (
        model.score(create_documents_df(spark, enumerate(all_texts))).toPandas().score
    )
    assert (10**scores).sum() == pytest.approx(1, abs=1e-4)


def test_unconverged_model_with_few_symbols_scores_edge_cases(
    spark, odd_documents, caplog
):
    train_rows = EDGE_CASE_ROWS[::2]
    settings = TrainingSettings(n_states=3, n_symbols=20, max_passes=1)
    model = train_language_model(create_documents_df(spark, train_rows), settings)
    scores = model.score(odd_documents).toArrow()
    assert not model.converged and "not converged" in caplog.text
    assert_rows_equal(
        scores.drop_columns("score"),
        compute_reference_scores(train_rows, EDGE_CASE_ROWS),
    )
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())


def test_training_and_scoring_handle_empty_input(spark, no_documents):
    model = train_language_model(no_documents)
    assert_rows_equal(
        model.score(create_documents_df(spark, [(1, "new words")])),
        [(1, 3, 0, 0.0, 0.0)],
    )
    assert model.score(no_documents).isEmpty()
