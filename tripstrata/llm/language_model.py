"""A hidden Markov language model, trained with Baum-Welch on a whole corpus.

Each text is tokenized into case-folded words plus an end token. All token counts are kept in a
distributed table. The most frequent tokens get their own model symbols; rare and unknown tokens
share one symbol and are distinguished by their unigram counts. The broadcast model therefore has
a fixed size, while every word still gets its own probability.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
)

from tripstrata.llm.arrays import Ragged, ranges, slices_by_size
from tripstrata.llm.frames import select_id_and_text, sum_over_batches
from tripstrata.llm.markov import Counts, HiddenMarkovModel
from tripstrata.llm.words import WordSpans, text_slices
from tripstrata.sources.scratch import Materialized, materialize

log = logging.getLogger(__name__)

END_TOKEN = 0
RARE_SYMBOL = 0
SYMBOL_TYPE = np.uint16
PAIRED_SYMBOLS = 256
COUNT_BATCH_BYTES = 16 * 1024**2
TOKENS_PER_BATCH = 2**18
PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, log10_lift double, "
    "rare_tokens array<bigint>"
)


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for Baum-Welch training.

    Training stops when a pass improves the log10 probability per token by less than `tolerance`.
    All tokens are processed, in segments of at most `segment_tokens` so that task memory does not
    depend on the longest text. `smoothing` is added to every count.
    """

    n_states: int = 16
    n_symbols: int = 2**16
    smoothing: float = 0.1
    segment_tokens: int = 256
    tolerance: float = 0.01
    max_passes: int = 20
    seed: int = 0


@dataclass(frozen=True)
class Alphabet:
    """Maps frequent tokens to symbols, numbered from 1 in descending order of frequency."""

    tokens: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame, n_symbols: int) -> "Alphabet":
        """Select the most frequent non-singleton tokens that fit, without splitting tied counts."""
        # Safe to collect: N tokens have fewer than sqrt(2N) distinct counts.
        count_histogram = (
            vocabulary.where("count > 1")
            .groupBy("count")
            .agg(count("*").alias("tokens"))
        )
        counts, tokens_per_count = (
            count_histogram.toArrow().sort_by([("count", "descending")]).columns
        )
        included_counts = counts.to_numpy()[
            np.cumsum(tokens_per_count.to_numpy()) < n_symbols
        ]
        is_frequent = (
            col("count") >= int(included_counts[-1])
            if len(included_counts)
            else lit(False)
        )
        frequent = vocabulary.where(is_frequent).toArrow()
        frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
        return cls(frequent["token"].to_numpy(), frequent["count"].to_numpy())

    def symbols(self, tokens: Ragged) -> Ragged:
        return tokens.with_values(
            (self._index.get_indexer(tokens.values) + 1).astype(SYMBOL_TYPE)
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. `vocabulary` holds the `count` for each hashed `token`."""

    vocabulary: Materialized
    alphabet: Alphabet
    chain: HiddenMarkovModel
    smoothing: float
    converged: bool

    @property
    def train_tokens(self) -> int:
        return self.vocabulary.metrics["tokens"]

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each `doc_id` with `n_tokens`, `n_known` (in-vocabulary tokens) and two scores.

        Both scores are log10 probabilities of the whole text. `base_score` uses only smoothed
        unigram counts; `score` uses the scaled forward algorithm, which does not underflow at any
        length. All out-of-vocabulary words are treated as the same word.

        Each input row produces one output row, including duplicates and rows with a null id. A null
        or empty text is scored as just the end token. Other columns are ignored.
        """
        total = _smoothed_total(self.vocabulary, self.smoothing)
        # Rare tokens are first scored as unknown, and corrected once their counts are joined.
        unigram_log_probs = np.log10(
            (np.append(0, self.alphabet.counts) + self.smoothing) / total
        )
        alphabet, hmm = self.alphabet, self.chain

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _compute_partial_scores(batch, alphabet, unigram_log_probs, hmm)
                for batch in batches
            )

        scored = select_id_and_text(documents).mapInArrow(
            score_batches, PARTIAL_SCORES_SCHEMA
        )
        partial_scores = materialize(
            scored.withColumn("row", monotonically_increasing_id())
        ).rows
        corrections = (
            partial_scores.select("row", explode("rare_tokens").alias("token"))
            .join(self.vocabulary.rows, "token")
            .groupBy("row")
            .agg(
                count("*").alias("n_rare"),
                F.sum(log10(1 + col("count") / self.smoothing)).alias("correction"),
            )
        )
        return partial_scores.join(corrections, "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + coalesce(n_rare, 0) AS n_known",
            "base_score + coalesce(correction, 0) AS base_score",
            "base_score + coalesce(correction, 0) + log10_lift AS score",
        )


def train_language_model(
    documents: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train a language model on every token in `documents`, including duplicate rows.

    With empty input, the model assigns probability 1 to every text. If training does not converge
    within `max_passes`, a warning is logged and the model's `converged` flag is false.
    """
    if not 1 <= settings.n_symbols <= np.iinfo(SYMBOL_TYPE).max + 1:
        raise ValueError("a model has between 1 and 65,536 symbols")
    texts = select_id_and_text(documents).select("text")
    vocabulary = materialize(
        _count_tokens(texts), tokens=coalesce(F.sum("count"), lit(0))
    )
    alphabet = Alphabet.of(vocabulary.rows, settings.n_symbols)
    total = _smoothed_total(vocabulary, settings.smoothing)
    smoothed_counts = alphabet.counts + settings.smoothing
    symbol_probs = np.append(total - smoothed_counts.sum(), smoothed_counts) / total

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens in _tokens_by_slice(batch["text"]):
                yield pa.record_batch({"symbols": alphabet.symbols(tokens).to_binary()})

    with materialize(texts.mapInArrow(encode, "symbols binary")) as encoded:
        bigram_counts = _count_pairs(
            encoded.rows, min(len(symbol_probs), PAIRED_SYMBOLS)
        )
        hmm = HiddenMarkovModel.from_pairs(
            bigram_counts, symbol_probs, settings.n_states, settings.seed
        )
        mean_lift, converged = -math.inf, False
        for _ in range(settings.max_passes):
            counts = _compute_expected_counts(
                encoded.rows, hmm, settings.segment_tokens
            )
            hmm = HiddenMarkovModel.from_counts(counts, symbol_probs)
            previous_lift, mean_lift = mean_lift, counts.log10_lift[0] / max(
                vocabulary.metrics["tokens"], 1
            )
            log.info("the states gain %.4f in log10 probability per token", mean_lift)
            if converged := bool(mean_lift - previous_lift < settings.tolerance):
                break
        else:
            log.warning(
                "Baum-Welch has not converged in %d passes", settings.max_passes
            )
    return LanguageModel(vocabulary, alphabet, hmm, settings.smoothing, converged)


def _smoothed_total(vocabulary: Materialized, smoothing: float) -> float:
    return vocabulary.metrics["tokens"] + smoothing * (vocabulary.row_count + 1)


def _tokens_by_slice(texts: pa.Array) -> Iterator[Ragged]:
    for row_slice in text_slices(texts):
        word_hashes = WordSpans(texts[row_slice], fold_case=True).hashes()
        yield word_hashes.with_values(word_hashes.values.view(np.int64)).padded(
            END_TOKEN
        )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], COUNT_BATCH_BYTES):
                tokens = Ragged.concat(
                    _tokens_by_slice(batch["text"][row_slice]), np.int64
                )
                yield pa.record_batch(
                    list(np.unique_counts(tokens.values)), ["token", "count"]
                )

    # Rows are already aggregated per batch and mostly unique, so shuffle without partial aggregation.
    partial_counts = texts.mapInArrow(
        count_batch_tokens, "token bigint, count bigint"
    ).repartition("token")
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _count_pairs(encoded: DataFrame, n_symbols: int) -> np.ndarray:
    """Return the bigram count matrix for the frequent symbols below `n_symbols`."""

    def count_bigrams(batch: pa.RecordBatch) -> np.ndarray:
        sequences = Ragged.from_binary(batch["symbols"], SYMBOL_TYPE)
        bigram_counts = np.zeros(n_symbols**2)
        for row_slice in slices_by_size(sequences.lengths, TOKENS_PER_BATCH):
            chunk = sequences[row_slice]
            symbols = np.where(
                chunk.values < n_symbols, chunk.values, RARE_SYMBOL
            ).astype(np.intp)
            bigram_ids = np.delete(
                symbols[:-1] * n_symbols + symbols[1:], chunk.bounds[1:-1] - 1
            )
            bigram_counts += np.bincount(bigram_ids, minlength=n_symbols**2)
        return bigram_counts

    bigram_counts = sum_over_batches(encoded, n_symbols**2, count_bigrams).reshape(
        n_symbols, n_symbols
    )
    bigram_counts[RARE_SYMBOL], bigram_counts[:, RARE_SYMBOL] = 0, 0
    return bigram_counts


def _compute_expected_counts(
    encoded: DataFrame, hmm: HiddenMarkovModel, segment_tokens: int
) -> Counts:
    hmm, size = hmm.in_single_precision(), Counts.size(*hmm.lifts.shape)

    def compute_batch_counts(batch: pa.RecordBatch) -> np.ndarray:
        sequences = Ragged.from_binary(batch["symbols"], SYMBOL_TYPE)
        flat_counts = np.zeros(size)
        n_segments = -(-sequences.lengths // segment_tokens)
        starts = np.repeat(sequences.bounds[:-1], n_segments) + segment_tokens * ranges(
            0, n_segments
        )
        segments = Ragged(sequences.values, np.append(starts, len(sequences.values)))
        for row_slice in slices_by_size(segments.lengths, TOKENS_PER_BATCH):
            hmm.add_expected_counts(
                segments[row_slice], Counts.view(flat_counts, len(hmm.starts))
            )
        return flat_counts

    return Counts.view(
        sum_over_batches(encoded, size, compute_batch_counts), len(hmm.starts)
    )


def _compute_partial_scores(
    batch: pa.RecordBatch,
    alphabet: Alphabet,
    unigram_log_probs: np.ndarray,
    hmm: HiddenMarkovModel,
) -> pa.RecordBatch:
    symbol_chunks = []
    rare_chunks = []
    base_scores = [np.empty(0)]
    for tokens in _tokens_by_slice(batch["text"]):
        symbols = alphabet.symbols(tokens)
        symbol_chunks.append(symbols)
        rare_chunks.append(tokens.where(symbols.values == RARE_SYMBOL))
        base_scores.append(
            symbols.with_values(unigram_log_probs[symbols.values]).sums()
        )
    sequences = Ragged.concat(symbol_chunks, SYMBOL_TYPE)
    rare_tokens = Ragged.concat(rare_chunks, np.int64)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": sequences.lengths,
            "n_known": sequences.lengths - rare_tokens.lengths,
            "base_score": np.concatenate(base_scores),
            "log10_lift": hmm.log10_lifts(sequences),
            "rare_tokens": rare_tokens.to_lists(),
        }
    )
