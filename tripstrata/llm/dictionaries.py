"""Zstandard dictionaries for toxic and ordinary text, and their compression gain per window.

Toxic documents consist mostly of ordinary words. If the two dictionaries sampled those words
differently, the sampling noise would mask the few discriminative ones. The toxic dictionary is
therefore trained on discriminative substrings only, and uses the ordinary dictionary as its base.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    greatest,
    length,
    lit,
    log,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    split,
    when,
    xxhash64,
)

from tripstrata.llm.arrays import Ragged, lengths_to_offsets, ranges
from tripstrata.llm.words import shingle_sets, text_slices, utf8_bytes
from tripstrata.sources.scratch import materialize

MIN_MATCH = 6
WINDOW_BYTES = 256
OVERLAP = MIN_MATCH - 1
# Zstandard never starts a match in the last eight bytes of a dictionary or a window.
PADDING = bytes(8)
# It also leaves a window uncompressed unless several bytes are saved, which this suffix guarantees.
WINDOW_SUFFIX = b"\x7f" * 40
# Control characters, which never occur in normalized text.
SEPARATOR_BYTES = np.arange(1, 32, dtype=np.uint8)
THRESHOLDS = (1, 2, 3, 4, 6)
PEAK_WINDOWS = 4
MEASURES = ("hits", "gain", "peak")
PROFILE_SCHEMA = (
    f"n_windows bigint, {', '.join(f'{name} array<bigint>' for name in MEASURES)}"
)
# This strategy leaves literals uncompressed, so every match is reflected in the compressed size.
COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": MIN_MATCH,
    "hash_log": 16,
    "window_log": 17,
    "write_content_size": False,
}
PUNCTUATION_TO_SPACE = bytes(
    c if c > 127 or chr(c).isalnum() else 32 for c in range(256)
)
SKETCH_WIDTH = 5
SKETCH_SIZE = 3


@dataclass(frozen=True)
class DictionarySettings:
    """Settings for training dictionaries on at most `sample_documents` labelled documents per class.

    A six-byte n-gram is discriminative if it is at least `min_ratio` times as frequent in toxic
    documents, with a log-likelihood ratio of at least `min_evidence`. The trainer receives at most
    `max_samples` discriminative n-grams and at most `max_samples` ordinary windows.
    """

    sample_documents: int = 10_000
    min_ratio: float = 15.0
    min_evidence: float = 10.0
    max_samples: int = 4096
    toxic_bytes: int = 16 * 1024
    ordinary_bytes: int = 1024


@dataclass(frozen=True)
class Dictionaries:
    toxic: bytes
    ordinary: bytes

    def gain_profile(self, text: Column) -> Column:
        """Return a struct of `n_windows` and the `hits`, `gain` and `peak` at each of `THRESHOLDS`.

        The windows cover all distinct lines, lowercased and stripped of ASCII punctuation. A window
        is a hit if the toxic dictionary saves at least the threshold in bytes over the ordinary one.
        `gain` is the total saved by hits, and `peak` the most saved by hits in `PEAK_WINDOWS`
        consecutive windows.
        """

        @arrow_udf(PROFILE_SCHEMA)
        def compute_profiles(texts: pa.Array) -> pa.Array:
            padded_size = max(len(self.toxic), len(self.ordinary), 2**15)
            toxic_size, ordinary_size = (
                _make_compressed_size_fn(content, padded_size)
                for content in (self.toxic, self.ordinary)
            )
            gains = [
                [
                    ordinary_size(window) - toxic_size(window)
                    for window in _split_windows(text)
                ]
                for row_slice in text_slices(texts)
                for text in _normalize_texts(texts[row_slice])
            ]
            offsets = lengths_to_offsets(np.fromiter(map(len, gains), np.int64))
            return _build_profiles(
                Ragged(np.fromiter(chain.from_iterable(gains), np.int64), offsets)
            )

        return compute_profiles(make_valid_utf8(text))


def train_dictionaries(
    texts: DataFrame,
    labels: DataFrame,
    settings: DictionarySettings = DictionarySettings(),
) -> Dictionaries:
    """Train both dictionaries on a sample of `texts`. `labels` has one `toxic` flag per `doc_id`."""
    sample_key = xxhash64("doc_id")
    matched_labels = labels.select("doc_id", "toxic").join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    toxic_ids, ordinary_ids = (
        matched_labels.where(class_filter)
        .orderBy(sample_key)
        .limit(settings.sample_documents)
        for class_filter in ("toxic", "NOT toxic")
    )
    # Duplicate rows would exceed the sample limit and make all their words look discriminative.
    sampled_texts = texts.join(
        broadcast(toxic_ids.union(ordinary_ids)), "doc_id"
    ).distinct()
    prepared = sampled_texts.select(
        "doc_id", "toxic", _normalize_and_sketch(col("text")).alias("prepared")
    )
    with materialize(prepared.select("doc_id", "toxic", "prepared.*")) as sample:
        start = pmod(sample_key, greatest(length("text") - WINDOW_BYTES, lit(1))) + 1
        window = F.substring("text", start.cast("int"), WINDOW_BYTES).cast("binary")
        windows = sample.rows.where("NOT toxic").select(
            sample_key.alias("lot"), window.alias("window")
        )
        sampled_windows = (
            windows.orderBy("lot").limit(settings.max_samples).toArrow()["window"]
        )
        toxic_substrings = _merge_overlapping_ngrams(
            _find_discriminative_ngrams(_drop_near_duplicates(sample.rows), settings)
        )
    ordinary_dict = _train_dictionary(
        sampled_windows.to_pylist(), settings.ordinary_bytes
    )
    return Dictionaries(
        _train_dictionary(toxic_substrings, settings.toxic_bytes) + ordinary_dict,
        ordinary_dict,
    )


def _normalize_and_sketch(text: Column) -> Column:
    """Return the normalized `text` and a MinHash `sketch` likely to overlap for near-duplicates."""

    @arrow_udf("struct<text: string, sketch: array<bigint>>")
    def preprocess(texts: pa.Array) -> pa.Array:
        normalized, sketches = [], []
        for row_slice in text_slices(texts):
            normalized += _normalize_texts(texts[row_slice])
            shingles = shingle_sets(texts[row_slice], SKETCH_WIDTH)
            sketch = shingles.where(ranges(0, shingles.lengths) < SKETCH_SIZE)
            sketches.append(sketch.with_values(sketch.values.view(np.int64)))
        fields = [
            pa.array(normalized, pa.string()),
            Ragged.concat(sketches, np.int64).to_lists(),
        ]
        return pa.StructArray.from_arrays(fields, ["text", "sketch"])

    return preprocess(make_valid_utf8(text))


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates, or every word of a heavily copied document would look discriminative."""
    sketch_hashes = sample.select("doc_id", "toxic", explode("sketch").alias("mark"))
    min_doc_id = F.min("doc_id").over(Window.partitionBy("toxic", "mark"))
    duplicate_ids = (
        sketch_hashes.withColumn("first", min_doc_id)
        .where("doc_id != first")
        .select("doc_id")
    )
    return sample.join(broadcast(duplicate_ids.distinct()), "doc_id", "left_anti")


def _find_discriminative_ngrams(
    sample: DataFrame, settings: DictionarySettings
) -> list[bytes]:
    """Return the discriminative byte n-grams of space-padded words, highest-scoring first."""
    word = explode(array_distinct(split("text", " "))).alias("word")
    word_counts = (
        sample.select("toxic", word)
        .where(octet_length("word") >= MIN_MATCH - 2)
        .groupBy("word")
        .agg(
            expr("count_if(toxic) AS in_toxic"),
            expr("count_if(NOT toxic) AS in_ordinary"),
        )
        .withColumn("word", concat(lit(" "), "word", lit(" ")).cast("binary"))
    )
    totals = {
        name: coalesce(F.sum(name), lit(0)) for name in ("in_toxic", "in_ordinary")
    }
    with materialize(word_counts, **totals) as words:
        prior_odds = (words.metrics["in_toxic"] + 1) / (
            words.metrics["in_ordinary"] + 1
        )
        n_toxic = F.sum("in_toxic")
        n_ordinary = F.sum("in_ordinary")
        expected_ordinary = (n_toxic + n_ordinary) / (1 + prior_odds)
        log_likelihood_ratio = n_toxic * log(n_toxic / (prior_odds * expected_ordinary))
        log_likelihood_ratio += coalesce(
            n_ordinary * log(n_ordinary / expected_ordinary), lit(0)
        )
        positions = explode(sequence(lit(1), length("word") - MIN_MATCH + 1))
        top_ngrams = (
            words.rows.withColumn("place", positions)
            .groupBy(F.substring("word", col("place"), MIN_MATCH).alias("run"))
            .agg(
                when(
                    n_toxic >= settings.min_ratio * prior_odds * n_ordinary,
                    log_likelihood_ratio,
                ).alias("evidence")
            )
            .where(col("evidence") >= settings.min_evidence)
            .orderBy(desc("evidence"), "run")
            .limit(settings.max_samples)
        )
        return top_ngrams.toArrow()["run"].to_pylist()


def _merge_overlapping_ngrams(ngrams: list[bytes]) -> list[bytes]:
    """Merge n-grams that overlap in all but one byte, so that a whole word can be a single match."""
    by_prefix: dict[bytes, list[bytes]] = {}
    for ngram in ngrams:
        by_prefix.setdefault(ngram[:-1], []).append(ngram)
    suffixes = {ngram[1:] for ngram in ngrams}
    substrings = []
    for prefix in sorted(by_prefix, key=lambda prefix: prefix in suffixes):
        while by_prefix[prefix]:
            substring = prefix
            while successors := by_prefix.get(substring[1 - MIN_MATCH :]):
                substring += successors.pop(0)[-1:]
            substrings.append(substring)
    return substrings


def _train_dictionary(samples: list[bytes], max_bytes: int) -> bytes:
    """Build a dictionary of at most `max_bytes`: concatenate the samples if they fit, else train."""
    # Normalized text has no zero bytes, so a match cannot span two samples.
    samples = [sample + b"\0" for sample in samples]
    concatenated = b"".join(samples)
    if len(concatenated) <= max_bytes:
        return concatenated
    try:
        return zstandard.train_dictionary(
            max_bytes, samples, k=64, d=MIN_MATCH
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails when there are too few samples.
        return concatenated[:max_bytes]


def _make_compressed_size_fn(
    content: bytes, padded_size: int
) -> Callable[[bytes], int]:
    """Return a function that computes a window's compressed size with `content` as the dictionary.

    Both dictionaries are padded to the same size, so their shared content is encoded identically.
    """
    parameters = zstandard.ZstdCompressionParameters(**COMPRESSION_PARAMS)
    padded = PADDING + content.rjust(padded_size, b"\0") + PADDING
    dictionary = zstandard.ZstdCompressionDict(
        padded, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    )

    def compressed_size(window: bytes) -> int:
        # Use streaming: given the small input size, Zstandard would shrink its tables and miss
        # many matches.
        stream = compressor.compressobj()
        return len(stream.compress(window) + stream.flush())

    return compressed_size


def _build_profiles(gains: Ragged) -> pa.Array:
    padded = gains.padded(0, PEAK_WINDOWS)
    by_threshold = []
    for threshold in THRESHOLDS:
        hit_gains = np.where(padded.values >= threshold, padded.values, 0)
        rolling_gains = np.convolve(hit_gains, np.ones(PEAK_WINDOWS, np.int64))
        measures = zip(
            (np.add, np.add, np.maximum), (np.sign(hit_gains), hit_gains, rolling_gains)
        )
        by_threshold.append(
            [ufunc.reduceat(values, padded.bounds[:-1]) for ufunc, values in measures]
        )
    measure_arrays = (
        Ragged.from_matrix(matrix).to_lists()
        for matrix in np.stack(by_threshold, axis=2)
    )
    return pa.StructArray.from_arrays(
        [gains.lengths, *measure_arrays], ["n_windows", *MEASURES]
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text, deduplicate its lines and replace ASCII punctuation with spaces.

    Without deduplication, one chance match in a repeated line would look like dense toxicity.
    """
    distinct_lines = (
        dict.fromkeys(text.split(b"\n")) for text in utf8_bytes(pc.utf8_lower(texts))
    )
    return [
        b" ".join(lines).translate(PUNCTUATION_TO_SPACE) for lines in distinct_lines
    ]


def _split_windows(text: bytes) -> list[bytes]:
    delimited = _insert_word_separators(text)
    padded = b" " + delimited + b" "
    starts = range(0, len(delimited), WINDOW_BYTES - OVERLAP)
    return [padded[start : start + WINDOW_BYTES] + WINDOW_SUFFIX for start in starts]


def _insert_word_separators(text: bytes) -> bytes:
    """Insert a rotating separator byte between words, so that matches end at word boundaries.

    Otherwise a match could consume the start of the next word and hide a discriminative n-gram.
    """
    delimited = np.frombuffer(bytearray(b" \0 ".join(text.split())), np.uint8)
    positions = np.flatnonzero(delimited == 0)
    delimited[positions] = SEPARATOR_BYTES[
        np.arange(len(positions)) % len(SEPARATOR_BYTES)
    ]
    return delimited.tobytes()
