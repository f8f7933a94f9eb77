"""Vectorized word splitting and shingling for Arrow columns.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Null text has no words. Words and shingles are identified by 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tripstrata.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    lengths_to_offsets,
    mix64,
    ranges,
    run_starts,
    slices_by_size,
)

SLICE_BYTES = 1024**2
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def text_slices(texts: pa.Array, size_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split `texts` into row slices of about `size_bytes` to limit per-task memory use."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), size_bytes)


def utf8_bytes(texts: pa.Array) -> list[bytes]:
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


class WordSpans:
    """Byte offsets of the words in a batch of texts. `fold_case` lowercases ASCII letters only."""

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        encoded = utf8_bytes(texts)
        # Pad the buffer so that every word can be read in 8-byte blocks.
        data = b" ".join([b"", *encoded, b" " * 8])
        self._data = data.lower() if fold_case else data
        codes = np.frombuffer(self._data, np.uint8)
        in_word = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        text_bounds = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64) + 1)
        self.bounds = np.searchsorted(self._starts, text_bounds)

    def spelled(self, word_indices: np.ndarray) -> list[str]:
        spans = zip(
            self._starts[word_indices].tolist(), self._ends[word_indices].tolist()
        )
        return [self._data[start:end].decode(errors="replace") for start, end in spans]

    def hashes(self) -> Ragged:
        """Return the hash of each word, with one row per text."""
        lengths = self._ends - self._starts
        hashes = self._eight_bytes(
            self._starts, lengths
        ) + GOLDEN_GAMMA * lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * ranges(1, n_tail_blocks)
        tail_blocks = self._eight_bytes(
            self._starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        tail_blocks = mix64(
            mix64(tail_blocks) + GOLDEN_GAMMA * offsets.astype(np.uint64)
        )
        hashes[long_words] += Ragged(
            tail_blocks, lengths_to_offsets(n_tail_blocks)
        ).sums()
        return Ragged(mix64(hashes), self.bounds)

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        return sliding_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct shingles of `width` case-folded words, as sorted hashes.

    A text with fewer than `width` words produces a single shingle, or none if it has no words.
    """
    words = WordSpans(texts, fold_case=True).hashes()
    padded = words.padded(0, width - 1)
    n_windows = max(len(padded.values) - width + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded.values[offset : offset + n_windows]
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    shingles = Ragged(
        mix64(window_hashes[ranges(padded.bounds[:-1], counts)]),
        lengths_to_offsets(counts),
    )
    for row in shingles:
        row.sort()
    is_first_occurrence = run_starts(shingles.values)
    is_first_occurrence[shingles.bounds[:-1][counts > 0]] = True
    return shingles.where(is_first_occurrence)


def word_count(text: Column) -> Column:
    """Return the number of words in `text`, or 0 for null."""

    @arrow_udf("bigint")
    def count_words(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for rows in text_slices(texts):
            counts[rows] = np.diff(WordSpans(texts[rows]).bounds)
        return pa.array(counts)

    return count_words(text.cast("string"))
