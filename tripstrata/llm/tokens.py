"""Encode text as token ids using a tokenizer file from the `tokenizers` library."""

import os
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tripstrata.llm.arrays import Ragged, lengths_to_offsets
from tripstrata.llm.words import WordSpans, text_slices, utf8_bytes

ID_TYPE = "<u4"
SLICE_BYTES = 2 * 1024**2
MAX_CACHED_IDS = 2**23
TEXTS_PER_CALL = 2048

# Contains every kind of whitespace, to detect whether a tokenizer emits tokens for any of them.
WHITESPACE_PROBE = " One  of the\tdays,\n\nit's 10 000\r\nand \x0b so\x0con. "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes full texts without special tokens and appends `end_id`. Null is treated as empty.

    The tokenizer file is read once and broadcast, so executors don't need a local copy.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )
        self._end_id = end_id

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, Ragged]]:
        """Yield `doc_id`s and token ids, a few megabytes at a time. Runs on executors."""
        for batch in batches:
            for rows in text_slices(batch["text"], SLICE_BYTES):
                ids = self._worker_encoder().encode(batch["text"][rows])
                yield batch["doc_id"][rows], ids.padded(self._end_id)

    def _worker_encoder(self) -> "CachingEncoder":
        # Workers reuse broadcast values across tasks, so the encoder's word cache persists too.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = CachingEncoder(
                Tokenizer.from_str(worker_state["definition"])
            )
        return worker_state["encoder"]


class CachingEncoder:
    """Wraps a tokenizer, caching token ids per word if the tokenizer ignores whitespace."""

    def __init__(self, tokenizer: Tokenizer, cached_ids: int = MAX_CACHED_IDS):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._cached_ids = cached_ids
        text_ids = self._tokenize([WHITESPACE_PROBE])
        word_ids = self._tokenize(WHITESPACE_PROBE.split())
        self._ignores_spacing = np.array_equal(text_ids.values, word_ids.values)
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        if not self._ignores_spacing:
            return self._tokenize(
                [text.decode(errors="replace") for text in utf8_bytes(texts)]
            )
        words = WordSpans(texts)
        codes, hashes = pd.factorize(words.hashes().values, sort=True)
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        ids = self._ids_of(hashes, words, word_indices).take(codes)
        return Ragged(ids.values, ids.bounds[words.bounds])

    def _ids_of(
        self, hashes: np.ndarray, words: WordSpans, word_indices: np.ndarray
    ) -> Ragged:
        """Return token ids for sorted word `hashes`. `word_indices` locates each one in `words`."""
        if len(self._ids.values) > self._cached_ids:
            self._forget()
        positions = np.searchsorted(self._hashes, hashes)
        rows = self._rows[positions]
        misses = np.flatnonzero((self._hashes[positions] != hashes) | (rows < 0))
        rows[misses] = len(self._ids) + np.arange(len(misses))
        new_ids = self._tokenize(words.spelled(word_indices[misses]))
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._rows = np.insert(self._rows, positions[misses], rows[misses])
        self._ids = Ragged(
            np.append(self._ids.values, new_ids.values),
            np.append(self._ids.bounds, new_ids.bounds[1:] + self._ids.bounds[-1]),
        )
        return self._ids.take(rows)

    def _forget(self) -> None:
        # A trailing sentinel with no row keeps `searchsorted` results in bounds.
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._rows = np.array([-1], np.int32)
        self._ids = Ragged.concat([], ID_TYPE)

    def _tokenize(self, texts: list[str]) -> Ragged:
        rows = [
            encoding.ids
            for batch in batched(texts, TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        lengths = np.fromiter(map(len, rows), np.int64)
        return Ragged(
            np.fromiter(chain.from_iterable(rows), ID_TYPE), lengths_to_offsets(lengths)
        )
