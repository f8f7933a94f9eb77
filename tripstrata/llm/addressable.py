"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) as a file format for token ids.

Each id is replaced by its frequency rank, which is split into bytes, least significant first. Level
0 holds the first byte of every token, level 1 the second byte of those that need one, and so on.
A level's bitmap holds continuation bits; the number of set bits before a token is its position in
the next level, and a rank directory makes that a constant-time lookup.

A file consists of these little-endian arrays, each padded to a multiple of eight bytes:

    header      magic, document count, null doc_id count (these documents come first), distinct
                token id count, and the number of bytes in each of four levels
    doc_ids     int64 per document
    bounds      int64 token start offset per document, plus the final end offset
    ids         uint32 per distinct id, ordered by rank
    and for each level in use
    chunks      uint8 per token that reaches the level
    bitmap      one bit per chunk, in blocks of four uint64; omitted in the last level
    directory   uint32 per block: the number of set bits before it; omitted in the last level
"""

import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tripstrata.llm.arrays import Ragged, lengths_to_offsets

MAGIC = b"TSDAC\x00\x00\x01"
MAX_LEVELS = 4
HEADER_FORMAT = f"<8s3Q{MAX_LEVELS}Q"
BLOCK_WORDS = 4
BLOCK_BITS = 64 * BLOCK_WORDS


class Level(NamedTuple):
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def continues(self, positions: np.ndarray) -> np.ndarray:
        words = self.bitmap[positions // BLOCK_BITS, positions // 64 % BLOCK_WORDS]
        return (words >> (positions % 64).astype(np.uint64) & 1).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, bit_offset = np.divmod(positions, BLOCK_BITS)
        n_bits = np.clip(
            bit_offset[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        words = self.bitmap[block]
        prefix_popcounts = np.bitwise_count(words) - np.bitwise_count(words >> n_bits)
        return self.directory[block] + prefix_popcounts.sum(axis=1, dtype=np.int64)


def encode_file(doc_ids: pa.Array, tokens: Ragged) -> list[bytes]:
    """Encode documents as a list of file sections. Documents with a null id must come first."""
    token_ids, ranks = _rank_by_frequency(tokens.values)
    arrays = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        tokens.bounds.astype("<i8"),
        token_ids,
    ]
    level_sizes = [0] * MAX_LEVELS
    for level in range(MAX_LEVELS):
        level_sizes[level] = len(ranks)
        arrays.append(ranks.astype(np.uint8))
        has_next_byte = ranks > 0xFF
        if not has_next_byte.any():
            break
        bits = np.pad(has_next_byte, (0, -len(has_next_byte) % BLOCK_BITS))
        bitmap = (
            np.packbits(bits, bitorder="little").view("<u8").reshape(-1, BLOCK_WORDS)
        )
        arrays += [
            bitmap,
            lengths_to_offsets(np.bitwise_count(bitmap).sum(axis=1))[:-1].astype("<u4"),
        ]
        ranks = ranks.compress(has_next_byte) >> 8
    header = struct.pack(
        HEADER_FORMAT,
        MAGIC,
        len(doc_ids),
        doc_ids.null_count,
        len(token_ids),
        *level_sizes,
    )
    return [header, *(array.tobytes() + bytes(-array.nbytes % 8) for array in arrays)]


def _rank_by_frequency(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = np.bincount(tokens)
    token_ids = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank_by_id = np.zeros(len(counts), np.uint32)
    rank_by_id[token_ids] = np.arange(len(token_ids))
    return token_ids.astype("<u4"), rank_by_id[tokens]


class TokenFile:
    """A view over a token file's bytes. With a memory map, only the required pages are read."""

    def __init__(self, data: bytes | memoryview | np.ndarray):
        self._data = data
        self._offset = struct.calcsize(HEADER_FORMAT)
        if len(data) < self._offset or bytes(data[: len(MAGIC)]) != MAGIC:
            raise ValueError("not a file of directly addressable token ids")
        _, n_documents, n_null_ids, n_token_ids, *level_sizes = struct.unpack_from(
            HEADER_FORMAT, data
        )
        null_mask = np.arange(n_documents) < n_null_ids
        self.doc_ids = pa.array(self._next_array("<i8", n_documents), mask=null_mask)
        self.bounds = self._next_array("<i8", n_documents + 1)
        self._ids = self._next_array("<u4", n_token_ids)
        self._levels = []
        for size, next_size in zip(level_sizes, [*level_sizes[1:], 0]):
            n_blocks = -(-size // BLOCK_BITS) if next_size else 0
            chunks = self._next_array("u1", size)
            bitmap = self._next_array("<u8", n_blocks * BLOCK_WORDS).reshape(
                -1, BLOCK_WORDS
            )
            self._levels.append(
                Level(chunks, bitmap, self._next_array("<u4", n_blocks))
            )
            if not next_size:
                break

    def __len__(self) -> int:
        return int(self.bounds[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at `positions` without decoding any other tokens."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError(f"the file has the positions 0 to {len(self) - 1}")
        ranks = self._levels[0].chunks[indices].astype(np.uint32)
        pending = np.arange(len(indices))
        for depth, (level, next_level) in enumerate(
            zip(self._levels, self._levels[1:]), start=1
        ):
            has_next_byte = level.continues(indices)
            pending = pending[has_next_byte]
            indices = level.rank(indices[has_next_byte])
            ranks[pending] |= next_level.chunks[indices].astype(np.uint32) << 8 * depth
        return self._ids[ranks]

    def documents(self) -> Ragged:
        """Decode all token ids, returning one row per document."""
        ranks = self._levels[-1].chunks.astype(np.uint32)
        for chunks, bitmap, _ in reversed(self._levels[:-1]):
            bits = np.unpackbits(
                bitmap.view("u1"), count=len(chunks), bitorder="little"
            )
            high_bytes = ranks
            ranks = chunks.astype(np.uint32)
            ranks[np.flatnonzero(bits.view(bool))] |= high_bytes << 8
        return Ragged(self._ids[ranks], self.bounds)

    def _next_array(self, dtype: str, count: int) -> np.ndarray:
        array = np.frombuffer(self._data, dtype, count, self._offset)
        self._offset += array.nbytes + -array.nbytes % 8
        return array
