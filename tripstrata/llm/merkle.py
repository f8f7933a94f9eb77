"""Document fingerprints as Merkle trees with root, section and paragraph levels.

Equal roots mean equal texts. When roots differ, finding the edited paragraphs only requires
traversing the sections whose digests differ, without reading either text.

Paragraphs are delimited by line feeds. Sections use content-defined chunking: a section ends at a
blank paragraph or one whose digest meets the boundary condition, so an edit does not shift the
other sections. Each paragraph stores short phrase checksums, which localize an edit to a few words.

Null text is treated as empty, and empty text is one blank paragraph. Both public functions return
column expressions, so duplicate rows, extra columns and empty tables need no special handling.
"""

import re
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator
from hashlib import blake2b
from itertools import accumulate, chain, islice
from struct import pack, unpack
from typing import Any
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from tripstrata.llm.words import text_slices, utf8_bytes

DIGEST_BYTES = 16
MEAN_SECTION_PARAGRAPHS = 8
TREES_PER_BATCH = 256

PHRASE_PATTERN = re.compile(
    r""".{1,12}                      # long enough not to recur by chance
        [^.,;:!?。，！？]{0,24}      # up to a punctuation mark, if one is near
        \S{0,32} \s?                 # the rest of that word
        (?: .{1,11} \Z )?            # and what would be too short for another phrase""",
    re.DOTALL | re.VERBOSE,
)

PHRASES_TYPE = pa.struct({"checksums": pa.binary(), "lengths": pa.binary()})
PARAGRAPH_TYPE = pa.struct(
    {"digest": pa.binary(), "length": pa.int32(), "phrases": PHRASES_TYPE}
)
SECTION_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "length": pa.int32(),
        "paragraphs": pa.list_(PARAGRAPH_TYPE),
    }
)
TREE_TYPE = pa.struct({"root": pa.string(), "sections": pa.list_(SECTION_TYPE)})
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
DIFF_TYPE = pa.struct(
    {"likeness": pa.float64(), "removed": SPANS_TYPE, "added": SPANS_TYPE}
)

# (digest or checksum, start offset, end offset, children)
Node = tuple[Hashable, int, int, Any]


def merkle_tree(text: Column) -> Column:
    """Build a text's Merkle tree as a struct of the hex `root` digest and its `sections`.

    Sections and their `paragraphs` have a `digest` and a `length` in code points, including line
    feeds. A paragraph's `phrases` hold packed four-byte `checksums` and one-byte `lengths`.
    """

    @arrow_udf(from_arrow_type(TREE_TYPE))
    def build_trees(texts: pa.Array) -> pa.Array:
        chunks = (
            list(map(_build_tree, utf8_bytes(texts[batch])))
            for batch in text_slices(texts)
        )
        return pa.chunked_array(
            [pa.array(chunk, TREE_TYPE) for chunk in chunks], TREE_TYPE
        ).combine_chunks()

    return build_trees(text.cast("string"))


def compare_trees(old: Column, new: Column) -> Column:
    """Diff two trees, returning `likeness` and the spans `removed` from `old` and `added` to `new`.

    Spans are half-open code point ranges aligned to phrase boundaries, computed with a line feed
    appended to each text. `likeness` is the fraction of both texts outside these spans: 1 for equal
    texts or reordered paragraphs, 0 if no phrase is shared. Duplicate nodes match up to the number
    of occurrences in the other text. The result is null if either tree is null.
    """

    @arrow_udf(from_arrow_type(DIFF_TYPE))
    def compare(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        diffs = []
        for start in range(0, len(old_trees), TREES_PER_BATCH):
            batch = slice(start, start + TREES_PER_BATCH)
            diffs += map(
                _diff_trees, _as_tuples(old_trees[batch]), _as_tuples(new_trees[batch])
            )
        return pa.array(diffs, DIFF_TYPE)

    return compare(old, new)


def _digest(level: bytes, data: bytes) -> bytes:
    """Hash with domain separation by level, so text cannot be mistaken for an internal node."""
    return blake2b(data, digest_size=DIGEST_BYTES, person=level).digest()


def _build_tree(text: bytes) -> tuple:
    lines = text.split(b"\n")
    sections, paragraphs = [], []
    for line_number, line in enumerate(lines, start=1):
        digest, paragraph = (
            _digest(b"paragraph", line),
            line.decode(errors="replace") + "\n",
        )
        paragraphs.append((digest, len(paragraph), _pack_phrases(paragraph)))
        if (
            digest[0] % MEAN_SECTION_PARAGRAPHS == 0
            or line_number == len(lines)
            or not line.strip()
        ):
            digests, lengths, _ = zip(*paragraphs)
            sections.append(
                (_digest(b"section", b"".join(digests)), sum(lengths), paragraphs)
            )
            paragraphs = []
    return _digest(b"root", b"".join(digest for digest, *_ in sections)).hex(), sections


def _pack_phrases(paragraph: str) -> tuple[bytes, bytes]:
    phrases = PHRASE_PATTERN.findall(paragraph)
    checksums = map(crc32, map(str.encode, phrases))
    return pack(f"<{len(phrases)}I", *checksums), bytes(map(len, phrases))


def _as_tuples(values: pa.Array) -> list:
    """Convert to Python lists, with structs as tuples. Column-wise is much faster than row-wise."""
    if pa.types.is_struct(values.type):
        rows = zip(*map(_as_tuples, values.flatten()))
        return [
            row if is_valid else None
            for row, is_valid in zip(rows, _to_list(values.is_valid()))
        ]
    if pa.types.is_list(values.type):
        items = iter(_as_tuples(values.flatten()))
        return [
            list(islice(items, n))
            for n in _to_list(values.value_lengths().fill_null(0))
        ]
    return _to_list(values)


def _to_list(values: pa.Array) -> list:
    return values.to_numpy(zero_copy_only=False).tolist()


def _diff_trees(old: tuple | None, new: tuple | None) -> tuple | None:
    """Diff two trees level by level, descending only into unmatched nodes."""
    if old is None or new is None:
        return None
    (old_root, old_sections), (new_root, new_sections) = old, new
    if old_root == new_root:
        return 1.0, [], []
    old_nodes, new_nodes = _diff_nodes(
        _iter_nodes_with_offsets(old_sections, 0),
        _iter_nodes_with_offsets(new_sections, 0),
    )
    old_nodes, new_nodes = _diff_nodes(
        _iter_paragraphs(old_nodes), _iter_paragraphs(new_nodes)
    )
    old_nodes, new_nodes = _diff_nodes(
        _iter_phrases(old_nodes, new_nodes), _iter_phrases(new_nodes, old_nodes)
    )
    removed = _merge_spans(old_nodes)
    added = _merge_spans(new_nodes)
    edited_length = sum(end - start for start, end in removed + added)
    return (
        1 - edited_length / sum(length for _, length, _ in old_sections + new_sections),
        removed,
        added,
    )


def _iter_nodes_with_offsets(subtrees: list[tuple], start: int) -> Iterator[Node]:
    for digest, length, children in subtrees:
        yield digest, start, start + length, children
        start += length


def _iter_paragraphs(sections: list[Node]) -> Iterator[Node]:
    for _, section_start, _, paragraphs in sections:
        for digest, start, end, (checksums, lengths) in _iter_nodes_with_offsets(
            paragraphs, section_start
        ):
            yield digest, start, end, (unpack(f"<{len(lengths)}I", checksums), lengths)


def _iter_phrases(
    paragraphs: list[Node], other_paragraphs: list[Node]
) -> Iterator[Node]:
    """Yield phrase nodes, or the whole paragraph if it shares no phrase with `other_paragraphs`."""
    other_checksums = set(
        chain.from_iterable(checksums for _, _, _, (checksums, _) in other_paragraphs)
    )
    for digest, start, end, (checksums, lengths) in paragraphs:
        if other_checksums.isdisjoint(checksums):
            yield digest, start, end, None
            continue
        for checksum, offset, length in zip(
            checksums, accumulate(lengths, initial=start), lengths
        ):
            yield checksum, offset, offset + length, None


def _diff_nodes(
    old_nodes: Iterable[Node], new_nodes: Iterable[Node]
) -> tuple[list[Node], list[Node]]:
    old_nodes = list(old_nodes)
    new_nodes = list(new_nodes)
    return list(_iter_unmatched_nodes(old_nodes, new_nodes)), list(
        _iter_unmatched_nodes(new_nodes, old_nodes)
    )


def _iter_unmatched_nodes(nodes: list[Node], other_nodes: list[Node]) -> Iterator[Node]:
    remaining_counts = Counter(other[0] for other in other_nodes)
    for node in nodes:
        if remaining_counts.get(node[0]):
            remaining_counts[node[0]] -= 1
        else:
            yield node


def _merge_spans(nodes: Iterable[Node]) -> list[tuple[int, int]]:
    """Return the nodes' (start, end) spans, merging adjacent ones."""
    spans = []
    for _, start, end, _ in nodes:
        if spans and spans[-1][1] == start:
            start = spans.pop()[0]
        spans.append((start, end))
    return spans
