"""Small synthetic test corpora and reference implementations of the text processing rules."""

import random
import re
import string
import zlib
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tripstrata.llm.jobs import END_ID, VOCABULARY_FILE
from tripstrata.llm.tokens import resolve_tokenizer_path
from tripstrata.sources.datasets import dataset_path

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = [
    "an",
    "ber",
    "é",
    "ing",
    "ko",
    "lu",
    "mi",
    "or",
    "pa",
    "sch",
    "ta",
    "ü",
    "ven",
    "wy",
]
# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "item",
    "size",
    "count",
    "cell",
    "score",
    "slot",
    "number",
    "text_hash",
    "a.b",
]


class TextGenerator(random.Random):
    def words(self, n_words: int) -> list[str]:
        return [
            "".join(self.choices(SYLLABLES, k=self.randint(1, 4)))
            for _ in range(n_words)
        ]

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for _ in range(n_edits):
            index = self.randrange(len(words))
            words[index : index + self.randint(0, 1)] = self.words(self.randint(0, 2))
        return " ".join(words)


LONG_TEXT = TextGenerator(0).text(30_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Two words\n",
    "ÉCOLE école İ é ́e no\xa0break\x1cfile em 料金 🚕 it's 12.5% \x00 a\x00",
    "x" * 3000 + " <|endoftext|> " + "x" * 2999 + "y",
    LONG_TEXT,
]
# The edge-case texts, plus negative and very large IDs, a duplicate row and a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=-2),
    (2**62, "far away"),
    *[(50, "said twice over")] * 2,
    (None, "has no id"),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(table).select("*", *extra_columns).coalesce(partitions)


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(dataset_path(data_dir, table_name), columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(text)
    offsets = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[offset : offset + width]) for offset in offsets}


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY_FILE))


@cache
def ids_of(text: str | None) -> list[int]:
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, END_ID]


def as_bytes(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()
