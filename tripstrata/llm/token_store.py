"""Store a tokenized corpus as a directory of random-access files with a Parquet manifest.

The manifest records the range of corpus positions in each file. It is written last, and readers
only use the files it lists, so orphan files from failed or duplicate task attempts are ignored.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, get, xxhash64

from tripstrata.llm.addressable import TokenFile, encode_file
from tripstrata.llm.arrays import Ragged, lengths_to_offsets
from tripstrata.llm.frames import constant_array, select_id_and_text
from tripstrata.llm.tokens import ID_TYPE, DocumentEncoder
from tripstrata.session import get_shuffle_partitions
from tripstrata.sources.folder import Folder
from tripstrata.sources.objects import ObjectFolder, get_object_folder
from tripstrata.sources.scratch import materialize

TOKENS_PER_FILE = 2**22
TOKENS_PER_STRIPE = 2**22
MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint"
DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


class TokenStore:
    """Stores the token ids of a corpus at `location`, sorted by ascending `doc_id`."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._files = get_object_folder(spark, f"{location}/files")

    def write(
        self,
        documents: DataFrame,
        encoder: DocumentEncoder,
        file_tokens: int = TOKENS_PER_FILE,
    ) -> None:
        """Encode documents into files of about `file_tokens` tokens. Fails if the store exists.

        Documents are never split across files. Null or empty text encodes to a single end token.
        Null `doc_id`s sort first, and rows with duplicate ids are all kept, ordered by text hash.
        Other columns are ignored. Empty input creates a store with no token files.
        """
        if self._folder.exists("manifest"):
            raise FileExistsError(
                f"there already is a token store at {self._folder.location}"
            )
        files = self._files
        n_partitions = get_shuffle_partitions(self._spark)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            start = 0
            for doc_ids, tokens in _group_into_files(
                encoder.encode(batches), file_tokens
            ):
                name = f"{partition_id:06d}-{start:012d}-{uuid.uuid4().hex}.dac"
                files.put(name, encode_file(doc_ids, tokens))
                entry = {
                    "file": [name],
                    "start": [start],
                    "n_tokens": [len(tokens.values)],
                }
                doc_id_bounds = {
                    "first_doc_id": doc_ids[:1],
                    "last_doc_id": doc_ids[-1:],
                }
                yield pa.record_batch(entry | doc_id_bounds | {"range": [partition_id]})
                start += len(tokens.values)

        sorted_docs = (
            select_id_and_text(documents)
            .repartitionByRange(n_partitions, "doc_id", xxhash64("text"))
            .sortWithinPartitions("doc_id", xxhash64("text"))
        )
        with materialize(
            sorted_docs.mapInArrow(write_partition, f"{MANIFEST_SCHEMA}, range bigint")
        ) as entries:
            partition_sizes = dict(
                entries.rows.groupBy("range").sum("n_tokens").collect()
            )
            offsets = lengths_to_offsets(
                np.array([partition_sizes.get(i, 0) for i in range(n_partitions)])
            )
            partition_offset = get(
                constant_array(offsets, "bigint"), col("range").cast("int")
            )
            manifest = entries.rows.withColumn(
                "start", partition_offset + col("start")
            ).drop("range")
            manifest.write.parquet(self._folder.path("manifest"))

    def manifest(self) -> DataFrame:
        """Return each `file` with its corpus offset `start`, `n_tokens`, and first and last `doc_id`."""
        return self._spark.read.schema(MANIFEST_SCHEMA).parquet(
            self._folder.path("manifest")
        )

    def documents(self) -> DataFrame:
        """Return each `doc_id` with its `start`, `n_tokens` and `ids` (little-endian uint32)."""
        files = self._files

        def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                file = _load(files, entry["file"])
                tokens = file.documents()
                yield pa.record_batch(
                    {
                        "doc_id": file.doc_ids,
                        "start": entry["start"] + tokens.bounds[:-1],
                        "n_tokens": tokens.lengths,
                        "ids": tokens.to_binary(),
                    }
                )

        entries = self.manifest().repartition(
            get_shuffle_partitions(self._spark), "file"
        )
        return entries.mapInArrow(decode_files, DOCUMENTS_SCHEMA)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the `token_id` at each `position`. Null and out-of-range positions are dropped."""
        files = self._files

        def look_up_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            loaded_name = None
            for batch in batches:
                for name in pc.unique(batch["file"]).to_pylist():
                    if name != loaded_name:
                        loaded_name, file = name, _load(files, name)
                    lookups = batch.filter(pc.equal(batch["file"], name))
                    ids = file.at(
                        pc.subtract(lookups["position"], lookups["start"])
                    ).astype(np.int64)
                    yield pa.record_batch(
                        {"position": lookups["position"], "token_id": ids}
                    )

        last_position = "(start + n_tokens - 1)"
        stripes = expr(
            f"sequence(start DIV {TOKENS_PER_STRIPE}, {last_position} DIV {TOKENS_PER_STRIPE})"
        )
        return (
            positions.selectExpr(
                "bigint(position)", f"position DIV {TOKENS_PER_STRIPE} AS stripe"
            )
            .join(self.manifest().withColumn("stripe", explode(stripes)), "stripe")
            .where(f"position BETWEEN start AND {last_position}")
            .select("file", "start", "position")
            .sortWithinPartitions("start")
            .mapInArrow(look_up_tokens, "position bigint, token_id bigint")
        )


def _group_into_files(
    encoded: Iterator[tuple[pa.Array, Ragged]], file_tokens: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Buffer whole documents into files, flushing once the buffer reaches `file_tokens` tokens."""
    doc_id_buffer = []
    token_buffer = []
    remaining = file_tokens
    for doc_ids, tokens in encoded:
        start = 0
        while start < len(tokens):
            end = min(
                int(np.searchsorted(tokens.bounds, tokens.bounds[start] + remaining)),
                len(tokens),
            )
            doc_id_buffer += doc_ids[start:end].to_pylist()
            token_buffer.append(tokens[start:end])
            start = end
            remaining = remaining - len(token_buffer[-1].values)
            if remaining <= 0:
                yield pa.array(doc_id_buffer, pa.int64()), Ragged.concat(
                    token_buffer, ID_TYPE
                )
                doc_id_buffer = []
                token_buffer = []
                remaining = file_tokens
    if doc_id_buffer:
        yield pa.array(doc_id_buffer, pa.int64()), Ragged.concat(token_buffer, ID_TYPE)


def _load(files: ObjectFolder, name: str) -> TokenFile:
    with files.open(name) as stream:
        return TokenFile(stream.read())
