"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, split

VALUES_PER_CHUNK = 2**14
CHUNKS_SCHEMA = "first bigint, sums binary"


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, to avoid name collisions with an operator's own columns."""
    return documents.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def constant_array(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal that is sent to the JVM as a single string, regardless of length."""
    return split(lit(",".join(map(str, values))), ",").try_cast(
        f"array<{element_type}>"
    )


def sum_over_batches(
    df: DataFrame, size: int, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Apply `batch_fn` to each Arrow batch of `df` and sum the resulting vectors of length `size`.

    Each task emits one partial sum, in chunks that are reduced by different tasks. Only the total
    is collected, so the cost to the driver does not depend on the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(map(batch_fn, batches), np.zeros(size))
        chunks = {
            offset: sums[offset:][:VALUES_PER_CHUNK]
            for offset in range(0, size, VALUES_PER_CHUNK)
        }
        if nonzero_chunks := {
            offset: chunk.tobytes() for offset, chunk in chunks.items() if chunk.any()
        }:
            yield pa.record_batch(
                {"first": list(nonzero_chunks), "sums": list(nonzero_chunks.values())}
            )

    def sum_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for batch in batches:
            offset = batch["first"][0].as_py()
            sums = sum(
                (np.frombuffer(chunk.as_buffer()) for chunk in batch["sums"]), sums
            )
        yield pa.record_batch({"first": [offset], "sums": [sums.tobytes()]})

    total = np.zeros(size)
    chunk_sums = (
        df.mapInArrow(sum_partition, CHUNKS_SCHEMA)
        .groupBy("first")
        .applyInArrow(sum_chunk, CHUNKS_SCHEMA)
    )
    for offset, sums in chunk_sums.collect():
        total[offset : offset + VALUES_PER_CHUNK] = np.frombuffer(sums)
    return total
