"""Assign rows to shards using Maglev consistent hashing (Eisenbud et al., 2016).

The lookup table has a prime number of slots. Each shard derives a permutation of the slots from its
name alone, and the table is filled round-robin with each shard's next preferred free slot. Slot
counts therefore differ by at most one between shards, and adding or removing a shard moves few
rows between the others.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from tripstrata.sources.folder import Folder

DEFAULT_TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2**22


def build_lookup_table(
    shards: Sequence[str], size: int = DEFAULT_TABLE_SIZE
) -> list[str]:
    """Return the shard for each slot. Use at least 100 slots per shard to balance the load."""
    if not (
        2 <= size <= MAX_TABLE_SIZE
        and all(size % n for n in range(2, math.isqrt(size) + 1))
    ):
        raise ValueError(f"the table size must be a prime of at most {MAX_TABLE_SIZE}")
    if not 1 <= len(shards) <= size or len(set(shards)) < len(shards):
        raise ValueError(f"name between 1 and {size} shards, each once")
    table: list[str | None] = [None] * size
    round_robin = cycle(
        [(shard, _iter_preferred_slots(shard, size)) for shard in sorted(shards)]
    )
    for shard, preferences in islice(round_robin, size):
        table[next(slot for slot in preferences if table[slot] is None)] = shard
    return table


def _iter_preferred_slots(shard: str, size: int) -> Iterator[int]:
    """Yield slots in the shard's preference order. `size` is prime, so any stride visits all."""
    digest = int.from_bytes(hashlib.sha256(shard.encode()).digest())
    offset = digest % size
    stride = digest // size % (size - 1) + 1
    return (index % size for index in range(offset, offset + size * stride, stride))


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key: str = "doc_id",
    table_size: int = DEFAULT_TABLE_SIZE,
) -> DataFrame:
    """Add each row's `slot`, computed by hashing its `key`, and the `shard` that owns the slot.

    The lookup table is broadcast to avoid a shuffle. Rows with equal keys, including nulls, are all
    kept and share a shard. Only `key` affects assignment. Replaces any `slot` or `shard` column.
    """
    lookup_table = pa.table(
        {"slot": range(table_size), "shard": build_lookup_table(shards, table_size)}
    )
    slot = pmod(xxhash64(key), lit(table_size)).alias("slot")
    return (
        df.select(struct("*").alias("row"), slot)
        .join(broadcast(df.sparkSession.createDataFrame(lookup_table)), "slot")
        .withColumn("row", col("row").dropFields("slot", "shard"))
        .select("row.*", "slot", "shard")
    )


def write_shards(
    df: DataFrame,
    location: str,
    shards: Sequence[str],
    key: str = "doc_id",
    table_size: int = DEFAULT_TABLE_SIZE,
) -> DataFrame:
    """Write Parquet partitioned by shard to the new directory `location`, and return its rows.

    A shard too large for one task, for example due to a hot key, is written by several. Empty
    shards have no partition directory.
    """
    spark = df.sparkSession
    sharded = assign_shards(df, shards, key, table_size)
    folder = Folder(spark, location)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        folder.location
    )
    return spark.read.schema(sharded.schema).parquet(folder.location)
