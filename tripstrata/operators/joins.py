"""Equi-joins that handle skewed join keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
which does not hold in the common case of joining a DataFrame to an aggregate of itself.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tripstrata.session import fits_broadcast, get_shuffle_partitions
from tripstrata.sources.scratch import MeasuredFrame, materialize

ROWS_PER_SALT = 10_000
MAX_HOT_KEYS = 10_000


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | MeasuredFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a large DataFrame to a lookup table, materializing the lookup if its size is unknown."""
    measured = lookup if isinstance(lookup, MeasuredFrame) else materialize(lookup)
    required_cols = keys if how in ("left_semi", "left_anti") else measured.rows.columns
    return broadcast_or_salted_join(
        df, measured.rows, measured.size_of(required_cols), keys, how
    )


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    size_bytes: int,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup of at most `size_bytes`, broadcasting if it fits and salting otherwise."""
    if fits_broadcast(df.sparkSession, size_bytes):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of `left` to reduce skew."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    left, right = _salt_join_inputs(
        left, right, keys, _find_hot_keys(left, keys), "_salt"
    )
    return left.join(right.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def grid_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, salting the hot keys of both sides."""
    hot_left = _find_hot_keys(left, keys)
    hot_right = _find_hot_keys(right, keys)
    left, right = _salt_join_inputs(left, right, keys, hot_left, "_left_salt")
    right, left = _salt_join_inputs(right, left, keys, hot_right, "_right_salt")
    salt_cols = ["_left_salt", "_right_salt"]
    # Repartition explicitly: Spark sizes partitions by the input, but the output can be far larger.
    n_partitions = get_shuffle_partitions(left.sparkSession)
    left, right = (
        df.repartition(n_partitions, *keys, *salt_cols) for df in (left, right)
    )
    return left.join(right.hint("merge"), [*keys, *salt_cols]).drop(*salt_cols)


def null_safe_full_join(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Full outer join DataFrames that have one row per key, treating null keys as equal."""
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    value_cols = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(*(F.max(name).alias(name) for name in value_cols))


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with non-hot keys and rows with hot keys. A null key can also be hot.

    `df` is read more than once, so it should be cheap to compute.
    """
    hot_keys = _find_hot_keys(df, keys).select(struct(*keys).alias("_hot_key"))
    is_hot = struct(*keys) == col("_hot_key")
    return df.join(hot_keys, is_hot, "left_anti"), df.join(
        hot_keys, is_hot, "left_semi"
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most frequent keys and the number of salt values for each.

    The limit bounds the broadcast size. Any key it excludes accounts for less than
    1 / `MAX_HOT_KEYS` of the rows and is joined unsalted.
    """
    n_salts = least(
        ceil(col("count") / ROWS_PER_SALT),
        lit(4 * get_shuffle_partitions(df.sparkSession)),
    )
    return broadcast(
        df.groupBy(*keys)
        .count()
        .where(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, n_salts.cast("int").alias("_salts"))
    )


def _salt_join_inputs(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each `skewed` row and replicate each `other` row across its key's salts.

    The salt is a hash of the row, so partitioning is deterministic across task retries.
    """
    n_salts = coalesce("_salts", lit(1))
    row_salt = pmod(xxhash64(*skewed.columns), n_salts).cast("int")
    all_salts = explode(sequence(lit(0), n_salts - 1))
    return (
        skewed.join(hot_keys, list(keys), "left")
        .withColumn(salt_col, row_salt)
        .drop("_salts"),
        other.join(hot_keys, list(keys), "left")
        .withColumn(salt_col, all_salts)
        .drop("_salts"),
    )
