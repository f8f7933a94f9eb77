"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized result survives executor loss, truncates the lineage of iterative jobs, and has size
statistics that downstream joins can rely on.
"""

import atexit
import contextlib
import tempfile
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tripstrata.session import is_single_process
from tripstrata.settings import SettingsError
from tripstrata.sources.folder import ManagedFolder

WORD_BYTES = 8

_pending_cleanup: set[ManagedFolder] = set()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may do without one."""
    sc = spark.sparkContext
    location = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if location:
        return location
    if not is_single_process(spark):
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripstrata-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    return ManagedFolder(spark, f"{get_checkpoint_dir(spark)}/tripstrata", label)


@dataclass(frozen=True)
class MeasuredFrame:
    """A DataFrame with its row count, uncompressed size and custom aggregate metrics."""

    rows: DataFrame
    row_count: int
    column_bytes: dict[str, int]
    metrics: dict[str, Any]

    @property
    def size_bytes(self) -> int:
        return self.size_of(self.column_bytes)

    def size_of(self, columns: Iterable[str]) -> int:
        return WORD_BYTES * self.row_count + sum(
            self.column_bytes[name] for name in columns
        )


@dataclass(frozen=True)
class Materialized(MeasuredFrame):
    """A result written to a scratch folder. As a context manager, it deletes its files on exit."""

    folder: ManagedFolder

    def discard(self) -> None:
        """Delete the backing files. Call this only once `rows` is no longer needed."""
        self.folder.discard()
        _pending_cleanup.discard(self.folder)

    def __enter__(self) -> "Materialized":
        return self

    def __exit__(self, *_) -> None:
        self.discard()


def collect_stats(df: DataFrame, **metrics: Column) -> MeasuredFrame:
    """Compute statistics for a DataFrame that is already stored, and so is cheap to rescan."""
    return MeasuredFrame(
        df, *_parse_stats(df, df.agg(*_build_stats_exprs(df, metrics)).first().asDict())
    )


def materialize(df: DataFrame, **metrics: Column) -> Materialized:
    """Write `df` to a scratch folder and collect its statistics in the same pass."""
    folder = create_scratch_folder(df.sparkSession, "step")
    observation = Observation()
    _pending_cleanup.add(folder)
    df.observe(observation, *_build_stats_exprs(df, metrics)).write.parquet(
        folder.location
    )
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(folder.location)
    return Materialized(materialized_df, *_parse_stats(df, observation.get), folder)


@atexit.register
def _cleanup_scratch_folders() -> None:
    """Delete remaining scratch folders at exit, when lazy DataFrames can no longer read them."""
    with contextlib.suppress(Py4JError, ConnectionError):
        while _pending_cleanup:
            _pending_cleanup.pop().discard()


def _build_stats_exprs(df: DataFrame, metrics: dict[str, Column]) -> list[Column]:
    """Build aggregate expressions for the row count, per-column byte sizes and custom metrics."""
    size_exprs = (
        f"coalesce(sum({_size_sql(f'`{c.name}`', c.dataType)}), 0)" for c in df.schema
    )
    sizes = F.expr(f"array(count(*), {', '.join(size_exprs)}) AS _sizes")
    return [sizes, *(metric.alias(name) for name, metric in metrics.items())]


def _parse_stats(
    df: DataFrame, stats: dict[str, Any]
) -> tuple[int, dict[str, int], dict]:
    row_count, *sizes = stats["_sizes"]
    metrics = {name: value for name, value in stats.items() if name != "_sizes"}
    return row_count, dict(zip(df.columns, sizes)), metrics


def _size_sql(expr: str, data_type: DataType) -> str:
    terms = [str(WORD_BYTES)]
    if isinstance(data_type, StructType):
        terms += [
            _size_sql(f"{expr}.`{field.name}`", field.dataType) for field in data_type
        ]
    elif isinstance(data_type, (StringType, BinaryType)):
        terms.append(f"coalesce(octet_length({expr}), 0)")
    elif isinstance(data_type, (ArrayType, MapType)):
        terms.append(
            f"coalesce({WORD_BYTES} * size({expr}) + octet_length(string({expr})), 0)"
        )
    return " + ".join(terms)
