"""Read Parquet files with schema drift (differing column names and types) into one target schema.

Spark's built-in reader requires one physical type per column across all files, and either fails on
a corrupt file or skips it silently. This module decodes each file separately, using Arrow in tasks.
"""

import sys
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from tripstrata.functions.parsing import parse_clock_time
from tripstrata.operators.joins import join_lookup
from tripstrata.operators.parallel import ensure_min_partitions
from tripstrata.session import get_shuffle_partitions
from tripstrata.sources.objects import ObjectFolder, StorageError
from tripstrata.sources.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART_BYTES = 128 * 1024**2
ARROW_TYPES = {
    "timestamp_ntz": pa.timestamp("us"),
    "bigint": pa.int64(),
    "double": pa.float64(),
}


class DecodeResult(NamedTuple):
    """Decoded `records` (`url`, `row_no`, target columns) and `unreadable` files (`url`, `reason`)."""

    records: DataFrame
    unreadable: DataFrame


def decode_bodies(files_df: DataFrame, fields: Mapping[str, str]) -> DecodeResult:
    """Decode Parquet files from a DataFrame with `url` and `body_bytes` columns."""

    def plan_whole_file_splits(files_df: DataFrame) -> DataFrame:
        return ensure_min_partitions(files_df, "url").selectExpr(
            "url", "body_bytes", "0 AS part", "1 AS parts"
        )

    return _decode(
        files_df,
        plan_whole_file_splits,
        fields,
        lambda split: pa.BufferReader(split["body_bytes"] or b""),
    )


def decode_objects(
    files_df: DataFrame,
    folder: ObjectFolder,
    fields: Mapping[str, str],
    part_bytes: int = PART_BYTES,
) -> DecodeResult:
    """Decode stored Parquet objects listed by `url`, `object_key` and `n_bytes`.

    Large objects are split by row group across multiple tasks.
    """

    def plan_splits(files_df: DataFrame) -> DataFrame:
        return (
            files_df.selectExpr(
                "url", "object_key", f"n_bytes DIV {part_bytes} + 1 AS parts"
            )
            .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
            .repartition(get_shuffle_partitions(files_df.sparkSession), "url", "part")
        )

    return _decode(
        files_df, plan_splits, fields, lambda split: folder.open(split["object_key"])
    )


def _decode(
    files_df: DataFrame,
    plan_splits: Callable[[DataFrame], DataFrame],
    fields: Mapping[str, str],
    open_file: Callable[[dict], BinaryIO],
) -> DecodeResult:
    """Validate every file, then decode the valid ones, since corruption can surface mid-read.

    The validation pass discards its records, so they are written only once, by the consumer.
    """
    timestamp_cols = [
        name for name, data_type in fields.items() if data_type == "timestamp_ntz"
    ]
    schema = pa.schema(
        {"url": pa.string(), "row_no": pa.int64()}
        | {name: ARROW_TYPES[data_type] for name, data_type in fields.items()}
        | {f"{name}_text": pa.string() for name in timestamp_cols}
    )

    def find_corrupt_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split in _rows(batches):
            with open_file(split) as file:
                try:
                    deque(
                        _read_part(file, split["part"], split["parts"], fields),
                        maxlen=0,
                    )
                except (StorageError, MemoryError):
                    # These errors do not indicate corruption: fail the task so Spark retries it.
                    raise
                except (pa.ArrowException, OSError, ValueError) as error:
                    yield pa.record_batch(
                        {"url": [split["url"]], "reason": [str(error)]}
                    )

    def decode_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in _rows(batches):
            with open_file(split) as file:
                for columns in _read_part(file, split["part"], split["parts"], fields):
                    yield _build_record_batch(split["url"], columns, schema)

    failures_df = plan_splits(files_df).mapInArrow(
        find_corrupt_files, "url string, reason string"
    )
    unreadable = materialize(
        failures_df.groupBy("url").agg(F.min("reason").alias("reason"))
    )
    records_df = (
        plan_splits(join_lookup(files_df, unreadable, ["url"], "left_anti"))
        .mapInArrow(decode_splits, from_arrow_schema(schema, prefer_timestamp_ntz=True))
        .withColumns(
            {c: coalesce(c, parse_clock_time(col(f"{c}_text"))) for c in timestamp_cols}
        )
        .select("url", "row_no", *fields)
    )
    return DecodeResult(records_df, unreadable.rows)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _read_part(
    file: BinaryIO, split_index: int, num_splits: int, fields: Mapping[str, str]
) -> Iterator[dict[str, pa.Array]]:
    parquet = pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
    selected_cols = [
        name for name in parquet.schema_arrow.names if name.lower() in fields
    ]
    row_no = 1
    for row_group in range(parquet.num_row_groups):
        if row_group * num_splits // parquet.num_row_groups != split_index:
            row_no += parquet.metadata.row_group(row_group).num_rows
            continue
        for batch in parquet.iter_batches(
            row_groups=[row_group], columns=selected_cols, use_threads=False
        ):
            # If column names collide case-insensitively, keep the first column.
            source_columns = dict(
                reversed(list(zip(map(str.lower, batch.schema.names), batch.columns)))
            )
            columns = {"row_no": pa.arange(row_no, row_no + batch.num_rows)}
            for name, values in source_columns.items():
                columns |= _cast_column(name, values, fields[name])
            row_no += batch.num_rows
            yield columns


def _cast_column(name: str, values: pa.Array, data_type: str) -> dict[str, pa.Array]:
    """Return the cast values keyed by output column, or an empty dict for incompatible types.

    String timestamps go to `<name>_text` for Spark to parse.
    """
    if pa.types.is_dictionary(values.type):
        values = values.dictionary_decode()
    source_type = values.type
    target_type = ARROW_TYPES[data_type]
    if source_type == target_type:
        return {name: values}
    if data_type == "timestamp_ntz":
        if pa.types.is_timestamp(source_type):
            return {name: values.cast(target_type, safe=False)}
        is_string = source_type in (pa.string(), pa.large_string(), pa.string_view())
        return {f"{name}_text": values.cast(pa.string())} if is_string else {}
    if pa.types.is_decimal(source_type) and data_type == "double":
        return {name: values.cast(pa.string()).cast(target_type)}
    if (
        pa.types.is_integer(source_type)
        or pa.types.is_floating(source_type)
        or pa.types.is_decimal(source_type)
    ):
        numeric_values = _to_int64_or_null(values) if data_type == "bigint" else values
        return {name: numeric_values.cast(target_type, safe=False)}
    return {}


def _to_int64_or_null(values: pa.Array) -> pa.Array:
    """Replace values that cannot be represented exactly as a bigint with null."""
    if pa.types.is_signed_integer(values.type):
        return values
    float_values = values.cast(pa.float64(), safe=False)
    exact_values = values if pa.types.is_decimal(values.type) else float_values
    fits_int64 = pc.and_(
        pc.equal(pc.trunc(exact_values), exact_values),
        pc.less(pc.abs(float_values), 2.0**63),
    )
    return pc.if_else(
        fits_int64, float_values if pa.types.is_floating(values.type) else values, None
    )


def _build_record_batch(
    url: str, columns: dict[str, pa.Array], schema: pa.Schema
) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    columns = columns | {"url": pa.repeat(url, num_rows)}
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
