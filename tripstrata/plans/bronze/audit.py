"""Reconcile the bucket listing with the ingested rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    nullif,
    struct,
    when,
)

from tripstrata.operators.joins import join_lookup
from tripstrata.sources.datasets import load


def audit_files(listing: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Return one audit row per listed or ingested file.

    `row_counts` must have `file_id` and `n_rows`. The status is the first that applies: 'unlisted',
    'duplicate' (of the earliest landed file with the same ETag), 'no_rows' or 'ok'.
    """
    earliest_file_id = min_by("file_id", struct("landed_at", "file_id"))
    originals = (
        listing.where(col("etag").isNotNull())
        .groupBy("etag")
        .agg(earliest_file_id.alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    duplicate_of = nullif(col("original"), col("file_id"))
    n_rows = coalesce("n_rows", lit(0))
    status = (
        when(col("object_key").isNull(), "unlisted")
        .when(duplicate_of.isNotNull(), "duplicate")
        .when(n_rows == 0, "no_rows")
        .otherwise("ok")
    )
    return (
        join_lookup(listing, originals, ["etag"], "left")
        .join(row_counts, "file_id", "full")
        .select(
            "file_id",
            "object_key",
            "size_bytes",
            n_rows.alias("n_rows"),
            duplicate_of.alias("duplicate_of"),
            status.alias("status"),
        )
    )


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate, empty and unlisted files among the landed Parquet and CSV files."""
    records = load(spark, data_dir, "raw_trips").selectExpr(
        "file_id", "true AS is_record"
    )
    lines = load(spark, data_dir, "trip_csv_lines").selectExpr("file_id", "line_no > 1")
    row_counts = (
        records.union(lines)
        .groupBy("file_id")
        .agg(count_if("is_record").alias("n_rows"))
    )
    return audit_files(load(spark, data_dir, "landed_files"), row_counts)
