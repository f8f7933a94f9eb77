"""Current asset state and schema change history, derived from catalog crawls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lower, when

from tripstrata.functions.times import window_start
from tripstrata.operators.joins import split_hot_keys
from tripstrata.operators.keys import last_per_key
from tripstrata.operators.ordered import with_lag
from tripstrata.sources.datasets import load
from tripstrata.sources.merge import merge, find_new_rows
from tripstrata.sources.table import Table
from tripstrata.sources.warehouse import Warehouse

CRAWL_KEYS = ("asset_id", "crawled_at")


def get_latest_crawls(crawls: DataFrame) -> DataFrame:
    return last_per_key(crawls, ["asset_id"], ["crawled_at"])


def get_current_assets(crawls: DataFrame, *columns: str) -> DataFrame:
    """Return `asset_id` and `columns` from each asset's latest crawl, excluding deleted assets."""
    latest_crawls = get_latest_crawls(
        crawls.select(*CRAWL_KEYS, "is_deleted", *columns)
    )
    return latest_crawls.where("NOT is_deleted").select("asset_id", *columns)


def upsert_crawls(catalog: Table, crawl_log: Table, crawls: DataFrame) -> None:
    """Upsert crawls into the catalog, handling stale, duplicate and out-of-order records.

    Deleted assets are kept as tombstones so that an older crawl cannot restore them. Counts are
    computed from the deduplicated crawl log, which makes the operation idempotent.
    """
    crawl_log.append(find_new_rows(crawl_log, crawls.select(*CRAWL_KEYS)))

    def resolve(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        crawl_stats = (
            crawl_log.read()
            .join(incoming, "asset_id", "left_semi")
            .groupBy("asset_id")
            .agg(count("*").alias("n_crawls"), F.min("crawled_at").alias("first_seen"))
        )
        latest_crawls = get_latest_crawls(
            existing.select(*incoming.columns).union(incoming)
        )
        return latest_crawls.join(crawl_stats, "asset_id")

    merge(catalog, get_latest_crawls(crawls), ["asset_id"], resolve)


def detect_schema_changes(crawls: DataFrame) -> DataFrame:
    """Return columns 'added', 'dropped' or 'retyped' since each asset's previously crawled schema.

    Column names are matched case-insensitively. For duplicate names, the first entry is used.
    """
    is_comparable = (
        "NOT is_deleted AND schema_fields IS NOT NULL AND crawled_at IS NOT NULL"
    )
    regular, hot = (
        df.where(is_comparable).select(*CRAWL_KEYS, "schema_fields")
        for df in split_hot_keys(crawls, ["asset_id"])
    )
    # Duplicate crawls sort next to each other, so they produce no diff. Deduplicating and slicing
    # by hour each add shuffles, which only pay off for hot keys with too many crawls for one task.
    hour = window_start("crawled_at", 3600)
    return _diff_schema_fields(regular).unionByName(
        _diff_schema_fields(hot.distinct(), hour)
    )


def _diff_schema_fields(
    schemas: DataFrame, slice_by: Column | None = None
) -> DataFrame:
    changed_schemas = with_lag(
        schemas,
        keys=["asset_id"],
        slice_by=slice_by,
        order_by=["crawled_at"],
        column="schema_fields",
        name="previous_fields",
    ).where("previous_fields != schema_fields")
    fields = changed_schemas.selectExpr(
        *CRAWL_KEYS,
        "size(previous_fields) AS n_previous",
        "posexplode(concat(previous_fields, schema_fields)) AS (position, field)",
    ).where("field.name IS NOT NULL")
    field_pairs = fields.groupBy(
        *CRAWL_KEYS, lower("field.name").alias("field_name")
    ).agg(
        expr("min_by(field, IF(position < n_previous, position, NULL)) AS old"),
        expr("min_by(field, IF(position < n_previous, NULL, position)) AS new"),
    )
    old_type = col("old.data_type")
    new_type = col("new.data_type")
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "dropped")
        .when(~old_type.eqNullSafe(new_type), "retyped")
    )
    return field_pairs.select(
        *CRAWL_KEYS,
        "field_name",
        change_type.alias("change_type"),
        old_type.alias("old_type"),
        new_type.alias("new_type"),
    ).dropna(subset="change_type")


def catalog_current_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the crawls into the catalog table and return the non-deleted assets."""
    warehouse = Warehouse.for_run(spark, "catalog")
    catalog = warehouse.table("assets")
    upsert_crawls(
        catalog, warehouse.table("crawl_log"), load(spark, data_dir, "catalog_crawls")
    )
    return (
        catalog.read()
        .where("NOT is_deleted")
        .selectExpr(
            "asset_id",
            "service",
            "asset_name",
            "owner_team",
            "array_size(schema_fields) AS n_fields",
            "n_crawls",
            "first_seen",
            "crawled_at AS last_seen",
        )
    )


def catalog_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all column-level schema changes detected in the catalog crawls."""
    return detect_schema_changes(load(spark, data_dir, "catalog_crawls"))
