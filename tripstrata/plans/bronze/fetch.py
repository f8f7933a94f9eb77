"""Download the files listed in URL manifests into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    expr,
    lit,
    posexplode,
    split,
    struct,
    substring_index,
    when,
)

from tripstrata.functions.times import date_of
from tripstrata.operators.joins import join_lookup
from tripstrata.sources.datasets import load
from tripstrata.sources.objects import ObjectFolder, get_object_folder
from tripstrata.sources.remote import (
    Hosts,
    RecordedHosts,
    download_with_fallback,
    find_missing_objects,
)
from tripstrata.sources.scratch import materialize
from tripstrata.sources.warehouse import AnyTable, Warehouse

KEY_PREFIX = "trips/"
FETCH_LOG = "fetch_log"


def extract_manifest_urls(
    manifests: DataFrame, id_col: str = "manifest_id"
) -> DataFrame:
    """Explode each `url_list` into trimmed, non-blank URLs with a 1-based `line_no`."""
    lines = manifests.select(id_col, posexplode(split("url_list", "\n")))
    return lines.select(
        id_col,
        (col("pos") + 1).alias("line_no"),
        btrim("col", lit(" \t\r")).alias("url"),
    ).where(col("url") != "")


def fetch_urls(
    urls: DataFrame, hosts: Hosts, bronze: ObjectFolder, key_prefix: str = KEY_PREFIX
) -> DataFrame:
    """Eagerly download each distinct `url`, keyed by file name, and return one result per URL.

    Among working URLs with the same file name, the first in sort order is 'landed' and the rest are
    'duplicate'. A URL is 'failed' if it has no file name, the host rejects it, or its transfer is
    repeatedly interrupted; the download then falls back to the next URL. Bronze objects are
    immutable: if the key already holds different content, the status is 'conflict'. `n_bytes` and
    `sha256` describe the stored object and are set on the row of the selected URL.
    """
    is_available = expr("names_file AND http_status BETWEEN 200 AND 299")
    url_statuses = _with_object_key(
        hosts.statuses(urls.select("url").distinct()), key_prefix
    )
    responses = materialize(url_statuses).rows
    attempts = download_with_fallback(
        responses.where(is_available).select("url", "object_key"), hosts, bronze, "url"
    )
    results = join_lookup(
        responses, attempts.drop("object_key", "http_status"), ["url"], "left"
    )
    status = coalesce("status", when(is_available, "duplicate"), lit("failed")).alias(
        "status"
    )
    return results.select(
        "url", "object_key", "http_status", status, "n_bytes", "sha256"
    )


def fetch_new_objects(
    run_urls: DataFrame,
    hosts: Hosts,
    bronze: ObjectFolder,
    log: AnyTable,
    key_prefix: str = KEY_PREFIX,
) -> DataFrame:
    """Run daily incremental fetches from `run_date` and `url` rows; log and return the results.

    Each run tries a missing object's URLs in byte order until one is 'landed'. Earlier URLs are
    marked 'failed'. Later URLs and those of existing objects are 'skipped', and URLs with no file
    name are 'invalid'; no request is sent for either status.

    Objects are independent, so a backlog of runs is processed in a single pass: each object's URLs
    are tried in run order, and no URL is requested twice in that pass.
    """
    deduplicated = run_urls.select("run_date", "url").distinct()
    runs = materialize(_with_object_key(deduplicated, key_prefix)).rows
    # Materialize first so a retried task doesn't mistake its own downloads for existing objects.
    missing = materialize(find_missing_objects(runs.where("names_file"), bronze))
    first_seen = runs.groupBy("url", "object_key").agg(
        F.min("run_date").alias("asked_on")
    )
    pending_urls = join_lookup(first_seen, missing, ["object_key"], "left_semi")
    downloads = download_with_fallback(pending_urls, hosts, bronze, "asked_on", "url")
    attempts = materialize(downloads.join(first_seen.drop("object_key"), "url"))
    stored_objects = attempts.rows.where("status != 'failed'").select(
        "object_key",
        struct(col("asked_on").alias("run_date"), "url").alias("stored_at"),
    )
    run_attempts = join_lookup(runs, attempts, ["url", "object_key"], "left")
    was_attempted = expr(
        "status IS NOT NULL AND (struct(run_date, url) > stored_at) IS NOT TRUE"
    )
    status = when(was_attempted, col("status")).when(col("names_file"), "skipped")
    detail_cols = ("http_status", "n_bytes", "sha256")
    results = join_lookup(run_attempts, stored_objects, ["object_key"], "left").select(
        "run_date",
        "url",
        "object_key",
        status.otherwise("invalid").alias("status"),
        *(when(was_attempted, col(name)).alias(name) for name in detail_cols),
    )
    log.append(results)
    return results


def _with_object_key(urls: DataFrame, key_prefix: str) -> DataFrame:
    filename = substring_index(substring_index("url", "?", 1), "/", -1)
    return urls.withColumns(
        {
            "object_key": concat(lit(key_prefix), filename),
            "names_file": ~filename.isin("", ".", ".."),
        }
    )


def manifest_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every manifest URL with its manifest ID and line number."""
    return extract_manifest_urls(load(spark, data_dir, "url_manifests"))


def manifest_fetch_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download every manifest URL into bronze and return the status of each."""
    bronze = get_object_folder(spark, Warehouse.for_run(spark, "fetch").path("bronze"))
    hosts = RecordedHosts(load(spark, data_dir, "remote_objects"))
    return fetch_urls(manifest_urls(spark, data_dir), hosts, bronze)


def daily_fetch_new_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process manifests in date order, fetch objects missing from bronze and return the log."""
    warehouse = Warehouse.for_run(spark, "daily_fetch")
    bronze = get_object_folder(spark, warehouse.path("bronze"))
    log = warehouse.table(FETCH_LOG)
    manifests = load(spark, data_dir, "url_manifests").withColumn(
        "run_date", date_of("issued_at")
    )
    hosts = RecordedHosts(load(spark, data_dir, "remote_objects"))
    fetch_new_objects(extract_manifest_urls(manifests, "run_date"), hosts, bronze, log)
    return log.read()
