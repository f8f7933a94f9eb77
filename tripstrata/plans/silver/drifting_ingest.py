"""Ingest downloaded monthly files into one table, handling schema drift and corrupt files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripstrata.schemas import TRIP_FIELDS
from tripstrata.sources.datasets import load
from tripstrata.sources.drifting import decode_bodies
from tripstrata.sources.warehouse import AnyWarehouse, Warehouse

log = logging.getLogger(__name__)

QUARANTINED_FILES = "quarantined_files"


def quarantine_files(unreadable_files: DataFrame, warehouse: AnyWarehouse) -> None:
    """Overwrite the quarantine table with each file's `url` and `reason`, and warn if non-empty."""
    quarantine_table = warehouse.table(QUARANTINED_FILES)
    quarantine_table.replace(unreadable_files)
    if count := quarantine_table.read().count():
        log.warning("%d unreadable files are listed in %s", count, QUARANTINED_FILES)


def ingest_drifting_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every successfully downloaded file to the trip schema, keeping record lineage."""
    warehouse = Warehouse.for_run(spark, "ingest_drifting")
    responses = load(spark, data_dir, "remote_objects")
    decoded = decode_bodies(
        responses.where(col("http_status").between(200, 299)), TRIP_FIELDS
    )
    quarantine_files(decoded.unreadable, warehouse)
    trips_table = warehouse.table("downloaded_trips")
    trips_table.replace(decoded.records)
    return trips_table.read()
