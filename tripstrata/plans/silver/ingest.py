"""Bronze to silver: ingest raw trips without filtering and add derived time columns."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month, year

from tripstrata.functions.times import as_timestamp_ntz, ntz_to_utc_timestamp, date_of
from tripstrata.operators.keys import first_per_key
from tripstrata.schemas import DROPOFF, PICKUP, TRIP_COLUMNS
from tripstrata.sources.datasets import dataset_path, load
from tripstrata.sources.landing import read_raw, reporting_unreadable_files
from tripstrata.sources.warehouse import AnyWarehouse, Warehouse

log = logging.getLogger(__name__)

SILVER_TABLE = "silver_trips"
MONTH_PARTITION_COLUMNS = ("pickup_year", "pickup_month")


def enrich_trips(trips: DataFrame) -> DataFrame:
    """Add `pickup_time`, `dropoff_time`, `trip_date`, `pickup_month` and `pickup_year`.

    Raw times may be strings or timestamps and are interpreted as UTC; unparseable values become
    null. `trip_date` is the pickup date, even if the trip ends after midnight.
    """
    dtypes = {name.lower(): data_type for name, data_type in trips.dtypes}
    pickup, dropoff = (
        as_timestamp_ntz(name, dtypes[name]) for name in (PICKUP, DROPOFF)
    )
    return trips.withColumns(
        {
            "pickup_time": ntz_to_utc_timestamp(pickup),
            "dropoff_time": ntz_to_utc_timestamp(dropoff),
            "trip_date": date_of(pickup),
            "pickup_month": month(pickup),
            "pickup_year": year(pickup),
        }
    )


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw trips with silver's derived columns. Spark prunes any that a job doesn't use."""
    return enrich_trips(load(spark, data_dir, "raw_trips"))


def preview(df: DataFrame, n: int = 2) -> None:
    """Print the schema and `n` rows without truncation."""
    df.printSchema()
    df.show(n, truncate=False)


def ingest_parquet(
    landing_path: str,
    warehouse: AnyWarehouse,
    partition_by: Sequence[str] = (),
    deduplicate: bool = False,
) -> DataFrame:
    """Overwrite silver with all Parquet files under `landing_path` and return the table.

    The namespace is created if it does not exist. An unreadable source raises `UnreadableSource`
    and leaves silver unchanged. If `deduplicate` is set, rows are deduplicated on all trip
    columns.
    """
    raw_trips = read_raw(warehouse.spark, landing_path)
    if deduplicate:
        dedup_keys = [
            name for name in raw_trips.columns if name.lower() in TRIP_COLUMNS
        ]
        order_by = [
            name for name in ("landed_at", "record_id") if name in raw_trips.columns
        ]
        raw_trips = (
            first_per_key(raw_trips, dedup_keys, order_by)
            if order_by
            else raw_trips.dropDuplicates(dedup_keys)
        )
    trips = enrich_trips(raw_trips)
    with reporting_unreadable_files(landing_path):
        preview(trips)
        silver = warehouse.replace(SILVER_TABLE, trips, partition_by)
    log.info("%s.%s holds %d rows", warehouse.namespace, SILVER_TABLE, silver.count())
    return silver


def ingest_raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed Parquet trips into the silver table and return it."""
    return ingest_parquet(
        dataset_path(data_dir, "raw_trips"), Warehouse.for_run(spark, "ingest")
    )
