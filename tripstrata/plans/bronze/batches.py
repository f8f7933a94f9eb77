"""Write trips as CSV batches, the exchange format for fleets that don't support Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    str_to_map,
    substring_index,
    try_element_at,
)

from tripstrata.functions.times import format_compact_timestamp, date_of
from tripstrata.operators.parallel import repartition_by_day
from tripstrata.schemas import TRIP_COLUMNS, TRIP_FIELDS
from tripstrata.sources.datasets import load
from tripstrata.sources.folder import Folder
from tripstrata.sources.landing import read_csv_batches, write_csv_batches
from tripstrata.sources.warehouse import Warehouse


def land_daily_batches(trips: DataFrame, landing_dir: str) -> list[str]:
    """Write one batch per `landed_at` date and return the names of the new batches.

    Each batch is named after its latest `landed_at`, which is that day's high watermark. If a day
    already has batches, only trips after the watermark (at second precision) go into a new batch.
    """
    name_parts = (
        batch_name.split("_")
        for batch_name in Folder(trips.sparkSession, landing_dir).names()
    )
    watermarks = {
        parts[1]: f"{parts[1]}_{parts[2]}" for parts in name_parts if len(parts) == 3
    }
    landed_ts = format_compact_timestamp("landed_at")
    watermark_map = str_to_map(lit(",".join(map(":".join, watermarks.items()))))
    watermark = try_element_at(watermark_map, substring_index(landed_ts, "_", 1))
    new_trips = (
        trips.where(landed_ts > coalesce(watermark, lit(""))) if watermarks else trips
    )
    batch_name = concat(
        lit("trips_"), format_compact_timestamp(F.max("landed_at"))
    ).alias("batch_name")
    batches = repartition_by_day(
        new_trips, date_of("landed_at"), "record_id", batch_name
    )
    return write_csv_batches(
        batches.select("batch_name", *TRIP_COLUMNS), "batch_name", landing_dir
    )


def land_csv_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw trips as daily CSV batches and return the records read back from them."""
    landing_dir = Warehouse.for_run(spark, "land_csv").path("landing")
    land_daily_batches(load(spark, data_dir, "raw_trips"), landing_dir)
    return read_csv_batches(spark, landing_dir, TRIP_FIELDS, "batch_name")
