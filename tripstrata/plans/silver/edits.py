"""Row-level operations on the silver table: append, update and delete."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripstrata.functions.times import timestamp_ntz_literal
from tripstrata.plans.silver.ingest import SILVER_TABLE, load_trips
from tripstrata.schemas import DROPOFF, PICKUP, TRIP_COLUMNS
from tripstrata.sources.table import Table
from tripstrata.sources.warehouse import AnyTable, Warehouse

SECOND_LOAD_FROM = "2024-03-01"
IS_REFUND = "total_amount < 0"
HAS_REVERSED_TIMES = f"{DROPOFF} < {PICKUP}"


def create_silver_table(
    trips: DataFrame, run_label: str, partition_by: Sequence[str] = ()
) -> Table:
    """Create a silver table from `trips` in an isolated warehouse."""
    silver = Warehouse.for_run(trips.sparkSession, run_label).table(
        SILVER_TABLE, partition_by
    )
    silver.replace(trips)
    return silver


def split_loads(trips: DataFrame, second_load_from: str) -> tuple[DataFrame, DataFrame]:
    """Split trips into those that landed before `second_load_from` and those at or after it."""
    is_first_load = col("landed_at") < timestamp_ntz_literal(second_load_from)
    return trips.where(is_first_load), trips.where(~is_first_load)


def clear_reversed_dropoffs(silver: AnyTable) -> None:
    """Set the drop-off time to null where it precedes the pickup time."""
    silver.update(HAS_REVERSED_TIMES, {DROPOFF: "NULL", "dropoff_time": "NULL"})


def delete_refunds(silver: AnyTable) -> None:
    silver.delete(IS_REFUND)


def silver_append_new_rows(
    spark: SparkSession, data_dir: str, second_load_from: str = SECOND_LOAD_FROM
) -> DataFrame:
    """Create silver from an initial load, then append later-landing trips as a second load."""
    first_load, second_load = split_loads(load_trips(spark, data_dir), second_load_from)
    silver = create_silver_table(first_load.withColumn("load_no", lit(1)), "append")
    silver.append(second_load.withColumn("load_no", lit(2)))
    return silver.read().select("record_id", "load_no", *TRIP_COLUMNS, "trip_date")


def silver_update_bad_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create silver, null out drop-off times that precede their pickup, and return the table."""
    silver = create_silver_table(load_trips(spark, data_dir), "update")
    clear_reversed_dropoffs(silver)
    return silver.read().select("record_id", *TRIP_COLUMNS, "dropoff_time", "trip_date")


def silver_delete_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create silver, delete the trips with a negative total, and return the table."""
    silver = create_silver_table(load_trips(spark, data_dir), "delete")
    delete_refunds(silver)
    return silver.read().select("record_id", *TRIP_COLUMNS, "trip_date")
