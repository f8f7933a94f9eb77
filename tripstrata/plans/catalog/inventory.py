"""Crawl stored tables to collect file, row and column statistics."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tripstrata.schemas import DATASETS
from tripstrata.sources.datasets import dataset_path
from tripstrata.sources.warehouse import Warehouse


def crawl_tables(spark: SparkSession, locations: Mapping[str, str]) -> DataFrame:
    """Return one row of statistics per Parquet table, reading only file listings and footers."""
    tables = [spark.read.parquet(location) for location in locations.values()]

    def read_stats(table_index: int, location: str) -> DataFrame:
        rows = tables[table_index].selectExpr(
            "1L AS n_rows", "0L AS n_files", "0L AS size_bytes"
        )
        files = (
            spark.read.format("binaryFile")
            .load(location)
            .selectExpr("0L", "1L", "length")
        )
        return rows.union(files).withColumn("number", lit(table_index))

    def get_table_value(values: list) -> Column:
        return lit(values)[col("number")]

    return (
        reduce(
            DataFrame.union,
            (read_stats(*entry) for entry in enumerate(locations.values())),
        )
        .groupBy("number")
        .agg(
            get_table_value(list(locations)).alias("table_name"),
            F.sum("n_rows").alias("n_rows"),
            get_table_value([len(table.columns) for table in tables]).alias(
                "n_columns"
            ),
            get_table_value([",".join(table.columns) for table in tables]).alias(
                "column_names"
            ),
            F.sum("n_files").alias("n_files"),
            F.sum("size_bytes").alias("size_bytes"),
        )
        .drop("number")
    )


def asset_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the inventory of all datasets in `data_dir`."""
    inventory = Warehouse.for_run(spark, "inventory").table("asset_inventory")
    locations = {name: dataset_path(data_dir, name) for name in DATASETS}
    inventory.replace(crawl_tables(spark, locations))
    return inventory.read()
