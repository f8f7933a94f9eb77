"""Load input datasets, each stored as a Parquet file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripstrata.schemas import DATASETS, to_ddl


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema to avoid schema inference from Parquet footers."""
    return spark.read.schema(to_ddl(DATASETS[name])).parquet(
        dataset_path(data_dir, name)
    )
