"""Label cardinality analysis. Labels drive the series count, the main cost of a metric store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_distinct, expr, inline

from tripstrata.functions.text import parse_labels
from tripstrata.schemas import SERIES_KEYS
from tripstrata.sources.datasets import load


def compute_label_cardinality(raw_samples: DataFrame) -> DataFrame:
    """Count the distinct values, series and scraped rows for each metric and label.

    The scrape target's `job` and `endpoint` are included as the labels `__job` and `__endpoint`.
    """
    target_labels = expr(
        "array(('__job' name, job value), ('__endpoint' name, endpoint value))"
    )
    all_labels = concat(target_labels, parse_labels(col("label_set")))
    return (
        raw_samples.groupBy(*SERIES_KEYS)
        .count()
        .select("metric", "count", inline(all_labels).alias("label_name", "value"))
        .groupBy("metric", "label_name")
        .agg(
            count_distinct("value").alias("n_values"),
            count("*").alias("n_series"),
            F.sum("count").alias("n_rows"),
        )
    )


def metric_label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of distinct values and series for each label of each metric."""
    return compute_label_cardinality(load(spark, data_dir, "scrape_samples"))
