"""Keyword search over asset names, descriptions and column names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, explode, lower, struct

from tripstrata.functions.text import words
from tripstrata.operators.ordered import with_quantile_slices, with_rank
from tripstrata.plans.catalog.assets import get_current_assets
from tripstrata.sources.datasets import load
from tripstrata.sources.warehouse import Warehouse


def build_word_index(crawls: DataFrame) -> DataFrame:
    """Build an inverted index with the frequency of each lowercase `word` per current asset.

    The index stays partitioned by asset to avoid skew from common words. It is sorted by word
    within each file to enable data skipping at query time.
    """
    assets = get_current_assets(crawls, "asset_name", "description", "schema_fields")
    text = concat_ws(" ", "asset_name", "description", "schema_fields.name")
    return (
        assets.select("asset_id", "asset_name", explode(words(text)).alias("word"))
        .groupBy(lower("word").alias("word"), "asset_id", "asset_name")
        .agg(count("*").alias("occurrences"))
        .sortWithinPartitions("word")
    )


def search(index: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return all assets matching any term, ranked by terms matched, then hits, then asset ID."""
    postings = index.where(col("word").isin([term.lower() for term in terms]))
    matches = (
        with_quantile_slices(postings, col("asset_id"), "id_range")
        .groupBy("asset_id", "asset_name", "id_range")
        .agg(
            count("*").cast("int").alias("terms_matched"),
            F.sum("occurrences").alias("hits"),
        )
    )
    slice_key = struct(-col("terms_matched"), -col("hits"), "id_range")
    return with_rank(matches, [], slice_key, ["asset_id"], "search_rank").drop(
        "id_range"
    )


def catalog_keyword_search(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = ("daily", "trip", "revenue"),
) -> DataFrame:
    """Write the word index of the current assets and return the ranked matches for `terms`."""
    index = Warehouse.for_run(spark, "search").table("word_index")
    index.replace(build_word_index(load(spark, data_dir, "catalog_crawls")))
    return search(index.read(), terms)
