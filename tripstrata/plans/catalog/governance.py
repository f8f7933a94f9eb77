"""Governance coverage metrics for current assets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from tripstrata.plans.catalog.assets import get_current_assets
from tripstrata.sources.datasets import load

# Maps each per-service count column to the SQL predicate an asset must satisfy.
CRITERIA = {
    "n_owned": "owner_team IS NOT NULL",
    "n_described": "trim(description) != ''",
    "n_tagged": "array_size(array_compact(tags)) > 0",
    "n_with_schema": "schema_fields IS NOT NULL",
    "n_sensitive": "array_contains(tags, 'sensitive')",
    "n_sensitive_unowned": "array_contains(tags, 'sensitive') AND owner_team IS NULL",
}


def compute_governance_coverage(crawls: DataFrame) -> DataFrame:
    """Count the current assets per service and how many of them meet each criterion."""
    flagged = crawls.withColumns({name: expr(rule) for name, rule in CRITERIA.items()})
    return (
        get_current_assets(flagged, "service", *CRITERIA)
        .groupBy("service")
        .agg(
            count("*").alias("n_assets"),
            *(count_if(name).alias(name) for name in CRITERIA)
        )
    )


def catalog_governance_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report owner, description, tag and schema coverage and sensitive asset counts per service."""
    return compute_governance_coverage(load(spark, data_dir, "catalog_crawls"))
