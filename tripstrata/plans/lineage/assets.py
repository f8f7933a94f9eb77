"""Impact analysis, refresh order, domains and tag propagation for data assets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, count_if, expr

from tripstrata.operators import graph
from tripstrata.operators.joins import join_lookup
from tripstrata.plans.catalog.assets import get_current_assets, detect_schema_changes
from tripstrata.sources.datasets import load


def load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every observed lineage edge, from a job's input asset (`src`) to its output (`dst`)."""
    raw_edges = load(spark, data_dir, "lineage_edges")
    return raw_edges.selectExpr("from_asset_id AS src", "to_asset_id AS dst")


def compute_refresh_order(edges: DataFrame) -> DataFrame:
    """Assign each asset a topological level (`wave`), one higher than that of its deepest input.

    Assets in or downstream of a cycle are marked as `blocked`.
    """
    nodes = edges.distinct().selectExpr(
        "stack(2, src, false, dst, src != dst) AS (node, is_input)"
    )
    assets = nodes.groupBy("node").agg(count_if("is_input").alias("n_inputs"))
    return assets.join(graph.find_longest_paths(edges, assets), "node").selectExpr(
        "node AS asset_id", "n_inputs", "depth IS NULL AS blocked", "depth AS wave"
    )


def assign_domains(edges: DataFrame, crawls: DataFrame) -> DataFrame:
    """Assign every asset in the crawls or lineage edges to a domain (connected component).

    Each domain is identified by its smallest asset ID.
    """
    extra_nodes = crawls.selectExpr("asset_id AS node").union(
        edges.where("src = dst").select("src")
    )
    members = graph.connected_components(edges, extra_nodes).toDF(
        "asset_id", "domain_id"
    )
    domain_sizes = members.groupBy("domain_id").agg(count("*").alias("domain_size"))
    return join_lookup(members, domain_sizes, ["domain_id"]).select(
        *members.columns, "domain_size"
    )


def propagate_tag(edges: DataFrame, crawls: DataFrame, tag: str) -> DataFrame:
    """Return assets that currently have or inherit `tag`, each with its nearest tagged source."""
    tagged_assets = get_current_assets(crawls, "tags").where(
        array_contains("tags", tag)
    )
    reachable = graph.find_nearest_sources(
        edges, tagged_assets.selectExpr("asset_id AS node")
    )
    return reachable.toDF("asset_id", "source_asset_id", "hops")


def find_breaking_changes(edges: DataFrame, crawls: DataFrame) -> DataFrame:
    """Pair each current asset with its direct inputs that have had columns dropped or retyped."""
    breaking_changes = (
        detect_schema_changes(crawls)
        .where("change_type != 'added'")
        .groupBy(col("asset_id").alias("input_asset_id"))
        .agg(
            expr("count_if(change_type = 'dropped') AS n_dropped"),
            expr("count_if(change_type = 'retyped') AS n_retyped"),
            F.max("crawled_at").alias("last_changed_at"),
        )
    )
    dependencies = graph.simplify_edges(edges).toDF("input_asset_id", "asset_id")
    impacted = join_lookup(dependencies, breaking_changes, ["input_asset_id"])
    assets = get_current_assets(crawls, "asset_name", "owner_team")
    return join_lookup(impacted, assets, ["asset_id"]).select(
        *assets.columns, *breaking_changes.columns
    )


def lineage_downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's transitive downstream assets, with the minimum hop count to each."""
    pairs = graph.find_reachable_pairs(load_edges(spark, data_dir))
    return pairs.toDF("asset_id", "downstream_asset_id", "hops")


def lineage_refresh_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order assets into waves that can refresh in parallel, and flag those blocked by cycles."""
    return compute_refresh_order(load_edges(spark, data_dir))


def lineage_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's domain (weakly connected lineage component) and the domain's size."""
    return assign_domains(
        load_edges(spark, data_dir), load(spark, data_dir, "catalog_crawls")
    )


def lineage_tag_propagation(
    spark: SparkSession, data_dir: str, tag: str = "sensitive"
) -> DataFrame:
    """Propagate a tag to all downstream assets and report the source each inherits it from."""
    return propagate_tag(
        load_edges(spark, data_dir), load(spark, data_dir, "catalog_crawls"), tag
    )


def lineage_breaking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets and owners affected by a breaking schema change in a direct input."""
    return find_breaking_changes(
        load_edges(spark, data_dir), load(spark, data_dir, "catalog_crawls")
    )
