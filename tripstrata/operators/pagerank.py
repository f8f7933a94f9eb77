"""Weighted PageRank."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when, zeroifnull

from tripstrata.operators.joins import join_lookup
from tripstrata.sources.scratch import materialize


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank `score` of each `node`, given one `weight` per (`src`, `dst`) pair.

    Edges with an endpoint missing from `nodes` are ignored. Dangling nodes (no outgoing edges)
    distribute their score uniformly across all nodes. The L1 error is less than `tolerance`.
    """
    for endpoint in ("src", "dst"):
        edges = edges.join(
            nodes.select(col("node").alias(endpoint)), endpoint, "left_semi"
        )
    with materialize(edges) as valid_edges:
        return _iterate(nodes, valid_edges.rows, damping, tolerance)


def _iterate(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    n = max(nodes.count(), 1)
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    transitions = join_lookup(edges, out_weights, ["src"]).selectExpr(
        "src AS node", "dst", "weight / outflow AS share"
    )
    dangling_mass = zeroifnull(F.sum(when(col("dead_end"), col("score"))))
    with materialize(transitions) as links:
        src_nodes = links.rows.select("node", lit(False).alias("dead_end")).distinct()
        initial = (
            nodes.join(src_nodes, "node", "left")
            .fillna(True)
            .withColumn("score", lit(1 / n))
        )
        state = materialize(initial, stranded=dangling_mass)
        # Each iteration multiplies the error by at most the damping factor.
        for _ in range(math.ceil(math.log(tolerance / 2, damping))):
            contributions = join_lookup(links.rows, state, ["node"]).selectExpr(
                "dst AS node", "score * share AS received"
            )
            base_score = (1 - damping + damping * state.metrics["stranded"]) / n
            scores = (
                state.rows.unionByName(contributions, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    F.max("dead_end").alias("dead_end"),
                    F.max("score").alias("previous"),
                    (base_score + damping * zeroifnull(F.sum("received"))).alias(
                        "score"
                    ),
                )
            )
            with state:
                l1_change = expr("coalesce(sum(abs(score - previous)), 0)")
                state = materialize(scores, stranded=dangling_mass, change=l1_change)
            if state.metrics["change"] * damping / (1 - damping) < tolerance:
                break
    return state.rows.select("node", "score")
