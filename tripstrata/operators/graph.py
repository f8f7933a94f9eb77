"""Algorithms on a directed graph, given as a DataFrame of `src` and `dst` ids.

All algorithms iterate to an exact fixed point regardless of graph depth, and traverse a chain in a
logarithmic number of iterations. Each iteration is materialized to shared scratch storage, and
skew-aware joins distribute the edges of high-degree nodes across many tasks.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from tripstrata.operators.joins import grid_join, broadcast_or_salted_join
from tripstrata.operators.parallel import ensure_min_partitions
from tripstrata.session import fits_broadcast
from tripstrata.sources.scratch import Materialized, materialize

# Longer than any simple path. Caps the hop count when pointer jumping follows a cycle.
INFINITE_HOPS = 2**31 - 1


def simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove duplicate edges and self-loops."""
    return edges.where("src != dst").select("src", "dst").distinct()


def find_reachable_pairs(edges: DataFrame) -> DataFrame:
    """Return the transitive closure as `src`, `dst` and minimum `hops`, excluding self-pairs.

    Each iteration joins the frontier (the pairs at the greatest known distance) to all known
    pairs, doubling that distance. When the frontier outnumbers the edges, doubling would generate
    many duplicates, so it is extended by single edges instead. Only new pairs are materialized.
    """
    hops = col("hops")
    steps = [materialize(simplify_edges(edges).withColumn("hops", lit(1)))]
    closure = steps[0].rows
    n_edges = n_frontier = steps[0].row_count
    distance = 1
    while n_frontier:
        stride, extension_steps = (
            (distance, steps) if n_frontier <= n_edges else (1, steps[:1])
        )
        frontier = (
            steps[-1].rows.where(hops == distance).selectExpr("src", "dst AS via")
        )
        extensions = _union_steps(extension_steps).selectExpr(
            "src AS via", "dst", "hops"
        )
        if fits_broadcast(
            edges.sparkSession, sum(step.size_bytes for step in extension_steps)
        ):
            paths = ensure_min_partitions(frontier, "src", "via").join(
                broadcast(extensions), "via"
            )
        else:
            paths = grid_join(frontier, extensions, ["via"])
        pairs = (
            paths.where("src != dst")
            .groupBy("src", "dst")
            .agg(F.min(hops).alias("hops"))
        )
        new_pairs = pairs.join(closure, ["src", "dst"], "left_anti").withColumn(
            "hops", hops + distance
        )
        distance += stride
        steps.append(materialize(new_pairs, farthest=count_if(hops == distance)))
        closure = _union_steps(steps)
        n_frontier = steps[-1].metrics["farthest"]
    return closure


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each `node` reachable from `sources`, with its nearest source (`origin`) and `hops`.

    Ties are broken by the smallest source id.
    """

    def keep_nearest(messages: DataFrame) -> DataFrame:
        nearest = F.min(struct("hops", "origin", col("passed_on").alias("progress")))
        return (
            messages.where("NOT node <=> parent")
            .groupBy("node", "parent", "done")
            .agg(nearest.alias("nearest"))
            .select("node", "parent", "done", "nearest.*")
        )

    state = _propagate(edges, sources, keep_nearest)
    return state.where("parent IS NULL").selectExpr(
        "node", "origin", "int(hops) AS hops"
    )


def find_longest_paths(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the `depth` of each `node`, the number of edges on the longest path to it.

    The depth is null for nodes on or downstream of a cycle.
    """

    def keep_longest(messages: DataFrame) -> DataFrame:
        return messages.groupBy("node", "parent", "done").agg(
            F.max("hops").alias("hops"),
            F.max("origin").alias("origin"),
            bool_or("final").alias("progress"),
        )

    # At convergence, any node with an unresolved parent is on or downstream of a cycle.
    depth = when(count("parent") == 0, F.max("hops").cast("int"))
    return (
        _propagate(edges, nodes, keep_longest).groupBy("node").agg(depth.alias("depth"))
    )


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label each `node` in `nodes` or linked by `edges` with the smallest id in its `component`.

    Uses the alternating large-star/small-star algorithm (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). Edge direction is ignored, and the number of edges never grows.
    """

    def with_min_parent(links: DataFrame, join_key: str, size_bytes: int) -> DataFrame:
        min_parents = links.groupBy(col("node").alias(join_key)).agg(
            F.min("parent").alias("lowest")
        )
        return broadcast_or_salted_join(
            links, min_parents, size_bytes, [join_key], "left"
        )

    links = edges.where("src != dst").selectExpr(
        "greatest(src, dst)", "least(src, dst)"
    )
    state = materialize(links.toDF("node", "parent").distinct(), moved=count("*"))
    while state.metrics["moved"]:
        large_stars = with_min_parent(
            state.rows, "parent", state.size_bytes
        ).selectExpr(
            "node", "coalesce(lowest, parent) AS parent", "lowest IS NOT NULL AS moved"
        )
        small_stars = with_min_parent(large_stars, "node", state.size_bytes).selectExpr(
            "IF(parent = lowest, node, parent) AS node",
            "lowest AS parent",
            "moved OR parent != lowest AS moved",
        )
        with state:
            merged = small_stars.groupBy("node", "parent").agg(
                bool_or("moved").alias("moved")
            )
            state = materialize(merged, moved=count_if("moved"))
    members = state.rows.selectExpr("explode(array(node, parent)) AS node", "parent")
    all_nodes = members.union(nodes.select("node", "node"))
    return all_nodes.groupBy("node").agg(F.min("parent").alias("component"))


def _propagate(
    edges: DataFrame, seeds: DataFrame, combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Propagate distances from the seeds along the edges until `combine` reports no `progress`.

    A row with a `parent` is a link of length `hops` from that parent to `node`. A row without one
    holds the node's current best distance from `origin`. Once no link references a node, its
    distance row is marked `done`, and later iterations neither shuffle nor write it.
    """
    links = simplify_edges(edges).selectExpr(
        "dst AS node", "src AS parent", "1L AS hops"
    )
    distances = seeds.selectExpr("node", "0L AS hops", "node AS origin").distinct()
    initial = links.unionByName(distances, allowMissingColumns=True).withColumn(
        "done", lit(False)
    )
    state = materialize(initial, progress=count("parent"), done=count_if("done"))
    done_dfs = []
    while state.metrics["progress"]:
        messages = combine(_generate_messages(state))
        prev_state = state
        state = materialize(
            messages, progress=count_if("progress"), done=count_if("done")
        )
        if prev_state.metrics["done"]:
            done_dfs.append(prev_state.rows.where("done"))
        else:
            prev_state.discard()
    return reduce(DataFrame.union, done_dfs, state.rows)


def _union_steps(steps: list[Materialized]) -> DataFrame:
    return reduce(DataFrame.union, (step.rows for step in steps))


def _generate_messages(state: Materialized) -> DataFrame:
    """Return the current distances, the distances propagated from parents, and the remaining links.

    A link from a parent with in-degree 0 sends its `final` value and is dropped. A link from a
    parent with in-degree 1 skips to the grandparent (pointer jumping), which halves every chain.
    """
    active = state.rows.where("NOT done")
    parents = (
        active.groupBy("node")
        .agg(
            expr("count(parent) AS inputs"),
            expr("max(parent) AS grandparent"),
            expr("max(IF(parent IS NULL, NULL, hops)) AS link_hops"),
            expr("max(IF(parent IS NULL, hops, NULL)) AS parent_hops"),
            expr("max(origin) AS parent_origin"),
        )
        .withColumnRenamed("node", "parent")
    )
    links = active.where("parent IS NOT NULL").select("node", "parent", "hops")
    messages = broadcast_or_salted_join(
        links, parents, 2 * state.size_bytes, ["parent"], "left"
    ).selectExpr(
        "node",
        f"""stack(2,
            NULL, parent_hops + hops, parent_origin, true, inputs = 0,
            IF(inputs = 1, grandparent, parent),
            CASE WHEN inputs = 1 THEN least(link_hops + hops, {INFINITE_HOPS})
                 WHEN inputs > 1 THEN hops END,
            NULL, false, false
        ) AS (parent, hops, origin, passed_on, final)""",
        "false AS done",
    )
    linked_nodes = links.selectExpr(
        "explode(array(node, parent)) AS node", "true AS is_named"
    ).distinct()
    distances = broadcast_or_salted_join(
        active.where("parent IS NULL"),
        linked_nodes,
        2 * state.size_bytes,
        ["node"],
        "left",
    ).selectExpr(
        "node", "parent", "hops", "origin", "false", "false", "is_named IS NULL"
    )
    return messages.where("hops IS NOT NULL").union(distances)
