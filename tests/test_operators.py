"""Tests that compare distributed operators with simple, single-task reference implementations."""

import random
from datetime import datetime
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    exp,
    expr,
    floor,
    lag,
    lit,
    repeat,
    row_number,
    spark_partition_id,
)

from tests.compare import assert_rows_equal, collect_rows
from tripstrata.operators import graph, joins
from tripstrata.operators.clustering import kmeans
from tripstrata.operators.fitting import fit_ellipsoid, fit_linear
from tripstrata.operators.ordered import with_quantile_slices, with_lag, with_rank
from tripstrata.operators.pagerank import pagerank
from tripstrata.operators.parallel import repartition_by_day
from tripstrata.operators.quantiles import exact_quantiles
from tripstrata.operators.spans import BLOCK_MICROS, join_range_blocks
from tripstrata.operators.temporal import join_preceding
from tripstrata.sources.scratch import materialize


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, of which a third share one hot key and some have a null key."""
    key_expr = "CASE WHEN id < 1000 THEN 0 WHEN id > 1050 THEN id DIV 7 END AS key"
    return spark.range(3000).selectExpr(
        "id", key_expr, "pmod(xxhash64(id), 500) - 250 AS value"
    )


@pytest.fixture
def steps(monkeypatch) -> list:
    """Record the DataFrame materialized at each step of a graph algorithm."""
    calls = []

    def materialize_spy(df, **metrics):
        calls.append(df)
        return materialize(df, **metrics)

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    return calls


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_builtin_join(spark, skewed, as_if_large, how):
    right_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (200, "c"), (None, "d")], ["key", "tag"]
    )
    expected = collect_rows(skewed.join(right_df, "key", how))
    assert_rows_equal(joins.salted_join(skewed, right_df, ["key"], how), expected)


def test_hot_keys_are_spread_across_partitions(skewed, as_if_large, configure):
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key_counts_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(key_counts_df, "key")) > 1 / 3
    assert largest_task_share(joins.join_lookup(skewed, key_counts_df, ["key"])) < 1 / 8
    assert largest_task_share(joins.grid_join(key_counts_df, skewed, ["key"])) < 1 / 8


def test_grid_join_matches_builtin_join(skewed, as_if_large):
    left_df = skewed.where("value > 200").select("key", "id")
    right_df = skewed.where("value < -220").select("key", "value")
    assert_rows_equal(
        joins.grid_join(left_df, right_df, ["key"]),
        collect_rows(left_df.join(right_df, "key")),
    )


@pytest.mark.parametrize(("text_length", "is_broadcast"), [(10, True), (10_000, False)])
def test_lookup_broadcast_depends_on_uncompressed_size(
    spark, configure, text_length, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1MB")
    lookup_df = spark.range(200).withColumn("text", repeat(lit("x"), text_length))
    plan = (
        joins.join_lookup(spark.range(10**9), lookup_df, ["id"])
        ._jdf.queryExecution()
        .toString()
    )
    assert ("SortMergeJoin" not in plan) == is_broadcast


def test_repartition_by_day_splits_large_day_into_dedicated_partitions(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", 10)
    day = expr("date_from_unix_date(int(IF(id < 100000, 0, id DIV 10000)))")
    partitions = repartition_by_day(spark.range(200_000), day, "id").groupBy(
        spark_partition_id()
    )
    stats = partitions.agg(count_distinct(day), count("*")).collect()
    assert len(stats) == 15 and all(
        day_count == 1 and row_count < 21_000 for _, day_count, row_count in stats
    )


def test_quantile_slices_are_ordered_and_balanced_for_skewed_values(skewed):
    sliced_pdf = (
        with_quantile_slices(skewed, exp(col("id") / 10), "slice", 10)
        .orderBy("id")
        .toPandas()
    )
    assert sliced_pdf["slice"].is_monotonic_increasing
    assert sliced_pdf["slice"].value_counts().between(240, 360).all()


@pytest.mark.parametrize("keys", [["key"], []])
def test_with_rank_matches_row_number(skewed, keys):
    ranked_df = with_rank(
        skewed, keys, floor(col("value") / 40), ["value", "id"], "rank"
    )
    expected_rank = row_number().over(Window.partitionBy(*keys).orderBy("value", "id"))
    assert_rows_equal(ranked_df, collect_rows(skewed.withColumn("rank", expected_rank)))


@pytest.mark.parametrize("slice_width", [1, 2, 5])
def test_with_lag_matches_builtin_lag(skewed, slice_width):
    slice_by = floor(col("id") / slice_width)
    lagged_df = with_lag(skewed, ["key"], slice_by, ["id"], "value", "before")
    expected_lag = lag("value").over(Window.partitionBy("key").orderBy("id"))
    assert_rows_equal(
        lagged_df, collect_rows(skewed.withColumn("before", expected_lag))
    )


@pytest.mark.parametrize("slice_width", [1, 37, 10_000])
def test_exact_quantiles_match_nearest_rank_method(skewed, slice_width):
    df = skewed.dropna()
    quantiles = {"low": Fraction(1, 1000), "median": Fraction(1, 2), "top": Fraction(1)}
    slice_by = floor(col("value") / slice_width)
    groups = df.toPandas().groupby("key")["value"].apply(sorted)
    expected = [
        (
            key,
            len(values),
            *(values[-(-len(values) * q // 1) - 1] for q in quantiles.values()),
        )
        for key, values in groups.items()
    ]
    assert_rows_equal(
        exact_quantiles(df, ["key"], "value", slice_by, quantiles, "n"), expected
    )


class TestLongChain:
    LENGTH = 250

    @pytest.fixture
    def ids(self) -> list[int]:
        return random.Random(0).sample(range(10**12), self.LENGTH)

    @pytest.fixture
    def edges(self, spark, ids):
        return spark.createDataFrame(list(zip(ids, ids[1:])), ["src", "dst"])

    @pytest.fixture(autouse=True)
    def takes_few_steps(self, steps):
        yield
        assert len(steps) < 15

    def test_reachable_pairs(self, ids, edges):
        expected = [
            (a, b, j - i) for i, a in enumerate(ids) for j, b in enumerate(ids) if i < j
        ]
        assert_rows_equal(graph.find_reachable_pairs(edges), expected)

    def test_nearest_sources(self, spark, ids, edges):
        nearest_df = graph.find_nearest_sources(
            edges, spark.createDataFrame([(ids[1],)], ["node"])
        )
        assert_rows_equal(
            nearest_df, [(node, ids[1], hops) for hops, node in enumerate(ids[1:])]
        )

    def test_longest_paths(self, spark, ids, edges):
        depths_df = graph.find_longest_paths(
            edges, spark.createDataFrame(list(zip(ids)), ["node"])
        )
        assert_rows_equal(depths_df, zip(ids, range(self.LENGTH)))

    def test_connected_components(self, spark, ids, edges):
        components_df = graph.connected_components(
            edges, spark.createDataFrame([(-1,)], ["node"])
        )
        assert_rows_equal(
            components_df, [(-1, -1), *((node, min(ids)) for node in ids)]
        )


def test_pagerank_matches_linear_system_solution(spark):
    nodes_df = spark.range(1, 6).toDF("node")
    edge_rows = [
        (1, 2, 3),
        (1, 3, 1),
        (2, 3, 1),
        (3, 3, 2),
        (3, 4, 2),
        (9, 1, 50),
        (2, 9, 50),
    ]
    transition_matrix = [
        [0, 0.75, 0.25, 0, 0],
        [0, 0, 1, 0, 0],
        [0, 0, 0.5, 0.5, 0],
        *[[0.2] * 5] * 2,
    ]
    expected = np.linalg.solve(
        np.eye(5) - 0.85 * np.transpose(transition_matrix), np.full(5, 0.03)
    )
    scores_df = pagerank(
        nodes_df, spark.createDataFrame(edge_rows, ["src", "dst", "weight"])
    )
    assert_rows_equal(scores_df, enumerate(expected, 1))


def test_graph_iterations_do_not_rewrite_finalized_rows(spark, monkeypatch):
    materialized = []

    def materialize_spy(df, **metrics):
        materialized.append(materialize(df, **metrics))
        return materialized[-1]

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    edge_rows = [
        *((n, n + 1) for n in range(16)),
        *((100, leaf) for leaf in range(101, 1100)),
    ]
    edges_df = spark.createDataFrame(edge_rows, ["src", "dst"])
    assert graph.find_reachable_pairs(edges_df).count() == sum(
        step.row_count for step in materialized
    )
    assert (
        graph.find_longest_paths(edges_df, spark.range(1100).toDF("node")).count()
        == 1100
    )
    assert materialized[-1].row_count < 50


def test_range_blocks_cover_exactly_the_points_in_each_interval(spark):
    rng = random.Random(0)
    times = [rng.randrange(-40, 40) * rng.choice(BLOCK_MICROS[:-1]) for _ in range(300)]
    times += [time + rng.choice([-1, 1]) for time in times]
    intervals = [(n, *sorted(rng.choices(times, k=2))) for n in range(200)]
    blocks_df = join_range_blocks(
        spark.createDataFrame(intervals, ["id", "start", "end"]),
        spark.createDataFrame(zip(times), ["time"]),
        [],
        count("*").alias("points"),
    )
    expected = [
        (n, sum(start <= time <= end for time in times)) for n, start, end in intervals
    ]
    assert_rows_equal(blocks_df.groupBy("id").sum("points"), expected)


def test_burst_in_one_time_bucket_is_spread_across_partitions(
    spark, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", 16)
    burst = [(0, i, datetime(2024, 3, 15, 12)) for i in range(2000)]
    checks_df = spark.createDataFrame(
        burst[:2], "key int, check_id int, checked timestamp_ntz"
    )
    errors_df = spark.createDataFrame(
        burst, "key int, error_id int, logged timestamp_ntz"
    )
    joined_df = join_preceding(checks_df, errors_df, ["key"], "checked", "logged", 30)
    assert joined_df.count() == 4000 and largest_task_share(joined_df) < 1 / 4


def test_fitting_logs_non_convergence_at_iteration_limit(skewed, caplog):
    fit_linear(skewed, ["value"], "id", usual_error=1, max_passes=1)
    fit_ellipsoid(skewed, ["value", "id"], max_passes=1)
    assert caplog.text.count("has not converged") == 2
    fit_ellipsoid(skewed, ["value", "id"])
    assert caplog.text.count("has not converged") == 2


def test_regression_is_robust_to_target_outliers(skewed):
    df = skewed.withColumn("target", expr("IF(id % 50 = 0, 1e6, 3 + 2 * value)"))
    model = fit_linear(df, ["value"], "target", usual_error=1)
    assert model.coefficients == pytest.approx([3, 2], abs=0.1)


def test_kmeans_converges_on_full_dataset(spark):
    noise = np.random.default_rng(0).normal(size=(90, 2))
    vectors = noise + np.tile([[20, 0], [0, 0], [0, 20]], (30, 1))
    points_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), ["id", "vector"]
    )
    clusters_pdf = kmeans(points_df, "id", "vector", 3).orderBy("id").toPandas()
    assert list(clusters_pdf.cluster_no) == [1, 2, 3] * 30
    centroids = np.tile(vectors.reshape(30, 3, 2).mean(axis=0), (30, 1))
    assert list(clusters_pdf.centre_distance) == pytest.approx(
        np.linalg.norm(vectors - centroids, axis=1)
    )


def test_kmeans_has_no_more_clusters_than_distinct_points(spark):
    points_df = spark.createDataFrame(
        [(1, [0.1]), (2, [0.7]), (3, [0.1]), (4, [0.1])], ["id", "v"]
    )
    clusters_df = kmeans(points_df, "id", "v", 4).select(
        "id", "cluster_no", "centre_distance"
    )
    assert_rows_equal(clusters_df, [(1, 1, 0.0), (2, 2, 0.0), (3, 1, 0.0), (4, 1, 0.0)])
