import math
from itertools import product

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import read_stored_rows
from tripstrata.llm.hilbert import hilbert_index
from tripstrata.llm.jobs import embedding_neighbours
from tripstrata.llm.neighbours import SearchSettings, find_nearest_neighbours

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, range string, score string"


def brute_force_neighbours(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scores = {
            vec_id: math.fsum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_k_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    return neighbours


def create_vectors_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "extra", "extra") for row in rows], VECTORS_SCHEMA
    ).coalesce(2)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)), np.uint8)
    index = hilbert_index(cells.T, bits)
    steps = np.diff(cells[np.argsort(index)].astype(int), axis=0)
    assert (
        sorted(index) == list(range(len(cells)))
        and (np.abs(steps).sum(axis=1) == 1).all()
    )


def test_embedding_neighbours_match_brute_force(spark, tiny_dir):
    vectors = dict(read_stored_rows(tiny_dir, "embeddings", "vec_id", "embedding"))
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert_rows_equal(embedding_neighbours(spark, tiny_dir), expected)


def test_narrow_windows_keep_high_recall_with_varying_norms_and_skew(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 24))[rng.integers(40, size=4000)]
    points = (points + 0.4 * rng.normal(size=points.shape)) * rng.uniform(
        0.8, 1.2, (4000, 1)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_vectors_df(spark, vectors.items())
    settings = SearchSettings(
        n_curves=6, range_rows=64, max_ranges=30, task_queries=40, probes=60
    )
    result = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), 10, settings
    )

    expected = {
        (q, vec_id): s
        for q, _, vec_id, s in brute_force_neighbours(vectors, range(0, 4000, 20), 10)
    }
    actual = sorted(collect_rows(result.neighbours))
    assert len(actual) == len(expected) and result.window_share < 0.4
    assert sum(
        (query_id, vec_id) in expected for query_id, _, vec_id, _ in actual
    ) >= 0.9 * len(expected)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in actual] == pytest.approx(
        [points[r[0]] @ points[r[2]] for r in actual]
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = {
        1: [1.0, 2.0],
        -5: [1.0, 2.0],
        3: [1.0, 2.0],
        4: [-3.0],
        2**62: [0.0, 0.0, 1.0],
    }
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    rows = [*valid.items(), *valid.items(), *enumerate(invalid, 10), (None, [1.0, 1.0])]
    vectors_df = create_vectors_df(spark, rows)
    assert_rows_equal(
        find_nearest_neighbours(vectors_df, vectors_df, 3).neighbours,
        brute_force_neighbours(valid, valid, 3),
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    neighbours_df = find_nearest_neighbours(
        create_vectors_df(spark, rows), create_vectors_df(spark, rows), 3
    ).neighbours
    assert (
        neighbours_df.columns == ["query_id", "rank", "vec_id", "score"]
        and neighbours_df.isEmpty()
    )
