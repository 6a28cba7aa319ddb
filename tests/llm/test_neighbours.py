import math

import numpy as np
import pyarrow as pa
import pytest

from offerloom.llm.neighbour_graph import GraphSettings, build_graph, robust_prune
from offerloom.llm.neighbours import (
    SEARCH_BEAM,
    SHARD_ROWS,
    build_index,
    recall,
    search,
    exact_search,
)
from offerloom.llm.queries import nearest_neighbours
from tests.llm.corpus import make_dataframe, read_sample_rows
from tests.support import sorted_tuples


def vectors(spark, rows):
    return make_dataframe(
        spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32())
    )


def test_pruning_keeps_diverse_edges_and_higher_alpha_prunes_less():
    # Seen from node 0, node 2 is just past node 1, node 3 is far past it, and node 4 is in the opposite direction.
    points = np.array([[0, 0], [1, 0], [2, 0], [10, 0], [-3, 0], [0, 0]], np.float32)
    for alpha, expected in [(1.0, [1, 4, 5, 5]), (1.2, [1, 4, 3, 5])]:
        edges = robust_prune(
            points,
            np.array([0]),
            np.array([[4, 3, 2, 1, 0]]),
            GraphSettings(4, alpha=alpha),
        )
        assert edges.tolist() == [expected]


@pytest.mark.parametrize("kind", ["even", "clustered", "unequal lengths"])
def test_recall_in_a_full_shard(kind):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(SHARD_ROWS, 64))
    if kind == "clustered":
        points[::3] = points[0] + 0.05 * points[::3]
        points[1::3] = (
            points[rng.integers(0, 40, len(points[1::3])) * 3 + 2] + 0.1 * points[1::3]
        )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    if kind == "unequal lengths":
        points *= rng.lognormal(0, 0.5, (len(points), 1))
    queries, points = points[-200:], points[:-200]
    approximate = build_graph(points, GraphSettings()).search(
        points, queries, SEARCH_BEAM
    )
    exact = np.argsort(-queries @ points.T)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(exact, approximate)
            ]
        )
        > 0.95
    )


def test_sample_neighbours_approximate_brute_force_search(spark, large_sample):
    rows = sorted(
        read_sample_rows(large_sample, "embeddings"), key=lambda row: row["vec_id"]
    )
    embeddings = np.array([row["embedding"] for row in rows])
    scores = embeddings @ embeddings.T
    np.fill_diagonal(scores, -np.inf)
    actual = sorted(nearest_neighbours(spark, large_sample).collect())
    assert [row[:2] for row in actual] == [
        (query, rank) for query in range(0, len(rows), 20) for rank in range(1, 21)
    ]
    assert [row.score for row in actual] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in actual], rel=1e-12
    )
    assert all(a.score >= b.score for a, b in zip(actual, actual[1:]) if b.rank > 1)
    top_k_cutoffs = np.sort(scores)[:, -20]
    assert (
        np.mean([row.score >= top_k_cutoffs[row.query_id] - 1e-12 for row in actual])
        > 0.98
    )


def test_duplicate_vector_ties_are_broken_by_id_across_shards(spark):
    points = np.random.default_rng(1).integers(-3, 4, (900, 6)) + np.array(
        [0.5, 0, 0, 0, 0, 0]
    )
    points[::3] = 4
    vectors_df = vectors(spark, enumerate(points.tolist()))
    index_df = build_index(vectors_df, shard_rows=200)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    expected = []
    for query in range(0, 900, 20):
        top_k = sorted(
            (-points[query] @ points[n], n) for n in range(900) if n != query
        )[:5]
        expected += [
            (query, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        ]
    exact_df = exact_search(index_df, queries_df, 5)
    assert index_df.count() == 5 and sorted(
        sorted_tuples(exact_df)
    ) == expected == sorted(sorted_tuples(search(index_df, queries_df, 5)))
    assert recall(search(index_df, queries_df, 4), exact_df) == pytest.approx(0.8)


def test_search_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [-math.inf, 1],
    ]
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [2.0**100, 0]),
        (3, [-1, 0]),
        (4, [1, 1, 1]),
        (None, [1, 1]),
    ]
    vectors_df = vectors(spark, [*rows, *enumerate(invalid_vectors, 10)])
    neighbours_df = search(build_index(vectors_df), vectors_df, 20)
    expected = [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)]
    assert sorted_tuples(neighbours_df, "query_id", "rank", "vec_id") == expected
    assert search(build_index(vectors(spark, [])), vectors_df, 20).collect() == []
    assert search(build_index(vectors_df), vectors(spark, []), 20).collect() == []
