"""Tests for embedding deduplication and nearest neighbours against brute-force cosine similarity."""

import numpy as np
import pytest

from tests.llm.support import (
    reference_components,
    make_embeddings_df,
    run_sql,
    add_conflicting_columns,
)
from tests.support import row_multiset
from tieout.llm.embedding_dedup import find_embedding_duplicates, quantise
from tieout.llm.neighbours import build_index, find_nearest_neighbours
from tieout.llm.proximity_graph import robust_prune
from tieout.llm.queries import embedding_dedup
from tieout.specs import build_spec_sql

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_quantisation_error_bound_holds_for_all_pairs():
    points = normalize_vectors(np.random.default_rng(0).standard_cauchy((400, 12)))
    codes, scales, errors = quantise(points)
    dequantised = codes * scales[:, None]
    bound = errors[:, None] + errors + errors[:, None] * errors
    assert (np.abs(points @ points.T - dequantised @ dequantised.T) <= bound).all()


def test_matches_near_threshold_are_exact(spark):
    rng = np.random.default_rng(1)
    angles = np.arccos([1, 0.9 + 1e-9, 0.9 - 1e-9]) * [0, 1, -1]
    borderline_points = np.column_stack(
        [np.cos(angles), np.sin(angles), np.zeros((3, 14))]
    )
    cluster = 1 + 0.42 * rng.normal(size=(150, 16))
    points = np.vstack(
        [cluster, cluster[:20], rng.normal(size=(100, 16)), borderline_points]
    )
    adjacency = normalize_vectors(points) @ normalize_vectors(points).T >= 0.9
    component_ids = reference_components(
        range(len(points)), lambda i, j: adjacency[i, j]
    )
    groups_df = find_embedding_duplicates(
        make_embeddings_df(spark, enumerate(points.tolist())), block_vectors=60
    )
    assert row_multiset(groups_df) == row_multiset(
        (i, adjacency[i].sum() - 1, component_ids[i], i == component_ids[i])
        for i in range(len(points))
    )


def test_invalid_vectors_have_no_matches(spark):
    rows = [
        *enumerate(INVALID_VECTORS * 2),
        (20, [1.0, 0.0]),
        (20, [1.0, -0.0]),
        (None, [1e300, 1e298]),
    ]
    rows += [(21, [1.0, 0.0, 0.0])]
    assert row_multiset(
        find_embedding_duplicates(
            add_conflicting_columns(make_embeddings_df(spark, rows))
        )
    ) == row_multiset(
        [(i, 0, i, True) for i in (*range(12), 21)]
        + [(20, 2, 20, True), (20, 2, 20, True), (None, 2, 20, False)]
    )


def test_dedup_query_matches_sql_spec(spark, small_dir):
    expected = run_sql(small_dir, build_spec_sql("embedding_dedup"))
    assert row_multiset(embedding_dedup(spark, small_dir)) == row_multiset(expected)


def test_robust_prune_prefers_diverse_directions_over_closer_points():
    points = np.array([[0, 0], [1, 0], [1.1, 0], [0, 3], [9, 0]], np.float32)
    prune_args = [points, np.array([0]), np.array([[4, 3, 2, 1, 1, 0]]), 4]
    assert robust_prune(*prune_args, alpha=1).tolist() == [[1, 3, 0, 0]]
    assert robust_prune(*prune_args, alpha=1.2).tolist() == [[1, 3, 4, 0]]


def test_recall_with_one_dense_cluster(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(7500, 64))
    points[::3] = 1 + 0.1 * points[::3]
    vectors_df = make_embeddings_df(spark, enumerate(points.tolist()))
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    actual = find_nearest_neighbours(
        build_index(vectors_df), queries_df, 5, block_queries=100
    ).collect()
    cosines = normalize_vectors(points[::50]) @ normalize_vectors(points).T
    true_neighbours = np.argsort(-cosines, axis=1)[:, 1:6]
    assert len(actual) == true_neighbours.size
    assert (
        np.mean([row.vec_id in true_neighbours[row.query_id // 50] for row in actual])
        >= 0.95
    )
    expected_scores = [cosines[row.query_id // 50, row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(expected_scores, abs=1e-14)


def test_neighbours_with_ties_few_candidates_and_invalid_rows(spark):
    rows = [(i, [3.0, 4.0]) for i in range(100, 400)] + [(7, [6.0, 8.0])] * 2
    rows += [
        *enumerate(INVALID_VECTORS),
        (None, [3.0, 4.0]),
        (8, [1.0]),
        (9, [-2.0]),
        (10, [1.0] * 3),
    ]
    vectors_df = add_conflicting_columns(make_embeddings_df(spark, rows))
    queries_df = vectors_df.filter("vec_id IS NULL OR vec_id <= 100")
    assert row_multiset(
        find_nearest_neighbours(build_index(vectors_df), queries_df, 2)
    ) == row_multiset(
        [(7, 1, 100, 1.0), (7, 2, 101, 1.0), (100, 1, 7, 1.0), (100, 2, 101, 1.0)]
        + [(8, 1, 9, -1.0), (9, 1, 8, -1.0)]
    )


def test_empty_input(spark):
    empty_df = make_embeddings_df(spark, [])
    assert find_embedding_duplicates(empty_df).collect() == []
    assert find_nearest_neighbours(build_index(empty_df), empty_df, 5).collect() == []
