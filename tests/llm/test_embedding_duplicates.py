"""Test cover trees and duplicate groups against a brute-force cosine similarity matrix."""

import numpy as np
import pytest

from ordermill.llm import embedding_duplicates as module
from ordermill.llm.cover_tree import (
    LEVELS,
    TOP_RADIUS,
    CoverTree,
    find_close_groups,
    build_tree_layout,
)
from ordermill.llm.embedding_duplicates import (
    find_similar_pairs,
    find_embedding_duplicates,
)
from tests.llm.corpus import make_df, connected_components, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(dimensions: int) -> np.ndarray:
    """Generate unit vectors: a tight cluster, looser ones, scattered points and exact duplicates."""
    rng = np.random.default_rng(dimensions)
    clusters = [
        rng.normal(size=dimensions) + spread * rng.normal(size=(count, dimensions))
        for count, spread in [(120, 0.01), (60, 0.2), (60, 0.3), (100, 9), (30, 0)]
    ]
    points = rng.permutation(np.concatenate(clusters))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def tree_of(points: np.ndarray) -> CoverTree:
    order, first_levels = build_tree_layout(points)
    return CoverTree(points[order], first_levels)


@pytest.mark.parametrize("dimensions", [2, 8, 64])
def test_levels_are_nested_and_radius_bound_halves(dimensions):
    levels = tree_of(make_clustered_vectors(dimensions)).levels
    for depth in range(LEVELS):
        assert levels[depth].radii.max() <= TOP_RADIUS / 2**depth + 1e-7
        assert set(levels[depth].starts) <= set(levels[depth + 1].starts)


@pytest.mark.parametrize("dimensions", [2, 8, 64])
@pytest.mark.parametrize("cosine", [0.3, 0.95, 0.9999])
def test_traversal_finds_each_close_pair_once(dimensions, cosine):
    left, right = map(tree_of, np.split(make_clustered_vectors(dimensions), [200]))
    match_counts = np.zeros((len(left.points), len(right.points)), int)
    for left_indices, right_indices in find_close_groups(left, right, cosine):
        match_counts[np.ix_(left_indices, right_indices)] += 1
    assert np.array_equal(match_counts, left.points @ right.points.T >= cosine)


@pytest.mark.parametrize("block_vectors", [4096, 12])
def test_neighbor_counts_and_components_match_brute_force(
    spark, monkeypatch, block_vectors
):
    monkeypatch.setattr(module, "FAN_OUT", 4)
    points = make_clustered_vectors(16)
    adjacency = points @ points.T >= 0.95
    rows = [(i, (point * 2 ** (i % 2)).tolist()) for i, point in enumerate(points)]
    result_df = find_embedding_duplicates(
        make_df(spark, rows, SCHEMA), block_vectors=block_vectors
    )
    components = connected_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum() - 1, components[i], components[i] == i)
        for i in range(len(points))
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_similar_pairs_match_brute_force(spark):
    points = np.unique(make_clustered_vectors(8), axis=0)
    vectors_df = make_df(spark, enumerate(points.tolist()), SCHEMA)
    pairs = sorted(find_similar_pairs(vectors_df, block_vectors=100).collect())
    cosines = np.triu(points @ points.T, 1)
    assert [list(pair[:2]) for pair in pairs] == np.argwhere(cosines >= 0.95).tolist()
    assert [pair.cosine for pair in pairs] == pytest.approx(cosines[cosines >= 0.95])


def bytes_shuffled(node) -> int:
    """Sum the shuffle bytes written by all exchanges in a plan executed with AQE disabled."""
    metric = node.metrics().get("shuffleBytesWritten")
    children = (node.children().apply(i) for i in range(node.children().size()))
    return (metric.get().value() if metric.isDefined() else 0) + sum(
        map(bytes_shuffled, children)
    )


def test_scattered_vectors_are_not_shuffled_per_block(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(2_000, 64)).astype(np.float32)
    embeddings[:200] = embeddings[200:400] + 0.3 * rng.normal(size=(200, 64))
    vectors_df = make_df(
        spark, enumerate(embeddings.tolist()), "vec_id long, embedding array<float>"
    )
    pairs_df = find_similar_pairs(vectors_df, block_vectors=100)
    points = embeddings / np.linalg.norm(
        embeddings.astype(float), axis=1, keepdims=True
    )
    expected = np.argwhere(np.triu(points @ points.T, 1) >= 0.95).tolist()
    assert sorted(list(pair[:2]) for pair in pairs_df.collect()) == expected
    assert (
        bytes_shuffled(pairs_df._jdf.queryExecution().executedPlan())
        < embeddings.nbytes
    )


@pytest.mark.parametrize("margin", [1e-12, -1e-12])
def test_threshold_comparison_uses_double_precision(margin):
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(64, 64)))[0]
    cosine = 0.95 + margin
    rotated = cosine * basis[:32] + np.sqrt(1 - cosine**2) * basis[32:]
    matches = list(find_close_groups(tree_of(basis[:32]), tree_of(rotated), 0.95))
    assert len(matches) == (32 if margin > 0 else 0)


def test_handles_edge_cases_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, -0.0]),
        (22, [0.0, 1.0]),
        (22, [0.0, 1.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (23, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    result_df = find_embedding_duplicates(
        with_conflicting_columns(make_df(spark, rows, SCHEMA))
    ).orderBy("vec_id")
    assert list(map(tuple, result_df.collect())) == [
        (None, 0, None, True),
        *((i, 0, i, True) for i in range(12)),
        *[(20, 1, 20, True), (21, 1, 20, False), (22, 1, 22, True), (22, 1, 22, True)],
        (23, 0, 23, True),
    ]
    assert find_embedding_duplicates(make_df(spark, [], SCHEMA)).collect() == []
