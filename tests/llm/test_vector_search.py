"""Test cover trees and exact top-k search against brute-force scoring."""

from __future__ import annotations

import numpy as np
import pytest

from tagpulse.llm.cover_tree import CoverTree, DualTreeSearch
from tagpulse.llm.vector_search import top_inner_products
from tests.llm.corpora import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def generate_clustered_vectors(count, dimensions, spread, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 100, (40, dimensions))
    return np.floor(
        centres[rng.integers(0, 40, count)] + rng.normal(0, spread, (count, dimensions))
    )


def test_cover_tree_satisfies_covering_and_separation_invariants():
    tree = CoverTree(generate_clustered_vectors(3000, 5, 10))
    for node, children in enumerate(tree.children):
        members = tree.members(np.array([node]))
        assert (
            np.linalg.norm(tree.points[members] - tree.centre[node], axis=1).max()
            == tree.radius[node]
        )
        if len(children):
            assert tree.members(children).tolist() == members.tolist()
            assert (tree.centre[children[0]] == tree.centre[node]).all()
            distances = np.linalg.norm(
                tree.centre[children, None] - tree.centre[children], axis=2
            )
            assert (
                distances[np.triu_indices(len(children), 1)].min()
                > tree.radius[children].max()
            )


@pytest.mark.parametrize(
    ("dimensions", "spread", "most_scored"), [(8, 3, 0.5), (2, 0, 0.7), (64, 300, 1.0)]
)
def test_dual_tree_search_is_exact_and_prunes_clustered_data(
    dimensions, spread, most_scored
):
    data = generate_clustered_vectors(9000, dimensions, spread)
    query_indices = np.arange(0, 9000, 9)
    search = DualTreeSearch(data[query_indices], data, 7, query_indices)
    scores = data[query_indices] @ data.T
    scores[np.arange(len(query_indices)), query_indices] = -np.inf
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :7]
    np.testing.assert_array_equal(search.found, expected)
    np.testing.assert_array_equal(
        search.scores, np.take_along_axis(scores, expected, axis=1)
    )
    assert search.scored <= most_scored * scores.size


def test_top_inner_products_is_exact_across_blocks_with_duplicate_vectors(spark):
    points = generate_clustered_vectors(600, 4, 20)
    points[::3] = points[0]
    rows = [(1000 - 2 * i, point.tolist()) for i, point in enumerate(points)]
    result_df = top_inner_products(
        create_df(spark, VECTORS_SCHEMA, rows[:100]),
        create_df(spark, VECTORS_SCHEMA, rows),
        5,
        block_values=200,
    )
    expected = [
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in rows[:100]
        for rank, (neg_score, vec_id) in enumerate(
            sorted((-np.dot(query, v), i) for i, v in rows if i != query_id)[:5], 1
        )
    ]
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_top_inner_products_handles_invalid_duplicate_and_empty_inputs(spark):
    invalid_rows = [
        (None, [9, 9]),
        (5, None),
        (6, [9, None]),
        (7, [float("nan"), 9]),
        (8, [float("-inf"), 9]),
    ]
    vectors_df = with_conflicting_columns(
        create_df(
            spark,
            VECTORS_SCHEMA,
            [*invalid_rows, *[(1, [1, 2])] * 2, (2, [3]), (2, [4]), (3, [])],
        )
    )
    assert collect_sorted_rows(top_inner_products(vectors_df, vectors_df, 9)) == [
        (1, 1, 2, 3),
        (1, 2, 3, 0),
        (2, 1, 1, 3),
        (2, 2, 3, 0),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
    ]
    assert collect_sorted_rows(
        top_inner_products(
            vectors_df.filter("vec_id = 1"), vectors_df, 1, skip_own_id=False
        )
    ) == [(1, 1, 1, 5)]
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    assert (
        collect_sorted_rows(top_inner_products(vectors_df, empty_df, 1))
        == collect_sorted_rows(top_inner_products(empty_df, vectors_df, 1))
        == []
    )
