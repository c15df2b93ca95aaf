import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalmill.llm import expected_sql, queries
from signalmill.llm.cover_tree import CoverTree, DualTreeSearch
from signalmill.llm.vector_search import quantize, top_inner_products
from tests.compare import assert_matches_sql, assert_rows_equal, collect_column
from tests.llm.corpus import create_documents_df

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_search(query_rows, corpus_rows, k: int, skip_own_id: bool = True):
    for query_id, query in query_rows:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in corpus_rows
            if not skip_own_id or vec_id != query_id
        ]
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )


def generate_clustered_vectors(count: int, spread: int) -> np.ndarray:
    rng = np.random.default_rng(4)
    centres = rng.integers(-250, 250, (40, 12))
    return centres[rng.integers(0, 40, count)] + rng.integers(
        -spread, spread + 1, (count, 12)
    )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.from_bytes(
        CoverTree.build(
            np.arange(600), generate_clustered_vectors(600, 30), leaf_size=8
        ).to_bytes()
    )
    assert sorted(tree.ids) == list(range(600))
    for node, (start, end) in enumerate(tree.members):
        assert all(
            math.dist(tree.points[start], point) <= tree.radii[node] + 1e-9
            for point in tree.points[start:end]
        )
        children = tree.below(node)
        assert [start, *tree.members[children, 1]] == [*tree.members[children, 0], end]
        for left, right in combinations(tree.points[tree.members[children, 0]], 2):
            assert math.dist(left, right) >= tree.radii[children].max() - 1e-9


@pytest.mark.parametrize(
    ("spread", "most_scored"),
    [(0, 0.3), (5, 0.3), (400, 1.0)],
    ids=["ties", "clusters", "noise"],
)
def test_pruning_reduces_scored_pairs_and_preserves_results(spread, most_scored):
    ids = np.arange(2000)
    points = generate_clustered_vectors(2000, spread)
    search = DualTreeSearch(
        CoverTree.build(ids[::20], points[::20], 4),
        CoverTree.build(ids, points, 8),
        5,
        True,
    )
    rows = list(enumerate(points.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in reference_search(rows[::20], rows, 5)
    ]
    assert_rows_equal(np.column_stack(search.run()).tolist(), expected)
    assert search.scored_pairs <= most_scored * 100 * 2000


def test_blocked_search_matches_brute_force_with_duplicate_vectors(spark, as_if_large):
    points = generate_clustered_vectors(600, 40)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist(), -300))
    actual = top_inner_products(
        create_documents_df(spark, rows[::4], VECTORS_SCHEMA),
        create_documents_df(spark, rows, VECTORS_SCHEMA),
        5,
        True,
        70,
    )
    assert_rows_equal(actual, reference_search(rows[::4], rows, 5))


def test_search_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, []),
        (3, [5]),
        (4, [0, 0, 7]),
        (5, [2**31 + 1, -1]),
        (6, [1, 1]),
    ]
    invalid_rows = [(6, [1, 1]), (6, [9, 9]), (7, None), (8, [1, None]), (None, [3, 3])]
    vectors_df = create_documents_df(spark, valid_rows + invalid_rows, VECTORS_SCHEMA)
    empty_df = create_documents_df(spark, [], VECTORS_SCHEMA)
    assert_rows_equal(
        top_inner_products(vectors_df, vectors_df, 9, block_size=2),
        reference_search(valid_rows, valid_rows, 9, False),
    )
    assert (
        top_inner_products(empty_df, vectors_df, 3).collect()
        == top_inner_products(vectors_df, empty_df, 3).collect()
        == []
    )


def test_only_finite_vectors_are_quantized(spark):
    rows = [
        ([0.999, -0.001],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
        ([],),
    ]
    actual = collect_column(
        spark.createDataFrame(rows, "v array<float>"), quantize(F.col("v"))
    )
    assert actual == [[255, -1], None, None, None, None, []]


def test_query_matches_reference_sql(spark, learning_dir):
    actual = queries.best_inner_products(spark, learning_dir)
    assert_matches_sql(actual, expected_sql.BEST_INNER_PRODUCTS, learning_dir)
