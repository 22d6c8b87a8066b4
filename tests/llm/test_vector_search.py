from math import floor, isfinite

import numpy as np
import pytest

from tastemesh.llm import kd_tree
from tastemesh.llm.vector_search import quantise, top_inner_products
from tests.llm.corpus import to_multiset
from tests.support import create_df

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, score STRING, shard STRING"

EDGE_CASE_ROWS = [
    (400, None),
    (401, [1.0, None]),
    (402, [float("nan"), 0.0]),
    (420, [float("-inf")]),
    (403, [1e300]),
    (None, [1.0, 1.0]),
    (440, []),
    (460, [0.3] * 9),
    (460, [0.3] * 9),
    (480, [3e7 + 1 / 64, -3e7]),
    (481, [3e7 + 3 / 64, 1.0]),
]


def brute_force_knn(rows, k):
    vectors = [
        (vec_id, [floor(64 * x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and isfinite(x) and x < 1e9 for x in vector)
    ]
    for query_id, query in vectors:
        if query_id % 20 == 0:
            scores = [
                (-sum(a * b for a, b in zip(query, vector)), vec_id)
                for vec_id, vector in vectors
                if vec_id != query_id
            ]
            yield from (
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
            )


def run_vector_search(spark, rows, k, **sizes):
    vectors_df = quantise(create_df(spark, rows, EMBEDDINGS_SCHEMA), 64)
    return to_multiset(
        top_inner_products(vectors_df.filter("vec_id % 20 = 0"), vectors_df, k, **sizes)
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_rows": 70, "block_rows": 6, "leaf_rows": 4}, {"shard_rows": 12}],
)
def test_matches_brute_force_with_ties_and_heavily_duplicated_vector(spark, sizes):
    vectors = (np.random.default_rng(0).integers(-3, 4, (400, 5)) / 64).tolist()
    rows = [
        (vec_id, vectors[0] if vec_id % 3 == 0 else vector)
        for vec_id, vector in enumerate(vectors)
    ] + EDGE_CASE_ROWS
    assert run_vector_search(spark, rows, 20, **sizes) == to_multiset(
        list(brute_force_knn(rows, 20))
    )


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS, [(0, [1.0])], [(1, [1.0])], []],
    ids=["odd", "alone", "no query", "empty"],
)
def test_handles_fewer_than_k_candidates(spark, rows):
    assert run_vector_search(spark, rows, 20) == to_multiset(
        list(brute_force_knn(rows, 20))
    )


def test_bounds_and_initial_score_threshold_prune_search():
    points = np.random.default_rng(1).integers(-1000, 1000, (4000, 3)).astype(float)
    ids = np.arange(4000)
    tree = kd_tree.build_tree(points, 16)

    def run_search(thresholds):
        collector = kd_tree.TopKCollector(thresholds, 5)
        return (
            kd_tree.search_tree(tree, points, ids, points[:1], ids[:1], collector),
            collector.floors,
        )

    n_scored, thresholds = run_search(np.array([kd_tree.MIN_SCORE]))
    assert n_scored < 200
    assert run_search(2 * thresholds)[0] == 0
