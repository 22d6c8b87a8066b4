"""Test the iterative jobs against dense linear algebra reference implementations."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tastemesh.operators import graph
from tastemesh.operators.graph import connected_components, random_walk_with_restart
from tastemesh.operators.linear_systems import solve_conjugate_gradient
from tastemesh.plans.learning import rating_baselines
from tastemesh.plans.similarities import recipe_centrality
from tests.support import (
    RATINGS_SCHEMA,
    DenseMatrix,
    assert_same_rows,
    load_current_ratings,
    dense_pagerank,
    create_df,
    make_skewed_ratings,
    collect_tuples,
)


def test_connected_components_of_chain_star_and_single_edge(spark):
    chain = random.Random(31).sample(range(1000), 300)
    star = [(2000, leaf) for leaf in range(2001, 2200)]
    edges_df = create_df(
        spark,
        [*zip(chain, chain[1:]), *star, (-1, 3000)],
        "recipe_a BIGINT, recipe_b BIGINT",
    )
    components = defaultdict(list)
    for recipe, label in sorted(
        collect_tuples(connected_components(edges_df), "recipe_id", "label")
    ):
        components[label].append(recipe)
    assert sorted(components.values()) == [
        [-1, 3000],
        sorted(chain),
        list(range(2000, 2200)),
    ]


def test_centrality_matches_dense_pagerank(spark, as_if_large, odd_dir):
    assert_same_rows(
        collect_tuples(recipe_centrality(spark, odd_dir)),
        dense_pagerank(load_current_ratings(odd_dir)),
        tolerance=1e-7,
    )


def test_baselines_match_ridge_regression_solution(spark, at_any_size, odd_dir):
    rows = load_current_ratings(odd_dir)
    entities = sorted(
        {("user", user) for user, _, _ in rows}
        | {("recipe", recipe) for _, recipe, _ in rows}
    )
    design = np.array(
        [
            [entity in (("user", u), ("recipe", r)) for entity in entities]
            for u, r, _ in rows
        ],
        float,
    )
    ratings = np.array([rating for _, _, rating in rows])
    biases = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(entities)),
        design.T @ (ratings - ratings.mean()),
    )
    expected = [
        (*entity, int(n), ratings.mean() + bias)
        for entity, n, bias in zip(entities, design.sum(0), biases)
    ]
    assert_same_rows(
        collect_tuples(rating_baselines(spark, odd_dir)), expected, tolerance=1e-8
    )


def test_solver_raises_if_not_converged_within_max_steps(spark):
    system_df = create_df(
        spark, [(1, 2.0, 1.0)], "node BIGINT, diagonal DOUBLE, target DOUBLE"
    )
    with pytest.raises(ArithmeticError, match="largest residual"):
        solve_conjugate_gradient(
            system_df, lambda vector: vector, tolerance=1e-9, max_steps=1
        )


def dense_random_walk(matrix, user, n_steps):
    def normalise_rows(weights):
        totals = weights.sum(1, keepdims=True)
        return np.divide(weights, totals, out=np.zeros_like(weights), where=totals > 0)

    user_scores = restart_vector = np.array(
        [other == user for other in matrix.users], float
    )
    for _ in range(n_steps):
        recipe_scores = user_scores @ normalise_rows(matrix.values)
        user_scores = 0.15 * restart_vector + 0.85 * recipe_scores @ normalise_rows(
            matrix.values.T
        )
    return [
        (recipe, score)
        for recipe, score in zip(matrix.recipes, recipe_scores)
        if score > 0
    ]


def test_batched_random_walks_match_dense_reference(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(graph, "WALKS_PER_TEAM", 3)
    rows = make_skewed_ratings(32)
    scores_df = random_walk_with_restart(
        create_df(spark, rows, RATINGS_SCHEMA),
        create_df(spark, [(user,) for user in range(8)], "user_id BIGINT"),
        3,
    )
    expected = [
        (user, *recipe_score)
        for user in range(8)
        for recipe_score in dense_random_walk(DenseMatrix(rows), user, 3)
    ]
    assert_same_rows(collect_tuples(scores_df), expected)


def test_random_walks_on_large_table_avoid_ratings_join(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        graph.RepeatedLookup,
        "join",
        lambda *_: pytest.fail("a move joined walks to the ratings"),
    )
    rows = [
        *make_skewed_ratings(34),
        (70, 3, 0.0),
        (71, 2**62, 4.0),
        (71, -(2**62), 1.0),
    ]
    users = [0, 5, 70, 71, 99]
    scores_df = random_walk_with_restart(
        create_df(spark, rows, RATINGS_SCHEMA),
        create_df(spark, zip(users), "user_id BIGINT"),
        3,
    )
    expected = [
        (user, *recipe_score)
        for user in users
        for recipe_score in dense_random_walk(DenseMatrix(rows), user, 3)
    ]
    assert_same_rows(collect_tuples(scores_df), expected)
