"""Test that approximate results stay within their stated error bounds."""

import numpy as np
import pytest

from tastemesh.operators.dense_neighbours import approximate_neighbours
from tastemesh.plans.content import approx_nutrition_neighbours
from tastemesh.plans.matrix import approx_monthly_reach
from tastemesh.plans.similarities import approx_similarity_quantiles
from tests.support import (
    DenseMatrix,
    load_current_ratings,
    create_df,
    connect_duckdb,
    load_standardised_nutrition,
    collect_tuples,
)


def check_neighbours_and_get_recall(neighbours_df, ids, vectors, k=5):
    """Assert that each recipe has k distinct neighbours with correct similarities, and return recall@k."""
    unit_vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300
    )
    kth_similarity = np.array(
        [
            np.partition(np.delete(unit_vectors @ vector, i), -k)[-k]
            for i, vector in enumerate(unit_vectors)
        ]
    )
    pdf = neighbours_df.toPandas()
    recipe_idx = np.searchsorted(ids, pdf.recipe_id)
    neighbour_idx = np.searchsorted(ids, pdf.neighbour_id)
    assert (np.bincount(recipe_idx, minlength=len(ids)) == k).all() and (
        recipe_idx != neighbour_idx
    ).all()
    assert not pdf.duplicated(["recipe_id", "neighbour_id"]).any()
    np.testing.assert_allclose(
        pdf.similarity,
        (unit_vectors[recipe_idx] * unit_vectors[neighbour_idx]).sum(1),
        atol=1e-9,
    )
    return (pdf.similarity >= kth_similarity[recipe_idx] - 1e-9).mean()


def test_nutrition_neighbour_recall_on_large_catalogue(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    neighbours_df = approx_nutrition_neighbours(spark, data_dir)
    assert (
        check_neighbours_and_get_recall(
            neighbours_df, *load_standardised_nutrition(data_dir)
        )
        > 0.97
    )


def test_nutrition_neighbours_are_exact_on_small_catalogue(spark, odd_dir):
    assert (
        check_neighbours_and_get_recall(
            approx_nutrition_neighbours(spark, odd_dir),
            *load_standardised_nutrition(odd_dir),
        )
        == 1
    )


def test_neighbour_recall_with_many_duplicate_vectors(spark, as_if_large):
    vectors = np.random.default_rng(41).normal(size=(1500, 7))
    vectors[:500] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[-3:] = 0
    vectors_df = create_df(
        spark, enumerate(vectors.tolist()), "recipe_id BIGINT, vector ARRAY<DOUBLE>"
    )
    neighbours_df = approximate_neighbours(vectors_df, 5, block_size=128)
    assert (
        check_neighbours_and_get_recall(neighbours_df, np.arange(1500), vectors) > 0.95
    )


@pytest.mark.parametrize("n_recipes", [1, 3])
def test_returns_all_other_recipes_when_fewer_than_k(spark, n_recipes):
    vectors_df = create_df(
        spark,
        enumerate([[1.0, 0.0]] * n_recipes),
        "recipe_id BIGINT, vector ARRAY<DOUBLE>",
    )
    assert approximate_neighbours(vectors_df, 5).count() == n_recipes * (n_recipes - 1)


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_monthly_reach(spark, data_root, odd_dir, scale):
    data_dir = odd_dir if scale == "odd" else f"{data_root}/{scale}"
    monthly_stats = connect_duckdb(data_dir).sql(
        """SELECT date_trunc('month', rated_at)::DATE, count(DISTINCT rating_id), list(user_id), list(recipe_id)
        FROM ratings
        WHERE user_id IS NOT NULL AND recipe_id IS NOT NULL AND isfinite(rating) AND rating >= 0
            AND rated_at IS NOT NULL
        GROUP BY 1 ORDER BY 1"""
    )
    cumulative_users = set()
    cumulative_recipes = set()
    actual = sorted(collect_tuples(approx_monthly_reach(spark, data_dir)))
    for row, (month, n_ratings, users, recipes) in zip(
        actual, monthly_stats.fetchall(), strict=True
    ):
        cumulative_users.update(users)
        cumulative_recipes.update(recipes)
        assert row[:2] == (month, n_ratings)
        exact = [
            len(set(users)),
            len(set(recipes)),
            len(cumulative_users),
            len(cumulative_recipes),
        ]
        assert row[2:] == pytest.approx(exact, rel=0.03, abs=1)


def test_similarity_quantiles(spark, odd_dir):
    matrix = DenseMatrix(load_current_ratings(odd_dir))
    exact = matrix.cosines(centred=True)[np.triu(matrix.rated.T @ matrix.rated, 1)]
    rows = approx_similarity_quantiles(spark, odd_dir).orderBy("pct").collect()
    assert [(row.pct, row.n_pairs) for row in rows] == [
        (pct, len(exact)) for pct in (5, 25, 50, 75, 90, 99)
    ]
    for row in rows:
        assert 100 * (exact < row.similarity - 1e-9).mean() <= row.pct + 0.5
        assert 100 * (exact > row.similarity + 1e-9).mean() <= 100.5 - row.pct
