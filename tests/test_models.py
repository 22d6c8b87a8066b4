"""Fitted models outperform simple baselines on held-out data, without data leakage."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest

from tastemesh.models.clusters import cluster_by_nutrition
from tastemesh.models.factors import fit_factors, predict_from_factors
from tastemesh.operators.joins import RepeatedLookup
from tastemesh.plans import learning
from tastemesh.settings import configured
from tests import odd_tables
from tests.support import (
    LARGE_DATA_CONF,
    RATINGS_SCHEMA,
    assert_same_rows,
    load_current_ratings,
    create_df,
    make_skewed_ratings,
    connect_duckdb,
    load_standardised_nutrition,
    collect_tuples,
    load_valid_nutrition,
)


def hold_out_latest_ratings(rows):
    rating_counts = Counter(user for user, _, _ in rows)
    held_out = set({row[0]: row for row in rows if rating_counts[row[0]] >= 5}.values())
    return [row for row in rows if row not in held_out], sorted(held_out)


def rmse(predictions, actuals):
    return np.sqrt(np.mean((predictions - actuals) ** 2))


def write_tables_with_altered_ratings(output_dir, predicate):
    """Write the edge-case tables, halving each rating for which ``predicate(user, recipe)`` is true."""
    tables = odd_tables.build_tables()
    tables["ratings"] = [
        (
            row_id,
            user,
            recipe,
            rating / 2 if rating and predicate(user, recipe) else rating,
            *rest,
        )
        for row_id, user, recipe, rating, *rest in tables["ratings"]
    ]
    return odd_tables.write_tables(output_dir, tables)


def load_earlier_recipe_ids(data_dir):
    result = connect_duckdb(data_dir).sql(
        "SELECT recipe_id FROM recipes WHERE submitted < '2013-01-01'"
    )
    return {recipe for (recipe,) in result.fetchall()}


def test_factor_model_outperforms_mean_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    training, held_out = hold_out_latest_ratings(load_current_ratings(data_dir))
    result_pdf = learning.factor_model_predictions(spark, data_dir).toPandas()
    assert (
        sorted(zip(result_pdf.user_id, result_pdf.recipe_id, result_pdf.truth))
        == held_out
    )
    training_ratings = [rating for _, _, rating in training]
    assert result_pdf.prediction.between(
        min(training_ratings), max(training_ratings)
    ).all()
    assert rmse(result_pdf.prediction, result_pdf.truth) < 0.84 * rmse(
        np.mean(training_ratings), result_pdf.truth
    )


def test_factor_model_is_independent_of_held_out_ratings_and_partitioning(
    spark, odd_dir, tmp_path
):
    held_out = {
        (user, recipe)
        for user, recipe, _ in hold_out_latest_ratings(load_current_ratings(odd_dir))[1]
    }
    altered_dir = write_tables_with_altered_ratings(
        tmp_path, lambda *key: key in held_out
    )
    original_rows = collect_tuples(
        learning.factor_model_predictions(spark, odd_dir).drop("truth")
    )
    with configured(spark, LARGE_DATA_CONF):
        altered_rows = collect_tuples(
            learning.factor_model_predictions(spark, altered_dir).drop("truth")
        )
    assert (
        len(original_rows) == len(held_out)
        and np.isfinite([prediction for _, _, prediction in original_rows]).all()
    )
    assert_same_rows(original_rows, altered_rows, tolerance=1e-7)


def test_factor_model_recovers_low_rank_matrix(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30, 2)) @ rng.normal(size=(2, 20))
    rows = [
        (user, recipe, float(value)) for (user, recipe), value in np.ndenumerate(matrix)
    ]
    factor_dfs = fit_factors(
        create_df(spark, rows, "user_id BIGINT, recipe_id BIGINT, residual DOUBLE"),
        2,
        1e-10,
        2,
        seed=1,
    )
    user_factors, recipe_factors = (
        np.array([factors for _, factors in sorted(collect_tuples(df))])
        for df in factor_dfs
    )
    np.testing.assert_allclose(user_factors @ recipe_factors.T, matrix, atol=1e-5)


def test_factor_model_matches_on_large_table_without_per_iteration_join(
    spark, monkeypatch
):
    ratings_df = create_df(spark, make_skewed_ratings(33, n_users=160), RATINGS_SCHEMA)
    expected = collect_tuples(
        predict_from_factors(ratings_df, ratings_df, iterations=2)
    )
    monkeypatch.setattr(
        RepeatedLookup,
        "join",
        lambda *_: pytest.fail("a step joined vectors to the ratings"),
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_same_rows(
            collect_tuples(predict_from_factors(ratings_df, ratings_df, iterations=2)),
            expected,
            tolerance=1e-7,
        )


def get_validated_recommendations(spark, data_dir, training):
    """Return recommended and rated recipes by user, asserting recommendations are complete, sorted and unrated."""
    recommendations = defaultdict(list)
    rated_by_user = defaultdict(set)
    for user, recipe, _ in training:
        rated_by_user[user].add(recipe)
    training_recipes = set().union(*rated_by_user.values())
    for row in (
        learning.learned_recommendations(spark, data_dir)
        .orderBy("user_id", "place")
        .collect()
    ):
        recommendations[row.user_id].append(row)
    for user in rated_by_user:
        rows = recommendations[user]
        assert [row.place for row in rows] == list(
            range(1, 1 + min(5, len(training_recipes) - len(rated_by_user[user])))
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        assert len(
            ({row.recipe_id for row in rows} & training_recipes) - rated_by_user[user]
        ) == len(rows)
    return {
        user: [row.recipe_id for row in rows] for user, rows in recommendations.items()
    }, rated_by_user


def test_learned_recommendations_outperform_popularity_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    training, held_out = hold_out_latest_ratings(load_current_ratings(data_dir))
    recommendations, rated_by_user = get_validated_recommendations(
        spark, data_dir, training
    )
    popularity_ranking = [
        recipe
        for recipe, _ in Counter(recipe for _, recipe, _ in training).most_common()
    ]
    baseline_hits = sum(
        recipe
        in islice(
            (
                candidate
                for candidate in popularity_ranking
                if candidate not in rated_by_user[user]
            ),
            5,
        )
        for user, recipe, _ in held_out
    )
    assert (
        sum(recipe in recommendations[user] for user, recipe, _ in held_out)
        > 2 * baseline_hits
    )


def test_learned_recommendations_are_complete_for_isolated_and_heavy_users(
    spark, as_if_large, odd_dir
):
    recommendations, _ = get_validated_recommendations(
        spark, odd_dir, hold_out_latest_ratings(load_current_ratings(odd_dir))[0]
    )
    assert len(recommendations[0]) == len(recommendations[70]) == 5


def test_cold_start_model_outperforms_mean_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    training_recipes = load_earlier_recipe_ids(data_dir)
    mean = np.mean(
        [
            rating
            for _, recipe, rating in load_current_ratings(data_dir)
            if recipe in training_recipes
        ]
    )
    result_pdf = (
        learning.cold_start_rating_model(spark, data_dir)
        .where("n_ratings >= 5")
        .toPandas()
    )
    assert rmse(result_pdf.prediction, result_pdf.mean_rating) < 0.87 * rmse(
        mean, result_pdf.mean_rating
    )


def test_cold_start_model_ignores_held_out_ratings_and_handles_malformed_features(
    spark, odd_dir, tmp_path
):
    training_recipes = load_earlier_recipe_ids(odd_dir)
    altered_dir = write_tables_with_altered_ratings(
        tmp_path, lambda _, recipe: recipe not in training_recipes
    )
    original_rows, altered_rows = (
        collect_tuples(
            learning.cold_start_rating_model(spark, data_dir), "recipe_id", "prediction"
        )
        for data_dir in (odd_dir, altered_dir)
    )
    held_out_recipes = connect_duckdb(odd_dir).sql(
        "SELECT recipe_id FROM recipes WHERE submitted >= '2013-01-01' ORDER BY 1"
    )
    assert (
        sorted(
            (recipe,) for recipe, prediction in original_rows if np.isfinite(prediction)
        )
        == held_out_recipes.fetchall()
    )
    assert_same_rows(original_rows, altered_rows, tolerance=1e-6)


def test_blend_weights_match_closed_form_ridge_regression(spark, at_any_size, odd_dir):
    rows = load_current_ratings(odd_dir)
    nutrition = load_valid_nutrition(odd_dir)
    examples = []
    for user, recipe, rating in rows:
        user_ratings = [
            other_rating
            for other_user, other_recipe, other_rating in rows
            if other_user == user and other_recipe != recipe
        ]
        recipe_ratings = [
            other_rating
            for other_user, other_recipe, other_rating in rows
            if other_recipe == recipe and other_user != user
        ]
        if user_ratings and recipe_ratings and recipe in nutrition:
            examples.append(
                [
                    rating,
                    1,
                    np.mean(user_ratings),
                    np.mean(recipe_ratings),
                    *nutrition[recipe],
                ]
            )
    labels = np.array(examples)[:, 0]
    features = np.array(examples)[:, 1:]
    weights = np.linalg.solve(features.T @ features + np.eye(10), features.T @ labels)
    feature_names = [
        "constant",
        "user_mean",
        "recipe_mean",
        *(f"nutrition_{i}" for i in range(1, 8)),
    ]
    expected = [
        (name, weight, len(examples)) for name, weight in zip(feature_names, weights)
    ]
    assert_same_rows(
        collect_tuples(learning.hybrid_rating_blend(spark, odd_dir)),
        expected,
        tolerance=1e-8,
    )


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.1"])
def test_nutrition_clusters_are_compact_and_converged(spark, data_root, odd_dir, scale):
    data_dir = odd_dir if scale == "odd" else f"{data_root}/{scale}"
    ids, vectors = load_standardised_nutrition(data_dir)
    clusters_pdf = (
        learning.nutrition_clusters(spark, data_dir).orderBy("recipe_id").toPandas()
    )
    assert (
        clusters_pdf.recipe_id.tolist() == ids.tolist()
        and clusters_pdf.cluster_id.between(0, 7).all()
    )
    cluster_ids, assignments = np.unique(clusters_pdf.cluster_id, return_inverse=True)
    centroids = [
        vectors[clusters_pdf.cluster_id == cluster_id].mean(0)
        for cluster_id in cluster_ids
    ]
    distances = np.array([((vectors - centroid) ** 2).sum(1) for centroid in centroids])
    np.testing.assert_allclose(
        clusters_pdf.squared_distance,
        distances[assignments, np.arange(len(ids))],
        atol=1e-9,
    )
    assert clusters_pdf.squared_distance.sum() < 0.5 * (vectors**2).sum()
    assert (distances.argmin(0) == assignments).mean() > 0.98


@pytest.mark.parametrize("n_distinct", [0, 1, 3])
def test_fewer_distinct_recipes_than_clusters(spark, n_distinct):
    rows = enumerate([[float(amount)] * 7 for amount in range(n_distinct)] * 4)
    clusters_pdf = cluster_by_nutrition(
        create_df(spark, rows, "recipe_id BIGINT, nutrition ARRAY<DOUBLE>"), 8
    ).toPandas()
    assert (len(clusters_pdf), clusters_pdf.cluster_id.nunique()) == (
        4 * n_distinct,
        n_distinct,
    )
    assert (clusters_pdf.squared_distance < 1e-20).all()
