"""Test that results stay exact when several users have many ratings, without shuffling those users' pairs."""

import random

import numpy as np
import pytest

from tastemesh import settings
from tastemesh.operators import similarity
from tastemesh.operators.profiles import predict_by_hybrid
from tests.brute_force import ReferenceModel
from tests.support import RATINGS_SCHEMA, assert_same_rows, create_df, collect_tuples

N_RECIPES = 150


@pytest.fixture(autouse=True)
def low_bar_and_small_tiles(spark):
    with settings.configured(
        spark, {settings.DOMINANT_RATINGS_KEY: 15, settings.TILE_ROWS_KEY: 6}
    ):
        yield


def make_ratings_with_heavy_users(n_heavy):
    rng = random.Random(n_heavy)
    rating_counts = [70] * n_heavy + [6] * 80
    rating_values = [0.0, 1.0, 2.5, 4.0, 5.0, 5.0]
    return [
        (user, recipe, rng.choice(rating_values))
        for user, n_ratings in enumerate(rating_counts)
        for recipe in rng.sample(range(N_RECIPES), n_ratings)
    ]


def assert_predictions_match_model(
    predictions_df, model, is_candidate=lambda a, b: True
):
    expected = []
    for user, recipe, _ in model.rows:
        if neighbours := model.nearest(
            recipe,
            [other for other in model.baskets[user] if is_candidate(recipe, other)],
        ):
            expected.append(
                (
                    user,
                    recipe,
                    model.predict(user, recipe, allowed=is_candidate),
                    len(neighbours),
                )
            )
    columns = [
        name
        for name in ("user_id", "recipe_id", "prediction", "n_neighbours")
        if name in predictions_df.columns
    ]
    assert_same_rows(
        collect_tuples(predictions_df, *columns),
        [row[: len(columns)] for row in expected],
    )


def test_hybrid_predictions_match_reference_model(spark):
    rows = make_ratings_with_heavy_users(2)
    nutrition = np.random.default_rng(0).uniform(0, 90, (N_RECIPES, 7))
    z_scores = (nutrition - nutrition.mean(0)) / nutrition.std(0)
    recipes_df = create_df(
        spark,
        enumerate(nutrition.tolist()),
        "recipe_id BIGINT, nutrition ARRAY<DOUBLE>",
    )
    assert_predictions_match_model(
        predict_by_hybrid(create_df(spark, rows, RATINGS_SCHEMA), recipes_df),
        ReferenceModel(rows, extra=z_scores.__getitem__),
    )
