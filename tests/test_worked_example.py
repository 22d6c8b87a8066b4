"""Test each step from mean-centring to error metrics on a rating matrix small enough to check by hand."""

import pytest

from tastemesh.operators.evaluation import error_per_user
from tastemesh.operators.prediction import (
    build_rated_evidence,
    build_unrated_evidence,
    predict,
    predict_known_ratings,
    select_top_neighbours,
    get_unrated_cells,
)
from tastemesh.operators.ratings import (
    centre_ratings,
    build_rating_vectors,
    compute_recipe_statistics,
)
from tastemesh.operators.recommendation import select_bottom_n, recommend_top_n
from tastemesh.operators.similarity import DAMPING, compute_cosine_variants
from tests.support import RATINGS_SCHEMA, assert_same_rows, create_df, collect_tuples

# Ratings by users 1 to 4 (rows) of recipes 1 to 9 (columns).
RATING_MATRIX = [
    [4, 5, 3, None, 5, 1, 1, 3, 2],
    [None, 3, 2, 3, 1, 2, 1, None, None],
    [2, None, 1, 3, None, 4, 5, 3, None],
    [5, 4, 1, None, 2, None, 3, None, None],
]
RATING_ROWS = [
    (user, recipe, rating)
    for user, row in enumerate(RATING_MATRIX, 1)
    for recipe, rating in enumerate(row, 1)
]


@pytest.fixture
def ratings(spark):
    return create_df(
        spark, [cell for cell in RATING_ROWS if cell[2] is not None], RATINGS_SCHEMA
    )


@pytest.fixture
def vectors(ratings):
    return build_rating_vectors(ratings, centred=True)


def test_means_and_centred_norms(ratings):
    rows = compute_recipe_statistics(ratings).orderBy("recipe_id").collect()
    assert [row.mean_rating for row in rows] == pytest.approx(
        [11 / 3, 4, 1.75, 3, 8 / 3, 7 / 3, 2.5, 3, 2]
    )
    assert [row.centred_squared_norm for row in rows] == pytest.approx(
        [14 / 3, 2, 2.75, 0, 26 / 3, 14 / 3, 11, 0, 0]
    )


def test_centred_ratings_sum_to_zero(ratings):
    sums = centre_ratings(ratings).groupBy("recipe_id").sum("centred_rating")
    assert [total for _, total in collect_tuples(sums)] == pytest.approx(
        [0] * 9, abs=1e-12
    )


def test_cosine_similarity_variants(vectors):
    pairs = {
        (a, b): similarities
        for a, b, *similarities in collect_tuples(compute_cosine_variants(vectors))
    }
    assert len(pairs) == 35 and (4, 9) not in pairs
    assert sum(similarity > 0 for similarity, _, _ in pairs.values()) == 6
    assert sum(similarity == 0 for similarity, _, _ in pairs.values()) == 21
    assert pairs[2, 5] == pytest.approx(
        [0.960768923, 0.960768692, 0.980384346], abs=1e-9
    )
    assert pairs[3, 6][:2] == pytest.approx([-0.837435789, -0.837435556], abs=1e-9)
    assert pairs[2, 7] == [0, 0, 0.5]


def test_unrated_cells_match_missing_ratings(ratings):
    missing_cells = [
        (user, recipe) for user, recipe, rating in RATING_ROWS if rating is None
    ]
    assert sorted(collect_tuples(get_unrated_cells(ratings, ratings))) == missing_cells


def test_predictions_from_positive_neighbours(vectors):
    predictions = predict(build_unrated_evidence(vectors, vectors, damping=DAMPING))
    expected = [
        (2, 1, 2, 2.369602991),
        (3, 2, 2, 1.203747599),
        (3, 5, 1, 1.0),
        (4, 6, 1, 3.0),
    ]
    assert_same_rows(collect_tuples(predictions), expected)
    user_3_predictions = predictions.filter("user_id = 3")
    assert sorted(
        collect_tuples(recommend_top_n(user_3_predictions), "place", "recipe_id")
    ) == [(1, 2), (2, 5)]
    assert sorted(
        collect_tuples(select_bottom_n(user_3_predictions), "place", "recipe_id")
    ) == [(1, 5), (2, 2)]


def test_predictions_from_two_neighbours_of_any_sign(vectors):
    evidence = select_top_neighbours(
        build_unrated_evidence(vectors, vectors, positive_only=False), 2
    )
    expected_non_null = [
        (2, 1, 2.369603002),
        (3, 2, 1.203747583),
        (3, 5, 1.0),
        (4, 6, 2.457311062),
    ]
    expected_zero_weight = [
        (*cell, None)
        for cell in [(2, 8), (2, 9), (3, 9), (4, 4), (4, 8), (4, 9), (1, 4)]
    ]
    assert_same_rows(
        collect_tuples(predict(evidence).drop("n_neighbours")),
        expected_non_null + expected_zero_weight,
    )


def test_error_per_user(vectors):
    errors = error_per_user(
        vectors, predict_known_ratings(build_rated_evidence(vectors))
    ).filter("user_id > 1")
    expected = [
        (2, 6, 5, 1.223877424, 1.096645964),
        (3, 6, 4, 1.0, 1.0),
        (4, 5, 4, 2.117738598, 1.984286216),
    ]
    assert_same_rows(collect_tuples(errors), expected)
