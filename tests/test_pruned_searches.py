"""Pruned searches return the same results as brute force."""

import random
from fractions import Fraction
from itertools import combinations
from math import sqrt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tastemesh.operators.profiles import predict_by_profile
from tastemesh.operators.ratings import build_rating_vectors
from tastemesh.operators.set_similarity import find_similar_sets
from tastemesh.operators.strong_pairs import find_pairs_above_threshold
from tastemesh.settings import configured
from tests.support import (
    RATINGS_SCHEMA,
    DenseMatrix,
    assert_same_rows,
    create_df,
    make_skewed_ratings,
    collect_tuples,
)


def brute_force_recommendations(rows, n):
    matrix = DenseMatrix(rows)
    cosines = matrix.cosines(centred=True)
    weights = np.where(cosines > 1e-9, cosines, 0)
    for user, ratings, rated_mask in zip(matrix.users, matrix.values, matrix.rated):
        sums = zip(matrix.recipes, ratings @ weights, rated_mask @ weights, rated_mask)
        predictions = [
            (recipe, weighted_sum / total_weight)
            for recipe, weighted_sum, total_weight, is_rated in sums
            if total_weight and not is_rated
        ]
        top_n = sorted(predictions, key=lambda entry: (-round(entry[1], 9), entry[0]))[
            :n
        ]
        yield from ((user, rank, *entry) for rank, entry in enumerate(top_n, 1))


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_pairs_above_threshold_match_brute_force(spark, threshold):
    boundary_rows = [
        (200, 200, 4.0),
        (201, 200, 3.0),
        (200, 201, 2.0),
        (200, 202, 5.0),
    ]  # Includes cosines of exactly 0.8
    rows = make_skewed_ratings(12, n_users=50, n_recipes=90, per_user=9) + boundary_rows
    matrix = DenseMatrix(rows)
    cosines = matrix.cosines(centred=False)
    expected = [
        (matrix.recipes[a], matrix.recipes[b], cosines[a, b])
        for a, b in np.argwhere(np.triu(cosines).round(9) >= threshold)
    ]
    assert expected
    vectors = build_rating_vectors(
        create_df(spark, rows, RATINGS_SCHEMA), centred=False
    )
    assert_same_rows(
        collect_tuples(find_pairs_above_threshold(vectors, threshold)), expected
    )


@pytest.mark.parametrize(
    "threshold, max_gathered",
    [(Fraction(4, 5), 4096), (Fraction(4, 5), 40), (Fraction(1, 2), 4096)],
)
def test_similar_sets_match_brute_force_across_set_sizes(
    spark, threshold, max_gathered
):
    rng = random.Random(13)
    sets = []
    for size in [1, 1, 2, 3, 4, 5, 9, 20, 30, 33, 40, 48, 70]:
        base_members = rng.sample(range(150), size)
        for _ in range(8):
            subset = rng.sample(base_members, rng.randint((size * 2 + 2) // 3, size))
            sets.append(
                {*subset, *rng.sample(range(150), rng.randint(0, 1 + size // 8))}
            )
    expected = [
        (a, b, len(x & y), len(x & y) / sqrt(len(x) * len(y)))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if len(x & y) ** 2 >= threshold**2 * len(x) * len(y)
    ]
    rows = [
        (recipe, str(member))
        for recipe, members in enumerate(sets)
        for member in members
    ]
    result_df = find_similar_sets(
        create_df(spark, rows, "recipe_id BIGINT, ingredient STRING"),
        threshold,
        max_gathered,
    )
    assert_same_rows(collect_tuples(result_df), expected)


def test_profile_prediction_handles_parallel_opposite_and_zero_vectors(spark):
    rng = random.Random(14)
    feature_values = [0.0, 0.0, 1e-7, 0.02, 3.0, 700.0, 2e6, -5.0]
    rows = [
        (*row, rng.choice(feature_values), rng.choice(feature_values))
        for row in make_skewed_ratings(14)
    ]
    expected = []
    for user, recipe, *vector in rows:
        other_vectors = [
            other
            for other_user, other_recipe, *other in rows
            if other_user == user and other_recipe != recipe and any(other)
        ]
        cosines = [
            np.dot(vector, other) / np.linalg.norm(vector) / np.linalg.norm(other)
            for other in other_vectors
            if any(vector)
        ]
        neighbours = [
            (cosine, other[0])
            for cosine, other in zip(cosines, other_vectors)
            if cosine > 1e-9
        ]
        if neighbours:
            weights, ratings = zip(*neighbours)
            expected.append((user, recipe, np.average(ratings, weights=weights)))
    result_df = predict_by_profile(
        create_df(spark, rows, f"{RATINGS_SCHEMA}, x DOUBLE, y DOUBLE"),
        [col("x"), col("y")],
    )
    assert_same_rows(
        collect_tuples(result_df, "user_id", "recipe_id", "prediction"), expected
    )
