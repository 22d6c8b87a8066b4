"""Test that results stay exact when one user rates nearly every recipe, without materialising that user's pairs."""

import random

import pytest

from tastemesh import settings
from tastemesh.operators.dominant_user import find_dominant_user
from tastemesh.operators.ratings import build_rating_vectors
from tastemesh.plans.index import get_all_queries, load_expected_sql
from tastemesh.plans.inputs import load_centred_vectors
from tastemesh.plans.similarities import recipe_centrality
from tastemesh.settings import configured
from tests import odd_tables
from tests.support import (
    RATINGS_SCHEMA,
    assert_same_rows,
    load_current_ratings,
    dense_pagerank,
    create_df,
    connect_duckdb,
    collect_tuples,
)

N_RECIPES = 200


@pytest.fixture(autouse=True)
def low_bar_for_dominance(spark):
    with configured(spark, {settings.DOMINANT_RATINGS_KEY: 10}):
        yield


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rng = random.Random(61)
    rating_values = [0.0, 1.0, 2.5, 3.0, 4.0, 5.0, 5.0]
    ratings = [(0, recipe, rng.choice(rating_values)) for recipe in range(5, N_RECIPES)]
    ratings += [
        (user, rng.randrange(N_RECIPES), rng.choice(rating_values))
        for user in range(1, 90)
        for _ in range(5)
    ]
    ratings += [(user, 7, rng.choice(rating_values)) for user in range(1, 80)]
    near_zero_weight_ratings = [
        (0, 300, 1e-9),
        (1, 300, 0.9),
        (0, 301, 3.000000004),
        (90, 301, 1.0),
        (91, 301, 5.0),
    ]
    events = [
        (rating_id, *row)
        for rating_id, row in enumerate(ratings + near_zero_weight_ratings)
    ]
    lines = [
        (rating_id, "a.csv", f"{user},{recipe},2020-01-01,{rating:.9f},0,{recipe}")
        for rating_id, user, recipe, rating in events
    ]
    indexed_lines = [(*line, "train" if line[0] % 6 else "test") for line in lines]
    tables = {
        "ratings": events,
        "interaction_lines": lines,
        "indexed_lines": indexed_lines,
    }
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("dominant"), odd_tables.build_tables() | tables
    )


def test_most_dominant_user_pairs_are_not_materialised(spark, data_dir):
    assert (
        find_dominant_user(load_centred_vectors(spark, data_dir)).corrections().count()
        < N_RECIPES**2 / 10
    )


def test_users_with_equal_rating_counts_are_not_dominant(spark):
    ratings_df = create_df(
        spark,
        [(user, recipe, 4.0) for user in range(2) for recipe in range(50)],
        RATINGS_SCHEMA,
    )
    assert find_dominant_user(build_rating_vectors(ratings_df, centred=False)) is None


@pytest.mark.parametrize(
    "name",
    [
        "rating_profile_evaluation_job",
        "lsh_evaluation_job",
        "similar_recipes",
        "similarity_components",
        "recommend_from_neighbour_lists",
        "nearest_two_prediction_job",
        "stream_prediction_monitor",
    ],
)
def test_results_match_all_pairs_reference(spark, data_dir, name):
    expected = connect_duckdb(data_dir).sql(load_expected_sql(name)).fetchall()
    assert_same_rows(
        collect_tuples(get_all_queries()[name](spark, data_dir)),
        expected,
        tolerance=1e-7,
    )


def test_centrality_matches_dense_pagerank(spark, data_dir):
    assert_same_rows(
        collect_tuples(recipe_centrality(spark, data_dir)),
        dense_pagerank(load_current_ratings(data_dir)),
        tolerance=1e-7,
    )
