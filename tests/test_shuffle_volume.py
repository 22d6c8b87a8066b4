"""On large tables, ratings, neighbour lists and evidence are packed into a few compressed rows, and results stay exact."""

import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tastemesh import settings
from tastemesh.operators import similarity
from tastemesh.operators.profiles import predict_by_profile
from tastemesh.operators.ratings import hold_out_latest
from tastemesh.operators.recommendation import recommend_by_mean
from tests.brute_force import ReferenceModel, top_n_by_score, weighted_mean_rating
from tests.support import (
    RATINGS_SCHEMA,
    assert_same_rows,
    create_df,
    make_skewed_ratings,
    collect_tuples,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}

# Recipe 0 is a hot key rated by nearly every user. No user has rated more than seven recipes.
RATING_ROWS = [row for row in make_skewed_ratings(3, 300, 150, 6) if row[0] != 0]
REFERENCE_MODEL = ReferenceModel(RATING_ROWS)


def get_shuffle_row_counts(executed_df):
    """Return the number of rows written by each shuffle of an already collected DataFrame, last shuffle first."""

    def walk_plan(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    return list(walk_plan(executed_df._jdf.queryExecution().executedPlan()))


@pytest.mark.parametrize("owners", [REFERENCE_MODEL.recipes, [7], []])
def test_user_blocks_share_compressed_neighbour_lists(spark, owners):
    neighbour_lists = {
        recipe: (
            REFERENCE_MODEL.nearest(recipe, REFERENCE_MODEL.recipes, 4)
            if recipe in owners
            else []
        )
        for recipe in REFERENCE_MODEL.recipes
    }
    links = create_df(
        spark,
        [
            (recipe, *link)
            for recipe, neighbours in neighbour_lists.items()
            for link in neighbours
        ],
        similarity.LINKS_SCHEMA,
    )
    expected = []
    for user, user_ratings in REFERENCE_MODEL.baskets.items():
        scores = {
            recipe: weighted_mean_rating(evidence, user_ratings)
            for recipe, evidence in REFERENCE_MODEL.listing(
                user, neighbour_lists
            ).items()
        }
        expected += [
            (user, rank, *entry)
            for rank, entry in enumerate(top_n_by_score(scores, 3), 1)
        ]
    with settings.configured(
        spark, NO_BROADCAST_CONF | {settings.ROWS_PER_TASK_KEY: 30}
    ):
        result_df = recommend_by_mean(
            create_df(spark, RATING_ROWS, RATINGS_SCHEMA), links, 3
        )
        assert_same_rows(collect_tuples(result_df), expected)
    assert sum(get_shuffle_row_counts(result_df)) < len(RATING_ROWS) / 4


@pytest.mark.parametrize("heavy_above", [100, 6])
def test_profiles_are_compared_within_user_blocks(spark, heavy_above):
    rng = random.Random(1)
    feature_values = [None, -3.0, 0.0, 0.0, 0.001, 1.0, 2.5, 9.0, 40.0, 300.0]
    rows = [
        (*row, rng.choice(feature_values), rng.choice(feature_values))
        for row in RATING_ROWS + RATING_ROWS[:40]
    ]
    ratings = create_df(spark, rows, f"{RATINGS_SCHEMA}, fat DOUBLE, salt DOUBLE")
    features = [col("fat"), col("salt")]
    expected = collect_tuples(predict_by_profile(ratings, features))
    with settings.configured(
        spark, NO_BROADCAST_CONF | {settings.DOMINANT_RATINGS_KEY: heavy_above}
    ):
        result_df = predict_by_profile(ratings, features)
        assert_same_rows(collect_tuples(result_df), expected)
    assert get_shuffle_row_counts(result_df)[0] < len(RATING_ROWS) / 10


def get_non_null_predictions(rows):
    model = ReferenceModel(rows)
    predictions = [
        (user, recipe, model.predict(user, recipe), rating)
        for user, recipe, rating in rows
    ]
    return [row for row in predictions if row[2] is not None]


def assert_predictions_match(actual_df, rows):
    predictions = [
        (row.user_id, row.recipe_id, row.prediction, row.truth)
        for row in actual_df.collect()
    ]
    assert_same_rows(predictions, get_non_null_predictions(rows))


def test_training_ratings_are_partitioned_by_user(spark):
    rating_log = create_df(
        spark,
        [(*row, rating_id) for rating_id, row in enumerate(RATING_ROWS)],
        f"{RATINGS_SCHEMA}, rating_id BIGINT",
    )
    latest_rows = list(
        {
            row[0]: row
            for row in RATING_ROWS
            if len(REFERENCE_MODEL.baskets[row[0]]) >= 5
        }.values()
    )
    with settings.configured(
        spark,
        NO_BROADCAST_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        training, held_out = hold_out_latest(rating_log)
        assert_same_rows(collect_tuples(held_out), latest_rows)
        assert_same_rows(
            collect_tuples(training),
            [row for row in RATING_ROWS if row not in latest_rows],
        )
        assert len(
            set(collect_tuples(training, "user_id", spark_partition_id()))
        ) == len(REFERENCE_MODEL.users)
