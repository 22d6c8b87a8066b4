"""Results on large tables are exact without materialising each user's recipe pairs as rows."""

import numpy as np
import pytest

from tastemesh import settings
from tastemesh.operators import similarity
from tastemesh.operators.cell_model import predict_cells
from tastemesh.operators.lsh_tuning import compare_with_signatures
from tastemesh.operators.profiles import predict_by_hybrid
from tastemesh.operators.ratings import RATING_KEYS, build_rating_vectors
from tastemesh.operators.symmetric_matrix import SymmetricMatrix
from tastemesh.plans.index import get_all_queries
from tastemesh.storage import clustered
from tastemesh.storage.scratch import materialise
from tastemesh.streaming.monitors import PredictionMonitor
from tests.brute_force import ReferenceModel, top_n_by_score, cosine
from tests.support import (
    RATINGS_SCHEMA,
    DenseMatrix,
    assert_same_rows,
    create_df,
    make_skewed_ratings,
    collect_tuples,
)

N_RECIPES = 60

# Recipes 0 and 1 are hot keys: they have more raters than fit in one task.
RATING_ROWS = [row for row in make_skewed_ratings(7, 120, N_RECIPES, 6) if row[1] != 1]
RATING_ROWS += [
    (user, 1, max(rating, user % 3.0))
    for user, recipe, rating in RATING_ROWS
    if recipe == 0 and user < 90
]
REFERENCE_MODEL = ReferenceModel(RATING_ROWS)
USER_RECIPE_PAIRS = [
    (user, recipe)
    for user in range(0, 125, 2)
    for recipe in (0, 1, 2 + user % 7, 9 + user // 2)
]


@pytest.fixture
def vectors(spark, as_if_large, monkeypatch):
    """Yield mean-centred vectors, then assert that any pairwise joins were limited to the two hot recipes."""
    left_dfs = []
    join_in_tiles = similarity.join_in_tiles
    monkeypatch.setattr(
        similarity,
        "join_in_tiles",
        lambda *args: left_dfs.append(args[0]) or join_in_tiles(*args),
    )
    with settings.configured(
        spark, {settings.ROWS_PER_TASK_KEY: 40, settings.TILE_ROWS_KEY: 40}
    ):
        yield build_rating_vectors(
            create_df(spark, RATING_ROWS, RATINGS_SCHEMA), centred=True
        )
        assert all(df.filter("recipe_a > 1").isEmpty() for df in left_dfs)


def predictions(model, user_recipe_pairs):
    rows = [
        (user, recipe, model.predict(user, recipe))
        for user, recipe, *_ in user_recipe_pairs
    ]
    return [row for row in rows if row[2] is not None]


def test_similarity_matrix_vector_product_avoids_join(spark, vectors):
    values = np.random.default_rng(0).uniform(1, 2, N_RECIPES - 5)
    vector_df = create_df(
        spark, enumerate(values.tolist()), "node BIGINT, value DOUBLE"
    )
    pairs_df = materialise(
        similarity.compute_positive_pairs(vectors).withColumnRenamed(
            "similarity", "weight"
        )
    )
    product_df = SymmetricMatrix(pairs_df, vector_df).times(vector_df)
    cosines = DenseMatrix(RATING_ROWS).cosines(centred=True)[
        : len(values), : len(values)
    ]
    assert_same_rows(
        collect_tuples(product_df),
        list(enumerate(np.where(cosines > 1e-9, cosines, 0) @ values)),
    )
    assert "Join" not in product_df._jdf.queryExecution().sparkPlan().toString()


def rank_top_n(scores_by_key, n):
    return [
        (key, rank, *entry)
        for key, scores in scores_by_key.items()
        for rank, entry in enumerate(top_n_by_score(scores, n), 1)
    ]


def weighted_rating_sum(neighbours, user_ratings):
    return sum(weight * user_ratings[recipe] for recipe, weight in neighbours)


def test_predict_cells_handles_rated_unrated_and_unknown_pairs(spark, vectors):
    pairs_df = create_df(
        spark,
        [*USER_RECIPE_PAIRS, *USER_RECIPE_PAIRS[:9], (None, 1), (1, None)],
        "user_id BIGINT, recipe_id BIGINT",
    )
    assert_same_rows(
        collect_tuples(predict_cells(vectors, pairs_df)),
        predictions(REFERENCE_MODEL, USER_RECIPE_PAIRS),
    )


def test_monitor_scores_batch_exceeding_pushdown_key_limit(
    spark, vectors, monkeypatch, tmp_path
):
    monkeypatch.setattr(clustered, "MAX_PUSHED_KEYS", 2)
    monitor = PredictionMonitor(spark, str(tmp_path), vectors)
    changes = [(*pair, 3.0) for pair in USER_RECIPE_PAIRS]
    batch_df = create_df(
        spark, changes, "user_id BIGINT, recipe_id BIGINT, truth DOUBLE"
    )
    monitor.apply(batch_df.selectExpr("100 * user_id + recipe_id AS change_id", "*"), 0)
    assert_same_rows(
        collect_tuples(monitor.current(), *RATING_KEYS, "prediction"),
        [(*pair, REFERENCE_MODEL.predict(*pair)) for pair in USER_RECIPE_PAIRS],
    )


def test_hybrid_predictions_match_reference_model(spark, vectors):
    nutrition = np.random.default_rng(0).uniform(0, 90, (N_RECIPES, 7))
    model = ReferenceModel(
        RATING_ROWS,
        extra=((nutrition - nutrition.mean(0)) / nutrition.std(0)).__getitem__,
    )
    recipes_df = create_df(
        spark,
        enumerate(nutrition.tolist()),
        "recipe_id BIGINT, nutrition ARRAY<DOUBLE>",
    )
    assert_same_rows(
        collect_tuples(
            predict_by_hybrid(vectors, recipes_df), *RATING_KEYS, "prediction"
        ),
        predictions(model, RATING_ROWS),
    )


def test_cosine_variants_return_one_row_per_co_rated_pair(vectors):
    damped_model = ReferenceModel(RATING_ROWS, damping=1e-6)
    expected = [
        (*pair, REFERENCE_MODEL.similarity(*pair), damped_model.similarity(*pair))
        for pair in REFERENCE_MODEL.co_rated()
    ]
    assert_same_rows(
        collect_tuples(similarity.compute_cosine_variants(vectors).drop("rescaled")),
        expected,
    )


def test_exact_and_signature_cosines_match_reference_model(vectors):
    signatures = REFERENCE_MODEL.signatures()
    expected = [
        (a, b, REFERENCE_MODEL.similarity(a, b), cosine(signatures[a], signatures[b]))
        for a, b in REFERENCE_MODEL.co_rated()
    ]
    assert_same_rows(
        collect_tuples(
            compare_with_signatures(vectors, 20).drop("abs_error", "estimate")
        ),
        expected,
    )


@pytest.mark.parametrize(
    "name",
    [
        "recommend_from_neighbour_lists",
        "rating_profile_evaluation_job",
        "learned_recommendations",
    ],
)
def test_query_results_match_without_ratings_self_join(
    spark, odd_dir, monkeypatch, name
):
    expected = collect_tuples(get_all_queries()[name](spark, odd_dir))
    monkeypatch.setattr(
        similarity,
        "co_ratings",
        lambda *_: pytest.fail("ratings were joined into pairs"),
    )
    with settings.configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_same_rows(
            collect_tuples(get_all_queries()[name](spark, odd_dir)), expected
        )
