"""Queries match plain Python reference implementations on the edge-case tables."""

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import combinations
from math import comb

import numpy as np
import pytest

from tastemesh.jobs.accuracy import evaluate_hashed_profiles
from tastemesh.plans.index import get_all_queries
from tastemesh.storage.scratch import temporary_tables
from tests import odd_tables
from tests.brute_force import (
    ReferenceModel,
    parse_valid_lines,
    top_n_by_score,
    cosine,
    compute_error_metrics,
    weighted_mean_rating,
    get_latest_ratings,
    count_shared_bands,
    compute_signature,
)
from tests.support import assert_same_rows, collect_tuples

TABLES = odd_tables.build_tables()
RATINGS = get_latest_ratings(TABLES["ratings"])
RAW_FILE_RATINGS = get_latest_ratings(
    (line[0], *rest)
    for line, *rest in parse_valid_lines(TABLES["interaction_lines"], 0, 1)
)
INDEXED_RATINGS = list(parse_valid_lines(TABLES["indexed_lines"], 0, 1, 5))
TARGET_USERS = {user for (user,) in TABLES["target_users"]}
NUTRITION = {
    row[0]: row[6]
    for row in TABLES["recipes"]
    if np.isfinite(np.array(row[6] or [], float)).sum() == 7
}
REFERENCE_SOLUTIONS = {}


def answer(function):
    REFERENCE_SOLUTIONS[function.__name__] = function
    return function


def standardise_nutrition():
    amounts = np.array(list(NUTRITION.values()))
    return dict(zip(NUTRITION, (amounts - amounts.mean(0)) / amounts.std(0)))


@answer
def hybrid_prediction():
    z_scores = standardise_nutrition()
    model = ReferenceModel(
        RATINGS, extra=lambda recipe: z_scores.get(recipe, np.zeros(7))
    )
    for user, recipe, actual in RATINGS:
        if (prediction := model.predict(user, recipe)) is not None:
            yield user, recipe, prediction, actual, compute_error_metrics(
                [(prediction, actual)]
            )[2]


@answer
def holdout_hit_rate():
    rating_counts = Counter(user for user, _, _ in RATINGS)
    held_out = {user: recipe for user, recipe, _ in RATINGS if rating_counts[user] >= 5}
    model = ReferenceModel(
        [row for row in RATINGS if held_out.get(row[0]) != row[1]], centred=False
    )
    neighbour_lists = {
        recipe: model.nearest(recipe, model.recipes, 20) for recipe in model.recipes
    }
    for top_n in (1, 5, 10):
        n_hits = 0
        for user, held_out_recipe in held_out.items():
            user_ratings = model.baskets[user]
            scores = {
                recipe: sum(
                    weight * user_ratings[rated_recipe]
                    for rated_recipe, weight in neighbours
                )
                for recipe, neighbours in model.listing(user, neighbour_lists).items()
            }
            n_hits += held_out_recipe in dict(top_n_by_score(scores, top_n))
        yield top_n, len(held_out), n_hits, n_hits / len(held_out)


@answer
def split_evaluation():
    splits = defaultdict(list)
    for line, user, _, item, rating in INDEXED_RATINGS:
        splits[line[3]].append((line[0], user, item, rating))
    model = ReferenceModel(get_latest_ratings(splits.pop("train")))
    for split, rows in splits.items():
        yield split, len(get_latest_ratings(rows)), *compute_error_metrics(
            (model.predict(user, item), actual)
            for user, item, actual in get_latest_ratings(rows)
        )


@answer
def neighbour_count_sweep():
    model = ReferenceModel(RATINGS)
    for k in (1, 2, 5, 10, 20):
        yield k, *compute_error_metrics(
            (model.predict(user, recipe, k), actual) for user, recipe, actual in RATINGS
        )


@answer
def lsh_band_tuning():
    model = ReferenceModel(RATINGS, centred=False)
    signatures = model.signatures()
    similar_pairs = {
        pair for pair in model.co_rated() if round(model.similarity(*pair), 9) >= 0.8
    }
    for n_bands in (1, 2, 4, 5, 10):
        candidates = {
            (a, b)
            for a, b in model.co_rated()
            if count_shared_bands(signatures[a], signatures[b], n_bands)
        }
        yield n_bands, len(candidates), len(similar_pairs), len(
            candidates & similar_pairs
        ), len(candidates & similar_pairs) / len(similar_pairs)


@answer
def lsh_candidate_counts():
    pairs = list(
        combinations(ReferenceModel(RATINGS, centred=False).signatures().values(), 2)
    )
    for n_bands in (1, 2, 3, 4, 5, 10):
        shared_band_counts = [count_shared_bands(a, b, n_bands) for a, b in pairs]
        yield n_bands, sum(shared_band_counts), sum(map(bool, shared_band_counts)), len(
            pairs
        )


@answer
def lsh_error_sweep():
    model = ReferenceModel(RATINGS)
    signatures = model.signatures()
    for n in (5, 10, 15, 20):
        predictions = [
            model.predict(
                *row[:2], allowed=lambda a, b: signatures[a][:n] == signatures[b][:n]
            )
            for row in RATINGS
        ]
        yield n, *compute_error_metrics(
            zip(predictions, (actual for *_, actual in RATINGS))
        )


@answer
def recommend_with_fallback():
    model = ReferenceModel(RATINGS)
    for user in TARGET_USERS:
        predictions = model.predict_unrated(user)
        fallback_recipes = [
            recipe
            for recipe, _ in top_n_by_score(model.popularity())
            if recipe not in {*predictions, *model.baskets[user]}
        ]
        recommendations = [
            (*entry, "predicted") for entry in top_n_by_score(predictions)
        ] + [(recipe, None, "popular") for recipe in fallback_recipes]
        yield from (
            (user, rank, *recommendation)
            for rank, recommendation in enumerate(recommendations[:5], 1)
        )


@answer
def recommend_with_reasons():
    model = ReferenceModel(RATINGS)
    for user in TARGET_USERS:
        for rank, (recipe, prediction) in enumerate(
            top_n_by_score(model.predict_unrated(user, k=2), 5), 1
        ):
            yield user, rank, recipe, prediction, model.nearest(
                recipe, model.baskets[user]
            )[0][0]


@answer
def recommend_top_k_job():
    model = ReferenceModel(RAW_FILE_RATINGS, damping=1e-6)
    for user in TARGET_USERS:
        yield from (
            (user, rank, *entry)
            for rank, entry in enumerate(
                top_n_by_score(model.predict_unrated(user, k=2), 5), 1
            )
        )


@answer
def export_similarities_job():
    model = ReferenceModel(RAW_FILE_RATINGS, damping=1e-6)
    return [(a, b, model.similarity(a, b)) for a, b in model.co_rated()]


@answer
def recommend_new_recipes():
    model = ReferenceModel(RATINGS)
    z_scores = standardise_nutrition()
    for user in TARGET_USERS:
        user_ratings, predictions = model.baskets[user], {}
        for recipe in z_scores.keys() - set(model.recipes):
            similarities = [
                (rated_recipe, cosine(z_scores[rated_recipe], z_scores[recipe]))
                for rated_recipe in user_ratings
                if rated_recipe in z_scores
            ]
            if neighbours := [entry for entry in similarities if entry[1] > 1e-9]:
                predictions[recipe] = weighted_mean_rating(neighbours, user_ratings)
        yield from (
            (user, rank, *entry)
            for rank, entry in enumerate(top_n_by_score(predictions, 5), 1)
        )


@answer
def user_favourite_ingredients():
    model = ReferenceModel(RATINGS)
    ingredients_by_recipe = defaultdict(set)
    for recipe, _, raw_ingredients in TABLES["recipe_ingredients"]:
        ingredients_by_recipe[recipe] |= set(
            (raw_ingredients or "")[1:-1].split(", ")
        ) - {""}
    for user_index, user in enumerate(model.users):
        centred_ratings = defaultdict(list)
        for recipe in model.baskets[user]:
            for ingredient in ingredients_by_recipe[recipe]:
                centred_ratings[ingredient].append(
                    float(model.vectors[recipe][user_index])
                )
        positive_scores = {
            ingredient: sum(values)
            for ingredient, values in centred_ratings.items()
            if sum(values) > 1e-9
        }
        yield from (
            (user, rank, name, score, len(centred_ratings[name]))
            for rank, (name, score) in enumerate(top_n_by_score(positive_scores, 5), 1)
        )


@answer
def split_statistics():
    training_pairs = {
        (user, item) for line, user, _, item, _ in INDEXED_RATINGS if line[3] == "train"
    }
    for split, n_lines in Counter(line[3] for line in TABLES["indexed_lines"]).items():
        pairs = [
            (user, item)
            for line, user, _, item, _ in INDEXED_RATINGS
            if line[3] == split
        ]
        users = {user for user, _ in pairs}
        items = {item for _, item in pairs}
        n_leaked = len(training_pairs & set(pairs)) if split != "train" else 0
        yield split, n_lines, len(pairs), len(users), len(items), len(
            items - {item for _, item in training_pairs}
        ), n_leaked


@answer
def index_conflicts():
    pair_counts = Counter((recipe, item) for _, _, recipe, item, _ in INDEXED_RATINGS)
    n_items = Counter(recipe for recipe, _ in pair_counts)
    n_recipes = Counter(item for _, item in pair_counts)
    return [
        (r, i, n, n_items[r], n_recipes[i])
        for (r, i), n in pair_counts.items()
        if n_items[r] + n_recipes[i] > 2
    ]


@answer
def target_prediction_error():
    model = ReferenceModel(RATINGS)
    for user in TARGET_USERS & set(model.users):
        user_ratings = model.baskets[user]
        yield user, len(user_ratings), *compute_error_metrics(
            (model.predict(user, recipe), actual)
            for recipe, actual in user_ratings.items()
        )


@answer
def pair_work_by_user():
    rating_counts = Counter(user for user, _, _ in RATINGS)
    return [
        (
            user,
            n,
            comb(n, 2),
            comb(n, 2) / sum(comb(m, 2) for m in rating_counts.values()),
        )
        for user, n in top_n_by_score(rating_counts, 20)
    ]


@answer
def popularity_bias_audit():
    for variant in ("uncentred", "centred"):
        model, recommendation_counts, counts_by_tier = (
            ReferenceModel(RATINGS, centred=variant == "centred"),
            Counter(),
            defaultdict(list),
        )
        neighbour_lists = {
            recipe: model.nearest(recipe, model.recipes, 20) for recipe in model.recipes
        }
        for user, user_ratings in model.baskets.items():
            predictions = {
                recipe: weighted_mean_rating(neighbours, user_ratings)
                for recipe, neighbours in model.listing(user, neighbour_lists).items()
            }
            recommendation_counts.update(
                recipe for recipe, _ in top_n_by_score(predictions, 5)
            )
        for recipe, n in model.popularity().items():
            counts_by_tier[2 ** (n.bit_length() - 1)].append(
                recommendation_counts[recipe]
            )
        for tier, counts in counts_by_tier.items():
            yield variant, tier, len(counts), sum(map(bool, counts)), sum(counts), sum(
                counts
            ) / recommendation_counts.total()


@answer
def rolling_backtest_job():
    rows_with_quarter = [
        (date(row[4].year, (row[4].month - 1) // 3 * 3 + 1, 1), row)
        for row in TABLES["ratings"]
        if row[4]
    ]
    for test_quarter in {quarter for quarter, _ in rows_with_quarter}:
        model = ReferenceModel(
            get_latest_ratings(
                row for quarter, row in rows_with_quarter if quarter < test_quarter
            )
        )
        test_rows = get_latest_ratings(
            row for quarter, row in rows_with_quarter if quarter == test_quarter
        )
        predictions = [
            (model.predict(user, recipe), user, actual)
            for user, recipe, actual in test_rows
        ]
        baseline_predictions = [
            (np.mean([*model.baskets[user].values()]), actual)
            for prediction, user, actual in predictions
            if prediction is not None
        ]
        metrics = compute_error_metrics(
            (prediction, actual) for prediction, _, actual in predictions
        )
        yield test_quarter, len(model.rows), len(
            test_rows
        ), *metrics, compute_error_metrics(baseline_predictions)[1]


@answer
def profile_lsh_job(n_bands=1):
    date_features = {
        row[0]: {"date": row[4].year * 1000 + row[4].month * 32 + row[4].day}
        for row in TABLES["recipes"]
        if row[4]
    }
    nutrition_features = {
        recipe: {f"nutrition{n}": x for n, x in enumerate(values, 1)}
        for recipe, values in NUTRITION.items()
    }
    for profile, features in {
        "date": date_features,
        "nutrition": nutrition_features,
    }.items():
        for user, user_ratings in ReferenceModel(RATINGS).baskets.items():
            vectors = {
                recipe: {user: rating} | features[recipe]
                for recipe, rating in user_ratings.items()
                if recipe in features
            }
            signatures, n_candidates, predictions = (
                {
                    recipe: compute_signature(vector.items())
                    for recipe, vector in vectors.items()
                },
                0,
                [],
            )
            for recipe, vector in vectors.items():
                candidates = [
                    other
                    for other in vectors
                    if other != recipe
                    and count_shared_bands(
                        signatures[recipe], signatures[other], n_bands
                    )
                ]
                weights = [
                    (other, cosine([*vector.values()], [*vectors[other].values()]))
                    for other in candidates
                ]
                predictions.append(
                    (
                        weighted_mean_rating(
                            [entry for entry in weights if entry[1] > 1e-9],
                            user_ratings,
                        ),
                        user_ratings[recipe],
                    )
                )
                n_candidates += len(candidates)
            if vectors:
                yield profile, user, len(
                    vectors
                ), n_candidates // 2, *compute_error_metrics(predictions)


@answer
def prepare_ingredients_job():
    vocabulary = [" salt", "Salt", "baker's yeast", "oil, olive", "salt", "épice"]
    ingredients_by_recipe = {
        60: ["salt", "baker's yeast", "oil, olive"],
        61: ["salt", " salt", "Salt", "épice"],
        62: ["salt"],
    }
    return [
        (recipe, vocabulary.index(name), name)
        for recipe, ingredients in ingredients_by_recipe.items()
        for name in ingredients
    ]


@pytest.fixture(scope="module")
def results(session, odd_dir):
    def run_query(name):
        with temporary_tables(session):
            return collect_tuples(get_all_queries()[name](session, odd_dir))

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in REFERENCE_SOLUTIONS}


@pytest.mark.parametrize("name", REFERENCE_SOLUTIONS)
def test_query_matches_reference_on_edge_cases(results, name):
    expected = list(REFERENCE_SOLUTIONS[name]())
    assert expected
    assert_same_rows(results[name].result(), expected)


def test_hashed_profiles_with_multiple_bands(spark, odd_dir):
    result_df = evaluate_hashed_profiles(
        spark, f"{odd_dir}/ratings.parquet", f"{odd_dir}/recipes.parquet", 20, 3
    ).rows
    assert_same_rows(collect_tuples(result_df), list(profile_lsh_job(n_bands=3)))
