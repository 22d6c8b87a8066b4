"""Build per-user top-N recipe recommendations from predictions."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, min_by

from tastemesh.functions.arrays import weighted_means
from tastemesh.functions.numeric import ranking_key, snap_to_zero
from tastemesh.operators.joins import join_in_tiles, skew_aware_join
from tastemesh.operators.listed import top_n_from_neighbour_lists
from tastemesh.operators.ordering import (
    order_by_score_desc,
    explode_range,
    top_k_per_group,
    with_global_row_number,
)
from tastemesh.operators.prediction import (
    as_neighbour_ratings,
    filter_unrated,
    predict,
    select_top_neighbours,
)
from tastemesh.operators.ratings import RATING_KEYS
from tastemesh.storage.scratch import materialise

# Recommendations per user, neighbours averaged in a k-nearest-neighbour prediction, and neighbours stored per recipe.
N_RECOMMENDATIONS = 5
N_NEAREST_NEIGHBOURS = 2
N_STORED_NEIGHBOURS = 20


def recommend_top_n(
    predictions: DataFrame, n: int = N_RECOMMENDATIONS, score: str = "prediction"
) -> DataFrame:
    """Return each user's ``n`` highest-scoring recipes, with their rank in ``place``."""
    top_n = top_k_per_group(
        predictions, ["user_id"], order_by_score_desc(score, "recipe_id"), n
    )
    return top_n.select("user_id", "place", "recipe_id", score)


def select_bottom_n(predictions: DataFrame, n: int = N_RECOMMENDATIONS) -> DataFrame:
    """Return each user's ``n`` lowest predictions, with the lowest in ``place`` 1."""
    bottom_n = top_k_per_group(
        predictions, ["user_id"], [ranking_key("prediction"), "recipe_id"], n
    )
    return bottom_n.select("user_id", "place", "recipe_id", "prediction")


def recommend_and_explain(
    evidence: DataFrame, n: int = N_RECOMMENDATIONS, k: int = N_NEAREST_NEIGHBOURS
) -> DataFrame:
    """Recommend using only the ``k`` nearest rated recipes, and report the nearest one in ``because_of``."""
    predictions = predict(
        select_top_neighbours(evidence, k),
        min_by("neighbour_id", "place").alias("because_of"),
    )
    top_n = top_k_per_group(
        predictions, ["user_id"], order_by_score_desc("prediction", "recipe_id"), n
    )
    return top_n.select("user_id", "place", "recipe_id", "prediction", "because_of")


def build_neighbour_list_evidence(
    ratings: DataFrame, neighbour_lists: DataFrame
) -> DataFrame:
    """Build evidence for every recipe in a rated recipe's neighbour list. Suited to many users and short lists."""
    neighbour_ratings = as_neighbour_ratings(ratings.select(*RATING_KEYS, "rating"))
    inverted_lists = neighbour_lists.withColumns(
        {"neighbour_id": col("recipe_id"), "recipe_id": col("neighbour_id")}
    )
    return join_in_tiles(
        neighbour_ratings, inverted_lists, ["neighbour_id"], ["user_id"], ["recipe_id"]
    )


def recommend_by_mean(
    ratings: DataFrame, neighbour_lists: DataFrame, n: int = N_RECOMMENDATIONS
) -> DataFrame:
    """Recommend recipes from the neighbour lists, ranked by predicted rating."""

    def recommend_by_join(ratings_subset: DataFrame) -> DataFrame:
        return recommend_top_n(
            filter_unrated(
                predict(build_neighbour_list_evidence(ratings_subset, neighbour_lists)),
                ratings_subset,
            ),
            n,
        )

    top_n = top_n_from_neighbour_lists(
        ratings, neighbour_lists, n, "prediction", weighted_means, recommend_by_join
    )
    return top_n.withColumn("prediction", snap_to_zero("prediction"))


def recommend_by_votes(
    ratings: DataFrame, neighbour_lists: DataFrame, n: int = N_RECOMMENDATIONS
) -> DataFrame:
    """Recommend neighbours ranked by the sum of similarity times rating, which favours recipes that are in many lists."""

    def sum_votes(
        starts: np.ndarray, similarities: np.ndarray, rating_values: np.ndarray
    ) -> np.ndarray:
        return np.add.reduceat(similarities * rating_values, starts)

    def recommend_by_join(ratings_subset: DataFrame) -> DataFrame:
        votes = build_neighbour_list_evidence(ratings_subset, neighbour_lists).groupBy(
            *RATING_KEYS
        )
        votes = votes.agg(F.sum(col("similarity") * col("rating")).alias("score"))
        return recommend_top_n(filter_unrated(votes, ratings_subset), n, "score")

    return top_n_from_neighbour_lists(
        ratings, neighbour_lists, n, "score", sum_votes, recommend_by_join
    )


def fill_with_popular(
    recommendations: DataFrame,
    users: DataFrame,
    ratings: DataFrame,
    n: int = N_RECOMMENDATIONS,
) -> DataFrame:
    """Pad each user's list to ``n`` recipes with the most-rated ones they have not rated or been recommended.

    Added rows have nulls in the score columns of ``recommendations``. For a user with ``m`` rated or
    recommended recipes, the ``m + n`` most-rated recipes always suffice, so only those are candidates.
    """
    recommendations = materialise(recommendations)
    list_lengths = recommendations.groupBy("user_id").agg(
        F.max("place").alias("filled")
    )
    users_to_fill = (
        users.select("user_id")
        .distinct()
        .join(list_lengths, "user_id", "left")
        .fillna({"filled": 0})
    )
    users_to_fill = materialise(users_to_fill.filter(col("filled") < n))
    if users_to_fill.isEmpty():
        return recommendations

    excluded = ratings.select(*RATING_KEYS).union(recommendations.select(*RATING_KEYS))
    excluded = materialise(
        skew_aware_join(
            excluded, users_to_fill, ["user_id"], ["recipe_id"], "left_semi"
        )
    )
    search_depths = users_to_fill.join(
        excluded.groupBy("user_id").count(), "user_id", "left"
    )
    search_depths = search_depths.select(
        "user_id", "filled", (coalesce("count", lit(0)) + n).alias("depth")
    )
    popularity_ranks = with_global_row_number(
        ratings.groupBy("recipe_id").count(), [desc("count"), "recipe_id"], "rank"
    )
    candidates = skew_aware_join(
        materialise(explode_range(search_depths, "depth", "rank")),
        popularity_ranks,
        ["rank"],
        ["user_id"],
    )
    fallbacks = top_k_per_group(
        filter_unrated(candidates, excluded), ["user_id"], ["rank"], n
    )
    fallbacks = fallbacks.select(
        *RATING_KEYS, (col("place") + col("filled")).alias("place")
    ).filter(col("place") <= n)
    return recommendations.unionByName(fallbacks, allowMissingColumns=True)
