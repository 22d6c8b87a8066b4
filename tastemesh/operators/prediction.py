"""Predict ratings as similarity-weighted means of the user's own ratings.

Prediction has two stages. The first builds *evidence*: rows of ``user_id``, ``recipe_id`` (to predict),
``neighbour_id`` (rated by the user), their ``similarity`` and the user's ``rating`` of the
neighbour. The second optionally filters the evidence, then aggregates it into weighted means.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack, try_divide, when

from tastemesh.functions.numeric import absolute_error, is_positive, snap_to_zero
from tastemesh.operators.joins import join_in_tiles, cross_join_catalogue
from tastemesh.operators.ordering import order_by_score_desc, top_k_per_group
from tastemesh.operators.ratings import (
    RATING_KEYS,
    filter_ratings_by_users,
    with_recipe_columns,
)
from tastemesh.operators.similarity import (
    Matcher,
    common_raters,
    compute_partial_links,
    drop_zero_entries,
    score_co_ratings,
    drop_zero_vectors,
)
from tastemesh.storage.scratch import materialise


def as_neighbour_ratings(ratings: DataFrame) -> DataFrame:
    """Rename ``recipe_id`` to ``neighbour_id``."""
    return ratings.withColumnRenamed("recipe_id", "neighbour_id")


def build_evidence_from_links(ratings: DataFrame, links: DataFrame) -> DataFrame:
    """Build evidence by joining similarity links to the ratings of their neighbours. Suits few users and many links."""
    neighbour_ratings = as_neighbour_ratings(ratings.select(*RATING_KEYS, "rating"))
    return join_in_tiles(
        links, neighbour_ratings, ["neighbour_id"], ["recipe_id"], ["user_id"]
    )


def filter_unrated(df: DataFrame, ratings: DataFrame) -> DataFrame:
    return df.join(ratings.select(*RATING_KEYS), RATING_KEYS, "left_anti")


def build_unrated_evidence(
    vectors: DataFrame,
    users: DataFrame,
    *,
    positive_only: bool = True,
    damping: float = 0.0,
    match: Matcher = common_raters,
) -> DataFrame:
    """Build evidence for the recipes that the target ``users`` have not rated.

    Similarities are computed only to the recipes those users have rated, but use all users' ratings.
    """
    target_ratings = filter_ratings_by_users(vectors, users)
    if positive_only:
        vectors = drop_zero_entries(vectors)
    # A user's own entry only links a recipe to other recipes they have rated. If no other target user
    # rated that recipe, drop the entry to avoid self-joining the ratings of a very active user.
    target_raters = target_ratings.groupBy("recipe_id").agg(
        when(count("*") == 1, F.max("user_id")).alias("only_asker")
    )
    neighbour_entries = with_recipe_columns(vectors, target_raters).filter(
        ~col("user_id").eqNullSafe(col("only_asker"))
    )
    links = compute_partial_links(
        vectors, neighbour_entries.drop("only_asker"), damping, match
    )
    return filter_unrated(
        build_evidence_from_links(
            target_ratings,
            links.filter(is_positive("similarity")) if positive_only else links,
        ),
        target_ratings,
    )


def build_mutual_evidence(scored_co_ratings: DataFrame) -> DataFrame:
    """Build evidence in both directions for each co-rating with positive similarity, with the known rating as ``truth``."""
    columns = ("recipe_id", "truth", "neighbour_id", "rating")
    columns_a = ("recipe_a", "rating_a")
    columns_b = ("recipe_b", "rating_b")
    both_directions = stack(
        lit(2), *columns_a, *columns_b, *columns_b, *columns_a
    ).alias(*columns)
    return scored_co_ratings.filter(is_positive("similarity")).select(
        "user_id", both_directions, "similarity"
    )


def build_rated_evidence(
    vectors: DataFrame, match: Matcher = common_raters
) -> DataFrame:
    """Build evidence for every known rating from the same user's other recipes with positive similarity."""
    return build_mutual_evidence(
        score_co_ratings(drop_zero_vectors(vectors), match=match)
    )


def select_top_neighbours(evidence: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most similar neighbours for each prediction, with their rank in ``place``."""
    return top_k_per_group(
        evidence, RATING_KEYS, order_by_score_desc("similarity", "neighbour_id"), k
    )


def weighted_mean(weight: Column) -> Column:
    """Return an aggregate expression for the weighted mean of ``rating``, or null if the weights sum to zero.

    If all ratings are equal, the result is exactly that rating, so rounding error cannot push it outside the rating scale.
    """
    weight_sum = F.sum(weight)
    max_rating = F.max("rating")
    mean = when(F.min("rating") == max_rating, max_rating).otherwise(
        try_divide(F.sum(weight * col("rating")), weight_sum)
    )
    return when(snap_to_zero(weight_sum) != 0, snap_to_zero(mean))


def predict(evidence: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate evidence into ``n_neighbours``, a ``prediction`` and any ``extra_aggs`` per user and recipe.

    If the evidence has a column ``n``, each row represents that many neighbours.
    """
    n_neighbours = F.sum("n") if "n" in evidence.columns else count("*")
    return evidence.groupBy(*RATING_KEYS).agg(
        n_neighbours.alias("n_neighbours"),
        weighted_mean(col("similarity")).alias("prediction"),
        *extra_aggs,
    )


def with_absolute_error(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("abs_error", absolute_error("prediction", "truth"))


def predict_known_ratings(evidence: DataFrame) -> DataFrame:
    """Run ``predict`` on evidence that has a ``truth`` column and add each prediction's ``abs_error``."""
    return with_absolute_error(predict(evidence, F.max("truth").alias("truth")))


def get_unrated_cells(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Pair each of ``users`` with every recipe in ``ratings`` that they have not rated."""
    all_pairs = cross_join_catalogue(
        users.select("user_id").distinct(),
        ratings.select("recipe_id").distinct(),
        "recipe_id",
    )
    return filter_unrated(
        all_pairs,
        filter_ratings_by_users(ratings.select(*RATING_KEYS), users).distinct(),
    )


def predict_from_fixed_neighbours(
    ratings: DataFrame, users: DataFrame, links: DataFrame
) -> DataFrame:
    """Predict ratings for all unrated recipes from neighbours selected independently of the user.

    A neighbour that the user has not rated counts as a rating of 0, so most predictions are 0.
    """
    links = materialise(links)
    similarity_sums = links.groupBy("recipe_id").agg(
        snap_to_zero(F.sum("similarity")).alias("divisor")
    )
    weighted_links = materialise(
        links.join(similarity_sums.filter(col("divisor") != 0), "recipe_id")
    )
    predictions = build_evidence_from_links(
        filter_ratings_by_users(ratings, users), weighted_links
    ).groupBy(*RATING_KEYS)
    predictions = predictions.agg(
        snap_to_zero(F.sum(col("similarity") * col("rating")) / F.max("divisor")).alias(
            "prediction"
        )
    )
    return (
        get_unrated_cells(ratings, users)
        .join(predictions, RATING_KEYS, "left")
        .fillna({"prediction": 0.0})
    )
