"""Build the rating matrix from the rating log and compute its summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    max_by,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tastemesh.functions.numeric import is_finite, pair_count, snap_to_zero, sum_or_zero
from tastemesh.operators.joins import skew_aware_join
from tastemesh.operators.ordering import build_dense_index
from tastemesh.storage.scratch import materialise, materialise_large

RATING_KEYS = ["user_id", "recipe_id"]


def has_both_ids() -> Column:
    return col("user_id").isNotNull() & col("recipe_id").isNotNull()


def is_valid_rating() -> Column:
    """Return a predicate matching rows with both ids and a finite, non-negative rating."""
    return has_both_ids() & (col("rating") >= 0) & is_finite("rating")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], sequence_column: str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``sequence_column``.

    Uses an aggregate instead of a window, so each task reduces a key's versions to one row before the shuffle.
    """
    value_columns = [
        name for name in df.columns if name not in (*keys, sequence_column)
    ]
    latest = df.groupBy(*keys).agg(
        F.max(sequence_column).alias(sequence_column),
        *(max_by(name, sequence_column).alias(name) for name in value_columns)
    )
    return latest.select(*df.columns)


def get_latest_ratings(rating_log: DataFrame) -> DataFrame:
    """Return the latest valid rating for each user and recipe, with its ``rating_id``."""
    return get_latest_records(
        rating_log.filter(is_valid_rating()).select(
            *RATING_KEYS, "rating_id", "rating"
        ),
        RATING_KEYS,
        "rating_id",
    )


def get_latest_ratings_with_versions(rating_log: DataFrame) -> DataFrame:
    """Like ``get_latest_ratings``, but add ``n_versions``, the number of distinct versions of each rating."""
    versions = (
        rating_log.filter(is_valid_rating())
        .select(*RATING_KEYS, "rating_id", "rating")
        .distinct()
    )
    return versions.groupBy(*RATING_KEYS).agg(
        F.max("rating_id").alias("rating_id"),
        max_by("rating", "rating_id").alias("rating"),
        count("*").alias("n_versions"),
    )


def with_recipe_columns(
    ratings: DataFrame, per_recipe: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a table with one row per recipe to the ratings."""
    return skew_aware_join(ratings, per_recipe, ["recipe_id"], ["user_id"], how)


def with_user_columns(
    ratings: DataFrame, per_user: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a table with one row per user to the ratings."""
    return skew_aware_join(ratings, per_user, ["user_id"], ["recipe_id"], how)


def filter_ratings_by_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return the ratings given by ``users``."""
    return materialise_large(
        with_user_columns(ratings, users.select("user_id").distinct(), "left_semi")
    )


def filter_to_recipes_rated_by(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return all ratings of the recipes rated by any of ``users``."""
    recipes = filter_ratings_by_users(ratings, users).select("recipe_id").distinct()
    return materialise(with_recipe_columns(ratings, recipes, "left_semi"))


def compute_recipe_statistics(ratings: DataFrame) -> DataFrame:
    """Compute each recipe's rating count, sum and mean, and the squared norms of its raw and centred ratings."""
    rating = col("rating")
    # Constant ratings must centre to exactly 0; otherwise rounding error would produce a spurious non-zero vector.
    is_constant = F.min(rating) == F.max(rating)
    return ratings.groupBy("recipe_id").agg(
        count("*").alias("n_ratings"),
        F.sum(rating).alias("rating_sum"),
        when(is_constant, F.min(rating)).otherwise(avg(rating)).alias("mean_rating"),
        F.sum(rating * rating).alias("squared_norm"),
        when(is_constant, 0.0)
        .otherwise(var_pop(rating) * count("*"))
        .alias("centred_squared_norm"),
    )


def centre_ratings(ratings: DataFrame, row_id: str = "user_id") -> DataFrame:
    """Add ``centred_rating``, the rating minus its recipe's mean. ``row_id`` identifies a row within a recipe."""
    ratings = materialise_large(ratings)
    means = materialise_large(
        compute_recipe_statistics(ratings).select("recipe_id", "mean_rating")
    )
    joined = skew_aware_join(ratings, means, ["recipe_id"], [row_id])
    return joined.select(
        *ratings.columns,
        snap_to_zero(col("rating") - col("mean_rating")).alias("centred_rating")
    )


def build_rating_vectors(ratings: DataFrame, *, centred: bool) -> DataFrame:
    """Build and materialise sparse recipe vectors, indexed by user, for the similarity operators.

    Each row gets a ``value`` (the rating, minus the recipe's mean if ``centred``) and its
    recipe's ``norm`` and ``n_ratings``. Adding these here avoids joining them to the much
    larger table of pairs later.
    """
    ratings = materialise_large(ratings.select(*RATING_KEYS, "rating"))
    recipe_stats = compute_recipe_statistics(ratings).select(
        "recipe_id",
        "n_ratings",
        (col("mean_rating") if centred else lit(0.0)).alias("origin"),
        sqrt("centred_squared_norm" if centred else "squared_norm").alias("norm"),
    )
    joined = skew_aware_join(
        ratings,
        materialise_large(recipe_stats),
        ["recipe_id"],
        ["user_id"],
        n_facts="n_ratings",
    )
    value = col("rating") - col("origin")
    return materialise(
        joined.select(*RATING_KEYS, "rating", value.alias("value"), "norm", "n_ratings")
    )


def count_rated_recipes(ratings: DataFrame) -> Column:
    """Return the number of rated recipes as a scalar subquery."""
    return ratings.agg(count_distinct("recipe_id")).scalar()


def compute_user_statistics(ratings: DataFrame) -> DataFrame:
    """Compute each user's rated and unrated recipe counts, and the mean and population variance of their ratings."""
    user_stats = ratings.groupBy("user_id").agg(
        count("*").alias("n_rated"),
        avg("rating").alias("mean_rating"),
        snap_to_zero(var_pop("rating")).alias("rating_variance"),
    )
    n_unrated = count_rated_recipes(ratings) - col("n_rated")
    return user_stats.select(
        "user_id",
        "n_rated",
        n_unrated.alias("n_unrated"),
        "mean_rating",
        "rating_variance",
    )


def compute_matrix_statistics(ratings: DataFrame) -> DataFrame:
    """Return one row with the matrix size and density, and the pair counts that drive the cost of exact similarity."""
    totals = (
        ratings.groupBy("user_id")
        .count()
        .agg(
            sum_or_zero("count").alias("n_ratings"),
            count("*").alias("n_users"),
            sum_or_zero(pair_count("count")).alias("n_co_ratings"),
        )
    )
    return totals.withColumn("n_recipes", count_rated_recipes(ratings)).select(
        "n_ratings",
        "n_users",
        "n_recipes",
        try_divide("n_ratings", col("n_users").cast("double") * col("n_recipes")).alias(
            "density"
        ),
        pair_count("n_recipes").alias("n_all_pairs"),
        "n_co_ratings",
    )


def get_most_active_users(ratings: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` users with the most ratings, with each one's count and share of co-rated recipe pairs."""
    user_counts = ratings.groupBy("user_id").agg(count("*").alias("n_rated"))
    user_counts = user_counts.withColumn("n_co_ratings", pair_count("n_rated"))
    share = try_divide("n_co_ratings", user_counts.agg(F.sum("n_co_ratings")).scalar())
    return (
        user_counts.orderBy(desc("n_rated"), "user_id")
        .limit(n)
        .withColumn("share", share)
    )


def with_dense_indexes(ratings: DataFrame) -> DataFrame:
    """Add ``user_index`` and ``item_id``, contiguous zero-based indexes of users and recipes in id order."""
    ratings = materialise_large(ratings)
    user_indexed = materialise_large(
        with_user_columns(
            ratings, build_dense_index(ratings, ["user_id"], "user_index")
        )
    )
    return with_recipe_columns(
        user_indexed, build_dense_index(ratings, ["recipe_id"], "item_id")
    )


def hold_out_latest(
    ratings: DataFrame, min_ratings: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split into training and holdout sets, holding out the latest rating of each user with at least ``min_ratings``.

    Large tables are joined by user. This co-locates each user's training ratings, so they compress
    better when stored and later per-user counts reduce to one row before the shuffle.
    """
    ratings = materialise(ratings)
    latest = ratings.groupBy("user_id").agg(
        max_by("recipe_id", "rating_id").alias("recipe_id"),
        max_by("rating", "rating_id").alias("rating"),
        count("*").alias("n_rated"),
    )
    held_out = materialise_large(latest.filter(col("n_rated") >= min_ratings))
    held_out_keys = held_out.select(
        "user_id", col("recipe_id").alias("held_id"), "n_rated"
    )
    joined = skew_aware_join(
        ratings.select(*RATING_KEYS, "rating"),
        held_out_keys,
        ["user_id"],
        ["recipe_id"],
        "left",
        n_facts="n_rated",
    )
    is_held_out = coalesce(col("recipe_id") == col("held_id"), lit(False))
    return joined.filter(~is_held_out).select(*RATING_KEYS, "rating"), held_out.drop(
        "n_rated"
    )
