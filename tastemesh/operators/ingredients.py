"""Ingredient vocabulary, rating statistics and per-user affinities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from tastemesh.functions.numeric import is_positive, sum_or_zero
from tastemesh.functions.text import split_bracketed_list
from tastemesh.operators.joins import join_in_tiles, skew_aware_join
from tastemesh.operators.ordering import order_by_score_desc, top_k_per_group
from tastemesh.operators.ratings import build_rating_vectors, compute_recipe_statistics
from tastemesh.storage.scratch import materialise, materialise_large


def build_vocabulary(ingredient_lists: DataFrame) -> DataFrame:
    """Return each distinct ``ingredient`` in ``ingredient_ids``, with the distinct count as ``vocabulary_size``."""
    exploded = ingredient_lists.select(
        explode(split_bracketed_list(col("ingredient_ids"))).alias("ingredient")
    )
    ingredients = materialise_large(exploded.distinct())
    return ingredients.withColumn(
        "vocabulary_size", ingredients.agg(count("*")).scalar()
    )


def build_ingredient_sets(ingredient_lists: DataFrame) -> DataFrame:
    """Materialise one row per ``recipe_id`` and ``ingredient``, deduplicated across all of a recipe's lists."""
    valid_lists = ingredient_lists.filter(col("recipe_id").isNotNull())
    exploded = valid_lists.select(
        "recipe_id",
        explode(split_bracketed_list(col("ingredient_ids"))).alias("ingredient"),
    )
    return materialise(exploded.distinct())


def ingredient_ratings(ingredient_sets: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the recipe count, rating count and mean rating for each ingredient."""
    recipe_stats = materialise_large(
        compute_recipe_statistics(ratings).select(
            "recipe_id", "n_ratings", "rating_sum"
        )
    )
    return (
        skew_aware_join(
            ingredient_sets, recipe_stats, ["recipe_id"], ["ingredient"], "left"
        )
        .groupBy("ingredient")
        .agg(
            count("*").alias("n_recipes"),
            sum_or_zero("n_ratings").alias("n_ratings"),
            (F.sum("rating_sum") / F.sum("n_ratings")).alias("mean_rating"),
        )
    )


def favourite_ingredients(
    ingredient_sets: DataFrame, ratings: DataFrame, n: int
) -> DataFrame:
    """Return each user's top ``n`` ingredients by positive ``affinity``.

    Affinity is the sum of the user's ratings, centred on each recipe's mean, over the recipes with that ingredient.
    """
    rated_ingredients = join_in_tiles(
        build_rating_vectors(ratings, centred=True),
        ingredient_sets,
        ["recipe_id"],
        ["user_id"],
        ["ingredient"],
    )
    affinities = rated_ingredients.groupBy("user_id", "ingredient")
    affinities = affinities.agg(
        F.sum("value").alias("affinity"), count("*").alias("n_recipes")
    )
    top_n = top_k_per_group(
        affinities.filter(is_positive("affinity")),
        ["user_id"],
        order_by_score_desc("affinity", "ingredient"),
        n,
    )
    return top_n.select("user_id", "place", "ingredient", "affinity", "n_recipes")
