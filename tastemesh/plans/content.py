"""Content-based queries that use recipe attributes: dates, nutrition and ingredients."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators.dense_neighbours import approximate_neighbours
from tastemesh.operators.ingredients import (
    favourite_ingredients,
    ingredient_ratings,
    build_ingredient_sets,
)
from tastemesh.operators.nutrition import normalise_nutrition
from tastemesh.operators.profiles import (
    predict_by_hybrid,
    predict_by_submission,
    build_profile_matrix,
)
from tastemesh.operators.ratings import with_recipe_columns
from tastemesh.operators.set_similarity import find_similar_sets
from tastemesh.plans.inputs import load_recipes, load_latest_ratings
from tastemesh.sources.tables import read_table
from tastemesh.storage.scratch import materialise_large


def _load_ingredient_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_ingredient_sets(read_table(spark, data_dir, "recipe_ingredients"))


def profile_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse matrix of ratings, publication dates and nutrition for the rated recipes."""
    return build_profile_matrix(
        load_latest_ratings(spark, data_dir), load_recipes(spark, data_dir)
    )


def predict_by_publication_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every known rating using recipe similarity over the user's rating and the publication date."""
    publication_dates = (
        load_recipes(spark, data_dir).select("recipe_id", "submitted").dropna()
    )
    return predict_by_submission(
        with_recipe_columns(
            materialise_large(load_latest_ratings(spark, data_dir)), publication_dates
        )
    )


def hybrid_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every known rating using cosine similarity over all users' centred ratings combined with nutrition."""
    return predict_by_hybrid(
        load_latest_ratings(spark, data_dir), load_recipes(spark, data_dir)
    )


def approx_nutrition_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each recipe's five approximate nearest neighbours by nutrition."""
    return approximate_neighbours(
        normalise_nutrition(load_recipes(spark, data_dir)), k=5
    )


def ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recipes that use each ingredient and summarise their ratings."""
    return ingredient_ratings(
        _load_ingredient_sets(spark, data_dir), load_latest_ratings(spark, data_dir)
    )


def ingredient_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all recipe pairs whose ingredient sets have a cosine similarity of at least 0.8."""
    return find_similar_sets(_load_ingredient_sets(spark, data_dir), Fraction(4, 5))


def user_favourite_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five ingredients, ranked by how far the user rates their recipes above other users."""
    return favourite_ingredients(
        _load_ingredient_sets(spark, data_dir),
        load_latest_ratings(spark, data_dir),
        n=5,
    )
