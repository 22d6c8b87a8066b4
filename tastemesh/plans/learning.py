"""Queries that train models on the ratings and the recipe catalogue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastemesh.models.biases import fit_biases
from tastemesh.models.blend import fit_blend
from tastemesh.models.clusters import cluster_by_nutrition
from tastemesh.models.co_visits import MODEL_SIZE, recommend_from_co_visits
from tastemesh.models.cold_start import predict_from_content
from tastemesh.models.factors import predict_from_factors
from tastemesh.operators.evaluation import union_with_labels
from tastemesh.operators.ingredients import build_ingredient_sets
from tastemesh.operators.ratings import hold_out_latest
from tastemesh.plans.inputs import load_recipes, load_latest_ratings
from tastemesh.sources.tables import read_table


def rating_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a baseline for each user and each recipe: the global mean plus its jointly fitted bias."""
    biases = fit_biases(load_latest_ratings(spark, data_dir))
    columns = ("entity_id", "n_ratings", "bias")
    biases_df = union_with_labels(
        "entity_kind",
        {"user": biases.users.toDF(*columns), "recipe": biases.recipes.toDF(*columns)},
    )
    return biases_df.withColumn("baseline", biases.mean + col("bias")).drop("bias")


def factor_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each active user's latest rating and predict it with a latent factor model."""
    train_df, holdout_df = hold_out_latest(load_latest_ratings(spark, data_dir))
    return predict_from_factors(
        train_df, holdout_df.withColumnRenamed("rating", "truth")
    )


def learned_recommendations(
    spark: SparkSession, data_dir: str, model_size: int = MODEL_SIZE
) -> DataFrame:
    """Recommend five recipes each user is likely to rate next, holding out active users' latest ratings."""
    train_df, _ = hold_out_latest(load_latest_ratings(spark, data_dir))
    return recommend_from_co_visits(train_df, model_size=model_size)


def cold_start_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the mean rating of recipes from 2013 onwards with a content model trained on earlier recipes."""
    ingredient_sets_df = build_ingredient_sets(
        read_table(spark, data_dir, "recipe_ingredients")
    )
    return predict_from_content(
        load_latest_ratings(spark, data_dir),
        load_recipes(spark, data_dir),
        ingredient_sets_df,
        date(2013, 1, 1),
    )


def hybrid_rating_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weights that blend user means, recipe means and nutrition into one rating prediction."""
    return fit_blend(
        load_latest_ratings(spark, data_dir), load_recipes(spark, data_dir)
    )


def nutrition_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group recipes into eight clusters by their nutrition features."""
    return cluster_by_nutrition(load_recipes(spark, data_dir), k=8)
