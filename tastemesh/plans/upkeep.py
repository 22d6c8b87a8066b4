"""Queries that build and update persisted tables. Rerun a query with the same ``output`` to resume it."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.jobs import maintenance
from tastemesh.operators.evaluation import union_with_labels
from tastemesh.operators.nutrition import explode_nutrition
from tastemesh.operators.ratings import is_valid_rating
from tastemesh.operators.similarity import PAIR_KEYS, summarise_links
from tastemesh.plans.inputs import load_recipes, load_latest_ratings
from tastemesh.sources.tables import read_table
from tastemesh.storage.scratch import new_persistent_path


def similarity_model_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the positive centred similarities in both directions, and summarise the stored rows per recipe."""
    links_df = maintenance.store_similarity_links(
        load_latest_ratings(spark, data_dir),
        output or new_persistent_path(spark, "similarity_model"),
    )
    return summarise_links(
        links_df, read_table(spark, data_dir, "ratings").filter(is_valid_rating())
    )


def recommend_from_neighbour_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store each recipe's 20 nearest neighbours and the top five recommendations per user derived from them."""
    output = output or new_persistent_path(spark, "neighbour_lists")
    return maintenance.recommend_from_stored_lists(
        load_latest_ratings(spark, data_dir), output
    )


def merge_rating_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialise the rating table and merge the change feed's inserts, updates and deletes into it."""
    output = output or new_persistent_path(spark, "rating_store")
    maintenance.init_rating_table(load_latest_ratings(spark, data_dir), output)
    return maintenance.merge_changes(
        read_table(spark, data_dir, "rating_changes"), output
    )


def refresh_similarities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the uncentred similarities and update them from the change feed."""
    output = output or new_persistent_path(spark, "rating_store")
    maintenance.init_rating_table(load_latest_ratings(spark, data_dir), output)
    maintenance.update_similarities(spark, output)
    maintenance.merge_changes(read_table(spark, data_dir, "rating_changes"), output)
    return maintenance.update_similarities(spark, output).select(
        *PAIR_KEYS, "n_common", "similarity"
    )


def refresh_neighbour_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the top-20 neighbour lists and their recommendations, and update both from the change feed."""
    output = output or new_persistent_path(spark, "rating_store")
    maintenance.init_rating_table(load_latest_ratings(spark, data_dir), output)
    maintenance.update_neighbour_lists(spark, output)
    maintenance.merge_changes(read_table(spark, data_dir, "rating_changes"), output)
    neighbours_df, recommendations_df = maintenance.update_neighbour_lists(
        spark, output
    )
    neighbours_df = neighbours_df.selectExpr(
        "recipe_id AS owner_id",
        "place",
        "neighbour_id AS recipe_id",
        "similarity AS score",
    )
    recommendations_df = recommendations_df.selectExpr(
        "user_id AS owner_id", "place", "recipe_id", "prediction AS score"
    )
    return union_with_labels(
        "row_kind", {"neighbour": neighbours_df, "recommendation": recommendations_df}
    )


def upsert_recipe_nutrition(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialise the nutrition table from the catalogue and upsert new measurements from the raw recipe files."""
    output = output or new_persistent_path(spark, "feature_store")
    maintenance.init_nutrition_table(load_recipes(spark, data_dir), output)
    nutrition_df = maintenance.upsert_nutrition(
        read_table(spark, data_dir, "recipe_lines"), output
    )
    return explode_nutrition(nutrition_df).select(
        "recipe_id", "feature", "amount", "origin"
    )
