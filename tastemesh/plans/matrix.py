"""Queries that build and profile the rating matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tastemesh.functions.numeric import snap_to_zero
from tastemesh.operators.audits import monthly_reach
from tastemesh.operators.ratings import (
    RATING_KEYS,
    get_most_active_users,
    is_valid_rating,
    get_latest_records,
    get_latest_ratings_with_versions,
    compute_matrix_statistics,
    compute_recipe_statistics,
    compute_user_statistics,
    with_dense_indexes,
)
from tastemesh.plans.inputs import load_latest_ratings
from tastemesh.sources.rating_files import write_indexed_files
from tastemesh.sources.tables import read_table
from tastemesh.storage.exports import write_table
from tastemesh.storage.scratch import new_persistent_path, materialise


def current_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the rating log to the latest rating per user and recipe, and save it as a table."""
    latest_df = get_latest_ratings_with_versions(read_table(spark, data_dir, "ratings"))
    return write_table(
        latest_df, output or new_persistent_path(spark, "current_ratings")
    )


def build_indexed_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add dense user and recipe indexes to the ratings and write the indexed CSV files for downstream jobs."""
    valid_df = read_table(spark, data_dir, "ratings").filter(is_valid_rating())
    dated_df = valid_df.select(
        *RATING_KEYS,
        "rating_id",
        col("rated_at").cast("date").alias("rated_on"),
        "rating"
    )
    indexed_df = with_dense_indexes(
        get_latest_records(dated_df, RATING_KEYS, "rating_id").drop("rating_id")
    )
    indexed_df = materialise(
        indexed_df.select(*RATING_KEYS, "rated_on", "rating", "user_index", "item_id")
    )
    write_indexed_files(
        indexed_df, output or new_persistent_path(spark, "indexed_ratings")
    )
    return indexed_df


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of the rating log and the rating matrix, and the resulting pairwise workload."""
    n_rows = read_table(spark, data_dir, "ratings").agg(count("*")).scalar()
    return compute_matrix_statistics(load_latest_ratings(spark, data_dir)).select(
        n_rows.alias("n_rows"), "*"
    )


def pair_work_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 users who generate the most recipe pairs, to spot bots before a similarity run."""
    return get_most_active_users(load_latest_ratings(spark, data_dir), 20)


def recipe_means_and_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, mean and squared norms of each recipe's ratings."""
    stats_df = compute_recipe_statistics(load_latest_ratings(spark, data_dir))
    return stats_df.withColumn(
        "centred_squared_norm", snap_to_zero("centred_squared_norm")
    )


def user_rating_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rated and unrated recipe counts and the spread of their ratings."""
    return compute_user_statistics(load_latest_ratings(spark, data_dir))


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of users and recipes."""
    return monthly_reach(read_table(spark, data_dir, "ratings"))
