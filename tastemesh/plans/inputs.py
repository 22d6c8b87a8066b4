"""Input loaders and defaults shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators.ratings import get_latest_ratings, build_rating_vectors
from tastemesh.sources.tables import read_table

N_PLANES = 20

# Minimum cosine similarity for two recipes to count as highly similar.
HIGH_SIMILARITY_THRESHOLD = 0.8


def load_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_ratings(read_table(spark, data_dir, "ratings"))


def load_raw_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_rating_vectors(load_latest_ratings(spark, data_dir), centred=False)


def load_centred_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_rating_vectors(load_latest_ratings(spark, data_dir), centred=True)


def load_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recipes")


def target_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "target_users")
