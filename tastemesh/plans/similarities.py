"""Queries that compute item-item similarity between recipes from their ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastemesh.functions.numeric import snap_to_zero
from tastemesh.operators.graph import compute_pagerank, cluster_recipes
from tastemesh.operators.neighbours import nearest
from tastemesh.operators.similarity import (
    compare_with_most_rated,
    compute_cosine_pairs,
    compute_cosine_variants,
    compute_similarity_histogram,
    compute_similarity_quantiles,
)
from tastemesh.operators.strong_pairs import find_pairs_above_threshold
from tastemesh.plans.inputs import (
    HIGH_SIMILARITY_THRESHOLD,
    load_centred_vectors,
    load_raw_vectors,
)


def cosine_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity and distance for all co-rated recipe pairs, using uncentred ratings."""
    return compute_cosine_pairs(load_raw_vectors(spark, data_dir)).withColumn(
        "distance", snap_to_zero(1 - col("similarity"))
    )


def cosine_centred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plain, damped and rescaled cosine similarity for all co-rated recipe pairs, using centred ratings."""
    return compute_cosine_variants(load_centred_vectors(spark, data_dir))


def similar_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar co-rated recipes for each recipe."""
    neighbours_df = nearest(load_raw_vectors(spark, data_dir), 5, positive_only=False)
    return neighbours_df.select("recipe_id", "place", "neighbour_id", "similarity")


def distance_to_top_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute centred similarity and distance between the most rated recipe and every other recipe."""
    return compare_with_most_rated(load_centred_vectors(spark, data_dir))


def all_pairs_similarity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of centred cosine similarity over all recipe pairs, with a bin width of 0.1."""
    return compute_similarity_histogram(load_centred_vectors(spark, data_dir))


def approx_similarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of centred cosine similarity over co-rated pairs, to help choose a threshold."""
    return compute_similarity_quantiles(
        compute_cosine_pairs(load_centred_vectors(spark, data_dir)),
        (5, 25, 50, 75, 90, 99),
    )


def approx_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with an uncentred cosine similarity of at least 0.8 without comparing every co-rated pair."""
    return find_pairs_above_threshold(
        load_raw_vectors(spark, data_dir), HIGH_SIMILARITY_THRESHOLD
    )


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of recipes linked by an uncentred cosine similarity of at least 0.5."""
    return cluster_recipes(load_raw_vectors(spark, data_dir), threshold=0.5)


def recipe_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recipe's PageRank in the graph of positive centred similarities."""
    return compute_pagerank(load_centred_vectors(spark, data_dir))
