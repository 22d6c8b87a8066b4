"""Queries for each stage of random-hyperplane LSH, and parameter sweeps for tuning it."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.functions.numeric import snap_to_zero
from tastemesh.operators import lsh, lsh_tuning
from tastemesh.operators.lsh import BandingScheme
from tastemesh.operators.ratings import is_valid_rating
from tastemesh.operators.similarity import PAIR_KEYS, compute_cosine_pairs
from tastemesh.plans.inputs import (
    HIGH_SIMILARITY_THRESHOLD,
    N_PLANES,
    load_centred_vectors,
    load_latest_ratings,
    load_raw_vectors,
)
from tastemesh.sources.tables import read_table


def hyperplanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sign on each of 20 deterministic random hyperplanes."""
    return lsh.generate_hyperplane_rows(
        read_table(spark, data_dir, "ratings").filter(is_valid_rating()), N_PLANES
    )


def lsh_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipe's LSH signature: which side of each hyperplane its rating vector lies on."""
    return lsh.explode_signatures(
        lsh.signatures(load_latest_ratings(spark, data_dir), N_PLANES), N_PLANES
    )


def lsh_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipe's LSH buckets and their sizes, with 20 hyperplanes split into bands of 6."""
    signatures_df = lsh.signatures(load_latest_ratings(spark, data_dir), N_PLANES)
    return lsh.assign_recipe_buckets(signatures_df, BandingScheme(N_PLANES, 3)).drop(
        "signature"
    )


def lsh_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipe pairs that share a bucket in any of 3 bands of 20 hyperplanes."""
    banding = BandingScheme(60, 3)
    return lsh.candidate_pairs(
        lsh.signatures(load_latest_ratings(spark, data_dir), banding.n_planes), banding
    )


def candidate_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact centred cosine similarity for co-rated candidate pairs from 2 bands of 10 hyperplanes."""
    pairs_df = compute_cosine_pairs(
        lsh.attach_signatures(load_centred_vectors(spark, data_dir), N_PLANES),
        BandingScheme(N_PLANES, 2).match,
    )
    return pairs_df.select(*PAIR_KEYS, snap_to_zero("similarity").alias("similarity"))


def signature_cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each co-rated pair's exact cosine with its signature cosine and the resulting LSH estimate."""
    return lsh_tuning.compare_with_signatures(
        load_raw_vectors(spark, data_dir), N_PLANES
    )


def lsh_candidate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buckets and candidate pairs by number of hyperplanes."""
    return lsh_tuning.count_candidates_by_planes(
        load_latest_ratings(spark, data_dir), (5, 10, 15, 20, 25, 30)
    )


def lsh_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate pairs by number of bands, before and after deduplicating across bands."""
    signatures_df = lsh.signatures(load_latest_ratings(spark, data_dir), N_PLANES)
    return lsh_tuning.count_candidates_by_bands(
        signatures_df, N_PLANES, (1, 2, 3, 4, 5, 10)
    )


def lsh_error_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prediction error on centred ratings by number of hyperplanes."""
    return lsh_tuning.compute_error_by_planes(
        load_centred_vectors(spark, data_dir), (5, 10, 15, 20)
    )


def lsh_band_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute candidate counts and recall of highly similar pairs by number of bands."""
    return lsh_tuning.compute_recall_by_bands(
        load_raw_vectors(spark, data_dir),
        N_PLANES,
        (1, 2, 4, 5, 10),
        HIGH_SIMILARITY_THRESHOLD,
    )


def lsh_runtime_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the mean runtime of signature generation and candidate search by number of hyperplanes."""
    return lsh_tuning.measure_runtime_by_planes(
        load_raw_vectors(spark, data_dir), (5, 10, 20, 30)
    )
