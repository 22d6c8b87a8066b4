"""Per-user profiles with random-hyperplane LSH: a user's recipes are compared only if they share a bucket."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tastemesh.functions.numeric import pair_count
from tastemesh.functions.signatures import (
    DEFAULT_SEED,
    feature_plane_sign,
    encode_signature,
)
from tastemesh.functions.vectors import entries, total
from tastemesh.operators.evaluation import error_per_user
from tastemesh.operators.lsh import BandingScheme, generate_hyperplanes
from tastemesh.operators.profiles import (
    predict_by_matching_profiles,
    predict_by_profile,
)
from tastemesh.operators.ratings import RATING_KEYS, with_user_columns
from tastemesh.operators.similarity import co_ratings
from tastemesh.storage.scratch import materialise, materialise_large


def build_profile_signatures(
    ratings: DataFrame, features: Mapping[str, Column], n_planes: int, seed: int
) -> DataFrame:
    """Return the ratings with their ``features`` and an LSH ``signature`` of the rating and features.

    A feature's name determines its hyperplane signs.
    """
    profiles = materialise_large(
        ratings.withColumns(dict(features)).select(*RATING_KEYS, "rating", *features)
    )
    with_planes = with_user_columns(
        profiles, materialise_large(generate_hyperplanes(profiles, n_planes, seed))
    )
    projections = (
        total(
            [
                col("rating") * user_sign,
                *(
                    col(name) * feature_plane_sign(name, plane, seed)
                    for name in features
                ),
            ]
        )
        for plane, user_sign in enumerate(entries("signs", n_planes))
    )
    return materialise(
        with_planes.select(
            *profiles.columns, encode_signature(projections).alias("signature")
        )
    )


def hashed_profile_error(
    ratings: DataFrame,
    features: Mapping[str, Column],
    banding: BandingScheme,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each user's candidate pair count and the error of predicting each rating from its candidates.

    With a single band, the buckets are aggregated directly and no pairs are generated.
    """
    signatures = build_profile_signatures(ratings, features, banding.n_planes, seed)
    feature_columns = list(map(col, features))
    if banding.n_bands == 1:
        errors = predict_by_profile(signatures, feature_columns, within=["signature"])
        pair_counts = signatures.groupBy("user_id", "signature").agg(
            pair_count(count("*")).alias("n")
        )
    else:
        errors = predict_by_matching_profiles(
            signatures, feature_columns, banding.match, ["signature"]
        )
        pair_counts = co_ratings(signatures, banding.match).withColumn("n", lit(1))
    candidate_counts = pair_counts.groupBy("user_id").agg(
        F.sum("n").alias("n_candidates")
    )
    per_user = (
        error_per_user(signatures, errors)
        .join(candidate_counts, "user_id", "left")
        .fillna({"n_candidates": 0})
    )
    return per_user.select(
        "user_id", "n_rated", "n_candidates", "n_predicted", "rmse", "mae"
    )
