"""Predict ratings from recipe profiles that combine ratings with side information.

A *personal profile* represents a recipe for one user as a vector of that user's rating followed by
recipe features: a date code or the nutrition values. The *hybrid profile* is a vector of all users'
centred ratings followed by the standardised nutrition values.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    get,
    hypot,
    lit,
)

from tastemesh import settings
from tastemesh.functions.numeric import clamp
from tastemesh.functions.text import encode_date
from tastemesh.functions.vectors import (
    divide_or_zero,
    dot,
    entries,
    norm,
    total,
    vector_sum,
)
from tastemesh.operators.block_predictions import BLOCK_SCALE, predict_in_blocks
from tastemesh.operators.heavy_users import WeightingConfig
from tastemesh.operators.joins import find_hot_keys, skew_aware_join
from tastemesh.operators.known_ratings import predict_weighted
from tastemesh.operators.nutrition import (
    N_NUTRIENTS,
    explode_nutrition,
    standardise_nutrition,
    filter_valid_nutrition,
)
from tastemesh.operators.parcels import compute_block_count
from tastemesh.operators.prediction import build_mutual_evidence, predict_known_ratings
from tastemesh.operators.profile_evidence import profile_evidence
from tastemesh.operators.ratings import (
    RATING_KEYS,
    build_rating_vectors,
    with_recipe_columns,
)
from tastemesh.operators.similarity import Matcher, co_ratings, common_raters
from tastemesh.storage.scratch import materialise, materialise_large
from tastemesh.storage.sizes import is_broadcastable

# Row id of the date codes in the profile matrix.
DATE_ROW = 2

# A unit vector is *aligned* if it is non-negative and its first feature is at least this value.
# The cosine of any two aligned vectors is at least this value squared, well above the neighbour threshold.
MIN_ALIGNMENT = 0.01


def predict_by_profile(
    ratings: DataFrame, features: Sequence[Column], within: Sequence[str] = ()
) -> DataFrame:
    """Predict each rating from the user's other ratings, weighted by the positive cosines of their personal profiles.

    Cosines between aligned vectors never need filtering, so a vector's total weight equals its dot
    product with the sum of the others. A user with n ratings therefore costs O(n) instead of
    O(n^2). Only the rare unaligned vectors are compared pairwise. Neighbours must have equal
    values in the ``within`` columns.

    Large inputs are scanned several times, so pass a materialised DataFrame. Profiles are shuffled once,
    before normalisation, while they still compress well. Only heavy users' profiles go through a join.
    """
    if within or is_broadcastable(ratings):
        return _predict_by_joins(ratings, features, within)
    heavy_users = find_hot_keys(
        ratings, "user_id", settings.get_heavy_user_threshold(ratings.sparkSession)
    )
    is_heavy = col("user_id").isin(heavy_users)
    feature_names = [f"feature_{index}" for index in range(len(features))]
    values = [value.cast("double") for value in (col("rating"), *features)]
    regular_ratings = ratings.filter(
        ~is_heavy & (total(value * value for value in values) > 0)
    )
    profiles = regular_ratings.select(
        *(col(name).cast("bigint") for name in RATING_KEYS), *values
    ).toDF(*RATING_KEYS, "rating", *feature_names)
    evidence_fn = partial(
        profile_evidence, features=feature_names, min_alignment=MIN_ALIGNMENT
    )
    predictions = predict_in_blocks(
        profiles, compute_block_count(ratings, BLOCK_SCALE), evidence_fn
    ).drop("n_neighbours")
    return (
        predictions.unionByName(
            _predict_by_joins(ratings.filter(is_heavy), features, ())
        )
        if heavy_users
        else predictions
    )


def _predict_by_joins(
    ratings: DataFrame, features: Sequence[Column], within: Sequence[str]
) -> DataFrame:
    n_dims = 1 + len(features)
    is_aligned = (array_min("unit") >= 0) & (get("unit", 1) >= MIN_ALIGNMENT)
    unit_profiles = materialise(
        _build_unit_profiles(ratings, features, within).withColumn(
            "aligned", is_aligned
        )
    )
    pooled_evidence = _build_pooled_evidence(
        unit_profiles.filter("aligned"), n_dims, within
    )
    return predict_known_ratings(
        pooled_evidence.unionByName(
            _build_pairwise_evidence(unit_profiles, n_dims, within)
        )
    ).drop("n_neighbours")


def predict_by_matching_profiles(
    ratings: DataFrame,
    features: Sequence[Column],
    matcher: Matcher,
    match_on: Sequence[str],
) -> DataFrame:
    """Like ``predict_by_profile``, but use only the pairs that ``matcher`` generates from the ``match_on`` columns."""
    pairs = co_ratings(
        materialise(_build_unit_profiles(ratings, features, match_on)), matcher
    )
    scored_pairs = pairs.withColumn(
        "similarity", dot("unit_a", "unit_b", 1 + len(features))
    )
    return predict_known_ratings(build_mutual_evidence(scored_pairs)).drop(
        "n_neighbours"
    )


def _build_unit_profiles(
    ratings: DataFrame, features: Sequence[Column], extra_columns: Sequence[str]
) -> DataFrame:
    n_dims = 1 + len(features)
    profiles = ratings.select(
        *RATING_KEYS,
        "rating",
        *extra_columns,
        array("rating", *features).alias("profile"),
    )
    profiles = profiles.withColumn("length", norm("profile", n_dims)).filter(
        col("length") > 0
    )
    return profiles.select(
        *RATING_KEYS,
        "rating",
        *extra_columns,
        divide_or_zero("profile", "length", n_dims).alias("unit"),
    )


def _build_pooled_evidence(
    aligned_profiles: DataFrame, n_dims: int, within: Sequence[str]
) -> DataFrame:
    """Return one evidence row per rating that aggregates all the user's other aligned ratings."""
    user_sums = aligned_profiles.groupBy("user_id", *within).agg(
        count("*").alias("n"),
        F.min("rating").alias("lowest"),
        F.max("rating").alias("highest"),
        vector_sum("unit", n_dims).alias("plain"),
        vector_sum("unit", n_dims, col("rating")).alias("rated"),
    )
    joined = skew_aware_join(
        aligned_profiles,
        materialise_large(user_sums.filter(col("n") > 1)),
        ["user_id", *within],
        ["recipe_id"],
    )

    def dot_with_others(sum_column: str, own_factor: Column | float) -> Column:
        pairs = zip(entries("unit", n_dims), entries(sum_column, n_dims))
        return total(
            component * (component_sum - component * own_factor)
            for component, component_sum in pairs
        )

    weighted = joined.withColumn("similarity", dot_with_others("plain", 1.0))
    mean = clamp(
        dot_with_others("rated", col("rating")) / col("similarity"), "lowest", "highest"
    )
    return weighted.select(
        *RATING_KEYS, col("rating").alias("truth"), "similarity", mean.alias("rating")
    )


def _build_pairwise_evidence(
    unit_profiles: DataFrame, n_dims: int, within: Sequence[str]
) -> DataFrame:
    """Build evidence from the pairs in which at least one vector is unaligned."""
    pairs = common_raters(
        unit_profiles, materialise_large(unit_profiles.filter(~col("aligned"))), within
    )
    pairs = pairs.filter(col("aligned_a") | (col("recipe_a") < col("recipe_b")))
    return build_mutual_evidence(
        pairs.withColumn("similarity", dot("unit_a", "unit_b", n_dims))
    ).drop("neighbour_id")


def predict_by_nutrition(ratings: DataFrame) -> DataFrame:
    """Run ``predict_by_profile`` on ratings that include their recipe's ``nutrition`` column."""
    return predict_by_profile(ratings, entries("nutrition", N_NUTRIENTS))


def predict_by_submission(ratings: DataFrame) -> DataFrame:
    """Run ``predict_by_profile`` on ratings that include their recipe's ``submitted`` date."""
    return predict_by_profile(ratings, [encode_date("submitted")])


def predict_by_hybrid(ratings: DataFrame, recipes: DataFrame) -> DataFrame:
    """Predict every known rating using the hybrid profile. Missing nutrition is filled with zeros."""
    vectors = with_recipe_columns(
        build_rating_vectors(ratings, centred=True),
        standardise_nutrition(recipes),
        "left",
    )
    vectors = vectors.withColumn(
        "features", coalesce("vector", lit([0.0] * N_NUTRIENTS))
    ).drop("vector")
    vectors = vectors.withColumn(
        "norm", hypot("norm", norm("features", N_NUTRIENTS))
    ).filter(col("norm") > 0)
    return predict_weighted(
        materialise(vectors), WeightingConfig(n_features=N_NUTRIENTS)
    ).drop("n_neighbours")


def build_profile_matrix(ratings: DataFrame, recipes: DataFrame) -> DataFrame:
    """Combine the ratings, date codes and nutrition of the rated recipes into one sparse matrix.

    Matrix rows have the composite key (``row_kind``, ``row_id``), so a feature id can never
    collide with a user id.
    """
    rated_recipes = recipes.join(
        ratings.select("recipe_id").distinct(), "recipe_id", "left_semi"
    )

    def to_matrix_entries(
        df: DataFrame, kind: str, row_id: Column, amount: Column
    ) -> DataFrame:
        return df.select(
            lit(kind).alias("row_kind"),
            row_id.alias("row_id"),
            "recipe_id",
            amount.alias("amount"),
        )

    return (
        to_matrix_entries(ratings, "user", col("user_id"), col("rating"))
        .union(
            to_matrix_entries(
                rated_recipes.filter(col("submitted").isNotNull()),
                "date",
                lit(DATE_ROW),
                encode_date("submitted"),
            )
        )
        .union(
            to_matrix_entries(
                explode_nutrition(filter_valid_nutrition(rated_recipes)),
                "nutrition",
                col("feature"),
                col("amount"),
            )
        )
    )
