"""Find all recipe pairs whose cosine similarity meets a threshold, without generating every co-rated pair.

Most pairs come from a few very active users, who rarely account for much of any one recipe's
vector. Each recipe's most active raters are therefore pruned, as long as the norm of the pruned
part of its unit vector stays small. That norm bounds their contribution to any cosine, so few
candidate pairs can still reach the threshold, and only those are computed exactly. There are no
false negatives. This is prefix filtering with norm bounds (Anastasiu and Karypis, 2014).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, greatest, log2, sqrt, when

from tastemesh.functions.numeric import ERROR_EPSILON, at_least
from tastemesh.operators.joins import join_in_tiles, skew_aware_join
from tastemesh.operators.ratings import (
    RATING_KEYS,
    with_recipe_columns,
    with_user_columns,
)
from tastemesh.operators.similarity import (
    PAIR_KEYS,
    canonical_pair,
    co_ratings,
    drop_zero_entries,
    drop_zero_vectors,
)
from tastemesh.storage.scratch import materialise, materialise_large

# Maximum norm of the pruned entries, as a fraction of the threshold. A higher value forms fewer
# pairs during candidate generation but leaves more candidates to verify.
PRUNING_FRACTION = 0.75


def find_pairs_above_threshold(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs with a ``similarity`` of at least ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    nonzero_entries = drop_zero_vectors(drop_zero_entries(vectors))
    unit_vectors = nonzero_entries.select(
        *RATING_KEYS, "n_ratings", (col("value") / col("norm")).alias("unit")
    )
    candidates = materialise(
        _generate_candidates(
            _prune_entries(unit_vectors, PRUNING_FRACTION * threshold), threshold
        )
    )
    return _compute_exact_cosines(candidates, unit_vectors).filter(
        at_least("similarity", threshold)
    )


def _prune_entries(unit_vectors: DataFrame, max_pruned_norm: float) -> DataFrame:
    """Return the entries left after pruning, with the norm of each recipe's pruned entries in ``aside``."""
    # Bucket users by log2 of their rating count, so each recipe's window has fewer than 64 rows.
    activity = unit_vectors.groupBy("user_id").agg(
        floor(log2(count("*"))).alias("activity")
    )
    with_activity = materialise(
        with_user_columns(unit_vectors, materialise_large(activity))
    )
    activity_window = Window.partitionBy("recipe_id").orderBy(desc("activity"))
    cutoffs = (
        with_activity.groupBy("recipe_id", "activity")
        .agg(F.sum(col("unit") * col("unit")).alias("mass"))
        .withColumn("length", sqrt(F.sum("mass").over(activity_window)))
        .filter(col("length") <= max_pruned_norm)
        .groupBy("recipe_id")
        .agg(F.min("activity").alias("cut"), F.max("length").alias("aside"))
    )
    retained = with_recipe_columns(with_activity, materialise(cutoffs), "left")
    retained = retained.filter(col("cut").isNull() | (col("activity") < col("cut")))
    return materialise(retained.drop("activity", "cut").fillna({"aside": 0.0}))


def _generate_candidates(retained_entries: DataFrame, threshold: float) -> DataFrame:
    """Return pairs that may reach the threshold, as ``recipe_id`` (the one with fewer ratings) and ``partner_id``."""
    upper_bounds = (
        co_ratings(retained_entries)
        .groupBy(
            *PAIR_KEYS, (col("n_ratings_a") <= col("n_ratings_b")).alias("a_is_rarer")
        )
        .agg(
            (
                F.sum(col("unit_a") * col("unit_b"))
                + F.max(greatest("aside_a", "aside_b"))
            ).alias("bound")
        )
    )
    return upper_bounds.filter(col("bound") >= threshold - ERROR_EPSILON).select(
        when(col("a_is_rarer"), col("recipe_a"))
        .otherwise(col("recipe_b"))
        .alias("recipe_id"),
        when(col("a_is_rarer"), col("recipe_b"))
        .otherwise(col("recipe_a"))
        .alias("partner_id"),
    )


def _compute_exact_cosines(candidates: DataFrame, unit_vectors: DataFrame) -> DataFrame:
    """Compute exact cosines, joining from the less-rated recipe's raters to avoid fanning out over a popular partner."""
    entries = unit_vectors.select(*RATING_KEYS, "unit")
    candidate_raters = join_in_tiles(
        entries, candidates, ["recipe_id"], ["user_id"], ["partner_id"]
    )
    partner_entries = entries.toDF("user_id", "partner_id", "partner_unit")
    return (
        skew_aware_join(
            candidate_raters, partner_entries, ["user_id", "partner_id"], ["recipe_id"]
        )
        .groupBy(*canonical_pair("recipe_id", "partner_id"))
        .agg(F.sum(col("unit") * col("partner_unit")).alias("similarity"))
    )
