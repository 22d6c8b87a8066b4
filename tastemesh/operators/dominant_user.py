"""Handle skew from a dominant user, who generates more recipe pairs than all other users combined.

Tiling distributes those pairs across the cluster, but their number is still quadratic in the user's
rating count. This module avoids generating them. A recipe's *lead* is the user's component of its
unit vector, so the user contributes ``lead_a * lead_b`` to a cosine similarity. Only pairs that another
user has also rated need to be enumerated; sums over the remaining pairs are derived from sums of leads.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    try_divide,
    when,
    zeroifnull,
)

from tastemesh import settings
from tastemesh.functions.numeric import clamp, is_positive, ratio_or_zero, snap_to_zero
from tastemesh.operators.joins import skew_aware_join
from tastemesh.operators.ratings import with_recipe_columns
from tastemesh.operators.similarity import (
    PAIR_KEYS,
    Matcher,
    symmetrise_pairs,
    co_ratings,
    common_raters,
    cosine_term,
    make_column_matcher,
)
from tastemesh.storage.scratch import materialise

# The product of two leads of at least this magnitude is always above the cut-off for a positive similarity.
# Smaller leads are excluded from the pooled sums, and their pairs are enumerated explicitly.
WEAK_SIGNAL_THRESHOLD = 1e-4


def dominant_contribution() -> Column:
    """Return the dominant user's contribution to a pair's cosine similarity."""
    return zeroifnull(col("lead_a") * col("lead_b"))


@dataclass(frozen=True)
class DominantUserSplit:
    """Rating vectors split into the dominant user's entries (``basket``) and all other entries (``others``).

    Both include the recipe's ``lead``, which is null for a recipe that is not in the basket.
    """

    user_id: int
    basket: DataFrame
    others: DataFrame

    def listed_pairs(
        self, extra_entries: DataFrame | None = None, matcher: Matcher = common_raters
    ) -> DataFrame:
        """Enumerate the pairs co-rated by other users, plus the pairs between the basket and its ``extra_entries``.

        ``similarity`` is exact, and ``pooled`` is the weight that ``pooled_sums`` assigns to the pair.
        """
        pooled_weight = greatest(
            snap_to_zero("lead_a", WEAK_SIGNAL_THRESHOLD)
            * snap_to_zero("lead_b", WEAK_SIGNAL_THRESHOLD),
            lit(0.0),
        )
        pair_columns = [
            least(*PAIR_KEYS),
            greatest(*PAIR_KEYS),
            dominant_contribution(),
            pooled_weight,
        ]
        terms = co_ratings(self.others, matcher).select(*pair_columns, cosine_term())
        if extra_entries is not None:
            extra_pairs = matcher(self.basket, extra_entries).filter(
                col("recipe_a") != col("recipe_b")
            )
            terms = terms.union(extra_pairs.select(*pair_columns, lit(0.0)))
        pairs = terms.toDF(*PAIR_KEYS, "implied", "pooled", "term").groupBy(*PAIR_KEYS)
        return pairs.agg(
            (F.sum("term") + F.max("implied")).alias("similarity"),
            F.max("pooled").alias("pooled"),
        )

    def pooled_sums(
        self, values: DataFrame, group_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate each recipe's positively similar neighbours in the basket, ignoring other users' contributions.

        Returns the neighbour count ``n``, their total ``weight``, and the ``weighted`` sum of their ``value``.
        Neighbours must match on ``group_columns``.
        """
        abs_lead = F.abs("lead")
        group_keys = ["side", *group_columns]
        pooled_entries = (
            self.basket.filter(abs_lead >= WEAK_SIGNAL_THRESHOLD)
            .select("recipe_id", "lead", *group_columns)
            .join(values, "recipe_id")
        )
        pooled_entries = pooled_entries.withColumn("side", col("lead") > 0)
        totals = pooled_entries.groupBy(*group_keys).agg(
            count("*").alias("n"),
            F.sum(abs_lead).alias("plain"),
            F.sum(abs_lead * col("value")).alias("valued"),
        )
        return skew_aware_join(
            pooled_entries, materialise(totals), group_keys, ["recipe_id"]
        ).select(
            "recipe_id",
            (col("n") - 1).alias("n"),
            (abs_lead * (col("plain") - abs_lead)).alias("weight"),
            (abs_lead * (col("valued") - abs_lead * col("value"))).alias("weighted"),
        )

    def corrections(self, group_columns: Sequence[str] = ()) -> DataFrame:
        """Return links whose ``n`` and ``weight`` correct ``pooled_sums`` to the sums over all positive similarities."""
        weak_entries = self.basket.filter(
            is_positive(F.abs("lead")) & (F.abs("lead") < WEAK_SIGNAL_THRESHOLD)
        )
        is_similar = is_positive("similarity")
        pairs = self.listed_pairs(
            weak_entries, make_column_matcher(group_columns)
        ).select(
            *PAIR_KEYS,
            (is_similar.cast("bigint") - (col("pooled") > 0).cast("bigint")).alias("n"),
            (when(is_similar, col("similarity")).otherwise(0.0) - col("pooled")).alias(
                "weight"
            ),
        )
        return symmetrise_pairs(pairs.filter(col("weight") != 0))

    def with_neighbour_rating(self, links: DataFrame) -> DataFrame:
        """Join links to the dominant user's ``rating`` of the neighbour, dropping neighbours not in the basket."""
        neighbour_ratings = self.basket.select(
            col("recipe_id").alias("neighbour_id"), "rating"
        )
        return skew_aware_join(
            materialise(links), neighbour_ratings, ["neighbour_id"], ["recipe_id"]
        )

    def predictions(self, group_columns: Sequence[str] = ()) -> DataFrame:
        """Return the dominant user's ``prediction`` for every recipe positively similar to another in the basket."""
        pooled = self.pooled_sums(
            self.basket.select("recipe_id", col("rating").alias("value")), group_columns
        )
        corrections = self.with_neighbour_rating(self.corrections(group_columns))
        terms = pooled.union(
            corrections.select(
                "recipe_id", "n", "weight", col("weight") * col("rating")
            )
        )
        min_rating, max_rating = map(
            lit, self.basket.agg(F.min("rating"), F.max("rating")).first()
        )
        prediction = snap_to_zero(
            clamp(
                try_divide(F.sum("weighted"), F.sum("weight")), min_rating, max_rating
            )
        )
        per_recipe = terms.groupBy("recipe_id").agg(
            F.sum("n").alias("n_neighbours"), prediction.alias("prediction")
        )
        return per_recipe.filter(col("n_neighbours") > 0).withColumn(
            "user_id", lit(self.user_id).cast("bigint")
        )


def find_dominant_user(vectors: DataFrame) -> DominantUserSplit | None:
    """Split the vectors if one user generates most pairs and exceeds the heavy-user threshold, else return None."""
    user_counts = vectors.groupBy("user_id").agg(count("*").alias("n"))
    user_id, max_count, sum_of_squares = user_counts.agg(
        max_by("user_id", "n"), F.max("n"), F.sum(F.pow("n", 2))
    ).first()
    if (
        not max_count
        or max_count <= settings.get_heavy_user_threshold(vectors.sparkSession)
        or 2 * max_count**2 <= sum_of_squares
    ):
        return None
    is_dominant_user = col("user_id") == user_id
    basket = materialise(
        vectors.filter(is_dominant_user).withColumn(
            "lead", ratio_or_zero("value", "norm")
        )
    )
    others = with_recipe_columns(
        vectors.filter(~is_dominant_user), basket.select("recipe_id", "lead"), "left"
    )
    return DominantUserSplit(user_id, basket, materialise(others))
