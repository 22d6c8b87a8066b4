"""Co-visitation model that predicts which recipes a user will rate next, treating ratings as implicit feedback."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tastemesh.operators.neighbours import nearest
from tastemesh.operators.ratings import RATING_KEYS
from tastemesh.operators.recommendation import (
    N_RECOMMENDATIONS,
    fill_with_popular,
    recommend_by_votes,
)
from tastemesh.storage.scratch import materialise

# Number of neighbours kept per recipe. Serving processes this many rows for each rating.
MODEL_SIZE = 20


def fit_co_visit_model(
    visits: DataFrame, k: int = MODEL_SIZE, prior_count: float = 5.0
) -> DataFrame:
    """For each recipe, return the ``k`` recipes its raters are most likely to also rate (Deshpande and Karypis, 2004).

    ``similarity`` estimates that conditional probability. ``prior_count`` is a pseudo-count added to
    the denominator, which shrinks the estimate for recipes with few ratings.
    """
    # The unnormalised dot product of two binary vectors is their co-occurrence count.
    co_occurrences = nearest(
        visits.withColumns({"value": lit(1.0), "norm": lit(1.0)}), k, positive_only=True
    )
    neighbours = co_occurrences.join(visits.groupBy("recipe_id").count(), "recipe_id")
    probability = col("similarity") / (col("count") + prior_count)
    return neighbours.select(
        "recipe_id", "neighbour_id", probability.alias("similarity")
    )


def recommend_from_co_visits(
    ratings: DataFrame, n: int = N_RECOMMENDATIONS, model_size: int = MODEL_SIZE
) -> DataFrame:
    """Recommend ``n`` unrated recipes per user, scored by summed probabilities from ``model_size`` neighbours per recipe.

    Users with too few candidates are backfilled with the most-rated recipes, at ``score`` 0.
    """
    visits = materialise(ratings.select(*RATING_KEYS)).withColumn("rating", lit(1.0))
    recommendations = recommend_by_votes(
        visits, materialise(fit_co_visit_model(visits, model_size)), n
    )
    return fill_with_popular(
        recommendations.withColumn("score", F.round("score", 9)), visits, visits, n
    ).fillna({"score": 0.0})
