"""Jobs that generate predictions and recommendations for the requested users."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.functions.signatures import DEFAULT_SEED
from tastemesh.jobs.report import Report, build_report
from tastemesh.operators.lsh import BandingScheme, attach_signatures
from tastemesh.operators.neighbours import nearest_overall
from tastemesh.operators.prediction import (
    build_unrated_evidence,
    predict,
    predict_from_fixed_neighbours,
    select_top_neighbours,
)
from tastemesh.operators.ratings import RATING_KEYS, build_rating_vectors
from tastemesh.operators.recommendation import (
    N_RECOMMENDATIONS,
    N_NEAREST_NEIGHBOURS,
    select_bottom_n,
    recommend_top_n,
)
from tastemesh.operators.similarity import DAMPING
from tastemesh.sources.lines import read_lines
from tastemesh.sources.rating_files import (
    parse_ratings_by_item,
    parse_ratings_by_recipe,
)
from tastemesh.storage.exports import write_tuples
from tastemesh.storage.scratch import materialise


def recommend_recipes(
    spark: SparkSession,
    ratings_path: str,
    users: DataFrame,
    output: str,
    n: int = N_RECOMMENDATIONS,
    k: int = 0,
    lowest: bool = False,
) -> Report:
    """Write each user's top unrated recipes as (user,recipe,prediction) lines, in rank order.

    Recipe similarity is the damped cosine of the mean-centred ratings. A prediction averages over the
    user's ``k`` most similar recipes, or all with positive similarity if ``k`` is 0. With ``lowest``,
    the recipes with the lowest predicted ratings are written instead.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    vectors = build_rating_vectors(
        parse_ratings_by_recipe(read_lines(spark, ratings_path)), centred=True
    )
    evidence = build_unrated_evidence(vectors, users, damping=DAMPING)
    predictions = predict(select_top_neighbours(evidence, k) if k else evidence)
    recommendations = materialise(
        select_bottom_n(predictions, n) if lowest else recommend_top_n(predictions, n)
    )
    write_tuples(
        recommendations.sortWithinPartitions("user_id", "place").drop("place"), output
    )
    return build_report(recommendations)


def predict_from_nearest(
    spark: SparkSession,
    ratings_path: str,
    users: DataFrame,
    output: str,
    k: int = N_NEAREST_NEIGHBOURS,
) -> Report:
    """Predict ratings for all of each user's unrated recipes from each recipe's global nearest neighbours.

    The neighbours are the same for all users, which makes this a cheap but coarse baseline.
    """
    vectors = build_rating_vectors(
        parse_ratings_by_recipe(read_lines(spark, ratings_path)), centred=True
    )
    predictions = predict_from_fixed_neighbours(
        vectors, users, nearest_overall(vectors, k)
    )
    return build_report(
        write_tuples(predictions.select(*RATING_KEYS, "prediction"), output)
    )


def predict_from_candidates(
    spark: SparkSession,
    ratings_path: str,
    n_planes: int,
    n_bands: int,
    users: DataFrame,
    output: str,
    seed: int = DEFAULT_SEED,
) -> Report:
    """Predict each user's unrated items from LSH candidates only, and write (user,item,prediction) lines."""
    banding = BandingScheme(n_planes, n_bands)
    vectors = build_rating_vectors(
        parse_ratings_by_item(read_lines(spark, ratings_path)), centred=False
    )
    predictions = predict(
        build_unrated_evidence(
            attach_signatures(vectors, n_planes, seed), users, match=banding.match
        )
    )
    return build_report(
        write_tuples(
            predictions.selectExpr("user_id", "recipe_id AS item_id", "prediction"),
            output,
        )
    )
