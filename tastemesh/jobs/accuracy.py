"""Jobs that evaluate how well known ratings are predicted from the same user's other ratings.

Similarities are computed without a holdout set, so the metrics are in-sample. For accuracy on unseen
ratings use ``operators.evaluation.held_out_error``. Jobs that accept ``users`` default to all users.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, sqrt, zeroifnull

from tastemesh.functions.numeric import absolute_error, sum_or_zero
from tastemesh.functions.signatures import DEFAULT_SEED
from tastemesh.functions.text import encode_date
from tastemesh.functions.vectors import entries
from tastemesh.jobs.report import Report, build_report
from tastemesh.operators.evaluation import (
    error_metrics,
    error_per_user,
    union_with_labels,
)
from tastemesh.operators.hashed_profiles import hashed_profile_error
from tastemesh.operators.heavy_users import WeightingConfig
from tastemesh.operators.known_ratings import predict_rated, predict_weighted
from tastemesh.operators.lsh import (
    BandingScheme,
    get_candidate_vectors,
    count_collisions,
    signatures,
)
from tastemesh.operators.lsh_tuning import compare_with_signatures
from tastemesh.operators.nutrition import N_NUTRIENTS, filter_valid_nutrition
from tastemesh.operators.prediction import build_rated_evidence, predict_known_ratings
from tastemesh.operators.profiles import predict_by_nutrition, predict_by_profile
from tastemesh.operators.ratings import (
    RATING_KEYS,
    get_latest_ratings,
    build_rating_vectors,
    filter_ratings_by_users,
    count_rated_recipes,
    filter_to_recipes_rated_by,
    with_recipe_columns,
)
from tastemesh.operators.similarity import DAMPING, rescaled
from tastemesh.sources.lines import read_lines
from tastemesh.sources.rating_files import (
    parse_dated_ratings_by_item,
    parse_ratings_by_item,
    parse_ratings_by_recipe,
)
from tastemesh.sources.recipe_files import latest_nutrition
from tastemesh.sources.tables import SCHEMAS
from tastemesh.storage.exports import write_tuples
from tastemesh.storage.scratch import materialise, materialise_large


def _load_item_vectors(
    spark: SparkSession, ratings_path: str, centred: bool
) -> DataFrame:
    return build_rating_vectors(
        parse_ratings_by_item(read_lines(spark, ratings_path)), centred=centred
    )


def _filter_by_users(df: DataFrame, users: DataFrame | None) -> DataFrame:
    return df if users is None else filter_ratings_by_users(df, users)


def _filter_to_rated_recipes(vectors: DataFrame, users: DataFrame | None) -> DataFrame:
    """Filter to the recipes rated by ``users``, if given, since similarities are only needed among those."""
    return vectors if users is None else filter_to_recipes_rated_by(vectors, users)


def _count_unrated_cells(ratings: DataFrame, users: DataFrame | None) -> dict[str, int]:
    """Count the unrated (user, recipe) pairs for ``users``, if given, over recipes with at least one rating."""
    if users is None:
        return {}
    rated_counts = (
        users.select("user_id")
        .distinct()
        .join(ratings.groupBy("user_id").count(), "user_id", "left")
    )
    unrated_counts = rated_counts.select(
        (count_rated_recipes(ratings) - zeroifnull("count")).alias("n")
    )
    return {"recipes_to_predict": unrated_counts.agg(sum_or_zero("n")).first()[0]}


def evaluate_candidates(
    spark: SparkSession,
    ratings_path: str,
    n_planes: int,
    n_bands: int,
    users: DataFrame | None = None,
    seed: int = DEFAULT_SEED,
    centred: bool = False,
) -> Report:
    """Report per-user error with neighbours limited to LSH candidates, and the number of candidate pairs.

    With multiple bands the metric is ``band_collisions``, which counts a pair once per matching band.
    """
    banding = BandingScheme(n_planes, n_bands)
    vectors = _load_item_vectors(spark, ratings_path, centred)
    item_signatures = signatures(vectors, n_planes, seed, "value")
    candidates = _filter_to_rated_recipes(
        get_candidate_vectors(vectors, item_signatures, banding), users
    )
    if n_bands == 1:
        errors = predict_rated(candidates, within=["signature"])
    else:
        errors = predict_known_ratings(build_rated_evidence(candidates, banding.match))
    metrics = {
        "candidate_pairs" if n_bands == 1 else "band_collisions": count_collisions(
            item_signatures, banding
        )
    }
    return build_report(
        error_per_user(_filter_by_users(vectors, users), errors),
        **metrics,
        **_count_unrated_cells(vectors, users),
    )


def evaluate_rating_profile(
    spark: SparkSession,
    ratings_path: str,
    users: DataFrame | None = None,
    centred: bool = False,
) -> Report:
    """Report per-user error using the exact cosine similarity of ratings, and each user's unrated item count."""
    vectors = _load_item_vectors(spark, ratings_path, centred)
    user_errors = error_per_user(
        _filter_by_users(vectors, users),
        predict_rated(_filter_to_rated_recipes(vectors, users)),
    )
    n_unrated = (count_rated_recipes(vectors) - col("n_rated")).alias("n_unrated")
    return build_report(
        user_errors.select(
            "user_id", "n_rated", n_unrated, "n_predicted", "rmse", "mae"
        )
    )


def evaluate_date_profile(
    spark: SparkSession, ratings_path: str, users: DataFrame | None = None
) -> Report:
    """Report per-user error with item similarity based only on the user's rating and its date."""
    ratings = materialise(parse_dated_ratings_by_item(read_lines(spark, ratings_path)))
    user_ratings = _filter_by_users(ratings, users)
    errors = predict_by_profile(user_ratings, [col("date_code")])
    return build_report(
        error_per_user(user_ratings, errors), **_count_unrated_cells(ratings, users)
    )


def evaluate_nutrition_profile(
    spark: SparkSession,
    ratings_path: str,
    recipes_path: str,
    users: DataFrame | None = None,
) -> Report:
    """Report per-user error with recipe similarity based on the user's rating and the recipe's nutrition."""
    ratings = materialise_large(
        parse_ratings_by_recipe(read_lines(spark, ratings_path))
    )
    nutrition = materialise_large(latest_nutrition(read_lines(spark, recipes_path)))
    enriched_ratings = materialise(
        with_recipe_columns(_filter_by_users(ratings, users), nutrition)
    )
    return build_report(
        error_per_user(enriched_ratings, predict_by_nutrition(enriched_ratings)),
        **_count_unrated_cells(ratings, users),
    )


def evaluate_hashed_profiles(
    spark: SparkSession,
    ratings_table: str,
    recipes_table: str,
    n_planes: int,
    n_bands: int,
    seed: int = DEFAULT_SEED,
) -> Report:
    """Report per-user candidate pairs and error using LSH on publication date and nutrition profiles.

    The inputs are the rating log and recipe catalogue Parquet tables.
    """
    banding = BandingScheme(n_planes, n_bands)
    ratings = materialise(
        get_latest_ratings(spark.read.schema(SCHEMAS["ratings"]).parquet(ratings_table))
    )
    recipes = spark.read.schema(SCHEMAS["recipes"]).parquet(recipes_table)
    nutrients = {
        f"nutrition{index}": value
        for index, value in enumerate(entries("nutrition", N_NUTRIENTS), 1)
    }
    profiles = {
        "date": (
            recipes.select("recipe_id", "submitted").dropna(),
            {"date": encode_date("submitted")},
        ),
        "nutrition": (filter_valid_nutrition(recipes), nutrients),
    }
    errors = {
        name: hashed_profile_error(
            with_recipe_columns(ratings, recipe_attributes), features, banding, seed
        )
        for name, (recipe_attributes, features) in profiles.items()
    }
    return build_report(union_with_labels("profile", errors))


def evaluate_rescaled(spark: SparkSession, ratings_path: str, output: str) -> Report:
    """Write each rating's squared error with similarities rescaled to [0, 1], and report the RMSE.

    After rescaling, dissimilar recipes still have some weight, so nearly every rating gets a prediction.
    """
    vectors = build_rating_vectors(
        parse_ratings_by_recipe(read_lines(spark, ratings_path)), centred=True
    )
    errors = predict_weighted(vectors, WeightingConfig(damping=DAMPING, weigh=rescaled))
    errors = errors.withColumn("squared_error", col("abs_error") ** 2)
    output_df = write_tuples(
        errors.select(*RATING_KEYS, "prediction", "truth", "squared_error"), output
    )
    return build_report(
        output_df, rmse=output_df.agg(sqrt(avg("squared_error"))).first()[0]
    )


def evaluate_signatures(
    spark: SparkSession, ratings_path: str, n_planes: int, seed: int = DEFAULT_SEED
) -> Report:
    """Report the overall error of the signature cosine against the exact cosine across all co-rated pairs."""
    pairs = compare_with_signatures(
        _load_item_vectors(spark, ratings_path, centred=False), n_planes, seed
    )
    errors = pairs.select(
        absolute_error("signature_cosine", "exact_cosine").alias("abs_error")
    )
    return build_report(errors.agg(*error_metrics("n_pairs")))
