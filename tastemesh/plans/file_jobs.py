"""The file-to-file jobs, run on the line tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.jobs import accuracy, conversion, serving
from tastemesh.operators.recommendation import N_NEAREST_NEIGHBOURS
from tastemesh.plans.inputs import N_PLANES, target_users
from tastemesh.sources.tables import table_path
from tastemesh.storage.scratch import new_persistent_path


def recommend_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """From raw rating files to each target user's five best unrated recipes, saved as text."""
    output = output or new_persistent_path(spark, "recommendations")
    ratings_path = table_path(data_dir, "interaction_lines")
    return serving.recommend_recipes(
        spark, ratings_path, target_users(spark, data_dir), output
    ).rows


def recommend_top_k_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """The same, with each prediction from only the user's two most similar recipes."""
    output = output or new_persistent_path(spark, "recommendations")
    ratings_path = table_path(data_dir, "interaction_lines")
    users = target_users(spark, data_dir)
    return serving.recommend_recipes(
        spark, ratings_path, users, output, k=N_NEAREST_NEIGHBOURS
    ).rows


def nearest_two_prediction_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the target users' unrated recipes from each recipe's two nearest recipes overall, saved as text."""
    output = output or new_persistent_path(spark, "nearest_predictions")
    ratings_path = table_path(data_dir, "interaction_lines")
    return serving.predict_from_nearest(
        spark, ratings_path, target_users(spark, data_dir), output
    ).rows


def lsh_prediction_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the target users' unrated items from candidates in four bands of five planes, saved as text."""
    output = output or new_persistent_path(spark, "candidate_predictions")
    ratings_path = table_path(data_dir, "indexed_lines")
    return serving.predict_from_candidates(
        spark, ratings_path, N_PLANES, 4, target_users(spark, data_dir), output
    ).rows


def lsh_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's prediction error when only items with equal signatures may be neighbours."""
    return accuracy.evaluate_candidates(
        spark, table_path(data_dir, "indexed_lines"), N_PLANES, n_bands=1
    ).announced()


def rating_profile_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's prediction error under the exact cosine of uncentred ratings."""
    return accuracy.evaluate_rating_profile(
        spark, table_path(data_dir, "indexed_lines")
    ).rows


def date_profile_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's prediction error when items are compared by rating and rating date."""
    return accuracy.evaluate_date_profile(
        spark, table_path(data_dir, "indexed_lines")
    ).rows


def nutrition_profile_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's prediction error when recipes are compared by rating and nutrition."""
    paths = table_path(data_dir, "indexed_lines"), table_path(data_dir, "recipe_lines")
    return accuracy.evaluate_nutrition_profile(spark, *paths).rows


def profile_lsh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's candidate pairs and error when their date and nutrition profiles are hashed on twenty planes."""
    paths = table_path(data_dir, "ratings"), table_path(data_dir, "recipes")
    return accuracy.evaluate_hashed_profiles(spark, *paths, N_PLANES, n_bands=1).rows


def rescaled_error_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Squared errors of the known ratings under similarities rescaled to 0..1, saved as text."""
    output = output or new_persistent_path(spark, "squared_errors")
    return accuracy.evaluate_rescaled(
        spark, table_path(data_dir, "interaction_lines"), output
    ).announced()


def signature_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overall error of the signature cosine against the exact cosine."""
    return accuracy.evaluate_signatures(
        spark, table_path(data_dir, "indexed_lines"), N_PLANES
    ).rows


def export_shifted_ratings_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Indexed rating files as user, item and rating minus one, saved as text."""
    output = output or new_persistent_path(spark, "shifted_ratings")
    return conversion.export_shifted_ratings(
        spark, table_path(data_dir, "indexed_lines"), output
    ).rows


def export_centred_ratings_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raw rating files as ratings minus their recipe's mean, saved as tab-separated text."""
    output = output or new_persistent_path(spark, "centred_ratings")
    return conversion.export_centred_ratings(
        spark, table_path(data_dir, "interaction_lines"), output
    ).rows


def export_similarities_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """From raw rating files to the centred cosine of all co-rated recipes, saved as text."""
    output = output or new_persistent_path(spark, "similarities")
    return conversion.export_similarities(
        spark, table_path(data_dir, "interaction_lines"), output
    ).rows


def prepare_ingredients_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Number the ingredient names of the raw recipe files, and save the prepared recipe file."""
    output = output or new_persistent_path(spark, "prepared_recipes")
    return conversion.prepare_ingredients(
        spark, table_path(data_dir, "recipe_lines"), output
    ).rows


def ingredient_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct ingredient ids of the prepared recipe file, and their number."""
    return conversion.list_ingredients(
        spark, table_path(data_dir, "recipe_ingredients")
    ).rows
