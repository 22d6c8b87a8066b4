"""Streaming queries that process all available files. Rerun with the same ``output`` to resume with new files."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.plans.inputs import N_PLANES, load_latest_ratings
from tastemesh.sources.tables import stream_table
from tastemesh.storage.scratch import new_persistent_path
from tastemesh.streaming.ingest import IngestedRatings
from tastemesh.streaming.monitors import DailyActivity, PredictionMonitor
from tastemesh.streaming.running_sums import CoRatings, RecipeMeans, RecipeSignatures


def stream_ingest_interactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest a stream of raw rating lines, keeping the latest rating per user and recipe."""
    table = IngestedRatings(spark, output or new_persistent_path(spark, "live_ratings"))
    return table.catch_up(stream_table(spark, data_dir, "interaction_lines"))


def stream_recipe_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each recipe's rating count, mean and squared norm."""
    table = RecipeMeans(spark, output or new_persistent_path(spark, "live_means"))
    return table.catch_up(stream_table(spark, data_dir, "ratings"))


def stream_lsh_signatures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each recipe's LSH signature."""
    table = RecipeSignatures(
        spark, output or new_persistent_path(spark, "live_signatures"), N_PLANES
    )
    return table.catch_up(stream_table(spark, data_dir, "ratings"))


def stream_co_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the common rater count and dot product of each recipe pair."""
    table = CoRatings(spark, output or new_persistent_path(spark, "live_co_ratings"))
    return table.catch_up(stream_table(spark, data_dir, "ratings"))


def stream_daily_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the daily counts of total, valid and late-arriving rows, and the daily mean rating."""
    table = DailyActivity(spark, output or new_persistent_path(spark, "live_activity"))
    return table.catch_up(stream_table(spark, data_dir, "ratings"))


def stream_prediction_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each rating in the change feed against the model built from the rating log."""
    table = PredictionMonitor(
        spark,
        output or new_persistent_path(spark, "live_scores"),
        load_latest_ratings(spark, data_dir),
    )
    return table.catch_up(stream_table(spark, data_dir, "rating_changes"))
