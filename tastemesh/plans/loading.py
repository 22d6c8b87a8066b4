"""Queries that load and validate the text input files."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.jobs import conversion
from tastemesh.operators.audits import describe_splits, find_index_conflicts
from tastemesh.operators.nutrition import explode_nutrition
from tastemesh.sources.lines import read_lines
from tastemesh.sources.rating_files import parse_indexed_ratings, parse_quoted_ratings
from tastemesh.sources.recipe_files import parse_nutrition
from tastemesh.sources.tables import read_table, table_path
from tastemesh.storage.scratch import new_persistent_path


def parse_interactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw rating files into a typed table with one row per valid line."""
    output = output or new_persistent_path(spark, "typed_ratings")
    return conversion.load_ratings(
        spark, table_path(data_dir, "interaction_lines"), output
    ).rows


def rejected_interactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the raw rating lines that jobs skip, with a rejection reason for each."""
    output = output or new_persistent_path(spark, "quarantine")
    return conversion.quarantine_ratings(
        spark, table_path(data_dir, "interaction_lines"), output
    ).rows


def load_quoted_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw rating files as quoted CSV, keeping reviews intact."""
    return parse_quoted_ratings(
        read_lines(spark, table_path(data_dir, "interaction_lines"))
    )


def load_quoted_recipes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw recipe files as quoted CSV and save them as a typed catalogue table."""
    output = output or new_persistent_path(spark, "typed_recipes")
    return conversion.load_recipes(
        spark, table_path(data_dir, "recipe_lines"), output
    ).rows


def recipe_nutrition_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the seven nutrition features from each valid line of the raw recipe files."""
    return explode_nutrition(
        parse_nutrition(read_lines(spark, table_path(data_dir, "recipe_lines")))
    )


def split_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sizes, unseen items and training data leakage for the train, validation and test splits."""
    lines_df = read_table(spark, data_dir, "indexed_lines")
    return describe_splits(lines_df, parse_indexed_ratings(lines_df))


def index_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recipe IDs and item indexes in the indexed files that do not map one-to-one."""
    return find_index_conflicts(
        parse_indexed_ratings(read_table(spark, data_dir, "indexed_lines"))
    )
