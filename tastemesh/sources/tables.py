"""Schemas and readers for the recipe site's tables, each stored as ``NAME.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh import settings
from tastemesh.storage import files

LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_text STRING"

SCHEMAS = {
    "ratings": (
        "rating_id BIGINT, user_id BIGINT, recipe_id BIGINT, rating DOUBLE, "
        "rated_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, review STRING"
    ),
    "rating_changes": (
        "change_id BIGINT, user_id BIGINT, recipe_id BIGINT, change_kind STRING, rating DOUBLE, "
        "changed_at TIMESTAMP_NTZ"
    ),
    "recipes": (
        "recipe_id BIGINT, recipe_name STRING, cook_minutes INT, contributor_id BIGINT, submitted DATE, "
        "tags ARRAY<STRING>, nutrition ARRAY<DOUBLE>"
    ),
    "recipe_ingredients": "recipe_id BIGINT, calorie_level STRING, ingredient_ids STRING",
    "target_users": "user_id BIGINT",
    "interaction_lines": LINES_SCHEMA,
    "indexed_lines": f"{LINES_SCHEMA}, split_name STRING",
    "recipe_lines": LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def is_table_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream that picks up both existing and new files."""
    path = table_path(data_dir, name)
    if not files.is_folder(spark, path):
        # The file stream source accepts a directory or a glob pattern, but not a single file path.
        path = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name])
    max_bytes = settings.get_batch_bytes(spark)
    return (
        reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader
    ).parquet(path)
