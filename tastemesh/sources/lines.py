"""Read text files into a DataFrame of ``line_id``, ``file_name`` and ``line_text``, one row per physical line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastemesh.operators.ordering import number_rows_by_block
from tastemesh.sources.tables import LINES_SCHEMA, is_table_path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a text file, directory or glob pattern, or from a ``.parquet`` table of lines.

    ``line_id`` starts at 1 and increases across files in file name order, so a higher ID means a
    later line. Large files are still read in parallel splits, and the text is not shuffled.
    """
    if is_table_path(path):
        return spark.read.schema(LINES_SCHEMA).parquet(path)
    return assign_line_ids(with_split_metadata(spark.read.text(path)))


def with_split_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text source with its file path and input split offset."""
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def assign_line_ids(lines_df: DataFrame, first_id: int = 1) -> DataFrame:
    """Add a sequential ``line_id`` to the output of ``with_split_metadata``, which must still be in read order."""
    numbered_df = number_rows_by_block(
        lines_df, ["file_name", "split_start"], "position"
    )
    return numbered_df.select(
        (col("position") + first_id).alias("line_id"), "file_name", "line_text"
    )
