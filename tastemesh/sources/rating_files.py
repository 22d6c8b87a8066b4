"""Parsers for rating files.

Raw files contain ``user_id,recipe_id,date,rating,review``. Indexed files contain
``user_id,recipe_id,date,rating,u,i``, where ``u`` and ``i`` are zero-based user and recipe indexes.
Except in ``parse_quoted_ratings``, each line is parsed independently and split on commas, which is
safe because all numeric fields precede the review. Malformed lines are skipped and never fail a job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, get, regexp_replace, split, when

from tastemesh.functions.text import (
    with_pushdown_barrier,
    encode_loose_date,
    parse_unsigned_double,
    parse_unsigned_int,
)
from tastemesh.operators.ratings import RATING_KEYS, get_latest_records
from tastemesh.sources.quoted_csv import csv_field, csv_records, csv_text

# Field positions within a line, and header column names.
USER = 0
RECIPE = 1
DATE = 2
RATING = 3
REVIEW = 4
ITEM = 5
HEADER_PREFIX = "user_id"
INDEXED_HEADER = ("user_id", "recipe_id", "date", "rating", "u", "i")


def _parse_fields(lines_df: DataFrame) -> DataFrame:
    fields_df = lines_df.withColumn(
        "fields",
        with_pushdown_barrier(split("line_text", ",", len(INDEXED_HEADER) + 1)),
    )
    return fields_df.select(
        *lines_df.columns,
        parse_unsigned_int(get("fields", USER)).alias("user_id"),
        parse_unsigned_int(get("fields", RECIPE)).alias("recipe_id"),
        get("fields", DATE).alias("date_text"),
        parse_unsigned_double(get("fields", RATING)).alias("rating"),
        parse_unsigned_int(get("fields", ITEM)).alias("item_id"),
    )


def _is_valid_line() -> Column:
    return (
        col("user_id").isNotNull()
        & col("recipe_id").isNotNull()
        & col("rating").isNotNull()
    )


def parse_ratings(lines_df: DataFrame) -> DataFrame:
    """Parse lines with a valid ``user_id``, ``recipe_id`` and ``rating``. ``date_text`` is not validated."""
    return _parse_fields(lines_df).filter(_is_valid_line()).drop("line_text", "item_id")


def parse_indexed_ratings(lines_df: DataFrame) -> DataFrame:
    """Parse lines like ``parse_ratings``, but also require a valid ``item_id``."""
    return (
        _parse_fields(lines_df)
        .filter(_is_valid_line() & col("item_id").isNotNull())
        .drop("line_text")
    )


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that ``parse_ratings`` skips, each with the first matching rejection ``reason``."""
    line_text = col("line_text")
    # Trailing empty fields are not counted.
    has_enough_fields = line_text.rlike(rf"\A(?:[^,]*+,){{{RATING}}},*+[^,]")
    reason = (
        when(line_text.startswith(HEADER_PREFIX), "header")
        .when(~has_enough_fields, "too_few_fields")
        .when(col("user_id").isNull(), "bad_user_id")
        .when(col("recipe_id").isNull(), "bad_recipe_id")
        .otherwise("bad_rating")
    )
    return (
        _parse_fields(lines_df)
        .filter(~_is_valid_line())
        .select("line_id", "file_name", reason.alias("reason"), line_text)
    )


def _deduplicate_lines(
    parsed_df: DataFrame, *extra_columns: str, within: tuple[str, ...] = ()
) -> DataFrame:
    keys = [*within, *RATING_KEYS]
    return get_latest_records(
        parsed_df.select(*keys, "line_id", "rating", *extra_columns), keys, "line_id"
    ).drop("line_id")


def _parse_item_ratings(lines_df: DataFrame) -> DataFrame:
    return parse_indexed_ratings(lines_df).withColumn("recipe_id", col("item_id"))


def parse_ratings_by_recipe(lines_df: DataFrame) -> DataFrame:
    """Parse raw or indexed files into a rating matrix, keeping the last valid line per user and recipe."""
    return _deduplicate_lines(parse_ratings(lines_df))


def parse_ratings_by_item(lines_df: DataFrame, *within: str) -> DataFrame:
    """Parse indexed files into a rating matrix, using the item index as ``recipe_id``.

    The ``within`` columns are added to the deduplication key.
    """
    return _deduplicate_lines(_parse_item_ratings(lines_df), within=within)


def parse_dated_ratings_by_item(lines_df: DataFrame) -> DataFrame:
    """Parse like ``parse_ratings_by_item``, using only lines whose date can be encoded as a ``date_code``."""
    dated_df = _parse_item_ratings(lines_df).withColumn(
        "date_code", encode_loose_date(col("date_text"))
    )
    return _deduplicate_lines(
        dated_df.filter(col("date_code").isNotNull()), "date_code"
    )


def parse_quoted_ratings(lines_df: DataFrame) -> DataFrame:
    """Parse raw files as quoted CSV, so each ``review`` stays intact and is never misread as a rating."""
    records_df = csv_records(lines_df, REVIEW + 1).select(
        "line_id",
        parse_unsigned_int(csv_field(USER)).alias("user_id"),
        parse_unsigned_int(csv_field(RECIPE)).alias("recipe_id"),
        parse_unsigned_double(csv_field(RATING)).alias("rating"),
        csv_text(REVIEW).alias("review"),
    )
    return records_df.filter(_is_valid_line())


def write_indexed_files(indexed_df: DataFrame, output_dir: str) -> None:
    """Write ratings with ``rated_on``, ``user_index`` and ``item_id`` as CSV files for ``parse_indexed_ratings``."""
    default_text = F.abs("rating").cast("string")
    # The parser rejects scientific notation, so very large and very small ratings use fixed-point notation.
    fixed_point_text = regexp_replace(
        format_string("%.340f", "rating"), r"(?<=[0-9])0+\z", ""
    )
    rating_text = when(default_text.contains("E"), fixed_point_text).otherwise(
        default_text
    )
    output_df = indexed_df.select(
        *RATING_KEYS, "rated_on", rating_text, "user_index", "item_id"
    )
    output_df.toDF(*INDEXED_HEADER).write.csv(output_dir, header=True)
