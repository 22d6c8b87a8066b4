"""Tests for the text file parsers. The malformed lines are synthetic test data."""

import csv
import io
import random
from datetime import date

import pytest

from tastemesh.settings import configured
from tastemesh.sources.lines import read_lines
from tastemesh.sources.rating_files import (
    parse_dated_ratings_by_item,
    parse_indexed_ratings,
    parse_quoted_ratings,
    parse_ratings,
    get_rejected_lines,
    write_indexed_files,
)
from tests.support import create_df, create_lines_df, collect_tuples

EXPECTED_STATUS_BY_LINE = {
    "user_id,recipe_id,date,rating,review": "header",
    "userId,recipeId,date,rating": "bad_user_id",
    "1,2,2023-08-20,4.0": (1, 2, 4.0),
    '1,2,2023-08-20,4,"good, quick"': (1, 2, 4.0),
    "1,4,2023-08-20,": "too_few_fields",
    "1,4,2023-08-20,,,,,,,": "too_few_fields",
    "1,4,2023-08-20,,x": "bad_rating",
    "1,2,2023-08-20,-3": "bad_rating",
    "1,2,2023-08-20,4.": "bad_rating",
    "1,2,2023-08-20,1e1": "bad_rating",
    "1,2,2023-08-20, 4": "bad_rating",
    "1,2,2023-08-20,4\r": "bad_rating",
    "a1,2,2023-08-20,4": "bad_user_id",
    ",2,2023-08-20,4": "bad_user_id",
    "1,２,2023-08-20,4": "bad_recipe_id",
    "1,9223372036854775808,2023-08-20,4": "bad_recipe_id",
    "99999999999,002,no date,4": (99999999999, 2, 4.0),
    "": "too_few_fields",
}


def test_each_line_is_accepted_or_rejected_with_reason(spark):
    lines_df = create_lines_df(spark, EXPECTED_STATUS_BY_LINE)
    accepted = [
        (row.line_id, (row.user_id, row.recipe_id, row.rating))
        for row in parse_ratings(lines_df).collect()
    ]
    rejected = collect_tuples(get_rejected_lines(lines_df), "line_id", "reason")
    assert sorted(accepted + rejected) == list(
        enumerate(EXPECTED_STATUS_BY_LINE.values(), 1)
    )


def test_indexed_lines_require_valid_item_id(spark):
    lines_df = create_lines_df(
        spark, ["1,2,2023-08-20,4,7", "1,2,2023-08-20,4,7,9", "1,2,2023-08-20,4,7,x"]
    )
    assert collect_tuples(parse_indexed_ratings(lines_df), "line_id", "item_id") == [
        (2, 9)
    ]


def test_line_with_malformed_date_does_not_override_valid_line(spark):
    lines_df = create_lines_df(
        spark, ["1,2,2023-08-20,4,7,9", "1,2,20/08/2023,1,7,9", "1,3,7-99-0,2,7,8"]
    )
    assert sorted(collect_tuples(parse_dated_ratings_by_item(lines_df))) == [
        (1, 8, 2.0, 10168.0),
        (1, 9, 4.0, 2023276.0),
    ]


def test_long_multiline_review_is_parsed_as_one_record(spark):
    review = 'so "good", truly\n' * 20_000
    lines_df = create_lines_df(
        spark, ('1,2,2020-01-01,5,"' + review.replace('"', '""') + '"').split("\n")
    )
    assert collect_tuples(parse_quoted_ratings(lines_df)) == [(1, 1, 2, 5.0, review)]


def test_line_ids_are_sequential_across_files_and_splits(spark, tmp_path):
    lines = [f"line {i}" if i % 7 else "" for i in range(900)]
    for file_name, file_lines in {"b.csv": lines[200:], "a.csv": lines[:200]}.items():
        (tmp_path / file_name).write_text("\n".join(file_lines) + "\n")
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        lines_df = read_lines(spark, str(tmp_path))
    assert sorted(collect_tuples(lines_df, "line_id", "line_text")) == list(
        enumerate(lines, 1)
    )


def test_indexed_files_round_trip_losslessly(spark, tmp_path):
    ratings = [4.0, 0.0, -0.0, 0.1 + 0.2, 1e-5, 1.5e9, 5e-324]
    rows = [
        (7, recipe, date(2020, 1, 2) if recipe else None, rating, 0, recipe)
        for recipe, rating in enumerate(ratings)
    ]
    schema = "user_id BIGINT, recipe_id BIGINT, rated_on DATE, rating DOUBLE, user_index BIGINT, item_id BIGINT"
    write_indexed_files(create_df(spark, rows, schema), str(tmp_path / "out"))
    lines_df = read_lines(spark, str(tmp_path / "out"))
    assert (
        lines_df.orderBy("line_id").first().line_text
        == "user_id,recipe_id,date,rating,u,i"
    )
    assert sorted(
        collect_tuples(parse_indexed_ratings(lines_df), "item_id", "rating")
    ) == list(enumerate(ratings))
