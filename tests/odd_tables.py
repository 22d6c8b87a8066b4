"""Small synthetic versions of every table, covering nulls, duplicates, hot keys and malformed lines."""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tastemesh.sources.tables import table_path
from tests.support import make_skewed_ratings

NAN, INFINITY = float("nan"), float("inf")
MAX_ID = 2**63 - 1
START_TIME = datetime(2022, 1, 30, 23, 0)

_ID = pa.int64()
_NUMBER = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_LINE_COLUMNS = {"line_id": _ID, "file_name": _TEXT, "line_text": _TEXT}
_USER_RECIPE_COLUMNS = {"user_id": _ID, "recipe_id": _ID}
TABLE_COLUMNS = {
    "ratings": {
        "rating_id": _ID,
        **_USER_RECIPE_COLUMNS,
        "rating": _NUMBER,
        "rated_at": _TIME,
        "received_at": _TIME,
        "review": _TEXT,
    },
    "rating_changes": {
        "change_id": _ID,
        **_USER_RECIPE_COLUMNS,
        "change_kind": _TEXT,
        "rating": _NUMBER,
        "changed_at": _TIME,
    },
    "recipes": {
        "recipe_id": _ID,
        "recipe_name": _TEXT,
        "cook_minutes": pa.int32(),
        "contributor_id": _ID,
        "submitted": pa.date32(),
        "tags": pa.list_(_TEXT),
        "nutrition": pa.list_(_NUMBER),
    },
    "recipe_ingredients": {
        "recipe_id": _ID,
        "calorie_level": _TEXT,
        "ingredient_ids": _TEXT,
    },
    "target_users": {"user_id": _ID},
    "interaction_lines": _LINE_COLUMNS,
    "indexed_lines": {**_LINE_COLUMNS, "split_name": _TEXT},
    "recipe_lines": _LINE_COLUMNS,
}

EDGE_CASE_RATINGS = [
    *[(user, 50, 4.1) for user in (1, 2, 3)],
    *[(user, 51, 0.0) for user in (1, 4)],
    *[(5, recipe, 3.0) for recipe in (52, 53, 54)],
    *[(user, 1, float(user % 5)) for user in range(10, 40)],
    (70, 55, 2.0),
    (MAX_ID, MAX_ID, 10.0),
    (MAX_ID, 0, 1.0),
    (6, MAX_ID, 2.0),
]

MALFORMED_LINES = [
    "﻿user_id,recipe_id,date,rating,review",
    "userId,recipeId,date,rating",
    "",
    ",,,,,,,,",
    ",,,,,,,,x",
    "1,2,2020-01-01,",
    "1,2,2020-01-01,,0,2",
    "1;2;2020-01-01;4",
    "+1,2,2020-01-01,4,0,2",
    "1, 2,2020-01-01,4,0,2",
    "1,２,2020-01-01,4,0,2",
    "9223372036854775808,2,2020-01-01,4,0,2",
    "1,2,2020-01-01,4.,0,2",
    "1,2,2020-01-01,1e1,0,2",
    "1,2,2020-01-01,-3,0,2",
    "0000000000000000000007,003,2021-02-29,04.50,0,03",
    "7,4,2020-1-5,0,0,4,,,",
    "7,5,0-0-0,0,0,5",
    "7,6,0000-00-00,3,0,6",
    "7,8,0-0-1,5000,0,8",
    "8,7,someday,2,0,9",
    "8,9,2020-01-01,2,0",
]


def _ratings(rng):
    invalid_ratings = [
        (None, 0, 4.0),
        (1, None, 4.0),
        *[(1, 0, value) for value in (None, NAN, INFINITY, -1.0)],
        (71, 56, NAN),
    ]
    rows = []
    for rating_id, row in enumerate(
        make_skewed_ratings(1)
        + EDGE_CASE_RATINGS
        + [(-3, -8, 4.0), (-3, 0, 2.0)]
        + invalid_ratings
    ):
        rated_at = START_TIME + timedelta(hours=7 * rating_id)
        received_at = rated_at + timedelta(hours=rng.choice([0, 1, 24, 25, 900]))
        rows.append(
            (
                rating_id,
                *row,
                rated_at if rating_id % 29 else None,
                received_at if rating_id % 31 else None,
                None,
            )
        )
    rows += rng.sample(rows, 20) + [rows[3]] * 100
    rng.shuffle(rows)
    return rows


def _make_rating_changes(rng):
    operations = [
        ("set", 1.0),
        ("set", 4.5),
        ("set", 0.0),
        ("delete", None),
        ("delete", 3.0),
        ("SET", 2.0),
        (None, 2.0),
    ]
    operations += [("set", None), ("set", -1.0), ("set", NAN)]
    changes = [
        (rng.randrange(12), rng.randrange(8), *rng.choice(operations))
        for _ in range(90)
    ]
    changes += [
        (5, 52, "delete", None),
        (70, 55, "delete", None),
        (4, 51, "set", 2.0),
        (80, 57, "set", 5.0),
    ]
    changes += [(80, 0, "set", 1.0), (None, 0, "delete", None), (1, None, "set", 3.0)]
    rows = [
        (change_id, *change, START_TIME) for change_id, change in enumerate(changes)
    ]
    rows += rows[:10]
    rng.shuffle(rows)
    return rows


def _make_nutrition(rng):
    return [
        round(rng.uniform(50, 900), 1),
        *(float(rng.randrange(80)) for _ in range(6)),
    ]


def _make_recipes(rng):
    edge_case_nutrition = {
        2: None,
        3: [1.0] * 6,
        4: [1.0] * 6 + [None],
        5: [1.0] * 6 + [NAN],
        6: [0.0] * 7,
        7: [0.0] * 7,
        8: [0.0, 9.0, 0.0, 0.0, 0.0, 0.0, 0.0],
        9: [-400.0, 5.0, -7.0, 1.0, 1.0, 1.0, 1.0],
        51: [0.0] * 7,
    }
    return [
        (
            recipe,
            f"dish {recipe}",
            10,
            None,
            (
                date(2005 + recipe % 16, 1 + recipe % 12, 1 + recipe % 28)
                if recipe % 11 != 10
                else None
            ),
            rng.choice([None, [], ["soup", "soup"], ["cake", None, ""]]),
            edge_case_nutrition.get(recipe, _make_nutrition(rng)),
        )
        for recipe in range(66)
        if recipe != 12
    ]


def _make_ingredients(rng):
    rows = [
        (recipe, "1", str([0, *rng.sample(range(1, 9), rng.randint(0, 6))]))
        for recipe in range(45)
    ]
    edge_case_lists = [
        None,
        "",
        "[",
        "[]",
        "[1, 1, 2]",
        "[1, 23",
        "[1,2, 3]",
        "[1,  2, , é, 😀]",
    ]
    return (
        rows
        + rows[:3]
        + [(40 + i, None, text) for i, text in enumerate(edge_case_lists)]
        + [(None, "0", "[77, 1]")]
    )


def _assign_line_ids(files):
    lines = [(name, text) for name, texts in files.items() for text in texts]
    return [(3 * i + 1, name, text) for i, (name, text) in enumerate(lines)]


def _format_rating_lines(ratings, make_suffix):
    return [
        f"{user},{recipe},2019-{1 + user % 12:02}-1{recipe % 9},{rating},{make_suffix(recipe)}"
        for user, recipe, rating in ratings
    ]


def _make_interaction_lines(rng):
    reviews = [
        "",
        "fine",
        '"good, ""quick"""',
        '"first\n\n3,4,2020-01-01,1,inside\nlast "',
        '""',
        '"très"x',
    ]
    records = _format_rating_lines(
        make_skewed_ratings(2) + EDGE_CASE_RATINGS, lambda _: rng.choice(reviews)
    )
    header = "user_id,recipe_id,date,rating,review"
    unclosed_quote_lines = ['9,9,2020-01-01,5,"never closed', "9,10,2020-01-01,5,"]
    return _assign_line_ids(
        {
            "b.csv": [
                header,
                *"\n".join(records[:120]).split("\n"),
                *unclosed_quote_lines,
            ],
            "a.csv": [*MALFORMED_LINES, *"\n".join(records[100:]).split("\n")],
        }
    )


def _make_indexed_lines():
    def to_csv_lines(ratings):
        return [
            "user_id,recipe_id,date,rating,u,i",
            *_format_rating_lines(ratings, lambda recipe: f"0,{recipe % 1000}"),
        ]

    files = {
        "train": to_csv_lines(make_skewed_ratings(3) + EDGE_CASE_RATINGS)
        + MALFORMED_LINES,
        "test": to_csv_lines(
            make_skewed_ratings(4)[::5] + [(90, 0, 3.0), (1, 90, 3.0)]
        ),
        "Train": to_csv_lines(make_skewed_ratings(5)[::9]),
        "validation": to_csv_lines([]),
    }
    return [
        (line_id, f"{split}.csv", text, split)
        for line_id, split, text in _assign_line_ids(files)
    ]


def _make_recipe_lines(rng):
    def format_record(
        name,
        recipe,
        nutrition,
        minutes="10",
        submitted="2011-03-04",
        description="plain",
        ingredients="[]",
    ):
        tags_field, nutrition_field, ingredients_field = (
            '"' + str(value).replace('"', '""') + '"'
            for value in (["a", "b"], nutrition, ingredients)
        )
        return f"{name},{recipe},{minutes},1,{submitted},{tags_field},{nutrition_field},1,[],{description},{ingredients_field},0"

    records = [
        format_record(f"dish {recipe}", recipe, _make_nutrition(rng))
        for recipe in [*range(35), 0, 1, 99]
    ]
    records += [
        format_record(
            '"soup, cold"', 36, _make_nutrition(rng), description='"two\n""lines"""'
        ),
        format_record(
            "cake [new]",
            37,
            _make_nutrition(rng),
            minutes="2147483648",
            submitted="2011-02-30",
        ),
        format_record(
            "name day tart",
            38,
            _make_nutrition(rng),
            minutes="",
            submitted="2011-3-4",
            description="",
        ),
        format_record("", 2, [0.0] * 7),
        format_record("x", 3, [-300.0, 1, 2, 3, 4, 5, 6]),
        format_record("x", 4, [1.0] * 6),
        format_record("x", 5, [1.0] * 8),
        format_record("x", 6, "[1,2 ,  3,4,5,6,7]"),
        format_record("x", 7, "[1, 2, 3, 4, 5, 6, 7, many]"),
        format_record("x", "", _make_nutrition(rng)),
        format_record("x", 60, "[]", ingredients="['superseded']"),
        format_record(
            "x",
            60,
            "[]",
            ingredients="['salt', \"baker's yeast\", '', 'oil, olive', 'salt']",
        ),
        format_record("x", 61, "[]", ingredients="['salt', ' salt', 'Salt', 'épice']"),
        format_record("x", 62, "[]", ingredients="['salt', \"never closed, 'sugar']"),
        "x,8,[][1, 2, 3, 4, 5, 6, 7",
    ]
    header = "name,id,minutes,contributor_id,submitted,tags,nutrition,n_steps,steps,description,ingredients,n_ingredients"
    return _assign_line_ids({"r.csv": [header, *"\n".join(records).split("\n")]})


def build_tables():
    rng = random.Random(7)
    return {
        "ratings": _ratings(rng),
        "rating_changes": _make_rating_changes(rng),
        "recipes": _make_recipes(rng),
        "recipe_ingredients": _make_ingredients(rng),
        "target_users": [(user,) for user in (0, 1, 1, 5, 7, 58, 70, 404, MAX_ID)],
        "interaction_lines": _make_interaction_lines(rng),
        "indexed_lines": _make_indexed_lines(),
        "recipe_lines": _make_recipe_lines(rng),
    }


def write_rows(path, name, rows):
    columns = TABLE_COLUMNS[name]
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        ),
        path,
    )


def write_tables(data_dir, tables):
    for name, rows in tables.items():
        write_rows(table_path(str(data_dir), name), name, rows)
    return str(data_dir)
