"""Helpers for building small inputs and comparing results."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tastemesh import settings
from tastemesh.sources.tables import SCHEMAS, table_path

RATINGS_SCHEMA = "user_id BIGINT, recipe_id BIGINT, rating DOUBLE"

# Force small test inputs through the same code paths as very large tables.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    settings.ROWS_PER_TASK_KEY: 12,
    settings.TILE_ROWS_KEY: 4,
}


def create_df(spark, rows, schema):
    """Create a DataFrame backed by a local relation, so Spark has size statistics for it."""
    schema = DataType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def create_lines_df(spark, lines, file_name="a.csv"):
    rows = [(line_id, file_name, text) for line_id, text in enumerate(lines, 1)]
    return create_df(spark, rows, SCHEMAS["interaction_lines"])


def collect_tuples(rows, *columns):
    return [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, within a float tolerance. Non-float columns must identify a row."""

    def sort_rows(rows):
        return sorted(
            rows,
            key=lambda row: [
                repr(value) for value in row if not isinstance(value, float)
            ],
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        approx_row = [
            (
                pytest.approx(value, rel=tolerance, abs=1e-12)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        ]
        assert list(actual_row) == approx_row


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
        )
    return connection


def load_current_ratings(data_dir):
    """Return the latest valid ratings as (user, recipe, rating), oldest first, deduplicated in plain Python."""
    events = (
        connect_duckdb(data_dir)
        .sql("SELECT user_id, recipe_id, rating FROM ratings ORDER BY rating_id")
        .fetchall()
    )
    current = {}
    for user, recipe, rating in events:
        if None not in (user, recipe, rating) and 0 <= rating < float("inf"):
            current.pop((user, recipe), None)
            current[user, recipe] = rating
    return [(*key, rating) for key, rating in current.items()]


def make_skewed_ratings(seed, n_users=60, n_recipes=40, per_user=4):
    """Generate random ratings where user 0 rates nearly every recipe and nearly every user rates recipe 0."""
    rng = random.Random(seed)
    keys = {(0, recipe) for recipe in range(n_recipes - 2)} | {
        (user, 0) for user in range(n_users - 5)
    }
    for user in range(n_users):
        keys |= {
            (user, recipe)
            for recipe in rng.sample(range(n_recipes), rng.randint(1, per_user))
        }
    return [
        (*key, rng.choice([0.0, 1.0, 2.5, 3.0, 4.0, 4.0, 5.0, 5.0]))
        for key in sorted(keys)
    ]


class DenseMatrix:
    """Dense user-by-recipe rating matrix for computing brute-force reference results."""

    def __init__(self, rows):
        self.users = sorted({user for user, _, _ in rows})
        self.recipes = sorted({recipe for _, recipe, _ in rows})
        self.values = np.zeros((len(self.users), len(self.recipes)))
        self.rated = np.zeros(self.values.shape, bool)
        for user, recipe, rating in rows:
            index = self.users.index(user), self.recipes.index(recipe)
            self.values[index], self.rated[index] = rating, True

    def cosines(self, centred):
        """Return the recipe-by-recipe cosine similarity matrix, with zeros on the diagonal."""
        values = self.values
        if centred:
            values = np.where(self.rated, values - values.sum(0) / self.rated.sum(0), 0)
        norms = np.linalg.norm(values, axis=0)
        unit_vectors = np.divide(
            values, norms, out=np.zeros_like(values), where=norms > 1e-12
        )
        return unit_vectors.T @ unit_vectors * (1 - np.eye(len(self.recipes)))


def dense_pagerank(rows):
    """Solve the PageRank equations directly and return (recipe, degree, score) tuples."""
    matrix = DenseMatrix(rows)
    cosines = matrix.cosines(centred=True)
    has_edges = (cosines > 1e-9).any(0)
    weights = np.where(cosines > 1e-9, cosines, 0)[has_edges][:, has_edges]
    scores = np.linalg.solve(
        np.eye(len(weights)) - 0.85 * weights / weights.sum(0),
        np.full(len(weights), 0.15),
    )
    return list(
        zip(
            np.array(matrix.recipes)[has_edges].tolist(),
            (weights > 0).sum(0).tolist(),
            scores,
        )
    )


def load_valid_nutrition(data_dir):
    rows = connect_duckdb(data_dir).sql(
        "SELECT recipe_id, nutrition FROM recipes WHERE len(nutrition) = 7 ORDER BY 1"
    )
    return {
        recipe: amounts
        for recipe, amounts in rows.fetchall()
        if np.isfinite(np.array(amounts, float)).all()
    }


def load_standardised_nutrition(data_dir):
    """Return the sorted IDs and nutrition z-scores of recipes with valid nutrition data."""
    nutrition = load_valid_nutrition(data_dir)
    amounts = np.array(list(nutrition.values()))
    return np.array(list(nutrition)), (amounts - amounts.mean(0)) / amounts.std(0)


def list_completed_commits(directory):
    return {marker.parent for marker in directory.rglob("_SUCCESS")}


def simulate_incomplete_commit(table_dir):
    """Delete the latest _SUCCESS marker to simulate a job failing just before its last write completes."""
    (max(list_completed_commits(table_dir)) / "_SUCCESS").unlink()
