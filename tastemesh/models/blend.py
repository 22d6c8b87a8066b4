"""Ridge regression that blends user means, recipe means and nutrition into one prediction."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tastemesh.functions.vectors import entries
from tastemesh.operators.nutrition import N_NUTRIENTS, filter_valid_nutrition
from tastemesh.operators.ratings import (
    RATING_KEYS,
    with_recipe_columns,
    with_user_columns,
)
from tastemesh.storage.scratch import materialise_large

FEATURE_COLUMNS = (
    "constant",
    "user_mean",
    "recipe_mean",
    *(f"nutrition_{index + 1}" for index in range(N_NUTRIENTS)),
)


def build_blend_examples(ratings: DataFrame, recipes: DataFrame) -> DataFrame:
    """Return each ``rating`` with its ``FEATURE_COLUMNS``. Both means are leave-one-out to prevent target leakage."""
    ratings = materialise_large(ratings.select(*RATING_KEYS, "rating"))

    def aggregate_ratings(entity: str) -> DataFrame:
        totals = ratings.groupBy(f"{entity}_id").agg(
            count("*").alias(f"{entity}_n"), F.sum("rating").alias(f"{entity}_sum")
        )
        return totals.filter(col(f"{entity}_n") > 1)

    per_recipe = materialise_large(
        aggregate_ratings("recipe").join(filter_valid_nutrition(recipes), "recipe_id")
    )
    joined = with_recipe_columns(
        with_user_columns(ratings, materialise_large(aggregate_ratings("user"))),
        per_recipe,
    )
    means = (
        (col(f"{entity}_sum") - col("rating")) / (col(f"{entity}_n") - 1)
        for entity in ("user", "recipe")
    )
    return joined.select(
        "rating", lit(1.0), *means, *entries("nutrition", N_NUTRIENTS)
    ).toDF("rating", *FEATURE_COLUMNS)


def fit_blend(
    ratings: DataFrame, recipes: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Fit one ``weight`` per ``term``, minimising the squared error plus ``penalty`` times all squared weights.

    A single aggregation builds the normal equations, and only those ten equations are solved on the driver.
    """
    n_features = len(FEATURE_COLUMNS)
    upper_indices = np.triu_indices(n_features)
    gram_exprs = [
        f"sum({FEATURE_COLUMNS[row]} * {FEATURE_COLUMNS[column]})"
        for row, column in zip(*upper_indices)
    ]
    moment_exprs = [f"sum({feature} * rating)" for feature in FEATURE_COLUMNS]
    n_examples, *sums = (
        build_blend_examples(ratings, recipes)
        .selectExpr("count(*)", *moment_exprs, *gram_exprs)
        .first()
    )
    sums = np.array([value or 0.0 for value in sums])
    gram = np.zeros((n_features, n_features))
    gram[upper_indices] = gram.T[upper_indices] = sums[n_features:]
    gram += penalty * np.eye(n_features)
    # Calories and ratings differ by orders of magnitude, so scale to a unit diagonal for numerical stability.
    scale = 1 / np.sqrt(np.diag(gram))
    weights = scale * np.linalg.solve(
        gram * np.outer(scale, scale), scale * sums[:n_features]
    )
    weights_table = pa.table(
        {
            "term": FEATURE_COLUMNS,
            "weight": weights,
            "n_examples": [n_examples] * n_features,
        }
    )
    return ratings.sparkSession.createDataFrame(weights_table)
