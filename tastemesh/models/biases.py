"""User and recipe biases, fitted jointly so that generous raters do not distort recipe means."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, zeroifnull

from tastemesh.operators.joins import RepeatedLookup
from tastemesh.operators.linear_systems import Coupling, solve_conjugate_gradient
from tastemesh.operators.ratings import (
    RATING_KEYS,
    with_recipe_columns,
    with_user_columns,
)
from tastemesh.operators.user_blocks import UserBlocks
from tastemesh.storage.scratch import (
    materialise,
    materialise_with_metrics,
    materialise_large,
)


@dataclass(frozen=True)
class Biases:
    """The global ``mean``, and DataFrames of ``n_ratings`` and ``bias`` per user and per recipe."""

    mean: float
    users: DataFrame
    recipes: DataFrame

    def with_baseline(self, cells: DataFrame) -> DataFrame:
        """Add ``baseline``: the global mean plus the user and recipe biases. Missing biases default to 0."""
        cells = with_user_columns(
            cells, self.users.selectExpr("user_id", "bias AS user_bias"), "left"
        )
        cells = with_recipe_columns(
            cells, self.recipes.selectExpr("recipe_id", "bias AS recipe_bias"), "left"
        )
        baseline = self.mean + zeroifnull("user_bias") + zeroifnull("recipe_bias")
        return cells.withColumn("baseline", baseline).drop("user_bias", "recipe_bias")


def fit_biases(
    ratings: DataFrame, penalty: float = 5.0, tolerance: float = 1e-8
) -> Biases:
    """Minimise the squared error of mean + user bias + recipe bias, plus ``penalty`` times the squared biases.

    Given the recipe biases, each user bias has a closed form. Substituting it leaves a linear
    system over the recipes alone. The system is diagonally dominant by at least ``penalty``,
    so a residual of ``penalty * tolerance`` bounds the error of every bias by ``tolerance``.
    """
    ratings, metrics = materialise_with_metrics(
        ratings.select(*RATING_KEYS, "rating"), mean=avg("rating")
    )
    mean = metrics["mean"] or 0.0
    regularised_count = count("*") + penalty
    user_offsets = ratings.groupBy("user_id").agg(
        (F.sum(col("rating") - mean) / regularised_count).alias("leaning")
    )
    system = (
        with_user_columns(ratings, materialise_large(user_offsets))
        .groupBy(col("recipe_id").alias("node"))
        .agg(
            regularised_count.alias("diagonal"),
            F.sum(col("rating") - mean - col("leaning")).alias("target"),
        )
    )
    with _build_recipe_coupling(ratings.select(*RATING_KEYS), penalty) as coupling:
        recipe_biases = solve_conjugate_gradient(
            materialise(system), coupling, penalty * tolerance
        ).toDF("recipe_id", "bias")

    ratings_with_bias = with_recipe_columns(ratings, recipe_biases)
    n_ratings = count("*").alias("n_ratings")
    user_bias = F.sum(col("rating") - mean - col("bias")) / regularised_count
    return Biases(
        mean,
        materialise(
            ratings_with_bias.groupBy("user_id").agg(n_ratings, user_bias.alias("bias"))
        ),
        materialise(
            ratings.groupBy("recipe_id").agg(n_ratings).join(recipe_biases, "recipe_id")
        ),
    )


@contextmanager
def _build_recipe_coupling(cells: DataFrame, penalty: float) -> Iterator[Coupling]:
    """Yield the coupling operator, which propagates each user's regularised mean of recipe values back to those recipes."""
    blocks = UserBlocks.of(cells.withColumn("weight", lit(1.0)), width=1)

    def multiply_with_blocks(vector: DataFrame) -> DataFrame:
        propagated = blocks.pass_on(
            vector.selectExpr("node AS recipe_id", "array(value) AS vector"), penalty
        )
        return propagated.selectExpr("recipe_id AS node", "vector[0] AS value")

    def multiply_with_joins(vector: DataFrame) -> DataFrame:
        user_values = users_by_recipe.join(vector.toDF("recipe_id", "value")).groupBy(
            "user_id"
        )
        user_values = user_values.agg(
            (F.sum("value") / (count("*") + penalty)).alias("value")
        )
        return recipes_by_user.join(user_values).select(
            col("recipe_id").alias("node"), "value"
        )

    with (
        RepeatedLookup(cells, "recipe_id", "user_id") as users_by_recipe,
        RepeatedLookup(cells, "user_id", "recipe_id") as recipes_by_user,
    ):
        yield multiply_with_blocks if blocks else multiply_with_joins
    if blocks:
        blocks.release()
