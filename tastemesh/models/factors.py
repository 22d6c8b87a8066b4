"""Predict ratings from biases plus user and recipe factors, learned by alternating least squares.

Every user and every recipe has one vector, however many ratings it has. Its normal equations are
a few dozen sums, which each task pre-aggregates before the shuffle, so a hot key costs no more than any
other and the model does not depend on the partitioning. On a large table, user factors are solved within
user blocks, and a block sends a recipe's partial sums only when they are smaller than its raters' factors.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    lit,
    xxhash64,
    zeroifnull,
)

from tastemesh.functions.arrays import MAX_TERMS_PER_CHUNK, chunk_by_group, runs
from tastemesh.functions.numeric import clamp
from tastemesh.functions.vectors import dot, entries, vector_sum
from tastemesh.models.biases import fit_biases
from tastemesh.operators.joins import RepeatedLookup
from tastemesh.operators.ratings import (
    RATING_KEYS,
    with_recipe_columns,
    with_user_columns,
)
from tastemesh.operators.user_blocks import RatingTile, UserBlocks
from tastemesh.storage.scratch import materialise, materialise_with_metrics, release


def predict_from_factors(
    training: DataFrame,
    cells: DataFrame,
    rank: int = 8,
    regularisation: float = 0.2,
    iterations: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Add a ``prediction`` to ``cells``, clamped to the range of the training ratings.

    The factors are fitted to the residuals of the bias model. A user or recipe without training
    ratings is predicted from whichever bias is known.
    """
    training, rating_range = materialise_with_metrics(
        training, low=F.min("rating"), high=F.max("rating")
    )
    if rating_range["low"] is None:
        return cells.withColumn("prediction", lit(None).cast("double"))

    biases = fit_biases(training, penalty=3.0)
    residuals = materialise(
        biases.with_baseline(training).selectExpr(
            *RATING_KEYS, "rating - baseline AS residual"
        )
    )
    user_factors, recipe_factors = fit_factors(
        residuals, rank, regularisation, iterations, seed
    )

    scored = materialise(biases.with_baseline(cells))
    scored = with_user_columns(
        scored, user_factors.withColumnRenamed("factors", "user_factors"), "left"
    )
    scored = with_recipe_columns(
        scored, recipe_factors.withColumnRenamed("factors", "recipe_factors"), "left"
    )
    estimate = col("baseline") + zeroifnull(dot("user_factors", "recipe_factors", rank))
    prediction = clamp(estimate, lit(rating_range["low"]), lit(rating_range["high"]))
    return scored.select(*cells.columns, prediction.alias("prediction"))


def fit_factors(
    residuals: DataFrame, rank: int, regularisation: float, iterations: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Fit user and recipe ``factors`` whose dot products approximate each cell's ``residual``.

    The penalty on a vector grows with its number of ratings (Zhou et al., 2008). Recipe factors
    are initialised from a hash of the recipe id.
    """
    initial_factors = array(
        *(xxhash64(lit(seed), lit(dim), "recipe_id") / 2.0**64 for dim in range(rank))
    )
    user_factors = None
    recipe_factors = (
        residuals.select("recipe_id").distinct().withColumn("factors", initial_factors)
    )
    blocks = UserBlocks.of(
        residuals.selectExpr(*RATING_KEYS, "residual AS weight"),
        rank,
        tiles_at_recipes=True,
    )
    if blocks and iterations:
        return _fit_in_blocks(blocks, recipe_factors, rank, regularisation, iterations)
    factors_agg = _ridge_factors_agg(rank, regularisation).alias("factors")
    with (
        RepeatedLookup(residuals, "recipe_id", "user_id") as by_recipe,
        RepeatedLookup(residuals, "user_id", "recipe_id") as by_user,
    ):
        for _ in range(iterations):
            previous_factors = user_factors, recipe_factors
            user_factors = materialise(
                by_recipe.join(recipe_factors).groupBy("user_id").agg(factors_agg)
            )
            recipe_factors = materialise(
                by_user.join(user_factors).groupBy("recipe_id").agg(factors_agg)
            )
            release(*previous_factors)
    return user_factors, recipe_factors


def _ridge_factors_agg(rank: int, regularisation: float) -> Column:
    """Return an aggregate that fits a ridge regression of a group's ``residual`` on the other side's ``factors``."""

    @arrow_udf("array<double>")
    def solve(products: pa.Array, targets: pa.Array, counts: pa.Array) -> pa.Array:
        n_groups = len(counts)
        sums = [
            column.flatten().to_numpy().reshape(n_groups, -1)
            for column in (products, targets)
        ]
        solutions = _solve_normal_equations(
            np.column_stack([*sums, counts.to_numpy()]), rank, regularisation
        )
        return pa.ListArray.from_arrays(
            np.arange(n_groups + 1, dtype=np.int32) * rank, solutions.ravel()
        )

    products = array(
        *(
            F.sum(a * b)
            for a, b in combinations_with_replacement(entries("factors", rank), 2)
        )
    )
    return solve(products, vector_sum("factors", rank, col("residual")), count("*"))


def _fit_in_blocks(
    blocks: UserBlocks,
    initial_factors: DataFrame,
    rank: int,
    regularisation: float,
    iterations: int,
) -> tuple[DataFrame, DataFrame]:
    user_step = partial(_build_recipe_messages, regularisation=regularisation)
    recipe_step = partial(
        _solve_recipe_factors, rank=rank, regularisation=regularisation
    )
    previous_factors = None
    recipe_factors = initial_factors.toDF("recipe_id", "vector")
    for _ in range(iterations):
        release(previous_factors)
        previous_factors = recipe_factors
        recipe_factors = materialise(
            blocks.round_trip(recipe_factors, user_step, recipe_step)
        )
    user_factors = materialise(
        blocks.user_vectors(
            previous_factors,
            partial(_solve_user_factors, regularisation=regularisation),
        )
    )
    release(previous_factors)
    blocks.release()
    return user_factors.toDF("user_id", "factors"), recipe_factors.toDF(
        "recipe_id", "factors"
    )


def _normal_equation_size(rank: int) -> int:
    return rank * (rank + 1) // 2 + rank + 1


def _build_normal_equations(
    group_ids: np.ndarray, factors: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Return one row per run of equal ``group_ids``: the upper triangle of ``X^T X``, ``X^T y`` and the count."""
    (starts, sizes), factor_columns = runs(group_ids), np.ascontiguousarray(factors.T)
    pairs = [
        *combinations_with_replacement(factor_columns, 2),
        *((column, residuals) for column in factor_columns),
    ]
    return np.array(
        [*(np.add.reduceat(left * right, starts) for left, right in pairs), sizes]
    ).T


def _solve_normal_equations(
    sums: np.ndarray, rank: int, regularisation: float
) -> np.ndarray:
    (rows, columns), matrices = np.triu_indices(rank), np.empty((len(sums), rank, rank))
    matrices[:, rows, columns] = matrices[:, columns, rows] = sums[:, : len(rows)]
    matrices += regularisation * sums[:, -1, None, None] * np.eye(rank)
    return np.linalg.solve(matrices, sums[:, len(rows) : -1, None])[:, :, 0]


def _solve_user_factors(
    tiles: list[RatingTile], vectors: list[np.ndarray], regularisation: float
) -> np.ndarray:
    offsets = np.cumsum([0, *map(len, vectors)], dtype=np.int32)
    tile_arrays = (
        (tile.users, tile.recipes + offset, tile.weights)
        for tile, offset in zip(tiles, offsets)
    )
    users, recipes, residuals = map(np.concatenate, zip(*tile_arrays))
    recipe_factors = np.concatenate(vectors)
    order = np.argsort(users, kind="stable")
    solutions = []
    for chunk in chunk_by_group(users[order], np.ones(len(users), np.int32)):
        indices = order[chunk]
        sums = _build_normal_equations(
            users[indices], recipe_factors[recipes[indices]], residuals[indices]
        )
        solutions.append(
            _solve_normal_equations(sums, recipe_factors.shape[1], regularisation)
        )
    return np.concatenate(solutions)


def _should_preaggregate(tile: RatingTile, rank: int) -> np.ndarray:
    """Return a mask of the tile's recipes whose partial sums are smaller than their raters' factors."""
    return np.bincount(tile.recipes) * rank > _normal_equation_size(rank)


def _build_recipe_messages(
    tiles: list[RatingTile], vectors: list[np.ndarray], regularisation: float
) -> Iterator[np.ndarray]:
    """Yield one message per tile: the sums of pre-aggregated recipes, then the factors of the other recipes' raters."""
    user_factors = _solve_user_factors(tiles, vectors, regularisation)
    for tile in tiles:
        is_aggregated = _should_preaggregate(tile, user_factors.shape[1])[tile.recipes]
        sums = _build_normal_equations(
            tile.recipes[is_aggregated],
            user_factors[tile.users[is_aggregated]],
            tile.weights[is_aggregated],
        )
        yield np.append(sums, user_factors[np.unique(tile.users[~is_aggregated])])


def _solve_recipe_factors(
    n_recipes: int, parts: Iterator[tuple], rank: int, regularisation: float
) -> np.ndarray:
    sums = np.zeros((n_recipes, _normal_equation_size(rank)))
    for recipe_indices, tile, message in parts:
        is_aggregated = _should_preaggregate(tile, rank)
        partial_sums, user_factors = np.split(
            message, [is_aggregated.sum() * _normal_equation_size(rank)]
        )
        is_raw = ~is_aggregated[tile.recipes]
        user_factors = user_factors.reshape(-1, rank)[
            np.unique(tile.users[is_raw], return_inverse=True)[1]
        ]
        sums[recipe_indices[is_aggregated]] += partial_sums.reshape(
            -1, _normal_equation_size(rank)
        )
        sums[recipe_indices[~is_aggregated]] += _build_normal_equations(
            tile.recipes[is_raw], user_factors, tile.weights[is_raw]
        )
    parts = np.split(sums, range(MAX_TERMS_PER_CHUNK, n_recipes, MAX_TERMS_PER_CHUNK))
    return np.concatenate(
        [_solve_normal_equations(part, rank, regularisation) for part in parts]
    )
