"""Solve a sparse, symmetric, positive definite system whose matrix and vectors are all DataFrames."""

from collections.abc import Callable
from math import isfinite

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tastemesh.storage.scratch import materialise_with_metrics, release

# Takes a vector as ``node`` and ``value`` rows; returns rows of that form that sum per node to the matrix-vector product.
Coupling = Callable[[DataFrame], DataFrame]

_STATE_COLUMNS = ("diagonal", "solution", "residual", "direction", "moved")


def solve_conjugate_gradient(
    system: DataFrame, matvec: Coupling, tolerance: float, max_steps: int = 1000
) -> DataFrame:
    """Solve ``diagonal * solution - matvec(solution) = target`` for ``solution``, with one row per ``node``.

    Uses the Chronopoulos and Gear (1989) variant of the conjugate gradient method with a Jacobi
    preconditioner: each iteration is one Spark write, and the inner products are collected as observed
    metrics. Iteration stops once the maximum absolute residual is at most ``tolerance``.
    """
    zeros = dict.fromkeys(("solution", "direction", "moved"), lit(0.0))
    state = system.select(
        "node", "diagonal", col("target").alias("residual")
    ).withColumns(zeros)
    preconditioned_residual = col("residual") / col("diagonal")
    gamma = alpha = previous_state = None
    for _ in range(max_steps):
        state, metrics = materialise_with_metrics(
            _with_matrix_vector_product(
                state,
                matvec(state.select("node", preconditioned_residual.alias("value"))),
            ),
            worst=F.max(F.abs("residual")),
            energy=F.sum(preconditioned_residual * col("residual")),
            curvature=F.sum(preconditioned_residual * col("response")),
        )
        release(previous_state)
        previous_state = state
        if (metrics["worst"] or 0.0) <= tolerance:
            return state.select("node", "solution")
        if not isfinite(metrics["energy"]):
            break
        beta = metrics["energy"] / gamma if gamma else 0.0
        gamma = metrics["energy"]
        alpha = gamma / (metrics["curvature"] - (beta * gamma / alpha if beta else 0.0))
        direction = preconditioned_residual + beta * col("direction")
        matrix_times_direction = col("response") + beta * col("moved")
        solution = col("solution") + alpha * direction
        residual = col("residual") - alpha * matrix_times_direction
        state = state.select(
            "node", "diagonal", solution, residual, direction, matrix_times_direction
        ).toDF("node", *_STATE_COLUMNS)
    raise ArithmeticError(
        f"no solution within {tolerance}: the largest residual is {metrics['worst']}"
    )


def _with_matrix_vector_product(
    state: DataFrame, off_diagonal_terms: DataFrame
) -> DataFrame:
    """Add ``response``, the system matrix times the preconditioned residual. Uses a union to avoid a join."""
    merged = state.select("node", *_STATE_COLUMNS).unionByName(
        off_diagonal_terms, allowMissingColumns=True
    )
    product = F.max("residual") - coalesce(F.sum("value"), lit(0.0))
    nodes = merged.groupBy("node").agg(
        *(F.max(name).alias(name) for name in _STATE_COLUMNS), product.alias("response")
    )
    return nodes.filter(col("diagonal").isNotNull())
