"""Approximate nearest neighbour search for low-dimensional unit vectors.

The vectors are sorted along several randomly rotated and shifted Z-order curves (after Chan,
2002). Each ordering is split into equal-sized blocks, and the search runs only within a block.
Nearby vectors separated on one curve are likely to share a block on another. Blocks are assigned
by row position, so duplicate vectors cannot cause skew, and the cost is linear in the input size.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, least, lit, pandas_udf, posexplode

from tastemesh.functions.numeric import snap_to_zero
from tastemesh.operators.joins import spread, task_count
from tastemesh.operators.ordering import (
    order_by_score_desc,
    top_k_per_group,
    with_global_row_number,
)
from tastemesh.storage.scratch import materialise, materialise_with_metrics


def approximate_neighbours(
    unit_vectors: DataFrame,
    k: int,
    n_curves: int = 8,
    block_size: int = 1024,
    seed: int = 42,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours of each ``recipe_id`` by ``vector``, with exact cosine similarities.

    More curves and larger blocks improve recall, at a proportional cost.
    """
    if block_size <= k:
        raise ValueError("a block must hold a recipe and all its neighbours")
    unit_vectors, metrics = materialise_with_metrics(
        unit_vectors.select("recipe_id", "vector"), rows=count("*")
    )
    n_recipes = max(metrics["rows"], 1)
    n_blocks = max(n_recipes // block_size, 1)
    z_order_udf = _make_z_order_udf(n_curves if n_blocks > 1 else 1, seed)
    keyed = spread(unit_vectors, "recipe_id").select(
        "*", posexplode(z_order_udf("vector")).alias("curve", "key")
    )
    ordered = with_global_row_number(
        materialise(keyed), ["curve", "key", "recipe_id"], "position"
    )
    # Merge the remainder into the last block of each curve, so that no block is undersized.
    block_id = least(
        expr(f"position % {n_recipes} div {block_size}"), lit(n_blocks - 1)
    )
    candidates = (
        ordered.select("curve", block_id.alias("block"), "recipe_id", "vector")
        .repartition(task_count(unit_vectors), "curve", "block")
        .groupBy("curve", "block")
        .applyInPandas(
            _make_block_search(k),
            "recipe_id BIGINT, neighbour_id BIGINT, similarity DOUBLE",
        )
    )
    deduplicated = candidates.groupBy("recipe_id", "neighbour_id").agg(
        snap_to_zero(F.max("similarity")).alias("similarity")
    )
    return top_k_per_group(
        deduplicated,
        ["recipe_id"],
        order_by_score_desc("similarity", "neighbour_id"),
        k,
    ).drop("place")


def _make_z_order_udf(n_curves: int, seed: int):
    """Build a pandas UDF that returns a vector's Z-order key (its interleaved coordinate bits) on each curve."""

    @pandas_udf("array<binary>")
    def compute_z_order_keys(vectors: pd.Series) -> pd.Series:
        points = np.stack(vectors.to_numpy())
        n_points, n_dims = points.shape
        rng = np.random.default_rng(seed)
        keys_per_curve = []
        for _ in range(n_curves):
            rotation, _ = np.linalg.qr(rng.normal(size=(n_dims, n_dims)))
            in_unit_cube = (points @ rotation + 1) / 4 + rng.uniform(
                0.001, 0.499, n_dims
            )
            quantised = (in_unit_cube * 2**32).astype(">u4")
            bits = np.unpackbits(quantised.view(np.uint8), axis=1).reshape(
                n_points, n_dims, 32
            )
            keys_per_curve.append(
                np.packbits(bits.transpose(0, 2, 1).reshape(n_points, -1), axis=1)
            )
        return pd.Series(
            [[key.tobytes() for key in row] for row in zip(*keys_per_curve)]
        )

    return compute_z_order_keys


def _make_block_search(k: int):
    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("recipe_id")
        ids = block["recipe_id"].to_numpy()
        points = np.stack(block["vector"].to_numpy())
        cosines = points @ points.T
        np.fill_diagonal(cosines, -np.inf)
        n_neighbours = min(k, len(ids) - 1)
        top_indices = np.argpartition(-cosines, n_neighbours, axis=1)[:, :n_neighbours]
        return pd.DataFrame(
            {
                "recipe_id": np.repeat(ids, n_neighbours),
                "neighbour_id": ids[top_indices].ravel(),
                "similarity": np.take_along_axis(cosines, top_indices, axis=1).ravel(),
            }
        )

    return search_block
