"""Cold-start recommendation of unrated recipes by nutritional similarity to the recipes a user has rated.

An exact result compares each of the target users' ratings with each new recipe. This matrix product is
computed for one block of ratings and one shard of recipes at a time, and a task emits only each user's top N.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count

from tastemesh.functions.numeric import EPSILON
from tastemesh.operators import tiles
from tastemesh.operators.nutrition import N_NUTRIENTS, normalise_nutrition
from tastemesh.operators.prediction import predict
from tastemesh.operators.ratings import (
    filter_ratings_by_users,
    with_recipe_columns,
    with_user_columns,
)
from tastemesh.operators.recommendation import N_RECOMMENDATIONS, recommend_top_n
from tastemesh.storage.scratch import materialise

_EVIDENCE_SCHEMA = "user_id BIGINT, recipe_id BIGINT, similarity DOUBLE, rating DOUBLE"


def recommend_by_nutrition(
    ratings: DataFrame, recipes: DataFrame, users: DataFrame, n: int = N_RECOMMENDATIONS
) -> DataFrame:
    """Return the top ``n`` recipes that have no ratings, by predicted rating, for each of ``users``.

    A user with more ratings than fit in one block is split across several blocks, which emit partial
    aggregates for all their recipes instead of only the top ``n``.
    """
    tile_rows = tiles.get_matrix_tile_rows(ratings.sparkSession)
    unit_vectors = materialise(normalise_nutrition(recipes))
    new_recipes = unit_vectors.join(
        ratings.select("recipe_id").distinct(), "recipe_id", "left_anti"
    )
    new_recipes, n_shards = tiles.materialise_with_part_count(new_recipes, tile_rows)
    user_ratings, n_blocks = tiles.materialise_with_part_count(
        with_recipe_columns(filter_ratings_by_users(ratings, users), unit_vectors),
        tile_rows,
    )
    user_ratings = with_user_columns(
        user_ratings,
        user_ratings.groupBy("user_id").agg(
            ceil(count("*") / tile_rows).alias("n_parts")
        ),
    )

    block_id = tiles.hash_part_id(
        n_blocks, "user_id", tiles.hash_part_id(col("n_parts"), "recipe_id")
    )
    user_ratings = user_ratings.withColumns(
        {"block": block_id, "shard": tiles.explode_part_ids(n_shards)}
    )
    new_recipes = new_recipes.withColumns(
        {
            "block": tiles.explode_part_ids(n_blocks),
            "shard": tiles.hash_part_id(n_shards, "recipe_id"),
        }
    )
    score_tile = partial(_compute_tile_evidence, n=n)
    evidence = tiles.apply_to_tiles(
        user_ratings,
        new_recipes,
        ["block", "shard"],
        score_tile,
        _EVIDENCE_SCHEMA,
        n_blocks * n_shards,
    )
    return recommend_top_n(predict(evidence), n)


def _compute_tile_evidence(block: pa.Table, shard: pa.Table, n: int) -> pa.Table:
    block, shard = block.sort_by("user_id"), shard.sort_by("recipe_id")
    rated_matrix, new_matrix = (
        tiles.as_matrix(table["vector"], N_NUTRIENTS) for table in (block, shard)
    )
    weights = rated_matrix @ new_matrix.T
    ratings = block["rating"].to_numpy()
    weights[weights <= EPSILON] = 0
    user_ids, user_offsets, row_to_user = np.unique(
        block["user_id"].to_numpy(), return_index=True, return_inverse=True
    )

    # Compute each mean relative to the user's maximum rating, so that rounding error cannot push it above that.
    max_ratings = np.maximum.reduceat(ratings, user_offsets)
    weight_sums = np.add.reduceat(weights, user_offsets)
    weighted_diffs = np.add.reduceat(
        weights * (max_ratings[row_to_user] - ratings)[:, None], user_offsets
    )
    means = max_ratings[:, None] - np.divide(
        weighted_diffs,
        weight_sums,
        out=np.full_like(weight_sums, np.inf),
        where=weight_sums > 0,
    )
    ranks = np.argsort(
        -tiles.compute_ranking_keys(means), axis=1, kind="stable"
    ).argsort(axis=1)
    is_split = block["n_parts"].to_numpy()[user_offsets, None] > 1
    user_idx, recipe_idx = selected_idx = np.nonzero(
        (weight_sums > 0) & ((ranks < n) | is_split)
    )
    key_columns = {
        "user_id": user_ids[user_idx],
        "recipe_id": shard["recipe_id"].take(recipe_idx),
    }
    return pa.table(
        key_columns
        | {"similarity": weight_sums[selected_idx], "rating": means[selected_idx]}
    )
