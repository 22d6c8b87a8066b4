"""Exact top-k search by inner product, with a KD-tree for each shard of the vectors.

A task searches one shard for one block of queries. Each block searches a single shard first. Each
query's k-th score there becomes a lower bound for pruning tree nodes and results in the other shards.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    transform,
    when,
)

from tastemesh.llm import kd_tree
from tastemesh.operators.ordering import top_k_per_group
from tastemesh.operators.tiles import (
    apply_to_tiles,
    explode_part_ids,
    hash_part_id,
    materialise_with_part_count,
)
from tastemesh.storage.scratch import materialise

# Below this squared norm, no inner product of two vectors overflows 64 bits.
MAX_SQUARED_NORM = 9.2e18

_HIT_SCHEMA = "query_row BIGINT, query_id BIGINT, vec_id BIGINT, score BIGINT"


def quantise(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and the quantised ``vector``, floor(scale * x), for each valid ``embedding``.

    Rows are dropped if the id or embedding is null, a component is null or non-finite,
    or the norm is so large that a score could overflow 64 bits.
    """
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    scaled_df = embeddings.select(col("vec_id").cast("long"), scaled.alias("scaled"))
    squared_norm = aggregate(
        "scaled", lit(0.0), lambda acc, component: acc + component * component
    )
    valid_df = scaled_df.filter(
        col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM)
    )
    return valid_df.select(
        "vec_id",
        transform("scaled", lambda component: floor(component)).alias("vector"),
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_rows: int = 8192,
    block_rows: int = 4096,
    leaf_rows: int = 64,
) -> DataFrame:
    """Return each query's top ``k`` vectors, or all if there are fewer: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantise``. Vectors with the query's own id are
    excluded, and ties are broken by the smaller id. Shorter vectors are zero-padded. Duplicate rows
    count as separate queries or candidates. Shards and blocks are assigned by row id rather than by
    value, so identical vectors do not cause skew.
    """
    vectors, n_shards = _assign_partitions(vectors, shard_rows, "shard")
    queries, n_blocks = _assign_partitions(queries, block_rows, "block")

    def search_tiles(
        points: DataFrame, tile_queries: DataFrame, n_tiles: int
    ) -> DataFrame:
        search_tile = partial(_search_tile, k=k, leaf_rows=leaf_rows)
        return apply_to_tiles(
            points, tile_queries, ["shard", "block"], search_tile, _HIT_SCHEMA, n_tiles
        )

    is_initial_shard = col("shard") == col("block") % n_shards
    points = vectors.withColumn("block", explode_part_ids(n_blocks))
    initial_queries = queries.withColumns(
        {"shard": col("block") % n_shards, "floor": lit(None).cast("long")}
    )
    hits = search_tiles(points.filter(is_initial_shard), initial_queries, n_blocks)
    if n_shards > 1:
        hits = materialise(hits)
        kth_score = when(count("*") == k, F.min("score"))
        lower_bounds = hits.groupBy(col("query_row").alias("row")).agg(
            kth_score.alias("floor")
        )
        replicated_queries = queries.join(lower_bounds, "row", "left").withColumn(
            "shard", explode_part_ids(n_shards)
        )
        hits = hits.unionByName(
            search_tiles(
                points.filter(~is_initial_shard),
                replicated_queries.filter(~is_initial_shard),
                n_blocks * n_shards,
            )
        )
    top_hits = top_k_per_group(hits, ["query_row"], [desc("score"), "vec_id"], k)
    return top_hits.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _assign_partitions(
    vectors: DataFrame, rows_per_partition: int, name: str
) -> tuple[DataFrame, int]:
    """Add a unique ``row`` id and a partition id column ``name``, and return the result with the partition count."""
    with_row_ids = vectors.select(
        "vec_id", "vector", monotonically_increasing_id().alias("row")
    )
    materialised, n_partitions = materialise_with_part_count(
        with_row_ids, rows_per_partition
    )
    return (
        materialised.withColumn(name, hash_part_id(n_partitions, "row")),
        n_partitions,
    )


def _search_tile(shard: pa.Table, block: pa.Table, k: int, leaf_rows: int) -> pa.Table:
    query_rows = block["row"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    collector = kd_tree.TopKCollector(
        block["floor"].fill_null(kd_tree.MIN_SCORE).to_numpy(), k
    )
    if shard.num_rows and block.num_rows:
        points, queries = _to_matrices(shard["vector"], block["vector"])
        tree = kd_tree.build_tree(points, leaf_rows)
        kd_tree.search_tree(
            tree, points, shard["vec_id"].to_numpy(), queries, query_ids, collector
        )
    query_indices, ids, scores = collector.ranked()
    return pa.table(
        {
            "query_row": query_rows[query_indices],
            "query_id": query_ids[query_indices],
            "vec_id": ids,
            "score": scores,
        }
    )


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert list columns to zero-padded matrices: doubles if all inner products stay exact, otherwise Python ints."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(int(row_lengths.max()) for row_lengths in lengths))
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, row_lengths in zip(matrices, columns, lengths):
        matrix[np.arange(width) < row_lengths[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
    max_abs = max(int(np.abs(matrix).max()) for matrix in matrices)
    return [
        matrix.astype(float if width * max_abs**2 < 2**53 else object)
        for matrix in matrices
    ]
