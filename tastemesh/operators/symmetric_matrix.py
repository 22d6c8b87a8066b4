"""A sparse symmetric matrix for repeated matrix-vector multiplication.

Nodes are hash-partitioned into pieces, and the pairs between two pieces form a tile. Tiles are materialised
once, as arrays of indices and weights, and never reshuffled. Only pieces of the vector are shuffled.
"""

from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, least

from tastemesh import settings
from tastemesh.functions.arrays import MAX_TERMS_PER_CHUNK
from tastemesh.operators.joins import min_parallelism
from tastemesh.operators.similarity import PAIR_KEYS, symmetrise_pairs
from tastemesh.operators.tiles import (
    apply_to_tiles,
    explode_part_ids,
    hash_part_id,
    serialise_table,
    deserialise_table,
)
from tastemesh.storage.scratch import materialise_bucketed
from tastemesh.storage.sizes import is_broadcastable

# Target number of pairs per tile, as a multiple of the rows per task.
TILE_SCALE = 12


class SymmetricMatrix:
    """A symmetric matrix of the ``weight`` of materialised ``pairs``. Pairs with an endpoint not in ``nodes`` are dropped."""

    def __init__(self, pairs: DataFrame, nodes: DataFrame):
        self._pairs, self._tiles = pairs, None
        if is_broadcastable(pairs):
            return
        rows_per_task = settings.get_rows_per_task(pairs.sparkSession)
        n_tasks = min_parallelism(pairs.sparkSession)
        self._n_buckets = max(pairs.count() // (TILE_SCALE * rows_per_task), n_tasks)
        self._n_pieces = max(
            isqrt(2 * self._n_buckets), nodes.count() // (4 * rows_per_task) + 1
        )
        row_piece, column_piece = (
            hash_part_id(self._n_pieces, key) for key in PAIR_KEYS
        )
        tiled_pairs = pairs.select(
            self._tile(row_piece, column_piece), *PAIR_KEYS, "weight"
        )
        tiled_nodes = self._to_tiles(self._in_pieces(nodes.select("node")))
        tiles = apply_to_tiles(
            tiled_pairs,
            tiled_nodes,
            ["tile"],
            _encode_tile,
            "tile INT, pairs BINARY",
            n_tasks=self._n_buckets,
        )
        self._tiles = materialise_bucketed(tiles, ["tile"], self._n_buckets)

    def times(self, vector: DataFrame) -> DataFrame:
        """Multiply by ``vector``, which has one (``node``, ``value``) row per node. Sum the result by node to get the product."""
        if self._tiles is None:
            joined = symmetrise_pairs(self._pairs).join(
                vector.toDF("neighbour_id", "value"), "neighbour_id"
            )
            return joined.selectExpr("recipe_id AS node", "weight * value AS value")
        pieces = (
            self._in_pieces(vector)
            .repartition(self._n_pieces, "piece")
            .groupBy("piece")
        )
        pieces = pieces.applyInArrow(
            lambda piece: _serialise_piece(piece), "piece INT, array BINARY"
        )
        replicated = self._to_tiles(pieces)
        schema = "piece INT, array BINARY"
        partial_sums = apply_to_tiles(
            self._tiles,
            replicated,
            ["tile"],
            _multiply_tile,
            schema,
            n_tasks=self._n_buckets,
        )
        nodes = self._in_pieces(vector.select("node"))
        return apply_to_tiles(
            nodes,
            partial_sums,
            ["piece"],
            _add_up,
            "node BIGINT, value DOUBLE",
            n_tasks=self._n_pieces,
        )

    def _in_pieces(self, nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("piece", hash_part_id(self._n_pieces, "node"))

    def _to_tiles(self, df: DataFrame) -> DataFrame:
        return df.withColumn("other", explode_part_ids(self._n_pieces)).select(
            self._tile("piece", "other"), *df.columns
        )

    def _tile(self, piece_a: Column | str, piece_b: Column | str) -> Column:
        return (
            least(piece_a, piece_b) * self._n_pieces + greatest(piece_a, piece_b)
        ).alias("tile")


def _encode_tile(pairs: pa.Table, members: pa.Table) -> pa.Table:
    """Replace node ids with indices into the tile's nodes, sorted by piece and id."""
    nodes = members.sort_by([("piece", "ascending"), ("node", "ascending")])[
        "node"
    ].combine_chunks()
    indexed = pa.table(
        {key: pc.index_in(pairs[key], nodes) for key in PAIR_KEYS}
        | {"weight": pairs["weight"]}
    )
    indexed = indexed.drop_null().combine_chunks()
    chunks = [
        serialise_table(indexed.slice(start, MAX_TERMS_PER_CHUNK), None)
        for start in range(0, len(indexed), MAX_TERMS_PER_CHUNK)
    ]
    return pa.table(
        {"tile": pairs["tile"][: len(chunks)], "pairs": pa.array(chunks, pa.binary())}
    )


def _serialise_piece(piece: pa.Table) -> pa.Table:
    return pa.table(
        {
            "piece": piece["piece"][:1],
            "array": [piece.sort_by("node")["value"].to_numpy().tobytes()],
        }
    )


def _deserialise_pieces(pieces: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(payload) for payload in pieces["array"].to_pylist()]


def _multiply_tile(tile: pa.Table, pieces: pa.Table) -> pa.Table:
    pieces = pieces.sort_by("piece")
    arrays = _deserialise_pieces(pieces)
    values = np.concatenate(arrays)
    sums = np.zeros(len(values))
    for chunk in tile["pairs"]:
        row_indices, column_indices, weights = (
            column.to_numpy().copy() for column in deserialise_table(chunk).columns
        )
        np.add.at(sums, row_indices, weights * values[column_indices])
        np.add.at(sums, column_indices, weights * values[row_indices])
    partial_sums = np.split(sums, np.cumsum([len(array) for array in arrays])[:-1])
    return pa.table(
        {
            "piece": pieces["piece"],
            "array": [partial_sum.tobytes() for partial_sum in partial_sums],
        }
    )


def _add_up(nodes: pa.Table, shares: pa.Table) -> pa.Table:
    return pa.table(
        {
            "node": np.sort(nodes["node"].to_numpy()),
            "value": sum(_deserialise_pieces(shares)),
        }
    )
