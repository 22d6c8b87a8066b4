"""A block-partitioned rating matrix for iterative jobs that alternate between recipes and their raters.

Users are hash-partitioned into *blocks* and recipes into *pieces*; the ratings of one block and one piece form a
*tile*. Tiles are materialised once and never reshuffled. A recipe's vector is sent, without its id, once to each
block that contains one of its raters, and user vectors are computed locally within each block.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tastemesh import settings
from tastemesh.functions.arrays import find, runs
from tastemesh.operators.joins import min_parallelism
from tastemesh.operators.parcels import compress, unpack_payloads, pack_by_block
from tastemesh.operators.tiles import as_matrix, hash_part_id
from tastemesh.storage.scratch import materialise_bucketed, release
from tastemesh.storage.sizes import is_broadcastable

# Ratings per block, as a multiple of the rows per task. Blocks shrink for vectors wider than ``MAX_NARROW_WIDTH``.
BLOCK_SCALE = 24
MAX_NARROW_WIDTH = 8


class RatingTile(NamedTuple):
    """Ratings sorted by recipe. ``users`` holds block-local indices and ``recipes`` holds tile-local indices."""

    users: np.ndarray
    recipes: np.ndarray
    weights: np.ndarray


# Takes a block's tiles and the recipe vectors for each tile.
UserStep = Callable[[list[RatingTile], list[np.ndarray]], Iterable[np.ndarray]]

# Takes the number of recipes in a piece and, per block: its recipe indices, its tile if requested, and its partial result.
RecipeStep = Callable[
    [int, Iterator[tuple[np.ndarray, RatingTile | None, np.ndarray]]], np.ndarray
]


class UserBlocks:
    """Blocked matrix entries with a ``weight``. Recipe vectors are (``recipe_id``, ``vector``) rows of dimension ``width``."""

    def __init__(
        self, entries: DataFrame, n_blocks: int, width: int, tiles_at_recipes: bool
    ):
        self._n_blocks, self._width = n_blocks, width
        labels = lit(_find_bucket_labels(entries.sparkSession, n_blocks))
        block, self._piece = (
            labels[hash_part_id(n_blocks, key)] for key in ("user_id", "recipe_id")
        )
        payloads = pack_by_block(
            entries.withColumn("piece", self._piece), block
        ).repartition(n_blocks, "block")
        schema = "block INT, piece INT, user_ids BINARY, recipe_ids BINARY, tile BINARY"
        self._blocks = materialise_bucketed(
            payloads.groupBy("block").applyInArrow(_build_tiles, schema),
            ["block"],
            n_blocks,
        )
        routes = (
            self._blocks.drop("user_ids")
            if tiles_at_recipes
            else self._blocks.drop("user_ids", "tile")
        )
        self._pieces = materialise_bucketed(routes, ["piece"], n_blocks)

    @classmethod
    def of(
        cls, entries: DataFrame, width: int, tiles_at_recipes: bool = False
    ) -> "UserBlocks | None":
        """Build blocks from materialised entries, or return None if joins are better (small input, or a user exceeds a block)."""
        if is_broadcastable(entries):
            return None
        spark = entries.sparkSession
        user_counts = entries.groupBy("user_id").count()
        n_entries, max_per_user = user_counts.agg(
            F.sum("count"), F.max("count")
        ).first()
        capacity = (
            BLOCK_SCALE
            * settings.get_rows_per_task(spark)
            * MAX_NARROW_WIDTH
            // max(width, MAX_NARROW_WIDTH)
        )
        if not n_entries or max_per_user > capacity:
            return None
        n_blocks = max(n_entries // capacity + 1, min_parallelism(spark))
        return cls(
            entries.dropna(subset=["user_id", "recipe_id"]),
            n_blocks,
            width,
            tiles_at_recipes,
        )

    def pass_on(self, vectors: DataFrame, slack: float = 0.0) -> DataFrame:
        """Propagate recipe vectors to users by weighted mean, then back to recipes by weighted sum.

        ``slack`` is added to every user's total weight. Missing vectors are treated as zero vectors.
        """
        return self.round_trip(
            vectors,
            partial(_compute_user_mean_partials, slack=slack),
            partial(_sum_partials, width=self._width),
        )

    def round_trip(
        self, vectors: DataFrame, user_step: UserStep, recipe_step: RecipeStep
    ) -> DataFrame:
        """Compute new recipe vectors: ``user_step`` emits one partial result per tile and ``recipe_step`` combines them."""
        width = self._width

        def compute_partials(tiles: pa.Table, messages: pa.Table) -> pa.Table:
            partials = user_step(*_decode_tiles_and_messages(tiles, messages, width))
            return pa.table(
                {
                    "piece": tiles["piece"],
                    "block": tiles["block"],
                    "numbers": _to_binary_array(partials),
                }
            )

        def merge_partials(routes: pa.Table, partials: pa.Table) -> pa.Table:
            ids_per_block = [_delta_decode_ids(ids) for ids in routes["recipe_ids"]]
            recipe_ids = np.sort(np.concatenate(ids_per_block))
            recipe_ids = recipe_ids[runs(recipe_ids)[0]]
            tiles = (
                map(_tile, routes["tile"])
                if "tile" in routes.column_names
                else [None] * len(routes)
            )
            parts = zip(
                map(recipe_ids.searchsorted, ids_per_block),
                tiles,
                _align_messages(routes, partials, "block"),
            )
            return pa.table(
                {
                    "recipe_id": recipe_ids,
                    "vector": _to_list_array(recipe_step(len(recipe_ids), parts)),
                }
            )

        partials = self._at_blocks(
            ["tile"], vectors, compute_partials, "piece INT, block INT, numbers BINARY"
        )
        return self._meet(
            "piece",
            self._pieces,
            partials,
            merge_partials,
            "recipe_id BIGINT, vector ARRAY<DOUBLE>",
        )

    def user_vectors(self, vectors: DataFrame, user_step: UserStep) -> DataFrame:
        """Return (``user_id``, ``vector``) rows from the matrix that ``user_step`` computes for each block's users."""
        width = self._width

        def compute_user_vectors(tiles: pa.Table, messages: pa.Table) -> pa.Table:
            block_vectors = _to_list_array(
                user_step(*_decode_tiles_and_messages(tiles, messages, width))
            )
            return pa.table(
                {
                    "user_id": _delta_decode_ids(tiles["user_ids"].drop_null()[0]),
                    "vector": block_vectors,
                }
            )

        return self._at_blocks(
            ["tile", "user_ids"],
            vectors,
            compute_user_vectors,
            "user_id BIGINT, vector ARRAY<DOUBLE>",
        )

    def release(self) -> None:
        release(self._blocks, self._pieces)

    def _at_blocks(
        self, columns: list[str], vectors: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        routes = self._pieces.select("piece", "block", "recipe_ids")
        keyed_vectors = vectors.select(
            self._piece.alias("piece"), "recipe_id", "vector"
        )
        build_messages = partial(_build_messages, width=self._width)
        messages = self._meet(
            "piece",
            routes,
            keyed_vectors,
            build_messages,
            "block INT, piece INT, numbers BINARY",
        )
        return self._meet(
            "block",
            self._blocks.select("block", "piece", *columns),
            messages,
            func,
            schema,
        )

    def _meet(
        self,
        key: str,
        stored: DataFrame,
        incoming: DataFrame,
        func: Callable,
        schema: str,
    ) -> DataFrame:
        # Re-alias the columns to avoid ambiguous references when the stored table also appears in the other side's plan.
        stored = stored.select(
            *(col(name).alias(name) for name in dict.fromkeys([key, *stored.columns]))
        )
        cogrouped = stored.groupBy(key).cogroup(
            incoming.repartition(self._n_blocks, key).groupBy(key)
        )
        return cogrouped.applyInArrow(
            lambda left_table, right_table: func(left_table, right_table), schema
        )


def _find_bucket_labels(spark: SparkSession, n_buckets: int) -> list[int]:
    """Return integers that hash to distinct buckets, so that no task receives two blocks."""
    label = col("id").cast("int")
    min_labels = (
        spark.range(0, 64 * n_buckets, 1, 1)
        .groupBy(pmod(F.hash(label), lit(n_buckets)))
        .agg(F.min(label))
    )
    return [min_label for _, min_label in sorted(min_labels.collect())]


def _build_tiles(parcels: pa.Table) -> pa.Table:
    entries = unpack_payloads(*parcels["parcel"]).sort_by(
        [(name, "ascending") for name in ("piece", "recipe_id", "user_id")]
    )
    user_ids, user_indices = np.unique(
        entries["user_id"].to_numpy(), return_inverse=True
    )
    pieces = entries["piece"].to_numpy()
    recipe_ids = []
    tiles = []
    starts, sizes = runs(pieces)
    for tile_slice in map(slice, starts, starts + sizes):
        unique_ids, recipe_indices = np.unique(
            entries["recipe_id"][tile_slice].to_numpy(), return_inverse=True
        )
        columns = {
            "user": user_indices[tile_slice].astype(np.int32),
            "is_next": np.diff(recipe_indices, prepend=0) > 0,
        }
        recipe_ids.append(_delta_encode_ids(unique_ids))
        tiles.append(
            compress(pa.table(columns | {"weight": entries["weight"][tile_slice]}))
        )
    key_columns = {
        "block": pa.repeat(parcels["block"][0], len(tiles)),
        "piece": pieces[starts],
    }
    user_ids = [_delta_encode_ids(user_ids)] + [None] * (len(tiles) - 1)
    return pa.table(
        key_columns | {"user_ids": user_ids, "recipe_ids": recipe_ids, "tile": tiles}
    )


def _delta_encode_ids(ids: np.ndarray) -> bytes:
    return compress(pa.table({"gap": np.diff(ids, prepend=0)}))


def _delta_decode_ids(encoded_ids: pa.BinaryScalar) -> np.ndarray:
    return np.cumsum(unpack_payloads(encoded_ids)["gap"].to_numpy())


def _tile(stored: pa.BinaryScalar) -> RatingTile:
    user_indices, is_new_recipe, weights = (
        column.to_numpy() for column in unpack_payloads(stored).columns
    )
    return RatingTile(user_indices, np.cumsum(is_new_recipe, dtype=np.int32), weights)


def _to_binary_array(arrays: Iterable[np.ndarray]) -> pa.ChunkedArray:
    return pa.chunked_array(
        [pa.array([array.tobytes()]) for array in arrays], pa.binary()
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _align_messages(
    stored: pa.Table, messages: pa.Table, key_column: str
) -> list[np.ndarray]:
    """Decode the message payloads, ordered to match the ``stored`` rows by ``key_column``."""
    payload_by_key = dict(zip(messages[key_column].to_pylist(), messages["numbers"]))
    return [
        np.frombuffer(payload_by_key[key].as_buffer())
        for key in stored[key_column].to_pylist()
    ]


def _decode_tiles_and_messages(
    tiles: pa.Table, messages: pa.Table, width: int
) -> tuple[list[RatingTile], list[np.ndarray]]:
    return list(map(_tile, tiles["tile"])), [
        flat.reshape(-1, width) for flat in _align_messages(tiles, messages, "piece")
    ]


def _build_messages(routes: pa.Table, vectors: pa.Table, width: int) -> pa.Table:
    vectors = vectors.sort_by("recipe_id")
    recipe_ids = vectors["recipe_id"].to_numpy()
    matrix = np.vstack([as_matrix(vectors["vector"], width), np.zeros(width)])
    lookups = (find(recipe_ids, _delta_decode_ids(ids)) for ids in routes["recipe_ids"])
    payloads = _to_binary_array(
        matrix[np.where(is_found, indices, -1)] for indices, is_found in lookups
    )
    return pa.table(
        {"block": routes["block"], "piece": routes["piece"], "numbers": payloads}
    )


def _compute_user_mean_partials(
    tiles: list[RatingTile], vectors: list[np.ndarray], slack: float
) -> Iterator[np.ndarray]:
    user_indices = np.concatenate([tile.users for tile in tiles], dtype=np.intp)
    total_weights = (
        np.bincount(user_indices, np.concatenate([tile.weights for tile in tiles]))
        + slack
    )
    means = []
    for components in zip(*(matrix.T for matrix in vectors)):
        terms = [
            tile.weights * component[tile.recipes]
            for tile, component in zip(tiles, components)
        ]
        means.append(np.bincount(user_indices, np.concatenate(terms)) / total_weights)
    for tile in tiles:
        yield np.array(
            [
                np.bincount(tile.recipes, tile.weights * component[tile.users])
                for component in means
            ]
        )


def _sum_partials(n_recipes: int, parts: Iterator[tuple], width: int) -> np.ndarray:
    sums = np.zeros((n_recipes, width))
    for recipe_indices, _, partial_sums in parts:
        sums[recipe_indices] += partial_sums.reshape(width, -1).T
    return sums
