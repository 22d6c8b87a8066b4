"""Compute and reduce recipe dot products within each task, so that recipe pairs are never shuffled.

Recipes are hash-partitioned into blocks. A user's *basket* (all of their entries) is sent once to each
block that contains one of its recipes. Each block can then compute its rows of the product matrix locally
(Gustavson, 1978) and reduce them in batches to predictions or top links. When blocks outnumber cores,
a task processes several blocks. It receives each basket once for all of them and buffers it compressed.

A *popular* recipe is a hot key: it has too many raters for one task and is not assigned to a block. The matrix
is symmetric, so its row is derived from the other recipes' rows. Only pairs of two popular recipes need a join.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from tastemesh import settings
from tastemesh.functions.arrays import chunk_by_group, runs, expand_ranges
from tastemesh.functions.numeric import ratio_or_zero
from tastemesh.operators.joins import find_hot_keys, min_parallelism
from tastemesh.operators.parcels import compress, unpack_payloads, pack_by_block
from tastemesh.operators.ratings import RATING_KEYS
from tastemesh.operators.tiles import hash_part_id
from tastemesh.storage.sizes import is_broadcastable

# Entries per block, as a multiple of the rows-per-task setting. Each entry is only a few numbers.
BLOCK_SCALE = 24

# Amount of compressed data that a task buffers, measured in blocks.
BUFFERED_BLOCKS = 4

# Entries per map task, as a multiple of the rows-per-task setting. Larger payloads compress better.
MAP_TASK_SCALE = 12


class ProductBatch(NamedTuple):
    """A batch of links (pairs of distinct recipes), sorted by recipe ids, with all their dot product terms.

    A term is two ``entries`` of the same user, indexed by ``own`` and ``other``. Each link has ``n_common``
    consecutive terms beginning at its offset in ``starts``; ``dot`` is the sum of their ``value`` products.
    """

    entries: dict[str, np.ndarray]
    own: np.ndarray
    other: np.ndarray
    starts: np.ndarray
    n_common: np.ndarray
    dot: np.ndarray

    def ends(
        self, name: str, links: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the values of a per-recipe column for both recipes of the selected links."""
        term_indices = self.starts[links]
        return (
            self.entries[name][self.own[term_indices]],
            self.entries[name][self.other[term_indices]],
        )


ProductReducer = Callable[[ProductBatch], dict[str, np.ndarray]]


class _BlockPartitioner(NamedTuple):
    n_blocks: int
    n_tasks: int
    popular: list[int]
    each_pair_once: bool

    def of(self, recipes: np.ndarray) -> np.ndarray:
        """Return each recipe's block id, or -1 for popular recipes."""
        hashes = recipes.astype(np.uint64)
        for _ in range(2):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(32)
        return np.where(
            np.isin(recipes, self.popular),
            -1,
            (hashes % np.uint64(self.n_blocks)).astype(np.int32),
        )

    def meets(self, block: int, other_blocks: np.ndarray) -> np.ndarray:
        """Return a mask of the blocks paired with ``block``. With ``each_pair_once``, it gets about half of them."""
        if not self.each_pair_once:
            return np.ones(len(other_blocks), bool)
        # Assign each pair of blocks by task id, or by slot within the task if both are in the same task.
        (slot, task_id), (other_slots, other_task_ids) = divmod(
            block, self.n_tasks
        ), np.divmod(other_blocks, self.n_tasks)
        own_key = np.where(other_task_ids == task_id, slot, task_id)
        other_key = np.where(other_task_ids == task_id, other_slots, other_task_ids)
        owns_pair = ((own_key + other_key) % 2 == 1) == (own_key < other_key)
        return owns_pair | (other_blocks == block) | (other_blocks < 0)


def normalised_value() -> Column:
    """Return ``value`` divided by ``norm``, so that dot products equal cosine similarities."""
    return ratio_or_zero("value", "norm").alias("value")


def reduce_products(
    vectors: DataFrame,
    columns: Sequence[Column | str],
    reduction: ProductReducer,
    schema: str,
    join_fallback: Callable[[DataFrame], DataFrame],
    each_pair_once: bool = False,
) -> DataFrame:
    """Apply ``reduction`` to the links between all co-rated recipes and return the resulting rows.

    Entries contain their ids and the given ``columns``, which must include ``value``. Links are emitted in
    both directions, and all links of a non-popular recipe are in the same batch. With ``each_pair_once``,
    each link is emitted in one arbitrary direction. ``join_fallback`` computes equivalent rows with a join.
    It receives the entries of the popular recipes, or all entries if they are small enough to broadcast.
    """
    if is_broadcastable(vectors):
        return join_fallback(vectors)
    n_map_tasks, n_tasks, n_blocks = _compute_partition_counts(vectors)
    block_partitioner = _BlockPartitioner(
        n_blocks, n_tasks, find_hot_keys(vectors, "recipe_id"), each_pair_once
    )
    task_partitioner = block_partitioner._replace(n_blocks=n_tasks)
    by_user = pack_by_block(
        vectors.select(*RATING_KEYS, *columns), hash_part_id(n_map_tasks, "user_id")
    )
    by_user = by_user.repartitionById(n_map_tasks, "block")
    by_task = by_user.mapInArrow(
        lambda batches: _distribute_baskets(list(batches), task_partitioner),
        "block INT, baskets BINARY",
    )
    by_task = by_task.repartitionById(n_tasks, "block")
    reduced = by_task.mapInArrow(
        lambda batches: _reduce_blocks(batches, block_partitioner, reduction), schema
    )
    if len(block_partitioner.popular) < 2:
        return reduced
    return reduced.unionByName(
        join_fallback(vectors.filter(col("recipe_id").isin(block_partitioner.popular)))
    )


def find_basket_bounds(
    users: np.ndarray, selection: np.ndarray | slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of each selected entry's basket. Entries must be grouped by user."""
    starts, sizes = runs(users)
    basket_ids = np.repeat(np.arange(len(starts), dtype=np.int32), sizes)[selection]
    return starts[basket_ids], starts[basket_ids] + sizes[basket_ids]


def _compute_partition_counts(vectors: DataFrame) -> tuple[int, int, int]:
    """Return the map task, reduce task and block counts needed to fit the baskets. The collected size histogram is small."""
    rows_per_task = settings.get_rows_per_task(vectors.sparkSession)
    min_partitions = min_parallelism(vectors.sparkSession)
    size_histogram = (
        vectors.groupBy("user_id")
        .agg(count("*").alias("size"))
        .groupBy("size")
        .count()
        .collect()
    )

    def count_partitions(capacity: int) -> int:
        n_partitions, n_required = 0, min_partitions
        while n_required > n_partitions:
            n_partitions = n_required
            n_required = -(
                -sum(
                    n_users * size * min(size, n_partitions)
                    for size, n_users in size_histogram
                )
                // capacity
            )
        return n_partitions

    n_map_tasks = max(
        sum(n_users * size for size, n_users in size_histogram)
        // (MAP_TASK_SCALE * rows_per_task)
        + 1,
        min_partitions,
    )
    n_tasks = count_partitions(BUFFERED_BLOCKS * BLOCK_SCALE * rows_per_task)
    return (
        n_map_tasks,
        n_tasks,
        -(-count_partitions(BLOCK_SCALE * rows_per_task) // n_tasks) * n_tasks,
    )


def _distribute_baskets(
    batches: list[pa.RecordBatch], partitioner: _BlockPartitioner
) -> Iterator[pa.RecordBatch]:
    """Yield one row per destination block with the compressed baskets it needs from this partition's users."""
    if not batches:
        return
    entries = unpack_payloads(*pa.Table.from_batches(batches)["parcel"]).sort_by(
        [(name, "ascending") for name in RATING_KEYS]
    )
    block_ids = partitioner.of(entries["recipe_id"].to_numpy())
    order = np.argsort(block_ids, kind="stable")
    basket_starts, basket_stops = find_basket_bounds(
        entries["user_id"].to_numpy(), order
    )
    pairable = np.flatnonzero(
        (basket_stops - basket_starts > 1) & (block_ids[order] >= 0)
    )
    for members in np.split(pairable, runs(block_ids[order[pairable]])[0])[1:]:
        block = int(block_ids[order[members[0]]])
        members = members[runs(basket_starts[members])[0]]
        _, entry_indices = expand_ranges(basket_starts[members], basket_stops[members])
        payload = compress(
            entries.take(
                entry_indices[partitioner.meets(block, block_ids[entry_indices])]
            )
        )
        yield pa.record_batch(
            {"block": pa.array([block], pa.int32()), "baskets": [payload]}
        )


def _reduce_blocks(
    batches: Iterator[pa.RecordBatch],
    partitioner: _BlockPartitioner,
    reduction: ProductReducer,
) -> Iterator[pa.RecordBatch]:
    payloads_by_task = {}
    for batch in batches:
        for block, baskets in zip(batch["block"].to_pylist(), batch["baskets"]):
            payloads_by_task.setdefault(block, []).append(baskets)
    for task_id, payloads in payloads_by_task.items():
        for block in range(task_id, partitioner.n_blocks, partitioner.n_tasks):
            baskets = pa.concat_tables(
                _filter_block_entries(block, unpack_payloads(payload), partitioner)
                for payload in payloads
            ).combine_chunks()
            if len(baskets):
                yield from (
                    pa.record_batch(reduction(products))
                    for products in _generate_products(baskets, block, partitioner)
                )


def _filter_block_entries(
    block: int, entries: pa.Table, partitioner: _BlockPartitioner
) -> pa.Table:
    """Filter the entries received by a task to those needed by one of its blocks."""
    if partitioner.n_blocks == partitioner.n_tasks:
        return entries
    block_ids, (starts, sizes) = partitioner.of(entries["recipe_id"].to_numpy()), runs(
        entries["user_id"].to_numpy()
    )
    entry_indices = np.flatnonzero(
        np.repeat(np.logical_or.reduceat(block_ids == block, starts), sizes)
    )
    return entries.take(
        entry_indices[partitioner.meets(block, block_ids[entry_indices])]
    )


def _generate_products(
    baskets: pa.Table, block: int, partitioner: _BlockPartitioner
) -> Iterator[ProductBatch]:
    entries = {name: baskets[name].to_numpy() for name in baskets.column_names}
    recipes = np.sort(pc.unique(baskets["recipe_id"]).to_numpy())
    recipe_indices = pc.index_in(baskets["recipe_id"], pa.array(recipes)).to_numpy()
    block_ids = partitioner.of(recipes)
    members = np.flatnonzero((block_ids == block)[recipe_indices])
    members = members[np.argsort(recipe_indices[members], kind="stable")]
    basket_starts, basket_stops = find_basket_bounds(entries["user_id"], members)
    for chunk in chunk_by_group(recipe_indices[members], basket_stops - basket_starts):
        member_indices, other = expand_ranges(basket_starts[chunk], basket_stops[chunk])
        own = members[chunk][member_indices]
        row = recipe_indices[own]
        column = recipe_indices[other]
        if partitioner.each_pair_once:
            keep_mask = (block_ids[column] != block) | (row < column)
            own, other = own[keep_mask], other[keep_mask]
        else:
            keep_mask = row != column
            mirror_mask = block_ids[column] < 0
            own, other = np.append(own[keep_mask], other[mirror_mask]), np.append(
                other[keep_mask], own[mirror_mask]
            )
        link_keys = (
            recipe_indices[own].astype(np.int64) * len(recipes) + recipe_indices[other]
        )
        order = np.argsort(link_keys, kind="stable")
        own, other, (starts, n_common) = (
            own[order],
            other[order],
            runs(link_keys[order]),
        )
        # Adding 0.0 normalises -0.0 to 0.0, matching Spark's sums, which start from 0.
        dot = 0.0 + np.add.reduceat(
            entries["value"][own] * entries["value"][other], starts
        )
        yield ProductBatch(entries, own, other, starts, n_common, dot)
