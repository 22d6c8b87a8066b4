"""Top-N recommendations from short neighbour lists, without materialising the join of ratings and lists.

Each task receives several blocks of users and one shared copy of the neighbour lists for the recipes
they rated. It keeps the lists compressed and expands only the links that the current block needs.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tastemesh import settings
from tastemesh.functions.arrays import (
    find,
    top_k_per_group,
    chunk_by_group,
    runs,
    expand_ranges,
)
from tastemesh.operators.joins import find_hot_keys
from tastemesh.operators.parcels import (
    compute_block_count,
    compress,
    unpack_payloads,
    pack_by_block,
)
from tastemesh.operators.ratings import RATING_KEYS
from tastemesh.operators.tiles import (
    apply_to_blocks,
    hash_part_id,
    compute_ranking_keys,
)
from tastemesh.storage.scratch import materialise
from tastemesh.storage.sizes import is_broadcastable

# Ratings per block, as a multiple of the rows-per-task setting.
BLOCK_SCALE = 2

# Blocks per task. They share one copy of each neighbour list.
MAX_BUFFERED_BLOCKS = 4

# Takes the start offset of each (user, recipe) cell's evidence, the similarities and the ratings; returns a score per cell.
ScoringFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def top_n_from_neighbour_lists(
    ratings: DataFrame,
    neighbour_lists: DataFrame,
    n: int,
    name: str,
    score: ScoringFunction,
    join_fallback: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each user's top ``n`` unrated neighbours of the recipes they rated, with the score in column ``name``.

    ``join_fallback`` computes the same result from a DataFrame of ratings. It handles users with too
    many ratings for one task, or all users if the ratings are small enough to broadcast.
    """
    if is_broadcastable(ratings):
        return join_fallback(ratings)
    ratings = materialise(ratings.select(*RATING_KEYS, "rating"))
    n_tasks = compute_block_count(ratings, MAX_BUFFERED_BLOCKS * BLOCK_SCALE)
    hot_user_ids = find_hot_keys(ratings, "user_id")
    is_hot_user = col("user_id").isin(hot_user_ids)
    user_partition = hash_part_id(n_tasks, "user_id")
    recipe_partition = hash_part_id(n_tasks, "recipe_id")

    requests = pack_by_block(
        ratings.where(~is_hot_user).select("recipe_id", user_partition.alias("task")),
        recipe_partition,
    )
    links = pack_by_block(
        neighbour_lists.select("recipe_id", "neighbour_id", "similarity"),
        recipe_partition,
    )
    link_payloads = apply_to_blocks(
        requests,
        links,
        n_tasks,
        _distribute_neighbour_lists,
        "block INT, parcel BINARY",
    )
    rating_payloads = pack_by_block(ratings.where(~is_hot_user), user_partition)
    payloads = rating_payloads.withColumn("has_links", lit(False)).union(
        link_payloads.withColumn("has_links", lit(True))
    )

    block_rows = BLOCK_SCALE * settings.get_rows_per_task(ratings.sparkSession)
    recommend = partial(
        _recommend_in_blocks,
        block_rows=block_rows,
        choose=partial(_top_n_in_block, n=n, name=name, score=score),
    )
    schema = f"user_id BIGINT, place INT, recipe_id BIGINT, {name} DOUBLE"
    top_n = payloads.repartitionById(n_tasks, "block").mapInArrow(
        lambda batches: recommend(batches), schema
    )
    return (
        top_n.unionByName(join_fallback(ratings.where(is_hot_user)))
        if hot_user_ids
        else top_n
    )


def _distribute_neighbour_lists(requests: pa.Table, links: pa.Table) -> pa.Table:
    """Return one row per task with a compressed payload of the links it requested, sorted by recipe."""
    task_payloads = {}
    if len(requests) and len(links):
        requests = unpack_payloads(*requests["parcel"]).sort_by("task")
        links = unpack_payloads(*links["parcel"]).sort_by("recipe_id")
        task_ids = requests["task"].to_numpy()
        recipe_ids = requests["recipe_id"].to_numpy()
        for start, size in zip(*runs(task_ids)):
            task_payloads[int(task_ids[start])] = compress(
                _lookup_links(np.unique(recipe_ids[start : start + size]), links)
            )
    return pa.table(
        {
            "block": pa.array(task_payloads.keys(), pa.int32()),
            "parcel": pa.array(task_payloads.values(), pa.binary()),
        }
    )


def _lookup_links(recipe_ids: np.ndarray, links: pa.Table) -> pa.Table:
    """Return the links of distinct ``recipe_ids``. Both inputs must be sorted by recipe; the longer one is searched."""
    source_ids = links["recipe_id"].to_numpy()
    if len(source_ids) < len(recipe_ids):
        return links.filter(find(recipe_ids, source_ids)[1])
    return links.take(
        expand_ranges(
            np.searchsorted(source_ids, recipe_ids),
            np.searchsorted(source_ids, recipe_ids, "right"),
        )[1]
    )


def _recommend_in_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int, choose: Callable
) -> Iterator[pa.RecordBatch]:
    rating_payloads, link_payloads = [], []
    for batch in batches:
        for has_links, payload in zip(batch["has_links"].to_pylist(), batch["parcel"]):
            (link_payloads if has_links else rating_payloads).append(payload)
    if not link_payloads:
        return
    ratings = unpack_payloads(*rating_payloads).sort_by(
        [(column, "ascending") for column in RATING_KEYS]
    )
    user_offsets, _ = runs(ratings["user_id"].to_numpy())
    block_offsets = [*user_offsets[runs(user_offsets // block_rows)[0]], len(ratings)]
    for block in (
        ratings[start:stop] for start, stop in zip(block_offsets, block_offsets[1:])
    ):
        rated_ids = np.unique(block["recipe_id"].to_numpy())
        yield from choose(
            block,
            pa.concat_tables(
                _lookup_links(rated_ids, unpack_payloads(payload))
                for payload in link_payloads
            ),
        )


def _top_n_in_block(
    ratings: pa.Table, links: pa.Table, n: int, name: str, score: ScoringFunction
) -> Iterator[pa.RecordBatch]:
    if not len(links):
        return
    neighbours, rating_values, similarities = (
        links["neighbour_id"],
        ratings["rating"].to_numpy(),
        links["similarity"].to_numpy(),
    )
    recipe_ids = np.union1d(
        pc.unique(neighbours).to_numpy(), pc.unique(ratings["recipe_id"]).to_numpy()
    )
    neighbours, rated = (
        pc.index_in(ids, pa.array(recipe_ids)).to_numpy()
        for ids in (neighbours, ratings["recipe_id"])
    )
    user_ids, users = np.unique(ratings["user_id"].to_numpy(), return_inverse=True)

    # Recipes without a neighbour list map to an empty sentinel list at the end.
    list_starts, _ = runs(links["recipe_id"].to_numpy())
    list_offsets = np.append(list_starts, [len(links)] * 2)
    source_ids = links["recipe_id"].take(list_starts).combine_chunks()
    list_idx = (
        pc.index_in(ratings["recipe_id"], source_ids)
        .fill_null(len(source_ids))
        .to_numpy()
    )
    link_starts = list_offsets[list_idx]
    link_stops = list_offsets[list_idx + 1]
    for chunk in chunk_by_group(users, link_stops - link_starts):
        rating_idx, link_idx = expand_ranges(link_starts[chunk], link_stops[chunk])
        cells = users[chunk][rating_idx] * len(recipe_ids) + neighbours[link_idx]
        order = np.argsort(cells, kind="stable")
        cell_starts, _ = runs(cells[order])
        cells = cells[order[cell_starts]]
        scores = score(
            cell_starts,
            similarities[link_idx[order]],
            rating_values[chunk][rating_idx[order]],
        )
        unrated = np.flatnonzero(
            ~find(users[chunk] * len(recipe_ids) + rated[chunk], cells)[1]
        )
        top_idx, ranks = top_k_per_group(
            cells[unrated] // len(recipe_ids), compute_ranking_keys(scores[unrated]), n
        )
        user_idx, recipe_idx = np.divmod(cells[unrated[top_idx]], len(recipe_ids))
        scores = pa.array(scores[unrated[top_idx]], from_pandas=True)
        yield pa.record_batch(
            {
                "user_id": user_ids[user_idx],
                "place": ranks,
                "recipe_id": recipe_ids[recipe_idx],
                name: scores,
            }
        )
