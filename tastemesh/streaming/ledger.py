"""Track the latest rating for each user and recipe in Spark's state store.

Users are hash-partitioned into shards, and each shard is one state key. A micro-batch reads
and writes only the shards of the users it contains, regardless of how long the history is.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tastemesh import settings
from tastemesh.operators.ratings import RATING_KEYS
from tastemesh.shipping import ship_package
from tastemesh.storage import files

_ENTRY_DTYPE = np.dtype(
    [("user_id", "<i8"), ("recipe_id", "<i8"), ("rating_id", "<i8"), ("rating", "<f8")]
)
_OUTPUT_SCHEMA = "user_id BIGINT, recipe_id BIGINT, rating DOUBLE, old_rating DOUBLE, changed BOOLEAN"
_SHARD_COUNT_PREFIX = "state_shards="


def get_pinned_shard_count(spark: SparkSession, folder: str) -> int:
    """Return the shard count pinned when the stream in ``folder`` first ran. Changing it would break state lookups."""
    marker_files = [
        name
        for name in files.list_folder(spark, folder)
        if name.startswith(_SHARD_COUNT_PREFIX)
    ]
    if marker_files:
        return int(marker_files[0].removeprefix(_SHARD_COUNT_PREFIX))
    files.write_bytes(
        spark, f"{folder}/{_SHARD_COUNT_PREFIX}{settings.get_state_shards(spark)}", b""
    )
    return settings.get_state_shards(spark)


def stream_transitions(
    ratings_df: DataFrame, n_shards: int, with_baskets: bool = False
) -> DataFrame:
    """Return the old-to-new rating transitions caused by a stream of valid ratings, flagged as ``changed``.

    Duplicate and stale events produce no output. ``with_baskets`` also emits the affected users' other ratings.
    """
    ship_package(ratings_df.sparkSession)

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            batch.sort_values("rating_id").drop_duplicates(RATING_KEYS, keep="last")
            for batch in batches
        )

    def update_shard_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        before = after = np.frombuffer(
            state.get[0] if state.exists else b"", _ENTRY_DTYPE
        )
        for batch in batches:
            after = _upsert_entries(
                after,
                np.rec.fromarrays(
                    [batch[name].to_numpy() for name in _ENTRY_DTYPE.names],
                    _ENTRY_DTYPE,
                ),
            )
        if not np.array_equal(before, after):
            state.update((after.tobytes(),))
            yield _compute_transitions(before, after, with_baskets)

    # Drop duplicate and superseded rows map-side, so a burst of them does not overload one shard.
    entries_df = ratings_df.select(*_ENTRY_DTYPE.names)
    entries_df = entries_df.mapInPandas(deduplicate_batches, entries_df.schema)
    shards = entries_df.withColumn(
        "shard", pmod(xxhash64("user_id"), lit(n_shards))
    ).groupBy("shard")
    return shards.applyInPandasWithState(
        update_shard_state,
        _OUTPUT_SCHEMA,
        "entries BINARY",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _sort_and_flag_latest(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices by user, recipe and rating ID, and a mask in that order of each key's latest entry."""
    order = np.lexsort((entries["rating_id"], entries["recipe_id"], entries["user_id"]))
    users = entries["user_id"][order]
    recipes = entries["recipe_id"][order]
    return order, np.append(
        (users[1:] != users[:-1]) | (recipes[1:] != recipes[:-1]), True
    )


def _upsert_entries(existing: np.ndarray, incoming: np.ndarray) -> np.ndarray:
    entries = np.concatenate([incoming, existing])
    order, is_latest = _sort_and_flag_latest(entries)
    return entries[order[is_latest]]


def _compute_transitions(
    before: np.ndarray, after: np.ndarray, with_baskets: bool
) -> pd.DataFrame:
    # Both arrays are sorted and ``after`` contains every key, so each old entry sorts directly before its successor.
    _, is_latest = _sort_and_flag_latest(np.concatenate([before, after]))
    successor_indices = np.cumsum(is_latest)[~is_latest]
    old_rating = np.full(len(after), np.nan)
    changed = np.ones(len(after), bool)
    old_rating[successor_indices], changed[successor_indices] = (
        before["rating"],
        after["rating_id"][successor_indices] > before["rating_id"],
    )
    output_mask = (
        np.isin(after["user_id"], after["user_id"][changed])
        if with_baskets
        else changed
    )
    columns = {name: after[name] for name in (*RATING_KEYS, "rating")} | {
        "old_rating": old_rating,
        "changed": changed,
    }
    return pd.DataFrame({name: values[output_mask] for name, values in columns.items()})
