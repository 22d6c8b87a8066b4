"""Incrementally update derived tables from rating changes, without a full rebuild.

A *transition* is a row of ``user_id``, ``recipe_id``, ``old_rating`` and ``rating``. ``old_rating``
is null for an insert and ``rating`` is null for a delete.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    explode,
    lit,
    sqrt,
    stack,
    struct,
    when,
)

from tastemesh.functions.arrays import runs
from tastemesh.functions.numeric import ratio_or_zero, snap_to_zero
from tastemesh.operators.parcels import (
    apply_to_packed_blocks,
    unpack_payloads,
    compute_grid_size,
    grid_tile_id,
    pack_by_block,
    summed,
)
from tastemesh.operators.ratings import (
    RATING_KEYS,
    has_both_ids,
    is_valid_rating,
    get_latest_records,
    filter_ratings_by_users,
    with_recipe_columns,
)
from tastemesh.operators.similarity import (
    PAIR_KEYS,
    canonical_pair,
    common_raters,
    compute_pair_dot_products,
)
from tastemesh.operators.tiles import apply_to_blocks, explode_part_ids, hash_part_id
from tastemesh.storage.keyed import TOMBSTONE_COLUMN, KeyedTable, compute_diff
from tastemesh.storage.scratch import materialise, materialise_large
from tastemesh.storage.sizes import is_broadcastable

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"
DELETED = "deleted"

_SUM_COLUMNS = ["n_common", "dot_product"]
_DOT_PRODUCT_SCHEMA = (
    "recipe_a BIGINT, recipe_b BIGINT, n_common BIGINT, dot_product DOUBLE"
)


def is_valid_set_change() -> Column:
    return (col("change_kind") == "set") & is_valid_rating()


def filter_valid_changes(change_feed: DataFrame) -> DataFrame:
    """Return the well-formed changes, with a null ``rating`` for deletes."""
    is_valid_delete = (col("change_kind") == "delete") & has_both_ids()
    new_rating = when(col("change_kind") == "set", col("rating"))
    return change_feed.filter(is_valid_set_change() | is_valid_delete).select(
        *RATING_KEYS, "change_id", new_rating.alias("rating")
    )


def compute_transitions(
    stored: DataFrame, incoming: DataFrame, sequence_column: str
) -> DataFrame:
    """Return a transition for the latest incoming row per user and recipe, if it is newer than all stored rows.

    Duplicate and stale rows are ignored, so rows may arrive in any order and any number of times.
    If the incoming rows are small enough to broadcast, the stored rows are scanned without a shuffle.
    """
    columns = [*RATING_KEYS, sequence_column, "rating"]
    latest_incoming = get_latest_records(
        incoming.select(*columns), RATING_KEYS, sequence_column
    )
    matched = stored.select(*columns).join(latest_incoming, RATING_KEYS, "left_semi")
    latest_stored = get_latest_records(matched, RATING_KEYS, sequence_column).toDF(
        *RATING_KEYS, "old_sequence", "old_rating"
    )
    is_newer = col("old_sequence").isNull() | (
        col(sequence_column) > col("old_sequence")
    )
    return (
        latest_incoming.join(latest_stored, RATING_KEYS, "left")
        .filter(is_newer)
        .drop("old_sequence")
    )


def with_origin(changed: DataFrame) -> DataFrame:
    """Prepare transitions for storage by replacing ``old_rating`` with the change type, ``origin``."""
    origin = (
        when(col("rating").isNull(), DELETED)
        .when(col("old_rating").isNull(), INSERTED)
        .otherwise(UPDATED)
    )
    return changed.withColumn("origin", origin).drop("old_rating")


def get_pending_upserts(stored: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return ``updates`` (one row per key) with their ``origin``, excluding rows stored by an earlier upsert."""
    row_struct = struct(*updates.columns)
    existing = stored.join(updates, key, "left_semi").select(
        key, row_struct.alias("stored"), "origin"
    )
    pending = updates.join(existing, key, "left").filter(
        (col("origin") == KEPT) | ~row_struct.eqNullSafe(col("stored"))
    )
    return pending.select(
        *updates.columns,
        when(col("origin").isNull(), INSERTED).otherwise(UPDATED).alias("origin"),
    )


def _retract_and_add(old: Column, new: Column, name: str) -> Column:
    return stack(lit(2), lit(-1), old, lit(1), new).alias("sign", name)


def to_signed_ratings(changed: DataFrame) -> DataFrame:
    """Expand transitions into terms for incremental sums: the old ``rating`` with ``sign`` -1, the new with +1."""
    terms = changed.select(
        *RATING_KEYS, _retract_and_add(col("old_rating"), col("rating"), "rating")
    )
    return terms.filter(col("rating").isNotNull())


def signed_products(changed: DataFrame, unchanged: DataFrame) -> DataFrame:
    """Return the ``product`` terms that transitions retract from (``sign`` -1) and add to (+1) pair dot products.

    ``unchanged`` holds the other ratings of the same users. Pairs of two unchanged ratings are not generated.
    """
    changed_ratings = changed.select(
        *RATING_KEYS, col("old_rating").alias("old"), col("rating").alias("new")
    )
    changed_ratings = changed_ratings.withColumn("moved", lit(True))
    all_ratings = changed_ratings.union(
        unchanged.select(*RATING_KEYS, "rating", "rating", lit(False))
    )
    pairs = common_raters(all_ratings, changed_ratings).filter(
        ~col("moved_a") | (col("recipe_a") < col("recipe_b"))
    )
    products = _retract_and_add(
        col("old_a") * col("old_b"), col("new_a") * col("new_b"), "product"
    )
    return pairs.select(*canonical_pair(*PAIR_KEYS), products).filter(
        col("product").isNotNull()
    )


def compute_dot_products(ratings: DataFrame) -> DataFrame:
    """Compute ``n_common`` and the uncentred ``dot_product`` of every co-rated pair."""
    return compute_pair_dot_products(
        ratings.selectExpr(*RATING_KEYS, "rating AS value")
    ).withColumnRenamed("product", "dot_product")


def compute_dot_product_updates(
    products: KeyedTable, changed: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return updated dot products for the pairs of a changed rating and another rating by the same user.

    ``ratings`` is the state after the transitions. A pair that has lost its last common rater gets a tombstone.
    Small deltas are broadcast to the stored pairs; large deltas are co-partitioned with them by tile.
    """
    unchanged = materialise_large(
        filter_ratings_by_users(ratings.select(*RATING_KEYS, "rating"), changed).join(
            changed, RATING_KEYS, "left_anti"
        )
    )
    deltas = signed_products(changed, unchanged)
    deltas = materialise(
        deltas.selectExpr(
            *PAIR_KEYS, "bigint(sign) AS n_common", "sign * product AS dot_product"
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    if is_broadcastable(deltas) and not products.has_large_updates():
        sums = (
            products.read()
            .join(deltas, PAIR_KEYS, "left_semi")
            .unionByName(deltas)
            .groupBy(*PAIR_KEYS)
            .agg(*sum_exprs)
        )
    else:
        rows = products.versions().unionByName(deltas, allowMissingColumns=True)
        grid_size = compute_grid_size(rows)
        sums = apply_to_packed_blocks(
            pack_by_block(rows, grid_tile_id(grid_size, *PAIR_KEYS)),
            grid_size**2,
            _add_deltas,
            _DOT_PRODUCT_SCHEMA,
        )
    return sums.withColumn(TOMBSTONE_COLUMN, col("n_common") == 0)


def _add_deltas(rows: pa.Table) -> pa.Table:
    """Add the deltas (rows with a null ``commit``) to the stored sums and return only the affected pairs."""
    is_delta = pc.is_null(rows["commit"])
    deltas = summed(
        rows.filter(is_delta).select([*PAIR_KEYS, *_SUM_COLUMNS]), PAIR_KEYS
    )
    affected_versions = rows.filter(pc.invert(is_delta)).join(
        deltas.select(PAIR_KEYS), PAIR_KEYS, join_type="left semi", use_threads=False
    )
    return summed(
        pa.concat_tables(
            [_get_latest_pairs(affected_versions).cast(deltas.schema), deltas]
        ),
        PAIR_KEYS,
    )


def _get_latest_pairs(versions: pa.Table) -> pa.Table:
    """Return the latest version of each pair in one tile, dropping deleted pairs, as ``KeyedTable.read`` does."""
    is_update = pc.greater_equal(versions["commit"], 0)
    updates = versions.filter(is_update).sort_by(
        [(name, "descending") for name in (*PAIR_KEYS, "commit")]
    )
    latest_updates = updates.take(
        np.union1d(*(runs(updates[key].to_numpy())[0] for key in PAIR_KEYS))
    )
    columns = [*PAIR_KEYS, *_SUM_COLUMNS]
    base_rows = versions.select(columns).filter(pc.invert(is_update))
    base_rows = base_rows.join(
        latest_updates.select(PAIR_KEYS),
        PAIR_KEYS,
        join_type="left anti",
        use_threads=False,
    )
    return pa.concat_tables(
        [
            base_rows,
            latest_updates.filter(pc.invert(latest_updates[TOMBSTONE_COLUMN]))
            .select(columns)
            .cast(base_rows.schema),
        ]
    )


def compute_norms(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("recipe_id").agg(
        sqrt(F.sum(col("rating") ** 2)).alias("norm")
    )


def compute_norm_updates(
    stored: DataFrame, changed_cells: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Recompute the norms of the recipes in ``changed_cells`` and return their diff against ``stored``."""
    affected_recipes = changed_cells.select("recipe_id").distinct()
    new_norms = compute_norms(
        with_recipe_columns(ratings, affected_recipes, "left_semi")
    )
    return compute_diff(
        stored.join(affected_recipes, "recipe_id", "left_semi"),
        new_norms,
        ["recipe_id"],
    )


def with_cosine(products: KeyedTable, per_recipe: DataFrame) -> DataFrame:
    """Add the cosine ``similarity`` to the stored dot products, using the norms in ``per_recipe``.

    Unless both the updates and the norms can be broadcast, they are co-partitioned with the pairs by tile.
    """
    if is_broadcastable(per_recipe) and not products.has_large_updates():
        pairs = products.read()
        for suffix in "ab":
            pairs = pairs.join(
                broadcast(per_recipe.toDF(f"recipe_{suffix}", f"norm_{suffix}")),
                f"recipe_{suffix}",
            )
    else:
        versions = products.versions()
        grid_size = compute_grid_size(versions)
        recipe_part = hash_part_id(grid_size, "recipe_id")
        other_part = col("other")
        replicated_norms = per_recipe.withColumn("other", explode_part_ids(grid_size))
        tile_ids = explode(
            array_distinct(
                array(
                    recipe_part * grid_size + other_part,
                    other_part * grid_size + recipe_part,
                )
            )
        ).alias("block")
        replicated_norms = pack_by_block(
            replicated_norms.select("recipe_id", "norm", tile_ids), col("block")
        )
        schema = f"{_DOT_PRODUCT_SCHEMA}, norm_a DOUBLE, norm_b DOUBLE"
        pairs = apply_to_blocks(
            pack_by_block(versions, grid_tile_id(grid_size, *PAIR_KEYS)),
            replicated_norms,
            grid_size**2,
            _with_norms,
            schema,
        )
    similarity = ratio_or_zero(
        snap_to_zero("dot_product"), col("norm_a") * col("norm_b")
    )
    return pairs.select(*PAIR_KEYS, *_SUM_COLUMNS, similarity.alias("similarity"))


def _with_norms(versions: pa.Table, per_recipe: pa.Table) -> pa.Table:
    if not len(versions) or not len(per_recipe):
        return pa.table({})
    pairs = _get_latest_pairs(unpack_payloads(*versions["parcel"]))
    per_recipe = unpack_payloads(*per_recipe["parcel"])
    for suffix in "ab":
        indices = pc.index_in(
            pairs[f"recipe_{suffix}"], per_recipe["recipe_id"].combine_chunks()
        )
        pairs = pairs.append_column(f"norm_{suffix}", per_recipe["norm"].take(indices))
    return pairs
