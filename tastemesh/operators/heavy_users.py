"""Predictions and neighbour lists for skewed data, where heavy users have too many rating pairs to shuffle.

Heavy users' entries are pivoted into a short ``dense`` vector per recipe, alongside any side
features. A cosine is then the dot product of two dense vectors plus the regular users' contributions.
Only those contributions are shuffled as pairs. A heavy user's own pairs are computed as a tiled
matrix product, and each tile is reduced locally to one sum or the top-k links per recipe.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from tastemesh import settings
from tastemesh.functions.numeric import EPSILON, ratio_or_zero
from tastemesh.functions.vectors import dot, entries
from tastemesh.operators.prediction import build_mutual_evidence
from tastemesh.operators.ratings import RATING_KEYS, with_recipe_columns
from tastemesh.operators.similarity import (
    PAIR_KEYS,
    symmetrise_pairs,
    co_ratings,
    common_raters,
    compute_cosine_pairs,
    make_column_matcher,
    score_co_ratings,
)
from tastemesh.operators.tiles import (
    apply_to_tiles,
    as_matrix,
    explode_part_ids,
    get_matrix_tile_rows,
    hash_part_id,
    compute_ranking_keys,
)
from tastemesh.storage.scratch import materialise
from tastemesh.storage.sizes import is_broadcastable

# Each heavy basket takes one bit of a bitmask. Only the largest qualify; the rest use the regular path.
MAX_HEAVY_BASKETS = 63

# Estimated cost of joining and shuffling a pair, relative to aggregating it locally.
SHUFFLED_PAIR_COST = 16

_EVIDENCE_SCHEMA = "user_id BIGINT, recipe_id BIGINT, truth DOUBLE, rating DOUBLE, similarity DOUBLE, n BIGINT"
_LINK_SCHEMA = "recipe_id BIGINT, neighbour_id BIGINT, similarity DOUBLE"

# Takes a tile's cosine matrix (self-similarities are NaN), its row entries and its column entries.
TileReducer = Callable[[np.ndarray, pa.Table, pa.Table], pa.Table]


class WeightingConfig(NamedTuple):
    """Settings for computing the weight between two recipes rated by the same user.

    The recipes must match on the ``within`` columns. Their cosine also covers the first ``n_features``
    entries of a ``features`` column, which the ``norm`` must include, and ``damping`` is added to its
    denominator. ``weigh``, if given, maps the cosine to a weight and must accept Spark columns and NumPy arrays.
    """

    within: Sequence[str] = ()
    n_features: int = 0
    damping: float = 0.0
    weigh: Callable | None = None


class _HeavyUserSplit(NamedTuple):
    """Vector entries with their recipe's ``dense`` vector and a ``mask`` of the heavy users who rated it.

    ``heavy`` entries also have their basket's ``slot``. Each basket is split into ``pieces[slot]`` parts for tiling.
    """

    heavy: DataFrame
    ordinary: DataFrame
    pieces: list[int]


def find_heavy_baskets(vectors: DataFrame, within: Sequence[str] = ()) -> pa.Table:
    """Return the ``size`` of the largest baskets (entries grouped by user and ``within``) above the threshold."""
    sizes = vectors.groupBy("user_id", *within).agg(count("*").alias("size"))
    heavy = sizes.filter(
        col("size") > settings.get_heavy_user_threshold(vectors.sparkSession)
    )
    return (
        heavy.orderBy(desc("size"), "user_id", *within)
        .limit(MAX_HEAVY_BASKETS)
        .toArrow()
    )


def heavy_pairs_dominate(baskets: pa.Table, vectors: DataFrame) -> bool:
    """Return whether the heavy baskets produce enough pairs to justify shuffling the remaining pairs.

    If the table is large and every basket fits in one task, ``product_rows`` can avoid shuffling
    pairs altogether. In that case the remaining pairs are weighted by their shuffle cost.
    """
    if not len(baskets):
        return False
    total_pairs = (
        vectors.groupBy("user_id").count().agg(F.sum(F.pow("count", 2))).first()[0]
    )
    sizes = baskets["size"].to_pylist()
    heavy_pairs = sum(size**2 for size in sizes)
    can_avoid_shuffle = not is_broadcastable(vectors) and max(
        sizes
    ) <= settings.get_rows_per_task(vectors.sparkSession)
    return heavy_pairs > (SHUFFLED_PAIR_COST if can_avoid_shuffle else 1) * (
        total_pairs - heavy_pairs
    )


def aggregate_evidence(
    vectors: DataFrame, baskets: pa.Table, weighting: WeightingConfig
) -> DataFrame:
    """Return evidence for each known rating, with its actual value as ``truth``. Each row covers ``n`` neighbours."""
    n_dense = len(baskets) + weighting.n_features
    if not len(baskets):
        return _compute_regular_user_evidence(
            vectors.withColumnRenamed("features", "dense"), n_dense, weighting
        )
    split = _split_heavy_users(vectors, baskets, weighting)
    heavy_evidence = _reduce_tiles(
        split,
        weighting,
        partial(_sum_evidence_per_row, weigh=weighting.weigh),
        _EVIDENCE_SCHEMA,
    )
    return _compute_regular_user_evidence(
        split.ordinary, n_dense, weighting
    ).unionByName(heavy_evidence)


def find_top_k_candidate_links(
    vectors: DataFrame, baskets: pa.Table, k: int
) -> DataFrame:
    """Return distinct links between co-rated recipes, including at least each recipe's ``k`` nearest neighbours."""
    split = _split_heavy_users(vectors, baskets, WeightingConfig())

    def match_without_heavy_rater(left: DataFrame, right: DataFrame) -> DataFrame:
        return common_raters(left, right).filter(
            col("mask_a").bitwiseAND(col("mask_b")) == 0
        )

    regular_links = symmetrise_pairs(
        compute_cosine_pairs(split.ordinary, match_without_heavy_rater).drop("n_common")
    )
    return regular_links.unionByName(
        _reduce_tiles(
            split, WeightingConfig(), partial(_top_k_links_per_row, k=k), _LINK_SCHEMA
        )
    )


def _split_heavy_users(
    vectors: DataFrame, baskets: pa.Table, weighting: WeightingConfig
) -> _HeavyUserSplit:
    spark = vectors.sparkSession
    basket_keys = ["user_id", *weighting.within]
    slots = range(len(baskets))
    basket_slots = spark.createDataFrame(
        baskets.select(basket_keys).append_column("slot", pa.array(slots, pa.int32()))
    )
    vectors = vectors.join(broadcast(basket_slots), basket_keys, "left")
    is_heavy = col("slot").isNotNull()
    per_recipe = vectors.filter(is_heavy).groupBy("recipe_id")
    per_recipe = per_recipe.agg(
        array(
            *(F.sum(when(col("slot") == slot, col("value"))) for slot in slots)
        ).alias("dense"),
        bit_or(call_function("shiftleft", lit(1).cast("long"), col("slot"))).alias(
            "mask"
        ),
    )
    dense = array(
        *map(zeroifnull, entries("dense", len(slots))),
        *entries("features", weighting.n_features)
    )
    vectors = with_recipe_columns(vectors, materialise(per_recipe), "left")
    vectors = materialise(
        vectors.withColumns({"dense": dense, "mask": zeroifnull("mask")}).drop(
            "features"
        )
    )
    part_counts = [
        -(-size // get_matrix_tile_rows(spark)) for size in baskets["size"].to_pylist()
    ]
    return _HeavyUserSplit(
        vectors.filter(is_heavy), vectors.filter(~is_heavy), part_counts
    )


def _compute_regular_user_evidence(
    vectors: DataFrame, n_dense: int, weighting: WeightingConfig
) -> DataFrame:
    denominator = col("norm_a") * col("norm_b") + weighting.damping
    dense_similarity = (
        ratio_or_zero(dot("dense_a", "dense_b", n_dense), denominator)
        if n_dense
        else lit(0.0)
    )

    def match(left: DataFrame, right: DataFrame) -> DataFrame:
        return (
            make_column_matcher(weighting.within)(left, right)
            .withColumn("from_dense", dense_similarity)
            .drop("dense_a", "dense_b")
        )

    cosine = col("similarity") + col("from_dense")
    scored = score_co_ratings(vectors, weighting.damping, match)
    evidence = build_mutual_evidence(
        scored.withColumn(
            "similarity", weighting.weigh(cosine) if weighting.weigh else cosine
        )
    )
    return evidence.drop("neighbour_id").withColumn("n", lit(1).cast("long"))


def _compute_shared_pair_products(
    regular_vectors: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Sum the regular users' contributions to the dot ``product`` of pairs also rated by the heavy users in ``mask``."""
    pairs = co_ratings(
        regular_vectors.filter(col("mask") != 0), make_column_matcher(within)
    )
    pairs = pairs.withColumn("mask", col("mask_a").bitwiseAND(col("mask_b"))).filter(
        col("mask") != 0
    )
    return pairs.groupBy(*PAIR_KEYS, "mask").agg(
        F.sum(col("value_a") * col("value_b")).alias("product")
    )


def _reduce_tiles(
    split: _HeavyUserSplit,
    weighting: WeightingConfig,
    reduction: TileReducer,
    schema: str,
) -> DataFrame:
    n_parts = lit(split.pieces)[col("slot")]

    def with_tile_coordinates(
        rows: DataFrame, part_a: Column | str, part_b: Column | str
    ) -> DataFrame:
        return rows.withColumns(
            {"row": least(part_a, part_b), "column": greatest(part_a, part_b)}
        )

    members = split.heavy.select(
        *RATING_KEYS, "rating", "norm", "dense", "mask", "slot"
    )
    members = members.withColumns(
        {
            "piece": hash_part_id(n_parts, "recipe_id"),
            "other": explode_part_ids(n_parts),
        }
    )
    rater_slots = F.filter(
        lit(list(range(len(split.pieces)))), lambda slot: bit_get("mask", slot) == 1
    )
    shared = _compute_shared_pair_products(split.ordinary, weighting.within).withColumn(
        "slot", explode(rater_slots)
    )
    return apply_to_tiles(
        with_tile_coordinates(members, "piece", "other"),
        with_tile_coordinates(
            shared, *(hash_part_id(n_parts, key) for key in PAIR_KEYS)
        ),
        ["slot", "row", "column"],
        partial(_reduce_tile, damping=weighting.damping, reduction=reduction),
        schema,
    )


def _reduce_tile(
    members: pa.Table, shared: pa.Table, damping: float, reduction: TileReducer
) -> pa.Table:
    """Compute the cosines between a tile's rows and columns and apply ``reduction`` in both directions."""
    rows, columns = (
        members.filter(pc.field("piece") == pc.field(axis)).sort_by("recipe_id")
        for axis in ("row", "column")
    )
    row_ids = rows["recipe_id"].combine_chunks()
    column_ids = columns["recipe_id"].combine_chunks()
    width = len(members["dense"][0])
    products = as_matrix(rows["dense"], width) @ as_matrix(columns["dense"], width).T
    for row_key, column_key in (PAIR_KEYS, PAIR_KEYS[::-1]):
        updates = {
            "row": pc.index_in(shared[row_key], row_ids),
            "column": pc.index_in(shared[column_key], column_ids),
        }
        updates = pa.table(updates | {"added": shared["product"]})
        row_idx, column_idx, increments = (
            values.to_numpy() for values in updates.drop_null().columns
        )
        products[row_idx, column_idx] += increments
    denominators = np.outer(rows["norm"], columns["norm"]) + damping
    cosines = np.divide(products, denominators, out=products, where=denominators > 0)
    if members["row"][0] == members["column"][0]:
        np.fill_diagonal(cosines, np.nan)
        return reduction(cosines, rows, columns)
    return pa.concat_tables(
        [reduction(cosines, rows, columns), reduction(cosines.T, columns, rows)]
    )


def _sum_evidence_per_row(
    cosines: np.ndarray, rows: pa.Table, columns: pa.Table, weigh: Callable | None
) -> pa.Table:
    weights = weigh(cosines) if weigh else cosines
    weights = np.where(weights > EPSILON, weights, 0)
    ratings = columns["rating"].to_numpy()
    weight_sums = weights.sum(1)
    means = np.divide(
        weights @ ratings,
        weight_sums,
        out=np.zeros(len(weight_sums)),
        where=weight_sums > 0,
    )
    aggregates = {
        "rating": means.clip(max=ratings.max(initial=0)),
        "similarity": weight_sums,
        "n": np.count_nonzero(weights, 1),
    }
    return pa.table(
        {name: rows[name] for name in RATING_KEYS}
        | {"truth": rows["rating"]}
        | aggregates
    ).filter(weight_sums > 0)


def _top_k_links_per_row(
    cosines: np.ndarray, rows: pa.Table, columns: pa.Table, k: int
) -> pa.Table:
    """Return each row's top ``k`` links. A pair rated by several heavy users is assigned to the lowest slot only."""
    lower_slot_mask = rows["mask"].to_numpy() & (
        (1 << rows["slot"].to_numpy().astype(np.int64)) - 1
    )
    sort_keys = np.where(
        lower_slot_mask[:, None] & columns["mask"].to_numpy(),
        np.nan,
        -compute_ranking_keys(cosines),
    )
    top_k_idx = np.argsort(sort_keys, axis=1, kind="stable")[:, :k]
    row_idx, ranks = np.nonzero(
        ~np.isnan(np.take_along_axis(sort_keys, top_k_idx, axis=1))
    )
    column_idx = top_k_idx[row_idx, ranks]
    endpoints = {
        "recipe_id": rows["recipe_id"].take(row_idx),
        "neighbour_id": columns["recipe_id"].take(column_idx),
    }
    return pa.table(endpoints | {"similarity": cosines[row_idx, column_idx]})
