"""Find all pairs of recipes whose ingredient sets have a cosine similarity of at least t.

Matching sets of sizes a <= b must share at least t * a and at least t * t * b ingredients. With each
set sorted by ascending ingredient frequency, the first two shared ingredients therefore fall within
a short prefix of both (prefix filtering; Wang, Li and Feng, 2012). Recipes are joined on *pair keys* of
two prefix ingredients. Common ingredients sort after the prefix, and pair keys stay selective even when
recipes far outnumber ingredients. Each candidate is then verified on the full sets, so the result is exact.
Identical sets are deduplicated before the join.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    greatest,
    lit,
    rint,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tastemesh.operators.joins import join_in_tiles, skew_aware_join
from tastemesh.operators.similarity import PAIR_KEYS, canonical_pair
from tastemesh.operators.strong_pairs import find_pairs_above_threshold
from tastemesh.storage.scratch import (
    materialise,
    materialise_with_metrics,
    materialise_large,
)

# Above this set size a prefix yields too many pair keys, so single ingredients are used as join keys.
MAX_PAIR_KEY_SET_SIZE = 32

# Above this size a set is compared as a sparse vector instead of being collected into one row.
MAX_COLLECTED_SET_SIZE = 4096


def find_similar_sets(
    sets: DataFrame,
    threshold: Fraction,
    max_collected_size: int = MAX_COLLECTED_SET_SIZE,
) -> DataFrame:
    """Return ``n_common`` and ``similarity`` for pairs that meet the threshold, tested with integer arithmetic."""
    sizes, metrics = materialise_with_metrics(
        sets.groupBy("recipe_id").agg(count("*").alias("size")), largest=F.max("size")
    )
    sets_with_size = skew_aware_join(sets, sizes, ["recipe_id"], ["ingredient"])
    distinct_sets, copies = _deduplicate_sets(
        sets_with_size.filter(col("size") <= max_collected_size)
    )
    similar_pairs = _expand_duplicates(
        _filter_by_threshold(
            _compute_overlaps_by_prefix(distinct_sets, threshold), threshold
        ),
        distinct_sets,
        copies,
    )
    if (metrics["largest"] or 0) <= max_collected_size:
        return similar_pairs
    large_sets = sets_with_size.filter(
        col("size") > int(max_collected_size * threshold**2)
    )
    oversized_overlaps = _compute_overlaps_by_dot_product(
        large_sets, sizes, threshold
    ).filter(greatest("size_a", "size_b") > max_collected_size)
    return similar_pairs.unionByName(
        _filter_by_threshold(oversized_overlaps, threshold)
    )


def _filter_by_threshold(overlaps: DataFrame, threshold: Fraction) -> DataFrame:
    n_common = col("n_common")
    size_product = col("size_a") * col("size_b")
    meets_threshold = (
        n_common * n_common * threshold.denominator**2
        >= size_product * threshold.numerator**2
    )
    return overlaps.filter(meets_threshold).select(
        *PAIR_KEYS, n_common, (n_common / sqrt(size_product)).alias("similarity")
    )


def _deduplicate_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sets, keyed by lowest recipe id, and a mapping from that id to each ``copy_id`` with the same set."""
    frequencies = materialise_large(
        sets.groupBy("ingredient").agg(count("*").alias("frequency"))
    )
    rarest_first = sort_array(collect_list(struct("frequency", "ingredient")))[
        "ingredient"
    ]
    sets_with_frequency = skew_aware_join(
        sets, frequencies, ["ingredient"], ["recipe_id"]
    )
    collected_sets = materialise(
        sets_with_frequency.groupBy(col("recipe_id").alias("copy_id")).agg(
            rarest_first.alias("members")
        )
    )
    distinct_sets = collected_sets.groupBy("members").agg(
        F.min("copy_id").alias("recipe_id"), count("*").alias("n_copies")
    )
    distinct_sets = materialise(
        distinct_sets.withColumn("size", F.size("members").cast("bigint"))
    )
    return distinct_sets, materialise(
        skew_aware_join(collected_sets, distinct_sets, ["members"], ["copy_id"]).select(
            "recipe_id", "copy_id"
        )
    )


def _expand_duplicates(
    similar_pairs: DataFrame, distinct_sets: DataFrame, copies: DataFrame
) -> DataFrame:
    """Expand pairs of distinct sets into recipe pairs, and add the pairs of recipes with identical sets."""
    self_pairs = distinct_sets.filter(col("n_copies") > 1).select(
        "recipe_id", "recipe_id", "size", lit(1.0)
    )
    pairs = materialise(similar_pairs.union(self_pairs))
    pairs = join_in_tiles(
        copies.toDF("recipe_a", "copy_a"), pairs, ["recipe_a"], ["copy_a"], ["recipe_b"]
    )
    pairs = join_in_tiles(
        pairs, copies.toDF("recipe_b", "copy_b"), ["recipe_b"], ["copy_a"], ["copy_b"]
    )
    unique_pairs = pairs.filter(
        (col("recipe_a") != col("recipe_b")) | (col("copy_a") < col("copy_b"))
    )
    return unique_pairs.select(
        *canonical_pair("copy_a", "copy_b"), "n_common", "similarity"
    )


def _ceil_fraction(size: Column, share: Fraction) -> Column:
    """Return ``share`` times ``size``, rounded up."""
    return ceil(size * share.numerator / share.denominator)


def _build_prefix_keys(
    collected_sets: DataFrame,
    min_overlap_ratio: Fraction,
    min_size_ratio: Fraction,
    threshold: Fraction,
) -> DataFrame:
    """Return one row per set and join ``key``.

    A set must share at least ``min_overlap_ratio`` of its ingredients with a match. The smaller of the two sets
    determines whether they join on pair keys or single ingredients; it is at least ``min_size_ratio`` of this set's size.
    """
    size = col("size")
    max_unshared = size - _ceil_fraction(size, min_overlap_ratio)
    min_size = _ceil_fraction(size, min_size_ratio)
    single_keys = transform(
        F.slice("members", 1, (max_unshared + 1).cast("int")),
        lambda member: xxhash64(member),
    )

    def build_pair_keys(second: Column, position: Column) -> Column:
        return transform(
            F.slice("members", 1, position), lambda first: xxhash64(first, second)
        )

    pair_keys = flatten(
        transform(
            F.slice("members", 1, (max_unshared + 2).cast("int")), build_pair_keys
        )
    )
    needs_single_keys = (_ceil_fraction(min_size, threshold) < 2) | (
        size > MAX_PAIR_KEY_SET_SIZE
    )
    needs_pair_keys = min_size <= MAX_PAIR_KEY_SET_SIZE
    keys = concat(
        when(needs_single_keys, single_keys).otherwise(array()),
        when(needs_pair_keys, pair_keys).otherwise(array()),
    )
    return collected_sets.select("recipe_id", "size", explode(keys).alias("key"))


def _join_pair_columns(pairs: DataFrame, per_recipe: DataFrame) -> DataFrame:
    """Add the columns of ``per_recipe`` for both recipes of each pair, with the suffixes ``_a`` and ``_b``."""
    for side, other_side in ("ab", "ba"):
        renamed = per_recipe.toDF(
            *(f"{name.removesuffix('_id')}_{side}" for name in per_recipe.columns)
        )
        pairs = skew_aware_join(
            pairs, renamed, [f"recipe_{side}"], [f"recipe_{other_side}"]
        )
    return pairs


def _compute_overlaps_by_prefix(
    distinct_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    large_set_keys = _build_prefix_keys(
        distinct_sets, threshold**2, threshold**2, threshold
    ).toDF("large_id", "large", "key")
    small_set_keys = _build_prefix_keys(
        distinct_sets, threshold, Fraction(1), threshold
    ).toDF("small_id", "small", "key")
    key_matches = join_in_tiles(
        large_set_keys, materialise(small_set_keys), ["key"], ["large_id"], ["small_id"]
    ).filter(
        (array("small", "small_id") < array("large", "large_id"))
        & (col("small") >= _ceil_fraction(col("large"), threshold**2))
    )
    candidates = _join_pair_columns(
        materialise(
            key_matches.select(*canonical_pair("small_id", "large_id")).distinct()
        ),
        distinct_sets,
    )
    n_common = F.size(array_intersect("members_a", "members_b")).cast("bigint")
    return candidates.select(*PAIR_KEYS, "size_a", "size_b", n_common.alias("n_common"))


def _compute_overlaps_by_dot_product(
    sets: DataFrame, sizes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute overlaps by treating each set as a binary vector, with ingredients in place of users."""
    vectors = sets.select(
        col("ingredient").alias("user_id"),
        "recipe_id",
        lit(1.0).alias("value"),
        sqrt("size").alias("norm"),
        col("size").alias("n_ratings"),
    )
    pairs = _join_pair_columns(
        materialise(find_pairs_above_threshold(materialise(vectors), float(threshold))),
        sizes,
    )
    n_common = rint(col("similarity") * sqrt(col("size_a") * col("size_b"))).cast(
        "bigint"
    )
    return pairs.select(*PAIR_KEYS, "size_a", "size_b", n_common.alias("n_common"))
