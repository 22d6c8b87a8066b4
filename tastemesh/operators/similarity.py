"""Exact cosine similarity between recipes.

``vectors`` is always a DataFrame from ``operators.ratings.build_rating_vectors``. Only users who rated
both recipes contribute to a dot product, so this is a sparse matrix multiplication: one term per user
and pair of that user's recipes, computed by ``product_rows`` or by a tiled join. Pairs without a
common rater are never generated; results that include them derive their count instead.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode,
    stack,
    try_divide,
    when,
)

from tastemesh import settings
from tastemesh.functions.numeric import (
    EPSILON,
    is_positive,
    pair_count,
    ranking_key,
    ratio_or_zero,
    snap_to_zero,
)
from tastemesh.operators.joins import join_in_tiles, skew_aware_join
from tastemesh.operators.product_rows import (
    ProductBatch,
    reduce_products,
    normalised_value,
)
from tastemesh.operators.ratings import with_recipe_columns, with_user_columns
from tastemesh.storage.scratch import materialise, materialise_large
from tastemesh.storage.sizes import is_broadcastable

PAIR_KEYS = ["recipe_a", "recipe_b"]
LINKS_SCHEMA = "recipe_id BIGINT, neighbour_id BIGINT, similarity DOUBLE"

# Added to the denominator of the damped cosine, so zero vectors need no special case.
DAMPING = 1e-6

# Joins two DataFrames of vector entries into (user, recipe, recipe) rows; see ``common_raters``.
Matcher = Callable[[DataFrame, DataFrame], DataFrame]


def canonical_pair(recipe: str, other: str) -> tuple[Column, Column]:
    """Return two recipe id columns as ``recipe_a`` and ``recipe_b``, with the lower id first."""
    return least(recipe, other).alias("recipe_a"), greatest(recipe, other).alias(
        "recipe_b"
    )


def common_raters(
    left: DataFrame, right: DataFrame, also_on: Sequence[str] = ()
) -> DataFrame:
    """Join each entry of ``left`` to the same user's entries in ``right``.

    The join key is ``user_id`` plus the ``also_on`` columns. Other columns get the suffix ``_a`` or
    ``_b``; column pruning removes any that are unused downstream, so they add no cost.
    """
    join_keys = ["user_id", *also_on]

    def add_suffix(entries: DataFrame, suffix: str) -> DataFrame:
        non_key_columns = [name for name in entries.columns if name not in join_keys]
        return entries.select(
            *join_keys,
            *(
                col(name).alias(f"{name.removesuffix('_id')}_{suffix}")
                for name in non_key_columns
            ),
        )

    return join_in_tiles(
        add_suffix(left, "a"),
        add_suffix(right, "b"),
        ["user_id"],
        ["recipe_a"],
        ["recipe_b"],
        also_on,
    )


def make_column_matcher(columns: Sequence[str]) -> Matcher:
    """Return a matcher that only pairs recipes with equal values in ``columns``."""
    return partial(common_raters, also_on=columns)


def co_ratings(vectors: DataFrame, match: Matcher = common_raters) -> DataFrame:
    """Return one row per user and pair of recipes they rated, with ``recipe_a < recipe_b``."""
    return match(vectors, vectors).filter(col("recipe_a") < col("recipe_b"))


def cosine_term(damping: float = 0.0) -> Column:
    """Return one common rater's contribution to a pair's cosine similarity, or 0 for zero vectors."""
    denominator = col("norm_a") * col("norm_b") + damping
    return when(
        denominator > 0, col("value_a") * col("value_b") / denominator
    ).otherwise(0.0)


def rescaled(similarity: Column) -> Column:
    """Rescale a cosine similarity from [-1, 1] to [0, 1]."""
    return (similarity + 1) / 2


def compute_cosine_pairs(
    vectors: DataFrame, match: Matcher = common_raters, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_common`` and ``similarity`` for every pair with a common rater.

    ``keep`` lists per-recipe columns of ``vectors`` to return for both recipes.
    """
    if match is not common_raters or keep or is_broadcastable(vectors):
        return _compute_cosines_by_join(vectors, match, keep)
    return compute_pair_dot_products(
        vectors.withColumn("value", normalised_value())
    ).withColumnRenamed("product", "similarity")


def compute_pair_dot_products(
    vectors: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_common`` and the dot ``product`` of ``value`` for every pair with a common rater.

    ``keep`` lists per-recipe columns to return for both recipes. They must be numeric and non-null.
    """
    passthrough_types = {
        f"{name}_{suffix}": dict(vectors.dtypes)[name]
        for name in keep
        for suffix in "ab"
    }

    def reduce_batch(products: ProductBatch) -> dict[str, np.ndarray]:
        is_ordered = np.less(*products.ends("recipe_id"))
        columns = []
        for left, right in map(products.ends, ("recipe_id", *keep)):
            columns += [
                np.where(is_ordered, left, right),
                np.where(is_ordered, right, left),
            ]
        return dict(zip((*PAIR_KEYS, *passthrough_types), columns)) | {
            "n_common": products.n_common,
            "product": products.dot,
        }

    def compute_by_join(subset: DataFrame) -> DataFrame:
        aggregates = count("*").alias("n_common"), F.sum(
            col("value_a") * col("value_b")
        ).alias("product")
        return (
            co_ratings(subset)
            .groupBy(*PAIR_KEYS)
            .agg(*(F.max(name).alias(name) for name in passthrough_types), *aggregates)
        )

    column_types = (
        dict.fromkeys(PAIR_KEYS, "bigint")
        | passthrough_types
        | {"n_common": "bigint", "product": "double"}
    )
    schema = ", ".join(map(" ".join, column_types.items()))
    return reduce_products(
        vectors,
        ["value", *keep],
        reduce_batch,
        schema,
        compute_by_join,
        each_pair_once=True,
    )


def _compute_cosines_by_join(
    vectors: DataFrame, match: Matcher = common_raters, keep: Sequence[str] = ()
) -> DataFrame:
    passthrough_columns = [f"{name}_{suffix}" for name in keep for suffix in "ab"]
    pairs = co_ratings(vectors, match).groupBy(*PAIR_KEYS, *passthrough_columns)
    return pairs.agg(
        count("*").alias("n_common"), F.sum(cosine_term()).alias("similarity")
    )


def compute_cosine_variants(vectors: DataFrame) -> DataFrame:
    """Compute each co-rated pair's cosine (0 for zero vectors), damped cosine, and damped cosine rescaled to [0, 1]."""
    pairs = compute_pair_dot_products(vectors, ["norm"])
    dot_product = col("product")
    norm_product = col("norm_a") * col("norm_b")
    damped = dot_product / (DAMPING + norm_product)
    return pairs.select(
        *PAIR_KEYS,
        when(norm_product < EPSILON, 0.0)
        .otherwise(snap_to_zero(try_divide(dot_product, norm_product)))
        .alias("similarity"),
        snap_to_zero(damped).alias("damped_similarity"),
        snap_to_zero(rescaled(damped)).alias("rescaled"),
    )


def drop_zero_entries(vectors: DataFrame) -> DataFrame:
    """Drop zero-valued entries, which cannot contribute to a dot product."""
    return vectors.filter(col("value") != 0)


def drop_zero_vectors(vectors: DataFrame) -> DataFrame:
    """Drop the entries of recipes with a zero norm, which cannot be similar to any recipe."""
    return vectors.filter(col("norm") > 0)


def compute_positive_pairs(vectors: DataFrame) -> DataFrame:
    """Return the pairs with a positive ``similarity``."""
    return (
        compute_cosine_pairs(drop_zero_entries(vectors))
        .filter(is_positive("similarity"))
        .drop("n_common")
    )


def compute_positive_links(vectors: DataFrame) -> DataFrame:
    """Return positive pairs in both directions. For large inputs, links are co-located by recipe, except for popular recipes."""

    def reduce_batch(products: ProductBatch) -> dict[str, np.ndarray]:
        return to_link_columns(products, products.dot > EPSILON)

    def compute_by_join(subset: DataFrame) -> DataFrame:
        return compute_links_by_join(subset).filter(is_positive("similarity"))

    return reduce_products(
        drop_zero_entries(vectors),
        [normalised_value()],
        reduce_batch,
        LINKS_SCHEMA,
        compute_by_join,
    )


def to_link_columns(
    products: ProductBatch, selection: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the ``LINKS_SCHEMA`` columns for the selected links."""
    recipe_ids, neighbour_ids = products.ends("recipe_id", selection)
    return {
        "recipe_id": recipe_ids,
        "neighbour_id": neighbour_ids,
        "similarity": products.dot[selection],
    }


def compute_links_by_join(vectors: DataFrame) -> DataFrame:
    """Compute all links between co-rated recipes with a self-join. Suitable for few recipes or few ratings."""
    return symmetrise_pairs(_compute_cosines_by_join(vectors).drop("n_common"))


def symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Expand each pair into two directed (``recipe_id``, ``neighbour_id``) links in a single pass."""
    endpoints = stack(lit(2), "recipe_a", "recipe_b", "recipe_b", "recipe_a").alias(
        "recipe_id", "neighbour_id"
    )
    return pairs.select(
        endpoints, *(name for name in pairs.columns if name not in PAIR_KEYS)
    )


def compute_links_to_recipes(vectors: DataFrame, recipes: DataFrame) -> DataFrame:
    """Compute links from all recipes to the given ``recipes``, i.e. a column subset of the similarity matrix."""
    return compute_partial_links(
        vectors,
        with_recipe_columns(
            vectors, recipes.select("recipe_id").distinct(), "left_semi"
        ),
    )


def compute_partial_links(
    vectors: DataFrame,
    entries: DataFrame,
    damping: float = 0.0,
    match: Matcher = common_raters,
) -> DataFrame:
    """Compute links from all recipes to those in ``entries``, summing only the similarity terms of those entries."""
    terms = match(vectors, materialise_large(entries)).filter(
        col("recipe_a") != col("recipe_b")
    )
    links = terms.groupBy(*PAIR_KEYS).agg(
        F.sum(cosine_term(damping)).alias("similarity")
    )
    return links.toDF("recipe_id", "neighbour_id", "similarity")


def score_co_ratings(
    vectors: DataFrame, damping: float = 0.0, match: Matcher = common_raters
) -> DataFrame:
    """Return ``co_ratings`` with the pair's ``similarity`` added to each row.

    A window partitioned by pair needs only one shuffle. It is safe from skew when either recipe has
    few ratings, because that count bounds the number of common raters. Pairs of two popular
    recipes are aggregated separately and joined back with a salted join.
    """
    rows_per_task = settings.get_rows_per_task(vectors.sparkSession)
    similarity = F.sum(cosine_term(damping))
    unskewed = co_ratings(vectors, match)
    popular = vectors.filter(col("n_ratings") > rows_per_task)
    if (
        is_broadcastable(vectors)
        or popular.agg(count_distinct("recipe_id")).first()[0] < 2
    ):
        return unskewed.withColumn(
            "similarity", similarity.over(Window.partitionBy(*PAIR_KEYS))
        )

    unskewed = unskewed.filter(least("n_ratings_a", "n_ratings_b") <= rows_per_task)
    skewed = materialise(co_ratings(popular, match))
    skewed_similarities = materialise(
        skewed.groupBy(*PAIR_KEYS).agg(similarity.alias("similarity"))
    )
    return unskewed.withColumn(
        "similarity", similarity.over(Window.partitionBy(*PAIR_KEYS))
    ).unionByName(skew_aware_join(skewed, skewed_similarities, PAIR_KEYS, ["user_id"]))


def compare_with_most_rated(vectors: DataFrame) -> DataFrame:
    """Compute the cosine similarity and distance from every other recipe to the most rated one (the probe)."""
    most_rated = (
        vectors.orderBy(desc("n_ratings"), "recipe_id").select("recipe_id").first()
    )
    probe_id = lit(most_rated["recipe_id"] if most_rated else None).cast("bigint")
    unit_value = ratio_or_zero("value", "norm")
    probe = vectors.filter(col("recipe_id") == probe_id).select(
        "user_id", unit_value.alias("probe")
    )
    other_entries = with_user_columns(
        vectors.filter(col("recipe_id") != probe_id), materialise_large(probe), "left"
    )
    similarity = snap_to_zero(coalesce(F.sum(unit_value * col("probe")), lit(0.0)))
    return other_entries.groupBy("recipe_id").agg(
        probe_id.alias("probe_id"),
        count("probe").alias("n_common"),
        similarity.alias("similarity"),
        snap_to_zero(1 - similarity).alias("distance"),
    )


def compute_similarity_histogram(vectors: DataFrame) -> DataFrame:
    """Count all recipe pairs and co-rated pairs in similarity bins of width 0.1."""
    bin_index = floor(ranking_key("similarity") / 1e8).cast("int")
    co_rated_counts = (
        compute_cosine_pairs(vectors)
        .groupBy(bin_index.alias("tenth"))
        .agg(count("*").alias("n"))
    )
    # Count every pair in bin 0, then subtract the co-rated pairs and add them to their actual bins.
    adjustments = co_rated_counts.selectExpr(
        "stack(2, tenth, n, n, 0, -n, 0L) AS (tenth, n_pairs, n_co_rated)"
    )
    baseline = vectors.agg(lit(0), pair_count(count_distinct("recipe_id")), lit(0))
    totals = adjustments.union(baseline).groupBy("tenth")
    totals = totals.agg(
        F.sum("n_pairs").alias("n_pairs"), F.sum("n_co_rated").alias("n_co_rated")
    )
    return totals.filter(col("n_pairs") > 0)


def compute_similarity_quantiles(
    pairs: DataFrame, percents: Sequence[int], rank_error: float = 0.001
) -> DataFrame:
    """Approximate ``similarity`` quantiles with one mergeable sketch, to a relative rank error of at most ``rank_error``."""
    probabilities = [percent / 100 for percent in percents]
    summary = pairs.agg(
        count("*").alias("n_pairs"),
        percentile_approx(
            snap_to_zero("similarity"), probabilities, round(1 / rank_error)
        ).alias("quantiles"),
    )
    quantiles = summary.select(
        "n_pairs", posexplode("quantiles").alias("index", "similarity")
    )
    return quantiles.select(
        lit(list(percents))[col("index")].alias("pct"), "n_pairs", "similarity"
    )


def summarise_links(links: DataFrame, recipes: DataFrame) -> DataFrame:
    """Return the count, sum and maximum of each recipe's similarities, including recipes without links."""
    placeholders = recipes.select(
        "recipe_id", lit(None).cast("double").alias("similarity")
    )
    return (
        links.select("recipe_id", "similarity")
        .union(placeholders)
        .groupBy("recipe_id")
        .agg(
            count("similarity").alias("n_neighbours"),
            coalesce(F.sum("similarity"), lit(0.0)).alias("similarity_sum"),
            F.max("similarity").alias("best_similarity"),
        )
    )
