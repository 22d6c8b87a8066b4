"""Metrics for tuning the number of LSH hyperplanes and bands.

A signature with fewer planes is a prefix of a longer one, so each parameter sweep computes signatures only once.
"""

import time
from collections.abc import Sequence
from functools import reduce
from itertools import chain, combinations
from operator import or_
from statistics import mean
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from tastemesh.functions.numeric import at_least, pair_count, snap_to_zero, sum_or_zero
from tastemesh.functions.signatures import (
    DEFAULT_SEED,
    PLANES_PER_WORD,
    matches_on_planes,
    estimate_vector_cosine,
    pack_signature,
    packed_cosine,
    packed_differences,
    plane_masks,
)
from tastemesh.functions.vectors import entries
from tastemesh.operators.evaluation import (
    error_metrics,
    create_parameter_grid,
    union_with_labels,
)
from tastemesh.operators.joins import RepeatedLookup, spread
from tastemesh.operators.known_ratings import predict_rated
from tastemesh.operators.lsh import (
    BandingScheme,
    get_candidate_vectors,
    count_collisions,
    signatures,
    attach_signatures,
)
from tastemesh.operators.product_rows import normalised_value
from tastemesh.operators.ratings import RATING_KEYS, with_recipe_columns
from tastemesh.operators.similarity import (
    PAIR_KEYS,
    co_ratings,
    compute_cosine_pairs,
    cosine_term,
    compute_pair_dot_products,
)
from tastemesh.storage.scratch import materialise, temporary_tables


def _build_prefix_bandings(plane_counts: Sequence[int]) -> dict[int, BandingScheme]:
    """Map each plane count to a single-band scheme over the signature prefix of that length."""
    return {n_planes: BandingScheme(n_planes, 1) for n_planes in plane_counts}


def count_candidates_by_planes(
    ratings: DataFrame, plane_counts: Sequence[int]
) -> DataFrame:
    """Count single-band buckets and candidate pairs for each plane count, without generating the pairs."""
    bucket_keys = [
        struct(
            lit(n_planes).alias("n_planes"),
            banding.keys("signature")[0].alias("band_key"),
        )
        for n_planes, banding in _build_prefix_bandings(plane_counts).items()
    ]
    buckets = signatures(ratings, max(plane_counts)).select(inline(array(*bucket_keys)))
    bucket_sizes = buckets.groupBy("n_planes", "band_key").agg(
        F.count("*").alias("size")
    )
    param_grid = create_parameter_grid(ratings.sparkSession, "n_planes", plane_counts)
    n_candidates = sum_or_zero(pair_count("size"))
    return (
        bucket_sizes.unionByName(param_grid, allowMissingColumns=True)
        .groupBy("n_planes")
        .agg(
            F.count("size").alias("n_buckets"),
            coalesce(F.max("size"), lit(0)).alias("largest_bucket"),
            n_candidates.alias("n_candidates"),
            try_divide(n_candidates, pair_count(F.sum("size"))).alias(
                "candidate_share"
            ),
        )
    )


def count_candidates_by_bands(
    recipe_signatures: DataFrame, n_planes: int, band_counts: Sequence[int]
) -> DataFrame:
    """Count collisions (once per shared band), candidate pairs and all pairs for each band count.

    No pairs are generated. Group sizes give the number of pairs that match on every band of a subset,
    and inclusion-exclusion over the subsets gives the number that match on any band. Each distinct
    signature produces one row per subset, so this is practical for up to about a dozen bands.
    """
    n_words = -(-n_planes // PLANES_PER_WORD)
    subset_specs = [(0, 0, *[0] * n_words)]
    for n_bands in band_counts:
        bands = BandingScheme(n_planes, n_bands).bands()
        subsets = chain.from_iterable(
            combinations(bands, size + 1) for size in range(len(bands))
        )
        subset_specs += [
            (n_bands, len(subset), *plane_masks(chain(*subset), n_words))
            for subset in subsets
        ]
    # Parsing one SQL expression is much faster than passing thousands of literals to the JVM.
    n_bands, set_size, *masks = (
        expr(f"array({', '.join(map(str, values))})")[col("set")]
        for values in zip(*subset_specs)
    )

    signature_counts = materialise(
        recipe_signatures.groupBy(
            pack_signature("signature", n_planes).alias("bits")
        ).count()
    )
    exploded = spread(signature_counts, "bits").withColumn(
        "set", explode(sequence(lit(0), lit(len(subset_specs) - 1)))
    )
    masked_words = (
        word.bitwiseAND(mask) for word, mask in zip(entries("bits", n_words), masks)
    )
    group_sizes = exploded.groupBy("set", *masked_words).agg(
        F.sum("count").alias("size")
    )
    match_counts = group_sizes.groupBy("set").agg(
        F.sum(pair_count("size")).cast("decimal(38,0)").alias("n_pairs")
    )
    # The empty subset, on which all pairs match, belongs to every banding scheme.
    bandings = explode(
        when(set_size == 0, lit(list(band_counts))).otherwise(array(n_bands))
    )
    match_counts = match_counts.select(
        bandings.alias("n_bands"), set_size.alias("set_size"), "n_pairs"
    )

    def sum_pairs_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("n_pairs")))

    size = col("set_size")
    param_grid = create_parameter_grid(
        recipe_signatures.sparkSession, "n_bands", band_counts
    )
    counts = {
        "n_collisions": sum_pairs_where(size == 1),
        "n_candidates": sum_pairs_where(size % 2 == 1)
        - sum_pairs_where((size % 2 == 0) & (size > 0)),
        "n_all_pairs": sum_pairs_where(size == 0),
    }
    by_banding = match_counts.unionByName(param_grid, allowMissingColumns=True).groupBy(
        "n_bands"
    )
    return by_banding.agg(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def compute_error_by_planes(
    vectors: DataFrame, plane_counts: Sequence[int]
) -> DataFrame:
    """Compute the single-band prediction error for each plane count."""
    hashed_vectors = attach_signatures(vectors, max(plane_counts))
    predictions = {
        n_planes: predict_rated(
            hashed_vectors.withColumn("signature", *banding.keys("signature")),
            within=["signature"],
        )
        for n_planes, banding in _build_prefix_bandings(plane_counts).items()
    }
    return union_with_labels(
        "n_planes",
        {n_planes: df.agg(*error_metrics()) for n_planes, df in predictions.items()},
    )


def _with_signature_bits(
    vectors: DataFrame, n_planes: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    recipe_signatures = signatures(vectors, n_planes, seed, "value")
    packed_signatures = recipe_signatures.select(
        "recipe_id", pack_signature("signature", n_planes).alias("bits")
    )
    return materialise(with_recipe_columns(vectors, packed_signatures))


def compute_recall_by_bands(
    vectors: DataFrame, n_planes: int, band_counts: Sequence[int], threshold: float
) -> DataFrame:
    """Compute recall for each band count by counting co-rated pairs that are candidates, reach ``threshold``, or both."""
    words = {
        f"word_{i}": word
        for i, word in enumerate(packed_differences("bits_a", "bits_b", n_planes))
    }
    pairs = (
        co_ratings(_with_signature_bits(vectors, n_planes))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.sum(cosine_term()).alias("similarity"),
            *(F.max(word).alias(name) for name, word in words.items()),
        )
    )
    differences = [col(name) for name in words]
    is_similar = at_least("similarity", threshold)

    def build_recall_counts(n_bands: int) -> Column:
        is_candidate = reduce(
            or_,
            (
                matches_on_planes(planes, differences)
                for planes in BandingScheme(n_planes, n_bands).bands()
            ),
        )
        return struct(
            lit(n_bands).alias("n_bands"),
            count_if(is_candidate).alias("n_candidates"),
            count_if(is_similar).alias("n_similar"),
            count_if(is_similar & is_candidate).alias("n_found"),
        )

    counts = pairs.agg(
        array(*map(build_recall_counts, band_counts)).alias("outcomes")
    ).select(inline("outcomes"))
    return counts.withColumn("recall", try_divide("n_found", "n_similar"))


def compare_with_signatures(
    vectors: DataFrame, n_planes: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each co-rated pair's exact cosine, signature cosine, their absolute difference and the derived estimate."""
    words = {
        f"word_{i}": word
        for i, word in enumerate(entries("bits", -(-n_planes // PLANES_PER_WORD)))
    }
    hashed_vectors = _with_signature_bits(vectors, n_planes, seed).withColumns(
        words | {"value": normalised_value()}
    )
    bits_a, bits_b = (array(*(f"{name}_{suffix}" for name in words)) for suffix in "ab")
    pairs = compute_pair_dot_products(hashed_vectors, list(words)).select(
        *PAIR_KEYS,
        snap_to_zero("product").alias("exact_cosine"),
        packed_cosine(bits_a, bits_b, n_planes).alias("signature_cosine"),
    )
    abs_error = F.abs(col("exact_cosine") - col("signature_cosine"))
    return pairs.withColumns(
        {
            "abs_error": snap_to_zero(abs_error),
            "estimate": snap_to_zero(estimate_vector_cosine("signature_cosine")),
        }
    )


class _BenchmarkInputs(NamedTuple):
    vectors: DataFrame
    by_user: RepeatedLookup
    by_recipe: RepeatedLookup


def measure_runtime_by_planes(
    vectors: DataFrame, plane_counts: Sequence[int], repeats: int = 2
) -> DataFrame:
    """Benchmark signature computation and single-band candidate search on this cluster, in mean seconds.

    The search is the same one the jobs run: it produces the candidates that have a common rater.
    A warm-up round, in which Spark compiles the code for each setting, is excluded. The remaining rounds
    alternate between forward and reverse order, so that performance drift does not favour any setting.
    The ratings are partitioned by user and by recipe once, untimed, as that step is the same for every setting.
    """
    bandings = list(_build_prefix_bandings(plane_counts).values())
    with (
        RepeatedLookup(
            vectors.select(*RATING_KEYS, "value"), "user_id", "recipe_id"
        ) as by_user,
        RepeatedLookup(
            vectors.select(*RATING_KEYS, "value", "norm"), "recipe_id", "user_id"
        ) as by_recipe,
    ):
        by_user.lay_out()
        by_recipe.lay_out()
        inputs = _BenchmarkInputs(vectors, by_user, by_recipe)
        run_orders = (
            bandings if round_idx % 2 else reversed(bandings)
            for round_idx in range(1 + repeats)
        )
        rounds = [
            {banding: _timed_trial(inputs, banding) for banding in run_order}
            for run_order in run_orders
        ]
    rows = []
    for banding in bandings:
        trials = [round_results[banding] for round_results in rounds[1:]]
        mean_seconds = {
            name: mean(trial[name] for trial in trials)
            for name in ("signature_seconds", "search_seconds")
        }
        rows.append(
            {
                "n_planes": banding.n_planes,
                "n_runs": repeats,
                **trials[0],
                **mean_seconds,
            }
        )
    return vectors.sparkSession.createDataFrame(pa.Table.from_pylist(rows))


def _timed_trial(ratings: _BenchmarkInputs, banding: BandingScheme) -> dict:
    vectors, by_user, by_recipe = ratings
    with temporary_tables(vectors.sparkSession):
        signature_start = time.perf_counter()
        recipe_signatures = signatures(
            vectors, banding.n_planes, value="value", by_user=by_user
        )
        search_start = time.perf_counter()
        candidates = get_candidate_vectors(
            vectors, recipe_signatures, banding, by_recipe
        )
        return {
            "n_candidates": count_collisions(recipe_signatures, banding),
            "n_co_rated": compute_cosine_pairs(candidates, banding.match).count(),
            "signature_seconds": search_start - signature_start,
            "search_seconds": time.perf_counter() - search_start,
        }
