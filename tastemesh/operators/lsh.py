"""Locality-sensitive hashing of recipes with random hyperplanes (Charikar, 2002).

Similar recipes tend to lie on the same side of a random hyperplane. Their signatures are split into
bands, and recipes that match on an entire band share a bucket and form a *candidate pair*.
``recipe_signatures`` always refers to the output of ``signatures``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    substr,
    substring,
    when,
)

from tastemesh import settings
from tastemesh.functions.numeric import pair_count, sum_or_zero
from tastemesh.functions.signatures import DEFAULT_SEED, plane_signs, encode_signature
from tastemesh.functions.vectors import entries, total
from tastemesh.operators.joins import (
    RepeatedLookup,
    join_in_tiles,
    skew_aware_join,
    spread,
    min_parallelism,
)
from tastemesh.operators.parcels import sum_by_key
from tastemesh.operators.ratings import with_recipe_columns, with_user_columns
from tastemesh.operators.similarity import PAIR_KEYS, common_raters
from tastemesh.operators.tiles import hash_part_id
from tastemesh.storage.scratch import materialise, materialise_large
from tastemesh.storage.sizes import is_broadcastable

BUCKET_KEYS = ["band", "band_key"]

# Number of projection terms summed by one task, as a multiple of the rows-per-task setting.
BLOCK_SCALE = 128


@dataclass(frozen=True)
class BandingScheme:
    """Defines how a signature is split into LSH bands.

    Each band holds ``n_planes // n_bands`` planes. Any remaining planes form additional bands, the
    last of which may be shorter.
    """

    n_planes: int
    n_bands: int

    def __post_init__(self):
        if not 1 <= self.n_bands <= self.n_planes:
            raise ValueError(
                f"cannot cut {self.n_planes} planes into {self.n_bands} bands"
            )

    def bands(self) -> list[range]:
        width = self.n_planes // self.n_bands
        return [
            range(start, min(start + width, self.n_planes))
            for start in range(0, self.n_planes, width)
        ]

    def keys(self, signature_column: str) -> list[Column]:
        return [
            substring(signature_column, planes.start + 1, len(planes))
            for planes in self.bands()
        ]

    def agreements(self) -> list[Column]:
        """Return one boolean column per band, true where ``signature_a`` and ``signature_b`` match on it."""
        return [
            a == b for a, b in zip(self.keys("signature_a"), self.keys("signature_b"))
        ]

    def first_shared_band(self) -> Column:
        """Return the index of the first band on which two signatures match, or null if there is none.

        Keeping a pair only in that band's bucket deduplicates pairs without another shuffle.
        """
        return coalesce(
            *(when(is_match, band) for band, is_match in enumerate(self.agreements()))
        )

    def buckets(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per band, adding ``band`` and ``band_key``."""
        return df.select(
            "*", posexplode(array(*self.keys("signature"))).alias(*BUCKET_KEYS)
        )

    def match(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join vectors that carry a ``signature``, producing only candidate pairs. Implements ``Matcher``.

        The bucket is part of the join key, so the join never generates non-candidate co-rated pairs,
        or candidates without a common rater, which make up most of a bucket.
        """
        if len(self.bands()) == 1:
            left, right = (
                df.withColumn("band_key", *self.keys("signature"))
                for df in (left, right)
            )
            return common_raters(left, right, also_on=["band_key"]).drop("band_key")
        matched = common_raters(
            self.buckets(left), self.buckets(right), also_on=BUCKET_KEYS
        )
        return matched.filter(col("band") == self.first_shared_band()).drop(
            *BUCKET_KEYS
        )


def generate_hyperplanes(
    ratings: DataFrame, n_planes: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate random hyperplanes as one row per user, with a ``signs`` array holding one sign per plane."""
    users = spread(ratings.select("user_id").distinct(), "user_id")
    return users.withColumn("signs", plane_signs("user_id", n_planes, seed))


def generate_hyperplane_rows(
    ratings: DataFrame, n_planes: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate the hyperplanes in long format: one row per user and ``plane``, with its ``plane_sign``."""
    # posexplode_outer stops Spark from inferring a filter that would recompute the hashes for every rating.
    planes = posexplode_outer(col("signs").cast("array<int>")).alias(
        "plane", "plane_sign"
    )
    return generate_hyperplanes(ratings, n_planes, seed).select("user_id", planes)


def signatures(
    ratings: DataFrame,
    n_planes: int,
    seed: int = DEFAULT_SEED,
    value: str = "rating",
    by_user: RepeatedLookup | None = None,
) -> DataFrame:
    """Compute and materialise the ``signature`` of each recipe's vector of ``value``.

    All planes are aggregated as parallel columns, both before and after the shuffle. When hashing the
    same ratings repeatedly, also pass them as ``by_user`` so that only the hyperplane signs move in the join.
    """
    hyperplanes = materialise_large(generate_hyperplanes(ratings, n_planes, seed))
    ratings_with_signs = (
        by_user.join(hyperplanes)
        if by_user
        else with_user_columns(ratings, hyperplanes)
    )
    terms = {
        f"plane_{plane}": col(value) * sign
        for plane, sign in enumerate(entries("signs", n_planes))
    }
    if is_broadcastable(ratings):
        return materialise(
            ratings_with_signs.groupBy("recipe_id").agg(
                encode_signature(map(F.sum, terms.values())).alias("signature")
            )
        )
    terms_df = ratings_with_signs.select(
        "recipe_id", *(term.cast("double").alias(name) for name, term in terms.items())
    )
    spark = ratings.sparkSession
    n_blocks = max(
        ratings.count() * n_planes // (BLOCK_SCALE * settings.get_rows_per_task(spark)),
        min_parallelism(spark),
    )
    projections = sum_by_key(
        terms_df, ["recipe_id"], hash_part_id(n_blocks, "recipe_id"), n_blocks
    )
    return materialise(
        projections.select(
            "recipe_id", encode_signature(map(col, terms)).alias("signature")
        )
    )


def attach_signatures(
    vectors: DataFrame, n_planes: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add each recipe's ``signature`` to every entry of its rating vector."""
    return materialise(
        with_recipe_columns(vectors, signatures(vectors, n_planes, seed, "value"))
    )


def compute_bucket_sizes(
    recipe_signatures: DataFrame, banding: BandingScheme
) -> DataFrame:
    return (
        banding.buckets(recipe_signatures)
        .groupBy(*BUCKET_KEYS)
        .agg(count("*").alias("bucket_size"))
    )


def assign_recipe_buckets(
    recipe_signatures: DataFrame, banding: BandingScheme
) -> DataFrame:
    """Return each recipe's bucket in every band, with its ``bucket_size``."""
    buckets = skew_aware_join(
        banding.buckets(recipe_signatures),
        compute_bucket_sizes(recipe_signatures, banding),
        BUCKET_KEYS,
        ["recipe_id"],
    )
    return buckets.select("recipe_id", "signature", *BUCKET_KEYS, "bucket_size")


def get_candidate_vectors(
    vectors: DataFrame,
    recipe_signatures: DataFrame,
    banding: BandingScheme,
    by_recipe: RepeatedLookup | None = None,
) -> DataFrame:
    """Like ``attach_signatures``, but keep only recipes that share a bucket. Wide bands leave few of these.

    When searching the same vectors repeatedly, also pass them as ``by_recipe``.
    """
    colliding_recipes = assign_recipe_buckets(recipe_signatures, banding).filter(
        col("bucket_size") > 1
    )
    colliding_recipes = materialise(
        colliding_recipes.select("recipe_id", "signature").distinct()
    )
    return materialise(
        by_recipe.join(colliding_recipes)
        if by_recipe
        else with_recipe_columns(vectors, colliding_recipes)
    )


def count_collisions(recipe_signatures: DataFrame, banding: BandingScheme) -> int:
    """Count candidate pairs, once per shared band, using only the bucket sizes."""
    return (
        compute_bucket_sizes(recipe_signatures, banding)
        .agg(sum_or_zero(pair_count("bucket_size")))
        .first()[0]
    )


def candidate_pairs(recipe_signatures: DataFrame, banding: BandingScheme) -> DataFrame:
    """Return the distinct candidate pairs, with the number of bands in which each collides as ``n_bands``.

    The output is quadratic in the bucket size, so check ``count_collisions`` first. Jobs that
    go on to compute similarities use ``BandingScheme.match`` and do not need this list.
    """
    buckets = banding.buckets(recipe_signatures.select("recipe_id", "signature"))
    left, right = (
        buckets.toDF(f"recipe_{suffix}", f"signature_{suffix}", *BUCKET_KEYS)
        for suffix in "ab"
    )
    pairs = join_in_tiles(left, right, BUCKET_KEYS, ["recipe_a"], ["recipe_b"])
    pairs = pairs.filter(
        (col("recipe_a") < col("recipe_b"))
        & (col("band") == banding.first_shared_band())
    )
    return pairs.select(
        *PAIR_KEYS,
        total(is_match.cast("bigint") for is_match in banding.agreements()).alias(
            "n_bands"
        ),
    )


def explode_signatures(recipe_signatures: DataFrame, n_planes: int) -> DataFrame:
    """Explode signatures into one row per recipe and ``plane``, with a ``signature_sign`` of -1, 0 or 1."""
    exploded = recipe_signatures.withColumn(
        "plane", explode(sequence(lit(0), lit(n_planes - 1)))
    )
    symbol = substr("signature", col("plane") + 1, lit(1))
    sign = when(symbol == "+", 1).when(symbol == "-", -1).otherwise(0)
    return exploded.select("recipe_id", "plane", sign.alias("signature_sign"))
