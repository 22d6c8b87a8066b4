"""Sums over the current ratings, maintained incrementally as ratings are added and updated.

The state store tracks the latest rating for each user and recipe. Each batch is compared with it, and
only the delta is applied to the sums: the old rating is retracted and the new one is added.
Rating the most popular recipe therefore costs no more than any other, and a batch needs no table scan.
"""

from abc import abstractmethod
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, log10

from tastemesh.functions.numeric import snap_to_zero
from tastemesh.functions.signatures import DEFAULT_SEED, encode_signature
from tastemesh.functions.vectors import entries
from tastemesh.operators.changes import (
    compute_dot_products,
    signed_products,
    to_signed_ratings,
)
from tastemesh.operators.lsh import generate_hyperplanes
from tastemesh.operators.parcels import (
    apply_to_packed_blocks,
    compute_grid_size,
    grid_tile_id,
    pack_by_block,
    summed,
)
from tastemesh.operators.ratings import is_valid_rating, with_user_columns
from tastemesh.operators.similarity import PAIR_KEYS
from tastemesh.storage.scratch import materialise
from tastemesh.storage.sizes import is_broadcastable
from tastemesh.storage.stored import ChangeTable
from tastemesh.streaming.ledger import get_pinned_shard_count, stream_transitions
from tastemesh.streaming.live_table import LiveTable

# The product of two ratings up to this value falls in the lowest magnitude bucket.
MAX_TYPICAL_RATING = 31.0


def _magnitude_bucket(value: str) -> Column:
    """Return the magnitude bucket of a term: 0 below 1,000, then one bucket per additional factor of 1,000.

    Each bucket is summed separately and dropped when its last term is retracted. An extreme outlier that
    is later corrected therefore leaves no rounding error in the sum of the typical ratings.
    """
    return floor(log10(greatest(F.abs(value), lit(1.0))) / 3).alias("magnitude")


class RunningSums(LiveTable):
    """Maintains a count ``n`` and the named ``sums`` over the current ratings, grouped by ``keys``."""

    keys: list[str]
    needs_baskets = False

    def __init__(self, spark: SparkSession, folder: str, sums: Sequence[str]):
        super().__init__(spark, folder)
        columns = [f"{name} BIGINT" for name in (*self.keys, "magnitude", "n")] + [
            f"{name} DOUBLE" for name in sums
        ]
        self._sums = ChangeTable(
            spark, f"{folder}/sums", ", ".join(columns), self._merge
        )

    @abstractmethod
    def terms(self, changed: DataFrame, unchanged: DataFrame) -> DataFrame:
        """Return the deltas for the rating transitions: the ``keys``, ``magnitude``, ``n`` and one column per sum.

        If ``needs_baskets`` is set, ``unchanged`` contains the affected users' other ratings.
        """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        n_shards = get_pinned_shard_count(self.spark, self.folder)
        return stream_transitions(
            stream_df.filter(is_valid_rating()), n_shards, self.needs_baskets
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas_df = self.terms(
            batch_df.filter("changed"), batch_df.filter("NOT changed")
        )
        self._sums.append(batch_id, self._add_up(deltas_df, "magnitude"))

    def totals(self) -> DataFrame:
        return self._add_up(self._sums.current().drop("magnitude"))

    def _add_up(self, rows: DataFrame, *extra_keys: str) -> DataFrame:
        group_keys = [*self.keys, *extra_keys]
        return rows.groupBy(*group_keys).agg(
            *(
                F.sum(name).alias(name)
                for name in rows.columns
                if name not in group_keys
            )
        )

    def _merge(self, stored: DataFrame) -> DataFrame:
        # Each key has few stored rows, one per batch and magnitude bucket. ``totals`` reuses this shuffle.
        return self._add_up(stored.repartition(*self.keys), "magnitude").filter(
            col("n") > 0
        )


class RecipeMeans(RunningSums):
    """Maintains each recipe's rating count, mean and squared norm."""

    keys = ["recipe_id"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, ["rating_sum", "squared_norm"])

    def terms(self, changed: DataFrame, unchanged: DataFrame) -> DataFrame:
        sign, rating = col("sign"), col("rating")
        return to_signed_ratings(changed).select(
            "recipe_id",
            _magnitude_bucket("rating"),
            sign.alias("n"),
            (sign * rating).alias("rating_sum"),
            (sign * rating * rating).alias("squared_norm"),
        )

    def current(self) -> DataFrame:
        return self.totals().select(
            "recipe_id",
            col("n").alias("n_ratings"),
            snap_to_zero(col("rating_sum") / col("n")).alias("mean_rating"),
            snap_to_zero("squared_norm").alias("squared_norm"),
        )


class RecipeSignatures(RunningSums):
    """Maintains each recipe's hyperplane signature. Projections are stored because signs alone cannot be updated."""

    keys = ["recipe_id"]

    def __init__(
        self, spark: SparkSession, folder: str, n_planes: int, seed: int = DEFAULT_SEED
    ):
        self._planes = [f"plane_{plane}" for plane in range(n_planes)]
        self._seed = seed
        super().__init__(spark, folder, self._planes)

    def terms(self, changed: DataFrame, unchanged: DataFrame) -> DataFrame:
        n_planes = len(self._planes)
        signed_df = with_user_columns(
            to_signed_ratings(changed),
            generate_hyperplanes(changed, n_planes, self._seed),
        )
        weight = col("sign") * col("rating")
        projections = (
            (weight * plane_sign).alias(name)
            for name, plane_sign in zip(self._planes, entries("signs", n_planes))
        )
        return signed_df.select(
            "recipe_id",
            _magnitude_bucket("rating"),
            col("sign").alias("n"),
            *projections,
        )

    def current(self) -> DataFrame:
        signature = encode_signature(map(col, self._planes))
        return self.totals().select(
            "recipe_id", col("n").alias("n_ratings"), signature.alias("signature")
        )


class CoRatings(RunningSums):
    """Maintains the number of common raters and the dot product for every co-rated pair of recipes."""

    keys = PAIR_KEYS
    needs_baskets = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, ["dot_product"])

    def terms(self, changed: DataFrame, unchanged: DataFrame) -> DataFrame:
        return signed_products(changed, unchanged).select(
            *PAIR_KEYS,
            _magnitude_bucket("product"),
            col("sign").alias("n"),
            (col("sign") * col("product")).alias("dot_product"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the batch's deltas. In large batches, pairs from new users with typical ratings are summed locally."""
        if is_broadcastable(batch_df):
            return super().apply(batch_df, batch_id)
        is_typical_insert = (
            col("changed")
            & col("old_rating").isNull()
            & (col("rating") <= MAX_TYPICAL_RATING)
        )
        fallback_users_df = materialise(
            batch_df.filter(~is_typical_insert).select("user_id").distinct()
        )
        inserts_df, fallback_df = (
            materialise(with_user_columns(batch_df, fallback_users_df, how))
            for how in ("left_anti", "left_semi")
        )
        insert_deltas_df = compute_dot_products(inserts_df).selectExpr(
            *PAIR_KEYS, "0L AS magnitude", "n_common AS n", "dot_product"
        )
        fallback_deltas_df = self._add_up(
            self.terms(
                fallback_df.filter("changed"), fallback_df.filter("NOT changed")
            ),
            "magnitude",
        )
        self._sums.append(batch_id, insert_deltas_df.unionByName(fallback_deltas_df))

    def totals(self) -> DataFrame:
        if self._sums.version() is None or is_broadcastable(
            stored := self._sums.read()
        ):
            return super().totals()
        grid_size = compute_grid_size(stored)
        schema = "recipe_a BIGINT, recipe_b BIGINT, n BIGINT, dot_product DOUBLE"
        return apply_to_packed_blocks(
            pack_by_block(stored, grid_tile_id(grid_size, *PAIR_KEYS)),
            grid_size**2,
            _sum_pair_totals,
            schema,
        )

    def current(self) -> DataFrame:
        return self.totals().select(
            *PAIR_KEYS,
            col("n").alias("n_common"),
            snap_to_zero("dot_product").alias("dot_product"),
        )


def _sum_pair_totals(stored: pa.Table) -> pa.Table:
    bucket_sums = summed(stored, [*PAIR_KEYS, "magnitude"])
    return summed(
        bucket_sums.filter(pc.greater(bucket_sums["n"], 0)).drop_columns("magnitude"),
        PAIR_KEYS,
    )
