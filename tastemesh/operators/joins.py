"""Skew-aware joins that keep partitions balanced when one key holds a large share of the rows.

Each join checks input sizes first. A small side is broadcast, which avoids shuffling by join key.
Otherwise the hot keys are counted and salted across several tasks. Salts are hashes of ids rather
than random values, so a retried task sends its rows to the same partitions.

Adaptive query execution (AQE) is not enough here: it does not split a skewed join whose other side
is a freshly computed aggregate, and it measures a join's input bytes rather than its output rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tastemesh import settings
from tastemesh.storage.scratch import materialise
from tastemesh.storage.sizes import is_broadcastable

# Maximum number of keys to salt, which bounds the size of the broadcast salt plan. Any other key is
# no larger than those in the plan, so it holds under 1/50,000 of its table and is joined unsalted.
MAX_SPLIT_GROUPS = 50_000

# With dynamic allocation, a cluster may report very few cores at startup.
MIN_TASKS = 8


def _build_salt_plan(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int, name: str
) -> DataFrame:
    """Return the hot keys, with the number of salts for each in column ``name``."""
    return _build_salt_plan_from_sizes(
        df.groupBy(*keys).agg(count("*").alias("_size")), keys, rows_per_salt, name
    )


def _build_salt_plan_from_sizes(
    sizes: DataFrame, keys: Sequence[str], rows_per_salt: int, name: str
) -> DataFrame:
    max_salts = 4 * settings.get_parallelism(sizes.sparkSession)
    hot_keys = (
        sizes.filter(col("_size") > rows_per_salt)
        .orderBy(desc("_size"), *keys)
        .limit(MAX_SPLIT_GROUPS)
    )
    n_salts = least(ceil(col("_size") / rows_per_salt), lit(max_salts))
    return hot_keys.select(*keys, n_salts.cast("int").alias(name))


def _with_salt_plan(df: DataFrame, plan: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.join(broadcast(plan), list(keys), "left")


def _hash_salt(ids: Sequence[str], n_salts_column: str) -> Column:
    return pmod(xxhash64(*ids), coalesce(n_salts_column, lit(1))).cast("int")


def _explode_salts(n_salts_column: str) -> Column:
    return explode(sequence(lit(0), coalesce(n_salts_column, lit(1)) - 1))


def _salted(
    facts: DataFrame, plan: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    return (
        _with_salt_plan(facts, plan, keys)
        .withColumn("_salt", _hash_salt(spread_by, "_pieces"))
        .drop("_pieces")
    )


def _join_salted(
    salted_facts: DataFrame,
    lookup_df: DataFrame,
    plan: DataFrame,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    replicated = (
        _with_salt_plan(lookup_df, plan, keys)
        .withColumn("_salt", _explode_salts("_pieces"))
        .drop("_pieces")
    )
    return salted_facts.join(replicated, [*keys, "_salt"], how).drop("_salt")


def task_count(df: DataFrame) -> int:
    """Return the number of tasks for a stage that is compute-heavy for each row of ``df``.

    AQE sizes a stage by its input bytes and would coalesce such a stage into too few tasks.
    A small DataFrame gets one task per core, since more would only produce more small files.
    """
    n_tasks = settings.get_parallelism(df.sparkSession)
    return min_parallelism(df.sparkSession) if is_broadcastable(df) else n_tasks


def min_parallelism(spark: SparkSession) -> int:
    """Return the minimum number of tasks that fully utilises the cluster."""
    return min(
        settings.get_parallelism(spark),
        max(spark.sparkContext.defaultParallelism, MIN_TASKS),
    )


def find_hot_keys(df: DataFrame, key: str, limit: int | None = None) -> list[int]:
    """Return the values of ``key`` with more than ``limit`` rows, which defaults to the rows-per-task setting."""
    plan = _build_salt_plan(
        df, [key], limit or settings.get_rows_per_task(df.sparkSession), "_pieces"
    )
    return [row[key] for row in plan.collect()]


def spread(df: DataFrame, *ids: str) -> DataFrame:
    """Repartition by a hash of ``ids`` into ``task_count`` partitions."""
    return df.repartition(task_count(df), xxhash64(*ids))


def skew_aware_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    may_be_hot: Column | None = None,
    n_facts: str | None = None,
) -> DataFrame:
    """Join a fact table that may have hot keys to a lookup table with one or a few rows per key.

    ``spread_by`` names the id columns hashed into the salt, which should distinguish rows with the same key.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A large fact table is scanned twice, first
    to count its keys. To reduce that cost, pass a materialised table, restrict the count to rows matching
    ``may_be_hot``, or set ``n_facts`` to a column of ``lookup_df`` that already holds the count.
    """
    if is_broadcastable(lookup_df):
        return facts.join(broadcast(lookup_df), list(keys), how)
    if is_broadcastable(facts):
        return facts.join(lookup_df, list(keys), how)
    limit = settings.get_rows_per_task(facts.sparkSession)
    if n_facts:
        plan = _build_salt_plan_from_sizes(
            lookup_df.select(*keys, col(n_facts).alias("_size")), keys, limit, "_pieces"
        )
    else:
        plan = _build_salt_plan(
            facts if may_be_hot is None else facts.filter(may_be_hot),
            keys,
            limit,
            "_pieces",
        )
    return _join_salted(
        _salted(facts, plan, keys, spread_by), lookup_df, plan, keys, how
    )


class RepeatedLookup:
    """``skew_aware_join`` for iterative jobs that join the same facts to a new lookup table in each iteration.

    A large fact table is salted, shuffled and sorted once and then cached, so later joins shuffle only
    the lookup table. Use it as a context manager to release the cache. The facts should be
    materialised, so that Spark can recompute lost partitions from storage.
    """

    def __init__(self, facts: DataFrame, key: str, spread_by: str):
        self._facts = facts
        self._keys = [key]
        self._spread_by = [spread_by]
        self._facts_are_small = is_broadcastable(facts)
        self._plan = self._salted = None

    def join(self, lookup_df: DataFrame) -> DataFrame:
        if is_broadcastable(lookup_df):
            return self._facts.join(broadcast(lookup_df), self._keys)
        if self._facts_are_small:
            return self._facts.join(lookup_df, self._keys)
        self.lay_out()
        return _join_salted(self._salted, lookup_df, self._plan, self._keys, "inner")

    def lay_out(self) -> None:
        """Salt, partition and persist large facts now, so the result outlives the first join's temporary tables."""
        if self._facts_are_small or self._salted is not None:
            return
        spark = self._facts.sparkSession
        self._plan = materialise(
            _build_salt_plan(
                self._facts, self._keys, settings.get_rows_per_task(spark), "_pieces"
            )
        )
        self._salted = (
            _salted(self._facts, self._plan, self._keys, self._spread_by)
            .repartition(settings.get_parallelism(spark), *self._keys, "_salt")
            .sortWithinPartitions(*self._keys, "_salt")
            .persist()
        )

    def __enter__(self) -> "RepeatedLookup":
        return self

    def __exit__(self, *_) -> None:
        if self._salted is not None:
            self._salted.unpersist()


def join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ids: Sequence[str],
    right_ids: Sequence[str],
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Perform a skew-aware many-to-many inner join, such as a self-join of ratings on the user.

    Each hot key is salted in two dimensions, rows and columns, by hashing the ids of each side. Every
    tile of that grid is a separate join key, so the matches are distributed across the cluster and
    each is produced exactly once. If both sides are small, ``right`` is broadcast.
    ``also_on`` names additional join columns, which are ignored when detecting hot keys.
    """
    spark = left.sparkSession
    join_keys = [*keys, *also_on]
    if is_broadcastable(right):
        return _broadcast_join(left, right, join_keys, left_ids)
    if is_broadcastable(left):
        non_key_columns = [
            name for name in (*left.columns, *right.columns) if name not in join_keys
        ]
        return _broadcast_join(right, left, join_keys, right_ids).select(
            *join_keys, *non_key_columns
        )

    row_plan = _build_salt_plan(left, keys, settings.get_tile_rows(spark), "_rows")
    column_plan = _build_salt_plan(
        right, keys, settings.get_tile_rows(spark), "_columns"
    )
    tile_keys = [*join_keys, "_row", "_column"]
    n_partitions = settings.get_parallelism(spark)

    def partition_by_tile(
        df: DataFrame, row_salt: Column, column_salt: Column
    ) -> DataFrame:
        with_plans = _with_salt_plan(
            _with_salt_plan(df, row_plan, keys), column_plan, keys
        )
        return with_plans.select(
            *df.columns, row_salt.alias("_row"), column_salt.alias("_column")
        ).repartition(n_partitions, *tile_keys)

    left = partition_by_tile(
        left, _hash_salt(left_ids, "_rows"), _explode_salts("_columns")
    )
    right = partition_by_tile(
        right, _explode_salts("_rows"), _hash_salt(right_ids, "_columns")
    )
    return left.join(right.hint("merge"), tile_keys).drop("_row", "_column")


def _broadcast_join(
    rows: DataFrame, small_df: DataFrame, keys: Sequence[str], ids: Sequence[str]
) -> DataFrame:
    """Repartition ``rows`` by ``ids``, which a downstream aggregation can reuse, and broadcast join ``small_df``.

    A large input drops its unmatched rows first, so the rows and matches per id are bounded by the size of ``small_df``.
    """
    if not is_broadcastable(rows):
        rows = rows.join(broadcast(small_df), list(keys), "left_semi")
    return rows.repartition(task_count(rows), *ids).join(
        broadcast(small_df), list(keys)
    )


def cross_join_catalogue(
    requests: DataFrame, catalogue: DataFrame, catalogue_id: str
) -> DataFrame:
    """Cross join requests with the catalogue, for results that need the full Cartesian product.

    The catalogue is split into one shard per task and each request is replicated to every shard.
    Neither side is broadcast, and the cost grows linearly with the catalogue.
    """
    n_shards = task_count(catalogue)
    sharded = catalogue.withColumn(
        "_shard", pmod(xxhash64(catalogue_id), lit(n_shards)).cast("int")
    )
    replicated = requests.withColumn(
        "_shard", explode(sequence(lit(0), lit(n_shards - 1)))
    )
    sharded, replicated = (
        df.repartitionById(n_shards, "_shard") for df in (sharded, replicated)
    )
    return sharded.join(replicated.hint("merge"), "_shard").drop("_shard")
