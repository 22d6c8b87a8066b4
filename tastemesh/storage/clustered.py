"""Tables clustered by a key, so that looking up a few keys skips most of the data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

# Parquet skips row groups using statistics and dictionaries, so a key lookup reads about one row group.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 1 << 20}

# Maximum number of keys to collect into a pushdown filter. More would touch most row groups anyway.
MAX_PUSHED_KEYS = 20_000


def cluster_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Rebalance and sort by ``key`` for writing with ``SMALL_ROW_GROUP_OPTIONS``. Spark splits skewed keys."""
    return rows.hint("rebalance", key).sortWithinPartitions(key)


def prune_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prune ``df`` to the integer ``key`` values in ``keys_df`` via predicate pushdown. May return extra rows."""
    keys = keys_df.select(key).dropna().distinct().limit(MAX_PUSHED_KEYS + 1).collect()
    if len(keys) > MAX_PUSHED_KEYS:
        return df
    # Parsing one SQL expression is much faster than passing thousands of literals to the JVM.
    return df.filter(
        expr(f"{key} IN ({', '.join(f'{value:d}L' for (value,) in keys)})")
        if keys
        else lit(False)
    )
