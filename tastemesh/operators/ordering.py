"""Ranking and row numbering that avoid shuffling a whole group or table to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
)

from tastemesh.functions.numeric import RANKING_DECIMALS, ranking_key
from tastemesh.operators.joins import skew_aware_join, spread, task_count
from tastemesh.storage.scratch import materialise


def order_by_score_desc(
    score: str, tie_breaker: str, decimals: int = RANKING_DECIMALS
) -> list[Column]:
    """Return sort columns for descending score, compared at ``decimals`` places, with ties broken by ascending id."""
    return [ranking_key(score, decimals).desc(), col(tie_breaker).asc()]


def score_sort_key(score: str, tie_breaker: str) -> Column:
    """Return the ``order_by_score_desc`` ordering as a single struct, where a lower value ranks higher."""
    return struct((-ranking_key(score)).alias("score"), col(tie_breaker).alias("id"))


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark optimises this pattern into a window group limit that runs before the shuffle, so even a huge group
    shuffles only ``k`` rows per task. This applies for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def number_rows_by_block(
    df: DataFrame, block_keys: Sequence[str], name: str
) -> DataFrame:
    """Add consecutive 0-based row numbers in block order, preserving the row order within each block.

    A block is a contiguous range of rows in one partition, such as a file split. The rows are materialised
    first so that their ids are stable; only the cumulative sum of block sizes runs in a single partition.
    """
    rows = materialise(df.withColumn("_serial", monotonically_increasing_id()))
    block_stats = rows.groupBy(*block_keys).agg(
        count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    block_start = F.sum("_size").over(Window.orderBy(*block_keys)) - col("_size")
    offsets = materialise(
        block_stats.select(
            *block_keys, "_size", (block_start - col("_first")).alias("_shift")
        )
    )
    row_number = col("_serial") + col("_shift")
    return skew_aware_join(
        rows, offsets, block_keys, ["_serial"], n_facts="_size"
    ).select(*df.columns, row_number.alias(name))


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 0-based row number using a range-partitioned sort."""
    partitioned = df.repartitionByRange(task_count(df), *order_by)
    ordered = partitioned.sortWithinPartitions(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    return number_rows_by_block(ordered, ["_range"], name).drop("_range")


def build_dense_index(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Return the distinct values of ``keys``, numbered from 0 in ascending order."""
    return with_global_row_number(df.select(*keys).distinct(), keys, name)


def explode_range(
    df: DataFrame, stop_column: str, name: str, step: int = 4096
) -> DataFrame:
    """Explode each row into one row per integer in ``[0, stop_column)``. The upper bound must be positive.

    Long ranges are split into chunks of ``step``, which are distributed across tasks before being exploded.
    """
    max_index = col(stop_column) - 1
    chunks = df.withColumn("_from", explode(sequence(lit(0), max_index, lit(step))))
    chunks = spread(chunks, *chunks.columns)
    chunk_indices = sequence("_from", least(col("_from") + (step - 1), max_index))
    return chunks.withColumn(name, explode(chunk_indices)).drop("_from")
