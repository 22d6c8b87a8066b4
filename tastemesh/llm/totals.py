"""Distributed prefix sums over groups of any size."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, xxhash64

from tastemesh import settings


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_col: str,
    hash_col: str,
    row_id_col: str,
    amount: Column,
    name: str,
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows of each group, ordered by the 64-bit hash in ``hash_col``.

    No task receives a whole group or all duplicates of a row. Rows with the same hash are salted into
    cells by ``row_id_col``, which must be unique, and the top bits of the hash assign the cells to
    evenly sized buckets. A row's prefix sum adds up the preceding buckets, cells and rows.
    Only the order among equal hashes depends on the row ids or on the parallelism.
    ``df`` is scanned three times and must be materialised. ``group_col`` must not contain nulls.
    """
    n_bits = (4 * settings.get_parallelism(df.sparkSession)).bit_length()
    bucket_keys = [group_col, "_bucket"]
    cell_keys = [group_col, hash_col, "_salt"]
    bucket_id = shiftright(hash_col, 64 - n_bits)
    salted = df.withColumns(
        {"_salt": shiftright(xxhash64(row_id_col), 64 - n_bits), "_amount": amount}
    )
    total = F.sum("_amount").alias("_amount")

    buckets = salted.groupBy(group_col, bucket_id.alias("_bucket")).agg(total)
    buckets = buckets.select(
        *bucket_keys,
        _exclusive_prefix_sum(Window.partitionBy(group_col).orderBy("_bucket")).alias(
            "_base"
        )
    )
    cells = (
        salted.groupBy(*cell_keys)
        .agg(total)
        .withColumn("_bucket", bucket_id)
        .join(buckets.hint("merge"), bucket_keys)
    )
    offset_in_bucket = _exclusive_prefix_sum(
        Window.partitionBy(*bucket_keys).orderBy(hash_col, "_salt")
    )
    cells = cells.select(*cell_keys, (col("_base") + offset_in_bucket).alias("_base"))
    offset_in_cell = _exclusive_prefix_sum(
        Window.partitionBy(*cell_keys).orderBy(row_id_col)
    )
    with_offsets = salted.withColumn("_in_cell", offset_in_cell).join(
        cells.hint("merge"), cell_keys
    )
    return with_offsets.select(
        *df.columns, (col("_base") + col("_in_cell")).alias(name)
    )


def _exclusive_prefix_sum(window: WindowSpec) -> Column:
    return F.sum("_amount").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("_amount")
