"""Shuffle large numbers of narrow numeric rows in a compressed columnar format.

A shuffled row costs eight bytes per field plus a header, and compresses poorly. Instead, the rows that a task
sends to one block are serialised as a single Parquet payload (the ``parcel`` column), encoded column by column.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame

from tastemesh import settings
from tastemesh.functions.arrays import runs
from tastemesh.operators.joins import min_parallelism
from tastemesh.operators.tiles import hash_part_id
from tastemesh.shipping import ship_package

# Bytes that a task buffers before flushing, which bounds its memory use.
MAX_BUFFER_BYTES = 64 << 20

# Number of pairs per tile, as a multiple of the rows-per-task setting.
TILE_SCALE = 8


def compress(table: pa.Table) -> bytes:
    """Serialise a table to a compressed Parquet payload.

    Ids share their high bytes, so they use byte stream split encoding. Other values tend to repeat,
    so they use dictionary encoding.
    """
    id_columns = [
        field.name for field in table.schema if pa.types.is_integer(field.type)
    ]
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        column_encoding=dict.fromkeys(id_columns, "BYTE_STREAM_SPLIT"),
        use_dictionary=[name for name in table.column_names if name not in id_columns],
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def unpack_payloads(*payloads: pa.BinaryScalar) -> pa.Table:
    """Deserialise one or more payloads into a single table."""
    files = (
        pq.ParquetFile(pa.BufferReader(payload.as_buffer())) for payload in payloads
    )
    return pa.concat_tables(
        file.read(use_threads=False) for file in files
    ).combine_chunks()


def pack_by_block(
    df: DataFrame,
    block_id: Column,
    combiner: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """Pack rows into ``(block, parcel)`` records. If given, ``combiner`` pre-aggregates each task's buffered rows."""
    ship_package(df.sparkSession)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _buffer_batches(batches):
            table = combiner(table) if combiner else table
            block_ids = table["block"].to_numpy()
            table = table.drop_columns("block").combine_chunks()
            sort_order = np.argsort(block_ids, kind="stable")
            for row_indices in np.split(sort_order, runs(block_ids[sort_order])[0])[1:]:
                yield pa.record_batch(
                    {
                        "block": block_ids[row_indices[:1]],
                        "parcel": [compress(table.take(row_indices))],
                    }
                )

    return df.withColumn("block", block_id).mapInArrow(
        pack_batches, "block INT, parcel BINARY"
    )


def sum_by_key(
    df: DataFrame, keys: Sequence[str], block_id: Column, n_blocks: int
) -> DataFrame:
    """Group by ``keys`` and sum all other columns. ``block_id`` must be 0-based and determined by the keys."""
    packed = pack_by_block(df, block_id, partial(summed, keys=["block", *keys]))
    schema = (
        df.select(*keys, *(name for name in df.columns if name not in keys))
        .schema.toNullable()
        .toDDL()
    )
    return apply_to_packed_blocks(packed, n_blocks, partial(summed, keys=keys), schema)


def apply_to_packed_blocks(
    packed: DataFrame, n_blocks: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to the unpacked rows of each block, with one task per block."""
    blocks = packed.repartitionById(n_blocks, "block").groupBy("block")
    return blocks.applyInArrow(
        lambda group: func(unpack_payloads(*group["parcel"])), schema
    )


def summed(table: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Group an Arrow table by ``keys`` and sum all other columns; the task-local equivalent of ``sum_by_key``."""
    value_columns = [name for name in table.column_names if name not in keys]
    sums = table.group_by(list(keys), use_threads=False).aggregate(
        [(name, "sum") for name in value_columns]
    )
    return pa.table(
        {name: sums[name] for name in keys}
        | {name: sums[f"{name}_sum"] for name in value_columns}
    )


def compute_block_count(df: DataFrame, scale: int) -> int:
    """Return the number of blocks for a materialised DataFrame.

    There are enough blocks to use the whole cluster and to keep each under ``scale`` times the rows-per-task setting.
    """
    spark = df.sparkSession
    return max(
        df.count() // (scale * settings.get_rows_per_task(spark)) + 1,
        min_parallelism(spark),
    )


def compute_grid_size(pairs: DataFrame) -> int:
    """Return the number of partitions per grid axis needed for each tile of the materialised pairs to fit in a task."""
    spark = pairs.sparkSession
    return (
        isqrt(
            max(
                pairs.count() // (TILE_SCALE * settings.get_rows_per_task(spark)),
                min_parallelism(spark) - 1,
            )
        )
        + 1
    )


def grid_tile_id(grid_size: int, left_key: str, right_key: str) -> Column:
    """Return a pair's 0-based tile id. The pairs of a hot key are spread across a whole row or column of the grid."""
    return hash_part_id(grid_size, left_key) * grid_size + hash_part_id(
        grid_size, right_key
    )


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= MAX_BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
