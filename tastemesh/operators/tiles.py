"""Tiled dense computation: each task receives one partition of each of two tables and compares them with NumPy.

Only the partitions are shuffled, whereas a join would produce a row for every combination.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit, pmod, sequence, xxhash64

from tastemesh import settings
from tastemesh.functions.numeric import RANKING_DECIMALS
from tastemesh.shipping import ship_package
from tastemesh.storage.scratch import materialise_with_metrics


def get_matrix_tile_rows(spark: SparkSession) -> int:
    """Return the rows per tile side for matrix multiplication, which is much faster than a join and allows larger tiles."""
    return 4 * settings.get_tile_rows(spark)


def materialise_with_part_count(
    df: DataFrame, rows_per_part: int
) -> tuple[DataFrame, int]:
    """Materialise ``df`` and return it with the number of partitions needed for about ``rows_per_part`` rows each."""
    materialised, metrics = materialise_with_metrics(df, n_rows=count("*"))
    return materialised, max(1, -(-metrics["n_rows"] // rows_per_part))


def hash_part_id(n_parts: Column | int, *keys: Column | str) -> Column:
    """Return a row's partition id, computed by hashing ``keys``."""
    return pmod(xxhash64(*keys), lit(n_parts)).cast("int")


def explode_part_ids(n_parts: Column | int) -> Column:
    """Return a generator column that replicates a row once per partition of the other table."""
    return explode(sequence(lit(0), lit(n_parts).cast("int") - 1))


def apply_to_tiles(
    left: DataFrame,
    right: DataFrame,
    tile_keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    n_tiles: int | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Cogroup both DataFrames by ``tile_keys`` and apply ``func`` to each group. One side may be empty.

    The task count is fixed, because adaptive query execution would coalesce tasks based on their small input size.
    """
    ship_package(left.sparkSession)
    n_tasks = n_tasks or settings.get_parallelism(left.sparkSession)
    left, right = (
        df.repartition(min(n_tiles or n_tasks, n_tasks), *tile_keys).groupBy(*tile_keys)
        for df in (left, right)
    )
    return left.cogroup(right).applyInArrow(
        lambda left_table, right_table: func(left_table, right_table), schema
    )


def apply_to_blocks(
    left: DataFrame,
    right: DataFrame,
    n_blocks: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like ``apply_to_tiles``, but cogroup by a zero-based ``block`` column with exactly one task per block."""
    ship_package(left.sparkSession)
    left, right = (
        df.repartitionById(n_blocks, "block").groupBy("block") for df in (left, right)
    )
    return left.cogroup(right).applyInArrow(
        lambda left_table, right_table: func(left_table, right_table), schema
    )


def serialise_table(table: pa.Table, compression: str | None = "zstd") -> bytes:
    """Serialise rows with the same destination into one Arrow IPC value, which is much cheaper to shuffle or scan."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialise_table(payload: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def as_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, width)


def compute_ranking_keys(values: np.ndarray) -> np.ndarray:
    """NumPy equivalent of ``functions.numeric.ranking_key``."""
    return np.rint(values * 10.0**RANKING_DECIMALS)
