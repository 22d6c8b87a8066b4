"""Helpers for running Python functions over Arrow batches with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tastemesh.shipping import ship_package

# Python objects are many times larger than their Arrow representation, so convert only this many rows at a time.
ROWS_PER_BATCH = 512

# Each task holds several off-heap copies of a batch, so lower Spark's 64 MB default. Explicit settings take precedence.
BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "6m"}


def _apply_arrow_defaults(spark: SparkSession) -> None:
    ship_package(spark)
    for key, value in BATCH_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))


def apply_row_udf(func: Callable, return_type: str, *columns: Column | str) -> Column:
    """Return a column that applies ``func`` to each row's values using an Arrow UDF."""
    _apply_arrow_defaults(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for start in range(0, len(arrays[0]), ROWS_PER_BATCH):
            values = (
                array.slice(start, ROWS_PER_BATCH).to_pylist() for array in arrays
            )
            chunks.append(pa.array(list(map(func, *values)), arrow_type))
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so the optimiser does not duplicate it into every filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(*columns)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields each output batch as a sequence of columns."""
    _apply_arrow_defaults(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply, schema)


def binary_to_buffers(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's data buffer and the n + 1 offsets that delimit its n values."""
    _, offsets_buffer, data_buffer = array.buffers()
    dtype = np.int64 if pa.types.is_large_binary(array.type) else np.int32
    offsets = np.frombuffer(offsets_buffer, dtype, array.offset + len(array) + 1)[
        array.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``values`` split at the element ``offsets``, without copying the data."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values)],
    )


def slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the binary ``column`` of each slice holds at most ``max_bytes`` plus one value."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = binary_to_buffers(batch[column])
            starts = np.flatnonzero(
                np.diff(offsets[:-1] // max_bytes, prepend=-1)
            ).tolist()
            for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
                yield batch.slice(start, stop - start)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that Spark has size statistics for it."""
    struct_type = DataType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)
