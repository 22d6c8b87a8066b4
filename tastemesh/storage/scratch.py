"""Intermediate tables in the folder that the cluster names in ``spark.checkpoint.dir``.

Writing a table cuts lineage like ``checkpoint()`` and outlives lost executors. It also gives
Spark the true size of the data, on which the choice between a broadcast and a shuffle rests.
"""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tastemesh.settings import configured
from tastemesh.storage.bucketed import write_bucketed
from tastemesh.storage.files import ManagedFolder
from tastemesh.storage.sizes import is_broadcastable

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_WRITE_SETTINGS = {
    # Once a table is written, its upstream shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Without this, Spark does not split a skewed join that is followed by an aggregation on the join key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_table_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_application_folders: dict[str, ManagedFolder] = {}
_scope_folder: ContextVar[ManagedFolder | None] = ContextVar(
    "block_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tastemesh-"))
    return context.getCheckpointDir()


def new_persistent_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Data written there is not cleaned up automatically."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in this block on exit, rather than when the application ends.

    DataFrames built inside the block must be consumed inside it.
    """
    folder = ManagedFolder(spark, new_persistent_path(spark, "scratch"))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def new_temporary_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table."""
    folder = _scope_folder.get() or _get_application_folder(spark)
    return f"{folder.path}/{uuid4().hex}"


def _get_application_folder(spark: SparkSession) -> ManagedFolder:
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _application_folders:
        _application_folders[shared_folder] = ManagedFolder(
            spark, new_persistent_path(spark, "scratch")
        )
        _application_folders[shared_folder].remove_at_exit()
    return _application_folders[shared_folder]


def materialise(frame: DataFrame) -> DataFrame:
    """Write the DataFrame to an intermediate table so it is computed once, and return a scan of that table."""
    return _write_intermediate_table(
        frame, ManagedFolder(frame.sparkSession, new_temporary_path(frame.sparkSession))
    )


def materialise_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``build`` and delete any intermediate tables created while building it."""
    folder = ManagedFolder(spark, new_temporary_path(spark))
    with temporary_tables(spark):
        return _write_intermediate_table(build(), folder)


def _write_intermediate_table(frame: DataFrame, folder: ManagedFolder) -> DataFrame:
    with configured(frame.sparkSession, _WRITE_SETTINGS):
        frame.write.parquet(f"{folder.path}/rows")
    table = frame.sparkSession.read.schema(frame.schema).parquet(f"{folder.path}/rows")
    _table_folders[table] = folder
    return table


def materialise_bucketed(
    frame: DataFrame, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Materialise into sorted buckets, so that a sort-merge join on ``keys`` does not shuffle the table."""
    folder = ManagedFolder(frame.sparkSession, new_temporary_path(frame.sparkSession))
    with configured(frame.sparkSession, _WRITE_SETTINGS):
        table = write_bucketed(frame, f"{folder.path}/rows", keys, n_buckets)
    _table_folders[table] = folder
    return table


def release(*tables: DataFrame | None) -> None:
    """Delete intermediate tables that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if table is not None and table in _table_folders:
            _table_folders.pop(table).remove()


def materialise_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialise the DataFrame and compute the given aggregates in the same pass."""
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialise(frame.observe(observation, *metrics)), observation.get


def materialise_large(frame: DataFrame) -> DataFrame:
    """Materialise a DataFrame that is reused or needs accurate size statistics, unless it is already broadcastable."""
    return frame if is_broadcastable(frame) else materialise(frame)
