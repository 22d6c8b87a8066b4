"""Tuning parameters, read from the Spark session config so that they can be set with ``--conf``."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

ROWS_PER_TASK_KEY = "spark.tastemesh.rowsPerTask"
TILE_ROWS_KEY = "spark.tastemesh.tileRows"
DOMINANT_RATINGS_KEY = "spark.tastemesh.dominantRatings"
BATCH_BYTES_KEY = "spark.tastemesh.batchBytes"
STATE_SHARDS_KEY = "spark.tastemesh.stateShards"

# Maps (session, config key) to the original value, followed by the override of each active ``configured`` block.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_overrides_lock = Lock()


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows of one key that a task may receive before the key is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "250000"))


def get_tile_rows(spark: SparkSession) -> int:
    """Return the number of rows on each side of a tile in a many-to-many join."""
    return int(spark.conf.get(TILE_ROWS_KEY, "512"))


def get_heavy_user_threshold(spark: SparkSession) -> int:
    """Return the rating count above which a user's pairs are aggregated locally instead of being shuffled."""
    return int(spark.conf.get(DOMINANT_RATINGS_KEY, "2500"))


def get_batch_bytes(spark: SparkSession) -> int | None:
    """Return the input byte limit per micro-batch, or None to read all available data."""
    raw_value = spark.conf.get(BATCH_BYTES_KEY, None)
    return int(raw_value) if raw_value else None


def get_state_shards(spark: SparkSession) -> int:
    """Return the number of state store keys a new stream shards users across. Aim for about 1,000 ratings each."""
    return int(spark.conf.get(STATE_SHARDS_KEY, "2048"))


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks for stages whose output is much larger than their input."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override session config within a ``with`` block. Blocks in different threads may overlap."""
    token = object()
    with _overrides_lock:
        for key, value in values.items():
            _overrides.setdefault((spark, key), {None: spark.conf.get(key, None)})[
                token
            ] = str(value)
            spark.conf.set(key, str(value))
    try:
        yield
    finally:
        with _overrides_lock:
            for key in values:
                _remove_override(spark, key, token)


def _remove_override(spark: SparkSession, key: str, token: object) -> None:
    values_by_token = _overrides[spark, key]
    del values_by_token[token]
    *earlier_values, value = values_by_token.values()
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)
    if not earlier_values:
        del _overrides[spark, key]
