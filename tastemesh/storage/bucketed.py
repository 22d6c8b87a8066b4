"""Bucketed, sorted Parquet tables that a sort-merge join on the bucket keys can read without a shuffle.

Spark only gets bucketing metadata from the catalog, so a table is registered and then dropped as soon
as its DataFrame is resolved. The table is external, so dropping it leaves the data files in place.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Write one sorted file per bucket and then a ``_SUCCESS`` marker to a new directory, and read it back."""
    name = _generate_table_name()
    writer = (
        df.repartition(n_buckets, *keys).write.bucketBy(n_buckets, *keys).sortBy(*keys)
    )
    writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).saveAsTable(name, "parquet", path=path)
    return _detach_table(df.sparkSession, name)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Read the output of ``write_bucketed`` in any session. ``keys`` and ``n_buckets`` must match the write."""
    name = _generate_table_name()
    key_columns = ", ".join(keys)
    bucket_spec = f"CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {n_buckets} BUCKETS"
    spark.sql(
        f"CREATE TABLE {name} ({schema}) USING parquet {bucket_spec} LOCATION {{path}}",
        path=path,
    )
    return _detach_table(spark, name)


def _generate_table_name() -> str:
    return f"bucketed_{uuid4().hex}"


def _detach_table(spark: SparkSession, name: str) -> DataFrame:
    df = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return df
