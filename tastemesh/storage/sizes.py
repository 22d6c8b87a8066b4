"""Estimate whether a DataFrame is small enough to broadcast, without executing it."""

from functools import lru_cache
from math import inf

from pyspark.sql import DataFrame, SparkSession

# Lower bound on the estimated size of a row, however well it compresses on disk.
MIN_ROW_BYTES = 8


def is_broadcastable(df: DataFrame) -> bool:
    """Whether both the bytes and the rows of a frame are within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's estimate starts from file sizes, gives no credit for filters or grouping and multiplies
    the sides of a join. It overlooks the rows that ``explode`` adds, so those are multiplied in
    here. A frame that explodes lists of unknown length is never small until it has been stored.
    """
    spark = df.sparkSession
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    if threshold < 0:
        return False
    plan = df._jdf.queryExecution().optimizedPlan()
    n_bytes = int(str(plan.stats().sizeInBytes()))
    if n_bytes > threshold:
        return False
    n_rows = sum(
        _read_parquet_row_count(spark, path)
        for path in df.inputFiles()
        if path.endswith(".parquet")
    )
    fan_out = _estimate_fan_out(plan) if "Generate " in plan.toString() else 1
    return max(1, n_bytes, n_rows * MIN_ROW_BYTES) * fan_out <= threshold


def _estimate_fan_out(plan) -> float:
    """Return the maximum number of rows that the generators in a logical plan can produce per input row."""
    children = plan.children()
    child_fan_out = max(
        (_estimate_fan_out(children.apply(index)) for index in range(children.size())),
        default=1,
    )
    return (
        child_fan_out * _estimate_generator_rows(plan.generator())
        if plan.nodeName() == "Generate"
        else child_fan_out
    )


def _estimate_generator_rows(generator) -> float:
    input_expr = generator.children().head()
    if generator.nodeName() == "Stack":
        return input_expr.value()
    if input_expr.nodeName() == "CreateArray":
        return input_expr.children().size()
    if input_expr.nodeName() == "Literal" and input_expr.value() is not None:
        return input_expr.value().numElements()
    return inf


@lru_cache(maxsize=1 << 16)
def _read_parquet_row_count(spark: SparkSession, uri: str) -> int:
    """Read the row count from the footer of a Parquet file."""
    class_names = (
        "org.apache.parquet.hadoop.ParquetFileReader",
        "org.apache.hadoop.fs.Path",
        "java.net.URI",
    )
    reader_class, path_class, uri_class = (
        getattr(spark._jvm, name) for name in class_names
    )
    reader = reader_class.open(
        spark._jsc.hadoopConfiguration(), path_class(uri_class(uri))
    )
    try:
        return reader.getRecordCount()
    finally:
        reader.close()
