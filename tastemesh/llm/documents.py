"""Document keys, and helpers for joining per-document results back to the full documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from tastemesh.storage.sizes import is_broadcastable

# Word delimiters: the same six characters that ``bytes.split`` uses.
WHITESPACE = " \t\n\x0b\x0c\r"

# Ids can be null or duplicated, so documents use a composite key of id and text hash.
KEY = ["_id", "_text_hash"]
KEY_SCHEMA = "_id BIGINT, _text_hash BIGINT"
NULL_ID_SENTINEL = -(2**63)


def key_columns() -> list[Column]:
    """Return expressions for a document's ``KEY`` columns, which are never null."""
    return [
        coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)).alias("_id"),
        xxhash64("text").alias("_text_hash"),
    ]


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def text_bytes(column: str = "text") -> Column:
    return text_or_empty(column).cast("binary")


def wrap_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and select ``columns`` alongside it."""
    return docs.select(struct("*").alias("row"), *columns)


def unwrap_rows(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Restore the input columns nested by ``wrap_rows``, adding or replacing the given ``columns``."""
    names = df.schema["row"].dataType.names
    input_columns = {
        name: col("row")[name]
        for name in names
        if name in columns or name.lower() not in columns
    }
    return df.select(
        *(column.alias(name) for name, column in (input_columns | columns).items())
    )


def join_by_key(docs: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join wide document rows to narrow ``results``, which must have at most one row per ``KEY``.

    The wide side is streamed and never sorted. Duplicate rows have no unique id to salt by, so skew
    is left to adaptive query execution, which requires ``results`` to be materialised.
    """
    return docs.join(
        (
            broadcast(results)
            if is_broadcastable(results)
            else results.hint("shuffle_hash")
        ),
        KEY,
        how,
    )


def attach_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Nest each document with ``wrap_rows`` and left join ``results`` on ``KEY``."""
    return join_by_key(wrap_rows(docs, *key_columns()), results, "left")
