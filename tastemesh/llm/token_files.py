"""Read and write token ids as ORC files sorted by document id.

A folder contains ``shards``, one ORC file per document id range with one row per document, and
``manifest``, one row per shard. ORC stores the ids with integer run-length encoding. Spark splits
files at stripe boundaries, so many tasks can read one shard in parallel, and a filter on ``doc_id``
skips stripes and row groups using the row index and Bloom filter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    percentile_approx,
    shiftright,
    when,
    xxhash64,
)

from tastemesh import settings
from tastemesh.llm.batches import map_batches, slices
from tastemesh.llm.documents import NULL_ID_SENTINEL, text_bytes
from tastemesh.llm.tokens import SLICE_BYTES, encoder_for
from tastemesh.operators.joins import skew_aware_join

SHARD_SCHEMA = "doc_id BIGINT, shard INT, shard_offset BIGINT, n_tokens BIGINT, token_ids ARRAY<INT>"
MANIFEST_SCHEMA = "shard INT, first_doc_id BIGINT, last_doc_id BIGINT, n_docs BIGINT, n_tokens BIGINT, start BIGINT"


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int,
    n_shards: int | None = None,
    stripe_bytes: int = 16 << 20,
    row_index_stride: int = 1000,
) -> None:
    """Encode every text, append ``end_id`` and write the ids to ``folder``, which must not already contain token files.

    ``vocabulary`` is the result of ``tokens.read_vocabulary``. There is one shard per shuffle
    partition unless ``n_shards`` is given. A null or empty text is encoded as ``end_id`` alone. Rows
    with a null id sort first, and rows with duplicate ids are all written, ordered by text hash.
    The manifest is written last, so an interrupted write cannot be read.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("tie"),
        text_bytes().alias("text"),
    )
    n_shards = n_shards or settings.get_parallelism(spark)
    sorted_texts = (
        _assign_shards(texts, n_shards)
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("doc_id", "tie")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        shard_offset = 0
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, offsets = encoder_for(vocabulary).encode(batch["text"], end_id)
            token_lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids.view(np.int32)
            )
            yield [
                batch["doc_id"],
                batch["shard"],
                shard_offset + offsets[:-1],
                np.diff(offsets),
                token_lists,
            ]
            shard_offset += len(ids)

    orc_options = {
        # Token ids have few long repeats, so higher compression levels are slower for negligible savings.
        "orc.compression.zstd.level": 1,
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": row_index_stride,
        "orc.rows.between.memory.checks": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    map_batches(sorted_texts, encode_partition, SHARD_SCHEMA).write.options(
        **orc_options
    ).orc(f"{folder}/shards", compression="zstd")

    shards = _read_shards(spark, folder).groupBy("shard")
    shards = shards.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.withColumn("start", start).write.orc(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's document id range, size and global token offset (``start``)."""
    return spark.read.schema(MANIFEST_SCHEMA).orc(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` are pushed down to the ORC reader.
    """
    manifest = read_manifest(spark, folder).select("shard", "start", "n_docs")
    joined = skew_aware_join(
        _read_shards(spark, folder),
        manifest,
        ["shard"],
        ["shard_offset"],
        n_facts="n_docs",
    )
    return joined.select(
        "doc_id",
        (col("start") + col("shard_offset")).alias("start"),
        "n_tokens",
        "token_ids",
    )


def _assign_shards(texts: DataFrame, n_shards: int) -> DataFrame:
    """Assign shards by ``doc_id`` quantile range. ``repartitionByRange`` would read all texts to sample them.

    A skewed id that spans several quantiles is spread across the corresponding shards by its ``tie`` hash.
    """
    doc_id = coalesce("doc_id", lit(NULL_ID_SENTINEL))
    probabilities = [shard / n_shards for shard in range(n_shards)]
    quantiles = (
        texts.agg(percentile_approx(doc_id, probabilities, 20 * n_shards)).first()[0]
        or []
    )
    bounds = lit(np.array(quantiles[1:], np.int64))
    df = texts.withColumns({"first": lit(0), "last": lit(0)})
    # Two binary searches count the bounds < doc_id ("first") and the bounds <= doc_id ("last").
    for step in (1 << bit for bit in reversed(range(n_shards.bit_length()))):
        first, last = col("first"), col("last")
        conditions = {
            "first": get(bounds, first + step - 1) < doc_id,
            "last": get(bounds, last + step - 1) <= doc_id,
        }
        df = df.withColumns(
            {
                name: col(name) + when(should_advance, step).otherwise(0)
                for name, should_advance in conditions.items()
            }
        )
    hash_fraction = (shiftright("tie", 32) + 2**31) / 2**32
    shard = col("first") + (hash_fraction * (col("last") - col("first") + 1)).cast(
        "int"
    )
    return df.select(*texts.columns, shard.alias("shard"))


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).orc(f"{folder}/shards")
