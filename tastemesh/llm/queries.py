"""Predefined corpus queries, each a function of ``(spark, data_dir)`` over a whole table.

Each runs one operator with production settings and returns digests in place of long texts and token ids.
"""

import zlib
from collections.abc import Iterator
from importlib import resources
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    crc32,
    length,
    sha2,
    size,
)

from tastemesh.llm import mixing, packing, quality
from tastemesh.llm.batches import map_batches
from tastemesh.llm.documents import KEY, text_bytes
from tastemesh.llm.licenses import scan_licenses
from tastemesh.llm.line_dedup import drop_shared_lines
from tastemesh.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from tastemesh.llm.substring_dedup import remove_repeated_substrings
from tastemesh.llm.token_files import read_token_files, write_token_files
from tastemesh.llm.tokens import read_vocabulary
from tastemesh.llm.vector_search import quantise, top_inner_products
from tastemesh.sources.tables import table_path
from tastemesh.storage.scratch import new_temporary_path

VOCABULARY_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_expected_sql(name: str) -> str:
    """Load the DuckDB SQL in this package's ``sql`` folder that defines a query's expected result or some of its columns."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds calibrated for its language."""
    docs = read_corpus_table(spark, data_dir)
    scored = quality.apply_rules(
        docs,
        quality.calibrate_thresholds(
            docs, read_corpus_table(spark, data_dir, "labels")
        ),
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *metric_columns, "base_failed", "kept")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions and labels of each document's licence mentions, and the labels of the notices it contains."""
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size("places").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        array_join(array_sort(array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as ORC token files, read them back, and return each document's offset and checksum."""
    output_dir = new_temporary_path(spark)
    write_token_files(
        read_corpus_table(spark, data_dir),
        output_dir,
        read_vocabulary(VOCABULARY_FILE),
        end_id=0,
    )
    stored_tokens = read_token_files(spark, output_dir)
    return map_batches(
        stored_tokens,
        _with_checksums,
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT",
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for every twentieth vector, after quantising to 1/64."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"), scale=64)
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document for a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    mix = mixing.plan_mix(
        read_corpus_table(spark, data_dir), mixing.cyclic_weights(SOURCE_WEIGHTS)
    )
    return mix.documents.drop(*KEY)


def texts_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by three documents, keeping them only in the last, and summarise each document."""
    cleaned = drop_shared_lines(read_corpus_table(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2(text_bytes(), 256).alias("kept_sha256")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard threshold of 0.8 on four-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), SimilarityConfig(shingle_words=4)
    ).drop(*KEY)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset of every document piece after packing into 1024-token sequences."""
    pieces = packing.tokenize_and_split(
        read_corpus_table(spark, data_dir),
        read_vocabulary(VOCABULARY_FILE),
        2,
        SEQUENCE_TOKENS,
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once in the corpus, and summarise each document."""
    n_bytes = length(text_bytes()).cast("long")
    return remove_repeated_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _array_size(array_col: Column | str) -> Column:
    return size(array_col).cast("long")


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        *other_columns, token_lists = batch.columns
        ids, offsets = (
            np.asarray(token_lists.values).astype("<i4", copy=False),
            token_lists.offsets.to_pylist(),
        )
        yield [
            *other_columns,
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)],
        ]
