"""Build packed training sequences from raw documents: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is materialised as Parquet and read
by the next stage. All stages except the last preserve the document schema.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from tastemesh.llm import mixing, packing, quality
from tastemesh.llm.documents import unwrap_rows, wrap_rows
from tastemesh.llm.line_dedup import drop_shared_lines
from tastemesh.llm.near_dedup import drop_near_duplicates
from tastemesh.llm.queries import (
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    VOCABULARY_FILE,
    read_corpus_table,
)
from tastemesh.llm.tokens import read_vocabulary
from tastemesh.session import start_session
from tastemesh.storage.scratch import materialise_with_cleanup, release


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty texts, using thresholds calibrated on ``labels``."""
    return quality.filter_passing_documents(
        docs,
        quality.calibrate_thresholds(docs, read_corpus_table(spark, sf_dir, "labels")),
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by at least three documents and update ``n_chars``. Rows left empty are kept."""
    cleaned_df = drop_shared_lines(wrap_rows(docs, col("doc_id"), col("text")))
    return unwrap_rows(
        cleaned_df, text=col("text"), n_chars=length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 similarity on five-word shingles, keeping each group's lowest id and texts with no words."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights. Texts with no words are excluded."""
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, mixing.cyclic_weights(SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into pieces with their token ``ids`` and sequence positions."""
    pieces_df = packing.tokenize_and_split(
        docs, read_vocabulary(VOCABULARY_FILE), end_id=2, capacity=SEQUENCE_TOKENS
    )
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialise_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args()
    packing.assemble_sequences(
        run(start_session("corpus pipeline"), args.data_dir)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
