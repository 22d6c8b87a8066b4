"""Exact substring deduplication across the corpus, using sharded suffix arrays.

A suffix array of the whole corpus does not fit on one machine. Instead, texts are split into pieces
so that all occurrences of a window share an anchor (``anchors``), and pieces are sharded by anchor.
Each shard's Burrows-Wheeler transform then identifies the repeated windows (``bwt``).

Initially only hashes are shuffled. A piece with a unique anchor cannot repeat and is filtered out.
Identical pieces are reduced to two representatives, which keeps heavily duplicated text cheap. A hot
anchor, whose distinct pieces are too large for a shard, is split recursively with longer cores until it fits.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    first,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tastemesh import settings
from tastemesh.llm import anchors, bwt
from tastemesh.llm.batches import binary_to_buffers, map_batches, apply_row_udf
from tastemesh.llm.documents import (
    KEY,
    KEY_SCHEMA,
    join_by_key,
    key_columns,
    text_bytes,
    unwrap_rows,
    attach_results,
)
from tastemesh.operators.joins import skew_aware_join
from tastemesh.storage.scratch import materialise, materialise_with_metrics, release

# Pieces are assumed to be identical when both 64-bit hashes match.
PIECE_KEY = ["anchor", "digest"]

# An anchor larger than _HOT_ANCHOR_SHARDS shards is split again, with the stride divided by _STRIDE_DIVISOR.
_HOT_ANCHOR_SHARDS = 16
_STRIDE_DIVISOR = 6

_PIECE_SCHEMA = (
    f"{KEY_SCHEMA}, start BIGINT, length BIGINT, anchor BIGINT, digest BIGINT"
)
_RUN_SCHEMA = (
    "anchor BIGINT, digest BIGINT, copies BIGINT, run_start BIGINT, run_end BIGINT"
)
_TRIMMED_SCHEMA = "spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept_bytes BINARY"


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 200, shard_bytes: int = 56_000
) -> DataFrame:
    """Add the removed ``spans`` (maximal, in bytes, end exclusive) and the ``kept_bytes`` to each document.

    A byte of the UTF-8 text is removed if it lies in a window of ``min_length`` bytes that also occurs
    at another position, in any document, even if the two overlap. All occurrences are removed. Matches
    never cross documents, and a span may split a multi-byte character. Null text is treated as empty.
    A duplicate row counts as a second occurrence of its text. ``shard_bytes`` only affects performance.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    if 2 * (_HOT_ANCHOR_SHARDS + 1) * shard_bytes > bwt.MAX_SYMBOLS:
        raise ValueError("shard_bytes is too large for one suffix array")
    texts = docs.select(*key_columns(), text_bytes().alias("text")).filter(
        F.length("text") >= min_length
    )
    runs = _repeated_runs(
        texts, min_length, anchors.initial_stride(min_length), shard_bytes
    )
    text = text_bytes("row.text")
    has_runs = col("runs").isNotNull()
    trimmed = apply_row_udf(
        cut_out,
        _TRIMMED_SCHEMA,
        when(has_runs, text),
        col("runs.start"),
        col("runs.end"),
    )
    rows = attach_results(docs, runs).withColumn("trimmed", trimmed)
    return unwrap_rows(
        rows,
        spans=col("trimmed.spans"),
        kept_bytes=coalesce("trimmed.kept_bytes", text),
    )


def cut_out(
    text: bytes | None, starts: list[int] | None, ends: list[int] | None
) -> tuple[list, bytes | None]:
    """Merge overlapping or adjacent runs into maximal spans, and return them with the remaining bytes."""
    if text is None:
        return [], None
    spans, kept_chunks, max_end = [], [], 0
    for start, end in sorted(zip(starts, ends)):
        if not spans or start > max_end:
            kept_chunks.append(text[max_end:start])
        else:
            start = spans.pop()[0]
        max_end = max(max_end, end)
        spans.append((start, max_end))
    return spans, b"".join([*kept_chunks, text[max_end:]])


def _repeated_runs(
    texts: DataFrame, min_length: int, stride: int, shard_bytes: int
) -> DataFrame:
    """Materialise the ``runs`` (``start``, ``end``) covering the repeated windows of each text that has any."""
    pieces = _find_pieces_with_shared_anchor(texts, min_length, stride)
    distinct_pieces, has_hot_anchors = _deduplicate_pieces(
        pieces, texts, stride, shard_bytes
    )
    representatives = distinct_pieces.withColumn(
        "copy", explode(sequence(lit(1), least("copies", lit(2))))
    )

    matches = _search_shards(
        representatives.filter(~col("crowded")), min_length, shard_bytes
    )
    if has_hot_anchors:
        hot_pieces = (
            representatives.filter("crowded")
            .select(*PIECE_KEY, "text")
            .toDF(*KEY, "text")
        )
        hot_runs = _repeated_runs(
            hot_pieces, min_length, -(-stride // _STRIDE_DIVISOR), shard_bytes
        ).toDF(*PIECE_KEY, "runs")
        matches = matches.union(
            hot_runs.join(distinct_pieces.filter("crowded"), PIECE_KEY).select(
                *PIECE_KEY, "copies", inline("runs")
            )
        )
    matches = materialise(matches)

    occurrences = skew_aware_join(
        pieces, matches, PIECE_KEY, [*KEY, "start"], n_facts="copies"
    )
    run = struct(
        *(
            (col("start") + col(f"run_{field}")).alias(field)
            for field in ("start", "end")
        )
    )
    runs = materialise(_collect_distinct_per_text(occurrences, run, "runs"))
    release(pieces, distinct_pieces, matches)
    return runs


def _find_pieces_with_shared_anchor(
    texts: DataFrame, min_length: int, stride: int
) -> DataFrame:
    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            chunks = list(
                anchors.split_into_pieces(
                    *binary_to_buffers(batch["text"]), min_length, stride
                )
            )
            if chunks:
                text_indices, *piece_columns = map(np.concatenate, zip(*chunks))
                yield [
                    *(batch[name].take(text_indices) for name in KEY),
                    *piece_columns,
                ]

    pieces = materialise(map_batches(texts, split_texts, _PIECE_SCHEMA))
    shared_anchors = materialise(
        pieces.groupBy("anchor").count().filter(col("count") > 1)
    )
    candidates = materialise(
        skew_aware_join(
            pieces,
            shared_anchors,
            ["anchor"],
            [*KEY, "start"],
            "left_semi",
            n_facts="count",
        )
    )
    release(pieces, shared_anchors)
    return candidates


def _deduplicate_pieces(
    pieces: DataFrame, texts: DataFrame, stride: int, shard_bytes: int
) -> tuple[DataFrame, bool]:
    """Return each distinct piece with its number of ``copies``, its ``text`` and a hot-anchor flag, ``crowded``.

    Also return whether any anchor is hot. At stride 1 an anchor is a whole window, so none can be.
    """
    location_columns = (first(name).alias(name) for name in [*KEY, "start", "length"])
    distinct_pieces = materialise(
        pieces.groupBy(*PIECE_KEY).agg(count("*").alias("copies"), *location_columns)
    )
    n_bytes = col("length") * least("copies", lit(2))
    anchor_sizes = distinct_pieces.groupBy("anchor").agg(
        count("*").alias("n_kinds"), F.sum(n_bytes).alias("n_bytes")
    )
    hot_anchors = materialise(
        anchor_sizes.filter(
            (col("n_bytes") > _HOT_ANCHOR_SHARDS * shard_bytes) & lit(stride > 1)
        )
    )
    to_extract = skew_aware_join(
        distinct_pieces, hot_anchors, ["anchor"], ["digest"], "left", n_facts="n_kinds"
    )
    to_extract = to_extract.withColumn("crowded", col("n_kinds").isNotNull())
    to_extract = materialise(
        _collect_distinct_per_text(
            to_extract,
            struct(*PIECE_KEY, "copies", "crowded", "start", "length"),
            "wanted",
        )
    )

    substrings = apply_row_udf(
        _extract_substrings,
        "ARRAY<BINARY>",
        "text",
        col("wanted.start"),
        col("wanted.length"),
    )
    rows = (
        join_by_key(texts, to_extract)
        .dropDuplicates(KEY)
        .select("wanted", substrings.alias("text"))
    )
    rows = rows.select(inline(arrays_zip("wanted", "text"))).select("wanted.*", "text")
    pieces_with_text, metrics = materialise_with_metrics(
        rows, n_crowded=count_if("crowded")
    )
    release(distinct_pieces, hot_anchors, to_extract)
    return pieces_with_text, metrics["n_crowded"] > 0


def _extract_substrings(
    text: bytes, starts: list[int], lengths: list[int]
) -> list[bytes]:
    return [text[start : start + length] for start, length in zip(starts, lengths)]


def _collect_distinct_per_text(rows: DataFrame, entry: Column, name: str) -> DataFrame:
    """Collect the distinct entries of each text. Their number is bounded by the text's length in bytes."""
    return rows.groupBy(*KEY).agg(collect_set(entry).alias(name))


def _search_shards(pieces: DataFrame, min_length: int, shard_bytes: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for shard in _split_into_shards(batches, shard_bytes):
            piece_indices, starts, ends = bwt.find_repeated_spans(
                *binary_to_buffers(shard["text"]), min_length
            )
            is_first_copy = shard["copy"].to_numpy()[piece_indices] == 1
            yield [
                *shard.select([*PIECE_KEY, "copies"])
                .take(piece_indices[is_first_copy])
                .columns,
                starts[is_first_copy],
                ends[is_first_copy],
            ]

    by_anchor = pieces.repartition(
        settings.get_parallelism(pieces.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    return map_batches(
        by_anchor.select(*PIECE_KEY, "copies", "copy", "text"),
        search_partition,
        _RUN_SCHEMA,
    )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted pieces at anchor boundaries. A shard exceeds ``shard_bytes`` by at most its last anchor."""
    pending = []
    for batch in batches:
        pieces = pa.concat_batches([*pending, batch])
        anchor_hashes, (_, offsets) = pieces["anchor"].to_numpy(), binary_to_buffers(
            pieces["text"]
        )
        anchor_starts = np.flatnonzero(
            np.append(True, anchor_hashes[1:] != anchor_hashes[:-1])
        )
        shard_starts = anchor_starts[
            np.diff(offsets[anchor_starts] // shard_bytes, prepend=-1) > 0
        ].tolist()
        yield from (pieces[start:stop] for start, stop in pairwise(shard_starts))
        pending = [pieces[shard_starts[-1] :]]
    yield from pending
