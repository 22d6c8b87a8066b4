"""Pack tokenised documents into as few training sequences as possible, splitting only those that are too long.

``assemble_sequences(pack_pieces(tokenize_and_split(...)))`` turns texts into sequences. Planning
collects only the histogram of piece lengths to the driver, at most one row per length.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from tastemesh.llm.batches import buffers_to_binary, map_batches, slices
from tastemesh.llm.documents import text_bytes, unwrap_rows, wrap_rows
from tastemesh.llm.packing_plan import Configuration, plan_sequences
from tastemesh.llm.tokens import SLICE_BYTES, encoder_for
from tastemesh.llm.totals import with_exclusive_prefix_sum
from tastemesh.storage.scratch import materialise

PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"


def tokenize_and_split(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split it into pieces of ``capacity`` tokens (the first may be shorter).

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` as little-endian 32-bit
    integers. A null or empty text yields one piece with just the end id. Every row is processed, including
    duplicates and rows with a null id. ``vocabulary`` is the result of ``tokens.read_vocabulary``.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, doc_offsets = encoder_for(vocabulary).encode(batch["text"], end_id)
            n_pieces = -(-np.diff(doc_offsets) // capacity)
            doc_idx = np.repeat(np.arange(batch.num_rows), n_pieces)
            piece_idx = (
                np.arange(len(doc_idx)) - (np.cumsum(n_pieces) - n_pieces)[doc_idx]
            )
            piece_offsets = np.append(
                0,
                doc_offsets[doc_idx + 1]
                - (n_pieces[doc_idx] - 1 - piece_idx) * capacity,
            )
            pieces = buffers_to_binary(ids, piece_offsets).cast(pa.binary())
            yield [
                batch["doc_id"].take(doc_idx),
                piece_idx.astype(np.int32),
                piece_offsets[:-1] - doc_offsets[doc_idx],
                np.diff(piece_offsets),
                pieces,
            ]

    return map_batches(
        docs.select(col("doc_id").cast("long"), text_bytes().alias("text")),
        split_batches,
        PIECE_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    The pieces of each length are ranked by content hash, and the n-th piece is assigned the plan's
    n-th slot of that length. The result does not depend on the partitioning, and duplicate rows
    each get their own slot. A null or out-of-range length raises an error.
    """
    length = coalesce(col("length").cast("long"), lit(0)).alias("length")
    sort_keys = {"draw": xxhash64("row"), "serial": monotonically_increasing_id()}
    rows = materialise(wrap_rows(pieces, length).withColumns(sort_keys))
    clamped_length = least(greatest("length", lit(0)), lit(capacity + 1))
    plan = plan_sequences(
        dict(rows.groupBy(clamped_length).count().collect()), capacity
    )
    ranked = with_exclusive_prefix_sum(
        rows, "length", "draw", "serial", lit(1), "number"
    )
    assigned = ranked.withColumn(
        "slot", _lookup_slot(plan, capacity, "length", "number")
    )
    return unwrap_rows(
        assigned, sequence_id=col("slot.sequence_id"), offset=col("slot.offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, its ``length``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    doc_ids = col("parts.doc_id").alias("doc_ids")
    offsets = col("parts.offset").alias("offsets")
    return sequences.select("sequence_id", ids.alias("ids"), "length", doc_ids, offsets)


def _lookup_slot(
    plan: dict[Configuration, int], capacity: int, length_col: str, rank_col: str
) -> Column:
    """Map a piece's length and rank to its sequence id and offset. The plan's size depends only on the capacity."""
    runs = [
        (size, first_sequence, offset, count)
        for (configuration, count), first_sequence in zip(
            plan.items(), accumulate(plan.values(), initial=0)
        )
        for size, offset in zip(configuration, accumulate(configuration, initial=0))
    ]
    sizes, first_sequences, offsets, counts = (
        np.array(sorted(runs), np.int64).reshape(-1, 4).T
    )
    first_slots = np.append(0, np.cumsum(counts))
    first_slot_by_length = first_slots[np.searchsorted(sizes, np.arange(capacity + 1))]

    def find_slots(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        slots = first_slot_by_length[lengths.to_numpy()] + ranks.to_numpy()
        run_idx = np.searchsorted(first_slots, slots, "right") - 1
        sequence_ids = first_sequences[run_idx] + slots - first_slots[run_idx]
        return pa.StructArray.from_arrays(
            [sequence_ids, offsets[run_idx]], ["sequence_id", "offset"]
        )

    return arrow_udf(find_slots, "sequence_id BIGINT, offset BIGINT")(
        length_col, rank_col
    )
