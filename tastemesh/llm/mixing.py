"""Weighted source mixing using Sainte-Lague apportionment of fixed-size blocks of words.

A source's n-th block has the quotient target / (2n - 1). Blocks are allocated to the highest
quotients and fill the shards in order, so every shard has integer quotas and every prefix of the
shard sequence is itself proportional. A seed then determines the block contents: each source's
documents are shuffled into a stream, which restarts for another epoch when the source is exhausted.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    monotonically_increasing_id,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tastemesh.llm.batches import apply_row_udf
from tastemesh.llm.documents import KEY, key_columns, text_bytes, attach_results
from tastemesh.llm.totals import with_exclusive_prefix_sum
from tastemesh.operators.joins import skew_aware_join
from tastemesh.operators.ordering import explode_range, with_global_row_number
from tastemesh.storage.scratch import materialise, materialise_with_metrics

# Small corpora use smaller blocks, so that rounding to whole blocks stays close to each target.
MIN_BLOCKS = 20_000


class MixPlan(NamedTuple):
    """The sampling plan for a mix, at three levels of detail. Sizes are in words.

    ``quotas``: ``n_blocks`` per ``shard`` and ``source``.
    ``slices``: the word range (``first_word``, ``n_words``) of each ``doc_id`` per ``shard``, ``source`` and ``block``.
    ``documents``: ``size``, ``source_size``, the source's ``target`` and the words sampled (``taken``) per input row.
    """

    quotas: DataFrame
    slices: DataFrame
    documents: DataFrame


def named_weights(weights: Mapping[str, float], other: float = 0.0) -> Column:
    """Look up each source's weight by name, defaulting to ``other`` for unlisted and null sources."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    return coalesce(try_element_at(weight_map, col("source")), lit(other))


def cyclic_weights(cycle: Sequence[float]) -> Column:
    """Assign the weights in ``cycle`` round-robin to the sources in name order, with null last."""
    return lit([float(weight) for weight in cycle])[col("source_rank") % len(cycle)]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 256,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``share`` of the total word count across the ``source`` values in proportion to ``weight``.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank`` (0-based, in name order).
    No source or document is sampled more than ``max_epochs`` times; any excess is redistributed to the
    other sources by weight. No source gets more blocks than its target rounded up, and a partial block can
    only occur at the end of its last epoch. Null is treated as a separate source. Null or empty text has size
    0 and is never sampled. Duplicate rows count as separate documents. The result is deterministic for a
    given seed, regardless of partitioning.
    """
    word_count = apply_row_udf(lambda text: len(text.split()), "BIGINT", text_bytes())
    sizes = docs.select(
        "doc_id",
        "source",
        *key_columns(),
        _non_null_source_name("source"),
        word_count.alias("size"),
    )
    sort_columns = {
        "draw": xxhash64(lit(seed), *KEY),
        "row": monotonically_increasing_id(),
    }
    sizes, metrics = materialise_with_metrics(
        sizes.withColumns(sort_columns), total=F.sum("size")
    )

    sources = _compute_source_targets(
        sizes, weight, share * (metrics["total"] or 0), max_epochs
    )
    sources, metrics = materialise_with_metrics(sources, total=F.sum("target"))
    total = round(metrics["total"] or 0)
    block_words = max(1, min(block_words, total // MIN_BLOCKS))
    quotas = materialise(
        apportion_blocks(sources, round(total / block_words), block_words, shard_blocks)
    )

    doc_offsets = with_exclusive_prefix_sum(
        sizes, "stream", "draw", "row", col("size"), "start"
    )
    doc_offsets = materialise(
        skew_aware_join(
            doc_offsets, sources.drop("source"), ["stream"], ["row"], n_facts="n_docs"
        )
    )
    slices = _fill_blocks(doc_offsets, quotas, block_words, max_epochs)
    sampled_words = slices.groupBy("row").agg(F.sum("n_words").alias("taken"))
    documents = doc_offsets.join(sampled_words, "row", "left").fillna(0, "taken")
    return MixPlan(
        quotas.select("shard", "source", "n_blocks"),
        slices.select("shard", "source", "block", "doc_id", "first_word", "n_words"),
        documents.select(
            "doc_id", "size", "source_size", "target", "taken", "source", *KEY
        ),
    )


def apportion_blocks(
    sources: DataFrame, n_blocks: int, block_words: int, shard_blocks: int
) -> DataFrame:
    """Allocate ``n_blocks`` by highest quotient, breaking ties by name, and return the quotas per shard and source."""
    block_limits = sources.select(
        "stream", "source", "target", ceil(col("target") / block_words).alias("most")
    )
    candidates = explode_range(block_limits.filter(col("most") > 0), "most", "block")
    quotient = col("target") / (2 * col("block") + 1)
    selected = with_global_row_number(
        candidates, [quotient.desc(), "stream"], "place"
    ).filter(col("place") < n_blocks)
    by_shard = selected.groupBy(
        _integer_divide("place", shard_blocks).alias("shard"), "stream", "source"
    )
    return by_shard.agg(
        F.min("block").alias("first_block"), count("*").alias("n_blocks")
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Repeat each row of ``docs`` as many times as ``plan`` samples it, rounded to the nearest whole document."""
    grouped = plan.documents.filter(col("size") > 0).groupBy(
        *KEY, _non_null_source_name("source")
    )
    counts = grouped.agg(
        F.round(F.sum("taken") / F.sum("size")).cast("int").alias("times")
    )
    counts = counts.groupBy(*KEY).agg(
        map_from_entries(collect_list(struct("stream", "times"))).alias("times")
    )
    n_copies = try_element_at("times", _non_null_source_name("row.source"))
    return attach_results(docs, materialise(counts)).select(
        inline(array_repeat("row", n_copies))
    )


def _non_null_source_name(source_column: str) -> Column:
    """Return a non-null key for each source, aliased as ``stream``."""
    return coalesce(
        concat(lit("="), col(source_column).cast("string")), lit("null")
    ).alias("stream")


def _integer_divide(dividend: Column | str, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _compute_source_targets(
    sizes: DataFrame, weight: Column, total: float, max_epochs: int
) -> DataFrame:
    """Return one row per source with its ``target``: its weight times a common scale factor, limited to its cap."""
    sources = sizes.groupBy("stream", "source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    sources = with_global_row_number(
        materialise(sources), [asc_nulls_last("source")], "source_rank"
    )
    constraints = {
        "weight": greatest(weight.cast("double"), lit(0.0)),
        "cap": col("source_size") * max_epochs,
    }
    sources = materialise(sources.withColumns(constraints))
    target = least(
        col("cap").cast("double"),
        _solve_words_per_weight(sources, total) * col("weight"),
    )
    return sources.select(
        "stream", "source", "n_docs", "source_size", target.alias("target")
    )


def _solve_words_per_weight(sources: DataFrame, total: float) -> float:
    """Return the words per unit of weight that reach ``total``, or that cap every source if there are too few words.

    Uses water-filling: each iteration divides the budget left by the capped sources among the rest, until no
    new source is capped. Only two sums are collected, so this scales to as many sources as documents. Both
    sums are exact, so the result does not depend on row order.
    """
    scale = 0.0
    while True:
        is_capped = col("cap") <= scale * col("weight")
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, col("cap")).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(38,18)"))),
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (total - capped_words) / float(uncapped_weight)) <= scale
        ):
            return scale
        scale = next_scale


def _fill_blocks(
    doc_offsets: DataFrame, quotas: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Split each epoch of each document at block boundaries, and keep the slices that fall in allocated blocks."""
    doc_epochs = doc_offsets.filter(col("size") > 0).withColumn(
        "epoch", explode(lit(list(range(max_epochs))))
    )
    doc_epochs = doc_epochs.withColumn(
        "start", col("start") + col("epoch") * col("source_size")
    )
    start = col("start")
    end = col("start") + col("size")
    spanned_blocks = sequence(
        _integer_divide(start, block_words), _integer_divide(end - 1, block_words)
    )
    slices = doc_epochs.filter(start < col("target") + block_words).withColumn(
        "block", explode(spanned_blocks)
    )
    slice_start = greatest(start, col("block") * block_words)
    slice_end = least(end, (col("block") + 1) * block_words)
    slices = slices.withColumns(
        {"first_word": slice_start - start, "n_words": slice_end - slice_start}
    )
    block_range = sequence("first_block", col("first_block") + col("n_blocks") - 1)
    blocks = quotas.select("shard", "stream", explode(block_range).alias("block"))
    # Force a sort-merge join: Spark would estimate both sides from their small pre-explode sizes and broadcast one.
    return slices.join(blocks.hint("merge"), ["stream", "block"])
