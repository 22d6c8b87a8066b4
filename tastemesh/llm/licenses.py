"""Licence notice detection using an exact set-similarity join between text blocks and templates.

A block matches a template if it contains a given fraction of the template's distinct words. Words
are ordered by block frequency across the corpus, rarest first, and only candidate pairs that
pass the prefix, length and positional filters are verified (Xiao et al., "Efficient similarity
joins for near duplicate detection", 2008). The filters produce no false negatives.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A block
ends at a blank line or after a line that ends a sentence, so a line-wrapped notice is not split.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from tastemesh.llm.batches import create_local_df, apply_row_udf
from tastemesh.llm.documents import text_bytes
from tastemesh.llm.license_notices import PHRASES, TEMPLATES
from tastemesh.operators.joins import skew_aware_join
from tastemesh.storage.scratch import materialise

_NORMALISATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_BLOCK_END_PATTERN = re.compile(rb"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)\s*")

_PARSED_TEXT_SCHEMA = "n_words BIGINT, places ARRAY<STRUCT<word: BIGINT, label: STRING>>, blocks ARRAY<ARRAY<INT>>"
_INDEX_SCHEMA = "rank INT, template INT, label STRING, template_ranks ARRAY<INT>, template_rest INT, needed INT"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.9,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``places``, ``matches``, ``labels`` and ``score`` for each input row.

    ``places`` holds the starting ``word`` index (0-based) and the ``label`` of every phrase occurrence.
    ``matches`` holds ``block`` (0-based), ``template`` (its index), ``label``, ``containment`` and
    ``most_specific`` for every pair of a block and a (label, text) template that reaches ``threshold``.
    A match is most specific unless another match in its block covers a strict superset of its words.
    ``labels`` combines the labels of the phrases and the most specific matches, and ``score`` is the maximum
    containment. If nothing matches, as with null or empty text, the arrays are empty and the score is 0.
    The text column is read once and never shuffled.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    template_words = [set(words_of(text.encode())) for _, text in templates]
    vocabulary = {
        word: token for token, word in enumerate(sorted(set().union(*template_words)))
    }
    needles = [
        (_join_with_padding(words_of(phrase.encode())), label)
        for phrase, label in phrases.items()
    ]
    parsed_col = apply_row_udf(
        partial(_parse_text, vocabulary=vocabulary, needles=needles),
        _PARSED_TEXT_SCHEMA,
        text_bytes(),
    )
    parsed_docs = docs.select("doc_id", parsed_col.alias("reading"))
    parsed_docs = materialise(
        parsed_docs.select(
            "doc_id", "reading.*", monotonically_increasing_id().alias("row")
        )
    )

    blocks = parsed_docs.select("row", posexplode("blocks").alias("block", "tokens"))
    token_ranks = _rank_tokens_by_frequency(blocks, len(vocabulary))
    template_ranks = [
        sorted(token_ranks[vocabulary[word]] for word in words)
        for words in template_words
    ]
    index = list(
        _build_prefix_index(
            [label for label, _ in templates], template_ranks, threshold
        )
    )
    joined = parsed_docs.join(
        _collect_matches_by_row(_join_blocks(blocks, token_ranks, index)), "row", "left"
    )

    matches = coalesce("matches", array())
    labels = array_union(
        col("places.label"), F.filter(matches, lambda match: match.most_specific).label
    )
    return joined.select(
        "doc_id",
        "n_words",
        "places",
        matches.alias("matches"),
        array_sort(labels).alias("labels"),
        coalesce(array_max(matches.containment), lit(0.0)).alias("score"),
    )


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def split_blocks(text: bytes) -> list[bytes]:
    return _BLOCK_END_PATTERN.split(text)


def _join_with_padding(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "


def _parse_text(
    text: bytes, vocabulary: dict[bytes, int], needles: list[tuple[bytes, str]]
) -> tuple:
    """Parse text into a ``_PARSED_TEXT_SCHEMA`` row. Blocks keep only template words, since no others can match."""
    words, blocks = [], []
    for block in map(words_of, split_blocks(text)):
        words += block
        blocks.append([vocabulary[word] for word in vocabulary.keys() & block])
    normalised_text = _join_with_padding(words)
    occurrences = []
    for needle, label in needles:
        word_idx = prev_offset = 0
        offset = normalised_text.find(needle)
        while offset >= 0:
            word_idx = word_idx + normalised_text.count(b" ", prev_offset, offset)
            prev_offset = offset
            occurrences.append((word_idx, label))
            offset = normalised_text.find(needle, offset + 1)
    return len(words), sorted(occurrences), blocks


def _rank_tokens_by_frequency(blocks: DataFrame, n_tokens: int) -> list[int]:
    """Return each token's rank by ascending block frequency. Collects one row per template word to the driver."""
    frequencies = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    sorted_tokens = sorted(
        range(n_tokens), key=lambda token: (frequencies.get(token, 0), token)
    )
    return sorted(range(n_tokens), key=sorted_tokens.__getitem__)


def _build_prefix_index(
    labels: list[str], template_ranks: list[list[int]], threshold: float
) -> Iterator[tuple]:
    """Yield ``_INDEX_SCHEMA`` rows for each template's rarest words, enough that every match contains at least one."""
    for template_idx, (label, ranks) in enumerate(zip(labels, template_ranks)):
        min_overlap = max(1, math.ceil(round(threshold * len(ranks), 9)))
        for position, rank in enumerate(ranks[: len(ranks) - min_overlap + 1]):
            yield rank, template_idx, label, ranks, len(ranks) - position, min_overlap


def _join_blocks(
    blocks: DataFrame, token_ranks: list[int], index: list[tuple]
) -> DataFrame:
    """Return one row per matching (block, template) pair, with the ranks of their shared words in ``common``."""
    min_overlap = min((overlap for *_, overlap in index), default=1)
    rank_lookup = lit(token_ranks).cast("array<int>")
    sorted_ranks = sort_array(transform("tokens", lambda token: rank_lookup[token]))
    blocks = blocks.filter(size("tokens") >= min_overlap).select(
        "row", "block", sorted_ranks.alias("ranks")
    )
    prefix = F.slice("ranks", 1, size("ranks") - min_overlap + 1)
    probes = blocks.select("*", posexplode(prefix).alias("position", "rank"))
    pairs = skew_aware_join(
        probes,
        create_local_df(blocks.sparkSession, index, _INDEX_SCHEMA),
        ["rank"],
        ["row", "block"],
    )

    length_filter = size("ranks") >= col("needed")
    positional_filter = least(size("ranks") - col("position"), "template_rest") >= col(
        "needed"
    )
    pairs = pairs.filter(length_filter & positional_filter).withColumn(
        "common", array_intersect("ranks", "template_ranks")
    )
    is_rarest_common_word = array_min("common") == col("rank")
    return pairs.filter(is_rarest_common_word & (size("common") >= col("needed")))


def _collect_matches_by_row(pairs: DataFrame) -> DataFrame:
    containment = (size("common") / size("template_ranks")).alias("containment")
    block_matches = collect_list(struct("template", "label", containment, "common"))
    matches = (
        pairs.groupBy("row", "block")
        .agg(block_matches.alias("rivals"))
        .select("*", inline("rivals"))
    )

    def is_strict_superset(other: Column) -> Column:
        return (size(other.common) > size("common")) & (
            size(array_except("common", other.common)) == 0
        )

    matches = matches.withColumn("most_specific", ~exists("rivals", is_strict_superset))
    match = struct("block", "template", "label", "containment", "most_specific")
    return matches.groupBy("row").agg(sort_array(collect_list(match)).alias("matches"))
