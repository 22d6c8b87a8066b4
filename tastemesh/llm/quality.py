"""Quality filters with thresholds calibrated to bound the false rejection rate of good documents.

The candidate thresholds form a grid of strictness levels that is fixed before any label is seen, so all
labelled documents are a holdout. Each stratum runs exact binomial tests in a fixed sequence from the most
lenient level and stops at the first failure, with a Bonferroni correction across strata. Any level that
passes may then be selected (Angelopoulos et al., "Learn then Test", 2021).
"""

import string
from collections.abc import Sequence
from itertools import count, takewhile
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tastemesh.llm import binomial
from tastemesh.llm.batches import apply_row_udf
from tastemesh.llm.documents import WHITESPACE, text_bytes, unwrap_rows, wrap_rows
from tastemesh.operators.joins import skew_aware_join
from tastemesh.storage.scratch import materialise, materialise_with_metrics, release
from tastemesh.storage.sizes import is_broadcastable

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Level 0 rejects nothing. Levels 1 to N_STRICTNESS_LEVELS interpolate every threshold from lenient to strict.
N_STRICTNESS_LEVELS = 40

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_word_lines",
    "n_capitals",
    "n_non_letters",
]


class QualityRule(NamedTuple):
    """Rejects a document whose ratio of ``measure`` to ``per`` exceeds a threshold between ``lenient`` and ``strict``."""

    measure: str
    per: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        return when(
            level > 0,
            self.lenient
            + (self.strict - self.lenient) * (level - 1) / (N_STRICTNESS_LEVELS - 1),
        )


RULES = (
    QualityRule("n_symbols", "n_words", 0.5, 0.02),
    QualityRule("n_capitals", "word_chars", 0.7, 0.1),
    QualityRule("n_non_letters", "word_chars", 0.7, 0.1),
    QualityRule("n_repeat_words", "n_words", 0.7, 0.25),
    QualityRule("n_dup_lines", "n_word_lines", 0.9, 0.3),
    QualityRule("word_chars", "n_words", 20.0, 8.0),
)

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_NON_LETTERS = (string.digits + string.punctuation).encode()
# Ignoring whitespace and UTF-8 continuation bytes leaves one byte for each code point of a word.
_IGNORED_BYTES = WHITESPACE.encode() + bytes(range(0x80, 0xC0))

_LEVEL_CHOICE_SCHEMA = "level INT, n_good BIGINT, n_good_rejected BIGINT, n_bad BIGINT, n_bad_rejected BIGINT, rejection_bound DOUBLE"


def measure_text(text: bytes) -> tuple[int, ...]:
    """Compute the quality metrics of one text, in ``METRIC_COLUMNS`` order."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]

    def count_bytes(byte_values: bytes) -> int:
        return len(text) - len(text.translate(None, byte_values))

    return (
        len(words),
        len(text) - count_bytes(_IGNORED_BYTES),
        count_bytes(_SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_trigram_words(words),
        len(lines),
        count_bytes(_CAPITALS),
        count_bytes(_NON_LETTERS),
    )


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    first_index_by_trigram: dict[tuple, int] = {}
    trigram_ids = list(
        map(
            first_index_by_trigram.setdefault, zip(words, words[1:], words[2:]), count()
        )
    )
    if len(first_index_by_trigram) == len(trigram_ids):
        return 0
    trigram_ids = np.array(trigram_ids)
    return int(
        np.count_nonzero(
            np.convolve(np.bincount(trigram_ids)[trigram_ids] > 1, [1, 1, 1])
        )
    )


def choose_strictness_level(
    good_counts: np.ndarray, bad_counts: np.ndarray, max_rejection: float, alpha: float
) -> tuple:
    """Choose one stratum's level from its counts of labelled documents, indexed by the strictest level they pass.

    Among the levels that pass the binomial test, take those with the fewest misclassifications and pick
    the middle one, which leaves the widest margin on both sides. Returns the ``_LEVEL_CHOICE_SCHEMA`` fields.
    """
    n_good = int(good_counts.sum())
    n_bad = int(bad_counts.sum())
    good_rejected, bad_rejected = (
        (np.cumsum(counts) - counts).tolist() for counts in (good_counts, bad_counts)
    )

    def passes_test(level: int) -> bool:
        return (
            level == 0
            or binomial.binomial_cdf(good_rejected[level], n_good, max_rejection)
            <= alpha
        )

    losses = np.array(
        [
            good_rejected[i] - bad_rejected[i]
            for i in takewhile(passes_test, range(N_STRICTNESS_LEVELS + 1))
        ]
    )
    best_levels = np.flatnonzero(losses == losses.min())
    level = int(best_levels[(len(best_levels) - 1) // 2])
    upper_bound = (
        binomial.clopper_pearson_upper_bound(good_rejected[level], n_good, alpha)
        if level
        else 0.0
    )
    return level, n_good, good_rejected[level], n_bad, bad_rejected[level], upper_bound


def calibrate_thresholds(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Calibrate thresholds for each value of the column ``stratum`` from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    With probability ``confidence``, jointly over all strata, they reject at most ``max_rejection``
    of the good documents that pass the base rules. Returns one row per labelled ``stratum`` with its
    ``level``, its ``cutoffs``, the supporting counts and the exact ``rejection_bound``. A stratum with
    too few labels to pass any test gets level 0, which rejects nothing.

    Null is a separate stratum. Labels with a null field are ignored. Duplicate texts are not
    independent trials, so they count once, as good if any of them is labelled good.
    """
    if not (0 < max_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_rejection and confidence must lie between 0 and 1")
    trials = _score_labelled_documents(docs, labels, stratum, rules).filter(
        ~col("base_failed")
    )
    trials = trials.groupBy("stratum", "text_hash", "passes_up_to").agg(
        F.max("good").alias("good")
    )
    level_counts = trials.groupBy("stratum", "good", "passes_up_to").count()
    histograms = level_counts.groupBy("stratum").agg(
        collect_list(struct("good", "passes_up_to", "count")).alias("cells")
    )
    histograms, metrics = materialise_with_metrics(histograms, n_strata=F.count("*"))
    alpha = (1 - confidence) / max(metrics["n_strata"], 1)

    def choose_level(cells: list[dict]) -> tuple:
        bad_counts, good_counts = counts = np.zeros(
            (2, N_STRICTNESS_LEVELS + 1), np.int64
        )
        for cell in cells:
            counts[int(cell["good"]), cell["passes_up_to"]] = cell["count"]
        return choose_strictness_level(good_counts, bad_counts, max_rejection, alpha)

    chosen_levels = histograms.select(
        "stratum",
        apply_row_udf(choose_level, _LEVEL_CHOICE_SCHEMA, "cells").alias("choice"),
    )
    cutoffs = struct(
        *(
            rule.cutoff(col("choice.level")).alias(f"{rule.measure}_per_{rule.per}")
            for rule in rules
        )
    )
    calibration = materialise(
        chosen_levels.select("stratum", "choice.*", cutoffs.alias("cutoffs"))
    )
    release(histograms)
    return calibration


def apply_rules(
    docs: DataFrame,
    calibration: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add the ``METRIC_COLUMNS``, ``base_failed`` and ``kept`` to each document.

    The base rules reject texts of under 50 words, including null and empty ones, and texts with more
    than half of their words in repeated trigrams. The rest are evaluated at the level that
    ``calibrate_thresholds`` chose for the same ``rules``, or kept if their stratum had no labels.
    """
    levels = calibration.select(array("stratum").alias("stratum"), "level")
    # Wrapping the join key in an array makes the join null-safe, so the null stratum matches its level.
    rows = wrap_rows(
        docs, array(col(stratum).cast("string")).alias("stratum"), col("doc_id")
    )
    scored = _add_quality_scores(
        skew_aware_join(rows, levels, ["stratum"], ["doc_id"], "left"),
        "row.text",
        rules,
    )
    is_kept = ~col("base_failed") & (col("passes_up_to") >= coalesce("level", lit(0)))
    return unwrap_rows(
        scored,
        **{name: col(name) for name in [*METRIC_COLUMNS, "base_failed"]},
        kept=is_kept,
    )


def filter_passing_documents(
    docs: DataFrame,
    calibration: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the documents that ``apply_rules`` keeps, with their original columns."""
    rows = wrap_rows(docs, col("doc_id"), col("text"), col(stratum).alias("stratum"))
    return (
        apply_rules(rows, calibration, "stratum", rules).filter("kept").select("row.*")
    )


def _score_labelled_documents(
    docs: DataFrame, labels: DataFrame, stratum: str, rules: Sequence[QualityRule]
) -> DataFrame:
    """Return the labelled documents with their scores. The join with the labels never shuffles the texts."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("quality").cast("int") > 0).alias("good")
    )
    group_columns = [
        col(stratum).cast("string").alias("stratum"),
        xxhash64("text").alias("text_hash"),
    ]
    texts = docs.select("doc_id", "text", *group_columns)
    if is_broadcastable(doc_labels):
        return _add_quality_scores(
            texts.join(broadcast(doc_labels), "doc_id"), "text", rules
        )
    return (
        _add_quality_scores(texts, "text", rules)
        .drop("text")
        .join(doc_labels, "doc_id")
    )


def _add_quality_scores(
    df: DataFrame, text: str, rules: Sequence[QualityRule]
) -> DataFrame:
    """Add the quality metrics, ``base_failed`` and ``passes_up_to``, the strictest level at which all rules pass."""
    schema = ", ".join(f"{name} BIGINT" for name in METRIC_COLUMNS)
    with_metrics = df.withColumn(
        "measures", apply_row_udf(measure_text, schema, text_bytes(text))
    )
    max_passing_level = lit(N_STRICTNESS_LEVELS)
    for rule in rules:
        score = col(rule.measure) / greatest(rule.per, lit(1))
        steps = floor(
            (rule.lenient - score)
            / (rule.lenient - rule.strict)
            * (N_STRICTNESS_LEVELS - 1)
        )
        max_passing_level = least(max_passing_level, greatest(steps + 1, lit(0)))
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    result_columns = {
        "base_failed": (col("n_words") < MIN_WORDS) | too_repetitive,
        "passes_up_to": max_passing_level,
    }
    return with_metrics.select(*df.columns, "measures.*").withColumns(result_columns)
