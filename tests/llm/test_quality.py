from collections import Counter
from fractions import Fraction
from math import comb

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastemesh.llm import binomial, quality
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import create_df

LABELS_SCHEMA = "doc_id BIGINT, quality INT"
BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_expected_metrics(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_dup_lines = sum(
        bool(split_words(line)) and line in lines[:i] for i, line in enumerate(lines)
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        n_dup_lines,
        len(repeated_positions),
    )


@given(st.text("ab É😀#|\n\n  \t \x1c", max_size=80))
def test_metrics_match_reference_implementation(text):
    assert quality.measure_text(text.encode())[:5] == compute_expected_metrics(text)


@pytest.mark.parametrize(
    "trials, rate", [(1, 0.5), (30, 0.05), (400, 0.05), (400, 0.9)]
)
def test_binomial_cdf_matches_exact_values(trials, rate):
    exact_rate, expected_cdf = Fraction(str(rate)), 0
    for failures in range(trials + 1):
        expected_cdf += (
            comb(trials, failures)
            * exact_rate**failures
            * (1 - exact_rate) ** (trials - failures)
        )
        assert binomial.binomial_cdf(failures, trials, rate) == pytest.approx(
            float(expected_cdf), rel=1e-9, abs=1e-300
        )


def test_clopper_pearson_upper_bound_matches_published_values():
    assert binomial.clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(
        1 - 0.05**0.01
    )
    assert binomial.clopper_pearson_upper_bound(5, 100, 0.025) == pytest.approx(
        0.11283, abs=1e-5
    )


def test_selected_levels_meet_false_rejection_limit_with_required_confidence():
    """Stricter levels reject more bad documents here, which biases selection towards unsafe levels."""
    rng = np.random.default_rng(1)
    probabilities = np.append(
        np.full(quality.N_STRICTNESS_LEVELS, 0.004),
        1 - 0.004 * quality.N_STRICTNESS_LEVELS,
    )
    bad_counts = np.append(np.full(quality.N_STRICTNESS_LEVELS, 100), 0)
    levels = np.array(
        [
            quality.choose_strictness_level(
                rng.multinomial(600, probabilities), bad_counts, 0.05, 0.1
            )[0]
            for _ in range(400)
        ]
    )
    assert np.mean(0.004 * levels > 0.05) <= 0.1
    assert np.median(levels) >= 7


def test_filters_low_quality_documents_only_in_strata_with_enough_labels(
    spark, at_any_size
):
    # Synthetic texts; the last 20 are deliberately corrupted.
    texts = [generate_text(seed, 60) for seed in range(130)]
    texts += [generate_text(seed, 60).upper() for seed in range(10)] + [
        generate_text(seed, 60).replace(" ", "$$ ") for seed in range(10)
    ]
    rows = make_document_rows(texts) + [
        (1000 + i, text, None, "web") for i, text in enumerate(texts)
    ]
    rows += [(2000 + i, texts[i], "rare", "web") for i in range(120, 150)] + [
        (3135, texts[135], "new", "web")
    ]
    labels = [
        (doc_id, int(doc_id % 1000 < 130)) for doc_id, *_ in rows[:-1] if doc_id % 10
    ] + [(1, 1), (2, None), (None, 0)]
    docs_df = documents(spark, rows)

    calibration_df = quality.calibrate_thresholds(
        docs_df, create_df(spark, labels, LABELS_SCHEMA)
    )
    by_stratum = {row.stratum: row for row in calibration_df.collect()}
    assert (
        by_stratum["rare"].level == 0
        and by_stratum["en"].level == by_stratum[None].level > 0
    )
    assert by_stratum["en"].n_good == 117
    assert by_stratum["en"].rejection_bound == pytest.approx(
        1 - (0.05 / 3) ** (1 / 117)
    )
    passing_df = quality.filter_passing_documents(docs_df, calibration_df)
    assert passing_df.columns == docs_df.columns
    assert {row.doc_id for row in passing_df.collect()} == {
        doc_id for doc_id, *_ in rows if doc_id % 1000 < 130 or doc_id > 2000
    }


def test_calibration_counts_duplicate_texts_once(spark):
    labels_df = create_df(spark, [(doc_id, 1) for doc_id in range(200)], LABELS_SCHEMA)
    calibration = quality.calibrate_thresholds(
        documents(spark, make_document_rows([generate_text(0, 60)] * 200)), labels_df
    ).first()
    assert (calibration.n_good, calibration.level) == (1, 0)


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows() + make_document_rows(["la " * 80]), []],
    ids=["odd", "empty"],
)
def test_only_base_rules_apply_without_labels(spark, rows):
    docs_df = documents(spark, rows)
    result_df = quality.apply_rules(
        docs_df,
        quality.calibrate_thresholds(docs_df, create_df(spark, [], LABELS_SCHEMA)),
    )
    expected = []
    for doc_id, text, *_ in rows:
        metrics = compute_expected_metrics(text)
        failed = metrics[0] < 50 or 2 * metrics[4] > metrics[0]
        expected.append((doc_id, *metrics, failed, not failed, "own"))
    assert to_multiset(
        result_df.select("doc_id", *BASE_METRICS, "base_failed", "kept", "level")
    ) == to_multiset(expected)
