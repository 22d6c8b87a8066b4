import re
from collections import Counter
from os.path import commonprefix
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemesh.llm import anchors, bwt, substring_dedup
from tastemesh.llm.batches import binary_to_buffers
from tastemesh.llm.substring_dedup import cut_out, remove_repeated_substrings
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)

TEXTS_STRATEGY = st.lists(
    st.lists(
        st.sampled_from([b"a", b"ab", b"\x00", b"\xff", b"abcabcab"]), max_size=30
    ).map(b"".join),
    min_size=1,
)


@pytest.fixture(scope="module", autouse=True)
def arrow_is_loaded():
    """Trigger Arrow's lazy pandas import up front so it does not count against a Hypothesis deadline."""
    pa.array([b""])


def brute_force_substring_dedup(texts, length):
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"x" * length
        yield [run.span() for run in re.finditer(b"x+", removal_mask)], bytes(
            b for b, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, length, **options):
    expected = brute_force_substring_dedup(
        [(text or "").encode() for _, text, *_ in rows], length
    )
    actual_df = remove_repeated_substrings(
        documents(spark, rows), length, **options
    ).select("doc_id", "spans", "kept_bytes", "runs")
    assert to_multiset(actual_df) == to_multiset(
        [(row[0], *result, "own") for row, result in zip(rows, expected)]
    )


@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 9))
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(text, limit):
    symbols = np.array([*text, 0])
    suffix_array = bwt.build_suffix_array(symbols)
    suffixes = [symbols[start:].tolist() for start in suffix_array]
    assert suffixes == sorted(suffixes)
    expected = [
        min(limit, len(commonprefix(pair))) for pair in zip(suffixes, suffixes[1:])
    ]
    assert bwt.build_lcp_array(symbols[suffix_array - 1], limit).tolist() == [
        0,
        *expected,
        0,
    ]


@given(TEXTS_STRATEGY, st.integers(1, 20))
def test_repeated_spans_within_shard_match_brute_force(texts, length):
    text_indices, starts, ends = bwt.find_repeated_spans(
        *binary_to_buffers(pa.array(texts)), length
    )
    actual = [
        cut_out(
            text, starts[text_indices == i].tolist(), ends[text_indices == i].tolist()
        )
        for i, text in enumerate(texts)
    ]
    assert actual == list(brute_force_substring_dedup(texts, length))


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 30), st.integers(1, 12))
def test_every_window_is_in_one_piece_and_equal_windows_share_an_anchor(
    texts, length, stride
):
    anchor_by_window, positions = {}, []
    with patch.object(anchors, "CHUNK_WINDOWS", 50):
        chunks = list(
            anchors.split_into_pieces(
                *binary_to_buffers(pa.array(texts)),
                length,
                min(stride, anchors.initial_stride(length)),
            )
        )
    pieces = [piece for chunk in chunks for piece in zip(*chunk)]
    n_pieces = Counter(anchor for *_, anchor, _ in pieces)
    for text_idx, start, size, anchor, _ in pieces:
        for offset in range(start, start + size - length + 1):
            positions.append((text_idx, offset))
            window = texts[text_idx][offset : offset + length]
            assert window not in anchor_by_window or (
                anchor_by_window[window] == anchor and n_pieces[anchor] > 1
            )
            anchor_by_window[window] = anchor
    assert positions == [
        (text_idx, offset)
        for text_idx, text in enumerate(texts)
        for offset in range(len(text) - length + 1)
    ]


def test_matches_brute_force_on_shared_passages_duplicates_and_edge_cases(
    spark, at_any_size
):
    passage = generate_text("passage", 70)
    digits = "".join(map(str, range(1000, 1200)))
    texts = [
        f"{generate_text(n, n)} {passage[n % 7 :]} {generate_text(-n, 30)}"
        for n in range(25)
    ] + [generate_text("copy", 90)] * 20
    texts += [
        f"<{digits[:200]}>",
        f"({digits[:200]})",
        f"<{digits[300:499]}>",
        f"({digits[300:499]})",
    ]
    texts += [
        "z" * 200,
        "y" * 201,
        "la " * 500,
        digits[500:650],
        digits[650:],
        digits[500:],
        f"{generate_text(1, 50)}|" * 2,
    ]
    assert_matches_brute_force(
        spark, make_document_rows(texts) + make_edge_case_rows(), 200, shard_bytes=4096
    )


def test_skewed_anchor_is_split_until_it_fits_in_a_shard(spark, monkeypatch):
    strides = []
    original_repeated_runs = substring_dedup._repeated_runs
    monkeypatch.setattr(
        substring_dedup,
        "_repeated_runs",
        lambda *args: strides.append(args[2]) or original_repeated_runs(*args),
    )
    line = "a line that is just short of a window, and in most texts"
    assert_matches_brute_force(
        spark,
        make_document_rows(
            f"{generate_text(n, 5)}{line}{generate_text(n + 500, 5)}"
            for n in range(200)
        ),
        60,
        shard_bytes=256,
    )
    assert strides == [27, 5, 1]


@pytest.mark.parametrize(
    "rows", [[], make_document_rows(["short", None])], ids=["empty", "short"]
)
def test_removes_nothing_from_texts_shorter_than_window(spark, rows):
    assert_matches_brute_force(spark, rows, 200)
