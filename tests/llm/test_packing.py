from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemesh.llm import packing, packing_plan
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_df


@settings(max_examples=40, deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_has_exactly_one_slot_per_piece(histogram):
    plan = packing_plan.plan_sequences(histogram, 24)
    slots = Counter()
    for configuration, count in plan.items():
        assert 0 < sum(configuration) <= 24 and count > 0
        for length in configuration:
            slots[length] += count
    assert slots == histogram


def test_pricing_finds_highest_value_configuration_for_each_length():
    lengths = np.array([3, 4, 7, 9, 16])
    prices = np.random.default_rng(0).random(5) - 0.1
    candidates = [
        list(indices)
        for n in range(1, 7)
        for indices in combinations_with_replacement(range(5), n)
    ]
    candidates = [indices for indices in candidates if lengths[indices].sum() <= 20]
    for length_idx, column in enumerate(
        packing_plan.find_best_configurations(prices, lengths, 20)
    ):
        assert prices[list(column)].sum() == pytest.approx(
            max(
                prices[indices].sum() for indices in candidates if length_idx in indices
            )
        )


def test_linear_program_solves_classic_worst_case_of_best_fit_decreasing():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12000}
    assert packing_plan.best_fit_decreasing(histogram, 100, {}).total() == 11000
    assert sum(packing_plan.plan_sequences(histogram, 100).values()) <= 9010


def test_lognormal_lengths_pack_with_minimal_padding():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 50000).astype(int) % 1024 + 1
    plan = packing_plan.plan_sequences(Counter(lengths.tolist()), 1024)
    assert sum(plan.values()) <= 1.0005 * lengths.sum() / 1024


@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_rows()
        + make_document_rows(
            [generate_text(n, n) for n in range(60)] + [" a" * 63] * 30
        ),
        [],
    ],
    ids=["odd", "empty"],
)
def test_packed_sequences_round_trip_every_document(
    spark, at_any_size, vocabulary, plain_ids, rows
):
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(documents(spark, rows), vocabulary, 2, 64), 64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.assemble_sequences(packed_df).collect()
    }
    expected = []
    for doc_id, text, *_ in rows:
        ids = plain_ids(text) + [2]
        boundaries = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        expected += [
            (doc_id, piece, start, ids[start:end])
            for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]

    pieces = packed_df.collect()
    actual = [
        (
            p.doc_id,
            p.piece,
            p.start,
            sequences[p.sequence_id][p.offset : p.offset + p.length],
        )
        for p in pieces
    ]
    assert to_multiset(actual) == to_multiset(expected)
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
    assert all(len(ids) <= 64 for ids in sequences.values())
    assert (
        len(sequences)
        <= packing_plan.best_fit_decreasing(
            Counter(piece.length for piece in pieces), 64, {}
        ).total()
    )


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = create_df(
        spark,
        [(n, n % 9 + 1, "own", "own") for n in range(99)],
        "n INT, length INT, draw STRING, offset STRING",
    )
    packed_df = packing.pack_pieces(pieces_df, 10)
    assert packed_df.columns == ["n", "length", "draw", "offset", "sequence_id"]
    assert to_multiset(packed_df) == to_multiset(
        packing.pack_pieces(pieces_df.repartition(3), 10)
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        packing.pack_pieces(create_df(spark, [(length,)], "length INT"), 10)
