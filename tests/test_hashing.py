import random
from hashlib import md5
from itertools import combinations, pairwise

import numpy as np
import pytest

from tastemesh.functions.signatures import (
    matches_on_planes,
    pack_signature,
    packed_cosine,
    packed_differences,
)
from tastemesh.operators import lsh_tuning
from tastemesh.operators.lsh import (
    BandingScheme,
    candidate_pairs,
    count_collisions,
    signatures,
)
from tastemesh.plans.hashing import lsh_runtime_sweep
from tests.support import (
    RATINGS_SCHEMA,
    DenseMatrix,
    create_df,
    make_skewed_ratings,
    collect_tuples,
)


def test_signatures_match_seeded_hyperplanes(spark):
    rows = make_skewed_ratings(21)
    matrix = DenseMatrix(rows)
    digests = [
        [md5(f"{user}:{plane}:7".encode()).digest() for user in matrix.users]
        for plane in range(9)
    ]
    planes = np.array(
        [[1 if digest[0] < 128 else -1 for digest in row] for row in digests]
    )
    expected_signatures = [
        "".join("0+-"[int(sign)] for sign in signs)
        for signs in np.sign(planes @ matrix.values).T
    ]
    assert sorted(
        collect_tuples(signatures(create_df(spark, rows, RATINGS_SCHEMA), 9, seed=7))
    ) == list(zip(matrix.recipes, expected_signatures))


@pytest.mark.parametrize("n_planes", [1, 31, 32, 100])
def test_packed_signature_comparisons_match_unpacked(spark, n_planes):
    rng = random.Random(n_planes)
    vectors = [rng.choices([-1, 0, 1], k=n_planes) for _ in range(8)] + [
        [0] * n_planes,
        [-1] * n_planes,
    ]
    pairs = list(combinations(vectors, 2))
    signature_pairs = [
        ["".join("0+-"[sign] for sign in vector) for vector in pair] for pair in pairs
    ]
    packed_columns = pack_signature("a", n_planes), pack_signature("b", n_planes)
    last_two_planes = range(max(n_planes - 2, 0), n_planes)
    result_df = create_df(spark, signature_pairs, "a STRING, b STRING").select(
        packed_cosine(*packed_columns, n_planes),
        matches_on_planes(
            last_two_planes, packed_differences(*packed_columns, n_planes)
        ),
    )
    cosines, matches = zip(*collect_tuples(result_df))
    expected = [
        np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b) or 1) for a, b in pairs
    ]
    assert cosines == pytest.approx(expected)
    assert list(matches) == [a[-2:] == b[-2:] for a, b in pairs]


def test_remaining_planes_form_partial_band(spark, at_any_size):
    signature_strings = ["++--0", "++--0", "++-+0", "-+0-0", "-----"]
    signatures_df = create_df(
        spark, enumerate(signature_strings), "recipe_id BIGINT, signature STRING"
    )
    expected = [
        (0, 1, 3),
        (0, 2, 2),
        (0, 3, 1),
        (1, 2, 2),
        (1, 3, 1),
        (2, 3, 1),
        (0, 4, 1),
        (1, 4, 1),
    ]
    assert sorted(
        collect_tuples(candidate_pairs(signatures_df, BandingScheme(5, 2)))
    ) == sorted(expected)
    assert count_collisions(signatures_df, BandingScheme(5, 2)) == sum(
        n_bands for _, _, n_bands in expected
    )


@pytest.mark.parametrize("n_bands", [0, 6])
def test_rejects_invalid_band_count(n_bands):
    with pytest.raises(ValueError, match="cannot cut"):
        BandingScheme(5, n_bands)


def test_runtime_sweep_warms_up_and_times_each_setting_in_both_orders(
    spark, data_root, monkeypatch
):
    trial_plane_counts = []
    original_timed_trial = lsh_tuning._timed_trial

    def run_trial_with_slow_warmup(vectors, banding):
        trial_plane_counts.append(banding.n_planes)
        return (
            original_timed_trial(vectors, banding)
            if len(trial_plane_counts) > 4
            else {"signature_seconds": 1e6, "search_seconds": 1e6}
        )

    monkeypatch.setattr(lsh_tuning, "_timed_trial", run_trial_with_slow_warmup)
    rows = (
        lsh_runtime_sweep(spark, f"{data_root}/sf0.001").orderBy("n_planes").collect()
    )
    assert trial_plane_counts[4:] == [5, 10, 20, 30, 30, 20, 10, 5]
    assert all(
        prev.n_candidates >= curr.n_candidates >= curr.n_co_rated
        for prev, curr in pairwise(rows)
    )
    assert rows[0].n_candidates > rows[-1].n_candidates
    assert all(
        0 < seconds < 1e3
        for row in rows
        for seconds in (row.signature_seconds, row.search_seconds)
    )
