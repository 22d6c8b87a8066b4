"""Tests for repeated timing trials of LSH signature generation and candidate search on a large table."""

import pytest

from tastemesh.operators import lsh
from tastemesh.operators.lsh_tuning import measure_runtime_by_planes
from tastemesh.operators.ratings import build_rating_vectors
from tastemesh.settings import configured
from tests.support import (
    LARGE_DATA_CONF,
    RATINGS_SCHEMA,
    create_df,
    make_skewed_ratings,
    collect_tuples,
)


def test_trials_return_same_candidate_counts_without_reshuffling_ratings(
    spark, monkeypatch
):
    vectors = build_rating_vectors(
        create_df(spark, make_skewed_ratings(37), RATINGS_SCHEMA), centred=False
    )
    count_columns = "n_planes", "n_candidates", "n_co_rated"
    expected = collect_tuples(
        measure_runtime_by_planes(vectors, [3], repeats=1), *count_columns
    )
    for name in ("with_user_columns", "with_recipe_columns"):
        monkeypatch.setattr(
            lsh, name, lambda *_: pytest.fail("a trial shuffled all ratings")
        )
    with configured(spark, LARGE_DATA_CONF):
        assert (
            collect_tuples(
                measure_runtime_by_planes(vectors, [3], repeats=1), *count_columns
            )
            == expected
        )
    assert all(expected[0])
