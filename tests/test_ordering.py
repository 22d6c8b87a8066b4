import random

from tastemesh.operators.ordering import (
    order_by_score_desc,
    explode_range,
    build_dense_index,
    top_k_per_group,
)
from tests.support import create_df, collect_tuples


def test_top_k_ignores_float_noise_and_breaks_ties_by_lowest_id(spark):
    rows = [(1, 3, 0.5 + 1e-13), (1, 2, 0.5), (1, 1, 0.4), (1, 4, 0.5 + 2e-9)]
    scores_df = create_df(spark, rows, "g INT, id INT, s DOUBLE")
    assert sorted(
        collect_tuples(
            top_k_per_group(scores_df, ["g"], order_by_score_desc("s", "id"), 3),
            "place",
            "id",
        )
    ) == [(1, 4), (2, 2), (3, 3)]


def test_top_k_limits_groups_before_the_shuffle(spark, capsys):
    top_k_per_group(
        spark.range(100).selectExpr("id % 2 AS g", "id"), ["g"], ["id"], 3
    ).explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[-1]


def test_dense_index_numbers_distinct_values_in_order(spark, at_any_size):
    ids = random.Random(1).choices([*range(-50, 400), 2**63 - 1], k=2000)
    index_df = build_dense_index(
        create_df(spark, [(value,) for value in ids], "id BIGINT"), ["id"], "position"
    )
    assert sorted(collect_tuples(index_df, "position", "id")) == list(
        enumerate(sorted(set(ids)))
    )


def test_dense_index_handles_empty_input(spark):
    assert (
        collect_tuples(
            build_dense_index(create_df(spark, [], "id BIGINT"), ["id"], "position")
        )
        == []
    )


def test_explode_range_has_no_gaps_at_chunk_boundaries(spark):
    exploded_df = explode_range(
        create_df(spark, [(1,), (4,), (9,)], "stop BIGINT"), "stop", "n", step=4
    )
    assert sorted(collect_tuples(exploded_df)) == [
        (stop, n) for stop in (1, 4, 9) for n in range(stop)
    ]
