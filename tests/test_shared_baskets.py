"""Blocks assigned to the same task share one copy of each user's ratings."""

import pytest

from tastemesh import settings
from tastemesh.operators import product_rows
from tastemesh.plans.index import get_all_queries
from tests.support import assert_same_rows, collect_tuples

QUERIES = [
    "recommend_from_neighbour_lists",
    "rating_profile_evaluation_job",
    "learned_recommendations",
]


@pytest.mark.parametrize("name", QUERIES)
def test_query_results_match_with_fewer_tasks_than_blocks(
    spark, odd_dir, monkeypatch, name
):
    expected = collect_tuples(get_all_queries()[name](spark, odd_dir))
    partitioners = []
    partitioner_cls = product_rows._BlockPartitioner
    monkeypatch.setattr(product_rows, "BLOCK_SCALE", 1)
    monkeypatch.setattr(
        partitioner_cls,
        "__init__",
        lambda partitioner, *_: partitioners.append(partitioner),
    )
    with settings.configured(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": -1, settings.ROWS_PER_TASK_KEY: 60},
    ):
        assert_same_rows(
            collect_tuples(get_all_queries()[name](spark, odd_dir)), expected
        )
    assert partitioners and all(
        partitioner.n_tasks < partitioner.n_blocks for partitioner in partitioners
    )
