"""Test that skew-aware joins match plain joins and distribute hot keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tastemesh.operators import joins
from tastemesh.operators.joins import (
    RepeatedLookup,
    join_in_tiles,
    skew_aware_join,
    cross_join_catalogue,
)
from tastemesh.settings import configured
from tests.support import create_df, collect_tuples

FACT_ROWS = [(0 if i % 3 else i % 40 or None, i) for i in range(600)]
DIMENSION_ROWS = [(key, key * 10) for key in range(30)]


@pytest.fixture
def facts(spark):
    return create_df(spark, FACT_ROWS, "key BIGINT, id BIGINT")


@pytest.fixture
def table(spark):
    return create_df(spark, DIMENSION_ROWS, "key BIGINT, found BIGINT")


@pytest.fixture
def sixteen_fixed_tasks(spark, as_if_large):
    with configured(
        spark, {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": False}
    ):
        yield


def max_partition_fraction(df):
    partition_sizes = Counter(collect_tuples(df.select(spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_plain_join(at_any_size, facts, table, how):
    assert Counter(
        collect_tuples(skew_aware_join(facts, table, ["key"], ["id"], how))
    ) == Counter(collect_tuples(facts.join(table, "key", how)))


def test_tiled_join_matches_plain_join(at_any_size, facts):
    right_df = facts.filter("id < 90").toDF("key", "other")
    joined_df = join_in_tiles(facts, right_df, ["key"], ["id"], ["other"])
    assert Counter(collect_tuples(joined_df)) == Counter(
        collect_tuples(facts.join(right_df, "key"))
    )


@pytest.mark.parametrize("small_first", [False, True])
def test_tiled_join_with_one_broadcastable_side(spark, facts, small_first):
    sides = [
        (facts, ["id"]),
        (create_df(spark, FACT_ROWS[:9], "key BIGINT, other BIGINT"), ["other"]),
    ]
    (left_df, left_id_columns), (right_df, right_id_columns) = (
        reversed(sides) if small_first else sides
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        joined_df = join_in_tiles(
            left_df, right_df, ["key"], left_id_columns, right_id_columns
        )
    assert Counter(collect_tuples(joined_df)) == Counter(
        collect_tuples(left_df.join(right_df, "key"))
    )


def test_tiled_join_keeps_all_rows_when_max_split_groups_is_exceeded(
    as_if_large, monkeypatch, facts
):
    monkeypatch.setattr(joins, "MAX_SPLIT_GROUPS", 2)
    right_df = facts.toDF("key", "other")
    assert (
        join_in_tiles(facts, right_df, ["key"], ["id"], ["other"]).count()
        == facts.join(right_df, "key").count()
    )


def test_hot_key_is_distributed_across_partitions(sixteen_fixed_tasks, facts, table):
    assert max_partition_fraction(facts.join(table, "key")) > 0.6
    assert max_partition_fraction(skew_aware_join(facts, table, ["key"], ["id"])) < 0.25
    assert (
        max_partition_fraction(
            join_in_tiles(facts, facts.toDF("key", "other"), ["key"], ["id"], ["other"])
        )
        < 0.1
    )


def test_repeated_lookup_distributes_hot_key_and_releases_cache(
    spark, sixteen_fixed_tasks, facts, table
):
    with RepeatedLookup(facts, "key", "id") as lookup:
        for dimension_df in (table, table.filter("key < 5")):
            assert Counter(collect_tuples(lookup.join(dimension_df))) == Counter(
                collect_tuples(facts.join(dimension_df, "key"))
            )
        assert max_partition_fraction(lookup.join(table)) < 0.25
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_cross_join_catalogue_returns_all_pairs_in_balanced_partitions(
    sixteen_fixed_tasks, facts, table
):
    joined_df = cross_join_catalogue(table.select("key"), facts.select("id"), "id")
    assert sorted(collect_tuples(joined_df, "key", "id")) == [
        (key, fact_id) for key, _ in DIMENSION_ROWS for _, fact_id in FACT_ROWS
    ]
    assert max_partition_fraction(joined_df) < 0.15
