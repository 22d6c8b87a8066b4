"""Streaming results match batch results regardless of arrival order or restarts."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.errors import StreamingQueryException

from tastemesh import settings
from tastemesh.plans import streams
from tastemesh.plans.index import load_expected_sql
from tastemesh.settings import configured
from tastemesh.sources.tables import stream_table
from tastemesh.storage.clustered import (
    SMALL_ROW_GROUP_OPTIONS,
    cluster_by_key,
    prune_by_keys,
)
from tastemesh.storage.stored import ChangeTable, StoredTable
from tastemesh.streaming import running_sums
from tastemesh.streaming.running_sums import RecipeMeans
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    create_df,
    make_skewed_ratings,
    connect_duckdb,
    collect_tuples,
)

SOURCE_TABLE_BY_QUERY = {
    streams.stream_ingest_interactions: "interaction_lines",
    streams.stream_recipe_means: "ratings",
    streams.stream_lsh_signatures: "ratings",
    streams.stream_co_ratings: "ratings",
    streams.stream_daily_activity: "ratings",
    streams.stream_prediction_monitor: "rating_changes",
}


@pytest.fixture(autouse=True)
def one_file_per_batch(spark):
    with configured(spark, {settings.BATCH_BYTES_KEY: 1}):
        yield


def append_source_file(data_dir, table_name, rows):
    """Write the rows as a new Parquet part file in the table's directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    odd_tables.write_rows(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet", table_name, rows
    )


@pytest.mark.parametrize("query", SOURCE_TABLE_BY_QUERY)
def test_stream_handles_out_of_order_batches_crash_recovery_and_empty_source(
    spark, monkeypatch, odd_dir, tmp_path, query
):
    tables = odd_tables.build_tables()
    source = SOURCE_TABLE_BY_QUERY[query]
    rows = tables.pop(source)
    random.Random(51).shuffle(rows)
    data_dir = odd_tables.write_tables(tmp_path, tables)
    output_dir = str(tmp_path / "live")
    original_append = ChangeTable.append

    def append_then_crash(table, batch_id, changes):
        original_append(table, batch_id, changes)
        if batch_id == 1:
            raise OSError("a crash made up for the test")

    append_source_file(tmp_path, source, rows[0::3])
    append_source_file(tmp_path, source, rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(ChangeTable, "append", append_then_crash)
        query(spark, data_dir, output_dir)
    append_source_file(tmp_path, source, rows[2::3] + rows[:20])
    expected = connect_duckdb(odd_dir).sql(load_expected_sql(query.__name__)).fetchall()
    with configured(spark, {settings.STATE_SHARDS_KEY: 3}):
        result = query(spark, data_dir, output_dir)
    assert_same_rows(collect_tuples(result), expected)

    (tmp_path / "empty" / f"{source}.parquet").mkdir(parents=True)
    empty_result = query(
        spark,
        odd_tables.write_tables(tmp_path / "empty", tables),
        str(tmp_path / "unfed"),
    )
    assert empty_result.dtypes == result.dtypes and empty_result.isEmpty()


def test_replacing_extreme_rating_causes_no_precision_loss(spark, tmp_path):
    for batch in ([(1, 1, 9, 4.5), (2, 2, 9, 1e30)], [(3, 2, 9, 1.5)]):
        append_source_file(tmp_path, "ratings", batch)
    means = streams.stream_recipe_means(spark, str(tmp_path), str(tmp_path / "live"))
    assert collect_tuples(means) == [(9, 2, 3.0, 22.5)]


def test_batch_updates_state_only_for_its_users(spark, tmp_path):
    append_source_file(
        tmp_path, "ratings", [(user, user, 9, 4.0) for user in range(300)]
    )
    table = RecipeMeans(spark, str(tmp_path / "live"))
    stream = stream_table(spark, str(tmp_path), "ratings")
    table.catch_up(stream)
    append_source_file(tmp_path, "ratings", [(300, 5, 9, 1.0)] * 5000)
    query = table.start(stream, availableNow=True)
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsUpdated == 1 and state.numRowsTotal > 250
    assert "rocksdbSstFileSize" in state.customMetrics
    assert collect_tuples(table.current(), "n_ratings", "mean_rating") == [(300, 3.99)]


def test_key_lookup_prunes_row_groups_of_clustered_table(spark, tmp_path):
    df = spark.range(2_000_000).selectExpr(
        "id % 20000 AS recipe_id", "xxhash64(id) AS payload"
    )
    clustered_df = StoredTable(spark, str(tmp_path), SMALL_ROW_GROUP_OPTIONS).replace(
        cluster_by_key(df, "recipe_id")
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        pruned_df = prune_by_keys(
            clustered_df,
            create_df(spark, [(3,), (None,), (19_000,)], "recipe_id BIGINT"),
            "recipe_id",
        )
        assert len(pruned_df.collect()) == 200
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 300_000


def test_large_batches_use_pair_join_only_for_existing_users_and_extreme_ratings(
    spark, as_if_large, monkeypatch, tmp_path
):
    joined_users = []
    original_signed_products = running_sums.signed_products

    def spy_signed_products(changed, unchanged):
        joined_users.append({user for (user,) in collect_tuples(changed, "user_id")})
        return original_signed_products(changed, unchanged)

    monkeypatch.setattr(running_sums, "signed_products", spy_signed_products)
    second_batch = [(80, 1, 1.5), (3, 30, 2.0), (81, 0, 3.0), (81, 1, 4.0)]
    rating_log = [
        (rating_id, *row)
        for rating_id, row in enumerate(
            [*make_skewed_ratings(36, 20, 12), (80, 0, 4.0), (80, 1, 1e30)]
        )
    ]
    append_source_file(tmp_path, "ratings", rating_log)
    rating_log += [
        (rating_id, *row) for rating_id, row in enumerate(second_batch, len(rating_log))
    ]
    streams.stream_co_ratings(spark, str(tmp_path), str(tmp_path / "live"))
    append_source_file(tmp_path, "ratings", rating_log[-len(second_batch) :])
    result = streams.stream_co_ratings(spark, str(tmp_path), str(tmp_path / "live"))

    latest_ratings = {(user, recipe): rating for _, user, recipe, rating in rating_log}
    products_by_pair = defaultdict(list)
    for (user, a), (other_user, b) in combinations(sorted(latest_ratings), 2):
        if user == other_user:
            products_by_pair[a, b].append(
                latest_ratings[user, a] * latest_ratings[user, b]
            )
    assert_same_rows(
        collect_tuples(result),
        [
            (*pair, len(products), sum(products))
            for pair, products in products_by_pair.items()
        ],
    )
    assert joined_users == [{80}, {3, 80}]
    assert (
        "hashpartitioning(recipe_a"
        not in result._jdf.queryExecution().executedPlan().toString()
    )
