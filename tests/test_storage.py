from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    collect_set,
    spark_partition_id,
    when,
)

from tastemesh.operators.linear_systems import solve_conjugate_gradient
from tastemesh.settings import configured
from tastemesh.storage.bucketed import read_bucketed, write_bucketed
from tastemesh.storage.files import ManagedFolder
from tastemesh.storage.keyed import KeyedTable
from tastemesh.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    materialise,
    materialise_with_cleanup,
    release,
    get_shared_folder,
    new_temporary_path,
    temporary_tables,
)
from tastemesh.storage.sizes import is_broadcastable
from tastemesh.storage.stored import ChangeTable, StoredTable
from tests.support import create_df, collect_tuples


def get_input_paths(df):
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def test_temporary_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    outer_df = materialise(spark.range(3))
    with temporary_tables(spark):
        temp_paths = get_input_paths(materialise(spark.range(3)))
        assert temp_paths and all(
            path.is_relative_to(spark.conf.get(CHECKPOINT_DIR_KEY))
            for path in temp_paths
        )
    assert not any(path.exists() for path in temp_paths)
    assert outer_df.count() == 3


def test_cleanup_deletes_intermediate_tables_and_keeps_result(spark):
    result = materialise_with_cleanup(
        spark, lambda: materialise(spark.range(5)).filter("id > 2")
    )
    assert (
        result.count() == 2
        and len(list(Path(new_temporary_path(spark)).parent.iterdir())) == 1
    )


def test_iterative_job_does_not_accumulate_temporary_tables(spark):
    folder = Path(new_temporary_path(spark)).parent
    table_counts = []

    def propagate_to_neighbours(vector):
        table_counts.append(len(list(folder.iterdir())))
        return vector.selectExpr("explode(array(node - 1, node + 1)) AS node", "value")

    solve_conjugate_gradient(
        spark.range(6).selectExpr(
            "id AS node", "2.5D AS diagonal", "double(id) AS target"
        ),
        propagate_to_neighbours,
        1e-9,
    )
    assert len(table_counts) > 5 and max(table_counts) == 1


def test_overlapping_config_contexts_do_not_leak_settings(spark):
    first, second = (
        configured(spark, {"spark.tastemesh.example": value}) for value in (1, 2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("spark.tastemesh.example") == "2"
    assert spark.conf.get("spark.tastemesh.example", None) is None


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_creates_checkpoint_dir_once():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local",
        getCheckpointDir=lambda: "".join(checkpoint_dirs),
        setCheckpointDir=checkpoint_dirs.append,
    )
    local_session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        get_shared_folder(local_session) == get_shared_folder(local_session)
        and Path(*checkpoint_dirs).is_dir()
    )


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_is_broadcastable_respects_broadcast_threshold(spark):
    df = materialise(spark.range(50_000))
    assert is_broadcastable(df)
    for threshold in ("1kb", -1):
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert not is_broadcastable(df)


def test_failed_write_leaves_snapshot_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).filter(assert_true(col("id") < 99).isNull()))
    assert (table.version(), table.read().count()) == (0, 3)
    table.replace(spark.range(5))
    assert (table.version(), table.read().count(), table.read(0).count()) == (1, 5, 3)


def test_reading_a_table_without_commits_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "missing")).read()


def test_change_log_append_is_idempotent_across_replays_and_snapshots(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = ChangeTable(
        spark, str(tmp_path), "key INT, n BIGINT", sum_by_key, snapshot_every=3
    )
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.append(
            batch_id, create_df(spark, [(1, 10**batch_id)], "key INT, n BIGINT")
        )
    assert collect_tuples(table.current()) == [(1, 1111)]
    assert sorted(collect_tuples(table.read())) == [(1, 111), (1, 1000)]
    assert collect_tuples(sum_by_key(table.read(1))) == [(1, 11)]
    active_dirs = {str(path.parent) for path in get_input_paths(table.read())}
    assert table.superseded() and active_dirs.isdisjoint(table.superseded())


def test_keyed_table_tracks_changes_across_snapshots_until_replaced(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    table.replace(create_df(spark, [(key, 0) for key in range(4)], "key INT, n INT"))
    initial_stamp = table.last_commit().stamp
    for rows in ([(0, 1, False), (1, None, True)], [(0, 2, False)], [(9, 3, False)]):
        table.update(create_df(spark, rows, "key INT, n INT, removed BOOLEAN"))
    assert sorted(collect_tuples(table.read())) == [(0, 2), (2, 0), (3, 0), (9, 3)]
    changes = table.changes_since(initial_stamp)
    assert (
        sorted(collect_tuples(changes.keys)) == [(0,), (1,), (9,)]
        and changes.before.count() == 4
    )
    table.replace(table.read())
    assert table.changes_since(initial_stamp) is None


def test_reloaded_bucketed_tables_join_without_shuffle(spark, as_if_large, tmp_path):
    folders = [str(tmp_path / name) for name in ("it's even", "thirds")]
    for step, folder in enumerate(folders, 2):
        write_bucketed(spark.range(0, 60, step), folder, ["id"], 5)
    multiples_of_two, multiples_of_three = (
        read_bucketed(spark, folder, "id BIGINT", ["id"], 5) for folder in folders
    )
    joined = multiples_of_two.join(multiples_of_three, "id")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted(row.id for row in joined.collect()) == list(range(0, 60, 6))


def test_skewed_join_is_split_despite_downstream_aggregation_on_join_key(
    spark, as_if_large
):
    facts = spark.range(0, 60_000, 1, 6).withColumn(
        "key", when(col("id") % 10 > 0, 0).otherwise(col("id"))
    )
    joined = facts.join(spark.range(60_000).toDF("key").hint("shuffle_hash"), "key")
    partitions_by_key = (
        joined.withColumn("task", spark_partition_id())
        .groupBy("key")
        .agg(collect_set("task"), F.sum("id"))
    )
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    with configured(
        spark, {f"spark.sql.adaptive.{name}": "1k" for name in size_settings}
    ):
        assert len(materialise(partitions_by_key).filter("key = 0").first()[1]) > 1
