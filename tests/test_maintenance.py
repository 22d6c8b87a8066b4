"""Table maintenance jobs are idempotent and can resume after a partial run."""

import pytest

from tastemesh.jobs import maintenance
from tastemesh.operators.similarity import PAIR_KEYS
from tastemesh.plans import upkeep
from tastemesh.plans.index import load_expected_sql
from tastemesh.plans.inputs import load_latest_ratings
from tastemesh.sources.tables import SCHEMAS, read_table
from tests import odd_tables
from tests.brute_force import ReferenceModel
from tests.support import (
    RATINGS_SCHEMA,
    DenseMatrix,
    assert_same_rows,
    list_completed_commits,
    create_df,
    create_lines_df,
    make_skewed_ratings,
    connect_duckdb,
    collect_tuples,
    simulate_incomplete_commit,
)

# Maps each query to the last table it writes.
FINAL_TABLE_BY_QUERY = {
    upkeep.similarity_model_table: "links",
    upkeep.recommend_from_neighbour_lists: "recommendations",
    upkeep.merge_rating_changes: "ratings",
    upkeep.refresh_similarities: "similarities",
    upkeep.refresh_neighbour_lists: "best_5_of_nearest_20",
    upkeep.upsert_recipe_nutrition: "nutrition",
}


def get_expected_rows(data_dir, query):
    return connect_duckdb(data_dir).sql(load_expected_sql(query.__name__)).fetchall()


@pytest.fixture(scope="module")
def other_dir(tmp_path_factory):
    tables = odd_tables.build_tables()
    sampled_tables = {
        name: tables[name][::2] for name in ("ratings", "recipes", "rating_changes")
    }
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("other"), tables | sampled_tables
    )


def count_new_rows_by_table(spark, output_dir, previous_commits):
    return {
        commit.parent.name: spark.read.parquet(str(commit)).count()
        for commit in list_completed_commits(output_dir) - previous_commits
    }


@pytest.mark.parametrize("query", FINAL_TABLE_BY_QUERY)
def test_rerun_reuses_only_completed_commits_from_same_input(
    spark, odd_dir, other_dir, tmp_path, query
):
    def run_and_list_written_tables(data_dir):
        previous_commits = list_completed_commits(tmp_path)
        assert_same_rows(
            collect_tuples(query(spark, data_dir, str(tmp_path))),
            get_expected_rows(data_dir, query),
        )
        return [
            commit.parent.name
            for commit in list_completed_commits(tmp_path) - previous_commits
        ]

    query(spark, odd_dir, str(tmp_path))
    simulate_incomplete_commit(tmp_path / FINAL_TABLE_BY_QUERY[query])
    assert run_and_list_written_tables(odd_dir) == [FINAL_TABLE_BY_QUERY[query]]
    assert run_and_list_written_tables(odd_dir) == []
    assert FINAL_TABLE_BY_QUERY[query] in run_and_list_written_tables(other_dir)


def test_small_change_feed_writes_only_affected_rows(spark, tmp_path):
    """User u rates recipes 2u to 2u + 2, so each pair has one rater and each change affects two pairs."""
    ratings = [
        (user, 2 * user + offset, 1.0 + offset)
        for user in range(500)
        for offset in range(3)
    ]
    output_dir = str(tmp_path)
    maintenance.init_rating_table(create_df(spark, ratings, RATINGS_SCHEMA), output_dir)
    maintenance.update_similarities(spark, output_dir)
    previous_commits = list_completed_commits(tmp_path)
    changes = [
        (user, user, 2 * user + 1, "set" if user % 2 else "delete", 5.0)
        for user in range(10)
    ]
    maintenance.merge_changes(
        create_df(spark, changes, SCHEMAS["rating_changes"]), output_dir
    )
    assert maintenance.update_similarities(spark, output_dir).count() == 1490
    assert count_new_rows_by_table(spark, tmp_path, previous_commits) == {
        "ratings": 10,
        "similarities": 20,
        "norms": 10,
    }


def test_upsert_writes_only_new_or_changed_rows(spark, odd_dir, tmp_path):
    maintenance.init_nutrition_table(
        read_table(spark, odd_dir, "recipes"), str(tmp_path)
    )
    for last_amounts, n_written in [((7, 7), 2), ((7, 8), 1)]:
        previous_commits = list_completed_commits(tmp_path)
        lines = [
            f"x,{recipe},[],[1, 2, 3, 4, 5, 6, {amount}]"
            for recipe, amount in zip((1, 500), last_amounts)
        ]
        maintenance.upsert_nutrition(create_lines_df(spark, lines), str(tmp_path))
        assert count_new_rows_by_table(spark, tmp_path, previous_commits) == {
            "nutrition": n_written
        }


def test_merge_handles_overlapping_and_out_of_order_batches(spark, odd_dir, tmp_path):
    changes_df = read_table(spark, odd_dir, "rating_changes")
    output_dir = str(tmp_path)
    maintenance.init_rating_table(load_latest_ratings(spark, odd_dir), output_dir)
    for batch_filter in (
        "change_id >= 60",
        "change_id < 40",
        "change_id BETWEEN 30 AND 70",
    ):
        maintenance.merge_changes(changes_df.filter(batch_filter), output_dir)
    refreshed_df = maintenance.update_similarities(spark, output_dir).select(
        *PAIR_KEYS, "n_common", "similarity"
    )
    assert_same_rows(
        collect_tuples(refreshed_df),
        get_expected_rows(odd_dir, upkeep.refresh_similarities),
    )


def test_large_updates_and_norms_are_applied_without_shuffling_stored_pairs(
    spark, as_if_large, tmp_path
):
    rows, output_dir = make_skewed_ratings(35, n_users=20, n_recipes=12), str(tmp_path)
    maintenance.init_rating_table(create_df(spark, rows, RATINGS_SCHEMA), output_dir)
    maintenance.update_similarities(spark, output_dir)
    current_ratings = {(user, recipe): rating for user, recipe, rating in rows}
    deletes = [(1, 0, recipe, "delete", None) for recipe in range(2, 8)]
    for changes in (
        [*deletes, (2, 0, 11, "set", 2.0)],
        [(3, 0, 4, "set", 1.5), (4, 0, 11, "delete", None)],
    ):
        maintenance.merge_changes(
            create_df(spark, changes, SCHEMAS["rating_changes"]), output_dir
        )
        refreshed_df = maintenance.update_similarities(spark, output_dir)
        current_ratings |= {
            (user, recipe): rating for _, user, recipe, _, rating in changes
        }
    rows = [
        (*key, rating) for key, rating in current_ratings.items() if rating is not None
    ]
    cosines = DenseMatrix(rows).cosines(centred=False)
    index_of = DenseMatrix(rows).recipes.index
    expected = [
        (a, b, cosines[index_of(a), index_of(b)])
        for a, b in ReferenceModel(rows).co_rated()
    ]
    assert_same_rows(collect_tuples(refreshed_df, *PAIR_KEYS, "similarity"), expected)
    assert (
        "hashpartitioning(recipe_a"
        not in refreshed_df._jdf.queryExecution().executedPlan().toString()
    )
