"""Queries expressible in SQL return the same rows and schema as their reference SQL."""

import re
import threading
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tastemesh.plans.index import get_all_queries, load_expected_sql
from tastemesh.settings import configured
from tastemesh.storage.scratch import temporary_tables
from tests import odd_tables
from tests.support import assert_same_rows, connect_duckdb, collect_tuples

SQL_TYPES = {"int": "INTEGER", "string": "VARCHAR", "array<double>": "DOUBLE[]"}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# The review column should be pruned: it makes up most of the rating log, and no query on that table needs it.
REVIEW_SCAN_PATTERN = re.compile(r"FileScan parquet \[[^\]]*review#")

# Queries that return rows even when there are no ratings.
SUMMARY_QUERIES = [
    "dataset_stats",
    "lsh_band_tuning",
    "lsh_candidate_counts",
    "lsh_candidate_sweep",
    "lsh_error_sweep",
    "signature_accuracy_job",
]


class QueryResult(NamedTuple):
    dtypes: list[tuple[str, str]]
    rows: list[tuple]
    plans: str


def run_selected_queries(spark, request, test_function, data_dir):
    """Run the queries selected for a test concurrently, since a single query leaves most cores idle.

    Returns a future per query. Each result's ``plans`` holds the physical plans of the output and all intermediate writes.
    """
    thread_state = threading.local()
    original_init = DataFrameWriter.__init__

    def record_write(writer, df):
        getattr(thread_state, "frames", []).append(df)
        original_init(writer, df)

    def run_query(name):
        thread_state.frames = []
        with temporary_tables(spark):
            result_df = get_all_queries()[name](spark, data_dir)
            plans = [
                df._jdf.queryExecution().sparkPlan().toString()
                for df in (*thread_state.frames, result_df)
            ]
            return QueryResult(
                result_df.dtypes, collect_tuples(result_df), "\n".join(plans)
            )

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_function
    ]
    with patch.object(DataFrameWriter, "__init__", record_write), ThreadPoolExecutor(
        4
    ) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


def assert_matches_sql(name, data_dir, dtypes, rows):
    expected = connect_duckdb(data_dir).sql(load_expected_sql(name))
    assert [column for column, _ in dtypes] == expected.columns
    assert [SQL_TYPES.get(dtype, dtype.upper()) for _, dtype in dtypes] == [
        str(dtype) for dtype in expected.types
    ]
    assert rows
    assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize("name", SUMMARY_QUERIES)
def test_summary_queries_match_sql_on_empty_tables(spark, tmp_path, name):
    data_dir = odd_tables.write_tables(
        tmp_path, dict.fromkeys(odd_tables.TABLE_COLUMNS, [])
    )
    result_df = get_all_queries()[name](spark, data_dir)
    assert_matches_sql(name, data_dir, result_df.dtypes, collect_tuples(result_df))
