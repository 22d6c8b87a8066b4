import random
from collections import defaultdict

import pytest

from tastemesh.llm.line_dedup import drop_seen_lines, drop_shared_lines
from tastemesh.llm.sorted_runs import SortedRuns, StoredRuns
from tests.llm.corpus import (
    to_multiset,
    documents,
    lower_ascii,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    list_completed_commits,
    create_df,
    collect_tuples,
    simulate_incomplete_commit,
)

ENTRIES_SCHEMA = "hash_a BIGINT, hash_b BIGINT, _id BIGINT"


def brute_force_line_dedup(rows):
    def normalise(line):
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(
                float("-inf") if doc_id is None else doc_id
            )
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalise(line)) < 20
            or len(doc_ids := doc_ids_by_line[normalise(line)]) < 3
            or doc_id == max(doc_ids)
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        ), "own"


def make_duplicate_line_rows():
    rng = random.Random(0)
    pool = [generate_text(seed, 8) for seed in range(150)] + [
        "",
        "é" * 19,
        "😀" * 20,
        "É" * 20,
        "é" * 20,
        " " + "é" * 20,
    ] * 3
    transforms = [
        str,
        str,
        lambda line: f" {line}\t\r",
        lambda line: line.replace("a", "A"),
    ]
    texts = [
        "\n".join(rng.choice(transforms)(line) for line in rng.choices(pool, k=n % 9))
        for n in range(90)
    ]
    texts = [
        f"{text}\na line that a third of all documents have" if n % 3 == 0 else text
        for n, text in enumerate(texts)
    ]
    two_doc_text = "a line that only two documents have\n" * 3
    return (
        make_document_rows(texts)
        + make_edge_case_rows()
        + [
            (None, texts[6], None, None),
            *[(200, two_doc_text, "en", "web")] * 2,
            (201, two_doc_text, "en", "web"),
        ]
    )


@pytest.mark.parametrize("n_batches, fan_in", [(1, 2), (5, 2)])
def test_matches_brute_force_regardless_of_batching(
    spark, at_any_size, n_batches, fan_in
):
    deduped_df = drop_shared_lines(
        documents(spark, make_duplicate_line_rows()), n_batches=n_batches, fan_in=fan_in
    )
    assert to_multiset(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped", "lines")
    ) == to_multiset(list(brute_force_line_dedup(make_duplicate_line_rows())))


def test_empty_input_returns_no_rows(spark):
    assert drop_shared_lines(documents(spark, [])).collect() == []


def test_runs_are_compacted_by_level_and_joined_without_reshuffling(spark):
    runs = SortedRuns(n_buckets=4, fan_in=2)
    for batch in range(5):
        runs.add(
            create_df(
                spark,
                [(line, 0, 9 - batch) for line in range(batch + 1)],
                ENTRIES_SCHEMA,
            )
        )
    assert {
        level: len(level_runs)
        for level, level_runs in runs.levels.items()
        if level_runs
    } == {2: 1, 0: 1}
    assert sorted(entry for run in runs.runs() for entry in collect_tuples(run)) == [
        (line, 0, 9 - line) for line in range(5)
    ]
    assert spark.catalog.listTables() == []

    unseen_df = runs.unseen(
        create_df(spark, [(3, 0, 1), (4, 0, 1), (4, 1, 1)], ENTRIES_SCHEMA)
    )
    plan = unseen_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2 and plan.count("Exchange") == 1
    assert collect_tuples(unseen_df) == [(4, 1, 1)]


def expected_first_seen_lines(batches):
    """Yield each batch's (doc_id, text) pairs without lines seen in an earlier batch or a higher id in the batch."""
    doc_id_by_line = {}

    def should_keep(line, doc_id):
        key = lower_ascii(line.strip(" \t\n\x0b\x0c\r"))
        return len(key) < 20 or doc_id_by_line.setdefault(key, doc_id) == doc_id

    for batch in batches:
        rows_by_id_desc = sorted(
            batch, key=lambda row: float("inf") if row[0] is None else -row[0]
        )
        yield [
            (
                doc_id,
                text
                and "\n".join(
                    line for line in text.split("\n") if should_keep(line, doc_id)
                ),
            )
            for doc_id, text, *_ in rows_by_id_desc
        ]


def test_stored_runs_persist_across_jobs_and_replay_is_idempotent(spark, tmp_path):
    rows = make_duplicate_line_rows()
    batches = [rows[0::3], [], rows[1::3], rows[2::3], rows[1::3]]
    expected = list(expected_first_seen_lines(batches))
    assert expected[2] == expected[4]
    for batch, expected_rows in zip(batches, expected):
        runs = StoredRuns(spark, str(tmp_path / "seen lines"), fan_in=2)
        assert to_multiset(
            drop_seen_lines(documents(spark, batch), runs).select("doc_id", "text")
        ) == to_multiset(expected_rows)
    assert {
        level: len(level_runs)
        for level, level_runs in runs.levels.items()
        if level_runs
    } == {2: 1, 0: 1}
    assert len(runs.superseded()) == len(list_completed_commits(tmp_path)) - 2


def test_stored_runs_recover_from_interrupted_compaction_and_use_bucketed_scans(
    spark, tmp_path
):
    def add_entries(lines, doc_id, n_buckets):
        entries_df = create_df(
            spark, [(line, 0, doc_id) for line in lines], ENTRIES_SCHEMA
        )
        StoredRuns(spark, str(tmp_path), n_buckets, fan_in=2).add(entries_df)

    add_entries(range(20), 1, n_buckets=4)
    add_entries(range(40), 2, n_buckets=7)
    simulate_incomplete_commit(tmp_path)
    add_entries(range(60), 3, n_buckets=7)
    add_entries(range(80), 4, n_buckets=7)

    runs = StoredRuns(spark, str(tmp_path))
    assert {level: len(level_runs) for level, level_runs in runs.levels.items()} == {
        1: 1,
        0: 1,
    }
    assert sorted(collect_tuples(runs.entries())) == [
        (line, 0, line // 20 + 1) for line in range(80)
    ]
    batch_df = create_df(spark, [(5, 0, 9), (70, 0, 9), (80, 0, 9)], ENTRIES_SCHEMA)
    assert (
        runs.unseen(batch_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
    assert collect_tuples(runs.unseen(batch_df)) == [(80, 0, 9)]
    assert (
        runs.entries_for(batch_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Bucketed: true")
        == 2
    )
    assert sorted(collect_tuples(runs.entries_for(batch_df))) == [(5, 0, 1), (70, 0, 4)]
