import random
from itertools import combinations
from math import comb

import pytest
from pyspark.sql.functions import lit

from tastemesh import settings
from tastemesh.llm import near_dedup
from tastemesh.llm.components import connected_components
from tastemesh.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    to_multiset,
    documents,
    lower_ascii,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import create_df, collect_tuples


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def brute_force_near_dedup(rows, width):
    shingle_sets = []
    for _, text, *_ in rows:
        words = split_words(lower_ascii(text))
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            merged = groups[a] | groups[b]
            groups = [
                merged if i in merged else group for i, group in enumerate(groups)
            ]
    for (doc_id, *_), shingles, group in zip(rows, shingle_sets, groups):
        component_id = min(
            (rows[i][0] for i in group if rows[i][0] is not None), default=None
        )
        yield doc_id, len(shingles), component_id, doc_id == component_id


def make_near_duplicate_rows():
    texts = ["a b", "A\tB", "a b c", "É", "é", "", "x " * 9, "x " * 30]
    for base_seed, n_words in enumerate([30, 60, 150, 700]):
        texts += [
            apply_random_edits(
                generate_text(base_seed, n_words), seed, seed * n_words // 300
            )
            for seed in range(12)
        ]
    chain_words = generate_text("chain", 400).split()
    texts += [
        " ".join(chain_words[start : start + 93])
        for start in random.Random(0).sample(range(0, 300, 10), 30)
    ]
    texts += [
        f"{generate_text('passage', 100)} {generate_text(seed, seed)}"
        for seed in range(8, 40)
    ]
    return (
        make_document_rows(texts)
        + make_edge_case_rows()
        + [(None, texts[30], None, None)]
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(4), SimilarityConfig(5, sketch_size=32)],
    ids=["four words", "small sketch"],
)
def test_components_match_brute_force(spark, similarity):
    groups_df = find_near_duplicate_groups(
        documents(spark, make_near_duplicate_rows()), similarity
    )
    expected = list(
        brute_force_near_dedup(make_near_duplicate_rows(), similarity.shingle_words)
    )
    assert to_multiset(
        groups_df.select("doc_id", "n_shingles", "component_id", "kept")
    ) == to_multiset(expected)


def test_keeps_one_document_per_group_with_salting_and_tiling(spark, as_if_large):
    docs_df = documents(spark, make_near_duplicate_rows())
    with settings.configured(spark, {settings.ROWS_PER_TASK_KEY: 30}):
        deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = {
        row
        for row, (*_, is_kept) in zip(
            make_near_duplicate_rows(),
            brute_force_near_dedup(make_near_duplicate_rows(), 5),
        )
        if is_kept
    }
    assert to_multiset(
        deduped_df.select("doc_id", "text", "lang", "source")
    ) == to_multiset(list(expected))


def test_large_groups_and_boilerplate_require_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_confirmed = near_dedup._confirmed
    monkeypatch.setattr(
        near_dedup,
        "_confirmed",
        lambda pairs_df, *args: pair_counts.append(pairs_df.count())
        or original_confirmed(pairs_df, *args),
    )
    texts = [
        apply_random_edits(generate_text("original", 200), seed, 1)
        for seed in range(500)
    ]
    texts += [
        f"{generate_text('footer', 100)} {generate_text(seed, 100)}"
        for seed in range(500)
    ]
    groups_df = find_near_duplicate_groups(documents(spark, make_document_rows(texts)))
    assert sorted(collect_tuples(groups_df, "doc_id", "component_id")) == [
        (n, n if n >= 500 else 0) for n in range(1000)
    ]
    assert sum(pair_counts) < 2000


@pytest.mark.parametrize("union", [100, 130, 200, 500, 5000])
def test_sketch_filter_false_negative_rate_is_negligible_at_threshold(spark, union):
    intersection = union * 4 // 5
    sample_size = min(union, 128)
    set_size = lit(union * 9 // 10)
    min_overlap = (
        spark.range(1)
        .select(SimilarityConfig().fewest_common(set_size, set_size))
        .first()[0]
    )
    n_rejected = sum(
        comb(intersection, n) * comb(union - intersection, sample_size - n)
        for n in range(sample_size)
        if n < min_overlap
    )
    assert n_rejected / comb(union, sample_size) < 1e-7


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "texts, staying",
    [([], []), (["a b", None, "A b", "c"], [0, 1, 3])],
    ids=["empty", "a copy"],
)
def test_dropping_few_duplicates_does_not_shuffle_texts(spark, texts, staying):
    deduped_df = drop_near_duplicates(documents(spark, make_document_rows(texts)))
    assert (
        "hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == staying


def test_connected_components_merges_path_and_star_graphs_across_tasks(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, 1001 + n) for n in range(150)]
        + [(2000, 2001)]
    )
    random.Random(0).shuffle(edges)
    with settings.configured(spark, {settings.ROWS_PER_TASK_KEY: 40}):
        labels = dict(
            collect_tuples(
                connected_components(create_df(spark, edges, "a BIGINT, b BIGINT"))
            )
        )
    assert len(labels) == 304 and len(set(labels.values())) == 3
    assert all(node // 1000 == label // 1000 for node, label in labels.items())
