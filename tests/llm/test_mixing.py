from collections import Counter

import pytest

from tastemesh.llm import mixing
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import create_df, collect_tuples


def make_skewed_rows():
    sources = ["web"] * 6 + ["books", "news", "Zines", "écrits", None]
    return (
        [
            (n, generate_text(n, 5 + n * 7 % 90), "en", sources[n % 11])
            for n in range(150)
        ]
        + [(150, "a b", "en", "Aa")]
        + make_edge_case_rows()
    )


def compute_redistributed_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            name for name, weight in weights.items() if scale * weight > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | {name: scale * weight for name, weight in weights.items()}
        targets |= {name: 3 * sizes[name] for name in capped_sources}
        weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_sources
        }


def test_block_apportionment_matches_textbook_example(spark):
    targets = [("a", "a", 53.0), ("b", "b", 24.0), ("c", "c", 23.0)]
    quotas_df = mixing.apportion_blocks(
        create_df(spark, targets, "stream STRING, source STRING, target DOUBLE"),
        7,
        1,
        4,
    )
    assert sorted(
        collect_tuples(quotas_df, "shard", "source", "first_block", "n_blocks")
    ) == [
        (0, "a", 0, 2),
        (0, "b", 0, 1),
        (0, "c", 0, 1),
        (1, "a", 2, 1),
        (1, "b", 1, 1),
        (1, "c", 1, 1),
    ]


def test_source_totals_are_within_one_block_of_capped_targets(
    spark, at_any_size, monkeypatch
):
    monkeypatch.setattr(mixing, "MIN_BLOCKS", 1)
    rows = make_skewed_rows()
    sizes = Counter()
    sampled_words = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_redistributed_targets(sizes)
    docs_df = documents(spark, rows)
    mix = mixing.plan_mix(
        docs_df, mixing.cyclic_weights([5, 2, 1]), block_words=16, shard_blocks=100
    )

    result = mix.documents.collect()
    assert to_multiset([(row.doc_id, row.size) for row in result]) == to_multiset(
        [(row[0], len(split_words(row[1]))) for row in rows]
    )
    for row in result:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 16 for source, target in targets.items()
    )

    blocks_per_shard = [
        n
        for _, n in sorted(collect_tuples(mix.quotas.groupBy("shard").sum("n_blocks")))
    ]
    assert set(blocks_per_shard[:-1]) == {100} and sum(blocks_per_shard) == round(
        sizes.total() / 16
    )
    block_size_counts = Counter(
        n
        for *_, n in collect_tuples(
            mix.slices.groupBy("source", "block").sum("n_words")
        )
    )
    assert max(block_size_counts) == 16 and block_size_counts[16] >= sum(
        blocks_per_shard
    ) - len(sizes)

    mixed_df = mixing.apply_mix(docs_df, mix)
    assert mixed_df.columns == docs_df.columns
    copies = Counter(row.doc_id for row in mixed_df.collect())
    assert all(
        abs(copies[row.doc_id] - row.taken / row.size) <= 0.5
        for row in result
        if row.doc_id in range(151)
    )


def test_sampling_depends_on_seed_and_not_partitioning(spark):
    docs_df = documents(spark, make_skewed_rows())
    weights = mixing.named_weights({"web": 3, "news": 1})

    def sample_documents(df, seed):
        return to_multiset(
            mixing.plan_mix(df, weights, share=0.05, seed=seed)
            .documents.filter("taken > 0")
            .select("source", "doc_id", "taken")
        )

    baseline = sample_documents(docs_df, 1)
    assert {source for source, *_ in baseline} == {"web", "news"}
    assert (
        baseline
        == sample_documents(docs_df.repartition(3), 1)
        != sample_documents(docs_df, 2)
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None, None, None), (2, " ", "en", "web")]],
    ids=["empty", "no words"],
)
def test_samples_nothing_from_empty_or_blank_input(spark, rows):
    mix = mixing.plan_mix(documents(spark, rows), mixing.cyclic_weights([1]))
    assert sorted(
        collect_tuples(mix.documents, "doc_id", "size", "target", "taken")
    ) == [(row[0], 0, 0.0, 0) for row in rows]


def test_targets_are_redistributed_with_one_source_per_document(spark, as_if_large):
    rows = [
        (n, "w " * (1 + n**3 // 20000), "en", f"host {n * 7 % 300}") for n in range(300)
    ]
    targets = compute_redistributed_targets(
        {source: len(text.split()) for _, text, _, source in rows}
    )
    mix = mixing.plan_mix(documents(spark, rows), mixing.cyclic_weights([5, 2, 1]))
    assert dict(collect_tuples(mix.documents, "source", "target")) == pytest.approx(
        targets
    )


def test_oversized_mix_is_limited_by_source_caps(spark):
    rows = [
        (1, "a b c", "en", "web"),
        (2, "d e", "en", "news"),
        (3, "f", "en", "unwanted"),
    ]
    mix = mixing.plan_mix(
        documents(spark, rows), mixing.named_weights({"web": 0.1, "news": 0.7}), share=9
    )
    assert sorted(collect_tuples(mix.documents, "doc_id", "target", "taken")) == [
        (1, 9.0, 9),
        (2, 6.0, 6),
        (3, 0.0, 0),
    ]
