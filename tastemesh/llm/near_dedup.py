"""Near-duplicate document detection with bottom-k MinHash sketches.

A sketch holds the k smallest values of one hash function over a document's word shingles.
Documents that share a posting list in the inverted index of those values are candidate pairs. The bottom k
of two sketches' union estimate their Jaccard similarity, and passing pairs are verified on the full sets.

Three optimisations avoid a quadratic number of pairs on long posting lists without losing matches.
Identical sets are deduplicated into one node. Prefix filtering indexes only the rarest values of a
sketch, so a little shared boilerplate does not generate candidates. And each posting list is first
compared against one representative member. If a list still spans several components, its members are
too close to the threshold for sampling to decide. These few are re-indexed on their full sets, which
allows exact filters, and only the cross-component pairs that pass those filters are compared.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    sort_array,
    sqrt,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tastemesh.llm.batches import apply_row_udf
from tastemesh.llm.components import connected_components
from tastemesh.llm.documents import KEY, join_by_key, key_columns, text_bytes, wrap_rows
from tastemesh.operators.joins import join_in_tiles, skew_aware_join
from tastemesh.operators.ordering import top_k_per_group
from tastemesh.storage.scratch import (
    materialise,
    materialise_with_cleanup,
    materialise_with_metrics,
    release,
)

_SKETCH_SCHEMA = "n_shingles BIGINT, set_hash BINARY, sketch ARRAY<BIGINT>"
_UNBOUNDED_SKETCH_SIZE = 2**31 - 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SimilarityConfig(NamedTuple):
    """Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    The sketch filters allow ``deviations`` standard deviations of sampling error. With the defaults,
    the false negative rate is below one in 10^7 for pairs exactly at the threshold, far lower
    above it, and zero for pairs whose union fits into a sketch.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    deviations: float = 6.0

    def fewest_common(self, size_a: Column, size_b: Column) -> Column:
        """Return the minimum overlap required in the union sketch for two sets of these sizes to match."""
        threshold = self.percent / 100
        union_size = (size_a + size_b) / (1 + threshold)
        sample_size = least(union_size, lit(self.sketch_size))
        variance = (
            sample_size * threshold * (1 - threshold) * (1 - sample_size / union_size)
        )
        return threshold * sample_size - self.deviations * sqrt(variance) - 1e-9


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` per input row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts
    as one shingle. A null text or one without words matches nothing. Duplicate rows get the same
    result. A row with a null id is kept only if every id in its component is null. The result
    also includes the ``documents.KEY`` columns.
    """
    return materialise_with_cleanup(
        docs.sparkSession, partial(_assign_groups, docs, similarity)
    )


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch = _sketch_column(text_bytes(), similarity)
    sketched = materialise(
        docs.select("doc_id", *key_columns(), sketch).select(
            "doc_id", *KEY, "sketched.*"
        )
    )
    shingle_sets = top_k_per_group(
        sketched.filter(col("n_shingles") > 0),
        ["set_hash"],
        [asc_nulls_last("doc_id"), *KEY],
        1,
    )
    shingle_sets = materialise(
        shingle_sets.withColumn("node", monotonically_increasing_id())
    )

    labels = _cluster_shingle_sets(docs, shingle_sets, similarity)
    members = _with_labels(shingle_sets.select("set_hash", "node", "doc_id"), labels)
    components = members.groupBy("label").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("n_sets")
    )
    components = materialise(components.filter(col("n_sets") > 1))
    members = skew_aware_join(
        members, components, ["label"], ["node"], "left", n_facts="n_sets"
    )
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    rows = skew_aware_join(
        sketched.drop("sketch"),
        members.select("set_hash", component_id),
        ["set_hash"],
        KEY,
        "left",
    )
    is_kept = component_id.eqNullSafe(col("doc_id")).alias("kept")
    return rows.select("doc_id", "n_shingles", component_id, is_kept, *KEY)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``find_near_duplicate_groups`` keeps, once each and with their original columns."""
    groups = find_near_duplicate_groups(docs, similarity)
    key_stats = groups.groupBy(*KEY).agg(
        F.max("kept").alias("kept"), count("*").alias("n_rows")
    )
    duplicate_keys = key_stats.filter(~col("kept") | (col("n_rows") > 1))
    duplicate_keys, metrics = materialise_with_metrics(
        duplicate_keys, n_repeated=count_if("kept")
    )
    release(groups)
    rows = wrap_rows(docs, *key_columns())
    deduplicated = join_by_key(rows, duplicate_keys.select(*KEY), "left_anti")
    if metrics["n_repeated"]:
        duplicate_rows = join_by_key(
            rows, materialise(duplicate_keys.filter("kept").select(*KEY)), "left_semi"
        )
        canonical_row = min_by("row", xxhash64(to_json(col("row").dropFields("text"))))
        deduplicated = deduplicated.unionByName(
            materialise(duplicate_rows.groupBy(*KEY).agg(canonical_row.alias("row")))
        )
    return deduplicated.select("row.*")


def sketch_text(
    text: bytes, similarity: SimilarityConfig
) -> tuple[int, bytes, np.ndarray]:
    """Return the size of a text's shingle set, a 128-bit hash of the whole set, and its bottom-k sketch."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    width = max(1, min(similarity.shingle_words, len(word_hashes)))
    hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        hashes = (
            hashes ^ word_hashes[offset : offset + len(hashes)]
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    hashes = np.sort(hashes.view(np.int64))
    hashes = np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))
    return len(hashes), xxh3_128_digest(hashes), hashes[: similarity.sketch_size].copy()


def are_linked(text_a: bytes, text_b: bytes, similarity: SimilarityConfig) -> bool:
    """Check the Jaccard threshold exactly, comparing the shingles themselves rather than their hashes."""
    a, b = (
        _build_shingles(text, similarity.shingle_words) for text in (text_a, text_b)
    )
    overlap = len(a & b)
    return 100 * overlap >= similarity.percent * (len(a) + len(b) - overlap)


def _build_shingles(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
    )


def _sketch_column(text: Column | str, similarity: SimilarityConfig) -> Column:
    return apply_row_udf(
        partial(sketch_text, similarity=similarity), _SKETCH_SCHEMA, text
    ).alias("sketched")


def _cluster_shingle_sets(
    docs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a connected component ``label`` for each ``node`` that has at least one match."""
    postings = _build_inverted_index(shingle_sets, similarity)
    indexed_sets = shingle_sets.join(
        postings.select("node").distinct(), "node", "left_semi"
    )
    texts = docs.select(*key_columns(), text_bytes().alias("text"))
    indexed_sets = materialise(
        join_by_key(
            texts, indexed_sets.select(*KEY, "node", "n_shingles", "sketch")
        ).dropDuplicates(KEY)
    )

    candidates = _filter_by_estimated_jaccard(
        _pair_with_representative(postings, similarity), indexed_sets, similarity
    )
    labels = connected_components(_confirmed(candidates, indexed_sets, similarity))

    # Skip posting lists with two members, since their only pair has already been checked.
    unresolved = (
        _filter_multi_component_postings(postings, labels)
        .filter(col("n_members") > 2)
        .select("node")
        .distinct()
    )
    exact_config = similarity._replace(sketch_size=_UNBOUNDED_SKETCH_SIZE)
    full_sets = indexed_sets.join(unresolved, "node", "left_semi").select(
        "node", _sketch_column("text", exact_config)
    )
    full_sets, metrics = materialise_with_metrics(
        full_sets.select("node", "sketched.*"), n_sets=count("*")
    )
    if metrics["n_sets"]:
        pairs = _generate_cross_component_pairs(
            _filter_multi_component_postings(
                _build_inverted_index(full_sets, exact_config), labels
            ),
            exact_config,
        )
        labels = connected_components(
            _confirmed(pairs, indexed_sets, similarity).union(labels)
        )
    return labels


def _build_inverted_index(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return prefix-filtered postings (``value``, ``node``, ``n_shingles``, ``rest``) that cover every matching pair.

    All sketches order their values from rare to frequent, and ``rest`` is the length of the suffix starting
    at this value. At the first value that two matching sets share, their entire overlap lies in that suffix.
    """
    postings = shingle_sets.select(
        explode("sketch").alias("value"), "node", "n_shingles"
    )
    frequencies = materialise(
        postings.groupBy("value").count().filter(col("count") > 1)
    )
    shared_postings = skew_aware_join(
        postings, frequencies, ["value"], ["node"], n_facts="count"
    )
    suffix_length = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), desc("value"))
    )
    size = col("n_shingles")
    threshold = similarity.percent / 100
    min_overlap = least(
        similarity.fewest_common(size, size * threshold),
        similarity.fewest_common(size, size / threshold),
    )
    prefixes = materialise(
        shared_postings.select(*postings.columns, suffix_length.alias("rest")).filter(
            col("rest") >= min_overlap
        )
    )
    release(frequencies)
    return prefixes


def _pair_with_representative(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each posting list's members with the one that has the fewest rarer values, which is likely the original."""
    n_rarer = least("n_shingles", lit(similarity.sketch_size)) - col("rest")
    representative = min_by(_posting_struct(), struct(n_rarer, "n_shingles", "node"))
    representatives = postings.groupBy("value").agg(
        representative.alias("a"), count("*").alias("n_members")
    )
    representatives = materialise(representatives.filter(col("n_members") > 1))
    pairs = skew_aware_join(
        postings, representatives, ["value"], ["node"], n_facts="n_members"
    ).withColumn("b", _posting_struct())
    return _filter_by_size_and_position(
        pairs.filter(col("a.node") != col("b.node")), similarity
    )


def _filter_multi_component_postings(
    postings: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the postings of lists that span several components, with their ``label`` and per-list statistics."""
    labelled = materialise(_with_labels(postings, labels))
    component_stats = labelled.groupBy("value", "label").agg(
        count("*").alias("size"), F.min("n_shingles").alias("shortest")
    )
    list_stats = component_stats.groupBy("value").agg(
        F.max(struct("size", "label"))["label"].alias("main_label"),
        count("*").alias("n_components"),
        F.sum("size").alias("n_members"),
        F.min("shortest").alias("shortest"),
    )
    multi_component_lists = materialise(list_stats.filter(col("n_components") > 1))
    return skew_aware_join(
        labelled, multi_component_lists, ["value"], ["node"], n_facts="n_members"
    )


def _generate_cross_component_pairs(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return pairs that could merge two components. Pairs within a list's largest component are never enumerated."""
    in_main_component = col("label") == col("main_label")
    is_probe = ~in_main_component & (
        col("rest") >= similarity.fewest_common(col("n_shingles"), col("shortest"))
    )
    postings = postings.select(
        "value",
        _posting_struct().alias("b"),
        "label",
        in_main_component.alias("inside"),
        is_probe.alias("hopeful"),
    )
    postings = materialise(postings)
    probes = postings.filter("hopeful").select(
        "value", col("b").alias("a"), col("label").alias("own_label")
    )
    pairs = join_in_tiles(probes, postings.drop("hopeful"), ["value"], ["a"], ["b"])
    return _filter_by_size_and_position(
        pairs.filter(col("inside") | (col("own_label") < col("label"))), similarity
    )


def _posting_struct() -> Column:
    return struct("rest", "node", "n_shingles")


def _with_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def _filter_by_size_and_position(
    pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct node pairs (``a``, ``b``) that pass the set size filter and the positional filter."""
    sizes = col("a.n_shingles"), col("b.n_shingles")
    size_filter = 100 * least(*sizes) >= similarity.percent * greatest(*sizes)
    position_filter = least("a.rest", "b.rest") >= similarity.fewest_common(*sizes)
    node_columns = (col(f"{side}.node").alias(side) for side in "ab")
    return materialise(
        pairs.filter(size_filter & position_filter).select(*node_columns).distinct()
    )


def _filter_by_estimated_jaccard(
    pairs: DataFrame, listed: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs whose union sketch has enough overlap to justify fetching their texts."""
    union_sketch = F.slice(
        sort_array(array_union("sketch_a", "sketch_b")), 1, similarity.sketch_size
    )
    overlap = F.size(
        array_intersect(union_sketch, array_intersect("sketch_a", "sketch_b"))
    )
    min_overlap = similarity.fewest_common(col("n_shingles_a"), col("n_shingles_b"))
    return materialise(
        _join_pair_attributes(pairs, listed, "n_shingles", "sketch")
        .filter(overlap >= min_overlap)
        .select("a", "b")
    )


def _confirmed(
    pairs: DataFrame, listed: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    is_match = apply_row_udf(
        partial(are_linked, similarity=similarity), "BOOLEAN", "text_a", "text_b"
    )
    return (
        _join_pair_attributes(pairs, listed, "text")
        .select("a", "b", is_match.alias("linked"))
        .filter("linked")
        .drop("linked")
    )


def _join_pair_attributes(
    pairs: DataFrame, nodes: DataFrame, *columns: str
) -> DataFrame:
    """Add the given columns of both nodes. Join key ``a`` can be skewed, as it may pair with a whole posting list."""
    nodes_a, nodes_b = (
        nodes.select("node", *columns).toDF(
            side, *(f"{name}_{side}" for name in columns)
        )
        for side in "ab"
    )
    return skew_aware_join(pairs, nodes_a, ["a"], ["b"]).join(nodes_b, "b")
