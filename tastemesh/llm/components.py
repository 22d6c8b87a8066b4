"""Connected components for graphs that may have high-degree nodes and long paths."""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from tastemesh import settings
from tastemesh.llm.batches import map_batches
from tastemesh.operators.joins import skew_aware_join
from tastemesh.storage.scratch import materialise, materialise_with_metrics, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges (``a``, ``b``) with a ``label``, the representative node of its component.

    In each iteration, tasks contract bounded chunks of edges regardless of partitioning, and every
    node merges into its lowest-ranked local root under a new pseudo-random ranking. This removes at
    least a constant fraction of the nodes, and high-degree nodes only go through partial aggregation.
    """
    limit = settings.get_rows_per_task(edges.sparkSession)
    labels = None
    stale_dfs = []
    for iteration in count():
        edges, metrics = materialise_with_metrics(
            edges.select("a", "b"), n_links=F.count("*")
        )
        release(*stale_dfs)
        ranks = (
            xxhash64(lit(iteration), endpoint).alias(f"rank_{endpoint}")
            for endpoint in "ab"
        )
        ranked = edges.coalesce(metrics["n_links"] // limit + 1).select(
            "a", "b", *ranks
        )
        roots = map_batches(
            ranked,
            partial(_contract_in_chunks, limit=limit),
            "node BIGINT, label BIGINT, rank BIGINT",
        )
        merges = materialise(
            roots.groupBy("node").agg(min_by("label", "rank").alias("label"))
        )
        if labels is None:
            stale_dfs, labels = [edges], merges
        else:
            stale_dfs = [edges, labels, merges]
            labels = materialise(_relabel(labels, "label", merges))
        if metrics["n_links"] < limit:
            release(*stale_dfs)
            return labels
        edges = _relabel(_relabel(edges, "a", merges), "b", merges).filter(
            col("a") != col("b")
        )
        edges = edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()


def _relabel(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = skew_aware_join(
        df, merges.toDF(column, "merged"), [column], df.columns, "left"
    )
    return joined.withColumn(column, coalesce("merged", column)).select(*df.columns)


def _contract_in_chunks(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[tuple]:
    chunk, n_edges = [], 0
    for batch in batches:
        chunk.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_edges += batch.num_rows
        if n_edges >= limit:
            yield _contract_edges(np.hstack(chunk))
            chunk, n_edges = [], 0
    if chunk:
        yield _contract_edges(np.hstack(chunk))


def _contract_edges(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node, its root (the lowest-ranked node reachable through these edges) and the root's rank."""
    ranks, first_idx, endpoints = np.unique(
        edges[2:].ravel(), return_index=True, return_inverse=True
    )
    nodes = edges[:2].ravel()[first_idx]
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(ranks))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(0), endpoints.min(0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    return nodes, nodes[root], ranks[root]
