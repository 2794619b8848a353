"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldreach.llm.workers import prepare_workers
from fieldreach.llm.workspace import Workspace

_EDGE_BATCH_SIZE = 1_000_000
_EDGE_SCHEMA = "node long, component long"


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node id. The root node itself has no row.

    ``edges`` must have two non-null long columns. Each iteration contracts the edges within each partition into
    stars, then reconnects every edge to the parent of its smaller endpoint. These are the small-star and large-star
    steps of Kiveris et al. ("Connected Components in MapReduce and Beyond", 2014), so path lengths halve on every
    iteration. Edges are partitioned by their larger endpoint to avoid skew on the root of a very large component.
    """
    prepare_workers(edges.sparkSession)
    edges = edges.toDF("node", "component").mapInArrow(_contract_edges, _EDGE_SCHEMA)
    while True:
        stars = workspace.table(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, _EDGE_SCHEMA)
        )
        if _is_star_forest(stars):
            return stars.distinct()
        parents = stars.groupBy("node").min("component").toDF("component", "parent")
        edges_with_parent = stars.join(workspace.table(parents), "component", "left")
        edges = edges_with_parent.select(
            "node", F.coalesce("parent", "component").alias("component")
        )


def union_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each ``left``/``right`` pair in place. ``labels`` maps each index to the smallest in its component."""
    while True:
        left, right = labels[left], labels[right]
        needs_merge = left != right
        if not needs_merge.any():
            return
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node points to exactly one root and no root points to another node."""
    endpoints = edges.select(
        F.explode(F.array("node", "component")).alias("end"), "component"
    )
    return (
        endpoints.groupBy("end")
        .agg((F.min("component") < F.max("component")).alias("torn"))
        .filter("torn")
        .count()
        == 0
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= _EDGE_BATCH_SIZE:
            yield _build_star_edges(pa.Table.from_batches(buffer))
            buffer, num_rows = [], 0
    if num_rows:
        yield _build_star_edges(pa.Table.from_batches(buffer))


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoint_indices = np.unique(
        np.concatenate([edges["node"], edges["component"]]), return_inverse=True
    )
    labels = np.arange(len(nodes))
    union_components(labels, *np.split(endpoint_indices, 2))
    roots = nodes[labels]
    return pa.record_batch({"node": nodes, "component": roots}).filter(nodes != roots)
