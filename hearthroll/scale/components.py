"""Distributed connected components for arbitrary graphs.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), which converges in few iterations even on long chains. Before each iteration, edges are contracted
within each partition, which resolves most small components early. Each iteration is materialized to truncate lineage.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hearthroll.functions.sql import aggregate_by
from hearthroll.scale.joins import lookup_join
from hearthroll.scale.scratch import materialize

EDGES_PER_CHUNK = 2_000_000


def label_components(
    nodes: DataFrame, raw_edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each distinct ``node`` with its component's ``root`` (the smallest node) and ``size``.

    ``raw_edges`` holds undirected edges in columns ``a`` and ``b`` and may contain duplicates.
    """
    edges = materialize(
        _contract_locally(_canonicalize_edges(raw_edges, "a", "b"), edges_per_chunk),
        "edges",
    )
    while not _is_forest_of_stars(edges):
        # Local contraction is more effective on larger partitions, so coalesce to about one chunk each.
        num_partitions = 1 + edges.count() // edges_per_chunk
        next_edges = _small_star(materialize(_large_star(edges), "edges")).coalesce(
            num_partitions
        )
        edges = materialize(_contract_locally(next_edges, edges_per_chunk), "edges")

    labeled_nodes = nodes.join(edges, "node", "left").selectExpr(
        "node", "coalesce(parent, node) AS root"
    )
    edge_roots = edges.selectExpr("parent AS root")
    with_counts = lookup_join(
        labeled_nodes,
        aggregate_by(edge_roots, ["root"], others="count(*)"),
        ["root"],
        ["node"],
        key_source=edge_roots,
    )
    return with_counts.selectExpr("node", "root", "coalesce(others, 0) + 1 AS size")


def _canonicalize_edges(edges: DataFrame, src_expr: str, dst_expr: str) -> DataFrame:
    """Orient each edge from ``node`` to a smaller ``parent``, dropping self-loops and duplicates."""
    directed = edges.selectExpr(
        f"greatest({src_expr}, {dst_expr}) AS node",
        f"least({src_expr}, {dst_expr}) AS parent",
    )
    return directed.filter("node != parent").distinct()


def _min_parents(edges: DataFrame) -> DataFrame:
    return aggregate_by(edges, ["node"], lowest="min(parent)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    joined = lookup_join(
        edges,
        _min_parents(edges).withColumnRenamed("node", "parent"),
        ["parent"],
        ["node"],
    )
    return _canonicalize_edges(joined, "node", "coalesce(lowest, parent)")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and connect its other parents to that minimum."""
    joined = lookup_join(edges, _min_parents(edges), ["node"], ["parent"])
    return _canonicalize_edges(joined, "IF(parent = lowest, node, parent)", "lowest")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    return (
        aggregate_by(
            endpoints, ["node"], unsettled="bool_or(is_child) AND count(*) > 1"
        )
        .filter("unsettled")
        .isEmpty()
    )


def _contract_locally(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Replace each chunk of about ``chunk_size`` edges in a partition with star graphs that preserve connectivity."""

    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        nodes = pc.unique(
            pa.chunked_array(chunk["node"].chunks + chunk["parent"].chunks)
        ).sort()
        src, dst = (
            pc.index_in(chunk[column], nodes).to_numpy()
            for column in ("node", "parent")
        )
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        children = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch(
            {"node": nodes.take(children), "parent": nodes.take(root[children])}
        )

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                buffer.append(batch.slice(start, chunk_size))
                buffered_rows += len(buffer[-1])
                if buffered_rows >= chunk_size:
                    yield contract_chunk(pa.Table.from_batches(buffer))
                    buffer, buffered_rows = [], 0
        if buffer:
            yield contract_chunk(pa.Table.from_batches(buffer))

    return edges.mapInArrow(contract_partition, edges.schema)
