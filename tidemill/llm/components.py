"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

Both steps use an aggregation and a join instead of adjacency lists, so a high-degree node is spread across tasks.
After each iteration, every task also contracts the edges in its own partition, which eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tidemill.operators.relational import lookup_join
from tidemill.storage import materialize

EDGE_SCHEMA = "node long, root long"
_MAX_IN_MEMORY_EDGES = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row of their own.

    ``edges`` must have two non-null long columns.
    """
    edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    edges = materialize(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(_large_star(edges)).mapInArrow(_contract_batches, EDGE_SCHEMA)
        )
    return edges


def contract_edges(edge_chunks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce a stream of 2 x n edge arrays to about one edge per node, preserving connectivity."""
    buffer = [np.zeros((2, 0), np.int64)]
    num_edges = 0
    for chunk in edge_chunks:
        buffer.append(chunk)
        num_edges += chunk.shape[1]
        if num_edges > _MAX_IN_MEMORY_EDGES:
            buffer = [_contract_to_stars(np.hstack(buffer))]
            num_edges = buffer[0].shape[1]
            if num_edges > _MAX_IN_MEMORY_EDGES // 2:
                yield pa.record_batch(list(buffer[0]), ["node", "root"])
                buffer, num_edges = [buffer[0][:, :0]], 0
    yield pa.record_batch(list(_contract_to_stars(np.hstack(buffer))), ["node", "root"])


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )


def _contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each node to the smallest node in its component, omitting self-loops."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return np.stack([nodes[non_roots], nodes[roots[non_roots]]])


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    edges = lookup_join(edges, _get_min_neighbours(edges, "root"), ["root"], "left")
    return edges.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges = lookup_join(edges, _get_min_neighbours(edges, "node"), ["node"])
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return edges.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    nodes = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    return (
        nodes.groupBy("end")
        .agg(((F.max("has_root") > 0) & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
