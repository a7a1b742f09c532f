"""Distributed connected components for graphs that need not fit on one machine."""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_batches
from tidemark.llm.staging import Staging, shuffle_join

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, staging: Staging, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row of their own.

    ``edges`` has the columns ``node`` and ``root``; either may be the larger. The large-star and small-star steps of
    Kiveris et al. (2014) converge in a number of iterations that is polylogarithmic in the node count. Before each
    iteration, every task contracts its edges to stars, like a map-side combiner.
    """
    while True:
        edges = staging.table(edges)
        num_partitions = max(1, ceil(edges.count() / links_per_task))
        edges = staging.table(
            map_batches(
                edges.coalesce(num_partitions),
                partial(_contract_partition_edges, limit=links_per_task),
                EDGE_SCHEMA,
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(staging.table(_large_star(edges, staging)), staging)


def compute_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal equivalent edge set, linking each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _contract_partition_edges(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    def contract_to_stars(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffer)
        return pa.record_batch(
            list(
                compute_star_edges(table["node"].to_numpy(), table["root"].to_numpy())
            ),
            ["node", "root"],
        )

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield contract_to_stars(buffer)
            buffer = []
    if buffer:
        yield contract_to_stars(buffer)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.select(F.col("root").alias("node"), F.col("node").alias("root"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("root").alias("least"), F.count("*").alias("degree"))
    )
    return node_stats.filter("least < node AND degree > 1").isEmpty()


def _large_star(edges: DataFrame, staging: Staging) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = staging.table(
        edges.groupBy(F.col("node").alias("via")).agg(F.min("root").alias("least"))
    )
    joined = shuffle_join(edges, min_neighbours, F.col("root") == F.col("via"), "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, staging: Staging) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = staging.table(
        edges.groupBy("node").agg(F.min("root").alias("least"))
    )
    rewired_edges = (
        shuffle_join(edges, min_neighbours, "node")
        .filter("root != least")
        .select(F.col("root").alias("node"), "least")
    )
    return (
        rewired_edges.unionByName(min_neighbours)
        .withColumnRenamed("least", "root")
        .distinct()
    )
