"""Distributed connected components using local contraction and pointer jumping."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.operators.execution import materialize
from signalmill.operators.joins import hot_key_join

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 1 << 19


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, given edges from ``node`` to a smaller ``root``.

    Each iteration contracts partitions of about ``links_per_task`` edges into star graphs, then repoints every
    edge to its root's root. Edges are partitioned by their larger endpoint, which spreads the hub of a large
    component across many tasks. The number of iterations is logarithmic in the length of the longest path.
    """
    edges = materialize(edges)
    while True:
        num_partitions = max(1, math.ceil(edges.count() / links_per_task))
        stars = materialize(
            edges.select("node", "root")
            .repartition(num_partitions, "node")
            .mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
        parents = materialize(
            stars.groupBy("node").agg(F.min("root")).toDF("root", "above")
        )
        joined = hot_key_join(stars, parents, ["root"])
        edges = materialize(
            joined.select("node", F.coalesce("above", "root").alias("root"), "above")
        )
        if (
            stars.count() == parents.count()
            and edges.filter(F.isnotnull("above")).isEmpty()
        ):
            return stars


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract a 2 x N edge array so each non-root node has one edge to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return np.stack([nodes[non_roots], nodes[parent[non_roots]]])


def edges_to_batch(edges: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"node": edges[0], "root": edges[1]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if edge_arrays:
        yield edges_to_batch(contract_to_stars(np.hstack(edge_arrays)))
