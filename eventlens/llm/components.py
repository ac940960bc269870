"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The small-star step extends the paper's: a task replaces each block of its edges with one star per component of that
block. No step adds edges, and the number of steps is logarithmic in the component size. A task holds one block in
memory at a time, and each block emits at most one smaller neighbour per node, which prevents hot keys.
"""

from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventlens.llm.batches import Batches, map_batches
from eventlens.sources.scratch import materialize, release

_BATCHES_PER_BLOCK = 16


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in the edges (`a`, `b`) to its `root`, the smallest node in its component.

    Nodes are bigints. Duplicate edges count once. Self-loops and edges with a null endpoint are ignored.
    """
    directed = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    # A hub may start with any number of smaller neighbours, so partition by both endpoints at first to avoid skew.
    edges = _small_star(directed.repartition("high", "low"))
    while True:
        adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
        nodes = materialize(
            adjacency.groupBy("node").agg(
                F.min("other").alias("least"), F.max("other").alias("greatest")
            )
        )
        if nodes.filter("least < node AND least < greatest").isEmpty():
            release(edges)
            return nodes.filter("least < node").selectExpr("node", "least AS root")
        previous_edges = edges
        edges = _small_star(_large_star(edges, nodes).repartition("high"))
        release(previous_edges, nodes)


def build_spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same components, linking each component's other nodes to its smallest."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    return edges.join(nodes, col("low") == col("node")).selectExpr(
        "high", "least(low, least) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Within each partition, connect every node and its smaller neighbours to the smallest node they reach."""
    return materialize(
        map_batches(
            edges.sortWithinPartitions("high"),
            _contract_edges,
            "high bigint, low bigint",
        )
    )


def _contract_edges(batches: Batches) -> Batches:
    """Contract each block into stars, carrying over its last node's edge as that node may continue in the next."""
    carryover = []
    for block in batched(batches, _BATCHES_PER_BLOCK):
        high, low = (
            column.to_numpy()
            for column in pa.concat_batches([*carryover, *block]).columns
        )
        nodes, roots = build_spanning_stars(high, low)
        stars = pa.record_batch([nodes, roots], schema=block[0].schema)
        carryover = [stars.filter(nodes == high[-1])]
        yield stars.filter(nodes != high[-1])
    yield from carryover
