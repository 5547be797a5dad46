"""Connected components by repeated graph contraction.

Each task contracts its local edges into stars, each labelled with its minimum node id. Stars that share a node are then
connected, giving a smaller graph whose nodes are stars. Path lengths halve every round, and no step needs to collect a
whole component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.llm.joins import salted_repartition, lookup_join
from cratewise.runtime import materialize

STAR_SCHEMA = "node long, star long"
EDGES_PER_BATCH = 1 << 20


def contract_to_stars(
    nodes: np.ndarray, edges: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    """Map each non-isolated ``node`` to its minimum reachable node. Edges are indices into the sorted ``nodes``."""
    roots = np.arange(len(nodes))
    for left, right in edges:
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(roots[roots], roots):
                roots = roots[roots]
    is_connected = np.bincount(roots)[roots] > 1
    return pa.record_batch(
        {"node": nodes[is_connected], "star": nodes[roots[is_connected]]}
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def contract_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(buffer)
        nodes, node_indices = np.unique(
            np.concatenate([column.to_numpy() for column in edges.columns]),
            return_inverse=True,
        )
        return contract_to_stars(nodes, [node_indices.reshape(2, -1)])

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_BATCH:
            yield contract_buffer(buffer)
            buffer = []
    if buffer:
        yield contract_buffer(buffer)


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node id in its ``component``, given the output of ``contract_to_stars``."""
    # A node belongs to one star per task that processed it, regardless of its degree.
    nodes = materialize(
        memberships.groupBy("node").agg(F.collect_set("star").alias("stars"))
    )
    min_star = F.array_min("stars")
    shared_nodes = nodes.filter(F.size("stars") > 1)
    if shared_nodes.isEmpty():
        return nodes.select("node", min_star.alias("component"))

    edges = shared_nodes.select(
        min_star.alias("left"),
        F.explode(F.array_remove("stars", min_star)).alias("right"),
    )
    symmetric_edges = edges.union(edges.select("right", "left"))
    star_components = connected_components(
        salted_repartition(symmetric_edges, ["left"]).mapInArrow(
            _contract_partition, STAR_SCHEMA
        )
    )
    labelled_nodes = lookup_join(
        nodes.select("node", min_star.alias("star")),
        star_components.toDF("star", "component"),
        ["star"],
        "left",
    )
    return labelled_nodes.select(
        "node", F.coalesce("component", "star").alias("component")
    )
