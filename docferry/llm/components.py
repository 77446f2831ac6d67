"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from docferry.plans.joins import salted_join
from docferry.plans.scratch import materialize

_STARS_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` must have two bigint columns. Each iteration contracts the edges within each partition
    into stars, repartitions by node, contracts again, and points each edge at its root's root
    (pointer jumping), so the number of iterations is logarithmic in the length of the longest
    chain. Each iteration is materialized to shared storage.
    """
    src, dst = map(col, edges.columns)
    stars = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    while True:
        contracted = stars.mapInArrow(_contract_edges, _STARS_SCHEMA).repartition(
            "node"
        )
        stars = materialize(contracted.mapInArrow(_contract_edges, _STARS_SCHEMA))
        if _has_converged(stars):
            # Deduplicate: several tasks that saw a node as a root may emit the same edge for it.
            return stars.distinct()
        root_parents = stars.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        joined = salted_join(stars, root_parents, ["root"], "left", ["node"])
        stars = joined.select("node", coalesce("above", "root").alias("root"))


def _has_converged(stars: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    assignments = stars.select("node", "root").union(stars.select("root", "root"))
    has_multiple_roots = (F.min("root") < F.max("root")).alias("torn")
    return assignments.groupBy("node").agg(has_multiple_roots).filter("torn").isEmpty()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    parent = np.arange(len(nodes))
    while (roots := parent[endpoints.reshape(2, -1)]).size and (
        roots[0] != roots[1]
    ).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    is_leaf = parent != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[parent[is_leaf]]})
