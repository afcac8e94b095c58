"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.joins import lookup_join_materialized
from crashlens.runtime import materialize

STAR_SCHEMA = "node long, root long"

# About 16 MB of edges, which each task reduces in memory.
EDGES_PER_TASK = 2**20


def compute_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Map each non-root ``node`` in an edge list to its component's smallest node, ``root``."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while not np.array_equal(*(endpoint_roots := roots[endpoints])):
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node, ``root``. Root nodes are omitted.

    ``edges`` must be materialized and have two long columns. Each iteration reduces every
    partition to star graphs, repartitions by node, reduces again, and replaces each root with its
    own root. Each task shuffles at most one edge per node, so high-degree nodes do not cause skew.
    The partition count scales with the edge count, as larger partitions need fewer iterations.
    """
    n_partitions = max(math.ceil(edges.count() / EDGES_PER_TASK), 1)
    while True:
        local_stars = edges.coalesce(n_partitions).mapInArrow(
            _reduce_to_stars, STAR_SCHEMA
        )
        local_stars = local_stars.repartition(n_partitions, "node")
        forest = materialize(local_stars.mapInArrow(_reduce_to_stars, STAR_SCHEMA))
        if _has_converged(forest):
            return forest
        parents = materialize(forest.groupBy("node").agg(F.min("root").alias("root")))
        edges = with_component_root(forest, parents, "root", "root").select(
            "node", "root"
        )


def with_component_root(
    rows: DataFrame, components: DataFrame, node: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the root of column ``node``. ``components`` must be materialized."""
    roots = components.select(F.col("node").alias(node), F.col("root").alias("_root"))
    joined = lookup_join_materialized(rows, roots, [node])
    return joined.withColumn(output_col, F.coalesce("_root", node)).drop("_root")


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        src, dst = pa.Table.from_batches(batches).columns
        yield from compute_star_edges(src.to_numpy(), dst.to_numpy()).to_batches()


def _has_converged(forest: DataFrame) -> bool:
    """Check whether every non-root node appears in exactly one edge."""
    endpoints = forest.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("has_root") == 1) & (F.col("n") > 1)).count() == 0
