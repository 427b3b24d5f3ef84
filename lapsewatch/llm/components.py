"""Connected components: task-local for small graphs and distributed in Spark for large ones."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.scratch import Scratch


def spanning_forest_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the graph to one (node, root) edge per non-root node, preserving connectivity."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `input_edges` has two node columns. In each iteration, a node takes its smallest neighbour as
    parent, its parent edge is redirected to the grandparent, and its other edges are redirected to
    the parents of both endpoints (Liu and Tarjan, 2019). The edge count never grows, and the
    algorithm converges in a logarithmic number of iterations.
    """
    src, dst = input_edges.columns
    edges = input_edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = scratch.store(edges.filter(F.col("high") != F.col("low")), "edges")
    while True:
        parents = scratch.store(
            edges.groupBy("high").agg(F.min("low").alias("parent")), "parents"
        )
        joined = edges.distinct().join(parents, "high")
        joined = joined.join(parents.toDF("low", "low_parent"), "low", "left")
        is_parent_edge = F.col("low") == F.col("parent")
        new_src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent"))
        endpoints = new_src, F.nvl("low_parent", "low")
        next_edges = joined.select(
            F.greatest(*endpoints).alias("high"),
            F.least(*endpoints).alias("low"),
            (is_parent_edge & F.isnull("low_parent")).alias("settled"),
        )
        next_edges = scratch.store(
            next_edges.filter(F.col("high") != F.col("low")), "edges"
        )
        edges = next_edges.drop("settled")
        if next_edges.filter(~F.col("settled")).isEmpty():
            return edges.toDF("node", "root")
