"""Connected components of graphs with integer node ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewflow.llm.steps import stored


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Rewire edges (``high`` > ``low``) until each non-root node has a single edge, to its component's minimum id.

    In each iteration, a node's *parent* is its smallest neighbour. The edge to the parent is redirected to the
    grandparent, and any other edge to the parents of both its endpoints, which halves long chains. Every iteration is
    materialized in the shared folder. So are the parents, leaving plain joins whose hot keys Spark's skew join can split.
    """
    edges = stored(edges.select("high", "low").distinct())
    while True:
        parents = stored(edges.groupBy("high").agg(F.min("low").alias("parent")))
        with_parents = edges.join(parents, "high").join(
            parents.toDF("low", "low_parent"), "low", "left"
        )
        src = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
            F.col("parent")
        )
        dst = F.coalesce("low_parent", "low")
        moved = (src != F.col("high")) | (dst != F.col("low"))
        rewired = with_parents.select(
            F.greatest(src, dst), F.least(src, dst), moved
        ).toDF("high", "low", "moved")
        deduplicated = stored(
            rewired.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        edges = deduplicated.filter("high > low").drop("moved")
        if deduplicated.filter("moved").count() == 0:
            return edges


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum id in each node's component, computed in memory from the undirected edges ``src``-``dst``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
