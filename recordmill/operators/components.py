"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, greatest, least

from recordmill.operators.joins import salted_join
from recordmill.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the two id columns of `edges`, labeling each component by its minimum node id.

    That root node has no row of its own. In each iteration every node takes its smallest neighbor as
    its parent and all edges are relinked to the parents, following Liu and Tarjan, "Simple Concurrent
    Labeling Algorithms for Connected Components" (2019). An iteration never adds edges and roughly
    halves path lengths, and the edges of high-degree nodes are salted across tasks. The algorithm
    converges when every component is a star graph.
    """
    graph = _canonicalize_edges(edges)
    while True:
        needs_relink = (col("parent") != col("end")) & (col("degree") > 1)
        nodes, metrics = materialize_with_metrics(
            _compute_degrees_and_parents(graph), unsettled=count_if(needs_relink)
        )
        if not metrics["unsettled"]:
            return graph
        graph = _canonicalize_edges(_relink_to_parents(graph, nodes))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from the larger id to the smaller, then drop self-loops and duplicates."""
    graph = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("component")
    )
    return materialize(graph.filter("node != component").distinct())


def _compute_degrees_and_parents(graph: DataFrame) -> DataFrame:
    """Return each node's degree and parent: its smallest neighbor, or itself if no neighbor is smaller."""
    endpoints = graph.select(
        explode(array("node", "component")).alias("end"), "component"
    )
    return endpoints.groupBy("end").agg(
        F.min("component").alias("parent"), count("*").alias("degree")
    )


def _relink_to_parents(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """Redirect each node-to-parent edge to the grandparent, and every other edge to the parents of its endpoints."""
    for key, salt_by in (("node", "component"), ("component", "node")):
        graph = salted_join(
            graph, nodes.toDF(key, f"{key}_parent", "degree"), key, "degree", salt_by
        ).drop("degree")
    return graph.selectExpr(
        "if(component = node_parent, node, node_parent) AS node", "component_parent"
    )
