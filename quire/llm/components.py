"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.common import stored


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has two columns of one sortable type, the ends of undirected
    edges; edges with a null end and loops are ignored. Returns ``node, root``.

    Each round points every node at its smallest neighbour and replaces the ends
    of each edge by what they point at, so the graph shrinks until no edge is
    left. The smallest neighbour is an aggregate with partial sums in each task,
    and both joins have stored inputs, so a node with a huge share of the edges
    is split among tasks. Where nodes are in no order along paths, as hashes are, the
    rounds grow slower than the logarithm of the graph; a path in rising order loses one node a round.
    """
    a, b = edges.columns
    graph = edges.select(F.col(a).alias("a"), F.col(b).alias("b"))
    graph = stored(graph.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), f"{name}-edges")
    levels: list[DataFrame] = []
    while not graph.isEmpty():
        ends = graph.union(graph.select("b", "a"))
        to = stored(ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                    .selectExpr("node", "least(node, low) AS next"), f"{name}-next")
        levels.append(to)
        graph = (graph.join(to.toDF("a", "to_a"), "a").join(to.toDF("b", "to_b"), "b")
                 .where("to_a <> to_b").selectExpr("greatest(to_a, to_b) a", "least(to_a, to_b) b").distinct())
        graph = stored(graph, f"{name}-edges")
    if not levels:
        return graph.toDF("node", "root")
    found = levels[0].toDF("node", "root")
    for to in levels[1:]:
        found = (found.join(to.toDF("root", "next"), "root", "left")
                 .select("node", F.coalesce("next", "root").alias("root")))
    return found
