"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The number of iterations grows
with the logarithm of a component's size, not with its diameter. A node's neighbours are aggregated
to their minimum rather than collected, and joins are salted to handle skew from high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, greatest, least

from tillhouse.operators.joins import salted_join
from tillhouse.sources.scratch import checkpoint


def connected_components(
    input_edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Label each connected `node` with the minimum node id in its `component`. `input_edges` should be materialised."""
    edges = input_edges.select(
        greatest(src_column, dst_column).alias("high"),
        least(src_column, dst_column).alias("low"),
    ).filter("high != low")
    while True:
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
        if _has_converged(edges):
            return edges.union(edges.select("low", "low").distinct()).toDF(
                "node", "component"
            )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return salted_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    with_min_neighbour = salted_join(edges, _min_neighbours(edges), ["high"])
    return with_min_neighbour.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    nodes = endpoints.groupBy("node").agg(
        bool_or("has_lower").alias("has_lower"), count("*").alias("neighbours")
    )
    return nodes.filter("has_lower AND neighbours > 1").isEmpty()
