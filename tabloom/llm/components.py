"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from tabloom.llm.corpus import store, materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in an edge list (``node``, ``other``) with ``component``, the smallest node in its component.

    Every step is either a min with partial aggregation or an equi-join with a materialized table that AQE can split,
    so no task collects all neighbours of a high-degree node. The iteration count is logarithmic in component size.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    while True:
        oriented_edges = materialize_as_parquet(
            oriented_edges.where("node != other").distinct()
        )
        symmetric_edges = oriented_edges.selectExpr(
            "inline(array(struct(node, other), struct(other AS node, node AS other)))"
        )
        nodes = store(
            symmetric_edges.groupBy("node").agg(
                F.min(least("node", "other")).alias("component"),
                count("*").alias("neighbours"),
            )
        )
        if nodes.where("component < node AND neighbours > 1").isEmpty():
            return nodes.drop("neighbours")
        # Large-star links each node's larger neighbours to its minimum; small-star then does so for the smaller ones.
        labels = nodes.selectExpr("node AS other", "component")
        large_star_edges = oriented_edges.join(labels, "other").selectExpr(
            "node", "component AS other"
        )
        min_neighbours = store(
            large_star_edges.groupBy("node").agg(F.min("other").alias("smallest"))
        )
        oriented_edges = large_star_edges.join(min_neighbours, "node").selectExpr(
            "if(other = smallest, node, other) AS node", "smallest AS other"
        )
