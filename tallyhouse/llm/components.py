"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, least

from tallyhouse.operators.lookup import MeasuredLookup, join_lookup, measure_lookup
from tallyhouse.session import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Input edges must point from a ``node`` to a smaller ``root``. The smallest node of a component
    has no output row. The number of iterations is logarithmic in the component size, and neighbours
    are only aggregated to their minimum, never collected into a list.
    """
    while True:
        edges_df = materialize(edges_df.distinct())
        symmetric_df = edges_df.selectExpr(
            "inline(array((node, root), (root AS node, node AS root)))"
        )
        min_neighbours = _find_min_neighbours(symmetric_df)
        if not min_neighbours.figures["unsettled"]:
            return edges_df
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        edges_df = materialize(
            join_lookup(
                edges_df.selectExpr("root AS node", "node AS larger"),
                min_neighbours,
                ["node"],
            ).selectExpr("larger AS node", "smallest AS root")
        )
        # Small-star: connect each node and its smaller neighbours to their minimum.
        edges_df = join_lookup(
            edges_df, _find_min_neighbours(edges_df), ["node"]
        ).selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")


def _find_min_neighbours(edges_df: DataFrame) -> MeasuredLookup:
    """Find the minimum of each node and its neighbours, and count the unconverged nodes.

    The graph is a set of stars once no node with a smaller neighbour has any other neighbour.
    """
    nodes_df = edges_df.groupBy("node").agg(
        least(F.min("root"), "node").alias("smallest"), count("*").alias("neighbours")
    )
    return measure_lookup(
        nodes_df, unsettled=expr("count_if(smallest < node AND neighbours > 1)")
    )
