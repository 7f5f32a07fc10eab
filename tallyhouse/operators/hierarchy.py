"""Traversal of parent-child hierarchies of arbitrary depth."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from tallyhouse.operators.lookup import join_lookup, measure_lookup
from tallyhouse.session import materialize_with_metrics


def find_roots(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return each node's ``root`` and ``depth``; both are null for nodes in or below a cycle.

    A root is a node whose parent is null or unknown. Uses pointer jumping: each iteration links
    every unresolved node to its ancestor's ancestor, so a chain of n edges needs about log2(n)
    joins. If an iteration resolves no nodes, all remaining nodes are in or below a cycle.
    """
    parent_lookup = nodes.select(
        col(node_col).alias(parent_col), lit(False).alias("done")
    )
    initial = measure_lookup(
        join_lookup(nodes, parent_lookup, [parent_col], "left")
        .fillna({"done": True})
        .selectExpr(
            f"`{node_col}` AS node",
            f"IF(done, `{node_col}`, `{parent_col}`) AS ancestor",
            "IF(done, 0, 1) AS depth",
            "done",
        )
    )
    resolved_df = initial.rows.filter("done")
    pending_df = initial.rows.filter("NOT done")
    while True:
        # There is always one row per node, so the initial size estimate holds for every iteration.
        ancestors = resolved_df.union(pending_df).toDF(
            "ancestor", "next", "more_depth", "next_done"
        )
        next_df, counts = materialize_with_metrics(
            join_lookup(
                pending_df, replace(initial, rows=ancestors), ["ancestor"]
            ).selectExpr(
                "node",
                "next AS ancestor",
                "depth + more_depth AS depth",
                "next_done AS done",
            ),
            done=count_if("done"),
            climbed=count("*"),
        )
        resolved_df = resolved_df.union(next_df.filter("done"))
        pending_df = next_df.filter("NOT done")
        if counts["done"] in (0, counts["climbed"]):
            break
    node_roots = resolved_df.select("node", col("ancestor").alias("root"), "depth")
    all_nodes = node_roots.unionByName(
        pending_df.select("node"), allowMissingColumns=True
    )
    return all_nodes.withColumnRenamed("node", node_col)
