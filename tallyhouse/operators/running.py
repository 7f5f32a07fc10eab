"""Running aggregates and as-of joins that avoid sorting all rows of a key in one task.

A window partitioned by key alone sends all rows of a hot key to one task. Instead, each key is split
into blocks of consecutive rows and each block is aggregated to one row. A window over those few
rows computes the aggregate of all preceding blocks, which then seeds a window within each block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, struct

BLOCK_ROWS = 1 << 16


def get_block_id(position_col: str, block_size: int = BLOCK_ROWS) -> Column:
    """Return the block id for an integer position, such as a line or sequence number."""
    return expr(f"`{position_col}` div {block_size}")


def add_running_aggregate(
    rows: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    include_current: bool = True,
) -> DataFrame:
    """Add column ``name`` with the cumulative ``agg_func`` of ``value`` for each key.

    ``agg_func`` must be able to merge its own partial results, like ``F.max`` and ``F.sum``, and
    ``block`` must be non-decreasing when rows are sorted by ``order``.
    """
    blocks_df = rows.withColumns({"_block": block, "_value": value})
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds_df = (
        blocks_df.groupBy(*keys, "_block")
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {"_value": agg_func("_value").over(prior_blocks_window), "_seed": lit(True)}
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(desc("_seed"), *order)
        .rowsBetween(
            Window.unboundedPreceding, Window.currentRow if include_current else -1
        )
    )
    return (
        blocks_df.unionByName(seeds_df, allowMissingColumns=True)
        .withColumn(name, agg_func("_value").over(running_window))
        .filter(col("_seed").isNull())
        .drop("_block", "_value", "_seed")
    )


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    *,
    keys: Sequence[str],
    at: str,
    since: str,
    block: Callable[[Column], Column],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add the attributes of the version effective at each event's time, or nulls if there is none.

    The effective version has the same key and the latest ``since`` at or before ``at``, with ties
    going to the highest ``tie_break``. Null keys and null timestamps never match. Events and
    versions are unioned and scanned in time order rather than joined, which avoids a many-to-many
    row explosion on hot keys. ``block`` buckets a timestamp, for example by month. Pre-aggregate
    ``events`` to a few rows per key and timestamp.
    """
    attributes = [name for name in versions.columns if name not in (*keys, since)]
    sort_cols = [
        since,
        *tie_break,
        *[name for name in attributes if name not in tie_break],
    ]
    deduplicated_versions = (
        versions.dropna(subset=[*keys, since])
        .groupBy(*keys, col(since).alias("_time"))
        .agg(F.max(struct(*sort_cols)).alias("_version"))
    )
    timeline_df = events.withColumns(
        {"_time": col(at), "_point": lit(True)}
    ).unionByName(deduplicated_versions, allowMissingColumns=True)
    forward_filled_df = add_running_aggregate(
        timeline_df,
        "_in_force",
        F.max,
        col("_version"),
        keys=keys,
        order=["_time", "_point"],
        block=block(col("_time")),
    )
    return forward_filled_df.filter("_point").select(
        *events.columns, *[f"_in_force.{name}" for name in attributes]
    )
