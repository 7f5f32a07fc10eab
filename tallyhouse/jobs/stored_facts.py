"""Partition inventory of an hourly fact table, used by jobs for partition pruning.

The inventory has one row per partition, hour and time zone, holding the row count, a checksum of
all values, and the id ranges. It is refreshed on access for partitions written since the last
refresh. Rows for partitions dropped by retention are kept, so that expiry is not detected as a
data change.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    expr,
    inline,
    isnull,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.operators.lookup import join_lookup_pruned
from tallyhouse.session import materialize_with_metrics, materialize_to_parquet
from tallyhouse.storage.table import DROPPED_THROUGH, Partition, Table, TableSpec

# The date id stored on a fact row. It locates the row, but only the timestamp determines its period.
PARTITION_DATE_COLUMN = "filed_under"
SNAPSHOT_VERSION_COLUMN = "taken_at_version"
NUM_ID_BUCKETS = 1 << 16

INVENTORY = TableSpec(
    "inventory",
    f"""partition string, {PARTITION_DATE_COLUMN} int, utc_timestamp timestamp_ntz, platform_timezone string,
        facts bigint, checksum bigint, highest_line_item bigint,
        id_ranges array<struct<lowest: bigint, highest: bigint>>""",
)


def refresh_inventory(fact: Table, ignoring: Collection[Partition] = ()) -> DataFrame:
    """Refresh and return the inventory of the live and archived partitions of ``fact``.

    Partitions in ``ignoring`` do not trigger a refresh, so their rows may be stale or missing.
    """
    inventory = fact.companion(INVENTORY)
    changed_partitions = [
        entry.partition
        for entry in fact.retained(inventory.marks.get(SNAPSHOT_VERSION_COLUMN, 0))
    ]
    if set(changed_partitions).difference(ignoring):
        stale_df = fact.partition_frame(changed_partitions).select(
            _partition_name(fact)
        )
        unchanged_df = inventory.read().join(stale_df, "partition", "left_anti")
        refreshed_df = unchanged_df.union(_take_stock(fact, changed_partitions))
        inventory.overwrite(
            refreshed_df.hint("rebalance"), {SNAPSHOT_VERSION_COLUMN: fact.version}
        )
    return inventory.read()


def collect_partitions(inventory_df: DataFrame) -> list[Partition]:
    """Collect the distinct partitions referenced by the given inventory rows."""
    return [
        _parse_partition_name(name)
        for (name,) in inventory_df.select("partition").distinct().collect()
    ]


def find_partitions_for_ids(
    fact: Table, ids: DataFrame, ignoring: Collection[Partition] = ()
) -> set[Partition]:
    """Return partitions not in ``ignoring`` whose id ranges may contain a ``row_sid`` in ``ids``.

    Regardless of input size, the ids are reduced to their min/max ranges within a fixed number of
    equal-width buckets.
    """
    min_id, max_id = ids.agg(F.min("row_sid"), F.max("row_sid")).first()
    if min_id is None:
        return set()
    bucket = expr(f"row_sid div {(max_id - min_id) // NUM_ID_BUCKETS + 1}")
    bucket_ranges = sorted(
        ids.groupBy(bucket).agg(F.min("row_sid"), F.max("row_sid")).collect()
    )
    ranges_df = refresh_inventory(fact, ignoring).select(
        "partition", inline("id_ranges")
    )
    overlapping_df = ranges_df.filter(
        (col("lowest") <= max_id) & (col("highest") >= min_id)
    )
    merged_df = overlapping_df.groupBy("partition", col("lowest") < 0).agg(
        F.min("lowest"), F.max("highest")
    )
    return {
        _parse_partition_name(name)
        for name, _, low, high in merged_df.collect()
        if bucket_ranges[bisect_left(bucket_ranges, low, key=lambda row: row[2])][1]
        <= high
    }.difference(ignoring)


def find_missing_facts(fact: Table, facts: DataFrame) -> DataFrame | None:
    """Return the ``facts`` that are not stored, archived or expired; None if counts show no gaps.

    Only hours whose source row count exceeds the inventory count are compared row by row.
    """
    hour_keys = ["utc_date_sid", "utc_timestamp"]
    if DROPPED_THROUGH in fact.marks:
        facts = facts.filter(col("utc_date_sid") > fact.marks[DROPPED_THROUGH])
    inventory_df = refresh_inventory(fact).withColumnRenamed(
        PARTITION_DATE_COLUMN, "utc_date_sid"
    )
    stored_counts_df = inventory_df.groupBy(*hour_keys).agg(
        F.sum("facts").alias("held")
    )
    counts_df = (
        facts.groupBy(*hour_keys).count().join(stored_counts_df, hour_keys, "left")
    )
    incomplete_hours_df, observed = materialize_with_metrics(
        counts_df.filter("count > coalesce(held, 0)").select(*hour_keys),
        hours=count("*"),
    )
    if not observed["hours"]:
        return None
    stored_df = fact.read(
        collect_partitions(
            inventory_df.join(incomplete_hours_df, hour_keys, "left_semi")
        )
    )
    incoming_df = join_lookup_pruned(
        facts, incomplete_hours_df, hour_keys, "utc_date_sid"
    )
    return incoming_df.join(stored_df, "row_sid", "left_anti").select(*facts.columns)


def backfill_missing_facts(fact: Table, facts: DataFrame) -> None:
    """Add missing ``facts`` by rewriting their partitions, leaving existing rows unchanged."""
    if (missing_df := find_missing_facts(fact, facts)) is not None:
        missing_df = materialize_to_parquet(missing_df)
        fact.replace_partitions(
            fact.read(fact.partitions_of(missing_df)).union(missing_df)
        )


def _take_stock(fact: Table, partitions: Iterable[Partition]) -> DataFrame:
    def build_id_range(condition: Column) -> Column:
        ids = when(condition, col("row_sid"))
        return struct(F.min(ids).alias("lowest"), F.max(ids).alias("highest"))

    df = fact.read(partitions)
    # xxhash64 skips nulls, so hash null flags too to detect a value moving to an adjacent null column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    # Manual corrections have negative ids, far from the hour's other ids, so use a separate range.
    id_ranges = array(
        build_id_range(col("row_sid") < 0), build_id_range(col("row_sid") >= 0)
    )
    hour_keys = ["utc_date_sid", "utc_timestamp", "platform_timezone"]
    stats = struct(count("*"), bit_xor(row_hash), F.max("line_item_nk"), id_ranges)
    stats_df = df.groupBy(*dict.fromkeys([*fact.partition_by, *hour_keys])).agg(
        stats.alias("figures")
    )
    return stats_df.select(_partition_name(fact), *hour_keys, "figures.*")


def _partition_name(fact: Table) -> Column:
    return to_json(struct(*fact.partition_by), {"ignoreNullFields": "false"}).alias(
        "partition"
    )


def _parse_partition_name(name: str) -> Partition:
    return tuple(json.loads(name).values())
