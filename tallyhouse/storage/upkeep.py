"""Incrementally maintain a stored table's catalog entry and partition statistics.

The statistics record the table version they describe. Only partitions written after that version
are scanned, either right after the write or during a later maintenance run.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.operators.merge import join_null_safe
from tallyhouse.operators.statistics import build_column_sketches
from tallyhouse.session import as_schema, create_local_df
from tallyhouse.storage.catalog import publish_to_catalog
from tallyhouse.storage.table import PartitionEntry, Partition, Table, TableSpec

CATALOG_NAME = "catalog_name"
MEASURED_VERSION = "measured_version"

PARTITION_STATUS = TableSpec(
    "status",
    """partition_value string, file_path string, version int, file_count bigint, file_bytes bigint,
       row_count bigint, has_statistics boolean,
       columns array<struct<column_name: string, null_count: bigint, distinct_estimate: bigint>>""",
)


def catalog_name(table: Table) -> str:
    """Return the table's registered catalog name, or a default that is unique across warehouses."""
    return table.marks.get(
        CATALOG_NAME, f"{table.name}_{zlib.crc32(table.path.encode()):08x}"
    )


def register_table(table: Table, name: str | None = None) -> None:
    """Register the table as ``name`` so future writes update its statistics and catalog entry."""
    name = name or catalog_name(table)
    if table.marks.get(CATALOG_NAME) != name:
        table.set_marks({CATALOG_NAME: name})
    else:
        publish_to_catalog(table, name)


def follow_write(table: Table, measured: bool = True) -> None:
    if CATALOG_NAME in table.marks:
        publish_to_catalog(table, catalog_name(table))
        if measured:
            refresh_partition_stats(table)


def format_partition(partition: Partition) -> str | None:
    """Format a partition key like ``20241001,'Asia/Tokyo'``, or return None if unpartitioned."""
    quoted_values = [
        f"'{value}'" if isinstance(value, str) else value for value in partition
    ]
    literals = ["NULL" if value is None else str(value) for value in quoted_values]
    return ",".join(literals) or None


def refresh_partition_stats(table: Table) -> DataFrame:
    """Compute missing or stale statistics and return the status of every non-empty partition.

    The ``action`` column reports what this call did: 'insert', 'update' or 'keep'.
    """
    status_table = table.companion(PARTITION_STATUS)
    previous_df = status_table.read()
    stats_version = status_table.marks.get(MEASURED_VERSION, 0)
    non_empty_entries = [entry for entry in table.entries if entry.files]
    entry_keys = ["file_path", "version"]
    if stats_version != table.version:
        entries_df = _entries_to_df(table, non_empty_entries)
        stale_df = entries_df.join(previous_df, entry_keys, "left_anti")
        unchanged_df = previous_df.join(entries_df, entry_keys, "left_semi")
        stats_df = (
            _compute_partition_stats(table, stale_df)
            .unionByName(unchanged_df)
            .select(*status_table.schema.names)
        )
        status_table.overwrite(
            stats_df.hint("rebalance"), {MEASURED_VERSION: table.version}
        )
    previous_keys_df = previous_df.select(
        "partition_value", struct(*entry_keys).alias("known")
    )
    is_unchanged = col("known") == struct(*entry_keys)
    action = (
        when(is_unchanged, "keep").when(~is_unchanged, "update").otherwise("insert")
    )
    joined_df = join_null_safe(
        status_table.read(), previous_keys_df, ["partition_value"], "left"
    )
    return joined_df.withColumn("action", action).drop("known")


def _entries_to_df(table: Table, entries: list[PartitionEntry]) -> DataFrame:
    key_fields = [table.schema[key] for key in table.partition_by]
    schema = StructType([*key_fields, *as_schema(PARTITION_STATUS.schema)[:3]])
    rows = [
        (*e.partition, format_partition(e.partition), e.folder, e.version)
        for e in entries
    ]
    return create_local_df(table.spark, rows, schema)


def _compute_partition_stats(table: Table, stale_df: DataFrame) -> DataFrame:
    """Compute status rows for the given partitions in one pass by merging per-file sketches."""
    partition_columns = list(table.partition_by)
    metadata_columns = [
        col(f"_metadata.{name}").alias(f"_{name}")
        for name in ("file_path", "file_size")
    ]
    df = table.read(table.partitions_of(stale_df), metadata_columns)
    column_stats_df = (
        build_column_sketches(
            df, [*partition_columns, "_file_path", "_file_size"], table.schema.names
        )
        .groupBy(struct(lit(0), *partition_columns).alias("_key"), "column_name")
        .agg(
            count("*").alias("file_count"),
            F.sum("_file_size").alias("file_bytes"),
            *[F.sum(name).alias(name) for name in ("row_count", "null_count")],
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
    stats_array = collect_list(struct("column_name", "null_count", "distinct_estimate"))
    return (
        column_stats_df.groupBy("_key", "file_count", "file_bytes", "row_count")
        .agg(
            lit(True).alias("has_statistics"), array_sort(stats_array).alias("columns")
        )
        .join(
            stale_df.withColumn("_key", struct(lit(0), *partition_columns)).drop(
                *partition_columns
            ),
            "_key",
        )
        .drop("_key")
    )
