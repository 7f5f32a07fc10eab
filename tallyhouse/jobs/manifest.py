"""Maintain the manifest, which lists every written version of every partition.

A manifest is a DataFrame with the ``partition_status`` input schema. It identifies a partition by
comma-separated keys and values, with strings in single quotes, e.g. ``20241001,5,'Asia/Tokyo'``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    posexplode,
    regexp_replace,
    split,
    struct,
    trim,
    url_encode,
    xxhash64,
)
from pyspark.sql.types import StringType

from tallyhouse.functions.parsing import parse_as
from tallyhouse.functions.time_ids import timestamp_literal
from tallyhouse.operators.aggregate import latest
from tallyhouse.operators.conform import conform
from tallyhouse.operators.ids import get_id_range, add_sequential_ids
from tallyhouse.operators.merge import apply_updates
from tallyhouse.session import create_local_df, materialize
from tallyhouse.sources.inputs import INPUT_SCHEMAS
from tallyhouse.storage.table import Table

PARTITION = ("table_name", "partition_key", "partition_value")
NUMBER_PATTERN = r"\d{1,18}"
NO_STATISTICS = -1


def build_manifest(spark: SparkSession, tables: Sequence[Table]) -> DataFrame:
    """Convert the history of stored tables to a manifest, so the manifest reports work on them."""
    schema = INPUT_SCHEMAS["partition_status"]

    def build_entries(table: Table) -> DataFrame:
        keys = table.partition_by
        typed_keys = {
            f"key_{i}": col("partition")[i].cast(table.schema[key].dataType)
            for i, key in enumerate(keys)
        }
        entries = table.history().withColumns(typed_keys)
        columns = {
            "status_id": xxhash64(lit(table.name), "partition", "folder", "retired"),
            "table_name": lit(table.name),
            "partition_key": lit(",".join(keys) or None),
            "partition_value": (
                partition_value(entries, list(typed_keys)) if keys else lit(None)
            ),
            "is_active": col("retired").isNull(),
            "row_count": lit(NO_STATISTICS),
            "modified_datetime": coalesce("retired", "created"),
        }
        renames = {
            "folder": "file_path",
            "files": "number_of_files",
            "created": "created_datetime",
        }
        return conform(entries.withColumns(columns), schema, renames)

    return reduce(
        DataFrame.union, map(build_entries, tables), create_local_df(spark, [], schema)
    )


def partition_value(df: DataFrame, keys: Sequence[str]) -> Column:
    """Format a row's partition values as they appear in the manifest."""
    quote = lit("'")
    formatted_values = [
        (
            concat(quote, key, quote)
            if isinstance(df.schema[key].dataType, StringType)
            else col(key).cast("string")
        )
        for key in keys
    ]
    return concat_ws(",", *formatted_values)


def get_current_versions(manifest: DataFrame) -> DataFrame:
    """Return each partition's latest entry, with a ``state`` validating its ``is_active`` flags."""
    latest_entry = F.max(
        struct("created_datetime", "status_id", "file_path", "is_active")
    )
    partitions = manifest.groupBy(*PARTITION).agg(
        latest_entry.alias("newest"),
        count("*").alias("versions"),
        count_if(col("is_active") == 1).alias("active_entries"),
    )
    return partitions.selectExpr(
        *PARTITION,
        "newest.status_id",
        "newest.file_path",
        "versions",
        "active_entries",
        """CASE WHEN active_entries = 0 THEN 'dropped'
                WHEN active_entries = 1 AND newest.is_active = 1 THEN 'ok'
                ELSE 'conflict' END AS state""",
    )


def get_live_partitions(manifest: DataFrame) -> DataFrame:
    """Return the partitions visible to readers, with their ``active_entries`` count."""
    return (
        manifest.filter("is_active = 1")
        .filter("partition_key IS NOT NULL AND partition_value IS NOT NULL")
        .groupBy(*PARTITION)
        .agg(count("*").alias("active_entries"))
    )


def list_partitions(manifest: DataFrame) -> DataFrame:
    """Return one row per live partition and key, with its string and (if any) numeric value."""
    exploded_keys = get_live_partitions(manifest).select(
        *PARTITION, posexplode(split("partition_key", ",")).alias("position", "key")
    )
    value = get(split("partition_value", ","), "position")
    return exploded_keys.select(
        *PARTITION,
        (col("position") + 1).alias("key_position"),
        trim("key").alias("key_name"),
        regexp_replace(value, r"(?s)\A'(.*)'\z", "$1").alias("key_value"),
        parse_as(value, NUMBER_PATTERN, "bigint").alias("number_value"),
    )


def refresh_manifest(
    manifest: Table, table_name: str, df: DataFrame, keys: Sequence[str], now: datetime
) -> DataFrame:
    """Upsert the partitions found in ``df`` into the manifest and return the actions taken.

    Updates the row count on a known partition's latest active entry and inserts new partitions.
    """
    existing = manifest.read()
    partition_key = ",".join(keys)
    active = existing.filter(
        (col("table_name") == table_name)
        & (col("partition_key") == partition_key)
        & (col("is_active") == 1)
    ).select("partition_value", "status_id", col("row_count").alias("old_row_count"))
    partition_path = concat_ws(
        "/", lit(table_name), *[concat(lit(f"{key}="), url_encode(key)) for key in keys]
    )
    partition_counts = materialize(
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .withColumns(
            {"partition_value": partition_value(df, keys), "file_path": partition_path}
        )
        .drop(*keys)
        .join(
            latest(active, ["partition_value"], ["status_id"]),
            "partition_value",
            "left",
        )
        .withColumn("modified_datetime", timestamp_literal(now))
    )
    updates = partition_counts.filter(
        "status_id IS NOT NULL AND row_count IS DISTINCT FROM old_row_count"
    )
    new_partitions = partition_counts.filter("status_id IS NULL").drop("status_id")
    inserts = add_sequential_ids(
        new_partitions,
        ["partition_value"],
        "status_id",
        get_id_range(existing, "status_id")[1],
    ).withColumns(
        {
            "table_name": lit(table_name),
            "partition_key": lit(partition_key),
            "is_active": lit(1),
            "job_name": lit("manifest_refresh"),
            "created_datetime": timestamp_literal(now),
        }
    )
    updated = apply_updates(
        existing, updates, "status_id", ["row_count", "modified_datetime"]
    )
    manifest.overwrite(updated.union(conform(inserts, manifest.schema)))
    return partition_counts.selectExpr(
        "partition_value",
        "IF(status_id IS NULL, 'insert', 'update') AS action",
        "status_id",
        "old_row_count",
        "row_count",
    )
