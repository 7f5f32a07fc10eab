"""Extend dimensions from the feed: insert rows for new code lists before the facts are loaded.

The ``extend_`` functions take the input DataFrame first, so they can be bound with
``functools.partial`` and used as ``FeedJob.before_load`` steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    explode_outer,
    instr,
    lit,
    min_by,
    posexplode,
    split,
    struct,
    transform,
    trim,
    when,
)

from tallyhouse.functions.parsing import parse_as
from tallyhouse.functions.time_ids import timestamp_literal
from tallyhouse.operators.conform import conform
from tallyhouse.operators.ids import get_id_range, add_sequential_ids
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.storage.table import Table, TableSpec

UNKNOWN_CARRIER = "Unknown - Unknown"
TOPIC_ID_PATTERN = r"\d{1,9}"

CARRIERS = TableSpec("carrier_dim")
TOPIC_GROUPS = TableSpec(
    "topic_group_dim",
    "content_topics string, group_sid bigint, added_in_run int",
    ("added_in_run",),
)
TOPIC_BRIDGE = TableSpec(
    "topic_group_bridge",
    "content_topics string, topic_id int, added_in_run int, group_sid bigint",
    ("added_in_run",),
)


def extend_dimension(keys_df: DataFrame, dimension: Table, id_column: str) -> DataFrame:
    """Insert the distinct keys missing from the dimension and return them with surrogate keys.

    All columns of ``keys_df`` form the natural key. Rows with a null in any column are skipped.
    """
    new_keys_df = _find_new_keys(keys_df, dimension.read(), *keys_df.columns)
    return _append_with_surrogate_keys(
        dimension, new_keys_df, keys_df.columns, id_column
    )


def extend_carriers(rows: DataFrame, carriers: Table, now: datetime) -> DataFrame:
    """Insert new carrier code lists from ``rows`` into the dimension and return the new rows."""
    existing_df = carriers.read()
    named_df = resolve_carrier_names(
        _find_new_keys(rows, existing_df, "carrier_codes"), existing_df
    )
    audit_columns = dict.fromkeys(
        ["created_datetime", "modified_datetime"], timestamp_literal(now)
    )
    inserted_df = _append_with_surrogate_keys(
        carriers, named_df.withColumns(audit_columns), ["carrier_codes"], "carrier_sid"
    )
    return inserted_df.drop(*audit_columns)


def resolve_carrier_names(code_lists_df: DataFrame, carriers: DataFrame) -> DataFrame:
    """Resolve each code list to the most frequent carrier name among its distinct codes.

    Ties go to the carrier whose code appears first in the list. A code that maps to multiple
    names uses the name with the lowest ``carrier_sid``.
    """
    codes = col("carrier_codes")
    code_array = when(instr(codes, ",") > 1, split(codes, ",")).otherwise(array(codes))
    name_lookup_df = carriers.groupBy(codes.alias("code")).agg(
        min_by("carrier_name", "carrier_sid").alias("carrier_name")
    )
    exploded_codes_df = code_lists_df.select(
        codes, posexplode(array_distinct(code_array)).alias("position", "code")
    )
    name_counts_df = (
        join_lookup(exploded_codes_df, name_lookup_df, ["code"], "left")
        .groupBy("carrier_codes", "carrier_name")
        .agg(count("carrier_name").alias("votes"), F.min("position").alias("position"))
    )
    most_frequent_name = min_by("carrier_name", struct(-col("votes"), "position"))
    return name_counts_df.groupBy("carrier_codes").agg(
        coalesce(most_frequent_name, lit(UNKNOWN_CARRIER)).alias("carrier_name")
    )


def extend_topic_groups(
    rows: DataFrame, groups: Table, bridge: Table, run_no: int | None = None
) -> None:
    """Insert a group for each new topic list and map it to its topics in the bridge table.

    New group IDs start above the current maximum. Each run appends a partition without rewriting
    existing ones. Group partitions missing from the bridge table are backfilled, so the next run
    recovers from a failure between the two writes.
    """
    run_no = run_no or max(groups.partitions, default=(0,))[0] + 1
    existing_df = groups.read()
    new_keys_df = _find_new_keys(
        rows.filter("content_topics != ''"), existing_df, "content_topics"
    )
    max_id = get_id_range(existing_df, "group_sid")[1] if groups.exists else 0
    new_groups_df = add_sequential_ids(
        new_keys_df, ["content_topics"], "group_sid", max_id
    )
    if not new_groups_df.isEmpty():
        if (run_no,) in groups.partitions:
            raise ValueError(f"run {run_no} has already added groups")
        groups.replace_partitions(new_groups_df.withColumn("added_in_run", lit(run_no)))

    missing_partitions = set(groups.partitions).difference(bridge.partitions)
    if missing_partitions:
        raw_topics = split("content_topics", ",")
        topic_ids = transform(
            raw_topics,
            lambda raw_topic: parse_as(trim(raw_topic), TOPIC_ID_PATTERN, "int"),
        )
        topic_id = explode_outer(array_distinct(array_compact(topic_ids)))
        bridge_df = groups.read(missing_partitions).withColumn("topic_id", topic_id)
        bridge.replace_partitions(bridge_df.select(*bridge.schema.names))


def with_dimension_ids(rows: DataFrame, carriers: Table, groups: Table) -> DataFrame:
    """Add ``carrier_sid`` and ``group_sid`` to the feed rows, null for unmatched code lists."""
    min_carrier_sid = F.min("carrier_sid").alias("carrier_sid")
    carrier_ids_df = carriers.read().groupBy("carrier_codes").agg(min_carrier_sid)
    group_ids_df = groups.read().select("content_topics", "group_sid")
    with_carrier_df = join_lookup(rows, carrier_ids_df, ["carrier_codes"], "left")
    return join_lookup(with_carrier_df, group_ids_df, ["content_topics"], "left")


def _find_new_keys(
    rows: DataFrame, dimension_df: DataFrame, *key_columns: str
) -> DataFrame:
    keys_df = rows.select(*key_columns).dropna().distinct()
    return keys_df.join(
        dimension_df.select(*key_columns), list(key_columns), "left_anti"
    )


def _append_with_surrogate_keys(
    dimension: Table, rows: DataFrame, order_by: Sequence[str], id_column: str
) -> DataFrame:
    """Assign IDs above the current maximum and rewrite the dimension if there are rows to add."""
    existing_df = dimension.read()
    max_id = get_id_range(existing_df, id_column)[1] if dimension.exists else 0
    new_rows_df = add_sequential_ids(rows, order_by, id_column, max_id)
    if not new_rows_df.isEmpty():
        dimension.overwrite(existing_df.union(conform(new_rows_df, dimension.schema)))
    return new_rows_df
