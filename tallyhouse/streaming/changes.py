"""Streaming jobs that apply change records, which may be duplicated or arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.jobs.patches import patch_stored_fact
from tallyhouse.operators.aggregate import latest
from tallyhouse.operators.conform import conform
from tallyhouse.session import materialize
from tallyhouse.storage.table import CommitMetadata, Table
from tallyhouse.streaming.sink import (
    BUCKET_COLUMN,
    MAX_BUCKET_BYTES,
    get_bucketing,
    select_table_columns,
    merge_partitions,
    merge_stream,
    rebucket_if_oversized,
)


def upsert_dimension(
    changes_df: DataFrame,
    dim_table: Table,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    num_buckets: int = 16,
    every: str | None = None,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
) -> StreamingQuery:
    """Upsert the latest record per key, ordered by ``order_cols``. Null keys are dropped.

    The dimension is partitioned by a hash ``bucket`` of the key, so a small batch rewrites few
    partitions, and duplicate or stale records rewrite none. The table starts with ``num_buckets``
    buckets and is rebucketed whenever they exceed ``max_bucket_bytes``.
    """

    def get_latest_records(df: DataFrame) -> DataFrame:
        return latest(df, key_cols, order_cols)

    def merge_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        rebucket_if_oversized(dim_table, key_cols, max_bucket_bytes)
        bucket_expr, bucket_metadata = get_bucketing(dim_table, key_cols, num_buckets)
        bucketed_df = conform(
            batch_df.withColumn(BUCKET_COLUMN, bucket_expr), dim_table.schema
        )
        updates_df = materialize(get_latest_records(bucketed_df))
        if dim_table.exists:
            existing_df = dim_table.read(dim_table.partitions_of(updates_df))
            existing_versions_df = existing_df.select(
                *key_cols, struct(*order_cols).alias("_held")
            )
            is_newer = isnull("_held") | (struct(*order_cols) > col("_held"))
            joined_df = updates_df.join(existing_versions_df, list(key_cols), "left")
            updates_df = materialize(joined_df.filter(is_newer).drop("_held"))
        merge_partitions(
            dim_table, updates_df, get_latest_records, {**metadata, **bucket_metadata}
        )

    input_df = select_table_columns(dim_table, changes_df).dropna(subset=list(key_cols))
    return merge_stream(input_df, dim_table, merge_batch, every)


def apply_patches(
    patches_df: DataFrame, fact_table: Table, every: str | None = None
) -> StreamingQuery:
    """Apply revenue corrections to a fact table, rewriting only the affected partitions."""
    return merge_stream(
        patches_df,
        fact_table,
        lambda batch_df, metadata: patch_stored_fact(fact_table, batch_df, metadata),
        every,
    )
