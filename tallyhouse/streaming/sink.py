"""Exactly-once sink that merges micro-batches into a table.

All state lives in the target tables. Spark's state store and event-time watermarks are not used,
so late data is never dropped. Each batch ID is committed together with the batch's rows, which
makes replays idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.session import estimate_input_bytes
from tallyhouse.storage.table import CommitMetadata, Partition, Table

BATCH_METADATA_KEY = "stream_batch"
NUM_BUCKETS_METADATA_KEY = "buckets"
BUCKET_COLUMN = "bucket"
MAX_BUCKET_BYTES = 32 << 20

# Callback that receives a micro-batch and the metadata it must commit to the table.
MergeFunction = Callable[[DataFrame, CommitMetadata], None]


def start(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. '5 minutes'), or else ``availableNow``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def is_batch_committed(table: Table, marks: CommitMetadata) -> bool:
    """Whether the latest version of ``table`` already holds the batch with these marks."""
    table.refresh()
    return table.marks.get(BATCH_METADATA_KEY, -1) >= marks[BATCH_METADATA_KEY]


def merge_stream(
    stream_df: DataFrame,
    table: Table,
    merge_fn: MergeFunction,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``merge_fn`` for each micro-batch not yet committed to ``table``.

    The checkpoint is stored in the table's folder to keep batch IDs in sync with commit metadata.
    Apply projections and filters to ``stream_df``, because those in ``merge_fn`` are not pushed
    down to the file scan.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = {BATCH_METADATA_KEY: batch_id}
        if not is_batch_committed(table, metadata):
            merge_fn(batch_df, metadata)

    return start(
        stream_df.writeStream.foreachBatch(process_batch), f"{table.path}/stream", every
    )


def select_table_columns(
    table: Table, stream_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Select the stream columns that appear in the table's schema or in ``extra_cols``."""
    selected_cols = {*table.schema.names, *extra_cols}
    return stream_df.select(
        *[name for name in stream_df.columns if name in selected_cols]
    )


def merge_partitions(
    table: Table,
    changes: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    marks: CommitMetadata,
    also: Iterable[Partition] = (),
) -> None:
    """Rewrite affected partitions by applying ``combine`` to their existing rows plus ``changes``.

    ``changes`` is evaluated twice. ``also`` lists partitions to rewrite even without changes.
    """
    affected_partitions = {*table.partitions_of(changes), *also}
    union_df = table.read(affected_partitions).unionByName(
        changes, allowMissingColumns=True
    )
    table.replace_partitions(
        combine(union_df).select(*table.schema.names), affected_partitions, marks
    )


def get_bucketing(
    table: Table, key_cols: Sequence[str], num_buckets: int
) -> tuple[Column, CommitMetadata]:
    """Return the hash bucket expression and the commit metadata that pins the bucket count."""
    num_buckets = table.marks.get(NUM_BUCKETS_METADATA_KEY, num_buckets)
    return _hash_bucket(key_cols, num_buckets), {NUM_BUCKETS_METADATA_KEY: num_buckets}


def rebucket_if_oversized(
    table: Table, key_cols: Sequence[str], max_bucket_bytes: int
) -> None:
    """Rewrite a table with unique keys into more buckets once they exceed ``max_bucket_bytes``.

    This keeps the cost of updating a key independent of table size. New buckets start half full,
    so the table is only rebucketed each time it doubles in size.
    """
    nonempty_partitions = [entry.partition for entry in table.entries if entry.files]
    if not nonempty_partitions:
        return
    # Unique keys hash evenly across buckets, so estimate the table size from a single bucket.
    table_bytes = estimate_input_bytes(table.read(nonempty_partitions[:1])) * len(
        nonempty_partitions
    )
    if table_bytes > table.marks[NUM_BUCKETS_METADATA_KEY] * max_bucket_bytes:
        num_buckets = 2 * table_bytes // max_bucket_bytes
        rebucketed_df = table.read().withColumn(
            BUCKET_COLUMN, _hash_bucket(key_cols, num_buckets)
        )
        table.overwrite(rebucketed_df, {NUM_BUCKETS_METADATA_KEY: num_buckets})


def _hash_bucket(key_cols: Sequence[str], num_buckets: int) -> Column:
    return pmod(xxhash64(*key_cols), lit(num_buckets)).cast("int")
