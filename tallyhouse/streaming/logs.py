"""Streaming error extraction from active logs.

The last record in a log may be incomplete. If it is an error, it is stored as ``open_record`` and
prepended to the log's next lines, so results do not depend on batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.jobs.logs import (
    distinct_errors,
    extract_error_records,
    has_timestamp,
    is_active_log,
    extract_message,
)
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.session import materialize
from tallyhouse.storage.table import CommitMetadata, Table, TableSpec
from tallyhouse.streaming.sink import BUCKET_COLUMN, get_bucketing, merge_stream

LOG_ERRORS = TableSpec(
    "log_errors",
    """log_name string, first_line_no bigint, message string, occurrences bigint,
       open_record string, bucket int""",
    (BUCKET_COLUMN,),
)


def collect_errors(
    lines_df: DataFrame,
    errors_table: Table,
    num_buckets: int = 16,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each log's distinct errors into ``errors_table``. Its lines must arrive in order."""

    def merge_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        bucket_expr, bucket_metadata = get_bucketing(
            errors_table, ["log_name"], num_buckets
        )
        affected_partitions = errors_table.partitions_of(
            batch_df.withColumn(BUCKET_COLUMN, bucket_expr)
        )
        existing_df = errors_table.read(affected_partitions)
        combined_lines_df = (
            existing_df.filter("open_record IS NOT NULL")
            .selectExpr(
                "log_name", "first_line_no AS line_no", "open_record AS line_text"
            )
            .unionByName(batch_df)
        )
        last_record_starts_df = (
            combined_lines_df.filter(has_timestamp(col("line_text")))
            .groupBy("log_name")
            .agg(F.max("line_no").alias("last_head"))
        )
        batch_errors_df = materialize(
            join_lookup(
                extract_error_records(combined_lines_df),
                last_record_starts_df,
                ["log_name"],
            ).select(
                "log_name",
                "first_line_no",
                extract_message(col("record")).alias("message"),
                lit(1).cast("bigint").alias("occurrences"),
                expr("IF(first_line_no = last_head, record, NULL) AS open_record"),
            )
        )
        closed_df = distinct_errors(
            existing_df.drop(BUCKET_COLUMN)
            .union(batch_errors_df)
            .filter("open_record IS NULL")
        )
        merged_df = closed_df.unionByName(
            batch_errors_df.filter("open_record IS NOT NULL"), True
        )
        errors_table.replace_partitions(
            merged_df.withColumn(BUCKET_COLUMN, bucket_expr),
            affected_partitions,
            {**metadata, **bucket_metadata},
        )

    return merge_stream(
        lines_df.filter(is_active_log(col("log_name"))),
        errors_table,
        merge_batch,
        every,
    )


def summarize_errors(errors_table: Table) -> DataFrame:
    """Return one row per log and message, including open records in their current state."""
    return distinct_errors(errors_table.read())
