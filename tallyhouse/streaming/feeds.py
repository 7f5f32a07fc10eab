"""Streaming jobs that ingest feed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.parsing import parse_interval_start
from tallyhouse.functions.time_ids import date_sid, utc_time_id_columns
from tallyhouse.jobs.feed_load import (
    FEED_AMOUNTS,
    FEED_COUNTERS,
    build_feed_batch,
    with_metrics,
)
from tallyhouse.jobs.registry import is_ready
from tallyhouse.operators.conform import conform
from tallyhouse.operators.lookup import join_lookup, measure_lookup
from tallyhouse.session import materialize
from tallyhouse.storage.table import CommitMetadata, Table, TableSpec
from tallyhouse.streaming.sink import (
    select_table_columns,
    merge_partitions,
    merge_stream,
    start,
)

DELIVERY_WATERMARKS = TableSpec(
    "delivery_marks",
    "feed_name string, platform_id bigint, mark_value timestamp_ntz, last_serial bigint",
    ("feed_name",),
)


def stage_by_date(
    feed_df: DataFrame,
    folder: str,
    every: str | None = None,
    files_per_date: int | None = None,
) -> StreamingQuery:
    """Append feed rows to ``folder/rows``, partitioned by interval date.

    Rows with an unparseable interval go to the null partition. Spark's file sink guarantees
    exactly-once output as long as the folder is read through Spark. Each batch writes at most
    ``files_per_date`` files per date. This defaults to the core count, so a single date can still
    use every core.
    """
    dated_df = feed_df.withColumn(
        "utc_date_sid", date_sid(parse_interval_start(col("ds_interval")))
    )
    num_files = files_per_date or feed_df.sparkSession.sparkContext.defaultParallelism
    salt = pmod(xxhash64(*feed_df.columns), lit(num_files))
    repartitioned_df = dated_df.repartition("utc_date_sid", salt)
    writer = repartitioned_df.writeStream.format("parquet").partitionBy("utc_date_sid")
    return start(writer.option("path", f"{folder}/rows"), f"{folder}/stream", every)


def upsert_latest_versions(
    feed_df: DataFrame,
    datasets_df: DataFrame,
    feed_name: str,
    fact_table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each interval's rows from the highest ready dataset serial that has delivered data.

    A dataset may span several batches. A late-arriving older version triggers no rewrite.
    ``fact_table`` must have ``dataset_serial`` and ``utc_timestamp`` columns and be partitioned by
    UTC time IDs.
    """
    serial_col = "dataset_serial"
    ready_df = datasets_df.filter((col("feed_name") == feed_name) & is_ready())

    def get_latest_serials(versions_df: DataFrame) -> DataFrame:
        return versions_df.groupBy("start_timestamp").agg(
            F.max(serial_col).alias(serial_col)
        )

    def merge_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        batch_versions_df = materialize(
            get_latest_serials(
                ready_df.join(batch_df.select(serial_col).distinct(), serial_col)
            )
        )
        dated_df = conform(
            batch_versions_df.withColumns(utc_time_id_columns(col("start_timestamp"))),
            fact_table.schema,
        )
        existing_df = fact_table.read(fact_table.partitions_of(dated_df))
        existing_versions_df = existing_df.selectExpr(
            "utc_timestamp AS start_timestamp", serial_col
        )
        latest_serials = measure_lookup(
            get_latest_serials(
                batch_versions_df.unionByName(existing_versions_df)
            ).select(serial_col)
        )
        feed_batch = build_feed_batch(
            join_lookup(batch_versions_df, latest_serials, [serial_col]), batch_df
        )
        retained_df = join_lookup(
            fact_table.read(feed_batch.partitions(fact_table)),
            latest_serials,
            [serial_col],
        )
        incoming_df = conform(with_metrics(feed_batch.rows), fact_table.schema)
        fact_table.replace_partitions(retained_df.union(incoming_df), marks=metadata)

    return merge_stream(
        select_table_columns(fact_table, feed_df, *FEED_COUNTERS, *FEED_AMOUNTS),
        fact_table,
        merge_batch,
        every,
    )


def track_deliveries(
    feed_df: DataFrame,
    datasets_df: DataFrame,
    state_table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Track the latest interval and dataset serial delivered for each feed and platform."""
    feed_names_df = datasets_df.select("dataset_serial", "feed_name")

    def get_high_watermarks(df: DataFrame) -> DataFrame:
        return df.groupBy("feed_name", "platform_id").agg(
            F.max("mark_value").alias("mark_value"),
            F.max("last_serial").alias("last_serial"),
        )

    def merge_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        deliveries_df = (
            batch_df.distinct()
            .join(feed_names_df, "dataset_serial")
            .withColumn("mark_value", parse_interval_start(col("ds_interval")))
            .withColumnRenamed("dataset_serial", "last_serial")
        )
        merge_partitions(
            state_table,
            materialize(get_high_watermarks(deliveries_df)),
            get_high_watermarks,
            metadata,
        )

    input_df = feed_df.select("dataset_serial", "platform_id", "ds_interval")
    return merge_stream(
        input_df.filter("platform_id IS NOT NULL"), state_table, merge_batch, every
    )
