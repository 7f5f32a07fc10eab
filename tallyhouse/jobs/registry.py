"""Query the publisher's dataset registry for loadable and pending datasets.

A feed publishes one dataset per interval and may republish an interval with a higher serial.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lag,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.time_ids import DAY, HOUR, date_sid, timestamp_literal
from tallyhouse.operators.aggregate import latest
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.operators.running import get_block_id, add_running_aggregate

INTERVAL_KEYS = ("feed_name", "start_timestamp")
SETTLING_TIME = timedelta(minutes=61)


def is_ready() -> Column:
    return col("dataset_status").eqNullSafe("READY")


def has_files() -> Column:
    return size("data_files") > 0


def filter_before_first_blocker(datasets: DataFrame, blockers: DataFrame) -> DataFrame:
    """Keep each feed's datasets with a serial below the lowest serial among its ``blockers``."""
    first_blockers = blockers.groupBy("feed_name").agg(
        F.min("dataset_serial").alias("_obstacle")
    )
    return (
        datasets.join(first_blockers, "feed_name", "left")
        .filter("_obstacle IS NULL OR dataset_serial < _obstacle")
        .select(*datasets.columns)
    )


def filter_usable_datasets(datasets: DataFrame) -> DataFrame:
    """Keep each feed's datasets before its first non-ready one, which a load must not skip."""
    return filter_before_first_blocker(datasets, datasets.filter(~is_ready()))


def get_latest_versions(datasets: DataFrame) -> DataFrame:
    """Return the dataset with the highest serial for each feed and interval."""
    return latest(datasets, INTERVAL_KEYS, ["dataset_serial"])


def describe_latest(datasets: DataFrame) -> DataFrame:
    """Return the latest usable version of each interval, with its locators in file index order."""
    versions = filter_usable_datasets(datasets).selectExpr(
        *INTERVAL_KEYS,
        """struct(dataset_serial, revision, feed_schema.version_no AS schema_version,
                  transform(data_files, f -> struct(f.file_index, f.locator)) AS files
           ) AS version""",
    )
    return (
        versions.groupBy(*INTERVAL_KEYS)
        .agg(
            max_by("version", "version.dataset_serial").alias("version"),
            count("*").alias("versions_seen"),
        )
        .select(
            *INTERVAL_KEYS,
            "version.dataset_serial",
            "version.revision",
            "version.schema_version",
            "versions_seen",
            size("version.files").alias("file_count"),
            array_join(sort_array("version.files")["locator"], ",").alias("locators"),
        )
    )


def classify_arrivals(datasets: DataFrame) -> DataFrame:
    """Classify each ready dataset as 'sequential', 'gap' or 'republish'.

    Each dataset is compared with the highest interval start that arrived before it, because a
    load's watermark never moves backwards.
    """
    with_watermark = add_running_aggregate(
        datasets.filter(is_ready()).select(
            "dataset_serial", *INTERVAL_KEYS, "readable_interval"
        ),
        "mark_before",
        F.max,
        col("start_timestamp"),
        keys=["feed_name"],
        order=["dataset_serial"],
        block=get_block_id("dataset_serial"),
        include_current=False,
    )
    interval_length = when(col("readable_interval").contains("_"), lit(HOUR)).otherwise(
        lit(DAY)
    )
    time_delta = col("start_timestamp") - col("mark_before")
    arrival_type = when(time_delta > interval_length, "gap").when(
        time_delta < interval_length, "republish"
    )
    return with_watermark.select(
        "dataset_serial",
        *INTERVAL_KEYS,
        "mark_before",
        arrival_type.otherwise("sequential").alias("arrival"),
    )


def get_pending_datasets(datasets: DataFrame, checkpoint: DataFrame) -> DataFrame:
    """Return the datasets a restarted load has yet to process, numbered per feed in time order."""
    latest_versions = get_latest_versions(
        filter_usable_datasets(datasets).select(
            "dataset_serial", *INTERVAL_KEYS, "data_files"
        )
    )
    pending = latest_versions.join(checkpoint, "dataset_serial", "left_anti")
    with_load_order = add_running_aggregate(
        pending,
        "load_order",
        F.sum,
        lit(1).cast("bigint"),
        keys=["feed_name"],
        order=["start_timestamp"],
        block=date_sid(col("start_timestamp")),
    )
    watermarks = checkpoint.groupBy("feed_name").agg(
        F.max("start_timestamp").alias("mark")
    )
    return with_load_order.join(watermarks, "feed_name", "left").select(
        "dataset_serial",
        *INTERVAL_KEYS,
        when(has_files(), "load").otherwise("record_only").alias("action"),
        "load_order",
        coalesce(col("start_timestamp") <= col("mark"), lit(False)).alias(
            "is_republish"
        ),
    )


def backlog(datasets: DataFrame, checkpoint: DataFrame, now: datetime) -> DataFrame:
    """Count the contiguous settled intervals after each feed's latest checkpointed interval.

    The count aggregates an array with one small struct per interval since the checkpoint, so the
    array size is bounded by elapsed time: a one-year outage of an hourly feed gives 8,760 elements.
    """
    latest_checkpoints = latest(
        checkpoint.select("dataset_serial", *INTERVAL_KEYS),
        ["feed_name"],
        ["start_timestamp", "dataset_serial"],
    ).toDF("checkpoint_serial", "feed_name", "checkpoint_start")
    new_datasets = datasets.join(latest_checkpoints, "feed_name").filter(
        "dataset_serial > checkpoint_serial"
    )
    start = col("start_timestamp")
    is_settled = (col("record_count") > 0) & (
        col("date_created") <= timestamp_literal(now - SETTLING_TIME)
    )
    interval_struct = struct(
        start.alias("start"), (start - (col("end_timestamp") - start)).alias("follows")
    )
    candidates = filter_usable_datasets(new_datasets).select(
        "dataset_serial",
        *INTERVAL_KEYS,
        "readable_interval",
        when(is_settled, interval_struct).alias("link"),
    )
    pending_intervals = (
        get_latest_versions(candidates)
        .groupBy("feed_name")
        .agg(
            sort_array(collect_list("link")).alias("links"),
            max_by("readable_interval", "start_timestamp").alias("latest_interval"),
        )
    )

    def build_backlog_state(interval_count: Column, last_start: Column) -> Column:
        return struct(interval_count.alias("backlog"), last_start.alias("chain_end"))

    backlog_state = aggregate(
        coalesce("links", array()),
        build_backlog_state(lit(0).cast("bigint"), col("checkpoint_start")),
        lambda acc, interval: when(
            interval.follows == acc.chain_end,
            build_backlog_state(acc.backlog + 1, interval.start),
        ).otherwise(acc),
    )
    return (
        latest_checkpoints.join(pending_intervals, "feed_name", "left")
        .withColumn("chain", backlog_state)
        .select(
            "feed_name",
            "checkpoint_serial",
            "checkpoint_start",
            "chain.*",
            coalesce("latest_interval", lit("N/A")).alias("latest_interval"),
        )
    )


def reconcile_row_counts(datasets: DataFrame, rows: DataFrame) -> DataFrame:
    """Compare each ready dataset's declared row count with its file counts and received rows.

    ``outcome`` is 'complete', 'short', 'surplus', or 'inconsistent' if the dataset's declared
    count differs from the total declared by its files.
    """
    actual_counts = rows.groupBy("dataset_serial").agg(count("*").alias("arrived_rows"))
    with_counts = datasets.filter(is_ready()).join(
        actual_counts, "dataset_serial", "left"
    )
    return with_counts.selectExpr(
        "dataset_serial",
        *INTERVAL_KEYS,
        "record_count AS claimed_rows",
        "aggregate(data_files, 0L, (n, f) -> n + coalesce(f.record_count, 0)) AS file_rows",
        "coalesce(arrived_rows, 0) AS arrived_rows",
    ).selectExpr(
        "*",
        """CASE WHEN claimed_rows != file_rows THEN 'inconsistent'
                WHEN arrived_rows < claimed_rows THEN 'short'
                WHEN arrived_rows > claimed_rows THEN 'surplus'
                ELSE 'complete' END AS outcome""",
    )


def diff_republished_datasets(
    datasets: DataFrame, rows: DataFrame, compare_columns: Sequence[str]
) -> DataFrame:
    """Summarise the changes between each republished dataset and its previous version.

    Rows are compared as multisets on ``compare_columns``. Each row is counted in the one or two
    comparisons that involve its dataset, which avoids a row-level join between versions.
    """
    previous_serial = lag("dataset_serial").over(
        Window.partitionBy(*INTERVAL_KEYS).orderBy("dataset_serial")
    )
    version_pairs = (
        datasets.filter(is_ready() & has_files())
        .select(
            "dataset_serial", previous_serial.alias("previous_serial"), *INTERVAL_KEYS
        )
        .dropna(subset="previous_serial")
    )
    comparison_lookup = version_pairs.selectExpr(
        "dataset_serial AS comparison",
        "stack(2, dataset_serial, true, previous_serial, false) AS (dataset_serial, is_new)",
    )
    projected_rows = rows.select(
        *dict.fromkeys(["dataset_serial", "impressions", *compare_columns])
    )
    row_counts = (
        join_lookup(projected_rows, comparison_lookup, ["dataset_serial"])
        .groupBy("comparison", *compare_columns)
        .agg(
            count_if("is_new").alias("now"),
            count_if(~col("is_new")).alias("before"),
            expr("sum(IF(is_new, impressions, -impressions))").alias("shift"),
        )
    )
    changes = row_counts.groupBy(col("comparison").alias("dataset_serial")).agg(
        expr("sum(least(before, now))").alias("rows_same"),
        expr("sum(greatest(before - now, 0))").alias("rows_removed"),
        expr("sum(greatest(now - before, 0))").alias("rows_added"),
        F.sum("shift").alias("impressions_change"),
    )
    return version_pairs.join(changes, "dataset_serial", "left").fillna(
        0, changes.columns[1:]
    )
