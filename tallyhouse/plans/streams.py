"""Streaming jobs, each of which reads one input's Parquet files as they arrive in ``inbox``.

Each plan processes the files added since its checkpoint, stops, and returns a view of its table.
Set ``every`` to a trigger interval such as '5 minutes' to keep the query running instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyhouse.jobs.line_items import COMMIT_ORDER, LINE_ITEM_KEYS
from tallyhouse.jobs.periods import LOCAL_DAY, UTC_DAY
from tallyhouse.operators.aggregate import sums, totals
from tallyhouse.plans.feeds import FEED_FACT_COLUMNS
from tallyhouse.plans.settings import TOTAL_TYPE, load_stored_fact
from tallyhouse.sources.inputs import (
    AMOUNT_COLUMNS,
    INPUT_SCHEMAS,
    read_input,
    stream_input,
)
from tallyhouse.storage.table import TableSpec
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming import changes, feeds, logs
from tallyhouse.streaming.sink import BUCKET_COLUMN, MAX_BUCKET_BYTES
from tallyhouse.streaming.totals import maintain_running_totals, publish_closed_periods

LIVE_TRAFFIC = TableSpec(
    "live_traffic_fact",
    f"""utc_datehour_sid int, utc_timestamp timestamp_ntz, dataset_serial bigint,
        {FEED_FACT_COLUMNS}""",
    ("utc_datehour_sid",),
)
LIVE_DAYS = UTC_DAY.table(
    "live_day_totals",
    f"""utc_date_sid int, platform_id bigint, currency string, closed boolean, tot_rows bigint,
        tot_impressions bigint, tot_clicks bigint, tot_spend {TOTAL_TYPE}""",
)
PUBLISHER_DAYS = LOCAL_DAY.table(
    "publisher_day",
    """instance_date_sid int, platform_timezone string, publisher_account_nk bigint,
       tot_rows bigint, tot_requests bigint, tot_impressions bigint, tot_clicks bigint""",
)
UNFINISHED_PUBLISHER_DAYS = TableSpec("publisher_day_unfinished", PUBLISHER_DAYS.schema)
LIVE_LINE_ITEMS = TableSpec(
    "live_line_item_dim",
    """line_item_nk bigint, platform_id bigint, history_id bigint, version_no int, epoch bigint,
       advertiser_account_nk bigint, line_item_name string, pricing_model_code string,
       price decimal(18,6), bucket int""",
    (BUCKET_COLUMN,),
)
TRAFFIC_METRICS = ["tot_impressions", "tot_clicks"]


def follow_feed_files(
    spark: SparkSession, inbox: str, warehouse_dir: str, every: str | None = None
) -> DataFrame:
    """Stage incoming feed rows by date exactly once and return totals per dataset and date."""
    staging_dir = f"{warehouse_dir}/staging/feed_rows"
    feeds.stage_by_date(
        stream_input(spark, inbox, "feed_rows"), staging_dir, every
    ).awaitTermination()
    staged_df = spark.read.schema(
        f"{INPUT_SCHEMAS['feed_rows']}, utc_date_sid int"
    ).parquet(f"{staging_dir}/rows")
    renamed_df = staged_df.withColumnsRenamed(
        {name.removeprefix("tot_"): name for name in TRAFFIC_METRICS}
    )
    return totals(renamed_df, ["dataset_serial", "utc_date_sid"], TRAFFIC_METRICS)


def follow_traffic(
    spark: SparkSession,
    inbox: str,
    warehouse_dir: str,
    data_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each traffic hour and return totals per hour and platform."""
    fact_table = Warehouse(spark, warehouse_dir).table(LIVE_TRAFFIC)
    feed_stream = stream_input(spark, inbox, "feed_rows")
    datasets = read_input(spark, data_dir, "feed_datasets")
    feeds.upsert_latest_versions(
        feed_stream, datasets, "traffic_hourly", fact_table, every
    ).awaitTermination()
    return totals(
        fact_table.read(),
        ["utc_datehour_sid", "platform_id", "dataset_serial"],
        TRAFFIC_METRICS,
    )


def follow_deliveries(
    spark: SparkSession,
    inbox: str,
    warehouse_dir: str,
    data_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Track the latest delivered interval per platform and feed."""
    watermark_table = Warehouse(spark, warehouse_dir).table(feeds.DELIVERY_WATERMARKS)
    feed_stream = stream_input(spark, inbox, "feed_rows")
    datasets = read_input(spark, data_dir, "feed_datasets")
    feeds.track_deliveries(
        feed_stream, datasets, watermark_table, every
    ).awaitTermination()
    return watermark_table.read()


def follow_day_totals(
    spark: SparkSession, inbox: str, warehouse_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain running totals per UTC day, platform and currency from incoming facts."""
    daily_table = Warehouse(spark, warehouse_dir).table(LIVE_DAYS)
    maintain_running_totals(
        stream_input(spark, inbox, "hourly_fact"), daily_table, every
    ).awaitTermination()
    return daily_table.read().withColumnRenamed("tot_rows", "row_count")


def follow_publisher_days(
    spark: SparkSession, inbox: str, warehouse_dir: str, every: str | None = None
) -> DataFrame:
    """Publish daily totals per publisher and time zone once event time passes local midnight."""
    warehouse = Warehouse(spark, warehouse_dir)
    daily_table = warehouse.table(PUBLISHER_DAYS)
    open_days_table = warehouse.table(UNFINISHED_PUBLISHER_DAYS)
    fact_stream = stream_input(spark, inbox, "hourly_fact")
    publish_closed_periods(
        fact_stream, daily_table, open_days_table, LOCAL_DAY, every
    ).awaitTermination()
    return daily_table.read().withColumnRenamed("tot_rows", "row_count")


def follow_line_items(
    spark: SparkSession,
    inbox: str,
    warehouse_dir: str,
    every: str | None = None,
    buckets: int = 16,
    bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Upsert incoming versions into the current line item dimension.

    Each micro-batch rewrites the affected ``buckets``, which are split above ``bucket_bytes``.
    """
    dimension_table = Warehouse(spark, warehouse_dir).table(LIVE_LINE_ITEMS)
    version_stream = stream_input(spark, inbox, "line_item_history")
    changes.upsert_dimension(
        version_stream,
        dimension_table,
        LINE_ITEM_KEYS,
        COMMIT_ORDER,
        buckets,
        every,
        bucket_bytes,
    ).awaitTermination()
    return dimension_table.read().drop(BUCKET_COLUMN)


def follow_revenue_patches(
    spark: SparkSession,
    inbox: str,
    warehouse_dir: str,
    data_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Apply incoming revenue patches to the fact table and return the corrected daily totals."""
    fact_table = load_stored_fact(
        Warehouse(spark, warehouse_dir), read_input(spark, data_dir, "hourly_fact")
    )
    patch_stream = stream_input(spark, inbox, "revenue_patches")
    changes.apply_patches(patch_stream, fact_table, every).awaitTermination()
    facts = fact_table.read()
    return facts.groupBy("utc_date_sid", "platform_id", "currency").agg(
        count("*").alias("row_count"),
        count("patch_id").alias("patched_rows"),
        *sums(facts, AMOUNT_COLUMNS),
    )


def follow_log_errors(
    spark: SparkSession, inbox: str, warehouse_dir: str, every: str | None = None
) -> DataFrame:
    """Collect the distinct errors per log from incoming log lines."""
    error_table = Warehouse(spark, warehouse_dir).table(logs.LOG_ERRORS)
    # Files that arrive together may be out of line order, so process them in one micro-batch.
    log_stream = stream_input(spark, inbox, "job_logs", batch_bytes=None)
    logs.collect_errors(log_stream, error_table, every=every).awaitTermination()
    return logs.summarize_errors(error_table)
