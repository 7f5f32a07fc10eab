"""Feed ingestion and reports on the publisher's dataset registry."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from tallyhouse.functions.parsing import parse_interval_start
from tallyhouse.functions.time_ids import (
    DAY,
    timestamp_literal,
    utc_now,
    utc_time_id_columns,
)
from tallyhouse.jobs import registry
from tallyhouse.jobs.checkpoint import (
    read_all_checkpoints,
    checkpoint_spec,
    upsert_checkpoint,
)
from tallyhouse.jobs.dimension_extend import (
    CARRIERS,
    TOPIC_BRIDGE,
    TOPIC_GROUPS,
    extend_carriers,
    extend_topic_groups,
    with_dimension_ids,
)
from tallyhouse.jobs.feed_config import job_from_config
from tallyhouse.jobs.feed_load import (
    FeedJob,
    load_feed,
    reload_interval,
    with_metrics,
    with_platform_zone,
)
from tallyhouse.jobs.periods import UTC_DAY, UTC_MONTH
from tallyhouse.jobs.preconditions import (
    BLOCKED_DATASETS,
    Precondition,
    evaluate_preconditions,
    make_rate_enricher,
    make_row_count_enricher,
)
from tallyhouse.jobs.shared_fact import load_shared_fact
from tallyhouse.operators.aggregate import sums
from tallyhouse.operators.conform import conform
from tallyhouse.operators.ids import get_id_range, add_row_numbers
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.operators.merge import upsert
from tallyhouse.plans.settings import (
    TOTAL_TYPE,
    Config,
    read_referenced_inputs,
    load_config,
)
from tallyhouse.sources.inputs import COUNTER_COLUMNS, build_columns_ddl, read_input
from tallyhouse.sources.versions import read_with_latest_schema
from tallyhouse.storage.table import TableSpec
from tallyhouse.storage.warehouse import Warehouse

FEED_FACT_COLUMNS = f"""
    platform_id bigint, publisher_account_nk bigint, ad_unit_nk bigint,
    advertiser_account_nk bigint, line_item_nk bigint, country_code string, currency string,
    {build_columns_ddl(COUNTER_COLUMNS, "bigint")}, tot_publisher_revenue decimal(18,6), tot_spend decimal(18,6)"""

TRAFFIC_FACT = TableSpec(
    "traffic_fact",
    f"""row_sid bigint, dataset_serial bigint, utc_timestamp timestamp_ntz, utc_date_sid int,
        utc_hour_sid int, platform_timezone string, {FEED_FACT_COLUMNS}""",
    ("utc_date_sid", "utc_hour_sid"),
)
TRAFFIC_DAYS = UTC_DAY.table(
    "traffic_day",
    f"""utc_date_sid int, platform_id bigint, publisher_account_nk bigint, country_code string,
        {build_columns_ddl(COUNTER_COLUMNS, "bigint")}""",
)
BILLING_FACT = UTC_DAY.table(
    "billing_fact", f"dataset_serial bigint, utc_date_sid int, {FEED_FACT_COLUMNS}"
)
BILLING_MONTHS = UTC_MONTH.table(
    "billing_month",
    f"""utc_month_sid int, utc_rollup_date timestamp_ntz, platform_id bigint,
        publisher_account_nk bigint, currency string, tot_requests bigint, tot_impressions bigint,
        tot_clicks bigint, tot_spend {TOTAL_TYPE}""",
)
BID_FACT = TableSpec(
    "bid_fact",
    f"""dataset_serial bigint, utc_date_sid int, utc_hour_sid int, carrier_sid bigint,
        group_sid bigint, {FEED_FACT_COLUMNS}""",
    ("utc_date_sid", "utc_hour_sid"),
)
SHARED_FACT = TableSpec(
    "traffic_and_conversion_fact",
    f"""utc_datehour_sid int, dataset_serial bigint, platform_id bigint, ad_unit_nk bigint,
        line_item_nk bigint, {build_columns_ddl(COUNTER_COLUMNS, "bigint")}, utc_timestamp timestamp_ntz""",
    ("utc_datehour_sid",),
)
# Per-feed predicates matching the other feed's stored rows, which are preserved on a republish.
CARRY_OVER_FILTERS = {
    "traffic_hourly": "try_add(tot_view_conversions, tot_click_conversions) > 0",
    "conversion_hourly": "try_add(tot_view_conversions, tot_click_conversions) = 0",
}
BILLING_JOB = FeedJob(
    "billing_daily", BILLING_FACT, DAY, rollups=[(BILLING_MONTHS, UTC_MONTH)]
)

EXPORT_SCHEMA = """tot_spend decimal(10,2), tot_requests smallint, tot_viewable bigint,
                   platform_id string, country_code string, dataset_serial bigint"""
EXPORT_SOURCES = {
    "spend": "tot_spend",
    "requests": "tot_requests",
    "viewable": "tot_viewable",
}


def build_traffic_job(platforms: DataFrame) -> FeedJob:
    """Build the hourly traffic job, which adds the platform time zone and an ID to each row."""
    return FeedJob(
        "traffic_hourly",
        TRAFFIC_FACT,
        transform=lambda df: with_platform_zone(with_metrics(df), platforms),
        row_id="row_sid",
    )


def _read_feed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "feed_datasets"), read_input(
        spark, data_dir, "feed_rows"
    )


def filter_created_before(datasets_df: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the datasets created before ``cutoff``, or no rows if it is None."""
    return datasets_df.filter(col("date_created") < timestamp_literal(cutoff))


def hourly_fact_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    gated: bool = False,
) -> DataFrame:
    """Load every published hour of the traffic feed once, overwriting republished hours.

    If ``gated`` is set, loading stops at the first dataset that fails a standard precondition.
    """
    job = build_traffic_job(read_input(spark, data_dir, "platform_dim"))
    if gated:
        job = replace(job, preconditions=build_standard_preconditions(spark, data_dir))
    return load_feed(
        job, *_read_feed(spark, data_dir), Warehouse(spark, warehouse_dir)
    ).read()


def reload_traffic_hour(
    spark: SparkSession, data_dir: str, warehouse_dir: str, interval: str
) -> DataFrame:
    """Reload one hour of the traffic fact, named like 2024-10-31_07, on an operator's request."""
    job = build_traffic_job(read_input(spark, data_dir, "platform_dim"))
    warehouse = Warehouse(spark, warehouse_dir)
    return reload_interval(
        job, interval, *_read_feed(spark, data_dir), warehouse
    ).read()


def feed_load_with_rollup(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    replay_at: Sequence[datetime] = (),
) -> DataFrame:
    """Load the traffic feed, roll up days as they close or change, and return the daily rollup.

    The load is first run as of each timestamp in ``replay_at`` to backfill history
    incrementally.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    datasets_df, feed_df = _read_feed(spark, data_dir)
    platforms_df = read_input(spark, data_dir, "platform_dim")
    job = replace(build_traffic_job(platforms_df), rollups=[(TRAFFIC_DAYS, UTC_DAY)])
    for cutoff in replay_at:
        load_feed(
            job,
            filter_created_before(registry.filter_usable_datasets(datasets_df), cutoff),
            feed_df,
            warehouse,
        )
    load_feed(job, datasets_df, feed_df, warehouse)
    return warehouse.table(TRAFFIC_DAYS).read()


def daily_feed_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the daily billing feed and return the rollup of completed months."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_feed(BILLING_JOB, *_read_feed(spark, data_dir), warehouse)
    return warehouse.table(BILLING_MONTHS).read()


def configured_feed_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    config: Config = None,
    feed: str = "audience_daily",
    interval: str | None = None,
) -> DataFrame:
    """Load a feed defined in the configuration, or reload a single ``interval``.

    Returns the coarsest rollup, or the fact table if the feed has no rollups.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    feed_config = load_config(config)["feeds"][feed]
    job = job_from_config(
        feed,
        feed_config,
        read_referenced_inputs(spark, data_dir, feed_config),
        warehouse,
    )
    datasets_df = read_input(spark, data_dir, "feed_datasets")
    if "source" in feed_config:
        feed_df = read_with_latest_schema(spark, feed_config["source"])
    else:
        feed_df = read_input(spark, data_dir, "feed_rows")
    if interval:
        reload_interval(job, interval, datasets_df, feed_df, warehouse)
    else:
        load_feed(job, datasets_df, feed_df, warehouse)
    return warehouse.table(job.rollups[-1][0] if job.rollups else job.target).read()


def shared_fact_republish(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the traffic and conversion feeds into one fact table, preserving each other's rows."""
    fact_table = Warehouse(spark, warehouse_dir).table(SHARED_FACT)
    load_shared_fact(fact_table, CARRY_OVER_FILTERS, *_read_feed(spark, data_dir))
    return fact_table.read().drop("utc_timestamp")


def bid_load_with_dimensions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Load the bid feed after adding its new carriers and topic groups to the dimensions.

    Returns totals by day and carrier name, with names looked up by surrogate key.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    carriers = warehouse.imported(CARRIERS, read_input(spark, data_dir, "carrier_dim"))
    groups = warehouse.table(TOPIC_GROUPS)
    bridge = warehouse.table(TOPIC_BRIDGE)
    job = FeedJob(
        "bid_hourly",
        BID_FACT,
        before_load=[
            partial(extend_carriers, carriers=carriers, now=now or utc_now()),
            partial(extend_topic_groups, groups=groups, bridge=bridge),
        ],
        transform=lambda df: with_dimension_ids(with_metrics(df), carriers, groups),
    )
    facts_df = load_feed(job, *_read_feed(spark, data_dir), warehouse).read()
    carrier_names_df = carriers.read().select("carrier_sid", "carrier_name")
    enriched_df = join_lookup(facts_df, carrier_names_df, ["carrier_sid"], "left")
    return enriched_df.groupBy("utc_date_sid", "carrier_name").agg(
        count("*").alias("row_count"),
        count_distinct("group_sid").alias("topic_groups"),
        *sums(enriched_df, ["tot_requests", "tot_impressions"]),
    )


def latest_ready_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each interval before its feed's first non-ready dataset."""
    return registry.describe_latest(read_input(spark, data_dir, "feed_datasets"))


def classify_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ready dataset as arriving in sequence, after a gap or as a republish."""
    return registry.classify_arrivals(read_input(spark, data_dir, "feed_datasets"))


def unloaded_datasets(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stopped_at: datetime | None = None,
) -> DataFrame:
    """Return the pending datasets and the order in which to process them on restart.

    If the warehouse has no checkpoints, usable datasets created before ``stopped_at`` are treated
    as already loaded. Without ``stopped_at``, none are.
    """
    datasets_df = read_input(spark, data_dir, "feed_datasets")
    checkpoint_df = read_all_checkpoints(Warehouse(spark, warehouse_dir))
    if checkpoint_df is None:
        checkpoint_df = filter_created_before(
            registry.filter_usable_datasets(datasets_df), stopped_at
        )
    return registry.get_pending_datasets(datasets_df, checkpoint_df)


def feed_status_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stopped_at: datetime | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Upsert and return each feed's backlog: the number of intervals pending after its checkpoint.

    If the warehouse has no checkpoints, ready datasets created before ``stopped_at`` are treated
    as already loaded. Without ``stopped_at``, none are.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    datasets_df = read_input(spark, data_dir, "feed_datasets")
    checkpoint_df = read_all_checkpoints(warehouse)
    if checkpoint_df is None:
        checkpoint_df = filter_created_before(
            datasets_df.filter(registry.is_ready()), stopped_at
        )
    backlog_df = registry.backlog(datasets_df, checkpoint_df, now or utc_now())
    status = warehouse.table("feed_status")
    status.overwrite(
        upsert(status.read(), backlog_df, ["feed_name"])
        if status.exists
        else backlog_df
    )
    return status.read()


def checkpoint_upsert(
    spark: SparkSession,
    data_dir: str,
    first_run_until: datetime,
    second_run_from: datetime,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Upsert ready datasets into a checkpoint in two runs. Creation time ranges may overlap."""
    datasets_df, feed_df = _read_feed(spark, data_dir)
    ready_df = datasets_df.filter(registry.is_ready())
    checkpoint = Warehouse(spark, warehouse_dir).table(checkpoint_spec("all_feeds"))
    upsert_checkpoint(
        checkpoint, filter_created_before(ready_df, first_run_until), feed_df, run_no=1
    )
    recent_df = ready_df.filter(
        col("date_created") >= timestamp_literal(second_run_from)
    )
    upsert_checkpoint(checkpoint, recent_df, feed_df, run_no=2)
    return checkpoint.read()


def build_standard_preconditions(
    spark: SparkSession, data_dir: str
) -> list[Precondition]:
    """Build the checks a dataset must pass before loading, with the cheapest to fix first."""
    rate_enricher = make_rate_enricher(read_input(spark, data_dir, "rate_lines"))
    row_count_enricher = make_row_count_enricher(
        read_input(spark, data_dir, "feed_rows"),
        read_input(spark, data_dir, "platform_dim"),
    )
    return [
        Precondition("has_files", "size(data_files) > 0"),
        Precondition("rates_present", "has_rates", rate_enricher),
        Precondition("rows_arrived", "arrived_rows > 0", row_count_enricher),
        Precondition(
            "platforms_known", "stray_rows <= 0.05 * arrived_rows", row_count_enricher
        ),
    ]


def ordered_preconditions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report whether each ready dataset can be loaded and its first failed precondition, if any."""
    ready_df = read_input(spark, data_dir, "feed_datasets").filter(registry.is_ready())
    blocked_table = Warehouse(spark, warehouse_dir).table(BLOCKED_DATASETS)
    return evaluate_preconditions(
        ready_df, build_standard_preconditions(spark, data_dir), blocked_table
    )


def dataset_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each ready dataset's row count with the count reported by the publisher."""
    return registry.reconcile_row_counts(*_read_feed(spark, data_dir))


def republish_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and impressions removed and added by each republished dataset."""
    keys = ["platform_id", "ad_unit_nk", "line_item_nk", "country_code"]
    return registry.diff_republished_datasets(
        *_read_feed(spark, data_dir), [*keys, "impressions", "clicks"]
    )


def interval_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive time partition keys for each feed interval, marking unparseable names 'invalid'."""
    interval = col("ds_interval")
    start = col("utc_timestamp")
    grain = (
        when(start.isNull(), "invalid")
        .when(interval.contains("_"), "hourly")
        .otherwise("daily")
    )
    return (
        read_input(spark, data_dir, "feed_rows")
        .groupBy(interval)
        .count()
        .withColumn("utc_timestamp", parse_interval_start(interval))
        .select(
            interval,
            grain.alias("grain"),
            start,
            *[sid.alias(column) for column, sid in utc_time_id_columns(start).items()],
            col("count").alias("row_count"),
        )
    )


def conform_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast feed rows to the narrower export schema and count failed casts."""
    feed_df = read_input(spark, data_dir, "feed_rows")
    return conform(
        feed_df, EXPORT_SCHEMA, EXPORT_SOURCES, count_failures_as="failed_casts"
    )


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, gapless surrogate keys to new fact rows.

    ``rising_sid`` counts up from the existing maximum and ``falling_sid`` down from the minimum.
    """
    keys = ["dataset_serial", "platform_id", "ad_unit_nk", "line_item_nk"]
    feed_df = read_input(spark, data_dir, "feed_rows")
    new_facts_df = feed_df.groupBy(*keys).agg(
        F.sum("impressions").alias("tot_impressions")
    )
    min_id, max_id = get_id_range(read_input(spark, data_dir, "hourly_fact"), "row_sid")
    return add_row_numbers(new_facts_df, keys, "rank").select(
        *new_facts_df.columns,
        (max_id + col("rank")).alias("rising_sid"),
        (min_id - col("rank")).alias("falling_sid"),
    )
