"""Dimension and reference data loads: syncs, new members from feeds, exchange rates and CRM."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.parsing import read_time, detect_time_format
from tallyhouse.functions.time_ids import utc_now
from tallyhouse.jobs import rates
from tallyhouse.jobs.crm import Field, load_records
from tallyhouse.jobs.dimension_extend import (
    CARRIERS,
    TOPIC_BRIDGE,
    TOPIC_GROUPS,
    extend_carriers,
    extend_topic_groups,
)
from tallyhouse.jobs.dimension_sync import (
    EPOCH_MARK,
    Dimension,
    copy_table,
    dimensions_from_config,
    sync_dimension,
    sync_dimensions,
)
from tallyhouse.jobs.line_items import LINE_ITEM_KEYS, get_current_versions
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.plans.feeds import filter_created_before
from tallyhouse.plans.settings import Config, load_config, make_source_reader
from tallyhouse.session import create_local_df
from tallyhouse.sources.database import Database
from tallyhouse.sources.inputs import read_input
from tallyhouse.storage.warehouse import Warehouse

LINE_ITEM_DIM = Dimension(
    "line_item_dim", "line_item_history", LINE_ITEM_KEYS, stamp="sync_run"
)
LINE_ITEM_COLUMNS = (
    "line_item_nk",
    "platform_id",
    "version_no",
    "epoch",
    "advertiser_account_nk",
    "line_item_name",
    "pricing_model_code",
    "price",
    "start_date",
    "end_date",
)
SYNC_REPORT_SCHEMA = (
    "run_no int, dimension string, outcome string, target_rows bigint, mark bigint"
)


def snapshot_at_epoch(df: DataFrame, epoch: int | None) -> DataFrame:
    """Return rows up to a commit epoch, or all rows if it is None or there is no epoch column."""
    if epoch is None or "epoch" not in df.columns:
        return df
    return df.filter(col("epoch") <= epoch)


def dimension_sync(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    replay_at: Sequence[int] = (),
) -> DataFrame:
    """Sync the line item dimension with the latest versions in its history table.

    A new warehouse is first synced at each epoch in ``replay_at``.
    """
    history_df = read_input(spark, data_dir, LINE_ITEM_DIM.source)
    target = Warehouse(spark, warehouse_dir).table(LINE_ITEM_DIM.name)
    replay_epochs = () if EPOCH_MARK in target.marks else replay_at
    for epoch in (*replay_epochs, None):
        source_df = get_current_versions(snapshot_at_epoch(history_df, epoch))
        sync_dimension(
            LINE_ITEM_DIM, source_df.select("history_id", *LINE_ITEM_COLUMNS), target
        )
    return target.read().select("history_id", LINE_ITEM_DIM.stamp, *LINE_ITEM_COLUMNS)


def dimension_batch_sync(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    config: Config = None,
    only: str | None = None,
    replay_at: Sequence[int] = (),
    runs: int = 1,
) -> DataFrame:
    """Sync all configured dimensions, or the one named by ``only``, and report results per run.

    A new warehouse is first synced at each epoch in ``replay_at``. The sync is then executed
    ``runs`` times; a second run shows whether the first missed any changes. Sources are read from
    the configured ``database`` if there is one, otherwise from ``data_dir``.
    """
    settings = load_config(config)
    warehouse = Warehouse(spark, warehouse_dir)
    dimensions = dimensions_from_config(settings["dimensions"])
    read_source = make_source_reader(spark, data_dir, settings)

    def read_at_epoch(epoch: int | None, name: str) -> DataFrame:
        return snapshot_at_epoch(read_source(name), epoch)

    is_initial_load = not any(
        warehouse.table(dimension.name).exists for dimension in dimensions
    )
    epochs = [*(replay_at if is_initial_load else ()), *[None] * runs]
    reports = [
        (run_no, *report)
        for run_no, epoch in enumerate(epochs, start=1)
        for report in sync_dimensions(
            dimensions, partial(read_at_epoch, epoch), warehouse, only
        )
    ]
    return create_local_df(spark, reports, SYNC_REPORT_SCHEMA)


def copy_source_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    table: str,
    config: Config = None,
) -> DataFrame:
    """Fully refresh a table from the source of the same name. The schemas must be compatible."""
    target = Warehouse(spark, warehouse_dir).table(table)
    copy_table(make_source_reader(spark, data_dir, load_config(config))(table), target)
    return target.read()


def extract_from_database(
    spark: SparkSession,
    config: str,
    source: str,
    row_id: str | None = None,
    slices: int = 10,
) -> DataFrame:
    """Read a table or query from the configured database.

    If ``row_id`` is given, the table is read in parallel, partitioned on that column.
    """
    database = Database.from_config(load_config(config)["database"])
    if row_id:
        return database.read_slices(spark, source, row_id, slices)
    return database.read(spark, source)


def carrier_dim_extend(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Insert the feed's new carrier code lists into the dimension and return the inserted rows."""
    existing_df = read_input(spark, data_dir, "carrier_dim")
    carriers = Warehouse(spark, warehouse_dir).imported(CARRIERS, existing_df)
    return extend_carriers(
        read_input(spark, data_dir, "feed_rows"), carriers, now or utc_now()
    )


def topic_group_dim_extend(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    replay_at: Sequence[datetime] = (),
) -> DataFrame:
    """Assign group IDs to the feed's topic lists and return the group-to-topic bridge table.

    A new warehouse first processes the datasets created before each timestamp in ``replay_at``,
    so that IDs follow the order in which groups appeared.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    groups = warehouse.table(TOPIC_GROUPS)
    bridge = warehouse.table(TOPIC_BRIDGE)
    feed_df = read_input(spark, data_dir, "feed_rows").select(
        "dataset_serial", "content_topics"
    )
    final_run_no = None
    if not groups.exists:
        datasets_df = read_input(spark, data_dir, "feed_datasets")
        for run_no, cutoff in enumerate(replay_at, start=1):
            serials_df = filter_created_before(datasets_df, cutoff).select(
                "dataset_serial"
            )
            replay_df = join_lookup(
                feed_df, serials_df, serials_df.columns, "left_semi"
            )
            extend_topic_groups(replay_df, groups, bridge, run_no)
        final_run_no = len(replay_at) + 1
    extend_topic_groups(feed_df, groups, bridge, final_run_no)
    return bridge.read()


def currency_rate_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Load the downloaded exchange rate files into the typed daily rate table."""
    lines_df = read_input(spark, data_dir, "rate_lines")
    warehouse = Warehouse(spark, warehouse_dir)
    return rates.load_rates(
        lines_df, rates.split_quote_lines(lines_df), warehouse, start, end
    ).read()


def load_rate_folder(
    spark: SparkSession,
    folder: str,
    warehouse_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Load the daily rate table directly from a folder of downloaded CSV files."""
    files_df, quotes_df = rates.read_rate_files(spark, folder)
    return rates.load_rates(
        files_df, quotes_df, Warehouse(spark, warehouse_dir), start, end
    ).read()


def rate_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dates whose exchange rates must be downloaded again."""
    return rates.check_daily_completeness(read_input(spark, data_dir, "rate_lines"))


def crm_account_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    config: Config = None,
) -> DataFrame:
    """Stage CRM accounts, cast them to the configured types and write them to the warehouse."""
    fields = [Field(**field) for field in load_config(config)["crm"]["account_fields"]]
    accounts_df = read_input(spark, data_dir, "crm_accounts")
    return load_records(
        "crm_account", accounts_df, fields, Warehouse(spark, warehouse_dir)
    ).read()


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each account's last activity timestamp and report the format it matched."""
    last_activity = col("last_activity")
    return read_input(spark, data_dir, "crm_accounts").select(
        "account_id",
        read_time(last_activity).alias("activity_time"),
        detect_time_format(last_activity).alias("matched_format"),
    )
