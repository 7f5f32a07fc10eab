"""Table maintenance: the partition manifest, retention, file layout and statistics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, inline, lit

from tallyhouse.functions.time_ids import utc_now
from tallyhouse.jobs import manifest, table_statistics
from tallyhouse.jobs.orphans import (
    find_orphans,
    exclude_deleted_folders,
    request_deletion,
)
from tallyhouse.jobs.patches import with_null_patch_columns
from tallyhouse.jobs.retention import RetentionPolicy, apply_retention, purge_manifest
from tallyhouse.jobs.stored_facts import find_missing_facts
from tallyhouse.operators.aggregate import sums, totals
from tallyhouse.plans.settings import (
    FACT_BY_DATE,
    STORED_FACT,
    Config,
    load_config,
    get_zone_file_limits,
)
from tallyhouse.sources.inputs import read_input
from tallyhouse.storage.catalog import analyse_table, publish_to_catalog
from tallyhouse.storage.table import UNPARTITIONED, Table, TableSpec
from tallyhouse.storage.upkeep import (
    catalog_name,
    register_table,
    refresh_partition_stats,
)
from tallyhouse.storage.warehouse import Warehouse

FACT_NAME = "mart.hourly_fact"
FACT_KEYS = ("utc_date_sid", "utc_hour_sid", "platform_timezone")
SKETCHED_COLUMNS = (
    "publisher_account_nk",
    "ad_unit_nk",
    "advertiser_account_nk",
    "line_item_nk",
    "row_sid",
)
REPORTED_METRICS = ("tot_impressions", "tot_spend")
LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)

MANIFEST = TableSpec("partition_status")
FACT_BY_ZONE = TableSpec("hourly_fact_by_zone", partition_by=("platform_timezone",))
PARTITION_STATISTICS = TableSpec("hourly_fact_statistics", partition_by=("run_no",))
DAY_SKETCHES = TableSpec("hourly_fact_sketches", partition_by=("utc_date_sid",))


def _get_stored_manifest(warehouse: Warehouse, data_dir: str) -> Table:
    return warehouse.imported(
        MANIFEST, read_input(warehouse.spark, data_dir, "partition_status")
    )


def _get_stored_table(warehouse: Warehouse, data_dir: str, name: str) -> Table:
    """Return a warehouse table by name, importing the hourly fact from the inputs on first use."""
    if name == STORED_FACT.name and not warehouse.table(name).exists:
        warehouse.imported(
            FACT_BY_DATE,
            with_null_patch_columns(read_input(warehouse.spark, data_dir, name)),
        )
    return warehouse.existing(name)


def _filter_existing_columns(table: Table, columns: Sequence[str]) -> list[str]:
    return [name for name in columns if name in table.schema.names]


def manifest_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's latest version and whether the manifest flags it correctly."""
    return manifest.get_current_versions(
        read_input(spark, data_dir, "partition_status")
    )


def partition_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all live partitions, with their partition specs parsed into named values."""
    return manifest.list_partitions(read_input(spark, data_dir, "partition_status"))


def manifest_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Reconcile the manifest with the hourly fact table's actual partitions."""
    warehouse = Warehouse(spark, warehouse_dir)
    facts = read_input(spark, data_dir, "hourly_fact")
    actions = manifest.refresh_manifest(
        _get_stored_manifest(warehouse, data_dir),
        FACT_NAME,
        facts,
        FACT_KEYS,
        now or utc_now(),
    )
    warehouse.load_state.record_run("manifest_refresh")
    return actions


def partition_purge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    config: Config = None,
    now: datetime | None = None,
    only: str | None = None,
) -> DataFrame:
    """Apply the configured retention to all tables in the manifest, or the one named by ``only``."""
    policies = {
        table: RetentionPolicy(**options)
        for table, options in load_config(config)["retention"].items()
    }
    warehouse = Warehouse(spark, warehouse_dir)
    now = now or utc_now()
    actions = purge_manifest(
        _get_stored_manifest(warehouse, data_dir), policies, now, only
    )
    warehouse.load_state.record_run("partition_purge")
    return actions


def orphan_file_cleanup(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    grace: timedelta = timedelta(hours=72),
    now: datetime | None = None,
    only: str | None = None,
    ask_to_delete: bool = False,
    root: str | None = None,
) -> DataFrame:
    """Find manifest folders referenced only by retired versions past the ``grace`` period.

    If ``ask_to_delete`` is set, also record deletion requests for them and remove the entries for
    folders under ``root`` that no longer exist.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    now = now or utc_now()
    if not (ask_to_delete or warehouse.table(MANIFEST).exists):
        return find_orphans(
            read_input(spark, data_dir, "partition_status"), now, grace, only
        )
    manifest_table = _get_stored_manifest(warehouse, data_dir)
    orphans = find_orphans(manifest_table.read(), now, grace, only)
    if ask_to_delete:
        request_deletion(orphans, warehouse, root, manifest_table)
    return orphans


def retired_versions(
    spark: SparkSession,
    warehouse_dir: str,
    grace: timedelta = timedelta(hours=72),
    now: datetime | None = None,
    ask_to_delete: bool = False,
) -> DataFrame:
    """Find warehouse table folders referenced only by retired versions past the ``grace`` period.

    If ``ask_to_delete`` is set, also record deletion requests for them and remove the entries for
    folders that no longer exist.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tables = warehouse.tables(with_companions=True)
    entries = exclude_deleted_folders(manifest.build_manifest(spark, tables), warehouse)
    orphans = find_orphans(entries, now or utc_now(), grace)
    if ask_to_delete:
        request_deletion(orphans, warehouse, warehouse.path)
    return orphans


def fact_retention_archive(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    config: Config = None,
    now: datetime | None = None,
    table: str = STORED_FACT.name,
) -> DataFrame:
    """Drop or archive a fact table's expired partitions and return each partition's location."""
    policy = RetentionPolicy(**load_config(config)["fact_retention"][table])
    warehouse = Warehouse(spark, warehouse_dir)
    live_table = _get_stored_table(warehouse, data_dir, table)
    apply_retention(live_table, policy, now or utc_now())
    archive_table = live_table.archive()

    keys = list(live_table.partition_by)
    metrics = _filter_existing_columns(live_table, REPORTED_METRICS)
    totals_dfs = [
        totals(source_table.read(), [*keys, lit(location).alias("location")], metrics)
        for location, source_table in {
            "live": live_table,
            "archive": archive_table,
        }.items()
    ]
    all_partitions = (
        live_table.ever_published().union(archive_table.ever_published()).distinct()
    )
    return all_partitions.join(
        reduce(DataFrame.union, totals_dfs), keys, "left"
    ).fillna({"location": "dropped", "row_count": 0})


def is_late() -> Column:
    return col("loaded_at") >= col("utc_timestamp") + lit(LATE_ARRIVAL_THRESHOLD)


def _load_fact_with_late_rows(warehouse: Warehouse, data_dir: str) -> Table:
    """Append missing late rows to the fact table, first creating it from on-time rows if needed."""
    fact_table = warehouse.table(FACT_BY_DATE)
    facts = with_null_patch_columns(
        read_input(warehouse.spark, data_dir, "hourly_fact")
    )
    if not fact_table.exists:
        fact_table.overwrite(facts.filter(~is_late()))
        fact_table.append(facts.filter(is_late()))
    elif (missing_df := find_missing_facts(fact_table, facts)) is not None:
        fact_table.append(missing_df.filter(is_late()))
    return fact_table


def append_late_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append missing late-arriving facts; return on-time and late row counts and totals per date."""
    facts = _load_fact_with_late_rows(Warehouse(spark, warehouse_dir), data_dir).read(
        UNPARTITIONED
    )
    return facts.groupBy("utc_date_sid").agg(
        count_if(~is_late()).alias("first_rows"),
        count_if(is_late()).alias("appended_rows"),
        *sums(facts, REPORTED_METRICS),
    )


def partition_file_stats(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    table: str = STORED_FACT.name,
) -> DataFrame:
    """Return the actual row count, file count and size in bytes of each partition of a table."""
    warehouse = Warehouse(spark, warehouse_dir)
    if table == STORED_FACT.name and not warehouse.table(table).exists:
        _load_fact_with_late_rows(warehouse, data_dir)
    return table_statistics.compute_file_statistics(warehouse.existing(table))


def zone_file_layout(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    config: Config = None,
) -> DataFrame:
    """Write facts partitioned by time zone, using each zone's full file limit; return file stats."""
    file_limits = get_zone_file_limits("zone", config)
    table = Warehouse(spark, warehouse_dir).table(FACT_BY_ZONE)
    table.overwrite(
        read_input(spark, data_dir, "hourly_fact"), layout=file_limits.in_full
    )
    stats_df = table_statistics.compute_file_statistics(table, ["tot_impressions"])
    return stats_df.select(
        "platform_timezone",
        file_limits.limit().alias("file_limit"),
        "row_count",
        "tot_impressions",
        "file_count",
    )


def catalog_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    table: str = STORED_FACT.name,
    name: str | None = None,
) -> DataFrame:
    """Publish a stored table to the SQL catalog as ``name`` and compute its planner statistics.

    Returns its totals per partition as read through the catalog.
    """
    stored_table = _get_stored_table(Warehouse(spark, warehouse_dir), data_dir, table)
    name = name or catalog_name(stored_table)
    publish_to_catalog(stored_table, name)
    analyse_table(
        stored_table, name, _filter_existing_columns(stored_table, SKETCHED_COLUMNS)
    )
    return totals(
        spark.table(name),
        stored_table.partition_by,
        _filter_existing_columns(stored_table, REPORTED_METRICS),
    )


def keep_tables_current(
    spark: SparkSession, warehouse_dir: str, tables: Sequence[str] = ()
) -> DataFrame:
    """Refresh stale partition statistics for ``tables``, or for all stored tables by default.

    Also registers the tables so that later writes update their catalog entries and statistics
    automatically. Returns the statistics per partition and column, with the action taken.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    stats_dfs = []
    for stored_table in (
        map(warehouse.existing, tables) if tables else warehouse.tables()
    ):
        table = warehouse.table(stored_table.name, measured=False)
        register_table(table)
        stats_dfs.append(
            refresh_partition_stats(table).withColumn("table_name", lit(table.name))
        )
    if not stats_dfs:
        raise LookupError(f"warehouse {warehouse_dir} has no tables")
    warehouse.load_state.record_run("keep_tables_current")
    column_stats_df = reduce(DataFrame.union, stats_dfs).select("*", inline("columns"))
    return column_stats_df.select(
        "table_name",
        "partition_value",
        "column_name",
        "action",
        "row_count",
        "null_count",
        "distinct_estimate",
        "file_count",
        "file_bytes",
    )


def column_stats(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    table: str = "feed_rows",
) -> DataFrame:
    """Store and return exact statistics for every column of an input table."""
    stats_table = Warehouse(spark, warehouse_dir).table(
        table_statistics.COLUMN_STATISTICS
    )
    input_df = read_input(spark, data_dir, table)
    return table_statistics.store_column_profile(table, input_df, stats_table)


def missing_partition_stats(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute statistics for the fact partitions that have none yet, newest first."""
    stats_df = table_statistics.fill_missing_statistics(
        FACT_NAME,
        read_input(spark, data_dir, "hourly_fact"),
        FACT_KEYS,
        "ad_unit_nk",
        read_input(spark, data_dir, "partition_status"),
        Warehouse(spark, warehouse_dir).table(PARTITION_STATISTICS),
    )
    return stats_df.selectExpr(
        *FACT_KEYS,
        "work_order",
        "row_count",
        "distinct_values AS distinct_ad_units",
        "null_values AS null_ad_units",
    )


def approx_incremental_stats(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    day: int | None = None,
) -> DataFrame:
    """Estimate distinct counts per day, month and table from stored sketches.

    If ``day`` is set, only that day's sketches are refreshed.
    """
    facts = read_input(spark, data_dir, "hourly_fact")
    sketch_table = Warehouse(spark, warehouse_dir).table(DAY_SKETCHES)
    table_statistics.store_day_sketches(facts, SKETCHED_COLUMNS, sketch_table, day)
    return table_statistics.estimate_counts_by_grain(sketch_table)
