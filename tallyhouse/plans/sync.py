"""Plans that sync the warehouse's copies of the hourly fact table with the master."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.time_ids import utc_time_id_columns
from tallyhouse.jobs.comparison import COMPARISONS
from tallyhouse.jobs.drift import repair_drift
from tallyhouse.jobs.fact_sync import (
    HOURS_PER_SYNC,
    FactSync,
    build_sync_plan,
    get_hourly_flags,
    with_fact_counts,
)
from tallyhouse.operators.conform import conform
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.plans.settings import (
    STORED_FACT,
    Config,
    load_config,
    make_source_reader,
)
from tallyhouse.sources.inputs import AMOUNT_COLUMNS, read_input
from tallyhouse.storage.warehouse import Warehouse

# An exact replica of the master. This warehouse does not apply its own patches to it.
REPLICA = replace(STORED_FACT, name="hourly_fact_replica")


def _read_master(
    table_name: str, spark: SparkSession, data_dir: str, config: Config
) -> DataFrame:
    settings = load_config(config)
    return make_source_reader(spark, data_dir, settings)(
        settings["masters"][table_name]
    )


def sync_action_plan(
    spark: SparkSession, data_dir: str, hours: int = HOURS_PER_SYNC
) -> DataFrame:
    """Return the planned sync action for each hour that differs between master and target."""
    state_df = read_input(spark, data_dir, "rollup_state")
    return build_sync_plan(state_df, read_input(spark, data_dir, "hourly_fact"), hours)


def fact_sync(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    table: str = STORED_FACT.name,
    hour: datetime | None = None,
    config: Config = None,
    hours: int = HOURS_PER_SYNC,
) -> DataFrame:
    """Sync the next pending ``hours`` of ``table``, or reload one ``hour``; return the written rows.

    The table's master is set in the config. If the table does not exist, it is first bootstrapped
    with the hours that the target store reports as loaded.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    master_df = _read_master(table, spark, data_dir, config)
    state_df = read_input(spark, data_dir, "rollup_state")
    loaded_hours = get_hourly_flags(state_df, "target").select(
        col("rs_utc_hour").alias("utc_timestamp")
    )
    master_with_time_ids = master_df.withColumns(
        utc_time_id_columns(col("utc_timestamp"))
    )
    initial_df = conform(
        join_lookup(
            master_with_time_ids, loaded_hours, loaded_hours.columns, "left_semi"
        ),
        STORED_FACT.schema,
    )
    target_table = warehouse.imported(replace(STORED_FACT, name=table), initial_df)
    patches = read_input(spark, data_dir, "revenue_patches")
    sync = FactSync(warehouse, target_table, master_df, state_df, patches, hours)
    written_df = sync.reload_hour(hour) if hour else sync.sync_next()
    return written_df.select(
        "row_sid",
        "utc_timestamp",
        "platform_timezone",
        "reloaded",
        "patched",
        *AMOUNT_COLUMNS,
    )


def fact_sync_until_drained(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    config: Config = None,
    hours: int = HOURS_PER_SYNC,
) -> DataFrame:
    """Sync the replica's backlog after an outage, in batches of ``hours``; return the sync log."""
    warehouse = Warehouse(spark, warehouse_dir)
    sync = FactSync(
        warehouse,
        warehouse.table(REPLICA),
        _read_master(REPLICA.name, spark, data_dir, config),
        read_input(spark, data_dir, "rollup_state"),
        hours_per_sync=hours,
    )
    sync.drain()
    return with_fact_counts(sync.log.read(), sync.target.read()).select(
        "rs_utc_hour", "round_no", "was_known", "fact_rows", "pending_after"
    )


def repair_fact_drift(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    config: Config = None,
    table: str = REPLICA.name,
) -> DataFrame:
    """Reload the hours of ``table`` whose totals differ from those of its configured master."""
    warehouse = Warehouse(spark, warehouse_dir)
    target_table = warehouse.table(replace(STORED_FACT, name=table))
    master_df = _read_master(table, spark, data_dir, config)
    return repair_drift(master_df, target_table, warehouse.table(COMPARISONS)).select(
        "utc_timestamp",
        "action",
        "differing_metrics",
        "old_rows",
        "row_count",
        "tot_impressions",
        "tot_publisher_revenue",
        "tot_network_revenue",
        "tot_spend",
    )
