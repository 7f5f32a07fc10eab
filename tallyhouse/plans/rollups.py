"""Daily and monthly rollups of the hourly fact table, in UTC and local time zones."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.time_ids import HOUR, timestamp_literal
from tallyhouse.jobs import local_time
from tallyhouse.jobs.fact_sync import get_hourly_flags
from tallyhouse.jobs.periods import (
    LOCAL_DAY,
    LOCAL_MONTH,
    PERIODS,
    UTC_DAY,
    UTC_MONTH,
    Period,
)
from tallyhouse.jobs.rollups import (
    LAST_HOUR_MARK,
    find_stale_periods,
    refresh_and_compare,
    roll_up_hours,
    roll_up_table,
)
from tallyhouse.operators.layout import Layout, balanced
from tallyhouse.operators.spine import TimeSpine, aggregate_per_step
from tallyhouse.operators.sql_steps import SqlStep, run_steps
from tallyhouse.plans.settings import (
    ALL_METRICS,
    TOTAL_TYPE,
    Config,
    get_current_facts,
    read_referenced_inputs,
    load_config,
    get_zone_file_limits,
)
from tallyhouse.sources.inputs import COUNTER_COLUMNS, read_input
from tallyhouse.storage.table import Table, TableSpec
from tallyhouse.storage.warehouse import Warehouse

ROLLUP_COLUMNS = f"""platform_id bigint, publisher_account_nk bigint, advertiser_account_nk bigint,
                     country_code string, currency string, {ALL_METRICS}"""

UTC_DAYS = UTC_DAY.table(
    "utc_day", f"utc_date_sid int, utc_rollup_date timestamp_ntz, {ROLLUP_COLUMNS}"
)
UTC_MONTHS = UTC_MONTH.table(
    "utc_month", f"utc_month_sid int, utc_rollup_date timestamp_ntz, {ROLLUP_COLUMNS}"
)
PLATFORM_DAYS = LOCAL_DAY.table(
    "platform_day", f"instance_date_sid int, platform_timezone string, {ROLLUP_COLUMNS}"
)
PLATFORM_MONTHS = LOCAL_MONTH.table(
    "platform_month",
    f"instance_month_sid int, platform_timezone string, {ROLLUP_COLUMNS}",
)
PLATFORM_DAY_TOTALS = LOCAL_DAY.table(
    "platform_day_totals",
    f"""instance_date_sid int, platform_timezone string, platform_id bigint, tot_rows bigint,
        tot_impressions bigint, tot_spend {TOTAL_TYPE}""",
)


def filter_loaded_before(facts: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the hourly fact rows loaded before ``cutoff``."""
    return facts.filter(col("loaded_at") < timestamp_literal(cutoff))


def _roll_up_hourly_fact(
    warehouse: Warehouse,
    data_dir: str,
    spec: TableSpec,
    period: Period,
    rebuild: bool,
    layout: Layout = balanced,
) -> Table:
    table = warehouse.table(spec)
    roll_up_hours(
        get_current_facts(warehouse, data_dir),
        table,
        period,
        layout=layout,
        rebuild=rebuild,
    )
    return table


def roll_up_days_to_months(
    daily_table: Table, monthly_table: Table, period: Period, layout: Layout = balanced
) -> DataFrame:
    """Rebuild the months marked stale by ``daily_table`` and return all closed months."""
    if daily_table.exists:
        roll_up_table(
            daily_table,
            monthly_table,
            period,
            daily_table.time_mark(LAST_HOUR_MARK) + HOUR,
            layout,
        )
    return monthly_table.read()


def utc_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Refresh the daily rollup, with one partition per closed UTC day."""
    warehouse = Warehouse(spark, warehouse_dir)
    return _roll_up_hourly_fact(warehouse, data_dir, UTC_DAYS, UTC_DAY, rebuild).read()


def utc_monthly_rollup(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Refresh the daily rollup, then aggregate it into one partition per closed UTC month."""
    warehouse = Warehouse(spark, warehouse_dir)
    daily_table = _roll_up_hourly_fact(warehouse, data_dir, UTC_DAYS, UTC_DAY, rebuild)
    return roll_up_days_to_months(daily_table, warehouse.table(UTC_MONTHS), UTC_MONTH)


def platform_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    config: Config = None,
    rebuild: bool = False,
) -> DataFrame:
    """Refresh the daily rollup, with one partition per time zone and closed local day.

    Writing a day marks its month as stale for the monthly rollup; see ``flagged_months``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    layout = get_zone_file_limits("day", config).at_most
    return _roll_up_hourly_fact(
        warehouse, data_dir, PLATFORM_DAYS, LOCAL_DAY, rebuild, layout
    ).read()


def flagged_months(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the local months with daily partitions written since their last monthly rollup."""
    warehouse = Warehouse(spark, warehouse_dir)
    daily_table = warehouse.table(PLATFORM_DAYS)
    monthly_table = warehouse.table(PLATFORM_MONTHS)
    return monthly_table.partition_frame(
        find_stale_periods(daily_table, monthly_table, LOCAL_MONTH)
    )


def platform_monthly_rollup(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    config: Config = None,
    rebuild: bool = False,
) -> DataFrame:
    """Refresh the monthly rollup, with one partition per time zone and closed local month.

    If the local daily rollup exists, stale months are rebuilt from it, which scans far less
    data. Otherwise, months are aggregated directly from the hourly facts.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    layout = get_zone_file_limits("month", config).at_most
    if not warehouse.table(PLATFORM_DAYS).exists:
        monthly_table = _roll_up_hourly_fact(
            warehouse, data_dir, PLATFORM_MONTHS, LOCAL_MONTH, rebuild, layout
        )
        return monthly_table.read()
    daily_layout = get_zone_file_limits("day", config).at_most
    daily_table = _roll_up_hourly_fact(
        warehouse, data_dir, PLATFORM_DAYS, LOCAL_DAY, rebuild, daily_layout
    )
    return roll_up_days_to_months(
        daily_table, warehouse.table(PLATFORM_MONTHS), LOCAL_MONTH, layout
    )


def configured_rollup(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    config: Config = None,
    name: str = "line_item_month",
    rebuild: bool = False,
) -> DataFrame:
    """Refresh a rollup table defined in the config (by default, monthly totals per line item)."""
    rollup_config = load_config(config)["rollups"][name]
    period = PERIODS[rollup_config["period"]]
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(period.table(name, rollup_config["schema"]))
    facts = get_current_facts(warehouse, data_dir)
    roll_up_hours(
        facts, table, period, where=rollup_config.get("filter"), rebuild=rebuild
    )
    return table.read()


def late_row_rollup_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    built_at: datetime | None = None,
) -> DataFrame:
    """Recompute the local days affected by late-arriving facts and return old and new totals.

    If ``built_at`` is set and the daily table does not exist, first build it as of that time.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    daily_table = warehouse.table(PLATFORM_DAY_TOTALS)
    if built_at and not daily_table.exists:
        snapshot_df = filter_loaded_before(
            read_input(spark, data_dir, "hourly_fact"), built_at
        )
        roll_up_hours(snapshot_df, daily_table, LOCAL_DAY, unfinished=True)
    return refresh_and_compare(
        get_current_facts(warehouse, data_dir), daily_table, LOCAL_DAY
    ).selectExpr(
        *LOCAL_DAY.keys,
        "platform_id",
        "tot_rows - coalesce(old_rows, 0) AS new_rows",
        "old_impressions",
        "tot_impressions",
        "old_spend",
        "tot_spend",
    )


def platform_local_hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly totals in each platform's current time zone."""
    return local_time.aggregate_platform_hourly(
        read_input(spark, data_dir, "hourly_fact"),
        read_input(spark, data_dir, "platform_dim"),
        ["tot_impressions", "tot_clicks", "tot_spend"],
    )


def advertiser_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals in each advertiser's time zone."""
    return local_time.aggregate_advertiser_daily(
        read_input(spark, data_dir, "hourly_fact"),
        read_input(spark, data_dir, "line_item_history"),
        [*COUNTER_COLUMNS, "tot_spend"],
    )


def advertiser_local_hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly totals in each advertiser's time zone."""
    return local_time.aggregate_advertiser_hourly(
        read_input(spark, data_dir, "hourly_fact"),
        read_input(spark, data_dir, "line_item_history"),
        ["tot_impressions", "tot_clicks", "tot_spend"],
    )


def ready_zone_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local days completed by each master hour, with a summary of their facts."""
    master_hours = get_hourly_flags(
        read_input(spark, data_dir, "rollup_state"), "master"
    )
    return local_time.summarise_completed_days(
        master_hours, read_input(spark, data_dir, "hourly_fact")
    )


def month_end_utc_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start of the local month's last hour per loaded hour and platform time zone."""
    return local_time.get_local_month_ends(
        read_input(spark, data_dir, "hourly_fact"),
        read_input(spark, data_dir, "platform_dim"),
    )


def interval_spine_totals(
    spark: SparkSession,
    data_dir: str,
    begin: datetime,
    end: datetime,
    step: timedelta = timedelta(days=3),
) -> DataFrame:
    """Return totals per platform and time spine interval, including empty intervals."""
    return aggregate_per_step(
        read_input(spark, data_dir, "platform_dim").select("platform_id"),
        read_input(spark, data_dir, "hourly_fact"),
        "utc_timestamp",
        ["tot_impressions", "tot_spend"],
        TimeSpine(begin, end, step),
    )


def staged_sql_steps(
    spark: SparkSession,
    data_dir: str,
    first_day: int,
    last_day: int,
    config: Config = None,
) -> DataFrame:
    """Run the configured SQL steps and return the last result (default: publisher spend share)."""
    step_configs = load_config(config)["sql_steps"]
    steps = [SqlStep(**step) for step in step_configs]
    inputs = read_referenced_inputs(spark, data_dir, step_configs)
    results = run_steps(
        spark, steps, inputs, {"first_day": first_day, "last_day": last_day}
    )
    return results[steps[-1].name]
