"""Revenue corrections and adjustments, and spend reports in USD and by account."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.jobs.adjustment_queue import ADJUSTMENT_STATE, adjust_pending_hours
from tallyhouse.jobs.adjustments import (
    apply_revenue_share,
    allocate_cost_per_day,
    write_amounts,
)
from tallyhouse.jobs.crm import spend_by_root_account
from tallyhouse.jobs.fact_sync import get_hourly_flags
from tallyhouse.jobs.line_items import LINE_ITEM_KEYS, join_version_as_of
from tallyhouse.jobs.patches import apply_new_patches, restate
from tallyhouse.jobs.periods import LOCAL_DAY, LOCAL_MONTH
from tallyhouse.jobs.rates import convert_spend
from tallyhouse.jobs.rollups import roll_up_hours
from tallyhouse.operators.sql_steps import SqlStep, run_steps
from tallyhouse.plans.rollups import UTC_DAYS, roll_up_days_to_months
from tallyhouse.plans.settings import (
    TOTAL_TYPE,
    read_referenced_inputs,
    load_config,
    load_stored_fact,
)
from tallyhouse.sources.inputs import AMOUNT_COLUMNS, build_columns_ddl, read_input
from tallyhouse.storage.table import UNPARTITIONED
from tallyhouse.storage.warehouse import Warehouse

REVENUE_COLUMNS = f"""
    platform_timezone string, platform_id bigint, currency string, tot_patched_rows bigint,
    tot_patched_days bigint, tot_old_publisher_revenue {TOTAL_TYPE}, tot_publisher_revenue {TOTAL_TYPE},
    tot_network_revenue {TOTAL_TYPE}, tot_spend {TOTAL_TYPE}"""
REVENUE_DAYS = LOCAL_DAY.table(
    "revenue_day", f"instance_date_sid int, {REVENUE_COLUMNS}"
)
REVENUE_MONTHS = LOCAL_MONTH.table(
    "revenue_month", f"instance_month_sid int, {REVENUE_COLUMNS}"
)

ADJUSTED_COLUMNS = f"""
    platform_timezone string, platform_id bigint, publisher_account_nk bigint, currency string,
    tot_impressions bigint, {build_columns_ddl(AMOUNT_COLUMNS, TOTAL_TYPE)}"""
ADJUSTED_DAYS = LOCAL_DAY.table(
    "adjusted_day", f"instance_date_sid int, {ADJUSTED_COLUMNS}"
)
ADJUSTED_MONTHS = LOCAL_MONTH.table(
    "adjusted_month", f"instance_month_sid int, {ADJUSTED_COLUMNS}"
)


def fact_revenue_patch(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update each stored fact row with the amounts from its latest revenue patch."""
    fact_table = load_stored_fact(
        Warehouse(spark, warehouse_dir), read_input(spark, data_dir, "hourly_fact")
    )
    apply_new_patches(fact_table, read_input(spark, data_dir, "revenue_patches"))
    return fact_table.read(UNPARTITIONED).select(
        "row_sid",
        "patch_id",
        "utc_date_sid",
        "utc_hour_sid",
        "platform_timezone",
        "platform_id",
        "tot_impressions",
        *AMOUNT_COLUMNS,
    )


def revenue_restatement_cascade(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Propagate patches to the local daily and monthly rollups, and return the monthly rollup."""
    warehouse = Warehouse(spark, warehouse_dir)
    monthly_table = warehouse.table(REVENUE_MONTHS)
    restate(
        read_input(spark, data_dir, "hourly_fact"),
        read_input(spark, data_dir, "revenue_patches"),
        warehouse.table(REVENUE_DAYS),
        monthly_table,
    )
    audit_columns = ("patched_rows", "patched_days", "old_publisher_revenue")
    return monthly_table.read().withColumnsRenamed(
        {f"tot_{name}": name for name in audit_columns}
    )


def cpd_revenue_adjustment(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Allocate cost-per-day prices across the stored facts and return the rows with an allocation.

    ``since`` is the first local day to adjust.
    """
    fact_table = load_stored_fact(
        Warehouse(spark, warehouse_dir), read_input(spark, data_dir, "hourly_fact")
    )
    return allocate_cost_per_day(
        fact_table, read_input(spark, data_dir, "line_item_history"), since
    )


def revshare_revenue_adjustment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply each variable-deal ad unit's sliding-scale revenue share to its completed days."""
    fact_table = load_stored_fact(
        Warehouse(spark, warehouse_dir), read_input(spark, data_dir, "hourly_fact")
    )
    return apply_revenue_share(
        fact_table,
        read_input(spark, data_dir, "platform_dim"),
        get_hourly_flags(read_input(spark, data_dir, "rollup_state"), "master"),
        read_input(spark, data_dir, "ad_unit_deals"),
    )


def adjust_flagged_hours(
    spark: SparkSession, data_dir: str, warehouse_dir: str, max_days_behind: int = 1
) -> DataFrame:
    """Adjust pending hours in order, stopping when the UTC daily rollup lags too far behind."""
    warehouse = Warehouse(spark, warehouse_dir)
    return adjust_pending_hours(
        load_stored_fact(warehouse, read_input(spark, data_dir, "hourly_fact")),
        warehouse.table(UTC_DAYS),
        warehouse.table(ADJUSTMENT_STATE),
        get_hourly_flags(read_input(spark, data_dir, "rollup_state"), "master"),
        read_input(spark, data_dir, "line_item_history"),
        read_input(spark, data_dir, "ad_unit_deals"),
        max_days_behind,
    )


def adjusted_rollups(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load, patch and adjust the fact table, then roll up completed local days and months."""
    input_names = ("hourly_fact", "revenue_patches", "line_item_history")
    inputs = [read_input(spark, data_dir, name) for name in input_names]
    return adjust_and_roll_up(Warehouse(spark, warehouse_dir), *inputs)


def adjust_and_roll_up(
    warehouse: Warehouse, facts: DataFrame, patches: DataFrame, history: DataFrame
) -> DataFrame:
    """Run the ``adjusted_rollups`` pipeline on the given DataFrames.

    Each stage derives its pending work from stored state, so a run can safely stop between stages.
    """
    fact_table = load_stored_fact(warehouse, facts)
    apply_new_patches(fact_table, patches)
    allocate_cost_per_day(fact_table, history)
    daily_table = warehouse.table(ADJUSTED_DAYS)
    roll_up_hours(fact_table, daily_table, LOCAL_DAY)
    monthly_df = roll_up_days_to_months(
        daily_table, warehouse.table(ADJUSTED_MONTHS), LOCAL_MONTH
    )
    daily_df = daily_table.read().select(lit("day").alias("grain"), "*")
    combined_df = daily_df.union(monthly_df.select(lit("month"), "*"))
    return combined_df.withColumnRenamed(LOCAL_DAY.sid, "period_sid")


def configured_adjustment(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    config: str,
    name: str,
    first_day: int,
    last_day: int,
) -> DataFrame:
    """Adjust the fact table with a configured chain of SQL steps and return the changed amounts.

    Steps reference the table as ``{fact}``. The last must return ``row_sid`` and the new amounts.
    """
    fact_table = load_stored_fact(
        Warehouse(spark, warehouse_dir), read_input(spark, data_dir, "hourly_fact")
    )
    step_configs = load_config(config)["adjustments"][name]
    steps = [SqlStep(**step) for step in step_configs]
    inputs = {
        **read_referenced_inputs(spark, data_dir, step_configs),
        "fact": fact_table.read(UNPARTITIONED),
    }
    results = run_steps(
        spark, steps, inputs, {"first_day": first_day, "last_day": last_day}
    )
    return write_amounts(fact_table, results[steps[-1].name])


def usd_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate USD spend by day and platform, and report facts with no matching exchange rate."""
    return convert_spend(
        read_input(spark, data_dir, "hourly_fact"),
        read_input(spark, data_dir, "rate_lines"),
    )


def account_hierarchy_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by top-level CRM account."""
    return spend_by_root_account(
        read_input(spark, data_dir, "crm_accounts"),
        read_input(spark, data_dir, "hourly_fact"),
    )


def point_in_time_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each fact row with its line item's pricing terms as of that hour."""
    pricing_columns = ["pricing_model_code", "price"]
    facts_df = read_input(spark, data_dir, "hourly_fact")
    enriched_df = join_version_as_of(
        facts_df.select("row_sid", *LINE_ITEM_KEYS, "utc_timestamp"),
        read_input(spark, data_dir, "line_item_history"),
        pricing_columns,
    )
    return enriched_df.select(
        "row_sid", "outcome", "history_id", "version_no", *pricing_columns
    )
