"""Warehouse monitoring: data quality checks, freshness and job logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.time_ids import utc_now
from tallyhouse.jobs import logs, quality
from tallyhouse.jobs.quality import Check, ForeignKey
from tallyhouse.plans.settings import Config, load_config
from tallyhouse.session import materialize
from tallyhouse.sources.inputs import INPUT_SCHEMAS, read_input
from tallyhouse.sources.landing import get_configured_schemas, read_landing_files
from tallyhouse.storage.warehouse import Warehouse


def _load_checks_and_inputs(
    spark: SparkSession, data_dir: str, config: str | None
) -> tuple[list[Check], dict[str, DataFrame]]:
    checks = [Check(**check) for check in load_config(config)["checks"]]
    input_names = [
        name for name in INPUT_SCHEMAS if any(check.reads(name) for check in checks)
    ]
    return checks, {name: read_input(spark, data_dir, name) for name in input_names}


def quality_check_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    config: Config = None,
    now: datetime | None = None,
) -> DataFrame:
    """Run the configured data quality checks, record their history and report failures."""
    checks, tables = _load_checks_and_inputs(spark, data_dir, config)
    results_df = quality.run_checks(
        checks, tables, Warehouse(spark, warehouse_dir), now or utc_now()
    )
    return results_df.select("check_id", "priority", "bad_count", "failed")


def quality_check_details(
    spark: SparkSession, data_dir: str, config: Config = None
) -> DataFrame:
    """Return every violation of the configured checks, with the IDs needed to look it up."""
    return quality.findings(spark, *_load_checks_and_inputs(spark, data_dir, config))


def unknown_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find platform, line item and advertiser keys in the facts with no matching dimension row."""
    history_df = read_input(spark, data_dir, "line_item_history")
    foreign_keys = [
        ForeignKey("platform", read_input(spark, data_dir, "platform_dim")),
        ForeignKey("line_item", history_df, "line_item_nk"),
        ForeignKey("advertiser", history_df, "advertiser_account_nk"),
    ]
    return quality.find_unmatched_keys(
        read_input(spark, data_dir, "hourly_fact"), foreign_keys
    )


def check_landed_files(
    spark: SparkSession, data_dir: str, schema: str = "traffic", config: Config = None
) -> DataFrame:
    """Check that CSV files in ``data_dir`` populate every field of a configured landing schema."""
    fields = get_configured_schemas(load_config(config)["landing"])[schema]
    return quality.check_required(read_landing_files(spark, data_dir, fields))


def freshness_gauges(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Return the lag in whole hours between each platform's latest fact and ``now``."""
    facts_df = read_input(spark, data_dir, "hourly_fact")
    return quality.check_freshness(
        facts_df, read_input(spark, data_dir, "platform_dim"), now or utc_now()
    )


def digest_log_folder(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    errors: int = logs.DigestLimits.errors,
    message_length: int = logs.DigestLimits.message_length,
) -> DataFrame:
    """Summarize the errors written to the log files in ``data_dir`` since the last run."""
    limits = logs.DigestLimits(errors, message_length)
    return logs.digest_new_errors(data_dir, Warehouse(spark, warehouse_dir), limits)


def high_water_marks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild high-water marks from the updates in the job logs and upsert them."""
    marks_df = materialize(logs.replay_marks(read_input(spark, data_dir, "job_logs")))
    logs.upsert_marks(
        marks_df, Warehouse(spark, warehouse_dir).table(logs.LOGGED_MARKS)
    )
    return marks_df


def load_state(
    spark: SparkSession,
    warehouse_dir: str,
    mark: str | None = None,
    move_to: datetime | None = None,
    force: bool = False,
) -> DataFrame:
    """Return each load's high-water mark and each job's last run time.

    If ``mark`` is given, it is first set to ``move_to``. Moving it backwards requires ``force``.
    """
    state = Warehouse(spark, warehouse_dir).load_state
    if (mark is None) != (move_to is None):
        raise ValueError("give both the mark and the time to move it to, or neither")
    if mark:
        state.advance(mark, move_to, force)
    return state.read()
