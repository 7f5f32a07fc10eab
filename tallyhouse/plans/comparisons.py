"""Data reconciliation across stores and aggregation grains."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import comparison
from tallyhouse.jobs.comparison import COMPARISONS
from tallyhouse.jobs.local_time import with_advertiser_time, with_platform_time
from tallyhouse.jobs.periods import LOCAL_DAY, UTC_DAY
from tallyhouse.operators.aggregate import get_metric_columns
from tallyhouse.plans.rollups import PLATFORM_DAYS, UTC_DAYS, filter_loaded_before
from tallyhouse.plans.settings import (
    ALL_METRICS,
    Config,
    get_current_facts,
    load_config,
    make_source_reader,
)
from tallyhouse.sources.inputs import AMOUNT_COLUMNS, COUNTER_COLUMNS, read_input
from tallyhouse.storage.table import UNPARTITIONED, Table
from tallyhouse.storage.warehouse import Warehouse


def fact_compare_snapshot(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    config: Config = None,
    source: str = "master",
    only: str | None = None,
    replay_at: Sequence[datetime] = (),
) -> DataFrame:
    """Snapshot each hour's or day's totals once, for later reconciliation with another source.

    If ``source`` is 'warehouse', the stored fact tables are used. Any other value is a label for
    the configured input facts. On a new warehouse, those inputs are first snapshotted as of each
    timestamp in ``replay_at``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    settings = load_config(config)
    if source == "warehouse":
        facts = {
            t.name: t.read()
            for t in warehouse.tables()
            if get_metric_columns(t.schema.names)
        }
        return comparison.snapshot_facts(source, facts, warehouse, only).read()
    read_source = make_source_reader(spark, data_dir, settings)
    facts = {name: read_source(name) for name in settings["comparison"]["facts"]}
    for cutoff in () if warehouse.table(COMPARISONS).exists else replay_at:
        replay_facts = {
            name: filter_loaded_before(df, cutoff) for name, df in facts.items()
        }
        comparison.snapshot_facts(source, replay_facts, warehouse, only)
    return comparison.snapshot_facts(source, facts, warehouse, only).read()


def local_hour_compare_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    config: Config = None,
    source: str = "master",
    only: str | None = None,
    replay_at: Sequence[datetime] = (),
) -> DataFrame:
    """Snapshot totals by platform and advertiser local hour, recomputing days with new facts.

    Covers all configured fact tables, or just the one named by ``only``. If ``source`` is
    'warehouse', the stored tables with those names are read. On a new warehouse, totals are first
    snapshotted as of each timestamp in ``replay_at``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    settings = load_config(config)
    read_source = make_source_reader(spark, data_dir, settings)
    comparisons = warehouse.table(COMPARISONS)
    time_transforms = {
        "instance_datehour_sid": partial(
            with_platform_time, platforms=read_source("platform_dim")
        ),
        "advt_datehour_sid": partial(
            with_advertiser_time, history=read_source("line_item_history")
        ),
    }
    table_names = [only] if only else settings["comparison"]["facts"]
    cutoffs = () if comparisons.exists else replay_at
    for name in table_names:
        from_warehouse = source == "warehouse"
        facts_df = (
            warehouse.existing(name).read(UNPARTITIONED)
            if from_warehouse
            else read_source(name)
        )
        for snapshot_df in [
            *[filter_loaded_before(facts_df, cutoff) for cutoff in cutoffs],
            facts_df,
        ]:
            comparison.record_local_hour_totals(
                name, source, snapshot_df, time_transforms, comparisons
            )
    warehouse.load_state.record_run(f"local_hour_snapshot_{source}")
    totals_df = comparisons.read()
    source_totals_df = totals_df.filter(
        (totals_df.source_name == source)
        & totals_df.table_name.isin(table_names)
        & totals_df.partition_key.isin(*time_transforms)
    ).drop("source_name")
    return (
        source_totals_df.drop("table_name")
        if len(table_names) == 1
        else source_totals_df
    )


def reconcile_snapshots(
    spark: SparkSession,
    warehouse_dir: str,
    first: str = "master",
    second: str = "warehouse",
) -> DataFrame:
    """Compare the snapshot totals of two sources and report mismatches."""
    totals_df = Warehouse(spark, warehouse_dir).table(COMPARISONS).read()
    return comparison.reconcile(totals_df, first, second)


def compare_stored_dimension(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    dimension: str,
    config: Config = None,
) -> DataFrame:
    """Return key count mismatches between a configured dimension and its source."""
    warehouse = Warehouse(spark, warehouse_dir)
    settings = load_config(config)
    dim_config = settings["dimensions"][dimension]
    dfs_by_source = {
        "master": make_source_reader(spark, data_dir, settings)(
            dim_config.get("source", dimension)
        ),
        "copy": warehouse.existing(dimension).read(),
    }
    keys = dim_config.get("keys", ())
    return comparison.compare_dimension(
        dimension, dfs_by_source, warehouse.table(COMPARISONS), keys=keys
    )


def compare_stored_days(
    spark: SparkSession, data_dir: str, warehouse_dir: str
) -> DataFrame:
    """Compare hourly fact totals with the stored UTC and platform daily rollups."""
    warehouse = Warehouse(spark, warehouse_dir)
    daily_rollups = {
        "utc": (UTC_DAY, warehouse.table(UTC_DAYS).read()),
        "platform": (LOCAL_DAY, warehouse.table(PLATFORM_DAYS).read()),
    }
    facts = get_current_facts(warehouse, data_dir)
    facts = facts.read(UNPARTITIONED) if isinstance(facts, Table) else facts
    return comparison.compare_hourly_with_daily(
        facts, daily_rollups, [*COUNTER_COLUMNS, *AMOUNT_COLUMNS]
    )


def compare_store_export(
    spark: SparkSession, data_dir: str, warehouse_dir: str, export: str
) -> DataFrame:
    """Reconcile hourly facts with totals exported from a time-series store as JSON Lines."""
    export_df = spark.read.json(
        export, f"timestamp string, {ALL_METRICS}", mode="FAILFAST"
    )
    facts_df = read_input(spark, data_dir, "hourly_fact")
    comparisons = Warehouse(spark, warehouse_dir).table(COMPARISONS)
    return comparison.compare_with_store(
        "hourly_fact", facts_df, export_df, comparisons
    )
