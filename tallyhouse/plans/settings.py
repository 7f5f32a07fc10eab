"""Configuration and table definitions shared across plans."""

from __future__ import annotations

import tomllib
from collections.abc import Callable, Mapping
from dataclasses import replace
from importlib.resources import files
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.fact_sync import get_sync_log
from tallyhouse.jobs.patches import with_null_patch_columns
from tallyhouse.jobs.periods import Facts
from tallyhouse.jobs.stored_facts import backfill_missing_facts
from tallyhouse.operators.layout import PartitionFileLimits
from tallyhouse.sources.database import Database, lower_case
from tallyhouse.sources.inputs import (
    AMOUNT_COLUMNS,
    COUNTER_COLUMNS,
    INPUT_SCHEMAS,
    build_columns_ddl,
    read_input,
)
from tallyhouse.storage.table import Table, TableSpec
from tallyhouse.storage.warehouse import Warehouse

# A TOML file path or a mapping of config sections.
Config = str | Mapping[str, Any] | None

TOTAL_TYPE = "decimal(28,6)"
ALL_METRICS = f"{build_columns_ddl(COUNTER_COLUMNS, 'bigint')}, {build_columns_ddl(AMOUNT_COLUMNS, TOTAL_TYPE)}"

STORED_FACT = TableSpec(
    "hourly_fact",
    f"{INPUT_SCHEMAS['hourly_fact']}, patch_id bigint, adjusted_at timestamp_ntz",
    ("utc_date_sid", "utc_hour_sid"),
)
# Maintenance jobs create a missing fact table partitioned by date. All jobs support both layouts.
FACT_BY_DATE = replace(STORED_FACT, partition_by=("utc_date_sid",))


def load_config(config: Config = None) -> dict[str, Any]:
    """Load the default settings, replacing any top-level sections present in ``config``."""
    defaults = tomllib.loads(files(__package__).joinpath("config.toml").read_text())
    overrides = (
        tomllib.loads(Path(config).read_text()) if isinstance(config, str) else config
    )
    return {**defaults, **(overrides or {})}


def make_source_reader(
    spark: SparkSession, data_dir: str, settings: Mapping[str, Any]
) -> Callable[[str], DataFrame]:
    """Return a reader that resolves tables from ``sources``, then ``database``, then ``data_dir``."""

    def read_source(name: str) -> DataFrame:
        if name in settings.get("sources", {}):
            return lower_case(
                spark.read.load(**{"format": "parquet", **settings["sources"][name]})
            )
        if "database" in settings:
            return Database.from_config(settings["database"]).read(spark, name)
        return read_input(spark, data_dir, name)

    return read_source


def read_referenced_inputs(
    spark: SparkSession, data_dir: str, section: object
) -> dict[str, DataFrame]:
    """Read the input tables referenced as ``{name}`` in a config section's SQL statements."""
    referenced_names = [name for name in INPUT_SCHEMAS if f"{{{name}}}" in str(section)]
    return {name: read_input(spark, data_dir, name) for name in referenced_names}


def get_zone_file_limits(grain: str, config: Config = None) -> PartitionFileLimits:
    """Return the file count limits per time zone for 'day', 'month' or 'zone' partitions."""
    return PartitionFileLimits(
        "platform_timezone", **load_config(config)["file_allowances"][grain]
    )


def load_stored_fact(warehouse: Warehouse, facts: DataFrame) -> Table:
    """Load missing rows from ``facts`` into the warehouse's hourly fact table and return it.

    A table managed by a sync is not backfilled, since only the sync loads its rows.
    """
    fact_table = warehouse.table(STORED_FACT)
    if not fact_table.exists:
        fact_table.overwrite(with_null_patch_columns(facts))
    elif not get_sync_log(warehouse, fact_table).exists:
        backfill_missing_facts(fact_table, with_null_patch_columns(facts))
    return fact_table


def get_current_facts(warehouse: Warehouse, data_dir: str) -> Facts:
    """Return the rollup source: the patched fact table if it exists, otherwise the raw input."""
    facts = read_input(warehouse.spark, data_dir, "hourly_fact")
    return (
        load_stored_fact(warehouse, facts)
        if warehouse.table(STORED_FACT).exists
        else facts
    )
