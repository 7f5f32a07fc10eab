"""Define feed load jobs in configuration and SQL, so that a new feed needs no Python code.

The packaged ``config.toml`` has an example that shows every setting.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from tallyhouse.functions.time_ids import DAY, HOUR
from tallyhouse.jobs.dimension_extend import extend_dimension
from tallyhouse.jobs.feed_load import FeedJob, with_metrics
from tallyhouse.jobs.periods import UTC_DAY, UTC_MONTH
from tallyhouse.jobs.preconditions import Precondition
from tallyhouse.operators.layout import PartitionFileLimits, balanced
from tallyhouse.storage.table import TableSpec
from tallyhouse.storage.warehouse import Warehouse

INTERVALS = {"hour": HOUR, "day": DAY}
# Ordered from finest to coarsest grain, because each rollup is built from the previous one.
ROLLUP_PERIODS = {"day": UTC_DAY, "month": UTC_MONTH}
SETTINGS = (
    "interval",
    "source",
    "target",
    "optional",
    "transform",
    "row_id",
    "falling_ids",
    "file_allowance",
    "preconditions",
    "dimensions",
    "rollups",
    "after_load",
)


def job_from_config(
    feed: str,
    section: Mapping[str, Any],
    inputs: Mapping[str, DataFrame],
    warehouse: Warehouse,
) -> FeedJob:
    """Build the load job defined by a ``[feeds.<feed>]`` config section.

    Its SQL statements reference the run's feed rows as ``{rows}``, which includes time ids and
    ``tot_`` metrics. ``inputs`` and the section's dimensions are referenced by name in the same way.
    """
    dimensions = section.get("dimensions", {})
    rollups = section.get("rollups", {})
    if unknown := (set(section) - set(SETTINGS)) | (set(rollups) - set(ROLLUP_PERIODS)):
        raise ValueError(
            f"feed {feed} has unknown settings: {', '.join(sorted(unknown))}"
        )
    dim_tables = {
        name: warehouse.table(TableSpec(name, d["schema"]))
        for name, d in dimensions.items()
    }

    def run_sql(statement: str, df: DataFrame) -> DataFrame:
        tables = {
            **inputs,
            **{name: table.read() for name, table in dim_tables.items()},
        }
        return warehouse.spark.sql(statement, rows=with_metrics(df), **tables)

    def run_sql_eagerly(statement: str, df: DataFrame) -> None:
        run_sql(statement, df).write.format("noop").mode("overwrite").save()

    def insert_dimension_keys(name: str, df: DataFrame) -> None:
        keys_df = run_sql(dimensions[name]["values"], df)
        extend_dimension(keys_df, dim_tables[name], dimensions[name]["id"])

    target = section["target"]
    file_limits = section.get("file_allowance")
    return FeedJob(
        feed,
        TableSpec(target["name"], target["schema"], tuple(target["partition_by"])),
        INTERVALS[section.get("interval", "hour")],
        transform=partial(run_sql, section.get("transform", "SELECT * FROM {rows}")),
        optional=section.get("optional", ()),
        row_id=section.get("row_id"),
        falling_ids=section.get("falling_ids", False),
        layout=PartitionFileLimits(**file_limits).at_most if file_limits else balanced,
        rollups=[
            (period.table(**rollups[name]), period)
            for name, period in ROLLUP_PERIODS.items()
            if name in rollups
        ],
        preconditions=[
            Precondition(*item) for item in section.get("preconditions", {}).items()
        ],
        before_load=[partial(insert_dimension_keys, name) for name in dimensions],
        after_load=[
            partial(run_sql_eagerly, statement)
            for statement in section.get("after_load", ())
        ],
    )
