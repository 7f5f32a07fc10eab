"""Checkpoint tables that track which datasets each load job has processed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tallyhouse.operators.merge import upsert
from tallyhouse.storage.table import Table, TableSpec
from tallyhouse.storage.warehouse import Warehouse

CHECKPOINT_KEYS = ("feed_name", "start_timestamp", "dataset_serial")
CHECKPOINT_SUFFIX = "_checkpoint"


def checkpoint_spec(job_name: str) -> TableSpec:
    """Return a job's checkpoint table spec. One table per job lets loads run concurrently."""
    return TableSpec(
        job_name + CHECKPOINT_SUFFIX,
        """dataset_serial bigint, feed_name string, start_timestamp timestamp_ntz, revision int,
           record_count bigint, loaded_rows bigint, first_run int, last_run int""",
    )


def read_all_checkpoints(warehouse: Warehouse) -> DataFrame | None:
    """Return the union of all checkpoint tables in the warehouse, or None if there are none."""
    checkpoints = [
        table.read()
        for table in warehouse.tables()
        if table.name.endswith(CHECKPOINT_SUFFIX)
    ]
    return reduce(DataFrame.union, checkpoints) if checkpoints else None


def upsert_checkpoint(
    checkpoint: Table,
    datasets: DataFrame,
    loaded_rows: DataFrame,
    run_no: int | None = None,
) -> None:
    """Upsert ``datasets`` into the checkpoint table, each with its count of ``loaded_rows``.

    Idempotent for a given ``run_no``. If it is omitted, the run number auto-increments.
    """
    current_run = lit(run_no or checkpoint.version + 1)
    existing = checkpoint.read()
    row_counts = loaded_rows.groupBy("dataset_serial").count()
    updates = (
        datasets.select(*CHECKPOINT_KEYS, "revision", "record_count")
        .join(row_counts, "dataset_serial", "left")
        .join(
            existing.select(*CHECKPOINT_KEYS, "first_run"),
            list(CHECKPOINT_KEYS),
            "left",
        )
        .withColumns(
            {
                "loaded_rows": coalesce("count", lit(0)),
                "first_run": coalesce("first_run", current_run),
                "last_run": current_run,
            }
        )
        .select(*existing.columns)
    )
    checkpoint.overwrite(
        upsert(existing, updates, CHECKPOINT_KEYS) if checkpoint.exists else updates
    )
