"""Incrementally sync dimension tables from their sources.

The source tags every change with an increasing commit counter, its epoch. A sync upserts the rows
at or after the watermark (the last epoch seen), and commits the new table version and watermark
atomically. It reads the source once, so the two stay consistent even if the source changes mid-sync.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators.conform import normalise, get_column_types
from tallyhouse.operators.layout import Layout, as_is, file_count
from tallyhouse.operators.merge import upsert, upsert_with_origin
from tallyhouse.session import materialize_with_metrics, materialize_to_parquet
from tallyhouse.storage.table import UNPARTITIONED, Table
from tallyhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

EPOCH_MARK = "epoch"
MAX_KEY_COLUMNS = 5
# Most dimensions are too small to saturate a cluster on their own.
MAX_CONCURRENT_SYNCS = 4
OUTCOMES = {"merge": "merged", "none": "unchanged"}


@dataclass(frozen=True)
class Dimension:
    """Sync settings for a dimension: its target table, source and merge keys.

    ``stamp`` names an audit column holding the table version in which each row was loaded from the
    source. ``files`` sets a fixed output file count for a table whose size is known.
    """

    name: str
    source: str
    keys: Sequence[str] = ()
    full_sync: bool = False
    epoch: str = "epoch"
    stamp: str | None = None
    files: int | None = None

    @property
    def layout(self) -> Layout:
        return file_count(self.files) if self.files else as_is


class SyncReport(NamedTuple):
    dimension: str
    outcome: str
    target_rows: int
    mark: int | None


def dimensions_from_config(config: Mapping[str, Mapping[str, Any]]) -> list[Dimension]:
    """Build one dimension per config section. The source defaults to the section name."""
    return [
        Dimension(name, **{"source": name, **section})
        for name, section in config.items()
    ]


def copy_table(source_df: DataFrame, target: Table) -> None:
    """Overwrite ``target`` with the normalised source, which must conform to the target schema."""
    target.overwrite(normalise(source_df))


def sync_dimension(
    dimension: Dimension, source_df: DataFrame, target: Table, force: bool = False
) -> str:
    """Sync ``target`` with its source and return the action taken.

    The action is 'copy' for an initial or full sync, 'merge' for changed rows, and 'none' if the
    source epoch has not advanced (unless ``force``). If the source schema has changed, all rows are
    reloaded under the new schema: 'add_columns' if columns were only added, otherwise 'rebuild'.
    """
    df = normalise(source_df)
    if dimension.stamp:
        df = df.withColumn(dimension.stamp, lit(target.version + 1))
    if dimension.full_sync:
        target.rebuild(df, dimension.layout)
        return "copy"
    watermark = target.marks.get(EPOCH_MARK)
    if watermark is None:
        _reload(dimension, df, target)
        return "copy"
    source_cols = set(get_column_types(df.schema))
    target_cols = set(get_column_types(target.schema))
    if source_cols != target_cols:
        _reload(dimension, df, target)
        return "add_columns" if target_cols < source_cols else "rebuild"

    epoch = col(dimension.epoch)
    changes_df, stats = materialize_with_metrics(
        df.filter(epoch >= watermark), highest=F.max(epoch)
    )
    new_watermark = watermark if stats["highest"] is None else stats["highest"]
    if new_watermark == watermark and not force:
        return "none"
    merged_df = upsert(target.read(), changes_df, dimension.keys)
    target.overwrite(merged_df, {EPOCH_MARK: new_watermark}, dimension.layout)
    return "merge"


def _reload(dimension: Dimension, df: DataFrame, target: Table) -> None:
    observation = Observation()
    observed_df = dimension.layout(df, ()).observe(
        observation, F.max(dimension.epoch).alias("highest")
    )
    staged = target.stage(observed_df, as_is, new_schema=True)
    target.publish(staged, UNPARTITIONED, {EPOCH_MARK: observation.get["highest"] or 0})


def sync_dimensions(
    dimensions: Sequence[Dimension],
    read_source: Callable[[str], DataFrame],
    warehouse: Warehouse,
    only: str | None = None,
) -> list[SyncReport]:
    """Sync all dimensions concurrently, or ``only`` one. A failed sync does not stop the others."""
    selected = [dimension for dimension in dimensions if only in (None, dimension.name)]
    if only and not selected:
        raise LookupError(f"no dimension is named {only}")

    def sync(dimension: Dimension) -> SyncReport:
        target = warehouse.table(dimension.name)
        try:
            action = sync_dimension(dimension, read_source(dimension.source), target)
            outcome = OUTCOMES.get(action, "copied")
        except Exception as error:
            logger.error("dimension %s was not synced: %s", dimension.name, error)
            outcome = "failed"
        row_count = target.read().count() if target.exists else 0
        return SyncReport(
            dimension.name, outcome, row_count, target.marks.get(EPOCH_MARK)
        )

    with_job_context = inheritable_thread_target(warehouse.spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_SYNCS) as pool:
        futures = [
            pool.submit(with_job_context(sync), dimension) for dimension in selected
        ]
    return [future.result() for future in futures]


def merge_history(
    target: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    max_keys: int = MAX_KEY_COLUMNS,
) -> DataFrame:
    """Upsert row versions into a history dimension and return the merged rows with ``origin``.

    The batch may overlap the table and contain duplicates. Rows sharing a key must be identical.
    """
    if not 1 <= len(keys) <= max_keys:
        raise ValueError(f"a history dimension takes one to {max_keys} key columns")
    deduplicated_df = batch_df.dropDuplicates(list(keys))
    merged_df = materialize_to_parquet(
        upsert_with_origin(target.read(), deduplicated_df, keys)
    )
    target.overwrite(merged_df.drop("origin"))
    return merged_df
