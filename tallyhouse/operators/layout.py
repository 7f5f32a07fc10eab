"""Repartitioning strategies that control the file layout of a partitioned write.

A layout takes a DataFrame and the table's partition columns. Salts are row hashes rather than
random numbers, so partition assignment is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64

from tallyhouse.session import TASK_SIZE_SETTING, estimate_input_bytes

Layout = Callable[[DataFrame, Sequence[str]], DataFrame]

DEFAULT_TASK_BYTES = 64 << 20
MIN_TASK_BYTES = 8 << 20
MAX_FILES = 1 << 20


def get_write_settings(rows: DataFrame) -> dict[str, int]:
    """Return Spark settings that use all cores when a write is too small for a full file per core.

    Per-file overhead dominates for small partitions, so they are not coalesced into a few tasks.
    Large partitions are split at a lower threshold, unless the session already sets a task size.
    """
    spark = rows.sparkSession
    settings = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": 8 << 10}
    bytes_per_core = estimate_input_bytes(rows) // spark.sparkContext.defaultParallelism
    if (
        bytes_per_core < DEFAULT_TASK_BYTES
        and spark.conf.get(TASK_SIZE_SETTING, None) is None
    ):
        settings[TASK_SIZE_SETTING] = max(bytes_per_core, MIN_TASK_BYTES)
    return settings


def balanced(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance so that small partitions get one file each and AQE splits large ones by size."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def as_is(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Return ``rows`` unchanged, for data the caller has already repartitioned."""
    return rows


def one_file_per_partition(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Repartition to one file per partition, for tables whose partitions are always small."""
    return rows.repartition(*partition_by)


def file_count(num_files: int) -> Layout:
    """Return a layout that splits an unpartitioned table into ``num_files`` evenly sized files."""
    return lambda rows, partition_by: rows.repartition(
        num_files, xxhash64(*rows.columns)
    )


@dataclass(frozen=True)
class PartitionFileLimits:
    """Maximum file count per partition, keyed by the value of one partition column."""

    column: str
    limits: Mapping[str, int]
    default: int = 1

    def __post_init__(self) -> None:
        if min([self.default, *self.limits.values()]) < 1:
            raise ValueError("every partition needs at least one file")

    def limit(self) -> Column:
        """Return the file limit for each row's partition."""
        cases = [
            when(col(self.column) == value, limit)
            for value, limit in self.limits.items()
        ]
        return coalesce(*cases, lit(self.default))

    def at_most(self, rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        """Repartition within the limits, using only as many files as the total write size needs."""
        files_needed = (
            min(estimate_input_bytes(rows) // DEFAULT_TASK_BYTES, MAX_FILES) + 1
        )
        return rows.repartition(*partition_by, self._salt(rows) % files_needed)

    def in_full(self, rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        """Repartition to write each partition's maximum number of files, one task per file."""
        num_tasks = sum(self.limits.values()) + self.default
        num_tasks = max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism)
        offset = pmod(xxhash64(*partition_by), lit(num_tasks))
        return rows.repartitionById(
            num_tasks, ((offset + self._salt(rows)) % num_tasks).cast("int")
        )

    def _salt(self, rows: DataFrame) -> Column:
        return pmod(xxhash64(*rows.columns), self.limit())
