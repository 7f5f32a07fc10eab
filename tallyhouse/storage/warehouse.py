"""Warehouse directory that stores a deployment's tables and load state."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import create_local_df, new_scratch_folder
from tallyhouse.storage.files import Folder, Journal
from tallyhouse.storage.table import Table, TableSpec
from tallyhouse.storage.upkeep import follow_write

WATERMARK_FORMAT = "%Y-%m-%d %H:%M:%S"


class LoadState:
    """Key-value store for job state, such as last run times, read by operators and other jobs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def get(self, name: str) -> str | None:
        return self._journal(name).latest()[1].get("value")

    def set(self, name: str, value: object) -> None:
        journal = self._journal(name)
        journal.commit(journal.latest()[0] + 1, {"value": str(value)})

    def advance(self, name: str, watermark: datetime, force: bool = False) -> bool:
        """Update a watermark and return whether it was written. Rewinding requires ``force``."""
        journal = self._journal(name)
        version, entry = journal.latest()
        current = _parse_watermark(entry.get("value"))
        if current and watermark < current and not force:
            return False
        journal.commit(version + 1, {"value": watermark.strftime(WATERMARK_FORMAT)})
        return True

    def record_run(self, job_name: str) -> None:
        """Record the current UTC time as the job's last completion time."""
        self.set(job_name, datetime.now(UTC).strftime(WATERMARK_FORMAT))

    def read(self) -> DataFrame:
        names = [unquote(name) for name in self._folder.find("*")]
        rows = [(name, self.get(name)) for name in names]
        return create_local_df(
            self._spark, rows, "variable_name string, variable_value string"
        )

    def _journal(self, name: str) -> Journal:
        return Journal(self._spark, f"{self._folder.path}/{quote(name, safe='')}")


class Warehouse:
    """Named tables under a root path, which defaults to a new folder in shared scratch space."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = path or new_scratch_folder(spark)

    @property
    def load_state(self) -> LoadState:
        return LoadState(self.spark, f"{self.path}/load_state")

    def table(self, spec: TableSpec | str, measured: bool = True) -> Table:
        """Open a table at its current version. The table does not have to exist yet.

        Once a table is registered for maintenance, each write updates its catalog entry and,
        if ``measured`` is true, its partition statistics.
        """
        spec = TableSpec(spec) if isinstance(spec, str) else spec
        table = Table(self.spark, f"{self.path}/tables/{spec.name}", spec)
        table.after_commit.append(partial(follow_write, measured=measured))
        return table

    def existing(self, name: str) -> Table:
        """Open an existing table, raising ``LookupError`` if it is missing."""
        table = self.table(name)
        if not table.exists:
            raise LookupError(f"warehouse {self.path} has no table {name}")
        return table

    def tables(self, with_companions: bool = False) -> list[Table]:
        """List existing tables, optionally including companion tables nested in their folders."""
        folder = Folder(self.spark, f"{self.path}/tables")
        manifests = folder.find("*/manifest") + (
            folder.find("*/*/manifest") if with_companions else []
        )
        candidates = [
            self.table(manifest.removesuffix("/manifest")) for manifest in manifests
        ]
        return [table for table in candidates if table.exists]

    def imported(self, spec: TableSpec, source_df: DataFrame) -> Table:
        """Open a table, initializing it from ``source_df`` if it does not exist."""
        table = self.table(spec)
        if not table.exists:
            table.overwrite(source_df)
        return table


def _parse_watermark(text: str | None) -> datetime | None:
    try:
        return datetime.strptime(text or "", WATERMARK_FORMAT)
    except ValueError:
        return None
