"""A versioned Parquet table whose manifest tracks the active version of each partition.

Every write goes to a new directory, ``data/write_id=<version>-<token>/<key>=<value>/``, and becomes
visible when the manifest that points to it is committed. Readers therefore see only complete
versions, a failed job leaves the table unchanged, and a job may read the partitions that it
overwrites. Commit metadata (``marks``), such as the last hour loaded, is committed atomically with
the data it describes. Retired versions stay on disk; see ``jobs.orphans``.

A commit lists the active entries, one per partition, plus only the entries retired by that commit.
Its size therefore grows with the date range covered, not with the row count or write history.

Retention (see ``jobs.retention``) records two watermarks on the first partition column. Writes
respect them: an archived partition is overwritten in the archive, and a dropped partition is not
recreated.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import reduce
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, expr, inline, lit, substring_index
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from tallyhouse.operators.conform import SchemaProblem, find_schema_problem
from tallyhouse.operators.layout import Layout, balanced, get_write_settings
from tallyhouse.operators.merge import join_null_safe
from tallyhouse.session import (
    as_schema,
    limit_listing_parallelism,
    create_local_df,
    session_settings,
)
from tallyhouse.storage.files import ConcurrentWriteError, Folder, Journal, escape_glob

Partition = tuple[int | str | None, ...]
CommitMetadata = Mapping[str, Any]

# The empty tuple is a prefix of every partition key, so this matches the whole table.
UNPARTITIONED: tuple[Partition, ...] = ((),)
WRITE_ID = "write_id"
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Spark would write empty strings and the literal NULL_PARTITION_VALUE to the null partition. They
# are escaped with this prefix in directory names, as is any value that already starts with it.
STRING_PARTITION_PREFIX = "_"
ARCHIVED_THROUGH = "archived_through"
DROPPED_THROUGH = "dropped_through"
HISTORY_SCHEMA = (
    "partition array<string>, folder string, files int, created string, retired string"
)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and partitioning. The schema defaults to that of the first write."""

    name: str
    schema: str | None = None
    partition_by: tuple[str, ...] = ()


class PartitionEntry(NamedTuple):
    """A manifest entry for one version of a partition. Zero files means the partition is empty."""

    partition: Partition
    folder: str
    files: int
    version: int
    created: str


@dataclass(frozen=True)
class StagedWrite:
    """Files that are fully written but not visible until they are published."""

    folder: str
    schema: StructType
    entries: tuple[PartitionEntry, ...]

    def within(self, prefixes: set[Partition]) -> StagedWrite:
        """Return a copy filtered to partitions whose keys start with one of ``prefixes``."""
        matching_entries = [
            entry
            for entry in self.entries
            if _matches_any_prefix(entry.partition, prefixes)
        ]
        return replace(self, entries=tuple(matching_entries))


class SchemaMismatchError(ValueError):
    """Raised when the schema of incoming data does not match the table's."""

    def __init__(self, table: str, problem: SchemaProblem) -> None:
        super().__init__(f"rows do not fit table {table}: {problem}")
        self.problem = problem


class Table:
    """A snapshot of a table taken when it was opened, plus this instance's own writes.

    Commits use optimistic concurrency control, so jobs need no locks: a commit raises
    ``ConcurrentWriteError`` if another run has written in the meantime. The callbacks in
    ``after_commit`` run after each commit made by this instance.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.name = spec.name
        self.path = Folder(spark, path).path
        self.partition_by = spec.partition_by
        self.schema: StructType | None = as_schema(spec.schema) if spec.schema else None
        self.after_commit: list[Callable[[Table], object]] = []
        self._journal = Journal(spark, f"{self.path}/manifest")
        self.refresh()

    def refresh(self) -> None:
        """Load the latest committed version."""
        self.version, manifest = self._journal.latest()
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self.entries = [
            PartitionEntry(tuple(key), *rest)
            for key, *rest in manifest.get("entries", [])
        ]
        if manifest:
            self.schema = StructType.fromJson(manifest["schema"])
            self.partition_by = tuple(manifest["partition_by"])

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def partitions(self) -> list[Partition]:
        return [entry.partition for entry in self.entries]

    def archive(self) -> Table:
        """Return the archive table for this table's old partitions. It may not exist yet."""
        spec = TableSpec(f"{self.name}_archive", partition_by=self.partition_by)
        return Table(self.spark, f"{self.path}_archive", spec)

    def companion(self, spec: TableSpec) -> Table:
        """Return a sidecar table in this table's directory, where a job stores related metadata."""
        sidecar_spec = replace(spec, name=f"{self.name}/{spec.name}")
        return Table(self.spark, f"{self.path}/{spec.name}", sidecar_spec)

    def retained(self, after_version: int = 0) -> list[PartitionEntry]:
        """Return the active and archived entries newer than ``after_version`` (all by default)."""
        archive_entries = (
            self.archive().entries if ARCHIVED_THROUGH in self.marks else []
        )
        moved_entries = [
            entry
            for entry in archive_entries
            if self._is_past(ARCHIVED_THROUGH, entry.partition)
        ]
        return [
            entry
            for entry in [*moved_entries, *self.entries]
            if entry.version > after_version
        ]

    def history(self) -> DataFrame:
        """Return every partition version, with key values as strings and its ``retired`` time."""
        active_df = create_local_df(
            self.spark,
            [_to_history_row(entry) for entry in self.entries],
            HISTORY_SCHEMA,
        )
        if not self.exists:
            return active_df
        commits_df = self.spark.read.json(
            self._journal.pattern, f"retired array<struct<{HISTORY_SCHEMA}>>"
        )
        return commits_df.select(inline("retired")).union(active_df)

    def time_mark(self, name: str) -> datetime | None:
        value = self.marks.get(name)
        return None if value is None else datetime.fromisoformat(str(value))

    def read(
        self,
        partitions: Iterable[Partition] | None = None,
        extra: Sequence[Column] = (),
    ) -> DataFrame:
        """Read the published rows, optionally filtered by partition keys or key prefixes.

        Explicitly requested partitions, including via ``UNPARTITIONED``, are also looked up in the
        archive. ``extra`` columns may use ``published_version()`` and Spark's ``_metadata``.
        """
        if self.schema is None:
            raise ValueError(
                f"table {self.name} has neither rows nor a declared schema"
            )
        prefixes = None if partitions is None else set(partitions)
        folders_by_root: dict[str, list[str]] = {}
        for entry in self.entries if prefixes is None else self.retained():
            if entry.files and (
                prefixes is None or _matches_any_prefix(entry.partition, prefixes)
            ):
                folders_by_root.setdefault(
                    _split_partition_path(entry.folder)[0], []
                ).append(entry.folder)
        if not folders_by_root:
            folders_by_root[f"{self.path}/data"] = []
        scan_dfs = [
            self._scan(root, folders, extra)
            for root, folders in folders_by_root.items()
        ]
        return reduce(DataFrame.union, scan_dfs)

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition keys in ``df``."""
        return [
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        ]

    def partition_frame(self, partitions: Iterable[Partition]) -> DataFrame:
        """Return partition keys as a DataFrame. It is manifest-sized, so safe to broadcast."""
        return create_local_df(self.spark, partitions, self._key_schema(self.schema))

    def ever_published(self) -> DataFrame:
        """Return the typed partition columns of every entry in ``history``."""
        key_fields = enumerate(self._key_schema(self.schema))
        typed_columns = [
            col("partition")[i].cast(field.dataType).alias(field.name)
            for i, field in key_fields
        ]
        return self.history().select(*typed_columns)

    def stage(
        self, df: DataFrame, layout: Layout = balanced, new_schema: bool = False
    ) -> StagedWrite:
        """Write ``df`` without publishing it.

        It must match the table's schema, unless ``new_schema`` is set for a full overwrite that
        also replaces the schema.
        """
        schema = df.schema if new_schema else self.schema or df.schema
        self._validate(df, schema)
        folder = f"{self.path}/data/{WRITE_ID}={self._new_write_id()}"
        self._write(layout(df, self.partition_by), folder)
        return StagedWrite(folder, schema, tuple(self._written(folder, schema)))

    def publish(
        self,
        staged: StagedWrite,
        covering: Iterable[Partition] = (),
        marks: CommitMetadata | None = None,
    ) -> None:
        """Atomically switch the staged partitions to their new files.

        ``covering`` lists partition keys or key prefixes to overwrite even if the write has no
        rows for them, in which case they are truncated.
        """
        prefixes = set(covering)
        full_keys = {
            prefix for prefix in prefixes if len(prefix) == len(self.partition_by)
        }
        existing_keys = (entry.partition for entry in self.retained())
        overwritten_keys = full_keys.union(
            key for key in existing_keys if _matches_any_prefix(key, prefixes)
        )
        truncated_keys = overwritten_keys.difference(
            entry.partition for entry in staged.entries
        )
        empty_entries = [
            PartitionEntry(
                partition, f"{staged.folder}/_empty", 0, self.version + 1, _now()
            )
            for partition in sorted(truncated_keys, key=str)
        ]
        self._switch([*staged.entries, *empty_entries], staged.schema, marks)

    def replace_partitions(
        self,
        df: DataFrame,
        covering: Iterable[Partition] = (),
        marks: CommitMetadata | None = None,
        layout: Layout = balanced,
    ) -> None:
        """Overwrite only the partitions present in ``df`` or matched by ``covering``."""
        self.publish(self.stage(df, layout), covering, marks)

    def overwrite(
        self,
        df: DataFrame,
        marks: CommitMetadata | None = None,
        layout: Layout = balanced,
    ) -> None:
        """Overwrite the whole table."""
        self.replace_partitions(df, UNPARTITIONED, marks, layout)

    def rebuild(self, df: DataFrame, layout: Layout = balanced) -> None:
        """Overwrite the table and its schema. The old version stays readable until the commit."""
        self.publish(self.stage(df, layout, new_schema=True), UNPARTITIONED)

    def append(self, df: DataFrame) -> None:
        """Append files to each partition's current directory, creating partitions as needed.

        Unlike the other writes, this one is only as atomic as Spark's own job commit.
        """
        schema = self.schema or df.schema
        data_dir = f"{self.path}/data"
        self._validate(df, schema)
        existing_entries = {
            entry.partition: entry for entry in self.retained() if entry.files
        }
        if any(
            _split_partition_path(entry.folder)[0] != data_dir
            for entry in existing_entries.values()
        ):
            raise ValueError(
                f"table {self.name} holds partitions attached from another table"
            )
        new_id = self._new_write_id()
        write_ids = {
            key: _split_partition_path(entry.folder)[1]
            for key, entry in existing_entries.items()
        }
        routed_df = self._route(df, schema, write_ids, new_id)
        observation = Observation()
        self._write(
            routed_df.observe(observation, collect_set(WRITE_ID).alias("ids")),
            data_dir,
            WRITE_ID,
        )

        old_file_counts = {
            entry.folder: entry.files for entry in existing_entries.values()
        }
        changed_entries = [
            entry
            for write_id in observation.get["ids"]
            for entry in self._written(f"{data_dir}/{WRITE_ID}={write_id}", schema)
            if write_id == new_id
            or entry.files > old_file_counts.get(entry.folder, entry.files)
        ]
        self._switch(changed_entries, schema, None)

    def attach(self, source: Table, partitions: Iterable[Partition]) -> None:
        """Add partitions of ``source`` to this table by reference, without copying their files.

        They keep their versions. A partition that already exists at another location is rejected.
        """
        requested_keys = set(partitions)
        locations = {entry.partition: entry.folder for entry in self.entries}
        self._validate(source.read(()), self.schema or source.schema)
        source_entries = [
            entry for entry in source.entries if entry.partition in requested_keys
        ]
        conflicts = [
            e.partition
            for e in source_entries
            if locations.get(e.partition, e.folder) != e.folder
        ]
        if conflicts:
            raise ValueError(
                f"table {self.name} already holds other rows for {conflicts[0]}"
            )
        self._commit(self._with(source_entries), self.schema or source.schema, None)

    def drop_partitions(
        self, partitions: Iterable[Partition], marks: CommitMetadata | None = None
    ) -> None:
        """Remove partitions from the manifest's active entries. Their files stay on disk."""
        dropped_keys = set(partitions)
        self._commit(
            [e for e in self.entries if e.partition not in dropped_keys],
            self.schema,
            marks,
        )

    def set_marks(self, marks: CommitMetadata) -> None:
        self._commit(self.entries, self.schema, marks)

    def _validate(self, df: DataFrame, schema: StructType) -> None:
        problem = find_schema_problem(df.schema, schema, self.partition_by)
        if problem:
            raise SchemaMismatchError(self.name, problem)
        for field in self._key_schema(df.schema):
            if not isinstance(field.dataType, IntegralType | StringType):
                raise TypeError(
                    f"partition column {field.name} must be a whole number or text"
                )

    def _key_schema(self, schema: StructType) -> StructType:
        return StructType([schema[key] for key in self.partition_by])

    def _text_keys(self, schema: StructType) -> list[str]:
        return [
            key
            for key in self.partition_by
            if isinstance(schema[key].dataType, StringType)
        ]

    def _new_write_id(self) -> str:
        return f"{self.version + 1}-{uuid.uuid4().hex[:12]}"

    def _scan(
        self, root: str, folders: list[str], extra: Sequence[Column]
    ) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField(WRITE_ID, StringType())])
        reader = self.spark.read.schema(schema)
        if folders:
            with limit_listing_parallelism(self.spark, len(folders)):
                df = reader.option("basePath", root).parquet(*map(escape_glob, folders))
        else:
            # limit(0) lets the optimiser eliminate joins and unions with this empty table.
            df = reader.parquet().limit(0)
        for key in self._text_keys(self.schema):
            df = df.withColumn(key, expr(decode_partition_sql(key)))
        return df.select(*self.schema.names, *extra)

    def _route(
        self,
        df: DataFrame,
        schema: StructType,
        write_ids: Mapping[Partition, str],
        new_id: str,
    ) -> DataFrame:
        """Tag each row with its partition's current write ID, or ``new_id`` for new partitions."""
        if not self.partition_by:
            return df.withColumn(WRITE_ID, lit(write_ids.get((), new_id)))
        write_ids_df = create_local_df(
            self.spark,
            [(*partition, write_id) for partition, write_id in write_ids.items()],
            self._key_schema(schema).add(WRITE_ID, StringType()),
        )
        routed_df = join_null_safe(df, write_ids_df, self.partition_by, "left")
        return balanced(routed_df.fillna({WRITE_ID: new_id}), self.partition_by)

    def _write(self, df: DataFrame, folder: str, *leading_keys: str) -> None:
        for key in self._text_keys(df.schema):
            needs_escape = f"left(`{key}`, 1) IN ('', '{STRING_PARTITION_PREFIX}')"
            escape_expr = (
                f"IF({needs_escape}, '{STRING_PARTITION_PREFIX}' || `{key}`, `{key}`)"
            )
            df = df.withColumn(key, expr(escape_expr))
        with session_settings(
            df.sparkSession, get_write_settings(df) if self.partition_by else {}
        ):
            df.write.mode("append").partitionBy(
                *leading_keys, *self.partition_by
            ).parquet(folder)

    def _written(self, folder: str, schema: StructType) -> list[PartitionEntry]:
        """Build a manifest entry for each partition directory under ``folder``."""
        files = Folder(self.spark, folder).find(
            "*/" * len(self.partition_by) + "part-*"
        )
        string_keys = self._text_keys(schema)
        created_at = _now()
        entries = []
        for segments, file_count in Counter(
            tuple(name.split("/")[:-1]) for name in files
        ).items():
            partition = tuple(
                _parse_partition_value(segment, key in string_keys)
                for key, segment in zip(self.partition_by, segments)
            )
            path = "/".join([folder, *segments])
            entries.append(
                PartitionEntry(
                    partition, path, file_count, self.version + 1, created_at
                )
            )
        return entries

    def _is_past(self, watermark_key: str, partition: Partition) -> bool:
        return (
            watermark_key in self.marks
            and partition[0] is not None
            and partition[0] <= self.marks[watermark_key]
        )

    def _with(self, entries: Iterable[PartitionEntry]) -> list[PartitionEntry]:
        return list(
            {entry.partition: entry for entry in [*self.entries, *entries]}.values()
        )

    def _switch(
        self,
        entries: Sequence[PartitionEntry],
        schema: StructType,
        marks: CommitMetadata | None,
    ) -> None:
        active, archived, expired = [], [], []
        for entry in entries:
            if self._is_past(DROPPED_THROUGH, entry.partition):
                destination = expired
            else:
                destination = (
                    archived
                    if self._is_past(ARCHIVED_THROUGH, entry.partition)
                    else active
                )
            destination.append(entry._replace(version=self.version + 1))
        if archived:
            if self._journal.latest()[0] != self.version:
                raise ConcurrentWriteError(
                    f"table {self.name} was written by another run"
                )
            archive_table = self.archive()
            archive_table._commit(archive_table._with(archived), schema, None)
        self._commit(self._with(active), schema, marks, expired)

    def _commit(
        self,
        entries: list[PartitionEntry],
        schema: StructType,
        marks: CommitMetadata | None,
        unpublished_entries: Sequence[PartitionEntry] = (),
    ) -> None:
        marks = {**self.marks, **(marks or {})}
        now = _now()
        active_locations = {(entry.partition, entry.folder) for entry in entries}
        retired_entries = [
            e for e in self.entries if (e.partition, e.folder) not in active_locations
        ]
        retired_entries += unpublished_entries
        history_columns = as_schema(HISTORY_SCHEMA).names
        manifest = {
            "schema": schema.jsonValue(),
            "partition_by": self.partition_by,
            "marks": marks,
            "entries": entries,
            "retired": [
                dict(zip(history_columns, _to_history_row(entry, now)))
                for entry in retired_entries
            ],
        }
        self._journal.commit(self.version + 1, manifest)
        self.version += 1
        self.entries, self.schema, self.marks = entries, schema, marks
        for callback in self.after_commit:
            callback(self)


def published_version() -> Column:
    """Return a column for ``Table.read`` with the version that published each row's partition."""
    return substring_index(WRITE_ID, "-", 1).cast("int")


def folder_text(value: int | str | None) -> str:
    """Encode a partition value for its directory name, before Spark's own path escaping."""
    if value is None:
        return NULL_PARTITION_VALUE
    text = str(value)
    return (
        STRING_PARTITION_PREFIX + text
        if text[:1] in ("", STRING_PARTITION_PREFIX)
        else text
    )


def decode_partition_sql(column: str) -> str:
    """Return SQL that decodes a string partition column read from directory names."""
    return f"IF(startswith(`{column}`, '{STRING_PARTITION_PREFIX}'), substr(`{column}`, 2), `{column}`)"


def _to_history_row(entry: PartitionEntry, retired_at: str | None = None) -> tuple:
    values = [None if value is None else str(value) for value in entry.partition]
    return values, entry.folder, entry.files, entry.created, retired_at


def _matches_any_prefix(partition: Partition, prefixes: set[Partition]) -> bool:
    return any(partition[:length] in prefixes for length in range(len(partition) + 1))


def _split_partition_path(folder: str) -> tuple[str, str]:
    """Return the data root and write ID of a partition directory."""
    root, _, remainder = folder.rpartition(f"/{WRITE_ID}=")
    return root, remainder.split("/")[0]


def _parse_partition_value(segment: str, is_string: bool) -> int | str | None:
    text = unquote(segment.partition("=")[2])
    if text == NULL_PARTITION_VALUE:
        return None
    return text.removeprefix(STRING_PARTITION_PREFIX) if is_string else int(text)


def _now() -> str:
    return datetime.now(UTC).replace(tzinfo=None).isoformat()
