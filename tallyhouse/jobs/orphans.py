"""Find orphaned folders, which are referenced only by expired partition versions.

This library never deletes files. Cleanup takes three steps: ``request_deletion`` stores the list
of orphans, the operator's storage tooling deletes them, and the next request drops the manifest
entries of the folders confirmed as deleted.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    btrim,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    size,
    split,
    substr,
    transform,
    when,
)

from tallyhouse.functions.time_ids import timestamp_literal
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.session import materialize
from tallyhouse.sources.text_files import list_files
from tallyhouse.storage.files import Folder
from tallyhouse.storage.table import Table, TableSpec
from tallyhouse.storage.warehouse import Warehouse

DELETION_REQUESTS = TableSpec(
    "deletion_requests",
    """file_path string, table_name string, entries bigint, file_size bigint,
       retired_at timestamp_ntz""",
)
DELETED_FOLDERS = TableSpec("deleted_folders", "file_path string")


def find_orphans(
    manifest: DataFrame,
    now: datetime,
    grace_period: timedelta,
    table_name: str | None = None,
) -> DataFrame:
    """Return the folders whose entries were all retired more than ``grace_period`` ago.

    ``table_name`` limits the result to one table's folders. Entries from other tables still count
    as references to them.
    """
    is_expired = (col("is_active") == 0) & (
        col("modified_datetime") < timestamp_literal(now - grace_period)
    )
    matches_table = col("table_name") == table_name if table_name else lit(True)
    return (
        manifest.groupBy("file_path")
        .agg(
            F.min("table_name").alias("table_name"),
            count("*").alias("entries"),
            F.sum("file_size").alias("file_size"),
            F.max("modified_datetime").alias("retired_at"),
            (bool_and(is_expired.eqNullSafe(True)) & bool_or(matches_table)).alias(
                "is_orphan"
            ),
        )
        .filter("is_orphan")
        .drop("is_orphan")
    )


def exclude_deleted_folders(entries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Filter folders confirmed as deleted out of the history of the warehouse's own tables."""
    return entries.join(
        warehouse.table(DELETED_FOLDERS).read(), "file_path", "left_anti"
    )


def request_deletion(
    orphans: DataFrame,
    warehouse: Warehouse,
    root: str | None,
    manifest: Table | None = None,
) -> None:
    """Overwrite the deletion requests with the orphans not yet confirmed as deleted.

    A folder counts as deleted if it is under ``root``, which must exist, and listing ``root`` finds
    no files in it. Its entries are then removed from ``manifest`` if given, or otherwise excluded
    from the warehouse's own history.
    """
    orphans = materialize(orphans)
    deleted = (
        materialize(_find_missing_folders(orphans, root)) if root else orphans.limit(0)
    )

    def exclude_deleted(df: DataFrame) -> DataFrame:
        return join_lookup(df, deleted.select("file_path"), ["file_path"], "left_anti")

    warehouse.table(DELETION_REQUESTS).overwrite(exclude_deleted(orphans))
    if deleted.isEmpty():
        return
    if manifest:
        manifest.overwrite(exclude_deleted(manifest.read()))
    else:
        warehouse.table(DELETED_FOLDERS).append(deleted)


def _find_missing_folders(orphans: DataFrame, root: str) -> DataFrame:
    root_folder = Folder(orphans.sparkSession, root)
    if not root_folder.exists():
        raise FileNotFoundError(
            f"{root} cannot be reached, so nothing below it can count as gone"
        )

    def get_relative_path(path_col: str, *base_paths: str) -> Column:
        prefixes = [base_path.rstrip("/") + "/" for base_path in base_paths]
        suffixes = [
            when(
                col(path_col).startswith(prefix), substr(path_col, lit(len(prefix) + 1))
            )
            for prefix in prefixes
        ]
        return btrim(coalesce(*suffixes), lit("/"))

    relative_path = get_relative_path("path", root_folder.path)
    depths = sequence(lit(1), size(split(relative_path, "/")))
    ancestors = transform(
        depths, lambda n: array_join(F.slice(split(relative_path, "/"), 1, n), "/")
    )
    existing_paths = list_files(orphans.sparkSession, root).select(
        explode(ancestors).alias("relative")
    )
    orphan_paths = orphans.select(
        "file_path",
        get_relative_path("file_path", root_folder.path, root).alias("relative"),
    )
    return (
        orphan_paths.dropna()
        .join(existing_paths.distinct(), "relative", "left_anti")
        .select("file_path")
    )
