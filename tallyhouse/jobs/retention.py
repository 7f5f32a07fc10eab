"""Drop expired partitions and move ageing ones to an archive table."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring_index, when

from tallyhouse.functions.parsing import parse_as
from tallyhouse.functions.time_ids import date_to_sid, timestamp_literal
from tallyhouse.jobs.manifest import NUMBER_PATTERN, PARTITION, get_live_partitions
from tallyhouse.storage.table import ARCHIVED_THROUGH, DROPPED_THROUGH, Partition, Table

AGE_PATTERN = re.compile(r"(\d+)\s+(day|month)s?", re.ASCII)
DAYS_PER_UNIT = {"day": 1, "month": 31}
ANY_TABLE = "*"


def parse_age(text: str) -> timedelta:
    """Parse an age such as '90 days' or '12 months'.

    A month counts as 31 days so that data is never dropped early.
    """
    match = AGE_PATTERN.fullmatch(text)
    if not match:
        raise ValueError(f"an age must read 'N days' or 'N months', not {text!r}")
    return timedelta(days=int(match[1]) * DAYS_PER_UNIT[match[2]])


@dataclass(frozen=True)
class RetentionPolicy:
    """Age thresholds for dropping and archiving partitions."""

    retention: str | None = None
    archive_after: str | None = None

    def __post_init__(self) -> None:
        self.cutoffs(datetime.max)

    def cutoffs(self, now: datetime) -> dict[str, dict[str, int]]:
        """Return exclusive upper bounds by action and partition key suffix, with 'drop' first."""
        ages = {"drop": self.retention, "archive": self.archive_after}
        return {
            action: _get_partition_cutoffs(now - parse_age(age))
            for action, age in ages.items()
            if age is not None
        }


def _get_partition_cutoffs(cutoff_date: datetime) -> dict[str, int]:
    return {
        "date_sid": date_to_sid(cutoff_date),
        "datehour_sid": date_to_sid(cutoff_date) * 100,
        "month_sid": date_to_sid(cutoff_date.replace(day=1)),
    }


def purge_manifest(
    manifest: Table,
    policies: Mapping[str, RetentionPolicy],
    now: datetime,
    only: str | None = None,
) -> DataFrame:
    """Return the retention action for each live partition and mark expired ones inactive.

    ``policies`` is keyed by table name, with '*' as the default. The ``action`` depends on the
    first partition key: 'drop', 'archive', 'keep', or 'unsupported' if that key is not a time id.
    """
    entries = manifest.read()
    action = _retention_action_expr(policies, now)
    table_filter = col("table_name") == only if only else lit(True)
    should_drop = table_filter & (col("is_active") == 1) & (action == "drop")
    manifest.overwrite(
        entries.withColumns(
            {
                "is_active": when(should_drop, 0).otherwise(col("is_active")),
                "modified_datetime": when(
                    should_drop, timestamp_literal(now)
                ).otherwise(col("modified_datetime")),
            }
        )
    )
    live_partitions = get_live_partitions(entries.filter(table_filter))
    return live_partitions.select(*PARTITION, action.alias("action"), "active_entries")


def _retention_action_expr(
    policies: Mapping[str, RetentionPolicy], now: datetime
) -> Column:
    key = substring_index("partition_key", ",", 1)
    value = parse_as(
        substring_index("partition_value", ",", 1), NUMBER_PATTERN, "bigint"
    )

    def resolve_cutoff(cutoffs_by_suffix: Mapping[str, int]) -> Column:
        return coalesce(
            *[
                when(key.endswith(suffix), cutoff)
                for suffix, cutoff in cutoffs_by_suffix.items()
            ]
        )

    def resolve_action(policy: RetentionPolicy) -> Column:
        action_cases = [
            when(value < resolve_cutoff(cutoffs), action)
            for action, cutoffs in policy.cutoffs(now).items()
        ]
        return coalesce(*action_cases, lit("keep"))

    table_cases = [
        when(col("table_name") == table_name, resolve_action(policy))
        for table_name, policy in policies.items()
        if table_name != ANY_TABLE
    ]
    unsupported_case = when(
        value.isNull() | resolve_cutoff(_get_partition_cutoffs(now)).isNull(),
        "unsupported",
    )
    return coalesce(
        unsupported_case,
        *table_cases,
        resolve_action(policies.get(ANY_TABLE, RetentionPolicy())),
    )


def get_or_create_archive(live_table: Table) -> Table:
    """Return the archive table for ``live_table``, creating it with the same schema if needed."""
    archive = live_table.archive()
    if not archive.exists:
        archive.attach(live_table, ())
    return archive


def apply_retention(live_table: Table, policy: RetentionPolicy, now: datetime) -> None:
    """Drop expired partitions from a table and its archive, and move ageing ones to the archive.

    Only manifests change. A partition is attached to the archive before it is detached from the
    live table, so an interruption loses no data and the next run completes the move. The live table
    records drop and archive watermarks, so later writes to archived dates go to the archive and
    writes to dropped dates are not published.
    """
    cutoffs = policy.cutoffs(now)
    key_suffix = next(
        (
            suffix
            for suffix in _get_partition_cutoffs(now)
            if live_table.partition_by[0].endswith(suffix)
        ),
        None,
    )
    if key_suffix is None:
        raise ValueError(
            f"table {live_table.name} is not partitioned by a time id first"
        )

    def find_eligible_partitions(table: Table, action: str) -> list[Partition]:
        if action not in cutoffs:
            return []
        cutoff = cutoffs[action][key_suffix]
        return [
            key for key in table.partitions if key[0] is not None and key[0] < cutoff
        ]

    def detach_partitions(partitions: list[Partition], watermark_key: str) -> None:
        watermark = max(
            live_table.marks.get(watermark_key, partitions[0][0]),
            *[key[0] for key in partitions],
        )
        live_table.drop_partitions(partitions, {watermark_key: watermark})

    archive = get_or_create_archive(live_table)
    if expired := [
        *find_eligible_partitions(live_table, "drop"),
        *find_eligible_partitions(archive, "drop"),
    ]:
        detach_partitions(expired, DROPPED_THROUGH)
    # Also drop archived copies of partitions that are still live, since the live copy may have
    # been rewritten after an interrupted move.
    if to_drop := {
        *find_eligible_partitions(archive, "drop"),
        *set(archive.partitions).intersection(live_table.partitions),
    }:
        archive.drop_partitions(to_drop)
    if to_archive := find_eligible_partitions(live_table, "archive"):
        archive.attach(live_table, to_archive)
        detach_partitions(to_archive, ARCHIVED_THROUGH)
