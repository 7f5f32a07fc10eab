"""Incrementally maintained daily and monthly rollup tables, in UTC or local time.

A rollup table's schema defines the aggregation: its ``tot_`` columns are summed, grouped by all
other columns. ``tot_rows`` counts fact rows. The table is partitioned by its period's keys.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from copy import copy
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from tallyhouse.functions import time_ids
from tallyhouse.functions.time_ids import HOUR
from tallyhouse.jobs.periods import (
    Facts,
    Period,
    serialise_checksums,
    build_calendar,
    compute_period_checksums,
    read_period_facts,
    deserialise_checksums,
)
from tallyhouse.jobs.stored_facts import PARTITION_DATE_COLUMN
from tallyhouse.operators.aggregate import METRIC_PREFIX, get_metric_columns, roll_up
from tallyhouse.operators.layout import Layout, balanced
from tallyhouse.operators.merge import join_null_safe
from tallyhouse.session import materialize_with_metrics
from tallyhouse.storage.table import DROPPED_THROUGH, Partition, Table

LAST_HOUR_MARK = "last_hour"
SOURCE_CHECKSUMS_MARK = "source_checksums"
SOURCE_VERSION_MARK = "source_version"


class IncompletePeriodError(RuntimeError):
    """Retention has dropped source rows of some pending periods. All others have been written."""

    def __init__(self, target: Table, periods: Iterable[Partition]) -> None:
        super().__init__(
            f"{target.name} cannot be built for {sorted(periods)}: rows have expired"
        )


def summarise(labelled: DataFrame, target: Table, period: Period) -> DataFrame:
    """Aggregate rows labelled with their period into the schema of ``target``."""
    derived_columns = {"utc_rollup_date": time_ids.sid_to_timestamp(col(period.sid))}
    if "tot_rows" not in labelled.columns:
        derived_columns["tot_rows"] = lit(1)
    return roll_up(labelled.withColumns(derived_columns), target.schema)


def roll_up_hours(
    facts: Facts,
    target: Table,
    period: Period,
    *,
    layout: Layout = balanced,
    where: str | None = None,
    unfinished: bool = False,
    rebuild: bool = False,
    also: Collection[Partition] = (),
    summary: Callable[[DataFrame, Table, Period], DataFrame] = summarise,
) -> None:
    """Incrementally refresh ``target`` from hourly facts.

    A period is written once the latest fact hour completes it, or immediately with ``unfinished``.
    The table stores a checksum of each period's facts, and later runs overwrite only periods with
    a new or changed checksum, plus those in ``also``. ``rebuild`` overwrites all periods. Only facts
    matching the SQL predicate ``where`` are aggregated, but any fact can complete a period.
    """
    calendar_df, observed = materialize_with_metrics(
        build_calendar(facts, period), hour=F.max("utc_timestamp")
    )
    latest_hour = max(
        filter(None, [observed["hour"], target.time_mark(LAST_HOUR_MARK)]), default=None
    )
    if latest_hour is None:
        return
    if not unfinished:
        calendar_df = calendar_df.filter(period.is_over(latest_hour + HOUR))
    old_checksums = deserialise_checksums(target.marks.get(SOURCE_CHECKSUMS_MARK, ()))
    new_checksums = compute_period_checksums(calendar_df, period.keys)
    pending = {
        key
        for key in new_checksums
        if rebuild or key in also or new_checksums[key] != old_checksums.get(key)
    }
    incomplete: set[Partition] = set()
    if isinstance(facts, Table):
        pending |= old_checksums.keys() - new_checksums.keys()
        if expired := _find_partially_expired_periods(pending, facts, target, period):
            retained_df = calendar_df.filter(
                col(PARTITION_DATE_COLUMN) > facts.marks[DROPPED_THROUGH]
            )
            pending, incomplete = pending - expired, expired.intersection(
                target.partitions_of(retained_df)
            )

    checksums = {
        key: checksum for key, checksum in old_checksums.items() if key not in pending
    }
    checksums |= {
        key: new_checksums[key] for key in pending.intersection(new_checksums)
    }
    marks = {
        LAST_HOUR_MARK: latest_hour,
        SOURCE_CHECKSUMS_MARK: serialise_checksums(checksums),
    }
    if pending:
        if not pending.issuperset(new_checksums):
            calendar_df = calendar_df.join(
                target.partition_frame(pending), list(period.keys), "left_semi"
            )
        labelled = read_period_facts(facts, calendar_df, period, where)
        target.replace_partitions(
            summary(labelled, target, period), pending, marks, layout
        )
    elif latest_hour != target.time_mark(LAST_HOUR_MARK):
        target.set_marks(marks)
    if incomplete:
        raise IncompletePeriodError(target, incomplete)


def _find_partially_expired_periods(
    periods: set[Partition], fact: Table, target: Table, period: Period
) -> set[Partition]:
    """Return the periods that overlap dates dropped from ``fact`` by retention."""
    if not periods or DROPPED_THROUGH not in fact.marks:
        return set()
    last_expired_hour = time_ids.sid_to_timestamp(
        lit(fact.marks[DROPPED_THROUGH])
    ) + lit(23 * HOUR)
    overlaps_expired = col(period.sid) <= period.sid_at(last_expired_hour)
    return set(
        target.partitions_of(target.partition_frame(periods).filter(overlaps_expired))
    )


def find_stale_periods(
    source: Table, target: Table, period: Period
) -> dict[Partition, list[Partition]]:
    """Map each period that is missing or stale in ``target`` to its source partitions.

    Writing a source partition makes its period stale, because the manifest records the version that
    wrote it and ``target`` records the last source version it processed. Archived partitions are
    treated like live ones, and retention never makes a period stale.
    """
    last_version = target.marks.get(SOURCE_VERSION_MARK, 0)
    dropped_through = target.marks.get(DROPPED_THROUGH, 0)
    existing_periods = {entry.partition for entry in target.retained()}
    source_partitions: dict[Partition, list[Partition]] = {}
    stale_periods = set()
    for entry in source.retained():
        partition_values = dict(zip(source.partition_by, entry.partition))
        sid = _period_sid(source.partition_by[0], entry.partition[0], period)
        partition = (sid, partition_values[period.zone]) if period.zone else (sid,)
        source_partitions.setdefault(partition, []).append(entry.partition)
        if sid > dropped_through and (
            entry.version > last_version or partition not in existing_periods
        ):
            stale_periods.add(partition)
    return {partition: source_partitions[partition] for partition in stale_periods}


def _period_sid(partition_column: str, value: int, period: Period) -> int:
    date_sid = value // 100 if partition_column.endswith("datehour_sid") else value
    return date_sid - date_sid % 100 + 1 if period.monthly else date_sid


def roll_up_table(
    source: Table,
    target: Table,
    period: Period,
    frontier: datetime | None = None,
    layout: Layout = balanced,
) -> None:
    """Refresh ``target`` from a finer-grained table whose first partition key is a date or hour.

    Only stale periods are read and overwritten; with a ``frontier``, only those that have ended by
    that time. If retention has dropped part of a period, the others are written and
    ``IncompletePeriodError`` is raised.
    """
    stale_periods = find_stale_periods(source, target, period)
    pending = list(stale_periods)
    if frontier and pending:
        ended_df = target.partition_frame(pending).filter(period.is_over(frontier))
        pending = [tuple(row) for row in ended_df.collect()]
    last_expired_sid = _period_sid(
        source.partition_by[0], source.marks.get(DROPPED_THROUGH, 0), period
    )
    if complete := {
        key: stale_periods[key] for key in pending if key[0] > last_expired_sid
    }:
        _replace_periods(source, target, period, complete, layout)
    if incomplete := set(pending).difference(complete):
        raise IncompletePeriodError(target, incomplete)


def _replace_periods(
    source: Table,
    target: Table,
    period: Period,
    pending: dict[Partition, list[Partition]],
    layout: Layout,
) -> None:
    source_df = source.read(
        partition for partitions in pending.values() for partition in partitions
    )
    date_sid = col(source.partition_by[0])
    if source.partition_by[0].endswith("datehour_sid"):
        date_sid = floor(date_sid / 100).cast("int")
    labelled = source_df.withColumn(
        period.sid,
        time_ids.date_sid_to_month_sid(date_sid) if period.monthly else date_sid,
    )
    target.replace_partitions(
        summarise(labelled, target, period),
        pending,
        {SOURCE_VERSION_MARK: source.version},
        layout,
    )


def refresh_and_compare(facts: Facts, target: Table, period: Period) -> DataFrame:
    """Apply late-arriving facts to ``target`` and return old and new values of changed periods.

    Each metric ``tot_x`` is paired with ``old_x``, which is read from the previous table version.
    """
    snapshot = copy(target)
    roll_up_hours(facts, target, period, unfinished=True)
    written_partitions = {
        entry.partition for entry in target.entries if entry.version > snapshot.version
    }
    updated_partitions = written_partitions.intersection(snapshot.partitions)
    metrics = get_metric_columns(target.schema.names)
    old_df = snapshot.read(updated_partitions).withColumnsRenamed(
        {name: name.replace(METRIC_PREFIX, "old_", 1) for name in metrics}
    )
    join_keys = [name for name in target.schema.names if name not in metrics]
    return join_null_safe(target.read(updated_partitions), old_df, join_keys, "left")
