"""Load a published feed into a partitioned fact table.

Each run plans all pending intervals together and loads them in one Spark job. It then updates
the rollups and writes the checkpoint last, so a run that fails at any point is safe to retry.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, isnull

from tallyhouse.functions.parsing import read_money
from tallyhouse.functions.time_ids import (
    HOUR,
    UTC_TIME_IDS,
    timestamp_literal,
    datetime_to_utc_ids,
    utc_time_id_columns,
)
from tallyhouse.functions.zones import zone_or_utc
from tallyhouse.jobs import registry
from tallyhouse.jobs.checkpoint import checkpoint_spec, upsert_checkpoint
from tallyhouse.jobs.periods import Period
from tallyhouse.jobs.preconditions import (
    BLOCKED_DATASETS,
    Precondition,
    evaluate_preconditions,
)
from tallyhouse.jobs.rollups import IncompletePeriodError, roll_up_table
from tallyhouse.operators.aggregate import METRIC_PREFIX, latest
from tallyhouse.operators.conform import SchemaProblem, conform, find_missing_columns
from tallyhouse.operators.ids import get_id_range, generate_unique_id
from tallyhouse.operators.layout import Layout, as_is, balanced
from tallyhouse.operators.lookup import join_lookup, measure_lookup
from tallyhouse.session import materialize_with_metrics
from tallyhouse.storage.table import (
    CommitMetadata,
    Partition,
    SchemaMismatchError,
    StagedWrite,
    Table,
    TableSpec,
)
from tallyhouse.storage.warehouse import Warehouse

FEED_COUNTERS = (
    "requests",
    "impressions",
    "clicks",
    "view_conversions",
    "click_conversions",
)
FEED_AMOUNTS = ("publisher_revenue", "spend")
INTERVAL_FORMATS = ("%Y-%m-%d_%H", "%Y-%m-%d")

LAST_INTERVAL_MARK = "last_interval"
MAX_ID_MARK = "highest_id"
MIN_ID_MARK = "lowest_id"


class FeedBatch(NamedTuple):
    """Feed rows for a set of datasets, with the start times of the intervals they cover."""

    rows: DataFrame
    starts: list[datetime]

    def partitions(self, table: Table) -> set[Partition]:
        return {get_partition_prefix(table, start) for start in self.starts}


def with_metrics(rows: DataFrame) -> DataFrame:
    """Rename feed counters to the fact table's metric names and parse the monetary amounts."""
    counters = {name: METRIC_PREFIX + name for name in FEED_COUNTERS}
    amount_cols = [name for name in FEED_AMOUNTS if name in rows.columns]
    amounts = {
        METRIC_PREFIX + name: read_money(col(name).cast("string"))
        for name in amount_cols
    }
    return rows.withColumnsRenamed(counters).withColumns(amounts)


def with_platform_zone(rows: DataFrame, platforms: DataFrame) -> DataFrame:
    """Add ``platform_timezone``, defaulting to UTC if the platform or its time zone is unknown."""
    zones = platforms.select(
        "platform_id", zone_or_utc("timezone").alias("platform_timezone")
    )
    return join_lookup(rows, zones, ["platform_id"], "left").fillna(
        {"platform_timezone": "UTC"}
    )


@dataclass(frozen=True)
class FeedJob:
    """Configuration for loading one feed into one fact table.

    The target's partition keys start with an interval's UTC time ids; any further keys come from
    the rows. ``transform`` receives feed rows with ``utc_timestamp`` and those ids, and must return
    every target column that is not ``optional``. The ``row_id`` column gets new positive ids, or
    negative ones with ``falling_ids``. Each rollup is built from the preceding table in the list.
    The ``before_load`` and ``after_load`` hooks receive the run's feed rows.
    """

    feed: str
    target: TableSpec
    interval: timedelta = HOUR
    transform: Callable[[DataFrame], DataFrame] = with_metrics
    optional: Sequence[str] = ()
    row_id: str | None = None
    falling_ids: bool = False
    layout: Layout = balanced
    rollups: Sequence[tuple[TableSpec, Period]] = ()
    preconditions: Sequence[Precondition] = ()
    before_load: Sequence[Callable[[DataFrame], object]] = ()
    after_load: Sequence[Callable[[DataFrame], object]] = ()


def load_feed(
    job: FeedJob, datasets: DataFrame, rows: DataFrame, warehouse: Warehouse
) -> Table:
    """Load the feed's usable datasets that are not yet checkpointed and return the fact table."""
    fact_table = warehouse.table(job.target)
    checkpoint = warehouse.table(checkpoint_spec(job.target.name))
    candidates = registry.filter_usable_datasets(
        datasets.filter(col("feed_name") == job.feed)
    )
    processed = checkpoint.read().select("dataset_serial", "first_run")
    candidates, stats = materialize_with_metrics(
        candidates.join(processed, "dataset_serial", "left").withColumn(
            "is_new", isnull("first_run")
        ),
        anything_new=bool_or("is_new"),
    )
    if not stats["anything_new"]:
        _update_rollups(job, fact_table, warehouse)
        return fact_table
    if job.preconditions:
        candidates = _apply_preconditions(candidates, job, warehouse)

    batch = build_feed_batch(_select_versions_to_load(candidates, fact_table), rows)
    if batch.starts:
        watermark = max(
            *batch.starts, fact_table.time_mark(LAST_INTERVAL_MARK) or datetime.min
        )
        _load(job, fact_table, batch, {LAST_INTERVAL_MARK: watermark})
    rollup_error = None
    try:
        _update_rollups(job, fact_table, warehouse)
    except IncompletePeriodError as error:
        # Checkpoint before raising: reloading the same datasets would not restore expired rows.
        rollup_error = error
    if batch.starts:
        warehouse.load_state.advance(
            f"{fact_table.name}_loaded_through", max(batch.starts)
        )
    upsert_checkpoint(checkpoint, candidates.filter("is_new"), batch.rows)
    if rollup_error:
        raise rollup_error
    return fact_table


def reload_interval(
    job: FeedJob,
    interval: str,
    datasets: DataFrame,
    staged_rows: DataFrame,
    warehouse: Warehouse,
) -> Table:
    """Replace one interval, named like 2024-10-31_07, by its latest ready version in ``staged``.

    This is an operator's repair: it ignores unready datasets in between, and leaves the
    checkpoint and the mark alone.
    """
    start = _parse_interval(interval)
    versions = datasets.filter(
        (col("feed_name") == job.feed)
        & (col("start_timestamp") == timestamp_literal(start))
        & registry.is_ready()
        & registry.has_files()
    )
    batch = build_feed_batch(registry.get_latest_versions(versions), staged_rows)
    if not batch.starts:
        raise LookupError(
            f"feed {job.feed} has no ready dataset with files for {interval}"
        )
    fact_table = warehouse.table(job.target)
    if shares_partition(fact_table, start, job.interval):
        raise ValueError(
            f"table {fact_table.name} has no partition for {interval} alone"
        )
    _load(job, fact_table, batch, {})
    _update_rollups(job, fact_table, warehouse)
    return fact_table


def build_feed_batch(datasets: DataFrame, rows: DataFrame) -> FeedBatch:
    """Select the feed rows for ``datasets`` and add ``utc_timestamp`` and the UTC time ids."""
    start = col("utc_timestamp")
    intervals = measure_lookup(
        datasets.selectExpr(
            "dataset_serial", "start_timestamp AS utc_timestamp"
        ).withColumns(utc_time_id_columns(start)),
        first=F.min("dataset_serial"),
        last=F.max("dataset_serial"),
        starts=collect_set(start),
    )
    stats = intervals.figures
    # Serials increase in publication order, so this range lets the scan skip already loaded data.
    rows_in_range = rows.filter(
        col("dataset_serial").between(stats["first"], stats["last"])
    )
    return FeedBatch(
        join_lookup(rows_in_range, intervals, ["dataset_serial"]), stats["starts"]
    )


def get_partition_prefix(table: Table, start: datetime) -> Partition:
    """Return the table's leading partition values for the interval beginning at ``start``."""
    time_ids = datetime_to_utc_ids(start)
    return tuple(time_ids[key] for key in _time_keys(table))


def _time_keys(table: Table) -> list[str]:
    keys = list(takewhile(UTC_TIME_IDS.__contains__, table.partition_by))
    if not keys:
        raise ValueError(
            f"table {table.name} must be partitioned by a UTC time id first"
        )
    return keys


def shares_partition(table: Table, start: datetime, duration: timedelta) -> bool:
    """Return whether an interval shares a partition with others, e.g. hours in a daily one."""
    adjacent_prefixes = [
        get_partition_prefix(table, ts) for ts in (start - duration, start + duration)
    ]
    return get_partition_prefix(table, start) in adjacent_prefixes


def _apply_preconditions(
    candidates: DataFrame, job: FeedJob, warehouse: Warehouse
) -> DataFrame:
    """Exclude the first dataset that fails a precondition and all later datasets.

    Superseded versions are not checked, so republishing a bad interval unblocks the feed.
    """
    to_load = registry.get_latest_versions(
        candidates.filter(registry.has_files())
    ).filter("is_new")
    results = evaluate_preconditions(
        to_load, job.preconditions, warehouse.table(BLOCKED_DATASETS)
    )
    failed = candidates.join(
        results.filter("NOT may_run"), "dataset_serial", "left_semi"
    )
    blockers = candidates.filter("is_new").join(failed, "start_timestamp", "left_semi")
    return registry.filter_before_first_blocker(candidates, blockers)


def _select_versions_to_load(candidates: DataFrame, fact_table: Table) -> DataFrame:
    """Select each interval's latest version with files, in partitions where any of these is new.

    The window covers the versions of one partition, which holds at most a month of hours.
    """
    keys = _time_keys(fact_table)
    versions = (
        candidates.filter(registry.has_files())
        .withColumns(utc_time_id_columns(col("start_timestamp")))
        .select(*keys, "start_timestamp", "dataset_serial", "is_new")
        .repartition(*keys)
    )
    latest_versions = latest(versions, [*keys, "start_timestamp"], ["dataset_serial"])
    has_changes = bool_or("is_new").over(Window.partitionBy(*keys))
    return latest_versions.withColumn("changes", has_changes).filter("changes")


def _load(
    job: FeedJob, fact_table: Table, batch: FeedBatch, metadata: CommitMetadata
) -> None:
    for hook in job.before_load:
        hook(batch.rows)
    transformed = job.transform(batch.rows)
    if missing := find_missing_columns(
        transformed, fact_table.schema, [*job.optional, job.row_id or ""]
    ):
        raise SchemaMismatchError(fact_table.name, SchemaProblem("name", missing[0]))
    facts = job.layout(conform(transformed, fact_table.schema), fact_table.partition_by)
    if job.row_id:
        staged, id_metadata = _stage_with_ids(job, fact_table, facts)
    else:
        staged = fact_table.stage(facts, as_is)
        id_metadata = {}
    fact_table.publish(
        staged, batch.partitions(fact_table), {**metadata, **id_metadata}
    )
    for hook in job.after_load:
        hook(batch.rows)


def _stage_with_ids(
    job: FeedJob, fact_table: Table, facts: DataFrame
) -> tuple[StagedWrite, CommitMetadata]:
    """Assign row ids while staging. An id watermark saves the next load a scan for the last id."""
    watermark_key, agg_func = (
        (MIN_ID_MARK, F.min) if job.falling_ids else (MAX_ID_MARK, F.max)
    )
    last_id = fact_table.marks.get(watermark_key)
    if last_id is None:
        min_id, max_id = (
            get_id_range(fact_table.read(), job.row_id) if fact_table.exists else (0, 0)
        )
        last_id = min(min_id, 0) if job.falling_ids else max(max_id, 0)
    observation = Observation()
    with_ids = facts.withColumn(
        job.row_id, generate_unique_id(last_id, job.falling_ids)
    )
    staged = fact_table.stage(
        with_ids.observe(observation, agg_func(job.row_id).alias("id")), as_is
    )
    return staged, {watermark_key: observation.get["id"] or last_id}


def _update_rollups(job: FeedJob, fact_table: Table, warehouse: Warehouse) -> None:
    watermark = fact_table.time_mark(LAST_INTERVAL_MARK)
    if watermark is None:
        return
    source = fact_table
    for spec, period in job.rollups:
        target = warehouse.table(spec)
        roll_up_table(source, target, period, frontier=watermark + job.interval)
        source = target


def _parse_interval(name: str) -> datetime:
    hourly_format, daily_format = INTERVAL_FORMATS
    return datetime.strptime(name, hourly_format if "_" in name else daily_format)
