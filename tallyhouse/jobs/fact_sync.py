"""Sync a replica of the hourly fact table from the master warehouse.

Both stores keep status flags per hour. An hour whose flags differ is reloaded, has its revenue
patched, or both. The master's flags are then copied to the replica.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, count, lit, struct

from tallyhouse.functions.time_ids import HOUR, is_in_timestamps, utc_time_id_columns
from tallyhouse.functions.zones import iana_zones, local_date, zone_or_utc
from tallyhouse.jobs.feed_load import get_partition_prefix, shares_partition
from tallyhouse.jobs.local_time import MAX_DAY_LENGTH, get_day_closing_hours
from tallyhouse.jobs.patches import PATCHED_COLUMNS, get_latest_patches
from tallyhouse.operators.aggregate import latest
from tallyhouse.operators.conform import conform
from tallyhouse.operators.layout import as_is
from tallyhouse.operators.lookup import filter_pruned, measure_lookup
from tallyhouse.operators.merge import apply_updates, upsert
from tallyhouse.session import create_local_df, materialize_with_metrics
from tallyhouse.sources.inputs import build_columns_ddl
from tallyhouse.storage.table import Partition, Table, TableSpec
from tallyhouse.storage.warehouse import Warehouse

FLAGS = (
    "new_input_data",
    "has_traffic",
    "has_conv",
    "needs_rs_run",
    "republishing_data",
)
HOURS_PER_SYNC = 10
LAST_RELOADED_MARK = "last_reloaded_hour"

SETTLED_CONDITION = (
    "has_traffic = 1 AND has_conv = 1 AND new_input_data = 0 AND needs_rs_run = 0"
)
ACTION_EXPR = f"""
    CASE WHEN target IS NULL THEN IF({SETTLED_CONDITION}, 'both', 'reload')
         WHEN {SETTLED_CONDITION} AND republishing_data IS DISTINCT FROM 1
              AND target.has_traffic = 1 AND target.has_conv = 1 THEN 'patch'
         ELSE 'reload' END"""


def get_hourly_flags(state_df: DataFrame, store: str) -> DataFrame:
    """Return the hourly status flags for one store."""
    return state_df.filter(col("store_name") == store).select("rs_utc_hour", *FLAGS)


def get_pending_hours(master: DataFrame, target: DataFrame) -> DataFrame:
    """Return master hours missing or flagged differently in the target, with their ``action``."""
    target_flags_df = target.select("rs_utc_hour", struct(*FLAGS).alias("target"))
    return (
        master.join(target_flags_df, "rs_utc_hour", "left")
        .filter(~struct(*FLAGS).eqNullSafe(col("target")))
        .selectExpr(
            "rs_utc_hour",
            *FLAGS,
            f"{ACTION_EXPR} AS action",
            "target IS NOT NULL AS was_known",
        )
    )


def with_fact_counts(hours_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Add each hour's fact row count to ``hours_df``."""
    counts_df = facts_df.groupBy(col("utc_timestamp").alias("rs_utc_hour")).agg(
        count("*").alias("fact_rows")
    )
    return hours_df.join(counts_df, "rs_utc_hour", "left").fillna({"fact_rows": 0})


def build_sync_plan(
    state_df: DataFrame, facts_df: DataFrame, hours_per_sync: int = HOURS_PER_SYNC
) -> DataFrame:
    """Return the planned action for each pending hour and whether the next sync includes it."""
    pending_df = get_pending_hours(
        get_hourly_flags(state_df, "master"), get_hourly_flags(state_df, "target")
    )
    next_batch_df = (
        pending_df.select("rs_utc_hour").orderBy("rs_utc_hour").limit(hours_per_sync)
    )
    return (
        with_fact_counts(pending_df.select("rs_utc_hour", "action"), facts_df)
        .join(next_batch_df.withColumn("next_run", lit(True)), "rs_utc_hour", "left")
        .fillna({"next_run": False})
    )


def get_sync_log(warehouse: Warehouse, target: Table) -> Table:
    """Return the log table of hours synced to ``target`` and the flags copied from the master."""
    schema = f"""rs_utc_hour timestamp_ntz, {build_columns_ddl(FLAGS, "int")}, action string,
                 was_known boolean, pending_after bigint, round_no int"""
    return warehouse.table(TableSpec(f"{target.name}_sync_log", schema, ("round_no",)))


class FactSync:
    """Syncs ``target``, whose leading partition keys are time ids derived from ``utc_timestamp``.

    Every sync is logged after its rows are published. The target's current state is the log
    upserted into the 'target' rows of ``state_df``. Without ``patches``, every pending hour is
    reloaded.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        target: Table,
        master: DataFrame,
        state_df: DataFrame,
        patches: DataFrame | None = None,
        hours_per_sync: int = HOURS_PER_SYNC,
    ) -> None:
        self.target = target
        self.log = get_sync_log(warehouse, target)
        self._hours_per_sync = hours_per_sync
        self._state = state_df
        self._patches = patches
        self._master = master

    def pending(self) -> DataFrame:
        """Return the hours still to sync, with the master's flags and their ``action``."""
        target_flags_df = get_hourly_flags(self._state, "target")
        if self.log.exists:
            synced_df = latest(self.log.read(), ["rs_utc_hour"], ["round_no"]).select(
                *target_flags_df.columns
            )
            target_flags_df = upsert(target_flags_df, synced_df, ["rs_utc_hour"])
        pending_df = get_pending_hours(
            get_hourly_flags(self._state, "master"), target_flags_df
        )
        if self._patches is None:
            return pending_df.withColumn("action", lit("reload"))
        return pending_df

    def sync_next(self) -> DataFrame:
        """Sync the earliest pending hours and return the rows that were reloaded or patched."""
        pending_df, stats = materialize_with_metrics(self.pending(), hours=count("*"))
        batch = pending_df.orderBy("rs_utc_hour").take(self._hours_per_sync)
        if batch:
            self._write(*_split_hours_by_action(batch))
            self._log(batch, stats["hours"] - len(batch))
        return self._changed_rows(*_split_hours_by_action(batch))

    def reload_hour(self, hour: datetime) -> DataFrame:
        """Reload one hour regardless of its flags, without updating the sync state."""
        self._write([hour], [])
        return self._changed_rows([hour], [])

    def drain(self) -> None:
        """Sync all pending hours, saving the state after each batch of ``hours_per_sync``.

        Hours that only need reloading and do not share partitions are independent. They are
        staged from the master in one job and then published batch by batch.
        """
        # Safe to collect: one small row per hour of backlog.
        pending_hours = sorted(
            self.pending().collect(), key=lambda row: row.rs_utc_hour
        )
        reload_hours, patch_hours = _split_hours_by_action(pending_hours)
        staged = None
        if (
            reload_hours
            and not patch_hours
            and not shares_partition(self.target, reload_hours[0], HOUR)
        ):
            staged = self.target.stage(
                self._reloaded(reload_hours)(self._partitions(reload_hours))
            )
        remaining = len(pending_hours)
        for batch in batched(pending_hours, self._hours_per_sync):
            reload_hours, patch_hours = _split_hours_by_action(batch)
            if staged:
                partitions = self._partitions(reload_hours)
                self.target.publish(
                    staged.within(partitions),
                    partitions,
                    {LAST_RELOADED_MARK: max(reload_hours)},
                )
            else:
                self._write(reload_hours, patch_hours)
            remaining -= len(batch)
            self._log(batch, remaining)

    def _log(self, batch: Sequence[Row], pending_after: int) -> None:
        entries = [(*row, pending_after, self.log.version + 1) for row in batch]
        log_df = create_local_df(self.log.spark, entries, self.log.schema)
        self.log.replace_partitions(log_df.coalesce(1), layout=as_is)

    def _reloaded(self, hours: list[datetime]) -> Callable[[set[Partition]], DataFrame]:
        """Return a function that reads target partitions with ``hours`` replaced from the master."""
        needs_reload = is_in_timestamps("utc_timestamp", hours)
        master_df = filter_pruned(self._master, needs_reload, "utc_date_sid")
        with_time_ids_df = master_df.withColumns(
            utc_time_id_columns(col("utc_timestamp"))
        )
        reload_df = conform(with_time_ids_df, self.target.schema)
        return (
            lambda partitions: self.target.read(partitions)
            .filter(~needs_reload)
            .union(reload_df)
        )

    def _write(self, reload_hours: list[datetime], patch_hours: list[datetime]) -> None:
        """Apply reloads, then patches, in one write. An hour's patch never affects a later hour."""
        read_reloaded = self._reloaded(reload_hours)
        partitions = self._partitions(reload_hours)
        if patch_hours:
            candidates_df = read_reloaded(
                partitions | self._partitions_of_days(patch_hours)
            )
            eligible_df = self._in_closed_day(candidates_df, patch_hours).filter(
                "in_closed_day"
            )
            keys_df = eligible_df.select("row_sid", *self.target.partition_by)
            updates = measure_lookup(
                get_latest_patches(keys_df.join(self._patches, "row_sid"))
            )
            partitions.update(self.target.partitions_of(updates.rows))
            df = apply_updates(
                read_reloaded(partitions), updates.for_join, "row_sid", PATCHED_COLUMNS
            )
        else:
            df = read_reloaded(partitions)
        watermarks = {LAST_RELOADED_MARK: max(reload_hours)} if reload_hours else None
        self.target.replace_partitions(df, partitions, watermarks)

    def _changed_rows(
        self, reload_hours: list[datetime], patch_hours: list[datetime]
    ) -> DataFrame:
        df = self.target.read(
            self._partitions(reload_hours) | self._partitions_of_days(patch_hours)
        )
        is_patched = col("in_closed_day") & col("patch_id").isNotNull()
        return (
            self._in_closed_day(df, patch_hours)
            .withColumns(
                {
                    "reloaded": is_in_timestamps("utc_timestamp", reload_hours),
                    "patched": is_patched,
                }
            )
            .filter("reloaded OR patched")
            .drop("in_closed_day")
        )

    def _in_closed_day(self, df: DataFrame, closing_hours: list[datetime]) -> DataFrame:
        """Flag the rows whose local day ends with one of a single sync's ``closing_hours``."""
        hours_df = create_local_df(
            df.sparkSession, zip(closing_hours), "hour timestamp_ntz"
        )
        join_keys = ["zone", "local_date"]
        # Small enough to broadcast: a single sync closes only a few days per time zone.
        closed_days_df = (
            get_day_closing_hours(hours_df, "hour", iana_zones())
            .select(*join_keys)
            .distinct()
        )
        return (
            df.withColumn("zone", zone_or_utc("platform_timezone"))
            .withColumn("local_date", local_date(col("utc_timestamp"), col("zone")))
            .join(
                broadcast(closed_days_df.withColumn("closed", lit(True))),
                join_keys,
                "left",
            )
            .select(*df.columns, col("closed").isNotNull().alias("in_closed_day"))
        )

    def _partitions(self, hours: Sequence[datetime]) -> set[Partition]:
        return {get_partition_prefix(self.target, hour) for hour in hours}

    def _partitions_of_days(self, closing_hours: Sequence[datetime]) -> set[Partition]:
        lookback = range(MAX_DAY_LENGTH // HOUR + 1)
        return self._partitions(
            [hour - n * HOUR for hour in closing_hours for n in lookback]
        )


def _split_hours_by_action(
    pending_hours: Sequence[Row],
) -> tuple[list[datetime], list[datetime]]:
    """Return the hours to reload and the hours to patch."""
    return (
        [row.rs_utc_hour for row in pending_hours if row.action != "patch"],
        [row.rs_utc_hour for row in pending_hours if row.action != "reload"],
    )
