"""Process the hours pending revenue adjustment, subject to a freshness check on the daily table.

Each hour covers the local days that end in it. Fixed prices are allocated only while the daily
table is within the allowed lag; otherwise the first hour with fixed-price facts is blocked and all
later hours wait. Earlier hours are adjusted in one batch, and only then are their flags cleared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_diff, lit, when

from tallyhouse.functions.time_ids import date_sid, sid_to_timestamp, timestamp_literal
from tallyhouse.functions.zones import zone_or_utc
from tallyhouse.jobs.adjustments import (
    cost_per_day_items,
    cost_per_day_terms,
    recompute_revenue_split,
    allocate_over_days,
)
from tallyhouse.jobs.line_items import LINE_ITEM_KEYS
from tallyhouse.jobs.local_time import get_day_closing_hours, collect_time_zones
from tallyhouse.jobs.periods import LOCAL_DAY, build_calendar, read_period_facts
from tallyhouse.jobs.stored_facts import PARTITION_DATE_COLUMN
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.session import materialize, materialize_with_metrics
from tallyhouse.storage.table import Table, TableSpec

ADJUSTED_THROUGH_MARK = "adjusted_through"
# ``flag_seen`` is the last flag read from the master, used to detect when an hour is flagged again.
ADJUSTMENT_STATE = TableSpec(
    "adjustment_state", "rs_utc_hour timestamp_ntz, needs_rs_run int, flag_seen int"
)


def adjust_pending_hours(
    fact: Table,
    daily_table: Table,
    state: Table,
    hours: DataFrame,
    history: DataFrame,
    deals: DataFrame,
    max_days_behind: int = 1,
) -> DataFrame:
    """Allocate cost-per-day prices, then apply ``deals``, for the ``hours`` flagged by the master.

    ``daily_table`` is partitioned by date id. Returns each pending hour's ``outcome`` ('adjusted',
    'blocked' or 'waiting'), ``days_behind``, ``due_rows`` and ``fixed_price_rows``.
    """
    flags = materialize(_merge_flags(state, hours))
    pending = flags.filter("needs_rs_run = 1").select("rs_utc_hour")
    completed_days = materialize(
        _join_completed_days(pending, build_calendar(fact, LOCAL_DAY))
    )

    hour = col("rs_utc_hour")
    nonempty_partitions = daily_table.partition_frame(
        entry.partition for entry in daily_table.retained() if entry.files
    )
    (latest_date,) = nonempty_partitions.agg(
        F.max(sid_to_timestamp(col(daily_table.partition_by[0])).cast("date"))
    ).first()
    days_behind = date_diff(hour.cast("date"), lit(latest_date).cast("date"))
    is_blocked = (col("fixed_price_rows") > 0) & ~(
        days_behind <= max_days_behind
    ).eqNullSafe(True)
    pending_counts, metrics = materialize_with_metrics(
        _with_pending_row_counts(pending, completed_days, fact, history),
        blocked=F.min(when(is_blocked, hour)),
    )
    outcome = lit("adjusted")
    if metrics["blocked"]:
        cutoff = timestamp_literal(metrics["blocked"])
        outcome = (
            when(hour < cutoff, outcome)
            .when(hour == cutoff, "blocked")
            .otherwise("waiting")
        )

    is_adjusted = outcome == "adjusted"
    (last_adjusted_hour,) = pending.filter(is_adjusted).agg(F.max(hour)).first()
    if last_adjusted_hour:
        _apply_adjustments(
            fact,
            completed_days.filter(is_adjusted).select(*LOCAL_DAY.keys),
            history,
            deals,
        )
    updated_flag = when(is_adjusted & (col("needs_rs_run") == 1), 0).otherwise(
        col("needs_rs_run")
    )
    watermark = max(
        filter(None, [last_adjusted_hour, state.time_mark(ADJUSTED_THROUGH_MARK)]),
        default=None,
    )
    state.overwrite(
        flags.withColumn("needs_rs_run", updated_flag),
        {ADJUSTED_THROUGH_MARK: watermark},
    )
    return pending_counts.select(
        hour,
        outcome.alias("outcome"),
        days_behind.alias("days_behind"),
        "due_rows",
        "fixed_price_rows",
    )


def _merge_flags(state: Table, hours: DataFrame) -> DataFrame:
    master_flags = hours.selectExpr("rs_utc_hour", "needs_rs_run AS flag")
    return master_flags.join(state.read(), "rs_utc_hour", "left").selectExpr(
        "rs_utc_hour",
        "IF(flag = flag_seen, needs_rs_run, flag) AS needs_rs_run",
        "flag AS flag_seen",
    )


def _join_completed_days(hours: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join each hour to the calendar's (local day, time zone) pairs that end in that hour."""
    closing_hours = get_day_closing_hours(
        hours, "rs_utc_hour", collect_time_zones(calendar, LOCAL_DAY.zone)
    )
    local_days = calendar.select(*LOCAL_DAY.keys).distinct()
    return local_days.withColumn("zone", zone_or_utc(LOCAL_DAY.zone)).join(
        closing_hours.withColumn(LOCAL_DAY.sid, date_sid(col("local_date"))),
        ["zone", LOCAL_DAY.sid],
    )


def _read_local_day_facts(fact: Table, local_days: DataFrame) -> DataFrame:
    calendar = build_calendar(fact, LOCAL_DAY).join(
        local_days, list(LOCAL_DAY.keys), "left_semi"
    )
    return read_period_facts(fact, calendar, LOCAL_DAY).withColumnRenamed(
        PARTITION_DATE_COLUMN, "utc_date_sid"
    )


def _with_pending_row_counts(
    hours: DataFrame, completed_days: DataFrame, fact: Table, history: DataFrame
) -> DataFrame:
    fixed_price_items = cost_per_day_items(history).select(
        *LINE_ITEM_KEYS, lit(True).alias("is_fixed")
    )
    pending_facts = _read_local_day_facts(fact, completed_days).select(
        *LOCAL_DAY.keys, *LINE_ITEM_KEYS
    )
    count_columns = ["due_rows", "fixed_price_rows"]
    hourly_counts = (
        join_lookup(pending_facts, fixed_price_items, LINE_ITEM_KEYS, "left")
        .groupBy(*LOCAL_DAY.keys)
        .agg(count("*").alias("due_rows"), count("is_fixed").alias("fixed_price_rows"))
        .join(completed_days, list(LOCAL_DAY.keys))
        .groupBy("rs_utc_hour")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )
    return hours.join(hourly_counts, "rs_utc_hour", "left").fillna(0, count_columns)


def _apply_adjustments(
    fact: Table, local_days: DataFrame, history: DataFrame, deals: DataFrame
) -> None:
    # A line item's price is allocated across all its facts for a date, regardless of time zone.
    calendar = build_calendar(fact, LOCAL_DAY).join(
        local_days, LOCAL_DAY.sid, "left_semi"
    )
    allocate_over_days(fact, cost_per_day_terms(history), calendar, only=local_days)
    recompute_revenue_split(fact, _read_local_day_facts(fact, local_days), deals)
