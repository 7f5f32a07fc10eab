"""Current-version and point-in-time lookups on the line item history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, lead, lit, trunc, when

from tallyhouse.functions.time_ids import HOUR
from tallyhouse.operators.aggregate import latest
from tallyhouse.operators.lookup import join_salted
from tallyhouse.operators.running import join_as_of
from tallyhouse.session import PARTITIONS_SETTING, materialize_with_metrics

LINE_ITEM_KEYS = ("line_item_nk", "platform_id")
COMMIT_ORDER = ("epoch", "history_id")
# A hash join avoids sorting the facts but cannot spill. This many intervals use tens of MB per task.
MOST_HASHED_SPANS = 200_000


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the most recently committed version of each line item."""
    return latest(history, LINE_ITEM_KEYS, COMMIT_ORDER)


def join_version_as_of(
    facts: DataFrame, history: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Add ``history_id``, ``version_no`` and ``attributes`` to each fact, as of its hour.

    ``outcome`` is 'matched' or the reason for no match: 'no_key', 'unknown' line item or 'not_yet'.
    The as-of lookup runs once per validity interval. The facts go through a single salted join,
    which pairs each only with the intervals in its week (at most one per hour).
    """
    event_time = col("utc_timestamp")
    version_cols = ["history_id", "version_no", *attributes]
    facts_with_period = facts.withColumn("_period", _period_start(event_time))
    intervals, stats = materialize_with_metrics(
        _build_validity_intervals(facts_with_period, history), spans=count("*")
    )
    effective_versions = join_as_of(
        intervals,
        history.select(*LINE_ITEM_KEYS, "modified_datetime", *version_cols),
        keys=LINE_ITEM_KEYS,
        at="_from",
        since="modified_datetime",
        block=lambda ts: ts.cast("date"),
        tie_break=["version_no", "history_id"],
    )
    if stats["spans"] <= MOST_HASHED_SPANS * int(
        facts.sparkSession.conf.get(PARTITIONS_SETTING)
    ):
        effective_versions = effective_versions.hint("shuffle_hash")

    is_known = col("_from").isNotNull()
    in_interval = (event_time >= col("_from")) & (
        col("_until").isNull() | (event_time < col("_until"))
    )
    outcome = (
        when(col("history_id").isNotNull(), "matched")
        .when(is_known, "not_yet")
        .when(col("line_item_nk").isNull() | col("platform_id").isNull(), "no_key")
        .otherwise("unknown")
    )
    return (
        join_salted(
            facts_with_period, effective_versions, [*LINE_ITEM_KEYS, "_period"], "left"
        )
        .filter(~is_known | in_interval)
        .withColumn("outcome", outcome)
        .drop("_period", "_from", "_until")
    )


def _build_validity_intervals(
    facts_with_period: DataFrame, history: DataFrame
) -> DataFrame:
    """Split each ``_period`` with facts for a known line item at the hours its version changes.

    Intervals run from ``_from`` (inclusive) to ``_until`` (exclusive, null for a period's last
    interval), so every fact of a known line item falls in exactly one.
    """
    period_keys = [*LINE_ITEM_KEYS, "_period"]
    effective_hour = _ceil_to_hour(col("modified_datetime"))
    period_starts = facts_with_period.select(
        *period_keys, col("_period").alias("_from"), lit(True).alias("used")
    )
    changes = history.select(
        *LINE_ITEM_KEYS,
        _week_start(effective_hour).alias("_period"),
        effective_hour.alias("_from"),
        lit(True).alias("known"),
    )
    period_window = Window.partitionBy(*period_keys).orderBy("_from")
    return (
        period_starts.unionByName(changes, allowMissingColumns=True)
        .dropna(subset=LINE_ITEM_KEYS)
        .groupBy(*period_keys, "_from")
        .agg(F.max("used").alias("used"), F.max("known").alias("known"))
        .withColumn("known", F.max("known").over(Window.partitionBy(*LINE_ITEM_KEYS)))
        .filter("known AND _from IS NOT NULL")
        .withColumn("used", F.max("used").over(period_window))
        .withColumn("_until", lead("_from").over(period_window))
        .filter("used")
        .select(*period_keys, "_from", "_until")
    )


def _period_start(ts: Column) -> Column:
    """Return the week start for a timestamp on the hour, otherwise the timestamp itself."""
    return when(ts == _ceil_to_hour(ts), _week_start(ts)).otherwise(ts)


def _week_start(ts: Column) -> Column:
    return trunc(ts.cast("date"), "week").cast("timestamp_ntz")


def _ceil_to_hour(ts: Column) -> Column:
    # Avoid ``date_trunc``: it uses the session time zone, in which some hours do not exist (DST).
    hour_start = ts.cast("date").cast("timestamp_ntz") + hour(ts) * lit(HOUR)
    return when(ts == hour_start, ts).otherwise(hour_start + lit(HOUR))
