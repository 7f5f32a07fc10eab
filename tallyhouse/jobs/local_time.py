"""Reports on the UTC fact table in platform and advertiser local time.

Time zone conversion never runs per fact row. There are few platforms, so their facts are first
aggregated by UTC hour. There are many advertisers, so their facts are joined to a local time
lookup keyed by hour and time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    sequence,
    size,
    split,
)

from tallyhouse.functions.time_ids import HOUR, date_sid, datehour_sid, month_sid
from tallyhouse.functions.zones import (
    is_last_hour_of_local_day,
    local_date,
    utc_to_local,
    month_end_utc,
    zone_or_utc,
)
from tallyhouse.operators.aggregate import combine_subtotals, latest, totals
from tallyhouse.operators.lookup import join_lookup, measure_lookup
from tallyhouse.session import materialize_with_metrics

ADVERTISER_KEYS = ("advertiser_account_nk", "platform_id")
# Upper bound on the time from a local day's start to its last hour, allowing for DST changes.
MAX_DAY_LENGTH = 26 * HOUR


def aggregate_platform_hourly(
    facts: DataFrame, platforms: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Sum metrics by listed platform and local hour, using the platform's current time zone."""
    zones = platforms.select("platform_id", zone_or_utc("timezone").alias("zone"))
    hourly_totals = totals(facts, ["platform_id", "utc_timestamp"], metrics).join(
        zones, "platform_id"
    )
    local_hour = datehour_sid(utc_to_local(col("utc_timestamp"), col("zone"))).cast(
        "int"
    )
    return combine_subtotals(
        hourly_totals,
        ["platform_id", local_hour.alias("instance_datehour_sid")],
        metrics,
    )


def with_advertiser_time(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``advt_date_sid`` and ``advt_datehour_sid``, dropping facts of unknown advertisers.

    An advertiser's time zone is the one most recently committed for any of its line items.
    """
    versions = history.select(
        *ADVERTISER_KEYS, "advertiser_timezone", "epoch", "history_id"
    )
    current = latest(versions, ADVERTISER_KEYS, ["epoch", "history_id"])
    zones = current.select(
        *ADVERTISER_KEYS, zone_or_utc("advertiser_timezone").alias("zone")
    )
    return _with_local_time(facts, zones, ADVERTISER_KEYS, "advt")


def with_platform_time(facts: DataFrame, platforms: DataFrame) -> DataFrame:
    """Add ``instance_date_sid`` and ``instance_datehour_sid``, dropping unlisted platforms."""
    zones = platforms.select("platform_id", zone_or_utc("timezone").alias("zone"))
    return _with_local_time(facts, zones, ["platform_id"], "instance")


def _with_local_time(
    facts: DataFrame, zones: DataFrame, join_keys: Sequence[str], prefix: str
) -> DataFrame:
    zone_lookup = measure_lookup(zones, zones=collect_set("zone"))
    hours = explode_time_zones(
        facts.select("utc_timestamp").distinct(), zone_lookup.figures["zones"]
    )
    local_ts = utc_to_local(col("utc_timestamp"), col("zone"))
    time_ids = {
        f"{prefix}_date_sid": date_sid(local_ts),
        f"{prefix}_datehour_sid": datehour_sid(local_ts).cast("int"),
    }
    facts_with_zone = join_lookup(facts, zone_lookup, join_keys)
    return join_lookup(
        facts_with_zone, measure_lookup(hours.withColumns(time_ids)), hours.columns
    ).drop("zone")


def aggregate_advertiser_daily(
    facts: DataFrame, history: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Sum metrics by advertiser, local date and currency."""
    projected = facts.select(*ADVERTISER_KEYS, "utc_timestamp", "currency", *metrics)
    keys = [*ADVERTISER_KEYS, "advt_date_sid", "currency"]
    return totals(with_advertiser_time(projected, history), keys, metrics)


def aggregate_advertiser_hourly(
    facts: DataFrame, history: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Sum metrics by advertiser and local hour."""
    projected = facts.select(*ADVERTISER_KEYS, "utc_timestamp", *metrics)
    keys = [*ADVERTISER_KEYS, "advt_datehour_sid"]
    return totals(with_advertiser_time(projected, history), keys, metrics)


def collect_time_zones(df: DataFrame, column: str) -> list[str]:
    """Collect a column's distinct valid time zones. Only a few hundred exist, so this is safe."""
    return sorted(
        zone for (zone,) in df.select(zone_or_utc(column)).distinct().collect()
    )


def explode_time_zones(hours: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Repeat each row once per time zone, adding a ``zone`` column."""
    zone_array = (
        split(lit(",".join(zones)), ",") if zones else array().cast("array<string>")
    )
    return hours.withColumn("zone", explode(zone_array))


def get_local_month_ends(facts: DataFrame, platforms: DataFrame) -> DataFrame:
    """Return the local month and its last hour's UTC start, per loaded hour and platform zone."""
    hours = explode_time_zones(
        facts.select("utc_timestamp").distinct(),
        collect_time_zones(platforms, "timezone"),
    )
    utc_ts = col("utc_timestamp")
    zone = col("zone")
    return hours.select(
        utc_ts,
        zone.alias("timezone"),
        month_sid(local_date(utc_ts, zone)).alias("instance_month_sid"),
        month_end_utc(utc_ts, zone).alias("month_end_utc"),
    )


def get_day_closing_hours(
    hours: DataFrame, hour_col: str, zones: Sequence[str]
) -> DataFrame:
    """Return the hours that end a day in any of ``zones``, with ``zone`` and ``local_date``."""
    utc_ts, zone = col(hour_col), col("zone")
    closing_hours = explode_time_zones(hours, zones).filter(
        is_last_hour_of_local_day(utc_ts, zone)
    )
    return closing_hours.withColumn("local_date", local_date(utc_ts, zone))


def summarise_completed_days(hours: DataFrame, facts: DataFrame) -> DataFrame:
    """List the zones whose day ends with each ``rs_utc_hour``, with its hour and fact counts."""
    zone = col("zone")
    daily_counts, stats = materialize_with_metrics(
        facts.groupBy("platform_timezone", "utc_timestamp")
        .count()
        .withColumn("zone", zone_or_utc("platform_timezone"))
        .withColumn("local_date", local_date(col("utc_timestamp"), zone))
        .groupBy("platform_timezone", "zone", "local_date")
        .agg(F.sum("count").alias("fact_rows")),
        zones=collect_set(zone),
    )
    last_hour = expr(
        "CAST(CAST(rs_utc_hour AS date) AS timestamp_ntz) + make_dt_interval(0, hour(rs_utc_hour))"
    )
    hours_of_day = F.filter(
        sequence(last_hour - lit(MAX_DAY_LENGTH), last_hour + lit(HOUR), lit(HOUR)),
        lambda utc_ts: local_date(utc_ts, zone) == col("local_date"),
    )
    closing_hours = get_day_closing_hours(
        hours.select("rs_utc_hour"), "rs_utc_hour", stats["zones"]
    )
    return (
        closing_hours.withColumn("day_hours", hours_of_day)
        .join(daily_counts.select("platform_timezone", "zone").distinct(), "zone")
        .join(daily_counts, ["platform_timezone", "zone", "local_date"], "left")
        .select(
            "rs_utc_hour",
            "platform_timezone",
            date_sid(col("local_date")).alias("instance_date_sid"),
            array_min("day_hours").alias("first_utc_hour"),
            size("day_hours").alias("hours_in_day"),
            coalesce("fact_rows", lit(0)).alias("fact_rows"),
        )
    )
