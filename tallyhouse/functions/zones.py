"""Time zone conversions for zone names that come from the data and may be missing or invalid."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import convert_timezone, expr, last_day, lit

from tallyhouse.functions.time_ids import HOUR

# IANA names that Spark resolves but ZoneId.getAvailableZoneIds() omits.
UNLISTED_ZONES = ("EST", "HST", "MST")


@cache
def iana_zones() -> tuple[str, ...]:
    """Return the IANA time zone names supported by this Spark runtime (about 600)."""
    java = SparkSession.active()._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    regions = {name for name in zone_ids if not name.startswith("SystemV/")}
    return tuple(sorted(regions.union(UNLISTED_ZONES)))


def zone_or_utc(column: str) -> Column:
    """Return the time zone in ``column``, falling back to UTC for null or non-IANA names."""
    literals = ", ".join(f"'{name}'" for name in iana_zones())
    return expr(f"CASE WHEN `{column}` IN ({literals}) THEN `{column}` ELSE 'UTC' END")


def utc_to_local(utc_ts: Column, zone: Column) -> Column:
    """Convert a UTC timestamp to local time in ``zone``, which must be valid."""
    return convert_timezone(lit("UTC"), zone, utc_ts)


def local_date(utc_ts: Column, zone: Column) -> Column:
    """Convert a UTC timestamp to the local date in ``zone``, which must be valid."""
    return utc_to_local(utc_ts, zone).cast("date")


def is_last_hour_of_local_day(utc_hour: Column, zone: Column) -> Column:
    """Check whether the local date rolls over by the end of the hour starting at ``utc_hour``."""
    return local_date(utc_hour + lit(HOUR), zone) > local_date(utc_hour, zone)


def month_end_utc(utc_ts: Column, zone: Column) -> Column:
    """Return the UTC start time of the last hour of the local month containing ``utc_ts``."""
    last_hour = last_day(local_date(utc_ts, zone)).cast("timestamp_ntz") + lit(
        23 * HOUR
    )
    return convert_timezone(zone, lit("UTC"), last_hour)
