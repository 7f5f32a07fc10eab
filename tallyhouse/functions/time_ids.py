"""The warehouse's integer time ids, such as 20241031 for a day and 2024103107 for an hour.

All timestamps are ``timestamp_ntz``, so results do not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    floor,
    lit,
    month,
    try_make_timestamp_ntz,
    year,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

UTC_TIME_IDS = ("utc_date_sid", "utc_hour_sid", "utc_datehour_sid", "utc_month_sid")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all warehouse timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit`` would shift it by the system time zone."""
    return lit(value.isoformat() if value else None).cast("timestamp_ntz")


def is_in_timestamps(column: str, timestamps: Iterable[datetime]) -> Column:
    """Check whether a timestamp column equals any of ``timestamps``."""
    literals = ", ".join(f"TIMESTAMP_NTZ '{ts}'" for ts in timestamps)
    return expr(f"`{column}` IN ({literals})") if literals else lit(False)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("decimal(20,6)")


def date_sid(ts: Column) -> Column:
    """Convert a date or timestamp to a yyyyMMdd id."""
    return year(ts) * 10000 + month(ts) * 100 + dayofmonth(ts)


def datehour_sid(ts: Column) -> Column:
    """Convert a timestamp to a bigint yyyyMMddHH id."""
    return date_sid(ts).cast("bigint") * 100 + F.hour(ts)


def month_sid(ts: Column) -> Column:
    """Convert a date or timestamp to a yyyyMM01 id."""
    return year(ts) * 10000 + month(ts) * 100 + 1


def date_sid_to_month_sid(day_sid: Column) -> Column:
    """Convert a date id to its month id."""
    return day_sid - day_sid % 100 + 1


def sid_to_timestamp(sid: Column) -> Column:
    """Convert a date or month id to its start timestamp, or null if the date is invalid."""
    parts = (floor(sid / 10000), floor(sid / 100) % 100, sid % 100)
    return try_make_timestamp_ntz(*parts, lit(0), lit(0), lit(0))


def utc_time_id_columns(ts: Column) -> dict[str, Column]:
    """Return the time ids that can partition a UTC fact table, as a ``withColumns`` mapping."""
    day_sid, hour = date_sid(ts), F.hour(ts)
    return {
        "utc_date_sid": day_sid,
        "utc_hour_sid": hour,
        "utc_datehour_sid": day_sid.cast("bigint") * 100 + hour,
        "utc_month_sid": date_sid_to_month_sid(day_sid),
    }


def date_to_sid(day: date) -> int:
    """Convert a Python date to a yyyyMMdd id."""
    return day.year * 10000 + day.month * 100 + day.day


def datetime_to_utc_ids(ts: datetime) -> dict[str, int]:
    """Return the same ids as ``utc_time_id_columns`` for a Python datetime."""
    day_sid = date_to_sid(ts)
    return {
        "utc_date_sid": day_sid,
        "utc_hour_sid": ts.hour,
        "utc_datehour_sid": day_sid * 100 + ts.hour,
        "utc_month_sid": day_sid - ts.day + 1,
    }
