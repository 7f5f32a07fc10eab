"""Daily and monthly periods in UTC or local time, and helpers to select their facts.

Time zone conversion is slow, and ``timestamp_ntz`` filters cannot be pushed down to Parquet scans.
Facts are therefore first reduced to a calendar with one row per hour and time zone. Periods are
computed and filtered on that small DataFrame, which is then joined back to the facts by hour.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from tallyhouse.functions.time_ids import date_sid, month_sid, timestamp_literal
from tallyhouse.functions.zones import local_date, zone_or_utc
from tallyhouse.jobs.stored_facts import (
    PARTITION_DATE_COLUMN,
    refresh_inventory,
    collect_partitions,
)
from tallyhouse.operators.lookup import join_lookup_pruned
from tallyhouse.storage.table import Partition, Table, TableSpec

# Hourly facts, as a DataFrame or a fact table. A table's calendar needs no scan of the facts.
Facts = DataFrame | Table


@dataclass(frozen=True)
class Period:
    """A daily or monthly grain, in UTC or in the time zone given by each row's ``zone`` column."""

    sid: str
    monthly: bool = False
    zone: str | None = None

    @property
    def keys(self) -> tuple[str, ...]:
        return (self.sid, self.zone) if self.zone else (self.sid,)

    def table(self, name: str, schema: str) -> TableSpec:
        """Return a table spec with one partition per period."""
        return TableSpec(name, schema, self.keys)

    def sid_at(self, utc_timestamp: Column) -> Column:
        """Return the id of the period that contains a UTC timestamp."""
        day = (
            local_date(utc_timestamp, zone_or_utc(self.zone))
            if self.zone
            else utc_timestamp
        )
        return month_sid(day) if self.monthly else date_sid(day)

    def label(self, df: DataFrame) -> DataFrame:
        """Add the period id column, derived from ``utc_timestamp``."""
        return df.withColumn(self.sid, self.sid_at(col("utc_timestamp")))

    def is_over(self, watermark: datetime) -> Column:
        """Return whether a labelled row's period has ended, given complete data before ``watermark``."""
        return col(self.sid) < self.sid_at(timestamp_literal(watermark))


UTC_DAY = Period("utc_date_sid")
UTC_MONTH = Period("utc_month_sid", monthly=True)
LOCAL_DAY = Period("instance_date_sid", zone="platform_timezone")
LOCAL_MONTH = Period("instance_month_sid", monthly=True, zone="platform_timezone")
PERIODS = {
    "utc_day": UTC_DAY,
    "utc_month": UTC_MONTH,
    "local_day": LOCAL_DAY,
    "local_month": LOCAL_MONTH,
}


def build_calendar(facts: Facts, period: Period) -> DataFrame:
    """Return the hours that have facts, each with its period id and a ``checksum`` of its facts.

    For a fact table, the checksum covers all values. For a DataFrame, it covers the row count and
    the latest ``loaded_at``.
    """
    if isinstance(facts, Table):
        return period.label(refresh_inventory(facts))
    group_keys = _hour_keys(period)
    keyed_facts = facts.withColumnRenamed("utc_date_sid", PARTITION_DATE_COLUMN)
    checksum = xxhash64(*group_keys, count("*"), F.max("loaded_at")).alias("checksum")
    return period.label(keyed_facts.groupBy(*group_keys).agg(checksum))


def read_period_facts(
    facts: Facts, calendar: DataFrame, period: Period, where: str | None = None
) -> DataFrame:
    """Read the facts for the periods in ``calendar`` and add their period id.

    ``calendar`` must contain whole periods. Other dates are pruned from the scan.
    """
    join_keys = _hour_keys(period)
    hours = calendar.select(*join_keys, period.sid)
    if isinstance(facts, Table):
        facts = facts.read(collect_partitions(calendar))
        hours = hours.distinct()
    keyed_facts = facts.filter(where or "true").withColumnRenamed(
        "utc_date_sid", PARTITION_DATE_COLUMN
    )
    return join_lookup_pruned(keyed_facts, hours, join_keys, PARTITION_DATE_COLUMN)


def compute_period_checksums(
    calendar: DataFrame, keys: Sequence[str | Column]
) -> dict[Partition, int]:
    """Compute one checksum per period, used to detect changes to its facts."""
    return deserialise_checksums(
        calendar.groupBy(*keys).agg(bit_xor("checksum")).collect()
    )


def serialise_checksums(checksums: Mapping[Partition, int]) -> list[list]:
    return [[*key, checksum] for key, checksum in checksums.items()]


def deserialise_checksums(entries: Iterable[Sequence]) -> dict[Partition, int]:
    return {tuple(key): checksum for *key, checksum in entries}


def _hour_keys(period: Period) -> list[str]:
    return [PARTITION_DATE_COLUMN, "utc_timestamp", *period.keys[1:]]
