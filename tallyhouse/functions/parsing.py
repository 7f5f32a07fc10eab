"""Strict string parsers that return null unless a value exactly matches the expected format.

Spark's casts trim whitespace and accept partial dates, signs and exponents, so each parser
validates the format first and relies on ``try_cast`` only for date validity and range checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, substring, when
from pyspark.sql.types import DataType

MONEY_TYPE = "decimal(18,6)"

INTEGER_PATTERN = r"-?\d+"
DECIMAL_PATTERN = r"-?\d+(\.\d+)?"
UNSIGNED_DECIMAL_PATTERN = r"\d+(\.\d+)?"
MONEY_PATTERN = r"-?\d{1,12}(\.\d{1,6})?"
SCIENTIFIC_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
DATE_HOUR_PATTERN = DATE_PATTERN + r"_([01]\d|2[0-3])"
TIMESTAMP_PATTERN = f"{DATE_PATTERN} {TIME_PATTERN}"
ISO_TIMESTAMP_PATTERN = rf"{DATE_PATTERN}T{TIME_PATTERN}\.\d{{3}}"

# Time formats accepted from users and jobs, keyed by name.
TIME_FORMAT_PATTERNS = {
    "hour": DATE_HOUR_PATTERN + "( UTC)?",
    "second": TIMESTAMP_PATTERN,
    "day": DATE_PATTERN,
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_as(text: Column, pattern: str, data_type: DataType | str) -> Column:
    """Cast ``text`` to ``data_type``; return null if it fails the pattern or the cast."""
    return when(is_full_match(text, pattern), text.try_cast(data_type))


def read_money(text: Column) -> Column:
    """Parse a monetary amount that fits ``MONEY_TYPE`` without rounding."""
    return parse_as(text, MONEY_PATTERN, MONEY_TYPE)


def parse_scientific(text: Column, data_type: DataType | str) -> Column:
    """Parse a decimal number with an optional exponent, rounding half away from zero."""
    # Rounding 1e-999999999 as a decimal would build a number with that many digits.
    is_near_zero = F.abs(text.try_cast("double")) < 1e-40
    number = when(is_near_zero, "0").otherwise(text)
    return when(is_full_match(text, SCIENTIFIC_PATTERN), number.try_cast(data_type))


def read_time(
    text: Column, pattern: str = "|".join(TIME_FORMAT_PATTERNS.values())
) -> Column:
    """Parse a timestamp in hour, second or day format; ``pattern`` restricts the formats."""
    hour = concat(substring(text, 1, 10), lit(" "), substring(text, 12, 2), lit(":00"))
    normalized = when(text.contains("_"), hour).otherwise(text)
    return when(is_full_match(text, pattern), normalized.try_cast("timestamp_ntz"))


def detect_time_format(text: Column) -> Column:
    """Return the name of the matching time format, or null if ``read_time`` cannot parse it."""
    formats = [
        when(is_full_match(text, pattern), name)
        for name, pattern in TIME_FORMAT_PATTERNS.items()
    ]
    return when(read_time(text).isNotNull(), coalesce(*formats))


def parse_interval_start(text: Column) -> Column:
    """Parse the start time of a feed interval named ``yyyy-MM-dd_HH`` or ``yyyy-MM-dd``."""
    return read_time(text, f"{DATE_HOUR_PATTERN}|{DATE_PATTERN}")


def parse_iso_timestamp(text: Column, utc_suffix: str) -> Column:
    """Parse a UTC timestamp: ``yyyy-MM-ddTHH:mm:ss.SSS`` followed by the ``utc_suffix`` regex."""
    without_suffix = substring(text, 1, len("yyyy-MM-ddTHH:mm:ss.SSS"))
    return when(
        is_full_match(text, ISO_TIMESTAMP_PATTERN + utc_suffix),
        without_suffix.try_cast("timestamp_ntz"),
    )
