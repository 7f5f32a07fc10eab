"""Tests for strict parsing, text cleaning and time zones. Malformed values are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import col, lit

from tallyhouse.functions import parsing, text, time_ids, zones
from tallyhouse.session import create_local_df
from tests.support import at


def assert_maps(spark, column_fn, expected: dict, input_type: str = "string") -> None:
    input_df = create_local_df(spark, zip(expected), f"value {input_type}")
    assert dict(input_df.select("value", column_fn(col("value"))).collect()) == expected


def test_read_money_requires_strict_decimal_format(spark):
    valid = {raw: Decimal(raw) for raw in ("0", "-12.5", "007", "999999999999.999999")}
    invalid = (
        None,
        "",
        " 1",
        "1\n",
        "+1",
        "1.",
        ".5",
        "1e3",
        "1.2345678",
        "1" * 13,
        "١",
    )
    assert_maps(spark, parsing.read_money, valid | dict.fromkeys(invalid))


def test_parse_scientific_rounds_half_away_from_zero(spark):
    valid = {"1.005": "1.01", "-1.005": "-1.01", "2.5E1": "25", "1e-999999999": "0"}
    expected = {raw: Decimal(number) for raw, number in valid.items()}
    expected |= dict.fromkeys(("999.995", "1e999999999", "1e", "NaN", "Infinity"))
    assert_maps(
        spark, lambda value: parsing.parse_scientific(value, "decimal(5,2)"), expected
    )


def test_read_time_rejects_invalid_timestamps_and_ignores_session_time_zone(spark):
    valid = {
        "2024-02-29": at("02-29"),
        "2024-10-31_07": at("10-31 07"),
        "2024-10-31_07 UTC": at("10-31 07"),
        # This time falls in the session time zone's DST gap.
        "2024-03-10 02:30:00": at("03-10 02:30"),
    }
    invalid = (
        "2023-02-29",
        "2024-10-31_24",
        "2024-10-31 07:00:60",
        "2024-1-5",
        "2024-10-31 ",
        "",
    )
    assert_maps(spark, parsing.read_time, valid | dict.fromkeys(invalid))


def test_single_line_changes_only_line_breaks_and_nul_characters(spark):
    expected = {
        "a\r\nb\n\rc\t": "a b  c ",
        "\r\0\n": "  ",
        ' "é", \\': ' "é", \\',
        "\0": None,
    }
    assert_maps(spark, text.single_line, expected)


def test_non_iana_time_zones_fall_back_to_utc(spark):
    valid = {name: name for name in ("Asia/Kolkata", "US/Eastern", "Etc/GMT+5", "EST")}
    invalid = dict.fromkeys(
        (None, "", "asia/tokyo", "+05:00", "PST", "Harbour Time"), "UTC"
    )
    assert_maps(spark, lambda _: zones.zone_or_utc("value"), valid | invalid)


def test_hour_spanning_midnight_is_last_hour_of_local_day(spark):
    expected = {at("10-01 17"): False, at("10-01 18"): True, at("10-01 19"): False}
    kolkata = lit("Asia/Kolkata")
    assert_maps(
        spark,
        lambda hour: zones.is_last_hour_of_local_day(hour, kolkata),
        expected,
        "timestamp_ntz",
    )


def test_month_end_utc_uses_offset_in_effect_at_month_end(spark):
    expected = {at("11-01 02"): at("11-01 03"), at("11-01 04"): at("12-01 04")}
    new_york = lit("America/New_York")
    assert_maps(
        spark,
        lambda hour: zones.month_end_utc(hour, new_york),
        expected,
        "timestamp_ntz",
    )


def test_time_ids_match_between_spark_and_python(spark):
    timestamps = [at("02-29 23"), at("01-01"), datetime(9999, 12, 31, 23)]
    hours_df = create_local_df(spark, zip(timestamps), "hour timestamp_ntz")
    for row in hours_df.withColumns(
        time_ids.utc_time_id_columns(col("hour"))
    ).collect():
        assert row.asDict() == {
            "hour": row.hour,
            **time_ids.datetime_to_utc_ids(row.hour),
        }
