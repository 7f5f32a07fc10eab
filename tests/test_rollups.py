"""Tests for incremental rollups: DST transitions, late-arriving facts and monthly rebuilds."""

from __future__ import annotations

import pytest

from tallyhouse.functions.time_ids import HOUR
from tallyhouse.jobs.periods import (
    LOCAL_DAY,
    LOCAL_MONTH,
    UTC_DAY,
    build_calendar,
    read_period_facts,
)
from tallyhouse.jobs.retention import RetentionPolicy, apply_retention
from tallyhouse.jobs.rollups import IncompletePeriodError, roll_up_hours, roll_up_table
from tallyhouse.plans import rollups
from tallyhouse.sources.inputs import read_input
from tests.support import (
    at,
    fact,
    folders_of,
    make_input_df,
    get_query_plan,
    rewritten_since,
    collect_sorted_rows,
    write_inputs,
)

NEW_YORK = "America/New_York"
TOKYO = "Asia/Tokyo"
SYDNEY = "Australia/Sydney"
DAYS = LOCAL_DAY.table(
    "days", "instance_date_sid int, platform_timezone string, tot_rows bigint"
)
MONTHS = LOCAL_MONTH.table("months", DAYS.schema.replace("date", "month"))


def roll_up_days(warehouse, facts: list[dict], **options):
    daily_table = warehouse.table(DAYS)
    roll_up_hours(
        make_input_df(warehouse.spark, "hourly_fact", facts),
        daily_table,
        LOCAL_DAY,
        **options,
    )
    return daily_table


def test_local_days_have_23_or_25_hours_on_dst_transitions(warehouse):
    day_starts = {SYDNEY: at("10-05 14"), NEW_YORK: at("11-03 04")}
    hours = [
        (zone, start + n * HOUR)
        for zone, start in day_starts.items()
        for n in range(26)
    ]
    facts = [fact(n, f"{hour:%m-%d %H}", zone) for n, (zone, hour) in enumerate(hours)]
    assert collect_sorted_rows(roll_up_days(warehouse, facts).read()) == [
        (20241006, SYDNEY, 23),
        (20241007, SYDNEY, 3),
        (20241103, NEW_YORK, 25),
    ]


def test_incremental_runs_write_only_newly_completed_or_changed_days(warehouse):
    facts = [
        fact(1, "10-01 10", TOKYO),
        fact(2, "10-01 10", NEW_YORK),
        fact(3, "10-02 13", TOKYO),
    ]
    daily_table = roll_up_days(warehouse, facts)
    paths_before = folders_of(daily_table)
    assert sorted(paths_before) == [(20241001, NEW_YORK), (20241001, TOKYO)]
    assert roll_up_days(warehouse, facts).version == daily_table.version

    # A fact from another time zone marks Tokyo's day as complete.
    facts += [
        fact(4, "10-02 14", NEW_YORK),
        fact(5, "10-01 11", NEW_YORK, loaded="10-09"),
    ]
    daily_table = roll_up_days(warehouse, facts)
    assert rewritten_since(paths_before, daily_table) == [
        (20241001, NEW_YORK),
        (20241002, TOKYO),
    ]
    expected = [(20241001, NEW_YORK, 2), (20241001, TOKYO, 1), (20241002, TOKYO, 1)]
    assert collect_sorted_rows(daily_table.read()) == expected
    assert (
        collect_sorted_rows(roll_up_days(warehouse, facts, rebuild=True).read())
        == expected
    )


def test_fact_with_wrong_date_key_is_aggregated_by_event_time(warehouse):
    facts = [fact(1, "10-01 05", utc_date_sid=19990101), fact(2, "10-01 23")]
    assert collect_sorted_rows(roll_up_days(warehouse, facts).read()) == [
        (20241001, "UTC", 2)
    ]


def test_filtered_out_fact_still_marks_day_complete(warehouse):
    facts = [fact(1, "10-01 05", line_item_nk=1), fact(2, "10-01 23")]
    daily_table = roll_up_days(warehouse, facts, where="line_item_nk IS NOT NULL")
    assert collect_sorted_rows(daily_table.read()) == [(20241001, "UTC", 1)]


def test_late_fact_flags_and_rebuilds_only_its_month(spark, warehouse, tmp_path):
    facts = [
        fact(1, "09-30 14", TOKYO, tot_clicks=1),
        fact(2, "09-30 15", TOKYO, tot_clicks=2),
        fact(3, "09-30 15", NEW_YORK, tot_clicks=4),
        fact(4, "10-31 14", NEW_YORK, tot_clicks=8),
    ]
    input_dir = write_inputs(tmp_path, hourly_fact=facts)
    rollups.platform_daily_rollup(spark, input_dir, warehouse.path)
    rollups.platform_monthly_rollup(spark, input_dir, warehouse.path)
    monthly_table = warehouse.table(rollups.PLATFORM_MONTHS)
    paths_before = folders_of(monthly_table)

    write_inputs(
        tmp_path, hourly_fact=[fact(5, "09-02", TOKYO, loaded="11-02", tot_clicks=16)]
    )
    rollups.platform_daily_rollup(spark, input_dir, warehouse.path)
    assert collect_sorted_rows(rollups.flagged_months(spark, warehouse.path)) == [
        (20240901, TOKYO)
    ]
    result_df = rollups.platform_monthly_rollup(spark, input_dir, warehouse.path)
    assert rewritten_since(paths_before, monthly_table) == [(20240901, TOKYO)]
    assert collect_sorted_rows(result_df, *LOCAL_MONTH.keys, "tot_clicks") == [
        (20240901, NEW_YORK, 4),
        (20240901, TOKYO, 17),
        (20241001, TOKYO, 2),
    ]


def test_monthly_rebuild_fails_if_retention_dropped_daily_partitions(warehouse):
    facts = [fact(n, hour) for n, hour in enumerate(("09-02", "09-20", "10-31 23"))]
    monthly_table = warehouse.table(MONTHS)
    daily_table = roll_up_days(warehouse, facts)
    roll_up_table(daily_table, monthly_table, LOCAL_MONTH)
    apply_retention(daily_table, RetentionPolicy("2 months"), at("11-05"))

    facts += [fact(8, "09-20", loaded="11-05"), fact(9, "10-20", loaded="11-05")]
    with pytest.raises(IncompletePeriodError, match="20240901"):
        roll_up_table(roll_up_days(warehouse, facts), monthly_table, LOCAL_MONTH)
    assert collect_sorted_rows(monthly_table.read()) == [
        (20240901, "UTC", 2),
        (20241001, "UTC", 2),
    ]
    assert [entry.version for entry in sorted(monthly_table.entries)] == [1, 2]


def test_monthly_rollup_includes_archived_days(warehouse):
    facts = [fact(n, hour) for n, hour in enumerate(("10-02", "10-20 23"))]
    apply_retention(
        roll_up_days(warehouse, facts),
        RetentionPolicy(archive_after="14 days"),
        at("10-21"),
    )
    monthly_table = warehouse.table(MONTHS)
    for new_fact in (fact(2, "10-31 23"), fact(3, "10-02")):
        facts.append(new_fact)
        roll_up_table(roll_up_days(warehouse, facts), monthly_table, LOCAL_MONTH)
        assert collect_sorted_rows(monthly_table.read()) == [
            (20241001, "UTC", len(facts))
        ]


def test_late_fact_is_counted_regardless_of_load_timestamp(warehouse):
    facts = [fact(1, "10-01 23", loaded="10-05")]
    for loaded_at in ("10-05", "10-02"):
        roll_up_days(warehouse, facts)
        facts.append(fact(len(facts) + 1, "10-01 23", loaded=loaded_at))
        assert collect_sorted_rows(roll_up_days(warehouse, facts).read()) == [
            (20241001, "UTC", len(facts))
        ]


def test_period_date_filter_is_pushed_down_to_scan(spark, sample_dir):
    facts_df = read_input(spark, sample_dir, "hourly_fact")
    calendar_df = build_calendar(facts_df, UTC_DAY).filter("utc_date_sid = 20241015")
    plan = get_query_plan(
        read_period_facts(facts_df, calendar_df, UTC_DAY).select("tot_clicks")
    )
    assert "EqualTo(utc_date_sid,20241015)" in plan
    assert "tot_spend" not in plan
