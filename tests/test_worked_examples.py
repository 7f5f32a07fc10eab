"""Reports on a few rows, against results that were worked out by hand."""

from __future__ import annotations

import pytest

from tallyhouse.plans import (
    comparisons,
    dimensions,
    feeds,
    monitoring,
    revenue,
    rollups,
    upkeep,
)
from tests.support import at, make_feed_dataset, fact, collect_sorted_rows, write_inputs

FEED = "traffic_hourly"
NEW_YORK = "America/New_York"
KOLKATA = "Asia/Kolkata"


@pytest.fixture
def report(spark, tmp_path):
    def run(plan, arguments: dict | None = None, **tables) -> list[tuple]:
        inputs = write_inputs(tmp_path / plan.__name__, **tables)
        return collect_sorted_rows(plan(spark, inputs, **(arguments or {})))

    return run


def make_rate_file_records(day: int, base: str, *lines: str) -> list[dict]:
    name = f"currency_rate-202410{day:02}-{base}.csv"
    numbered = enumerate(["header", *lines], start=1)
    return [
        {"file_name": name, "line_no": n, "line_text": text} for n, text in numbered
    ]


def version(history_id: int, **columns) -> dict:
    ids = {"platform_id": 1, "line_item_nk": 1, "advertiser_account_nk": 1}
    return (
        dict.fromkeys(("history_id", "epoch", "version_no"), history_id) | ids | columns
    )


def test_arrivals_are_judged_against_the_highest_interval_so_far(report):
    published = [
        make_feed_dataset(n, f"10-01 0{hour}")
        for n, hour in enumerate((1, 4, 2, 5), start=1)
    ]
    published.append(make_feed_dataset(0, "10-01 09", dataset_status="PENDING"))
    assert report(feeds.classify_intervals, feed_datasets=published) == [
        (1, FEED, at("10-01 01"), None, "sequential"),
        (2, FEED, at("10-01 04"), at("10-01 01"), "gap"),
        (3, FEED, at("10-01 02"), at("10-01 04"), "republish"),
        (4, FEED, at("10-01 05"), at("10-01 04"), "sequential"),
    ]


def test_the_registry_is_read_up_to_its_first_unready_dataset(report):
    files = [
        dict(file_index=n, locator=name)
        for n, name in [(2, "a"), (None, "z"), (1, None)]
    ]
    published = [
        make_feed_dataset(1, "10-01"),
        make_feed_dataset(
            2, "10-01", revision=2, data_files=files, feed_schema={"version_no": 3}
        ),
        make_feed_dataset(3, "10-02", dataset_status=None),
        make_feed_dataset(4, "10-01"),
    ]
    found = report(feeds.latest_ready_datasets, feed_datasets=published)
    assert found == [(FEED, at("10-01"), 2, 2, 3, 2, 3, "z,a")]


def test_a_republish_is_compared_with_repeats_counted(report):
    delivered = [(1, 5), (1, 5), (1, None), (2, 5), (2, None), (2, 7), (2, 7)]
    assert report(
        feeds.republish_impact,
        feed_datasets=[make_feed_dataset(serial, "10-01") for serial in (1, 2, 3)],
        feed_rows=[
            {"dataset_serial": serial, "impressions": n} for serial, n in delivered
        ],
    ) == [
        (2, 1, FEED, at("10-01"), 2, 1, 2, 9),
        (3, 2, FEED, at("10-01"), 0, 4, 0, -19),
    ]


def test_claimed_rows_are_held_against_files_and_arrivals(report):
    claims = {1: (1, 1), 2: (2, 2), 3: (0, 0), 4: (1, 9)}
    published = [
        make_feed_dataset(
            serial,
            "10-01",
            record_count=claimed,
            data_files=[{"record_count": in_files}],
        )
        for serial, (claimed, in_files) in claims.items()
    ]
    rows = [{"dataset_serial": serial} for serial in claims]
    found = report(feeds.dataset_row_counts, feed_datasets=published, feed_rows=rows)
    assert [row[-1] for row in found] == [
        "complete",
        "short",
        "surplus",
        "inconsistent",
    ]


def test_spend_takes_the_last_good_rate_of_the_latest_day(report):
    spent = [("10-01", "EUR"), ("10-03", "EUR"), ("10-03", "USD"), ("10-03", None)]
    assert report(
        revenue.usd_spend_rollup,
        hourly_fact=[
            fact(n, day, currency=c, tot_spend=10) for n, (day, c) in enumerate(spent)
        ],
        rate_lines=make_rate_file_records(
            2, "EUR", "EUR,USD,,9", "EUR,USD,,1.5", "EUR,USD,,0"
        )
        + make_rate_file_records(4, "EUR", "EUR,USD,,7"),
    ) == [(20241001, None, None, 0, 1), (20241003, None, 25.0, 2, 1)]


def test_a_rate_day_needs_exactly_n_by_n_rows(report):
    lines = (
        make_rate_file_records(1, "EUR", "x", "")
        + make_rate_file_records(1, "USD", "x")
        + make_rate_file_records(3, "USD", *"abcd")
    )
    assert report(
        dimensions.rate_day_completeness,
        rate_lines=lines + make_rate_file_records(32, "JPY"),
    ) == [
        (20241001, 2, 4, 4, False),
        (20241002, 0, 0, 4, True),
        (20241003, 1, 5, 4, True),
    ]


def test_lag_is_rounded_down_also_for_a_future_hour(report):
    assert report(
        monitoring.freshness_gauges,
        {"now": at("11-05 00:30")},
        hourly_fact=[
            fact(1, "11-04 22", platform_id=1),
            fact(2, "11-01", loaded="11-05", platform_id=1),
            fact(3, "11-05 01", platform_id=2),
        ],
        platform_dim=[{"platform_id": 1}, {"platform_id": 3}],
    ) == [
        (1, True, at("11-04 22"), at("11-05"), 2),
        (2, False, at("11-05 01"), at("11-05 01"), -1),
        (3, True, None, None, None),
    ]


def test_unknown_keys_are_reported_per_check(report):
    assert report(
        monitoring.unknown_dimension_keys,
        hourly_fact=[
            fact(1, "10-01", platform_id=1, line_item_nk=1, advertiser_account_nk=2),
            fact(2, "10-02", platform_id=2, line_item_nk=1, tot_impressions=4),
            fact(3, "10-03", platform_id=2),
            fact(4, "10-04", line_item_nk=9),
        ],
        platform_dim=[{"platform_id": 1}],
        line_item_history=[version(1), version(1), version(2, platform_id=None)],
    ) == [
        ("advertiser", 1, 2, 1, None, at("10-01"), at("10-01")),
        ("line_item", 2, 1, 1, 4, at("10-02"), at("10-02")),
        ("platform", 2, None, 2, 4, at("10-02"), at("10-03")),
    ]


def test_an_hour_releases_the_local_days_that_it_ends(report):
    hours = ("11-03 18", "11-04 03", "11-04 04")
    facts = [
        ("10-01", KOLKATA),
        *[(t, NEW_YORK) for t in ("11-03 03", "11-03 04", "11-04 04")],
    ]
    assert report(
        rollups.ready_zone_days,
        rollup_state=[
            {"store_name": "master", "rs_utc_hour": at(hour)} for hour in hours
        ],
        hourly_fact=[fact(n, *placed) for n, placed in enumerate(facts)],
    ) == [
        (at("11-03 18"), KOLKATA, 20241103, at("11-02 19"), 24, 0),
        (at("11-04 04"), NEW_YORK, 20241103, at("11-03 04"), 25, 2),
    ]


def test_the_repeated_local_hour_merges_on_the_current_clock(report):
    sold = {"platform_id": 1, "advertiser_account_nk": 1, "tot_impressions": 3}
    hours = ("11-03 03", "11-03 05", "11-03 06")
    tables = {
        "hourly_fact": [
            fact(9, "11-03"),
            *[fact(n, hour, **sold) for n, hour in enumerate(hours)],
        ],
        "platform_dim": [{"platform_id": 1, "timezone": NEW_YORK}],
        "line_item_history": [
            version(1, advertiser_timezone=KOLKATA),
            version(2, advertiser_timezone=NEW_YORK),
        ],
    }
    per_hour = [(1, 2024110223, 1, 3, None, None), (1, 2024110301, 2, 6, None, None)]
    assert report(rollups.platform_local_hour_totals, **tables) == per_hour
    assert report(rollups.advertiser_local_hour_totals, **tables) == [
        (1, *row) for row in per_hour
    ]
    assert [row[:7] for row in report(rollups.advertiser_daily_rollup, **tables)] == [
        (1, 1, 20241102, None, 1, None, 3),
        (1, 1, 20241103, None, 2, None, 6),
    ]
    recorded = report(
        comparisons.local_hour_compare_run, {"replay_at": [at("11-03 06")]}, **tables
    )
    assert [row[1:] for row in recorded if row[2] == "rowcount"] == 2 * [
        (2024110223, "rowcount", 1, 1),
        (2024110301, "rowcount", 2, 2),
    ]


def test_a_partition_is_ok_if_only_its_newest_entry_is_active(report):
    marks = {"both": (1, 1), "newest": (0, 1), "none": (0, 0), "older": (1, 0)}
    entries = [
        dict(
            status_id=10 * n + age,
            table_name=name,
            is_active=mark,
            created_datetime=at("10-01"),
        )
        for n, name in enumerate(marks)
        for age, mark in enumerate(marks[name])
    ]
    found = report(upkeep.manifest_current_versions, partition_status=entries)
    assert [(row[3], *row[-3:]) for row in found] == [
        (1, 2, 2, "conflict"),
        (11, 2, 1, "ok"),
        (21, 2, 0, "dropped"),
        (31, 2, 1, "conflict"),
    ]


def test_a_fact_gets_the_version_in_force_at_its_hour(report):
    facts = [("10-01", 1), ("10-02", 1), ("10-09", 1), ("10-09", 2), ("10-09", None)]
    changes = {1: "10-02", 2: "10-05", 3: "10-05", 4: "10-09 00:01"}
    found = report(
        revenue.point_in_time_enrichment,
        hourly_fact=[
            fact(n, t, platform_id=1, line_item_nk=nk)
            for n, (t, nk) in enumerate(facts)
        ],
        line_item_history=[
            version(n, modified_datetime=at(time)) for n, time in changes.items()
        ],
    )
    assert [row[1:3] for row in found] == [
        ("not_yet", None),
        ("matched", 1),
        ("matched", 3),
        ("unknown", None),
        ("no_key", None),
    ]
