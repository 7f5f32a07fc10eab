"""Tests for the line item as-of join: parity with a brute-force lookup, and shuffle volume."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import pytest

from tallyhouse.functions.time_ids import HOUR
from tallyhouse.jobs import line_items
from tallyhouse.jobs.line_items import LINE_ITEM_KEYS, join_version_as_of
from tests.support import (
    at,
    make_input_df,
    get_query_plan,
    collect_sorted_rows,
    count_shuffled_rows,
)

VERSION_ORDER_COLUMNS = ("modified_datetime", "version_no", "history_id")


def enrich_facts(spark, facts: list[dict], history: list[dict]):
    return join_version_as_of(
        make_input_df(spark, "hourly_fact", facts).select(
            "row_sid", *LINE_ITEM_KEYS, "utc_timestamp"
        ),
        make_input_df(spark, "line_item_history", history),
        ["price"],
    )


def item(line_item_nk: int | None, platform_id: int | None = 1) -> dict:
    return {"line_item_nk": line_item_nk, "platform_id": platform_id}


def reference_version_lookup(fact: dict, history: list[dict]) -> tuple:
    if any(fact[key] is None for key in LINE_ITEM_KEYS):
        return fact["row_sid"], "no_key", None
    versions = [
        [v[name] for name in VERSION_ORDER_COLUMNS]
        for v in history
        if all(v[k] == fact[k] for k in LINE_ITEM_KEYS)
    ]
    fact_ts = fact["utc_timestamp"]
    if candidates := [
        version
        for version in versions
        if fact_ts and version[0] and version[0] <= fact_ts
    ]:
        return fact["row_sid"], "matched", max(candidates)[-1]
    return fact["row_sid"], "not_yet" if versions and fact_ts else "unknown", None


@pytest.mark.usefixtures("without_broadcast")
def test_as_of_join_matches_brute_force_on_edge_cases(spark):
    choice = random.Random(3).choice
    microsecond = timedelta(microseconds=1)
    # The first hour is a DST gap in the session time zone and the last is a DST overlap.
    # The second is a week boundary.
    hours = map(
        at, ("03-10 02", "09-30 00", "10-01 00", "10-15 12", "11-01 00", "11-03 01")
    )
    offsets = (-HOUR, -HOUR / 2, -microsecond, 0 * HOUR, microsecond, HOUR / 3, HOUR)
    timestamps = [None, *[hour + offset for hour in hours for offset in offsets]]
    versions = [(item(1), choice(timestamps)) for _ in range(90)]
    versions += [
        (item(n), choice(timestamps)) for n in range(2, 12) for _ in range(n % 3 + 1)
    ]
    versions += [
        (item(12), None),
        (item(1, None), timestamps[1]),
        (item(13), at("12-24")),
    ]
    history = [
        {**key, "modified_datetime": ts, "version_no": choice([1, 2]), "history_id": n}
        for n, (key, ts) in enumerate(versions)
    ]
    keys = [*map(item, range(15)), item(1, 2), item(1, None), item(None)]
    key_ts_pairs = [
        (key, ts) for key in keys for ts in (*timestamps, at("01-01"), at("06-06"))
    ]
    facts = [
        {**key, "utc_timestamp": ts, "row_sid": n}
        for n, (key, ts) in enumerate(key_ts_pairs)
    ]
    facts, history = facts + facts[::7], history + history[::5]

    actual = collect_sorted_rows(
        enrich_facts(spark, facts, history), "row_sid", "outcome", "history_id"
    )
    assert Counter(actual) == Counter(
        reference_version_lookup(fact, history) for fact in facts
    )


def test_empty_tables(spark):
    fact = {**item(1), "row_sid": 1, "utc_timestamp": at("10-01")}
    assert collect_sorted_rows(
        enrich_facts(spark, [fact], []), "row_sid", "outcome"
    ) == [(1, "unknown")]
    assert enrich_facts(
        spark, [], [{**item(1), "modified_datetime": at("10-01")}]
    ).isEmpty()


@pytest.mark.usefixtures("without_broadcast")
def test_facts_are_shuffled_once_with_no_overhead_for_unchanged_hours(spark):
    facts = [
        {**item(n % 3), "row_sid": n, "utc_timestamp": at("10-01") + n // 3 * HOUR}
        for n in range(30_000)
    ]
    history = [
        {
            **item(n % 3),
            "history_id": n,
            "modified_datetime": at("10-01") + 100 * n * HOUR,
        }
        for n in range(9)
    ]
    assert count_shuffled_rows(
        enrich_facts(spark, facts, history), "line_item_nk"
    ) < 1.2 * len(facts)


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("most, join", [(1, "ShuffledHashJoin"), (0, "SortMergeJoin")])
def test_uses_hash_join_only_within_spans_per_task_limit(
    spark, monkeypatch, most, join
):
    monkeypatch.setattr(line_items, "MOST_HASHED_SPANS", most)
    result_df = enrich_facts(
        spark,
        [
            {**item(1), "row_sid": n, "utc_timestamp": at("10-01") + n * HOUR}
            for n in range(2)
        ],
        [{**item(1), "history_id": 7, "modified_datetime": at("10-01 00:30")}],
    )
    assert join in get_query_plan(result_df)
    assert collect_sorted_rows(result_df, "row_sid", "history_id") == [
        (0, None),
        (1, 7),
    ]
