"""Operator tests that compare against brute-force results on small edge-case inputs."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tallyhouse.operators.aggregate import latest, roll_up
from tallyhouse.operators.compare import count_differences, infer_key_columns
from tallyhouse.operators.conform import conform, find_schema_problem, normalise
from tallyhouse.operators.hierarchy import find_roots
from tallyhouse.operators.ids import add_row_numbers
from tallyhouse.operators.merge import apply_updates, upsert, upsert_with_origin
from tallyhouse.operators.running import join_as_of, get_block_id, add_running_aggregate
from tallyhouse.operators.spine import TimeSpine, aggregate_per_step
from tallyhouse.operators.sql_steps import SqlStep, StepError, run_steps
from tallyhouse.operators.statistics import (
    profile_columns,
    build_column_sketches,
    combine_sketches,
)
from tallyhouse.session import as_schema, create_local_df, session_settings
from tests.support import at, collect_sorted_rows


@pytest.mark.parametrize("include_current", [True, False])
def test_running_maximum_carries_across_blocks(spark, include_current):
    choice = random.Random(1).choice
    rows = [
        (choice(["hot", "hot", "cold", None]), 3 * n, choice([None, n, -n]))
        for n in range(200)
    ]
    result = add_running_aggregate(
        create_local_df(spark, rows, "key string, position int, value int"),
        "highest",
        F.max,
        col("value"),
        keys=["key"],
        order=["position"],
        block=get_block_id("position", 16),
        include_current=include_current,
    ).collect()
    assert len(result) == len(rows)
    for key, position, _, running_max in result:
        window_values = [
            v for k, p, v in rows if k == key and p < position + include_current
        ]
        assert running_max == max(
            (value for value in window_values if value is not None), default=None
        )


def test_as_of_join_selects_latest_version_and_breaks_ties(spark):
    choice = random.Random(2).choice
    keys = ["a", "a", "b", None]
    times = [None, *range(0, 60, 4)]
    versions = [
        (choice(keys), choice(times), number, choice([None, "x"]))
        for number in range(40)
    ]
    events = [
        (key, time) for key in ("a", "b", "c", None) for time in (None, *range(-1, 62))
    ]
    result = join_as_of(
        create_local_df(spark, events, "key string, time int"),
        create_local_df(
            spark, versions, "key string, since int, number int, text string"
        ),
        keys=["key"],
        at="time",
        since="since",
        block=lambda time: floor(time / 10),
        tie_break=["number"],
    ).collect()
    assert len(result) == len(events)
    for key, time, *version in result:
        candidates = [
            v[1:] for v in versions if None not in (key, time, v[1]) and v[0] == key
        ]
        effective_version = max(
            (v for v in candidates if v[0] <= time), default=(None, None, None)
        )
        assert tuple(version) == effective_version[1:]


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = (
        spark.range(1000)
        .selectExpr("nullif((id * 37) % 1000, 500) AS key")
        .repartition(5)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        numbered_df = add_row_numbers(df, ["key"], "number")
    assert [number for _, number in collect_sorted_rows(numbered_df)] == list(
        range(1, 1001)
    )


def test_find_roots_handles_deep_hierarchies_and_returns_null_for_cycles(spark):
    chain = [(n, n - 1) for n in range(1, 70)]
    cycles = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 103)]
    nodes_df = create_local_df(
        spark, [(0, None), *chain, *cycles, (200, 999)], "id int, parent int"
    )
    assert collect_sorted_rows(find_roots(nodes_df, "id", "parent")) == [
        *[(n, 0, n) for n in range(70)],
        *[(n, None, None) for n, _ in cycles],
        (200, 200, 0),
    ]


def test_upsert_keeps_unmatched_duplicates_and_never_matches_null_keys(spark):
    schema = "value string, key int"
    target_df = create_local_df(
        spark, [("old", key) for key in (None, 1, 1, 2, 2)], schema
    )
    changes_df = create_local_df(spark, [("new", key) for key in (None, 2, 3)], schema)
    assert collect_sorted_rows(
        upsert_with_origin(target_df, changes_df, ["key"]), "key", "value", "origin"
    ) == [
        (None, "new", "inserted"),
        (None, "old", "kept"),
        (1, "old", "kept"),
        (1, "old", "kept"),
        (2, "new", "replaced"),
        (3, "new", "inserted"),
    ]
    with pytest.raises(ValueError, match="key column"):
        upsert(target_df, changes_df, [])


def test_apply_updates_writes_nulls_and_does_not_insert_rows(spark):
    df = create_local_df(
        spark, [(1, 10, "a"), (2, 20, "b")], "id int, amount int, other string"
    )
    updates_df = create_local_df(spark, [(2, None), (3, 30)], "id int, amount int")
    assert collect_sorted_rows(apply_updates(df, updates_df, "id", ["amount"])) == [
        (1, 10, "a"),
        (2, None, "b"),
    ]


def test_latest_preserves_nulls_in_selected_row(spark):
    rows = [("x", None, 1, 9), (None, None, 2, 1), ("y", None, 2, 0)]
    df = create_local_df(spark, rows, "text string, key int, major int, minor int")
    assert collect_sorted_rows(latest(df, ["key"], ["major", "minor"])) == [
        (None, None, 2, 1)
    ]


def test_roll_up_infers_keys_and_measures_from_target_schema(spark):
    rows = [("a", 1, 2), ("a", 2, 3), (None, 3, None)]
    hourly_df = create_local_df(spark, rows, "k string, hour int, tot_n int")
    rollup_df = roll_up(hourly_df, as_schema("tot_n decimal(5,1), k string"))
    assert rollup_df.dtypes == [("tot_n", "decimal(5,1)"), ("k", "string")]
    assert collect_sorted_rows(rollup_df) == [(None, None), (Decimal(5), "a")]


def test_conform_returns_null_for_failed_casts(spark):
    rows = [(32_768, "1.005"), (-5, " 1"), (None, None)]
    df = create_local_df(spark, rows, "n bigint, text string")
    target_schema = "amount decimal(4,2), n smallint, absent date"
    assert collect_sorted_rows(
        conform(df, target_schema, {"text": "amount"}, count_failures_as="lost")
    ) == [
        (None, None, None, 0),
        (None, -5, None, 1),
        (Decimal("1.01"), None, None, 1),
    ]


def test_normalise_lowercases_column_names_and_casts_dates_to_timestamps(spark):
    df = normalise(
        create_local_df(spark, [(" A ", date(2024, 3, 10))], "NAME string, Day date")
    )
    assert df.dtypes == [("name", "string"), ("day", "timestamp_ntz")]
    assert collect_sorted_rows(df) == [(" A ", at("03-10"))]


@pytest.mark.parametrize(
    ("candidate", "problem"),
    [
        ("day int, A int, b string", None),
        ("a int, day int", ("column_count", None)),
        ("b string, a int, day int", ("name", "a")),
        ("a bigint, x string, day int", ("type", "a")),
        ("a int, b string", ("partition_missing", "day")),
        ("a int, b string, day string", ("partition_type", "day")),
    ],
)
def test_first_schema_mismatch_is_reported(spark, candidate, problem):
    target_schema = as_schema("a int, b string, day int")
    assert find_schema_problem(as_schema(candidate), target_schema, ["day"]) == problem


def test_count_differences_treats_null_keys_as_equal(spark):
    left_df = create_local_df(spark, zip([None, 1, 1, 2]), "key int")
    right_df = create_local_df(spark, zip([None, 1, 3]), "key int")
    differences = collect_sorted_rows(
        count_differences({"left": left_df, "right": right_df}, ["key"])
    )
    assert differences == [
        (1, "left", 2),
        (1, "right", 1),
        (2, "left", 1),
        (3, "right", 1),
    ]


def test_key_columns_are_inferred_from_suffixes():
    columns = ["name", "history_id", "a_nk", "b_id", "c_sid", "d_id"]
    assert infer_key_columns(columns, excluding=["history"]) == [
        "a_nk",
        "b_id",
        "c_sid",
    ]
    assert infer_key_columns(["code", "name"]) == ["code"]


def test_spine_intervals_are_half_open_and_last_is_truncated(spark):
    members_df = create_local_df(spark, [(1,)], "member int")
    times = ("09-30 23", "10-01", "10-02 23", "10-05", "10-06")
    facts_df = create_local_df(
        spark, [(1, at(t), 5) for t in times], "member int, t timestamp_ntz, n int"
    )

    def aggregate_intervals(start: str, end: str) -> list[tuple]:
        spine = TimeSpine(at(start), at(end), timedelta(days=2))
        return collect_sorted_rows(
            aggregate_per_step(members_df, facts_df, "t", ["n"], spine).drop("member")
        )

    assert aggregate_intervals("10-01", "10-06") == [
        (at("10-01"), at("10-03"), 2, 10),
        (at("10-03"), at("10-05"), 0, 0),
        (at("10-05"), at("10-06"), 1, 5),
    ]
    assert (
        aggregate_intervals("10-01", "10-01")
        == aggregate_intervals("10-06", "10-01")
        == []
    )


def test_sql_steps_bind_arguments_and_stop_on_failure(spark):
    steps = [
        SqlStep("named", "SELECT id, :name AS name FROM {numbers}"),
        SqlStep("last", "SELECT max(id), max(name) FROM {named}"),
    ]
    inputs = {"numbers": spark.range(3)}
    arguments = {"name": "x' OR '1"}
    assert collect_sorted_rows(run_steps(spark, steps, inputs, arguments)["last"]) == [
        (2, "x' OR '1")
    ]
    with pytest.raises(StepError, match=r"step 1 \(last\)"):
        run_steps(spark, steps[::-1], inputs, arguments)
    guard = SqlStep("guard", "SELECT assert_true(id < 2) FROM {numbers}")
    with pytest.raises(StepError, match=r"step 1 \(guard\)"):
        run_steps(spark, [guard, *steps], inputs, arguments)


def test_profile_lengths_count_code_points_and_minus_signs(spark):
    rows = [("😀é", -10, None), ("😀é", 5, None), ("", None, None), (" é ", 5, None)]
    df = create_local_df(spark, rows, "text string, number int, unused string")
    assert collect_sorted_rows(profile_columns(df)) == [
        ("number", 2, 1, 3, 5 / 3),
        ("text", 3, 0, 3, 7 / 4),
        ("unused", 0, 4, None, None),
    ]


def test_combined_sketches_estimate_distinct_count_across_days(spark):
    df = spark.range(300_000).selectExpr(
        "id % 7 AS day", "id % 100000 AS n", "int(NULL) AS none"
    )
    combined_df = combine_sketches(
        build_column_sketches(df, ["day"], ["n", "none"]), []
    )
    assert collect_sorted_rows(combined_df) == [
        ("n", 300_000, 0, pytest.approx(100_000, rel=0.05)),
        ("none", 300_000, 300_000, 0),
    ]
