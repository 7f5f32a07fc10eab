"""Tests for fact replica sync: action selection by state and recovery from interrupted runs."""

from __future__ import annotations

from decimal import Decimal
from itertools import product

from tallyhouse.functions.time_ids import HOUR
from tallyhouse.jobs.fact_sync import (
    FLAGS,
    LAST_RELOADED_MARK,
    get_hourly_flags,
    get_pending_hours,
)
from tallyhouse.plans import sync
from tallyhouse.plans.settings import STORED_FACT
from tests.support import (
    at,
    fact,
    folders_of,
    make_input_df,
    rewritten_since,
    collect_sorted_rows,
    stopping_at_commit,
    write_inputs,
)

SETTLED = (0, 1, 1, 0, 0)
AWAITING_SHARE = (0, 1, 1, 1, 0)
UNSETTLED = (1, 1, 0, 0, 0)


def make_store_state(store: str, hour, flags: tuple) -> dict:
    return {"store_name": store, "rs_utc_hour": hour, **dict(zip(FLAGS, flags))}


def test_selects_expected_action_for_each_state_pair(spark):
    master_states = product((0, 1, None), repeat=5)
    target_states = (None, SETTLED, AWAITING_SHARE, UNSETTLED, (None,) * 5)
    records, expected = [], []
    for n, (master, target) in enumerate(product(master_states, target_states)):
        hour = at("01-01") + n * HOUR
        is_settled = master[:4] == SETTLED[:4]
        records.append(make_store_state("master", hour, master))
        if target is None:
            expected.append((hour, "both" if is_settled else "reload"))
            continue
        records.append(make_store_state("target", hour, target))
        if target != master:
            is_revenue_only = is_settled and master[4] != 1 and target[1:3] == (1, 1)
            expected.append((hour, "patch" if is_revenue_only else "reload"))
    states_df = make_input_df(spark, "rollup_state", records)
    pending_df = get_pending_hours(
        get_hourly_flags(states_df, "master"), get_hourly_flags(states_df, "target")
    )
    assert collect_sorted_rows(pending_df, "rs_utc_hour", "action") == expected


def test_last_hour_of_local_day_patches_whole_day_without_losing_rows(
    spark, warehouse, tmp_path
):
    facts = [
        fact(1, "10-01 15", "Asia/Tokyo", tot_spend=1),
        fact(2, "10-01 15", "UTC", tot_spend=1),
        fact(3, "10-02 14", "Asia/Tokyo", tot_spend=1),
        fact(4, "10-05 00", "UTC", tot_spend=1),
    ]
    states = [
        *[
            make_store_state(store, at("10-01 15"), SETTLED)
            for store in ("master", "target")
        ],
        make_store_state("master", at("10-02 14"), SETTLED),
        make_store_state("target", at("10-02 14"), AWAITING_SHARE),
        make_store_state("master", at("10-05 00"), UNSETTLED),
    ]
    patches = [
        {"patch_id": n, "row_sid": n, "adjusted_at": at("10-09"), "tot_spend": 9}
        for n in (1, 2, 4)
    ]
    data_dir = write_inputs(
        tmp_path, hourly_fact=facts, rollup_state=states, revenue_patches=patches
    )
    with stopping_at_commit(STORED_FACT.name, after=1):
        sync.fact_sync(spark, data_dir, warehouse.path)
    target = warehouse.table(STORED_FACT)
    before = folders_of(target)

    synced_df = sync.fact_sync(spark, data_dir, warehouse.path)
    changes = collect_sorted_rows(synced_df, "row_sid", "reloaded", "patched")
    assert changes == [(1, False, True), (4, True, False)]
    assert rewritten_since(before, target) == [(20241001, 15), (20241005, 0)]
    assert collect_sorted_rows(target.read(), "row_sid", "tot_spend") == [
        (1, 9),
        (2, 1),
        (3, 1),
        (4, 1),
    ]
    assert sync.fact_sync(spark, data_dir, warehouse.path).isEmpty()

    reloaded_df = sync.fact_sync(spark, data_dir, warehouse.path, hour=at("10-01 15"))
    assert collect_sorted_rows(reloaded_df, "row_sid", "tot_spend") == [(1, 1), (2, 1)]


def test_sync_until_drained_resumes_from_persisted_state(spark, warehouse, tmp_path):
    hours = [at("10-01") + n * HOUR for n in range(23)]
    data_dir = write_inputs(
        tmp_path,
        hourly_fact=[fact(n, f"{hour:%m-%d %H}") for n, hour in enumerate(hours[1:])],
        rollup_state=[make_store_state("master", hour, UNSETTLED) for hour in hours],
    )
    with stopping_at_commit(f"{sync.REPLICA.name}_sync_log", after=1):
        sync.fact_sync_until_drained(spark, data_dir, warehouse.path)
    assert warehouse.table(sync.REPLICA).read().count() == 19

    log_df = sync.fact_sync_until_drained(spark, data_dir, warehouse.path)
    assert collect_sorted_rows(log_df) == [
        (hour, n // 10 + 1, False, min(n, 1), (13, 3, 0)[n // 10])
        for n, hour in enumerate(hours)
    ]
    assert warehouse.table(sync.REPLICA).time_mark(LAST_RELOADED_MARK) == hours[-1]


def test_syncs_from_configured_master_and_repairs_drift(spark, warehouse, tmp_path):
    def set_up_master(name: str, spend_by_hour: dict[int, Decimal | int]) -> dict:
        facts = [
            fact(n, f"10-01 0{n}", tot_spend=amount)
            for n, amount in spend_by_hour.items()
        ]
        fact_df = make_input_df(spark, "hourly_fact", facts)
        fact_df.toDF(*map(str.upper, fact_df.columns)).write.orc(str(tmp_path / name))
        source = {"path": str(tmp_path / name), "format": "orc"}
        return {"masters": {"copy": "export"}, "sources": {"export": source}}

    states = [
        make_store_state("master", at(f"10-01 0{n}"), UNSETTLED) for n in (1, 2, 3)
    ]
    data_dir = write_inputs(tmp_path, rollup_state=states, revenue_patches=[])
    sync.fact_sync(
        spark,
        data_dir,
        warehouse.path,
        "copy",
        config=set_up_master("old", {1: 1, 2: 2, 3: 3}),
    )
    replica = warehouse.table("copy")
    config = set_up_master("new", {1: Decimal("1.0001"), 2: 20, 4: 4})
    before = folders_of(replica)
    with stopping_at_commit("copy"):
        sync.repair_fact_drift(spark, data_dir, warehouse.path, config, "copy")
    assert rewritten_since(before, replica) == []

    for expected_actions in (["keep", "reload", "load"], ["keep"] * 3):
        result_df = sync.repair_fact_drift(
            spark, data_dir, warehouse.path, config, "copy"
        )
        assert [
            action
            for _, action in collect_sorted_rows(result_df, "utc_timestamp", "action")
        ] == expected_actions
        assert rewritten_since(before, replica) == [
            (20241001, hour) for hour in (2, 3, 4)
        ]
        assert collect_sorted_rows(replica.read(), "row_sid", "tot_spend") == [
            (1, 1),
            (2, 20),
            (4, 4),
        ]
