"""Integration tests for loads, syncs, corrections, retention and rollups on a shared fact table."""

from __future__ import annotations

from datetime import datetime
from unittest import mock

import pytest

from tallyhouse.jobs import adjustments, stored_facts
from tallyhouse.jobs.adjustment_queue import ADJUSTED_THROUGH_MARK, ADJUSTMENT_STATE
from tallyhouse.jobs.adjustments import COST_PER_DAY_COLUMN, write_amounts
from tallyhouse.jobs.patches import apply_new_patches
from tallyhouse.jobs.rollups import IncompletePeriodError
from tallyhouse.plans import revenue, rollups, sync, upkeep
from tallyhouse.plans.settings import STORED_FACT, load_stored_fact
from tallyhouse.sources.inputs import read_input
from tests.support import (
    at,
    make_revenue_patch,
    fact,
    folders_of,
    opened_partitions,
    rewritten_since,
    collect_sorted_rows,
    stopping_at_commit,
    write_inputs,
)

ITEM = {"platform_id": 1, "line_item_nk": 1}
CPD_HISTORY = [
    {**ITEM, "history_id": 1, "epoch": 1, "pricing_model_code": "CPD", "price": 60}
]


def make_line_item_fact(row_sid: int, hour: str, **overrides) -> dict:
    return fact(
        row_sid, hour, **{**ITEM, "tot_impressions": 1, "tot_spend": 1, **overrides}
    )


@pytest.mark.parametrize(
    "stop", [STORED_FACT, revenue.ADJUSTED_MONTHS], ids=lambda spec: spec.name
)
def test_incremental_run_rewrites_only_changed_partitions(
    spark, warehouse, tmp_path, stop
):
    inputs = write_inputs(
        tmp_path,
        hourly_fact=[
            make_line_item_fact(1, "09-10"),
            make_line_item_fact(2, "10-01"),
            make_line_item_fact(3, "10-02"),
            make_line_item_fact(4, "10-31 23"),
        ],
        revenue_patches=[make_revenue_patch(1, 5, "11-01", 50)],
        line_item_history=CPD_HISTORY,
    )
    revenue.adjusted_rollups(spark, inputs, warehouse.path)
    tables = [
        *map(
            warehouse.table,
            (STORED_FACT, revenue.ADJUSTED_DAYS, revenue.ADJUSTED_MONTHS),
        )
    ]
    folders_before = list(map(folders_of, tables))

    late_fact = make_line_item_fact(5, "10-01 07", tot_impressions=2)
    patch = make_revenue_patch(2, 3, "11-02", 30)
    write_inputs(tmp_path, hourly_fact=[late_fact], revenue_patches=[patch])
    with stopping_at_commit(stop.name, after=2 if stop is STORED_FACT else 0):
        revenue.adjusted_rollups(spark, inputs, warehouse.path)
    result_df = revenue.adjusted_rollups(spark, inputs, warehouse.path)
    assert collect_sorted_rows(
        result_df, "grain", "period_sid", COST_PER_DAY_COLUMN, "tot_spend"
    ) == [
        ("day", 20240910, 60, 1),
        ("day", 20241001, 60, 51),
        ("day", 20241002, 60, 30),
        ("day", 20241031, 60, 1),
        ("month", 20240901, 60, 1),
        ("month", 20241001, 180, 82),
    ]
    assert list(map(rewritten_since, folders_before, tables)) == [
        [(20241001, 0), (20241001, 7), (20241002, 0)],
        [(20241001, "UTC"), (20241002, "UTC")],
        [(20241001, "UTC")],
    ]
    assert collect_sorted_rows(
        tables[0].read([(20241001,)]), "row_sid", COST_PER_DAY_COLUMN
    ) == [(2, 20), (5, 40)]


def test_new_patch_and_hour_update_rollup_reading_only_affected_partitions(
    spark, warehouse, tmp_path
):
    facts = [make_line_item_fact(n, f"10-0{n} 23") for n in range(1, 6)]
    patches = [make_revenue_patch(1, 1, "10-09", 10)]
    inputs = write_inputs(tmp_path, hourly_fact=facts, revenue_patches=patches)
    revenue.fact_revenue_patch(spark, inputs, warehouse.path)
    rollups.utc_daily_rollup(spark, inputs, warehouse.path)

    write_inputs(tmp_path, revenue_patches=[make_revenue_patch(2, 3, "10-09", 30)])
    write_inputs(tmp_path, hourly_fact=[make_line_item_fact(6, "10-06 23")])
    with opened_partitions(STORED_FACT.name) as partitions_read:
        patches_df = read_input(spark, inputs, "revenue_patches")
        apply_new_patches(warehouse.table(STORED_FACT), patches_df)
        daily_df = rollups.utc_daily_rollup(spark, inputs, warehouse.path)
    assert partitions_read == {(20241003, 23), (20241006, 23)}
    assert [
        row[1] for row in collect_sorted_rows(daily_df, "utc_date_sid", "tot_spend")
    ] == [10, 1, 30, 1, 1, 1]


def test_run_avoids_redundant_partition_scans_and_pricing_lookups(
    spark, warehouse, tmp_path
):
    def run_with_spies(**tables: list[dict]) -> tuple[list[int], int]:
        inputs = write_inputs(tmp_path, **tables)
        partition_scan_spy = mock.Mock(wraps=stored_facts._take_stock)
        cpd_items_spy = mock.Mock(wraps=adjustments.cost_per_day_items)
        with (
            mock.patch.object(stored_facts, "_take_stock", partition_scan_spy),
            mock.patch.object(adjustments, "cost_per_day_items", cpd_items_spy),
        ):
            revenue.adjusted_rollups(spark, inputs, warehouse.path)
        return [
            len(call.args[1]) for call in partition_scan_spy.call_args_list
        ], cpd_items_spy.call_count

    facts = [make_line_item_fact(n, f"10-0{n} 23") for n in (1, 2, 3)]
    patches = [make_revenue_patch(1, 1, "10-09", 10)]
    assert run_with_spies(
        hourly_fact=facts, revenue_patches=patches, line_item_history=CPD_HISTORY
    ) == ([3], 1)
    facts = [make_line_item_fact(4, "10-04 23")]
    patches = [make_revenue_patch(2, 2, "10-09", 20)]
    assert run_with_spies(hourly_fact=facts, revenue_patches=patches) == ([2, 2], 1)


@pytest.mark.parametrize(
    "late", [[], [make_line_item_fact(3, "10-02")]], ids=["no new fact", "a new fact"]
)
def test_old_patches_apply_only_to_new_facts_after_adjustment(
    spark, warehouse, tmp_path, late
):
    facts = [make_line_item_fact(1, "10-01"), make_line_item_fact(2, "10-02")]
    patches = [
        make_revenue_patch(1, 1, "10-09", 10),
        make_revenue_patch(2, 3, "10-09", 30),
    ]
    inputs = write_inputs(tmp_path, hourly_fact=facts, revenue_patches=patches)
    revenue.fact_revenue_patch(spark, inputs, warehouse.path)
    write_inputs(tmp_path, hourly_fact=late)
    table = load_stored_fact(warehouse, read_input(spark, inputs, "hourly_fact"))
    write_amounts(table, spark.sql("VALUES (2, 20) AS t(row_sid, tot_spend)"))

    with opened_partitions(STORED_FACT.name) as partitions_read:
        apply_new_patches(table, read_input(spark, inputs, "revenue_patches"))
    assert partitions_read == ({(20241002, 0)} if late else set())
    assert collect_sorted_rows(table.read(), "tot_spend") == [(10,), (20,)] + [
        (30,)
    ] * len(late)


@pytest.mark.parametrize("writer", ["append", "sync"])
def test_backfill_preserves_archived_rows_and_does_not_restore_expired_rows(
    spark, warehouse, tmp_path, writer
):
    hours = ("10-01 01", "10-10 01", "10-10 02", "11-01 01")
    facts = [fact(n, hour, loaded="11-04") for n, hour in enumerate(hours)]
    inputs = write_inputs(
        tmp_path, hourly_fact=facts, rollup_state=[], revenue_patches=[]
    )
    upkeep.fact_retention_archive(spark, inputs, warehouse.path, now=at("11-05"))

    write_inputs(tmp_path, hourly_fact=[{**facts[n], "row_sid": 8 + n} for n in (0, 1)])
    for hour in hours[:2]:
        if writer == "append":
            upkeep.append_late_rows(spark, inputs, warehouse.path)
        else:
            sync.fact_sync(spark, inputs, warehouse.path, hour=at(hour))
    for _ in range(2):
        live_table = warehouse.table(STORED_FACT)
        assert collect_sorted_rows(live_table.read(), "row_sid") == [(3,)]
        assert collect_sorted_rows(live_table.archive().read(), "row_sid") == [
            (1,),
            (2,),
            (9,),
        ]
        upkeep.fact_retention_archive(spark, inputs, warehouse.path, now=at("11-05"))


def test_rollup_writes_other_days_before_failing_on_partially_expired_day(
    spark, warehouse, tmp_path
):
    hours = ("10-01", "10-04 20", "10-05 01", "10-07 23")
    facts = [fact(n, hour, "Asia/Tokyo") for n, hour in enumerate(hours)]
    inputs = write_inputs(tmp_path, hourly_fact=[*facts, fact(9, "10-05 01")])
    upkeep.fact_retention_archive(spark, inputs, warehouse.path, now=at("11-05"))
    with pytest.raises(IncompletePeriodError, match=r"\[\(20241005, 'Asia/Tokyo'\)\]"):
        rollups.platform_daily_rollup(spark, inputs, warehouse.path)
    assert warehouse.table(rollups.PLATFORM_DAYS).partitions == [(20241005, "UTC")]


def test_adjustments_wait_for_daily_rollup(spark, warehouse, tmp_path):
    common_fields = {
        "ad_unit_nk": 1,
        "tot_publisher_revenue": 1,
        "tot_network_revenue": 9,
    }
    facts = [
        make_line_item_fact(n, f"10-0{n} 23", **common_fields) for n in range(1, 5)
    ]
    deal = {"platform_id": 1, "ad_unit_nk": 1, "deal_type": "VARIABLE", "version_no": 1}
    flagged_state = {"store_name": "master", "needs_rs_run": 1}
    inputs = write_inputs(
        tmp_path,
        hourly_fact=facts[:1],
        line_item_history=CPD_HISTORY,
        ad_unit_deals=[{**deal, "tiers": [{"min_impressions": 0, "share_bps": 7000}]}],
        rollup_state=[
            {**flagged_state, "rs_utc_hour": row["utc_timestamp"]} for row in facts
        ],
    )
    rollups.utc_daily_rollup(spark, inputs, warehouse.path)
    write_inputs(tmp_path, hourly_fact=facts[1:])

    def run_adjustments() -> tuple[list[str], list[tuple], datetime]:
        outcomes_df = revenue.adjust_flagged_hours(spark, inputs, warehouse.path)
        facts_df = warehouse.table(STORED_FACT).read()
        return (
            [
                outcome
                for _, outcome in collect_sorted_rows(
                    outcomes_df, "rs_utc_hour", "outcome"
                )
            ],
            collect_sorted_rows(
                facts_df, "row_sid", COST_PER_DAY_COLUMN, "tot_publisher_revenue"
            ),
            warehouse.table(ADJUSTMENT_STATE).time_mark(ADJUSTED_THROUGH_MARK),
        )

    expected_amounts = [(1, 60, 7), (2, 60, 7), (3, None, 1), (4, None, 1)]
    assert run_adjustments() == (
        ["adjusted", "adjusted", "blocked", "waiting"],
        expected_amounts,
        at("10-02 23"),
    )
    rollups.utc_daily_rollup(spark, inputs, warehouse.path)
    assert run_adjustments() == (
        ["adjusted"] * 2,
        [(n, 60, 7) for n in range(1, 5)],
        at("10-04 23"),
    )
