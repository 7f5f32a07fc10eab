"""Test that patches and adjustments are exact, idempotent and rewrite only affected partitions."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.jobs.adjustments import (
    COST_PER_DAY_COLUMN,
    COST_PER_DAY_MARK,
    REVENUE_SHARE_COLUMNS,
    apply_revenue_share,
    allocate_cost_per_day,
    write_amounts,
)
from tallyhouse.jobs.patches import patch_stored_fact
from tallyhouse.plans import revenue
from tallyhouse.plans.settings import load_stored_fact
from tallyhouse.storage.table import DROPPED_THROUGH
from tests.support import (
    at,
    make_revenue_patch,
    fact,
    folders_of,
    make_input_df,
    rewritten_since,
    collect_sorted_rows,
    stopping_at_commit,
    write_inputs,
)

LINE_ITEM = {"platform_id": 1, "line_item_nk": 1}


def store(warehouse, facts: list[dict]):
    return load_stored_fact(
        warehouse, make_input_df(warehouse.spark, "hourly_fact", facts)
    )


def test_stale_or_duplicate_patches_are_ignored(spark, warehouse):
    table = store(warehouse, [fact(n, f"10-0{n}", tot_spend=1) for n in (1, 2, 3)])
    folders_before = folders_of(table)
    first_batch = [
        make_revenue_patch(n, n // 3 + 1, "10-09", spend)
        for n, spend in enumerate((10, 20, None), 1)
    ]
    patch_stored_fact(table, make_input_df(spark, "revenue_patches", first_batch))
    assert rewritten_since(folders_before, table) == [(20241001, 0), (20241002, 0)]

    version = table.version
    second_batch = [
        *first_batch,
        make_revenue_patch(9, 1, "10-08", 90),
        make_revenue_patch(8, 99, "10-10", 80),
    ]
    patch_stored_fact(table, make_input_df(spark, "revenue_patches", second_batch))
    assert table.version == version
    assert collect_sorted_rows(table.read(), "row_sid", "tot_spend") == [
        (1, 20),
        (2, None),
        (3, 1),
    ]


def test_restart_completes_monthly_rollup_for_restated_days(spark, warehouse, tmp_path):
    facts = [
        fact(n, day, tot_spend=1) for n, day in enumerate(("09-30", "10-01", "10-02"))
    ]
    patches = [make_revenue_patch(1, 1, "10-09", 10)]
    inputs = write_inputs(tmp_path, hourly_fact=facts, revenue_patches=patches)
    with stopping_at_commit(revenue.REVENUE_MONTHS.name, after=1):
        revenue.revenue_restatement_cascade(spark, inputs, warehouse.path)
    daily_table, monthly_table = map(
        warehouse.table, (revenue.REVENUE_DAYS, revenue.REVENUE_MONTHS)
    )
    daily_folders_before = folders_of(daily_table)
    monthly_folders_before = folders_of(monthly_table)

    result_df = revenue.revenue_restatement_cascade(spark, inputs, warehouse.path)
    totals = collect_sorted_rows(
        result_df, "instance_month_sid", "patched_days", "tot_spend"
    )
    assert totals == [(20240901, 0, 1), (20241001, 1, 11)]
    assert rewritten_since(daily_folders_before, daily_table) == []
    assert rewritten_since(monthly_folders_before, monthly_table) == [(20241001, "UTC")]


def test_restatement_loads_new_facts_without_reapplying_old_patches(
    spark, warehouse, tmp_path
):
    patches = [make_revenue_patch(1, 1, "10-09", 2)]
    facts = [fact(1, "10-01", tot_spend=1)]
    inputs = write_inputs(tmp_path, hourly_fact=facts, revenue_patches=patches)
    revenue.revenue_restatement_cascade(spark, inputs, warehouse.path)
    daily_table = warehouse.table(revenue.REVENUE_DAYS)
    folders_before = folders_of(daily_table)
    write_inputs(tmp_path, hourly_fact=[fact(2, "10-02", tot_spend=100)])
    result_df = revenue.revenue_restatement_cascade(spark, inputs, warehouse.path)
    assert collect_sorted_rows(result_df, "tot_spend") == [(102,)]
    assert rewritten_since(folders_before, daily_table) == [(20241002, "UTC")]


def test_cost_per_day_allocations_sum_exactly_to_daily_price(spark, warehouse):
    impressions = [
        ("10-01 15", 1),
        ("10-02 01", 1),
        ("10-02 14", 1),
        ("10-02 13", 0),
        ("10-05", 7),
    ]
    facts = [
        fact(row_sid, hour, "Asia/Tokyo", tot_impressions=count, **LINE_ITEM)
        for row_sid, (hour, count) in enumerate(impressions)
    ]
    table = store(warehouse, [*facts, fact(9, "10-09", tot_impressions=5)])
    history_rows = [
        {
            **LINE_ITEM,
            "history_id": 1,
            "epoch": 1,
            "pricing_model_code": "CPD",
            "price": 100,
        }
    ]
    history_df = make_input_df(spark, "line_item_history", history_rows)
    folders_before = folders_of(table)

    allocate_cost_per_day(table, history_df, since=date(2024, 10, 3))
    assert rewritten_since(folders_before, table) == [(20241005, 0)]
    allocate_cost_per_day(table, history_df)
    assert collect_sorted_rows(table.read(), "row_sid", COST_PER_DAY_COLUMN) == [
        (0, Decimal("33.333334")),
        (1, Decimal("33.333333")),
        (2, Decimal("33.333333")),
        (3, None),
        (4, 100),
        (9, None),
    ]
    assert table.time_mark(COST_PER_DAY_MARK) == at("10-05")
    folders_before = folders_of(table)
    allocate_cost_per_day(table, history_df)
    assert rewritten_since(folders_before, table) == []

    history_rows.append({**history_rows[0], "history_id": 2, "price": 30})
    repriced_df = allocate_cost_per_day(
        table, make_input_df(spark, "line_item_history", history_rows)
    )
    assert collect_sorted_rows(repriced_df, "row_sid", COST_PER_DAY_COLUMN) == [
        (0, 10),
        (1, 10),
        (2, 10),
        (4, 30),
    ]


@pytest.mark.parametrize("since", [None, date(2024, 1, 1)])
def test_edge_case_facts_get_same_allocations_with_or_without_start_date(
    spark, warehouse, since
):
    history_rows = [
        {
            **LINE_ITEM,
            "history_id": 1,
            "epoch": 1,
            "pricing_model_code": "CPD",
            "price": 60,
        }
    ]
    history_df = make_input_df(spark, "line_item_history", history_rows * 2)
    assert allocate_cost_per_day(store(warehouse, []), history_df, since).isEmpty()

    edge_cases = [
        {},
        {"platform_timezone": "Nowhere/Else"},
        {"utc_date_sid": 20241020},
        {"platform_timezone": None},
        {"platform_id": None},
        {"tot_impressions": None},
    ]
    facts = [
        {**fact(row_sid, "10-05", tot_impressions=1, **LINE_ITEM), **overrides}
        for row_sid, overrides in enumerate(edge_cases)
    ]
    table = store(warehouse, [*facts, fact(9, "10-02", tot_impressions=1, **LINE_ITEM)])
    table.set_marks({DROPPED_THROUGH: 20241001})
    allocate_cost_per_day(table, history_df, since)
    allocations = [
        amount
        for _, amount in collect_sorted_rows(
            table.read(), "row_sid", COST_PER_DAY_COLUMN
        )
    ]
    assert allocations == [20, 20, 20, None, None, None, None]
    assert table.time_mark(COST_PER_DAY_MARK) == at("10-05")


def test_revenue_share_is_applied_at_end_of_day_and_reapplied_when_flagged(
    spark, warehouse
):
    def make_revenue_fact(
        row_sid: int, hour: str, ad_unit: int, network: int | None = 9
    ) -> dict:
        amounts = dict(zip(REVENUE_SHARE_COLUMNS, (1, network)))
        return fact(
            row_sid,
            hour,
            platform_id=1,
            ad_unit_nk=ad_unit,
            tot_impressions=60,
            **amounts,
        )

    table = store(
        warehouse,
        [
            make_revenue_fact(1, "10-01 01", ad_unit=1),
            make_revenue_fact(2, "10-01 14", ad_unit=1, network=None),
            make_revenue_fact(3, "10-01 14", ad_unit=2),
            make_revenue_fact(4, "10-01 14", ad_unit=3),
            make_revenue_fact(5, "10-01 15", ad_unit=1),
        ],
    )
    platforms_df = make_input_df(
        spark, "platform_dim", [{"platform_id": 1, "timezone": "Asia/Tokyo"}]
    )
    tiers = [
        dict(min_impressions=n, share_bps=bps)
        for n, bps in [(100, 8000), (0, 5000), (9, -1)]
    ]
    versions = [
        (1, 1, "VARIABLE", None),
        (1, 2, "FIXED", date(2024, 10, 2)),
        (2, 1, "variable", date(2024, 10, 1)),
        (3, 1, "VARIABLE", None),
        (3, 2, "HOUSE", None),
    ]
    columns = ("ad_unit_nk", "version_no", "deal_type", "valid_from")
    deal_rows = [
        dict(zip(columns, version), platform_id=1, tiers=tiers) for version in versions
    ]
    deals_df = make_input_df(spark, "ad_unit_deals", deal_rows)

    def run_revenue_share(needs_rs_run: int) -> int:
        state_rows = [{"rs_utc_hour": at("10-01 14"), "needs_rs_run": needs_rs_run}]
        state_df = make_input_df(spark, "rollup_state", state_rows)
        return apply_revenue_share(table, platforms_df, state_df, deals_df).count()

    assert [run_revenue_share(flag) for flag in (0, 0, 1)] == [2, 0, 2]
    revenue_shares = collect_sorted_rows(
        table.read(), "row_sid", *REVENUE_SHARE_COLUMNS
    )
    assert revenue_shares == [(1, 8, 2), (2, 1, None), (3, 5, 5), (4, 1, 9), (5, 1, 9)]


def test_configured_adjustment_updates_only_changed_facts(spark, warehouse, tmp_path):
    spend = {1: -5, 2: -5, 3: None, 4: 7}
    facts = [fact(n, f"10-0{n}", tot_spend=amount) for n, amount in spend.items()]
    table = store(warehouse, facts)
    inputs = write_inputs(tmp_path, hourly_fact=facts)
    folders_before = folders_of(table)
    config_path = tmp_path / "config.toml"
    config_path.write_text("""
        [[adjustments.floor]]
        name = "chosen"
        statement = "SELECT * FROM {fact} WHERE utc_date_sid BETWEEN :first_day AND :last_day"
        [[adjustments.floor]]
        name = "floored"
        statement = "SELECT row_sid, greatest(tot_spend, 0) AS tot_spend FROM {chosen}"
        """)
    changed_df = revenue.configured_adjustment(
        spark, inputs, warehouse.path, str(config_path), "floor", 20241002, 20241031
    )
    assert collect_sorted_rows(changed_df) == [(2, 0), (3, 0)]
    assert rewritten_since(folders_before, table) == [(20241002, 0), (20241003, 0)]
    assert collect_sorted_rows(table.read(), "row_sid", "tot_spend") == [
        (1, -5),
        (2, 0),
        (3, 0),
        (4, 7),
    ]


@pytest.mark.parametrize(
    "values",
    [
        "(1, 2), (1, 3) AS t(row_sid, tot_spend)",
        "(1, 1e20) AS t(row_sid, tot_spend)",
        "(1, 20241002) AS t(row_sid, utc_date_sid)",
    ],
)
def test_invalid_adjustment_raises_without_writing(spark, warehouse, values):
    table = store(warehouse, [fact(1, "10-01", tot_spend=1)])
    with pytest.raises(ValueError, match="adjustment"):
        write_amounts(table, spark.sql(f"VALUES {values}"))
    assert warehouse.table(table.name).version == 1
