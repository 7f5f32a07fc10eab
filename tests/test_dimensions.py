"""Tests for dimension syncs and extensions, exchange rate loads and CRM loads across runs."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import substring

from tallyhouse.jobs.crm import Field, load_records
from tallyhouse.jobs.dimension_extend import (
    CARRIERS,
    TOPIC_BRIDGE,
    TOPIC_GROUPS,
    UNKNOWN_CARRIER,
    extend_carriers,
    extend_topic_groups,
)
from tallyhouse.jobs.dimension_sync import (
    EPOCH_MARK,
    Dimension,
    merge_history,
    sync_dimension,
    sync_dimensions,
)
from tallyhouse.jobs.rates import CURRENCY_RATES
from tallyhouse.plans.dimensions import load_rate_folder
from tallyhouse.session import create_local_df
from tallyhouse.storage.table import TableSpec
from tests.support import (
    at,
    folders_of,
    make_input_df,
    rewritten_since,
    collect_sorted_rows,
    stopping_at_commit,
)

ITEMS = Dimension("items", "items", ["id"], files=1)


@pytest.fixture
def items(spark):
    return lambda *rows: create_local_df(
        spark, rows, "id int, name string, epoch bigint"
    )


def test_sync_upserts_from_watermark_without_deleting(warehouse, items):
    def sync(*rows: tuple) -> str:
        return sync_dimension(ITEMS, items(*rows), warehouse.table(ITEMS.name))

    assert sync((1, "gone", 1), (2, "old", 2), (3, "old", 5)) == "copy"
    changed_rows = [(2, "unseen", 2), (3, "at the mark", 5), (4, "new", 6)]
    with stopping_at_commit(ITEMS.name):
        sync(*changed_rows)
    assert warehouse.table(ITEMS.name).marks[EPOCH_MARK] == 5
    assert [sync(*changed_rows), sync(*changed_rows)] == ["merge", "none"]
    stored_rows = collect_sorted_rows(warehouse.table(ITEMS.name).read(), "id", "name")
    assert stored_rows == [(1, "gone"), (2, "old"), (3, "at the mark"), (4, "new")]
    assert [entry.files for entry in warehouse.table(ITEMS.name).entries] == [1]


def test_empty_source_creates_empty_table_with_zero_watermark(warehouse, items):
    target = warehouse.table(ITEMS.name)
    assert [sync_dimension(ITEMS, items(), target) for _ in range(2)] == [
        "copy",
        "none",
    ]
    assert (collect_sorted_rows(target.read()), target.marks) == ([], {EPOCH_MARK: 0})


@pytest.mark.parametrize(
    ("columns", "action"),
    [
        (["name AS NAME", "epoch", "id AS Id"], "merge"),
        (["*", "1 AS added"], "add_columns"),
        (["id", "epoch"], "rebuild"),
        (["string(id) AS id", "name", "epoch"], "rebuild"),
    ],
)
def test_source_schema_change_determines_sync_action(warehouse, items, columns, action):
    target = warehouse.table(ITEMS.name)
    sync_dimension(ITEMS, items((1, "a", 1), (2, "b", 2)), target)
    source_df = items((1, "a", 1), (2, "c", 3)).selectExpr(*columns)
    assert sync_dimension(ITEMS, source_df, target) == action
    assert collect_sorted_rows(
        warehouse.table(ITEMS.name).read(), *source_df.columns
    ) == collect_sorted_rows(source_df)
    assert len(target.schema) == len(source_df.columns)


def test_failed_dimension_does_not_block_others(warehouse, items):
    dimensions = [Dimension("broken", "missing", ["id"]), ITEMS]
    sources = {"items": items((1, "a", 4))}
    assert sync_dimensions(dimensions, sources.__getitem__, warehouse) == [
        ("broken", "failed", 0, None),
        ("items", "copied", 1, 4),
    ]
    results = sync_dimensions(dimensions, sources.__getitem__, warehouse, only="items")
    assert results == [("items", "unchanged", 1, 4)]
    with pytest.raises(LookupError):
        sync_dimensions(dimensions, sources.__getitem__, warehouse, only="unknown")


def test_merge_history_is_idempotent(warehouse, items):
    history = warehouse.imported(
        TableSpec("history"), items(*[(1, "a", 1), (1, "b", 2)] * 2)
    )
    for _ in range(2):
        merge_history(history, items(*[(1, "b", 2), (1, "c", 3)] * 2), ["id", "epoch"])
        assert collect_sorted_rows(history.read(), "name") == [
            ("a",),
            ("a",),
            ("b",),
            ("c",),
        ]
    with pytest.raises(ValueError, match="key columns"):
        merge_history(history, items(), [])


def test_new_carrier_names_are_derived_from_distinct_codes(spark, warehouse):
    existing_carriers = [
        ("1", "North"),
        ("1", "South"),
        ("2", "South"),
        ("3", "South"),
        ("4", None),
    ]
    records = [
        {"carrier_sid": sid, "carrier_codes": codes, "carrier_name": name}
        for sid, (codes, name) in enumerate(existing_carriers)
    ]
    carriers = warehouse.imported(
        CARRIERS, make_input_df(spark, "carrier_dim", records)
    )
    expected = {"1,2": "North", "2,1,1": "South", "1,2,3": "South", "9,4,1": "North"}
    expected |= dict.fromkeys(["", ",1", "9, 1", "4,9"], UNKNOWN_CARRIER)
    feed_df = make_input_df(
        spark, "feed_rows", [{"carrier_codes": c} for c in (*expected, "1", None)]
    )

    inserted_df = extend_carriers(feed_df, carriers, at("11-05"))
    assert (
        dict(collect_sorted_rows(inserted_df, "carrier_codes", "carrier_name"))
        == expected
    )
    timestamped_df = carriers.read().filter("created_datetime = modified_datetime")
    assert collect_sorted_rows(timestamped_df, "carrier_sid") == [
        (sid,) for sid in range(5, 13)
    ]
    assert extend_carriers(feed_df, carriers, at("11-06")).isEmpty()
    assert carriers.version == 2


def test_group_ids_are_stable_and_missing_bridge_rows_are_backfilled(spark, warehouse):
    def extend(*topic_lists: str) -> None:
        feed_df = make_input_df(
            spark, "feed_rows", [{"content_topics": topics} for topics in topic_lists]
        )
        extend_topic_groups(
            feed_df, warehouse.table(TOPIC_GROUPS), warehouse.table(TOPIC_BRIDGE)
        )

    with stopping_at_commit(TOPIC_BRIDGE.name):
        extend("x", "")
    extend("x", "2, 01,1")
    extend("2, 01,1")
    bridge = warehouse.table(TOPIC_BRIDGE)
    assert collect_sorted_rows(bridge.read(), "group_sid", "topic_id") == [
        (1, None),
        (2, 1),
        (2, 2),
    ]
    assert (warehouse.table(TOPIC_GROUPS).version, bridge.version) == (2, 1)


def test_rate_loads_resume_and_skip_complete_dates(spark, warehouse, tmp_path):
    rates_dir = tmp_path / "rates"
    rates_dir.mkdir()

    def write_rate_file(day: int, base: str, quote: str) -> None:
        lines = f"base,currency,updated,rate,ask\n{base},{quote},2024-10-01,0.5,0.6\n\n"
        (rates_dir / f"currency_rate-2024100{day}-{base}.csv").write_text(lines)

    def load_and_get_days(**date_range: date) -> list[int]:
        before = folders_of(warehouse.table(CURRENCY_RATES))
        load_rate_folder(spark, str(rates_dir), warehouse.path, **date_range)
        return [
            sid % 100
            for (sid,) in rewritten_since(before, warehouse.table(CURRENCY_RATES))
        ]

    write_rate_file(1, "EUR", "USD")
    write_rate_file(1, "USD", "EUR")
    write_rate_file(2, "EUR", "USD")
    assert load_and_get_days() == [1, 2]
    write_rate_file(3, "EUR", "USD")
    assert load_and_get_days() == [3]
    assert load_and_get_days(start=date(2024, 10, 1)) == [2, 3]
    assert load_and_get_days(start=date(2024, 10, 1), end=date(2024, 10, 1)) == [1]
    rates = warehouse.table(CURRENCY_RATES)
    assert {entry.files for entry in rates.entries} == {1}
    oct_3_rates = collect_sorted_rows(
        rates.read([(20241003,)]), "base", "currency", "exchange_rate", "last_updated"
    )
    assert oct_3_rates == [
        ("EUR", "EUR", 1.0, at("10-03")),
        ("EUR", "USD", 0.5, at("10-01")),
    ]


def test_crm_load_lands_single_line_records_and_casts_types(spark, warehouse):
    # Synthetic records containing characters that can break CSV parsing.
    records = [("a", ' "x",\\\r\ny\0 ', " 1.005e1\n", True), ("b", "", "lots", None)]
    source_df = create_local_df(
        spark, records, "id string, note string, revenue string, active boolean"
    )
    fields = [
        Field("id", "id"),
        Field("note"),
        Field("revenue", "currency", 4, 1),
        Field("active", "boolean"),
    ]
    table = load_records("accounts", source_df, fields, warehouse)
    assert collect_sorted_rows(table.read()) == [
        ("a", ' "x",\\ y ', Decimal("10.1"), True),
        ("b", *[None] * 3),
    ]
    landing_df = spark.read.text(f"{warehouse.path}/landing/accounts/*")
    assert collect_sorted_rows(landing_df.select(substring("value", 1, 4))) == [
        ('"a",',),
        ('"b",',),
    ]
    assert warehouse.load_state.get("accounts_load")
