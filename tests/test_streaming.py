"""Tests for streaming queries: restarts after each input file, out-of-order data and mid-batch crashes."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans import streams
from tallyhouse.sources.inputs import stream_input
from tallyhouse.streaming import totals
from tests.support import (
    SimulatedCrash,
    at,
    make_feed_dataset,
    fact,
    folders_of,
    rewritten_since,
    collect_sorted_rows,
    stopping_at_commit,
    write_inputs,
)


@pytest.fixture
def follower(spark, warehouse, tmp_path):
    """Return a factory for functions that write records to a new file and run a plan on unprocessed input."""

    def make_runner(plan, table_name: str, **static_tables: list[dict]):
        data_dir_args = (
            [write_inputs(tmp_path, **static_tables)] if static_tables else []
        )

        def ingest(*records: dict):
            if records:
                write_inputs(tmp_path, **{table_name: records})
            return plan(
                spark,
                f"{tmp_path}/{table_name}.parquet",
                warehouse.path,
                *data_dir_args,
            )

        return ingest

    return make_runner


def test_staging_ingests_each_file_once_and_keeps_unparseable_intervals(follower):
    ingest = follower(streams.follow_feed_files, "feed_rows")
    row = {"dataset_serial": 1, "ds_interval": "2024-10-01_05"}
    ingest(row, row)
    ingest(row, {"dataset_serial": 1, "ds_interval": "2024-10-01_24"})
    assert collect_sorted_rows(ingest(), "utc_date_sid", "row_count") == [
        (None, 1),
        (20241001, 3),
    ]


def test_keeps_latest_dataset_version_regardless_of_arrival_order(follower, warehouse):
    datasets = [
        *[make_feed_dataset(serial, "10-01 00") for serial in (1, 2, 3)],
        make_feed_dataset(4, "10-01 00", dataset_status="PENDING"),
        make_feed_dataset(5, "10-01 01"),
    ]
    ingest = follower(streams.follow_traffic, "feed_rows", feed_datasets=datasets)

    def ingest_and_count(*serials: int) -> list[tuple]:
        result_df = ingest(*[{"dataset_serial": serial} for serial in serials])
        return collect_sorted_rows(result_df, "dataset_serial", "row_count")

    assert ingest_and_count(2, 5) == [(2, 1), (5, 1)]
    table = warehouse.table(streams.LIVE_TRAFFIC)
    paths_before = folders_of(table)
    assert ingest_and_count(1, 4) == [(2, 1), (5, 1)]
    assert rewritten_since(paths_before, table) == []
    assert ingest_and_count(1, 2) == [(2, 2), (5, 1)]
    assert ingest_and_count(2, 3) == [(3, 1), (5, 1)]
    assert rewritten_since(paths_before, table) == [(2024100100,)]


def test_days_close_without_new_facts_and_accept_late_data(follower):
    ingest = follower(streams.follow_day_totals, "hourly_fact")
    columns = ("utc_date_sid", "closed", "row_count")
    assert collect_sorted_rows(ingest(fact(1, "10-01 22")), *columns) == [
        (20241001, False, 1)
    ]
    ingest(fact(2, "10-02 05"))
    totals_df = ingest(fact(3, "10-01 01"))
    assert collect_sorted_rows(totals_df, *columns) == [
        (20241001, True, 2),
        (20241002, False, 1),
    ]


def test_backlog_is_processed_in_multiple_micro_batches(spark, warehouse, tmp_path):
    for row_sid in range(3):
        write_inputs(tmp_path, hourly_fact=[fact(row_sid, "10-01")])
    facts_df = stream_input(
        spark, f"{tmp_path}/hourly_fact.parquet", "hourly_fact", batch_bytes=1
    )
    daily_table = warehouse.table(streams.LIVE_DAYS)
    totals.maintain_running_totals(facts_df, daily_table).awaitTermination()
    assert (
        daily_table.version,
        collect_sorted_rows(daily_table.read(), "tot_rows"),
    ) == (3, [(3,)])


def test_replaying_committed_batch_is_idempotent(follower):
    ingest = follower(streams.follow_day_totals, "hourly_fact")
    original_merge = totals.merge_partitions

    def merge_and_crash(*args: object) -> None:
        original_merge(*args)
        raise SimulatedCrash("after the commit")

    with patch.object(totals, "merge_partitions", merge_and_crash):
        with pytest.raises(StreamingQueryException, match="after the commit"):
            ingest(fact(1, "10-01 22"))
    assert collect_sorted_rows(ingest(), "row_count") == [(1,)]


def test_completed_local_day_is_published_after_crash_between_writes(follower):
    ingest = follower(streams.follow_publisher_days, "hourly_fact")
    assert ingest(fact(1, "10-01 13", "Asia/Tokyo")).isEmpty()
    with stopping_at_commit(streams.UNFINISHED_PUBLISHER_DAYS.name):
        ingest(fact(2, "10-01 14", "UTC"))
    published_df = ingest(fact(3, "10-01 02", "Asia/Tokyo"))
    assert collect_sorted_rows(published_df, "platform_timezone", "row_count") == [
        ("Asia/Tokyo", 2)
    ]


def test_delivery_watermarks_are_monotonic(follower):
    datasets = [make_feed_dataset(serial, "10-01") for serial in (1, 2, 3)]
    ingest = follower(streams.follow_deliveries, "feed_rows", feed_datasets=datasets)
    intervals = {1: "2024-10-02_05", 2: "2024-10-01", 3: "garbled", 9: "2024-12-01"}
    rows = [
        {"dataset_serial": n, "platform_id": 1, "ds_interval": i}
        for n, i in intervals.items()
    ]
    ingest(rows[0])
    assert collect_sorted_rows(ingest(*rows[1:])) == [
        ("traffic_hourly", 1, at("10-02 05"), 3)
    ]


def test_upsert_ignores_stale_line_item_versions(follower, warehouse):
    def make_version(
        history_id: int, epoch: int, name: str | None, platform: int | None = 1
    ) -> dict:
        key = {"line_item_nk": 1, "platform_id": platform}
        return {**key, "history_id": history_id, "epoch": epoch, "line_item_name": name}

    ingest = follower(streams.follow_line_items, "line_item_history")
    ingest(make_version(2, 5, None), make_version(1, 5, "tied"))
    dimension = warehouse.table(streams.LIVE_LINE_ITEMS)
    paths_before = folders_of(dimension)
    current_df = ingest(
        make_version(3, 4, "older"), make_version(4, 9, "keyless", platform=None)
    )
    assert collect_sorted_rows(current_df, "history_id", "line_item_name") == [
        (2, None)
    ]
    assert rewritten_since(paths_before, dimension) == []


def test_growing_dimension_is_rebucketed_without_duplicate_keys(
    spark, warehouse, tmp_path
):
    def ingest(epoch: int, *line_item_keys: int):
        common_fields = {"platform_id": 1, "history_id": epoch, "epoch": epoch}
        write_inputs(
            tmp_path,
            line_item_history=[
                {"line_item_nk": n, **common_fields} for n in line_item_keys
            ],
        )
        source_path = f"{tmp_path}/line_item_history.parquet"
        return streams.follow_line_items(
            spark, source_path, warehouse.path, buckets=1, bucket_bytes=8000
        )

    ingest(1, *range(4000))
    ingest(2, 7)
    dimension = warehouse.table(streams.LIVE_LINE_ITEMS)
    paths_before = folders_of(dimension)
    assert len(paths_before) >= 4
    epoch_by_key = dict(collect_sorted_rows(ingest(3, 8), "line_item_nk", "epoch"))
    assert epoch_by_key == dict.fromkeys(range(4000), 1) | {7: 2, 8: 3}
    assert len(rewritten_since(paths_before, dimension)) == 1
    assert dimension.read().count() == 4000


def test_applies_latest_patch_regardless_of_arrival_order(follower):
    facts = [fact(1, "10-01", tot_spend=1), fact(2, "10-01", tot_spend=2)]
    ingest = follower(
        streams.follow_revenue_patches, "revenue_patches", hourly_fact=facts
    )
    ingest({"patch_id": 1, "row_sid": 1, "adjusted_at": at("10-09"), "tot_spend": 10})
    totals_df = ingest(
        {"patch_id": 2, "row_sid": 1, "adjusted_at": at("10-08"), "tot_spend": 99}
    )
    assert collect_sorted_rows(totals_df, "row_count", "patched_rows", "tot_spend") == [
        (2, 1, 12)
    ]


def test_multiline_error_is_reassembled_across_batches(follower):
    # Synthetic log in which the second error, once complete, is a duplicate of the first.
    header = "[2024-10-01 00:00:00] Error: lost"
    texts = [header, "  at a", "  at b", header, "  at a", "  at b", header]
    lines = [
        {"log_name": "a.log", "line_no": n, "line_text": t}
        for n, t in enumerate(texts, 1)
    ]
    ingest = follower(streams.follow_log_errors, "job_logs")
    ingest(*lines[:4])
    ingest(*lines[4:5])
    assert collect_sorted_rows(ingest(*lines[5:])) == [
        ("a.log", 1, "Error: lost\n  at a\n  at b", 2),
        ("a.log", 7, "Error: lost", 1),
    ]
