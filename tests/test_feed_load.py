"""Tests for incremental feed loads: republishing, restarts, rollups, preconditions and repairs."""

from __future__ import annotations

import random
from dataclasses import replace
from operator import methodcaller

import pytest

from tallyhouse.jobs.checkpoint import checkpoint_spec
from tallyhouse.jobs.feed_config import job_from_config
from tallyhouse.jobs.feed_load import (
    LAST_INTERVAL_MARK,
    FeedJob,
    load_feed,
    reload_interval,
)
from tallyhouse.jobs.periods import UTC_DAY, UTC_MONTH
from tallyhouse.jobs.preconditions import BLOCKED_DATASETS, Precondition
from tallyhouse.jobs.shared_fact import load_shared_fact
from tallyhouse.plans import feeds
from tallyhouse.storage.table import SchemaMismatchError, TableSpec
from tests.support import (
    at,
    make_feed_dataset,
    folders_of,
    make_input_df,
    rewritten_since,
    collect_sorted_rows,
    stopping_at_commit,
    write_inputs,
)

FACT = TableSpec(
    "fact",
    """row_sid bigint, dataset_serial bigint, utc_date_sid int, utc_hour_sid int,
       country_code string, tot_clicks bigint""",
    ("utc_date_sid", "utc_hour_sid"),
)
DAYS = UTC_DAY.table("days", "utc_date_sid int, tot_clicks bigint")
MONTHS = UTC_MONTH.table("months", "utc_month_sid int, tot_clicks bigint")
JOB = FeedJob("traffic_hourly", FACT, row_id="row_sid")
WITH_ROLLUPS = replace(JOB, rollups=[(DAYS, UTC_DAY), (MONTHS, UTC_MONTH)])
# Datasets 1 to 8 have one row each, with clicks equal to the serial. Later datasets are empty.
FEED_ROWS = [
    {"dataset_serial": n, "clicks": n, "country_code": f"c{n}"} for n in range(1, 9)
]


@pytest.fixture
def feed(spark):
    feed_df = make_input_df(spark, "feed_rows", FEED_ROWS)
    return lambda datasets: (make_input_df(spark, "feed_datasets", datasets), feed_df)


@pytest.fixture
def load(feed, warehouse):
    return lambda datasets, job=JOB: load_feed(job, *feed(datasets), warehouse)


def serials(table) -> list[int]:
    return [serial for (serial,) in collect_sorted_rows(table.read(), "dataset_serial")]


def test_rerun_overwrites_only_republished_hours(load, warehouse):
    datasets = [
        make_feed_dataset(1, "10-01 00"),
        make_feed_dataset(2, "10-01 01"),
        make_feed_dataset(3, "10-01 02"),
    ]
    fact = load(datasets)
    before = folders_of(fact)
    old_ids = collect_sorted_rows(fact.read(), "row_sid")
    datasets += [
        make_feed_dataset(4, "10-01 00"),
        make_feed_dataset(5, "10-01 02", data_files=[]),
        make_feed_dataset(9, "10-01 01"),
    ]
    fact = load(datasets)
    assert serials(fact) == [3, 4]
    assert rewritten_since(before, fact) == [(20241001, 0), (20241001, 1)]
    assert min(
        collect_sorted_rows(fact.read().filter("dataset_serial = 4"), "row_sid")
    ) > max(old_ids)
    assert fact.time_mark(LAST_INTERVAL_MARK) == at("10-01 02")
    assert serials(warehouse.table(checkpoint_spec(FACT.name))) == [1, 2, 3, 4, 5, 9]
    assert load(datasets).version == fact.version


def test_load_stops_at_first_unready_dataset(load):
    first = make_feed_dataset(1, "10-01 00")
    third = make_feed_dataset(3, "10-01 02")
    assert serials(
        load([first, make_feed_dataset(2, "10-01 01", dataset_status=None), third])
    ) == [1]
    assert serials(load([first, make_feed_dataset(2, "10-01 01"), third])) == [1, 2, 3]


def test_days_and_months_are_rolled_up_when_they_close_or_change(load, warehouse):
    datasets = [make_feed_dataset(1, "10-30 05"), make_feed_dataset(2, "10-31 22")]
    load(datasets, WITH_ROLLUPS)
    assert collect_sorted_rows(warehouse.table(DAYS).read()) == [(20241030, 1)]
    assert not warehouse.table(MONTHS).exists

    load([*datasets, make_feed_dataset(3, "10-31 23")], WITH_ROLLUPS)
    assert collect_sorted_rows(warehouse.table(MONTHS).read()) == [(20241001, 6)]

    before = folders_of(warehouse.table(DAYS))
    load(
        [*datasets, make_feed_dataset(3, "10-31 23"), make_feed_dataset(8, "10-30 05")],
        WITH_ROLLUPS,
    )
    assert rewritten_since(before, warehouse.table(DAYS)) == [(20241030,)]
    assert collect_sorted_rows(warehouse.table(MONTHS).read()) == [(20241001, 13)]


@pytest.mark.parametrize("table", ["fact", "days", "fact_checkpoint"])
def test_rerun_completes_interrupted_load(load, warehouse, table):
    datasets = [make_feed_dataset(1, "10-31 22"), make_feed_dataset(2, "10-31 23")]
    with stopping_at_commit(table):
        load(datasets, WITH_ROLLUPS)
    assert not warehouse.table(checkpoint_spec(FACT.name)).exists
    assert serials(load(datasets, WITH_ROLLUPS)) == [1, 2]
    assert collect_sorted_rows(warehouse.table(MONTHS).read()) == [(20241001, 3)]


def test_republishing_hour_drops_stale_partitions(load):
    job = replace(
        JOB, target=replace(FACT, partition_by=(*FACT.partition_by, "country_code"))
    )
    load([make_feed_dataset(1, "10-01 00")], job)
    assert serials(
        load([make_feed_dataset(1, "10-01 00"), make_feed_dataset(2, "10-01 00")], job)
    ) == [2]


def test_load_preserves_other_hours_in_same_partition(load, feed, warehouse):
    job = replace(
        JOB, target=replace(FACT, partition_by=("utc_date_sid",)), falling_ids=True
    )
    datasets = [make_feed_dataset(1, "10-01 00"), make_feed_dataset(2, "10-01 01")]
    (min_row_id,), *_ = collect_sorted_rows(load(datasets[:1], job).read(), "row_sid")
    fact = load(datasets, job)
    assert serials(fact) == [1, 2]
    assert max(collect_sorted_rows(fact.read(), "row_sid"))[0] < min_row_id < 0
    with pytest.raises(ValueError, match="no partition"):
        reload_interval(job, "2024-10-01_00", *feed(datasets), warehouse)


def test_failed_precondition_blocks_feed_until_dataset_is_republished(load, warehouse):
    checks = [
        Precondition("sized", "data_size > 0"),
        Precondition("filled", "record_count > 0"),
    ]
    job = replace(JOB, preconditions=checks)
    datasets = [
        make_feed_dataset(1, "10-01 00"),
        make_feed_dataset(2, "10-01 01", record_count=0),
        make_feed_dataset(3, "10-01 02"),
    ]
    assert serials(load(datasets, job)) == [1]
    assert collect_sorted_rows(warehouse.table(BLOCKED_DATASETS).read()) == [
        (2, 2, "filled", 1)
    ]
    assert serials(load([*datasets, make_feed_dataset(4, "10-01 01")], job)) == [
        1,
        3,
        4,
    ]


def test_gated_load_waits_for_daily_exchange_rates(spark, warehouse, tmp_path):
    def load_with_rates(date_sid: int) -> list[tuple]:
        write_inputs(
            tmp_path, rate_lines=[{"file_name": f"currency_rate-{date_sid}-USD.csv"}]
        )
        loaded_df = feeds.hourly_fact_load(
            spark, str(tmp_path), warehouse.path, gated=True
        )
        return collect_sorted_rows(loaded_df, "dataset_serial")

    datasets = [make_feed_dataset(1, "10-01 23"), make_feed_dataset(2, "10-02 00")]
    write_inputs(tmp_path, feed_datasets=datasets, feed_rows=FEED_ROWS, platform_dim=[])
    assert load_with_rates(20241001) == [(1,)]
    assert load_with_rates(20241002) == [(1,), (2,)]
    assert (
        warehouse.load_state.get("traffic_fact_loaded_through") == "2024-10-02 00:00:00"
    )


def test_reloading_hour_preserves_checkpoint_and_watermark(spark, warehouse, tmp_path):
    datasets = [
        make_feed_dataset(1, "10-01 00"),
        make_feed_dataset(2, "10-01 01"),
        make_feed_dataset(3, "10-01 02", dataset_status="FAILED"),
        make_feed_dataset(4, "10-01 00"),
    ]
    data_dir = write_inputs(
        tmp_path, feed_datasets=datasets, feed_rows=FEED_ROWS, platform_dim=[]
    )
    feeds.hourly_fact_load(spark, data_dir, warehouse.path)
    feeds.reload_traffic_hour(spark, data_dir, warehouse.path, "2024-10-01_00")
    fact = warehouse.table(feeds.TRAFFIC_FACT)
    assert (serials(fact), fact.time_mark(LAST_INTERVAL_MARK)) == (
        [2, 4],
        at("10-01 01"),
    )
    assert serials(warehouse.table(checkpoint_spec(fact.name))) == [1, 2]
    with pytest.raises(LookupError):
        feeds.reload_traffic_hour(spark, data_dir, warehouse.path, "2024-10-01_02")


def test_status_reports_start_from_stored_checkpoint(spark, load, warehouse, tmp_path):
    datasets = [
        make_feed_dataset(n, f"10-01 0{hour}")
        for n, hour in enumerate((1, 2, 3, 5, 0), start=1)
    ]
    load(datasets[:1])
    data_dir = write_inputs(tmp_path, feed_datasets=datasets)
    status_df = feeds.feed_status_report(spark, data_dir, warehouse.path)
    assert collect_sorted_rows(status_df, "checkpoint_serial", "backlog") == [(1, 2)]
    pending_df = feeds.unloaded_datasets(spark, data_dir, warehouse.path)
    pending_rows = collect_sorted_rows(
        pending_df, "load_order", "dataset_serial", "is_republish"
    )
    assert pending_rows == [(1, 5, True), (2, 2, False), (3, 3, False), (4, 4, False)]


def test_configured_load_extends_dimension_before_transform(load, warehouse):
    feed_config = {
        "transform": "SELECT * FROM {rows} JOIN {countries} USING (country_code)",
        "target": {
            "name": "by_country",
            "schema": "dataset_serial bigint, country_sid bigint, utc_datehour_sid int",
            "partition_by": ["utc_datehour_sid"],
        },
        "dimensions": {
            "countries": {
                "schema": "country_sid bigint, country_code string",
                "id": "country_sid",
                "values": "SELECT country_code FROM {rows}",
            }
        },
    }
    datasets = [make_feed_dataset(2, "10-01 00"), make_feed_dataset(3, "10-01 01")]
    for num_datasets in (1, 2):
        fact = load(
            datasets[:num_datasets],
            job_from_config(JOB.feed, feed_config, {}, warehouse),
        )
    assert collect_sorted_rows(fact.read()) == [(2, 1, 2024100100), (3, 2, 2024100101)]
    with pytest.raises(ValueError, match="row_ids"):
        job_from_config(JOB.feed, {**feed_config, "row_ids": "typo"}, {}, warehouse)


def test_empty_warehouse_reports_all_datasets_as_unloaded(spark, warehouse, tmp_path):
    data_dir = write_inputs(
        tmp_path, feed_datasets=[make_feed_dataset(n, f"10-01 0{n}") for n in (1, 2)]
    )
    assert collect_sorted_rows(
        feeds.unloaded_datasets(spark, data_dir), "dataset_serial"
    ) == [(1,), (2,)]


def test_misspelled_column_fails_schema_validation_before_write(
    load, warehouse, tmp_path
):
    def make_rename_job(column_name: str, **overrides) -> FeedJob:
        rename_clicks = methodcaller("withColumnRenamed", "clicks", column_name)
        return replace(JOB, transform=rename_clicks, **overrides)

    datasets = [make_feed_dataset(3, "10-01 00"), make_feed_dataset(4, "10-01 01")]
    with pytest.raises(SchemaMismatchError, match="tot_clicks"):
        load(datasets, make_rename_job("tot_cliks"))
    assert not (tmp_path / "warehouse").exists()
    load(datasets[:1], make_rename_job("TOT_Clicks"))
    fact = load(datasets, make_rename_job("unused", optional=["tot_clicks"]))
    assert collect_sorted_rows(fact.read(), "dataset_serial", "tot_clicks") == [
        (3, 3),
        (4, None),
    ]


def test_feed_loads_from_configured_paths_across_schema_versions(
    spark, warehouse, tmp_path
):
    versions = {
        "v1": "1L AS dataset_serial, 5 AS plays",
        "v2": "2L AS dataset_serial, 6L AS plays, 'tv' AS screen",
    }
    for name, columns in versions.items():
        spark.sql(f"SELECT {columns}").write.parquet(str(tmp_path / name))
    spark.sql("CREATE TABLE video_audit (loaded bigint) USING parquet")
    target = {
        "name": "video",
        "schema": "utc_datehour_sid int, plays bigint, screen string",
    }
    feed_config = {
        "source": [str(tmp_path / name) for name in versions],
        "target": {**target, "partition_by": ["utc_datehour_sid"]},
        "after_load": ["INSERT INTO video_audit SELECT count(*) FROM {rows}"],
    }
    datasets = [make_feed_dataset(n, f"10-01 0{n}", "video") for n in (1, 2)]
    data_dir = write_inputs(tmp_path, feed_datasets=datasets)
    config = {"feeds": {"video": feed_config}}
    fact_df = feeds.configured_feed_load(
        spark, data_dir, warehouse.path, config, "video"
    )
    assert collect_sorted_rows(fact_df) == [
        (2024100101, 5, None),
        (2024100102, 6, "tv"),
    ]
    assert collect_sorted_rows(spark.table("video_audit")) == [(2,)]


def test_shared_fact_load_matches_applying_datasets_sequentially(spark, warehouse):
    choice = random.Random(3).choice
    datasets = [
        make_feed_dataset(
            serial,
            choice(["10-01 00", "10-01 01", "10-01 02"]),
            choice(list(feeds.CARRY_OVER_FILTERS)),
        )
        for serial in range(12)
    ]
    conversions = (None, -1, 0, 1)
    expected: dict = {}
    for dataset in datasets:
        carry_over_conversions = 1 if dataset["feed_name"] == "traffic_hourly" else 0
        hour, serial = dataset["start_timestamp"], dataset["dataset_serial"]
        carry_over_rows = [
            row for row in expected.get(hour, []) if row[1] == carry_over_conversions
        ]
        expected[hour] = carry_over_rows + [(serial, count) for count in conversions]

    records = [
        {"dataset_serial": serial, "view_conversions": count, "click_conversions": 0}
        for serial in range(12)
        for count in conversions
    ]
    feed_df = make_input_df(spark, "feed_rows", records)
    fact = warehouse.table(feeds.SHARED_FACT)
    for num_datasets in (5, 10, 12, 12):
        datasets_df = make_input_df(spark, "feed_datasets", datasets[:num_datasets])
        load_shared_fact(fact, feeds.CARRY_OVER_FILTERS, datasets_df, feed_df)
    stored_rows = collect_sorted_rows(
        fact.read(), "dataset_serial", "tot_view_conversions"
    )
    assert sorted(stored_rows, key=str) == sorted(sum(expected.values(), []), key=str)
    assert fact.version == 3
