"""End-to-end plan tests on sample and edge-case inputs, checked against SQL or stored files."""

from __future__ import annotations

from importlib.resources import files
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import plans
from tallyhouse.plans import get_expected_sql, feeds, upkeep
from tallyhouse.plans.settings import STORED_FACT
from tests.support import (
    assert_matches_sql,
    at,
    get_query_plan,
    collect_sorted_rows,
    run_sql,
)

PLANS_WITH_SQL = [
    name
    for name in plans()
    if (files("tallyhouse.plans") / "sql" / f"{name}.sql").is_file()
]
# Timestamps and cutoffs assumed by each plan's reference SQL.
ARGUMENTS = {
    "bid_load_with_dimensions": {"now": at("11-05")},
    "carrier_dim_extend": {"now": at("11-05")},
    "checkpoint_upsert": {
        "first_run_until": at("11-01"),
        "second_run_from": at("10-30"),
    },
    "dimension_batch_sync": {"replay_at": [7000], "runs": 2},
    "dimension_sync": {"replay_at": [7000]},
    "fact_compare_snapshot": {"replay_at": [at("10-20")]},
    "fact_retention_archive": {"now": at("11-05")},
    "feed_load_with_rollup": {"replay_at": [at("10-31")]},
    "feed_status_report": {"stopped_at": at("10-28"), "now": at("11-05")},
    "freshness_gauges": {"now": at("11-05 00:30")},
    "interval_spine_totals": {"begin": at("09-29"), "end": at("11-05")},
    "late_row_rollup_refresh": {"built_at": at("10-25")},
    "local_hour_compare_run": {"replay_at": [at("10-20")]},
    "manifest_refresh": {"now": at("11-05")},
    "orphan_file_cleanup": {"now": at("11-05")},
    "partition_purge": {"now": at("11-05")},
    "quality_check_run": {"now": at("11-05")},
    "staged_sql_steps": {"first_day": 20241001, "last_day": 20241031},
    "topic_group_dim_extend": {"replay_at": [at("09-15")]},
    "unloaded_datasets": {"stopped_at": at("11-01")},
}
PLANS_WITH_LOOKUPS = (
    "advertiser_daily_rollup",
    "account_hierarchy_spend",
    "bid_load_with_dimensions",
    "cpd_revenue_adjustment",
    "dimension_sync",
    "shared_fact_republish",
    "utc_daily_rollup",
)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(spark, data_dir, name):
    result_df = plans()[name](spark, data_dir, **ARGUMENTS.get(name, {}))
    assert_matches_sql(result_df, get_expected_sql(name), data_dir)
    for slow_operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert slow_operator not in get_query_plan(result_df)


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("name", PLANS_WITH_LOOKUPS)
def test_plan_matches_reference_sql_with_broadcast_disabled(spark, sample_dir, name):
    result_df = plans()[name](spark, sample_dir, **ARGUMENTS.get(name, {}))
    assert_matches_sql(result_df, get_expected_sql(name), sample_dir)


def test_hourly_load_returns_expected_rows_with_unique_positive_ids(spark, data_dir):
    loaded_df = feeds.hourly_fact_load(spark, data_dir)
    assert_matches_sql(
        loaded_df.drop("row_sid"), get_expected_sql("traffic_fact_rows"), data_dir
    )
    ids = [row_sid for (row_sid,) in collect_sorted_rows(loaded_df, "row_sid")]
    assert len(set(ids)) == len(ids) and ids[0] > 0


def data_files(table) -> dict:
    """Return the non-empty Parquet files in each partition without using Spark."""
    partition_dirs = {
        entry.partition[0]: Path(entry.folder.removeprefix("file:"))
        for entry in table.entries
    }
    return {
        key: [
            file
            for file in partition_dir.glob("*.parquet")
            if pq.read_metadata(file).num_rows
        ]
        for key, partition_dir in partition_dirs.items()
    }


def test_file_statistics_match_files_on_disk(spark, data_dir, warehouse):
    stats_df = upkeep.partition_file_stats(spark, data_dir, warehouse.path)
    expected_stats = [
        (
            day,
            sum(pq.read_metadata(file).num_rows for file in partition_files),
            len(partition_files),
            sum(file.stat().st_size for file in partition_files),
        )
        for day, partition_files in data_files(warehouse.table(STORED_FACT)).items()
    ]
    assert collect_sorted_rows(stats_df) == sorted(expected_stats)
    counts_sql = (
        "SELECT utc_date_sid, count(*) AS row_count FROM hourly_fact GROUP BY ALL"
    )
    assert_matches_sql(
        stats_df.select("utc_date_sid", "row_count"), counts_sql, data_dir
    )


def test_timezone_layout_preserves_rows_and_respects_file_limits(
    spark, data_dir, warehouse
):
    zones = upkeep.zone_file_layout(spark, data_dir, warehouse.path).collect()
    table = warehouse.table(upkeep.FACT_BY_ZONE)
    assert_matches_sql(table.read(), "SELECT * FROM hourly_fact", data_dir)
    files_by_zone = data_files(table)
    assert {zone.platform_timezone for zone in zones} == set(files_by_zone)
    for zone in zones:
        assert (
            1
            <= zone.file_count
            == len(files_by_zone[zone.platform_timezone])
            <= zone.file_limit
        )


def test_approximate_distinct_counts_are_within_tolerance(spark, data_dir):
    periods = {
        "day": "utc_date_sid",
        "month": "utc_date_sid // 100 * 100 + 1",
        "table": "0",
    }
    exact_counts_sql = " UNION ALL ".join(
        f"""SELECT '{column}', '{grain}', {period}, count(*), count(*) - count({column}),
                   count(DISTINCT {column}) FROM hourly_fact GROUP BY ALL"""
        for column in upkeep.SKETCHED_COLUMNS
        for grain, period in periods.items()
    )
    exact = sorted(run_sql(exact_counts_sql, data_dir)[1])
    estimated = collect_sorted_rows(upkeep.approx_incremental_stats(spark, data_dir))
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    for (*_, estimate), (*_, distinct_count) in zip(estimated, exact):
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)
