"""Tests for retention, orphan file cleanup, manifest repair and statistics across multiple runs."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial
from os.path import getsize
from pathlib import Path

import pytest

from tallyhouse.jobs.orphans import DELETION_REQUESTS
from tallyhouse.jobs.retention import (
    RetentionPolicy,
    apply_retention,
    get_or_create_archive,
    purge_manifest,
)
from tallyhouse.plans import upkeep
from tallyhouse.plans.settings import load_stored_fact
from tallyhouse.storage.table import TableSpec
from tallyhouse.storage.upkeep import PARTITION_STATUS, catalog_name
from tests.support import (
    at,
    fact,
    folders_of,
    make_input_df,
    opened_partitions,
    rewritten_since,
    collect_sorted_rows,
    stopping_at_commit,
    write_inputs,
)


def make_status_record(status_id: int, **overrides) -> dict:
    defaults = {
        "table_name": "t",
        "file_path": "/made/up",
        "created_datetime": at("01-01"),
    }
    return {"status_id": status_id, "is_active": 1, **defaults, **overrides}


def collect_days(table) -> list[int]:
    table.refresh()
    return [
        day % 10_000 for (day,) in collect_sorted_rows(table.read(), "utc_date_sid")
    ]


@pytest.mark.parametrize(
    "age", ["1 year", "-3 days", "days", "1.5 months", "3 days ago"]
)
def test_retention_policy_rejects_invalid_durations(age):
    with pytest.raises(ValueError, match="N days"):
        RetentionPolicy(archive_after=age)


def test_archiving_is_zero_copy_and_recovers_from_crash(spark, warehouse):
    facts = [fact(n, day) for n, day in enumerate(("10-04", "10-05", "10-21", "10-22"))]
    live_table = load_stored_fact(warehouse, make_input_df(spark, "hourly_fact", facts))
    archive_table = get_or_create_archive(live_table)
    paths_before = folders_of(live_table)
    policy = RetentionPolicy("1 month", "14 days")
    with stopping_at_commit(live_table.name, after=1):
        apply_retention(live_table, policy, at("11-05"))
    assert collect_days(live_table) == [1005, 1021, 1022]
    apply_retention(live_table, policy, at("11-05"))
    assert (collect_days(archive_table), collect_days(live_table)) == (
        [1005, 1021],
        [1022],
    )
    assert rewritten_since(paths_before, archive_table) == []

    # Only the dropped partition is orphaned: the archive still references the attached directories.
    future_time = datetime.now() + timedelta(days=9)
    orphans_df = upkeep.retired_versions(
        spark, warehouse.path, now=future_time, ask_to_delete=True
    )
    assert collect_sorted_rows(orphans_df, "file_path") == [
        (paths_before[(20241004, 0)],)
    ]
    assert Path(paths_before[(20241004, 0)].removeprefix("file:")).exists()


def test_retention_can_be_configured_for_any_stored_table(spark, warehouse, tmp_path):
    months_df = spark.range(8, 11).selectExpr(
        "int(20240001 + id * 100) AS utc_month_sid", "id"
    )
    warehouse.imported(TableSpec("months", partition_by=("utc_month_sid",)), months_df)
    config_path = tmp_path / "config.toml"
    config_path.write_text(
        '[fact_retention.months]\nretention = "2 months"\narchive_after = "1 month"'
    )
    retention_args = (warehouse.path, str(config_path), at("11-05"))
    result_df = upkeep.fact_retention_archive(
        spark, "", *retention_args, table="months"
    )
    assert collect_sorted_rows(result_df) == [
        (20240801, "dropped", 0),
        (20240901, "archive", 1),
        (20241001, "live", 1),
    ]
    archived_df = upkeep.catalog_publish(spark, "", warehouse.path, "months_archive")
    assert collect_sorted_rows(archived_df) == [(20240901, 1)]
    with pytest.raises(LookupError, match="misspelt"):
        upkeep.partition_file_stats(spark, "", warehouse.path, "misspelt")


def test_purge_applies_table_specific_policy_to_selected_table_only(spark, warehouse):
    entries = [
        make_status_record(
            n, table_name=table, partition_key="utc_datehour_sid", partition_value=value
        )
        for n, (table, value) in enumerate(
            [("a", "2024110323"), ("a", "2024110400"), ("b", "1")]
        )
    ]
    manifest_table = warehouse.imported(
        upkeep.MANIFEST, make_input_df(spark, "partition_status", entries)
    )
    policies = {
        "a": RetentionPolicy("1 day", "0 days"),
        "*": RetentionPolicy("12 months"),
    }
    actions_df = purge_manifest(manifest_table, policies, at("11-05"), only="a")
    assert collect_sorted_rows(actions_df, "partition_value", "action") == [
        ("2024110323", "drop"),
        ("2024110400", "archive"),
    ]
    statuses = collect_sorted_rows(
        manifest_table.read(), "status_id", "is_active", "modified_datetime"
    )
    assert statuses == [(0, 0, at("11-05")), (1, 1, None), (2, 1, None)]


def test_manifest_entries_are_removed_only_after_directory_is_deleted(
    spark, warehouse, tmp_path
):
    existing_dir = tmp_path / "present"
    missing_dir = tmp_path / "gone"
    existing_dir.mkdir()
    (existing_dir / "part-0").write_text("rows")
    inactive_fields = {"is_active": 0, "modified_datetime": at("01-01")}
    entries = [
        make_status_record(1, file_path=str(existing_dir), **inactive_fields),
        make_status_record(2, file_path=str(missing_dir), **inactive_fields),
        make_status_record(3, **inactive_fields),
        make_status_record(4, table_name="other"),
    ]
    input_dir = write_inputs(tmp_path, partition_status=entries)
    path_args = (input_dir, warehouse.path)
    run_cleanup = partial(
        upkeep.orphan_file_cleanup, spark, *path_args, ask_to_delete=True
    )
    with pytest.raises(FileNotFoundError):
        run_cleanup(root=str(tmp_path / "unmounted"))
    orphans_df = run_cleanup(only="t", root=str(tmp_path))
    assert collect_sorted_rows(orphans_df, "file_path") == [
        (str(missing_dir),),
        (str(existing_dir),),
    ]
    assert collect_sorted_rows(
        warehouse.table(DELETION_REQUESTS).read(), "file_path"
    ) == [(str(existing_dir),)]
    assert collect_sorted_rows(
        warehouse.table(upkeep.MANIFEST).read(), "status_id"
    ) == [(1,), (3,), (4,)]
    assert existing_dir.exists()


def test_reruns_find_no_missing_manifest_entries_or_statistics(
    spark, warehouse, tmp_path
):
    registered_partition = {
        "table_name": upkeep.FACT_NAME,
        "partition_key": ",".join(upkeep.FACT_KEYS),
        "partition_value": "20241001,9,'UTC'",
    }
    input_dir = write_inputs(
        tmp_path,
        hourly_fact=[fact(1, "10-01 09"), fact(2, "10-01 09"), fact(3, "10-01 10")],
        partition_status=[
            make_status_record(4, row_count=-1, **registered_partition),
            make_status_record(7, row_count=70),
        ],
    )
    for expected_actions in ([("insert",), ("update",)], [("update",), ("update",)]):
        assert (
            collect_sorted_rows(
                upkeep.manifest_refresh(spark, input_dir, warehouse.path), "action"
            )
            == expected_actions
        )
        manifest_df = warehouse.table(upkeep.MANIFEST).read()
        assert collect_sorted_rows(manifest_df, "status_id", "row_count") == [
            (4, 2),
            (7, 70),
            (8, 1),
        ]

    for expected_partitions in ([(1, 10), (2, 9)], []):
        stats_df = upkeep.missing_partition_stats(spark, input_dir, warehouse.path)
        assert (
            collect_sorted_rows(stats_df, "work_order", "utc_hour_sid")
            == expected_partitions
        )


def test_refreshing_one_day_replaces_only_its_sketches(spark, warehouse, tmp_path):
    facts = [fact(1, "10-01", ad_unit_nk=1), fact(2, "10-02", ad_unit_nk=1)]
    input_dir = write_inputs(tmp_path, hourly_fact=facts)
    upkeep.approx_incremental_stats(spark, input_dir, warehouse.path)
    sketch_table = warehouse.table(upkeep.DAY_SKETCHES)
    paths_before = folders_of(sketch_table)
    write_inputs(tmp_path, hourly_fact=[fact(3, "10-02", ad_unit_nk=2)])
    estimates_df = upkeep.approx_incremental_stats(
        spark, input_dir, warehouse.path, day=20241002
    )
    assert rewritten_since(paths_before, sketch_table) == [(20241002,)]
    monthly_df = estimates_df.filter("grain = 'month' AND column_name = 'ad_unit_nk'")
    assert collect_sorted_rows(monthly_df, "row_count", "distinct_estimate") == [(3, 2)]


def test_late_rows_are_appended_exactly_once_across_runs(spark, warehouse, tmp_path):
    facts = [fact(1, "10-01"), fact(2, "10-01", loaded="10-02")]
    input_dir = write_inputs(tmp_path, hourly_fact=facts)
    upkeep.append_late_rows(spark, input_dir, warehouse.path)
    write_inputs(tmp_path, hourly_fact=[fact(3, "10-01", loaded="10-09")])
    daily_counts_df = upkeep.append_late_rows(spark, input_dir, warehouse.path)
    assert collect_sorted_rows(daily_counts_df, "first_rows", "appended_rows") == [
        (1, 2)
    ]


def test_writes_and_maintenance_compute_stats_only_for_changed_partitions(
    spark, warehouse
):
    def make_day_df(number: int):
        return spark.range(3).selectExpr(f"{number} AS day", "nullif(id, 0) AS value")

    def run_maintenance() -> list[tuple]:
        stats_df = upkeep.keep_tables_current(spark, warehouse.path).filter(
            "column_name = 'value'"
        )
        return collect_sorted_rows(
            stats_df, "partition_value", "action", "row_count", "null_count"
        )

    warehouse.imported(TableSpec("any", partition_by=("day",)), make_day_df(1))
    assert run_maintenance() == [("1", "insert", 3, 1)]
    with opened_partitions("any") as scanned_partitions:
        warehouse.table("any").replace_partitions(make_day_df(2))
        assert run_maintenance() == [("1", "keep", 3, 1), ("2", "keep", 3, 1)]
        table = warehouse.table("any", measured=False)
        table.append(make_day_df(2))
        assert spark.table(catalog_name(table)).count() == 9
        assert run_maintenance() == [("1", "keep", 3, 1), ("2", "update", 6, 2)]
    assert scanned_partitions == {(2,)}
    for status in table.companion(PARTITION_STATUS).read().collect():
        files = list(Path(status.file_path.removeprefix("file:")).glob("*.parquet"))
        assert (status.file_count, status.file_bytes) == (
            len(files),
            sum(map(getsize, files)),
        )
