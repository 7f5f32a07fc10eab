"""Tests for quality checks, comparisons and log digests across runs, using synthetic log lines."""

from __future__ import annotations

import json
from decimal import Decimal
from unittest.mock import patch

import pytest

from tallyhouse.jobs import logs, quality
from tallyhouse.jobs.comparison import COMPARISONS, compare_dimension
from tallyhouse.plans import comparisons, dimensions, monitoring, revenue, rollups
from tallyhouse.plans.settings import load_config
from tallyhouse.session import create_local_df, session_settings
from tallyhouse.sources.inputs import read_input
from tallyhouse.storage.table import Table
from tests.support import (
    at,
    make_feed_dataset,
    fact,
    make_input_df,
    collect_sorted_rows,
    count_shuffled_rows,
    stopping_at_commit,
    write_inputs,
)

LOG_TIMESTAMP = "[2024-10-01 00:00:00]"


def test_checks_append_history_and_report_only_current_failures(spark, warehouse):
    checks = [
        quality.Check(
            1, "high", "range", "Negative ids", "SELECT 1, id FROM {t} WHERE id < 0"
        ),
        quality.Check(
            2, "low", "range", "Large ids", "SELECT count_if(id > 5) FROM {t}"
        ),
    ]
    quality.run_checks(checks, {"t": spark.range(-2, 3)}, warehouse, at("10-01"))
    quality.run_checks(checks, {"t": spark.range(9)}, warehouse, at("10-02"))
    history_df = warehouse.table(quality.CHECK_HISTORY).read()
    results = collect_sorted_rows(history_df, "run_no", "check_id", "bad_count")
    assert results == [(1, 1, 2), (1, 2, 0), (2, 1, 0), (2, 2, 3)]
    assert collect_sorted_rows(
        warehouse.table(quality.FAILED_CHECKS).read(), "description"
    ) == [("Large ids",)]
    assert warehouse.table(quality.CHECK_LIST).read().count() == 2


@pytest.fixture
def feed_with_repeats(tmp_path) -> str:
    """Otherwise valid inputs with three identical rows for ad unit 1 and two for ad unit 2."""
    rows = [{"dataset_serial": 1, "ad_unit_nk": n} for n in (1, 1, 2, *range(1000))]
    empty_tables = [
        "hourly_fact",
        "platform_dim",
        "revenue_patches",
        "line_item_history",
    ]
    tables = {"feed_rows": rows, "feed_datasets": [make_feed_dataset(1, "10-01 00")]}
    return write_inputs(
        tmp_path / "inputs", **tables, **dict.fromkeys(empty_tables, [])
    )


def test_only_candidate_duplicates_are_compared_on_all_columns(
    spark, feed_with_repeats
):
    findings_df = monitoring.quality_check_details(spark, feed_with_repeats)
    assert collect_sorted_rows(findings_df) == [
        (4, "low", 1, '{"dataset_serial":1,"platform_id":null,"ad_unit_nk":2}'),
        (4, "low", 2, '{"dataset_serial":1,"platform_id":null,"ad_unit_nk":1}'),
    ]
    assert count_shuffled_rows(findings_df, "page_url") == 2


def test_check_run_counts_duplicates_without_shuffling_unique_rows(
    spark, feed_with_repeats
):
    with patch.object(
        Table, "replace_partitions", autospec=True, side_effect=Table.replace_partitions
    ) as replace_spy:
        results_df = monitoring.quality_check_run(spark, feed_with_repeats)
    assert collect_sorted_rows(results_df, "check_id", "bad_count") == [
        (n, 3 * (n == 4)) for n in range(1, 9)
    ]
    written_dfs = {
        call.args[0].name: call.args[1] for call in replace_spy.call_args_list
    }
    assert count_shuffled_rows(written_dfs[quality.CHECK_HISTORY.name], "page_url") == 2


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_hash_collisions_are_not_reported_as_duplicates(spark, request, may_broadcast):
    if not may_broadcast:
        request.getfixturevalue("without_broadcast")
    # Spark's hash skips nulls, so a string produces the same hash in either column.
    unique_rows = [
        ("x", None),
        (None, "x"),
        (None, "y"),
        ("Y", None),
        ("y ", None),
        ("", None),
    ]
    df = create_local_df(
        spark,
        unique_rows + [("y", None)] * 500 + [(None, None)] * 2,
        "a string, b string",
    )
    check = quality.Check(
        1, "low", "duplicate", "", "SELECT copies, a, b FROM {repeats_of_t}"
    )
    findings_df = quality.findings(spark, [check], {"t": df})
    assert collect_sorted_rows(findings_df, "bad_count", "detail") == [
        (2, '{"a":null,"b":null}'),
        (500, '{"a":"y","b":null}'),
    ]


def test_table_is_loaded_when_check_references_only_its_duplicates(
    spark, feed_with_repeats
):
    config = {
        "checks": [check for check in load_config()["checks"] if check["check_id"] == 4]
    }
    findings_df = monitoring.quality_check_details(spark, feed_with_repeats, config)
    assert collect_sorted_rows(findings_df, "bad_count") == [(1,), (2,)]


@pytest.fixture(scope="module")
def many_facts(spark, tmp_path_factory):
    """Three million fact rows with 24 MB of IDs across four files. All other columns are null."""
    input_dir = tmp_path_factory.mktemp("facts")
    ids_df = spark.range(0, 3_000_000, 1, 4).selectExpr("xxhash64(id) AS row_sid")
    ids_df.write.parquet(str(input_dir / "hourly_fact.parquet"))
    return read_input(spark, str(input_dir), "hourly_fact")


@pytest.fixture(params=["run", "findings"])
def counted_by(request, spark, warehouse, many_facts):
    """Yield a function returning a check's bad_count, favouring partition size over parallelism."""
    patches_df = spark.range(0, 1000, 1, 1).toDF("row_sid")
    tables = {"facts": many_facts, "patches": patches_df}

    def get_bad_count(statement: str) -> int:
        checks = [quality.Check(1, "low", "volume", "", statement)]
        if request.param == "run":
            return (
                quality.run_checks(checks, tables, warehouse, at("10-01"))
                .first()
                .bad_count
            )
        return quality.findings(spark, checks, tables).first().bad_count

    low_parallelism_conf = {
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.files.minPartitionNum": 1,
    }
    with session_settings(spark, low_parallelism_conf):
        yield get_bad_count


@pytest.mark.parametrize("rows", ["{facts}", "(SELECT DISTINCT row_sid FROM {facts})"])
def test_check_splits_large_table_across_tasks(counted_by, rows):
    tasks_sql = f"SELECT spark_partition_id() AS task FROM {rows}"
    max_task_size_sql = f"SELECT max(ids) FROM (SELECT count(*) AS ids FROM ({tasks_sql}) GROUP BY task)"
    assert 0 < counted_by(max_task_size_sql) <= 1_000_000


def test_check_does_not_broadcast_ids_with_underestimated_size(counted_by):
    # A broadcast join would leave the patches in a single partition.
    tasks_sql = "SELECT spark_partition_id() AS task FROM {patches} ANTI JOIN {facts} USING (row_sid)"
    assert counted_by(f"SELECT count(DISTINCT task) FROM ({tasks_sql})") >= 3


def test_large_table_duplicate_check_is_exact_and_preserves_session_config(
    spark, many_facts
):
    duplicate_df = many_facts.filter("row_sid = xxhash64(7L)")
    check = quality.Check(
        1, "low", "duplicate", "", "SELECT copies FROM {repeats_of_facts}"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        conf_before = spark.conf.getAll
        findings_df = quality.findings(
            spark,
            [check],
            {"facts": many_facts.union(duplicate_df).union(duplicate_df)},
        )
        assert spark.conf.getAll == conf_before
    assert collect_sorted_rows(findings_df, "bad_count") == [(3,)]


def test_snapshot_reconciliation_reports_differences_between_sources(
    spark, warehouse, tmp_path
):
    spend = {1: "1.0001", 2: "1.0002"}
    patches = [
        {
            "patch_id": n,
            "row_sid": n,
            "adjusted_at": at("10-09"),
            "tot_spend": Decimal(amount),
        }
        for n, amount in spend.items()
    ]
    facts = [fact(n, f"10-01 2{n}", tot_spend=1) for n in (1, 2, 3)]
    inputs = write_inputs(tmp_path, hourly_fact=facts, revenue_patches=patches)
    revenue.fact_revenue_patch(spark, inputs, warehouse.path)
    rollups.utc_daily_rollup(spark, inputs, warehouse.path)
    for source in ("warehouse", "master"):
        snapshot_df = comparisons.fact_compare_snapshot(
            spark, inputs, warehouse.path, source=source
        )
    daily_df = snapshot_df.filter("table_name = 'utc_day' AND metric = 'tot_spend'")
    assert collect_sorted_rows(daily_df, "partition_key", "metric_value") == [
        ("utc_date_sid", Decimal("3.0003"))
    ]

    reconciled_df = comparisons.reconcile_snapshots(spark, warehouse.path)
    mismatches_df = reconciled_df.filter(
        "table_name = 'hourly_fact' AND outcome != 'match'"
    )
    mismatches = collect_sorted_rows(
        mismatches_df, "partition_value", "metric", "difference"
    )
    assert mismatches == [(2024100122, "tot_spend", Decimal("0.0002"))]


def test_string_keys_are_compared_as_strings(spark, warehouse):
    master_df = make_input_df(
        spark, "crm_accounts", [{"account_id": k, "parent_id": "p"} for k in "ab"]
    )
    sources = {"master": master_df, "copy": master_df.filter("account_id = 'a'")}
    differences_df = compare_dimension("crm", sources, warehouse.table(COMPARISONS))
    assert collect_sorted_rows(
        differences_df, "source_name", "partition_value", "metric", "metric_value"
    ) == [
        ("master", "b", "advertiser_account_nk", None),
        ("master", "b", "parent_id", "p"),
        ("master", "b", "rowcount", "1"),
    ]


def test_comparisons_detect_late_fact_missing_from_daily_rollup_and_export(
    spark, warehouse, tmp_path
):
    inputs = write_inputs(tmp_path, hourly_fact=[fact(1, "10-01 23", tot_clicks=1)])
    rollups.utc_daily_rollup(spark, inputs, warehouse.path)
    write_inputs(
        tmp_path, hourly_fact=[fact(2, "09-30 05", loaded="10-09", tot_clicks=2)]
    )

    daily_comparison_df = comparisons.compare_stored_days(spark, inputs, warehouse.path)
    stale_df = daily_comparison_df.filter("clock = 'utc' AND NOT agrees")
    assert collect_sorted_rows(stale_df, "date_sid", "metric", "difference") == [
        (20240930, "tot_clicks", 2)
    ]

    export_path = tmp_path / "export.json"
    export_path.write_text(
        json.dumps({"timestamp": "2024-10-01T00:00:00.000Z", "tot_clicks": 1})
    )
    export_comparison_df = comparisons.compare_store_export(
        spark, inputs, warehouse.path, str(export_path)
    )
    outcomes = collect_sorted_rows(
        export_comparison_df.select("utc_date_sid", "outcome").distinct()
    )
    assert outcomes == [(20240930, "missing_in_store"), (20241001, "match")]


def test_dimension_comparison_reports_unsynced_source_rows(spark, warehouse, tmp_path):
    inputs = write_inputs(tmp_path, platform_dim=[{"platform_id": 1, "epoch": 1}])
    dimensions.dimension_batch_sync(
        spark, inputs, warehouse.path, only="platform", replay_at=()
    )
    write_inputs(tmp_path, platform_dim=[{"platform_id": 2, "epoch": 2}])
    differences_df = comparisons.compare_stored_dimension(
        spark, inputs, warehouse.path, "platform"
    )
    assert collect_sorted_rows(differences_df) == [
        ("master", "platform_id", 2, "rowcount", 1, True)
    ]


def test_differences_over_per_source_limit_are_returned_but_not_stored(
    spark, warehouse
):
    sources = {
        "master": spark.range(1000).toDF("a_id"),
        "copy": spark.range(-999, 0).toDF("a_id"),
    }
    comparisons_table = warehouse.table(COMPARISONS)
    differences_df = compare_dimension("items", sources, comparisons_table)
    counts = collect_sorted_rows(
        differences_df.groupBy("source_name", "recorded").count()
    )
    assert counts == [("copy", True, 999), ("master", False, 1000)]
    assert comparisons_table.read().count() == 999


def test_digests_are_incremental_and_restart_after_log_truncation(
    spark, warehouse, tmp_path
):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    initial_log = f"stray\n{LOG_TIMESTAMP} Error: a < b\n  at x\n{LOG_TIMESTAMP} INFO: fine\n  Error: no header\n"
    for name in ("job.log", "job.log.1", ".hidden.log"):
        (log_dir / name).write_text(initial_log)

    def run_digest() -> list[tuple]:
        return collect_sorted_rows(
            monitoring.digest_log_folder(spark, str(log_dir), warehouse.path)
        )

    with stopping_at_commit(logs.READ_POSITIONS.name):
        run_digest()
    assert run_digest() == [
        ("job.log", 1, 1, "<pre>Error: a &lt; b\n  at x</pre><br />")
    ]
    assert run_digest() == []
    (log_dir / "job.log").write_text(initial_log + f"{LOG_TIMESTAMP} Error: new\n" * 2)
    assert run_digest() == [("job.log", 2, 1, "<pre>Error: new</pre><br />")]
    (log_dir / "job.log").write_text(f"{LOG_TIMESTAMP} Error: rotated\n")
    assert run_digest() == [("job.log", 1, 1, "<pre>Error: rotated</pre><br />")]
    assert warehouse.table(logs.ERROR_DIGESTS).read().count() == 3


def test_digests_contain_complete_errors_when_resuming_at_any_byte_offset(
    spark, warehouse, tmp_path
):
    errors = ["Error: é one\n  at a\n[  at b", "Error: two"]
    log_bytes = f"{LOG_TIMESTAMP} {errors[0]}\n{LOG_TIMESTAMP} INFO: fine\n  on\n{LOG_TIMESTAMP} {errors[1]}\n".encode()
    log_dirs = [tmp_path / "logs" / str(offset) for offset in range(len(log_bytes) + 1)]
    digests = dict.fromkeys((f"{log_dir.name}/job.log" for log_dir in log_dirs), "")
    for extra_bytes in (0, 9, len(log_bytes)):
        for offset, log_dir in enumerate(log_dirs):
            log_dir.mkdir(parents=True, exist_ok=True)
            (log_dir / "job.log").write_bytes(log_bytes[: offset + extra_bytes])
        digests_df = monitoring.digest_log_folder(
            spark, str(tmp_path / "logs"), warehouse.path
        )
        for name, digest in collect_sorted_rows(digests_df, "log_name", "digest"):
            digests[name] += digest
    for name, digest in digests.items():
        assert all(f"<pre>{error}</pre>" in digest for error in errors), name
        assert "  on" not in digest, name


@pytest.mark.parametrize("byte_order_mark", ["", "\ufeff"])
def test_digest_resumes_mid_line_in_log_with_many_input_splits(
    spark, warehouse, tmp_path, byte_order_mark
):
    error = f"Error: {'long ' * 40}\n\n  at a"
    log_prefix = (
        byte_order_mark
        + f"{LOG_TIMESTAMP} Error: old\n"
        + f"{LOG_TIMESTAMP} INFO: fine\n" * 5
    )
    log_bytes = f"{log_prefix}{LOG_TIMESTAMP} {error}\n".encode()
    (tmp_path / "logs").mkdir()
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 33}):
        for size in (len(log_bytes) - 50, len(log_bytes)):
            (tmp_path / "logs" / "job.log").write_bytes(log_bytes[:size])
            digests_df = monitoring.digest_log_folder(
                spark, str(tmp_path / "logs"), warehouse.path
            )
    assert collect_sorted_rows(digests_df) == [
        ("job.log", 1, 1, f"<pre>{error}</pre><br />")
    ]


def test_unreadable_log_is_reported(spark, warehouse, tmp_path):
    (tmp_path / "logs" / "a").mkdir(parents=True)
    (tmp_path / "logs" / "a" / "_w.log").write_text(f"{LOG_TIMESTAMP} Error: hidden\n")
    digests_df = monitoring.digest_log_folder(
        spark, str(tmp_path / "logs"), warehouse.path
    )
    assert collect_sorted_rows(digests_df, "log_name", "digest") == [
        ("a/_w.log", logs.UNREADABLE_LOG_HTML)
    ]


def test_forced_update_rewinds_logged_watermark(spark):
    updates = [
        ("Set", "2024-10-05"),
        ("Set", "2024-10-04"),
        ("Forced", "never"),
        ("Set", "2024-10-04"),
        ("Forced", "2024-10-01_07"),
        ("Set", "2024-10-02"),
        ("Set", "2024-10-02 00:00:00"),
    ]
    log_lines = [
        f"{LOG_TIMESTAMP} INFO: {action} mark m to {value}" for action, value in updates
    ]
    rows = [
        {"log_name": "a", "line_no": n * 40_000, "line_text": line}
        for n, line in enumerate(log_lines)
    ]
    watermarks_df = logs.replay_marks(make_input_df(spark, "job_logs", rows))
    assert collect_sorted_rows(watermarks_df) == [("a", "m", at("10-02"), 4, 2, 1)]
