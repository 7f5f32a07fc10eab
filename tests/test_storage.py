"""Tests for table storage: read consistency after successful, rejected, failed and concurrent writes."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr, lit

from tallyhouse.operators.layout import PartitionFileLimits, file_count
from tallyhouse.plans.monitoring import load_state
from tallyhouse.session import create_local_df
from tallyhouse.storage.catalog import publish_to_catalog
from tallyhouse.storage.files import ConcurrentWriteError
from tallyhouse.storage.table import (
    NULL_PARTITION_VALUE,
    SchemaMismatchError,
    TableSpec,
)
from tests.support import at, folders_of, rewritten_since, collect_sorted_rows

SPEC = TableSpec("sales", "day int, zone string, amount int", ("day", "zone"))


@pytest.fixture
def sales(spark):
    return lambda *rows: create_local_df(spark, rows, SPEC.schema)


@pytest.fixture
def table(warehouse, sales):
    return warehouse.imported(SPEC, sales((1, "a", 1), (1, "b", 2), (2, "a", 3)))


def list_parquet_files(table) -> set[Path]:
    return set(Path(table.path.removeprefix("file:")).rglob("*.parquet"))


def test_replaces_only_written_partitions(warehouse, table, sales):
    paths_before = folders_of(table)
    files_before = list_parquet_files(table)
    old_reader = warehouse.table(SPEC)
    table.replace_partitions(sales((1, "a", 10), (3, "a", 30)))
    assert collect_sorted_rows(warehouse.table(SPEC).read(), "amount") == [
        (2,),
        (3,),
        (10,),
        (30,),
    ]
    assert rewritten_since(paths_before, table) == [(1, "a"), (3, "a")]
    assert collect_sorted_rows(table.history().dropna(), "partition") == [(["1", "a"],)]
    assert files_before < list_parquet_files(table)
    assert collect_sorted_rows(old_reader.read(), "amount") == [(1,), (2,), (3,)]


def test_replace_partitions_clears_covered_partitions(table, sales):
    table.replace_partitions(sales((1, "c", 10)), covering=[(1,)])
    assert collect_sorted_rows(table.read()) == [(1, "c", 10), (2, "a", 3)]
    assert collect_sorted_rows(table.read([(2,)])) == [(2, "a", 3)]


def test_partition_values_round_trip_arbitrary_text(warehouse, sales):
    zones = [
        None,
        "",
        "_",
        "_x",
        NULL_PARTITION_VALUE,
        "007",
        "Asia/Tokyo",
        "é 50%+{a,b}=*?[x]\\'",
        "}",
    ]
    df = sales(*[(day, zone, 1) for day in (None, -1) for zone in zones])
    warehouse.imported(SPEC, df)
    table = warehouse.table(SPEC.name)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)
    assert set(table.partitions) == set(collect_sorted_rows(df, "day", "zone"))


def test_unpublished_and_failed_writes_are_not_visible_to_readers(
    warehouse, table, sales
):
    rows_before = collect_sorted_rows(table.read())
    table.stage(sales((1, "a", 10)))
    failing_df = table.read().withColumn("amount", expr("int(6 div (amount - 3))"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.overwrite(failing_df, {"mark": 1})
    reopened_table = warehouse.table(SPEC)
    assert (collect_sorted_rows(reopened_table.read()), reopened_table.marks) == (
        rows_before,
        {},
    )


def test_schema_mismatch_is_rejected_before_writing_files(table, sales):
    files_before = list_parquet_files(table)
    for write in (table.overwrite, table.replace_partitions, table.append):
        with pytest.raises(SchemaMismatchError):
            write(sales((1, "a", 1)).withColumn("amount", lit("text")))
    assert list_parquet_files(table) == files_before


def test_partition_columns_must_be_numeric_or_string(spark, warehouse):
    table = warehouse.table(TableSpec("flags", partition_by=("flag",)))
    with pytest.raises(TypeError, match="flag"):
        table.overwrite(spark.range(1).withColumn("flag", lit(True)))


def test_stale_writer_raises_concurrent_write_error(warehouse, table, sales):
    stale_writer = warehouse.table(SPEC)
    table.overwrite(sales((1, "a", 10)))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.overwrite(sales((1, "a", 20)))
    assert collect_sorted_rows(warehouse.table(SPEC).read()) == [(1, "a", 10)]


def test_append_adds_files_to_existing_partition_directories(warehouse, table, sales):
    table.replace_partitions(sales((2, "a", 4)))
    paths_before = folders_of(table)
    mtimes_before = {f: f.stat().st_mtime_ns for f in list_parquet_files(table)}
    table.append(sales((1, "a", 1), (2, "a", 20), (3, None, 30)))
    amounts = collect_sorted_rows(warehouse.table(SPEC).read(), "amount")
    assert amounts == [(1,), (1,), (2,), (4,), (20,), (30,)]
    assert rewritten_since(paths_before, table) == [(3, None)]
    assert {file: file.stat().st_mtime_ns for file in mtimes_before} == mtimes_before


def test_writes_respect_partition_file_limits(spark, warehouse):
    zone_expr = "IF(id < 1500, 'big', 'small') AS zone"
    df = spark.range(2000).selectExpr("1 AS day", zone_expr, "int(id) AS amount")
    file_limits = PartitionFileLimits("zone", {"big": 12})
    table = warehouse.table(SPEC)
    table.overwrite(df, layout=file_limits.in_full)
    assert {e.partition[1]: e.files for e in table.entries} == {"big": 12, "small": 1}
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)
    table.overwrite(df, layout=file_limits.at_most)
    file_counts = {entry.partition[1]: entry.files for entry in table.entries}
    assert file_counts["big"] <= 12 and file_counts["small"] == 1
    unpartitioned_table = warehouse.table(replace(SPEC, name="flat", partition_by=()))
    unpartitioned_table.overwrite(df, layout=file_count(3))
    assert [entry.files for entry in unpartitioned_table.entries] == [3]


def test_task_retries_do_not_drop_or_duplicate_rows(spark, warehouse):
    def fail_once(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 2
        ):
            raise OSError("lost on purpose")

    def flaky_layout(df, partition_cols):
        repartitioned_df = PartitionFileLimits("zone", {"0": 4}).in_full(
            df, partition_cols
        )
        return repartitioned_df.mapInArrow(fail_once, df.schema)

    columns = ("1 AS day", "string(id % 2) AS zone", "int(id % 7) AS amount")
    source_df = spark.range(900, numPartitions=2).selectExpr(*columns)
    table = warehouse.table(SPEC)
    table.overwrite(
        source_df.mapInArrow(fail_once, source_df.schema), layout=flaky_layout
    )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(source_df)


def test_catalog_reflects_replaced_added_and_dropped_partitions(spark, table, sales):
    publish_to_catalog(table, "sales_by_zone")
    table.replace_partitions(sales((1, "a", 10), (3, "Asia/Tokyo", 30)))
    table.drop_partitions([(2, "a")])
    publish_to_catalog(table, "sales_by_zone")
    assert collect_sorted_rows(
        spark.table("sales_by_zone"), *table.schema.names
    ) == collect_sorted_rows(table.read())
    assert len(list_parquet_files(table)) == 5


def test_catalog_reflects_partial_publishes_with_special_partition_values(
    spark, table, sales
):
    staged = table.stage(
        sales(
            *[(1, zone, 7) for zone in ("a", "b", "", "_x", NULL_PARTITION_VALUE, None)]
        )
    )
    for entry in staged.entries:
        table.publish(staged.within({entry.partition}))
        publish_to_catalog(table, "sales_in_parts")
        assert collect_sorted_rows(
            spark.table("sales_in_parts"), *table.schema.names
        ) == collect_sorted_rows(table.read())


def test_commit_size_does_not_grow_with_version_history(table, sales):
    for _ in range(6):
        table.replace_partitions(sales((1, "a", 1)))
    commits = sorted(Path(table.path.removeprefix("file:"), "manifest").glob("*.json"))
    assert commits[-1].stat().st_size <= commits[1].stat().st_size + 20
    assert table.history().count() == 3 + 6


def test_attach_rejects_conflicting_partition(table, sales):
    archive_table = table.archive()
    archive_table.attach(table, [(1, "a")])
    table.replace_partitions(sales((1, "a", 10)))
    with pytest.raises(ValueError, match="already holds"):
        archive_table.attach(table, [(1, "a")])


def test_catalog_publish_does_not_overwrite_tables_created_by_others(spark, table):
    spark.range(2).write.saveAsTable("made_by_someone_else")
    with pytest.raises(ValueError, match="not made by"):
        publish_to_catalog(table, "made_by_someone_else")
    assert spark.table("made_by_someone_else").count() == 2


def test_load_watermark_rewinds_only_when_forced(spark, warehouse):
    def update_watermark(day: str, force: bool = False) -> list[tuple]:
        return collect_sorted_rows(
            load_state(spark, warehouse.path, "last/hour", at(day), force)
        )

    warehouse.load_state.set("last/hour", "unreadable")
    assert (
        update_watermark("10-02")
        == update_watermark("10-01")
        == [("last/hour", "2024-10-02 00:00:00")]
    )
    assert update_watermark("10-01", force=True) == [
        ("last/hour", "2024-10-01 00:00:00")
    ]
