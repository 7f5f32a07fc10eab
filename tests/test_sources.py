"""Tests for JDBC sources, landing CSV files, text files and schema evolution."""

from __future__ import annotations

import uuid
from decimal import Decimal

import pytest

from tallyhouse.plans.dimensions import copy_source_table, extract_from_database
from tallyhouse.plans.monitoring import check_landed_files
from tallyhouse.session import create_local_df, session_settings
from tallyhouse.sources.landing import (
    write_landing_files,
    read_landing_files,
    build_text_schema,
)
from tallyhouse.sources.text_files import list_files, read_lines
from tallyhouse.sources.versions import read_with_latest_schema
from tests.odd_inputs import FREE_TEXTS
from tests.support import at, collect_sorted_rows

PAYMENTS = [
    (None, None, None),
    (-10, Decimal("-0.000001"), at("11-03 01:30")),
    (-3, Decimal("1.5"), at("03-10 02:30:00.000001")),
    (5_000_000_007, Decimal("2"), None),
]


@pytest.fixture(scope="module")
def database_config(spark, tmp_path_factory) -> str:
    """Return the config path for an embedded in-memory Derby database, visible only to this process."""
    database_dir = tmp_path_factory.mktemp("database")
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(database_dir / "derby.log")
    )
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex}"
    payments_df = create_local_df(
        spark, PAYMENTS, "ID bigint, AMOUNT decimal(18,6), PAID timestamp_ntz"
    )
    payments_df.write.jdbc(f"{url};create=true", "payments")
    (database_dir / "config.toml").write_text(f'[database]\nurl = "{url}"\n')
    return str(database_dir / "config.toml")


def test_partitioned_jdbc_read_includes_negative_and_null_ids(spark, database_config):
    partitioned_df = extract_from_database(
        spark, database_config, "payments", row_id="id"
    )
    assert partitioned_df.rdd.getNumPartitions() == 10
    expected = [(*row, slice_no) for row, slice_no in zip(PAYMENTS, (0, 0, 7, 7))]
    assert (
        collect_sorted_rows(partitioned_df, "id", "amount", "paid", "slice_no")
        == expected
    )


def test_query_is_pushed_down_to_database(spark, database_config):
    query = "SELECT sum(amount) AS total FROM payments WHERE id > -10"
    result_df = extract_from_database(spark, database_config, query)
    assert (result_df.columns, collect_sorted_rows(result_df)) == (
        ["total"],
        [(Decimal("3.5"),)],
    )


def test_copies_database_table_to_warehouse(spark, database_config, warehouse):
    copied_df = copy_source_table(
        spark, "unused", warehouse.path, "payments", database_config
    )
    assert collect_sorted_rows(copied_df) == PAYMENTS


def test_landing_files_round_trip_arbitrary_text(spark, tmp_path):
    pairs = [(first, second) for first in FREE_TEXTS for second in FREE_TEXTS]
    df = create_local_df(spark, pairs, "a string, b string")
    write_landing_files(df, str(tmp_path / "landed"))
    assert collect_sorted_rows(
        read_landing_files(spark, str(tmp_path / "landed"), build_text_schema("ab"))
    ) == collect_sorted_rows(df)


def test_required_fields_allow_whitespace_but_report_empty_values(spark, tmp_path):
    (tmp_path / "1.csv").write_text('007,x," ",,"1,2",\n')
    (tmp_path / "2.csv").write_text('8,x," ","",3,4\n')
    report_df = check_landed_files(spark, f"{tmp_path}/*.csv")
    assert collect_sorted_rows(
        report_df, "column_position", "column_name", "missing_count", "max_length"
    ) == [
        (1, "dataset_serial", 0, 3),
        (2, "dataset_interval", 0, 1),
        (3, "platform_id", 0, 1),
        (4, "geo_country", 2, None),
        (5, "carrier_codes", 0, 3),
        (6, "spend", 1, 1),
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = ["é" * (number % 7) for number in range(1, 601)]
    (tmp_path / "long [1].txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 250}):
        lines_df = read_lines(list_files(spark, str(tmp_path)))
    assert collect_sorted_rows(lines_df, "line_no", "line_text") == list(
        enumerate(lines, start=1)
    )


def test_previously_read_splits_return_line_numbers_without_text(spark, tmp_path):
    lines = [f"{number:09}" for number in range(1, 101)]
    (tmp_path / "grown.txt").write_text("\n".join(lines) + "\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 100}):
        lines_df = read_lines(list_files(spark, str(tmp_path)), known_bytes=900)
    # The split for bytes 800-900 contains the lines starting after byte 800, through the first new line.
    expected_lines = [None] * 81 + lines[81:]
    assert collect_sorted_rows(lines_df, "line_no", "line_text") == list(
        enumerate(expected_lines, start=1)
    )


def test_older_schemas_are_aligned_to_latest_by_column_name(spark, tmp_path):
    old_path = str(tmp_path / "old")
    new_path = str(tmp_path / "new")
    create_local_df(spark, [("dropped", 1)], "gone string, id int").write.parquet(
        old_path
    )
    create_local_df(spark, [(2, "tv")], "id bigint, device string").write.parquet(
        new_path
    )
    df = read_with_latest_schema(spark, [old_path, new_path])
    assert df.dtypes == [("id", "bigint"), ("device", "string")]
    assert collect_sorted_rows(df) == [(1, None), (2, "tv")]
