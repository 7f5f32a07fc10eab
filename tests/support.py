"""Test helpers for building small DataFrames and comparing results with expected rows or DuckDB."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.java_gateway import JavaObject
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.functions.time_ids import HOUR, date_to_sid
from tallyhouse.session import as_schema, create_local_df
from tallyhouse.sources.inputs import INPUT_SCHEMAS
from tallyhouse.storage.table import Table


class SimulatedCrash(Exception):
    """Raised to simulate a crash."""


def at(text: str) -> datetime:
    """Parse a string such as '10-31 07' or '10-31 07:30' as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def make_input_df(
    spark: SparkSession, table: str, records: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with an input table's schema, filling omitted columns with nulls."""
    schema = as_schema(INPUT_SCHEMAS[table])
    records = list(records)
    assert all(set(record) <= set(schema.names) for record in records)
    return create_local_df(
        spark, [[r.get(name) for name in schema.names] for r in records], schema
    )


def fact(
    row_sid: int, hour: str, zone: str = "UTC", loaded: str | None = None, **overrides
) -> dict:
    """Build an ``hourly_fact`` record."""
    return {
        "row_sid": row_sid,
        "utc_timestamp": at(hour),
        "utc_date_sid": date_to_sid(at(hour)),
        "utc_hour_sid": at(hour).hour,
        "platform_timezone": zone,
        "loaded_at": at(loaded or hour),
        **overrides,
    }


def make_revenue_patch(
    patch_id: int, row_sid: int, adjusted_at: str, spend: int | None
) -> dict:
    """Build a ``revenue_patches`` record."""
    ids = {"patch_id": patch_id, "row_sid": row_sid}
    return {**ids, "adjusted_at": at(adjusted_at), "tot_spend": spend}


def make_feed_dataset(
    serial: int, start: str, feed: str = "traffic_hourly", **overrides
) -> dict:
    """Build a ``feed_datasets`` record, defaulting to a READY one-hour dataset with one file."""
    return {
        "dataset_serial": serial,
        "feed_name": feed,
        "revision": 1,
        "dataset_status": "READY",
        "readable_interval": f"{at(start):%Y-%m-%d_%H}",
        "start_timestamp": at(start),
        "end_timestamp": at(start) + HOUR,
        "date_created": at(start) + HOUR,
        "record_count": 1,
        "data_size": 1,
        "data_files": [{"file_index": 0, "locator": "file"}],
        **overrides,
    }


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Append records to the given input tables in ``folder``, as one new Parquet file per table."""
    for name, records in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            list(records), to_arrow_schema(as_schema(INPUT_SCHEMAS[name]))
        )
        pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def get_query_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Collect ``df`` and count the rows written by shuffles that include ``column``."""

    def count_in_subtree(node: JavaObject) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        shuffles_column = node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return rows_written + sum(
            count_in_subtree(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return _sort_rows(map(tuple, selected_df.collect()))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def folders_of(table: Table) -> dict[tuple, str]:
    """Map each partition to its folder, which changes only when the partition is rewritten."""
    table.refresh()
    return {entry.partition: entry.folder for entry in table.entries}


def rewritten_since(before: Mapping[tuple, str], table: Table) -> list[tuple]:
    return sorted(
        partition
        for partition, folder in folders_of(table).items()
        if before.get(partition) != folder
    )


@contextmanager
def stopping_at_commit(table_name: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits to the named table, then inject and expect a crash on the next."""
    original_commit = Table._commit
    allowed_commits = iter(range(after))
    message = f"stopped before committing {table_name}"

    def commit_or_crash(table: Table, *args: object) -> None:
        if table.name == table_name and next(allowed_commits, None) is None:
            raise SimulatedCrash(message)
        original_commit(table, *args)

    with patch.object(Table, "_commit", commit_or_crash):
        with pytest.raises((SimulatedCrash, StreamingQueryException), match=message):
            yield


@contextmanager
def opened_partitions(table_name: str) -> Iterator[set[tuple]]:
    """Record which partitions of the named table are scanned inside the ``with`` block."""
    original_scan = Table._scan
    scanned_partitions = set()

    def record_scan(
        table: Table, root: str, folders: list[str], extra: list
    ) -> DataFrame:
        if table.name == table_name:
            scanned_partitions.update(
                entry.partition for entry in table.retained() if entry.folder in folders
            )
        return original_scan(table, root, folders, extra)

    with patch.object(Table, "_scan", record_scan):
        yield scanned_partitions


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the inputs in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match DuckDB, including duplicates; only doubles get a tolerance."""
    columns, expected = run_sql(sql, data_dir)
    assert sorted(result.columns) == sorted(columns)
    dtypes = dict(result.dtypes)
    exact_indices = [n for n, name in enumerate(columns) if dtypes[name] != "double"]
    double_indices = [n for n, name in enumerate(columns) if dtypes[name] == "double"]

    def normalize_rows(rows: Iterable[tuple]) -> list[tuple]:
        return _sort_rows(
            tuple(row[n] for n in (*exact_indices, *double_indices)) for row in rows
        )

    actual, expected = normalize_rows(
        result.select(*columns).collect()
    ), normalize_rows(expected)
    actual_keys = Counter(row[: len(exact_indices)] for row in actual)
    expected_keys = Counter(row[: len(exact_indices)] for row in expected)
    unexpected = actual_keys - expected_keys
    missing = expected_keys - actual_keys
    assert (
        not unexpected and not missing
    ), f"surplus {list(unexpected)[:3]}, missing {list(missing)[:3]}"
    for row, expected_row in zip(actual, expected):
        for value, expected_value in zip(
            row[len(exact_indices) :], expected_row[len(exact_indices) :]
        ):
            assert value == expected_value or math.isclose(
                value, expected_value, rel_tol=1e-9, abs_tol=1e-9
            ), row
