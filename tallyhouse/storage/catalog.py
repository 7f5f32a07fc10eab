"""Register stored tables in the catalog for SQL users and engines that share the metastore."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql.types import StringType

from tallyhouse.storage.table import (
    NULL_PARTITION_VALUE,
    Table,
    folder_text,
    decode_partition_sql,
)

SYNCED_VERSION_PROPERTY = "tallyhouse.version"


def publish_to_catalog(table: Table, name: str) -> None:
    """Create or update catalog entry ``name`` to point to the active directories of ``table``.

    Only partitions changed since the last call are updated. Each partition switches atomically,
    but they switch one at a time, so readers may briefly see partitions from different versions.
    The catalog cannot store every string as a partition value, so with string partition columns
    ``name`` is a view that decodes the values of the external table ``<name>_partitions``.
    """
    spark = table.spark
    external_name = _get_external_table_name(table, name)
    for existing_name in filter(spark.catalog.tableExists, {name, external_name}):
        if SYNCED_VERSION_PROPERTY not in _get_table_properties(table, existing_name):
            raise ValueError(
                f"catalog table {existing_name} exists and was not made by this function"
            )
    expected_dtypes = _get_catalog_columns(table)
    if (
        spark.catalog.tableExists(external_name)
        and spark.table(external_name).dtypes != expected_dtypes
    ):
        spark.sql(f"DROP TABLE {external_name}")
    columns_ddl = ", ".join(
        f"`{column}` {data_type}" for column, data_type in expected_dtypes
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(table.partition_by)})"
        if table.partition_by
        else ""
    )
    initial_properties = f"TBLPROPERTIES ('{SYNCED_VERSION_PROPERTY}' = '0')"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_name} ({columns_ddl}) USING parquet {partition_clause} "
        f"LOCATION {_quote_sql_string(table.path + '/catalog')} {initial_properties}"
    )
    if table.partition_by:
        _sync_partitions(table, external_name)
    else:
        for entry in table.entries:
            spark.sql(
                f"ALTER TABLE {external_name} SET LOCATION {_quote_sql_string(entry.folder)}"
            )
    latest_version = max((entry.version for entry in table.entries), default=0)
    spark.sql(
        f"ALTER TABLE {external_name} SET TBLPROPERTIES ('{SYNCED_VERSION_PROPERTY}' = '{latest_version}')"
    )
    spark.catalog.refreshTable(external_name)
    if external_name != name:
        decode_exprs = {
            key: f"{decode_partition_sql(key)} AS " for key in _text_keys(table)
        }
        select_list = ", ".join(
            f"{decode_exprs.get(column, '')}`{column}`" for column, _ in expected_dtypes
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {name} {initial_properties} AS SELECT {select_list} FROM {external_name}"
        )


def analyse_table(table: Table, name: str, columns: Sequence[str] = ()) -> None:
    """Compute query planner statistics for catalog table ``name`` and the given ``columns``."""
    columns_clause = f"FOR COLUMNS {', '.join(columns)}" if columns else ""
    table.spark.sql(
        f"ANALYZE TABLE {_get_external_table_name(table, name)} COMPUTE STATISTICS {columns_clause}"
    )


def _text_keys(table: Table) -> list[str]:
    return [
        key
        for key in table.partition_by
        if isinstance(table.schema[key].dataType, StringType)
    ]


def _get_external_table_name(table: Table, name: str) -> str:
    return f"{name}_partitions" if _text_keys(table) else name


def _get_catalog_columns(table: Table) -> list[tuple[str, str]]:
    """Return (name, type) pairs in catalog order, with partition columns last."""
    data_columns = [
        name for name in table.schema.names if name not in table.partition_by
    ]
    return [
        (n, table.schema[n].dataType.simpleString())
        for n in (*data_columns, *table.partition_by)
    ]


def _get_table_properties(table: Table, name: str) -> dict[str, str]:
    return dict(table.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def _sync_partitions(table: Table, name: str) -> None:
    spark = table.spark
    synced_version = int(_get_table_properties(table, name)[SYNCED_VERSION_PROPERTY])
    catalog_partitions = {
        tuple(unquote(segment.partition("=")[2]) for segment in spec.split("/"))
        for (spec,) in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    active_entries = {
        tuple(map(folder_text, e.partition)): e for e in table.entries if e.files
    }

    def format_partition_spec(values: Sequence[str]) -> str:
        pairs = [
            f"{key} = {'NULL' if value == NULL_PARTITION_VALUE else _quote_sql_string(value)}"
            for key, value in zip(table.partition_by, values)
        ]
        return f"PARTITION ({', '.join(pairs)})"

    add_clauses = [
        f"{format_partition_spec(values)} LOCATION {_quote_sql_string(entry.folder)}"
        for values, entry in active_entries.items()
        if values not in catalog_partitions
    ]
    if add_clauses:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(add_clauses)}")
    for values, entry in active_entries.items():
        if values in catalog_partitions and entry.version > synced_version:
            spark.sql(
                f"ALTER TABLE {name} {format_partition_spec(values)} SET LOCATION {_quote_sql_string(entry.folder)}"
            )
    if dropped_partitions := catalog_partitions.difference(active_entries):
        spark.sql(
            f"ALTER TABLE {name} DROP {', '.join(map(format_partition_spec, dropped_partitions))}"
        )


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
