"""Conform DataFrames to a target schema and detect schema mismatches."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
)

from tallyhouse.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN, parse_as
from tallyhouse.session import as_schema


def conform(
    df: DataFrame,
    target_schema: StructType | str,
    column_mapping: Mapping[str, str] | None = None,
    count_failures_as: str | None = None,
) -> DataFrame:
    """Select, order and cast columns to match ``target_schema`` exactly.

    ``column_mapping`` maps source to target column names; other columns are matched by name,
    case-insensitively. Missing columns and unparseable or out-of-range values become null.
    ``count_failures_as`` names an extra column that counts the failed casts in each row.
    """
    target_to_source = {
        target: source for source, target in (column_mapping or {}).items()
    }
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    columns: list[str | Column] = []
    casts: list[tuple[str, Column]] = []
    for field in as_schema(target_schema):
        source = target_to_source.get(field.name, field.name).lower()
        if source not in source_types:
            columns.append(lit(None).cast(field.dataType).alias(field.name))
        elif source_types[source] == field.dataType:
            columns.append(
                source if source == field.name else col(source).alias(field.name)
            )
        else:
            value = _convert(col(source), source_types[source], field.dataType)
            columns.append(value.alias(field.name))
            casts.append((source, value))
    if count_failures_as:
        failures = [
            (isnotnull(source) & value.isNull()).cast("int") for source, value in casts
        ]
        columns.append(sum(failures, lit(0)).alias(count_failures_as))
    return df.select(*columns)


def find_missing_columns(
    df: DataFrame, target_schema: StructType, optional: Iterable[str] = ()
) -> list[str]:
    """Return the columns that ``conform`` would fill with nulls, excluding ``optional`` ones."""
    present_or_optional = {name.lower() for name in [*df.columns, *optional]}
    return [
        name for name in target_schema.names if name.lower() not in present_or_optional
    ]


def _convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if isinstance(source_type, StringType) and isinstance(target_type, DecimalType):
        return parse_as(value, DECIMAL_PATTERN, target_type)
    if isinstance(source_type, StringType) and isinstance(target_type, IntegralType):
        return parse_as(value, INTEGER_PATTERN, target_type)
    return value.try_cast(target_type)


def normalise(df: DataFrame) -> DataFrame:
    """Apply warehouse conventions: lower-case column names and cast dates to midnight timestamps."""
    renamed_df = df.toDF(*[name.lower() for name in df.columns])
    date_cols = [
        field.name
        for field in renamed_df.schema
        if isinstance(field.dataType, DateType)
    ]
    return renamed_df.withColumns(
        {name: col(name).cast("timestamp_ntz") for name in date_cols}
    )


def get_column_types(schema: StructType) -> list[tuple[str, str]]:
    """Return (lower-case name, type) pairs for schema comparison, ignoring nullability."""
    return [(field.name.lower(), field.dataType.simpleString()) for field in schema]


class SchemaProblem(NamedTuple):
    """The first failed schema check and the target column it applies to."""

    problem: str
    column_name: str | None = None


def find_schema_problem(
    candidate_schema: StructType, target_schema: StructType, partition_by: Sequence[str]
) -> SchemaProblem | None:
    """Return the first mismatch, checking data columns by position, then partition columns by name."""
    actual = get_column_types(candidate_schema)
    expected = get_column_types(target_schema)
    actual_data_cols = [pair for pair in actual if pair[0] not in partition_by]
    expected_data_cols = [pair for pair in expected if pair[0] not in partition_by]
    if len(actual_data_cols) != len(expected_data_cols):
        return SchemaProblem("column_count")
    for (name, dtype), (expected_name, expected_dtype) in zip(
        actual_data_cols, expected_data_cols
    ):
        if name != expected_name:
            return SchemaProblem("name", expected_name)
        if dtype != expected_dtype:
            return SchemaProblem("type", expected_name)
    actual_types = dict(actual)
    expected_types = dict(expected)
    for name in partition_by:
        if name not in actual_types:
            return SchemaProblem("partition_missing", name)
        if actual_types[name] != expected_types[name]:
            return SchemaProblem("partition_type", name)
    return None
