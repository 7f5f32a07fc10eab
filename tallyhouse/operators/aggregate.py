"""Sums and latest rows per key. All use map-side partial aggregation, so hot keys stay cheap."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, max_by, struct
from pyspark.sql.types import DecimalType, StructType

METRIC_PREFIX = "tot_"
SUM_PRECISION = 28


def get_metric_columns(columns: Iterable[str]) -> list[str]:
    """Return the additive metric columns, identified by their name prefix."""
    return [name for name in columns if name.startswith(METRIC_PREFIX)]


def sums(df: DataFrame, metrics: Iterable[str]) -> list[Column]:
    """Build exact sums aliased to their column names. Re-aggregating does not widen the type."""
    schema = df.schema

    def build_sum_sql(name: str) -> str:
        dtype = schema[name].dataType
        if not isinstance(dtype, DecimalType):
            return f"sum(`{name}`)"
        return f"CAST(sum(`{name}`) AS decimal({max(dtype.precision, SUM_PRECISION)}, {dtype.scale}))"

    return [expr(f"{build_sum_sql(name)} AS `{name}`") for name in metrics]


def totals(
    df: DataFrame, keys: Sequence[str | Column], metrics: Iterable[str]
) -> DataFrame:
    """Compute ``row_count`` and the sum of each metric per key."""
    return df.groupBy(*keys).agg(count("*").alias("row_count"), *sums(df, metrics))


def combine_subtotals(
    subtotals: DataFrame, keys: Sequence[str | Column], metrics: Iterable[str]
) -> DataFrame:
    """Re-aggregate the output of ``totals`` to a coarser grain or to merge duplicate keys."""
    return subtotals.groupBy(*keys).agg(*sums(subtotals, ["row_count", *metrics]))


def roll_up(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Aggregate ``df`` to ``target_schema``, summing its metrics grouped by its other columns."""
    metrics = get_metric_columns(target_schema.names)
    keys = [name for name in target_schema.names if name not in metrics]
    totals_df = df.groupBy(*keys).agg(*sums(df, metrics))
    return totals_df.selectExpr(
        *[
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in target_schema
        ]
    )


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row for each key according to ``order``. Null keys are grouped together."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order)).alias("_latest")
    return (
        df.groupBy(*keys).agg(latest_row).select(*keys, "_latest.*").select(*df.columns)
    )
