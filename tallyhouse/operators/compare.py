"""Helpers for reconciling two copies of a table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from tallyhouse.operators.aggregate import totals

METRIC_VALUE_TYPE = "decimal(28,6)"
KEY_SUFFIXES = ("_nk", "_id", "_sid")
MAX_KEY_COLUMNS = 3


def unpivot_metrics(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    value_type: str = METRIC_VALUE_TYPE,
) -> DataFrame:
    """Unpivot to one row per key and ``metric`` with its ``metric_value``, preserving nulls."""
    value_cols = [col(name).cast(value_type).alias(name) for name in metrics]
    return df.unpivot(list(keys), value_cols, "metric", "metric_value")


def unpivot_totals(
    df: DataFrame, key: Column, key_name: str, metrics: Sequence[str]
) -> DataFrame:
    """Group by ``key``, aliased as ``key_name``, and unpivot the metric sums and 'rowcount'."""
    totals_df = totals(df, [key.alias(key_name)], metrics).withColumnRenamed(
        "row_count", "rowcount"
    )
    return unpivot_metrics(totals_df, [key_name], [*metrics, "rowcount"])


def infer_key_columns(
    columns: Iterable[str],
    excluding: Sequence[str] = (),
    max_keys: int = MAX_KEY_COLUMNS,
) -> list[str]:
    """Return up to ``max_keys`` columns with a key suffix, falling back to the first column.

    Names that contain any substring in ``excluding`` are skipped when matching suffixes.
    """
    columns = list(columns)
    keys = [
        name
        for name in columns
        if name.endswith(KEY_SUFFIXES)
        and not any(substring in name for substring in excluding)
    ]
    return keys[:max_keys] or columns[:1]


def count_differences(sources: dict[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Compare two named sources and return the (keys, ``rowcount``) tuples only in ``source_name``.

    Both sources are counted in a single aggregation, so no null-safe join is needed.
    """
    (left_name, left_df), (right_name, right_df) = sources.items()
    combined_df = left_df.select(*keys, lit(True).alias("_first")).union(
        right_df.select(*keys, lit(False))
    )
    counts = combined_df.groupBy(*keys).agg(
        count_if("_first").alias(left_name), count_if(~col("_first")).alias(right_name)
    )
    return (
        counts.filter(col(left_name) != col(right_name))
        .unpivot(list(keys), [left_name, right_name], "source_name", "rowcount")
        .filter("rowcount > 0")
    )
