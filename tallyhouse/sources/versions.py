"""Schema evolution for datasets published under different versions of a feed's schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.conform import conform


def read_with_latest_schema(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Union Parquet directories, given oldest schema first, using the schema of the last one.

    Columns are matched by name. Those missing from an older version become typed nulls, those
    with a different type are cast, and those no longer in the schema are dropped.
    """
    version_dfs = [spark.read.parquet(path) for path in paths]
    return reduce(
        DataFrame.union, [conform(df, version_dfs[-1].schema) for df in version_dfs]
    )
