"""Column statistics: exact table profiles, and sketches that can be merged across partitions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import IntegralType

from tallyhouse.session import create_local_df

# 2^14 registers: at most 8 KiB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's exact distinct and null counts and its maximum and mean string length.

    Rows are first aggregated by (column, value), which collapses frequent values before the
    shuffle and computes the length of each distinct value only once.
    """
    cols_by_type: dict[str, list[str]] = {}
    for field in df.schema:
        cast_type = "bigint" if isinstance(field.dataType, IntegralType) else "string"
        cols_by_type.setdefault(cast_type, []).append(field.name)
    profiles = [
        _profile(df, columns, cast_type) for cast_type, columns in cols_by_type.items()
    ]
    return reduce(DataFrame.union, profiles)


def _profile(df: DataFrame, columns: Sequence[str], cast_type: str) -> DataFrame:
    values = array(*[col(name).cast(cast_type) for name in columns])
    stats_df = (
        df.select(posexplode(values).alias("position", "value"))
        .groupBy("position", "value")
        .agg(count("*").alias("times"))
        .withColumn("length", length(col("value").cast("string")))
        .groupBy("position")
        .agg(
            count("value").alias("distinct_count"),
            expr("sum(times) FILTER (WHERE value IS NULL)").alias("null_count"),
            F.max("length").alias("max_length"),
            expr(
                "sum(length * times) / sum(times) FILTER (WHERE value IS NOT NULL)"
            ).alias("avg_length"),
        )
    )
    names_df = create_local_df(
        df.sparkSession, enumerate(columns), "position int, column_name string"
    )
    profile_df = names_df.join(stats_df, "position", "left").drop("position")
    return profile_df.fillna(0, ["distinct_count", "null_count"])


def build_column_sketches(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute row and null counts and a HyperLogLog ``sketch`` per column, grouped by ``keys``."""

    def build_summary(name: str) -> Column:
        is_integral = isinstance(df.schema[name].dataType, IntegralType)
        value = col(name).cast("bigint" if is_integral else "string")
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            hll_sketch_agg(value, SKETCH_BITS).alias("sketch"),
        )

    summaries = df.groupBy(*keys).agg(
        array(*map(build_summary, columns)).alias("summaries")
    )
    return summaries.select(*keys, inline("summaries"))


def combine_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by column and ``keys``, returning exact counts and a ``distinct_estimate``."""
    return sketches.groupBy("column_name", *keys).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
    )
