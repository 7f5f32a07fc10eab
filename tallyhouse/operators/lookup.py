"""Lookup joins for large DataFrames whose join keys may be skewed.

A lookup that is known to be small is broadcast to avoid a shuffle. For larger lookups, the hot keys
are salted. Adaptive query execution (AQE) alone is not enough: it cannot split a skewed join whose
lookup side has just been aggregated by the join key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, IntegralType, StringType

from tallyhouse.session import materialize_with_metrics, estimate_plan_bytes

BROADCAST_SETTING = "spark.tallyhouse.broadcastBytes"
BROADCAST_BYTES = 64 << 20
# The planner estimates from file sizes; the data is roughly this many times larger in memory.
DECOMPRESSION_FACTOR = 8
FIELD_BYTES = 8

# Sampling only determines which keys to salt; it does not affect the join result.
SAMPLE_FRACTION = 0.01
# Salt keys with at least this fraction of one task's rows, giving at most four hot keys per task.
SALTING_THRESHOLD = 0.25
# Salts are hash-partitioned, so with only one per task, collisions would leave the load uneven.
SALTS_PER_TASK = 8


@dataclass(frozen=True)
class MeasuredLookup:
    """A lookup table, whether it can be broadcast, and any metrics collected from it."""

    rows: DataFrame
    is_small: bool
    figures: dict[str, Any] = field(default_factory=dict)

    @property
    def for_join(self) -> DataFrame:
        return broadcast(self.rows) if self.is_small else self.rows


def measure_lookup(lookup: DataFrame, **aggregates: Column) -> MeasuredLookup:
    """Materialize a lookup, computing its size and the given ``aggregates``.

    Nested columns are not measured, so a lookup that has one is never marked as small.
    """
    dtypes = {column.name: column.dataType for column in lookup.schema}
    is_flat = all(isinstance(dtype, AtomicType) for dtype in dtypes.values())
    length_exprs = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in dtypes.items()
        if isinstance(dtype, StringType | BinaryType)
    ]
    row_bytes = " + ".join([f"{FIELD_BYTES * (len(dtypes) + 1)}L", *length_exprs])
    df, metrics = materialize_with_metrics(
        lookup, _bytes=expr(f"sum({row_bytes})"), **aggregates
    )
    is_within_limit = (metrics.pop("_bytes") or 0) <= get_broadcast_limit(lookup)
    return MeasuredLookup(df, is_flat and is_within_limit, metrics)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | MeasuredLookup,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup`` (inner, left, semi or anti), preserving the column order of ``df``.

    Select only the required columns first, because salting reads every integer column.
    """
    if isinstance(lookup, DataFrame):
        is_small = estimate_plan_bytes(
            lookup
        ) * DECOMPRESSION_FACTOR <= get_broadcast_limit(lookup)
        lookup = MeasuredLookup(lookup, True) if is_small else measure_lookup(lookup)
    if lookup.is_small:
        joined_df = df.join(lookup.for_join, list(keys), how)
    else:
        joined_df = join_salted(df, lookup.rows, keys, how)
    return joined_df.select(*dict.fromkeys([*df.columns, *joined_df.columns]))


def join_lookup_pruned(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], prune_on: str
) -> DataFrame:
    """Run an inner ``join_lookup`` with partition and row group pruning on the scan of ``df``.

    ``prune_on`` is a low-cardinality key, such as a date id, whose lookup values become a filter.
    """
    measured = measure_lookup(lookup, values=collect_set(prune_on))
    return join_lookup(
        df.filter(col(prune_on).isin(measured.figures["values"])), measured, keys
    )


def filter_pruned(df: DataFrame, condition: Column, prune_on: str) -> DataFrame:
    """Filter on a predicate that cannot be pushed down to Parquet, such as one on a timestamp_ntz.

    A narrow first scan collects the ``prune_on`` values of the matching rows, so the other columns
    are read only for those values. ``prune_on`` must have low cardinality and no nulls.
    """
    (values,) = df.filter(condition).agg(collect_set(prune_on)).first()
    return df.filter(col(prune_on).isin(values) & condition)


def join_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join to a lookup that is too large to broadcast, salting hot keys to reduce skew.

    Each hot key's rows are distributed across all tasks, and its lookup rows are replicated per
    salt. The salt hashes a row's integer columns and input partition id, so it is stable across
    task retries, and exact duplicates stay as widely distributed as they were in the input.
    """
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(
        *[col(name).try_cast(df.schema[name].dataType) for name in keys]
    )
    counts = (
        df.select(key_hash.alias("key"))
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    counts, metrics = materialize_with_metrics(counts, rows=F.sum("count"))
    min_count = SALTING_THRESHOLD * (metrics["rows"] or 0) / num_tasks
    hot_keys = [row.key for row in counts.filter(col("count") >= min_count).collect()]
    num_salts = when(key_hash.isin(hot_keys), num_tasks * SALTS_PER_TASK).otherwise(1)

    int_cols = [
        column.name for column in df.schema if isinstance(column.dataType, IntegralType)
    ]
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *int_cols), num_salts)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def get_broadcast_limit(lookup: DataFrame) -> int:
    """Return the broadcast threshold, in bytes, for the session of ``lookup``."""
    return int(lookup.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES)))
