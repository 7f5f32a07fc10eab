"""Aggregation over fixed-width time buckets, including empty ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
)

from tallyhouse.functions.time_ids import timestamp_literal
from tallyhouse.operators.aggregate import totals


@dataclass(frozen=True)
class TimeSpine:
    """Buckets of width ``step`` covering ``[begin, end)``; the last is truncated at ``end``."""

    begin: datetime
    end: datetime
    step: timedelta

    def __post_init__(self) -> None:
        if self.step <= timedelta(0):
            raise ValueError("the step must be positive")

    def __len__(self) -> int:
        return max(0, -((self.begin - self.end) // self.step))


def aggregate_per_step(
    members: DataFrame,
    facts: DataFrame,
    time_col: str,
    metrics: Sequence[str],
    spine: TimeSpine,
) -> DataFrame:
    """Aggregate facts to one row per dimension member and time bucket, filling gaps with zeros.

    All columns of ``members`` are join keys. Each fact's bucket is computed arithmetically, which
    avoids a range join.
    """
    begin = timestamp_literal(spine.begin)
    end = timestamp_literal(spine.end)
    step = lit(spine.step)
    bucket_index = call_function("div", col(time_col) - begin, step).alias("_step")
    facts_in_range = facts.filter((col(time_col) >= begin) & (col(time_col) < end))
    totals_df = totals(facts_in_range, [*members.columns, bucket_index], metrics)

    grid_df = members.withColumn("_step", explode(sequence(lit(0), lit(len(spine)))))
    bucket_start = begin + step * col("_step")
    return (
        grid_df.filter(col("_step") < len(spine))
        .join(totals_df, [*members.columns, "_step"], "left")
        .select(
            *members.columns,
            bucket_start.alias("bucket_start"),
            least(bucket_start + step, end).alias("bucket_end"),
            *[coalesce(name, lit(0)).alias(name) for name in ("row_count", *metrics)],
        )
    )
