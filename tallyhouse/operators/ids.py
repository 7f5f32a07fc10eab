"""Surrogate key generation without a global window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyhouse.session import materialize_to_parquet

# Number of low bits that monotonically_increasing_id uses for the row offset within a partition.
OFFSET_BITS = 33


def add_row_numbers(
    df: DataFrame, order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers starting at 1, sorted by ``order``.

    Rows are range-partitioned, numbered within each partition, then offset by the sizes of earlier
    partitions. They are materialized in between because resampling would change the range bounds.
    """
    partitioned_df = materialize_to_parquet(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": spark_partition_id(),
                "_offset": monotonically_increasing_id() % (1 << OFFSET_BITS),
            }
        )
    )
    sizes = dict(partitioned_df.groupBy("_range").count().collect())
    starts = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    start_sql = f"array({', '.join(f'{start}L' for start in starts)})[_range]"
    return partitioned_df.select(
        *df.columns, expr(f"{start_sql} + _offset").alias(output_col)
    )


def add_sequential_ids(
    df: DataFrame, order: Sequence[str], id_col: str, max_id: int
) -> DataFrame:
    """Add consecutive ids starting at ``max_id + 1``."""
    return add_row_numbers(df, order, id_col).withColumn(id_col, col(id_col) + max_id)


def generate_unique_id(bound: int, descending: bool = False) -> Column:
    """Generate cheap, unique, non-consecutive ids above ``bound``, or below it if ``descending``.

    Use it after the last shuffle of a write. Before a shuffle, a retried task could number its
    rows differently and produce duplicate ids.
    """
    offset = monotonically_increasing_id() + 1
    return bound - offset if descending else bound + offset


def get_id_range(df: DataFrame, id_col: str) -> tuple[int, int]:
    """Return the minimum and maximum id, or (0, 0) for an empty table."""
    min_id, max_id = df.agg(F.min(id_col), F.max(id_col)).first()
    return min_id or 0, max_id or 0
