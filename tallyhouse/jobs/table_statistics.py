"""Table statistics, computed only where they are missing or stale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    lit,
    struct,
)

from tallyhouse.functions.time_ids import date_sid_to_month_sid
from tallyhouse.jobs.manifest import partition_value
from tallyhouse.operators.aggregate import sums, totals
from tallyhouse.operators.ids import add_row_numbers
from tallyhouse.operators.lookup import join_lookup_pruned
from tallyhouse.operators.merge import join_null_safe
from tallyhouse.operators.statistics import (
    profile_columns,
    build_column_sketches,
    combine_sketches,
)
from tallyhouse.storage.table import Table, TableSpec, published_version

COLUMN_STATISTICS = TableSpec(
    "column_statistics",
    """column_name string, distinct_count bigint, null_count bigint, max_length int,
       avg_length double, table_name string""",
    ("table_name",),
)


def store_column_profile(
    table_name: str, df: DataFrame, stats_table: Table
) -> DataFrame:
    """Overwrite and return the stored column statistics of one table."""
    stats_table.replace_partitions(
        profile_columns(df).withColumn("table_name", lit(table_name))
    )
    return stats_table.read([(table_name,)]).drop("table_name")


def compute_file_statistics(table: Table, metrics: Sequence[str] = ()) -> DataFrame:
    """Scan each partition for its row count, file count, size in bytes and sums of ``metrics``."""
    file_columns = [
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_size").alias("bytes"),
    ]
    files_df = totals(
        table.read(extra=file_columns), [*table.partition_by, "file", "bytes"], metrics
    )
    return files_df.groupBy(*table.partition_by).agg(
        *sums(files_df, ["row_count", *metrics]),
        count("*").alias("file_count"),
        F.sum("bytes").alias("file_bytes"),
    )


def get_partition_versions(table: Table, metrics: Sequence[str] = ()) -> DataFrame:
    """Return each partition's current version, number of published versions, and totals."""
    keys = list(table.partition_by)
    version_count = count("*").cast("int").alias("published_versions")
    version_counts_df = table.ever_published().groupBy(*keys).agg(version_count)
    df = table.read(extra=[published_version().alias("write_no")])
    totals_df = totals(df, [*keys, "write_no"], metrics)
    return join_null_safe(totals_df, version_counts_df, keys, "inner").select(
        *keys, "write_no", "published_versions", "row_count", *metrics
    )


def fill_missing_statistics(
    table_name: str,
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    manifest_df: DataFrame,
    stats_table: Table,
) -> DataFrame:
    """Compute statistics for partitions that have none in the manifest or ``stats_table``.

    Each gets ``row_count``, the ``distinct_values`` and ``null_values`` of ``column``, and a
    ``work_order`` numbered newest first. ``stats_table`` is partitioned by ``run_no``.
    """
    keys = list(keys)
    has_stats = (col("table_name") == table_name) & expr(
        "is_active = 1 AND row_count >= 0"
    )
    profiled_df = manifest_df.filter(has_stats).select("partition_value").distinct()
    join_condition = partition_value(df, keys) == col("partition_value")
    missing_df = (
        df.select(*keys).distinct().join(profiled_df, join_condition, "left_anti")
    )
    if stats_table.exists:
        missing_df = missing_df.join(stats_table.read(), keys, "left_anti")
    stats_df = (
        join_lookup_pruned(df.select(*keys, column), missing_df, keys, keys[0])
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            count_distinct(column).alias("distinct_values"),
            count_if(col(column).isNull()).alias("null_values"),
        )
    )
    numbered_df = add_row_numbers(stats_df, [desc(key) for key in keys], "work_order")
    run_no = stats_table.version + 1
    stats_table.replace_partitions(numbered_df.withColumn("run_no", lit(run_no)))
    return stats_table.read([(run_no,)]).drop("run_no")


def store_day_sketches(
    df: DataFrame, columns: Sequence[str], sketches: Table, date_sid: int | None = None
) -> None:
    """Overwrite the sketches of days whose row count changed, or only of ``date_sid`` if given.

    ``sketches`` is partitioned by date id.
    """
    (date_key,) = sketches.partition_by
    if date_sid:
        df = df.filter(col(date_key) == date_sid)
    elif sketches.exists:
        changed_df = totals(df, [date_key], []).join(
            sketches.read(), [date_key, "row_count"], "left_anti"
        )
        df = join_lookup_pruned(
            df.select(date_key, *columns),
            changed_df.select(date_key),
            [date_key],
            date_key,
        )
    sketches.replace_partitions(build_column_sketches(df, [date_key], columns))


def estimate_counts_by_grain(sketches: Table) -> DataFrame:
    """Return counts and approximate distinct counts per day, month and table from sketches alone."""
    date_sid = col(sketches.partition_by[0])
    period_sids = {
        "day": date_sid,
        "month": date_sid_to_month_sid(date_sid),
        "table": lit(0),
    }
    grains = array(
        *[
            struct(lit(grain).alias("grain"), sid.alias("period_sid"))
            for grain, sid in period_sids.items()
        ]
    )
    return combine_sketches(
        sketches.read().select("*", inline(grains)), ["grain", "period_sid"]
    )
