"""Detect and reload the hours in which a fact table has drifted from its master."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, isnull, lit, struct, when

from tallyhouse.functions.time_ids import datehour_sid, is_in_timestamps
from tallyhouse.jobs.comparison import TOLERANCE, record
from tallyhouse.operators.aggregate import combine_subtotals, get_metric_columns, totals
from tallyhouse.operators.compare import METRIC_VALUE_TYPE, unpivot_metrics
from tallyhouse.operators.conform import conform
from tallyhouse.session import materialize, materialize_with_metrics
from tallyhouse.storage.table import DROPPED_THROUGH, UNPARTITIONED, Table

HOUR_KEY = "utc_timestamp"


def repair_drift(master_df: DataFrame, target: Table, comparisons: Table) -> DataFrame:
    """Reload the hours of ``target`` whose row count or any metric total differs from the master's.

    Nulls and missing hours are treated as 0, and dates past the target's retention are skipped.
    Totals are recorded for both sources. Returns each master hour's ``action`` ('load', 'reload' or
    'keep'), ``differing_metrics``, ``old_rows`` and totals after the repair.
    """
    master_df, partition_col = conform(master_df, target.schema), col(
        target.partition_by[0]
    )
    if DROPPED_THROUGH in target.marks:
        master_df = master_df.filter(partition_col > target.marks[DROPPED_THROUGH])
    metrics = get_metric_columns(target.schema.names)
    total_cols = ["row_count", *metrics]
    subtotals = {
        source: materialize(totals(df, [*target.partition_by, HOUR_KEY], metrics))
        for source, df in {
            "master": master_df,
            "warehouse": target.read(UNPARTITIONED),
        }.items()
    }
    _record_totals(subtotals, metrics, target.name, comparisons)

    def get_hourly_totals(source: str) -> DataFrame:
        totals_df = combine_subtotals(subtotals[source], [HOUR_KEY], metrics)
        return totals_df.select(HOUR_KEY, struct(*total_cols).alias(source))

    def get_total(source: str, name: str) -> Column:
        return coalesce(col(source)[name], lit(0))

    diffs = [
        get_total("master", n).cast(METRIC_VALUE_TYPE) - get_total("warehouse", n)
        for n in total_cols
    ]
    mismatch_count = sum((F.abs(diff) > lit(TOLERANCE)).cast("int") for diff in diffs)
    has_drifted = col("differing_metrics") > 0
    joined_df = get_hourly_totals("master").join(
        get_hourly_totals("warehouse"), HOUR_KEY, "full"
    )
    joined_df, stats = materialize_with_metrics(
        joined_df.withColumn("differing_metrics", mismatch_count),
        hours=collect_list(when(has_drifted, col(HOUR_KEY))),
    )
    if stats["hours"]:
        needs_reload = is_in_timestamps(HOUR_KEY, stats["hours"])
        partitions = target.partitions_of(
            reduce(DataFrame.union, subtotals.values()).filter(needs_reload)
        )
        reload_df = master_df.filter(
            partition_col.isin({key[0] for key in partitions}) & needs_reload
        )
        target.replace_partitions(
            target.read(partitions).filter(~needs_reload).union(reload_df), partitions
        )

    action = (
        when(isnull("warehouse"), "load").when(has_drifted, "reload").otherwise("keep")
    )
    repaired_totals = [
        when(has_drifted, get_total("master", name))
        .otherwise(get_total("warehouse", name))
        .alias(name)
        for name in total_cols
    ]
    old_row_count = get_total("warehouse", "row_count").alias("old_rows")
    return joined_df.filter("master IS NOT NULL").select(
        HOUR_KEY,
        action.alias("action"),
        "differing_metrics",
        old_row_count,
        *repaired_totals,
    )


def _record_totals(
    subtotals: dict[str, DataFrame],
    metrics: list[str],
    table_name: str,
    comparisons: Table,
) -> None:
    hour = datehour_sid(col(HOUR_KEY)).alias("partition_value")
    source_dfs = [
        df.withColumn("source_name", lit(source)) for source, df in subtotals.items()
    ]
    totals_df = combine_subtotals(
        reduce(DataFrame.union, source_dfs), ["source_name", hour], metrics
    )
    unpivoted_df = unpivot_metrics(
        totals_df.withColumnRenamed("row_count", "rowcount"),
        ["source_name", "partition_value"],
        [*metrics, "rowcount"],
    )
    labels = {"table_name": lit(table_name), "partition_key": lit("utc_datehour_sid")}
    record(comparisons, unpivoted_df.withColumns(labels))
