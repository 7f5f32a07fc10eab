"""Data reconciliation checks across stores, across aggregation grains and over time."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    max_by,
    when,
)
from pyspark.sql.types import IntegralType

from tallyhouse.functions.parsing import parse_iso_timestamp
from tallyhouse.functions.time_ids import date_sid
from tallyhouse.jobs.periods import Period
from tallyhouse.operators.aggregate import get_metric_columns, sums, totals
from tallyhouse.operators.compare import (
    METRIC_VALUE_TYPE,
    count_differences,
    infer_key_columns,
    unpivot_metrics,
    unpivot_totals,
)
from tallyhouse.operators.conform import conform
from tallyhouse.operators.lookup import join_lookup_pruned
from tallyhouse.session import materialize, materialize_with_metrics
from tallyhouse.storage.table import Table, TableSpec
from tallyhouse.storage.warehouse import Warehouse

COMPARISONS = TableSpec(
    "comparisons",
    f"""table_name string, partition_key string, partition_value bigint, metric string,
        metric_value {METRIC_VALUE_TYPE}, source_name string, run_no int""",
    ("run_no",),
)
TEXT_DIFFERENCES = replace(
    COMPARISONS,
    name="text_differences",
    schema=COMPARISONS.schema.replace("bigint", "string").replace(
        METRIC_VALUE_TYPE, "string"
    ),
)
COMPARISON_KEYS = ("table_name", "partition_key", "partition_value", "metric")
# Time id column suffixes, from finest to coarsest grain.
TIME_ID_SUFFIXES = ("datehour_sid", "date_sid", "month_sid")
TOLERANCE = Decimal("0.0001")
# A source with this many difference rows is broadly out of sync, so they are not worth recording.
DIFFERENCE_LIMIT = 1000


def snapshot_facts(
    source_name: str,
    facts: Mapping[str, DataFrame],
    warehouse: Warehouse,
    only: str | None = None,
) -> Table:
    """Record totals for a source's fact tables, or ``only`` one, grouped by the finest time id.

    Previously recorded hours, days or months are neither read nor updated.
    """
    comparisons = warehouse.table(COMPARISONS)
    selected = {only: facts[only]} if only else facts
    snapshots = [
        _compute_new_totals(df, comparisons, name, source_name)
        for name, df in selected.items()
    ]
    record(comparisons, reduce(DataFrame.union, snapshots))
    warehouse.load_state.record_run(f"fact_snapshot_{source_name}")
    return comparisons


def _get_finest_time_id(facts_df: DataFrame) -> tuple[str, Column, list[str]]:
    """Return the name, expression and source columns of a fact table's finest-grained time id."""
    time_cols = ["utc_date_sid", "utc_hour_sid"]
    if set(time_cols) <= set(facts_df.columns):
        return "utc_datehour_sid", expr("utc_date_sid * 100L + utc_hour_sid"), time_cols
    names = [
        c for suffix in TIME_ID_SUFFIXES for c in facts_df.columns if c.endswith(suffix)
    ]
    if not names:
        raise ValueError(
            f"none of these columns is a time id: {', '.join(facts_df.columns)}"
        )
    return names[0], col(names[0]).cast("bigint"), names[:1]


def _compute_new_totals(
    df: DataFrame, comparisons: Table, table: str, source: str
) -> DataFrame:
    name, time_id, time_cols = _get_finest_time_id(df)
    labels = {"table_name": table, "partition_key": name, "source_name": source}
    metrics = get_metric_columns(df.columns)
    if comparisons.exists:
        recorded_df = comparisons.read().filter("metric = 'rowcount'")
        for column, value in labels.items():
            recorded_df = recorded_df.filter(col(column) == value)
        is_recorded = time_id == col("partition_value")
        unrecorded_df = (
            df.select(*time_cols).distinct().join(recorded_df, is_recorded, "left_anti")
        )
        df = join_lookup_pruned(
            df.select(*time_cols, *metrics), unrecorded_df, time_cols, time_cols[0]
        )
    totals_df = unpivot_totals(df, time_id, "partition_value", metrics)
    return totals_df.withColumns(
        {column: lit(value) for column, value in labels.items()}
    )


def record_local_hour_totals(
    table: str,
    source: str,
    facts_df: DataFrame,
    hour_id_fns: Mapping[str, Callable[[DataFrame], DataFrame]],
    comparisons: Table,
) -> None:
    """Record a fact table's totals per local hour.

    ``hour_id_fns`` maps each hour id column to the function that adds it. If a local day's recorded
    row count still matches the facts, its totals are kept and only unrecorded hours are added.
    Otherwise the whole day is recomputed. Metrics are read only for the hours being recorded.
    """
    metrics = get_metric_columns(facts_df.columns)
    hour_keys = ["partition_key", "partition_value"]
    day_keys = ["partition_key", "day"]
    day_column = {"day": expr("partition_value div 100")}
    local_dfs = {
        name: add_hour_id(facts_df).withColumn(
            "partition_value", col(name).cast("bigint")
        )
        for name, add_hour_id in hour_id_fns.items()
    }

    def apply_and_union(transform: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
        dfs = [
            transform(n, df).withColumn("partition_key", lit(n))
            for n, df in local_dfs.items()
        ]
        return reduce(DataFrame.union, dfs)

    group_keys = ["utc_date_sid", "partition_value"]
    counts_df = materialize(
        apply_and_union(lambda _, df: df.groupBy(*group_keys).count()).withColumns(
            day_column
        )
    )
    in_scope = (col("table_name") == table) & (col("source_name") == source)
    recorded_df = (
        comparisons.read()
        .filter(
            in_scope
            & col("partition_key").isin(*hour_id_fns)
            & (col("metric") == "rowcount")
        )
        .withColumns(day_column)
    )
    deltas_df = counts_df.select(*day_keys, "count").union(
        recorded_df.select(*day_keys, -col("metric_value"))
    )
    stale_days_df = (
        deltas_df.groupBy(*day_keys).agg(F.sum("count").alias("gap")).filter("gap != 0")
    )
    deletes_df = materialize(
        recorded_df.join(stale_days_df, day_keys, "left_semi").select(
            *hour_keys, "run_no"
        )
    )
    pending_df = counts_df.join(
        recorded_df.join(deletes_df, hour_keys, "left_anti"), hour_keys, "left_anti"
    )

    def compute_pending_totals(name: str, df: DataFrame) -> DataFrame:
        hours_df = pending_df.filter(col("partition_key") == name).select(*group_keys)
        pruned_df = join_lookup_pruned(
            df.select(*group_keys, *metrics), hours_df, group_keys, group_keys[0]
        )
        return unpivot_totals(
            pruned_df, col("partition_value"), "partition_value", metrics
        )

    labels = {"table_name": lit(table), "source_name": lit(source)}
    inserts_df = apply_and_union(compute_pending_totals)
    record(comparisons, inserts_df.withColumns(labels), deletes_df.withColumns(labels))


def reconcile(recorded_df: DataFrame, first: str, second: str) -> DataFrame:
    """Compare two sources' recorded totals as ``<first>_value`` and ``<second>_value``.

    ``outcome`` is 'missing_in_<second>', 'match' (within the tolerance) or 'mismatch'. If a total
    was recorded more than once, the latest run is used.
    """
    source = col("source_name")

    def get_latest(name: str) -> Column:
        return max_by("metric_value", when(source == name, col("run_no")))

    difference = (get_latest(second) - get_latest(first)).cast(METRIC_VALUE_TYPE)
    is_match = get_latest(first).eqNullSafe(get_latest(second)) | (
        F.abs(difference) <= lit(TOLERANCE)
    )
    outcome = when(~bool_or(source == second), f"missing_in_{second}").when(
        is_match, "match"
    )
    return (
        recorded_df.filter(source.isin(first, second))
        .groupBy(*COMPARISON_KEYS)
        .agg(
            get_latest(first).alias(f"{first}_value"),
            get_latest(second).alias(f"{second}_value"),
            difference.alias("difference"),
            outcome.otherwise("mismatch").alias("outcome"),
        )
    )


def record(
    comparisons: Table, df: DataFrame, deletes_df: DataFrame | None = None
) -> int:
    """Append ``df`` as the next run and return its run number.

    The same commit deletes existing rows that match ``deletes_df`` on all of its columns, which
    must include ``run_no``.
    """
    run_no = comparisons.version + 1
    df = conform(df.withColumn("run_no", lit(run_no)), comparisons.schema)
    affected_partitions = []
    if deletes_df is not None:
        affected_partitions = comparisons.partitions_of(deletes_df)
        retained_df = comparisons.read(affected_partitions).join(
            deletes_df, deletes_df.columns, "left_anti"
        )
        df = df.unionByName(retained_df)
    comparisons.replace_partitions(df, affected_partitions)
    return run_no


def compare_dimension(
    table_name: str,
    sources: Mapping[str, DataFrame],
    comparisons: Table,
    partition_key: str | None = None,
    exclude_cols: Sequence[str] = (),
    keys: Sequence[str] = (),
    difference_limit: int = DIFFERENCE_LIMIT,
) -> DataFrame:
    """Return the per-key row count differences between two copies of a dimension, in long format.

    ``keys`` defaults to the result of ``infer_key_columns``. Rows are labelled by ``partition_key``
    (by default the first key), with -1 for null. All differences are returned, and ``recorded``
    flags those that were also stored. If any key is not an integer type, all values are cast to
    strings and stored in a companion table.
    """
    schema = next(iter(sources.values())).schema
    keys = keys or infer_key_columns(schema.names, exclude_cols)
    partition_key = partition_key or keys[0]
    other_keys = [key for key in keys if key != partition_key]
    dtype = "bigint"
    if not all(
        isinstance(schema[key].dataType, IntegralType)
        for key in [partition_key, *other_keys]
    ):
        dtype = "string"
        comparisons = comparisons.companion(TEXT_DIFFERENCES)
    labelled_df = count_differences(
        dict(sources), [partition_key, *other_keys]
    ).withColumns(
        {
            "partition_key": lit(partition_key),
            "partition_value": coalesce(
                col(partition_key).cast(dtype), lit(-1).cast(dtype)
            ),
        }
    )
    label_cols = ["source_name", "partition_key", "partition_value"]
    diff_df, diff_counts = materialize_with_metrics(
        unpivot_metrics(labelled_df, label_cols, [*other_keys, "rowcount"], dtype),
        **{source: count_if(col("source_name") == source) for source in sources},
    )
    sources_to_record = [
        source for source, count in diff_counts.items() if count < difference_limit
    ]
    flagged_df = diff_df.withColumn(
        "recorded", col("source_name").isin(sources_to_record)
    )
    record(
        comparisons,
        flagged_df.filter("recorded").withColumn("table_name", lit(table_name)),
    )
    return flagged_df


def compare_with_store(
    table_name: str, facts_df: DataFrame, store_df: DataFrame, comparisons: Table
) -> DataFrame:
    """Reconcile daily totals with a time-series store, recording the totals of both sources.

    ``store_df`` has a ``timestamp`` like 2024-10-31T00:00:00.000Z and the fact table's metrics.
    """
    metrics = get_metric_columns(facts_df.columns)
    sources = {
        "warehouse": (facts_df, col("utc_timestamp")),
        "store": (store_df, parse_iso_timestamp(col("timestamp"), "Z")),
    }
    daily_dfs = [
        unpivot_metrics(
            totals(df, [date_sid(timestamp).alias("partition_value")], metrics),
            ["partition_value"],
            metrics,
        ).withColumn("source_name", lit(name))
        for name, (df, timestamp) in sources.items()
    ]
    labels = {"table_name": lit(table_name), "partition_key": lit("utc_date_sid")}
    run_no = record(comparisons, reduce(DataFrame.union, daily_dfs).withColumns(labels))
    result_df = reconcile(comparisons.read([(run_no,)]), *sources)
    day = col("partition_value").cast("int").alias("utc_date_sid")
    return result_df.select(
        day, "metric", "warehouse_value", "store_value", "difference", "outcome"
    )


def compare_hourly_with_daily(
    facts_df: DataFrame,
    day_tables: Mapping[str, tuple[Period, DataFrame]],
    metrics: Sequence[str],
) -> DataFrame:
    """Compare the hourly fact table's totals with each daily table's, per day and metric.

    The ``clock`` column holds the table's key in ``day_tables``. The 'rowcount' metric requires
    daily tables that store their fact row count in ``tot_rows``. Missing totals are treated as 0.
    """
    zone_cols = dict.fromkeys(
        period.zone for period, _ in day_tables.values() if period.zone
    )
    counted_df = facts_df.withColumn("rowcount", lit(1))
    hourly_df = counted_df.groupBy("utc_timestamp", *zone_cols).agg(
        *sums(counted_df, metrics)
    )
    source_dfs = [
        df.select(
            lit(name).alias("clock"),
            col(period.sid).alias("date_sid"),
            lit(is_hourly).alias("hourly"),
            *metrics,
        )
        for name, (period, daily_df) in day_tables.items()
        for is_hourly, df in (
            (True, period.label(hourly_df)),
            (False, daily_df.withColumnRenamed("tot_rows", "rowcount")),
        )
    ]
    union_df = reduce(DataFrame.union, source_dfs)
    keys = ["clock", "date_sid", "hourly"]
    totals_df = unpivot_metrics(
        union_df.groupBy(*keys).agg(*sums(union_df, metrics)), keys, metrics
    )
    pivoted_df = totals_df.groupBy("clock", "date_sid", "metric").agg(
        expr("coalesce(max(IF(hourly, metric_value, NULL)), 0)").alias("hourly_value"),
        expr("coalesce(max(IF(hourly, NULL, metric_value)), 0)").alias("daily_value"),
    )
    difference = (col("hourly_value") - col("daily_value")).cast(METRIC_VALUE_TYPE)
    return pivoted_df.withColumns(
        {"difference": difference, "agrees": F.abs(difference) <= lit(TOLERANCE)}
    )
