"""Load a fact table shared by several feeds, where republishing one must keep the others' rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.jobs import registry
from tallyhouse.jobs.feed_load import build_feed_batch, with_metrics
from tallyhouse.operators.conform import conform
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.session import materialize_with_metrics
from tallyhouse.storage.table import Table

APPLIED_SERIALS_MARK = "applied_serials"


def load_shared_fact(
    fact: Table,
    keep_conditions: Mapping[str, str],
    datasets_df: DataFrame,
    source_df: DataFrame,
) -> None:
    """Apply the given feeds' usable datasets to ``fact`` as if loaded one by one in serial order.

    A dataset overwrites its interval, except for existing rows that match its feed's SQL condition
    in ``keep_conditions``. A row is therefore kept if and only if it matches the condition of every
    feed that published its interval later, so all datasets can be applied in one pass. The table
    requires ``dataset_serial`` and ``utc_timestamp``; applied serials are committed with the data.
    """
    feed = col("feed_name")
    serial = col("dataset_serial")
    applied_serials = fact.marks.get(APPLIED_SERIALS_MARK, {})
    usable_df = registry.filter_usable_datasets(
        datasets_df.filter(feed.isin(*keep_conditions))
    ).filter(registry.has_files())
    for name, last_applied in applied_serials.items():
        usable_df = usable_df.filter((feed != name) | (serial > last_applied))
    max_serial_exprs = {
        name: F.max(when(feed == name, serial)) for name in keep_conditions
    }
    pending_df, latest_serials = materialize_with_metrics(
        usable_df.select(serial, *registry.INTERVAL_KEYS), **max_serial_exprs
    )
    latest_serials = {
        name: value for name, value in latest_serials.items() if value is not None
    }
    if not latest_serials:
        return

    batch = build_feed_batch(pending_df, source_df)
    affected_partitions = batch.partitions(fact)
    combined_df = fact.read(affected_partitions).union(
        conform(with_metrics(batch.rows), fact.schema)
    )
    intervals_df = pending_df.groupBy(
        col("start_timestamp").alias("utc_timestamp")
    ).agg(
        *[expr.alias(f"_last_{n}") for n, expr in enumerate(max_serial_exprs.values())]
    )
    merged_df = join_lookup(combined_df, intervals_df, ["utc_timestamp"], "left")
    for n, condition in enumerate(keep_conditions.values()):
        merged_df = merged_df.filter(
            f"_last_{n} IS NULL OR _last_{n} <= dataset_serial OR ({condition})"
        )
    fact.replace_partitions(
        merged_df.select(*fact.schema.names),
        affected_partitions,
        {APPLIED_SERIALS_MARK: {**applied_serials, **latest_serials}},
    )
