"""Incremental daily totals over the stream of hourly facts.

The targets are rollup tables: ``tot_`` columns are summed and ``tot_rows`` counts fact rows. Each
batch is pre-aggregated and then added to the stored totals for the affected days.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.time_ids import HOUR, date_to_sid
from tallyhouse.jobs.periods import UTC_DAY, Period
from tallyhouse.jobs.rollups import LAST_HOUR_MARK, summarise
from tallyhouse.operators.aggregate import roll_up
from tallyhouse.operators.lookup import join_lookup, measure_lookup
from tallyhouse.session import materialize
from tallyhouse.storage.table import CommitMetadata, Table
from tallyhouse.streaming.sink import (
    select_table_columns,
    is_batch_committed,
    merge_partitions,
    merge_stream,
)


def maintain_running_totals(
    facts: DataFrame, days: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain totals per UTC day, including open days. ``closed`` flags days that have ended."""

    def merge_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        previous_watermark = days.time_mark(LAST_HOUR_MARK)
        batch_totals_df, watermark = _aggregate_batch(
            batch_df, days, UTC_DAY, previous_watermark
        )
        if watermark is None:
            return
        first_open_sid = date_to_sid(watermark + HOUR)
        previous_open_sid = (
            date_to_sid(previous_watermark + HOUR) if previous_watermark else 0
        )
        partitions_to_close = [
            key
            for key in days.partitions
            if previous_open_sid <= key[0] < first_open_sid
        ]

        def sum_totals(df: DataFrame) -> DataFrame:
            return roll_up(
                df.withColumn("closed", col(UTC_DAY.sid) < first_open_sid), days.schema
            )

        merge_partitions(
            days,
            batch_totals_df,
            sum_totals,
            {**metadata, LAST_HOUR_MARK: watermark},
            partitions_to_close,
        )

    input_df = select_table_columns(days, facts, "utc_timestamp").withColumn(
        "closed", lit(False)
    )
    return merge_stream(input_df, days, merge_batch, every)


def publish_closed_periods(
    facts: DataFrame,
    published_table: Table,
    pending_table: Table,
    period: Period,
    every: str | None = None,
) -> StreamingQuery:
    """Publish each period once event time passes its end, and republish when late facts arrive.

    Totals for open periods are staged in ``pending_table``, which has the same schema. That table
    is written last, so a partially committed batch is completed on replay.
    """

    def merge_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        batch_totals_df, watermark = _aggregate_batch(
            batch_df, published_table, period, pending_table.time_mark(LAST_HOUR_MARK)
        )
        if watermark is None:
            return
        unpublished_df = pending_table.read().union(batch_totals_df)
        is_closed = period.is_over(watermark + HOUR)

        def sum_totals(df: DataFrame) -> DataFrame:
            return roll_up(df, published_table.schema)

        if not is_batch_committed(published_table, metadata):
            merge_partitions(
                published_table, unpublished_df.filter(is_closed), sum_totals, metadata
            )
        pending_table.overwrite(
            sum_totals(unpublished_df.filter(~is_closed)),
            {**metadata, LAST_HOUR_MARK: watermark},
        )

    return merge_stream(
        select_table_columns(published_table, facts, "utc_timestamp"),
        pending_table,
        merge_batch,
        every,
    )


def _aggregate_batch(
    batch_df: DataFrame,
    target: Table,
    period: Period,
    previous_watermark: datetime | None,
) -> tuple[DataFrame, datetime | None]:
    """Return the batch totals and the high watermark (the latest hour seen in the stream)."""
    join_keys = ["utc_timestamp", *period.keys[1:]]
    calendar_lookup = measure_lookup(
        period.label(batch_df.select(*join_keys).distinct()),
        newest=F.max("utc_timestamp"),
    )
    batch_totals_df = summarise(
        join_lookup(batch_df.drop(period.sid), calendar_lookup, join_keys),
        target,
        period,
    )
    watermark = max(
        filter(None, [calendar_lookup.figures["newest"], previous_watermark]),
        default=None,
    )
    return materialize(batch_totals_df), watermark
