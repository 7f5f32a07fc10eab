"""Revenue adjustments computed at daily grain and written back to the hourly fact table.

Daily totals use an aggregate and a join instead of a window to avoid data skew: a line item or
ad unit with a large share of the rows stays distributed across many tasks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    date_add,
    expr,
    lit,
    max_by,
    struct,
    trim,
    upper,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.parsing import MONEY_TYPE
from tallyhouse.functions.time_ids import (
    date_sid,
    sid_to_timestamp,
    date_to_sid,
    timestamp_literal,
)
from tallyhouse.functions.zones import local_date, zone_or_utc
from tallyhouse.jobs.line_items import (
    COMMIT_ORDER,
    LINE_ITEM_KEYS,
    get_current_versions,
)
from tallyhouse.jobs.local_time import (
    get_day_closing_hours,
    explode_time_zones,
    collect_time_zones,
)
from tallyhouse.jobs.patches import update_rows
from tallyhouse.jobs.periods import (
    LOCAL_DAY,
    serialise_checksums,
    build_calendar,
    compute_period_checksums,
    read_period_facts,
    deserialise_checksums,
)
from tallyhouse.jobs.stored_facts import (
    PARTITION_DATE_COLUMN,
    refresh_inventory,
    find_partitions_for_ids,
    collect_partitions,
)
from tallyhouse.operators.aggregate import get_metric_columns, totals
from tallyhouse.operators.conform import conform
from tallyhouse.operators.lookup import MeasuredLookup, join_lookup, measure_lookup
from tallyhouse.session import (
    materialize,
    materialize_with_metrics,
    materialize_to_parquet,
)
from tallyhouse.storage.table import (
    DROPPED_THROUGH,
    UNPARTITIONED,
    CommitMetadata,
    Partition,
    Table,
    TableSpec,
)

COST_PER_DAY_COLUMN = "tot_network_cpd_revenue"
REVENUE_SHARE_COLUMNS = ("tot_publisher_revenue", "tot_network_revenue")
COST_PER_DAY_MARK = "cost_per_day_hour"
REVENUE_SHARE_MARK = "revenue_share_hour"
ALLOCATION_CHECKSUMS_MARK = "cost_per_day_checksums"
MICROS_PER_UNIT = 1_000_000
FULL_SHARE_BPS = 10_000
AD_UNIT_KEYS = ("platform_id", "ad_unit_nk")
ZONED_HOUR_KEYS = ("utc_date_sid", "utc_timestamp", LOCAL_DAY.zone)

COST_PER_DAY_TERMS = TableSpec(
    "cost_per_day_terms",
    "line_item_nk bigint, platform_id bigint, price_micros decimal(19,0)",
)


def cost_per_day_items(history: DataFrame) -> DataFrame:
    """Return the line items currently on cost-per-day (CPD) pricing, with their ``price``."""
    versions = history.select(
        *LINE_ITEM_KEYS, *COMMIT_ORDER, "pricing_model_code", "price"
    )
    return get_current_versions(versions).filter("pricing_model_code = 'CPD'")


def cost_per_day_terms(history: DataFrame) -> DataFrame:
    """Return the ``cost_per_day_items`` with a non-negative price, converted to micros."""
    micros = (
        (col("price") * MICROS_PER_UNIT).cast("decimal(19,0)").alias("price_micros")
    )
    return (
        cost_per_day_items(history).filter("price >= 0").select(*LINE_ITEM_KEYS, micros)
    )


def allocate_cost_per_day(
    fact: Table, history: DataFrame, since: date | None = None
) -> DataFrame:
    """Allocate each CPD price across the line item's facts per local day, weighted by impressions.

    Only days whose facts changed since the last allocation, or that may contain a repriced line
    item, are reprocessed; days before ``since`` are skipped. Returns all billable facts with
    their ``tot_network_cpd_revenue``.
    """
    terms = measure_lookup(cost_per_day_terms(history))
    day_sid = col(LOCAL_DAY.sid)
    start_sid = date_to_sid(since) if since else 0
    if since or ALLOCATION_CHECKSUMS_MARK in fact.marks:
        checksums = _allocate_changed_days(fact, terms, start_sid)
    else:
        # Every day needs allocating, so defer the inventory refresh until after the write.
        allocate_over_days(fact, terms)
        checksums = compute_period_checksums(
            build_calendar(fact, LOCAL_DAY).filter(day_sid >= start_sid), [day_sid]
        )
    if checksums != deserialise_checksums(
        fact.marks.get(ALLOCATION_CHECKSUMS_MARK, ())
    ):
        fact.set_marks({ALLOCATION_CHECKSUMS_MARK: serialise_checksums(checksums)})
    fact.companion(COST_PER_DAY_TERMS).overwrite(terms.rows)

    allocations = _get_billable_facts(fact, terms).filter(day_sid >= start_sid)
    return allocations.select(
        "row_sid", "platform_id", "line_item_nk", day_sid, COST_PER_DAY_COLUMN
    )


def _allocate_changed_days(
    fact: Table, terms: MeasuredLookup, first: int
) -> dict[Partition, int]:
    """Allocate stale days from date id ``first`` on; return the checksums of all allocated days."""
    day_sid = col(LOCAL_DAY.sid)
    calendar = build_calendar(fact, LOCAL_DAY)
    checksums = deserialise_checksums(fact.marks.get(ALLOCATION_CHECKSUMS_MARK, ()))
    if checksums:
        applied_terms = fact.companion(COST_PER_DAY_TERMS).read()
        (min_repriced_id,) = (
            terms.rows.subtract(applied_terms).agg(F.min("line_item_nk")).first()
        )
        repriced_days = compute_period_checksums(
            calendar.filter(col("highest_line_item") >= min_repriced_id), [day_sid]
        )
        checksums = {
            key: checksum
            for key, checksum in checksums.items()
            if key not in repriced_days
        }
    current_checksums = compute_period_checksums(
        calendar.filter(day_sid >= first), [day_sid]
    )
    is_stale = day_sid.isin(
        [
            key[0]
            for key in current_checksums
            if current_checksums[key] != checksums.get(key)
        ]
    )
    if not current_checksums.items() <= checksums.items():
        allocate_over_days(fact, terms, calendar.filter(is_stale))
        checksums |= compute_period_checksums(
            build_calendar(fact, LOCAL_DAY).filter(is_stale), [day_sid]
        )
    return checksums


def allocate_over_days(
    fact: Table,
    terms: DataFrame | MeasuredLookup,
    calendar: DataFrame | None = None,
    only: DataFrame | None = None,
) -> None:
    """Allocate ``cost_per_day_terms`` over the full local dates in ``calendar`` (default: all).

    ``only`` restricts updates to the given local days and time zones. Dates that may have lost
    facts to retention are skipped, since the remaining rows would be allocated the full price.
    """
    is_complete_day = lit(True)
    if DROPPED_THROUGH in fact.marks:
        first_retained_date = date_add(
            sid_to_timestamp(lit(fact.marks[DROPPED_THROUGH])).cast("date"), 1
        )
        is_complete_day = col(LOCAL_DAY.sid) > date_sid(first_retained_date)
    if calendar is None:
        # Drop rows with a null date, timestamp or time zone, as a calendar join would.
        billable = (
            _get_billable_facts(fact, terms)
            .dropna(subset=ZONED_HOUR_KEYS)
            .filter(is_complete_day)
        )
    else:
        delivered = (
            read_period_facts(
                fact, calendar.filter(is_complete_day), LOCAL_DAY, "tot_impressions > 0"
            )
            .withColumnRenamed(PARTITION_DATE_COLUMN, "utc_date_sid")
            .select(*_billing_columns(fact), LOCAL_DAY.sid)
        )
        billable = join_lookup(delivered, terms, LINE_ITEM_KEYS)
    observation = Observation()
    max_hour_expr = F.max("utc_timestamp").alias("hour")
    billable = materialize_to_parquet(
        billable.observe(observation, max_hour_expr)
    ).withColumnRenamed(COST_PER_DAY_COLUMN, "stored")
    allocated, latest_hour = (
        _prorate_price(billable, [*LINE_ITEM_KEYS, LOCAL_DAY.sid]),
        observation.get["hour"],
    )
    if only is not None:
        billable, allocated = (
            join_lookup(df, only, LOCAL_DAY.keys, "semi")
            for df in (billable, allocated)
        )
        (latest_hour,) = billable.agg(max_hour_expr).first()
    watermark_candidates = [latest_hour, fact.time_mark(COST_PER_DAY_MARK)]
    marks = {COST_PER_DAY_MARK: max(filter(None, watermark_candidates), default=None)}
    changed = allocated.filter(f"stored IS DISTINCT FROM {COST_PER_DAY_COLUMN}")
    update_rows(fact, changed, [COST_PER_DAY_COLUMN], marks)


def _get_billable_facts(fact: Table, terms: DataFrame | MeasuredLookup) -> DataFrame:
    """Return all CPD facts with impressions. Local days are computed only for these rows."""
    delivered = (
        fact.read(UNPARTITIONED)
        .filter("tot_impressions > 0")
        .select(*_billing_columns(fact))
    )
    return LOCAL_DAY.label(join_lookup(delivered, terms, LINE_ITEM_KEYS))


def _billing_columns(fact: Table) -> list[str]:
    keys = dict.fromkeys([*fact.partition_by, *ZONED_HOUR_KEYS, *LINE_ITEM_KEYS])
    return [*keys, "row_sid", "tot_impressions", COST_PER_DAY_COLUMN]


def _prorate_price(billable: DataFrame, day: list[str]) -> DataFrame:
    """Prorate the daily price by impressions, truncating each allocation to whole micros.

    The remainder goes to the row with the most impressions, so each day sums exactly to its price.
    """
    daily_impressions = expr(
        "sum(CAST(tot_impressions AS decimal(19,0))) AS day_impressions"
    )
    truncated = join_lookup(
        billable, billable.groupBy(*day).agg(daily_impressions), day
    ).withColumn("micros", expr("price_micros * tot_impressions div day_impressions"))
    remainders = truncated.groupBy(*day).agg(
        expr("min_by(row_sid, struct(-tot_impressions, row_sid)) AS row_sid"),
        expr("max(price_micros) - sum(micros) AS remainder"),
    )
    micros = expr("CAST(micros + coalesce(remainder, 0) AS decimal(19,0))")
    with_remainders = truncated.join(remainders.drop(*day), "row_sid", "left")
    return with_remainders.withColumn(
        COST_PER_DAY_COLUMN, (micros / MICROS_PER_UNIT).cast(MONEY_TYPE)
    )


def apply_revenue_share(
    fact: Table, platforms: DataFrame, hours: DataFrame, deals: DataFrame
) -> DataFrame:
    """Run ``recompute_revenue_split`` for each ad unit once its platform's local day has ended.

    ``hours`` is the master's state. A day is pending if its last hour arrived after the previous
    run, or if any of its hours has ``needs_rs_run`` set.
    """
    zones = collect_time_zones(platforms, "timezone")
    pending_days, metrics = materialize_with_metrics(
        _get_pending_days(fact, hours, zones), hour=F.max("rs_utc_hour")
    )
    calendar = materialize(
        explode_time_zones(
            refresh_inventory(fact).select("partition", "utc_timestamp").distinct(),
            zones,
        )
        .withColumn("local_date", local_date(col("utc_timestamp"), col("zone")))
        .join(pending_days, ["zone", "local_date"], "left_semi")
        .withColumn(LOCAL_DAY.sid, date_sid(col("local_date")))
    )
    platform_zones = platforms.select(
        "platform_id", zone_or_utc("timezone").alias("zone")
    )
    join_keys = ["utc_timestamp", "zone"]
    facts_with_zone = join_lookup(
        fact.read(collect_partitions(calendar)), platform_zones, ["platform_id"]
    )
    local_day_facts = join_lookup(
        facts_with_zone,
        calendar.select(*join_keys, LOCAL_DAY.sid).distinct(),
        join_keys,
    )
    watermark = max(
        filter(None, [metrics["hour"], fact.time_mark(REVENUE_SHARE_MARK)]),
        default=None,
    )
    return recompute_revenue_split(
        fact, local_day_facts, deals, {REVENUE_SHARE_MARK: watermark}
    )


def recompute_revenue_split(
    fact: Table,
    local_day_facts: DataFrame,
    deals: DataFrame,
    marks: CommitMetadata | None = None,
) -> DataFrame:
    """Recompute the revenue split for complete local days using ``compute_publisher_shares``.

    Idempotent, because each row's publisher plus network revenue is preserved. Rows where either
    amount is null are left unchanged. Returns one row per processed ad unit and day.
    """
    group_keys = [*AD_UNIT_KEYS, LOCAL_DAY.sid]
    required_columns = dict.fromkeys(
        [*fact.partition_by, *group_keys, "row_sid", "tot_impressions"]
    )
    facts = local_day_facts.select(*required_columns, *REVENUE_SHARE_COLUMNS)
    volumes = facts.groupBy(*group_keys).agg(
        expr("coalesce(sum(tot_impressions), 0) AS volume")
    )
    publisher_revenue, network_revenue = map(col, REVENUE_SHARE_COLUMNS)
    new_publisher_revenue = (
        (publisher_revenue + network_revenue) * col("publisher_share")
    ).cast(MONEY_TYPE)
    new_network_revenue = (
        publisher_revenue + network_revenue - new_publisher_revenue
    ).cast(MONEY_TYPE)
    adjusted = join_lookup(
        facts, compute_publisher_shares(volumes, deals), group_keys
    ).withColumns(
        {
            "old_publisher_revenue": publisher_revenue,
            "tot_publisher_revenue": coalesce(new_publisher_revenue, publisher_revenue),
            "tot_network_revenue": coalesce(new_network_revenue, network_revenue),
        }
    )
    changed = adjusted.filter("tot_publisher_revenue != old_publisher_revenue")
    update_rows(fact, changed, REVENUE_SHARE_COLUMNS, marks)
    report_columns = [
        "tot_impressions",
        "old_publisher_revenue",
        *REVENUE_SHARE_COLUMNS,
    ]
    return totals(adjusted, [*group_keys, "publisher_share"], report_columns)


def compute_publisher_shares(volumes: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute the ``publisher_share`` for each ad unit and local day on a variable deal.

    Uses the highest deal version valid on that day, breaking ties by highest ``deal_id``. The share
    comes from the highest tier reached by the day's ``volume``; tied tiers use the larger share.
    Tiers with a null field or an out-of-range share are ignored. Days with no eligible tier are
    omitted.
    """
    day = sid_to_timestamp(col(LOCAL_DAY.sid)).cast("date")
    is_valid = day.between(coalesce("valid_from", day), coalesce("valid_to", day))
    eligible_tiers = F.filter(
        "tiers",
        lambda tier: (tier["min_impressions"] <= col("volume"))
        & tier["share_bps"].between(0, FULL_SHARE_BPS),
    )
    bps = when(
        upper(trim("deal_type")) == "VARIABLE", array_max(eligible_tiers)["share_bps"]
    )
    effective_bps = max_by(bps, struct("version_no", "deal_id")).cast("decimal(5,0)")
    return (
        volumes.join(deals, list(AD_UNIT_KEYS))
        .filter(is_valid)
        .groupBy(*AD_UNIT_KEYS, LOCAL_DAY.sid)
        .agg(
            (effective_bps / FULL_SHARE_BPS)
            .cast("decimal(5,4)")
            .alias("publisher_share")
        )
        .dropna()
    )


def _get_pending_days(fact: Table, hours: DataFrame, zones: list[str]) -> DataFrame:
    closing_hours = get_day_closing_hours(
        hours.select("rs_utc_hour"), "rs_utc_hour", zones
    )
    watermark = fact.time_mark(REVENUE_SHARE_MARK)
    if watermark is None:
        return closing_hours
    flagged_days = explode_time_zones(hours.filter("needs_rs_run = 1"), zones).select(
        "zone", local_date(col("rs_utc_hour"), col("zone")).alias("local_date")
    )
    days_to_reprocess = closing_hours.join(
        flagged_days, ["zone", "local_date"], "left_semi"
    )
    return closing_hours.filter(
        col("rs_utc_hour") > timestamp_literal(watermark)
    ).unionByName(days_to_reprocess)


def write_amounts(fact: Table, amounts: DataFrame) -> DataFrame:
    """Apply a custom adjustment, given as ``row_sid`` and new values for some ``tot_`` columns.

    Nothing is written if a ``row_sid`` is duplicated or a value does not fit its column type.
    Returns the new values of the rows that changed.
    """
    columns = [name for name in amounts.columns if name != "row_sid"]
    if not columns or not set(columns) <= set(get_metric_columns(fact.schema.names)):
        raise ValueError(
            f"an adjustment may only set metrics of {fact.name}, not {columns}"
        )
    schema = StructType([fact.schema[name] for name in ("row_sid", *columns)])
    updates = materialize_to_parquet(conform(amounts, schema, count_failures_as="lost"))
    row_checks = updates.groupBy("row_sid").agg(
        expr("count(*) > 1 OR sum(lost) > 0 AS faulty")
    )
    if invalid_row := row_checks.filter("faulty").first():
        raise ValueError(
            f"the adjustment of fact {invalid_row.row_sid} is repeated or does not fit"
        )
    values = struct(*columns)
    candidate_facts = fact.read(find_partitions_for_ids(fact, updates))
    existing = candidate_facts.select(
        "row_sid", *fact.partition_by, values.alias("stored")
    )
    changed = existing.join(updates, "row_sid").filter(values != col("stored"))
    update_rows(fact, changed, columns)
    return changed.select(*schema.names)
