"""Apply revenue patches to facts and propagate them to the rollups."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, struct

from tallyhouse.jobs.periods import LOCAL_DAY, LOCAL_MONTH, Period, build_calendar
from tallyhouse.jobs.rollups import roll_up_hours, roll_up_table, summarise
from tallyhouse.jobs.stored_facts import find_partitions_for_ids
from tallyhouse.operators.aggregate import latest
from tallyhouse.operators.lookup import MeasuredLookup, measure_lookup
from tallyhouse.operators.merge import apply_updates
from tallyhouse.sources.inputs import AMOUNT_COLUMNS
from tallyhouse.storage.table import CommitMetadata, Partition, Table, TableSpec

PATCHED_VERSION_MARK = "patched_version"
SEEN_PATCHES = TableSpec("seen_patches", "patch_id bigint")
PATCH_ORDER = ("adjusted_at", "patch_id")
PATCHED_COLUMNS = (*AMOUNT_COLUMNS, *PATCH_ORDER)


def get_latest_patches(patches: DataFrame) -> DataFrame:
    """Return the latest patch for each fact row."""
    return latest(patches, ["row_sid"], PATCH_ORDER)


def with_null_patch_columns(facts: DataFrame) -> DataFrame:
    """Add null ``patch_id`` and ``adjusted_at`` columns, which track the last applied patch."""
    return facts.withColumns(
        {
            "patch_id": lit(None).cast("bigint"),
            "adjusted_at": lit(None).cast("timestamp_ntz"),
        }
    )


def patched(facts: DataFrame, patches: DataFrame) -> DataFrame:
    """Return all facts, updating each row's amounts from its latest patch, if any."""
    return apply_updates(
        with_null_patch_columns(facts),
        get_latest_patches(patches),
        "row_sid",
        PATCHED_COLUMNS,
    )


def update_rows(
    fact_table: Table,
    updates: DataFrame,
    columns: Sequence[str],
    metadata: CommitMetadata | None = None,
) -> None:
    """Update stored rows, rewriting only the affected partitions.

    ``updates`` must contain ``row_sid``, the partition columns and ``columns``.
    """
    lookup = measure_lookup(
        updates.select("row_sid", *fact_table.partition_by, *columns)
    )
    affected_partitions = fact_table.partitions_of(lookup.rows)
    if affected_partitions:
        updated_rows = apply_updates(
            fact_table.read(affected_partitions), lookup.for_join, "row_sid", columns
        )
        fact_table.replace_partitions(
            updated_rows,
            marks={**_carry_forward_patch_mark(fact_table), **(metadata or {})},
        )
    elif metadata:
        fact_table.set_marks(metadata)


def _carry_forward_patch_mark(fact_table: Table) -> CommitMetadata:
    """Return commit metadata that advances the patched version if no facts are awaiting patches.

    Only valid for writes that add no facts.
    """
    if PATCHED_VERSION_MARK not in fact_table.marks or fact_table.retained(
        fact_table.marks[PATCHED_VERSION_MARK]
    ):
        return {}
    return {PATCHED_VERSION_MARK: fact_table.version + 1}


def patch_stored_fact(
    fact_table: Table, patches: DataFrame, metadata: CommitMetadata | None = None
) -> None:
    """Apply patches that are newer than the last patch applied to each fact row.

    Late, duplicate and out-of-order patches are therefore safe. Only partitions whose id ranges
    could contain the target rows are read.
    """
    _patch_partitions(
        fact_table, find_partitions_for_ids(fact_table, patches), patches, metadata
    )


def apply_new_patches(fact_table: Table, patches: DataFrame) -> None:
    """Apply patches like ``patch_stored_fact``, but incrementally from the full patch history.

    Reads the partitions targeted by new patches, plus any that may have gained facts since the
    last run, because a fact can arrive after its patch.
    """
    seen_table = fact_table.companion(SEEN_PATCHES)
    new_patches = _find_new_patches(patches, seen_table)
    pending_partitions = {
        entry.partition
        for entry in fact_table.retained(fact_table.marks.get(PATCHED_VERSION_MARK, 0))
    }
    if new_patches.figures["patches"] and PATCHED_VERSION_MARK in fact_table.marks:
        pending_partitions |= find_partitions_for_ids(
            fact_table, new_patches.rows, ignoring=pending_partitions
        )
    if pending_partitions:
        _patch_partitions(
            fact_table,
            pending_partitions,
            patches,
            {PATCHED_VERSION_MARK: fact_table.version + 1},
        )
    if new_patches.figures["patches"]:
        seen_table.append(new_patches.rows.select("patch_id"))


def _find_new_patches(patches: DataFrame, seen_table: Table) -> MeasuredLookup:
    return measure_lookup(
        patches.select("patch_id", "row_sid").join(
            seen_table.read(), "patch_id", "left_anti"
        ),
        patches=count("*"),
        lowest=F.min("row_sid"),
        highest=F.max("row_sid"),
    )


def _patch_partitions(
    fact_table: Table,
    partitions: Iterable[Partition],
    patches: DataFrame,
    metadata: CommitMetadata | None,
) -> None:
    sort_key = struct(*PATCH_ORDER)
    current_rows = fact_table.read(partitions).select(
        "row_sid", *fact_table.partition_by, sort_key.alias("carried")
    )
    newer_patches = (
        current_rows.join(patches, "row_sid")
        .filter(sort_key > col("carried"))
        .drop("carried")
    )
    update_rows(
        fact_table, get_latest_patches(newer_patches), PATCHED_COLUMNS, metadata
    )


def restate(
    facts: DataFrame, patches: DataFrame, daily_table: Table, monthly_table: Table
) -> None:
    """Recompute the local days with new facts or patches, then roll them up into their months.

    Missing tables are first built from the unpatched facts. Besides amounts, the tables may
    include the metrics ``tot_patched_rows``, ``tot_patched_days`` and
    ``tot_old_publisher_revenue``. Rewriting a day flags its month for recomputation, so an
    interrupted run is completed by the next one.
    """

    def refresh_daily_rollup(
        patches_to_apply: DataFrame, affected_partitions: Iterable[Partition] = ()
    ) -> None:
        def aggregate_patched_facts(
            period_facts: DataFrame, target: Table, period: Period
        ) -> DataFrame:
            return _aggregate_daily_totals(
                patched(period_facts, patches_to_apply), target
            )

        roll_up_hours(
            original_facts,
            daily_table,
            LOCAL_DAY,
            unfinished=True,
            also=set(affected_partitions),
            summary=aggregate_patched_facts,
        )

    original_facts = facts.withColumn(
        "tot_old_publisher_revenue", col("tot_publisher_revenue")
    )
    if not daily_table.exists:
        refresh_daily_rollup(patches.limit(0))
        roll_up_table(daily_table, monthly_table, LOCAL_MONTH)

    seen_table = daily_table.companion(SEEN_PATCHES)
    new_patches = _find_new_patches(patches, seen_table)
    in_id_range = col("row_sid").between(
        new_patches.figures["lowest"], new_patches.figures["highest"]
    )
    affected_facts = facts.filter(in_id_range).join(
        new_patches.for_join, "row_sid", "left_semi"
    )
    refresh_daily_rollup(
        patches, daily_table.partitions_of(build_calendar(affected_facts, LOCAL_DAY))
    )
    if new_patches.figures["patches"]:
        seen_table.append(new_patches.rows.select("patch_id"))
    roll_up_table(daily_table, monthly_table, LOCAL_MONTH)


def _aggregate_daily_totals(facts: DataFrame, daily_table: Table) -> DataFrame:
    has_patch = col("patch_id").isNotNull().cast("int")
    flagged_facts = facts.withColumns(
        {"tot_patched_rows": has_patch, "tot_patched_days": has_patch}
    )
    daily_totals = summarise(flagged_facts, daily_table, LOCAL_DAY)
    if "tot_patched_days" not in daily_totals.columns:
        return daily_totals
    return daily_totals.withColumn(
        "tot_patched_days", least("tot_patched_days", lit(1))
    )
