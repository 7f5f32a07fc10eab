"""Ordered conditions that a dataset must meet before it is loaded."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_extract, struct, when

from tallyhouse.functions.time_ids import date_sid
from tallyhouse.session import materialize
from tallyhouse.storage.table import Table, TableSpec

Enricher = Callable[[DataFrame], DataFrame]

BLOCKED_DATASETS = TableSpec(
    "blocked_datasets",
    "dataset_serial bigint, failed_step int, failed_check string, run_no int",
    ("run_no",),
)


@dataclass(frozen=True)
class Precondition:
    """A SQL predicate that a dataset must satisfy. A null result counts as a failure.

    ``evidence`` is an enricher that joins the columns the predicate needs onto the datasets. An
    enricher shared by several preconditions is applied only once.
    """

    name: str
    holds: str
    evidence: Enricher | None = None


def evaluate_preconditions(
    datasets: DataFrame, preconditions: Sequence[Precondition], blocked_table: Table
) -> DataFrame:
    """Validate all datasets in one pass and record each blocked dataset's first failed check."""
    for enricher in dict.fromkeys(p.evidence for p in preconditions if p.evidence):
        datasets = enricher(datasets)
    failures = [
        when(
            ~expr(precondition.holds).eqNullSafe(True),
            struct(lit(step).alias("step"), lit(precondition.name).alias("name")),
        )
        for step, precondition in enumerate(preconditions, start=1)
    ]
    first_failure = coalesce(
        *failures, lit(None).cast("struct<step: int, name: string>")
    )
    results = materialize(
        datasets.withColumn("_failure", first_failure).selectExpr(
            "dataset_serial",
            "_failure IS NULL AS may_run",
            "_failure.step AS failed_step",
            "_failure.name AS failed_check",
        )
    )
    blocked_datasets = results.filter("NOT may_run").drop("may_run")
    blocked_table.replace_partitions(
        blocked_datasets.withColumn("run_no", lit(blocked_table.version + 1))
    )
    return results


def make_rate_enricher(rate_lines: DataFrame) -> Enricher:
    """Return an enricher that adds ``has_rates``: whether the dataset's date has a rate file."""
    file_date = regexp_extract("file_name", r"^currency_rate-(\d{8})-", 1).try_cast(
        "int"
    )
    rate_dates = (
        rate_lines.select("file_name").distinct().select(file_date.alias("_rate_date"))
    )

    def enrich(datasets: DataFrame) -> DataFrame:
        same_day = date_sid(col("start_timestamp")) == col("_rate_date")
        joined = datasets.join(rate_dates.distinct(), same_day, "left")
        return joined.withColumn("has_rates", col("_rate_date").isNotNull())

    return enrich


def make_row_count_enricher(rows: DataFrame, platforms: DataFrame) -> Enricher:
    """Return an enricher that adds the ``arrived_rows`` and ``stray_rows`` counts.

    ``stray_rows`` counts rows whose non-null ``platform_id`` is missing from ``platforms``.
    """
    known_platforms = platforms.select("platform_id", lit(True).alias("listed"))
    unmatched_count = expr(
        "sum(IF(platform_id IS NOT NULL AND listed IS NULL, count, 0))"
    )

    def enrich(datasets: DataFrame) -> DataFrame:
        # Serials increase in publication order, so the scan can skip rows validated in earlier runs.
        min_serial = datasets.agg(F.min("dataset_serial")).scalar()
        counts = (
            rows.filter(col("dataset_serial") >= min_serial)
            .groupBy("dataset_serial", "platform_id")
            .count()
            .join(known_platforms, "platform_id", "left")
            .groupBy("dataset_serial")
            .agg(
                F.sum("count").alias("arrived_rows"),
                unmatched_count.alias("stray_rows"),
            )
        )
        return datasets.join(counts, "dataset_serial", "left")

    return enrich
