"""Data quality: configured SQL checks, referential integrity, required fields and freshness."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    inline,
    lit,
    nullif,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.functions.time_ids import HOUR, seconds_between, timestamp_literal
from tallyhouse.operators.layout import as_is
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.operators.merge import join_null_safe
from tallyhouse.session import compute_in_small_tasks, create_local_df
from tallyhouse.storage.table import TableSpec
from tallyhouse.storage.warehouse import Warehouse

CHECK_LIST = TableSpec(
    "quality_checks",
    "check_id int, priority string, check_type string, description string, statement string",
)
CHECK_HISTORY = TableSpec(
    "quality_check_history",
    """check_id int, priority string, bad_count bigint, failed boolean, checked_at timestamp_ntz,
       run_no int""",
    ("run_no",),
)
FAILED_CHECKS = TableSpec("quality_check_failures")
DUPLICATES_PREFIX = "repeats_of_"


@dataclass(frozen=True)
class Check:
    """A SQL statement that references tables as ``{name}`` and returns data quality violations.

    The first column is the number of invalid rows. Any further columns help locate those rows.
    ``{repeats_of_name}`` resolves to the result of ``find_duplicate_rows`` for that table.
    """

    check_id: int
    priority: str
    check_type: str
    description: str
    statement: str

    def reads(self, table_name: str) -> bool:
        """Return whether the statement references the table or its duplicate rows."""
        return self._names(table_name) or self._names(DUPLICATES_PREFIX + table_name)

    def findings(
        self, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        duplicates = {
            DUPLICATES_PREFIX + name: find_duplicate_rows(df)
            for name, df in tables.items()
            if self._names(DUPLICATES_PREFIX + name)
        }
        violations = spark.sql(self.statement, **{**duplicates, **tables})
        bad_count, *detail_columns = [
            violations[position] for position in range(len(violations.columns))
        ]
        return violations.select(
            lit(self.check_id).alias("check_id"),
            lit(self.priority).alias("priority"),
            bad_count.cast("bigint").alias("bad_count"),
            to_json(struct(*detail_columns), {"ignoreNullFields": "false"}).alias(
                "detail"
            ),
        )

    def _names(self, placeholder: str) -> bool:
        return f"{{{placeholder}}}" in self.statement


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return each duplicated row with its occurrence count in ``copies``. Nulls compare equal.

    Grouping the full input would make every task hold all of its rows uncompressed. Instead, row
    hashes are counted first, and only rows that share a hash are compared on all columns.
    """
    hashed = df.withColumn("_hash", xxhash64(*df.columns))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    return (
        join_lookup(hashed, compute_in_small_tasks(duplicate_hashes), ["_hash"], "semi")
        .groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )


def findings(
    spark: SparkSession, checks: Sequence[Check], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the violations from all checks, each with a ``bad_count`` and a JSON ``detail``."""
    return compute_in_small_tasks(_build_violations_query(spark, checks, tables))


def _build_violations_query(
    spark: SparkSession, checks: Sequence[Check], tables: Mapping[str, DataFrame]
) -> DataFrame:
    violations = reduce(
        DataFrame.union, [check.findings(spark, tables) for check in checks]
    )
    return violations.filter("bad_count > 0")


def run_checks(
    checks: Sequence[Check],
    tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    now: datetime,
) -> DataFrame:
    """Run all checks as one Spark job and return their results.

    Also stores the check definitions, appends the results to the history and overwrites the
    failure report.
    """
    spark = warehouse.spark
    checks_table = warehouse.table(CHECK_LIST)
    history_table = warehouse.table(CHECK_HISTORY)
    definitions = create_local_df(spark, map(astuple, checks), checks_table.schema)
    checks_table.overwrite(definitions.coalesce(1))

    run_no = history_table.version + 1
    zero_counts = definitions.selectExpr("check_id", "priority", "0L AS bad_count")
    outcomes = (
        zero_counts.union(_build_violations_query(spark, checks, tables).drop("detail"))
        .groupBy("check_id", "priority")
        .agg(
            F.sum("bad_count").alias("bad_count"),
            (F.sum("bad_count") > 0).alias("failed"),
        )
        .withColumns({"checked_at": timestamp_literal(now), "run_no": lit(run_no)})
    )
    history_table.replace_partitions(compute_in_small_tasks(outcomes), layout=as_is)
    results = history_table.read([(run_no,)])
    failures = results.filter("failed").join(
        definitions.drop("priority", "statement"), "check_id"
    )
    warehouse.table(FAILED_CHECKS).overwrite(failures)
    return results


@dataclass(frozen=True)
class ForeignKey:
    """A reference from facts to ``dimension`` on ``platform_id`` and, if set, ``natural_key``."""

    name: str
    dimension: DataFrame
    natural_key: str | None = None

    def value(self) -> Column:
        """Return a fact or dimension row's key as a struct whose schema all foreign keys share."""
        natural_key = col(self.natural_key) if self.natural_key else lit(None)
        key = struct(
            lit(self.name).alias("dimension"),
            "platform_id",
            natural_key.cast("bigint").alias("natural_key"),
        )
        return when(natural_key.isNotNull(), key) if self.natural_key else key


def find_unmatched_keys(
    facts: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return fact keys missing from their dimensions, with the affected traffic and time range.

    Each fact is counted once per non-null foreign key, so one scan and one aggregation cover all
    foreign keys, and only distinct keys are joined to the dimensions.
    """
    join_keys = ["dimension", "platform_id", "natural_key"]
    exploded_keys = inline(array(*[key.value() for key in foreign_keys]))
    fact_keys = (
        facts.select(exploded_keys, "tot_impressions", "utc_timestamp")
        .filter("platform_id IS NOT NULL")
        .groupBy(*join_keys)
        .agg(
            count("*").alias("row_count"),
            F.sum("tot_impressions").alias("tot_impressions"),
            F.min("utc_timestamp").alias("first_hour"),
            F.max("utc_timestamp").alias("last_hour"),
        )
    )
    dimension_keys = [
        key.dimension.select(key.value().alias("key")).select("key.*")
        for key in foreign_keys
    ]
    return join_null_safe(
        fact_keys,
        reduce(DataFrame.union, dimension_keys).distinct(),
        join_keys,
        "left_anti",
    )


def check_required(df: DataFrame) -> DataFrame:
    """Return the number of null or empty values and the maximum length of each string column."""

    def build_column_summary(position: int, name: str) -> Column:
        length = nullif(F.length(name), lit(0))
        return struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_position"),
            count("*").alias("row_count"),
            (count("*") - count(length)).alias("missing_count"),
            F.max(length).alias("max_length"),
        )

    summaries = array(
        *[
            build_column_summary(*indexed_column)
            for indexed_column in enumerate(df.columns, start=1)
        ]
    )
    return (
        df.agg(summaries.alias("summaries"))
        .select(inline("summaries"))
        .withColumn("passed", col("missing_count") == 0)
    )


def check_freshness(facts: DataFrame, platforms: DataFrame, now: datetime) -> DataFrame:
    """Return the latest fact hour and its lag in whole hours for each platform in either input."""
    latest_timestamps = (
        facts.filter("platform_id IS NOT NULL")
        .groupBy("platform_id")
        .agg(
            F.max("utc_timestamp").alias("latest_hour"),
            F.max("loaded_at").alias("latest_loaded_at"),
        )
    )
    known_platforms = platforms.select("platform_id", lit(True).alias("listed"))
    lag_seconds = seconds_between(col("latest_hour"), timestamp_literal(now))
    return latest_timestamps.join(known_platforms, "platform_id", "full").select(
        "platform_id",
        col("listed").isNotNull().alias("in_dimension"),
        "latest_hour",
        "latest_loaded_at",
        floor(lag_seconds / HOUR.seconds).cast("bigint").alias("lag_hours"),
    )
