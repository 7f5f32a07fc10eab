"""Load downloaded exchange rate files, check their completeness and convert spend.

Files are read from a folder or passed as rows of ``file_name``, ``line_no`` and ``line_text``.
Each file contains one base currency's rates for one date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    from_csv,
    lit,
    sequence,
    substring,
    substring_index,
    when,
)

from tallyhouse.functions.parsing import (
    DATE_PATTERN,
    TIMESTAMP_PATTERN,
    UNSIGNED_DECIMAL_PATTERN,
    is_full_match,
    parse_as,
    read_time,
)
from tallyhouse.functions.time_ids import date_sid, sid_to_timestamp, date_to_sid
from tallyhouse.operators.aggregate import latest
from tallyhouse.operators.layout import one_file_per_partition
from tallyhouse.operators.running import join_as_of
from tallyhouse.sources.landing import build_text_schema
from tallyhouse.sources.text_files import list_files
from tallyhouse.storage.table import Table, TableSpec
from tallyhouse.storage.warehouse import Warehouse

FILE_NAME_PATTERN = r"currency_rate-(?!0000)\d{8}-[A-Z]{3}\.csv"
FIELDS = ("base", "currency", "last_updated", "exchange_rate", "ask")
# The files are unquoted, so the quote character is set to a code point that never appears in text.
UNQUOTED_CSV = {"quote": "\uffff", "escape": "\uffff"}

CURRENCY_RATES = TableSpec(
    "currency_rates",
    """date_sid int, rate_date timestamp_ntz, base string, currency string, exchange_rate float,
       last_updated timestamp_ntz""",
    ("date_sid",),
)


def _with_file_metadata(df: DataFrame) -> DataFrame:
    """Keep rows with a valid file name and add ``rate_date``, ``date_sid`` and ``file_base``."""
    file_date_sid = substring(
        "file_name", len("currency_rate-") + 1, len("YYYYMMDD")
    ).try_cast("int")
    return (
        df.filter(is_full_match(col("file_name"), FILE_NAME_PATTERN))
        .withColumns(
            {
                "date_sid": file_date_sid,
                "file_base": substring("file_name", -len("USD.csv"), 3),
            }
        )
        .withColumn("rate_date", sid_to_timestamp(col("date_sid")))
        .filter("rate_date IS NOT NULL")
    )


def summarise_rate_files(lines: DataFrame) -> DataFrame:
    """Return one row per file, with ``quotes`` counting the non-empty lines after the header."""
    quote_count = expr("count_if(line_no > 1 AND line_text != '')").alias("quotes")
    return _with_file_metadata(lines.groupBy("file_name").agg(quote_count))


def split_quote_lines(lines: DataFrame) -> DataFrame:
    """Split each non-empty line after the header into five string fields and add file metadata."""
    fields = from_csv(
        "line_text", build_text_schema(FIELDS).simpleString(), UNQUOTED_CSV
    )
    quote_lines = _with_file_metadata(lines.filter("line_no > 1 AND line_text != ''"))
    return (
        quote_lines.withColumn("fields", fields).select("*", "fields.*").drop("fields")
    )


def read_rate_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the CSV file names under ``folder`` and their quotes, as in ``split_quote_lines``."""
    file_names = list_files(spark, folder).select(
        substring_index("path", "/", -1).alias("file_name")
    )
    reader = spark.read.options(**UNQUOTED_CSV, header=True, recursiveFileLookup=True)
    quotes = reader.csv(folder, build_text_schema(FIELDS)).select(
        "*", "_metadata.file_name"
    )
    return file_names, _with_file_metadata(quotes)


def parse_rates(files: DataFrame, quotes: DataFrame) -> DataFrame:
    """Parse all quotes and add an identity rate of 1 for each file's base currency."""
    parsed_rates = quotes.select(
        "date_sid",
        "rate_date",
        "base",
        "currency",
        parse_as(col("exchange_rate"), UNSIGNED_DECIMAL_PATTERN, "float").alias(
            "exchange_rate"
        ),
        read_time(col("last_updated"), f"{TIMESTAMP_PATTERN}|{DATE_PATTERN}").alias(
            "last_updated"
        ),
    )
    identity_rates = files.select(
        "date_sid",
        "rate_date",
        "file_base",
        "file_base",
        lit(1).cast("float"),
        "rate_date",
    )
    return parsed_rates.union(identity_rates)


def load_rates(
    file_names: DataFrame,
    quotes: DataFrame,
    warehouse: Warehouse,
    start: date | None = None,
    end: date | None = None,
) -> Table:
    """Load the rates from ``start`` to ``end`` into the rate table, writing one file per date.

    ``file_names`` lists every ``file_name``, including files with no quotes. If ``start`` is
    omitted, the load resumes after the latest stored date. Fully loaded dates are skipped unless
    both ``start`` and ``end`` are given.
    """
    rates_table = warehouse.table(CURRENCY_RATES)
    stored_dates = [day for (day,) in rates_table.partitions]
    start_sid = date_to_sid(start) if start else max(stored_dates, default=0) + 1
    in_date_range = col("date_sid") >= start_sid
    if end:
        in_date_range &= col("date_sid") <= date_to_sid(end)
    files = _with_file_metadata(file_names.select("file_name").distinct())
    rates = parse_rates(files, quotes).filter(in_date_range)
    if not (start and end) and any(day >= start_sid for day in stored_dates):
        currency_count = files.agg(count_distinct("file_base")).first()[0]
        stored_counts = (
            rates_table.read().filter(in_date_range).groupBy("date_sid").count()
        )
        rates = rates.join(
            stored_counts.filter(col("count") == currency_count**2),
            "date_sid",
            "left_anti",
        )
    rates_table.replace_partitions(rates, layout=one_file_per_partition)
    warehouse.load_state.record_run("currency_rate_load")
    return rates_table


def check_daily_completeness(lines: DataFrame) -> DataFrame:
    """Report whether each date in the files' date range has all n * n rates for n currencies."""
    files = summarise_rate_files(lines)
    calendar = files.agg(
        F.min("rate_date").cast("date").alias("first"),
        F.max("rate_date").cast("date").alias("last"),
        count_distinct("file_base").alias("currencies"),
    ).select(explode(sequence("first", "last")).alias("day"), "currencies")
    daily_counts = files.groupBy("date_sid").agg(
        count("*").alias("file_count"), F.sum(col("quotes") + 1).alias("rate_rows")
    )
    return (
        calendar.withColumn("date_sid", date_sid(col("day")))
        .join(daily_counts, "date_sid", "left")
        .fillna(0, ["file_count", "rate_rows"])
        .selectExpr(
            "date_sid",
            "file_count",
            "rate_rows",
            "currencies * currencies AS expected_rows",
            "rate_rows != currencies * currencies AS needs_reload",
        )
    )


def get_conversion_rates(lines: DataFrame, target_currency: str) -> DataFrame:
    """Return the last valid ``rate`` to ``target_currency`` per source currency and date."""
    quotes = (
        split_quote_lines(
            lines.filter(col("line_text").contains(f",{target_currency},"))
        )
        .filter(
            (col("base") == col("file_base")) & (col("currency") == target_currency)
        )
        .select(
            col("base").alias("currency"),
            "date_sid",
            "line_no",
            parse_as(col("exchange_rate"), UNSIGNED_DECIMAL_PATTERN, "double").alias(
                "rate"
            ),
        )
    )
    return latest(
        quotes.filter("rate > 0"), ["currency", "date_sid"], ["line_no"]
    ).drop("line_no")


def convert_spend(
    facts: DataFrame, lines: DataFrame, target_currency: str = "USD"
) -> DataFrame:
    """Return daily spend per platform in ``target_currency``, at the latest rate as of each day.

    Spend is first summed exactly per currency, so only the totals are joined and converted.
    """
    spend_totals = facts.groupBy("utc_date_sid", "platform_id", "currency").agg(
        F.sum("tot_spend").alias("spend"), count("tot_spend").alias("spending_rows")
    )
    spend_with_rates = join_as_of(
        spend_totals,
        get_conversion_rates(lines, target_currency),
        keys=["currency"],
        at="utc_date_sid",
        since="date_sid",
        block=lambda day: day,
    ).withColumn(
        "rate", when(col("currency") == target_currency, 1.0).otherwise(col("rate"))
    )
    return spend_with_rates.groupBy("utc_date_sid", "platform_id").agg(
        expr("sum(spend * rate)").alias(f"spend_{target_currency.lower()}"),
        expr("sum(IF(rate IS NULL, 0, spending_rows))").alias("converted_rows"),
        expr("sum(IF(rate IS NULL, spending_rows, 0))").alias("unrated_rows"),
    )
