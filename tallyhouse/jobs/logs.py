"""Parse job logs for errors and load watermark history.

Input lines have ``log_name``, ``line_no`` and ``line_text``. A timestamped line starts a record,
and subsequent lines without a timestamp continue it. The input may be heavily skewed towards one
log, so no step processes a whole log in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    max_by,
    regexp_extract,
    row_number,
    sort_array,
    struct,
    substr,
    substring,
    when,
)

from tallyhouse.functions.parsing import read_time
from tallyhouse.functions.text import escape_angle_brackets, strip_whitespace
from tallyhouse.operators.lookup import join_lookup, measure_lookup
from tallyhouse.operators.merge import upsert
from tallyhouse.operators.running import get_block_id, add_running_aggregate
from tallyhouse.session import create_local_df, materialize
from tallyhouse.sources.text_files import list_files, read_lines, find_hidden_files
from tallyhouse.storage.table import Table, TableSpec
from tallyhouse.storage.warehouse import Warehouse

LOG_TIMESTAMP_PATTERN = r"\A\[\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\]"
LOG_TIMESTAMP_LENGTH = len("[yyyy-MM-dd HH:mm:ss]")
MARK_UPDATE_PATTERN = (
    rf"(?s){LOG_TIMESTAMP_PATTERN} INFO: (Set|Forced) mark ([^ ]+) to (.*)\z"
)

UNREADABLE_LOG_HTML = (
    "<pre>Error: a log whose name starts with an underscore cannot be read</pre><br />"
)

ERROR_DIGESTS = TableSpec(
    "log_error_digests",
    "log_name string, error_count bigint, distinct_errors bigint, digest string, run_no int",
    ("run_no",),
)
# Per file: its size, its number of complete lines, the byte offset of its last line, and the error
# record at the end of its log's complete lines, if any.
READ_POSITIONS = TableSpec(
    "log_read_positions",
    "file_uri string, bytes bigint, lines bigint, settled_bytes bigint, open_error string",
)
LOGGED_MARKS = TableSpec(
    "logged_marks", "log_name string, mark_name string, mark_value string"
)


@dataclass(frozen=True)
class DigestLimits:
    """Limits on the number of recent distinct errors per log and the characters per message."""

    errors: int = 5
    message_length: int = 2000


def is_active_log(log_name: Column) -> Column:
    """Match logs that are neither rotated nor hidden."""
    return log_name.endswith(".log") & ~log_name.rlike(r"(\A|/)\.")


def has_timestamp(line: Column) -> Column:
    return line.rlike(LOG_TIMESTAMP_PATTERN)


def extract_message(record: Column) -> Column:
    """Strip the timestamp and surrounding whitespace from a record."""
    return strip_whitespace(substr(record, lit(LOG_TIMESTAMP_LENGTH + 1)))


def extract_error_records(lines: DataFrame) -> DataFrame:
    """Return ``log_name``, ``first_line_no``, ``last_line_no`` and full ``record`` per error."""
    text = col("line_text")
    is_error = substr(text, lit(LOG_TIMESTAMP_LENGTH + 2)).contains("Error:")
    # Non-error timestamped lines only end the previous record, so avoid shuffling their text.
    pruned_lines = lines.withColumn("dated", has_timestamp(text)).select(
        "log_name",
        "line_no",
        when(col("dated"), struct("line_no", is_error.alias("is_error"))).alias(
            "starts"
        ),
        when(~col("dated") | is_error, text).alias("line_text"),
    )
    with_record_start = add_running_aggregate(
        pruned_lines,
        "head",
        F.max,
        col("starts"),
        keys=["log_name"],
        order=["line_no"],
        block=get_block_id("line_no"),
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))
    return (
        with_record_start.filter("head.is_error")
        .groupBy("log_name", col("head.line_no").alias("first_line_no"))
        .agg(
            F.max("line_no").alias("last_line_no"),
            array_join(sorted_lines["line_text"], "\n").alias("record"),
        )
    )


def distinct_errors(errors: DataFrame) -> DataFrame:
    """Deduplicate errors by log and ``message``, summing their ``occurrences``."""
    return (
        errors.groupBy("log_name", "message")
        .agg(
            F.min("first_line_no").alias("first_line_no"),
            F.sum("occurrences").alias("occurrences"),
        )
        .select("log_name", "first_line_no", "message", "occurrences")
    )


def build_error_digests(
    records: DataFrame, limits: DigestLimits = DigestLimits()
) -> DataFrame:
    """Return error counts and an HTML digest of the latest distinct errors for each log.

    ``records`` is the output of ``extract_error_records``.
    """
    errors = distinct_errors(
        records.withColumns(
            {"message": extract_message(col("record")), "occurrences": lit(1)}
        )
    )
    counts = errors.groupBy("log_name").agg(
        F.sum("occurrences").alias("error_count"), count("*").alias("distinct_errors")
    )
    escaped_message = escape_angle_brackets(
        substring("message", 1, limits.message_length)
    )
    html = concat(lit("<pre>"), escaped_message, lit("</pre><br />")).alias("html")
    # Spark applies a limit on row_number before the shuffle, so each task sends few rows per log.
    recency_window = Window.partitionBy("log_name").orderBy(desc("first_line_no"))
    sorted_errors = sort_array(collect_list(struct("first_line_no", html)))
    digests = (
        errors.withColumn("from_the_end", row_number().over(recency_window))
        .filter(col("from_the_end") <= limits.errors)
        .groupBy("log_name")
        .agg(array_join(sorted_errors["html"], "").alias("digest"))
    )
    return counts.join(digests, "log_name")


def digest_new_errors(
    folder: str, warehouse: Warehouse, limits: DigestLimits = DigestLimits()
) -> DataFrame:
    """Build, store and return digests of the errors logged in ``folder`` since the last run.

    Unchanged files are not opened, previously read splits of a grown file are only counted, and a
    truncated file is reread from the start. An error at the end of a log is reported as is, then
    again in full if it continues. Digests are written before the read positions and keyed by the
    positions table's version, so a retry after a failure in between overwrites the same partition.
    """
    spark = warehouse.spark
    digests = warehouse.table(ERROR_DIGESTS)
    positions = warehouse.table(READ_POSITIONS)
    previous_open_error = F.max(expr("IF(file_size >= bytes, open_error, NULL)"))
    files = materialize(
        list_files(spark, folder)
        .filter(is_active_log(col("name")))
        .join(positions.read(), "file_uri", "left")
        .withColumn("open_error", previous_open_error.over(Window.partitionBy("name")))
    )
    changed_files = files.filter("file_size IS DISTINCT FROM bytes")
    start_offset = expr("IF(file_size > bytes, settled_bytes, 0)")
    lines = read_lines(
        changed_files.drop("open_error"), start_offset
    ).withColumnRenamed("name", "log_name")
    end_offsets = materialize(_get_file_end_offsets(lines))
    errors = materialize(_extract_incremental_errors(lines, changed_files, end_offsets))

    run_partition = (positions.version + 1,)
    unreadable = [
        (name, 1, 1, UNREADABLE_LOG_HTML, *run_partition)
        for name in find_hidden_files(spark, folder, ".log")
    ]
    new_digests = build_error_digests(
        errors.filter("last_line_no > 0"), limits
    ).withColumn("run_no", lit(*run_partition))
    digests.replace_partitions(
        new_digests.union(create_local_df(spark, unreadable, digests.schema)),
        [run_partition],
    )

    open_errors = errors.filter("still_open IS NOT NULL").selectExpr(
        "log_name AS name", "still_open"
    )
    is_resumed = bool_or(isnotnull("whole_lines")).over(Window.partitionBy("name"))
    positions.overwrite(
        files.join(end_offsets, "file_uri", "left")
        .join(open_errors, "name", "left")
        .select(
            "file_uri",
            col("file_size").alias("bytes"),
            expr("coalesce(whole_lines, IF(file_size = bytes, lines, 0)) AS lines"),
            coalesce(
                "before_last", expr("IF(file_size = bytes, settled_bytes, 0)")
            ).alias("settled_bytes"),
            when(is_resumed, col("still_open"))
            .otherwise(col("open_error"))
            .alias("open_error"),
        )
    )
    return digests.read([run_partition]).drop("run_no")


def _get_file_end_offsets(lines: DataFrame) -> DataFrame:
    """Return each file's complete line count (``whole_lines``) and ``last_line`` within its log.

    ``is_cut`` flags an unterminated last line, and ``before_last`` is that line's byte offset.
    """
    # Without a trailing newline the file is one byte short, or two over with a byte order mark.
    is_unterminated = "max(file_size) - sum(line_bytes) IN (-1, 2)"
    return lines.groupBy("log_name", "file_uri").agg(
        F.max("line_no").alias("last_line"),
        expr(f"{is_unterminated} AS is_cut"),
        expr(f"max(file_line_no) - int({is_unterminated}) AS whole_lines"),
        expr("sum(line_bytes) - max_by(line_bytes, line_no) AS before_last"),
    )


def _extract_incremental_errors(
    lines: DataFrame, files: DataFrame, end_offsets: DataFrame
) -> DataFrame:
    """Extract errors from unread lines, prepending the previous run's open error as line 0.

    ``still_open`` holds the complete lines of an error that may continue in a later run.
    """
    log_ends = measure_lookup(
        end_offsets.groupBy("log_name").agg(
            F.max("last_line").alias("last_line"),
            max_by("is_cut", "last_line").alias("is_cut"),
        )
    )
    # A line truncated within its timestamp would look like a continuation of the previous record.
    has_partial_timestamp = expr(
        f"""is_cut AND line_no = last_line
            AND startswith(line_text, '[') AND length(line_text) < {LOG_TIMESTAMP_LENGTH}"""
    )
    new_lines = lines.filter(
        "line_text IS NOT NULL AND file_line_no > IF(file_size > bytes, lines, 0)"
    )
    previous_open_errors = (
        files.selectExpr("name", "0L", "open_error").dropna().distinct()
    )
    records = extract_error_records(
        join_lookup(new_lines, log_ends, ["log_name"])
        .filter(~has_partial_timestamp)
        .select("log_name", "line_no", "line_text")
        .union(previous_open_errors)
    )
    last_line_length = r"length(substring_index(record, '\n', -1))"
    without_last_line = f"left(record, length(record) - {last_line_length} - 1)"
    still_open = f"""CASE WHEN last_line_no = last_line - int(is_cut) THEN record
                          WHEN last_line_no = last_line AND first_line_no < last_line
                          THEN {without_last_line} END"""
    return join_lookup(records, log_ends, ["log_name"]).withColumn(
        "still_open", expr(still_open)
    )


def replay_marks(lines: DataFrame) -> DataFrame:
    """Return the final value and applied, stale and unreadable update counts per log and watermark.

    A forced update resets the watermark and starts a new ``era``. Within an era the watermark is
    the greatest value so far, so its value at any line is a running maximum of (era, value).
    """
    text = col("line_text")
    updates = materialize(
        lines.filter(text.contains(" mark ") & text.rlike(MARK_UPDATE_PATTERN)).select(
            "log_name",
            "line_no",
            (regexp_extract(text, MARK_UPDATE_PATTERN, 1) == "Forced").alias("forced"),
            regexp_extract(text, MARK_UPDATE_PATTERN, 2).alias("mark_name"),
            read_time(regexp_extract(text, MARK_UPDATE_PATTERN, 3)).alias("value"),
        )
    )
    is_valid = col("value").isNotNull()
    keys = ["log_name", "mark_name"]
    window_kwargs = {
        "keys": keys,
        "order": ["line_no"],
        "block": get_block_id("line_no"),
    }
    reset_line_no = when(col("forced") & is_valid, col("line_no"))
    with_era = add_running_aggregate(
        updates, "era", F.max, reset_line_no, **window_kwargs
    )
    candidate = when(is_valid, struct("era", "value"))
    with_watermark = add_running_aggregate(
        with_era, "mark", F.max, candidate, **window_kwargs
    )
    is_applied = col("value") == col("mark.value")
    return with_watermark.groupBy(*keys).agg(
        F.max("mark")["value"].alias("mark_value"),
        count_if(is_applied).alias("applied"),
        count_if(~is_applied).alias("stale"),
        count_if(~is_valid).alias("unreadable"),
    )


def upsert_marks(watermarks: DataFrame, state_table: Table) -> None:
    """Upsert non-null watermarks as strings with second precision."""
    updates = watermarks.filter("mark_value IS NOT NULL").select(
        "log_name", "mark_name", col("mark_value").cast("string")
    )
    state_table.overwrite(
        upsert(state_table.read(), updates, ["log_name", "mark_name"])
    )
