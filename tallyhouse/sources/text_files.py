"""Read text files of any size in parallel as numbered lines.

A logical file is either a plain file or, on storage without append support, a ``<key>=<name>``
directory of segments whose file names sort in write order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lit,
    regexp_extract,
    replace,
    substr,
    url_decode,
    when,
)

from tallyhouse.operators.lookup import join_lookup
from tallyhouse.session import (
    limit_listing_parallelism,
    create_local_df,
    materialize_to_parquet,
)
from tallyhouse.storage.files import Folder, escape_glob

SEGMENT_PATH_PATTERN = r"\A(.*/)?\w+=([^/]+)/[^/]+\z"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively, returning ``file_uri``, ``path``, ``file_size`` and ``name``.

    ``name`` identifies the logical file by its path relative to ``folder``.
    """
    with limit_listing_parallelism(spark):
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(folder)
        )
    relative_path = substr("path", lit(len(Folder(spark, folder).path) + 2))
    parent_dir, encoded_name = (
        regexp_extract(relative_path, SEGMENT_PATH_PATTERN, group) for group in (1, 2)
    )
    logical_name = when(encoded_name == "", relative_path).otherwise(
        concat(parent_dir, url_decode(replace(encoded_name, lit("+"), lit("%2B"))))
    )
    return files_df.select(
        col("_metadata.file_path").alias("file_uri"),
        "path",
        col("length").alias("file_size"),
        logical_name.alias("name"),
    )


def find_hidden_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Find files ending in ``suffix`` that Spark skips because their names start with '_'."""
    root, matches, depth_glob = Folder(spark, folder), [], ""
    while root.has(f"{depth_glob}*"):
        matches += root.find(f"{depth_glob}_*{suffix}")
        depth_glob += "*/"
    return [name for name in matches if "=" not in name.rpartition("/")[2]]


def read_lines(files_df: DataFrame, known_bytes: Column | int = 0) -> DataFrame:
    """Return one row per line of the listed files, including the columns of ``files_df``.

    ``line_no`` counts from 1 across the given segments of a logical file, and ``file_line_no``
    within each physical file. A task sees only its own split, so each split's line offset is
    computed from a running total of line counts.

    ``known_bytes`` is the byte offset up to which the caller has already processed each file.
    Splits that end before it are only counted: their lines have ``line_bytes``, but their
    ``line_text`` is null.
    """
    spark = files_df.sparkSession
    files = files_df.select(
        "path", "file_uri", lit(known_bytes).alias("known")
    ).collect()
    with limit_listing_parallelism(spark, len(files)):
        text_df = spark.read.text(
            [escape_glob(file.path) for file in files], lineSep="\n"
        )
    raw_lines_df = text_df.selectExpr(
        "_metadata.file_path AS file_uri",
        "_metadata.file_block_start AS _split",
        "_metadata.file_block_start + _metadata.file_block_length AS _split_end",
        "monotonically_increasing_id() AS _read_order",
        "octet_length(value) + 1 AS line_bytes",
        "value",
    )
    resume_offsets = [(file.file_uri, file.known) for file in files if file.known]
    offsets_df = create_local_df(
        spark, resume_offsets, "file_uri string, _known bigint"
    )
    lines_df = materialize_to_parquet(
        join_lookup(raw_lines_df, offsets_df, ["file_uri"], "left")
        .withColumn("line_text", expr("IF(_split_end < _known, NULL, value)"))
        .drop("value", "_split_end", "_known")
    )

    def get_line_offset(window: WindowSpec) -> Column:
        return F.sum("_lines").over(window) - col("_last")

    splits_df = (
        lines_df.groupBy("file_uri", "_split")
        .agg(count("*").alias("_lines"), F.max("_read_order").alias("_last"))
        .join(files_df, "file_uri")
        .withColumns(
            {
                "_text_shift": get_line_offset(
                    Window.partitionBy("name").orderBy("path", "_split")
                ),
                "_file_shift": get_line_offset(
                    Window.partitionBy("name", "path").orderBy("_split")
                ),
            }
        )
    )
    return join_lookup(lines_df, splits_df, ["file_uri", "_split"]).select(
        *files_df.columns,
        (col("_read_order") + col("_text_shift")).alias("line_no"),
        (col("_read_order") + col("_file_shift")).alias("file_line_no"),
        "line_bytes",
        "line_text",
    )
