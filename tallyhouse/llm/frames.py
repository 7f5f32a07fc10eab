"""Shared Spark helpers for the corpus operators: Arrow batch processing and document keys."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from math import ceil
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

import tallyhouse
from tallyhouse.llm.arrays import run_start_mask
from tallyhouse.llm.text import BLOCK_BYTES, iter_text_blocks
from tallyhouse.session import as_schema, new_scratch_folder
from tallyhouse.storage.files import Folder

Columns = dict[str, pa.Array | np.ndarray | list]

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20
# A shuffle writes, transfers and rereads every text, so a few repeated scans are cheaper.
MAX_READS = 4

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size.

    Batches are kept small because each is copied several times off-heap on its way to Python.
    A batch size already configured on the session is not overridden.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    package = Path(tallyhouse.__file__).parent
    archive = io.BytesIO()
    # If the package is not a directory, it was already submitted with the application as an archive.
    if package.is_dir():
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in sorted(package.rglob("*.py")):
                zip_file.writestr(
                    str(module.relative_to(package.parent)), module.read_bytes()
                )
        folder = Folder(spark, new_scratch_folder(spark))
        folder.create("tallyhouse-modules.zip", archive.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/tallyhouse-modules.zip")
    _prepared_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, casting the column dicts it yields to ``schema``."""
    prepare_workers(df.sparkSession)
    spark_schema = as_schema(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(filter(len, batches)):
            yield from pa.table(columns, arrow_schema).to_batches()
        # Python workers are reused across tasks, so release unused memory for later stages.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[str], Column]:
    """Build an Arrow UDF that applies ``func`` to blocks of whole texts, treating null as empty."""
    prepare_workers(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for _, block in iter_text_blocks(texts, block_bytes)]
        )

    return lambda col_name: arrow_udf(apply, return_type)(col(col_name).cast("string"))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch input sorted by ``key``, yielding tables of complete groups and the group offsets.

    Unlike ``applyInArrow``, this yields many small groups at once. The caller is responsible for
    bounding the group size.
    """
    pending_group = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if pending_group is not None:
            table = pa.concat_tables([pending_group, table])
        group_starts = np.flatnonzero(run_start_mask(table[key].to_numpy()))
        if len(group_starts) > 1:
            yield table.slice(0, group_starts[-1]), group_starts
        if len(group_starts):
            pending_group = table.slice(group_starts[-1])
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )


def limit_task_bytes(texts: DataFrame, max_bytes: int) -> DataFrame:
    """Limit the output of ``select_id_and_text`` to roughly ``max_bytes`` of text per task.

    Spark cannot split a Parquet row group, so partition sizes are measured first. If the largest
    is at most ``MAX_READS`` times the limit, several tasks scan the same rows and each keeps one
    hash split. Beyond that, the data is repartitioned. Individual texts are never split.
    """
    sizes = texts.groupBy(spark_partition_id()).agg(
        F.sum(octet_length("text")).alias("bytes")
    )
    largest_bytes, total_bytes = sizes.agg(F.max("bytes"), F.sum("bytes")).first()
    num_splits = ceil((largest_bytes or 0) / max_bytes)
    if num_splits <= 1:
        return texts
    row_hash = xxhash64("doc_id", "text")
    if num_splits > MAX_READS:
        # Round-robin repartitioning would sort the texts first. Adding the partition id as a key
        # keeps exact duplicates spread across partitions.
        return texts.repartition(
            ceil(total_bytes / max_bytes), row_hash, spark_partition_id()
        )
    split_id = pmod(row_hash, num_splits)
    return reduce(
        DataFrame.union, [texts.filter(split_id == i) for i in range(num_splits)]
    )


def text_checksum() -> Column:
    """Hash ``text`` to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64(coalesce("text", lit("")))


def is_same_document(docs: DataFrame, doc_keys: DataFrame) -> Column:
    """Build the join condition matching ``docs`` to ``found_id`` and ``found_check``."""
    checksum = xxhash64(coalesce(docs["text"], lit("")))
    return docs["doc_id"].eqNullSafe(doc_keys["found_id"]) & (
        checksum == doc_keys["found_check"]
    )
