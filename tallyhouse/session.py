"""Spark session settings, shared scratch storage, size estimates and local DataFrame creation."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.storage.files import ScratchFolder

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Most joins feed an aggregation; split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of each column operation costs more than the operation itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Share the codegen cache across all micro-batches and streaming queries.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    # Hadoop spawns a process for every local file it creates, so skip checksum files.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"
TASK_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Spark lists up to this many paths on the driver without launching a job.
PARALLEL_LISTING_THRESHOLD = 32
# IDs and hashes use up to 15 times more space in a sort or hash table than in a shuffle.
SMALL_TASK_BYTES = 8 << 20
# Caps the task count when Spark estimates an input of unknown size as effectively infinite.
MAX_SMALL_TASKS = 1 << 15

_scratch_roots: dict[str, str] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    if master and _is_local(master):
        builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def _is_local(master: str) -> bool:
    return master.startswith("local")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session, whose executors share its disk, may do without the setting.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not _is_local(context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="tallyhouse-")
        )
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path on shared storage that is deleted when the application exits."""
    checkpoint_dir = get_checkpoint_folder(spark)
    if checkpoint_dir not in _scratch_roots:
        _scratch_roots[checkpoint_dir] = ScratchFolder(spark, checkpoint_dir).path
    return f"{_scratch_roots[checkpoint_dir]}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    get_checkpoint_folder(rows.sparkSession)
    # Assign new attribute IDs; otherwise Spark may fail to join the result back to its source.
    return rows.toDF(*rows.columns).checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet. Use instead of ``materialize`` for fact-sized data.

    Parquet has slightly more setup overhead than a checkpoint, but is much faster to read back
    and supports column pruning.
    """
    scratch_dir = new_scratch_folder(rows.sparkSession)
    rows.write.parquet(scratch_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregate ``metrics`` in the same pass."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *aggregates)), observation.get


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def limit_listing_parallelism(
    spark: SparkSession, num_paths: int | None = None
) -> AbstractContextManager:
    """Cap file listing parallelism, as the default task per path costs more than the listing."""
    if num_paths is not None and num_paths <= PARALLEL_LISTING_THRESHOLD:
        return nullcontext()
    parallelism = spark.sparkContext.defaultParallelism
    return session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def compute_in_small_tasks(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with a bounded task size, scaling the task count with the input.

    Intended for aggregations and joins on high-cardinality keys. Spark sizes tasks by compressed
    bytes and divides the cores among union branches, so one task may get ten million keys. It
    also estimates column sizes from file sizes, so automatic broadcast joins are restricted here
    to those based on runtime statistics. Lower session limits take precedence, and ``rows`` is
    returned unchanged if its entire input fits in one task.
    """
    spark = rows.sparkSession
    num_tasks = estimate_input_bytes(rows) // SMALL_TASK_BYTES
    if not num_tasks:
        return rows
    static_broadcast_key = "spark.sql.autoBroadcastJoinThreshold"
    aqe_broadcast_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    sizes = {
        name: spark.conf.get(name) for name in (SPLIT_SIZE_SETTING, TASK_SIZE_SETTING)
    }
    sizes[aqe_broadcast_key] = spark.conf.get(
        aqe_broadcast_key, spark.conf.get(static_broadcast_key)
    )
    settings = {
        name: min(_parse_bytes(spark, size), SMALL_TASK_BYTES)
        for name, size in sizes.items()
    }
    num_partitions = max(
        int(spark.conf.get(PARTITIONS_SETTING)), min(num_tasks, MAX_SMALL_TASKS)
    )
    with session_settings(
        spark,
        {**settings, static_broadcast_key: -1, PARTITIONS_SETTING: num_partitions},
    ):
        return materialize_to_parquet(rows)


def limit_split_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap the file split size at ``SMALL_TASK_BYTES``, keeping any lower limit.

    Parquet row groups cannot be split, so a task may still read one larger row group.
    """
    split_bytes = min(
        _parse_bytes(spark, spark.conf.get(SPLIT_SIZE_SETTING)), SMALL_TASK_BYTES
    )
    return session_settings(spark, {SPLIT_SIZE_SETTING: split_bytes})


def _parse_bytes(spark: SparkSession, size: str) -> int:
    """Parse a size such as ``16m`` into bytes. Negative values mean disabled and return -1."""
    java_utils = spark._jvm.org.apache.spark.network.util.JavaUtils
    return -1 if size.startswith("-") else java_utils.byteStringAsBytes(size)


def estimate_plan_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, derived from the source file sizes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of ``rows`` from the leaf nodes of its optimized plan."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def as_schema(schema: StructType | str) -> StructType:
    """Return ``schema`` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of control rows, using Arrow to get a local relation of known size."""
    schema = as_schema(schema).toNullable()
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
