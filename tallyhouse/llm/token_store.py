"""File storage for a tokenized corpus, with random access to individual tokens.

Each task writes one file for its ``doc_id`` range. A file is a sequence of segments, and each
segment stores complete documents as little-endian 64-bit words::

    document count
    document ids; id null flags; token offsets
    tokens as directly addressable codes

The ``segments`` Parquet manifest next to the files records each segment's location and global
token offset. Every task attempt writes to a unique file name, and only attempts that Spark
accepted enter the manifest, so partial output from a lost executor is never visible to readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence, spark_partition_id

from tallyhouse.llm import addressable_codes
from tallyhouse.llm.addressable_codes import WORD_DTYPE, DirectlyAddressableCodes
from tallyhouse.llm.arrays import pack_binary, run_start_mask
from tallyhouse.llm.frames import (
    Columns,
    select_id_and_text,
    map_batches,
    text_checksum,
)
from tallyhouse.llm.text import iter_text_blocks
from tallyhouse.llm.tokens import ENCODED_BLOCK_BYTES, Vocabulary
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.operators.running import add_running_aggregate
from tallyhouse.session import materialize
from tallyhouse.storage.files import Folder

SEGMENT_MANIFEST_SCHEMA = (
    "part int, file string, byte_offset long, n_bytes long, n_docs long, n_tokens long"
)
TOKENS_PER_TASK = 64 << 20
# Bucket size in tokens. Positions are matched to segments with an equi-join on the bucket.
STRETCH = 1 << 20


@dataclass(frozen=True)
class Segment:
    """The documents in one segment. Document ``i`` starts at token ``bounds[i]`` of ``codes``."""

    doc_ids: pa.Array
    bounds: np.ndarray
    codes: DirectlyAddressableCodes

    @classmethod
    def open(
        cls, folder: str, file_name: str, byte_offset: int, n_bytes: int
    ) -> Segment:
        """Memory-map a segment, or fetch it from remote storage. Does not require Spark."""
        filesystem, root = _resolve_file_system(folder)
        with filesystem.open_input_file(f"{root}/{file_name}") as stream:
            stream.seek(byte_offset)
            words = np.frombuffer(stream.read_buffer(n_bytes), "<i8")
        n_docs = int(words[0])
        ids, null_flags, offsets, codes = np.split(
            words[1:], [n_docs, 2 * n_docs, 3 * n_docs + 1]
        )
        return cls(
            pa.array(ids, mask=null_flags != 0),
            offsets,
            DirectlyAddressableCodes(codes.view(WORD_DTYPE)),
        )


@dataclass(frozen=True)
class TokenStore:
    """A token store in ``folder``, which Spark and Arrow must be able to access on all executors."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(cls, docs: DataFrame, vocabulary: Vocabulary, folder: str) -> TokenStore:
        """Tokenize each document in full and write the token ids in ascending ``doc_id`` order.

        Null or empty text produces only the end-of-document id. Null ids sort first. Rows with
        duplicate ids are all stored, ordered by text checksum. Empty input creates an empty store.
        Raises ``FileExistsError`` if the folder already contains a store.
        """
        spark = docs.sparkSession
        store = cls(spark, Folder(spark, folder).path)
        if Folder(spark, store._table).exists():
            raise FileExistsError(f"{folder} already holds a token store")
        sort_keys = ("doc_id", "check")
        sorted_docs = (
            select_id_and_text(docs)
            .withColumn("check", text_checksum())
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select(spark_partition_id().alias("part"), "doc_id", "text")
        )
        write_partition = partial(
            _write_part, vocabulary=vocabulary, folder=store.folder
        )
        with_end_offsets = add_running_aggregate(
            materialize(
                map_batches(sorted_docs, write_partition, SEGMENT_MANIFEST_SCHEMA)
            ),
            "end",
            F.sum,
            col("n_tokens"),
            keys=[],
            order=["byte_offset"],
            block=col("part"),
        )
        segments = with_end_offsets.withColumn(
            "start", col("end") - col("n_tokens")
        ).drop("end")
        segments.hint("rebalance").write.parquet(store._table)
        return store

    @property
    def _table(self) -> str:
        return f"{self.folder}/segments"

    def segments(self) -> DataFrame:
        return self.spark.read.schema(f"{SEGMENT_MANIFEST_SCHEMA}, start long").parquet(
            self._table
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids``."""
        segments = self.segments()
        (total_tokens,) = segments.agg(F.sum("n_tokens")).first()
        n_partitions = (
            total_tokens or 0
        ) // TOKENS_PER_TASK + self.spark.sparkContext.defaultParallelism
        return map_batches(
            segments.repartition(n_partitions, "start"),
            partial(_read_documents, folder=self.folder),
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the ``token_id`` at each corpus ``position``, or null if it is out of range."""
        first = col("start")
        last = col("start") + col("n_tokens") - 1
        segment_buckets = self.segments().withColumn(
            "stretch", explode(sequence(floor(first / STRETCH), floor(last / STRETCH)))
        )
        requested = positions.select(col("position").cast("long"))
        with_segments = (
            requested.distinct()
            .withColumn("stretch", floor(col("position") / STRETCH))
            .join(segment_buckets, "stretch")
            .filter(col("position").between(first, last))
            .repartition("start")
            .sortWithinPartitions("position")
        )
        read_tokens = partial(_read_tokens, folder=self.folder)
        tokens = map_batches(with_segments, read_tokens, "position long, token_id long")
        return join_lookup(requested, tokens, ["position"], "left")


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:") or "://" not in folder:
        return fs.LocalFileSystem(use_mmap=True), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _write_part(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, folder: str
) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    partition_id = first_batch["part"][0].as_py()
    file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.dac"
    filesystem, root = _resolve_file_system(folder)
    filesystem.create_dir(root)
    with filesystem.open_output_stream(f"{root}/{file_name}") as stream:
        for batch in chain([first_batch], batches):
            for rows, texts in iter_text_blocks(batch["text"], ENCODED_BLOCK_BYTES):
                ids, offsets = vocabulary.encode(texts)
                byte_offset = stream.tell()
                stream.write(_encode_segment_header(batch["doc_id"][rows], offsets))
                stream.write(addressable_codes.encode(ids))
                yield {
                    "part": [partition_id],
                    "file": [file_name],
                    "byte_offset": [byte_offset],
                    "n_bytes": [stream.tell() - byte_offset],
                    "n_docs": [len(texts)],
                    "n_tokens": [len(ids)],
                }


def _encode_segment_header(doc_ids: pa.Array, offsets: np.ndarray) -> bytes:
    null_flags = doc_ids.is_null().to_numpy(zero_copy_only=False)
    fields = [[len(doc_ids)], doc_ids.fill_null(0).to_numpy(), null_flags, offsets]
    return np.concatenate(fields, dtype="<i8").tobytes()


def _open_segment(folder: str, entry: dict) -> Segment:
    return Segment.open(folder, entry["file"], entry["byte_offset"], entry["n_bytes"])


def _read_documents(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[Columns]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        segment = _open_segment(folder, entry)
        yield {
            "doc_id": segment.doc_ids,
            "start": entry["start"] + segment.bounds[:-1],
            "n_tokens": np.diff(segment.bounds),
            "ids": pack_binary(segment.codes.decode(), segment.bounds),
        }


def _read_tokens(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[Columns]:
    for batch in batches:
        run_starts = np.flatnonzero(run_start_mask(batch["start"].to_numpy()))
        positions_by_segment = np.split(batch["position"].to_numpy(), run_starts[1:])
        for entry, positions in zip(
            batch.take(run_starts).to_pylist(), positions_by_segment
        ):
            codes = _open_segment(folder, entry).codes
            yield {
                "position": positions,
                "token_id": codes.at(positions - entry["start"]),
            }
