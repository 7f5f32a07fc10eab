"""Pack documents into training sequences using cutting-stock patterns.

Documents longer than a sequence are split into chunks. The planner needs only the histogram of
chunk lengths, whose size is bounded by the sequence length. Chunks are ranked by length and joined
to a table of rank ranges that gives each one its sequence and offset. Ranking tolerates skew: it
is spread over many tasks even if a third of the corpus has the same length.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    pmod,
    repeat,
    row_number,
    sequence,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.llm import cutting_stock
from tallyhouse.llm.arrays import sizes_to_offsets, pack_binary, concat_ranges
from tallyhouse.llm.frames import Columns, select_id_and_text, map_batches
from tallyhouse.llm.text import iter_text_blocks
from tallyhouse.llm.tokens import ENCODED_BLOCK_BYTES, TOKEN_ID_DTYPE, Vocabulary
from tallyhouse.operators.running import get_block_id, add_running_aggregate
from tallyhouse.session import create_local_df, materialize_to_parquet

CHUNK_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"
CHUNKS_PER_BUCKET = 256


class Slot(NamedTuple):
    """Maps a rank range of equal-length chunks to consecutive sequences."""

    length: int
    first_rank: int
    last_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


@dataclass(frozen=True)
class PackingPlan:
    """The chunk size in tokens (``cut``), the number of ``sequences`` and the ``slots`` to fill."""

    cut: int
    sequences: int
    slots: list[Slot]


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of ``capacity`` tokens.

    The linear program has at most ``size_classes`` rows. If there are more distinct lengths, those
    that waste the fewest tokens are rounded up to the next length. If the padding fraction would
    exceed ``max_padding``, documents are split at half the capacity, a quarter, and so on.
    """

    capacity: int = 2048
    size_classes: int = 256
    max_padding: float = 0.01


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    config: PackingConfig = PackingConfig(),
    carry: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Tokenize all documents and assign their chunks to sequences.

    Returns one row per chunk: ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id`` and ``offset``. Sequence ids are consecutive from 0. ``carry`` can reduce a
    chunk's token ids before the shuffle, for example to a checksum.

    A null or empty text encodes to just the end token. Duplicate rows and null ids are packed like
    any others. Chunks of equal length are ranked by a hash of ``doc_id`` and ``start``. Empty input
    produces empty output.
    """
    encode = partial(_encode, vocabulary=vocabulary, capacity=config.capacity)
    encoded = materialize_to_parquet(
        map_batches(select_id_and_text(docs), encode, CHUNK_SCHEMA)
    )
    histogram = np.zeros(config.capacity + 1, np.int64)
    for length, count in encoded.groupBy("length").count().collect():
        histogram[length] = count
    plan = plan_packing(histogram, config)

    chunks = _split_chunks(encoded, plan.cut).withColumn("ids", carry(col("ids")))
    ranked = _rank_chunks(chunks, _split_histogram(histogram, plan.cut))
    # The slot table is small enough to broadcast: each pattern and each length starts at most one
    # run of sequences, regardless of corpus size.
    schema = ", ".join(f"{name} long" for name in Slot._fields)
    slots = broadcast(create_local_df(docs.sparkSession, plan.slots, schema))
    return (
        ranked.join(slots, "length")
        .filter(col("rank").between(col("first_rank"), col("last_rank")))
        .selectExpr(
            *chunks.columns,
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate chunks into sequences with ``n_tokens``, chunk ``offsets`` and token ``ids``.

    The ids are padded to ``capacity`` unless ``n_tokens`` is a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        array_sort(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    pad_hex = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex())
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        concat(token_ids, unhex(repeat(pad_hex, pad_length.cast("int")))).alias("ids"),
    )


def plan_packing(histogram: np.ndarray, config: PackingConfig) -> PackingPlan:
    """Build a packing plan with the largest chunk size that meets the padding limit.

    ``histogram[n]`` is the number of chunks with ``n`` tokens.
    """
    total_tokens = np.arange(len(histogram)) @ histogram
    max_sequences = np.ceil(total_tokens / (config.capacity * (1 - config.max_padding)))
    chunk_size = config.capacity
    while True:
        plan = _plan_chunks(_split_histogram(histogram, chunk_size), chunk_size, config)
        if plan.sequences <= max_sequences or chunk_size == 1:
            return plan
        # The histogram counts chunks already split at the capacity, so smaller sizes must divide it.
        chunk_size = next(
            size
            for size in range(chunk_size // 2, 0, -1)
            if config.capacity % size == 0
        )


def _split_histogram(histogram: np.ndarray, chunk_size: int) -> np.ndarray:
    lengths = np.arange(len(histogram))
    counts = np.zeros_like(histogram)
    np.add.at(counts, lengths % chunk_size, histogram)
    counts[0], counts[chunk_size] = 0, (lengths // chunk_size) @ histogram
    return counts


def _plan_chunks(
    counts: np.ndarray, chunk_size: int, config: PackingConfig
) -> PackingPlan:
    lengths = np.flatnonzero(counts)
    sizes = _compute_size_classes(lengths, counts[lengths], config.size_classes)
    classes = np.searchsorted(sizes, lengths)
    demand = np.zeros(len(sizes), np.int64)
    np.add.at(demand, classes, counts[lengths])

    ranks = (sizes_to_offsets(counts) + 1).tolist()
    queues: list[deque[tuple[int, range]]] = [deque() for _ in sizes]
    for size_class, length in zip(classes, lengths.tolist()):
        queues[size_class].append((length, range(ranks[length], ranks[length + 1])))
    num_sequences, slots = 0, []
    for pattern, repeats in cutting_stock.solve(sizes, demand, config.capacity):
        demands = [(queues[i], int(pattern[i])) for i in np.flatnonzero(pattern)]
        slots += _allocate_slots(demands, range(num_sequences, num_sequences + repeats))
        num_sequences += repeats
    return PackingPlan(chunk_size, num_sequences, slots)


def _compute_size_classes(
    lengths: np.ndarray, counts: np.ndarray, max_classes: int
) -> np.ndarray:
    """Return each size class's maximum length, merging where rounding up adds the least padding."""
    counts = counts.copy()
    while len(lengths) > max_classes:
        merge_index = np.argmin(counts[:-1] * np.diff(lengths))
        counts[merge_index + 1] += counts[merge_index]
        lengths = np.delete(lengths, merge_index)
        counts = np.delete(counts, merge_index)
    return lengths


def _allocate_slots(
    demands: list[tuple[deque[tuple[int, range]], int]], sequences: range
) -> Iterator[Slot]:
    """Yield the slots for one pattern, consuming each size class's queue of lengths and ranks.

    Sequences are allocated in runs that have the same actual chunk length at each position.
    """
    while sequences:
        run_size = max(
            1,
            min(
                len(sequences),
                *(len(queue[0][1]) // needed for queue, needed in demands),
            ),
        )
        offset = 0
        for queue, needed in demands:
            while needed:
                length, ranks = queue.popleft()
                count = min(needed, len(ranks))
                yield Slot(
                    length,
                    ranks[0],
                    ranks[count * run_size - 1],
                    count,
                    sequences[0],
                    offset,
                )
                if len(ranks) > count * run_size:
                    queue.appendleft((length, ranks[count * run_size :]))
                needed, offset = needed - count, offset + count * length
        sequences = sequences[run_size:]


def _rank_chunks(chunks: DataFrame, counts: np.ndarray) -> DataFrame:
    """Rank chunks by length, starting at 1. Each length is salted into small buckets to avoid skew.

    Cumulative bucket sizes are computed without reading the token ids, which are shuffled only once.
    """

    def lookup_by_length(values: np.ndarray) -> Column:
        return expr(f"array({', '.join(f'{value}L' for value in values)})[int(length)]")

    bucket_keys = ["length", "lot"]
    num_buckets = lookup_by_length(counts // CHUNKS_PER_BUCKET + 1)
    salted = chunks.withColumn("lot", pmod(xxhash64("doc_id", "start"), num_buckets))
    bucket_ends = add_running_aggregate(
        salted.groupBy(*bucket_keys).count(),
        "lot_end",
        F.sum,
        col("count"),
        keys=["length"],
        order=["lot"],
        block=get_block_id("lot"),
    )
    row_num = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("doc_id", "start")
    )
    rank = (
        lookup_by_length(sizes_to_offsets(counts))
        + col("lot_end")
        - col("count")
        + row_num
    )
    return salted.join(bucket_ends, bucket_keys).withColumn("rank", rank)


def _split_chunks(chunks: DataFrame, chunk_size: int) -> DataFrame:
    offset = col("skipped")
    token_bytes = TOKEN_ID_DTYPE.itemsize
    split_offsets = explode(sequence(lit(0), col("length") - 1, lit(chunk_size))).alias(
        "skipped"
    )
    length = least(lit(chunk_size), col("length") - offset)
    return chunks.select("*", split_offsets).select(
        "doc_id",
        (col("start") + offset).alias("start"),
        length.alias("length"),
        substring("ids", offset * token_bytes + 1, length * token_bytes).alias("ids"),
        "doc_tokens",
    )


def _encode(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, capacity: int
) -> Iterator[Columns]:
    """Tokenize each text into chunks of ``capacity`` tokens plus a remainder, one row per chunk."""
    for batch in batches:
        for rows, texts in iter_text_blocks(batch["text"], ENCODED_BLOCK_BYTES):
            ids, bounds = vocabulary.encode(texts)
            counts = -(-np.diff(bounds) // capacity)
            doc_indices = np.repeat(np.arange(len(texts)), counts)
            starts = concat_ranges(0, counts) * capacity
            chunk_bounds = np.append(bounds[doc_indices] + starts, len(ids))
            yield {
                "doc_id": batch["doc_id"][rows].take(doc_indices),
                "start": starts,
                "length": np.diff(chunk_bounds),
                "ids": pack_binary(ids, chunk_bounds),
                "doc_tokens": np.diff(bounds)[doc_indices],
            }
