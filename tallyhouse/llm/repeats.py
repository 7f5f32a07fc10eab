"""Exact substring deduplication of a corpus using longest-previous-factor arrays.

A single suffix array would be eight times the size of the corpus. Instead, suffixes are partitioned
by content, so that all potential matches end up in the same small suffix array:

1. Split texts into segments whose windows share an anchor (see ``minimizers``) and count only the
   anchors. A segment with a unique anchor has no repeats, so its bytes are never shuffled.
2. Deduplicate identical segments, keeping the first, so a million copies cost the same as two.
3. Concatenate each anchor's segments in corpus order, batched with those of other anchors, and
   build a suffix array to get each window's longest previous factor.
4. Split any anchor with too many segments into several slices, and repeat these steps with wider
   anchors for the first occurrence of each window in a slice. At the maximum width an anchor is a
   whole window, so step 2 reduces it to one segment.

The corpus is ordered by ``doc_id``, nulls first; rows with the same id are consecutive.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    run_start_mask,
    iter_batch_slices,
    unpack_binary,
)
from tallyhouse.llm.frames import (
    Columns,
    select_id_and_text,
    map_batches,
    rebatch_by_group,
)
from tallyhouse.llm.minimizers import Segments, compute_segments
from tallyhouse.llm.suffix_array import SuffixArray
from tallyhouse.llm.text import iter_text_blocks
from tallyhouse.operators.lookup import MeasuredLookup, join_lookup, measure_lookup
from tallyhouse.session import materialize_to_parquet

HASHED_BLOCK_BYTES = 1 << 16
SUFFIX_ARRAY_BYTES = 1 << 16
LOCATION_COLUMNS = ("doc_id", "row", "start")
SEGMENT_SCHEMA = """doc_id long, row long, start long, end long,
             anchor long, seen int, digest binary, bytes binary"""


@dataclass(frozen=True)
class RepeatRule:
    """Settings for removing substrings of ``length`` bytes that occur earlier in the corpus.

    If ``keep_first`` is false, the first occurrence is removed too. ``slice_segments`` limits the
    segments per anchor in a single suffix array, and does not affect the result.
    """

    length: int = 400
    keep_first: bool = True
    slice_segments: int = 1024

    @property
    def anchor_widths(self) -> list[int]:
        return [max(self.length // 3, 1), self.length - self.length // 12, self.length]


def remove_repeats(docs: DataFrame, rule: RepeatRule = RepeatRule()) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` byte spans and the ``kept`` bytes per row.

    Texts are processed as UTF-8 bytes, so a span boundary may split a character. Substrings never
    cross documents, may overlap, and are all matched against the original input. A null text is
    treated as empty. A duplicate row counts as another occurrence of its text.
    """
    # Including doc_id gives copies different keys, avoiding skew. Collisions only add candidates.
    texts = select_id_and_text(docs).select(
        "doc_id", xxhash64("doc_id", "text").alias("key"), col("text").cast("binary")
    )
    first_pass_args = {"length": rule.length, "width": rule.anchor_widths[0]}
    anchors = materialize_to_parquet(
        map_batches(
            texts,
            partial(_extract_anchors, **first_pass_args),
            "key long, anchor long, seen int",
        )
    )
    shared_anchors = _find_shared_anchors(anchors, rule)
    candidates = materialize_to_parquet(
        join_lookup(anchors, shared_anchors, ["anchor"])
        .groupBy("key")
        .agg(collect_set("anchor").alias("shared"))
    )
    candidate_keys = measure_lookup(candidates.select("key")).for_join
    candidate_docs = materialize_to_parquet(
        texts.join(candidate_keys, "key", "semi")
        .join(candidates.hint("merge"), "key")
        .withColumn("row", monotonically_increasing_id())
    )
    segments = materialize_to_parquet(
        map_batches(
            candidate_docs,
            partial(_extract_shared_segments, **first_pass_args),
            SEGMENT_SCHEMA,
        )
    )
    spans = _find_repeated_spans(segments, shared_anchors, rule, rule.anchor_widths[1:])

    spans_type = "array<struct<start: long, end: long>>"
    removal = arrow_udf(_remove_spans, f"struct<removed: {spans_type}, kept: binary>")(
        "text", "edges"
    )
    edges = spans.groupBy("row").agg(
        expr("flatten(collect_list(array(start, end))) AS edges")
    )
    base_cols = ["doc_id", octet_length("text").cast("long").alias("n_bytes")]
    deduplicated = candidate_docs.join(edges, "row", "left").select(
        *base_cols, removal.alias("cut")
    )
    unchanged = texts.join(candidate_keys, "key", "anti").select(
        *base_cols, array().cast(spans_type), "text"
    )
    return deduplicated.select("doc_id", "n_bytes", "cut.*").union(unchanged)


def _find_shared_anchors(segments: DataFrame, rule: RepeatRule) -> MeasuredLookup:
    """Return the anchors that occur more than once, each with its number of ``slices``."""
    anchor_counts = (
        segments.groupBy("anchor").agg(F.sum("seen").alias("seen")).filter("seen > 1")
    )
    n_slices = ceil(col("seen") / rule.slice_segments).alias("slices")
    return measure_lookup(
        anchor_counts.select("anchor", n_slices), is_sliced=F.max("slices") > 1
    )


def _find_repeated_spans(
    segments: DataFrame,
    shared_anchors: MeasuredLookup,
    rule: RepeatRule,
    wider: list[int],
) -> DataFrame:
    """Return spans (``row``, ``start``, ``end``) that together cover all bytes to remove."""
    duplicate_digests = measure_lookup(
        segments.groupBy("digest")
        .agg(
            count("*").alias("copies"), F.min(struct(*LOCATION_COLUMNS)).alias("first")
        )
        .filter("copies > 1")
        .selectExpr("digest", "first.row AS first_row", "first.start AS first_start")
    )
    span_cols = ["row", "start", "end"]
    is_later = expr("row != first_row OR start != first_start")
    duplicates = join_lookup(
        segments.select("digest", *span_cols), duplicate_digests, ["digest"]
    )
    spans = (duplicates.filter(is_later) if rule.keep_first else duplicates).select(
        *span_cols
    )

    distinct = join_lookup(segments, duplicate_digests, ["digest"], "left").filter(
        ~is_later.eqNullSafe(True)
    )
    needs_next_pass = bool(wider and shared_anchors.figures["is_sliced"])
    if needs_next_pass:
        distinct = join_lookup(
            distinct,
            measure_lookup(shared_anchors.rows.filter("slices > 1")),
            ["anchor"],
            "left",
        )
    n_slices = col("slices") if needs_next_pass else lit(None).cast("long")
    group_key = xxhash64("anchor", pmod(xxhash64("digest"), n_slices)).alias("group")
    grouped = (
        distinct.select(
            group_key,
            n_slices.isNotNull().alias("is_slice"),
            *LOCATION_COLUMNS,
            "seen",
            "bytes",
        )
        .repartition("group")
        .sortWithinPartitions("group")
    )
    results = map_batches(
        grouped, partial(_factorise, rule=rule, wider=wider), SEGMENT_SCHEMA
    )
    if needs_next_pass:
        results = materialize_to_parquet(results)
        unresolved = results.filter("anchor IS NOT NULL")
        shared_anchors = _find_shared_anchors(unresolved, rule)
        unresolved = join_lookup(unresolved, shared_anchors, ["anchor"], "semi")
        spans = spans.union(
            _find_repeated_spans(unresolved, shared_anchors, rule, wider[1:])
        )
    return spans.union(results.filter("anchor IS NULL").select(*span_cols))


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], length: int, width: int
) -> Iterator[Columns]:
    for batch in batches:
        keys, parts = batch["key"].to_numpy(), []
        for rows, texts in iter_text_blocks(batch["text"], HASHED_BLOCK_BYTES):
            segments = compute_segments(*unpack_binary(texts, np.uint8), length, width)
            parts.append(
                (keys[rows][segments.rows], segments.anchors, 1 + segments.recurs)
            )
        yield dict(zip(("key", "anchor", "seen"), map(np.concatenate, zip(*parts))))


def _extract_shared_segments(
    batches: Iterator[pa.RecordBatch], length: int, width: int
) -> Iterator[Columns]:
    for batch in batches:
        for rows, texts in iter_text_blocks(batch["text"]):
            data, offsets = unpack_binary(texts, np.uint8)
            segments = compute_segments(data, offsets, length, width)
            is_shared = np.isin(segments.anchors, batch["shared"][rows].flatten())
            shared_segments = Segments(*[column[is_shared] for column in segments])
            yield _build_segment_rows(
                shared_segments,
                data,
                offsets,
                batch[rows],
                np.zeros(len(texts), int),
                length,
            )


def _build_segment_rows(
    segments: Segments,
    data: np.ndarray,
    offsets: np.ndarray,
    source_docs: Columns | pa.RecordBatch,
    span_starts: np.ndarray,
    length: int,
) -> Columns:
    """Build segment rows for text spans that begin at ``span_starts`` in their ``source_docs``."""
    sizes = segments.windows + length - 1
    raw = data.tobytes()
    data_starts = offsets[segments.rows] + segments.starts
    starts = span_starts[segments.rows] + segments.starts
    segment_bytes = [
        raw[pos : pos + size] for pos, size in zip(data_starts.tolist(), sizes.tolist())
    ]
    return {
        "doc_id": source_docs["doc_id"].take(segments.rows),
        "row": source_docs["row"].take(segments.rows),
        "start": starts,
        "end": starts + sizes,
        "anchor": segments.anchors,
        "seen": 1 + segments.recurs,
        "digest": list(map(xxhash.xxh3_128_digest, segment_bytes)),
        "bytes": segment_bytes,
    }


def _factorise(
    batches: Iterator[pa.RecordBatch], rule: RepeatRule, wider: list[int]
) -> Iterator[Columns]:
    for table, offsets in rebatch_by_group(batches, "group"):
        # After deduplication, an anchor may have a single segment left with nothing to match.
        can_match = (
            row_sums(table["seen"].to_numpy() + table["is_slice"].to_numpy(), offsets)
            > 1
        )
        table = table.filter(np.repeat(can_match, np.diff(offsets)))
        offsets = sizes_to_offsets(np.diff(offsets)[can_match])
        sizes = row_sums(pc.binary_length(table["bytes"]).to_numpy(), offsets)
        for groups in iter_batch_slices(sizes, SUFFIX_ARRAY_BYTES):
            yield from _find_repeats_in_groups(
                table[offsets[groups.start] : offsets[groups.stop]], rule, wider
            )


def _find_repeats_in_groups(
    segments: pa.Table, rule: RepeatRule, wider: list[int]
) -> Iterator[Columns]:
    """Find repeated spans in a table of complete groups.

    Yields the spans with null anchors, then the segments of sliced anchors that need another pass.
    """
    segments = segments.sort_by(
        [(name, "ascending") for name in LOCATION_COLUMNS], null_placement="at_start"
    )
    data, offsets = unpack_binary(segments["bytes"], np.uint8)
    counts = np.diff(offsets) - rule.length + 1
    windows = concat_ranges(offsets[:-1], counts)
    segment_idx = np.repeat(np.arange(len(counts)), counts)
    shifts = segments["start"].to_numpy() - offsets[:-1]

    def merge_windows(mask: np.ndarray) -> tuple[Columns, np.ndarray]:
        """Merge runs of selected windows into document spans, with their starts in ``data``."""
        selected = np.flatnonzero(mask)
        is_run_start = run_start_mask(
            selected - np.arange(len(selected))
        ) | run_start_mask(segment_idx[selected])
        first_windows = windows[selected[is_run_start]]
        last_windows = windows[selected[np.roll(is_run_start, -1)]]
        run_segments = segment_idx[selected[is_run_start]]
        ids = {name: segments[name].take(run_segments) for name in ("doc_id", "row")}
        positions = {
            "start": first_windows + shifts[run_segments],
            "end": last_windows + shifts[run_segments] + rule.length,
        }
        return ids | positions, first_windows

    suffix_array = SuffixArray(data, windows, rule.length)
    should_remove = has_earlier_match = (
        suffix_array.longest_previous_factors() == rule.length
    )
    if not rule.keep_first:
        should_remove = has_earlier_match | (
            suffix_array.longest_next_factors() == rule.length
        )
    removed_spans, data_starts = merge_windows(should_remove)
    yield removed_spans | dict.fromkeys(
        ("anchor", "seen", "digest", "bytes"), pa.nulls(len(data_starts))
    )

    unresolved, data_starts = merge_windows(
        ~has_earlier_match & segments["is_slice"].to_numpy()[segment_idx]
    )
    if len(data_starts):
        sizes = unresolved["end"] - unresolved["start"]
        data = data[concat_ranges(data_starts, sizes)]
        offsets = sizes_to_offsets(sizes)
        next_segments = compute_segments(data, offsets, rule.length, wider[0])
        for batch_slice in iter_batch_slices(
            next_segments.windows + rule.length, SUFFIX_ARRAY_BYTES
        ):
            batch = Segments(*[column[batch_slice] for column in next_segments])
            yield _build_segment_rows(
                batch, data, offsets, unresolved, unresolved["start"], rule.length
            )


def _remove_spans(texts: pa.Array, edges: pa.Array) -> pa.Array:
    """Merge and remove each text's spans, given in ``edges`` as alternating starts and ends."""
    removed, remaining = [], []
    for text, endpoints in zip(texts.to_pylist(), edges.to_pylist()):
        merged: list[list[int]] = []
        for start, end in sorted(batched(endpoints or [], 2)):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        gaps = batched([0, *chain.from_iterable(merged), len(text)], 2)
        remaining.append(b"".join(text[start:end] for start, end in gaps))
        removed.append(list(map(tuple, merged)))
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    columns = [pa.array(removed, pa.list_(span_type)), pa.array(remaining, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["removed", "kept"])
