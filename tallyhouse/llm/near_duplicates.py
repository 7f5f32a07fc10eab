"""Cluster near-duplicates using ProbMinHash, LSH banding and exact verification.

Exact duplicates are collapsed first. Texts that share an LSH bucket are candidates, and only
candidate text is shuffled. Candidate pairs are never materialized: texts are grouped into cells of
bounded size, where a task verifies them and emits at most one edge per text.

1. A text's *anchor* is the smallest id in any of its buckets. Texts with the same anchor form one
   cell, or are sliced into several if they exceed the size limit. The first text of each bucket is
   replicated to the cells of the other members, so the slices of a very large near-duplicate group
   get the same label at linear cost.
2. Texts in the same bucket that have not been compared and still have different labels are
   compared one pair of slices at a time. This step is exact: no bucket is capped and no edge is
   lost. A common passage can skew a bucket with texts that are not duplicates, so those that
   provably overlap too little with all other labels are pruned first, at linear cost.
3. The clusters are the connected components of all edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    md5,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import row_sums, offsets_to_row_indices
from tallyhouse.llm.components import find_connected_components
from tallyhouse.llm.frames import (
    Columns,
    select_id_and_text,
    map_batches,
    rebatch_by_group,
)
from tallyhouse.llm.linking import EPSILON, cluster_texts
from tallyhouse.llm.probminhash import Shingles, compute_band_keys
from tallyhouse.llm.text import BLOCK_BYTES, iter_text_blocks
from tallyhouse.operators.lookup import join_lookup, measure_lookup
from tallyhouse.session import materialize, materialize_to_parquet

# Task memory per text beyond the text itself: its signature, or its buckets and comparison state.
TEXT_OVERHEAD_BYTES = 1024


@dataclass(frozen=True)
class SimilarityParams:
    """Texts are near-duplicates if their weighted shingle similarity is at least ``threshold``.

    With the default banding, a pair with similarity 0.8 shares a bucket with probability 0.99994,
    and a pair at 0.3 with probability 0.023. ``cell_bytes`` bounds task memory and does not affect
    the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_registers: int = 6
    cell_bytes: int = 4 << 20


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its near-duplicate cluster.

    Clustering is transitive. Null text is treated as empty, and all texts without words form one
    cluster. Rows with the same id count as one document, which can match through any of its texts.
    A row with a null id matches nothing and gets a null ``class_id``.
    """
    roots = measure_lookup(
        _find_cluster_roots(docs, similarity).toDF("doc_id", "class_id")
    )
    ids = select_id_and_text(docs).select("doc_id")
    clusters = ids.join(roots.for_join, "doc_id", "left")
    return clusters.withColumn("class_id", coalesce("class_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Deduplicate to one row per cluster, preserving all columns and all rows with a null id.

    The row with the smallest id is kept, with ties broken by the smallest text.
    """
    non_root_ids = _find_cluster_roots(docs, similarity).select("node")
    id_counts = docs.groupBy(col("doc_id").cast("long").alias("node")).count()
    tied_ids = materialize(
        id_counts.filter("count > 1").join(non_root_ids, "node", "anti").select("node")
    )
    excluded_ids = measure_lookup(non_root_ids.union(tied_ids)).for_join
    unique_docs = docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["node"], "anti"
    )
    if tied_ids.isEmpty():
        return unique_docs
    tied_lookup = measure_lookup(tied_ids).for_join
    deduplicated = (
        docs.join(tied_lookup, docs["doc_id"] == tied_lookup["node"], "semi")
        .select("doc_id", struct("text").alias("order"), struct("*").alias("row"))
        .groupBy("doc_id")
        .agg(min_by("row", "order").alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _find_cluster_roots(docs: DataFrame, similarity: SimilarityParams) -> DataFrame:
    """Map each non-root id (``node``) to the smallest id in its cluster (``root``)."""
    texts = select_id_and_text(docs).dropna().withColumn("digest", unhex(md5("text")))
    compute_buckets = partial(_compute_lsh_buckets, similarity=similarity)
    sketches = materialize_to_parquet(
        map_batches(
            texts, compute_buckets, "doc_id long, digest binary, buckets array<long>"
        )
    )
    digests = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("root"), count("*").alias("n")
    )
    sketches = join_lookup(
        sketches, measure_lookup(digests.filter("n > 1").drop("n")), ["digest"], "left"
    )
    exact_edges = sketches.filter("root < doc_id").selectExpr("doc_id AS node", "root")
    representatives = sketches.filter("root IS NULL OR root = doc_id").drop("root")
    candidates = _candidates(representatives, texts)
    return find_connected_components(
        exact_edges.union(_find_duplicate_edges(candidates, similarity))
    )


def _candidates(sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the texts that share a bucket with another document.

    ``shared`` lists those buckets, and ``heads`` lists the smallest id in each of them.
    """
    memberships = sketches.select("doc_id", explode("buckets").alias("bucket"))
    heads = memberships.groupBy("bucket").agg(
        F.min("doc_id").alias("head"), F.max("doc_id").alias("last")
    )
    collisions = materialize(
        join_lookup(
            memberships,
            measure_lookup(heads.filter("head < last").drop("last")),
            ["bucket"],
        )
        .groupBy("doc_id")
        .agg(collect_set("bucket").alias("shared"), collect_set("head").alias("heads"))
    )
    ids = measure_lookup(collisions.select("doc_id")).for_join
    return materialize_to_parquet(
        texts.join(ids, "doc_id", "semi")
        .distinct()
        .join(sketches.join(ids, "doc_id", "semi").distinct(), ["doc_id", "digest"])
        .join(collisions, "doc_id")
        .select(
            "doc_id",
            "text",
            "buckets",
            "shared",
            "heads",
            array_min("heads").alias("anchor"),
            (octet_length("text") + TEXT_OVERHEAD_BYTES).alias("size"),
        )
    )


def _find_duplicate_edges(
    candidates: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    members = _assign_slices(candidates.drop("text", "buckets"), "anchor", similarity)
    members = members.withColumn("cell", xxhash64("anchor", "slice"))
    doc_and_head_ids = explode(array_append("heads", col("doc_id")))
    assignments = members.select("cell", doc_and_head_ids.alias("doc_id"))
    initial_edges = materialize(_verify_candidates(assignments, candidates, similarity))

    labelled = members.join(initial_edges, ["cell", "doc_id"], "left").select(
        "doc_id",
        "size",
        "anchor",
        "cell",
        "shared",
        coalesce("label", "doc_id").alias("label"),
        ((col("slices") > 1) & col("is_main")).alias("in_core"),
    )
    unresolved = _get_unresolved_candidates(
        materialize(labelled), candidates, similarity
    )
    sliced = _assign_slices(unresolved, "party", similarity)
    edges = initial_edges.union(
        _verify_candidates(_remaining_meetings(sliced), candidates, similarity)
    )
    return edges.selectExpr("doc_id AS node", "label AS root")


def _get_unresolved_candidates(
    labelled: DataFrame, candidates: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Return texts in buckets spanning several cells and labels, with a grouping key, ``party``.

    The core of a sliced group (the texts with the majority label) gets its own key, since it needs
    no internal comparisons. All other texts are grouped by the smallest anchor in their buckets,
    so each core is compared against only a few groups.
    """
    memberships = labelled.withColumn("bucket", explode("shared")).drop("shared")
    buckets = memberships.groupBy("bucket").agg(
        F.min("anchor").alias("first_anchor"),
        expr("min(label) < max(label) AND min(cell) < max(cell) AS is_open"),
        (expr("sum(IF(in_core, 0, size))") > similarity.cell_bytes).alias("is_crowded"),
    )
    unresolved_buckets = measure_lookup(
        buckets.filter("is_open"), crowded=count_if("is_crowded")
    )
    memberships = join_lookup(memberships, unresolved_buckets, ["bucket"])
    if unresolved_buckets.figures["crowded"]:
        skewed = memberships.filter("is_crowded")
        linkable = skewed.join(
            _filter_linkable_ids(skewed, candidates, similarity), "doc_id", "semi"
        )
        memberships = memberships.filter("NOT is_crowded").unionByName(linkable)
    core_key = when(col("in_core"), xxhash64("label", lit("core")))
    group_key = core_key.otherwise(xxhash64(F.min("first_anchor")))
    by_doc = memberships.groupBy("doc_id", "size", "label", "in_core")
    return materialize(
        by_doc.agg(collect_set("bucket").alias("shared"), group_key.alias("party"))
    )


def _filter_linkable_ids(
    skewed: DataFrame, candidates: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Return the ids in ``skewed`` that could match one of its texts with a different ``label``.

    Similarity is bounded by the fraction of a text's weight in the shingles the pair has in common,
    and therefore by the fraction in shingles that occur under any other label.
    """
    members = measure_lookup(skewed.select("doc_id", "label").distinct())
    texts = candidates.select("doc_id", "text").join(members.for_join, "doc_id")
    compute_weights = partial(_compute_shingle_weights, similarity=similarity)
    shingles = map_batches(
        texts, compute_weights, "doc_id long, label long, shingle long, share double"
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        expr("min(label) < max(label) AS is_common")
    )
    common = measure_lookup(shingle_flags.filter("is_common").select("shingle"))
    overlap = (
        join_lookup(shingles, common, ["shingle"], "semi")
        .groupBy("doc_id")
        .sum("share")
    )
    linkable = overlap.filter(col("sum(share)") >= similarity.threshold - EPSILON)
    return measure_lookup(linkable.select("doc_id")).for_join


def _assign_slices(
    members: DataFrame, group: str, similarity: SimilarityParams
) -> DataFrame:
    """Salt oversized groups, adding each group's number of ``slices`` and each row's ``slice``."""
    num_slices = ceil(F.sum("size") / similarity.cell_bytes).alias("slices")
    oversized = members.groupBy(group).agg(num_slices).filter("slices > 1")
    sliced = join_lookup(members, measure_lookup(oversized), [group], "left").fillna(
        {"slices": 1}
    )
    return sliced.withColumn("slice", pmod(xxhash64("doc_id"), col("slices")))


def _remaining_meetings(members: DataFrame) -> DataFrame:
    """Assign texts to cells for the second verification pass, with one cell per pair of slices.

    A text is paired with every slice of each group that has another label in one of its buckets.
    """
    memberships = members.withColumn("bucket", explode("shared")).drop("shared")
    target_groups = memberships.groupBy("bucket", col("party").alias("host")).agg(
        F.max("slices").alias("host_slices"),
        F.min("label").alias("lowest"),
        F.max("label").alias("highest"),
    )
    source_key = xxhash64("party", "slice")
    target_key = xxhash64("host", "host_slice")
    return (
        join_lookup(memberships, measure_lookup(target_groups), ["bucket"])
        .filter("label != lowest OR label != highest")
        .select("doc_id", "party", "slice", "host", "host_slices")
        .distinct()
        .withColumn("host_slice", explode(sequence(lit(0), col("host_slices") - 1)))
        .select(_hash_unordered_pair(source_key, target_key).alias("cell"), "doc_id")
    )


def _hash_unordered_pair(first: Column, second: Column) -> Column:
    return xxhash64(least(first, second), greatest(first, second))


def _verify_candidates(
    assignments: DataFrame, candidates: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Cluster each ``cell`` and return every non-root ``doc_id`` with its root id as ``label``.

    ``is_main`` is true if more than half of the cell has that label.
    """
    cells = (
        assignments.distinct()
        .join(candidates.select("doc_id", "text", "buckets").hint("merge"), "doc_id")
        .repartition("cell")
        .sortWithinPartitions("cell", "doc_id")
    )
    cluster_cells = partial(_cluster_cells, similarity=similarity)
    return map_batches(
        cells, cluster_cells, "cell long, doc_id long, label long, is_main boolean"
    )


def _compute_lsh_buckets(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityParams
) -> Iterator[Columns]:
    bands = similarity.bands
    for batch in batches:
        keys = []
        for _, texts in iter_text_blocks(
            batch["text"], BLOCK_BYTES, TEXT_OVERHEAD_BYTES
        ):
            shingles = Shingles.of(texts, similarity.shingle_words)
            keys.append(
                compute_band_keys(
                    shingles.signatures(bands * similarity.band_registers), bands
                )
            )
        buckets = pa.FixedSizeListArray.from_arrays(
            np.concatenate(keys, axis=None), bands
        )
        yield {"doc_id": batch["doc_id"], "digest": batch["digest"], "buckets": buckets}


def _compute_shingle_weights(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityParams
) -> Iterator[Columns]:
    for batch in batches:
        for block, texts in iter_text_blocks(batch["text"]):
            shingles = Shingles.of(texts, similarity.shingle_words)
            rows = offsets_to_row_indices(shingles.bounds)
            yield {
                "doc_id": batch["doc_id"][block].take(rows),
                "label": batch["label"][block].take(rows),
                "shingle": shingles.hashes.view(np.int64),
                "share": shingles.weights
                / row_sums(shingles.weights, shingles.bounds)[rows],
            }


def _cluster_cells(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityParams
) -> Iterator[Columns]:
    for table, bounds in rebatch_by_group(batches, "cell"):
        texts = table["text"].combine_chunks()
        ids = table["doc_id"].to_numpy()
        buckets = (
            table["buckets"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        )
        roots = np.arange(len(ids))
        for start, end in pairwise(bounds):
            shingles = Shingles.of(texts[start:end], similarity.shingle_words)
            cell_roots = cluster_texts(
                shingles, buckets[start:end], similarity.threshold
            )
            roots[start:end] = start + cell_roots
        is_majority = 2 * np.bincount(roots)[roots] > np.repeat(
            np.diff(bounds), np.diff(bounds)
        )
        non_roots = np.flatnonzero(ids[roots] < ids)
        yield {
            "cell": table["cell"].take(non_roots),
            "doc_id": ids[non_roots],
            "label": ids[roots[non_roots]],
            "is_main": is_majority[non_roots],
        }
