"""Detect benchmark contamination in training documents using a positional index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import is_same_document
from tallyhouse.llm.positional_index import PositionalIndex, term_of, split_words
from tallyhouse.operators.lookup import join_lookup, measure_lookup
from tallyhouse.session import get_checkpoint_folder, materialize
from tallyhouse.storage.files import ScratchFolder


@dataclass(frozen=True)
class ContaminationRule:
    """Flags a document if benchmark n-grams cover at least ``hit_percent`` percent of its words.

    An n-gram is ``window`` consecutive words of a benchmark item, or the whole item if it is
    shorter. Approximate matches, with words displaced by up to ``slop`` positions, are reported
    but do not count towards the coverage.
    """

    window: int = 13
    hit_percent: int = 5
    slop: int = 2


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Match the items of ``benchmark`` (``item_id``, ``text``) against an indexed corpus.

    Returns, for each indexed row: ``doc_id``, ``check``, ``n_words``, ``n_hit``, ``items`` (ids of
    the items with an exact match, as sorted strings), ``near_items`` (those that match only with
    slop) and ``contaminated``.

    A null text has no words, so it never matches. Duplicate items count once. An item with a null
    id contributes to ``n_hit`` but is not listed. An empty benchmark flags no documents.
    """
    ngrams = materialize(_build_benchmark_ngrams(benchmark, rule.window))
    phrases = ngrams.select("phrase", "terms").distinct()
    item_lookup = measure_lookup(ngrams.select("phrase", "item").distinct())

    is_exact = col("distance") == 0
    end = col("start") + col("length")
    preceding = (
        Window.partitionBy("doc")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_start = greatest("start", F.max(when(is_exact, end)).over(preceding))
    hits = (
        join_lookup(index.search(phrases, rule.slop), item_lookup, ["phrase"])
        .withColumn(
            "newly_hit", when(is_exact, greatest(end - uncovered_start, lit(0)))
        )
        .groupBy("doc")
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            array_sort(collect_set(when(is_exact, col("item")))).alias("items"),
            array_sort(collect_set("item")).alias("matched"),
        )
    )
    empty_array = array().cast("array<string>")
    n_hit = coalesce("n_hit", lit(0))
    is_contaminated = (n_hit > 0) & (100 * n_hit >= rule.hit_percent * col("n_words"))
    return (
        index.documents()
        .join(hits, "doc", "left")
        .select(
            "doc_id",
            "check",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("items", empty_array).alias("items"),
            coalesce(array_except("matched", "items"), empty_array).alias("near_items"),
            is_contaminated.alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows of ``docs`` that are not contaminated, preserving all columns."""
    spark = docs.sparkSession
    with ScratchFolder(spark, get_checkpoint_folder(spark)) as folder:
        contaminated = (
            measure_contamination(
                PositionalIndex.build(docs, f"{folder}/index"), benchmark, rule
            )
            .filter("contaminated")
            .select(col("doc_id").alias("found_id"), col("check").alias("found_check"))
        )
        contaminated_keys = measure_lookup(contaminated.distinct()).for_join
    return docs.join(
        contaminated_keys, is_same_document(docs, contaminated_keys), "anti"
    )


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Explode each item into n-grams (``terms``), keyed by their hash (``phrase``)."""
    size = least(F.size("terms"), lit(ngram_size))

    def get_ngram(start: Column) -> Column:
        return transform(sequence(start, start + size - 1), lambda i: get("terms", i))

    ngrams = transform(sequence(lit(0), F.size("terms") - size), get_ngram)
    return (
        benchmark.select(
            col("item_id").cast("string").alias("item"),
            transform(split_words("text"), term_of).alias("terms"),
        )
        .filter(F.size("terms") > 0)
        .select("item", explode(ngrams).alias("terms"))
        .withColumn("phrase", xxhash64("terms"))
    )
