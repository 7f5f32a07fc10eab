"""Reports that run each corpus operator on full tables and return one summary row per result.

Every report takes a Spark session and the directory containing the tables defined in ``inputs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from tallyhouse.llm.decontamination import measure_contamination
from tallyhouse.llm.grading import fit_ordinal_model, grade_documents, labels_to_grades
from tallyhouse.llm.inputs import read_corpus_table
from tallyhouse.llm.near_duplicates import cluster_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.positional_index import PositionalIndex
from tallyhouse.llm.quality_rules import fit_quality_rules, score_quality
from tallyhouse.llm.repeats import RepeatRule, remove_repeats
from tallyhouse.llm.secret_scan import BASE_KINDS, LIVE, SecretScan
from tallyhouse.llm.token_store import TokenStore
from tallyhouse.llm.tokens import Vocabulary, get_vocabulary_path
from tallyhouse.llm.toxicity import fit_toxicity, score_toxicity
from tallyhouse.llm.url_templates import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    label_by_content,
)
from tallyhouse.session import new_scratch_folder

NUM_FOLDS = 5
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each one's location and checksum."""
    vocabulary = Vocabulary.load(
        spark, get_vocabulary_path("byte_bpe_50k.json"), end_id=0
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    stored_docs = TokenStore.write(
        docs, vocabulary, new_scratch_folder(spark)
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit quality rules on the labels and report each document's statistics and pass status."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    return score_quality(docs, model)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, treating it as a repository owned by its source."""
    secrets = SecretScan.of(read_corpus_table(spark, data_dir, "documents")).spans()

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return secrets.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(LIVE),
        "n_examples",
    )


def load_packing_vocabulary(spark: SparkSession) -> Vocabulary:
    """Load the vocabulary used for the training sequences."""
    return Vocabulary.load(spark, get_vocabulary_path("word_bpe_49k.json"), end_id=1)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position and checksum of each document piece in the training sequences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, load_packing_vocabulary(spark), carry=crc32)
    return pieces.withColumnRenamed("ids", "ids_crc32")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and flag contaminated documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    index = PositionalIndex.build(docs, new_scratch_folder(spark))
    return measure_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        size("near_items").cast("long").alias("n_near_items"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by ``URL_RULES``, falling back to its template's spam labels."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(pages, label_by_content(pages), URL_RULES)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all occurrences of repeated 400-byte substrings."""
    docs = read_corpus_table(spark, data_dir, "documents")
    n_removed = col("n_bytes") - octet_length("kept")
    return remove_repeats(docs, RepeatRule(length=400, keep_first=False)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a cluster id: the smallest id among its exact and near duplicates."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade, marking it as kept if it is likely at least 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_ordinal_model(
        docs, labels_to_grades(read_corpus_table(spark, data_dir, "labels"))
    )
    return grade_documents(docs, model, at_least=1)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fold of the labels for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
