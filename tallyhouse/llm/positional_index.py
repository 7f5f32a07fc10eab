"""A positional inverted index with phrase search, implemented with DataFrame operations only.

The index is partitioned by document: each task sorts its own postings by term and writes them out,
so the build shuffles no postings and frequent words cause no skew. A search starts from the two
rarest terms of each phrase, whose posting lists are short. Shifting those lists by the term offsets
and intersecting them leaves few candidate positions at which to look up the remaining terms.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
A term is the 64-bit hash of a word.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    count,
    explode,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    translate,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import select_id_and_text, limit_task_bytes, text_checksum
from tallyhouse.operators.lookup import (
    FIELD_BYTES,
    get_broadcast_limit,
    join_lookup,
    measure_lookup,
)
from tallyhouse.session import materialize, limit_split_size, new_scratch_folder

SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
POSTINGS_SCHEMA = "term long, doc long, position int, doc_id long, check long"
# Text bytes per task. The postings take over ten times as much space during the sort.
TASK_TEXT_BYTES = 16 << 20
# Bucket size, in words, for the equi-join between expected and actual positions.
POSITION_BUCKET_SIZE = 64
# Twice the broadcast size of a document number, since ranges are only roughly equal in size.
RANGE_BYTES_PER_DOC = 4 * FIELD_BYTES


def split_words(text: Column | str) -> Column:
    """Split a text into words, preserving case."""
    return array_remove(split(text, SEPARATOR_PATTERN), "")


def term_of(word: Column) -> Column:
    """Hash a word with A-Z lowercased, or return null for a null word.

    ``lower`` is much faster than ``translate``, but is equivalent only for ASCII words.
    """
    normalized = (
        when(length(word) == octet_length(word), F.lower(word))
        .when(word.rlike("[A-Z]"), translate(word, ascii_uppercase, ascii_lowercase))
        .otherwise(word)
    )
    return when(word.isNotNull(), xxhash64(normalized))


@dataclass(frozen=True)
class PositionalIndex:
    """Postings of ``term``, ``doc`` and ``position``, where ``doc`` is a surrogate row key.

    A sentinel entry with a null term follows each row's last word and carries its ``doc_id``.
    """

    entries: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, folder: str) -> PositionalIndex:
        """Index every word of every row into a new ``folder``. A null text has no words.

        Each row is a separate document, even if its id is duplicated or null.
        """
        with limit_split_size(docs.sparkSession):
            texts = limit_task_bytes(select_id_and_text(docs), TASK_TEXT_BYTES)
            _build_postings(texts).sortWithinPartitions("term").write.parquet(folder)
        return cls.open(docs.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> PositionalIndex:
        return cls(spark.read.schema(POSTINGS_SCHEMA).parquet(folder))

    def documents(self) -> DataFrame:
        """Return ``doc``, ``doc_id``, ``check`` (text checksum) and ``n_words`` per indexed row."""
        n_words = col("position").cast("long").alias("n_words")
        return self.entries.filter("term IS NULL").select(
            "doc", "doc_id", "check", n_words
        )

    def postings(self) -> DataFrame:
        return self.entries.filter("term IS NOT NULL").select("term", "doc", "position")

    def postings_of(self, docs: DataFrame) -> DataFrame:
        """Return the postings for the given distinct ``doc`` values without shuffling the rest.

        Document sets too large for one broadcast are processed in ranges. Each index file holds
        consecutive documents, so file statistics let each range skip the data of all the others.
        """
        doc_lookup = measure_lookup(docs, count=count("*"), last=F.max("doc"))
        docs_per_range = get_broadcast_limit(docs) // RANGE_BYTES_PER_DOC
        if doc_lookup.is_small or docs_per_range < 1:
            return self.postings().join(doc_lookup.for_join, "doc", "semi")
        n_ranges = doc_lookup.figures["count"] // docs_per_range + 1
        quantiles = [i / n_ranges for i in range(1, n_ranges)]
        (split_points,) = doc_lookup.rows.agg(
            percentile_approx("doc", quantiles)
        ).first()
        folder = new_scratch_folder(docs.sparkSession)
        for lower, upper in pairwise(
            sorted({-1, *split_points, doc_lookup.figures["last"]})
        ):
            in_range = col("doc").between(lower + 1, upper)
            range_docs = measure_lookup(doc_lookup.rows.filter(in_range)).for_join
            self.postings().filter(in_range).join(
                range_docs, "doc", "semi"
            ).write.parquet(folder, mode="append")
        return self.open(docs.sparkSession, folder).postings()

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, each with a unique ``phrase`` and a ``terms`` array.

        A phrase is aligned on its rarest term, with ties broken by lowest offset. It matches if
        every other term is within ``slop`` words of its expected position. The result has
        ``phrase``, ``doc``, ``start``, ``length`` and ``distance``, the largest displacement of any
        term (0 for an exact match).
        """
        terms = materialize(self._by_rarity(phrases))
        alignments = materialize(self._alignments(terms, slop))
        expected_positions = (
            join_lookup(alignments, measure_lookup(terms.drop("rarity")), ["phrase"])
            .withColumn("place", col("start") + col("offset"))
            .withColumn("stretch", _explode_nearby_buckets(col("place"), slop))
        )
        return (
            self.postings_of(alignments.select("doc").distinct())
            .withColumn("stretch", _position_bucket(col("position")))
            .join(expected_positions, ["doc", "term", "stretch"])
            .withColumn("distance", F.abs(col("position") - col("place")))
            .filter(col("distance") <= slop)
            .groupBy("phrase", "doc", "start", "length", "offset")
            .agg(F.min("distance").alias("distance"))
            .groupBy("phrase", "doc", "start", "length")
            .agg(F.max("distance").alias("distance"), count("*").alias("found"))
            .filter("found = length")
            .drop("found")
        )

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Rank each phrase's terms rarest first, dropping phrases with a term not in the index."""
        terms = phrases.select(
            "phrase",
            size("terms").alias("length"),
            posexplode("terms").alias("offset", "term"),
        )
        term_lookup = measure_lookup(terms.select("term").distinct())
        postings = self.postings().select("term")
        if term_lookup.is_small:
            postings = postings.join(term_lookup.for_join, "term", "semi")
        phrase_window = Window.partitionBy("phrase")
        return (
            join_lookup(
                terms, measure_lookup(postings.groupBy("term").count()), ["term"]
            )
            .withColumn(
                "rarity", row_number().over(phrase_window.orderBy("count", "offset"))
            )
            .withColumn("known", count("*").over(phrase_window))
            .filter("known = length")
            .drop("count", "known")
        )

    def _alignments(self, terms: DataFrame, slop: int) -> DataFrame:
        """Find candidate starts by intersecting the postings of each phrase's two rarest terms."""
        is_rarest = col("rarity") == 1
        slop_window = (
            Window.partitionBy("doc", "phrase")
            .orderBy("start")
            .rangeBetween(-slop, slop)
        )
        return (
            join_lookup(
                self.postings(), measure_lookup(terms.filter("rarity <= 2")), ["term"]
            )
            .withColumn("start", col("position") - col("offset"))
            .withColumn("seconded", F.max(~is_rarest).over(slop_window))
            .filter(is_rarest & (col("seconded") | (col("length") == 1)))
            .select("phrase", "doc", "start")
        )


def _build_postings(texts: DataFrame) -> DataFrame:
    words_with_sentinel = concat(split_words("text"), array(lit(None).cast("string")))
    is_sentinel = col("word").isNull()
    return (
        texts.withColumn("doc", monotonically_increasing_id())
        .select("*", posexplode(words_with_sentinel).alias("position", "word"))
        .select(
            term_of(col("word")).alias("term"),
            "doc",
            "position",
            when(is_sentinel, col("doc_id")).alias("doc_id"),
            # If this were computed before the explode, codegen would rehash the text for each word.
            when(is_sentinel, text_checksum()).alias("check"),
        )
    )


def _position_bucket(position: Column) -> Column:
    return floor(position / POSITION_BUCKET_SIZE)


def _explode_nearby_buckets(position: Column, slop: int) -> Column:
    return explode(
        sequence(_position_bucket(position - slop), _position_bucket(position + slop))
    )
