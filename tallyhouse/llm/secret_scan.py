"""Detect secrets and classify them as live credentials or examples by their owner counts.

A working credential typically appears under a single owner, while a key copied from a tutorial
appears under many. Every candidate is therefore hashed, and the distinct repositories and owners
of each hash are counted across the corpus. The scan emits only hashes and offsets; plaintext
secrets are never shuffled or stored.

Matches of the base detectors are always reported. The extended detectors alone would produce too
many false positives, so a value is reported as a ``live`` span only if it passes both the
ownership and ``looks_live`` checks. Offsets are in code points and are end-exclusive.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.llm.frames import is_same_document, text_checksum, make_text_udf
from tallyhouse.operators.lookup import join_lookup, measure_lookup
from tallyhouse.session import materialize_to_parquet


@dataclass(frozen=True)
class Detector:
    """A regex, the capture group that holds the secret value, and the value's minimum length.

    ``clue`` is a cheaper prefilter regex that every match contains; texts without it are skipped.
    """

    kind: str
    pattern: str
    clue: str
    group: int = 0
    min_length: int = 0


# Common credential formats: assignments, cloud access keys and long hexadecimal strings.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        r"(?i:password|passwd|secret|token|api_?key)",
        group=2,
        min_length=8,
    ),
    Detector("access", r"AKIA[A-Z0-9]+", "AKIA", min_length=16),
    Detector("hex", r"[0-9a-f]{32,}", r"[0-9a-f]{32}"),
)
# Provider-prefixed tokens, passwords in URLs, bearer tokens, and opaque strings.
EXTENDED_DETECTORS = (
    Detector(
        "prefixed",
        r"\b(?:gh[opsu]_|glpat-|xox[abps]-|[rs]k_live_|sk-|AIza)[A-Za-z0-9_-]{16,}",
        r"gh[opsu]_|glpat-|xox[abps]-|k_live_|sk-|AIza",
    ),
    Detector("url", r"://[^\s/:@]+:([^\s/@]{8,})@", r"://[^/:@]+:", group=1),
    Detector("bearer", r"\bBearer ([A-Za-z0-9+/_.=-]{16,})", "Bearer ", group=1),
    Detector("opaque", r"[A-Za-z0-9+]{24,}={0,2}", r"[A-Za-z0-9+]{24}"),
)
DETECTORS = BASE_DETECTORS + EXTENDED_DETECTORS
BASE_KINDS = [detector.kind for detector in BASE_DETECTORS]
LIVE = "live"
EXAMPLE = "example"
UNCLEAR = "unclear"

PLACEHOLDER_PATTERN = re.compile(
    r"(?i)example|sample|dummy|changeme|placeholder|your|xxxx|123456"
)
MIN_BITS_PER_CHARACTER = 3.0
REDACTION = "[SECRET]"

CANDIDATES_SCHEMA = """array<struct<kind: string, start: long, end: long, value_start: long,
                            value_end: long, value_hash: string, looks_live: boolean>>"""


@dataclass(frozen=True)
class OwnerThresholds:
    """The minimum owner count for an example value, and the maximum for a private one."""

    example_owners: int = 3
    live_owners: int = 1


@dataclass(frozen=True)
class SecretScan:
    """Candidate secrets for each row of a corpus, materialized so texts are scanned only once."""

    rows: DataFrame
    limits: OwnerThresholds

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        *,
        repository: str = "doc_id",
        owner: str = "source",
        limits: OwnerThresholds = OwnerThresholds(),
    ) -> SecretScan:
        """Scan the full text of each row; ``repository`` and ``owner`` name columns of ``docs``.

        Null text is treated as empty. All null owners count as one owner, and the same applies to
        repositories. Duplicate rows are each reported but do not increase either count.
        """
        arrow_type = to_arrow_type(DataType.fromDDL(CANDIDATES_SCHEMA))
        find_candidates_udf = make_text_udf(
            docs.sparkSession,
            lambda texts: pa.array(find_candidates(texts), arrow_type),
            CANDIDATES_SCHEMA,
            block_bytes=8 << 20,
        )
        scanned = docs.select(
            "doc_id",
            text_checksum().alias("check"),
            col(repository).alias("repository"),
            col(owner).alias("owner"),
            find_candidates_udf("text").alias("candidates"),
        )
        return cls(
            materialize_to_parquet(
                scanned.withColumn("row", monotonically_increasing_id())
            ),
            limits,
        )

    def ownership(self) -> DataFrame:
        """Return match, repository and owner counts and a ``verdict`` for each ``value_hash``."""
        by_repository = (
            self._candidates()
            .groupBy("value_hash", "looks_live", "owner", "repository")
            .agg(F.count("*").alias("n_matches"))
        )
        by_owner = by_repository.groupBy("value_hash", "looks_live", "owner").agg(
            F.sum("n_matches").alias("n_matches"), F.count("*").alias("n_repositories")
        )
        by_value = by_owner.groupBy("value_hash", "looks_live").agg(
            *[F.sum(name).alias(name) for name in ("n_matches", "n_repositories")],
            F.count("*").alias("n_owners"),
        )
        n_owners, limits = col("n_owners"), self.limits
        # Between the two thresholds, a value with one repository per owner was probably mirrored.
        is_private = (n_owners <= limits.live_owners) | (
            col("n_repositories") == n_owners
        )
        verdict = (
            when(n_owners >= limits.example_owners, EXAMPLE)
            .when(is_private & col("looks_live"), LIVE)
            .otherwise(UNCLEAR)
        )
        return by_value.withColumn("verdict", verdict)

    def spans(self) -> DataFrame:
        """Return ``doc_id``, ``spans`` and ``n_examples`` (distinct example values) for each row.

        Each span has a ``start``, ``kind`` and ``end``. Base spans cover the full match; live spans
        cover only the value. They are sorted by start, then in ``BASE_KINDS`` order with live last.
        """
        findings = self._found().drop("check")
        without_candidates = self.rows.filter(size("candidates") == 0).select(
            "doc_id",
            array().cast(findings.schema["spans"].dataType).alias("spans"),
            lit(0).cast("long").alias("n_examples"),
        )
        return findings.unionByName(without_candidates)

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each group of overlapping spans in the scanned ``docs`` with ``REDACTION``."""
        span_offsets = flatten(
            transform("spans", lambda span: array(span["start"], span["end"]))
        )
        findings = measure_lookup(
            self._found()
            .filter(size("spans") > 0)
            .select(
                col("doc_id").alias("found_id"),
                col("check").alias("found_check"),
                array_join(span_offsets, " ").alias("edges"),
            )
            .distinct()
        ).for_join
        redacted_text = arrow_udf(_redact, "string")(
            docs["text"], findings["edges"]
        ).alias("text")
        return docs.join(findings, is_same_document(docs, findings), "left").select(
            *[
                redacted_text if name == "text" else docs[i]
                for i, name in enumerate(docs.columns)
            ]
        )

    def _candidates(self) -> DataFrame:
        return self.rows.select("*", inline("candidates")).drop("candidates")

    def _found(self) -> DataFrame:
        verdicts = self.ownership().select("value_hash", "verdict")
        classified = join_lookup(
            self._candidates(), measure_lookup(verdicts), ["value_hash"]
        )
        base_span = when(
            col("kind").isin(BASE_KINDS), _build_span("start", col("kind"), "end")
        )
        live_span = when(
            col("verdict") == LIVE, _build_span("value_start", lit(LIVE), "value_end")
        )
        sorted_spans = array_sort(
            concat(collect_list(base_span), collect_set(live_span))
        )
        example_hashes = collect_set(when(col("verdict") == EXAMPLE, col("value_hash")))
        return (
            classified.groupBy("row", "doc_id", "check")
            .agg(
                transform(sorted_spans, lambda span: span.dropFields("turn")).alias(
                    "spans"
                ),
                size(example_hashes).cast("long").alias("n_examples"),
            )
            .drop("row")
        )


def _build_span(start_col: str, kind: Column, end_col: str) -> Column:
    kind_rank = array_position(lit([*BASE_KINDS, LIVE]), kind)
    return struct(
        col(start_col).alias("start"),
        kind_rank.alias("turn"),
        kind.alias("kind"),
        col(end_col).alias("end"),
    )


def find_candidates(texts: pa.Array) -> list[list[tuple]]:
    """Return each detector's leftmost non-overlapping matches for every text."""
    candidates: list[list[tuple]] = [[] for _ in range(len(texts))]
    texts = texts.cast(pa.large_binary())
    prefiltered_rows = _find_matching_rows(
        texts, "|".join(detector.clue for detector in DETECTORS)
    )
    prefiltered_texts = texts.take(prefiltered_rows)
    for detector in DETECTORS:
        for row in prefiltered_rows[
            _find_matching_rows(prefiltered_texts, detector.clue)
        ]:
            candidates[row] += _find_matches(
                detector, texts[row].as_py().decode(errors="replace")
            )
    return candidates


def _find_matching_rows(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    )


def _find_matches(detector: Detector, text: str) -> Iterator[tuple]:
    for match in re.finditer(detector.pattern, text, re.ASCII):
        value = match[detector.group]
        if len(value) >= detector.min_length:
            digest = hashlib.sha256(value.encode()).hexdigest()
            offsets = (*match.span(), *match.span(detector.group))
            yield detector.kind, *offsets, digest, looks_live(value)


def looks_live(value: str) -> bool:
    """Return whether a value has letters, digits and enough entropy, and is not a placeholder."""
    char_probs = [count / len(value) for count in Counter(value).values()]
    return (
        any(map(str.isdigit, value))
        and any(map(str.isalpha, value))
        and -sum(prob * math.log2(prob) for prob in char_probs)
        >= MIN_BITS_PER_CHARACTER
        and not PLACEHOLDER_PATTERN.search(value)
    )


def _redact(texts: pa.Array, edges: pa.Array) -> pa.Array:
    has_spans, redacted = edges.is_valid(), []
    originals = texts.filter(has_spans).cast(pa.large_binary()).to_pylist()
    for original, offsets_str in zip(originals, edges.drop_null().to_pylist()):
        text = original.decode(errors="replace")
        offsets = list(map(int, offsets_str.split()))
        parts, cursor = [], 0
        for start, end in zip(offsets[::2], offsets[1::2]):
            if start >= cursor:
                parts += [text[cursor:start], REDACTION]
            cursor = max(cursor, end)
        redacted.append("".join([*parts, text[cursor:]]))
    return pc.replace_with_mask(texts, has_spans, pa.array(redacted, texts.type))
