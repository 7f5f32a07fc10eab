"""Quality filtering with gradient-boosted trees trained on document statistics.

Two fixed rules apply first: a text needs at least ten words, and at most 20% of its words may fall
in repeated five-word windows. The model classifies the rest. Monotonic constraints ensure that more
symbols or repetition never raise the score, which keeps the model robust to junk unlike anything in
the training data. Scoring takes a single pass over the texts, without a shuffle.

Words are delimited by ASCII whitespace. Words, windows and lines are compared by their 64-bit
hashes, and only within the same text.
"""

from __future__ import annotations

import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    hash_spans,
    pack_binary,
    row_sums,
    offsets_to_row_indices,
    run_start_mask,
    unpack_binary,
)
from tallyhouse.llm.boosting import BoostingParams, TreeEnsemble, fit_boosted_trees
from tallyhouse.llm.frames import make_text_udf
from tallyhouse.llm.text import Words, byte_class, hash_word_windows
from tallyhouse.llm.training import SampleLimits, collect_labelled_sample

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SHORT_WORD_BYTES = 3

CONTINUATION_BYTES = byte_class(bytes(range(0x80, 0xC0)))
COUNTED_CHARACTERS = {
    "n_symbols": byte_class("#*$%&|<>"),
    "n_capitals": byte_class(string.ascii_uppercase),
    "n_digits": byte_class(string.digits),
    "n_punctuation": byte_class(string.punctuation),
    "n_full_stops": byte_class("."),
}
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Model features as (numerator, denominator, monotonic constraint). The constraint is the direction
# in which the quality score may move as the ratio grows (0: unconstrained).
FEATURES = (
    ("n_words", None, 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_short_words", "n_words", 0),
    ("n_full_stops", "n_words", 0),
    ("n_punctuation", "word_chars", 0),
    ("n_symbols", "n_words", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_stutters", "n_words", -1),
)


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    limits: SampleLimits = SampleLimits(rows=50_000),
    boosting: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit the trees on a sample capped by ``limits``; ``label_col`` > 0 marks a good document.

    With no labelled documents every score is 0.5, so only the fixed rules reject rows.
    """
    packed_features, targets = collect_labelled_sample(
        docs, labels, label_col, _extract_packed_features, limits
    )
    features = unpack_binary(packed_features, np.float64)[0].reshape(-1, len(FEATURES))
    return fit_boosted_trees(
        features, targets > 0, [constraint for *_, constraint in FEATURES], boosting
    )


def score_quality(
    docs: DataFrame, forest: TreeEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the ``REPORTED_COUNTS``, ``base_failed``, ``kept`` and ``score`` per row.

    Rows are scored independently, so duplicate rows and null ids are preserved. A null text is
    treated as empty and fails the minimum word count. The ``min_score`` threshold is inclusive.
    """
    quality = _build_quality_column(docs, forest, min_score).alias("verdict")
    return docs.select("doc_id", quality).select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame, forest: TreeEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Filter to the rows that ``score_quality`` marks as ``kept``, preserving all columns."""
    return docs.filter(_build_quality_column(docs, forest, min_score)["kept"])


def _build_quality_column(
    docs: DataFrame, forest: TreeEnsemble, min_score: float
) -> Column:
    count_fields = ", ".join(f"{name}: long" for name in REPORTED_COUNTS)
    schema = (
        f"struct<{count_fields}, base_failed: boolean, kept: boolean, score: double>"
    )
    score_fn = partial(_score_texts, forest=forest, min_score=min_score)
    return make_text_udf(docs.sparkSession, score_fn, schema)("text")


def _score_texts(texts: pa.Array, forest: TreeEnsemble, min_score: float) -> pa.Array:
    counts = compute_text_statistics(texts)
    n_words = counts["n_words"]
    failed = (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    score = forest.probability(_build_feature_matrix(counts))
    return pa.StructArray.from_arrays(
        [
            *(counts[name] for name in REPORTED_COUNTS),
            failed,
            ~failed & (score >= min_score),
            score,
        ],
        [*REPORTED_COUNTS, "base_failed", "kept", "score"],
    )


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    features = _build_feature_matrix(compute_text_statistics(texts))
    return pack_binary(features.ravel(), np.arange(len(texts) + 1) * len(FEATURES))


def _build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[name] / (np.maximum(counts[denom], 1) if denom else 1)
            for name, denom, _ in FEATURES
        ]
    )


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute word, line and character counts over each full text in a block."""
    words = Words.of(texts)
    offsets = words.bounds
    lengths = words.ends - words.starts
    hashes = _salt_hashes_by_text(words.hashes(), offsets)
    n_lines, n_dup_lines = _count_lines(words)
    return {
        "n_words": np.diff(offsets),
        "word_chars": row_sums(lengths, offsets)
        - words.count_bytes(CONTINUATION_BYTES),
        "n_short_words": row_sums(lengths <= SHORT_WORD_BYTES, offsets),
        "n_stutters": row_sums(~run_start_mask(hashes), offsets),
        "n_repeat_words": row_sums(_in_repeated_window(hashes, offsets), offsets),
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        **{
            name: words.count_bytes(char_class)
            for name, char_class in COUNTED_CHARACTERS.items()
        },
    }


def _salt_hashes_by_text(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Salt hashes with their row index so that they only match within the same text."""
    return hashes + offsets_to_row_indices(offsets).view(np.uint64) * GOLDEN_GAMMA


def _count_distinct(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes)
    return np.bincount(
        offsets_to_row_indices(offsets)[order[run_start_mask(hashes[order])]],
        minlength=len(offsets) - 1,
    )


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_word], ends[has_word]
    offsets = np.searchsorted(starts, words.byte_bounds)
    hashes = _salt_hashes_by_text(hash_spans(words.data, starts, ends), offsets)
    return np.diff(offsets), np.diff(offsets) - _count_distinct(hashes, offsets)


def _in_repeated_window(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    windows, is_complete = hash_word_windows(hashes, offsets, REPEAT_WINDOW)
    starts = np.flatnonzero(is_complete)
    starts = starts[np.argsort(windows[starts])]
    dup_idx = np.flatnonzero(~run_start_mask(windows[starts]))
    covered = np.zeros(len(hashes), bool)
    covered[
        np.append(starts[dup_idx], starts[dup_idx - 1])[:, None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return covered
