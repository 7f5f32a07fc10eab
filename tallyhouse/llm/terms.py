"""Sparse hashed term features and training utilities shared by the text classifiers.

A word is a run of ASCII letters, digits and non-ASCII characters. Each word is ASCII-lowercased
and produces two terms: the full word and a short byte prefix, which acts as a language-independent
stem. Optional style terms describe word separators, uppercase words, repetition and text length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    sizes_to_offsets,
    mix64,
    sliding_uint64,
    pack_binary,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    run_start_mask,
    iter_batch_slices,
    unpack_binary,
)
from tallyhouse.llm.text import LETTERS_AND_DIGITS, Words, hash_word_windows

TERM_BITS = 22
STEM_BYTES = 4
MIN_DOC_FREQUENCY = 2
# Chi-squared critical value at p = 0.001.
SIGNIFICANCE_THRESHOLD = 10.8
MIN_STEPS = 400
TERMS_PER_STEP = 1 << 13


@dataclass(frozen=True)
class TermSets:
    """The distinct terms of each text, stored as a flat array with row offsets."""

    terms: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, with_style: bool = False) -> TermSets:
        words = Words.of(texts, LETTERS_AND_DIGITS, fold_case=True)
        rows = offsets_to_row_indices(words.bounds)
        hashes = words.hashes()
        stem_sizes = np.minimum(words.ends - words.starts, STEM_BYTES)
        stems = mix64(
            sliding_uint64(words.data)[words.starts] & LOW_BYTE_MASKS[stem_sizes]
        )
        features = [(rows, hashes), (rows, stems)]
        if with_style:
            features += _extract_style_terms(
                Words.of(texts, LETTERS_AND_DIGITS), hashes
            )
        rows, hashes = map(np.concatenate, zip(*features))
        keys = rows << TERM_BITS | (hashes >> 64 - TERM_BITS).view(np.int64)
        keys.sort()
        keys = keys[run_start_mask(keys)]
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << TERM_BITS)
        return cls((keys & (1 << TERM_BITS) - 1).astype(np.int32), offsets)

    @classmethod
    def unpack(cls, column: pa.ChunkedArray) -> TermSets:
        return cls(*unpack_binary(column, np.int32))

    def pack(self) -> pa.Array:
        return pack_binary(self.terms, self.bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def sums(self, table: np.ndarray) -> np.ndarray:
        """Sum the rows of ``table`` indexed by each text's terms."""
        return row_sums(table[self.terms], self.bounds)

    def take(self, rows: np.ndarray) -> TermSets:
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        return TermSets(
            self.terms[concat_ranges(self.bounds[rows], sizes)], sizes_to_offsets(sizes)
        )

    def minibatches(self, epochs: int) -> Iterator[tuple[np.ndarray, TermSets]]:
        """Yield batches of row indices and their terms in a seeded random order.

        Small datasets run extra epochs to reach ``MIN_STEPS``.
        """
        rng, steps = np.random.default_rng(0), 0
        while len(self) and (epochs > 0 or steps < MIN_STEPS):
            order = rng.permutation(len(self))
            for batch_slice in iter_batch_slices(
                self.sizes[order] + 64, TERMS_PER_STEP
            ):
                yield order[batch_slice], self.take(order[batch_slice])
                steps += 1
            epochs -= 1


@dataclass(frozen=True)
class Lexicon:
    """A model's vocabulary and the strength of each term's association with the labels."""

    terms: np.ndarray
    strength: np.ndarray

    @classmethod
    def of(cls, term_sets: TermSets, labels: np.ndarray, max_terms: int) -> Lexicon:
        """Select up to ``max_terms`` terms, ranked by strength and then by document frequency.

        A term's strength is the largest absolute log ratio of its relative frequencies on either
        side of a label threshold, discounted by chi-squared significance. Models scale their
        learning rates by it, so that the many uninformative words in a long text do not outweigh
        the few predictive ones.
        """
        doc_freq = np.bincount(term_sets.terms)
        terms = np.flatnonzero(doc_freq >= MIN_DOC_FREQUENCY)
        doc_freq = doc_freq[terms]
        strength = np.zeros(len(terms))
        for label in np.unique(labels)[1:]:
            positive_terms = term_sets.terms[
                np.repeat(labels >= label, term_sets.sizes)
            ]
            prior = (len(positive_terms) + 1) / (len(term_sets.terms) + 2)
            positive_freq = np.bincount(positive_terms, minlength=1 << TERM_BITS)[terms]
            log_ratio = np.log(
                (positive_freq / prior + 1)
                / ((doc_freq - positive_freq) / (1 - prior) + 1)
            )
            chi_squared = (positive_freq - doc_freq * prior) ** 2 / (
                doc_freq * prior * (1 - prior)
            )
            shrinkage = np.maximum(
                1 - SIGNIFICANCE_THRESHOLD / np.maximum(chi_squared, 1), 0
            )
            strength = np.maximum(strength, np.abs(log_ratio) * shrinkage)
        selected = np.lexsort((-doc_freq, -strength))[:max_terms]
        return cls(terms[selected], strength[selected])

    def __len__(self) -> int:
        return len(self.terms)

    def __reduce__(self) -> tuple:
        return Lexicon, (self.terms, self.strength)

    @cached_property
    def _numbers(self) -> np.ndarray:
        term_to_index = np.full(1 << TERM_BITS, -1, np.int32)
        term_to_index[self.terms] = np.arange(len(self))
        return term_to_index

    def number(self, term_sets: TermSets) -> TermSets:
        """Map terms to their lexicon indices, dropping out-of-vocabulary terms."""
        indices = self._numbers[term_sets.terms]
        is_known = indices >= 0
        return TermSets(
            indices[is_known], sizes_to_offsets(row_sums(is_known, term_sets.bounds))
        )


class Adagrad:
    """Sparse optimizer for table rows, whose step sizes decay as squared gradients accumulate."""

    def __init__(
        self, table: np.ndarray, learning_rates: np.ndarray | float, l2: float = 0.0
    ) -> None:
        self.table, self._l2 = table, l2
        self._rates = np.full_like(table, learning_rates)
        self._moved = np.full_like(table, 0.1)

    def step(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Update ``rows`` in place, summing the gradients of duplicate row indices."""
        order = np.argsort(rows)
        offsets = np.append(np.flatnonzero(run_start_mask(rows[order])), len(rows))
        rows = rows[order[offsets[:-1]]]
        values = self.table.take(rows, axis=0)
        gradients = row_sums(gradients.take(order, axis=0), offsets) + self._l2 * values
        self._moved[rows] = sum_squares = self._moved.take(rows, axis=0) + gradients**2
        self.table[rows] = values - self._rates.take(
            rows, axis=0
        ) * gradients / np.sqrt(sum_squares)


def _extract_style_terms(
    words: Words, hashes: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash each text's length and relative style feature frequencies, bucketed by powers of two."""
    rows = offsets_to_row_indices(words.bounds)
    sizes = np.diff(words.bounds)
    byte_windows = sliding_uint64(words.data)
    data = words.data
    gap_ends = np.minimum(
        np.append(words.starts[1:], len(data)), words.byte_bounds[1:][rows]
    )
    gaps = (
        byte_windows[words.ends]
        & LOW_BYTE_MASKS[np.minimum(gap_ends - words.ends, STEM_BYTES)]
    )
    ends_upper = (data[words.ends - 1] >= ord("A")) & (data[words.ends - 1] <= ord("Z"))

    trigrams = hash_word_windows(hashes, words.bounds, 3)[0] + rows.view(np.uint64)
    order = np.argsort(trigrams)
    is_repeated_trigram = np.empty(len(rows), bool)
    is_repeated_trigram[order] = ~run_start_mask(trigrams[order])
    repeats_previous_word = ~run_start_mask(hashes + rows.view(np.uint64))

    length_buckets = np.frexp(sizes)[1].astype(np.uint64)
    features = [(np.arange(len(sizes)), mix64(length_buckets + GOLDEN_GAMMA))]
    for kind, values in enumerate(
        (gaps, ends_upper, is_repeated_trigram, repeats_previous_word), 1
    ):
        keys, counts = np.unique(
            rows << 32 | values.astype(np.int64), return_counts=True
        )
        frequency_buckets = np.frexp(sizes[keys >> 32] // counts)[1].astype(np.int64)
        feature_keys = kind << 40 | frequency_buckets << 32 | keys & 0xFFFFFFFF
        features.append((keys >> 32, mix64(feature_keys.view(np.uint64))))
    return features
