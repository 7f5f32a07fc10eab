"""Vectorized word splitting and hashing over batches of UTF-8 text."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    hash_spans,
    mix64,
    offsets_to_row_indices,
    iter_batch_slices,
    unpack_binary,
)

# Small enough for a block's intermediate arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 18


def byte_class(members: str | bytes, negated: bool = False) -> bytes:
    """Build a ``bytes.translate`` table that maps members to 1 and all other bytes to 0."""
    member_bytes = set(members.encode() if isinstance(members, str) else members)
    return bytes((value in member_bytes) != negated for value in range(256))


NOT_SPACE = byte_class(string.whitespace, negated=True)
LETTERS_AND_DIGITS = byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
)


def in_byte_class(raw: bytes, class_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a ``byte_class``."""
    return np.frombuffer(raw.translate(class_table), bool)


def iter_text_blocks(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES, overhead: int = 64
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row slice, texts)`` blocks without splitting any text. Nulls become empty strings.

    A block holds up to ``max_bytes``, including ``overhead`` per text, or a single oversized text.
    """
    texts = texts.fill_null("")
    for rows in iter_batch_slices(
        pc.binary_length(texts).to_numpy() + overhead, max_bytes
    ):
        yield rows, texts[rows]


@dataclass(frozen=True)
class Words:
    """Word offsets for a block of texts. In ``raw``, each text is followed by a newline."""

    raw: bytes
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, alphabet: bytes = NOT_SPACE, fold_case: bool = False
    ) -> Words:
        """Split texts into maximal runs of ``alphabet`` bytes; ``fold_case`` lowercases ASCII."""
        data, offsets = unpack_binary(texts, np.uint8)
        raw = np.insert(data, offsets[1:], ord("\n")).tobytes()
        byte_offsets = offsets + np.arange(len(offsets))
        boundaries = np.flatnonzero(
            np.diff(in_byte_class(raw, alphabet), prepend=False)
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        word_offsets = np.searchsorted(starts, byte_offsets)
        return cls(
            raw.lower() if fold_case else raw, byte_offsets, starts, ends, word_offsets
        )

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def count_bytes(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to a ``byte_class``."""
        return np.diff(
            np.searchsorted(
                np.flatnonzero(in_byte_class(self.raw, class_table)), self.byte_bounds
            )
        )


def hash_word_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the ``width``-word window at each word, and a mask of complete windows.

    A window that would run past the end of its text hashes only the remaining words.
    """
    remaining = offsets[1:][offsets_to_row_indices(offsets)] - np.arange(len(hashes))
    windows = hashes.copy()
    for step in range(1, width):
        windows *= GOLDEN_GAMMA
        windows[:-step] += hashes[step:] * (remaining[:-step] > step)
    return mix64(windows), remaining >= width
