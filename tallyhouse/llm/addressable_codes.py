"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for 32-bit integers.

Each value is split into chunks, least significant bits first. Level one holds the first chunk of
every value, level two the second chunk of those that need one, and so on. Each level has a bitmap
of continuation bits, and the number of set bits before a value is its position on the next level.
A rank directory gives that number in constant time, allowing random access to any value.

Everything is stored as little-endian 64-bit words::

    number of levels
    per level: chunk width, number of chunks
    per level: chunks; and except on the last level: bitmap, rank directory
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

from tallyhouse.llm.arrays import sizes_to_offsets

WORD_DTYPE = np.dtype("<u8")
# Chunks of these widths never cross a byte boundary.
WIDTHS = (1, 2, 4, 8)
WORDS_PER_RANK_BLOCK = 8
CONTINUATION_FLAG_BITS = 1 + 1 / WORDS_PER_RANK_BLOCK


@dataclass(frozen=True)
class Level:
    """One level of the encoding, holding a bit-packed chunk of each value that reaches it."""

    width: int
    count: int
    packed: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks(self) -> np.ndarray:
        chunks_per_byte = 8 // self.width
        chunks = np.empty(len(self.packed) * chunks_per_byte, np.uint8)
        for slot in range(chunks_per_byte):
            chunks[slot::chunks_per_byte] = (self.packed >> slot * self.width) & (
                1 << self.width
            ) - 1
        return chunks[: self.count]

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (self.packed[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            1 << self.width
        ) - 1

    def continues_at(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap[indices >> 6] >> (indices & 63).astype(WORD_DTYPE)) & 1 == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each index."""
        word_idx = indices >> 6
        block_idx, word_offset = np.divmod(word_idx, WORDS_PER_RANK_BLOCK)
        low_bits_mask = (np.uint64(1) << (indices & 63).astype(WORD_DTYPE)) - 1
        ranks = self.directory[block_idx] + np.bitwise_count(
            self.bitmap[word_idx] & low_bits_mask
        )
        for lookback in range(1, WORDS_PER_RANK_BLOCK):
            in_block = word_offset >= lookback
            ranks[in_block] += np.bitwise_count(
                self.bitmap[word_idx[in_block] - lookback]
            )
        return ranks.astype(np.int64)


class DirectlyAddressableCodes:
    """A zero-copy view of encoded values, decoded on demand."""

    def __init__(self, words: np.ndarray) -> None:
        num_levels = int(words[0])
        remaining = words[1 + 2 * num_levels :]
        self.levels: list[Level] = []
        for width, count in words[1 : 1 + 2 * num_levels].reshape(-1, 2).tolist():
            bitmap_words = (
                _word_count(count) if len(self.levels) < num_levels - 1 else 0
            )
            sizes = [
                _word_count(count * width),
                bitmap_words,
                -(-bitmap_words // WORDS_PER_RANK_BLOCK),
            ]
            packed, bitmap, directory, remaining = np.split(remaining, np.cumsum(sizes))
            self.levels.append(
                Level(width, count, packed.view(np.uint8), bitmap, directory)
            )

    def __len__(self) -> int:
        return self.levels[0].count

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at the given positions."""
        indices = np.asarray(positions, np.int64)
        if len(indices) and not 0 <= indices.min() <= indices.max() < len(self):
            raise IndexError(f"positions must lie between 0 and {len(self) - 1}")
        values = np.zeros(len(indices), np.int64)
        pending = np.arange(len(indices))
        shift = 0
        for level in self.levels:
            values[pending] |= level.chunks_at(indices) << shift
            if level is not self.levels[-1]:
                continues = level.continues_at(indices)
                pending = pending[continues]
                indices = level.rank(indices[continues])
                shift += level.width
        return values

    def decode(self) -> np.ndarray:
        """Decode all values in order."""
        values = self.levels[-1].chunks().astype(np.uint32)
        for level in self.levels[-2::-1]:
            continues = np.unpackbits(
                level.bitmap.view(np.uint8), bitorder="little"
            ).view(bool)
            high_bits = values << level.width
            values = level.chunks().astype(np.uint32)
            values[np.flatnonzero(continues)] |= high_bits
        return values


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned values using the chunk widths that minimise the encoded size."""
    widths = choose_widths(values)
    header, body = [len(widths)], []
    for depth, width in enumerate(widths, 1):
        header += [width, len(values)]
        body.append(_pack(values.astype(np.uint8) & (1 << width) - 1, width))
        if depth < len(widths):
            continues = values >= 1 << width
            bitmap = _as_words(np.packbits(continues, bitorder="little"))
            directory = sizes_to_offsets(np.bitwise_count(bitmap))[
                :-1:WORDS_PER_RANK_BLOCK
            ]
            body += [bitmap, directory.astype(WORD_DTYPE)]
            values = values[np.flatnonzero(continues)] >> width
    return np.concatenate([np.array(header, WORD_DTYPE), *body]).tobytes()


def choose_widths(values: np.ndarray) -> tuple[int, ...]:
    """Choose the optimal chunk width for each level by dynamic programming over bit offsets."""
    max_bits = int(values.max(initial=1)).bit_length()

    @cache
    def find_best_widths(bit_offset: int) -> tuple[float, tuple[int, ...]]:
        if bit_offset >= max_bits:
            return 0, ()
        count = (
            np.count_nonzero(values >= 1 << bit_offset) if bit_offset else len(values)
        )
        candidates = []
        for width in WIDTHS:
            cost, next_widths = find_best_widths(bit_offset + width)
            candidates.append(
                (
                    cost + count * (width + CONTINUATION_FLAG_BITS * bool(next_widths)),
                    (width, *next_widths),
                )
            )
        return min(candidates)

    return find_best_widths(0)[1]


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    chunks_per_byte = 8 // width
    packed = chunks[::chunks_per_byte].copy()
    for slot in range(1, chunks_per_byte):
        slot_chunks = chunks[slot::chunks_per_byte]
        packed[: len(slot_chunks)] |= slot_chunks << slot * width
    return _as_words(packed)


def _as_words(packed: np.ndarray) -> np.ndarray:
    return np.pad(packed, (0, -len(packed) % WORD_DTYPE.itemsize)).view(WORD_DTYPE)


def _word_count(num_bits: int) -> int:
    return -(-num_bits // 64)
