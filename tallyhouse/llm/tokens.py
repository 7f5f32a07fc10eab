"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library.

The library spends most of its time re-encoding words it has already seen. Texts are therefore
split at boundaries where its pre-tokenizer always splits, each distinct piece is encoded once, and
every worker caches the results. The ids are identical to those from encoding each text in one call.

Token ids are serialized to binary values as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
import string
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import sizes_to_offsets, pack_binary, unpack_binary
from tallyhouse.llm.text import iter_text_blocks, byte_class, in_byte_class

TOKEN_ID_DTYPE = np.dtype("<u4")
# Each block requires a scan of the entire cache, so blocks are larger than elsewhere.
ENCODED_BLOCK_BYTES = 4 << 20
CACHE_BYTES = 32 << 20
CACHE_LOOKUP_BYTES = 1 << 15
# A rare word used to delimit uncached words that are encoded in a single call.
SEPARATOR = b" ~"

# Normalizer and pre-tokenizer pipelines for which splitting between words is known to be safe.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
WORDWISE_STEPS = (
    [{**BYTE_LEVEL, "use_regex": True}],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        dict(
            type="Split",
            pattern={"Regex": WORD_PATTERN},
            behavior="Removed",
            invert=True,
        ),
        {**BYTE_LEVEL, "use_regex": False},
    ],
)

CLOSING_PUNCTUATION = '.,;:!?")#$%&*'
PUNCTUATION_BYTES = byte_class(CLOSING_PUNCTUATION)
ALPHANUMERIC = byte_class(string.ascii_letters + string.digits)
# UTF-8 leading bytes that never start a whitespace character.
VISIBLE_BYTES = byte_class(
    bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast[str]
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> Vocabulary:
        """Load a vocabulary file on the driver and broadcast it, so executors don't need the file."""
        return cls(
            spark.sparkContext.broadcast(Tokenizer.from_file(path).to_str()), end_id
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, adding only a trailing ``end_id`` to each text."""
        ids, offsets = _get_encoder(self.definition.value).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A tokenizer with a size-bounded cache of encoded pieces."""

    def __init__(self, definition: str, memory_bytes: int = CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_wordwise = _is_wordwise(json.loads(definition))
        self._separator_ids = unpack_binary(
            self._look_up(pa.array([SEPARATOR])), TOKEN_ID_DTYPE
        )[0]
        self._memory_bytes = memory_bytes
        self._pieces = self._ids = pa.array([], pa.binary())
        self._uses = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        data, offsets = unpack_binary(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._is_wordwise:
            _mark_word_boundaries(data, is_boundary)
        boundaries = np.flatnonzero(is_boundary)
        pieces = pack_binary(data, boundaries).dictionary_encode()
        encoded = self._ids_of(pieces.dictionary).take(pieces.indices)
        ids, piece_offsets = unpack_binary(encoded, TOKEN_ID_DTYPE)
        return ids, piece_offsets[np.searchsorted(boundaries, offsets)]

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        piece_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(piece_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[hits]] = hits
        self._uses[hits] += 1

        misses = np.flatnonzero(cache_indices < 0)
        is_word = self._start_after_blank(pieces.take(misses))
        word_misses = misses[is_word]
        other_misses = misses[~is_word]
        encoded = [
            encode_fn(block)
            for encode_fn, indices in (
                (self._look_up_joined, word_misses),
                (self._look_up, other_misses),
            )
            for _, block in iter_text_blocks(pieces.take(indices), CACHE_LOOKUP_BYTES)
        ]
        misses = np.append(word_misses, other_misses)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._pieces = pa.concat_arrays([self._pieces, pieces.take(misses)])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._uses = np.append(self._uses, np.ones(len(misses), np.int32))

        ids = self._ids.take(cache_indices)
        while self._pieces.nbytes + self._ids.nbytes > self._memory_bytes:
            self._forget_rare_pieces()
        return ids

    def _start_after_blank(self, pieces: pa.Array) -> np.ndarray:
        """Return a mask of space-prefixed pieces that keep their boundary when concatenated."""
        data, offsets = unpack_binary(pieces, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._is_wordwise:
            _mark_word_boundaries(data, is_boundary)
        starts = offsets[:-1]
        return is_boundary[starts] & (data[starts] == ord(" ")) & (np.diff(offsets) > 1)

    def _look_up_joined(self, words: pa.Array) -> pa.Array:
        """Encode words as one delimited string, which is twice as fast as encoding each alone."""
        joined = SEPARATOR.join([*words.to_pylist(), b""])
        ids, _ = unpack_binary(self._look_up(pa.array([joined])), TOKEN_ID_DTYPE)
        ends = np.flatnonzero(np.isin(ids, self._separator_ids))
        if len(ends) != len(words):
            return self._look_up(words)
        return pack_binary(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        texts = [piece.decode(errors="replace") for piece in pieces.to_pylist()]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        offsets = sizes_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
        return pack_binary(
            np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE, offsets[-1]), offsets
        )

    def _forget_rare_pieces(self) -> None:
        retained_indices = np.sort(
            np.argsort(-self._uses, kind="stable")[: len(self._uses) * 3 // 4]
        )
        self._pieces, self._ids = self._pieces.take(retained_indices), self._ids.take(
            retained_indices
        )
        self._uses = (self._uses[retained_indices] * 3 + 2) // 4


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _is_wordwise(definition: dict) -> bool:
    steps = []
    for stage, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if definition[stage]:
            steps += definition[stage].get(sequence_key, [definition[stage]])
    return steps in WORDWISE_STEPS and not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(CLOSING_PUNCTUATION + string.whitespace)
        or not token["content"].startswith("<")
        for token in definition["added_tokens"]
    )


def _mark_word_boundaries(data: np.ndarray, is_boundary: np.ndarray) -> None:
    """Mark split points in ``is_boundary`` in place.

    Splits go before a word's leading space, on both sides of a newline that precedes a word, and
    before closing punctuation. The tokenizer treats whitespace at the end of a text or before a
    special token as a single run, so it is not split.
    """
    raw = data.tobytes()
    precedes_word = (
        in_byte_class(raw, VISIBLE_BYTES)[1:]
        & (data[1:] != ord("<"))
        & ~is_boundary[1:-1]
    )
    is_line_break = precedes_word & (data[:-1] == ord("\n"))
    is_boundary[:-2] |= is_line_break | (precedes_word & (data[:-1] == ord(" ")))
    is_boundary[1:-1] |= is_line_break | (
        in_byte_class(raw, ALPHANUMERIC)[:-1]
        & in_byte_class(raw, PUNCTUATION_BYTES)[1:]
    )
