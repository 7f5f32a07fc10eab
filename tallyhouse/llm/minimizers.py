"""Split texts into segments by minimizer, so identical byte windows get the same anchor.

A window's anchor is its minimizer: the smallest hash of its fixed-width substrings (k-mers). It
depends only on the window's bytes, and adjacent windows usually share it. A segment is a run of
consecutive windows with the same anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    mix64,
    sliding_uint64,
    run_start_mask,
)

MAX_WINDOWS = 1024


class Segments(NamedTuple):
    """Each segment's text index, byte offset within that text, window count and anchor.

    ``recurs`` is true if the anchor's substring occurs more than once in the segment, which may
    then contain duplicate windows.
    """

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def compute_segments(
    data: np.ndarray, bounds: np.ndarray, window_size: int, kmer_size: int
) -> Segments:
    """Assign every window of ``window_size`` bytes within a text to exactly one segment.

    Anchors are hashes of ``kmer_size`` bytes. A larger value makes different windows less likely
    to share an anchor, but produces more and shorter segments.
    """
    if len(data) < window_size:
        return Segments(*[np.empty(0, np.int64)] * 4, np.empty(0, bool))
    hashes = _hash_substrings(data, kmer_size)
    anchors = _sliding_minima(hashes, window_size - kmer_size + 1)

    num_windows = len(anchors)
    start_limits = np.maximum(bounds[1:] - window_size + 1, bounds[:-1])
    is_boundary = np.append(run_start_mask(anchors), True)
    is_boundary[np.minimum(np.append(bounds, start_limits), num_windows)] = True
    segment_bounds = np.flatnonzero(is_boundary)
    for run in np.flatnonzero(np.diff(segment_bounds) > MAX_WINDOWS):
        is_boundary[segment_bounds[run] : segment_bounds[run + 1] : MAX_WINDOWS] = True
    segment_bounds = np.flatnonzero(is_boundary)

    repeat_positions = np.flatnonzero(
        (hashes[:num_windows] == anchors) & ~is_boundary[1:]
    )
    recurs = np.diff(np.searchsorted(repeat_positions, segment_bounds)) > 0
    rows = np.searchsorted(bounds, segment_bounds[:-1], "right") - 1
    is_within_text = segment_bounds[:-1] < start_limits[rows]
    rows = rows[is_within_text]
    starts = segment_bounds[:-1][is_within_text]
    return Segments(
        rows,
        starts - bounds[rows],
        np.diff(segment_bounds)[is_within_text],
        anchors[starts].view(np.int64),
        recurs[is_within_text],
    )


def _hash_substrings(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes."""
    covered = min(width, 8)
    hashes = mix64(
        (sliding_uint64(data)[: len(data) - covered + 1] & LOW_BYTE_MASKS[covered])
        + GOLDEN_GAMMA
    )
    while covered < width:
        step = min(covered, width - covered)
        combined = hashes[:-step] * GOLDEN_GAMMA
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes, covered = combined, covered + step
    return hashes


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
