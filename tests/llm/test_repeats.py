"""Test factor arrays and duplicate substring removal against brute-force implementations."""

import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import sizes_to_offsets
from tallyhouse.llm.minimizers import compute_segments
from tallyhouse.llm.repeats import RepeatRule, remove_repeats
from tallyhouse.llm.suffix_array import SuffixArray
from tests.llm.corpus import documents, make_edge_case_rows, prose


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text("ab\x00", min_size=30, max_size=70), st.integers(1, 30), st.integers(1, 3)
)
def test_factor_arrays_match_brute_force(text, max_length, stride):
    starts = range(0, len(text) - max_length + 1, stride)
    suffix_array = SuffixArray(
        np.frombuffer(text.encode(), np.uint8), np.array(starts), max_length
    )

    def get_longest_match_length(start, other_starts):
        window = text[start : start + max_length]
        return max(
            (len(os.path.commonprefix([window, text[n:]])) for n in other_starts),
            default=0,
        )

    expected_previous = [
        get_longest_match_length(start, starts[:n]) for n, start in enumerate(starts)
    ]
    expected_next = [
        get_longest_match_length(start, starts[n + 1 :])
        for n, start in enumerate(starts)
    ]
    assert suffix_array.longest_previous_factors().tolist() == expected_previous
    assert suffix_array.longest_next_factors().tolist() == expected_next


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=60), min_size=1, max_size=5),
    st.integers(1, 14),
    st.data(),
)
def test_duplicate_windows_share_one_recurring_anchor(texts, length, hypothesis_data):
    offsets = sizes_to_offsets(list(map(len, texts)))
    width = hypothesis_data.draw(st.integers(1, length))
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    anchor_counts, anchors_by_window = Counter(), {}
    for row, segment_start, count, anchor, recurs in zip(
        *compute_segments(data, offsets, length, width)
    ):
        anchor_counts[anchor] += 1 + recurs
        for start in range(segment_start, segment_start + count):
            anchors_by_window.setdefault(texts[row][start : start + length], []).append(
                anchor
            )
    window_counts = Counter(
        t[n : n + length] for t in texts for n in range(len(t) - length + 1)
    )
    assert {
        window: len(anchors) for window, anchors in anchors_by_window.items()
    } == window_counts
    assert all(
        len(set(anchors)) == 1 and anchor_counts[anchors[0]] > 1
        for anchors in anchors_by_window.values()
        if anchors[1:]
    )


def reference_remove_repeats(rows, rule: RepeatRule) -> Counter:
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))
    texts = [(doc_id, (text or "").encode()) for doc_id, text in sorted_rows]
    size = rule.length
    seen_windows = set()
    results = Counter()
    counts = Counter(
        text[n : n + size] for _, text in texts for n in range(len(text) - size + 1)
    )
    for doc_id, text in texts:
        removal_mask = [False] * len(text)
        for start in range(len(text) - size + 1):
            window = text[start : start + size]
            if window in seen_windows if rule.keep_first else counts[window] > 1:
                removal_mask[start : start + size] = [True] * size
            seen_windows.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results[
            doc_id, len(text), tuple((run[0], run[-1] + 1) for run in runs), kept_bytes
        ] += 1
    return results


@pytest.mark.parametrize(
    "rule",
    [
        RepeatRule(),
        RepeatRule(keep_first=False, slice_segments=4),
        RepeatRule(length=24, slice_segments=3),
    ],
)
def test_remove_repeats_matches_brute_force(spark, rule):
    rng = random.Random(0)
    passage = prose("passage", 150)
    min_length_text = "".join(rng.choices("abcdefgh", k=400))
    rows = [
        *make_edge_case_rows(),
        (50, f"1{min_length_text}2"),
        (51, f"3{min_length_text}4"),
    ]
    rows += [(52, min_length_text[:399]), (53, min_length_text[399:])]
    rows += [
        (54, f"{prose(54)}|{prose(55)}|{prose(54)}"),
        (55, "y" * 401),
        (56, "z" * 400),
    ]
    rows += [
        (n, prose(n, 70) + passage[n % 3 * 50 :] + prose(-n, n)) for n in range(40)
    ]
    result = remove_repeats(documents(spark, rows), rule).collect()
    actual = Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), r.kept) for r in result
    )
    assert actual == reference_remove_repeats(rows, rule)


def test_keeps_first_of_many_duplicates_with_broadcast_disabled(
    spark, without_broadcast
):
    rows = [(n, prose("copied", 100) if n % 3 else prose(n, 100)) for n in range(600)]
    result = remove_repeats(documents(spark, rows)).collect()
    assert {r.doc_id: r.kept for r in result} == {
        n: text.encode() if n % 3 == 0 or n == 1 else b"" for n, text in rows
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
