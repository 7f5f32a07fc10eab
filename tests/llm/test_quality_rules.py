"""Test text statistics, monotonic constraints, and accuracy on unseen documents."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.boosting import fit_boosted_trees
from tallyhouse.llm.quality_rules import (
    REPORTED_COUNTS,
    drop_low_quality,
    fit_quality_rules,
    score_quality,
    compute_text_statistics,
)
from tallyhouse.llm.training import SampleLimits, collect_labelled_sample
from tests.llm.corpus import (
    documents,
    labels,
    make_edge_case_rows,
    prose,
    generate_words,
)
from tests.support import collect_sorted_rows


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


FRAGMENTS = st.sampled_from(["a ", "a ", "a b ", "\r\n", "ninebytes", *"é\n #\x00\x1c"])


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(FRAGMENTS, max_size=30).map("".join), min_size=1, max_size=6))
def test_text_statistics_match_reference_counts(texts):
    counts = compute_text_statistics(pa.array(texts))
    assert list(zip(*[counts[name] for name in REPORTED_COUNTS])) == list(
        map(plain_counts, texts)
    )


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.uniform(size=(3000, 3))
    perturbed = features + 0.3 * np.sin(15 * features)
    targets = perturbed[:, 0] - perturbed[:, 1] + np.sin(9 * features[:, 2]) / 2 > 0

    def compute_margin_deltas(constraints, feature_index):
        model = fit_boosted_trees(features, targets, constraints)
        grid = np.repeat(features[:50], 60, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 60), 50)
        return np.diff(model.margin(grid).reshape(50, 60))

    assert (
        compute_margin_deltas([1, -1, 0], 0).min()
        >= 0
        >= compute_margin_deltas([1, -1, 0], 1).max()
    )
    assert (
        compute_margin_deltas([0, 0, 0], 0).min()
        < 0
        < compute_margin_deltas([1, -1, 0], 0).max()
    )


def test_trained_rules_drop_unseen_junk_and_keep_prose(spark):
    # Synthetic text, deliberately corrupted for the test.
    generators = [
        prose,
        lambda n: " | ".join(generate_words(n, 60)),
        prose,
        lambda n: prose(n).upper(),
    ]
    docs = documents(spark, [(n, generators[n % 4](n)) for n in range(400)])
    label_rows = [(None, 1), (3, None), (0, 1), *[(n, 1 - n % 2) for n in range(200)]]
    model = fit_quality_rules(docs, labels(spark, label_rows, "quality"))
    filtered_df = drop_low_quality(docs, model)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs.filter("doc_id % 2 = 0")
    )


def test_only_fixed_rules_apply_to_edge_cases_without_labels(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "w " * 50),
        (2, "a b c d e f g h i j"),
        (3, "a b c d e f g h i"),
    ]
    docs = documents(spark, rows)
    model = fit_quality_rules(docs, labels(spark, [], "quality"))
    expected = Counter()
    for doc_id, text in rows:
        counts = plain_counts(text)
        failed = counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
        expected[doc_id, *counts, failed, not failed, 0.5] += 1
    assert Counter(collect_sorted_rows(score_quality(docs, model))) == expected
    assert score_quality(documents(spark, []), model).isEmpty()


def test_training_sample_respects_row_and_byte_limits(spark):
    docs = documents(spark, [(n % 50, "ten bytes!") for n in range(100)])
    labels_df = labels(spark, [(n, 1) for n in range(50)], "quality")
    for limits, expected_count in [
        (SampleLimits(), 50),
        (SampleLimits(20), 20),
        (SampleLimits(20, 75), 7),
    ]:
        _, targets = collect_labelled_sample(
            docs, labels_df, "quality", lambda t: t.cast(pa.binary()), limits
        )
        assert len(targets) == expected_count
