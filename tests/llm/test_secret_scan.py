"""Test base secret spans against reference regexes, and ownership-based classification.

All credentials in this module are fake test values.
"""

import random
import re
from collections import Counter

from tallyhouse.llm.secret_scan import SecretScan
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import collect_sorted_rows

UNIQUE_TOKEN = "ghp_q7Zt3LmW9xB2cV5nK8dR1sY4"
DUPLICATED_TOKEN = "ghp_Hj6Pw0Ua8Ne3Ti5Ro2Lk9Mz7"
HEX = "9f86d081884c7d659a2feaa0c55ad015"
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def run_secret_scan(spark, rows):
    docs = documents(spark, rows, ", source string")
    return docs, SecretScan.of(docs)


def reference_secret_spans(text: str | None) -> tuple:
    matches = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return tuple((start, kind, end) for start, _, kind, end in sorted(matches))


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "PassWord",
        "api_key",
        "token",
        "toKen",
        "ſecret",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "😀",
    ]
    fragments += ["short", "AKIA", "Q7ZT3L", HEX, HEX[:20], "secret="]
    rows = [
        *make_edge_case_rows(),
        *[(n, "".join(rng.choices(fragments, k=25))) for n in range(300)],
    ]
    _, scan = run_secret_scan(spark, [(*row, rng.choice(["a", None])) for row in rows])
    actual = Counter(
        (row.doc_id, tuple(tuple(span) for span in row.spans if span.kind != "live"))
        for row in scan.spans().collect()
    )
    assert actual == Counter(
        (doc_id, reference_secret_spans(text)) for doc_id, text in rows
    )


def test_single_owner_credential_is_live_and_multi_owner_is_not(spark):
    rows = [(n, f"use {UNIQUE_TOKEN}", "one") for n in (1, 1, 2, 3, 4)]
    rows += [
        (n, f"use {DUPLICATED_TOKEN}", owner)
        for n, owner in [(5, "one"), (6, "two"), (7, None)]
    ]
    rows += [(8, "use ghp_YOUR0EXAMPLE1TOKEN2here", "one")]
    _, scan = run_secret_scan(spark, rows)
    counts = collect_sorted_rows(
        scan.ownership(), "verdict", "n_matches", "n_repositories", "n_owners"
    )
    assert set(counts) == {
        ("example", 3, 3, 3),
        ("live", 5, 4, 1),
        ("unclear", 1, 1, 1),
    }
    spans = {row.doc_id: row.spans for row in scan.spans().collect()}
    assert (4, "live", 4 + len(UNIQUE_TOKEN)) in spans[1]
    assert [doc_id for doc_id in sorted(spans) if spans[doc_id]] == [1, 2, 3, 4]


def test_redaction_changes_only_secret_spans(spark):
    redactions = {
        f"é😀 token = {HEX}, then {UNIQUE_TOKEN}.": "é😀 [SECRET], then [SECRET].",
        "at db://me:t5Rw81kQz0@host": "at db://me:[SECRET]@host",
    }
    rows = [
        *make_edge_case_rows(),
        *[(doc_id, text) for doc_id in (9006, 9006, None) for text in redactions],
    ]
    docs, scan = run_secret_scan(spark, [(*row, None) for row in rows])
    expected = [
        (doc_id, redactions.get(text, text), *rest)
        for doc_id, text, *rest in collect_sorted_rows(docs)
    ]
    assert scan.redact(docs).columns == docs.columns
    assert Counter(collect_sorted_rows(scan.redact(docs))) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    docs, scan = run_secret_scan(spark, [])
    assert scan.spans().isEmpty() and scan.redact(docs).isEmpty()
