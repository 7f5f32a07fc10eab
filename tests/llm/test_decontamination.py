"""Test indexed phrase search against a brute-force sliding-window reference."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import positional_index
from tallyhouse.llm.decontamination import (
    ContaminationRule,
    measure_contamination,
    drop_contaminated,
)
from tallyhouse.llm.positional_index import PositionalIndex
from tallyhouse.operators.lookup import BROADCAST_SETTING
from tallyhouse.session import create_local_df, session_settings
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    generate_words,
)
from tests.support import get_query_plan, collect_sorted_rows


def benchmark(spark, items):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id long, text string")
    )


def reference_tokenize(text: str | None) -> tuple[str, ...]:
    lowercased = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def reference_ngram_overlap(text: str | None, items, window_size: int) -> tuple:
    doc_terms = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_terms = reference_tokenize(item_text)
        ngram_size = min(window_size, len(item_terms))
        ngrams = {
            item_terms[n : n + ngram_size]
            for n in range(len(item_terms) - ngram_size + 1)
        } - {()}
        for start in range(len(doc_terms)):
            if doc_terms[start : start + ngram_size] in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    sorted_ids = tuple(sorted(map(str, matched_ids - {None})))
    return (
        len(doc_terms),
        len(hit_positions),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_terms),
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_contamination_matches_sliding_window_reference(
    spark, tmp_path, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("without_broadcast")
    rng = random.Random(1)

    def generate_text(count: int) -> str:
        separators = [" ", ", ", "_"]
        return "".join(
            rng.choice("aAbÉé") + rng.choice(separators) for _ in range(count)
        )

    items = [(n, generate_text(n)) for n in range(2, 14)]
    items += [items[5], (20, items[6][1]), (21, None), (22, "?!"), (23, "b " * 9)]
    items += [(None, "漢字 😀")]
    rows = [
        *make_edge_case_rows(),
        (100, "B " * 40),
        *[(n, generate_text(n)) for n in range(80)],
    ]
    index = PositionalIndex.build(documents(spark, rows), str(tmp_path / "index"))
    result_df = measure_contamination(
        index, benchmark(spark, items), ContaminationRule(window=5)
    )
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row["items"]), row.contaminated)
        for row in result_df.collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, *reference_ngram_overlap(text, items, 5)) for doc_id, text in rows
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result_df))


@pytest.mark.parametrize("tasks", [3, 12], ids=["shares", "shuffle"])
def test_large_row_group_is_sorted_in_multiple_tasks(
    spark, tmp_path, monkeypatch, tasks
):
    rows = [(n if n % 2 else None, prose(n, 10)) for n in range(4800)]
    documents(spark, rows).coalesce(1).write.parquet(str(tmp_path / "docs"))
    task_bytes = sum(len(text.encode()) for _, text in rows) // tasks + 1
    monkeypatch.setattr(positional_index, "TASK_TEXT_BYTES", task_bytes)
    PositionalIndex.build(
        spark.read.parquet(str(tmp_path / "docs")), str(tmp_path / "index")
    )
    files = (tmp_path / "index").glob("*.parquet")
    terms_per_file = [
        pq.read_table(file)["term"].drop_null().to_pylist() for file in files
    ]
    assert all(terms == sorted(terms) for terms in terms_per_file)
    assert sum(map(len, terms_per_file)) == 48_000
    assert max(map(len, terms_per_file)) < 1.25 * 48_000 / tasks


@pytest.mark.parametrize("task_bytes", [150_000, 30_000], ids=["shares", "shuffle"])
def test_edge_case_rows_are_indexed_once_with_small_tasks(
    spark, tmp_path, monkeypatch, task_bytes
):
    rows = make_edge_case_rows()
    items = [(1, prose("twice", 20)), (2, prose("no id", 20))]
    monkeypatch.setattr(positional_index, "TASK_TEXT_BYTES", task_bytes)
    index = PositionalIndex.build(documents(spark, rows), str(tmp_path / "index"))
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row["items"]), row.contaminated)
        for row in measure_contamination(index, benchmark(spark, items)).collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, *reference_ngram_overlap(text, items, 13)) for doc_id, text in rows
    )


def test_returns_all_postings_when_documents_exceed_broadcast_threshold(
    spark, tmp_path
):
    rows = [(n, prose(n, n % 9)) for n in range(120)]
    index = PositionalIndex.build(documents(spark, rows), str(tmp_path / "index"))
    selected_docs_df = index.documents().filter("doc_id % 4 > 0").select("doc")
    with session_settings(spark, {BROADCAST_SETTING: 1000}):
        postings_df = index.postings_of(selected_docs_df)
    assert collect_sorted_rows(postings_df) == collect_sorted_rows(
        index.postings().join(selected_docs_df, "doc"), *postings_df.columns
    )
    assert "Exchange" not in get_query_plan(postings_df)


def test_phrase_with_small_gap_is_near_match_without_hits(spark, tmp_path):
    item_terms = [f"w{n}" for n in range(13)]
    rows = [
        (gap, " ".join([*item_terms[:6], *["filler"] * gap, *item_terms[6:]]))
        for gap in range(4)
    ]
    index = PositionalIndex.build(documents(spark, rows), str(tmp_path / "index"))
    result_df = measure_contamination(
        index, benchmark(spark, [(7, " ".join(item_terms))])
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_hit", "items", "near_items") == [
        (0, 13, ["7"], []),
        (1, 0, [], ["7"]),
        (2, 0, [], ["7"]),
        (3, 0, [], []),
    ]


def test_drops_only_rows_with_at_least_five_percent_overlap(spark):
    item_text = " ".join(generate_words("item", 13))
    clean_rows = [*make_edge_case_rows(), (1, f"{item_text} {prose(1, 248)}")]
    contaminated_rows = [
        (2, f"{item_text} {prose(1, 247)}"),
        (9006, item_text),
        (None, item_text),
        (None, item_text),
    ]
    result_df = drop_contaminated(
        documents(spark, clean_rows + contaminated_rows),
        benchmark(spark, [(1, item_text)]),
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        documents(spark, clean_rows)
    )


def test_long_benchmark_item_is_fully_matched(spark, tmp_path):
    text = " ".join(f"w{n}" for n in range(20_000))
    index = PositionalIndex.build(
        documents(spark, [(1, text)]), str(tmp_path / "index")
    )
    assert collect_sorted_rows(
        measure_contamination(index, benchmark(spark, [(1, text)])), "n_hit"
    ) == [(20_000,)]


def test_handles_empty_corpus_or_benchmark(spark):
    assert drop_contaminated(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    assert (
        drop_contaminated(documents(spark, [(1, "a")]), benchmark(spark, [])).count()
        == 1
    )
