"""Test the pipeline stages in sequence on synthetic cases, and the reports on the sample corpus."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tallyhouse.llm import reports
from tallyhouse.llm.inputs import read_corpus_table
from tallyhouse.llm.repeats import RepeatRule
from tallyhouse.llm.tokens import TOKEN_ID_DTYPE
from tallyhouse.session import create_local_df, materialize_to_parquet
from tests.llm.corpus import (
    documents,
    labels,
    make_edge_case_rows,
    prose,
    generate_words,
)
from tests.llm.test_decontamination import reference_ngram_overlap
from tests.llm.test_quality_rules import plain_counts
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_secret_scan import reference_secret_spans
from tests.support import collect_sorted_rows

BENCHMARK_QUOTE = " ".join(generate_words("item", 30))


def corpus(spark, rows):
    rows_with_metadata = [
        (*row, None, None, row[1] and len(row[1]) or None) for row in rows
    ]
    return documents(
        spark, rows_with_metadata, ", lang string, source string, n_chars long"
    )


def generate_junk_text(seed: int) -> str:
    """Generate synthetic low-quality text that passes the fixed rules."""
    return " | ".join(generate_words(seed, 60))


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": corpus(
            spark,
            [(n, prose(n) if n % 2 else generate_junk_text(n)) for n in range(60)],
        ),
        "labels": labels(spark, [(n, n % 2) for n in range(60)], "quality"),
        "benchmark": create_local_df(
            spark, [(1, BENCHMARK_QUOTE), (2, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_affects_only_its_target_documents(spark, corpus_dir):
    # The password is a fake test value.
    texts = {n: prose(f"clean {n}") for n in range(10)}
    texts |= {
        10: generate_junk_text(100),
        11: None,
        12: texts[0],
        13: f"{texts[1]} more",
    }
    texts |= {14: f"{prose(14)} {BENCHMARK_QUOTE}"}
    texts |= {15: f"{prose(15)} password=k2j9x7q4z1"}
    docs, remaining_ids = corpus(spark, [*texts.items(), (2, texts[2])]), set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{10, 11}, {12, 13}, {14}, set()]
    ):
        result, remaining_ids = (
            materialize_to_parquet(stage(spark, docs, corpus_dir)),
            remaining_ids - dropped_ids,
        )
        assert result.dtypes == docs.dtypes
        assert {
            doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")
        } == remaining_ids
        docs = result
    texts[15] = f"{prose(15)} [SECRET]"
    assert collect_sorted_rows(docs) == collect_sorted_rows(
        corpus(spark, [(doc_id, texts[doc_id]) for doc_id in remaining_ids])
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name, stage):
    result = stage(spark, corpus(spark, make_edge_case_rows()), corpus_dir)
    id_counts = Counter(row.doc_id for row in result.collect())
    assert (
        id_counts[9004]
        and id_counts[None]
        and id_counts[9005] == (1 if name == "near_duplicates" else 2)
    )
    assert id_counts[9001] == (name != "quality_rules")
    assert stage(spark, corpus(spark, []), corpus_dir).isEmpty()


def test_pipeline_packs_exactly_the_high_quality_documents(spark, corpus_dir):
    chunks = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {chunk.doc_id for chunk in chunks} == set(range(1, 60, 2))
    assert all(zlib.crc32(chunk.ids) == chunk.ids_crc32 for chunk in chunks)


def test_reports_match_reference_implementations_on_sample_corpus(
    spark, sample_dir, ids_of
):
    def sha256(value: str | bytes) -> str:
        return hashlib.sha256(
            value.encode() if isinstance(value, str) else value
        ).hexdigest()

    def collect_first_columns(report, n_columns: int) -> list[tuple]:
        return [
            row[:n_columns] for row in collect_sorted_rows(report(spark, sample_dir))
        ]

    rows = collect_sorted_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    benchmark_items = collect_sorted_rows(
        read_corpus_table(spark, sample_dir, "benchmark")
    )
    stored_tokens = []
    secrets = []
    overlaps = []
    offset = 0
    for doc_id, text in rows:
        ids, spans = np.array(ids_of(text), TOKEN_ID_DTYPE), reference_secret_spans(
            text
        )
        stored_tokens.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
        kind_counts = Counter(kind for _, kind, _ in spans)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, kind, end in spans
        )
        secrets.append(
            (
                doc_id,
                kind_counts["assign"],
                kind_counts["access"],
                kind_counts["hex"],
                sha256(serialized_spans),
            )
        )
        n_words, n_hit, matches, verdict = reference_ngram_overlap(
            text, benchmark_items, 13
        )
        overlaps.append(
            (doc_id, n_words, n_hit, len(matches), sha256(",".join(matches)), verdict)
        )
    removals = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(removed_spans),
            sha256(kept_bytes),
        )
        for doc_id, n_bytes, removed_spans, kept_bytes in reference_remove_repeats(
            rows, RepeatRule(keep_first=False)
        )
    ]
    assert collect_first_columns(reports.stored_token_ids, 4) == stored_tokens
    assert collect_first_columns(reports.secret_spans, 5) == secrets
    assert collect_first_columns(reports.benchmark_overlap, 6) == overlaps
    assert collect_first_columns(reports.repeated_bytes, 5) == removals
    assert collect_first_columns(reports.quality_verdicts, 6) == [
        (n, *plain_counts(t)) for n, t in rows
    ]
