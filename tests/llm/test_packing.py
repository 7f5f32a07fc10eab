"""Test the LP solver against known optima, and packed chunks against their source documents."""

from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest

from tallyhouse.llm import cutting_stock
from tallyhouse.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_documents,
    plan_packing,
)
from tallyhouse.llm.tokens import TOKEN_ID_DTYPE
from tests.llm.corpus import documents, make_edge_case_rows, prose


def test_cutting_stock_solves_textbook_instance_optimally():
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    assert cutting_stock.solve_lp_relaxation(sizes, demand, 100)[
        1
    ].sum() == pytest.approx(452.25, abs=0.01)
    solution = cutting_stock.solve(sizes, demand, 100)
    assert sum(count for _, count in solution) == 453
    assert (sum(pattern * count for pattern, count in solution) == demand).all()


@pytest.mark.parametrize("seed", range(20))
def test_knapsack_finds_highest_value_pattern(seed):
    rng = np.random.default_rng(seed)
    sizes = np.sort(rng.choice(np.arange(3, 30), 4, replace=False))
    prices = sizes / 40 * rng.uniform(0.5, 1.5, 4)
    all_patterns = np.array(list(product(*[range(40 // size + 1) for size in sizes])))
    candidates = cutting_stock.price_patterns(sizes, prices, 40)
    assert (candidates @ sizes <= 40).all()
    assert (candidates @ prices).max() == pytest.approx(
        (all_patterns[all_patterns @ sizes <= 40] @ prices).max()
    )


def test_plan_for_trillion_documents_is_compact_without_extra_splits():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 100_000).astype(int) % 2048 + 1
    histogram = np.bincount(lengths, minlength=2049) * 10**7
    plan = plan_packing(histogram, PackingConfig())
    assert plan.cut == 2048 and len(plan.slots) < 20_000
    assert plan.sequences * 2048 * (
        1 - PackingConfig().max_padding
    ) < histogram @ np.arange(2049)
    assert (
        sum(slot.last_rank - slot.first_rank + 1 for slot in plan.slots)
        == histogram.sum()
    )


def test_poorly_fitting_lengths_are_split_into_smaller_chunks():
    plan = plan_packing(np.bincount([1100] * 5000, minlength=2049), PackingConfig())
    assert plan.cut < 2048 and plan.sequences * 2048 < 1.011 * 1100 * 5000


@pytest.mark.parametrize(
    "packing", [PackingConfig(), PackingConfig(96, size_classes=8, max_padding=0.2)]
)
def test_packs_each_token_exactly_once_without_gaps(spark, vocabulary, ids_of, packing):
    skewed_rows = [(n, prose("hot", 30)) for n in range(200, 300)]
    rows = [
        *make_edge_case_rows(),
        *skewed_rows,
        *[(n, prose(n, n * 13 % 400)) for n in range(200)],
    ]
    chunks_df = pack_documents(documents(spark, rows), vocabulary, packing)

    token_counts = Counter()
    sequences = defaultdict(list)
    for chunk in sorted(chunks_df.collect(), key=lambda chunk: chunk.offset):
        ids = np.frombuffer(chunk.ids, TOKEN_ID_DTYPE).tolist()
        assert len(ids) == chunk.length > 0
        for position, token in enumerate(ids, chunk.start):
            token_counts[chunk.doc_id, chunk.doc_tokens, position, token] += 1
        sequences[chunk.sequence_id].append(chunk)
    encoded = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert token_counts == Counter(
        (d, len(ids), *pair) for d, ids in encoded for pair in enumerate(ids)
    )
    assert sorted(sequences) == list(range(len(sequences)))
    assert (len(sequences) - 1) * packing.capacity * (
        1 - packing.max_padding
    ) <= token_counts.total()

    for sequence in assemble_sequences(chunks_df, 7, packing.capacity).collect():
        sequence_chunks = sequences.pop(sequence.sequence_id)
        assert [*sequence.offsets, sequence.n_tokens] == [
            0,
            *accumulate(chunk.length for chunk in sequence_chunks),
        ]
        padding = (
            0
            if sequence.n_tokens.bit_count() == 1
            else packing.capacity - sequence.n_tokens
        )
        assert sequence.n_tokens <= packing.capacity
        assert (
            sequence.ids
            == b"".join(chunk.ids for chunk in sequence_chunks) + b"\7\0\0\0" * padding
        )
    assert not sequences


def test_empty_input_returns_no_chunks(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).isEmpty()
