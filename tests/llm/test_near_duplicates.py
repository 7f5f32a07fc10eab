"""Test MinHash signatures against exact similarity, and clusters against all-pairs comparison."""

import math
import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import pyarrow as pa
import pytest

from tallyhouse.llm import near_duplicates
from tallyhouse.llm.components import find_connected_components
from tallyhouse.llm.near_duplicates import (
    SimilarityParams,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tallyhouse.llm.probminhash import Shingles
from tallyhouse.session import create_local_df
from tests.llm.corpus import documents, make_edge_case_rows, prose, generate_words
from tests.support import collect_sorted_rows


def reference_shingle_weights(text: str) -> dict:
    words = text.encode().lower().split()
    counts = Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_similarity(x: dict, y: dict) -> float:
    weight_pairs = Counter((x.get(j, 0), y.get(j, 0)) for j in x.keys() | y.keys())
    return sum(
        count / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weight_pairs.items())
        for (xi, yi), count in weight_pairs.items()
        if xi and yi
    )


def reference_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def replace_random_words(words: list[str], seed: int, num_edits: int) -> list[str]:
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return [f"new{seed}" if n in positions else word for n, word in enumerate(words)]


def test_signature_match_rate_approximates_weighted_similarity():
    line, suffix = prose(1, 20) + " ", prose(2, 40)
    texts = [line * 30 + suffix, line + suffix, line * 3, "a b", "", line * 30 + suffix]
    shingles = Shingles.of(pa.array(texts), 5)
    signatures = shingles.signatures(2048)
    for i, j in combinations(range(len(texts)), 2):
        expected = reference_similarity(
            reference_shingle_weights(texts[i]), reference_shingle_weights(texts[j])
        )
        assert shingles.similarity(i, j) == pytest.approx(expected)
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(
            expected, abs=0.035
        )
    assert (
        Shingles.of(pa.array(texts[1:2]), 5).signatures(2048) == signatures[1]
    ).all()


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(200, n) for n in range(100, 130)],
        (301, 300),
        (301, 300),
    ]
    edges_df = create_local_df(
        spark, [sorted(edge)[::-1] for edge in edges], "node long, root long"
    )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_rows(find_connected_components(edges_df)) == sorted(
        p for p in roots.items() if p[0] != p[1]
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityParams(), SimilarityParams(cell_bytes=12_000)]
)
def test_clusters_match_all_pairs_reference(spark, similarity):
    texts = [
        replace_random_words(generate_words("hot", 100), n, n % 6) for n in range(90)
    ]
    texts += [
        generate_words("notice", 70) + generate_words(n, n % 25 + 5) for n in range(50)
    ]
    texts += [
        generate_words("notice", 70)
        + replace_random_words(generate_words(n, n % 25 + 5), n, 1)
        for n in range(0, 50, 3)
    ]
    texts += [
        generate_words("line", 10) * n + generate_words("tail", 30)
        for n in (1, 2, 3, 9, 10, 90)
    ]
    texts += [generate_words("drift", 100)]
    for step in range(25):
        texts.append(replace_random_words(texts[-1], step, 2))
    random.Random(0).shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))

    weights = [reference_shingle_weights(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if reference_similarity(weights[a], weights[b]) >= 0.8 - 1e-9
    ]
    expected = sorted(reference_connected_components(range(len(rows)), edges).items())
    assert (
        collect_sorted_rows(cluster_near_duplicates(documents(spark, rows), similarity))
        == expected
    )


def test_texts_sharing_only_boilerplate_are_not_compared_again(spark):
    rows = [
        (n, " ".join(generate_words("notice", 75) + generate_words(n, 25)))
        for n in range(300)
    ]
    rows += [(1000 + n, text.rsplit(" ", 19)[0]) for n, text in rows[::30]]
    original_fn = near_duplicates._remaining_meetings
    with patch.object(near_duplicates, "_remaining_meetings", wraps=original_fn) as spy:
        clusters_df = cluster_near_duplicates(
            documents(spark, rows), SimilarityParams(cell_bytes=12_000)
        )
    # Each truncated text is a near-duplicate of its original and of the other truncated texts.
    clustered_ids = {n for n, _ in rows if n % 30 == 0 or n >= 1000}
    assert collect_sorted_rows(clusters_df) == [
        (n, 0 if n in clustered_ids else n) for n, _ in rows
    ]
    (members_df,) = spy.call_args.args
    assert members_df.count() < len(rows) / 3


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(104)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    assert collect_sorted_rows(cluster_near_duplicates(documents(spark, rows))) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_edge_case_rows_are_clustered_and_deduplicated(spark, without_broadcast):
    rows = [
        (9007, prose("two texts")),
        (9008, prose("long", 59_000)),
        (9009, prose("no id")),
    ]
    rows += make_edge_case_rows()
    docs_df = documents(spark, rows)
    duplicate_to_root = {9002: 9001, 9003: 9001, 9007: 9006, 9008: 9004}
    expected_clusters = Counter(
        (doc_id, duplicate_to_root.get(doc_id, doc_id)) for doc_id, _ in rows
    )
    assert (
        Counter(collect_sorted_rows(cluster_near_duplicates(docs_df)))
        == expected_clusters
    )
    duplicate_id_row = (9006, max(prose("one id"), prose("two texts")))
    expected_rows = {row for row in rows if row[0] not in duplicate_to_root} - {
        duplicate_id_row
    }
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == collect_sorted_rows(
        documents(spark, expected_rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
