"""Test the toxicity and grading models on held-out documents. The abusive terms are made up."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.grading import fit_ordinal_model, grade_documents, labels_to_grades
from tallyhouse.llm.terms import TermSets
from tallyhouse.llm.toxicity import (
    FactorizationConfig,
    FactorizationMachine,
    fit_toxicity,
    score_toxicity,
)
from tallyhouse.session import create_local_df
from tests.llm.corpus import documents, labels, make_edge_case_rows, prose
from tests.support import collect_sorted_rows


def test_factorization_machine_learns_interactions_that_linear_model_cannot():
    insults = ["grubble", "snarfish"]
    groups = ["quendors", "hillfolk"]
    texts = [
        f"{insults[n % 2]} {prose(n, 12)} {groups[n // 2 % 2]}" for n in range(2400)
    ]
    is_toxic = np.array([n % 2 == n // 2 % 2 for n in range(2400)])
    term_sets = TermSets.of(pa.array(texts))
    train_idx = np.arange(2000)
    test_idx = np.arange(2000, 2400)

    def compute_accuracy(config: FactorizationConfig) -> float:
        model = FactorizationMachine.fit(
            term_sets.take(train_idx), is_toxic[train_idx], config
        )
        return (
            (model.probability(term_sets.take(test_idx)) >= 0.5) == is_toxic[test_idx]
        ).mean()

    assert compute_accuracy(FactorizationConfig()) > 0.95
    assert compute_accuracy(FactorizationConfig(vector_rate=0)) < 0.6


def test_detects_unseen_insult_variants_at_end_of_text(spark):
    rows = [
        (n, prose(n, 30 + n % 200) + f" Grubble{n}" * (n % 7 == 0)) for n in range(1000)
    ]
    docs_df = documents(spark, rows + make_edge_case_rows())
    train_labels = [(n, int(n % 7 == 0)) for n in range(700)]
    train_labels += [(None, 1), (1, None), (9001, 0), (9005, 0)]
    scored = score_toxicity(
        docs_df, fit_toxicity(docs_df, labels(spark, train_labels, "toxic"))
    ).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        row[0] for row in rows + make_edge_case_rows()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    predictions = {row.doc_id: row.predicted for row in scored}
    assert sum(predictions[n] != (n % 7 == 0) for n in range(700, 1000)) <= 3
    assert not any(predictions[doc_id] for doc_id, _ in make_edge_case_rows())


def test_ordinal_model_predicts_grades_and_selects_by_tail_probability(spark):
    rng = random.Random(0)
    quality_terms = ["lucid", "cited", "thorough"]
    grades = [1, 2, 4, 5]
    rows = [
        (n, " ".join([prose(n, 40), *rng.sample(quality_terms, n % 4)]))
        for n in range(1200)
    ]
    docs_df = documents(spark, rows + make_edge_case_rows())
    train_labels = [(None, 5), (2, None), *[(n, grades[n % 4]) for n in range(1000)]]
    model = fit_ordinal_model(docs_df, labels(spark, train_labels, "grade"))
    assert model.grades.tolist() == grades and (np.diff(model.thresholds) > 0).all()
    graded = grade_documents(docs_df, model, at_least=4).collect()
    assert Counter(row.doc_id for row in graded) == Counter(
        row[0] for row in rows + make_edge_case_rows()
    )
    assert all(
        0.999 < r.expected_grade < 5.001 and 0 <= r.tail_probability <= 1
        for r in graded
    )
    holdout_rows = [row for row in graded if row.doc_id in range(1000, 1200)]
    assert all(row.kept == (row.doc_id % 4 >= 2) for row in holdout_rows)
    assert (
        np.mean(
            [abs(row.expected_grade - grades[row.doc_id % 4]) for row in holdout_rows]
        )
        < 0.15
    )


@pytest.mark.parametrize("known, grade", [([], 0), ([(9001, 3)], 3)])
def test_predicts_constant_grade_with_fewer_than_two_classes(spark, known, grade):
    docs_df = documents(spark, make_edge_case_rows())
    model = fit_ordinal_model(docs_df, labels(spark, known, "grade"))
    graded = collect_sorted_rows(
        grade_documents(docs_df, model, at_least=1), "expected_grade", "kept"
    )
    assert set(graded) == {(grade, grade >= 1)}
    assert grade_documents(documents(spark, []), model, at_least=1).isEmpty()


def test_toxicity_score_is_neutral_without_labels(spark):
    model = fit_toxicity(documents(spark, []), labels(spark, [], "toxic"))
    assert set(
        collect_sorted_rows(
            score_toxicity(documents(spark, make_edge_case_rows()), model), "score"
        )
    ) == {(0.5,)}
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_combines_quality_and_toxicity_labels_into_grade(spark):
    label_rows = [(1, 0, None), (2, 1, 1), (3, 1, 0), (4, 1, None), (5, None, 0)]
    grades_df = labels_to_grades(
        create_local_df(spark, label_rows, "doc_id long, quality int, toxic int")
    )
    assert collect_sorted_rows(grades_df) == [
        (1, 0),
        (2, 1),
        (3, 2),
        (4, None),
        (5, None),
    ]
