"""Grade documents using ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed terms scores each text, and ordered thresholds divide the score
range into grades: the probability of reaching a grade is ``sigmoid(score - threshold)``. All grades
therefore share the same weights, and their probabilities are always consistent. Inference takes
one pass over the texts, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.llm.arrays import offsets_to_row_indices
from tallyhouse.llm.frames import make_text_udf
from tallyhouse.llm.terms import Adagrad, Lexicon, TermSets
from tallyhouse.llm.training import (
    SampleLimits,
    collect_labelled_sample,
    log_odds,
    sigmoid,
)


@dataclass(frozen=True)
class RegressionParams:
    """Training hyperparameters: the maximum vocabulary size and the optimizer settings."""

    terms: int = 1 << 15
    epochs: int = 6
    rate: float = 0.5
    l2: float = 0.001


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal model in which ``thresholds[k]`` separates ``grades[k]`` and ``grades[k + 1]``."""

    lexicon: Lexicon
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        term_sets: TermSets,
        ratings: np.ndarray,
        params: RegressionParams = RegressionParams(),
    ) -> OrdinalModel:
        """Maximize the likelihood of ``ratings`` using minibatch Adagrad.

        The thresholds are parameterized as the first threshold and the logarithms of the gaps,
        which keeps them ordered.
        """
        lexicon = Lexicon.of(term_sets, ratings, params.terms)
        grades, levels, counts = np.unique(
            ratings, return_inverse=True, return_counts=True
        )
        weights = Adagrad(
            np.zeros(len(lexicon)), params.rate * lexicon.strength, params.l2
        )
        if len(grades) < 2:
            return cls(lexicon, weights.table, np.append(grades, 0)[:1], np.empty(0))
        prior_logits = log_odds(np.cumsum(counts)[:-1], len(ratings))
        spacing = Adagrad(
            np.append(prior_logits[0], np.log(np.diff(prior_logits))), params.rate
        )
        for rows, batch in lexicon.number(term_sets).minibatches(params.epochs):
            edges = np.concatenate(
                [[-np.inf], _spacing_to_thresholds(spacing.table), [np.inf]]
            )
            score = batch.sums(weights.table)
            level = levels[rows]
            lower, upper = edges[level], edges[level + 1]
            gap_term = 1 / np.expm1(upper - lower)
            lower_grad = sigmoid(lower - score) + gap_term
            upper_grad = -sigmoid(score - upper) - gap_term
            weights.step(
                batch.terms,
                -(lower_grad + upper_grad)[offsets_to_row_indices(batch.bounds)],
            )
            edge_grad = np.bincount(level, lower_grad, len(edges))
            edge_grad += np.bincount(level + 1, upper_grad, len(edges))
            cum_grad = np.cumsum(edge_grad[-2:0:-1])[::-1]
            spacing.step(
                np.arange(len(cum_grad)),
                cum_grad * np.append(1, np.exp(spacing.table[1:])),
            )
        return cls(
            lexicon, weights.table, grades, _spacing_to_thresholds(spacing.table)
        )

    def chances(self, term_sets: TermSets) -> np.ndarray:
        """Return the predicted probabilities, with one row per text and one column per grade."""
        score = self.lexicon.number(term_sets).sums(self.weights)
        return np.diff(sigmoid(self.thresholds - score[:, None]), prepend=0, append=1)


def fit_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    rating_col: str = "grade",
    *,
    limits: SampleLimits = SampleLimits(),
    params: RegressionParams = RegressionParams(),
) -> OrdinalModel:
    """Fit a model on a sample of the rated documents, capped by ``limits``.

    ``rating_col`` holds integer grades, where higher is better. If the sample has only one grade,
    the model always predicts it. If there are no rated documents, it always predicts 0.
    """
    features, labels = collect_labelled_sample(
        docs, ratings, rating_col, _extract_packed_terms, limits
    )
    return OrdinalModel.fit(TermSets.unpack(features), labels, params)


def grade_documents(
    docs: DataFrame, model: OrdinalModel, at_least: int, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for each row.

    ``tail_probability`` is the probability of grade ``at_least`` or higher, and ``kept`` is true
    when it reaches ``min_probability``. Rows are graded independently, so duplicates and null ids
    are preserved. Null text is treated as empty.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        grades = model_bc.value.grades
        probs = model_bc.value.chances(_extract_terms(texts))
        columns = [probs @ grades, np.minimum(probs @ (grades >= at_least), 1)]
        return pa.StructArray.from_arrays(
            columns, ["expected_grade", "tail_probability"]
        )

    return_type = "struct<expected_grade: double, tail_probability: double>"
    prediction = make_text_udf(docs.sparkSession, predict, return_type)("text").alias(
        "graded"
    )
    return (
        docs.select("doc_id", prediction)
        .select("doc_id", "graded.*")
        .withColumn("kept", col("tail_probability") >= min_probability)
    )


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map binary labels to a ``grade``: 0 for low quality, otherwise 1 if toxic and 2 if not."""
    grade = when(col("quality") == 0, 0).when(col("quality") == 1, 2 - col("toxic"))
    return labels.select("doc_id", grade.alias("grade"))


def _spacing_to_thresholds(spacing: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(spacing[0], np.exp(spacing[1:])))


def _extract_terms(texts: pa.Array) -> TermSets:
    return TermSets.of(texts, with_style=True)


def _extract_packed_terms(texts: pa.Array) -> pa.Array:
    return _extract_terms(texts).pack()
