"""Toxicity scoring with a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a latent vector, and every pair of terms in a text contributes
the dot product of their vectors. A word can therefore be harmless in one context and abusive in
another, which a linear model cannot express. The sum over all pairs equals half the difference
between the squared sum of the vectors and the sum of their squares, so scoring is linear in text
length. It requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.arrays import row_sums, offsets_to_row_indices
from tallyhouse.llm.frames import make_text_udf
from tallyhouse.llm.terms import Adagrad, Lexicon, TermSets
from tallyhouse.llm.training import (
    SampleLimits,
    collect_labelled_sample,
    log_odds,
    sigmoid,
)


@dataclass(frozen=True)
class FactorizationConfig:
    """Training hyperparameters: maximum vocabulary size, latent factors and optimizer settings."""

    terms: int = 1 << 15
    factors: int = 8
    epochs: int = 4
    weight_rate: float = 0.5
    vector_rate: float = 0.05
    vector_l2: float = 0.05


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary text classifier with pairwise term interactions.

    The interaction sum is divided by the term count, since the number of pairs grows quadratically.
    """

    lexicon: Lexicon
    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        term_sets: TermSets,
        labels: np.ndarray,
        config: FactorizationConfig = FactorizationConfig(),
    ) -> FactorizationMachine:
        """Minimize the logistic loss on binary ``labels`` with stochastic gradient descent."""
        lexicon = Lexicon.of(term_sets, labels, config.terms)
        model = cls(
            lexicon,
            np.array([log_odds(labels.sum(), len(labels))]),
            np.zeros(len(lexicon)),
            np.random.default_rng(0)
            .normal(0, 0.02, (len(lexicon), config.factors))
            .astype("f4"),
        )
        bias_optimizer = Adagrad(model.bias, config.weight_rate)
        weight_optimizer = Adagrad(model.weights, config.weight_rate * lexicon.strength)
        vector_optimizer = Adagrad(model.vectors, config.vector_rate, config.vector_l2)
        for rows, batch in lexicon.number(term_sets).minibatches(config.epochs):
            margins, term_vectors, vector_sums = model._margins(batch)
            errors = sigmoid(margins) - labels[rows]
            doc_indices = offsets_to_row_indices(batch.bounds)
            scaled_errors = (errors / np.maximum(batch.sizes, 1)).astype("f4")
            bias_optimizer.step(np.zeros_like(rows), errors)
            weight_optimizer.step(batch.terms, errors[doc_indices])
            vector_optimizer.step(
                batch.terms,
                scaled_errors[doc_indices, None]
                * (vector_sums[doc_indices] - term_vectors),
            )
        return model

    def probability(self, term_sets: TermSets) -> np.ndarray:
        return sigmoid(self._margins(self.lexicon.number(term_sets))[0])

    def _margins(
        self, term_sets: TermSets
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's log odds, its terms' latent vectors, and the sum of those vectors."""
        term_vectors = self.vectors.take(term_sets.terms, axis=0)
        vector_sums = row_sums(term_vectors, term_sets.bounds)
        interactions = (
            np.vecdot(vector_sums, vector_sums)
            - row_sums(np.vecdot(term_vectors, term_vectors), term_sets.bounds)
        ) / 2
        return (
            self.bias
            + term_sets.sums(self.weights)
            + interactions / np.maximum(term_sets.sizes, 1),
            term_vectors,
            vector_sums,
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    sample_limits: SampleLimits = SampleLimits(),
    config: FactorizationConfig = FactorizationConfig(),
) -> FactorizationMachine:
    """Train on a sample capped by ``sample_limits``; ``label_col`` > 0 marks a toxic document.

    Features come from the text only. With no labelled documents, every score is 0.5.
    """
    features, label_values = collect_labelled_sample(
        docs, labels, label_col, _extract_packed_features, sample_limits
    )
    return FactorizationMachine.fit(TermSets.unpack(features), label_values > 0, config)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1], and ``predicted`` (1 if score >= 0.5).

    Rows are scored independently, so duplicate rows and null ids are preserved. A text that is
    null or has no in-vocabulary terms is scored from the bias alone.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(broadcast_model.value.probability(TermSets.of(texts))),
        "double",
    )
    scored = docs.select("doc_id", score_udf("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    return TermSets.of(texts).pack()
