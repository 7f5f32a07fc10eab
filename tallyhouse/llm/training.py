"""Size-limited training samples for the classifiers. Scoring always covers every document."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tallyhouse.llm.frames import select_id_and_text, make_text_udf
from tallyhouse.session import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of labelled rows and feature bytes collected to the driver for training."""

    rows: int = 20_000
    feature_bytes: int = 64 << 20


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    extract_features: Callable[[pa.Array], pa.Array],
    limits: SampleLimits,
) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Collect labels and binary features, applying ``extract_features`` to each full text.

    Rows are sampled in order of their id hash, so the sample is deterministic. Rows with a null id
    or label are dropped. Ids are deduplicated, keeping the lowest label.
    """
    sort_cols = [xxhash64("doc_id"), col("doc_id")]
    sampled_labels = (
        labels.select(
            col("doc_id").cast("long"), col(label_col).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .orderBy(*sort_cols)
        .limit(limits.rows)
    )
    features_udf = make_text_udf(docs.sparkSession, extract_features, "binary")
    sample_df = materialize(
        select_id_and_text(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", features_udf("text").alias("features"))
        .groupBy(sort_cols[0].alias("turn"), "label")
        .agg(F.min("features").alias("features"))
    )
    sizes = (
        sample_df.selectExpr("turn", "octet_length(features) AS size")
        .toArrow()
        .sort_by("turn")
    )
    cutoff = np.searchsorted(
        np.cumsum(sizes["size"].to_numpy()), limits.feature_bytes, "right"
    )
    if cutoff < len(sizes):
        sample_df = sample_df.filter(col("turn") < sizes["turn"][cutoff].as_py())
    table = sample_df.toArrow().sort_by("turn")
    return table["features"], table["label"].to_numpy()


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def log_odds(successes: np.ndarray | float, trials: np.ndarray | float) -> np.ndarray:
    """Compute log odds, smoothed to stay finite for success rates of 0 or 1 and for zero trials."""
    return np.log((successes + 0.5) / (trials - successes + 0.5))
