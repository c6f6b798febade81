"""Shared classifier training utilities: the holdout split, size-limited sampling and the optimizer."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FOLDS = 5


def held_out(key: Column) -> Column:
    """Return whether a row is in the holdout fold, the 20% of keys excluded from training."""
    return F.crc32(key.cast("string")) % NUM_FOLDS == 0


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` documents labelled 0 or 1.

    Documents are sampled by a hash of their id, so the result is independent of partitioning. Only ids are
    shuffled, and only the sampled ids are broadcast. If a document has several labels, the maximum is used.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_column).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    matched_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents, "doc_id", "left_semi")
    )
    return fetch_sample_texts(
        documents, matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id"), max_rows
    )


def fetch_sample_texts(
    documents: DataFrame, ranked_labels: DataFrame, max_rows: int
) -> DataFrame:
    """Join the first ``max_rows`` (``doc_id``, ``label``) pairs in ``ranked_labels`` to one ``text`` each."""
    joined = documents.select("doc_id", "text").join(
        F.broadcast(ranked_labels.limit(max_rows)), "doc_id"
    )
    return joined.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with a learning rate that decays linearly to zero over ``steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimizer step, updating the parameters in place."""
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - 0.999**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
