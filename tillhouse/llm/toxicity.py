"""Linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Each feature indicates whether an n-gram occurs in any lowercased word of the text, including word boundaries. Its
value is the log ratio of its frequencies in toxic and non-toxic documents, so individually predictive n-grams are
regularised less. Features are upweighted in short texts, and the scale has a floor so long texts don't dilute them.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.scratch import materialize
from tillhouse.llm.shingles import build_shingle_sets
from tillhouse.llm.texts import (
    MEBIBYTE,
    Words,
    as_bytes,
    bounded_batches,
    extend_hashes,
    lower_code_points,
    map_texts,
    lengths_to_offsets,
    sorted_distinct,
    split_words,
    to_utf8,
)
from tillhouse.llm.training import Adam, sample_labelled_documents, sigmoid

NGRAM_LENGTHS = range(3, 13)
# Vocabulary batch size for n-gram hashing, chosen to fit in the CPU cache.
VOCABULARY_BYTES = 64 * 1024
# Features are scaled by the inverse square root of the word count, clipped to this range.
SHORT_TEXT, LONG_TEXT = 40, 1000
# Assumed fraction of non-toxic texts mislabelled as toxic. Modelling this noise prevents overfitting to them.
LABEL_NOISE_RATE = 0.02
PUNCTUATION = string.punctuation.encode()


class ToxicityModel(NamedTuple):
    """Hashed n-gram features (``grams``), their log-count ``ratios``, and the fitted ``weights`` and ``bias``."""

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, scoring each text independently and in full. Null is treated as empty.

        The result is a column expression, so other columns, duplicate rows and empty tables are unaffected.
        """

        def score_batches(batches: Iterator[list[bytes]]) -> Iterator[pa.Array]:
            for features in _extract_features(batches, self.grams):
                yield pa.array(
                    sigmoid(
                        self.bias
                        + _SparseFeatureMatrix.of(features).times(
                            self.ratios * self.weights
                        )
                    )
                )

        return map_texts(text, score_batches, "double")


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_rows: int = 20_000,
    min_significance: float = 2.5,
    penalty: float = 30.0,
) -> ToxicityModel:
    """Fit a toxicity model on the full text of at most ``max_rows`` labelled documents.

    Near-duplicates are counted once so that their neutral words aren't learned as toxic. The features are all
    n-grams overrepresented in toxic texts by at least ``min_significance`` standard errors, with no cap on their
    number. Negatively associated n-grams are excluded, since enough of them would mask any toxic content.
    ``penalty`` is the L2 regularisation strength relative to the summed log loss, in which the minority class is
    upweighted by the square root of the class imbalance.

    Labels that are null or match no document are ignored. If a class has no examples or no n-gram is significant,
    the model predicts the smoothed base rate of label 1, which is 0.5 when there are no labels.
    """
    minhash = map_texts(
        "text", lambda batches: map(_compute_minhash, batches), "long"
    ).alias("least_shingle")
    hashed_docs = sample_labelled_documents(
        documents, labels, label_column, max_rows
    ).select("*", minhash)
    deduped = hashed_docs.groupBy("label", "least_shingle").agg(
        F.min(F.struct("doc_id", "text")).alias("first")
    )
    sample = materialize(deduped.select("label", "first.*"))
    class_counts = dict(sample.groupBy("label").count().collect())
    n_clean = class_counts.get(0, 0)
    n_toxic = class_counts.get(1, 0)
    prior = float(np.log((n_toxic + 1) / (n_clean + 1)))
    baseline_model = ToxicityModel(
        np.zeros(0, np.int64), np.zeros(0), np.zeros(0), prior
    )
    if not (n_clean and n_toxic):
        return baseline_model

    selected_ngrams = (
        _select_significant_ngrams(sample, n_clean, n_toxic, min_significance)
        .toArrow()
        .sort_by("gram")
    )
    if not len(selected_ngrams):
        return baseline_model
    ngrams = selected_ngrams["gram"].to_numpy()
    ratios = selected_ngrams["ratio"].to_numpy()
    features = map_texts(
        "text",
        lambda batches: _extract_features(batches, ngrams),
        "present array<int>, scale double",
    )
    train_table = (
        sample.select("doc_id", "label", features.alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    matrix = _SparseFeatureMatrix.of(train_table["features"].combine_chunks())
    weights, bias = _fit_logistic_regression(
        matrix, ratios, train_table["label"].to_numpy(), prior, penalty
    )
    return ToxicityModel(ngrams, ratios, weights, bias)


def _hash_char_ngrams(words: pa.Array) -> pa.LargeListArray:
    """Return each word's 64-bit n-gram hashes, after stripping outer punctuation and adding a space on each side."""
    chunks = [pa.array([], pa.large_list(pa.int64()))]
    for batch in bounded_batches(as_bytes(words), VOCABULARY_BYTES):
        code_points, word_ids = lower_code_points(
            [word.strip(PUNCTUATION) for word in batch], " ", " "
        )
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        ngrams = []
        group_ids = []
        for length in range(1, NGRAM_LENGTHS.stop):
            hashes = extend_hashes(hashes[:-1], code_points[length - 1 :])
            if length in NGRAM_LENGTHS:
                valid_starts = np.flatnonzero(
                    word_ids[: len(hashes)] == word_ids[length - 1 :]
                )
                ngrams.append(hashes[valid_starts].view(np.int64))
                group_ids.append(word_ids[valid_starts])
        group_ids = np.concatenate(group_ids)
        chunks.append(
            _group_into_lists(
                group_ids,
                np.concatenate(ngrams)[np.argsort(group_ids, kind="stable")],
                len(batch),
            )
        )
    return pa.concat_arrays(chunks)


def _group_into_lists(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> pa.LargeListArray:
    """Split ``values``, which must be sorted by group id, into ``n_groups`` lists."""
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(np.bincount(group_ids, minlength=n_groups)), values
    )


def _distinct_values_per_text(
    words: Words, values_by_word: pa.LargeListArray
) -> Iterator[np.ndarray]:
    """For each text, yield the distinct values across all of its words."""
    for word_ids in np.split(words.entries, lengths_to_offsets(words.per_text)[1:-1]):
        yield sorted_distinct(
            values_by_word.take(sorted_distinct(word_ids)).flatten().to_numpy()
        )


def _select_significant_ngrams(
    sample: DataFrame, n_clean: int, n_toxic: int, min_significance: float
) -> DataFrame:
    """Return each ``gram`` that is significantly overrepresented in toxic texts, with its log-count ``ratio``."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for chunk in bounded_batches(rows, 2 * MEBIBYTE, lambda row: len(row["text"])):
            for label in (0, 1):
                words = split_words(
                    [row["text"] for row in chunk if row["label"] == label]
                )
                doc_ngrams = np.concatenate(
                    list(
                        _distinct_values_per_text(
                            words, _hash_char_ngrams(words.vocabulary)
                        )
                    )
                )
                ngrams, doc_freqs = np.unique(doc_ngrams, return_counts=True)
                yield pa.record_batch(
                    [ngrams, doc_freqs * (1 - label), doc_freqs * label],
                    ["gram", "clean", "toxic"],
                )

    texts = sample.select("label", to_utf8("text").alias("text"))
    partial_counts = texts.mapInArrow(count_ngrams, "gram long, clean long, toxic long")
    counts = partial_counts.groupBy("gram").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    pooled_rate = (F.col("clean") + F.col("toxic")) / (n_clean + n_toxic + 1)
    # Smooth each class with one average document so that rare n-grams aren't biased towards the minority class.
    ratio = F.log((F.col("toxic") + pooled_rate) / (n_toxic + 1)) - F.log(
        (F.col("clean") + pooled_rate) / (n_clean + 1)
    )
    excess = F.col("toxic") - pooled_rate * n_toxic - 1
    z_score = excess / F.sqrt(
        pooled_rate * (1 - pooled_rate) * n_clean * n_toxic / (n_clean + n_toxic)
    )
    return counts.filter(z_score >= min_significance).select(
        "gram", ratio.alias("ratio")
    )


def _compute_minhash(texts: list[bytes]) -> pa.Array:
    """Return one MinHash per text. Two texts collide with probability equal to their Jaccard similarity."""
    return pa.array(
        [
            shingles.view(np.int64).min(initial=0)
            for shingles in build_shingle_sets(texts, 5)
        ]
    )


def _extract_features(
    batches: Iterator[list[bytes]], ngrams: np.ndarray
) -> Iterator[pa.StructArray]:
    """Yield each text's matching indices into ``ngrams`` (``present``) and length normalisation factor (``scale``)."""
    for texts in batches:
        words = split_words(texts)
        word_ngrams = _hash_char_ngrams(words.vocabulary)
        feature_ids = pc.index_in(word_ngrams.flatten(), pa.array(ngrams))
        word_ids = (
            word_ngrams.value_parent_indices().filter(feature_ids.is_valid()).to_numpy()
        )
        features_by_word = _group_into_lists(
            word_ids, feature_ids.drop_null(), len(word_ngrams)
        )
        present = pa.array(
            _distinct_values_per_text(words, features_by_word), pa.list_(pa.int32())
        )
        scale = np.sqrt(LONG_TEXT / words.per_text.clip(SHORT_TEXT, LONG_TEXT))
        yield pa.record_batch({"present": present, "scale": scale}).to_struct_array()


class _SparseFeatureMatrix(NamedTuple):
    """A sparse text-by-n-gram matrix in coordinate (COO) format. Each nonzero entry equals its row's scale."""

    rows: np.ndarray
    columns: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, features: pa.StructArray) -> _SparseFeatureMatrix:
        present, scales = features.flatten()
        return cls(
            present.value_parent_indices().to_numpy(),
            present.flatten().to_numpy(),
            scales.to_numpy(),
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return self.scales * np.bincount(
            self.rows, vector[self.columns], len(self.scales)
        )


def _fit_logistic_regression(
    matrix: _SparseFeatureMatrix,
    ratios: np.ndarray,
    labels: np.ndarray,
    prior: float,
    penalty: float,
    steps: int = 300,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias. Weights are kept non-negative so that extra n-grams never count against toxicity.

    Each toxic example is also trained at the long-text scale, since padding it with benign text leaves it toxic.
    """
    weights = np.zeros(len(ratios))
    bias = np.array([prior])
    sample_weights = np.where(labels, np.exp(-prior / 2), 1)
    optimizer = Adam([weights, bias], 0.1, steps)
    for _ in range(steps):
        scores = matrix.times(ratios * weights)
        probs = sigmoid(bias + scores)
        soft_labels = labels * probs / (probs + LABEL_NOISE_RATE * (1 - probs))
        errors = sample_weights * (probs - soft_labels)
        padded_errors = soft_labels * (sigmoid(bias + scores / matrix.scales) - 1)
        ngram_grads = np.bincount(
            matrix.columns,
            (errors * matrix.scales + padded_errors)[matrix.rows],
            len(ratios),
        )
        optimizer.step([ratios * ngram_grads + penalty * weights, errors.sum()])
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])
