"""Document quality classifier: a small byte-level convolutional network implemented in NumPy.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a 1D convolution, max pooling
and a hidden layer to produce a chunk logit, and the document logit is the mean over all chunks. The model is
trained on a bounded sample, and scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.scratch import keeping_only_the_result, materialize
from tillhouse.llm.texts import map_batches, map_texts, lengths_to_offsets, to_utf8
from tillhouse.llm.training import Adam, sample_labelled_documents, sigmoid
from tillhouse.session import create_small_dataframe

CHUNK_BYTES = 256
OVERLAP_BYTES = 16
# Pads texts shorter than one chunk. This byte never occurs in valid UTF-8.
PADDING = b"\xff"
FILTER_WIDTH = 4
EMBEDDING_SIZE = 8
FILTERS = 64
HIDDEN_UNITS = 32
CHUNKS_PER_BATCH = 16
DOCUMENTS_PER_STEP = 48
CHUNKS_PER_EXAMPLE = 2


class QualityNetwork(NamedTuple):
    """Learned weights of the quality classifier."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, based only on the untruncated text. Null is scored as an empty string.

        This is a column expression, so it preserves other columns, duplicate rows and empty DataFrames.
        """
        return map_texts(
            text,
            lambda batches: (pa.array(self.probabilities(texts)) for texts in batches),
            "double",
        )

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the predicted probability for each text in a batch."""
        chunks, chunk_counts = _stack_chunks(
            [_split_into_chunks(text) for text in texts]
        )
        pooled = np.concatenate(
            [self._responses(batch).max(axis=0) for batch in _batch_chunks(chunks)]
        )
        return sigmoid(self._logits(pooled.astype(np.float64), chunk_counts)[1])

    def gradients(
        self, examples: Sequence[np.ndarray], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the mean log loss gradient for each weight array. Each example holds chunks of one document."""
        chunks, chunk_counts = _stack_chunks(examples)
        chunk_indices = np.arange(len(chunks))[:, None]
        max_positions = np.concatenate(
            [self._responses(batch).argmax(axis=0) for batch in _batch_chunks(chunks)]
        )
        # With max pooling, only the window with a filter's highest activation contributes to the gradient.
        window_bytes = sliding_window_view(chunks, FILTER_WIDTH, axis=1)[
            chunk_indices, max_positions
        ].ravel()
        windows = self.embedding.take(window_bytes, axis=0).reshape(
            len(chunks), FILTERS, -1
        )
        pooled = np.einsum("cfw,wf->cf", windows, self.filters)
        activations, logits = self._logits(pooled, chunk_counts)

        d_logits = (sigmoid(logits) - labels) / len(labels)
        d_chunk_logits = np.repeat(d_logits / chunk_counts, chunk_counts).astype(
            pooled.dtype
        )
        d_hidden = np.outer(d_chunk_logits, self.output) * (activations > 0)
        d_pooled = d_hidden @ self.hidden.T
        d_filters = np.einsum("cfw,cf->wf", windows, d_pooled)
        d_windows = (d_pooled[:, :, None] * self.filters.T).reshape(-1, EMBEDDING_SIZE)
        d_embedding = np.stack(
            [np.bincount(window_bytes, column, 256) for column in d_windows.T], axis=1
        )
        return [
            d_embedding,
            d_filters,
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            activations.T @ d_chunk_logits,
            d_logits.sum(),
        ]

    @classmethod
    def trained(
        cls, examples: list[np.ndarray], labels: np.ndarray, steps: int
    ) -> QualityNetwork:
        """Train a new network on chunked examples, consuming the next mini-batch at each step."""
        rng = np.random.default_rng(0)

        def init_weights(rows: int, columns: int, std: float) -> np.ndarray:
            return rng.normal(0, std, (rows, columns)).astype(np.float32)

        fan_in = FILTER_WIDTH * EMBEDDING_SIZE
        specs = (
            (256, EMBEDDING_SIZE, 0.3),
            (fan_in, FILTERS, fan_in**-0.5),
            (FILTERS, HIDDEN_UNITS, FILTERS**-0.5),
        )
        layers = [init_weights(*spec) for spec in specs]
        network = cls(
            *layers,
            *(np.zeros(size, np.float32) for size in (HIDDEN_UNITS, HIDDEN_UNITS, 1)),
        )
        optimizer = Adam(network, 0.02, steps)
        for step in range(steps if examples else 0):
            batch_slice = slice(
                step * DOCUMENTS_PER_STEP, (step + 1) * DOCUMENTS_PER_STEP
            )
            optimizer.step(
                network.gradients(examples[batch_slice], labels[batch_slice])
            )
        return network

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Apply the convolution and return feature maps indexed by position, chunk and filter.

        There are only 256 byte values, so their contributions at each window offset are precomputed in a lookup table.
        """
        lookup_table = self.embedding @ self.filters.reshape(
            FILTER_WIDTH, EMBEDDING_SIZE, FILTERS
        )
        bytes_by_position = chunks.T.astype(np.intp, order="C")
        num_windows = CHUNK_BYTES - FILTER_WIDTH + 1
        feature_maps = lookup_table[0].take(bytes_by_position[:num_windows], axis=0)
        for offset in range(1, FILTER_WIDTH):
            feature_maps += lookup_table[offset].take(
                bytes_by_position[offset : offset + num_windows], axis=0
            )
        return feature_maps

    def _logits(
        self, pooled: np.ndarray, chunk_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations for each chunk and the logit for each document."""
        activations = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return (
            activations,
            np.add.reduceat(
                activations @ self.output, lengths_to_offsets(chunk_counts)[:-1]
            )
            / chunk_counts
            + self.output_bias,
        )


def fit_quality_network(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_rows: int = 20_000,
    steps: int = 600,
) -> QualityNetwork:
    """Train on at most ``max_rows`` labelled documents, sampling new chunks from their full texts at each step.

    Null labels and labels with no matching document are ignored. If there are no labels, every text scores 0.5.
    """
    sample = sample_labelled_documents(documents, labels, label_column, max_rows)
    train_table = (
        _sample_training_examples(sample, steps * DOCUMENTS_PER_STEP)
        .toArrow()
        .sort_by("visit")
    )
    examples = [
        np.frombuffer(data, np.uint8).reshape(-1, CHUNK_BYTES)
        for data in train_table["chunks"].to_pylist()
    ]
    return QualityNetwork.trained(
        examples, train_table["label"].to_numpy().astype(np.float32), steps
    )


@keeping_only_the_result
def _sample_training_examples(sample: DataFrame, count: int) -> DataFrame:
    """Sample documents with replacement, returning each example's index (``visit``), ``label`` and random ``chunks``.

    Chunks are sampled on the executors, so training memory does not grow with document length.
    """

    def sample_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = []
            for label, text, example_ids in zip(*batch.columns, strict=True):
                chunks = _split_into_chunks(text.as_py())
                for example_id in example_ids.as_py():
                    indices = np.random.default_rng(example_id).permutation(
                        len(chunks)
                    )[:CHUNKS_PER_EXAMPLE]
                    examples.append(
                        {
                            "visit": example_id,
                            "label": label.as_py(),
                            "chunks": chunks[indices].tobytes(),
                        }
                    )
            yield pa.RecordBatch.from_pylist(examples)

    sample = materialize(sample)
    doc_ids_df = sample.select("doc_id")
    doc_ids = sorted(row.doc_id for row in doc_ids_df.collect())
    doc_indices = (
        np.random.default_rng(0).integers(len(doc_ids), size=count) if doc_ids else []
    )
    schedule = [
        (doc_ids[index], example_id) for example_id, index in enumerate(doc_indices)
    ]
    schedule_df = create_small_dataframe(
        sample.sparkSession,
        schedule,
        doc_ids_df.selectExpr("doc_id", "0L AS visit").schema,
    )
    selected = sample.join(
        F.broadcast(
            schedule_df.groupBy("doc_id").agg(F.collect_list("visit").alias("visits"))
        ),
        "doc_id",
    )
    texts = selected.select("label", to_utf8("text").alias("text"), "visits")
    return map_batches(texts, sample_chunks, "visit long, label long, chunks binary")


def _split_into_chunks(text: bytes) -> np.ndarray:
    """Split text into overlapping chunks. The last is aligned to the end of the text, so only short texts are padded."""
    padded = text.ljust(CHUNK_BYTES, PADDING)
    last_start = len(padded) - CHUNK_BYTES
    chunks = [
        padded[start : start + CHUNK_BYTES]
        for start in (*range(0, last_start, CHUNK_BYTES - OVERLAP_BYTES), last_start)
    ]
    return np.frombuffer(b"".join(chunks), np.uint8).reshape(-1, CHUNK_BYTES)


def _batch_chunks(chunks: np.ndarray) -> list[np.ndarray]:
    """Split chunks into batches small enough for their feature maps to fit in the CPU cache."""
    return np.split(chunks, range(CHUNKS_PER_BATCH, len(chunks), CHUNKS_PER_BATCH))


def _stack_chunks(documents: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(documents), np.array([len(chunks) for chunks in documents])
