"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its byte n-grams, its prefixes and suffixes, and its membership in lexicons of frequent words.
Learned transition weights let context resolve ambiguous words while still detecting real language switches.
Corpora are labelled per document, so training uses synthetic code-switched sequences built from spans in different
languages. A document's predicted language is the one with the highest expected word count.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.linear_chain import Posterior
from tillhouse.llm.scratch import materialize
from tillhouse.llm.texts import (
    MEBIBYTE,
    Words,
    extend_hashes,
    map_texts,
    lengths_to_offsets,
    run_starts,
    split_words,
)
from tillhouse.llm.training import Adam, fetch_sample_texts
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.numbering import top_k_per_group
from tillhouse.session import create_small_dataframe

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4
HASH_BITS = 17
LEXICON_WORDS = 200
WORDS_PER_BATCH = 8192
# Forward-backward runs one step per word of the longest text in a batch, so large batches are more efficient.
SWEEP_BYTES = 3 * MEBIBYTE

SEQUENCES_PER_STEP = 96
SPANS_PER_SEQUENCE = 3
MEAN_SPAN_WORDS = 10

# Treat digits and punctuation as word delimiters, like whitespace.
_SEPARATORS = (string.digits + string.punctuation).encode()
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))

PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, stop: long, lang: string>>"


class LanguageTagger(NamedTuple):
    """CRF model holding ``languages``, their ``lexicons``, language-by-feature ``weights`` and ``transitions``."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct column of ``lang_pred``, its ``score`` (expected fraction of words) and language ``spans``.

        Spans are UTF-8 byte offsets from ``start`` (inclusive) to ``stop`` (exclusive). Texts are not truncated.
        Text that is null or has no letters gets 'und' with score 0, and ties are broken alphabetically by language.
        As a column expression, this does not affect other columns, duplicate rows or empty DataFrames.
        """
        valid_text = F.make_valid_utf8(text)
        with_letters = F.when(valid_text.rlike(LETTER_PATTERN), valid_text)
        return map_texts(
            with_letters,
            lambda batches: map(self.predictions, batches),
            PREDICTION_SCHEMA,
            SWEEP_BYTES,
        )

    def predictions(self, texts: Sequence[bytes]) -> pa.StructArray:
        """Predict the language, score and spans for each text in a batch."""
        words = _split_alphabetic_words(texts)
        if not (self.languages and len(words.entries)):
            span_type = pa.struct(
                [("start", pa.int64()), ("stop", pa.int64()), ("lang", pa.string())]
            )
            result_type = pa.struct(
                [
                    ("lang_pred", pa.string()),
                    ("score", pa.float64()),
                    ("spans", pa.list_(span_type)),
                ]
            )
            return pa.array([(UNDETERMINED, 0.0, [])] * len(texts), result_type)
        batch_starts = range(0, len(words.vocabulary), WORDS_PER_BATCH)
        batches = (
            words.vocabulary.slice(start, WORDS_PER_BATCH) for start in batch_starts
        )
        emissions = np.concatenate(
            [self._emissions(*self._features(batch), len(batch)) for batch in batches]
        )
        marginals = Posterior(
            emissions[words.entries], words.per_text, self.transitions
        ).marginals()

        text_ids = np.repeat(np.arange(len(texts)), words.per_text)
        expected_counts = np.stack(
            [np.bincount(text_ids, column, len(texts)) for column in marginals.T],
            axis=1,
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        predicted = np.where(
            words.per_text > 0, expected_counts.argmax(axis=1), len(self.languages)
        )
        scores = np.minimum(
            expected_counts.max(axis=1) / np.maximum(words.per_text, 1), 1.0
        )

        tags = marginals.argmax(axis=1)
        is_start = run_starts(tags) | run_starts(text_ids)
        runs = {
            "start": words.starts[is_start],
            "stop": words.stops[np.roll(is_start, -1)],
            "lang": labels.take(tags[is_start]),
        }
        span_offsets = lengths_to_offsets(
            np.bincount(text_ids[is_start], minlength=len(texts))
        ).astype(np.int32)
        spans = pa.ListArray.from_arrays(
            span_offsets, pa.record_batch(runs).to_struct_array()
        )
        return pa.record_batch(
            {"lang_pred": labels.take(predicted), "score": scores, "spans": spans}
        ).to_struct_array()

    @classmethod
    def trained(cls, texts: DataFrame, steps: int) -> LanguageTagger:
        """Train by maximising conditional likelihood on sequences sampled from (``label``, ``doc_id``, ``words``) rows.

        Span positions are sampled from all words before any are fetched, so memory use doesn't grow with text length.
        """
        rows = sorted(texts.select("label", "doc_id", F.size("words")).collect())
        word_counts = Counter()
        for label, _, size in rows:
            word_counts[label] += size
        languages = sorted(+word_counts)
        num_languages = len(languages)
        weights = np.zeros(
            (num_languages, (1 << HASH_BITS) + num_languages), np.float32
        )
        tagger = cls(
            languages,
            _build_lexicons(texts, languages),
            weights,
            np.zeros((num_languages, num_languages)),
        )
        if not (languages and steps):
            return tagger

        offsets = lengths_to_offsets([word_counts[language] for language in languages])
        rng = np.random.default_rng(0)
        batches = [_sample_training_sequences(offsets, rng) for _ in range(steps)]
        sampled_positions = np.unique(
            np.concatenate([positions for positions, _, _ in batches])
        )
        words = _words_at(texts, rows, sampled_positions).dictionary_encode()
        optimizer = Adam([tagger.weights, tagger.transitions], 0.05, steps)
        for positions, tags, lengths in batches:
            distinct, token_ids = np.unique(
                words.indices.to_numpy()[sampled_positions.searchsorted(positions)],
                return_inverse=True,
            )
            optimizer.step(
                tagger._gradients(
                    words.dictionary.take(distinct), token_ids, tags, lengths
                )
            )
        return tagger

    def _gradients(
        self,
        vocabulary: pa.Array,
        token_ids: np.ndarray,
        tags: np.ndarray,
        lengths: np.ndarray,
    ) -> list[np.ndarray]:
        """Compute the feature and transition gradients as expected minus observed counts."""
        word_ids, feature_ids = self._features(vocabulary)
        emissions = self._emissions(word_ids, feature_ids, len(vocabulary))[
            token_ids
        ].astype(np.float64)
        posterior = Posterior(emissions, lengths, self.transitions)
        errors = posterior.marginals()
        errors[np.arange(len(tags)), tags] -= 1
        word_grads = [np.bincount(token_ids, column) for column in errors.T]
        weight_grads = [
            np.bincount(feature_ids, column[word_ids], self.weights.shape[1])
            for column in word_grads
        ]
        transition_grads = posterior.expected_transitions()
        next_positions = np.delete(
            np.arange(len(tags)), lengths_to_offsets(lengths)[:-1]
        )
        np.subtract.at(
            transition_grads, (tags[next_positions - 1], tags[next_positions]), 1
        )
        return [np.stack(weight_grads, dtype=np.float32), transition_grads]

    def _features(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Extract sparse features as parallel arrays of word indices and feature indices."""
        lowercased = _lowercase(vocabulary)
        shift = np.uint64(64 - HASH_BITS)
        features = [
            (word_ids, (hashes >> shift).view(np.int64))
            for word_ids, hashes in _hash_subword_features(lowercased)
        ]
        for language_id, lexicon in enumerate(self.lexicons):
            matched_ids = np.flatnonzero(np.array(pc.is_in(lowercased, lexicon)))
            features.append(
                (matched_ids, np.full(len(matched_ids), (1 << HASH_BITS) + language_id))
            )
        return tuple(map(np.concatenate, zip(*features, strict=True)))

    def _emissions(
        self, word_ids: np.ndarray, feature_ids: np.ndarray, num_words: int
    ) -> np.ndarray:
        language_scores = [
            np.bincount(word_ids, row.take(feature_ids), num_words)
            for row in self.weights
        ]
        return np.stack(language_scores, axis=1, dtype=np.float32)


def fit_language_tagger(
    documents: DataFrame,
    rows_per_language: int = 1000,
    max_rows: int = 50_000,
    steps: int = 150,
) -> LanguageTagger:
    """Fit a tagger on the full text of up to ``rows_per_language`` documents per ``lang`` and ``max_rows`` in total.

    Documents with a null ``doc_id``, a null ``lang`` or no letters are ignored. If none remain, the tagger
    always predicts 'und'.
    """
    valid_docs = documents.filter(
        F.col("doc_id").isNotNull()
        & F.col("lang").isNotNull()
        & F.col("text").rlike(LETTER_PATTERN)
    )
    labelled = valid_docs.selectExpr("doc_id", "lang AS label")
    # Downsample each language to about twice the target size before ranking, regardless of its frequency.
    with_counts = lookup_join(
        labelled, materialize(labelled.groupBy("label").count()), ["label"]
    )
    downsampled = with_counts.filter(
        F.pmod(F.xxhash64("doc_id"), "count") < 2 * rows_per_language
    ).drop("count")
    ranked = top_k_per_group(
        downsampled,
        "rank",
        ["label"],
        [F.hash("doc_id"), F.col("doc_id")],
        rows_per_language,
    )
    sample = fetch_sample_texts(
        valid_docs, ranked.orderBy("rank", "label").drop("rank"), max_rows
    )
    words = map_texts(
        F.make_valid_utf8("text"),
        lambda batches: map(_to_word_lists, batches),
        "array<binary>",
    )
    return LanguageTagger.trained(
        materialize(sample.select("label", "doc_id", words.alias("words"))), steps
    )


def _build_lexicons(texts: DataFrame, languages: list[str]) -> list[pa.Array]:
    """Return the most frequent words in each language, lowercased."""
    counts = (
        texts.select("label", F.explode("words").alias("word"))
        .groupBy("label", "word")
        .count()
    )
    top_words = top_k_per_group(
        counts, "rank", ["label"], [F.desc("count"), F.col("word")], LEXICON_WORDS
    )
    words_by_language = dict(
        top_words.groupBy("label").agg(F.sort_array(F.collect_list("word"))).collect()
    )
    return [
        _lowercase(pa.array(words_by_language[language], pa.large_binary()))
        for language in languages
    ]


def _sample_training_sequences(
    offsets: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample one batch's word positions, tags and sequence lengths. ``offsets`` delimits each language's words."""
    span_tags = rng.integers(
        len(offsets) - 1, size=SEQUENCES_PER_STEP * SPANS_PER_SEQUENCE
    )
    lengths = rng.geometric(1 / MEAN_SPAN_WORDS, len(span_tags))
    tags = np.repeat(span_tags, lengths)
    positions = np.repeat(
        rng.integers(offsets[-1], size=len(lengths)), lengths
    ) + np.arange(len(tags))
    return (
        offsets[tags] + positions % np.diff(offsets)[tags],
        tags,
        lengths.reshape(-1, SPANS_PER_SEQUENCE).sum(axis=1),
    )


def _words_at(
    texts: DataFrame, rows: Sequence[tuple], positions: np.ndarray
) -> pa.Array:
    """Fetch the words at sorted ``positions`` in the texts, concatenated in the order of ``rows`` (label, id, size)."""
    offsets = lengths_to_offsets([size for _, _, size in rows])
    positions_by_doc = np.split(positions, positions.searchsorted(offsets[1:-1]))
    requests = [
        (*rows[i][:2], i, (chunk - offsets[i]).tolist())
        for i, chunk in enumerate(positions_by_doc)
        if len(chunk)
    ]
    schema = texts.selectExpr(
        "label", "doc_id", "0 AS number", "array(0) AS places"
    ).schema
    joined = texts.join(
        F.broadcast(create_small_dataframe(texts.sparkSession, requests, schema)),
        ["label", "doc_id"],
    )
    fetched = joined.selectExpr(
        "number", "transform(places, place -> words[place]) AS words"
    ).toArrow()
    return (
        fetched.sort_by("number")["words"]
        .combine_chunks()
        .flatten()
        .cast(pa.large_binary())
    )


def _to_word_lists(texts: Sequence[bytes]) -> pa.ListArray:
    words = _split_alphabetic_words(texts)
    tokens = words.vocabulary.take(words.entries).cast(pa.binary())
    return pa.ListArray.from_arrays(
        lengths_to_offsets(words.per_text).astype(np.int32), tokens
    )


def _split_alphabetic_words(texts: Sequence[bytes]) -> Words:
    return split_words([text.translate(_TO_SPACES) for text in texts])


def _lowercase(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(words.cast(pa.large_string()))


def _hash_subword_features(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, hashes) for the n-grams, prefixes and suffixes of each length."""
    lengths = pc.binary_length(words).to_numpy()
    offsets = lengths_to_offsets(lengths)
    data = np.frombuffer(words.buffers()[2], np.uint8, count=offsets[-1])
    word_ids = np.repeat(np.arange(len(words)), lengths)
    hashes = np.zeros(len(data) + 1, np.uint64)
    for length in range(1, MAX_AFFIX_LENGTH + 1):
        hashes = extend_hashes(hashes[:-1], data[length - 1 :])
        if length <= MAX_NGRAM_LENGTH:
            within_word = word_ids[: len(hashes)] == word_ids[length - 1 :]
            yield word_ids[length - 1 :][within_word], hashes[within_word]
        eligible_ids = np.flatnonzero(lengths >= length)
        yield eligible_ids, extend_hashes(
            hashes[offsets[eligible_ids]], np.uint64(ord("^"))
        )
        yield eligible_ids, extend_hashes(
            hashes[offsets[eligible_ids + 1] - length], np.uint64(ord("$"))
        )
