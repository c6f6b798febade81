"""Test forward-backward against brute-force enumeration, and the language tagger on synthetic languages."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.language_id import fit_language_tagger
from tillhouse.llm.linear_chain import Posterior
from tillhouse.session import create_small_dataframe

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (f"{generate_text(n, 40, lang)} hotel {generate_text(-n, 40, lang)}", lang)
        for lang in SYLLABLES
        for n in range(30)
    ]
    rows += [(None, "ka"), ("no language", None), ("123", "digits")]
    indexed_rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    corpus_df = create_small_dataframe(
        spark, [*indexed_rows, indexed_rows[0], (None, "nameless", "other")], SCHEMA
    )
    return fit_language_tagger(
        with_conflicting_columns(corpus_df, "label rank"),
        rows_per_language=25,
        steps=60,
    )


def identify_languages(spark, tagger, texts):
    return [
        row[1]
        for row in sorted(
            make_documents(spark, texts)
            .select("doc_id", tagger.identify("text"))
            .collect()
        )
    ]


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5, 3])
    emissions = rng.normal(0, 2, (lengths.sum(), 3))
    transitions = rng.normal(0, 2, (3, 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(positions))), int)
        weights = np.exp(
            [
                emissions[positions, path].sum()
                + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, prob in zip(paths, weights / weights.sum(), strict=True):
            marginals[positions, path] += prob
            np.add.at(transition_counts, (path[:-1], path[1:]), prob)
    posterior = Posterior(emissions, lengths, transitions)
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.expected_transitions() == pytest.approx(transition_counts)


def test_identifies_language_of_unseen_texts(spark, tagger):
    assert tagger.languages == sorted(SYLLABLES)
    cases = [
        (lang, generate_text(n, n - 95, lang))
        for lang in SYLLABLES
        for n in range(100, 130)
    ]
    predictions = identify_languages(spark, tagger, [text.upper() for _, text in cases])
    assert [row.lang_pred for row in predictions] == [lang for lang, _ in cases]
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_detects_language_switches_and_tags_shared_words_by_context(spark, tagger):
    half_lengths = zip(SYLLABLES, (4, 15, 4), strict=True)
    segments = [
        (
            lang,
            f"{generate_text(1, num_words, lang)} hotel {generate_text(2, num_words, lang)}",
        )
        for lang, num_words in half_lengths
    ]
    text = " ".join(segment for _, segment in segments)
    (prediction,) = identify_languages(spark, tagger, [text])
    spans = [
        (span.lang, text.encode()[span.start : span.stop].decode())
        for span in prediction.spans
    ]
    assert spans == [(lang, segment.rstrip(".")) for lang, segment in segments]
    assert all(
        span.stop < next_span.start for span, next_span in pairwise(prediction.spans)
    )
    assert (prediction.lang_pred, prediction.score) == (
        "öl",
        pytest.approx(31 / 49, abs=0.02),
    )


def test_edge_case_and_long_texts(spark, tagger):
    predictions = identify_languages(
        spark,
        tagger,
        [
            *EDGE_CASE_TEXTS,
            "🐕 —",
            "ka" * 100_000,
            f"{generate_text(0, 9000)} {generate_text(0, 50_000, 'жу')}",
        ],
    )
    undetermined_ids = [
        doc_id for doc_id, row in enumerate(predictions) if row == ("und", 0.0, [])
    ]
    assert undetermined_ids == [0, 1, 2, 5, 8]
    assert all(
        row.lang_pred in SYLLABLES and 0 < row.score <= 1
        for row in predictions
        if row.spans
    )
    assert [row.lang_pred for row in predictions[-2:]] == ["ka", "жу"]


def test_tagger_learns_from_any_part_of_long_text(spark):
    shared_prefix = "hotel " * 3000
    rows = [
        (n, f"{shared_prefix}{generate_text(n, 300, lang)} {'0 ' * 200_000}", lang)
        for n, lang in enumerate(SYLLABLES)
    ]
    tagger = fit_language_tagger(create_small_dataframe(spark, rows, SCHEMA), steps=60)
    predictions = identify_languages(
        spark, tagger, [generate_text(99, 40, lang) for lang in SYLLABLES]
    )
    assert [row.lang_pred for row in predictions] == list(SYLLABLES)
    assert all(row.score > 0.9 for row in predictions)


def test_empty_input(spark, tagger):
    assert identify_languages(spark, tagger, []) == []
    assert identify_languages(
        spark, fit_language_tagger(create_small_dataframe(spark, [], SCHEMA)), ["words"]
    ) == [("und", 0.0, [])]
