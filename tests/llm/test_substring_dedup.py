"""Test suffix array construction and substring deduplication against brute-force implementations."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.substring_dedup import remove_duplicate_substrings, repeated_passages
from tillhouse.llm.suffix_array import suffix_array
from tillhouse.operators.lookup import lookup_all


def brute_force_dedup(texts: list[bytes], length: int) -> list[tuple]:
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for text in texts:
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removed_mask[start : start + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        results.append(
            (
                len(text),
                int(removed_mask.sum()),
                [(run[0], run[-1] + 1) for run in runs],
                kept_bytes,
            )
        )
    return results


def brute_force_passages(texts: list[bytes], length: int) -> list[list[tuple]]:
    def iter_ngrams(text):
        words = tuple(text.split())
        matches = list(re.finditer(rb"\S+", text))
        for i, last_match in enumerate(matches[length - 1 :]):
            yield words[i : i + length], matches[i].start(), last_match.end()

    counts = Counter(ngram for text in texts for ngram, _, _ in iter_ngrams(text))
    results = []
    for text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for ngram, start, stop in iter_ngrams(text):
            if counts[ngram] > 1:
                duplicate_mask[start:stop] = True
        results.append(
            [run.span() for run in re.finditer(b"\1+", duplicate_mask.tobytes())]
        )
    return results


def assert_matches_brute_force(spark, texts, length, **options):
    corpus_df = with_conflicting_columns(
        make_documents(spark, texts), "removed_spans n_bytes anchor origin data"
    )
    rows = sorted(remove_duplicate_substrings(corpus_df, length, **options).collect())
    actual = [
        (row.n_bytes, row.n_removed, row.removed_spans, row.kept_bytes) for row in rows
    ]
    assert actual == brute_force_dedup(
        [(text or "").encode() for text in texts], length
    )
    assert all(row.anchor == "clash" for row in rows)


@settings(database=None, deadline=None, max_examples=400)
@given(st.lists(st.integers(1, 3), max_size=30), st.integers(1, 6))
def test_suffixes_are_sorted(pattern, repeats):
    symbols = pattern * repeats
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_removes_duplicate_substrings_of_at_least_400_bytes(spark):
    passage = generate_text("passage", 200)
    base_text = generate_text("base", 900, "жу")
    long_text = generate_text("long", 9000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"{delimiter}{passage[:400]}{delimiter}" for delimiter in "AB"],
        *[f"{delimiter}{passage[500:899]}{delimiter}" for delimiter in "CD"],
        *[base_text, base_text, replace_words(base_text, 100, 130, 600)],
        *[
            "a" * 400,
            "b" * 401,
            "ab " * 7000,
            f"{generate_text('twice', 90)} | {generate_text('twice', 90)}",
        ],
        *[long_text, long_text[16_200:16_700], long_text[-400:]],
        *[
            generate_text("split", 99)[:250],
            generate_text("split", 99)[250:],
            generate_text("split", 99),
        ],
    ]
    assert_matches_brute_force(spark, texts, 400)


def test_splits_skewed_buckets_to_fit_size_limit(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.substring_dedup.BLOCK_BYTES", 200)
    monkeypatch.setattr("tillhouse.llm.suffix_array.MAX_SYMBOLS", 200)
    rng = random.Random(1)
    texts = [
        f"{generate_text(n, 9)} {generate_text('hot', 12)[n % 5 :]} {generate_text(-n, 9)}"
        for n in range(60)
    ]
    texts += [
        "".join(rng.choices("ab", [9, 1], k=rng.randrange(200))) for _ in range(40)
    ]
    texts += ["-" * length for length in range(28, 50)]
    assert_matches_brute_force(spark, texts, 30, bucket_bytes=200)


def test_frequent_passage_does_not_cause_join_explosion(spark, monkeypatch):
    join_row_counts = []

    def lookup_all_spy(df, lookups, *args):
        result_df = lookup_all(df, lookups, *args)
        if lookups[0].on == ["digest"]:
            join_row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr("tillhouse.llm.substring_dedup.lookup_all", lookup_all_spy)
    texts = [
        f"{generate_text(n, 40)} {n} {generate_text('hot', 70)} {n} {generate_text(-n, 40)}"
        for n in range(1, 601)
    ]
    assert_matches_brute_force(spark, texts, 400, bucket_bytes=100_000)
    assert 0 < sum(join_row_counts) < 4 * len(texts)


@pytest.mark.parametrize("bucket_bytes", [1 << 20, 300])
def test_removes_both_word_level_and_byte_level_duplicates(spark, bucket_bytes):
    rng = random.Random(2)
    long_text = generate_text("long", 17_000, "жу")
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        "\n ".join(long_text.split()[16_370:16_400]),
        "x" * 150,
        "y " * 12,
        "z " * 13,
    ]
    texts += [
        f"{generate_text(n, 9)} {generate_text('hot', 14)[4 * (n % 5) :]} {generate_text(-n, 9)}"
        for n in range(1, 60)
    ]
    texts += [
        " ".join(rng.choices("ab", [4, 1], k=rng.randrange(60))) for _ in range(40)
    ]
    encoded = [(text or "").encode() for text in texts]

    def extract_ngrams(text):
        matches = list(re.finditer(rb"\S+", text))
        spans = [
            (first.start(), last.end())
            for first, last in zip(matches, matches[11:], strict=False)
        ]
        return [
            (tuple(text[start:stop].split()), (start, stop)) for start, stop in spans
        ]

    counts = Counter(ngram for text in encoded for ngram, _ in extract_ngrams(text))
    expected = []
    for text, (_, _, spans, _) in zip(
        encoded, brute_force_dedup(encoded, 100), strict=True
    ):
        keep_mask = np.ones(len(text), bool)
        for start, stop in spans + [
            span for ngram, span in extract_ngrams(text) if counts[ngram] > 1
        ]:
            keep_mask[start:stop] = False
        expected.append(np.frombuffer(text, np.uint8)[keep_mask].tobytes())
    rows = sorted(
        remove_duplicate_substrings(
            make_documents(spark, texts), 100, bucket_bytes, words=12
        ).collect()
    )
    assert [row.kept_bytes for row in rows] == expected


def test_repeated_passages_returns_maximal_spans(spark):
    rng = random.Random(3)
    base_text = generate_text("base", 300, "жу")
    texts = [
        *EDGE_CASE_TEXTS,
        base_text,
        replace_words(base_text, 40, 45, 200),
        "\n ".join(base_text.split()[35:50]),
        "y " * 12,
        "z " * 13,
    ]
    texts += [
        " ".join(rng.choices("ab", [4, 1], k=rng.randrange(60))) for _ in range(40)
    ]
    spans_by_doc = brute_force_passages([(text or "").encode() for text in texts], 12)
    result_df = repeated_passages(
        make_documents(spark, texts, [(None, base_text)]), words=12
    )
    assert sorted(result_df.collect()) == [
        (doc_id, *span) for doc_id, spans in enumerate(spans_by_doc) for span in spans
    ]


def test_handles_duplicate_and_null_ids(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    result_df = remove_duplicate_substrings(
        make_documents(spark, [text_a, text_b], [(0, text_a), (None, text_b)])
    )
    assert Counter(result_df.select("doc_id", "kept_text").collect()) == {
        (0, ""): 2,
        (1, text_b): 1,
        (None, text_b): 1,
    }


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []
