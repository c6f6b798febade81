"""Test URL rules on hand-written cases and the models on unseen URLs. All URLs are synthetic."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import generate_text, with_conflicting_columns
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    END,
    START,
    Rule,
    apply_rules,
    filter_urls,
    fit_url_model,
)
from tillhouse.session import create_small_dataframe


def make_pages(spark, urls):
    return create_small_dataframe(
        spark, enumerate(urls), "page_id long, url string"
    ).repartition(3)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://Example.ORG/es/a?b#c": (
            "example.org",
            "/es/a",
            "example.org/es/",
            BLOCK,
        ),
        "http://a.b.example.org/en/17": (
            "a.b.example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "x://com/de/\nline": ("com", "/de/\nline", "com/de/", BLOCK),
        "http://example.org?u=http://example.com/de/": ("example.org", "", None, None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
        "://ÉX.borg/#/": ("Éx.borg", "/", None, None),
        "example.org/es/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(
        with_conflicting_columns(make_pages(spark, cases), "host rule verdict"),
        URL_RULES,
    )
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict)
        for row in result_df.collect()
    } == cases


def test_earlier_rule_takes_precedence_on_equal_length(spark):
    rules = [Rule(BLOCK, "test", "/ab"), Rule(ALLOW, "a.test", "/")]
    verdicts = [
        apply_rules(make_pages(spark, ["x://a.test/ab"]), ordered_rules).first().verdict
        for ordered_rules in (rules, rules[::-1])
    ]
    assert verdicts == [BLOCK, ALLOW]


def test_scores_match_reference_markov_models(spark):
    labeled_urls = [
        (generate_text(n, 3, "öl" if n % 3 else "ka"), n % 3 == 0) for n in range(200)
    ]
    model = fit_url_model(
        create_small_dataframe(spark, labeled_urls, "url string, rejected boolean"),
        order=2,
    )
    train_rows = (
        create_small_dataframe(spark, labeled_urls, "url string, rejected boolean")
        .filter("crc32(url) % 5 != 0")
        .collect()
    )

    def extract_ngrams(url):
        padded = 2 * START + url + END
        return [
            [(padded[i - order : i], padded[i]) for order in range(3)]
            for i in range(2, len(padded))
        ]

    ngram_counts = Counter(
        (label, *ngram)
        for url, label in train_rows
        for ngrams in extract_ngrams(url)
        for ngram in ngrams
    )
    context_counts = Counter(key[:2] for key in ngram_counts.elements())

    def log_likelihood(ngrams, label):
        prob = 1 / 256
        for context, character in ngrams:
            if (
                context_counts[True, context] + context_counts[False, context]
                >= model.min_context
            ):
                context_count = context_counts[label, context]
                ngram_count = ngram_counts[label, context, character]
                prob = (ngram_count + model.smoothing * prob) / (
                    context_count + model.smoothing
                )
        return math.log(prob)

    urls = ["", "kaki", "ölber sch", "unseen ☃"]
    expected = [
        np.mean(
            [
                log_likelihood(ngrams, True) - log_likelihood(ngrams, False)
                for ngrams in extract_ngrams(url)
            ]
        )
        for url in urls
    ]
    actual = dict(model.log_ratios(make_pages(spark, urls)).collect())
    assert [actual[url] for url in urls] == pytest.approx(expected, abs=1e-9)


def test_ngram_counts_are_exact_at_high_cardinality(spark, as_if_large):
    rng = random.Random(0)
    paths = ["".join(rng.choices("0123456789é🐕", k=7)) for _ in range(64_200)]
    labeled_urls = [
        (f"://{'ab'[n % 2]}/{path}", n % 2) for n, path in enumerate(paths[200:])
    ]
    unlabeled_urls = [f"://c/{path}" for path in paths[:200]]

    def extract_ngrams(url):
        padded = 6 * START + url + END
        return [
            padded[i - order : i + 1]
            for i in range(6, len(padded))
            for order in range(7)
        ]

    ngram_counts = (Counter(), Counter())
    context_counts = (Counter(), Counter())
    for url, label in labeled_urls:
        if zlib.crc32(url.encode()) % 5:
            ngram_counts[label].update(ngrams := extract_ngrams(url))
            context_counts[label].update(ngram[:-1] for ngram in ngrams)

    def log_likelihood(url, label):
        probs = np.full(len(url) + 1, 1 / 256)
        for i, ngram in enumerate(extract_ngrams(url)):
            if context_counts[0][ngram[:-1]] + context_counts[1][ngram[:-1]] >= 8:
                ngram_count = ngram_counts[label][ngram]
                context_count = context_counts[label][ngram[:-1]]
                probs[i // 7] = (ngram_count + 4 * probs[i // 7]) / (context_count + 4)
        return np.log(probs).mean()

    result_df = filter_urls(
        make_pages(spark, unlabeled_urls + [url for url, _ in labeled_urls]),
        [Rule(ALLOW, "a"), Rule(BLOCK, "b")],
    )
    block_probs = np.array(
        [
            row.block_probability
            for row in sorted(result_df.filter("rule IS NULL").collect())
        ]
    )
    expected_scores = [
        log_likelihood(url, 1) - log_likelihood(url, 0) for url in unlabeled_urls
    ]
    logits = np.log(block_probs / (1 - block_probs))
    # Calibration only scales and shifts the scores, so the logits must be linear in them.
    coefficients = np.polyfit(expected_scores, logits, 1)
    assert coefficients[0] > 1
    assert np.abs(logits - np.polyval(coefficients, expected_scores)).max() < 1e-6


def test_unmatched_urls_are_classified_like_similar_labeled_urls(spark):
    def make_urls(site, domain, count):
        return [f"https://{site}{n % 7}.{domain}/{site}/{n * 37}" for n in range(count)]

    matched_urls = [
        *make_urls("win-casino", "bad.test", 150),
        *make_urls("library", "good.test", 450),
    ]
    unmatched_urls = [
        *make_urls("win-casino", "example", 20),
        *make_urls("library", "example", 20),
        "x://example/" + "casino" * 50_000,
    ]
    corpus_df = with_conflicting_columns(
        make_pages(spark, [*unmatched_urls, None, "", *matched_urls, matched_urls[0]]),
        "rejected block_probability",
    )
    rows = sorted(
        filter_urls(
            corpus_df, [Rule(BLOCK, "bad.test"), Rule(ALLOW, "good.test")]
        ).collect()
    )
    assert [row.verdict for row in rows[:41]] == [BLOCK] * 20 + [ALLOW] * 20 + [BLOCK]
    assert rows[41].block_probability == rows[42].block_probability
    assert [row.verdict for row in rows[43:]] == [BLOCK] * 150 + [ALLOW] * 450 + [BLOCK]
    assert np.mean([row.block_probability for row in rows[43:]]) == pytest.approx(
        0.25, abs=0.03
    )


@pytest.mark.parametrize(
    "rules", [[], [Rule(BLOCK, "bad.test")]], ids=["no rules", "one kind"]
)
def test_allows_unmatched_urls_when_training_data_lacks_a_class(spark, rules):
    result_df = filter_urls(
        make_pages(spark, ["x://bad.test/1", "x://bad.test/2", "x://bad.example/1"]),
        rules,
    )
    assert {
        (row.verdict, row.block_probability)
        for row in result_df.filter("rule IS NULL").collect()
    } == {(ALLOW, 0.5)}


def test_handles_empty_input(spark):
    assert filter_urls(make_pages(spark, []), URL_RULES).collect() == []
