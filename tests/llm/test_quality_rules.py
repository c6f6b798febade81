"""Test the quality rules against a pure-Python reference implementation. Low-quality texts are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.quality_rules import (
    DivergenceRules,
    jensen_shannon_distance,
    build_language_profiles,
)
from tillhouse.session import create_small_dataframe

SCHEMA = "text string, lang string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (generate_text(n, 300, lang), lang) for lang in SYLLABLES for n in range(20)
    ]
    return build_language_profiles(
        create_small_dataframe(
            spark, [*rows, ("too few words", "rare"), (None, None)], SCHEMA
        )
    )


def compute_expected_metrics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_metrics_match_python_reference(spark, references):
    unique_words = [f"w{n}" for n in range(75)]
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            "a a a",
            "a a a a",
            "a b c a b c a",
            "a b\nc\ta b c",
            "a b c A b c",
            "ab c d a bc d",
            "x",
            "#*$%&|<>^[]\\",
        ],
        *[
            "l\nl\n \n \nl\r\n\nl \n\N{NO-BREAK SPACE}\n\N{NO-BREAK SPACE}",
            generate_text(0, 100_000),
            "spam " * 50_000,
        ],
        *map(
            " ".join,
            (
                unique_words[:49],
                unique_words[:50],
                unique_words + unique_words[:25],
                unique_words + unique_words[:26],
            ),
        ),
    ]
    corpus_df = with_conflicting_columns(
        create_small_dataframe(spark, [(text, "ka") for text in texts], SCHEMA),
        "row words kept n_words",
    )
    rows = DivergenceRules().judge(corpus_df, references).collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    for row in rows:
        actual = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert actual == compute_expected_metrics(row.text or ""), row.text[:50]
        assert row.words == "clash" and not (row.kept and row.base_failed)


def test_language_profiles_count_every_word(spark):
    corpus_df = create_small_dataframe(
        spark, [("a a a b\nb", "ka"), ("a B c? ##", "ka"), ("any", None)], SCHEMA
    )
    profile, undetermined_profile = sorted(
        build_language_profiles(corpus_df, min_words=1).collect()
    )
    assert (
        undetermined_profile.lang,
        undetermined_profile.word_shares,
        undetermined_profile.class_shares[-1],
    ) == ("und", None, 1)
    assert (profile.lang, profile.common_words) == ("ka", ["a", "b", "B"])
    assert profile.word_shares == pytest.approx([4 / 9, 2 / 9, 1 / 9, 0, 0, 0, 2 / 9])
    assert profile.class_shares == pytest.approx(
        [2 / 11, 1 / 11, 0, 0, 1 / 11, 0, 7 / 11]
    )


def test_jensen_shannon_distance(spark):
    cases = [
        ([0.5, 0.5, 0.0], [0.5, 0.5, 0.0]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distributions_df = create_small_dataframe(
        spark, cases, "p array<double>, q array<double>"
    )
    actual = [
        row[0]
        for row in distributions_df.select(
            jensen_shannon_distance(F.col("p"), F.col("q"))
        ).collect()
    ]
    assert actual == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_keeps_prose_and_rejects_texts_diverging_from_language_profile(
    spark, references, as_if_large
):
    text = generate_text("new", 400)
    keywords = " ".join(word for word in text.split() if len(word) > 5)
    prose_rows = [
        (generate_text(n, 55 + 9 * n, lang), lang)
        for lang in SYLLABLES
        for n in range(30)
    ]
    no_profile_rows = [(text.upper(), "rare"), (text.upper(), None)]
    low_quality_texts = [
        text.upper(),
        text.replace(" ", "$$$ "),
        keywords,
        " ".join(map(str, range(400))),
        generate_text(0, 400, "öl"),
    ]
    corpus_df = create_small_dataframe(
        spark,
        [*prose_rows, *no_profile_rows, *[(text, "ka") for text in low_quality_texts]],
        SCHEMA,
    )
    filtered_df = (
        DivergenceRules()
        .judge(corpus_df, references)
        .filter("kept")
        .select("text", "lang")
    )
    assert Counter(filtered_df.collect()) == Counter(prose_rows + no_profile_rows)


def test_query_plan_has_no_python_udf_or_shuffle(spark, references, capsys):
    DivergenceRules().judge(
        spark.range(9).selectExpr("string(id) AS text", "string(id) AS lang"),
        references,
    ).explain()
    assert not re.search("Python|Arrow|hashpartitioning", capsys.readouterr().out)


def test_empty_input(spark):
    corpus_df = create_small_dataframe(spark, [], SCHEMA)
    assert (
        DivergenceRules().judge(corpus_df, build_language_profiles(corpus_df)).collect()
        == []
    )
