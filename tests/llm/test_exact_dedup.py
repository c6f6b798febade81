"""Test exact deduplication against a pure-Python grouping by text."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import golomb
from tillhouse.llm.exact_dedup import exact_duplicates, flag_duplicate_candidates


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2**40) | st.integers(0, 3)))
def test_golomb_encoding_round_trips(values):
    assert golomb.decode(
        golomb.encode(np.array(sorted(values), np.int64))
    ).tolist() == sorted(values)


def test_golomb_encoded_size_is_close_to_gap_entropy():
    values = np.sort(np.random.default_rng(0).integers(10_000 << 12, size=10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 12 + 1.7


@pytest.mark.parametrize(
    "false_alarm_rate", [1 / 1024, 50], ids=["usual", "all fingerprints collide"]
)
def test_duplicate_groups_match_grouping_by_full_text(
    spark, as_if_large, false_alarm_rate
):
    long_text = generate_text(0, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "X",
        "x ",
        long_text,
        long_text,
        long_text + "!",
        *["hot"] * 40,
        *[generate_text(n % 50, 9) for n in range(70)],
    ]
    extra_rows = [(3, "x"), (-5, "hot"), (None, "hot"), (None, "nameless")]
    rows = [(doc_id, text or "") for doc_id, text in [*enumerate(texts), *extra_rows]]
    expected = []
    for doc_id, text in rows:
        member_ids = [other_id for other_id, other_text in rows if other_text == text]
        keep_id = max(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        is_kept = doc_id is not None and doc_id == keep_id
        expected.append(
            (
                doc_id,
                keep_id,
                len(member_ids),
                is_kept,
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    corpus_df = with_conflicting_columns(
        make_documents(spark, texts, extra_rows), "kept keep_id fingerprint suspect"
    )
    assert_same_rows(exact_duplicates(corpus_df, false_alarm_rate).collect(), expected)


def test_flags_duplicate_candidates_with_few_false_positives(spark):
    corpus_df = spark.range(0, 20_000, numPartitions=5).selectExpr(
        "id AS doc_id", "string(id % 19900) AS text"
    )
    assert (
        200
        <= flag_duplicate_candidates(corpus_df, 1 / 1024)
        .filter("suspect IS NOT NULL")
        .count()
        < 260
    )


def test_empty_input_and_empty_partitions(spark):
    assert exact_duplicates(make_documents(spark, [])).collect() == []
    assert [
        row[:4] for row in exact_duplicates(make_documents(spark, [None])).collect()
    ] == [(0, 0, 1, True)]
