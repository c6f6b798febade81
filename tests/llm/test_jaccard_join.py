"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.jaccard_join import JaccardJoin, min_cost_size_threshold
from tillhouse.llm.shingles import build_candidate_sets


def make_shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    )


def brute_force_similar_pairs(
    shingle_sets: list[frozenset], percent: int
) -> list[tuple[int, int, float]]:
    return [
        (left_id, right_id, len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


def test_groups_match_brute_force_connected_components(spark):
    rng = random.Random(2)
    numbered_words = [f"w{n}" for n in range(99)]
    base_text = generate_text("base", 130)
    long_text = generate_text("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["TWO\n\twords ", "two words more", "É", "é"],
        # Sets of 16, 20 and 25 shingles form a chain at exactly 80% similarity; 32 falls just below the threshold.
        *[" ".join(numbered_words[: size + 4]) for size in (25, 16, 32, 20)],
        *[
            long_text,
            replace_words(long_text, *range(0, 30_000, 50)),
            replace_words(long_text, *range(24_000, 30_000)),
        ],
        *[
            replace_words(
                base_text, *rng.sample(range(130), rng.randrange(1, 4)), mark=n
            )
            for n in range(70)
        ],
        *[
            f"{generate_text('shared', 100)} {generate_text(n, rng.randrange(8, 30))}"
            for n in range(40)
        ],
    ]
    shingle_sets = [make_shingles(text, 5) for text in texts]
    components = list(range(len(texts)))
    for left_id, right_id, _ in brute_force_similar_pairs(shingle_sets, 80):
        merged = {components[left_id], components[right_id]}
        components = [
            min(merged) if component in merged else component
            for component in components
        ]
    expected = [
        (doc_id, len(shingles), components[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]

    corpus_df = with_conflicting_columns(
        make_documents(spark, texts, [(3, "x"), (None, "x")]),
        "id size label shingles component_id",
    )
    assert_same_rows(
        JaccardJoin(tile=8).groups(corpus_df).collect(),
        [*expected, (3, 1, 3), (None, 1, None)],
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(1, 80, boundary=0),
        JaccardJoin(1, 50, subset_size=2, boundary=99),
        JaccardJoin(1, 60, subset_size=3, boundary=9, tile=5),
    ],
    ids=["inverted lists", "subsets", "both"],
)
def test_finds_all_similar_pairs_for_any_size_threshold(spark, as_if_large, join):
    rng = random.Random(3)
    texts = [
        " ".join(rng.sample("abcdefghijklmn", rng.randrange(1, 13))) for _ in range(120)
    ]
    shingle_sets = [make_shingles(text, 1) for text in texts]
    canonical_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    edges_df, membership_df = join.links(make_documents(spark, texts))
    assert sorted(membership_df.collect()) == list(enumerate(canonical_ids))
    assert_same_rows(
        edges_df.collect(),
        [
            edge
            for edge in brute_force_similar_pairs(shingle_sets, join.percent)
            if {*edge[:2]} <= {*canonical_ids}
        ],
    )


def test_candidate_filter_prunes_texts_sharing_only_a_passage(spark):
    texts = [
        f"{generate_text('passage', 60)} {generate_text(n, 60)}" for n in range(30)
    ]
    candidates_df = build_candidate_sets(
        make_documents(spark, [*texts, replace_words(texts[0], 99)]), 5, 80
    )
    assert sorted(
        row.doc_id for row in candidates_df.filter("shingles IS NOT NULL").collect()
    ) == [0, 30]


def test_size_threshold_maximizes_cost_savings():
    assert (
        min_cost_size_threshold({}) == min_cost_size_threshold({0: -1.0, 8: 0.5}) == 0
    )
    assert min_cost_size_threshold({3: 5.0, 7: -2.0, 11: 4.0, 15: -9.0}) == 8


def test_empty_input(spark):
    assert JaccardJoin().groups(make_documents(spark, [])).collect() == []
