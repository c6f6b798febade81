"""Test each pipeline stage on handcrafted cases, and the full pipeline on the sample dataset."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tests.llm.corpus import (
    make_documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.queries import read_documents
from tillhouse.sources.dataset import get_table_path

CONFLICTING_COLUMNS = (
    "kept rows row score kept_text n_removed component_id _salt _hash _spread"
)


def run_stage(spark, stage, texts, extra_rows=(), data_dir=""):
    corpus_df = with_conflicting_columns(
        make_documents(spark, texts, extra_rows).select(
            F.length("text").alias("n_chars"), "*"
        ),
        CONFLICTING_COLUMNS,
    )
    result_df = stage(spark, corpus_df, data_dir)
    assert result_df.dtypes == corpus_df.dtypes
    rows = result_df.collect()
    assert all(set(row[3:]) == {"clash"} for row in rows)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    return Counter((row.doc_id, row.text) for row in rows)


def test_exact_dedup_keeps_one_row_with_highest_doc_id(spark, as_if_large):
    actual = run_stage(
        spark,
        pipeline.drop_exact_copies,
        ["", "a", None, "a", "A"],
        [(3, "a"), (None, "b")],
    )
    assert actual == Counter([(2, None), (3, "a"), (4, "A")])


def test_near_dedup_keeps_one_row_with_lowest_doc_id(spark):
    base_text = generate_text(0, 20_000)
    unrelated_text = generate_text(1, 200)
    actual = run_stage(
        spark,
        pipeline.drop_near_copies,
        [None, "", replace_words(base_text, 7), base_text, unrelated_text],
        [(4, unrelated_text)],
    )
    assert actual == Counter(
        [(0, None), (1, ""), (2, replace_words(base_text, 7)), (4, unrelated_text)]
    )


def test_substring_dedup_respects_character_boundaries(spark):
    # In UTF-8, é and ĩ share their last byte, and é and è share their first byte.
    passage = generate_text("passage", 90)
    unique_text = generate_text("clean", 20_000)
    duplicate_text = generate_text("twice", 90)
    texts = [
        None,
        "",
        f"one é{passage}é more",
        f"two ĩ{passage}è less",
        passage,
        unique_text,
        duplicate_text,
    ]
    actual = run_stage(
        spark, pipeline.cut_repeated_passages, texts, [(6, duplicate_text)]
    )
    assert actual == Counter(
        [(0, None), (1, ""), (2, "one  more"), (3, "two  less"), (5, unique_text)]
    )


def test_substring_dedup_removes_passages_over_50_words_below_byte_threshold(spark):
    over_limit = generate_text("over", 51)
    at_limit = generate_text("just", 50)
    assert len(over_limit.encode()) < 398
    texts = [
        f"a {over_limit} b",
        f"c {over_limit} d",
        f"e {at_limit} f",
        f"g {at_limit} h",
    ]
    actual = run_stage(spark, pipeline.cut_repeated_passages, texts)
    assert actual == Counter([(0, "a  b"), (1, "c  d"), (2, texts[2]), (3, texts[3])])


def test_quality_filter_keeps_all_documents_when_none_are_labelled(spark, given_dir):
    rows = [(-1, None), (-2, ""), (-2, ""), (None, generate_text(0, 20_000))]
    assert run_stage(
        spark, pipeline.keep_good_documents, [], rows, given_dir
    ) == Counter(rows)


@pytest.mark.parametrize("stage", dict(pipeline.STAGES).values())
def test_empty_input(spark, given_dir, stage):
    assert (
        stage(spark, read_documents(spark, given_dir).limit(0), given_dir).collect()
        == []
    )


def test_pipeline_filters_deduplicates_and_packs_efficiently(spark, given_dir):
    pieces = pipeline.run_pipeline(spark, given_dir).drop("ids").collect()
    packed_ids = {piece.doc_id for piece in pieces}
    texts_by_id = dict(
        read_documents(spark, given_dir).select("doc_id", "text").collect()
    )
    labels = spark.read.parquet(get_table_path(given_dir, "labels")).collect()
    high_quality_ids, low_quality_ids = (
        {row.doc_id for row in labels if row.quality == label} for label in (1, 0)
    )
    assert len(packed_ids & high_quality_ids) > 0.8 * len(high_quality_ids) and len(
        packed_ids & low_quality_ids
    ) < 0.05 * len(low_quality_ids)
    assert len({texts_by_id[doc_id] for doc_id in packed_ids}) == len(packed_ids)
    assert sum(piece.length for piece in pieces) > 0.99 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )
