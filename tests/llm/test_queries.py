"""Test the corpus queries on the provided tables against SQL, brute force, tokenizer libraries and held-out labels."""

from __future__ import annotations

import hashlib
import math
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparison import assert_matches_sql, connect
from tests.llm import corpus
from tests.llm.test_substring_dedup import brute_force_dedup, brute_force_passages
from tillhouse.llm import queries
from tillhouse.llm.bpe import BytePairCodec
from tillhouse.llm.tokens import PRETOKENIZE_PATTERN, resolve_tokenizer_path
from tillhouse.plain_sql import load_statement
from tillhouse.sources.dataset import get_table_path


@pytest.fixture(scope="module")
def texts(given_dir):
    return dict(
        connect(given_dir)
        .execute("SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1")
        .fetchall()
    )


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def with_labels(df, data_dir):
    return df.join(
        df.sparkSession.read.parquet(get_table_path(data_dir, "labels")), "doc_id"
    )


@pytest.mark.parametrize(
    "query", [queries.exact_duplicate_groups, queries.near_duplicate_groups]
)
def test_duplicate_groups_match_sql(spark, given_dir, query):
    assert_matches_sql(
        query(spark, given_dir), connect(given_dir), load_statement(query.__name__)
    )


def test_quality_rules_match_sql_and_labels(spark, given_dir):
    verdicts_df = queries.quality_rule_verdicts(spark, given_dir)
    metrics_df = verdicts_df.drop("kept", "class_distance", "word_distance")
    assert_matches_sql(
        metrics_df, connect(given_dir), load_statement("base_quality_measures")
    )
    labeled_df = with_labels(verdicts_df.filter("NOT base_failed"), given_dir)
    pass_rates = dict(
        labeled_df.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.2


def test_url_rules_match_sql(spark, given_dir):
    verdicts_df = queries.url_verdicts(spark, given_dir).drop("block_probability")
    rule_verdicts_df = verdicts_df.withColumn(
        "verdict", F.expr("if(rule IS NULL, NULL, verdict)")
    )
    assert_matches_sql(
        rule_verdicts_df, connect(given_dir), load_statement("fitting_url_rules")
    )
    assert {row.verdict for row in verdicts_df.collect()} == {"allow", "block"}


def test_repeated_passage_removal_matches_brute_force(spark, given_dir, texts):
    encoded = [text.encode() for text in texts.values()]
    results = zip(
        brute_force_dedup(encoded, 400), brute_force_passages(encoded, 51), strict=True
    )
    expected = [
        (
            n_bytes,
            n_removed,
            len(spans),
            sha256(kept_bytes),
            len(passages),
            sum(stop - start for start, stop in passages),
        )
        for (n_bytes, n_removed, spans, kept_bytes), passages in results
    ]
    assert [
        row[1:]
        for row in sorted(queries.repeated_passage_removal(spark, given_dir).collect())
    ] == expected


def test_reports_passages_over_50_words_even_below_removal_threshold(spark, tmp_path):
    over_limit = corpus.generate_text("over", 51)
    at_limit = corpus.generate_text("just", 50)
    sample_texts = [
        f"a {over_limit} b",
        f"c {over_limit} d",
        f"e {at_limit} f",
        f"g {at_limit} h",
        "",
    ]
    corpus.make_documents(spark, sample_texts).write.parquet(
        get_table_path(str(tmp_path), "documents")
    )
    rows = sorted(queries.repeated_passage_removal(spark, str(tmp_path)).collect())
    assert [row[1:5] for row in rows] == [
        (len(text), 0, 0, sha256(text.encode())) for text in sample_texts
    ]
    assert [(row.n_passages, row.n_passage_bytes) for row in rows] == [
        (1, len(over_limit))
    ] * 2 + [(0, 0)] * 3


def test_bpe_digests_match_tiktoken(spark, given_dir, texts):
    ranks = BytePairCodec.from_file(resolve_tokenizer_path(queries.RANKS_FILE)).ranks
    encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()),
            sha256(text.encode()),
        )
        for (doc_id, text), ids in zip(
            texts.items(), map(encoding.encode_ordinary, texts.values()), strict=True
        )
    ]
    assert sorted(queries.byte_pair_round_trip(spark, given_dir).collect()) == expected


def test_sequence_packing_preserves_tokens_without_gaps(spark, given_dir, texts):
    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(queries.PACKING_TOKENIZER_FILE)
    )
    ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    sequence_lengths = {}
    for piece in queries.packed_pieces(spark, given_dir).orderBy("offset").collect():
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
        assert piece.offset == sequence_lengths.get(piece.sequence_id, 0)
        sequence_lengths[piece.sequence_id] = piece.offset + piece.length
    total_tokens = sum(map(len, ids.values()))
    assert (sum(sequence_lengths.values()), max(sequence_lengths.values())) == (
        total_tokens,
        2048,
    )
    assert len(sequence_lengths) <= math.ceil(total_tokens / 2048) + 1


def recall_by_label(scored_df, label_col):
    return dict(
        scored_df.groupBy(label_col)
        .agg(F.expr(f"avg(int(predicted = {label_col}))"))
        .collect()
    )


def test_quality_classifier_recall_on_held_out_set(spark, large_dir):
    scored_df = with_labels(
        queries.quality_scores(spark, large_dir).filter("held_out"), large_dir
    )
    assert min(recall_by_label(scored_df, "quality").values()) > 0.95


def test_toxicity_classifier_recall_on_held_out_set(spark, large_dir):
    """Require higher recall on readable texts, as some low-quality documents labelled toxic contain no insults."""
    scored_df = with_labels(
        queries.toxicity_scores(spark, large_dir).filter("held_out"), large_dir
    )
    assert (
        min(recall_by_label(scored_df.filter("quality = 1"), "toxic").values()) > 0.95
    )
    assert min(recall_by_label(scored_df, "toxic").values()) > 0.9


def test_language_detection_accuracy_on_held_out_set(spark, given_dir):
    result_df = queries.language_predictions(spark, given_dir).join(
        queries.read_documents(spark, given_dir), "doc_id"
    )
    assert (
        result_df.filter("held_out").selectExpr("avg(int(lang_pred = lang))").first()[0]
        > 0.98
    )


def test_held_out_labels_and_languages_do_not_leak_into_training(
    spark, given_dir, tmp_path
):
    held_out_expr = "crc32(string(doc_id)) % 5 = 0"
    documents_df = queries.read_documents(spark, given_dir).withColumn(
        "lang", F.expr(f"if({held_out_expr}, lang, NULL)")
    )
    documents_df.write.parquet(get_table_path(str(tmp_path), "documents"))
    spark.read.parquet(get_table_path(given_dir, "labels")).filter(
        held_out_expr
    ).write.parquet(get_table_path(str(tmp_path), "labels"))
    for query in (queries.quality_scores, queries.toxicity_scores):
        assert {row.score for row in query(spark, str(tmp_path)).collect()} == {0.5}
    assert {
        row.lang_pred
        for row in queries.language_predictions(spark, str(tmp_path)).collect()
    } == {"und"}
