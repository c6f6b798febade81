"""Test the quality and toxicity classifiers on unseen texts. Low-quality texts and insults are synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.quality_classifier import (
    CHUNK_BYTES,
    QualityNetwork,
    fit_quality_network,
)
from tillhouse.llm.toxicity import fit_toxicity_model
from tillhouse.llm.training import held_out, sample_labelled_documents
from tillhouse.session import create_small_dataframe

LABELS_SCHEMA = "doc_id long, mark int"


def fit_model(spark, fit, examples, **kwargs):
    """Fit a model on (text, label) pairs, with null, duplicate and orphaned rows added."""
    texts, labels = zip(*examples, (None, 0), ("unlabelled", None), strict=True)
    corpus_df = with_conflicting_columns(
        make_documents(spark, texts, [(0, texts[0]), (None, "nameless")]),
        "label mark score",
    )
    labels_df = create_small_dataframe(
        spark, [*enumerate(labels), (0, labels[0]), (-1, 1), (None, 1)], LABELS_SCHEMA
    )
    return fit(
        corpus_df, with_conflicting_columns(labels_df, "text label"), "mark", **kwargs
    )


def score_texts(spark, model, texts):
    return np.array(
        [
            row[1]
            for row in sorted(
                make_documents(spark, texts)
                .select("doc_id", model.score("text"))
                .collect()
            )
        ]
    )


def assert_scores_edge_cases(spark, model):
    scores = score_texts(spark, model, EDGE_CASE_TEXTS * 2)
    assert ((scores >= 0) & (scores <= 1)).all()
    assert scores[0] == pytest.approx(scores[1])
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :], abs=1e-6
    )
    assert score_texts(spark, model, []).size == 0


def generate_low_quality_text(seed: int, num_words: int) -> str:
    text = generate_text(seed, num_words)
    return (text.upper(), text.replace(" ", "%% "), text.replace(" ", " | "))[seed % 3]


def test_quality_model_separates_classes_and_scores_full_text(spark):
    examples = [
        pair
        for n in range(60)
        for pair in (
            (generate_text(n, 30 + 5 * n), 1),
            (generate_low_quality_text(n, 30 + 5 * n), 0),
        )
    ]
    model = fit_model(spark, fit_quality_network, examples, steps=120)
    assert (
        score_texts(spark, model, [generate_text(n, n) for n in range(100, 130)]).min()
        > 0.9
    )
    assert (
        score_texts(
            spark, model, [generate_low_quality_text(n, n) for n in range(100, 130)]
        ).max()
        < 0.1
    )
    good_prefix_score, bad_prefix_score = score_texts(
        spark,
        model,
        [
            generate_text(0, 999) + generate_low_quality_text(0, 200_000),
            generate_low_quality_text(0, 999) + generate_text(0, 200_000),
        ],
    )
    assert good_prefix_score < 0.1 < 0.9 < bad_prefix_score
    assert_scores_edge_cases(spark, model)


def test_quality_model_learns_from_any_part_of_text(spark):
    def make_text(seed, is_high_quality):
        """Build a 2,416-byte text in which only bytes 300 to 700 distinguish the classes."""
        filler = generate_text(seed, 600)
        return (
            filler[:300]
            + (filler if is_high_quality else filler.upper())[300:700]
            + filler[700:2416]
        )

    model = fit_model(
        spark,
        fit_quality_network,
        [(make_text(n // 2, n % 2), n % 2) for n in range(120)],
        steps=120,
    )
    positive_scores, negative_scores = (
        score_texts(spark, model, [make_text(n, label) for n in range(100, 130)])
        for label in (1, 0)
    )
    assert negative_scores.max() < 0.4 and positive_scores.min() > 0.5


def test_quality_model_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    untrained = QualityNetwork.trained([], np.zeros(0), 1)
    model = QualityNetwork(*[rng.normal(0, 0.3, param.shape) for param in untrained])
    examples = rng.integers(256, size=(3, 1, CHUNK_BYTES), dtype=np.uint8)
    labels = np.array([1, 0, 1])

    def compute_loss(**weights):
        probs = model._replace(**weights).probabilities(
            [example.tobytes() for example in examples]
        )
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for (name, param), gradient in zip(
        model._asdict().items(), model.gradients(examples, labels), strict=True
    ):
        step = rng.normal(0, 1e-7, param.shape)
        loss_delta = compute_loss(**{name: param + step}) - compute_loss(
            **{name: param - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-3), name


def test_toxicity_model_detects_insults_at_any_position(spark):
    insults = ("blorpface", "zwonk", "гнусь")
    examples = [(generate_text(n, 40 + n), 0) for n in range(300)]
    examples += [
        (f"{generate_text(n, 20)} {insults[n % 3]} {generate_text(-n, n - 280)}", 1)
        for n in range(300, 360)
    ]
    model = fit_model(spark, fit_toxicity_model, examples)
    long_text = generate_text("long", 100_000)
    assert (
        score_texts(
            spark, model, [long_text, *[generate_text(n, 200) for n in range(400, 450)]]
        ).max()
        < 0.5
    )
    assert (
        score_texts(
            spark,
            model,
            ["zwonk", f"{long_text} Гнусь!", f"BLORPFACES, {generate_text(0, 50)}"],
        ).min()
        > 0.5
    )
    # Each insult appears in 20 of the 60 toxic texts and in none of the 301 non-toxic texts.
    assert model.ratios.max() == pytest.approx(
        np.log((20 + 20 / 362) / 61) - np.log(20 / 362 / 302)
    )
    assert_scores_edge_cases(spark, model)


def test_toxicity_model_learns_rare_insults_among_many_common_ones(spark):
    # Use random strings as synthetic insults. Each has 75 n-grams, and the common and rare sets share no n-grams.
    common = list(
        map("".join, np.random.default_rng(0).choice(list("bcdfghjlpqvwxz"), (100, 12)))
    )
    rare = list(
        map("".join, np.random.default_rng(1).choice(list("бвгджзклмнпрст"), (10, 12)))
    )
    insults = common + rare
    examples = [
        (f"{generate_text(n, 20)} {insult}", 1)
        for n, insult in enumerate(common * 12 + rare * 6)
    ]
    examples += [(generate_text(-n, 20), 0) for n in range(1, 4000)]
    model = fit_model(spark, fit_toxicity_model, examples)
    assert (
        score_texts(
            spark,
            model,
            [f"{generate_text(insult, 20)} {insult}" for insult in insults],
        ).min()
        > 0.5
    )
    assert (
        score_texts(
            spark, model, [generate_text(insult, 20) for insult in insults]
        ).max()
        < 0.5
    )


@pytest.mark.parametrize("fit", [fit_quality_network, fit_toxicity_model])
def test_score_defaults_to_one_half_without_labels(spark, fit):
    model = fit(
        make_documents(spark, []),
        create_small_dataframe(spark, [], LABELS_SCHEMA),
        "mark",
    )
    assert score_texts(spark, model, [None, "any text"]).tolist() == [0.5, 0.5]


def test_toxicity_falls_back_to_base_rate_with_one_class_or_no_informative_ngrams(
    spark,
):
    assert score_texts(
        spark, fit_model(spark, fit_toxicity_model, [("a", 0)]), ["b"]
    ) == pytest.approx([1 / 4])
    assert score_texts(
        spark, fit_model(spark, fit_toxicity_model, [("a", 1)]), ["b"]
    ) == pytest.approx([1 / 2])


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    corpus_df = spark.range(500).selectExpr(
        "id AS doc_id", "string(id) AS text", "id % 2 AS mark"
    )
    single_partition_rows, multi_partition_rows = (
        sorted(
            sample_labelled_documents(
                corpus_df.repartition(num_partitions), corpus_df, "mark", 40
            ).collect()
        )
        for num_partitions in (1, 5)
    )
    assert (
        single_partition_rows == multi_partition_rows
        and len(single_partition_rows) == 40
    )


def test_holdout_split_uses_crc32_of_id(spark):
    rows = spark.range(-20, 20).select("id", held_out(F.col("id"))).collect()
    assert all(
        held_out == (zlib.crc32(str(key).encode()) % 5 == 0) for key, held_out in rows
    )
