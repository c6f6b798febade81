"""URL filtering: explicit rules first, then the ratio of two character language models for all other URLs.

One variable-order Markov model learns the accepted URLs and one the rejected. A URL's score is the difference of
their log-likelihoods per character, which a logistic curve fitted on held-out URLs turns into a probability.
Counts are exact: they stay a table keyed by the n-gram itself, which grows with the corpus, and scoring joins it.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.scratch import keeping_only_the_result, materialize
from tillhouse.llm.texts import with_struct_fields
from tillhouse.llm.training import held_out, sigmoid
from tillhouse.operators.lookup import lookup_join

ALLOW, BLOCK = "allow", "block"
# Control characters that mark the start and the end of a URL for the models.
START, END = "\x02", "\x03"
ALPHABET_SIZE = 256
URL_CLASSES = ("accepted", "rejected")
# Calibration sees a histogram of the scores, which the smoothing bounds, with bins this wide.
SCORE_BIN_WIDTH = 0.001


class Rule(NamedTuple):
    """The ``verdict`` on a lower-case ``host`` and all its subdomains, for the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, and the longest ``rule`` that fits with its ``verdict``.

    The host follows the first '://', up to '/', '?' or '#', with A to Z lower-cased; the path follows up to '?' or
    '#'. Both are empty for a null URL or one without '://'. Where no rule fits, the last two are null. Of equally
    long rules the earlier wins. Columns with these four names are replaced; all others, and all rows, are kept.
    The rules become one expression, which suits up to some hundreds of them.
    """

    def part(group: int) -> Column:
        return F.regexp_extract(
            F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group
        )

    parted = pages.withColumns(
        {
            "host": F.translate(part(1), ascii_uppercase, ascii_lowercase),
            "path": part(2),
        }
    )
    dotted = F.concat(F.lit("."), "host")
    outcomes = [
        F.when(
            dotted.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return with_struct_fields(
        parted,
        F.coalesce(
            *outcomes, F.lit(None).cast("struct<rule: string, verdict: string>")
        ),
    )


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], block_from: float = 0.5
) -> DataFrame:
    """Judge every ``url`` as ``apply_rules`` does, and the rest by models of the URLs that the rules decide.

    Also adds ``block_probability``. Without a rule, a URL is blocked if that exceeds ``block_from``. A null URL
    scores as the empty one, and a long one is scored whole. Unless the rules both allow and block some URLs,
    the probability is 0.5, which allows. Repeated rows count and are returned each time; no rows give no rows.
    """
    ruled = apply_rules(pages, rules)
    chances = _predict_rejection_probabilities(
        ruled.select(_url_or_empty(), (F.col("verdict") == BLOCK).alias("rejected"))
    )
    found = lookup_join(
        ruled.select(_url_or_empty(), F.struct("*").alias("row")),
        chances,
        ["url"],
        "left",
    )
    scored = found.select(
        F.col("row").withField("block_probability", F.col("probability")).alias("row")
    )
    judged = F.coalesce(
        "verdict",
        F.when(F.col("block_probability") > block_from, BLOCK).otherwise(ALLOW),
    )
    return scored.select("row.*").withColumn("verdict", judged)


class UrlModel(NamedTuple):
    """The ``counts`` of each ``gram``, a context and the character after it, in ``accepted`` and ``rejected`` URLs.

    A character is predicted from up to ``order`` characters before it. Each context shifts the estimate of the
    next shorter one, which counts as ``smoothing`` observations. A context that both models together have seen
    fewer than ``min_context`` times is not used, so the order varies with the evidence.
    """

    counts: DataFrame
    order: int
    smoothing: float = 4.0
    min_context: int = 8

    @keeping_only_the_result
    def log_ratios(self, urls: DataFrame) -> DataFrame:
        """Each distinct ``url``, null as the empty one, with its ``score``.

        That is by how much it is likelier under the model of the rejected ones, in natural logarithms per character.
        """
        # A number stands in for the URL, which would otherwise be shuffled once for each of its characters.
        numbered = materialize(
            urls.select(_url_or_empty())
            .distinct()
            .withColumn("number", F.monotonically_increasing_id())
        )
        characters = numbered.select("number", _explode_ngrams(self.order))
        ratios = materialize(self._gram_ratios(characters.select("gram").distinct()))
        # Decimals add up alike in any order, so the partitioning has no effect on a score.
        mean = F.sum(F.col("ratio").cast("decimal(18, 12)")).cast("double") / F.count(
            "*"
        )
        scores = (
            lookup_join(characters, ratios, ["gram"])
            .groupBy("number")
            .agg(mean.alias("score"))
        )
        return numbered.join(scores, "number").drop("number")

    def _gram_ratios(self, longest: DataFrame) -> DataFrame:
        """The log ``ratio`` for the last character of each ``gram``, built up from the shortest context.

        Grams are distinct in every join, so no key has more rows than there are different characters.
        """
        context = F.expr("left(gram, length(gram) - 1)").alias("context")
        seen = self.counts.groupBy(context).agg(
            *[F.sum(kind).alias(f"seen_{kind}") for kind in URL_CLASSES]
        )
        used = seen.filter(
            F.col("seen_accepted") + F.col("seen_rejected") >= self.min_context
        )
        followed = (
            longest.select(_explode_suffixes(self.order))
            .distinct()
            .join(self.counts, "gram", "left")
        )
        evidence = materialize(
            followed.select("*", context)
            .join(used, "context", "left")
            .drop("context")
            .fillna(0)
        )

        def likelihood(kind: str, prior: Column) -> Column:
            # An unused context counts as never seen, and so as never followed by the character.
            total = F.col(f"seen_{kind}")
            return (
                (F.least(kind, total) + self.smoothing * prior)
                / (total + self.smoothing)
            ).alias(kind)

        uniform = F.lit(1 / ALPHABET_SIZE)
        chances = evidence.filter("length(gram) = 1").select(
            "gram", *[likelihood(kind, uniform) for kind in URL_CLASSES]
        )
        for length in range(1, self.order + 1):
            priors = chances.select(
                F.col("gram").alias("shorter"), F.struct(*URL_CLASSES).alias("prior")
            )
            grams = evidence.filter(F.length("gram") == length + 1).withColumn(
                "shorter", F.substring("gram", 2, length)
            )
            shifted = [likelihood(kind, F.col("prior")[kind]) for kind in URL_CLASSES]
            chances = grams.join(priors, "shorter").select("gram", *shifted)
        return chances.select(
            "gram", F.log(F.col("rejected") / F.col("accepted")).alias("ratio")
        )


def fit_url_model(urls: DataFrame, order: int = 6) -> UrlModel:
    """Count on the four fifths of the rows of ``url`` and non-null ``rejected`` that are not held out."""
    learned = (
        urls.filter("rejected IS NOT NULL")
        .select(_url_or_empty(), "rejected")
        .filter(~held_out(F.col("url")))
    )
    by_kind = (
        F.count_if(~F.col("rejected")).alias("accepted"),
        F.count_if("rejected").alias("rejected"),
    )
    longest = (
        learned.select("rejected", _explode_ngrams(order)).groupBy("gram").agg(*by_kind)
    )
    counts = (
        longest.select(_explode_suffixes(order), *URL_CLASSES)
        .groupBy("gram")
        .agg(*[F.sum(kind).alias(kind) for kind in URL_CLASSES])
    )
    return UrlModel(materialize(counts), order)


@keeping_only_the_result
def _predict_rejection_probabilities(urls: DataFrame) -> DataFrame:
    """Each distinct ``url`` with the ``probability`` that it is of the rejected kind, calibrated on held-out rows."""
    model = fit_url_model(urls)
    if not all(model.counts.agg(*map(F.max, URL_CLASSES)).first()):
        return urls.select("url").distinct().withColumn("probability", F.lit(0.5))

    scores = model.log_ratios(urls)
    scored = lookup_join(
        urls.filter(F.col("rejected").isNotNull() & held_out(F.col("url"))),
        scores,
        ["url"],
    )
    histogram = scored.groupBy(
        F.round(F.col("score") / SCORE_BIN_WIDTH) * SCORE_BIN_WIDTH, "rejected"
    ).count()
    slope, intercept = _fit_platt_scaling(
        np.array(sorted(histogram.collect()), float).reshape(-1, 3)
    )
    return scores.select(
        "url",
        (1 / (1 + F.exp(-slope * F.col("score") - intercept))).alias("probability"),
    )


def _url_or_empty() -> Column:
    return F.coalesce("url", F.lit("")).alias("url")


def _explode_ngrams(order: int) -> Column:
    """A row for each character of the lower-cased ``url`` and for its end, with the ``order`` characters before."""
    marked = F.concat(
        F.lit(START * order), F.lower(F.make_valid_utf8("url")), F.lit(END)
    )
    # One pass of a pattern finds them all, where each substring would count its way from the start of a long URL.
    return F.explode(
        F.regexp_extract_all(marked, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    ).alias("gram")


def _explode_suffixes(order: int) -> Column:
    """A row for the last character of ``gram`` with each of its contexts, from none to ``order`` characters."""
    return F.explode(
        F.array(
            *[F.substring("gram", -length, length) for length in range(1, order + 2)]
        )
    ).alias("gram")


def _fit_platt_scaling(histogram: np.ndarray, steps: int = 100) -> tuple[float, float]:
    """Slope and intercept by Platt's method, from rows of score, label and count.

    The targets stop short of 0 and 1, and a weak prior holds on to the plain ratio, so the fit is finite even
    if the scores separate the labels or there are none.
    """
    scores, labels, counts = histogram.T
    rejected = counts @ labels
    accepted = counts @ (1 - labels)
    targets = np.where(labels, (rejected + 1) / (rejected + 2), 1 / (accepted + 2))
    inputs = np.stack([scores, np.ones(len(scores))], axis=1)
    prior = np.array([1.0, 0.0])
    pull = 0.001
    fitted = np.zeros(2)
    for _ in range(steps):
        predicted = sigmoid(inputs @ fitted)
        gradient = inputs.T @ (counts * (predicted - targets)) + pull * (fitted - prior)
        curvature = (
            inputs.T * counts * predicted * (1 - predicted)
        ) @ inputs + pull * np.eye(2)
        fitted -= 0.5 * np.linalg.solve(curvature, gradient)
    return float(fitted[0]), float(fitted[1])
