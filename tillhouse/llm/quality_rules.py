"""Quality filtering based on distribution divergence, using only built-in Spark functions.

Ordinary prose in a given language has a typical distribution of character classes and common words. Each document's
two histograms are compared with its language profile by Jensen-Shannon distance, from 0 (identical) to 1 (disjoint).
Short documents have more sampling noise, so thresholds are relaxed for shorter texts and the shortest are not scored.

Building the profiles takes one pre-aggregated word count over the corpus. Applying the rules is a per-row projection.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.evaluation import with_pushdown_barrier
from tillhouse.llm.scratch import materialize
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.numbering import top_k_per_group

WHITE_SPACE = r"\x20\x09-\x0D"
LOWER_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
SYMBOLS = "#*$%&|<>"
# Character classes other than lowercase or caseless letters. An extra catch-all class covers everything else.
CHARACTER_CLASSES = (SYMBOLS, r"\p{Lu}\p{Lt}", r"\p{N}", r".,;:'\x22()\-", "!?")
# Inclusive upper bounds of the frequency-rank bands for common words. By Zipf's law the bands are about equally
# frequent, so even a short text can populate all of them.
RANK_BANDS = (1, 2, 4, 8, 16, 32)
UNKNOWN_LANGUAGE = "und"
WINDOW_WORDS = 3


def build_language_profiles(documents: DataFrame, min_words: int = 1000) -> DataFrame:
    """Compute ``common_words``, ``word_shares`` and ``class_shares`` over all documents of each ``lang``.

    The last word share covers all remaining words. Documents with a null ``lang`` are grouped under 'und', which
    may mix languages and so has null word shares. Languages with fewer than ``min_words`` words are omitted.
    """
    words = documents.select(
        _language_or_default(F.col("lang")).alias("lang"),
        F.explode(_split_words(F.col("text"))).alias("word"),
    )
    word_counts = materialize(words.groupBy("lang", "word").count())

    class_counts = _with_character_classes(
        word_counts.withColumn("text", F.col("word")), F.length("word")
    )
    class_sums = [
        F.sum(F.col("classes")[index] * F.col("count"))
        for index in range(len(CHARACTER_CLASSES) + 2)
    ]
    class_shares = F.array(
        *[
            class_sum / F.sum(F.length("word") * F.col("count"))
            for class_sum in class_sums
        ]
    )
    totals = class_counts.groupBy("lang").agg(
        F.sum("count").alias("total"), class_shares.alias("class_shares")
    )

    alphabetic_words = word_counts.filter(F.col("word").rlike(r"^[\p{L}\p{M}']+\z"))
    top_words = top_k_per_group(
        alphabetic_words,
        "rank",
        ["lang"],
        [F.desc("count"), F.asc("word")],
        RANK_BANDS[-1],
    )
    word_stats = top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias(
            "common_words"
        ),
        F.array(
            *[
                F.sum(F.when(F.col("rank") <= max_rank, F.col("count")))
                for max_rank in RANK_BANDS
            ]
        ).alias("up_to_band"),
    )
    band_counts = _counts_per_band(F.col("up_to_band"), F.col("total"))
    is_known_language = F.col("lang") != UNKNOWN_LANGUAGE
    word_shares = F.when(
        is_known_language,
        F.transform(band_counts, lambda count: count / F.col("total")),
    ).alias("word_shares")
    profiles = totals.filter(F.col("total") >= min_words).join(word_stats, "lang")
    return materialize(
        profiles.select("lang", "common_words", word_shares, "class_shares")
    )


@dataclass(frozen=True)
class DivergenceRules:
    """Quality rules that keep a document if it passes the base rules and both distance thresholds.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` in repeated trigrams.
    Each threshold is raised by ``chance / sqrt(n)``, where ``n`` is the number of characters or words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.27
    max_word_distance: float = 0.2
    chance: float = 0.9

    def judge(self, documents: DataFrame, profiles: DataFrame) -> DataFrame:
        """Add quality metrics and pass/fail flags, replacing columns with the same names and preserving the rest.

        Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank duplicates
        of an earlier line), ``n_repeat_words``, ``base_failed``, ``kept``, ``class_distance`` and ``word_distance``.

        Null or empty text has no words and fails. A distance is null, and does not cause rejection, below ``min_words``
        words or if the language has no profile. A null ``lang`` is treated as 'und'. Long texts are not truncated.
        Rows are evaluated independently, including duplicates, and empty input produces empty output.
        """
        aliases = {
            name: f"given_{index}" for index, name in enumerate(documents.columns)
        }
        df = documents.toDF(*aliases.values()).withColumns(
            {
                "lang": _language_or_default(F.col(aliases["lang"])),
                "text": F.coalesce(aliases["text"], F.lit("")),
            }
        )
        df = lookup_join(
            df,
            profiles.withColumn("common_words", F.array_join("common_words", ",")),
            ["lang"],
            "left",
        )
        # The inline generators turn each step's results into plain columns, so later lambdas and filters don't recompute them.
        df = _with_text_metrics(df).select(
            *aliases.values(),
            "word_shares",
            "class_shares",
            F.inline(F.array("measures")),
        )

        has_min_words = F.col("n_words") >= self.min_words
        class_distance = jensen_shannon_distance(
            _normalize_counts("classes", "word_chars"), F.col("class_shares")
        )
        word_distance = jensen_shannon_distance(
            _normalize_counts("bands", "n_words"), F.col("word_shares")
        )
        distances = F.when(
            has_min_words,
            F.struct(
                class_distance.alias("class_distance"),
                word_distance.alias("word_distance"),
            ),
        )
        df = df.select("*", F.inline(F.array(distances)))

        base_failed = ~has_min_words | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col("n_words")
        )
        diverges = self._exceeds(
            "class_distance", self.max_class_distance, "word_chars"
        )
        diverges |= self._exceeds("word_distance", self.max_word_distance, "n_words")
        added_columns = [
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ]
        added_columns += ["class_distance", "word_distance"]
        passthrough_columns = [
            F.col(alias).alias(name)
            for name, alias in aliases.items()
            if name.lower() not in added_columns
        ]
        return df.withColumns(
            {"base_failed": base_failed, "kept": ~base_failed & ~diverges}
        ).select(*passthrough_columns, *added_columns)

    def _exceeds(
        self, distance_column: str, threshold: float, count_column: str
    ) -> Column:
        tolerance = F.try_divide(F.lit(self.chance), F.sqrt(count_column))
        return F.coalesce(F.col(distance_column) > threshold + tolerance, F.lit(False))


def jensen_shannon_distance(left_probs: Column, right_probs: Column) -> Column:
    """Return the Jensen-Shannon distance between probability arrays over the same bins, or null if either is null."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(
        left_probs, right_probs, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2
    )
    return F.sqrt(
        F.abs(F.aggregate(terms, F.lit(0.0), lambda total, term: total + term))
    )


def _normalize_counts(counts_column: str, total_column: str) -> Column:
    return F.transform(counts_column, lambda count: F.try_divide(count, total_column))


def _counts_per_band(cumulative_counts: Column, total: Column) -> Column:
    """Convert cumulative word counts to per-band counts, with a final entry for words beyond the last band."""
    bounds = [
        F.lit(0),
        *[cumulative_counts[band] for band in range(len(RANK_BANDS))],
        total,
    ]
    return F.array(*[upper - lower for lower, upper in pairwise(bounds)])


def _language_or_default(lang: Column) -> Column:
    return F.coalesce(lang, F.lit(UNKNOWN_LANGUAGE))


def _split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, normalized to spaces because a literal split is several times faster than a regex."""
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _with_character_classes(df: DataFrame, word_chars: Column) -> DataFrame:
    """Add per-class character counts as ``classes``. One pass strips most of ``text`` so each class scans only the rest."""
    df = df.withColumn(
        "rare",
        with_pushdown_barrier(
            F.regexp_replace("text", f"[a-z{WHITE_SPACE}{LOWER_LETTERS}]+", "")
        ),
    )
    class_counts = [
        F.length(F.regexp_replace("rare", f"[^{char_class}]+", ""))
        for char_class in CHARACTER_CLASSES
    ]
    other_count = F.length(
        F.regexp_replace("rare", f"[{''.join(CHARACTER_CLASSES)}]+", "")
    )
    return df.withColumn(
        "classes",
        F.array(*class_counts, other_count, word_chars - F.length("rare")).cast(
            "array<long>"
        ),
    )


def _with_text_metrics(df: DataFrame) -> DataFrame:
    """Add a ``measures`` struct column holding all count metrics for ``text``."""
    df = df.withColumn("words", with_pushdown_barrier(_split_words(F.col("text"))))
    df = df.withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
    df = _with_character_classes(df, F.col("word_chars"))
    ranks = F.array_remove(
        F.transform("words", lambda word: F.find_in_set(word, F.col("common_words"))), 0
    )
    cumulative_counts = F.transform(
        F.lit(list(RANK_BANDS)),
        lambda max_rank: F.size(F.filter("ranks", lambda rank: rank <= max_rank)),
    )
    df = df.withColumn("ranks", with_pushdown_barrier(ranks)).withColumn(
        "up_to_band", cumulative_counts
    )
    df = df.withColumn(
        "lines",
        F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")),
    )
    df = df.withColumn(
        "windows", with_pushdown_barrier(_sorted_windows(F.col("words")))
    )
    metrics = F.struct(
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        F.col("classes")[0].alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        _count_words_in_repeats(F.col("windows")).cast("long").alias("n_repeat_words"),
        "classes",
        _counts_per_band(F.col("up_to_band"), F.size("words")).alias("bands"),
    )
    return df.withColumn("measures", metrics)


def _sorted_windows(words: Column) -> Column:
    """Return all trigrams of ``words`` with their ``start`` positions, sorted so that duplicates are adjacent."""
    num_windows = F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0))
    windows = F.arrays_zip(
        *[F.slice(words, 1 + offset, num_windows) for offset in range(WINDOW_WORDS)]
    )
    starts = F.slice(F.sequence(F.lit(0), num_windows), 1, num_windows)
    return F.sort_array(F.arrays_zip(windows.alias("words"), starts.alias("start")))


def _count_words_in_repeats(windows: Column) -> Column:
    def get_repeated_positions(window: Column, index: Column) -> Column:
        next_window = F.get(windows, index + 1)
        positions = [
            ngram["start"] + offset
            for ngram in (window, next_window)
            for offset in range(WINDOW_WORDS)
        ]
        return F.when(window["words"] == next_window["words"], F.array(*positions))

    return F.size(
        F.array_distinct(
            F.flatten(F.array_compact(F.transform(windows, get_repeated_positions)))
        )
    )
