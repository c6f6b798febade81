"""Find all string pairs within edit distance 2 without an all-pairs comparison.

Two edits can't affect all three thirds of a string, so a match contains one of these segments
unchanged and at nearly the same position (Li et al., "Pass-Join", VLDB 2011). Each string is indexed
in one bucket per segment, and probes the buckets of the segments it could share with a string up to
two characters shorter. Only strings that share a bucket are compared.

Names often share a segment, which leads to oversized buckets. Removing that segment leaves
remainders that are still within two edits, so an oversized bucket is split again by the segments of
the remainder, until it is small or the remainder is too short. Splitting never loses a match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.sets import union_all
from tillhouse.session import materialize, materialize_to_parquet

MAX_EDITS = 2
MAX_BUCKET_SIZE = 128


def find_similar_pairs(
    df: DataFrame, group_col: str, text_col: str, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return similar but unequal strings per group, as ``group_col``, ``text_1`` < ``text_2`` and ``distance``.

    An edit inserts, deletes or replaces one code point. ``max_bucket_size`` affects performance only.
    """
    texts = materialize(
        df.select(F.col(group_col).alias("group"), F.col(text_col).alias("text"))
        .dropna()
        .distinct()
    )
    entries = _build_candidate_buckets(texts, max_bucket_size)
    index_entries = entries.filter("owner").selectExpr(
        "group", "bucket", "text AS other", "rest AS other_rest"
    )
    # Strings of equal length probe each other, so one direction is enough. Remainders are cheaper to
    # compare, and in the bucket of the unedited segment they have the same distance as the full strings.
    candidates = entries.join(index_entries, ["group", "bucket"]).filter(
        f"(surplus > 0 OR text < other) AND levenshtein(rest, other_rest, {MAX_EDITS}) >= 0"
    )
    scored_pairs = candidates.select(
        F.col("group").alias(group_col),
        F.least("text", "other").alias("text_1"),
        F.greatest("text", "other").alias("text_2"),
        F.levenshtein("text", "other", MAX_EDITS).alias("distance"),
    )
    return scored_pairs.filter("distance > 0").distinct()


def _build_candidate_buckets(texts: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return entries of ``group``, ``text``, ``bucket``, ``rest``, ``surplus`` and ``owner`` (false if probe-only)."""
    length_diff = F.explode(
        F.sequence(F.lit(0), F.least(F.lit(MAX_EDITS), F.length("text")))
    ).alias("surplus")
    entries = texts.select("*", length_diff).selectExpr(
        "*", "xxhash64(group) AS bucket", "text AS rest", "surplus = 0 AS owner"
    )
    finalized = []
    while True:
        entries = _split_by_thirds(entries)
        oversized = materialize(_find_oversized_buckets(entries, max_bucket_size))
        if oversized.isEmpty():
            return union_all(
                df.select(*entries.columns) for df in (*finalized, entries)
            )
        flagged = lookup_join(entries, oversized, ["bucket"], "left")
        finalized.append(flagged.filter("needed IS NULL"))
        entries = materialize_to_parquet(
            flagged.filter("needed").select(*entries.columns)
        )


def _find_oversized_buckets(entries: DataFrame, max_size: int) -> DataFrame:
    """Return the oversized buckets to split (``needed`` is true) or drop (``needed`` is false).

    A bucket without an index entry yields no pairs. Strings with the same first or last segment are
    already compared in that segment's bucket, so a later bucket with only such strings is redundant.
    """
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.max(F.when(F.col("owner"), F.length("rest"))).alias("owners_rest"),
        F.expr("(min(head) = max(head) OR min(tail) = max(tail)) IS TRUE").alias(
            "redundant"
        ),
    )
    flagged = bucket_stats.withColumn(
        "needed", F.expr("owners_rest IS NOT NULL AND NOT redundant")
    )
    return flagged.filter(
        f"size > {max_size} AND (NOT needed OR owners_rest > {MAX_EDITS})"
    ).select("bucket", "needed")


def _split_by_thirds(entries: DataFrame) -> DataFrame:
    """Assign each entry to one bucket per segment of ``rest``, and remove that segment from ``rest``.

    ``surplus`` is how much longer the entry is than the index entries it probes. The first segment can
    only match at the start and the last at the end; the middle one may be shifted by one character.
    """
    segment_shifts = [(0, "0"), (1, "-1"), (1, "0"), (1, "1"), (2, "surplus")]
    struct_exprs = ", ".join(
        f"named_struct('third', {segment}, 'shift', {shift})"
        for segment, shift in segment_shifts
    )
    segments = (
        entries.selectExpr(
            "*", "length(rest) - surplus AS span", f"inline(array({struct_exprs}))"
        )
        .filter("third != 1 OR shift >= surplus - 1")
        .selectExpr(
            "*",
            "int(span * third / 3) + shift AS start",
            "int(span * (third + 1) / 3) + shift AS stop",
        )
        .filter("start >= 0 AND stop <= span + surplus")
    )
    return segments.selectExpr(
        "group",
        "text",
        "surplus",
        "xxhash64(bucket, span, third, substr(rest, start + 1, stop - start)) AS bucket",
        "concat(substr(rest, 1, start), substr(rest, stop + 1)) AS rest",
        "owner AND shift = 0 AS owner",
        "if(third > 0, xxhash64(left(rest, int(span / 3))), NULL) AS head",
        "if(third = 1, xxhash64(right(rest, span - int(span * 2 / 3))), NULL) AS tail",
    )
