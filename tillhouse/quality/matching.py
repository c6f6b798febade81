"""Probabilistic record linkage of customer keys (Fellegi and Sunter, JASA 1969).

Candidate pairs match exactly on one field and approximately on another. Each field contributes a
match weight: the log-likelihood ratio of its comparison outcome for a match versus a non-match.
Agreement is adjusted for term frequency, so a shared placeholder email or a common name carries
little weight. Per-field error rates are estimated from the data by expectation maximisation (EM).

Surname, address and pet are not independent evidence, because a household shares them all. A match
is therefore tested against two alternative hypotheses: unrelated people, using all fields, and
members of the same household, using only the personal fields.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.evaluation import with_pushdown_barrier
from tillhouse.functions.text import fold_text
from tillhouse.operators.lookup import Lookup, lookup_join, lookup_all, measured
from tillhouse.operators.near_match import MAX_EDITS, find_similar_pairs
from tillhouse.session import (
    materialize,
    get_shuffle_partitions,
    materialize_to_parquet,
)
from tillhouse.warehouse.dimensions import merge_members
from tillhouse.warehouse.model import CUSTOMER


class FieldErrorRates(NamedTuple):
    """Probabilities that a field nearly matches or differs, given that both keys belong to the same person."""

    near: float
    different: float


# Initial EM estimates: people change email, surname and address, but rarely first name.
FIELD_ERROR_PRIORS = {
    "given_name": FieldErrorRates(near=0.08, different=0.005),
    "surname": FieldErrorRates(near=0.08, different=0.10),
    "email": FieldErrorRates(near=0.08, different=0.30),
    "postal_code": FieldErrorRates(near=0.01, different=0.10),
    "country": FieldErrorRates(near=0.005, different=0.03),
    "age": FieldErrorRates(near=0.50, different=0.01),
    "pet_name": FieldErrorRates(near=0.01, different=0.10),
    "pet_type": FieldErrorRates(near=0.005, different=0.07),
}

PERSONAL_FIELDS = ("given_name", "email", "age")
# Pseudo-count of matches given to the priors, which keeps the estimates stable on small datasets.
PRIOR_MATCHES = 200
EM_ITERATIONS = 5

# Each rule is (exact-match fields, fuzzy-match fields). The fuzzy fields may differ by two edits in total.
BLOCKING_RULES = (
    (("given_name",), ("email",)),
    (("email",), ("given_name", "surname")),
    (("email",), ("pet_name",)),
    (("postal_code",), ("given_name", "surname")),
    (("pet_name",), ("given_name", "surname")),
    (("postal_code", "pet_name"), ("given_name",)),
)

# Buckets are salted into tiles of about this many keys, to spread their pairs across tasks without dropping any.
KEYS_PER_TILE = 64
BUCKET_COLUMNS = ("block", "text")

MAX_AGE = 120
NEAR_AGE_YEARS = 4
# A random near match is assumed to be this many times as likely as a random exact match.
NEAR_VALUES = 8


def match_customers(
    feed_df: DataFrame, threshold: float = 0.9, review_from: float = 0.5
) -> DataFrame:
    """Return pairs of customer keys with their ``match_weight`` in bits, ``probability`` and ``is_match``.

    Every candidate pair from the blocking rules is scored, so n similar keys produce n(n - 1)/2 pairs.
    Non-matches with a probability below ``review_from`` are dropped. Each connected component of the
    matches represents one person.
    """
    profiles_df = materialize(_build_profiles(feed_df))
    population_size = max(profiles_df.count(), 1)
    comparisons_df = _compare_fields(
        _candidates(profiles_df), profiles_df, population_size
    )
    scored_df = _score_pairs(
        comparisons_df,
        _fit_error_rates(comparisons_df, population_size),
        population_size,
    )
    return scored_df.filter(F.col("probability") >= min(review_from, threshold)).select(
        *[
            F.col(f"key_{side}.{column}").alias(f"{CUSTOMER.columns[column]}_{side}")
            for side in (1, 2)
            for column in CUSTOMER.natural_key
        ],
        "match_weight",
        "probability",
        (F.col("probability") >= threshold).alias("is_match"),
    )


def _build_profiles(feed_df: DataFrame) -> DataFrame:
    """Build one ``profile`` struct per customer key, with fields as normalized text and '' for missing values.

    A middle name may appear in either name column, so only the first word of the first name and the
    last word of the last name are used.
    """
    plausible_age = F.when(
        F.col("customer_age").between(1, MAX_AGE), F.col("customer_age")
    )
    unsplit_fields = ("email", "postal_code", "country", "pet_name", "pet_type")
    profile = F.struct(
        F.struct(*CUSTOMER.key_order).alias("key"),
        F.substring_index(fold_text("customer_first_name"), " ", 1).alias("given_name"),
        F.substring_index(fold_text("customer_last_name"), " ", -1).alias("surname"),
        F.coalesce(F.col("customer_age").cast("string"), F.lit("")).alias("age"),
        *[fold_text(f"customer_{name}").alias(name) for name in unsplit_fields],
    )
    return merge_members(
        feed_df.withColumn("customer_age", plausible_age), CUSTOMER
    ).select(profile.alias("profile"))


def _candidates(profiles_df: DataFrame) -> DataFrame:
    """Return the distinct profile pairs that satisfy any blocking rule, ordered so that ``one`` < ``other``."""

    def build_blocking_key(
        rule_id: int, exact_fields: tuple[str, ...], fuzzy_fields: tuple[str, ...]
    ) -> Column:
        exact_values, fuzzy_values = (
            [F.col(f"profile.{name}") for name in names]
            for names in (exact_fields, fuzzy_fields)
        )
        block = F.concat_ws("|", F.lit(rule_id), *exact_values)
        text = F.concat_ws(" ", *fuzzy_values)
        is_complete = ~F.array_contains(F.array(*exact_values, *fuzzy_values), "")
        return F.when(is_complete, F.struct(block.alias("block"), text.alias("text")))

    blocking_keys = F.array(
        *[
            build_blocking_key(rule_id, *rule)
            for rule_id, rule in enumerate(BLOCKING_RULES)
        ]
    )
    keyed_df = materialize_to_parquet(
        profiles_df.select("profile", F.inline(blocking_keys)).filter(
            "block IS NOT NULL"
        )
    )
    bucket_sizes_df = materialize_to_parquet(
        keyed_df.groupBy(*BUCKET_COLUMNS)
        .count()
        .withColumn("tiles", F.ceil(F.col("count") / KEYS_PER_TILE))
    )
    with_tile_count_df = lookup_join(
        keyed_df, bucket_sizes_df.filter("tiles > 1"), BUCKET_COLUMNS, "left"
    ).fillna({"tiles": 1})
    tile_id = F.pmod(F.xxhash64("profile.key"), F.col("tiles")).alias("tile")
    tiles_df = materialize_to_parquet(
        with_tile_count_df.groupBy(*BUCKET_COLUMNS, tile_id).agg(
            F.collect_list("profile").alias("party")
        )
    )

    (tile_lookup,) = measured([Lookup(tiles_df, [*BUCKET_COLUMNS, "tile"])])
    lookups = [
        tile_lookup.renamed("block", f"text_{side}", f"tile_{side}", f"party_{side}")
        for side in (1, 2)
    ]
    tile_pairs_df = _build_tile_pairs(bucket_sizes_df)
    # A tile pair is small but explodes into many rows. An explicit partition count prevents AQE coalescing.
    pairs_df = (
        lookup_all(tile_pairs_df, lookups)
        .repartition(
            get_shuffle_partitions(profiles_df.sparkSession), *tile_pairs_df.columns
        )
        .select(F.explode("party_1").alias("one"), "party_2")
        .select("one", F.explode("party_2").alias("other"))
        .filter("one != other")
    )
    return materialize(
        pairs_df.selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other"
        ).distinct()
    )


def _build_tile_pairs(bucket_sizes_df: DataFrame) -> DataFrame:
    """Pair each tile with itself, the other tiles in its bucket, and all tiles in similar buckets."""
    tile_counts_df = bucket_sizes_df.select(*BUCKET_COLUMNS, "tiles")
    similar_buckets_df = find_similar_pairs(bucket_sizes_df, *BUCKET_COLUMNS).drop(
        "distance"
    )
    pairs_df = similar_buckets_df.union(
        bucket_sizes_df.filter("count > 1").select("block", "text", "text")
    )
    for side in (1, 2):
        with_tile_count_df = pairs_df.join(
            tile_counts_df.toDF("block", f"text_{side}", "tiles"),
            ["block", f"text_{side}"],
        )
        pairs_df = with_tile_count_df.withColumn(
            f"tile_{side}", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        ).drop("tiles")
    return materialize_to_parquet(
        pairs_df.filter("text_1 != text_2 OR tile_1 <= tile_2")
    )


def _compare_fields(
    pairs_df: DataFrame, profiles_df: DataFrame, population_size: int
) -> DataFrame:
    """Compare each candidate pair on the fields populated in both profiles.

    Each field gets a struct of the comparison ``outcome`` and the value's relative frequency (``chance``).
    """
    values_df = (
        profiles_df.select("profile.*")
        .select(*FIELD_ERROR_PRIORS)
        .unpivot([], None, "field", "value")
    )
    frequencies_df = materialize(
        values_df.groupBy("field", "value").count().filter("count > 1")
    )
    field_structs = ", ".join(
        f"struct('{name}' AS field, one.{name} AS value, other.{name} AS rival)"
        for name in FIELD_ERROR_PRIORS
    )
    field_pairs_df = pairs_df.selectExpr(
        "one.key AS key_1", "other.key AS key_2", f"inline(array({field_structs}))"
    )
    populated_df = lookup_join(
        field_pairs_df.filter("value != '' AND rival != ''"),
        frequencies_df,
        ["field", "value"],
        "left",
    )

    is_near_age = (
        F.abs(F.col("value").try_cast("int") - F.col("rival").try_cast("int"))
        <= NEAR_AGE_YEARS
    )
    is_near = F.when(F.col("field") == "age", is_near_age).otherwise(
        F.levenshtein("value", "rival", MAX_EDITS) >= 0
    )
    outcome = (
        F.when(F.col("value") == F.col("rival"), "equal")
        .when(is_near, "near")
        .otherwise("different")
    )
    comparison = F.struct(
        outcome.alias("outcome"),
        (F.coalesce("count", F.lit(1)) / population_size).alias("chance"),
    )
    pivot_exprs = [
        F.max(F.when(F.col("field") == name, F.col("finding"))).alias(name)
        for name in FIELD_ERROR_PRIORS
    ]
    return materialize(
        populated_df.withColumn("finding", comparison)
        .groupBy("key_1", "key_2")
        .agg(*pivot_exprs)
    )


def _fit_error_rates(
    comparisons_df: DataFrame, population_size: int
) -> dict[str, FieldErrorRates]:
    """Estimate per-field error rates with EM, weighting each pair's outcomes by its match probability."""

    def estimate_rate(name: str, outcome: str) -> Column:
        observed = F.col(name)["outcome"]
        weights = [
            F.when(condition, F.col("probability"))
            for condition in (observed == outcome, observed.isNotNull())
        ]
        outcome_weight, total_weight = (
            F.zeroifnull(F.sum(weight)) for weight in weights
        )
        return F.round(
            (
                outcome_weight
                + PRIOR_MATCHES * getattr(FIELD_ERROR_PRIORS[name], outcome)
            )
            / (total_weight + PRIOR_MATCHES),
            12,
        )

    rates = FIELD_ERROR_PRIORS
    rate_exprs = [
        F.array(*[estimate_rate(name, outcome) for outcome in FieldErrorRates._fields])
        for name in FIELD_ERROR_PRIORS
    ]
    for _ in range(EM_ITERATIONS):
        fitted_rates = (
            _score_pairs(comparisons_df, rates, population_size)
            .agg(*rate_exprs)
            .first()
        )
        rates = {
            name: FieldErrorRates(*pair)
            for name, pair in zip(FIELD_ERROR_PRIORS, fitted_rates, strict=True)
        }
    return rates


def _score_pairs(
    comparisons_df: DataFrame, rates: dict[str, FieldErrorRates], population_size: int
) -> DataFrame:
    """Add ``match_weight`` and ``probability``. The prior assumes one duplicate and one housemate per key."""

    def compute_field_weight(name: str) -> Column:
        outcome, frequency, (near_rate, different_rate) = (
            F.col(name)["outcome"],
            F.col(name)["chance"],
            rates[name],
        )
        return F.log2(
            F.when(outcome == "equal", (1 - near_rate - different_rate) / frequency)
            .when(
                outcome == "near",
                near_rate / F.least(NEAR_VALUES * frequency, F.lit(1.0)),
            )
            .when(outcome == "different", different_rate)
            .otherwise(1.0)
        )

    weight_fields = {
        "match_weight": FIELD_ERROR_PRIORS,
        "personal_weight": PERSONAL_FIELDS,
    }
    weighted_df = comparisons_df.withColumns(
        {
            name: F.round(sum(map(compute_field_weight, fields)), 6)
            for name, fields in weight_fields.items()
        }
    )
    non_match_odds = population_size * F.pow(2.0, -F.col("match_weight")) + F.pow(
        2.0, -F.col("personal_weight")
    )
    return weighted_df.withColumn(
        "probability", with_pushdown_barrier(1 / (1 + non_match_odds))
    )
