"""Skew-aware many-to-one joins against lookup tables.

Each lookup table's size is estimated first. Tables that fit are broadcast, which avoids a shuffle.
The others use a shuffle join in which each hot key is salted in proportion to its share of the rows.
Two options reduce the shuffle size: replacing long keys with hashes, and a Bloom filter that
excludes rows which can't match.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.sets import union_all
from tillhouse.session import materialize, get_shuffle_partitions

# Spark compares its broadcast threshold with compressed file sizes. Lookup sizes are estimated
# uncompressed, so the threshold is scaled by this ratio, up to a hard limit.
COMPRESSION_RATIO = 6
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
BYTES_PER_FIELD = 16

# Fraction of rows sampled to detect hot keys. It affects partitioning only, never the join result.
SAMPLE_FRACTION = 0.02
# Hot keys are split into salt buckets, sized so that this many fill an average shuffle partition.
SALTS_PER_PARTITION = 8

# Maximum number of 64-bit words in a Bloom filter, and the bits each key sets within one word. The false positive
# rate is about 1% at 20 million keys and grows beyond that; the subsequent join is still exact.
BLOOM_WORDS = 1 << 22
BLOOM_BITS_PER_KEY = 5

HASH_FIELDS = ("high", "low")


class Lookup(NamedTuple):
    """A lookup table with at most one row per join key ``on``. Null keys never match.

    ``members`` is read more than once, so it should be stored or materialized. ``spread_by`` may name
    columns that distinguish rows with the same key, so that a hot key is salted even within a partition.
    ``size`` is the estimated size in bytes, set by ``measured``.
    """

    members: DataFrame
    on: Sequence[str]
    spread_by: Sequence[str] = ()
    size: int | None = None

    def renamed(self, *names: str) -> Lookup:
        """Return a copy with renamed columns, preserving the size estimate."""
        new_names = dict(zip(self.members.columns, names, strict=True))
        return self._replace(
            members=self.members.toDF(*names), on=[new_names[name] for name in self.on]
        )


def lookup_join(
    rows: DataFrame,
    members: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    few_rows: bool = False,
) -> DataFrame:
    """Join ``rows`` to one lookup table; ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'."""
    return lookup_all(rows, [Lookup(members, on)], how, few_rows)


def lookup_all(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    how: str = "inner",
    few_rows: bool = False,
    few_matches: bool = False,
    long_keys: bool = False,
) -> DataFrame:
    """Join ``rows`` to several lookup tables, each on columns that ``rows`` already has.

    Broadcast joins run first, so that their key columns can be pruned before any shuffle. Pass
    ``few_rows`` for an incremental batch: large lookups are then filtered to its keys instead of shuffled.
    Pass ``few_matches`` for a 'left' or 'left_anti' join in which most rows are unmatched: those rows are
    then scanned a second time instead of shuffled. Pass ``long_keys`` for string keys that aren't needed
    after the join: 128-bit hashes are then shuffled in their place.
    """
    threshold = _get_broadcast_threshold(rows.sparkSession)
    lookups = measured(lookups) if threshold >= 0 else lookups
    small = [
        lookup for lookup in lookups if threshold >= 0 and lookup.size <= threshold
    ]
    large = [lookup for lookup in lookups if threshold < 0 or lookup.size > threshold]
    if large and few_rows:
        return lookup_all(
            rows,
            [*small, *(_prune_lookup(rows, lookup) for lookup in large)],
            how,
            long_keys=long_keys,
        )
    input_rows = rows
    for lookup in small:
        rows = rows.join(F.broadcast(lookup.members), list(lookup.on), how)
    if not large:
        return rows
    spread_by = [name for lookup in lookups for name in (*lookup.on, *lookup.spread_by)]
    if few_matches:
        candidates, unmatched = _split_by_bloom_filters(rows, large)
        return _shuffled_joins(candidates, large, spread_by, how).unionByName(
            unmatched, allowMissingColumns=True
        )
    if long_keys and _hashes_are_unique(large):
        hash_cols, hashed_lookups = {}, []
        for index, lookup in enumerate(large):
            # Spark sorts numeric columns much faster than structs.
            hash_parts = {
                f"_digest_{index}_{field}": hash_key(lookup.on)[field]
                for field in HASH_FIELDS
            }
            hashed_lookups.append(
                Lookup(
                    lookup.members.withColumns(hash_parts).drop(*lookup.on),
                    list(hash_parts),
                )
            )
            hash_cols |= hash_parts
        sample = _sample_rows(input_rows).withColumns(hash_cols)
        return _shuffled_joins(
            rows.withColumns(hash_cols), hashed_lookups, spread_by, how, sample
        ).drop(*hash_cols)
    return _shuffled_joins(rows, large, spread_by, how)


def measured(lookups: Sequence[Lookup]) -> list[Lookup]:
    """Return the lookups with their estimated uncompressed ``size`` set. Reuse the result for repeated joins."""

    def build_size_expr(name: str, dtype: str) -> str:
        value_size = (
            f"8L * size(`{name}`)"
            if dtype == "array<bigint>"
            else f"octet_length(string(`{name}`))"
        )
        return f"{BYTES_PER_FIELD}L + coalesce({value_size}, 0)"

    def estimate_row_sizes(index: int, members: DataFrame) -> DataFrame:
        size_exprs = [build_size_expr(name, dtype) for name, dtype in members.dtypes]
        return members.selectExpr(
            f"{index} AS index", f"{' + '.join(size_exprs)} AS size"
        )

    sizes = [
        estimate_row_sizes(index, lookup.members)
        for index, lookup in enumerate(lookups)
        if lookup.size is None
    ]
    totals = (
        dict(union_all(sizes).groupBy("index").sum("size").collect()) if sizes else {}
    )
    return [
        lookup._replace(size=totals.get(index, lookup.size or 0))
        for index, lookup in enumerate(lookups)
    ]


def can_broadcast(members: DataFrame) -> bool:
    """Return whether a lookup join would broadcast this table."""
    threshold = _get_broadcast_threshold(members.sparkSession)
    return threshold >= 0 and measured([Lookup(members, [])])[0].size <= threshold


def hash_key(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash of the key columns, or null if any of them is null."""
    hash_parts = [
        F.xxhash64(F.lit(field), *columns).alias(field) for field in HASH_FIELDS
    ]
    return F.when(
        F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns)),
        F.struct(*hash_parts),
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the threshold in uncompressed bytes; negative if the session has broadcast joins disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"(-?\d+)([kmgt]?)", setting.strip().lower()).groups()
    threshold = int(number) * 1024 ** ("", "k", "m", "g", "t").index(unit)
    return min(COMPRESSION_RATIO * threshold, MAX_BROADCAST_BYTES)


def _prune_lookup(rows: DataFrame, lookup: Lookup) -> Lookup:
    keys = materialize(rows.select(*lookup.on).distinct())
    if measured([Lookup(keys, lookup.on)])[0].size > _get_broadcast_threshold(
        rows.sparkSession
    ):
        return lookup
    return Lookup(
        materialize(
            lookup.members.join(F.broadcast(keys), list(lookup.on), "left_semi")
        ),
        lookup.on,
    )


def _hashes_are_unique(lookups: Sequence[Lookup]) -> bool:
    hashes = union_all(
        lookup.members.select(
            F.lit(index).alias("index"), hash_key(lookup.on).alias("digest")
        )
        for index, lookup in enumerate(lookups)
    )
    return (
        hashes.dropna().groupBy("index", "digest").count().filter("count > 1").isEmpty()
    )


def _split_by_bloom_filters(
    rows: DataFrame, lookups: Sequence[Lookup]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches. Each filter is a table of its non-zero words."""
    with_bits, may_match = rows, F.lit(False)
    for index, lookup in enumerate(lookups):
        key_hash = F.xxhash64(
            *[F.col(name).cast(dict(rows.dtypes)[name]) for name in lookup.on]
        )
        word_index = F.pmod(F.shiftrightunsigned(key_hash, 32), F.lit(BLOOM_WORDS))
        bit_offsets = [
            F.shiftright(key_hash, 6 * bit).bitwiseAND(63).cast("int")
            for bit in range(BLOOM_BITS_PER_KEY)
        ]
        bits = [
            F.call_function("shiftleft", F.expr("1L"), offset) for offset in bit_offsets
        ]
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        words = lookup.members.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias(f"_bits_{index}")
        )
        with_bits = with_bits.withColumn("_word", word_index).join(
            F.broadcast(materialize(words)), "_word", "left"
        )
        may_match |= F.zeroifnull(f"_bits_{index}").bitwiseAND(mask) == mask
    return with_bits.filter(may_match).select(*rows.columns), with_bits.filter(
        ~may_match
    ).select(*rows.columns)


def _shuffled_joins(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    spread_by: Sequence[str],
    how: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Apply salted joins. Sampling computes every row, so a ``probe`` sampled before costly steps saves work."""
    hot_keys_per_lookup = _hot_keys(
        _sample_rows(rows) if probe is None else probe, lookups
    )
    # Unlike a random salt, this is deterministic across task retries. Adding the partition ID spreads
    # even exact duplicates, because each input partition sends them to the next salt bucket.
    rows = rows.withColumn(
        "_spread", F.hash(*spread_by).cast("bigint") + F.spark_partition_id()
    )
    for lookup, hot_keys in zip(lookups, hot_keys_per_lookup, strict=True):
        rows = _salted_join(rows, lookup, hot_keys, how)
    return rows.drop("_spread")


def _sample_rows(rows: DataFrame) -> DataFrame:
    return rows.sample(SAMPLE_FRACTION, seed=0)


def _hot_keys(
    probe: DataFrame, lookups: Sequence[Lookup]
) -> list[dict[int, list[int]]]:
    """Return each lookup's hot key hashes, grouped by their number of salts (a power of two).

    A key is hot if it overflows one salt bucket. The total bucket count is fixed, which bounds the number of hot keys.
    """
    num_buckets = SALTS_PER_PARTITION * get_shuffle_partitions(probe.sparkSession)
    hashes = F.array(*[F.xxhash64(*lookup.on) for lookup in lookups])
    counts = materialize(
        probe.select(F.posexplode(hashes).alias("index", "hash"))
        .groupBy("index", "hash")
        .count()
    )
    sample_size = counts.filter("index = 0").agg(F.sum("count")).first()[0] or 0
    rows_per_bucket = max(sample_size / num_buckets, 1)
    hot_keys = [defaultdict(list) for _ in lookups]
    for index, key_hash, count in sorted(
        counts.filter(F.col("count") > rows_per_bucket).collect()
    ):
        hot_keys[index][1 << math.ceil(math.log2(count / rows_per_bucket))].append(
            key_hash
        )
    return hot_keys


def _salted_join(
    rows: DataFrame, lookup: Lookup, hot_keys: Mapping[int, Sequence[int]], how: str
) -> DataFrame:
    """Run a shuffle join, salting hot keys by ``_spread`` and replicating their lookup rows for each salt."""
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in lookup.on)})"
    num_salts = F.lit(1)
    for count, hashes in hot_keys.items():
        hash_literals = ", ".join(f"{value}L" for value in hashes)
        num_salts = F.when(F.expr(f"{key_hash} IN ({hash_literals})"), count).otherwise(
            num_salts
        )
    # Key types must match for equal keys to hash to the same value on both sides.
    members = lookup.members.withColumns(
        {name: F.col(name).cast(dict(rows.dtypes)[name]) for name in lookup.on}
    )
    left = rows.withColumn("_salt", F.pmod("_spread", num_salts))
    right = members.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return left.join(right, [*lookup.on, "_salt"], how).drop("_salt")
