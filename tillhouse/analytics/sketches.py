"""Approximate aggregations over the full feed using mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import format_month
from tillhouse.session import materialize, get_shuffle_partitions
from tillhouse.warehouse.feed import all_not_null, filter_valid_dates
from tillhouse.warehouse.model import CUSTOMER, ENTITY_DIMENSIONS, Dimension

# 2^14 HyperLogLog buckets take at most 16 KiB and have a standard error of 0.8%.
SKETCH_BITS = 14
MAX_MERGE_PARTITIONS = 512
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
KEY_PARTS = ("key_1", "key_2", "key_3")


def build_buyer_sketches(feed: DataFrame) -> DataFrame:
    """Compute the ``row_count`` and a HyperLogLog ``sketch`` of distinct buyers per store country and ``month``.

    Sketches of new sales can be appended to an existing sketch table. Partial sketches are merged
    in two stages, so no single task has to merge all of a group's sketches.
    """
    purchases_df = filter_valid_dates(feed.filter(all_not_null(CUSTOMER.natural_key)))
    hashed_df = purchases_df.select(
        "store_country",
        format_month(F.col("sale_day")).alias("month"),
        F.xxhash64(*CUSTOMER.natural_key).alias("buyer"),
    )
    merge_bucket = (F.spark_partition_id() % MAX_MERGE_PARTITIONS).alias("branch")
    partial_sketches_df = (
        hashed_df.select("*", merge_bucket)
        .groupBy("store_country", "month", "branch")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("buyer", SKETCH_BITS).alias("sketch"),
        )
    )
    return partial_sketches_df.groupBy("store_country", "month").agg(
        F.sum("row_count").alias("row_count"), F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_distinct_buyers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct buyers per store country for each month, each year and overall (period 'all')."""
    period = F.explode(F.array("month", F.substring("month", 1, 4), F.lit("all")))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches_df.withColumn("period", period)
        .groupBy("store_country", "period")
        .agg(F.sum("row_count").alias("row_count"), estimate.alias("approx_buyers"))
    )


def estimate_sale_quantiles(feed: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of the sale total per store country and year."""
    estimates = F.percentile_approx(
        "sale_total_price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    totals_df = filter_valid_dates(feed.filter("sale_total_price IS NOT NULL")).select(
        "store_country", "sale_day", "sale_total_price"
    )
    return (
        _limit_partitions(totals_df)
        .groupBy("store_country", F.year("sale_day").alias("year"))
        .agg(
            F.count("*").alias("row_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def find_frequent_keys(feed: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find customers, sellers, products, stores and suppliers present in at least a ``min_support`` fraction of rows.

    The first pass builds a Misra-Gries summary of ``2 / min_support`` key hashes per dimension, which has no
    false negatives. The second pass counts total rows and rows per candidate key to remove false positives.
    """
    hashed_df = feed.select(
        *[
            F.xxhash64(*dimension.natural_key).alias(dimension.name)
            for dimension in ENTITY_DIMENSIONS
        ]
    )
    summaries = (
        _limit_partitions(hashed_df)
        .freqItems(hashed_df.columns, min_support / 2)
        .first()
    )

    def build_candidate_key(
        dimension: Dimension, candidate_hashes: list[int]
    ) -> Column:
        key_fields = [
            F.expr(part).alias(name)
            for part, name in zip((*dimension.natural_key, "string(NULL)"), KEY_PARTS)
        ]
        key = F.struct(F.lit(dimension.name).alias("dimension"), *key_fields)
        hash_literals = ", ".join(f"{value}L" for value in candidate_hashes) or "NULL"
        return F.when(
            F.expr(
                f"xxhash64({', '.join(dimension.natural_key)}) IN ({hash_literals})"
            ),
            key,
        )

    keys_df = feed.select(
        F.explode(
            F.array(*map(build_candidate_key, ENTITY_DIMENSIONS, summaries))
        ).alias("key")
    )
    counts_df = materialize(
        keys_df.groupBy("key").agg(F.count("*").alias("approx_rows"))
    )
    row_count = (counts_df.agg(F.sum("approx_rows")).first()[0] or 0) // len(
        ENTITY_DIMENSIONS
    )
    frequent_df = counts_df.filter(
        F.col("key").isNotNull()
        & (F.col("approx_rows") / max(row_count, 1) >= min_support)
    )
    return frequent_df.select("key.*", "approx_rows")


def _limit_partitions(projected_df: DataFrame) -> DataFrame:
    """Cap the partition count based on cluster size, since Spark merges a group's partial sketches in one place.

    Uses repartition rather than coalesce, which would make a retried task reread a large share of the input.
    """
    spark = projected_df.sparkSession
    max_partitions = max(
        get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism
    )
    return (
        projected_df.repartition(max_partitions)
        if projected_df.rdd.getNumPartitions() > max_partitions
        else projected_df
    )
