"""Dimension tables: one row per natural key, with gapless surrogate keys."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    calendar_parts,
    date_key,
    date_error_reason,
    parse_sale_date,
)
from tillhouse.operators.lookup import Lookup, lookup_all
from tillhouse.operators.numbering import asc_nulls_last, add_row_numbers
from tillhouse.operators.survivorship import aggregate_max_per_key
from tillhouse.session import run_concurrently, materialize
from tillhouse.warehouse.model import DATE, Dimension


def summarize_date_strings(feed: DataFrame) -> DataFrame:
    """Return each distinct ``sale_date`` string with its ``row_count`` and, if it is invalid, the ``reason``."""
    return (
        feed.groupBy("sale_date")
        .agg(F.count("*").alias("row_count"))
        .withColumn("reason", date_error_reason())
    )


def build_date_dimension(df: DataFrame) -> DataFrame:
    """Build one row per distinct date in ``sale_date``, plus one row of nulls if any date is missing or invalid."""
    dates = df.select(parse_sale_date().alias("full_date")).distinct()
    full_date = F.col("full_date")
    return dates.withColumns(
        {DATE.key: date_key(full_date), **calendar_parts(full_date)}
    ).select(DATE.key, *DATE.columns)


def merge_members(feed: DataFrame, dimension: Dimension) -> DataFrame:
    """Aggregate to one row per natural key with the maximum of each attribute, keeping feed column names."""
    return aggregate_max_per_key(feed, dimension.natural_key, dimension.attributes)


def assign_surrogate_keys(
    members: DataFrame,
    dimension: Dimension,
    parent_table: DataFrame | None = None,
    after: int = 0,
) -> DataFrame:
    """Convert merged members to dimension rows with surrogate keys starting at ``after + 1``.

    Column-wise maxima can produce a pet or category that appears in no source row. Such a member
    has no matching parent and is dropped before keys are assigned.
    """
    foreign_keys = []
    if dimension.parent:
        members = lookup_all(
            members, [build_key_lookup(parent_table, dimension.parent)]
        )
        foreign_keys = [dimension.parent.key]
    members = members.select(*dimension.columns, *foreign_keys)
    numbered = add_row_numbers(
        members, dimension.key, asc_nulls_last(*dimension.key_order), after
    )
    return numbered.selectExpr(
        dimension.key, *dimension.to_table_names(*dimension.columns), *foreign_keys
    )


def build_dimension(
    feed: DataFrame,
    dimension: Dimension,
    build_parent: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Build a dimension table. Any parent table is built concurrently, using ``build_parent`` if provided."""
    members = merge_members(feed, dimension)
    if not dimension.parent:
        return assign_surrogate_keys(members, dimension)
    steps = (
        partial(materialize, members),
        build_parent or partial(build_dimension, feed, dimension.parent),
    )
    members, parent_table = run_concurrently(
        feed.sparkSession, lambda step: step(), steps
    )
    return assign_surrogate_keys(members, dimension, parent_table)


def find_orphaned_members(feed: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the materialized natural keys of members that are excluded because they have no matching parent.

    If a member's column-wise maxima occur together in one of its own rows, they equal its maximum struct.
    Only the remaining members need to be checked against all parent keys in the feed.
    """
    natural_key = dimension.natural_key
    parent_natural_key = dimension.parent.natural_key
    merged = feed.groupBy(*natural_key).agg(
        F.max(F.struct(*parent_natural_key)).alias("greatest_row"),
        *[F.max(name).alias(name) for name in parent_natural_key],
    )
    candidates = merged.withColumn("parent", F.struct(*parent_natural_key)).filter(
        "parent != greatest_row"
    )
    # Build the struct join key after the distinct so both sides get a plain shuffle and AQE can split skewed partitions.
    parents = (
        feed.select(*parent_natural_key)
        .distinct()
        .select(F.struct(*parent_natural_key).alias("parent"))
    )
    return materialize(
        candidates.join(parents, "parent", "left_anti").select(*natural_key)
    )


def build_key_lookup(table: DataFrame, dimension: Dimension) -> Lookup:
    """Build a lookup from the feed's natural key to the dimension table's surrogate key."""
    members = table.selectExpr(
        dimension.key, *dimension.to_feed_names(*dimension.natural_key)
    )
    return Lookup(members, dimension.natural_key)
