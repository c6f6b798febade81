"""Compare two warehouses, ignoring differences in surrogate key assignment.

Dimensions are matched on natural key. This also maps old surrogate keys to new ones, so the two fact tables
are compared on integer keys and only the differing rows are resolved to natural keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Lookup, lookup_all
from tillhouse.plans.checks import summarize_tables
from tillhouse.session import run_concurrently, materialize_to_parquet
from tillhouse.sources.filesystem import SharedPath
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.model import (
    DIMENSIONS,
    FACT_TABLE,
    FACT_DIMENSIONS,
    FACT_KEYS,
    MEASURES,
    Dimension,
)
from tillhouse.warehouse.star import StoredStar

CHANGE_TYPES = ("same", "changed", "removed", "added")


def compare_warehouses(
    old: TableStore, new: TableStore, diff_store: TableStore
) -> DataFrame:
    """Count the same, changed, removed and added rows in the eight dimensions and the fact table (null-safe).

    Writes one diff table per input table to ``diff_store``, with the change type in ``change``. Dimension diffs
    contain the natural key and the ``old`` and ``new`` attributes. Fact rows are compared on every column except
    the sale key, so they are never 'changed'; their diff contains natural keys, measures and the number of
    ``rows`` removed or added.
    """
    roots = [
        SharedPath(old.spark, store.root).qualified()
        for store in (diff_store, old, new)
    ]
    if roots[0] in roots[1:]:
        raise ValueError("The differences must be stored outside both warehouses")
    star_schemas = StoredStar.of(old), StoredStar.of(new)
    member_matches = dict(
        run_concurrently(
            old.spark,
            lambda dimension: (dimension, _match_members(*star_schemas, dimension)),
            DIMENSIONS,
        )
    )
    sales = _compare_sales(*star_schemas, member_matches)

    is_different = F.col("change") != "same"
    diffs = {
        dimension.table: df.filter(is_different).drop("old_key", "common_key")
        for dimension, df in member_matches.items()
    }
    natural_key_lookups = [
        Lookup(
            member_matches[dimension].selectExpr(
                f"common_key AS {dimension.key}", *dimension.natural_key
            ),
            [dimension.key],
        )
        for dimension in FACT_DIMENSIONS
    ]
    diffs[FACT_TABLE] = lookup_all(
        sales.filter(is_different), natural_key_lookups, "left"
    ).drop(*FACT_KEYS)
    with diff_store.change() as txn:
        run_concurrently(old.spark, lambda name: txn.replace(name, diffs[name]), diffs)

    changes = {
        dimension.table: df.selectExpr("change", "1L AS rows")
        for dimension, df in member_matches.items()
    }
    counts = [
        F.expr(f"sum(if(change = '{change_type}', rows, 0)) AS {change_type}_rows")
        for change_type in CHANGE_TYPES
    ]
    return summarize_tables(
        old.spark, changes | {FACT_TABLE: sales.select("change", "rows")}, *counts
    ).drop("row_count")


def _match_members(old: StoredStar, new: StoredStar, dimension: Dimension) -> DataFrame:
    """Full outer join members on natural key. ``common_key`` is the new key, or the negated old key if removed."""

    def select_members(star: StoredStar, side: str) -> DataFrame:
        columns = (*dimension.natural_key, *dimension.attributes)
        surrogate_key = F.col(dimension.key).cast("bigint").alias(f"{side}_key")
        natural_key = F.struct(*dimension.natural_key).alias("member")
        return star.members(dimension, columns).select(
            natural_key, surrogate_key, F.struct(*columns).alias(side)
        )

    change_type = (
        F.when(F.col("new").isNull(), "removed")
        .when(F.col("old").isNull(), "added")
        .when(F.col("old") == F.col("new"), "same")
        .otherwise("changed")
    )
    joined = (
        select_members(old, "old")
        .join(select_members(new, "new"), "member", "full")
        .withColumn("change", change_type)
    )
    versions = [
        F.when(F.col("change") != "same", F.col(side)).alias(side)
        for side in ("old", "new")
    ]
    common_key = F.coalesce("new_key", -F.col("old_key")).alias("common_key")
    return materialize_to_parquet(
        joined.select("member.*", "change", *versions, "old_key", common_key)
    )


def _compare_sales(
    old: StoredStar, new: StoredStar, member_matches: dict[Dimension, DataFrame]
) -> DataFrame:
    """Return each distinct sale, mapped to common keys, with its number of ``rows`` per ``change`` type."""
    columns = (*FACT_KEYS, *MEASURES.values())
    common_key_lookups = [
        Lookup(
            member_matches[dimension]
            .select("old_key", "common_key")
            .toDF(dimension.key, f"common_{dimension.key}"),
            [dimension.key],
            ["sale_key"],
        )
        for dimension in FACT_DIMENSIONS
    ]
    common_keys = {key: F.col(f"common_{key}") for key in FACT_KEYS}
    remapped_sales = lookup_all(old.sales, common_key_lookups, "left").withColumns(
        common_keys
    )
    all_sales = remapped_sales.select(*columns, F.lit(True).alias("is_old")).union(
        new.sales.select(*columns, F.lit(False))
    )
    counts = all_sales.groupBy(*columns).agg(
        F.expr("count_if(is_old) AS before"), F.expr("count_if(NOT is_old) AS after")
    )

    def build_change_struct(change_type: str, count_expr: str) -> Column:
        return F.struct(
            F.lit(change_type).alias("change"), F.expr(count_expr).alias("rows")
        )

    changes = map(
        build_change_struct,
        ("same", "removed", "added"),
        ("least(before, after)", "before - after", "after - before"),
    )
    return materialize_to_parquet(
        counts.select(*columns, F.inline(F.array(*changes))).filter("rows > 0")
    )
