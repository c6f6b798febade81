"""Build audits: dropped sales, revenue reconciliation and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import format_month, parse_sale_date
from tillhouse.functions.money import sum_money
from tillhouse.operators.sets import union_all
from tillhouse.session import create_small_dataframe
from tillhouse.warehouse.fact import with_drop_reason
from tillhouse.warehouse.feed import conform_sales
from tillhouse.warehouse.model import FACT_TABLE, FACT_DIMENSIONS, SNOWFLAKED_DIMENSIONS

# Each foreign key is a (child table, referenced dimension) pair.
FOREIGN_KEYS = (
    *((FACT_TABLE, dimension) for dimension in FACT_DIMENSIONS),
    *((dimension.table, dimension.parent) for dimension in SNOWFLAKED_DIMENSIONS),
)


def lost_sales(staged_df: DataFrame) -> DataFrame:
    """Return the staged rows excluded from the fact table, with their original values and a drop ``reason``."""
    feed_df = conform_sales(staged_df.withColumn("as_staged", F.struct("*")))
    return (
        with_drop_reason(feed_df)
        .filter("reason IS NOT NULL")
        .select("as_staged.*", "reason")
    )


def reconcile_revenue(feed_df: DataFrame) -> DataFrame:
    """Return row counts and revenue for staged, fact and dropped rows, per source and month."""
    daily_totals_df = (
        with_drop_reason(feed_df)
        .groupBy("source", "sale_date", F.col("reason").isNotNull().alias("lost"))
        .agg(
            F.count("*").alias("row_count"),
            sum_money("sale_total_price").alias("amount"),
        )
    )

    def sum_totals(prefix: str, condition: Column) -> list[Column]:
        return [
            F.zeroifnull(F.sum(F.when(condition, F.col("row_count")))).alias(
                f"{prefix}_rows"
            ),
            F.zeroifnull(F.sum(F.when(condition, F.col("amount"))))
            .cast("double")
            .alias(f"{prefix}_revenue"),
        ]

    period = F.coalesce(format_month(parse_sale_date()), F.lit("unknown")).alias(
        "period"
    )
    return daily_totals_df.groupBy("source", period).agg(
        *sum_totals("staged", F.lit(True)),
        *sum_totals("fact", ~F.col("lost")),
        *sum_totals("lost", F.col("lost")),
    )


def check_referential_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count child, parent, orphaned child and unreferenced parent rows for each of the eight foreign keys.

    Keys from both sides are unioned and aggregated rather than joined, so skewed keys are partially
    aggregated before the shuffle. Null keys never match.
    """
    relationship_columns = ("child_table", "parent_table")
    key_dfs = [
        tables[table].selectExpr(
            f"'{child}' AS child_table",
            f"'{parent.table}' AS parent_table",
            f"bigint({parent.key}) AS key",
            f"{table == child} AS is_child",
        )
        for child, parent in FOREIGN_KEYS
        for table in (child, parent.table)
    ]
    placeholder_df = create_small_dataframe(
        tables[FACT_TABLE].sparkSession,
        [(child, parent.table, None, None) for child, parent in FOREIGN_KEYS],
        "child_table string, parent_table string, key bigint, is_child boolean",
    )
    key_counts_df = (
        union_all([placeholder_df, *key_dfs])
        .groupBy(*relationship_columns, "key")
        .agg(
            F.count_if(F.col("is_child")).alias("children"),
            F.count_if(~F.col("is_child")).alias("parents"),
        )
    )
    return key_counts_df.groupBy(*relationship_columns).agg(
        F.sum("children").alias("child_rows"),
        F.sum("parents").alias("parent_rows"),
        F.expr("sum(if(key IS NULL OR parents = 0, children, 0))").alias("orphan_rows"),
        F.expr("sum(if(key IS NULL OR children = 0, parents, 0))").alias(
            "unused_parents"
        ),
    )
