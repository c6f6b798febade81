"""Audits of the staged rows, to be run before a build."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_error_reason
from tillhouse.functions.money import to_money, revenue
from tillhouse.operators.sets import union_all
from tillhouse.schemas import (
    DECIMAL_COLUMNS,
    INTEGER_COLUMNS,
    SALE_COLUMNS,
    SOURCE_B,
    SOURCES,
    TEXT_COLUMNS,
)
from tillhouse.session import create_small_dataframe
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.model import CATEGORY, ENTITY_DIMENSIONS, PET, STORE, Dimension

BAD_DATES_TABLE = "bad_dates"


class InvalidDateError(ValueError):
    """Raised in strict mode when a sale date cannot be parsed."""


def quarantine_bad_dates(
    staged_df: DataFrame, quarantine_store: TableStore, strict: bool = False
) -> DataFrame:
    """Quarantine the full rows that lack a valid date, and summarize them by source and date string.

    In ``strict`` mode, any non-null invalid date raises ``InvalidDateError`` after the rows are written.
    """
    invalid_df = quarantine_store.replace(
        BAD_DATES_TABLE,
        staged_df.withColumn("reason", date_error_reason()).filter(
            "reason IS NOT NULL"
        ),
    )
    if strict and (
        invalid_row := invalid_df.select("source", "sale_date").dropna().first()
    ):
        raise InvalidDateError(
            f"Source {invalid_row.source} has the sale date {invalid_row.sale_date!r}; see {BAD_DATES_TABLE} in {quarantine_store.root}"
        )
    return invalid_df.groupBy("source", "sale_date", "reason").agg(
        F.count("*").alias("row_count"), revenue("sale_total_price").alias("revenue")
    )


def distinct_records(feed_df: DataFrame) -> DataFrame:
    """Deduplicate records on all 50 columns and count the copies in each source."""
    copy_counts = [
        F.count_if(F.col("source") == source.name).alias(f"copies_{source.name}")
        for source in SOURCES
    ]
    return feed_df.groupBy(*SALE_COLUMNS).agg(*copy_counts)


def profile_columns(staged_df: DataFrame) -> DataFrame:
    """Return row, null, default and exact distinct counts, plus max length or value range, per source and column.

    All statistics are derived from the value counts, so values are only counted once.
    Each type group is unpivoted separately so that large integers don't lose precision.
    """
    value = F.col("value")

    def count_values(
        columns: tuple[str, ...], default: str | int, metric: Column
    ) -> DataFrame:
        unpivoted_df = staged_df.select("source", *columns).unpivot(
            "source", None, "column_name", "value"
        )
        counts_df = unpivoted_df.groupBy("source", "column_name", "value").count()
        flags = (
            value.isNull().alias("is_null"),
            (value == default).alias("is_default"),
        )
        return counts_df.select("source", "column_name", "count", *flags, metric)

    # Zero-count placeholder rows keep every column in the profile even when a table is empty.
    placeholder_rows = [
        (source.name, name, 0) for source in SOURCES for name in SALE_COLUMNS
    ]
    value_counts_df = create_small_dataframe(
        staged_df.sparkSession,
        placeholder_rows,
        "source string, column_name string, count bigint",
    )
    for type_group_df in (
        count_values(TEXT_COLUMNS, "", F.length(value).alias("length")),
        count_values(INTEGER_COLUMNS, 0, value.cast("double").alias("number")),
        count_values(DECIMAL_COLUMNS, 0, value.alias("number")),
    ):
        value_counts_df = value_counts_df.unionByName(
            type_group_df, allowMissingColumns=True
        )
    return value_counts_df.groupBy("source", "column_name").agg(
        F.sum("count").alias("row_count"),
        F.expr("sum(if(is_null, count, 0))").alias("null_count"),
        F.expr("sum(if(is_default, count, 0))").alias("default_count"),
        F.count_if(~F.col("is_null")).alias("distinct_count"),
        F.max("length").alias("max_length"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )


def count_attribute_conflicts(feed_df: DataFrame) -> DataFrame:
    """Count, per attribute, the dimension members with conflicting values and those with no value.

    Null, '' and 0 are treated as missing. A conflict means that a column-wise maximum discards a value.
    """

    def count_values_per_member(dimension: Dimension) -> DataFrame:
        attribute_exprs = [
            (
                f"nullif({name}, '') AS {name}"
                if name in TEXT_COLUMNS
                else f"string(nullif({name}, 0)) AS {name}"
            )
            for name in dimension.attributes
        ]
        key_columns = list(dimension.natural_key)
        unpivoted_df = (
            feed_df.selectExpr(*key_columns, *attribute_exprs)
            .distinct()
            .unpivot(key_columns, None, "column_name", "value")
        )
        counts_df = unpivoted_df.groupBy(*key_columns, "column_name").agg(
            F.count_distinct("value").alias("known")
        )
        return counts_df.select(
            F.lit(dimension.name).alias("dimension"), "column_name", "known"
        )

    placeholder_rows = [
        (dimension.name, name, None)
        for dimension in ENTITY_DIMENSIONS
        for name in dimension.attributes
    ]
    placeholder_df = create_small_dataframe(
        feed_df.sparkSession,
        placeholder_rows,
        "dimension string, column_name string, known bigint",
    )
    return (
        union_all([placeholder_df, *map(count_values_per_member, ENTITY_DIMENSIONS)])
        .groupBy("dimension", "column_name")
        .agg(
            F.count("known").alias("members"),
            F.count_if(F.col("known") > 1).alias("conflicting_members"),
            F.count_if(F.col("known") == 0).alias("unknown_members"),
            F.zeroifnull(F.max("known")).alias("max_values"),
        )
    )


def audit_sale_totals(feed_df: DataFrame) -> DataFrame:
    """Compare each sale total with price times quantity, and sum both amounts per store and outcome.

    The ``outcome`` is 'return' for a negative quantity or total, and otherwise 'unknown' if either amount
    is unavailable. The rest are 'list_price', 'free', 'discount' or 'overcharge'. Source B writes a
    missing total as 0, so its zeros are ambiguous and are classified as 'free_or_missing'.
    """
    is_priced = (F.col("product_price") > 0) & (F.col("sale_quantity") != 0)
    list_amount = F.col("listed")
    paid_amount = to_money("sale_total_price")
    outcome = (
        F.when((F.col("sale_quantity") < 0) | (paid_amount < 0), "return")
        .when(list_amount.isNull() | paid_amount.isNull(), "unknown")
        .when(
            (paid_amount == 0) & (F.col("source") == SOURCE_B.name), "free_or_missing"
        )
        .when(paid_amount == list_amount, "list_price")
        .when(paid_amount == 0, "free")
        .when(paid_amount < list_amount, "discount")
        .otherwise("overcharge")
    )
    return (
        feed_df.withColumn(
            "listed",
            F.when(is_priced, to_money("product_price") * F.col("sale_quantity")),
        )
        .groupBy(*STORE.natural_key, outcome.alias("outcome"))
        .agg(
            F.count("*").alias("row_count"),
            revenue("listed").alias("list_value"),
            revenue("sale_total_price").alias("revenue"),
        )
    )


def count_member_overlap(feed_df: DataFrame) -> DataFrame:
    """Count, per dimension, the natural keys found only in source A, only in source B, and in both."""

    def count_overlap(dimension: Dimension) -> DataFrame:
        source_flags = [
            F.bool_or(F.col("source") == source.name).alias(f"in_{source.name}")
            for source in SOURCES
        ]
        members_df = feed_df.groupBy(*dimension.natural_key).agg(*source_flags)
        return members_df.selectExpr(
            f"'{dimension.name}' AS dimension",
            "count_if(NOT in_b) AS only_a",
            "count_if(NOT in_a) AS only_b",
            "count_if(in_a AND in_b) AS in_both",
        )

    return union_all(map(count_overlap, (*ENTITY_DIMENSIONS, PET, CATEGORY)))
