"""The feed: the union of both sources, conformed to common types and defaults.

It is never persisted. The sources are columnar and each dimension reads different columns, so
projecting from the sources is cheaper than materializing a copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_sale_date
from tillhouse.functions.evaluation import with_pushdown_barrier
from tillhouse.operators.sets import union_all
from tillhouse.schemas import (
    DECIMAL_COLUMNS,
    SALE_COLUMNS,
    SOURCE_FILE,
    SOURCES,
    TEXT_COLUMNS,
    validate_schema,
)
from tillhouse.sources.dataset import read_staging
from tillhouse.warehouse.model import CUSTOMER, SELLER

# Nulls in these text columns are preserved and exclude the sale from the fact table.
NULLABLE_TEXT_COLUMNS = ("sale_date", *CUSTOMER.natural_key, *SELLER.natural_key)

# SQL literals that replace nulls. Numeric columns other than the review count have no default.
COLUMN_DEFAULTS = {
    **{name: "''" for name in TEXT_COLUMNS if name not in NULLABLE_TEXT_COLUMNS},
    "product_reviews": "0",
}


def union_sources(staging_a: DataFrame, staging_b: DataFrame) -> DataFrame:
    """Validate the schemas of both sources and union their rows, adding a ``source`` column.

    Decimal columns are cast to double; values are otherwise unchanged.
    """
    select_exprs = [
        f"double({name}) AS {name}" if name in DECIMAL_COLUMNS else name
        for name in SALE_COLUMNS
    ]
    tagged_dfs = []
    for source, df in zip(SOURCES, (staging_a, staging_b), strict=True):
        validate_schema(df, source.schema, source.table, also_allowed=[SOURCE_FILE])
        tagged_dfs.append(df.selectExpr(f"'{source.name}' AS source", *select_exprs))
    return union_all(tagged_dfs)


def conform_sales(sales: DataFrame) -> DataFrame:
    """Apply the feed's types and defaults to sale records. Other columns pass through."""

    def build_select_expr(name: str) -> str:
        if name in COLUMN_DEFAULTS:
            return f"coalesce({name}, {COLUMN_DEFAULTS[name]}) AS {name}"
        return f"double({name}) AS {name}" if name in DECIMAL_COLUMNS else f"`{name}`"

    return sales.selectExpr(*map(build_select_expr, sales.columns))


def build_feed(staging_a: DataFrame, staging_b: DataFrame) -> DataFrame:
    """Return one conformed row per staged row. Strings are not trimmed, case-normalized or parsed."""
    return conform_sales(union_sources(staging_a, staging_b))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feed from the two staging tables in a data directory."""
    return build_feed(*read_staging(spark, data_dir))


def filter_valid_dates(feed: DataFrame) -> DataFrame:
    """Return the rows with a valid sale date, adding the parsed date as ``sale_day``."""
    return feed.withColumn("sale_day", with_pushdown_barrier(parse_sale_date())).filter(
        F.col("sale_day").isNotNull()
    )


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def invalid_row_reason() -> Column:
    """Return the first failed check that needs no dimension lookup: 'date', 'customer_key', 'seller_key' or null."""
    return (
        F.when(parse_sale_date().isNull(), "date")
        .when(~all_not_null(CUSTOMER.natural_key), CUSTOMER.key)
        .when(~all_not_null(SELLER.natural_key), SELLER.key)
    )
