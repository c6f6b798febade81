"""Report marts. Each aggregates sales by key, joins dimension attributes and ranks the results.

Ranks are unique: ties are broken by natural key, and null measures sort last. Each sale is one
order, and orders with a null total count in every average.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_money, revenue, weighted_mean
from tillhouse.functions.text import full_name
from tillhouse.operators.numbering import (
    asc_nulls_last,
    desc_nulls_last,
    add_row_numbers,
    add_group_row_numbers,
)
from tillhouse.warehouse.model import (
    CUSTOMER,
    DATE,
    PRODUCT,
    SELLER,
    STORE,
    SUPPLIER,
    Dimension,
)
from tillhouse.warehouse.star import StarSchema


def compute_member_totals(
    star: StarSchema, dimension: Dimension, *attributes: str
) -> DataFrame:
    """Return natural key, attributes, ``total_revenue``, ``units``, ``order_count`` and ``avg_check`` per member with sales."""
    totals = star.totals(dimension.key).selectExpr(
        dimension.key,
        "double(amount) AS total_revenue",
        "units",
        "orders AS order_count",
        "double(amount) / orders AS avg_check",
        *star.tallies,
    )
    return star.describe(totals, *dimension.natural_key, *attributes).drop(
        dimension.key
    )


def sales_by_product(star: StarSchema) -> DataFrame:
    """Return revenue, units and revenue rank for each product sold.

    Despite their names, ``avg_rating`` and ``total_reviews`` are the product's maximum values.
    """
    totals = compute_member_totals(
        star,
        PRODUCT,
        "product_category",
        "pet_category",
        "product_rating",
        "product_reviews",
    )
    report = totals.selectExpr(
        "product_name",
        "product_category",
        "pet_category",
        "product_brand",
        "total_revenue",
        "units AS total_quantity_sold",
        "product_rating AS avg_rating",
        "product_reviews AS total_reviews",
        *star.tallies,
    )
    return add_row_numbers(
        report,
        "revenue_rank",
        desc_nulls_last("total_revenue") + asc_nulls_last(*PRODUCT.key_order),
    )


def sales_by_customer(star: StarSchema) -> DataFrame:
    """Return spend, order count, average order value and spend rank for each customer with purchases."""
    totals = compute_member_totals(
        star, CUSTOMER, "customer_country", "customer_pet_type"
    ).drop("units")
    ranked = add_row_numbers(
        totals,
        "purchase_rank",
        desc_nulls_last("total_revenue") + asc_nulls_last(*CUSTOMER.key_order),
    )
    return ranked.select(
        full_name("customer_first_name", "customer_last_name").alias("customer_name"),
        "customer_email",
        "customer_country",
        F.col("customer_pet_type").alias("pet_type"),
        F.col("total_revenue").alias("total_purchases"),
        "order_count",
        "avg_check",
        "purchase_rank",
        *star.tallies,
    )


def sales_by_time(star: StarSchema) -> DataFrame:
    """Return revenue, order count, average order value and year-to-date revenue for each month with sales."""
    monthly_totals = (
        star.describe(star.totals(DATE.key), "year", "month")
        .groupBy("year", "month")
        .agg(
            sum_money("amount").alias("monthly_revenue"),
            F.sum("orders").alias("order_count"),
        )
    )
    return build_time_report(monthly_totals)


def build_time_report(monthly_totals: DataFrame) -> DataFrame:
    """Build the time mart from rows of ``year``, ``month``, ``monthly_revenue`` and ``order_count``.

    Any extra columns are kept at the end.
    """
    extra_columns = [
        name
        for name in monthly_totals.columns
        if name not in ("year", "month", "monthly_revenue", "order_count")
    ]
    monthly_revenue = F.col("monthly_revenue").cast("double")
    year_to_date = sum_money("monthly_revenue").over(
        Window.partitionBy("year").orderBy("month")
    )
    return monthly_totals.select(
        "year",
        "month",
        F.ceil(F.col("month") / 3).cast("int").alias("quarter"),
        monthly_revenue.alias("monthly_revenue"),
        "order_count",
        (monthly_revenue / F.col("order_count")).alias("avg_order_size"),
        year_to_date.cast("double").alias("cumulative_revenue_ytd"),
        *extra_columns,
    )


def sales_by_store(star: StarSchema) -> DataFrame:
    """Return revenue, order count, average order value and revenue rank for each store with sales."""
    store_columns = ("store_name", "store_city", "store_state", "store_country")
    totals = compute_member_totals(star, STORE, "store_state")
    report = totals.select(
        *store_columns, "total_revenue", "order_count", "avg_check", *star.tallies
    )
    return add_row_numbers(
        report,
        "revenue_rank",
        desc_nulls_last("total_revenue") + asc_nulls_last(*STORE.key_order),
    )


def sales_by_supplier(star: StarSchema) -> DataFrame:
    """Return revenue, mean product price, distinct product count and rank per supplier and product category.

    Each category a supplier sells appears as a ``main_category``, and suppliers with the same name and
    country are merged. The mean price is weighted by order count.
    """
    totals = star.totals(SUPPLIER.key, PRODUCT.key, reread=True)
    enriched = star.describe(
        totals,
        "supplier_name",
        "supplier_country",
        "product_category",
        "product_price",
        skewed=True,
    )
    group_columns = ("supplier_name", "supplier_country", "main_category")
    report = (
        enriched.withColumnRenamed("product_category", "main_category")
        .groupBy(*group_columns)
        .agg(
            revenue("amount").alias("total_revenue"),
            weighted_mean("product_price", "orders").alias("avg_product_price"),
            F.count_distinct(PRODUCT.key).alias("product_count"),
            *[F.sum(name).alias(name) for name in star.tallies],
        )
    )
    return add_row_numbers(
        report,
        "revenue_rank",
        desc_nulls_last("total_revenue") + asc_nulls_last(*group_columns),
    )


def product_quality(star: StarSchema) -> DataFrame:
    """Return rating, reviews, units and revenue for each product sold, ranked by rating and then revenue."""
    report = compute_member_totals(
        star, PRODUCT, "product_category", "product_rating", "product_reviews"
    ).selectExpr(
        "product_name",
        "product_category",
        "product_brand",
        "product_rating",
        "product_reviews",
        "units AS total_sales_volume",
        "total_revenue",
        *star.tallies,
    )
    sort_order = desc_nulls_last("product_rating", "total_revenue") + asc_nulls_last(
        *PRODUCT.key_order
    )
    return add_row_numbers(report, "quality_rank", sort_order)


def sales_by_seller(star: StarSchema) -> DataFrame:
    """Return each seller's revenue, order count, distinct customer count and revenue rank within their country."""
    totals = star.sales.groupBy(SELLER.key).agg(
        revenue("total_price").alias("total_revenue"),
        F.count("*").alias("order_count"),
        F.count_distinct(CUSTOMER.key).alias("customer_count"),
    )
    report = star.describe(totals, *SELLER.natural_key, "seller_country").selectExpr(
        *SELLER.to_table_names(*SELLER.natural_key),
        "seller_country",
        "total_revenue",
        "order_count",
        "total_revenue / order_count AS avg_check",
        "customer_count",
    )
    sort_order = desc_nulls_last("total_revenue") + asc_nulls_last(
        "email", "first_name", "last_name"
    )
    return add_group_row_numbers(report, "country_rank", ["seller_country"], sort_order)


class Mart(NamedTuple):
    """A mart definition: table name, build function, and revenue and rank column names."""

    table: str
    build: Callable[[StarSchema], DataFrame]
    revenue_column: str
    rank_column: str | None


PRODUCT_MART = Mart(
    "report_sales_by_product", sales_by_product, "total_revenue", "revenue_rank"
)
CUSTOMER_MART = Mart(
    "report_sales_by_customer", sales_by_customer, "total_purchases", "purchase_rank"
)
TIME_MART = Mart("report_sales_by_time", sales_by_time, "monthly_revenue", None)
STORE_MART = Mart(
    "report_sales_by_store", sales_by_store, "total_revenue", "revenue_rank"
)
SUPPLIER_MART = Mart(
    "report_sales_by_supplier", sales_by_supplier, "total_revenue", "revenue_rank"
)
QUALITY_MART = Mart(
    "report_product_quality", product_quality, "total_revenue", "quality_rank"
)
SELLER_MART = Mart(
    "report_sales_by_seller", sales_by_seller, "total_revenue", "country_rank"
)

# Marts written on every refresh. The seller mart is built on demand.
MARTS = (
    PRODUCT_MART,
    CUSTOMER_MART,
    TIME_MART,
    STORE_MART,
    SUPPLIER_MART,
    QUALITY_MART,
)
MART_TABLES = tuple(mart.table for mart in MARTS)
RANKED_MARTS = tuple(mart for mart in MARTS if mart.rank_column)
