"""Standard reports. Most read a single mart and avoid scanning the fact table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import revenue
from tillhouse.operators.numbering import asc_nulls_last, desc_nulls_last
from tillhouse.warehouse import marts
from tillhouse.warehouse.model import CUSTOMER, PRODUCT
from tillhouse.warehouse.star import StarSchema

# Rating bands as (inclusive lower bound, label) pairs, in descending order: high, medium, low.
RATING_BANDS = ((4.0, "Высокий (4-5)"), (3.0, "Средний (3-4)"), (2.0, "Низкий (2-3)"))
# Fallback label (very low) for null ratings and ratings below every band.
LOWEST_RATING_BAND = "Очень низкий (<2)"


def customer_pet_links(star: StarSchema) -> DataFrame:
    """Return every customer with their pet's type and breed."""
    output_columns = ("first_name", "last_name", "country", "pet_type", "pet_breed")
    columns = [f"customer_{name}" for name in output_columns]
    return star.members(CUSTOMER, columns).select(*columns).toDF(*output_columns)


def product_category_links(star: StarSchema) -> DataFrame:
    """Return every product with its product category and pet category."""
    columns = ("product_name", "product_brand", "product_category", "pet_category")
    return (
        star.members(PRODUCT, columns)
        .select(*columns)
        .toDF("name", "brand", "category_name", "pet_category")
    )


def preview(df: DataFrame, count: int = 10) -> DataFrame:
    """Return up to ``count`` arbitrary rows for inspecting a large result, such as the link reports."""
    return df.limit(count)


def top_products(product_mart: DataFrame, count: int = 10) -> DataFrame:
    """Return the top products by revenue."""
    top_df = (
        product_mart.filter(F.col("revenue_rank") <= count)
        .orderBy("revenue_rank")
        .limit(count)
    )
    return top_df.select(
        "product_name",
        "product_category",
        "pet_category",
        "total_revenue",
        "total_quantity_sold",
    )


def revenue_by_category(product_mart: DataFrame) -> DataFrame:
    """Return revenue and units sold per product category, highest revenue first."""
    return (
        product_mart.groupBy("product_category")
        .agg(
            revenue("total_revenue").alias("category_revenue"),
            F.sum("total_quantity_sold").alias("category_qty"),
        )
        .orderBy(*desc_nulls_last("category_revenue"))
    )


def top_customers(customer_mart: DataFrame, count: int = 10) -> DataFrame:
    """Return the top customers by total spend."""
    top_df = (
        customer_mart.filter(F.col("purchase_rank") <= count)
        .orderBy("purchase_rank")
        .limit(count)
    )
    return top_df.select(
        "customer_name",
        "customer_country",
        "pet_type",
        "total_purchases",
        "order_count",
        "avg_check",
    )


def customers_by_country(customer_mart: DataFrame, count: int = 15) -> DataFrame:
    """Return the top customer countries by revenue, with the number of purchasing customers in each."""
    return (
        customer_mart.groupBy("customer_country")
        .agg(
            F.count("*").alias("customer_count"),
            revenue("total_purchases").alias("country_revenue"),
        )
        .orderBy(*desc_nulls_last("country_revenue"), "customer_country")
        .limit(count)
    )


def monthly_trend(time_mart: DataFrame) -> DataFrame:
    """Return the time mart in chronological order."""
    return time_mart.orderBy("year", "month")


def annual_revenue(time_mart: DataFrame) -> DataFrame:
    """Return revenue and order count per year, in chronological order."""
    return (
        time_mart.groupBy("year")
        .agg(
            revenue("monthly_revenue").alias("annual_revenue"),
            F.sum("order_count").alias("annual_orders"),
        )
        .orderBy("year")
    )


def top_stores(store_mart: DataFrame, count: int = 5) -> DataFrame:
    """Return the top stores by revenue."""
    top_df = (
        store_mart.filter(F.col("revenue_rank") <= count)
        .orderBy("revenue_rank")
        .limit(count)
    )
    return top_df.select(
        "store_name", "store_city", "store_country", "total_revenue", "avg_check"
    )


def stores_by_country(store_mart: DataFrame) -> DataFrame:
    """Return revenue and the number of stores with sales per country, highest revenue first."""
    return (
        store_mart.groupBy("store_country")
        .agg(
            revenue("total_revenue").alias("country_revenue"),
            F.count("*").alias("store_count"),
        )
        .orderBy(*desc_nulls_last("country_revenue"))
    )


def top_suppliers(supplier_mart: DataFrame, count: int = 5) -> DataFrame:
    """Return the top (supplier, category) pairs by revenue; a supplier may appear more than once."""
    return (
        supplier_mart.filter(F.col("revenue_rank") <= count)
        .orderBy("revenue_rank")
        .limit(count)
        .drop("revenue_rank")
    )


def suppliers_by_country(supplier_mart: DataFrame) -> DataFrame:
    """Return revenue per supplier country, highest first. ``supplier_count`` counts a supplier once per category."""
    return (
        supplier_mart.groupBy("supplier_country")
        .agg(
            F.count("*").alias("supplier_count"),
            revenue("total_revenue").alias("country_revenue"),
        )
        .orderBy(*desc_nulls_last("country_revenue"))
    )


def best_rated_products(quality_mart: DataFrame, count: int = 10) -> DataFrame:
    """Return the highest-rated products with sales. Unlike in ``quality_rank``, revenue is not a tiebreaker."""
    top_df = quality_mart.orderBy(
        *desc_nulls_last("product_rating"), *PRODUCT.key_order
    ).limit(count)
    return top_df.drop("product_reviews", "quality_rank")


def worst_rated_products(quality_mart: DataFrame, count: int = 10) -> DataFrame:
    """Return the lowest-rated products with sales. A rating of 0 is valid, and null ratings sort last."""
    bottom_df = quality_mart.orderBy(
        *asc_nulls_last("product_rating", *PRODUCT.key_order)
    ).limit(count)
    return bottom_df.drop("product_reviews", "total_revenue", "quality_rank")


def sales_by_rating_band(
    quality_mart: DataFrame,
    bands: Sequence[tuple[float, str]] = RATING_BANDS,
    lowest: str = LOWEST_RATING_BAND,
) -> DataFrame:
    """Return product count, revenue and average units sold per rating band, ordered by label."""
    rating_band = F.coalesce(
        *[F.when(F.col("product_rating") >= bound, label) for bound, label in bands],
        F.lit(lowest),
    )
    return (
        quality_mart.groupBy(rating_band.alias("rating_group"))
        .agg(
            F.count("*").alias("product_count"),
            revenue("total_revenue").alias("group_revenue"),
            (F.sum("total_sales_volume") / F.count("total_sales_volume")).alias(
                "avg_sales_volume"
            ),
        )
        .orderBy("rating_group")
    )


# Source mart for each report.
MART_BY_REPORT: dict[Callable[[DataFrame], DataFrame], marts.Mart] = {
    top_products: marts.PRODUCT_MART,
    revenue_by_category: marts.PRODUCT_MART,
    top_customers: marts.CUSTOMER_MART,
    customers_by_country: marts.CUSTOMER_MART,
    monthly_trend: marts.TIME_MART,
    annual_revenue: marts.TIME_MART,
    top_stores: marts.STORE_MART,
    stores_by_country: marts.STORE_MART,
    top_suppliers: marts.SUPPLIER_MART,
    suppliers_by_country: marts.SUPPLIER_MART,
    best_rated_products: marts.QUALITY_MART,
    worst_rated_products: marts.QUALITY_MART,
    sales_by_rating_band: marts.QUALITY_MART,
}
