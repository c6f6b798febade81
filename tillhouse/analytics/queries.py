"""Entry points that run the analytical queries against a data directory.

A data directory contains no warehouse, so each call derives only what it needs from staging. To query a
stored warehouse, pass its marts or a ``StoredStar`` directly to the underlying functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers, reports, sketches, stores
from tillhouse.plans.temporary import create_warehouse_with_mart
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.feed import read_feed
from tillhouse.warehouse.star import StagedStar, load_star_schema


def customer_pet_links(
    spark: SparkSession,
    data_dir: str,
    preview: bool = False,
    warehouse: TableStore | None = None,
) -> DataFrame:
    """Return customers with their pet type; ``preview`` limits the result to ten rows.

    With a stored ``warehouse``, this joins on ``pet_key``. Otherwise it derives the same rows from staging.
    """
    links_df = reports.customer_pet_links(load_star_schema(spark, data_dir, warehouse))
    return reports.preview(links_df) if preview else links_df


def product_category_links(
    spark: SparkSession,
    data_dir: str,
    preview: bool = False,
    warehouse: TableStore | None = None,
) -> DataFrame:
    """Return products with their category; ``preview`` limits the result to ten rows.

    With a stored ``warehouse``, this joins on ``category_key``. Otherwise it derives the same rows from staging.
    """
    links_df = reports.product_category_links(
        load_star_schema(spark, data_dir, warehouse)
    )
    return reports.preview(links_df) if preview else links_df


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue from the product mart."""
    return _run_mart_report(spark, data_dir, reports.top_products)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total spend from the customer mart."""
    return _run_mart_report(spark, data_dir, reports.top_customers)


def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five stores by revenue from the store mart."""
    return _run_mart_report(spark, data_dir, reports.top_stores)


def top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five rows of the supplier mart, which has one row per supplier and category."""
    return _run_mart_report(spark, data_dir, reports.top_suppliers)


def best_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated products with their revenue."""
    return _run_mart_report(spark, data_dir, reports.best_rated_products)


def worst_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lowest-rated products with their sales volume."""
    return _run_mart_report(spark, data_dir, reports.worst_rated_products)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by product category, highest first."""
    return _run_mart_report(spark, data_dir, reports.revenue_by_category)


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 largest markets by customer country."""
    return _run_mart_report(spark, data_dir, reports.customers_by_country)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales in chronological order for plotting."""
    return _run_mart_report(spark, data_dir, reports.monthly_trend)


def annual_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by year for year-over-year comparison."""
    return _run_mart_report(spark, data_dir, reports.annual_revenue)


def stores_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by store country, highest first."""
    return _run_mart_report(spark, data_dir, reports.stores_by_country)


def suppliers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by supplier country, highest first."""
    return _run_mart_report(spark, data_dir, reports.suppliers_by_country)


def sales_by_rating_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales into four rating bands to show whether higher-rated products sell more."""
    return _run_mart_report(spark, data_dir, reports.sales_by_rating_band)


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth per market; a month without sales counts as 0."""
    return stores.monthly_growth(StagedStar.read(spark, data_dir))


def store_trailing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's daily revenue and its trailing four-week revenue, which smooths weekly seasonality."""
    return stores.trailing_revenue(StagedStar.read(spark, data_dir))


def store_revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue from stores to the grand total. Distinct customer counts are recomputed at each level."""
    return stores.revenue_subtotals(StagedStar.read(spark, data_dir))


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per country and year, which can differ from the overall ranking."""
    return stores.top_products_per_country(StagedStar.read(spark, data_dir))


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue concentration as a Pareto curve over all paying customers."""
    return customers.revenue_concentration(StagedStar.read(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention per cohort (month of first purchase)."""
    return customers.cohort_retention(StagedStar.read(spark, data_dir))


def pet_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift between the customer's pet type and the product's pet category."""
    return customers.pet_category_affinity(StagedStar.read(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundle candidates: product pairs that co-occur in at least two baskets."""
    return customers.products_bought_together(StagedStar.read(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns and refunds per product, since the marts report only net sales."""
    return customers.return_rates(StagedStar.read(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per market by month, year and overall, merging sketches as counts are not additive."""
    monthly_sketches_df = sketches.build_buyer_sketches(read_feed(spark, data_dir))
    return sketches.estimate_distinct_buyers(
        TableStore.temporary(spark).replace("buyer_sketches", monthly_sketches_df)
    )


def approx_check_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale amount quantiles per market and year, since large outliers distort the mean."""
    return sketches.estimate_sale_quantiles(read_feed(spark, data_dir))


def frequent_natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find natural keys present in at least 1% of rows: placeholder accounts, bestsellers and likely data skew."""
    return sketches.find_frequent_keys(read_feed(spark, data_dir))


def _run_mart_report(
    spark: SparkSession, data_dir: str, report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    mart = reports.MART_BY_REPORT[report]
    return report(create_warehouse_with_mart(spark, data_dir, mart)[mart.table])
