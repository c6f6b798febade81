"""Entry points that each build one warehouse table from a data directory into a new store and return the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.build import replace_dimensions, replace_marts
from tillhouse.plans.temporary import (
    create_warehouse_with_mart,
    create_warehouse_with_snowflake,
)
from tillhouse.schemas import SALE_COLUMNS
from tillhouse.session import run_concurrently
from tillhouse.sources.dataset import read_arrivals
from tillhouse.sources.store import TableStore
from tillhouse.warehouse import history, marts
from tillhouse.warehouse.dimensions import build_dimension
from tillhouse.warehouse.feed import conform_sales, read_feed
from tillhouse.warehouse.model import (
    CATEGORY,
    CUSTOMER,
    DATE,
    FACT_TABLE,
    PET,
    PRODUCT,
    SELLER,
    STORE,
    SUPPLIER,
    Dimension,
)


def conformed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged rows, tagged with their source, in the conformed schema used downstream."""
    return read_feed(spark, data_dir)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension with one row per sale date. Unparseable dates share a single row of nulls."""
    return _build_dimension_table(spark, data_dir, DATE)


def dim_pet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pet dimension referenced by customers, with one row per pet type, name and breed."""
    return _build_dimension_table(spark, data_dir, PET)


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension referenced by products, with one row per product category and pet category."""
    return _build_dimension_table(spark, data_dir, CATEGORY)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with a pet foreign key. Conflicting attributes resolve to their maximum."""
    return _build_dimension_table(spark, data_dir, CUSTOMER)


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller dimension. Conflicting address attributes resolve to their maximum."""
    return _build_dimension_table(spark, data_dir, SELLER)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with one row per name and brand, and a category foreign key.

    Conflicting attributes resolve to their maximum.
    """
    return _build_dimension_table(spark, data_dir, PRODUCT)


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension. The natural key is name, city and country because chains reuse names."""
    return _build_dimension_table(spark, data_dir, STORE)


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier dimension. The natural key is name and email because a company can have several contacts."""
    return _build_dimension_table(spark, data_dir, SUPPLIER)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table with the dimension keys, quantity and total price of each sale."""
    return create_warehouse_with_snowflake(spark, data_dir)[FACT_TABLE]


def report_sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ranked revenue and units sold per product from the stored snowflake schema."""
    return _build_mart_table(spark, data_dir, marts.PRODUCT_MART)


def report_sales_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ranked spend and order count per customer from the stored snowflake schema."""
    return _build_mart_table(spark, data_dir, marts.CUSTOMER_MART)


def report_sales_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly and year-to-date revenue from the stored snowflake schema."""
    return _build_mart_table(spark, data_dir, marts.TIME_MART)


def report_sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ranked revenue and typical order value per store from the stored snowflake schema."""
    return _build_mart_table(spark, data_dir, marts.STORE_MART)


def report_sales_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, product range and price level per supplier and category from the stored snowflake schema."""
    return _build_mart_table(spark, data_dir, marts.SUPPLIER_MART)


def report_product_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product ratings alongside units sold and revenue from the stored snowflake schema."""
    return _build_mart_table(spark, data_dir, marts.QUALITY_MART)


def report_sales_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report seller performance, ranked within each country because markets differ in size."""
    return create_warehouse_with_mart(spark, data_dir, marts.SELLER_MART)[
        marts.SELLER_MART.table
    ]


def dim_customer_latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the latest record for each customer.

    Unlike per-column maxima, this never produces nonexistent pet combinations or drops customers.
    """
    customers = history.build_latest_customer_dimension(read_feed(spark, data_dir))
    return TableStore.temporary(spark).replace("dim_customer_latest_row", customers)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build product price history with validity intervals. The product dimension keeps only the maximum price."""
    versions = history.build_price_history(read_feed(spark, data_dir))
    return TableStore.temporary(spark).replace("product_price_history", versions)


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer address history with validity intervals, so past sales keep their original region."""
    versions = history.build_address_history(read_feed(spark, data_dir))
    return TableStore.temporary(spark).replace("customer_address_history", versions)


def estimate_missing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value of sales with a missing total, which all revenue figures exclude."""
    return history.estimated_totals(read_feed(spark, data_dir))


def customer_key_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map old customer surrogate keys to new ones, for downstream systems holding keys changed by a rebuild."""
    staged_sales = read_feed(spark, data_dir).selectExpr(*SALE_COLUMNS)
    combined_sales = staged_sales.union(
        conform_sales(read_arrivals(spark, data_dir)).selectExpr(*SALE_COLUMNS)
    )
    old_dim, new_dim = run_concurrently(
        spark,
        lambda feed: build_dimension(feed, CUSTOMER),
        [staged_sales, combined_sales],
    )
    return TableStore.temporary(spark).replace(
        "customer_key_remap", history.build_key_mapping(old_dim, new_dim, CUSTOMER)
    )


def _build_dimension_table(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    return replace_dimensions(
        read_feed(spark, data_dir), TableStore.temporary(spark), [dimension]
    )[dimension.table]


def _build_mart_table(
    spark: SparkSession, data_dir: str, mart: marts.Mart
) -> DataFrame:
    warehouse = create_warehouse_with_snowflake(spark, data_dir)
    replace_marts(warehouse, [mart])
    return warehouse[mart.table]
