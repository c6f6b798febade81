"""History lost by column-wise max aggregation and key rebuilds: latest records, SCD Type 2 versions and key mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_sale_date
from tillhouse.operators.asof import as_of_join
from tillhouse.operators.numbering import asc_nulls_last, add_row_numbers
from tillhouse.operators.sets import null_safe_join
from tillhouse.operators.survivorship import select_max_row_per_key
from tillhouse.operators.versions import build_scd2_versions
from tillhouse.warehouse.feed import filter_valid_dates
from tillhouse.warehouse.model import CUSTOMER, PET, PRODUCT, Dimension


def build_latest_customer_dimension(feed: DataFrame) -> DataFrame:
    """Build a customer dimension from each customer's latest record.

    All attributes come from one row, so they are consistent and no customer is dropped. Rows without
    a valid date rank last; ties are broken by the highest attribute values, in column order.
    """
    sales = feed.withColumn("last_sale_date", parse_sale_date())
    latest = select_max_row_per_key(
        sales, CUSTOMER.natural_key, ["last_sale_date", *CUSTOMER.attributes]
    )
    own_attributes = [
        column for column in CUSTOMER.attributes if column in CUSTOMER.columns
    ]
    return add_row_numbers(
        latest, CUSTOMER.key, asc_nulls_last(*CUSTOMER.key_order)
    ).selectExpr(
        CUSTOMER.key,
        *CUSTOMER.to_table_names(*CUSTOMER.natural_key, *own_attributes),
        *PET.to_table_names(*PET.natural_key),
        "last_sale_date",
    )


def compute_daily_prices(feed: DataFrame) -> DataFrame:
    """Return the maximum positive ``price`` observed per product and ``sale_day``."""
    priced_sales = filter_valid_dates(feed.filter(F.col("product_price") > 0))
    return priced_sales.groupBy(*PRODUCT.natural_key, "sale_day").agg(
        F.max("product_price").alias("price")
    )


def build_price_history(feed: DataFrame) -> DataFrame:
    """Build SCD Type 2 price history, with one version per period in which a product's price was unchanged."""
    return build_scd2_versions(
        compute_daily_prices(feed), PRODUCT.natural_key, "sale_day"
    )


def build_address_history(feed: DataFrame) -> DataFrame:
    """Build SCD Type 2 history of each customer's country and postal code.

    Incomplete addresses are ignored because they don't indicate an address change. If a customer has
    several addresses on one day, the maximum is used.
    """
    key_columns = ["first_name", "last_name", "email"]
    address_columns = ["country", "postal_code"]
    customers = filter_valid_dates(feed).selectExpr(
        *CUSTOMER.to_table_names(*CUSTOMER.columns), "sale_day"
    )
    daily_addresses = select_max_row_per_key(
        customers.filter("country != '' AND postal_code != ''"),
        [*key_columns, "sale_day"],
        address_columns,
    )
    return build_scd2_versions(daily_addresses, key_columns, "sale_day")


def estimated_totals(feed: DataFrame) -> DataFrame:
    """Estimate missing totals for sales with a valid date, using the product's latest price as of that date."""
    missing_totals = filter_valid_dates(feed.filter("sale_total_price IS NULL"))
    sales = missing_totals.select(
        "id", *PRODUCT.natural_key, "sale_day", "sale_quantity"
    )
    return as_of_join(
        sales, compute_daily_prices(feed), PRODUCT.natural_key, "sale_day", "observed"
    ).selectExpr(
        *sales.columns,
        "observed.sale_day AS price_day",
        "observed.price AS unit_price",
        "observed.price * sale_quantity AS estimated_total",
    )


def build_key_mapping(
    old_df: DataFrame, new_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Map surrogate keys between two builds of a dimension, marking each member 'added', 'dropped', 'moved' or 'same'."""
    natural_key = [dimension.columns[column] for column in dimension.natural_key]
    old_keys = old_df.select(*natural_key, F.col(dimension.key).alias("old_key"))
    new_keys = new_df.select(*natural_key, F.col(dimension.key).alias("new_key"))
    status = (
        F.when(F.col("old_key").isNull(), "added")
        .when(F.col("new_key").isNull(), "dropped")
        .when(F.col("old_key") == F.col("new_key"), "same")
        .otherwise("moved")
    )
    return null_safe_join(old_keys, new_keys, natural_key, "full").withColumn(
        "status", status
    )
