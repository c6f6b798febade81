"""Sales performance over time by store and store country.

Sales are pre-aggregated by day or month before applying window functions, so window partition size
is bounded by the date range regardless of a store's sales volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_money, revenue
from tillhouse.operators.numbering import (
    asc_nulls_last,
    desc_nulls_last,
    top_k_per_group,
)
from tillhouse.session import materialize
from tillhouse.warehouse.model import CUSTOMER, DATE, PRODUCT, STORE
from tillhouse.warehouse.star import StarSchema


def monthly_growth(star: StarSchema) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per store country.

    All countries share one date spine covering every month from the first sale to the last.
    Growth is null if the comparison month is outside that range or had no positive revenue.
    """
    month_index = (F.col("year") * 12 + F.col("month") - 1).alias("month_no")
    sales_df = star.sales_with("store_country", "year", "month", "total_price")
    monthly_df = materialize(
        sales_df.groupBy("store_country", month_index).agg(
            revenue("total_price").alias("revenue")
        )
    )
    first_month, last_month = monthly_df.agg(
        F.min("month_no"), F.max("month_no")
    ).first()
    month_range = F.explode(
        F.sequence(F.lit(first_month or 0), F.lit(last_month or 0))
    ).alias("month_no")
    date_spine_df = (
        monthly_df.select("store_country")
        .distinct()
        .select("store_country", month_range)
    )

    def compute_growth(lag_months: int) -> Column:
        prior_revenue = F.lag("revenue", lag_months).over(
            Window.partitionBy("store_country").orderBy("month_no")
        )
        return F.when(prior_revenue > 0, F.col("revenue") / prior_revenue - 1)

    return (
        date_spine_df.join(monthly_df, ["store_country", "month_no"], "left")
        .fillna({"revenue": 0.0})
        .select(
            "store_country",
            F.floor(F.col("month_no") / 12).cast("int").alias("year"),
            (F.col("month_no") % 12 + 1).alias("month"),
            "revenue",
            compute_growth(1).alias("mom_growth"),
            compute_growth(12).alias("yoy_growth"),
        )
    )


def trailing_revenue(star: StarSchema, days: int = 28) -> DataFrame:
    """Return revenue per store and sale date, with rolling revenue and order count over the last ``days`` days."""
    daily_df = star.sales.groupBy(STORE.key, DATE.key).agg(
        sum_money("total_price").alias("amount"), F.count("*").alias("orders")
    )
    trailing_window = (
        Window.partitionBy(STORE.key)
        .orderBy(F.unix_date("full_date"))
        .rangeBetween(1 - days, 0)
    )
    return star.describe(daily_df, "full_date", *STORE.natural_key).select(
        *STORE.natural_key,
        F.col("full_date").alias("sale_day"),
        F.col("amount").cast("double").alias("day_revenue"),
        F.sum("amount").over(trailing_window).cast("double").alias(f"revenue_{days}d"),
        F.sum("orders").over(trailing_window).alias(f"orders_{days}d"),
    )


def revenue_subtotals(star: StarSchema) -> DataFrame:
    """Return revenue, order count and exact distinct customers per store, city and country, plus a grand total.

    The rollup duplicates its input for each level, so sales are pre-aggregated to one row per store and customer.
    """
    rollup_columns = ("store_country", "store_city", "store_name")
    store_customer_df = (
        star.sales_with(*rollup_columns, CUSTOMER.key, "total_price")
        .groupBy(*rollup_columns, CUSTOMER.key)
        .agg(sum_money("total_price").alias("amount"), F.count("*").alias("orders"))
    )
    level = F.get(
        F.lit(["store", "city", "country", "total"]), F.bit_count(F.grouping_id())
    )
    subtotals_df = store_customer_df.rollup(*rollup_columns).agg(
        level.alias("level"),
        revenue("amount").alias("revenue"),
        F.sum("orders").alias("order_count"),
        F.count_distinct(CUSTOMER.key).alias("customer_count"),
    )
    return subtotals_df.select(
        "level", *rollup_columns, "revenue", "order_count", "customer_count"
    )


def top_products_per_country(star: StarSchema, count: int = 10) -> DataFrame:
    """Return the top products by revenue for each store country and year."""
    group_keys = ("store_country", "year")
    totals_df = (
        star.sales_with(*group_keys, *PRODUCT.natural_key, "total_price")
        .groupBy(*group_keys, *PRODUCT.natural_key)
        .agg(revenue("total_price").alias("revenue"))
    )
    top_df = top_k_per_group(
        totals_df,
        "revenue_rank",
        group_keys,
        desc_nulls_last("revenue") + asc_nulls_last(*PRODUCT.key_order),
        count,
    )
    return top_df.select(*group_keys, "revenue_rank", *PRODUCT.natural_key, "revenue")
