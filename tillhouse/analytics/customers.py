"""Customer analytics: revenue concentration, cohort retention, purchase patterns and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import to_money, sum_money, revenue
from tillhouse.operators.lookup import Lookup, hash_key, lookup_all, measured
from tillhouse.operators.numbering import (
    asc_nulls_last,
    desc_nulls_last,
    add_rank_and_running_total,
)
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.session import materialize
from tillhouse.warehouse.marts import compute_member_totals
from tillhouse.warehouse.model import CUSTOMER, DATE, PRODUCT, STORE
from tillhouse.warehouse.star import StarSchema


def revenue_concentration(star: StarSchema) -> DataFrame:
    """Rank all customers with positive revenue, highest first, and compute the cumulative revenue share."""
    paying_customers_df = (
        compute_member_totals(star, CUSTOMER)
        .filter("total_revenue > 0")
        .select(*CUSTOMER.natural_key, "total_revenue")
    )
    ranked_df = add_rank_and_running_total(
        paying_customers_df,
        desc_nulls_last("total_revenue") + asc_nulls_last(*CUSTOMER.key_order),
        "total_revenue",
    )
    return ranked_df.selectExpr(
        "position AS purchase_rank",
        *CUSTOMER.to_table_names(*CUSTOMER.natural_key),
        "total_revenue AS revenue",
        "double(running_total) AS cumulative_revenue",
        "double(running_total) / double(grand_total) AS cumulative_share",
    )


def cohort_retention(star: StarSchema) -> DataFrame:
    """Compute monthly active customers, retention and revenue per cohort (month of first purchase)."""
    customer_months_df = (
        star.sales_with(CUSTOMER.key, "full_date", "total_price")
        .groupBy(CUSTOMER.key, F.trunc("full_date", "month").alias("month_start"))
        .agg(sum_money("total_price").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy(CUSTOMER.key))
        )
    )
    months_since = (
        F.round(F.months_between("month_start", "cohort_month"))
        .cast("int")
        .alias("months_since")
    )
    cohorts_df = customer_months_df.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers"), revenue("amount").alias("revenue")
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts_df.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (F.col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def pet_category_affinity(star: StarSchema) -> DataFrame:
    """Aggregate sales by the customer's pet type and the product's pet category.

    A ``lift`` above 1 means that the two co-occur more often than expected if they were independent.
    """
    pair_totals_df = materialize(
        star.sales_with("customer_pet_type", "pet_category", "total_price")
        .groupBy(F.col("customer_pet_type").alias("pet_type"), "pet_category")
        .agg(F.count("*").alias("order_count"), revenue("total_price").alias("revenue"))
    )
    total_orders = pair_totals_df.agg(F.sum("order_count")).first()[0] or 0
    with_marginals_df = pair_totals_df
    for column in ("pet_type", "pet_category"):
        with_marginals_df = with_marginals_df.join(
            pair_totals_df.groupBy(column).agg(
                F.sum("order_count").alias(f"{column}_orders")
            ),
            column,
        )
    lift = (
        F.col("order_count")
        * float(total_orders)
        / F.expr("double(pet_type_orders) * pet_category_orders")
    )
    return with_marginals_df.select(*pair_totals_df.columns, lift.alias("lift"))


def products_bought_together(star: StarSchema) -> DataFrame:
    """Find product pairs that co-occur in at least two baskets (same customer, store and day).

    Pairs are computed on numeric item IDs and 128-bit basket hashes; product names are joined at the end.
    """
    basket_id = hash_key([CUSTOMER.key, STORE.key, DATE.key]).alias("basket")
    basket_items_df = materialize(star.sales.select(basket_id, PRODUCT.key))
    sold_products_df = star.describe(
        basket_items_df.select(PRODUCT.key).distinct(), *PRODUCT.natural_key
    )
    name_struct = F.struct(*PRODUCT.natural_key).alias("name")
    products_df = materialize(
        sold_products_df.select(
            PRODUCT.key, F.monotonically_increasing_id().alias("item"), name_struct
        )
    )
    (item_id_lookup,) = measured([Lookup(products_df, [PRODUCT.key])])

    pairs_df = find_frequent_pairs(lookup_all(basket_items_df, [item_id_lookup]))
    name_lookups = [
        Lookup(
            products_df.select("item", "name"), ["item"], size=item_id_lookup.size
        ).renamed(f"item_{side}", f"name_{side}")
        for side in (1, 2)
    ]
    item_structs = [
        F.struct(
            F.col(f"name_{side}").alias("name"),
            F.col(f"baskets_{side}").alias("visits"),
        )
        for side in (1, 2)
    ]
    named_pairs_df = lookup_all(pairs_df, name_lookups).select(
        F.least(*item_structs).alias("one"),
        F.greatest(*item_structs).alias("other"),
        "together",
    )
    return named_pairs_df.selectExpr(
        "one.name.product_name AS name_1",
        "one.name.product_brand AS brand_1",
        "other.name.product_name AS name_2",
        "other.name.product_brand AS brand_2",
        "together AS visits_together",
        "one.visits AS visits_1",
        "other.visits AS visits_2",
    )


def return_rates(star: StarSchema) -> DataFrame:
    """Compute units sold, units returned, refunds and return rate (returns per unit sold) per product."""
    totals_df = star.sales.groupBy(PRODUCT.key).agg(
        F.sum(F.greatest("quantity", F.lit(0))).alias("units_sold"),
        (-F.sum(F.least("quantity", F.lit(0)))).alias("units_returned"),
        (-F.sum(F.least(to_money("total_price"), F.lit(0))))
        .cast("double")
        .alias("refunds"),
    )
    product_columns = (*PRODUCT.natural_key, "product_category")
    return star.describe(totals_df, *product_columns).selectExpr(
        *product_columns,
        "units_sold",
        "units_returned",
        "refunds",
        "try_divide(units_returned, units_sold) AS return_rate",
    )
