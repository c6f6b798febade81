"""Test every query that can be expressed in SQL against its reference SQL statement."""

from __future__ import annotations

import pytest

from tests.comparison import assert_matches_sql, connect
from tillhouse.cli import named_queries
from tillhouse.plain_sql import load_statement, list_statement_names

QUERIES = named_queries()

# Query name to SQL statement name. The explicit entries are statements named after the result rather than the job.
STATEMENTS = {
    "build_snowflake": "snowflake_keys",
    "build_report_marts": "mart_totals",
    "resume_stopped_refresh": "resumed_tables",
    "run_check_suite": "answer_sizes",
    "upsert_dim_customer": "upserted_customers",
    "merge_late_sales_into_time_mart": "merged_time_mart",
    "bad_date_quarantine": "bad_dates",
    "drop_reloaded_rows": "distinct_records",
    "stream_csv_load": "loaded_files",
    "stream_append_staging": "distinct_messages",
    "stream_monthly_revenue": "live_sales_by_time",
    "stream_fact_lookup": "looked_up_messages",
    "retry_parked_messages": "retried_messages",
    "stream_hourly_country_sales": "hourly_country_sales",
    "stream_top_customers": "live_top_customers",
    "fact_sales": "unnumbered_fact",
    "append_fact_increment": "unnumbered_increment",
    "stream_product_upsert": "unnumbered_products",
} | {name: name for name in QUERIES if name in list_statement_names()}

# Keys that must be unique and contiguous, but may be assigned in any order.
SURROGATE_KEYS = {
    "fact_sales": "sale_key",
    "append_fact_increment": "sale_key",
    "stream_product_upsert": "product_key",
}

ORDERED_QUERIES = {
    "table_sizes",
    "top_products",
    "top_customers",
    "top_stores",
    "top_suppliers",
    "best_rated_products",
    "worst_rated_products",
    "customers_by_country",
    "monthly_trend",
    "annual_revenue",
    "sales_by_rating_band",
}

# Queries sorted by revenue descending, with ties in any order.
REVENUE_SORT_COLUMNS = {
    "revenue_by_category": "category_revenue",
    "stores_by_country": "country_revenue",
    "suppliers_by_country": "country_revenue",
}

TESTED_ELSEWHERE = {
    "refresh_warehouse",
    "refresh_keeping_appended_sales",
    "merge_arrivals_into_ranked_marts",
    "compare_warehouses",
    "model_quality",
    "approx_distinct_buyers",
    "approx_check_quantiles",
    "sales_volume_model",
    "category_revenue_forecast",
    "product_category_prediction",
    "repeat_purchase_prediction",
    "customer_segments",
    "fuzzy_customer_matching",
}

# Together, these queries cover every operator that has a separate code path for large inputs.
SCALE_SENSITIVE = (
    "report_sales_by_seller",
    "top_suppliers",
    "customer_revenue_concentration",
    "products_bought_together",
    "estimate_missing_totals",
    "lost_sales",
    "csv_bad_records",
    "resent_files",
    "similar_product_names",
    "customer_identity_groups",
    "upsert_dim_customer",
    "stream_fact_lookup",
)


def assert_query_matches_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    if name in SURROGATE_KEYS:
        keys = sorted(
            row[0] for row in result_df.select(SURROGATE_KEYS[name]).collect()
        )
        assert keys[0] >= 1 and keys == list(range(keys[0], keys[0] + len(keys)))
        result_df = result_df.drop(SURROGATE_KEYS[name])
    if name in REVENUE_SORT_COLUMNS:
        revenues = [row[REVENUE_SORT_COLUMNS[name]] for row in result_df.collect()]
        assert revenues == sorted(
            revenues, key=lambda revenue: (revenue is None, -(revenue or 0))
        )
    assert_matches_sql(
        result_df,
        connect(data_dir),
        load_statement(STATEMENTS[name]),
        ordered=name in ORDERED_QUERIES,
    )


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert_query_matches_sql(spark, awkward_dir, name)


@pytest.mark.parametrize("name", SCALE_SENSITIVE)
def test_matches_sql_on_provided_tables_without_broadcasts(
    spark, given_dir, as_if_large, name
):
    assert_query_matches_sql(spark, given_dir, name)
