"""Test the snowflake schema and its marts against hand-calculated results for eleven input rows."""

from __future__ import annotations

from datetime import date

import pytest

from tests import samples
from tests.comparison import assert_same_rows
from tests.samples import make_sale
from tillhouse.analytics import customers, reports, stores
from tillhouse.functions.dates import date_error_reason, parse_sale_date
from tillhouse.plans.build import rebuild_warehouse
from tillhouse.quality.integrity import check_referential_integrity, lost_sales
from tillhouse.schemas import SchemaError
from tillhouse.session import create_small_dataframe
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.feed import build_feed, union_sources
from tillhouse.warehouse.marts import sales_by_seller
from tillhouse.warehouse.model import SNOWFLAKE_TABLES
from tillhouse.warehouse.star import StagedStar, StoredStar

BOB = ("Bob", "Lee", "bob@example.com")
DI = ("Di", "Lee", "di@example.com")
A = [
    make_sale(10),
    make_sale(None, sale_date="02/01/2021"),
    make_sale(20, customer=BOB, pet=("dog", "Ace", "Pug")),
    make_sale(40, customer=("Cy", "Lee", None)),
    make_sale(50, product_name="Cage", category=("Cage", "Fish")),
    make_sale(70, sale_date=None),
    make_sale(
        5,
        customer=DI,
        product_name="Rope",
        product_price=40,
        product_rating=None,
        sale_date="3/1/2022",
    ),
]
B = [
    make_sale(10, product_release_date="12/1/2023"),
    make_sale(30, customer=BOB, pet=("cat", "Zoe", "Manx")),
    make_sale(20, customer=("Cy", "Lee", "")),
    make_sale(60, product_name="Cage", category=("Food", "Birds")),
]


@pytest.fixture(scope="module")
def warehouse(spark):
    store = TableStore.temporary(spark)
    rebuild_warehouse(*samples.make_staging_tables(spark, A, B), store)
    return store


@pytest.mark.parametrize(
    ("table", "columns", "expected"),
    [
        (
            "dim_date",
            "date_key day_of_week",
            [(20210103, 7), (20210201, 1), (20220301, 2), (None, None)],
        ),
        ("dim_pet", "pet_key pet_name", [(1, "Zoe"), (2, "Tom"), (3, "Ace")]),
        (
            "dim_category",
            "category_key category_name",
            [(1, "Cage"), (2, "Food"), (3, "Toy")],
        ),
        (
            "dim_customer",
            "customer_key email pet_key",
            [
                (1, "", 2),
                (2, "ann@example.com", 2),
                (3, "di@example.com", 2),
                (4, None, 2),
            ],
        ),
        (
            "dim_product",
            "product_key name rating release_date",
            [(1, "Ball", 4, "9/1/2020"), (2, "Rope", None, "9/1/2020")],
        ),
        (
            "fact_sales",
            "customer_key total_price",
            [(1, 20), (2, 10), (2, 10), (2, None), (3, 5)],
        ),
        ("fact_sales", "sale_key", [(1,), (2,), (3,), (4,), (5,)]),
        (
            "report_sales_by_product",
            "revenue_rank total_revenue total_quantity_sold",
            [(1, 40, 4), (2, 5, 1)],
        ),
        (
            "report_sales_by_customer",
            "purchase_rank customer_name avg_check",
            [(1, "Cy Lee", 20), (2, "Ann Lee", 20 / 3), (3, "Di Lee", 5)],
        ),
        (
            "report_sales_by_time",
            "year month monthly_revenue order_count cumulative_revenue_ytd",
            [(2021, 1, 40, 3, 40), (2021, 2, None, 1, 40), (2022, 3, 5, 1, 5)],
        ),
        ("report_sales_by_store", "total_revenue order_count avg_check", [(45, 5, 9)]),
        (
            "report_sales_by_supplier",
            "total_revenue avg_product_price product_count",
            [(45, 16, 2)],
        ),
        (
            "report_product_quality",
            "quality_rank product_name",
            [(1, "Ball"), (2, "Rope")],
        ),
    ],
)
def test_table_has_expected_rows(warehouse, table, columns, expected):
    assert_same_rows(warehouse[table].select(*columns.split()).collect(), expected)


def test_null_rating_sorts_last_in_both_directions_and_falls_in_lowest_band(warehouse):
    mart_df = warehouse["report_product_quality"]
    for report in (reports.best_rated_products, reports.worst_rated_products):
        assert [row.product_name for row in report(mart_df).collect()] == [
            "Ball",
            "Rope",
        ]
    bands_df = reports.sales_by_rating_band(
        mart_df, [(4.0, "high"), (3.0, "medium")], "low"
    )
    assert bands_df.collect() == [("high", 1, 40, 4), ("low", 1, 5, 1)]


def test_dropped_sales_account_for_all_rows_missing_from_fact(spark):
    dropped_df = lost_sales(
        union_sources(*samples.make_staging_tables(spark, A, B))
    ).select("sale_total_price", "reason")
    expected = [
        (20, "pet"),
        (30, "pet"),
        (40, "customer_key"),
        (50, "category"),
        (60, "category"),
        (70, "date"),
    ]
    assert_same_rows(dropped_df.collect(), expected)


def test_referential_integrity_check_finds_orphans_and_unreferenced_members(warehouse):
    tables = warehouse.snapshot(SNOWFLAKE_TABLES)
    assert [
        row.orphan_rows for row in check_referential_integrity(tables).collect()
    ] == [0] * 8
    corrupted_tables = tables | {
        "dim_customer": tables["dim_customer"].filter("first_name != 'Ann'")
    }
    results = {
        row.parent_table: tuple(row)[2:]
        for row in check_referential_integrity(corrupted_tables).collect()
    }
    assert results["dim_customer"] == (5, 3, 3, 1)
    assert results["dim_date"] == (5, 4, 0, 1)


@pytest.mark.parametrize(
    "report",
    [
        sales_by_seller,
        reports.customer_pet_links,
        reports.product_category_links,
        stores.monthly_growth,
        stores.trailing_revenue,
        stores.revenue_subtotals,
        stores.top_products_per_country,
        customers.revenue_concentration,
        customers.cohort_retention,
        customers.pet_category_affinity,
    ],
)
def test_stored_and_staged_star_schemas_produce_same_reports(spark, warehouse, report):
    staged_star = StagedStar(samples.make_feed(spark, A, B))
    assert_same_rows(
        report(StoredStar.of(warehouse)).collect(), report(staged_star).collect()
    )


def test_preview_returns_subset_of_rows(warehouse):
    links_df = reports.customer_pet_links(StoredStar.of(warehouse))
    preview_rows = reports.preview(links_df, 2).collect()
    assert len(preview_rows) == 2 and set(preview_rows) <= set(links_df.collect())


def test_sale_date_parsing_and_error_reasons(spark):
    cases = [
        ("3/7/2022", date(2022, 3, 7), None),
        ("03/07/2022", date(2022, 3, 7), None),
        ("2/29/2000", date(2000, 2, 29), None),
        ("10/10/1582", date(1582, 10, 10), None),
        *[(text, None, "missing") for text in (None, "")],
        *[
            (text, None, "calendar")
            for text in ("2/29/1500", "0/1/2022", "4/31/2022", "1/1/0000")
        ],
        *[
            (text, None, "format")
            for text in (
                "3/7/22",
                "003/7/2022",
                "3/7/2022\n",
                "3/7/2022 10:15",
                "２/7/2022",
            )
        ],
    ]
    raw_dates_df = create_small_dataframe(
        spark, [case[:1] for case in cases], "sale_date string"
    )
    assert_same_rows(
        raw_dates_df.select(
            "sale_date", parse_sale_date(), date_error_reason()
        ).collect(),
        cases,
    )


def test_build_feed_rejects_source_schema_mismatch(spark):
    staging_a_df, staging_b_df = samples.make_staging_tables(spark, A, B)
    with pytest.raises(
        SchemaError, match="staging_a: product_price should be decimal.* but is double"
    ):
        build_feed(staging_b_df, staging_b_df)
    with pytest.raises(
        SchemaError,
        match="staging_b: id should be bigint but is missing; row_id is unknown",
    ):
        build_feed(staging_a_df, staging_b_df.withColumnRenamed("id", "row_id"))
