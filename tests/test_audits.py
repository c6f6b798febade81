"""Test audit and history queries on small synthetic datasets with hand-computed expected results."""

from __future__ import annotations

from datetime import date

from tests import samples
from tests.comparison import assert_same_rows
from tests.samples import HEADER, csv_record, make_sale
from tillhouse.analytics.queries import (
    customer_pet_links,
    product_category_links,
    product_return_rates,
)
from tillhouse.plans.build import replace_snowflake
from tillhouse.plans.queries import source_row_counts
from tillhouse.quality.queries import csv_header_drift, resent_files, sale_total_audit
from tillhouse.warehouse.queries import customer_address_history


def test_sale_total_audit_distinguishes_known_and_missing_totals(spark, tmp_path):
    rows_a = [
        make_sale(10),
        make_sale(0),
        make_sale(7),
        make_sale(12),
        make_sale(None),
        make_sale(5, product_price=None),
    ]
    rows_a += [
        make_sale(-10, sale_quantity=-1, product_price=None),
        make_sale(None, sale_quantity=-2),
    ]
    audit_df = sale_total_audit(
        spark,
        samples.write_data_folder(
            tmp_path, rows_a, [make_sale(None), make_sale(0), make_sale(10)]
        ),
    )
    assert {
        row.outcome: (row.row_count, row.list_value, row.revenue)
        for row in audit_df.collect()
    } == {
        "list_price": (2, 20, 20),
        "free": (1, 10, 0),
        "free_or_missing": (2, 20, 0),
        "discount": (1, 10, 7),
        "overcharge": (1, 10, 12),
        "unknown": (2, 10, 5),
        "return": (2, -20, -10),
    }


def test_header_drift_reports_malformed_and_missing_headers(spark, tmp_path):
    swapped_header = HEADER.replace(
        "customer_first_name,customer_last_name",
        "customer_last_name,customer_first_name",
    )
    csv_a = [
        (1, 0, HEADER.upper()),
        (2, 0, swapped_header),
        (3, 0, f'{HEADER} 12"'),
        (4, 1, csv_record(make_sale())),
        (5, 0, ""),
    ]
    csv_b = [
        (1, 0, swapped_header),
        (2, 0, f"{HEADER},customer_email"),
        (3, 0, HEADER.replace("id,", "row,", 1)),
    ]
    expected = [
        ("a", 2, "customer_first_name", 2, 3, "misplaced"),
        ("a", 2, "customer_last_name", 3, 2, "misplaced"),
        ("a", 3, None, None, None, "unreadable"),
        ("a", 4, None, None, None, "absent"),
        ("a", 5, None, None, None, "unreadable"),
        ("b", 2, "customer_email", 5, 5, "duplicate"),
        ("b", 3, "id", 1, None, "missing"),
        ("b", 3, "row", None, 1, "unknown"),
    ]
    drift_df = csv_header_drift(
        spark, samples.write_data_folder(tmp_path, csv_a=csv_a, csv_b=csv_b)
    )
    assert_same_rows(drift_df.collect(), expected)


def test_duplicate_files_match_on_record_order_not_record_numbers(spark, tmp_path):
    files = {
        1: dict(enumerate("hxy")),
        2: {0: "h", 5: "x", 90: "y"},
        3: dict(enumerate("hyx")),
        4: {0: "h", 2: "y"},
    }
    csv_a = [
        (file_id, *record)
        for file_id, records in files.items()
        for record in records.items()
    ]
    result_df = resent_files(spark, samples.write_data_folder(tmp_path, csv_a=csv_a))
    assert dict(result_df.select("file_id", "first_file_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
    }


def test_return_rates(spark, tmp_path):
    rows_a = [
        make_sale(30, sale_quantity=3),
        make_sale(10),
        make_sale(-9.5, sale_quantity=-1),
        make_sale(None, sale_quantity=None),
    ]
    rows_a += [
        make_sale(-4, sale_quantity=-2, product_name="Rope"),
        make_sale(-1, sale_quantity=-1, sale_date="never"),
    ]
    rates_df = product_return_rates(spark, samples.write_data_folder(tmp_path, rows_a))
    assert sorted(rates_df.collect()) == [
        ("Ball", "x", "Toy", 4, 1, 9.5, 0.25),
        ("Rope", "x", "Toy", 0, 2, 4, None),
    ]


def test_address_history_adds_new_version_when_address_reverts(spark, tmp_path):
    postal_codes = {
        "1/1/2021": "111",
        "2/1/2021": "111",
        "3/1/2021": "222",
        "4/1/2021": "111",
        "never": "333",
    }
    rows_a = [
        make_sale(sale_date=sale_date, customer_postal_code=code)
        for sale_date, code in postal_codes.items()
    ]
    history_df = customer_address_history(
        spark, samples.write_data_folder(tmp_path, rows_a)
    )
    assert sorted(
        history_df.select("valid_from", "valid_to", "postal_code").collect()
    ) == [
        (date(2021, 1, 1), date(2021, 3, 1), "111"),
        (date(2021, 3, 1), date(2021, 4, 1), "222"),
        (date(2021, 4, 1), None, "111"),
    ]


def test_checks_run_against_persisted_warehouse(spark, store, tmp_path):
    data_dir = samples.write_data_folder(tmp_path, [make_sale()] * 3)
    replace_snowflake(
        *samples.make_staging_tables(
            spark, [make_sale(pet=("yak", "Yo", "Wild"), category=("Hay", "Yaks"))]
        ),
        store,
    )
    row_counts = dict(source_row_counts(spark, data_dir, store).collect())
    assert row_counts == {"staging_a": 3, "staging_b": 0, "fact_sales": 1}
    assert customer_pet_links(spark, data_dir, warehouse=store).collect() == [
        ("Ann", "Lee", "x", "yak", "Wild")
    ]
    assert product_category_links(spark, data_dir, warehouse=store).collect() == [
        ("Ball", "x", "Hay", "Yaks")
    ]
