"""Test how batch jobs handle interruptions, reruns and changed input."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest

from tests import samples
from tests.comparison import assert_matches_sql, assert_same_rows, connect
from tests.faults import stopped_after_writing
from tests.samples import HEADER, make_message, make_sale
from tillhouse.plain_sql import load_statement
from tillhouse.plans import checks, increments, queries
from tillhouse.plans.build import (
    WAREHOUSE_TABLES,
    AmountOverflowError,
    compute_fingerprint,
    rebuild_warehouse,
    replace_marts,
    replace_snowflake,
)
from tillhouse.plans.compare import compare_warehouses
from tillhouse.plans.temporary import create_warehouse_with_snowflake
from tillhouse.quality.integrity import check_referential_integrity
from tillhouse.quality.staging import (
    BAD_DATES_TABLE,
    InvalidDateError,
    quarantine_bad_dates,
)
from tillhouse.session import create_small_dataframe, session_settings
from tillhouse.sources.dataset import read_arrivals
from tillhouse.sources.jdbc import Database
from tillhouse.sources.store import MissingTableError, TableStore
from tillhouse.warehouse.dimensions import build_dimension
from tillhouse.warehouse.feed import union_sources
from tillhouse.warehouse.marts import CUSTOMER_MART, RANKED_MARTS, TIME_MART
from tillhouse.warehouse.model import (
    CUSTOMER,
    DIMENSION_TABLES,
    FACT_TABLE,
    SNOWFLAKE_TABLES,
)
from tillhouse.warehouse.star import StagedStar, StoredStar

ABE = ("Abe", "New", "abe@example.com")


def extend_staging_view(connection, view_name, query):
    """Append the rows returned by ``query`` to a staging view."""
    backing_table = f"copy_{uuid.uuid4().hex}"
    connection.execute(
        f"CREATE TABLE {backing_table} AS FROM {view_name} UNION ALL FROM ({query})"
    )
    connection.execute(f"CREATE OR REPLACE VIEW {view_name} AS FROM {backing_table}")


def connect_after_load(data_dir):
    connection = connect(data_dir)
    extend_staging_view(connection, "staging_a", load_statement("load_csv_by_position"))
    extend_staging_view(connection, "staging_b", load_statement("load_csv_by_name"))
    return connection


def test_refresh_loads_files_and_rebuilds_warehouse(spark, awkward_dir):
    totals = queries.refresh_warehouse(spark, awkward_dir)
    assert_matches_sql(
        totals, connect_after_load(awkward_dir), load_statement("control_totals")
    )


def test_refresh_treats_appended_sales_as_source_a_rows(spark, awkward_dir):
    connection = connect_after_load(awkward_dir)
    messages_sql = f"({load_statement('usable_messages')})"
    totals_sql = f"FROM ({load_statement('control_totals')}) WHERE table_name"
    expected = connection.execute(f"{totals_sql} LIKE 'staging%'").fetchall()
    appended_sql = f"SELECT 'appended_sales', count(*), sum(sale_total_price)::DOUBLE FROM {messages_sql}"
    expected += connection.execute(appended_sql).fetchall()
    extend_staging_view(connection, "staging_a", f"SELECT {HEADER} FROM {messages_sql}")
    expected += connection.execute(f"{totals_sql} NOT LIKE 'staging%'").fetchall()
    assert_same_rows(
        queries.refresh_keeping_appended_sales(spark, awkward_dir).collect(), expected
    )


def test_merged_rankings_match_full_rebuild_from_updated_fact_table(spark, awkward_dir):
    merged = queries.merge_arrivals_into_ranked_marts(spark, awkward_dir).collect()
    warehouse = create_warehouse_with_snowflake(spark, awkward_dir)
    appended_count = increments.append_sales(
        read_arrivals(spark, awkward_dir), warehouse
    ).count()
    for mart in RANKED_MARTS:
        expected = mart.build(StoredStar.of(warehouse)).withColumnRenamed(
            mart.rank_column, "mart_rank"
        )
        rows = [row for row in merged if row.table_name == mart.table]
        assert_same_rows(
            [[row[column] for column in expected.columns] for row in rows],
            expected.collect(),
        )
        assert sum(row.added_orders for row in rows) == appended_count


def test_merge_reranks_without_fact_table_and_deduplicates_messages(spark, store):
    rebuild_warehouse(
        *samples.make_staging_tables(spark, [make_sale(5), make_sale(None)]), store
    )
    store.replace(FACT_TABLE, store[FACT_TABLE].limit(0))
    first = make_message(1, 7, customer=ABE, pet=("newt", "", ""))
    second = make_message(2, 1, customer=ABE, pet=("yak", "", ""))

    def merge(*messages):
        merged = increments.merge_into_ranked_marts(
            samples.make_arrivals(spark, messages), store
        )[CUSTOMER_MART]
        assert_same_rows(
            store[CUSTOMER_MART.table].collect(), merged.drop("added_orders").collect()
        )
        return sorted(
            merged.select(
                "purchase_rank", "pet_type", "avg_check", "added_orders"
            ).collect()
        )

    with stopped_after_writing(CUSTOMER_MART.table):
        merge(first)
    assert merge(first, first) == [(1, "newt", 7, 1), (2, "cat", 2.5, 0)]
    assert merge(first, second) == [(1, "newt", 4, 1), (2, "cat", 2.5, 0)]


def test_comparison_ignores_surrogate_key_changes(spark, store, tmp_path):
    anonymous_sale = make_sale(customer=(None, "", None), sale_date=None)
    removed_sale = make_sale(3, product_name="Rope")
    old_store, new_store = (
        TableStore(spark, str(tmp_path / name)) for name in ("old", "new")
    )
    replace_snowflake(
        *samples.make_staging_tables(
            spark, [make_sale(None)] * 3 + [anonymous_sale, removed_sale]
        ),
        old_store,
    )
    renamed_pet = make_sale(0, pet=("cat", "Zed", "Siamese"))
    replace_snowflake(
        *samples.make_staging_tables(
            spark,
            [make_sale(None)] * 2
            + [anonymous_sale, renamed_pet, make_sale(customer=ABE)],
        ),
        new_store,
    )
    counts = {
        table: tuple(row_counts)
        for table, *row_counts in compare_warehouses(
            old_store, new_store, store
        ).collect()
    }
    assert counts == dict.fromkeys(DIMENSION_TABLES, (1, 0, 0, 0)) | {
        "dim_date": (2, 0, 0, 0),
        "dim_pet": (1, 0, 0, 1),
        "dim_customer": (1, 1, 0, 1),
        "dim_product": (1, 0, 1, 0),
        FACT_TABLE: (2, 0, 2, 2),
    }
    changed = (
        store[CUSTOMER.table]
        .filter("change = 'changed'")
        .select("old.customer_pet_name", "new.customer_pet_name")
    )
    assert changed.collect() == [("Tom", "Zed")]
    fact_diff = (
        store[FACT_TABLE]
        .select("change", "customer_first_name", "product_name", "total_price", "rows")
        .collect()
    )
    removed = [("removed", "Ann", "Ball", None, 1), ("removed", "Ann", "Rope", 3.0, 1)]
    assert_same_rows(
        fact_diff,
        [*removed, ("added", "Ann", "Ball", 0.0, 1), ("added", "Abe", "Ball", 10.0, 1)],
    )
    with pytest.raises(ValueError, match="outside both"):
        compare_warehouses(old_store, new_store, new_store)


def test_comparison_reconciles_with_row_counts_of_both_warehouses(spark, awkward_dir):
    counts = queries.compare_warehouses(spark, awkward_dir).collect()
    for connection, unmatched_column in (
        (connect(awkward_dir), "removed_rows"),
        (connect_after_load(awkward_dir), "added_rows"),
    ):
        expected = connection.execute(
            f"SELECT table_name, row_count FROM ({load_statement('snowflake_keys')})"
        ).fetchall()
        assert_same_rows(
            [
                (
                    row.table_name,
                    row.same_rows + row.changed_rows + row[unmatched_column],
                )
                for row in counts
            ],
            expected,
        )


def test_amount_overflow_error_reports_value_and_source_file(spark, store):
    staging_a, staging_b = samples.make_staging_tables(
        spark, [], [make_sale(), make_sale(1e30, id=77)]
    )
    with pytest.raises(
        AmountOverflowError,
        match="'source_file': 'huge.csv', 'id': 77, 'sale_total_price': 1e",
    ):
        rebuild_warehouse(
            staging_a, staging_b.selectExpr("*", "'huge.csv' AS source_file"), store
        )


def test_interrupted_rebuild_reuses_only_completed_tables(spark, store):
    sources = samples.make_staging_tables(
        spark, [make_sale(1), make_sale(2)], [make_sale(4)]
    )
    with stopped_after_writing(FACT_TABLE):
        rebuild_warehouse(*sources, store)
    assert store.names() == []
    reopened = TableStore(spark, store.root)
    rebuild_warehouse(*sources, reopened)
    assert {
        name for name in WAREHOUSE_TABLES if reopened.notes(name)["run"] == 1
    } == set(DIMENSION_TABLES)
    assert sorted(row.total_price for row in reopened[FACT_TABLE].collect()) == [
        1,
        2,
        4,
    ]
    assert [Path(folder).parent.name for folder in reopened.unused_folders()] == [
        "_draft_fact_sales"
    ]


def test_rebuild_restarts_when_sources_change(spark, store):
    rebuild_warehouse(
        *samples.make_staging_tables(spark, [make_sale()]),
        store,
        stop_after_dimensions=True,
    )
    rebuild_warehouse(
        *samples.make_staging_tables(spark, [make_sale(customer=ABE)]), store
    )
    assert [
        row.customer_name for row in store["report_sales_by_customer"].collect()
    ] == ["Abe New"]
    assert {store.notes(name)["run"] for name in WAREHOUSE_TABLES} == {1}


def test_fingerprint_ignores_only_row_order(spark):
    def fingerprint_rows(*rows):
        return compute_fingerprint(
            create_small_dataframe(spark, rows, "a string, b string")
        )

    assert fingerprint_rows(("x", None), ("y", "z")) == fingerprint_rows(
        ("y", "z"), ("x", None)
    )
    assert (
        len(
            {
                fingerprint_rows(("x", None)),
                fingerprint_rows((None, "x")),
                fingerprint_rows(("x", "")),
                fingerprint_rows(("x", None), ("x", None)),
                fingerprint_rows(),
            }
        )
        == 5
    )


def test_empty_sources_produce_empty_warehouse_tables(spark, store):
    rebuild_warehouse(*samples.make_staging_tables(spark, []), store)
    assert checks.table_sizes(store).collect() == [
        (name, 0) for name in sorted(WAREHOUSE_TABLES)
    ]


def test_missing_tables_fail_jobs_but_count_as_zero_rows(spark, store, tmp_path):
    results_store = TableStore(spark, str(tmp_path / "answers"))
    with pytest.raises(MissingTableError):
        replace_marts(store)
    with pytest.raises(MissingTableError):
        checks.run_check_suite(
            *samples.make_staging_tables(spark, []), store, results_store
        )
    assert [
        row.row_count for row in checks.get_expected_table_counts(store).collect()
    ] == [0] * 13
    assert not list(tmp_path.iterdir())


def test_append_sales_is_atomic_and_idempotent(spark, store):
    sources = samples.make_staging_tables(spark, [make_sale(1)])
    replace_snowflake(*sources, store)
    original_folders = store.folders(FACT_TABLE)
    new_customer_msg = make_message(
        2, 4, customer=ABE, pet=("axolotl", "Al", ""), sale_date="7/1/2024"
    )
    arrivals = samples.make_arrivals(
        spark,
        [
            make_message(1, 2),
            new_customer_msg,
            new_customer_msg,
            make_message(3, 8, sale_date="soon"),
        ],
    )

    with stopped_after_writing(FACT_TABLE):
        increments.append_sales(arrivals, store)
    assert store[CUSTOMER.table].count() == 1

    appended = increments.append_sales(arrivals, store).select(
        "message_id", "customer_key", "date_key"
    )
    assert_same_rows(appended.collect(), [(1, 1, 20210103), (2, 2, 20240701)])
    assert increments.append_sales(arrivals, store).collect() == []
    assert sorted(row.sale_key for row in store[FACT_TABLE].collect()) == [1, 2, 3]
    assert store.folders(FACT_TABLE)[:1] == original_folders
    assert store[increments.QUARANTINED_MESSAGES_TABLE].select(
        "message_id", "reason"
    ).collect() == [(3, "date")]
    assert {
        row.orphan_rows
        for row in check_referential_integrity(
            store.snapshot(SNOWFLAKE_TABLES)
        ).collect()
    } == {0}

    replace_marts(store, [TIME_MART])
    for _ in range(2):
        assert (
            sum(
                month.monthly_revenue
                for month in increments.merge_into_time_mart(arrivals, store).collect()
            )
            == 7
        )


def test_late_arriving_sale_restates_ytd_revenue_once_per_rebuild(spark, store):
    star = StagedStar(
        samples.make_feed(
            spark,
            [make_sale(1, sale_date="3/1/2021"), make_sale(2, sale_date="1/1/2022")],
        )
    )
    arrivals = samples.make_arrivals(
        spark, [make_message(1, 0.1, sale_date="2/1/2021")] * 2
    )

    def merge():
        merged = increments.merge_into_time_mart(arrivals, store).orderBy(
            "year", "month"
        )
        return merged.select("cumulative_revenue_ytd", "added_orders").collect()

    store.replace(TIME_MART.table, TIME_MART.build(star))
    assert merge() == [(0.1, 1), (1.1, 0), (2, 0)]
    assert merge() == [(0.1, 0), (1.1, 0), (2, 0)]
    store.replace(TIME_MART.table, TIME_MART.build(star))
    assert merge() == [(0.1, 1), (1.1, 0), (2, 0)]


def test_upsert_is_atomic_and_idempotent(spark, store):
    customers = build_dimension(samples.make_feed(spark, [make_sale()]), CUSTOMER)
    original_rows = store.replace(CUSTOMER.table, customers.drop("pet_key")).collect()
    arrivals = samples.make_arrivals(
        spark, [make_message(1, customer_age=50), make_message(2, customer=ABE)]
    )
    with stopped_after_writing(CUSTOMER.table):
        increments.upsert_dimension(arrivals, store, CUSTOMER)
    assert store[CUSTOMER.table].collect() == original_rows
    for expected_changes in (["updated", "inserted"], ["unchanged", "unchanged"]):
        merged = increments.upsert_dimension(arrivals, store, CUSTOMER)
        assert [row.change for row in sorted(merged.collect())] == expected_changes
        stored_rows = [row[:4] for row in sorted(store[CUSTOMER.table].collect())]
        assert stored_rows == [(1, "Ann", "Lee", 50), (2, "Abe", "New", 1)]


def test_strict_date_check_allows_nulls_and_raises_on_invalid_dates(spark, store):
    def validate_dates(*dates):
        staged = union_sources(
            *samples.make_staging_tables(
                spark, [make_sale(sale_date=text, store_name=None) for text in dates]
            )
        )
        return quarantine_bad_dates(staged, store, strict=True).collect()

    assert validate_dates("1/3/2021", None) == [("a", None, "missing", 1, 10)]
    with pytest.raises(InvalidDateError, match="2/30/2021"):
        validate_dates("2/30/2021")
    assert store[BAD_DATES_TABLE].select(
        "store_name", "product_name", "reason"
    ).collect() == [(None, "Ball", "calendar")]


@pytest.mark.parametrize("connections", [1, 5])
def test_partitioned_jdbc_read_returns_all_rows(spark, connections):
    rows = [
        (None, None),
        (None, ""),
        (-7, " Ёж 🐕 "),
        (3, "x" * 40_000),
        (3, "a"),
        (3, "a"),
        (2**40, "A"),
    ]
    database = Database(Database.embedded(spark).url, connections=connections)
    database.replace("copied", spark.range(3))
    database.replace(
        "copied", create_small_dataframe(spark, rows, "id bigint, text string")
    )
    df = database.read(spark, "copied", "id")
    assert df.rdd.getNumPartitions() == connections
    assert_same_rows(df.collect(), rows)


def test_failed_publish_preserves_existing_table(spark):
    database = Database.embedded(spark)
    database.replace("published", spark.range(3))
    with pytest.raises(Exception, match="broken row"):
        database.replace(
            "published",
            spark.range(9).selectExpr(
                "if(id = 8, raise_error('broken row'), id) AS id"
            ),
        )
    assert sorted(database.read(spark, "published", "id").collect()) == [
        (0,),
        (1,),
        (2,),
    ]


def test_database_reads_session_config_and_omits_password_from_repr(spark):
    # The URL and password are dummy values.
    settings = {
        "spark.tillhouse.jdbc.url": "jdbc:example://host/sales",
        "spark.tillhouse.jdbc.password": "made-up",
    }
    assert Database.configured(spark) is None
    with session_settings(spark, settings | {"spark.tillhouse.jdbc.connections": "40"}):
        database = Database.configured(spark)
    assert database == Database(
        "jdbc:example://host/sales", {"password": "made-up"}, connections=40
    )
    assert "made-up" not in repr(database)
