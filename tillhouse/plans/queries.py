"""End-to-end batch jobs that run against a data directory.

Each call uses new stores under the session's working directory, so it never modifies the data
directory or an existing warehouse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import checks, compare, increments
from tillhouse.plans.build import WAREHOUSE_TABLES, rebuild_warehouse, refresh
from tillhouse.plans.load import load_files, load_folders
from tillhouse.plans.temporary import (
    create_landing_and_staging,
    create_warehouse_with_all_tables,
    create_warehouse_with_mart,
    create_warehouse_with_snowflake,
)
from tillhouse.schemas import SOURCE_A, SOURCE_B, SOURCE_FILE, Source
from tillhouse.session import create_small_dataframe
from tillhouse.sources.csv_files import land_archive, list_files
from tillhouse.sources.dataset import read_arrivals, read_staging
from tillhouse.sources.jdbc import Database
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.dimensions import build_dimension
from tillhouse.warehouse.feed import read_feed
from tillhouse.warehouse.marts import STORE_MART, TIME_MART
from tillhouse.warehouse.model import CUSTOMER, PET
from tillhouse.warehouse.star import StoredStar, load_star_schema

DATABASE_COPY_OF_A = "tillhouse_staging_a"

# Combined columns of the five ranked marts: dimension attributes first, then measures.
RANKED_COLUMNS = """
    product_name product_brand product_category pet_category customer_name customer_email customer_country pet_type
    store_name store_city store_state store_country supplier_name supplier_country main_category
    total_revenue total_purchases total_quantity_sold total_sales_volume order_count avg_check avg_product_price
    product_count avg_rating total_reviews product_rating product_reviews added_orders
""".split()


def load_csv_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load source A's pending files as staged rows, mapping columns by position since its headers are unreliable."""
    return _load_into_empty_table(spark, data_dir, SOURCE_A)


def load_csv_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load source B's pending files as staged rows, mapping columns by header name since their order varies."""
    return _load_into_empty_table(spark, data_dir, SOURCE_B)


def load_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending files to the existing staged data and report file and row counts per source."""
    return load_folders(*create_landing_and_staging(spark, data_dir))


def build_snowflake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize staging into the snowflake schema. Matching row count, key count and max key confirm no key gaps."""
    return checks.summarize_keys(create_warehouse_with_snowflake(spark, data_dir))


def build_report_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts from a stored snowflake schema. Matching revenues confirm no sale is lost or double-counted."""
    return checks.summarize_marts(create_warehouse_with_all_tables(spark, data_dir))


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly refresh from files to marts and return control totals to reconcile all 17 tables."""
    folders, staging = create_landing_and_staging(spark, data_dir)
    warehouse = TableStore.temporary(spark)
    refresh(folders, staging, warehouse)
    return checks.control_totals(staging, warehouse)


def refresh_keeping_appended_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append sales, refresh, then replay the append. Control totals confirm each sale is counted exactly once."""
    warehouse = create_warehouse_with_snowflake(spark, data_dir)
    arrivals = read_arrivals(spark, data_dir)
    increments.append_sales(arrivals, warehouse)
    folders, staging = create_landing_and_staging(spark, data_dir)
    refresh(folders, staging, warehouse)
    increments.append_sales(arrivals, warehouse)
    return checks.control_totals(staging, warehouse)


def compare_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the snowflake tables before and after loading pending files, ignoring surrogate key changes."""
    refreshed = TableStore.temporary(spark)
    refresh(*create_landing_and_staging(spark, data_dir), refreshed)
    diff_store = TableStore.temporary(spark, "differences")
    return compare.compare_warehouses(
        create_warehouse_with_snowflake(spark, data_dir), refreshed, diff_store
    )


def resume_stopped_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a rebuild before the fact table, resume it, and report which run completed each table."""
    sources = read_staging(spark, data_dir)
    partial_warehouse = TableStore.temporary(spark)
    rebuild_warehouse(*sources, partial_warehouse, stop_after_dimensions=True)
    resumed_warehouse = TableStore(spark, partial_warehouse.root)
    rebuild_warehouse(*sources, resumed_warehouse)
    runs = [(name, resumed_warehouse.notes(name)["run"]) for name in WAREHOUSE_TABLES]
    counts = checks.count_rows(spark, resumed_warehouse.snapshot(WAREHOUSE_TABLES))
    return counts.join(
        create_small_dataframe(spark, runs, "table_name string, finished_in_run int"),
        "table_name",
    )


def run_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 17 standard checks on one warehouse snapshot, store the results and return their row counts."""
    warehouse = create_warehouse_with_all_tables(spark, data_dir)
    return checks.run_check_suite(
        *read_staging(spark, data_dir),
        warehouse,
        TableStore.temporary(spark, "answers"),
    )


def source_row_counts(
    spark: SparkSession, data_dir: str, warehouse: TableStore | None = None
) -> DataFrame:
    """Compare staging and fact row counts as a quick check for sales dropped by a build.

    Counts the stored fact table of ``warehouse`` if given, otherwise the rows that a build would keep.
    """
    return checks.source_row_counts(
        *read_staging(spark, data_dir),
        load_star_schema(spark, data_dir, warehouse).sales,
    )


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of every table found in a fully built warehouse."""
    return checks.table_sizes(create_warehouse_with_all_tables(spark, data_dir))


def expected_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the tables that downstream tools require. Marts are not built here, so they report 0."""
    return checks.get_expected_table_counts(
        create_warehouse_with_snowflake(spark, data_dir)
    )


def upsert_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming customers into the dimension (stored here without its pet key), keeping existing facts valid."""
    warehouse = TableStore.temporary(spark)
    warehouse.replace(
        CUSTOMER.table,
        build_dimension(read_feed(spark, data_dir), CUSTOMER).drop(PET.key),
    )
    return increments.upsert_dimension(
        read_arrivals(spark, data_dir), warehouse, CUSTOMER
    )


def append_fact_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally append incoming sales to a stored snowflake schema and return the new fact rows."""
    return increments.append_sales(
        read_arrivals(spark, data_dir), create_warehouse_with_snowflake(spark, data_dir)
    )


def merge_late_sales_into_time_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming sales into a stored time mart, including late-arriving sales for closed months."""
    warehouse = create_warehouse_with_mart(spark, data_dir, TIME_MART)
    return increments.merge_into_time_mart(read_arrivals(spark, data_dir), warehouse)


def merge_arrivals_into_ranked_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the five ranked marts between rebuilds and return the union of their rows."""
    warehouse = create_warehouse_with_all_tables(spark, data_dir)
    merged = increments.merge_into_ranked_marts(
        read_arrivals(spark, data_dir), warehouse
    )
    labeled_marts = [
        df.selectExpr(
            "*", f"'{mart.table}' AS table_name", f"{mart.rank_column} AS mart_rank"
        )
        for mart, df in merged.items()
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labeled_marts,
    )
    return combined.select("table_name", "mart_rank", *RANKED_COLUMNS)


def _load_into_empty_table(
    spark: SparkSession, data_dir: str, source: Source
) -> DataFrame:
    staging = TableStore.temporary(spark, "staging")
    load_files(
        list_files(spark, land_archive(spark, data_dir, source)), staging, source
    )
    return staging[source.table].drop(SOURCE_FILE)
