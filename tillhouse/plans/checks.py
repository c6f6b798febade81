"""Post-run checks: table row counts, control totals and the standard set of report queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics import reports
from tillhouse.functions.money import revenue
from tillhouse.operators.sets import union_all
from tillhouse.plans.increments import APPENDED_SALES_TABLE
from tillhouse.schemas import SOURCE_A, SOURCE_B, SOURCES
from tillhouse.session import run_concurrently, create_small_dataframe
from tillhouse.sources.store import INTERNAL_TABLE_PREFIX, TableStore
from tillhouse.warehouse.marts import MART_TABLES, MARTS
from tillhouse.warehouse.model import FACT_TABLE, FACT_DIMENSIONS, SNOWFLAKE_TABLES
from tillhouse.warehouse.star import StoredStar

STAGING_TABLES = tuple(source.table for source in SOURCES)

# The tables that reporting tools rely on; second-level dimensions are reached through these.
EXPECTED_TABLES = (
    *(dimension.table for dimension in FACT_DIMENSIONS),
    FACT_TABLE,
    *MART_TABLES,
)

APPENDED_SALES_LABEL = APPENDED_SALES_TABLE.removeprefix(INTERNAL_TABLE_PREFIX)

REVENUE_COLUMNS = {
    **dict.fromkeys(STAGING_TABLES, "sale_total_price"),
    APPENDED_SALES_LABEL: "sale_total_price",
    FACT_TABLE: "total_price",
    **{mart.table: mart.revenue_column for mart in MARTS},
}


def summarize_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    *measures: Column,
    absent: Sequence[str] = (),
) -> DataFrame:
    """Return ``table_name``, ``row_count`` and ``measures`` for tables with the same schema, in one aggregation.

    Empty tables and the missing tables listed in ``absent`` also get a row.
    """
    df = create_small_dataframe(
        spark,
        [(name, None) for name in (*tables, *absent)],
        "table_name string, present int",
    )
    if tables:
        tagged = [
            table.select("*", F.lit(name).alias("table_name"))
            for name, table in tables.items()
        ]
        df = (
            union_all(tagged)
            .withColumn("present", F.lit(1))
            .unionByName(df, allowMissingColumns=True)
        )
    return df.groupBy("table_name").agg(
        F.count("present").alias("row_count"), *measures
    )


def count_rows(
    spark: SparkSession, tables: Mapping[str, DataFrame], absent: Sequence[str] = ()
) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for tables of any schema, without reading any columns."""
    return summarize_tables(
        spark, {name: table.select() for name, table in tables.items()}, absent=absent
    )


def table_sizes(warehouse: TableStore) -> DataFrame:
    """Return the row count of every warehouse table, sorted by name. Staging tables are excluded."""
    tables = warehouse.snapshot(
        [name for name in warehouse.names() if name not in STAGING_TABLES]
    )
    return (
        count_rows(warehouse.spark, tables).toDF("name", "total_rows").orderBy("name")
    )


def get_expected_table_counts(
    warehouse: TableStore, names: Sequence[str] = EXPECTED_TABLES
) -> DataFrame:
    """Return the row count of each named table. A missing table is reported as 0 and is not created."""
    tables = warehouse.snapshot([name for name in names if name in warehouse])
    return count_rows(
        warehouse.spark, tables, absent=[name for name in names if name not in tables]
    )


def source_row_counts(
    staging_a: DataFrame, staging_b: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return the row counts of both sources and the fact table; the difference is the number of dropped sales."""
    tables = {SOURCE_A.table: staging_a, SOURCE_B.table: staging_b, FACT_TABLE: sales}
    return count_rows(sales.sparkSession, tables).withColumnRenamed(
        "table_name", "source"
    )


def summarize_keys(warehouse: TableStore) -> DataFrame:
    """Return each snowflake table's row count, distinct key count and max key. They are equal for gapless keys."""
    keys = {
        name: table.selectExpr(f"bigint({table.columns[0]}) AS key")
        for name, table in warehouse.snapshot(SNOWFLAKE_TABLES).items()
    }
    return summarize_tables(
        warehouse.spark,
        keys,
        F.count_distinct("key").alias("key_count"),
        F.max("key").alias("max_key"),
    )


def summarize_marts(warehouse: TableStore) -> DataFrame:
    """Return each mart's row count, revenue and max rank. All six revenues should equal the fact table's."""
    tables = warehouse.snapshot(MART_TABLES)
    metrics = {
        mart.table: tables[mart.table].selectExpr(
            f"{mart.revenue_column} AS amount",
            f"bigint({mart.rank_column or 'NULL'}) AS rank",
        )
        for mart in MARTS
    }
    return summarize_tables(
        warehouse.spark,
        metrics,
        revenue("amount").alias("revenue"),
        F.max("rank").alias("max_rank"),
    )


def control_totals(staging: TableStore, warehouse: TableStore) -> DataFrame:
    """Return row counts and revenue from staging to the marts, including appended sales. Dimensions have no revenue."""
    tables = staging.snapshot(STAGING_TABLES) | warehouse.snapshot(
        (*SNOWFLAKE_TABLES, *MART_TABLES)
    )
    if APPENDED_SALES_TABLE in warehouse:
        tables[APPENDED_SALES_LABEL] = warehouse[APPENDED_SALES_TABLE]
    amounts = {
        name: table.selectExpr(f"double({REVENUE_COLUMNS.get(name, 'NULL')}) AS amount")
        for name, table in tables.items()
    }
    return summarize_tables(
        warehouse.spark, amounts, revenue("amount").alias("revenue")
    )


def run_check_suite(
    staging_a: DataFrame,
    staging_b: DataFrame,
    warehouse: TableStore,
    results: TableStore,
) -> DataFrame:
    """Run the standard checks and reports against the warehouse and write their output to ``results``.

    Returns the row count of each stored result. A missing table fails the run before anything is written.
    """
    if results.root == warehouse.root:
        raise ValueError("The answers must be stored outside the warehouse")
    tables = warehouse.snapshot((*SNOWFLAKE_TABLES, *MART_TABLES))
    star = StoredStar(tables)
    queries = {
        "source_row_counts": source_row_counts(staging_a, staging_b, star.sales),
        "table_sizes": table_sizes(warehouse),
        "customer_pet_links": reports.customer_pet_links(star),
        "product_category_links": reports.product_category_links(star),
        **{
            report.__name__: report(tables[mart.table])
            for report, mart in reports.MART_BY_REPORT.items()
        },
    }
    with results.change() as txn:
        run_concurrently(
            results.spark, lambda name: txn.replace(name, queries[name]), queries
        )
    return count_rows(results.spark, results.snapshot(list(queries))).withColumnRenamed(
        "table_name", "query_name"
    )
