"""Run warehouse jobs from the command line. Exits with a non-zero status on any failure."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.analytics import queries as analytics_queries
from tillhouse.models import queries as model_queries
from tillhouse.plans import build, checks, exchange, increments
from tillhouse.plans import queries as plan_queries
from tillhouse.plans.compare import compare_warehouses
from tillhouse.plans.load import load_folders, seed_staging
from tillhouse.quality import queries as quality_queries
from tillhouse.quality.integrity import check_referential_integrity
from tillhouse.schemas import SALE_MESSAGE_SCHEMA, SOURCE_A, SOURCE_B
from tillhouse.session import build_session
from tillhouse.sources.jdbc import SETTINGS_PREFIX, Database
from tillhouse.sources.store import TableStore
from tillhouse.streaming import ingest, monitors
from tillhouse.streaming import queries as stream_queries
from tillhouse.streaming.sink import Pace
from tillhouse.streaming.sources import read_parquet_stream
from tillhouse.warehouse import queries as warehouse_queries
from tillhouse.warehouse.marts import MART_TABLES
from tillhouse.warehouse.model import SNOWFLAKE_TABLES
from tillhouse.warehouse.star import StoredStar

QUERY_MODULES = (
    warehouse_queries,
    plan_queries,
    analytics_queries,
    quality_queries,
    model_queries,
    stream_queries,
)
MESSAGE_JOBS = (
    ingest.start_message_staging,
    monitors.start_monthly_revenue,
    monitors.start_hourly_sales,
    monitors.start_top_customers,
)
MAX_DISPLAY_ROWS = 40


def load(
    spark: SparkSession, landing_a: str, landing_b: str, staging: str
) -> DataFrame:
    """Append pending CSV files from the two landing folders to the staging tables."""
    return load_folders(
        {SOURCE_A: landing_a, SOURCE_B: landing_b}, TableStore(spark, staging)
    )


def pull(
    spark: SparkSession, source: str, table: str, split_column: str, staging: str
) -> DataFrame:
    """Append a table from the configured database to the staging table for source a or b."""
    selected_source = {SOURCE_A.name: SOURCE_A, SOURCE_B.name: SOURCE_B}[source]
    store = TableStore(spark, staging)
    seed_staging(
        exchange.read_source(
            spark, _database(spark), table, split_column, selected_source
        ),
        store,
        selected_source,
    )
    return checks.count_rows(spark, store.snapshot([selected_source.table]))


def snowflake(spark: SparkSession, staging: str, warehouse: str) -> DataFrame:
    """Rebuild the dimension and fact tables from the staging tables."""
    store = TableStore(spark, warehouse)
    build.replace_snowflake(*_read_staging_tables(spark, staging), store)
    return checks.summarize_keys(store)


def marts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rebuild the six reporting marts from the stored snowflake schema."""
    store = TableStore(spark, warehouse)
    build.replace_marts(store)
    return checks.summarize_marts(store)


def refresh(
    spark: SparkSession, landing_a: str, landing_b: str, staging: str, warehouse: str
) -> DataFrame:
    """Load pending files and rebuild the warehouse, or resume an interrupted refresh."""
    stores = TableStore(spark, staging), TableStore(spark, warehouse)
    build.refresh({SOURCE_A: landing_a, SOURCE_B: landing_b}, *stores)
    return checks.control_totals(*stores)


def append(
    spark: SparkSession,
    warehouse: str,
    arrivals: str | None = None,
    live: str | None = None,
) -> DataFrame:
    """Incrementally load sale messages into the fact table and marts, from --arrivals (Parquet) or --live (staged)."""
    if (arrivals is None) == (live is None):
        raise SystemExit("Give either --arrivals or --live")
    store = TableStore(spark, warehouse)
    if live is None:
        messages_df = spark.read.schema(SALE_MESSAGE_SCHEMA).parquet(arrivals)
    else:
        messages_df = TableStore(spark, live)[ingest.STAGED_MESSAGES_TABLE]
    increments.append_sales(messages_df, store)
    increments.merge_into_ranked_marts(messages_df, store)
    return (
        increments.merge_into_time_mart(messages_df, store)
        .filter("added_orders > 0")
        .orderBy("year", "month")
    )


def compare(spark: SparkSession, old: str, new: str, differences: str) -> DataFrame:
    """Save and count the rows that differ between two warehouses, ignoring surrogate keys."""
    return compare_warehouses(
        *(TableStore(spark, root) for root in (old, new, differences))
    ).orderBy("table_name")


def check(spark: SparkSession, staging: str, warehouse: str, answers: str) -> DataFrame:
    """Run the standard checks and reports and save their results."""
    return checks.run_check_suite(
        *_read_staging_tables(spark, staging),
        TableStore(spark, warehouse),
        TableStore(spark, answers),
    )


def links(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count orphaned rows and unreferenced dimension members for all eight foreign keys."""
    return check_referential_integrity(
        TableStore(spark, warehouse).snapshot(SNOWFLAKE_TABLES)
    )


def sql(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the warehouse tables."""
    TableStore(spark, warehouse).register_views()
    return spark.sql(statement)


def export(spark: SparkSession, warehouse: str, exports: str) -> None:
    """Export the denormalized sales table partitioned by month, and print its output path."""
    store = TableStore(spark, exports)
    exchange.export_wide_sales(StoredStar.of(TableStore(spark, warehouse)), store)
    print(*store.folders(exchange.WIDE_SALES))


def publish(spark: SparkSession, warehouse: str, tables: str | None = None) -> None:
    """Copy the six marts, or the comma-separated --tables, to the configured database."""
    database = _database(spark)
    for name, df in (
        TableStore(spark, warehouse)
        .snapshot(tables.split(",") if tables else MART_TABLES)
        .items()
    ):
        database.replace(name, df)


def watch_files(
    spark: SparkSession,
    landing_a: str,
    landing_b: str,
    staging: str,
    every: str | None = None,
) -> None:
    """Load CSV files as they arrive; without --every, stop once caught up."""
    store = TableStore(spark, staging)
    folders = {SOURCE_A: landing_a, SOURCE_B: landing_b}
    _await_all(
        [
            ingest.start_csv_load(folder, store, source, Pace(every))
            for source, folder in folders.items()
        ]
    )


def watch_messages(
    spark: SparkSession, inbox: str, live: str, every: str | None = None
) -> None:
    """Stage sale messages arriving in a folder and update the live reports; without --every, stop once caught up."""
    store = TableStore(spark, live)
    _await_all(
        [
            start_job(
                read_parquet_stream(spark, inbox, SALE_MESSAGE_SCHEMA),
                store,
                Pace(every),
            )
            for start_job in MESSAGE_JOBS
        ]
    )


def query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame:
    """Run a named query on a data folder; with --output, write the result to a new Parquet folder."""
    queries_by_name = named_queries()
    if name not in queries_by_name:
        raise SystemExit(
            f"Unknown query {name}. The queries are: {', '.join(sorted(queries_by_name))}"
        )
    result_df = queries_by_name[name](spark, data)
    if output is None:
        return result_df
    result_df.write.parquet(output)
    return spark.read.parquet(output)


COMMANDS = (
    load,
    pull,
    snowflake,
    marts,
    refresh,
    append,
    compare,
    check,
    links,
    sql,
    export,
    publish,
    watch_files,
    watch_messages,
    query,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Each function in ``COMMANDS`` is a subcommand, with options derived from its parameters."""
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
            )
    args = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    report_df = args.pop("command")(build_session(), **args)
    if report_df is not None:
        report_df.show(MAX_DISPLAY_ROWS, truncate=40)


def _database(spark: SparkSession) -> Database:
    if database := Database.configured(spark):
        return database
    raise SystemExit(f"This command needs a database: set {SETTINGS_PREFIX}url")


def _read_staging_tables(spark: SparkSession, staging: str) -> list[DataFrame]:
    return list(TableStore(spark, staging).snapshot(checks.STAGING_TABLES).values())


def _await_all(streams: list[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate; raise as soon as one fails."""
    while streams:
        streams = [
            stream for stream in streams if not stream.awaitTermination(timeout=1)
        ]
