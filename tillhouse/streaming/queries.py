"""Run the streaming jobs on the tables in a data directory until all available input is processed."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import revenue
from tillhouse.plans.build import replace_dimensions
from tillhouse.plans.increments import append_missing_members
from tillhouse.plans.load import get_file_status_report, load_folders
from tillhouse.schemas import SALE_MESSAGE_SCHEMA, SOURCE_A, SOURCE_FILE, SOURCES
from tillhouse.session import run_concurrently, get_shuffle_partitions
from tillhouse.sources.csv_files import (
    count_files,
    land_archive,
    extract_restored_file_id,
)
from tillhouse.sources.dataset import ARRIVALS_TABLE, get_table_path
from tillhouse.sources.store import TableStore
from tillhouse.streaming import ingest, monitors
from tillhouse.streaming.sink import Pace
from tillhouse.streaming.sources import REPLAY_BATCHES, replay_table
from tillhouse.warehouse.feed import build_feed, read_feed
from tillhouse.warehouse.model import ENTITY_DIMENSIONS


def stream_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream source A's files into staging ahead of the nightly run; return status, row count and revenue per file."""
    landing_dir = land_archive(spark, data_dir, SOURCE_A)
    staging = TableStore.temporary(spark, "staging")
    files_per_batch = max(
        math.ceil(count_files(spark, landing_dir) / REPLAY_BATCHES), 1
    )
    ingest.start_csv_load(
        landing_dir, staging, SOURCE_A, files_per_batch=files_per_batch
    ).awaitTermination()
    file_totals = (
        staging[SOURCE_A.table]
        .groupBy(SOURCE_FILE)
        .agg(
            F.count("*").alias("row_count"),
            revenue("sale_total_price").alias("revenue"),
        )
    )
    report = (
        get_file_status_report(staging, SOURCE_A)
        .join(file_totals, SOURCE_FILE, "left")
        .fillna({"row_count": 0})
    )
    return report.select(
        extract_restored_file_id().alias("file_id"), "status", "row_count", "revenue"
    )


def stream_append_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming messages to a staging table, deduplicating redeliveries."""
    return _replay_arrivals(spark, data_dir, ingest.start_message_staging)[
        ingest.STAGED_MESSAGES_TABLE
    ]


def stream_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert products from both sources in each batch, keeping surrogate keys stable."""
    streams = run_concurrently(
        spark,
        lambda source: replay_table(
            spark, get_table_path(data_dir, source.table), source.schema
        ),
        SOURCES,
    )
    store = TableStore.temporary(spark)
    config = _get_replay_config(spark, get_table_path(data_dir, SOURCE_A.table))
    ingest.start_product_upsert(*streams, store, config).awaitTermination()
    return store[ingest.LIVE_PRODUCTS_TABLE]


def stream_fact_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve fact table surrogate keys as sales arrive, routing unresolved sales to the dead-letter table."""
    return ingest.get_lookup_outcomes(
        _replay_fact_lookup(spark, data_dir, TableStore.temporary(spark))
    ).drop("reason")


def retry_parked_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new dimension members from pending files, retry the dead letters, and return each message's outcome."""
    warehouse = TableStore.temporary(spark)
    staging = TableStore.temporary(spark, "staging")
    live_store = _replay_fact_lookup(spark, data_dir, warehouse)
    load_folders(
        {source: land_archive(spark, data_dir, source) for source in SOURCES}, staging
    )
    with warehouse.change() as txn:
        dimensions = append_missing_members(
            txn,
            build_feed(*(staging[source.table] for source in SOURCES)),
            ENTITY_DIMENSIONS,
        )
    ingest.retry_dead_letters(dimensions, live_store)
    return ingest.get_lookup_outcomes(live_store)


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming sales into a time mart that is updated after every batch, including late-arriving sales."""
    return _replay_arrivals(spark, data_dir, monitors.start_monthly_revenue)[
        monitors.LIVE_TIME_MART_TABLE
    ]


def stream_hourly_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly sales per store country, with late and undated counts for point-of-sale monitoring."""
    return _replay_arrivals(spark, data_dir, monitors.start_hourly_sales)[
        monitors.HOURLY_SALES_TABLE
    ]


def stream_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total spend after all messages are processed."""
    return _replay_arrivals(spark, data_dir, monitors.start_top_customers)[
        monitors.TOP_CUSTOMERS_TABLE
    ]


def _replay_fact_lookup(
    spark: SparkSession, data_dir: str, warehouse: TableStore
) -> TableStore:
    """Build the dimensions in ``warehouse``, then replay the arrivals table through the fact lookup against them."""
    dimensions = replace_dimensions(
        read_feed(spark, data_dir), warehouse, ENTITY_DIMENSIONS
    )

    def start(deliveries: DataFrame, store: TableStore, config: Pace) -> StreamingQuery:
        return ingest.start_fact_lookup(deliveries, dimensions, store, config)

    return _replay_arrivals(spark, data_dir, start)


def _replay_arrivals(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[DataFrame, TableStore, Pace], StreamingQuery],
) -> TableStore:
    """Replay the arrivals table through a streaming job and return a new temporary store with its output."""
    path = get_table_path(data_dir, ARRIVALS_TABLE)
    store = TableStore.temporary(spark)
    start(
        replay_table(spark, path, SALE_MESSAGE_SCHEMA),
        store,
        _get_replay_config(spark, path),
    ).awaitTermination()
    return store


def _get_replay_config(spark: SparkSession, path: str) -> Pace:
    """Cap partitions at the larger of the core and file counts, since Spark doesn't coalesce small state partitions."""
    max_partitions = max(
        spark.sparkContext.defaultParallelism, count_files(spark, path)
    )
    return Pace(partitions=min(max_partitions, get_shuffle_partitions(spark)))
