"""Streaming aggregations that maintain live reports over the sale messages.

No watermarks are used: messages are counted however late they arrive, so aggregation state is never evicted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import format_month, parse_sale_date, utc_day, utc_hour
from tillhouse.functions.money import sum_money, revenue
from tillhouse.operators.numbering import (
    asc_nulls_last,
    desc_nulls_last,
    top_k_per_group,
)
from tillhouse.session import cached, create_small_dataframe
from tillhouse.sources.store import Transaction, TableStore
from tillhouse.streaming.sink import (
    AVAILABLE_NOW,
    BucketedTable,
    Pace,
    start_transactional_stream,
)
from tillhouse.streaming.sources import deduplicate_messages
from tillhouse.warehouse.feed import all_not_null, conform_sales, filter_valid_dates
from tillhouse.warehouse.marts import build_time_report
from tillhouse.warehouse.model import CUSTOMER

LIVE_TIME_MART_TABLE = "live_sales_by_time"
HOURLY_SALES_TABLE = "hourly_country_sales"
TOP_CUSTOMERS_TABLE = "live_top_customers"
CUSTOMER_TOTALS_TABLE = "_customer_totals"
BUCKET_TOP_CUSTOMERS_TABLE = "_bucket_leaders"


def start_monthly_revenue(
    deliveries: DataFrame, store: TableStore, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain a time mart by sale date in ``live_sales_by_time``. With one row per month, it is fully overwritten."""
    sales = deduplicate_messages(
        filter_valid_dates(deliveries).select(
            "message_id", "sale_day", "sale_total_price"
        )
    )
    monthly_totals = sales.groupBy(
        F.year("sale_day").alias("year"), F.month("sale_day").alias("month")
    ).agg(
        sum_money("sale_total_price").alias("monthly_revenue"),
        F.count("*").alias("order_count"),
    )
    store.ensure(LIVE_TIME_MART_TABLE, build_time_report(monthly_totals).schema)

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.replace(LIVE_TIME_MART_TABLE, build_time_report(batch_df))

    return start_transactional_stream(
        monthly_totals, store, LIVE_TIME_MART_TABLE, write_batch, pace, mode="complete"
    )


def start_hourly_sales(
    deliveries: DataFrame, store: TableStore, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain revenue and counts of all, late and undated orders per store country and UTC hour of ``sent_at``.

    ``hourly_country_sales`` is partitioned by month, and each batch rewrites only the partitions it updates.
    """
    key_columns = ["hour_start", "store_country"]
    messages = conform_sales(deliveries).select(
        "message_id",
        utc_hour(F.col("sent_at")).alias("hour_start"),
        "store_country",
        "sale_total_price",
        (parse_sale_date() < utc_day(F.col("sent_at"))).alias("late"),
    )
    hourly_totals = (
        deduplicate_messages(messages)
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("order_count"),
            revenue("sale_total_price").alias("revenue"),
            F.count_if(F.col("late")).alias("late_count"),
            F.count_if(F.col("late").isNull()).alias("undated_count"),
        )
    )
    store.ensure(HOURLY_SALES_TABLE, hourly_totals.schema)
    month = format_month(utc_day(F.col("hour_start")))

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        with cached(batch_df):
            affected_months = [
                row[0] for row in batch_df.select(month).distinct().collect()
            ]
            unchanged = txn.parts(HOURLY_SALES_TABLE, affected_months).join(
                batch_df, key_columns, "left_anti"
            )
            txn.replace_parts(
                HOURLY_SALES_TABLE, unchanged.unionByName(batch_df), month
            )

    return start_transactional_stream(
        hourly_totals, store, HOURLY_SALES_TABLE, write_batch, pace, mode="update"
    )


def start_top_customers(
    deliveries: DataFrame,
    store: TableStore,
    pace: Pace = AVAILABLE_NOW,
    count: int = 10,
) -> StreamingQuery:
    """Write the top ``count`` customers by total spend to ``live_top_customers`` after each batch.

    A refund can demote a top customer and promote one with no new purchases, so every customer's total
    is stored in a bucketed table. Each batch upserts only the changed totals and recomputes the top
    customers of the affected buckets. The global ranking is then computed from the per-bucket results.
    """
    key_columns = ["first_name", "last_name", "email"]
    sort_order = [
        *desc_nulls_last("total_purchases"),
        *asc_nulls_last("email", "first_name", "last_name"),
    ]
    purchases = deliveries.filter(all_not_null(CUSTOMER.natural_key)).selectExpr(
        "message_id",
        *CUSTOMER.to_table_names(*CUSTOMER.natural_key),
        "sale_total_price",
    )
    totals = (
        deduplicate_messages(purchases)
        .groupBy(*key_columns)
        .agg(
            revenue("sale_total_price").alias("total_purchases"),
            F.count("*").alias("order_count"),
        )
    )
    schema = totals.selectExpr("bigint(NULL) AS purchase_rank", "*").schema
    store.ensure(TOP_CUSTOMERS_TABLE, schema)
    store.ensure(BUCKET_TOP_CUSTOMERS_TABLE, totals.schema)
    table = BucketedTable(
        store, CUSTOMER_TOTALS_TABLE, totals.schema, key_columns, pace
    )

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        with cached(batch_df):
            affected_buckets = table.touched_by(batch_df)
            unchanged = txn.parts(CUSTOMER_TOTALS_TABLE, affected_buckets).join(
                batch_df, key_columns, "left_anti"
            )
            txn.replace_parts(
                CUSTOMER_TOTALS_TABLE, unchanged.unionByName(batch_df), table.bucket
            )
        updated_totals = txn.parts(CUSTOMER_TOTALS_TABLE, affected_buckets).withColumn(
            "bucket", table.bucket
        )
        updated_top_k = top_k_per_group(
            updated_totals, "place", ["bucket"], sort_order, count
        ).drop("bucket", "place")
        unchanged_top_k = txn[BUCKET_TOP_CUSTOMERS_TABLE].filter(
            ~table.bucket.cast("string").isin(affected_buckets)
        )
        candidates = txn.replace(
            BUCKET_TOP_CUSTOMERS_TABLE,
            unchanged_top_k.unionByName(updated_top_k).hint("rebalance"),
        )
        ranked = [
            (rank, *row)
            for rank, row in enumerate(
                candidates.orderBy(*sort_order).take(count), start=1
            )
        ]
        txn.replace(
            TOP_CUSTOMERS_TABLE,
            create_small_dataframe(store.spark, ranked, schema).coalesce(1),
        )

    return start_transactional_stream(
        totals, store, TOP_CUSTOMERS_TABLE, write_batch, pace, mode="update"
    )
