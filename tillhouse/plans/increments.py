"""Incremental jobs that apply new sale messages to stored tables without a rebuild.

Each job commits its tables atomically and is idempotent. Messages appended to the fact table are
stored in full so that a rebuild can include them. Messages merged only into a mart are tracked in a
ledger, which the mart references in its notes (table metadata). A rebuild writes the mart without
that note, invalidating the ledger along with the rows it tracked. It records instead how many
appends its fact table included, since the rebuilt mart already contains those messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_sale_date
from tillhouse.functions.money import to_money, sum_money
from tillhouse.operators.lookup import can_broadcast, lookup_join, lookup_all
from tillhouse.operators.numbering import (
    asc_nulls_last,
    get_max_id,
    add_row_numbers,
    top_k_per_group,
)
from tillhouse.operators.sets import union_all
from tillhouse.operators.survivorship import upsert_max_values
from tillhouse.schemas import SALE_COLUMNS, SOURCE_A, SOURCE_FILE, validate_schema
from tillhouse.session import run_concurrently, materialize
from tillhouse.sources.store import Transaction, TableStore
from tillhouse.warehouse.dimensions import (
    build_date_dimension,
    build_key_lookup,
    assign_surrogate_keys,
    merge_members,
)
from tillhouse.warehouse.fact import build_key_lookups, resolve_keys
from tillhouse.warehouse.feed import all_not_null, conform_sales, invalid_row_reason
from tillhouse.warehouse.marts import RANKED_MARTS, TIME_MART, Mart, build_time_report
from tillhouse.warehouse.model import (
    CUSTOMER,
    DATE,
    DIMENSION_TABLES,
    FACT_TABLE,
    FACT_COLUMNS,
    FACT_DIMENSIONS,
    PRODUCT,
    STORE,
    SUPPLIER,
    Dimension,
)
from tillhouse.warehouse.star import (
    SUMMARY_TABLE_KEYS,
    SummarizedStarSchema,
    merge_totals,
    aggregate_sales,
)

APPENDED_SALES_TABLE = "_appended_sales"
QUARANTINED_MESSAGES_TABLE = "_quarantined_messages"
TIME_MART_LEDGER_TABLE = "_merged_messages"
RANKED_MARTS_LEDGER_TABLE = "_ranked_messages"

# Metadata key for a table's high-water mark: the number of the last append it includes.
APPENDED_THROUGH = "appended_through"


def upsert_dimension(
    arrivals: DataFrame, warehouse: TableStore, dimension: Dimension
) -> DataFrame:
    """Upsert incoming members into a stored dimension by column-wise maximum, preserving existing keys.

    The table must not have a parent foreign key, because the merged values might not match any parent.
    Returns the updated table, with ``change`` set to 'inserted', 'updated' or 'unchanged' for each member.
    """
    updates = conform_sales(arrivals).selectExpr(
        *dimension.to_table_names(*dimension.columns)
    )
    key_order = [dimension.columns[column] for column in dimension.key_order]
    with warehouse.change() as txn:
        existing = txn[dimension.table]
        if dimension.parent and dimension.parent.key in existing.columns:
            raise ValueError(
                f"{dimension.table} can only be merged into without {dimension.parent.key}"
            )
        merged = upsert_max_values(existing, updates, dimension.key, key_order)
        txn.replace(dimension.table, merged.drop("change"))
    return merged


def append_sales(arrivals: DataFrame, warehouse: TableStore) -> DataFrame:
    """Append new messages to the fact table, first inserting any missing dimension members and dates.

    Existing fact rows and keys are unchanged. Messages are stored in ``APPENDED_SALES_TABLE``, except that
    those without a valid date or a complete customer and seller go to ``QUARANTINED_MESSAGES_TABLE``.
    Returns the fact rows added by this run, each with its ``message_id``.
    """
    with warehouse.change() as txn:
        last_key = warehouse.notes(FACT_TABLE).get("last_key") or get_max_id(
            txn[FACT_TABLE], "sale_key"
        )
        if APPENDED_SALES_TABLE not in txn.base:
            txn.create(
                APPENDED_SALES_TABLE, arrivals.withColumn("append_no", F.lit(0)).schema
            )
        processed_tables = [
            txn[name]
            for name in (APPENDED_SALES_TABLE, QUARANTINED_MESSAGES_TABLE)
            if name in txn
        ]
        messages = materialize(
            _get_unprocessed_messages(arrivals, processed_tables).withColumn(
                "reason", invalid_row_reason()
            )
        )
        txn.append(QUARANTINED_MESSAGES_TABLE, messages.filter("reason IS NOT NULL"))

        valid_messages = messages.filter("reason IS NULL").drop("reason")
        metadata = {
            APPENDED_THROUGH: warehouse.notes(APPENDED_SALES_TABLE).get(
                APPENDED_THROUGH, 0
            )
            + 1
        }
        txn.append(
            APPENDED_SALES_TABLE,
            valid_messages.withColumn("append_no", F.lit(metadata[APPENDED_THROUGH])),
            **metadata,
        )
        # Read back from the stored table so that later steps, which need few columns, benefit from column pruning.
        appended_messages = txn[APPENDED_SALES_TABLE].filter(
            F.col("append_no") == metadata[APPENDED_THROUGH]
        )
        new_facts = add_row_numbers(
            _resolve_message_keys(txn, appended_messages, FACT_DIMENSIONS),
            "sale_key",
            after=last_key,
        )
        new_last_key = max(last_key, get_max_id(new_facts, "sale_key"))
        txn.append(
            FACT_TABLE,
            new_facts.select(*FACT_COLUMNS),
            last_key=new_last_key,
            **metadata,
        )
    committed_facts = txn[FACT_TABLE].filter(F.col("sale_key") > last_key)
    return (
        new_facts.select("message_id", "sale_key")
        .join(committed_facts, "sale_key")
        .select("message_id", *FACT_COLUMNS)
    )


def with_appended_sales(
    staging_a: DataFrame, warehouse: TableStore
) -> tuple[DataFrame, dict[str, int]]:
    """Return the union of source A and all appended sales, plus the metadata for tables built from it."""
    appended_version = warehouse.versions().get(APPENDED_SALES_TABLE)
    if appended_version is None:
        return staging_a, {}
    validate_schema(
        staging_a, SOURCE_A.schema, SOURCE_A.table, also_allowed=[SOURCE_FILE]
    )
    return (
        staging_a.unionByName(
            warehouse.read(appended_version).select(*SALE_COLUMNS),
            allowMissingColumns=True,
        ),
        appended_version.notes,
    )


def append_missing_members(
    txn: Transaction, rows: DataFrame, dimensions: Sequence[Dimension]
) -> dict[str, DataFrame]:
    """Append missing members from conformed rows with the next surrogate keys, and return the dimension tables.

    Missing parents (pets, categories) are added too, so no member is dropped. Natural keys with a null are skipped.
    """

    def extend(dimension: Dimension) -> tuple[str, DataFrame]:
        keyed_rows = (
            rows
            if dimension is DATE
            else rows.filter(all_not_null(dimension.natural_key))
        )
        return dimension.table, _extend_dimension(txn, dimension, keyed_rows)

    return dict(run_concurrently(rows.sparkSession, extend, dimensions))


def merge_into_time_mart(arrivals: DataFrame, warehouse: TableStore) -> DataFrame:
    """Merge each new message into its sale month, however late it arrives, without reading the fact table.

    A late-arriving sale also restates the rest of its year. Returns the updated mart, with the number of
    ``added_orders`` per month.
    """
    sales = arrivals.filter(invalid_row_reason().isNull()).select(
        "message_id", parse_sale_date().alias("day"), "sale_total_price"
    )
    with warehouse.change() as txn:
        existing = txn[TIME_MART.table].select(
            "year",
            "month",
            to_money("monthly_revenue").alias("amount"),
            "order_count",
            F.lit(0).alias("added"),
        )
        new_messages, metadata = _register_unmerged_messages(
            txn, sales, TIME_MART.table, TIME_MART_LEDGER_TABLE
        )
        increment = new_messages.select(
            F.year("day"),
            F.month("day"),
            to_money("sale_total_price"),
            F.lit(1),
            F.lit(1),
        )
        monthly_totals = (
            existing.union(increment)
            .groupBy("year", "month")
            .agg(
                sum_money("amount").alias("monthly_revenue"),
                F.sum("order_count").alias("order_count"),
                F.sum("added").alias("added_orders"),
            )
        )
        report = materialize(build_time_report(monthly_totals))
        txn.replace(TIME_MART.table, report.drop("added_orders"), **metadata)
    return report


def merge_into_ranked_marts(
    arrivals: DataFrame, warehouse: TableStore
) -> dict[Mart, DataFrame]:
    """Merge new messages into the five ranked marts and recompute all ranks, without reading the fact table.

    Sales are added to the summary tables stored with the marts. Missing dimension members are inserted
    as in ``append_sales``, and existing members keep their attributes. Returns the updated marts, with
    the number of ``added_orders`` per row.
    """
    with warehouse.change() as txn:
        existing = {
            name: txn[name].withColumn("added_orders", F.lit(0))
            for name in SUMMARY_TABLE_KEYS
        }
        new_messages, metadata = _register_unmerged_messages(
            txn,
            arrivals.filter(invalid_row_reason().isNull()),
            next(iter(SUMMARY_TABLE_KEYS)),
            RANKED_MARTS_LEDGER_TABLE,
        )
        sales = materialize(
            _resolve_message_keys(
                txn, new_messages, (CUSTOMER, PRODUCT, STORE, SUPPLIER)
            )
        )

        def update_summary(name: str) -> tuple[str, DataFrame]:
            increment = aggregate_sales(sales, SUMMARY_TABLE_KEYS[name]).withColumn(
                "added_orders", F.col("orders")
            )
            totals = merge_totals(
                existing[name].unionByName(increment),
                SUMMARY_TABLE_KEYS[name],
                ["added_orders"],
            )
            return name, txn.replace(name, totals, **metadata)

        summaries = dict(
            run_concurrently(warehouse.spark, update_summary, SUMMARY_TABLE_KEYS)
        )
        star = SummarizedStarSchema(
            {name: txn[name] for name in DIMENSION_TABLES} | summaries, ["added_orders"]
        )

        def rebuild_mart(mart: Mart) -> tuple[Mart, DataFrame]:
            report = mart.build(star)
            txn.replace(mart.table, report.drop("added_orders"))
            return mart, report

        return dict(run_concurrently(warehouse.spark, rebuild_mart, RANKED_MARTS))


def _register_unmerged_messages(
    txn: Transaction, deliveries: DataFrame, target_table: str, ledger: str
) -> tuple[DataFrame, dict]:
    """Record messages not yet in ``target_table`` in its ledger, and return them with its updated metadata."""
    metadata = txn.base[target_table].notes
    if metadata.get("ledger") != ledger:
        txn.create(ledger, deliveries.select("message_id").schema)
    processed_tables = [txn[ledger]]
    if last_append_no := metadata.get(APPENDED_THROUGH):
        processed_tables.append(
            txn[APPENDED_SALES_TABLE].filter(F.col("append_no") <= last_append_no)
        )
    new_messages = materialize(_get_unprocessed_messages(deliveries, processed_tables))
    txn.append(ledger, new_messages.select("message_id"))
    return new_messages, metadata | {"ledger": ledger}


def _get_unprocessed_messages(
    deliveries: DataFrame, processed_tables: Sequence[DataFrame]
) -> DataFrame:
    """Return the deduplicated messages whose ids are not in any of ``processed_tables``.

    Ids are compared first. If few are new, as in a replay, the already processed messages are never shuffled.
    """
    processed_ids = union_all(table.select("message_id") for table in processed_tables)
    incoming_ids = deliveries.select("message_id").distinct()
    new_ids = materialize(
        lookup_join(
            incoming_ids, processed_ids, ["message_id"], "left_anti", few_rows=True
        ).toDF("_new_id")
    )
    if can_broadcast(new_ids):
        return _each_once(
            deliveries.join(
                F.broadcast(new_ids), F.expr("message_id <=> _new_id"), "left_semi"
            )
        )
    return lookup_join(
        _each_once(deliveries),
        processed_ids,
        ["message_id"],
        "left_anti",
        few_rows=True,
    )


def _each_once(deliveries: DataFrame) -> DataFrame:
    """Deduplicate on ``message_id`` by keeping one whole row; ``dropDuplicates`` would aggregate every column."""
    return top_k_per_group(
        deliveries, "_copy", ["message_id"], asc_nulls_last("message_id"), 1
    ).drop("_copy")


def _resolve_message_keys(
    txn: Transaction, messages: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Insert any missing dimension members, then convert the messages to fact rows without a sale key."""
    sales = conform_sales(messages)
    lookups = build_key_lookups(
        append_missing_members(txn, sales, dimensions), dimensions
    )
    return resolve_keys(sales, lookups, carry=["message_id"], few_rows=True)


def _extend_dimension(
    txn: Transaction, dimension: Dimension, rows: DataFrame
) -> DataFrame:
    """Append the missing members of ``rows`` and their parents, and return the updated dimension table."""
    txn.append(dimension.table, _build_new_members(txn, dimension, rows))
    return txn[dimension.table]


def _build_new_members(
    txn: Transaction, dimension: Dimension, rows: DataFrame
) -> DataFrame:
    table = txn[dimension.table]
    if dimension is DATE:
        return build_date_dimension(rows).join(
            table.select(DATE.key), DATE.key, "left_anti"
        )
    new_members = lookup_all(
        merge_members(rows, dimension),
        [build_key_lookup(table, dimension)],
        "left_anti",
        few_rows=True,
    )
    parent_table = None
    if dimension.parent:
        new_members = materialize(new_members)
        parent_table = _extend_dimension(txn, dimension.parent, new_members)
    return assign_surrogate_keys(
        new_members, dimension, parent_table, after=get_max_id(table, dimension.key)
    )
