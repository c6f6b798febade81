"""Streaming ingestion of files and messages into staging, dimension and fact tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from tillhouse.functions.dates import date_key, parse_sale_date
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.survivorship import upsert_max_values
from tillhouse.plans.load import FILES_PER_COMMIT, load_files, ensure_staging_tables
from tillhouse.schemas import Source
from tillhouse.session import cached
from tillhouse.sources.csv_files import stream_file_listing
from tillhouse.sources.store import Transaction, TableStore
from tillhouse.streaming.sink import (
    AVAILABLE_NOW,
    BucketedTable,
    Pace,
    start_foreach_batch,
    start_transactional_stream,
)
from tillhouse.streaming.sources import deduplicate_messages
from tillhouse.warehouse.fact import build_key_lookups, resolve_keys
from tillhouse.warehouse.feed import (
    all_not_null,
    build_feed,
    conform_sales,
    invalid_row_reason,
)
from tillhouse.warehouse.model import (
    CATEGORY,
    DATE,
    ENTITY_DIMENSIONS,
    FACT_KEYS,
    PRODUCT,
    Dimension,
)

STAGED_MESSAGES_TABLE = "staged_messages"
LIVE_PRODUCTS_TABLE = "live_products"
RESOLVED_SALES_TABLE = "resolved_sales"
DEAD_LETTER_TABLE = "parked_messages"

RESOLVED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        *(StructField(dimension.key, LongType()) for dimension in ENTITY_DIMENSIONS),
        StructField(DATE.key, IntegerType()),
        StructField("quantity", IntegerType()),
        StructField("total_price", DoubleType()),
        StructField("recovered", BooleanType()),
    ]
)


def start_csv_load(
    landing_dir: str,
    staging: TableStore,
    source: Source,
    pace: Pace = AVAILABLE_NOW,
    files_per_batch: int = FILES_PER_COMMIT,
) -> StreamingQuery:
    """Watch a directory and load each file as it lands, using the same rules and ledger as the batch load.

    Files must appear atomically, for example by being moved in. The ledger makes batch replays idempotent.
    """
    ensure_staging_tables(staging, source)

    def load_batch(files: DataFrame, _: int) -> None:
        load_files(files, staging, source)

    return start_foreach_batch(
        stream_file_listing(staging.spark, landing_dir, files_per_batch),
        staging,
        source.table,
        load_batch,
        pace,
    )


def start_message_staging(
    deliveries: DataFrame, staging: TableStore, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Deduplicate messages and append them unmodified to ``staged_messages``."""
    staging.ensure(STAGED_MESSAGES_TABLE, deliveries.schema)

    def write_batch(messages: DataFrame, txn: Transaction) -> None:
        txn.append(STAGED_MESSAGES_TABLE, messages)

    return start_transactional_stream(
        deduplicate_messages(deliveries),
        staging,
        STAGED_MESSAGES_TABLE,
        write_batch,
        pace,
    )


def start_product_upsert(
    stream_a: DataFrame,
    stream_b: DataFrame,
    store: TableStore,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert one merged row per product into ``live_products``. A product's surrogate key never changes.

    The stored table is the only state, because maximum values don't depend on row order or duplicates.
    The table is bucketed, and each batch reads and rewrites only the buckets that contain its products.
    """
    products = build_feed(stream_a, stream_b).selectExpr(
        *PRODUCT.to_table_names(*PRODUCT.natural_key),
        *CATEGORY.to_table_names(*CATEGORY.natural_key),
        *PRODUCT.to_table_names(
            "product_price", "product_rating", "product_reviews", "product_description"
        ),
    )
    natural_key = ["name", "brand"]
    schema = products.selectExpr(f"bigint(NULL) AS {PRODUCT.key}", "*").schema
    table = BucketedTable(store, LIVE_PRODUCTS_TABLE, schema, natural_key, pace)

    def write_batch(batch: DataFrame, txn: Transaction) -> None:
        last_key = txn.base[LIVE_PRODUCTS_TABLE].notes.get("last_key", 0)
        existing_df = txn.parts(LIVE_PRODUCTS_TABLE, table.touched_by(batch))
        merged_df = upsert_max_values(
            existing_df, batch, PRODUCT.key, natural_key, last_key
        )
        last_key += merged_df.filter("change = 'inserted'").count()
        txn.replace_parts(
            LIVE_PRODUCTS_TABLE,
            merged_df.drop("change"),
            table.bucket,
            last_key=last_key,
        )

    return start_transactional_stream(
        products, store, LIVE_PRODUCTS_TABLE, write_batch, pace
    )


def start_fact_lookup(
    deliveries: DataFrame,
    dimensions: Mapping[str, DataFrame],
    store: TableStore,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Resolve each message's foreign keys against static dimension tables.

    Messages with all six keys go to ``resolved_sales``. The rest go to the dead-letter table ``parked_messages``
    with the keys that were found, the ``reason``, and the original ``message`` for ``retry_dead_letters``.
    """
    lookups = build_key_lookups(dimensions, ENTITY_DIMENSIONS)
    store.ensure(RESOLVED_SALES_TABLE, RESOLVED_SCHEMA)
    dead_letter_schema = (
        StructType([*RESOLVED_SCHEMA])
        .add("reason", "string")
        .add("message", deliveries.schema)
    )
    store.ensure(DEAD_LETTER_TABLE, dead_letter_schema)

    def write_batch(batch: DataFrame, txn: Transaction) -> None:
        with cached(batch):
            _resolve_or_dead_letter(batch, lookups, txn)

    return start_transactional_stream(
        deduplicate_messages(deliveries), store, RESOLVED_SALES_TABLE, write_batch, pace
    )


def retry_dead_letters(dimensions: Mapping[str, DataFrame], store: TableStore) -> None:
    """Retry dead-lettered messages after new dimension members arrive. Run this only while the stream is stopped.

    Messages whose keys now all resolve move atomically to ``resolved_sales``, marked as ``recovered``.
    """
    with store.change() as txn:
        dead_letters = txn[DEAD_LETTER_TABLE]
        txn.create(DEAD_LETTER_TABLE, dead_letters.schema)
        _resolve_or_dead_letter(
            dead_letters.select("message.*"),
            build_key_lookups(dimensions, ENTITY_DIMENSIONS),
            txn,
            is_retry=True,
        )


def get_lookup_outcomes(store: TableStore) -> DataFrame:
    """Return every message processed by the fact lookup, with its keys, ``status`` and any dead-letter ``reason``.

    The status is 'resolved', 'recovered' by a retry, or 'parked'. The reason is 'date', 'null_key' or 'unknown_member'.
    """
    resolved, dead_letters = store.snapshot(
        [RESOLVED_SALES_TABLE, DEAD_LETTER_TABLE]
    ).values()
    status = (
        F.when(F.col("reason").isNotNull(), "parked")
        .when(F.col("recovered"), "recovered")
        .otherwise("resolved")
    )
    all_messages = resolved.unionByName(
        dead_letters.drop("message"), allowMissingColumns=True
    )
    return all_messages.select(
        *resolved.columns, status.alias("status"), "reason"
    ).drop("recovered")


def _resolve_or_dead_letter(
    messages: DataFrame,
    lookups: Mapping[Dimension, Lookup],
    txn: Transaction,
    is_retry: bool = False,
) -> None:
    invalid_reason = F.when(parse_sale_date().isNull(), "date").when(
        invalid_row_reason().isNotNull(), "null_key"
    )
    extra_cols = {
        "message": F.struct(*messages.columns),
        DATE.key: date_key(parse_sale_date()),
        "reason": invalid_reason,
    }
    keyed_df = resolve_keys(
        conform_sales(messages.withColumns(extra_cols)),
        lookups,
        "left",
        ["message_id", *extra_cols],
        few_rows=True,
    )
    is_resolved = all_not_null(FACT_KEYS)
    outcome_cols = {
        "recovered": is_resolved & F.lit(is_retry),
        "reason": F.coalesce("reason", F.lit("unknown_member")),
    }
    with cached(keyed_df.withColumns(outcome_cols)) as outcomes_df:
        txn.append(
            RESOLVED_SALES_TABLE,
            outcomes_df.filter(is_resolved).select(*RESOLVED_SCHEMA.names),
        )
        txn.append(DEAD_LETTER_TABLE, outcomes_df.filter(~is_resolved))
