"""Test streaming queries, including restart and recovery after injected failures."""

from __future__ import annotations

import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.comparison import assert_same_rows
from tests.faults import INJECTED_FAILURE_MESSAGE, stopped_after_writing
from tests.samples import (
    HEADER,
    DEFAULT_SENT_AT,
    csv_record,
    make_message,
    make_sale,
    write_csv_file,
)
from tillhouse.operators import lookup
from tillhouse.plans.build import replace_dimensions
from tillhouse.plans.load import get_file_status_report
from tillhouse.schemas import SALE_MESSAGE_SCHEMA, SOURCE_A, SOURCES
from tillhouse.sources.filesystem import SharedPath
from tillhouse.streaming import ingest, monitors
from tillhouse.streaming.sink import Pace
from tillhouse.streaming.sources import read_parquet_stream
from tillhouse.warehouse.model import ENTITY_DIMENSIONS

STREAM_PACE = Pace(partitions=2)
BEA = ("Bea", "Fox", "bea@example.com")


class FileStreamSource:
    """A Parquet stream source where each ``deliver`` call writes one file, read as one micro-batch."""

    def __init__(self, spark, folder, schema=SALE_MESSAGE_SCHEMA):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.count = 0
        self.stream = read_parquet_stream(spark, str(folder), schema, files_per_batch=1)

    def deliver(self, *rows):
        self.count += 1
        path = self.folder / f"{self.count}.parquet"
        pq.write_table(samples.make_arrow_table(rows, self.schema), path)
        os.utime(path, (DEFAULT_SENT_AT.timestamp() + self.count,) * 2)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox")


@pytest.mark.parametrize(
    ("start", "table", "columns", "expected"),
    [
        (
            ingest.start_message_staging,
            ingest.STAGED_MESSAGES_TABLE,
            "message_id",
            [(1,), (2,), (3,), (4,)],
        ),
        (
            monitors.start_monthly_revenue,
            monitors.LIVE_TIME_MART_TABLE,
            "order_count cumulative_revenue_ytd",
            [(3, 11), (1, 15)],
        ),
        (
            monitors.start_hourly_sales,
            monitors.HOURLY_SALES_TABLE,
            "order_count revenue",
            [(3, 13), (1, 2)],
        ),
        (
            monitors.start_top_customers,
            monitors.TOP_CUSTOMERS_TABLE,
            "purchase_rank total_purchases",
            [(1, 8), (2, 7)],
        ),
    ],
)
def test_processes_exactly_once_despite_failures_before_and_after_commit(
    inbox, store, start, table, columns, expected
):
    duplicate_message = make_message(1, 1)
    inbox.deliver(
        duplicate_message, make_message(2, 2, DEFAULT_SENT_AT + timedelta(days=400))
    )
    inbox.deliver(duplicate_message, make_message(3, 4, sale_date="5/1/2021"))
    inbox.deliver(
        make_message(3, 4, sale_date="5/1/2021"),
        make_message(4, 8, customer=BEA),
        duplicate_message,
    )

    with stopped_after_writing(table, skip=1):
        start(inbox.stream, store, STREAM_PACE).awaitTermination()

    original_create_text = SharedPath.create_text

    def commit_then_fail(path, text):
        original_create_text(path, text)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(SharedPath, "create_text", commit_then_fail)
        start(inbox.stream, store, STREAM_PACE).awaitTermination()

    start(inbox.stream, store, STREAM_PACE).awaitTermination()
    assert_same_rows(store[table].select(*columns.split()).collect(), expected)


def test_inactive_customer_regains_top_rank_after_leader_is_refunded(inbox, store):
    def refresh_top_customer():
        monitors.start_top_customers(
            inbox.stream, store, STREAM_PACE, count=1
        ).awaitTermination()
        return (
            store[monitors.TOP_CUSTOMERS_TABLE]
            .select("first_name", "total_purchases")
            .collect()
        )

    inbox.deliver(make_message(1, 5), make_message(2, 9, customer=BEA))
    assert refresh_top_customer() == [("Bea", 9)]
    inbox.deliver(make_message(3, -6, customer=BEA))
    assert refresh_top_customer() == [("Ann", 5)]


def test_product_keys_are_stable_across_upserts_and_restarts(spark, store, tmp_path):
    source_a, source_b = (
        FileStreamSource(spark, tmp_path / source.name, source.schema)
        for source in SOURCES
    )
    source_a.deliver(make_sale(product_name="Rope", product_price=None))
    ingest.start_product_upsert(
        source_a.stream, source_b.stream, store, STREAM_PACE
    ).awaitTermination()
    source_b.deliver(
        make_sale(product_name="Ball"), make_sale(product_name="Rope", product_price=3)
    )
    with stopped_after_writing(ingest.LIVE_PRODUCTS_TABLE):
        ingest.start_product_upsert(
            source_a.stream, source_b.stream, store, STREAM_PACE
        ).awaitTermination()
    ingest.start_product_upsert(
        source_a.stream, source_b.stream, store, STREAM_PACE
    ).awaitTermination()
    products_df = store[ingest.LIVE_PRODUCTS_TABLE].select(
        "product_key", "name", "price"
    )
    assert sorted(products_df.collect()) == [(1, "Rope", 3), (2, "Ball", 10)]


def test_single_row_batch_rewrites_only_affected_bucket(spark, inbox, store, tmp_path):
    source_a, source_b = (
        FileStreamSource(spark, tmp_path / source.name, source.schema)
        for source in SOURCES
    )

    def run_batch_and_list_folders(*names):
        source_a.deliver(*[make_sale(product_name=name) for name in names])
        inbox.deliver(
            *[
                make_message(100 * inbox.count + n, customer_email=name)
                for n, name in enumerate(names)
            ]
        )
        ingest.start_product_upsert(
            source_a.stream, source_b.stream, store, Pace(partitions=4)
        ).awaitTermination()
        monitors.start_top_customers(
            inbox.stream, store, Pace(partitions=4), count=2
        ).awaitTermination()
        return [
            set(store.folders(table))
            for table in (ingest.LIVE_PRODUCTS_TABLE, monitors.CUSTOMER_TOTALS_TABLE)
        ]

    for before, after in zip(
        run_batch_and_list_folders(*"abcdefghijklmnopqrst"),
        run_batch_and_list_folders("k"),
        strict=True,
    ):
        assert (len(after), len(before & after)) == (4, 3)
    assert sorted(
        row.product_key for row in store[ingest.LIVE_PRODUCTS_TABLE].collect()
    ) == list(range(1, 21))
    assert [
        row.email for row in sorted(store[monitors.TOP_CUSTOMERS_TABLE].collect())
    ] == ["k", "a"]


def test_fact_lookup_measures_dimension_sizes_once(spark, inbox, store, monkeypatch):
    dimensions = replace_dimensions(
        samples.make_feed(spark, [make_sale()]), store, ENTITY_DIMENSIONS
    )
    original_measured = lookup.measured
    sizes = []

    def spy_measured(lookups):
        sizes.extend(entry.size for entry in lookups)
        return original_measured(lookups)

    monkeypatch.setattr(lookup, "measured", spy_measured)
    inbox.deliver(make_message(1))
    inbox.deliver(make_message(2, customer=BEA, store_name=None))
    ingest.start_fact_lookup(
        inbox.stream, dimensions, store, STREAM_PACE
    ).awaitTermination()
    assert len(sizes) == 2 * len(ENTITY_DIMENSIONS) and None not in sizes
    expected_df = samples.make_arrivals(
        spark, [make_message(2, customer=BEA, store_name=None)]
    )
    assert (
        store[ingest.DEAD_LETTER_TABLE].select("message.*").collect()
        == expected_df.collect()
    )


def test_dead_letters_survive_restart_and_can_be_retried(spark, inbox, store):
    dimensions = replace_dimensions(
        samples.make_feed(spark, [make_sale()]), store, ENTITY_DIMENSIONS
    )
    inbox.deliver(
        make_message(1, sale_date="7/1/2024"),
        make_message(2, customer=BEA),
        make_message(3, sale_date=""),
    )
    with stopped_after_writing(ingest.RESOLVED_SALES_TABLE):
        ingest.start_fact_lookup(
            inbox.stream, dimensions, store, STREAM_PACE
        ).awaitTermination()
    ingest.start_fact_lookup(
        inbox.stream, dimensions, store, STREAM_PACE
    ).awaitTermination()
    outcomes_df = ingest.get_lookup_outcomes(store).select(
        "message_id", "customer_key", "date_key", "status"
    )
    assert sorted(outcomes_df.collect()) == [
        (1, 1, 20240701, "resolved"),
        (2, None, 20210103, "parked"),
        (3, 1, None, "parked"),
    ]

    updated_dimensions = replace_dimensions(
        samples.make_feed(spark, [make_sale(), make_sale(customer=BEA)]),
        store,
        ENTITY_DIMENSIONS,
    )
    with stopped_after_writing(ingest.RESOLVED_SALES_TABLE):
        ingest.retry_dead_letters(updated_dimensions, store)
    for _ in range(2):
        ingest.retry_dead_letters(updated_dimensions, store)
        outcomes_df = ingest.get_lookup_outcomes(store).select(
            "message_id", "customer_key", "status", "reason"
        )
        expected = [
            (1, 1, "resolved", None),
            (2, 2, "recovered", None),
            (3, 1, "parked", "date"),
        ]
        assert sorted(outcomes_df.collect()) == expected


def test_new_files_are_loaded_regardless_of_modification_time(store, tmp_path):
    def load_pending_files():
        ingest.start_csv_load(
            str(tmp_path / "landing"), store, SOURCE_A, files_per_batch=2
        ).awaitTermination()

    write_csv_file(tmp_path / "landing" / "1.csv", HEADER, csv_record(make_sale(id=1)))
    with stopped_after_writing(SOURCE_A.table):
        load_pending_files()
    write_csv_file(
        tmp_path / "landing" / "2.csv",
        HEADER,
        csv_record(make_sale(id=2)),
        "made,up,short,record",
    )
    write_csv_file(tmp_path / "landing" / "3.csv", HEADER, csv_record(make_sale(id=3)))
    os.utime(tmp_path / "landing" / "3.csv", (DEFAULT_SENT_AT.timestamp(),) * 2)
    load_pending_files()
    assert sorted(row.id for row in store[SOURCE_A.table].collect()) == [1, 3]
    assert [
        row.status for row in sorted(get_file_status_report(store, SOURCE_A).collect())
    ] == ["loaded", "rejected", "loaded"]


def test_starting_stream_preserves_session_config(spark, inbox, store):
    original_conf = spark.conf.getAll
    ingest.start_message_staging(inbox.stream, store, STREAM_PACE).awaitTermination()
    assert spark.conf.getAll == original_conf
    assert store[ingest.STAGED_MESSAGES_TABLE].collect() == []
