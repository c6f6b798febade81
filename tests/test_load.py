"""Test CSV file loading. The malformed records are synthetic."""

from __future__ import annotations

import random
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.comparison import assert_same_rows
from tests.faults import stopped_after_writing
from tests.samples import HEADER, csv_record, make_sale, write_csv_file
from tillhouse.functions.csv_fields import is_fully_parsed, split_fields
from tillhouse.plans import load as load_job
from tillhouse.plans.load import (
    clone_staging,
    get_file_status_report,
    load_files,
    load_folders,
)
from tillhouse.schemas import SALE_COLUMNS, SOURCE_A, SOURCE_B, SOURCE_FILE, SOURCES
from tillhouse.session import create_small_dataframe, session_settings
from tillhouse.sources import csv_files
from tillhouse.sources.csv_files import (
    list_files,
    read_records,
    restore_files,
    extract_restored_file_id,
)
from tillhouse.sources.csv_records import parse_records
from tillhouse.sources.dataset import RECORD_SCHEMA
from tillhouse.sources.store import TableStore
from tillhouse.streaming.ingest import start_csv_load

TEXTS = (
    None,
    "",
    " padded ",
    '"',
    '""',
    "a,b",
    "line\nbreak",
    "\n",
    "cr\r\nlf",
    "back\\",
    "\\N",
    "#hash",
    "Ёж 🐕",
)


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    return folder


def load(store, landing, source=SOURCE_A, **options):
    return dict(
        load_files(list_files(store.spark, str(landing)), store, source, **options)
    )


@pytest.mark.parametrize("source", SOURCES, ids=lambda source: source.name)
def test_csv_round_trip_preserves_values(store, landing, source):
    rows = [
        make_sale(id=n, store_name=text, supplier_country=text, customer_age=None)
        for n, text in enumerate(TEXTS)
    ]
    write_csv_file(landing / "plain.csv", HEADER, *map(csv_record, rows))
    write_csv_file(
        landing / "windows.csv",
        csv_files.BYTE_ORDER_MARK + HEADER,
        *map(csv_record, rows),
        line_end="\r\n",
    )
    (landing / "unended.csv").write_bytes(
        "\n".join([HEADER, *map(csv_record, rows)]).encode()
    )
    load(store, landing, source)
    expected = [
        tuple(row.values())
        for row in samples.make_arrow_table(rows * 3, source.schema).to_pylist()
    ]
    assert_same_rows(store[source.table].drop(SOURCE_FILE).collect(), expected)


def test_parses_valid_numbers_and_flags_invalid_ones(spark):
    cases = [
        ("product_price", "1.005", Decimal("1.01")),
        ("product_price", "-1.005", Decimal("-1.01")),
        ("product_price", " .5e1 ", Decimal("5.00")),
        ("customer_age", '"+41"', 41),
        ("id", "9223372036854775807", 2**63 - 1),
        *[
            ("product_price", text, None)
            for text in ("99999999.995", "NaN", "1f", "0x10", "١", '""', ".", "1e999")
        ],
        *[
            ("customer_age", text, None)
            for text in ("41.0", "4 1", "1e2", "2147483648", " ", "٤١")
        ],
    ]
    raw_rows = [
        (csv_record(make_sale(), **{column: text}),) for column, text, _ in cases
    ]
    records = create_small_dataframe(spark, raw_rows, "record_text string")
    for row, (column, text, expected) in zip(
        parse_records(records, SOURCE_A).collect(), cases, strict=True
    ):
        assert (row[column], row.bad_column) == (
            expected,
            column if expected is None else None,
        ), text


def test_rerun_loads_only_new_and_repaired_files(store, landing):
    write_csv_file(landing / "good.csv", HEADER, csv_record(make_sale(id=1)))
    write_csv_file(
        landing / "bad.csv",
        HEADER,
        csv_record(make_sale(id=2)),
        csv_record(make_sale(id=3), sale_quantity="two"),
    )
    assert load_folders({SOURCE_A: str(landing)}, store).collect() == [
        ("a", 0, 1, 1, 1, 1)
    ]
    rejected = get_file_status_report(store, SOURCE_A).filter("status = 'rejected'")
    assert rejected.select("first_bad_record", "reason", "bad_column").collect() == [
        (2, "number", "sale_quantity")
    ]
    assert load(store, landing) == {}

    write_csv_file(
        landing / "bad.csv",
        HEADER,
        csv_record(make_sale(id=2)),
        csv_record(make_sale(id=3)),
    )
    write_csv_file(landing / "again" / "good.csv", HEADER, csv_record(make_sale(id=1)))
    assert load(store, landing) == {"loaded": 2, "rows": 3}
    assert sorted(row.id for row in store[SOURCE_A.table].collect()) == [1, 1, 2, 3]
    assert [
        row.status for row in get_file_status_report(store, SOURCE_A).collect()
    ] == ["loaded"] * 3


def test_failure_between_data_and_ledger_writes_creates_no_duplicates(store, landing):
    for sale_id in range(5):
        write_csv_file(
            landing / f"{sale_id}.csv", HEADER, csv_record(make_sale(id=sale_id))
        )
    with stopped_after_writing(SOURCE_A.table, skip=1):
        load(store, landing, files_per_commit=2)
    assert store[SOURCE_A.table].count() == 2
    assert load(store, landing, files_per_commit=2) == {"loaded": 3, "rows": 3}
    assert sorted(row.id for row in store[SOURCE_A.table].collect()) == [0, 1, 2, 3, 4]


def test_loads_files_with_special_characters_in_names(store, landing):
    names = ["sales (1).csv", "a+b%20c.csv", "[x]{y}*?.csv", "выручка #2.csv"]
    for name in names:
        write_csv_file(landing / name, HEADER, csv_record(make_sale()))
    assert load(store, landing) == {"loaded": 4, "rows": 4}
    assert load(store, landing) == {}
    assert sorted(
        Path(row[SOURCE_FILE]).name for row in store[SOURCE_A.table].collect()
    ) == sorted(names)


def test_empty_folder_produces_empty_tables(store, landing):
    report = load_folders(dict.fromkeys(SOURCES, str(landing)), store)
    assert report.collect() == [("a", 0, 0, 0, 0, 0), ("b", 0, 0, 0, 0, 0)]
    assert store[SOURCE_B.table].drop(SOURCE_FILE).schema == SOURCE_B.schema


def test_source_b_is_stored_sorted_by_id(store, landing):
    columns = SALE_COLUMNS[::-1]
    write_csv_file(
        landing / "b.csv",
        ",".join(columns),
        *[csv_record(make_sale(id=sale_id), columns) for sale_id in (30, 4, 100)],
    )
    load(store, landing, SOURCE_B)
    assert pq.read_table(store.folders(SOURCE_B.table)[0])["id"].to_pylist() == [
        4,
        30,
        100,
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_block_read_matches_whole_file_read(spark, landing, line_end):
    rng = random.Random(6)
    multi_block_text = 'line with "quotes",\n' * 600
    descriptions = [rng.choice([*TEXTS, "a\n" * 200]) for _ in range(150)] + [
        multi_block_text,
        "last",
    ]
    records = [
        HEADER,
        *[csv_record(make_sale(product_description=text)) for text in descriptions],
    ]
    write_csv_file(landing / "large.csv", *records, line_end=line_end)
    file_sizes = {
        row.path: row.length for row in list_files(spark, str(landing)).collect()
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        block_df = read_records(spark, file_sizes, whole_file_bytes=0)
    whole_file_df = read_records(spark, file_sizes)
    assert [
        row.record_text for row in block_df.orderBy("record_no").collect()
    ] == records
    assert sorted(block_df.select(*whole_file_df.columns).collect()) == sorted(
        whole_file_df.collect()
    )


def test_multipart_file_loads_atomically_across_batches(spark, store, tmp_path):
    columns = SALE_COLUMNS[::-1]
    valid_file = [
        ",".join(columns),
        *[
            csv_record(make_sale(id=n, store_name="two\nlines"), columns)
            for n in range(35)
        ],
    ]
    malformed_file = [*valid_file, "short"]
    records = [
        (file_id, *record)
        for file_id, file in enumerate([valid_file, malformed_file, valid_file[:2]])
        for record in enumerate(file)
    ]
    restore_files(
        create_small_dataframe(spark, records, RECORD_SCHEMA),
        str(tmp_path / "pieces"),
        records_per_piece=3,
    )
    start_csv_load(
        str(tmp_path / "pieces"), store, SOURCE_B, files_per_batch=10
    ).awaitTermination()
    assert sorted(row.id for row in store[SOURCE_B.table].collect()) == [0, *range(35)]
    file_statuses = get_file_status_report(store, SOURCE_B).select(
        extract_restored_file_id(), "record_count", "first_bad_record"
    )
    assert sorted(file_statuses.collect()) == [(0, 35, None), (1, 36, 36), (2, 1, None)]


def sales(*ids):
    return [
        csv_record(
            make_sale(
                id=sale_id, store_name='two\n"lines"' if sale_id % 3 == 0 else "x"
            )
        )
        for sale_id in ids
    ]


# Each case is (file records, first bad record number for source A, first bad record number for source B).
QUOTING_ERROR_CASES = [
    ([HEADER, *sales(*range(40))], None, None),
    ([HEADER.replace("product_size", 'product_size 12"'), *sales(*range(40))], None, 0),
    ([f'"{HEADER}', *sales(*range(1, 40))], None, 0),
    ([f'"{HEADER}', *sales(*[1] * 40)], None, 0),
    (
        [HEADER.replace("product_size", '"product\nsize"'), *sales(*range(40))],
        None,
        None,
    ),
    (
        [
            HEADER,
            *sales(*range(20)),
            csv_record(make_sale(), store_name='"open'),
            *sales(*[1] * 40),
        ],
        21,
        21,
    ),
    (
        [
            HEADER,
            *sales(*range(20)),
            csv_record(make_sale(), store_name='"open'),
            *sales(*[1] * 20, *range(9)),
        ],
        21,
        21,
    ),
    (
        [
            HEADER,
            *[*sales(*range(15)), csv_record(make_sale(), product_size='12"')] * 2,
            *sales(1),
        ],
        16,
        16,
    ),
    (
        [
            HEADER,
            *sales(3),
            csv_record(make_sale(), customer_age="old"),
            *sales(*range(30)),
            '"open',
        ],
        2,
        2,
    ),
]


@pytest.mark.parametrize("source", SOURCES, ids=lambda source: source.name)
def test_rows_and_file_statuses_match_across_read_modes(
    spark, tmp_path, monkeypatch, source
):
    records = [
        (file_id, *record)
        for file_id, (file, *_) in enumerate(QUOTING_ERROR_CASES)
        for record in enumerate(file)
    ]
    first_bad_records = [
        expected_by_source[source.by_name]
        for _, *expected_by_source in QUOTING_ERROR_CASES
    ]
    loaded = []
    for read_mode, records_per_piece, whole_file_bytes in (
        ("whole", 999, 10**6),
        ("blocks", 999, 0),
        ("pieces", 7, 0),
    ):
        store = TableStore(spark, str(tmp_path / read_mode))
        landing = tmp_path / f"landing-{read_mode}"
        restore_files(
            create_small_dataframe(spark, records, RECORD_SCHEMA),
            str(landing),
            records_per_piece,
        )
        reader = partial(read_records, whole_file_bytes=whole_file_bytes)
        monkeypatch.setattr("tillhouse.plans.load.read_records", reader)
        small_block_settings = {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "0",
        }
        with session_settings(spark, small_block_settings):
            load(store, landing, source)
        file_statuses = get_file_status_report(store, source).select(
            extract_restored_file_id(), "first_bad_record"
        )
        assert sorted(file_statuses.collect()) == list(
            enumerate(first_bad_records)
        ), read_mode
        loaded.append(
            sorted(
                store[source.table]
                .select(extract_restored_file_id(), *SALE_COLUMNS)
                .collect()
            )
        )
    assert loaded[0] == loaded[1] == loaded[2]
    assert len(loaded[0]) == sum(
        len(file) - 1
        for (file, *_), first_bad in zip(QUOTING_ERROR_CASES, first_bad_records)
        if first_bad is None
    )


def test_record_boundaries_match_across_read_modes_with_random_quotes(spark, landing):
    rng = random.Random(8)
    for file_id in range(40):
        write_csv_file(
            landing / f"{file_id}.csv",
            "".join(rng.choices(['"', ",", "a", "\n", ',"', '",', "\r\n"], k=120)),
        )
    file_sizes = {
        row.path: row.length for row in list_files(spark, str(landing)).collect()
    }
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "70",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        block_df = read_records(spark, file_sizes, whole_file_bytes=0)
    whole_file_df = read_records(spark, file_sizes).withColumn(
        "fields", split_fields("record_text")
    )
    block_records = {
        (row[SOURCE_FILE], row.record_no): row.record_text for row in block_df.collect()
    }
    whole_file_records = whole_file_df.withColumn(
        "is_quoted_well", is_fully_parsed("fields", "record_text")
    ).collect()
    header_field_counts = {
        row[SOURCE_FILE]: len(row.fields)
        for row in whole_file_records
        if row.record_no == 0 and row.is_quoted_well
    }
    assert len(block_records) == len(whole_file_records)
    for row in whole_file_records:
        allowed = {row.record_text} if row.is_quoted_well else {None}
        if "\n" in row.record_text and len(row.fields) != header_field_counts.get(
            row[SOURCE_FILE]
        ):
            allowed.add(None)
        assert block_records[row[SOURCE_FILE], row.record_no] in allowed


def test_loads_very_long_field_without_truncation(store, landing):
    description = ("x" * 1023 + "\n") * 33 * 1024
    write_csv_file(
        landing / "long.csv",
        HEADER,
        csv_record(make_sale(product_description=description)),
        csv_record(make_sale()),
    )
    assert load(store, landing) == {"loaded": 1, "rows": 2}
    assert store[SOURCE_A.table].selectExpr("max(length(product_description))").first()[
        0
    ] == len(description)


@pytest.mark.parametrize(
    "size", ["12", '12"'], ids=["never closed", "closed by another stray quote"]
)
def test_lines_after_stray_quote_are_not_concatenated(spark, landing, size):
    unclosed_record = csv_record(make_sale(), store_name='"open')
    last_record = csv_record(make_sale(), product_size=size)
    write_csv_file(
        landing / "large.csv",
        HEADER,
        unclosed_record,
        *[csv_record(make_sale())] * 100,
        last_record,
    )
    file_sizes = {
        row.path: row.length for row in list_files(spark, str(landing)).collect()
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        parsed = parse_records(
            read_records(spark, file_sizes, whole_file_bytes=0).filter("record_no > 0"),
            SOURCE_A,
        )
    assert parsed.select("record_no", "record_text", "reason").collect() == [
        (1, None, "shape")
    ]


def test_each_record_is_read_once(spark, store, landing, monkeypatch):
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(
        lambda text: read_count.add(1) or text, "string"
    ).asNondeterministic()

    def read_and_count_records(*args):
        return read_records(*args).withColumn(
            "record_text", count_reads_udf("record_text")
        )

    monkeypatch.setattr(load_job, "read_records", read_and_count_records)
    write_csv_file(
        landing / "good.csv", HEADER, csv_record(make_sale()), csv_record(make_sale())
    )
    write_csv_file(landing / "short.csv", HEADER, "1,2")
    assert load(store, landing) == {"loaded": 1, "rejected": 1, "rows": 2}
    assert read_count.value == 5


@pytest.mark.parametrize(
    "partition_by", [[], ["store_city"]], ids=["shared", "partitioned"]
)
def test_load_appends_to_clone_without_modifying_original(
    spark, store, landing, tmp_path, partition_by
):
    original_path = str(tmp_path / "earlier system")
    samples.make_staging_tables(spark, [make_sale(id=1)])[0].write.partitionBy(
        *partition_by
    ).parquet(original_path)
    clone_staging(original_path, store, SOURCE_A)
    assert bool(list(Path(store.root).rglob("*.parquet"))) == bool(partition_by)

    write_csv_file(landing / "new.csv", HEADER, csv_record(make_sale(id=2)))
    load(store, landing)
    df = TableStore(spark, store.root)[SOURCE_A.table].selectExpr(
        "id", "store_city", f"{SOURCE_FILE} IS NULL"
    )
    assert sorted(df.collect()) == [(1, "x", True), (2, "x", False)]
    store.compact(SOURCE_A.table)
    assert all(folder.startswith(store.root) for folder in store.unused_folders())
    assert [row.id for row in spark.read.parquet(original_path).collect()] == [1]
