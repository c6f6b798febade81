"""Test data factories for sale records. All people, addresses and malformed records are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import (
    DECIMAL_COLUMNS,
    SALE_COLUMNS,
    SALE_MESSAGE_SCHEMA,
    SOURCE_A,
    SOURCE_B,
    TEXT_COLUMNS,
)
from tillhouse.warehouse.feed import build_feed

HEADER = ",".join(SALE_COLUMNS)
DEFAULT_SENT_AT = datetime(2024, 7, 1, 12, tzinfo=timezone.utc)

_COLUMN_GROUPS = {
    "customer": ("customer_first_name", "customer_last_name", "customer_email"),
    "seller": ("seller_first_name", "seller_last_name", "seller_email"),
    "pet": ("customer_pet_type", "customer_pet_name", "customer_pet_breed"),
    "category": ("product_category", "pet_category"),
}


def make_sale(total=10, **overrides) -> dict:
    """Build a default sale with column overrides. ``customer``, ``seller``, ``pet`` and ``category`` take tuples."""
    row = {name: "x" if name in TEXT_COLUMNS else 1 for name in SALE_COLUMNS}
    defaults = {
        "customer": ("Ann", "Lee", "ann@example.com"),
        "pet": ("cat", "Tom", "Siamese"),
        "category": ("Toy", "Cats"),
        "product_name": "Ball",
        "product_price": 10,
        "product_rating": 4,
        "product_release_date": "9/1/2020",
        "sale_date": "1/3/2021",
        "sale_total_price": total,
    }
    for name, value in (defaults | overrides).items():
        row |= (
            dict(zip(_COLUMN_GROUPS[name], value, strict=True))
            if name in _COLUMN_GROUPS
            else {name: value}
        )
    return row


def make_message(
    message_id: int, total=10, sent_at: datetime = DEFAULT_SENT_AT, **overrides
) -> dict:
    """Build the record for a single delivery of a sale message."""
    return {
        "message_id": message_id,
        "sent_at": sent_at,
        **make_sale(total, **overrides),
    }


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table with the given schema. For source B, replace nulls with its defaults."""
    is_source_b = schema == SOURCE_B.schema

    def cast_value(name, value):
        if value is None:
            return ("" if name in TEXT_COLUMNS else 0) if is_source_b else None
        if name in DECIMAL_COLUMNS:
            return float(value) if is_source_b else Decimal(str(value))
        return value

    records = [
        {name: cast_value(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_staging_tables(
    spark: SparkSession, rows_a: Iterable[Mapping], rows_b: Iterable[Mapping] = ()
) -> list[DataFrame]:
    """Build the staging DataFrames for sources A and B."""
    schemas = (SOURCE_A.schema, SOURCE_B.schema)
    return [
        spark.createDataFrame(make_arrow_table(rows, schema), schema)
        for rows, schema in zip((rows_a, rows_b), schemas)
    ]


def make_feed(
    spark: SparkSession, rows_a: Iterable[Mapping], rows_b: Iterable[Mapping] = ()
) -> DataFrame:
    """Build the feed from the staging rows of sources A and B."""
    return build_feed(*make_staging_tables(spark, rows_a, rows_b))


def make_arrivals(spark: SparkSession, messages: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame of incoming sale messages."""
    return spark.createDataFrame(
        make_arrow_table(messages, SALE_MESSAGE_SCHEMA), SALE_MESSAGE_SCHEMA
    )


def csv_record(
    row: Mapping, columns: Sequence[str] = SALE_COLUMNS, **raw_fields: str
) -> str:
    """Serialize a row as a CSV record. ``raw_fields`` are inserted verbatim, without quoting."""

    def format_field(value) -> str:
        text = "" if value is None else str(value)
        needs_quotes = value == "" or any(character in text for character in ',"\n\r')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(
        raw_fields.get(name, format_field(row.get(name))) for name in columns
    )


def write_csv_file(path: Path, *records: str, line_end: str = "\n") -> None:
    """Write records as a CSV file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(record + line_end for record in records).encode())


def write_data_folder(
    data_dir: Path, rows_a=(), rows_b=(), arrivals=(), csv_a=(), csv_b=()
) -> str:
    """Write the five input tables as Parquet. CSV archive rows are ``(file_id, record_no, record_text)`` tuples."""
    archive_schema = pa.schema(
        [
            ("file_id", pa.int64()),
            ("record_no", pa.int64()),
            ("record_text", pa.string()),
        ]
    )
    tables = {
        "staging_a": make_arrow_table(rows_a, SOURCE_A.schema),
        "staging_b": make_arrow_table(rows_b, SOURCE_B.schema),
        "sale_arrivals": make_arrow_table(arrivals, SALE_MESSAGE_SCHEMA),
        "csv_a": pa.Table.from_pylist(
            [dict(zip(archive_schema.names, row)) for row in csv_a], archive_schema
        ),
        "csv_b": pa.Table.from_pylist(
            [dict(zip(archive_schema.names, row)) for row in csv_b], archive_schema
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_edge_case_folder(data_dir: Path) -> str:
    """Write a few hundred random sales sampled from edge-case values. A third are duplicates of one sale."""
    rng = random.Random(7)
    duplicate_sale = make_sale(
        4.5, customer=("Walk-in", "Guest", "till@example.com"), pet=(None, None, None)
    )
    rows_a, rows_b = (
        [_make_edge_case_sale(rng) for _ in range(220)] + [duplicate_sale] * 110
        for _ in range(2)
    )
    rows_a.append(dict.fromkeys(SALE_COLUMNS))
    messages = [
        {
            "message_id": message_id,
            "sent_at": DEFAULT_SENT_AT
            + timedelta(minutes=rng.choice([0, 59, 60, 719, 720, 50_000])),
        }
        | _make_edge_case_sale(rng, newcomer=message_id % 3 == 0)
        for message_id in range(-5, 115)
    ]
    arrivals = messages + rng.choices(messages, k=20) + [messages[9]] * 60
    rng.shuffle(arrivals)
    return write_data_folder(
        data_dir,
        rows_a,
        rows_b,
        arrivals,
        _make_edge_case_archive(rng),
        _make_edge_case_archive(rng),
    )


def _make_edge_case_sale(rng: random.Random, newcomer: bool = False) -> dict:
    def pick(*values):
        return rng.choice(values)

    def pick_or_missing(*values):
        return (
            pick(None, "")
            if rng.random() < 0.06
            else pick(*values) + (" new" if newcomer else "")
        )

    # The last two values sort in opposite orders by code point and by UTF-16 code unit.
    texts = (
        None,
        "",
        " ",
        "a",
        "B",
        "Zoé",
        "Zoe\N{COMBINING ACUTE ACCENT}",
        'say "hi",\nback\\slash',
        "ｚ",
        "🐕",
    )
    valid_dates = "1/3/2021 01/03/2021 1/30/2021 1/31/2021 12/31/2021 1/1/2022 4/9/2022 2/29/2024".split()
    invalid_dates = (
        None,
        "",
        "2/29/2023",
        "13/1/2022",
        "1/1/0000",
        "3/7/22",
        " 1/3/2021",
        "1/3/2021\n",
        "١/٣/٢٠٢١",
    )
    row = {
        name: pick(*texts) if name in TEXT_COLUMNS else pick(None, 0, 1, 2, -1, 999)
        for name in SALE_COLUMNS
    }
    return row | {
        "id": pick(None, 1, 2**60, 2**60 + 1),
        "customer_first_name": pick_or_missing("Ann", "ann ", "Ann Marie", "Ёж"),
        "customer_last_name": pick_or_missing("Lee", "Marie Lee"),
        "customer_email": pick_or_missing(
            "a@example.com", "A@EXAMPLE.COM", "ｚ@example.com", "🐕@example.com"
        ),
        "customer_pet_type": pick("cat", "dog", None),
        "seller_first_name": pick_or_missing("Sam", "sam"),
        "seller_last_name": pick_or_missing("Roe"),
        "seller_email": pick_or_missing("s@example.com", "t@example.com"),
        "product_name": pick_or_missing(
            "Ball", " ball", "Bell", "Balls 🐕", "Rope", "Мяч", "Меч", "ab", "c"
        ),
        "product_brand": pick_or_missing("Acme", "acme"),
        "product_category": pick("Toy", "Food", None),
        "pet_category": (
            pick("Cats", "Dogs", "")
            if rng.random() < 0.98
            else f"Rare {rng.randrange(99)}"
        ),
        "product_price": pick(None, 0, 0.1, 2.5, 19.99, rng.randrange(3000) / 100),
        "product_rating": pick(None, None, 0, 0, 1.9, 2, rng.randrange(10, 51) / 10),
        "store_name": pick_or_missing("Web", "Corner"),
        "store_city": pick_or_missing("North", "South"),
        "store_country": pick_or_missing("Utopia", "Atlantis"),
        "supplier_name": pick_or_missing("Bulk", "Bits"),
        "supplier_email": pick_or_missing("v@example.com", "w@example.com"),
        "sale_date": (
            pick(*invalid_dates) if rng.random() < 0.12 else pick(*valid_dates)
        ),
        "sale_total_price": pick(None, 0, 0.1, 0.2, 5, -5, 19.99, 99_999_999.99),
    }


def _make_edge_case_archive(rng: random.Random) -> list[tuple]:
    def make_records(count: int, columns: Sequence[str] = SALE_COLUMNS) -> list[str]:
        return [csv_record(_make_edge_case_sale(rng), columns) for _ in range(count)]

    def make_file(**raw_fields: str) -> list[str]:
        return [
            HEADER,
            *make_records(1),
            csv_record(make_sale(), **raw_fields),
            *make_records(1),
        ]

    shuffled_columns = rng.sample(SALE_COLUMNS, len(SALE_COLUMNS))
    incomplete_columns = [*SALE_COLUMNS[4:], "till_note"]
    duplicate_file = [HEADER, *make_records(12)]
    files = [
        duplicate_file,
        duplicate_file,
        [HEADER, *reversed(duplicate_file[1:])],
        [HEADER],
        [",".join(shuffled_columns), *make_records(5, shuffled_columns)],
        [",".join(incomplete_columns), *make_records(5, incomplete_columns)],
        [HEADER.upper(), *make_records(3)],
        [HEADER.replace("product_size", 'product_size 12"'), *duplicate_file[1:]],
        [f"{HEADER},customer_email"],
        make_file(
            product_price="1.005",
            sale_total_price='"-2.50"',
            product_description='"' + 'a""\n' * 9000 + '"',
        ),
        make_file(customer_age='""'),
        make_file(customer_age="41.5", sale_quantity="two"),
        make_file(product_reviews="2147483648"),
        make_file(product_rating="99.95"),
        make_file(product_price='"12,99"'),
        make_file(product_weight="NaN"),
        make_file(store_name='Pets "R" Us'),
        make_file(store_name='"Pets"R'),
        make_file(supplier_country='"never closed'),
        make_file(supplier_country="one,too many"),
        [HEADER, "1,too few", "", *make_records(1)],
    ]
    rows = [
        (file_id, record_no, text)
        for file_id, file in enumerate(files, -1)
        for record_no, text in enumerate(file)
    ]
    rows_without_header = [
        (100, record_no, text) for record_no, text in enumerate(make_records(2), 1)
    ]
    rows_with_gaps = [
        (101, 3 * record_no, text) for record_no, text in enumerate(duplicate_file)
    ]
    rows += rows_without_header + rows_with_gaps
    rng.shuffle(rows)
    return rows
