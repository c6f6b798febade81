"""Test column expressions, exhaustively over short inputs where feasible."""

from __future__ import annotations

from itertools import product

from pyspark.sql import functions as F

from tillhouse.functions.csv_fields import (
    is_fully_parsed,
    split_fields,
    split_records,
    unquote,
)
from tillhouse.functions.money import revenue, weighted_mean
from tillhouse.functions.text import fold_text, plain
from tillhouse.session import create_small_dataframe

ALPHABET = 'я,"\n'
MAX_LENGTH = 6


def generate_all_strings(max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(ALPHABET, repeat=length)
    ]


def well_formed_records() -> dict[str, list[str | None]]:
    """Map every valid CSV record of up to ``MAX_LENGTH`` characters from ``ALPHABET`` to its field values."""
    fields = {"": None} | {
        "я" * length: "я" * length for length in range(1, MAX_LENGTH + 1)
    }
    fields |= {
        '"' + value.replace('"', '""') + '"': value
        for value in generate_all_strings(MAX_LENGTH - 2)
    }
    records, frontier = {}, {
        field: [value] for field, value in fields.items() if len(field) <= MAX_LENGTH
    }
    while frontier:
        records |= frontier
        frontier = {
            f"{record},{field}": [*values, value]
            for (record, values), (field, value) in product(
                frontier.items(), fields.items()
            )
            if len(record) + len(field) < MAX_LENGTH
        }
    return records


def test_parser_accepts_exactly_the_well_formed_records(spark):
    df = create_small_dataframe(
        spark, [(text,) for text in generate_all_strings(MAX_LENGTH)], "record string"
    )
    valid_df = df.withColumn("fields", split_fields("record")).filter(
        is_fully_parsed("fields", "record")
    )
    assert (
        dict(valid_df.select("record", F.transform("fields", unquote)).collect())
        == well_formed_records()
    )


def test_split_records_recovers_original_records(spark):
    records = list(well_formed_records())
    file_df = create_small_dataframe(
        spark, [("".join(f"{record}\n" for record in records),)], "text string"
    )
    assert file_df.select(split_records(F.col("text"))).first()[0] == records


def test_revenue_is_independent_of_partitioning(spark):
    amounts = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 99999999.99D, 0.1D) AS amount"
    )
    totals = {
        amounts.repartition(num_partitions).agg(revenue("amount")).first()[0]
        for num_partitions in (1, 3, 17)
    }
    assert totals == {1_000_000_001_900.0}


def test_weighted_mean_skips_null_prices_and_their_weights(spark):
    df = create_small_dataframe(
        spark,
        [(1, 10.0, 3), (1, 2.0, 1), (1, None, 50), (2, None, 1)],
        "k int, price double, n long",
    )
    assert dict(df.groupBy("k").agg(weighted_mean("price", "n")).collect()) == {
        1: 8.0,
        2: None,
    }


def test_fold_text_strips_accents_and_plain_preserves_them(spark):
    decomposed = "Zoe\N{COMBINING ACUTE ACCENT}"
    names = create_small_dataframe(
        spark, [(" ZOÉ  Ann ",), (decomposed,), (None,)], "name string"
    )
    assert names.select(plain("name"), fold_text("name")).collect() == [
        ("zoé  ann", "zoe ann"),
        (decomposed.lower(), "zoe"),
        ("", ""),
    ]
