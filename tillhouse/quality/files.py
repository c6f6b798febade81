"""Data quality checks to run on archived CSV files before loading them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.numbering import asc_nulls_last, add_group_row_numbers
from tillhouse.operators.sets import union_all
from tillhouse.schemas import Source
from tillhouse.session import materialize
from tillhouse.sources.csv_records import (
    SALE_COLUMNS_SQL,
    attach_layouts,
    parse_records,
    with_header_names,
)

# A file's signature has four parts of 15 hexadecimal digits, so each part fits in a bigint.
SIGNATURE_PARTS = 4
DIGITS_PER_PART = 15


def find_bad_records(archives: Mapping[Source, DataFrame]) -> DataFrame:
    """Return every record that would cause the loader to reject its file, with the ``reason`` and ``bad_column``."""

    def check_source(source: Source) -> DataFrame:
        records = (
            attach_layouts(archives[source], "file_id")
            if source.by_name
            else archives[source]
        )
        bad_records = parse_records(records.filter("record_no != 0"), source).filter(
            "reason IS NOT NULL"
        )
        return bad_records.select(
            F.lit(source.name).alias("source"),
            "file_id",
            "record_no",
            "reason",
            "bad_column",
            "record_text",
        )

    return union_all(map(check_source, archives))


def detect_header_drift(archives: Mapping[Source, DataFrame]) -> DataFrame:
    """Report each file's 'missing', 'unknown', 'duplicate' or 'misplaced' header columns, with 1-based positions.

    An entire header can also be 'unreadable' (blank or incorrectly quoted) or 'absent'. These findings have
    no column name. They cause a rejection if the source maps columns by name, but not if it maps by position.

    Other findings do not fail a load, so they can silently corrupt data: a missing column is filled with defaults,
    and a misplaced one is loaded into the wrong column. Order matters only for a source that maps by position.
    Since such a source never reads its headers, differences in case and spacing are ignored.
    """

    def check_source(source: Source) -> DataFrame:
        name_expr = (
            "coalesce(name, '')"
            if source.by_name
            else "lower(replace(trim(coalesce(name, '')), ' ', '_'))"
        )
        headers = with_header_names(
            archives[source].filter("record_no = 0"), "record_text"
        ).selectExpr(
            "file_id",
            f"transform(names, name -> {name_expr}) AS names",
            f"{SALE_COLUMNS_SQL} AS expected",
        )
        finding = (
            F.when(F.col("column_name").isNull(), "unreadable")
            .when(F.col("expected_position").isNull(), "unknown")
            .when(F.col("found_position").isNull(), "missing")
            .when(F.col("occurrences") > 1, "duplicate")
            .when(
                F.expr("found_position != expected_position")
                & F.lit(not source.by_name),
                "misplaced",
            )
        )
        columns = headers.withColumn(
            "column_name", F.explode_outer(F.array_union("names", "expected"))
        ).selectExpr(
            "file_id",
            "column_name",
            "int(nullif(array_position(expected, column_name), 0)) AS expected_position",
            "int(nullif(array_position(names, column_name), 0)) AS found_position",
            "size(names) - size(array_remove(names, column_name)) AS occurrences",
        )
        findings = (
            columns.withColumn("finding", finding)
            .filter("finding IS NOT NULL")
            .drop("occurrences")
        )
        files = (
            archives[source]
            .groupBy("file_id")
            .agg(F.expr("bool_or(record_no = 0) AS has_header"))
        )
        missing_headers = files.filter("NOT has_header").selectExpr(
            "file_id", "'absent' AS finding"
        )
        return findings.unionByName(
            missing_headers, allowMissingColumns=True
        ).selectExpr(f"'{source.name}' AS source", "*")

    return union_all(map(check_source, archives))


def resent_files(archives: Mapping[Source, DataFrame]) -> DataFrame:
    """Map each file to the lowest file id in its source that has the same records in the same order.

    Files are compared by a 240-bit signature: the XOR of the SHA-256 of each record and its position.
    XOR supports partial aggregation, so no file is gathered into one task and no record text is shuffled.
    Positions come directly from record numbers, except in the rare file that has gaps or no header.
    """
    digests = union_all(
        archive.selectExpr(
            f"'{source.name}' AS source",
            "file_id",
            "record_no",
            "sha2(record_text, 256) AS digest",
        )
        for source, archive in archives.items()
    )
    hashed = _with_positions(digests).withColumn(
        "digest", F.sha2(F.concat_ws(":", "position", "digest"), 256)
    )
    signature_parts = [
        F.bit_xor(
            F.conv(
                F.substring("digest", part * DIGITS_PER_PART + 1, DIGITS_PER_PART),
                16,
                10,
            ).cast("bigint")
        )
        for part in range(SIGNATURE_PARTS)
    ]
    file_signatures = materialize(
        hashed.groupBy("source", "file_id").agg(
            F.count_if(F.col("record_no") != 0).alias("record_count"),
            F.struct(*signature_parts).alias("signature"),
        )
    )
    first_files = file_signatures.groupBy("source", "signature").agg(
        F.min("file_id").alias("first_file_id")
    )
    return lookup_join(
        file_signatures, first_files, ["source", "signature"]
    ).selectExpr(
        "source",
        "file_id",
        "record_count",
        "first_file_id",
        "first_file_id != file_id AS is_resent",
    )


def _with_positions(records: DataFrame) -> DataFrame:
    """Add a 1-based position within each file, sorting only files whose record numbers aren't contiguous from 0."""
    file_key = ["source", "file_id"]
    file_contiguity = records.groupBy(*file_key).agg(
        F.expr("min(record_no) = 0 AND max(record_no) = count(*) - 1 AS is_regular")
    )
    irregular_files = materialize(
        file_contiguity.filter("NOT is_regular").select(*file_key)
    )
    numbered = records.withColumn("position", F.col("record_no") + 1)
    if irregular_files.isEmpty():
        return numbered
    renumbered = add_group_row_numbers(
        lookup_join(records, irregular_files, file_key, "left_semi"),
        "position",
        file_key,
        asc_nulls_last("record_no"),
    )
    return lookup_join(numbered, irregular_files, file_key, "left_anti").unionByName(
        renumbered
    )
