"""Parse raw CSV records into typed sale rows, with a validation result for each record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.csv_fields import (
    is_fully_parsed,
    parse_number_sql,
    split_fields,
    unquote,
)
from tillhouse.functions.evaluation import with_pushdown_barrier
from tillhouse.operators.lookup import Lookup, lookup_all
from tillhouse.schemas import SALE_COLUMNS, TEXT_COLUMNS, Source
from tillhouse.session import materialize

SALE_COLUMNS_SQL = f"array({', '.join(map(repr, SALE_COLUMNS))})"


def with_header_names(headers: DataFrame, text_col: str) -> DataFrame:
    """Parse the header in ``text_col`` into a ``names`` array, which is null if the header is blank or malformed."""
    is_valid = is_fully_parsed("_fields", text_col) & (F.col(text_col) != "")
    fields_df = headers.withColumn("_fields", split_fields(text_col))
    return fields_df.withColumn(
        "names", F.when(is_valid, F.transform("_fields", unquote))
    ).drop("_fields")


def with_layout(headers: DataFrame, text_col: str) -> DataFrame:
    """Add a header's ``layout``: its ``width`` and the ``positions`` of the sale columns, -1 if absent."""
    positions = F.expr(
        f"transform({SALE_COLUMNS_SQL}, name -> int(array_position(names, name)) - 1)"
    )
    layout = F.struct(F.size("names").alias("width"), positions.alias("positions"))
    parsed_headers = with_header_names(headers, text_col)
    return parsed_headers.withColumn(
        "layout", F.when(F.col("names").isNotNull(), layout)
    ).drop("names")


def attach_layouts(records: DataFrame, file_col: str) -> DataFrame:
    """Join each record to the ``layout`` of its file's header (record 0)."""
    layouts = with_layout(records.filter("record_no = 0"), "record_text").select(
        file_col, "layout"
    )
    return lookup_all(
        records,
        [Lookup(materialize(layouts), [file_col], spread_by=["record_no"])],
        "left",
    )


def parse_records(records: DataFrame, source: Source) -> DataFrame:
    """Parse ``record_text``, adding the 50 typed columns, ``reason`` and ``bad_column``.

    ``reason`` is null for a valid record, 'shape' for malformed quoting or a wrong field count, and
    'number' if a numeric field can't be parsed as its column's type; ``bad_column`` names the first such
    column. For a source that maps columns by name, the rows also need their file's ``layout``.
    """
    fields_df = records.withColumn("_fields", split_fields("record_text"))
    values_df = fields_df.select(
        *records.columns,
        with_pushdown_barrier(_extract_sale_values(source)).alias("_values"),
    )

    column_exprs, parse_error_cases = [], []
    for index, field in enumerate(source.schema):
        raw_expr = typed_expr = f"_values[{index}]"
        if field.name not in TEXT_COLUMNS:
            typed_expr = parse_number_sql(raw_expr, field.dataType.simpleString())
            parse_error_cases.append(
                f"WHEN {raw_expr} IS NOT NULL AND {typed_expr} IS NULL THEN '{field.name}'"
            )
        if source.by_name:
            typed_expr = (
                f"coalesce({typed_expr}, '')"
                if field.name in TEXT_COLUMNS
                else f"coalesce({typed_expr}, 0)"
            )
        column_exprs.append(f"{typed_expr} AS {field.name}")

    parsed_df = values_df.selectExpr(
        "*", *column_exprs, f"CASE {' '.join(parse_error_cases)} END AS bad_column"
    )
    reason = F.when(F.col("_values").isNull(), "shape").when(
        F.col("bad_column").isNotNull(), "number"
    )
    return parsed_df.withColumn("reason", reason).drop("_values")


def _extract_sale_values(source: Source) -> Column:
    """Return a record's values in sale column order, or null if its quoting or field count is invalid."""
    if source.by_name:
        expected_field_count = F.col("layout.width")
        ordered_fields = F.expr(
            """transform(layout.positions, position -> nullif(get(_fields, position), '""'))"""
        )
    else:
        expected_field_count = F.lit(len(SALE_COLUMNS))
        ordered_fields = F.col("_fields")
    return F.when(
        (F.size("_fields") == expected_field_count)
        & is_fully_parsed("_fields", "record_text"),
        F.transform(ordered_fields, unquote),
    )
