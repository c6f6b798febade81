"""Strict RFC 4180 CSV parsing using Spark's built-in regex functions.

Spark's CSV reader is too permissive for ingestion: it repairs malformed quotes, can't distinguish
missing fields from empty ones unless all files share a header, and needs a sentinel value
to distinguish ``""`` from null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either quoted, with embedded quotes doubled, or unquoted. Backslash is not an escape character.
# Possessive quantifiers prevent backtracking and stack overflows on long fields.
FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\n]*+)'
RECORD_PATTERN = rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\r*+"
# A quoted field left unterminated at the end of the input.
UNCLOSED_FIELD_PATTERN = r'(?:"[^"]*+")*+"[^"]*+\z'

ENDS, GOES_ON, BREAKS = range(3)

# A floating-point literal in ASCII digits. Spark's cast alone would also accept 'NaN', '1f' and hexadecimal.
FLOAT_PATTERN = r"\A\s*[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]{1,3})?\s*\z"


def split_records(text: Column) -> Column:
    """Split a file's contents into CSV records.

    A record ends at the first line that leaves no quoted field open or has malformed quoting. A header
    with malformed quoting is limited to its first line, so it can't consume the records that follow.
    """
    header_pattern = rf"\A(?:{RECORD_PATTERN}|[^\n]*+)"
    record_pattern = (
        rf"(?:{FIELD_PATTERN},)*+(?:{UNCLOSED_FIELD_PATTERN}|{FIELD_PATTERN}[^\n]*+)"
    )
    return F.regexp_extract_all(
        text, F.lit(rf"\G(?!\z)({header_pattern}|{record_pattern})(?:\n|\z)"), 1
    )


def classify_line(line: Column, in_quotes: bool) -> Column:
    """Classify a line using the ``split_records`` rules, given whether it starts inside a quoted field.

    Returns ``ENDS`` if the record is complete, ``GOES_ON`` if it continues on the next line, or
    ``BREAKS`` if malformed quoting terminates it.
    """
    text = F.concat(F.lit('"'), line) if in_quotes else line
    return (
        F.when(~line.contains('"'), GOES_ON if in_quotes else ENDS)
        .when(text.rlike(rf"\A{RECORD_PATTERN}\z"), ENDS)
        .when(text.rlike(rf"\A(?:{FIELD_PATTERN},)*+{UNCLOSED_FIELD_PATTERN}"), GOES_ON)
        .otherwise(BREAKS)
    )


def count_separators(fragment: Column, in_quotes: Column) -> Column:
    """Count unquoted commas in a record fragment, which may start or end inside a quoted field."""
    text = F.concat(F.when(in_quotes, '"').otherwise(""), fragment)
    return F.length(F.regexp_replace(text, r'"[^"]*+"?|[^",]++', ""))


def split_fields(record_column: str) -> Column:
    """Split a record into raw fields, stopping at the first field with malformed quoting."""
    return F.regexp_extract_all(
        F.concat(F.col(record_column), F.lit(",")), F.lit(rf"\G({FIELD_PATTERN}),"), 1
    )


def is_fully_parsed(fields_column: str, record_column: str) -> Column:
    """Check whether ``split_fields`` consumed the entire record."""
    return F.octet_length(F.array_join(fields_column, ",")) == F.octet_length(
        record_column
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a raw field. An empty field becomes null if unquoted and '' if quoted."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).when(field != "", field)


def parse_number_sql(value_sql: str, data_type: str) -> str:
    """Build SQL that casts the string ``value_sql`` to a numeric ``data_type``, or null if invalid or out of range."""
    cast_sql = f"try_cast({value_sql} AS {data_type})"
    if data_type in ("int", "bigint"):
        return cast_sql
    is_finite = f"abs(try_cast({value_sql} AS double)) < double('inf')"
    return f"CASE WHEN {value_sql} RLIKE r'{FLOAT_PATTERN}' AND {is_finite} THEN {cast_sql} END"
