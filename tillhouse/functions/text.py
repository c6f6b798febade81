"""Text normalization for duplicate detection. The warehouse itself uses exact text comparison."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Map accented lowercase Latin, Greek and Cyrillic letters to their base letters.
_BASE_LETTERS = {
    letter: parts[0]
    for letter in map(chr, (*range(0x00C0, 0x0500), *range(0x1E00, 0x1F00)))
    if letter.islower() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def plain(column: str) -> Column:
    """Lowercase and trim text, replacing null with ''. No Unicode normalization is applied."""
    return F.lower(F.trim(F.coalesce(F.col(column), F.lit(""))))


def fold_text(column: str) -> Column:
    """Apply `plain`, strip accents (composed or decomposed) and collapse repeated spaces."""
    unaccented = F.translate(
        plain(column), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return F.regexp_replace(unaccented, r"\p{Mn}|(?<= ) ", "")


def full_name(first_name_column: str, last_name_column: str) -> Column:
    """Concatenate the first and last names with a space; return null if either is null."""
    return F.concat(F.col(first_name_column), F.lit(" "), F.col(last_name_column))
