"""Helpers for building small test corpora. All texts, languages and insults are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import create_small_dataframe

SYLLABLES = {
    "ka": ("ka", "ki", "to", "mi", "na", "ru", "se", "yo"),
    "öl": ("öl", "ber", "sch", "ung", "tz", "ei", "ach", "pf"),
    "жу": ("жу", "ра", "ов", "ни", "ль", "ще", "бы", "до"),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "two words",
    "12 345 !?",
    "Zoé Zoe\N{COMBINING ACUTE ACCENT} İß 🐕 ｚ 漢字\N{NO-BREAK SPACE}a\N{LINE SEPARATOR}b\x85c\x1cd\x00e",
    "it's  they'll \n\n  we'Re ' s <|endoftext|>   ",
)


def generate_text(seed: object, num_words: int, lang: str = "ka") -> str:
    """Generate sentences of random words in which a few short words occur frequently."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice((1, 2, 3, 3, 4))))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.08) for word in words)


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with placeholders suffixed with ``mark``."""
    return " ".join(
        f"new{pos}x{mark}" if pos in positions else word
        for pos, word in enumerate(text.split(" "))
    )


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], extra_rows: Sequence[tuple] = ()
) -> DataFrame:
    """Build a three-partition DataFrame from ``texts``, using indices as IDs, plus any extra (ID, text) rows."""
    return create_small_dataframe(
        spark, [*enumerate(texts), *extra_rows], "doc_id long, text string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(column_names.split(), F.lit("clash")))
