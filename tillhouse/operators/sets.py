"""Union and null-safe join helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe key equality. Each key column appears once in the result."""

    def pack_key(df: DataFrame) -> DataFrame:
        return df.withColumn("_key", F.struct(*on)).drop(*on)

    return (
        pack_key(left)
        .join(pack_key(right), "_key", how)
        .select("_key.*", "*")
        .drop("_key")
    )
