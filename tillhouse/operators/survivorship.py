"""Survivorship rules for deduplicating records to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.numbering import asc_nulls_last, get_max_id, add_row_numbers
from tillhouse.session import materialize


def aggregate_max_per_key(
    df: DataFrame, key_cols: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return one row per key with the maximum of each attribute. Values may come from different rows."""
    if not attributes:
        return df.select(*key_cols).distinct()
    return df.groupBy(*key_cols).agg(
        *[F.expr(f"max({name}) AS {name}") for name in attributes]
    )


def select_max_row_per_key(
    df: DataFrame, key_cols: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key, comparing ``attributes`` in order with nulls lowest."""
    return (
        df.groupBy(*key_cols)
        .agg(F.max(F.struct(*attributes)).alias("_best"))
        .select(*key_cols, "_best.*")
    )


def upsert_max_values(
    target: DataFrame,
    source: DataFrame,
    surrogate_key: str,
    key_cols: Sequence[str],
    after: int | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target`` by column-wise maximum, preserving existing surrogate keys.

    New rows get the next surrogate keys in ``key_cols`` order; key matching is null-safe. The result has the
    columns of ``target`` plus ``change``: 'inserted', 'updated' or 'unchanged'. The upsert is idempotent.
    ``target`` is not shuffled as long as the incoming rows are few. If ``target`` is only a subset of
    its table, ``after`` must be the whole table's maximum surrogate key.
    """
    attributes = [
        name
        for name in target.columns
        if name != surrogate_key and name not in key_cols
    ]
    key_struct = F.struct(*key_cols).alias("_key")
    incoming = materialize(
        aggregate_max_per_key(source, key_cols, attributes).select(
            key_struct, F.struct(*attributes).alias("_new")
        )
    )
    joined = lookup_join(target.select("*", key_struct), incoming, ["_key"], "left")

    merged_cols = [
        F.greatest(F.col(name), F.col(f"_new.{name}")).alias(name)
        for name in attributes
    ]
    change_type = F.when(
        F.struct(*merged_cols) == F.struct(*attributes), "unchanged"
    ).otherwise("updated")
    existing = joined.select(
        surrogate_key, *key_cols, *merged_cols, change_type.alias("change")
    )

    unmatched = incoming.join(
        joined.filter("_new IS NOT NULL").select("_key"), "_key", "left_anti"
    )
    new_rows = unmatched.select("_key.*", "_new.*", F.lit("inserted").alias("change"))
    after = get_max_id(target, surrogate_key) if after is None else after
    inserted = add_row_numbers(
        new_rows, surrogate_key, asc_nulls_last(*key_cols), after
    )
    return existing.unionByName(inserted).select(*target.columns, "change")
