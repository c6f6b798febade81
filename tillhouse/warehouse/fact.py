"""The fact table: every staged sale, with surrogate keys in place of its natural keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_sale_date
from tillhouse.functions.evaluation import with_pushdown_barrier
from tillhouse.operators.lookup import Lookup, lookup_all, measured
from tillhouse.operators.numbering import add_row_numbers
from tillhouse.session import run_concurrently
from tillhouse.warehouse.dimensions import build_key_lookup, find_orphaned_members
from tillhouse.warehouse.feed import (
    NULLABLE_TEXT_COLUMNS,
    all_not_null,
    filter_valid_dates,
    invalid_row_reason,
)
from tillhouse.warehouse.model import (
    DATE,
    FACT_COLUMNS,
    FACT_DIMENSIONS,
    MEASURES,
    SNOWFLAKED_DIMENSIONS,
    Dimension,
)


def build_key_lookups(
    tables: Mapping[str, DataFrame], dimensions: Sequence[Dimension] = FACT_DIMENSIONS
) -> dict[Dimension, Lookup]:
    """Build a key lookup per dimension, measuring sizes once for reuse across ``resolve_keys`` calls."""
    lookups = measured(
        [
            build_key_lookup(tables[dimension.table], dimension)
            for dimension in dimensions
        ]
    )
    return dict(zip(dimensions, lookups, strict=True))


def resolve_keys(
    feed: DataFrame,
    lookups: Mapping[Dimension, Lookup],
    how: str = "inner",
    carry: Sequence[str] = (),
    few_rows: bool = False,
) -> DataFrame:
    """Return each row's ``carry`` columns, surrogate keys and measures, without shuffling natural keys as strings.

    A row with no match in a dimension is dropped, or gets a null key if ``how`` is 'left'.
    Set ``few_rows`` for an incremental batch that references only a few dimension members.
    """
    natural_keys = [column for dimension in lookups for column in dimension.natural_key]
    if DATE in lookups:
        feed = feed.withColumn("full_date", with_pushdown_barrier(parse_sale_date()))
    projected = feed.selectExpr(*dict.fromkeys([*carry, *natural_keys, *MEASURES]))
    resolved = lookup_all(
        projected, list(lookups.values()), how, few_rows, long_keys=True
    )
    surrogate_keys = [dimension.key for dimension in lookups]
    return resolved.selectExpr(
        *carry,
        *surrogate_keys,
        *[f"{column} AS {name}" for column, name in MEASURES.items()],
    )


def build_fact(feed: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build one fact row per feed row matching all six dimensions. Duplicates are kept, and ``sale_key`` is unordered."""
    return add_row_numbers(
        resolve_keys(feed, build_key_lookups(tables)), "sale_key"
    ).select(*FACT_COLUMNS)


def filter_valid_sales(feed: DataFrame) -> DataFrame:
    """Return the feed rows that qualify for the fact table, with ``sale_day`` added.

    Only the orphaned members are needed for this check, so no dimension tables are built.
    """
    return filter_valid_dates(
        lookup_all(
            feed.filter(all_not_null(NULLABLE_TEXT_COLUMNS)),
            _build_orphan_lookups(feed),
            "left_anti",
            few_matches=True,
        )
    )


def with_drop_reason(feed: DataFrame) -> DataFrame:
    """Add the first ``reason`` a row is excluded from the fact table, or null for a valid sale.

    The reasons are 'date', 'customer_key', 'seller_key', 'pet' and 'category'.
    """
    reason_by_flag = {
        f"_no_{dimension.parent.name}": dimension.parent.name
        for dimension in SNOWFLAKED_DIMENSIONS
    }
    flag_lookups = [
        Lookup(lookup.members.withColumn(flag, F.lit(reason)), lookup.on)
        for lookup, (flag, reason) in zip(
            _build_orphan_lookups(feed), reason_by_flag.items(), strict=True
        )
    ]
    flagged = lookup_all(feed, flag_lookups, "left", few_matches=True)
    return flagged.withColumn(
        "reason", F.coalesce(invalid_row_reason(), *reason_by_flag)
    ).drop(*reason_by_flag)


def _build_orphan_lookups(feed: DataFrame) -> list[Lookup]:
    return run_concurrently(
        feed.sparkSession,
        lambda dimension: Lookup(
            find_orphaned_members(feed, dimension), dimension.natural_key
        ),
        SNOWFLAKED_DIMENSIONS,
    )
