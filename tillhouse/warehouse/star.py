"""Star schema access to sales and dimensions, backed by the stored snowflake schema or directly by the feed.

Reports are written once against ``StarSchema``: they aggregate ``sales`` by its keys and then request
the dimension attributes they need, using the feed's column names. This defers joins until after
aggregation, when a hot customer or product key has been reduced to a single row.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_parts
from tillhouse.functions.money import to_money
from tillhouse.operators.lookup import Lookup, lookup_join, lookup_all
from tillhouse.operators.sets import null_safe_join
from tillhouse.operators.survivorship import aggregate_max_per_key
from tillhouse.session import materialize
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.dimensions import find_orphaned_members
from tillhouse.warehouse.fact import filter_valid_sales
from tillhouse.warehouse.feed import read_feed
from tillhouse.warehouse.model import (
    CUSTOMER,
    DATE,
    ENTITY_DIMENSIONS,
    FACT_TABLE,
    FACT_DIMENSIONS,
    MEASURES,
    PRODUCT,
    SNOWFLAKE_TABLES,
    STORE,
    SUPPLIER,
    Dimension,
)

_DIMENSION_BY_COLUMN = {
    column: dimension
    for dimension in FACT_DIMENSIONS
    for column in (*dimension.natural_key, *dimension.attributes)
}

# Grouping keys of the summary tables stored with the ranked marts. These marts need no other fact data.
SUMMARY_TABLE_KEYS = {
    "_totals_by_customer": (CUSTOMER.key,),
    "_totals_by_store": (STORE.key,),
    "_totals_by_supply": (SUPPLIER.key, PRODUCT.key),
}
TOTAL_COLUMNS = ("amount", "units", "orders")


def aggregate_sales(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate fact rows into ``TOTAL_COLUMNS``, grouped by ``keys``."""
    return merge_totals(
        sales.select(*keys, to_money("total_price"), "quantity", F.lit(1)).toDF(
            *keys, *TOTAL_COLUMNS
        ),
        keys,
    )


def merge_totals(
    totals: DataFrame, keys: Sequence[str], count_columns: Sequence[str] = ()
) -> DataFrame:
    """Sum ``TOTAL_COLUMNS`` and any additional ``count_columns``, grouped by ``keys``."""
    summed = totals.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in (*TOTAL_COLUMNS, *count_columns)]
    )
    return summed.withColumn("amount", to_money("amount"))


class StarSchema(ABC):
    """Interface to a fact table and its dimensions."""

    # Count columns that ``totals`` returns in addition to ``TOTAL_COLUMNS``. The ranked marts sum them as extra columns.
    tallies: tuple[str, ...] = ()

    @property
    @abstractmethod
    def sales(self) -> DataFrame:
        """One row per sale, with a key for each dimension, ``quantity`` and ``total_price``.

        Use the keys only for grouping and joining; do not rely on their type or ordering.
        """

    @abstractmethod
    def members(self, dimension: Dimension, columns: Sequence[str]) -> DataFrame:
        """Return one row per dimension member, with its key and the given columns."""

    def totals(self, *keys: str, reread: bool = False) -> DataFrame:
        """Return the exact ``amount``, ``units`` and number of ``orders``, grouped by ``keys``.

        Set ``reread`` if the result will be read more than once.
        """
        totals = aggregate_sales(self.sales, keys)
        return materialize(totals) if reread else totals

    def describe(self, df: DataFrame, *columns: str, skewed: bool = False) -> DataFrame:
        """Enrich ``df`` with dimension attributes. It must contain the corresponding dimension keys.

        Set ``skewed`` when a single key may still account for a large share of the rows.
        """
        columns_by_dimension: dict[Dimension, list[str]] = {}
        for column in columns:
            columns_by_dimension.setdefault(_DIMENSION_BY_COLUMN[column], []).append(
                column
            )
        members_by_key = {
            dimension.key: self._descriptions(dimension, names, skewed)
            for dimension, names in columns_by_dimension.items()
        }
        if skewed:
            salt_columns = [name for name in df.columns if name == "sale_key"]
            return lookup_all(
                df,
                [
                    Lookup(members, [key], salt_columns)
                    for key, members in members_by_key.items()
                ],
            )
        for key, members in members_by_key.items():
            df = df.join(members, key)
        return df

    def sales_with(self, *columns: str) -> DataFrame:
        """Return one row per sale with only the requested keys, measures and dimension attributes."""
        attributes = [column for column in columns if column in _DIMENSION_BY_COLUMN]
        return self.describe(self.sales, *attributes, skewed=True).select(*columns)

    def _descriptions(
        self, dimension: Dimension, columns: Sequence[str], reread: bool
    ) -> DataFrame:
        return self.members(dimension, columns)


class StoredStar(StarSchema):
    """Star schema backed by the stored snowflake tables, joined on their surrogate keys."""

    def __init__(self, tables: Mapping[str, DataFrame]) -> None:
        self._tables = tables

    @classmethod
    def of(cls, warehouse: TableStore) -> StoredStar:
        """Create a star schema from a snapshot of the warehouse, isolated from later rebuilds."""
        return cls(warehouse.snapshot(SNOWFLAKE_TABLES))

    @property
    def sales(self) -> DataFrame:
        return self._tables[FACT_TABLE]

    def members(self, dimension: Dimension, columns: Sequence[str]) -> DataFrame:
        table = self._tables[dimension.table]
        parent = dimension.parent
        select_exprs = dimension.to_feed_names(
            *[column for column in columns if column in dimension.columns]
        )
        parent_columns = [
            column for column in columns if column not in dimension.columns
        ]
        if not parent_columns:
            return table.selectExpr(dimension.key, *select_exprs)
        child_members = table.selectExpr(dimension.key, parent.key, *select_exprs)
        return lookup_join(
            child_members, self.members(parent, parent_columns), [parent.key]
        ).drop(parent.key)


class SummarizedStarSchema(StoredStar):
    """Stored star schema that reads totals from the summary tables in ``SUMMARY_TABLE_KEYS``.

    Falls back to the fact table when no summary covers the requested keys.
    """

    def __init__(
        self, tables: Mapping[str, DataFrame], count_columns: Sequence[str] = ()
    ) -> None:
        super().__init__(tables)
        self.tallies = tuple(count_columns)

    def totals(self, *keys: str, reread: bool = False) -> DataFrame:
        for name, grain in SUMMARY_TABLE_KEYS.items():
            if set(keys) <= set(grain):
                return (
                    self._tables[name]
                    if keys == grain
                    else merge_totals(self._tables[name], keys, self.tallies)
                )
        return super().totals(*keys, reread=reread)


class StagedStar(StarSchema):
    """Star schema computed directly from the feed, for ad hoc queries without building a warehouse.

    Natural keys replace surrogate keys, so no key generation is needed and natural key columns
    are available without a join.
    """

    def __init__(self, feed: DataFrame) -> None:
        self._feed = feed

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> StagedStar:
        """Create a star schema from the staging tables in ``data_dir``."""
        return cls(read_feed(spark, data_dir))

    @cached_property
    def sales(self) -> DataFrame:
        keys = [
            F.struct(*dimension.natural_key).alias(dimension.key)
            for dimension in ENTITY_DIMENSIONS
        ]
        measures = [F.col(column).alias(name) for column, name in MEASURES.items()]
        return filter_valid_sales(self._feed).select(
            *keys, F.col("sale_day").alias(DATE.key), *measures
        )

    def members(self, dimension: Dimension, columns: Sequence[str]) -> DataFrame:
        members = self._merged(dimension, columns)
        if dimension.parent:
            members = null_safe_join(
                members,
                find_orphaned_members(self._feed, dimension),
                dimension.natural_key,
                "left_anti",
            )
        return members.select(dimension.key, *columns)

    def describe(self, df: DataFrame, *columns: str, skewed: bool = False) -> DataFrame:
        derived_columns = {
            name: F.col(f"{_DIMENSION_BY_COLUMN[name].key}.{name}")
            for name in columns
            if name in _DIMENSION_BY_COLUMN[name].natural_key
        }
        derived_columns |= {
            name: part
            for name, part in calendar_parts(F.col(DATE.key)).items()
            if name in columns
        }
        lookup_columns = [column for column in columns if column not in derived_columns]
        return (
            super()
            .describe(df, *lookup_columns, skewed=skewed)
            .withColumns(derived_columns)
        )

    def _descriptions(
        self, dimension: Dimension, columns: Sequence[str], reread: bool
    ) -> DataFrame:
        """Return dimension attributes for a join. Orphaned members have no sales, so they need no filtering here."""
        members = self._merged(dimension, columns).select(dimension.key, *columns)
        return materialize(members) if reread else members

    def _merged(self, dimension: Dimension, columns: Sequence[str]) -> DataFrame:
        attributes = [
            column for column in columns if column not in dimension.natural_key
        ]
        members = aggregate_max_per_key(self._feed, dimension.natural_key, attributes)
        return members.withColumn(dimension.key, F.struct(*dimension.natural_key))


def load_star_schema(
    spark: SparkSession, data_dir: str, warehouse: TableStore | None
) -> StarSchema:
    """Load a star schema from ``warehouse`` if provided, otherwise from the staging tables in ``data_dir``."""
    return (
        StagedStar.read(spark, data_dir)
        if warehouse is None
        else StoredStar.of(warehouse)
    )
