"""Snowflake schema definition: the mapping from feed columns to dimensions.

The fact table references six dimensions. Two of them have a parent dimension: customer references
pet, and product references category. Members are matched on their string natural keys; the
point-of-sale IDs are unreliable and never used.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from tillhouse.functions.dates import CALENDAR_COLUMNS


@dataclass(frozen=True, eq=False)
class Dimension:
    """Definition of a dimension table derived from the denormalized feed.

    ``columns`` maps feed columns to their names in the table, in table order. ``natural_key``
    lists the feed columns that identify a member. Surrogate keys are assigned in natural key order,
    unless ``numbered_by`` specifies a different sort order.
    """

    name: str
    columns: Mapping[str, str]
    natural_key: tuple[str, ...]
    numbered_by: tuple[str, ...] = ()
    parent: Dimension | None = None

    @property
    def table(self) -> str:
        """Name of the stored table."""
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        """Name of the surrogate key column."""
        return f"{self.name}_key"

    @property
    def key_order(self) -> tuple[str, ...]:
        """Natural key columns in the sort order used to assign surrogate keys."""
        return self.numbered_by or self.natural_key

    @property
    def attributes(self) -> tuple[str, ...]:
        """Feed columns that hold a member's attributes, including its parent's natural key."""
        own_attributes = tuple(
            column for column in self.columns if column not in self.natural_key
        )
        return own_attributes + (self.parent.natural_key if self.parent else ())

    def to_table_names(self, *columns: str) -> list[str]:
        """Return select expressions that alias feed columns to their names in the table."""
        return [f"{column} AS {self.columns[column]}" for column in columns]

    def to_feed_names(self, *columns: str) -> list[str]:
        """Return select expressions that alias table columns back to the given feed column names."""
        return [f"{self.columns[column]} AS {column}" for column in columns]


def _map_prefixed_columns(prefix: str, *names: str) -> dict[str, str]:
    return {f"{prefix}_{name}": name for name in names}


DATE = Dimension(
    "date", {name: name for name in CALENDAR_COLUMNS}, natural_key=("full_date",)
)
PET = Dimension(
    "pet",
    _map_prefixed_columns("customer", "pet_type", "pet_name", "pet_breed"),
    natural_key=("customer_pet_type", "customer_pet_name", "customer_pet_breed"),
    numbered_by=("customer_pet_type", "customer_pet_breed", "customer_pet_name"),
)
CATEGORY = Dimension(
    "category",
    {"product_category": "category_name", "pet_category": "pet_category"},
    natural_key=("product_category", "pet_category"),
)
CUSTOMER = Dimension(
    "customer",
    _map_prefixed_columns(
        "customer", "first_name", "last_name", "age", "email", "country", "postal_code"
    ),
    natural_key=("customer_first_name", "customer_last_name", "customer_email"),
    numbered_by=("customer_email", "customer_first_name", "customer_last_name"),
    parent=PET,
)
SELLER = Dimension(
    "seller",
    _map_prefixed_columns(
        "seller", "first_name", "last_name", "email", "country", "postal_code"
    ),
    natural_key=("seller_first_name", "seller_last_name", "seller_email"),
    numbered_by=("seller_email", "seller_first_name", "seller_last_name"),
)
PRODUCT = Dimension(
    "product",
    _map_prefixed_columns(
        "product",
        "name",
        "brand",
        "price",
        "weight",
        "color",
        "size",
        "material",
        "description",
        "rating",
        "reviews",
        "release_date",
        "expiry_date",
    ),
    natural_key=("product_name", "product_brand"),
    parent=CATEGORY,
)
STORE = Dimension(
    "store",
    _map_prefixed_columns(
        "store", "name", "location", "city", "state", "country", "phone", "email"
    ),
    natural_key=("store_name", "store_city", "store_country"),
)
SUPPLIER = Dimension(
    "supplier",
    _map_prefixed_columns(
        "supplier", "name", "contact", "email", "phone", "address", "city", "country"
    ),
    natural_key=("supplier_name", "supplier_email"),
)

ENTITY_DIMENSIONS = (CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER)
SNOWFLAKED_DIMENSIONS = tuple(
    dimension for dimension in ENTITY_DIMENSIONS if dimension.parent
)
FACT_DIMENSIONS = (*ENTITY_DIMENSIONS, DATE)
DIMENSIONS = (DATE, PET, CATEGORY, *ENTITY_DIMENSIONS)

NATURAL_KEY_COLUMNS = tuple(
    column for dimension in ENTITY_DIMENSIONS for column in dimension.natural_key
)

FACT_TABLE = "fact_sales"
FACT_KEYS = tuple(dimension.key for dimension in FACT_DIMENSIONS)
MEASURES = {"sale_quantity": "quantity", "sale_total_price": "total_price"}
FACT_COLUMNS = ("sale_key", *FACT_KEYS, *MEASURES.values())

DIMENSION_TABLES = tuple(dimension.table for dimension in DIMENSIONS)
SNOWFLAKE_TABLES = (*DIMENSION_TABLES, FACT_TABLE)
