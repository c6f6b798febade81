"""Per-source schemas for the 50-column sale record."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The columns of a sale record in file order, with the types of source A.
SALE_RECORD_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("customer_first_name", StringType()),
        StructField("customer_last_name", StringType()),
        StructField("customer_age", IntegerType()),
        StructField("customer_email", StringType()),
        StructField("customer_country", StringType()),
        StructField("customer_postal_code", StringType()),
        StructField("customer_pet_type", StringType()),
        StructField("customer_pet_name", StringType()),
        StructField("customer_pet_breed", StringType()),
        StructField("seller_first_name", StringType()),
        StructField("seller_last_name", StringType()),
        StructField("seller_email", StringType()),
        StructField("seller_country", StringType()),
        StructField("seller_postal_code", StringType()),
        StructField("product_name", StringType()),
        StructField("product_category", StringType()),
        StructField("product_price", DecimalType(10, 2)),
        StructField("product_quantity", IntegerType()),
        StructField("sale_date", StringType()),
        StructField("sale_customer_id", LongType()),
        StructField("sale_seller_id", LongType()),
        StructField("sale_product_id", LongType()),
        StructField("sale_quantity", IntegerType()),
        StructField("sale_total_price", DecimalType(10, 2)),
        StructField("store_name", StringType()),
        StructField("store_location", StringType()),
        StructField("store_city", StringType()),
        StructField("store_state", StringType()),
        StructField("store_country", StringType()),
        StructField("store_phone", StringType()),
        StructField("store_email", StringType()),
        StructField("pet_category", StringType()),
        StructField("product_weight", DecimalType(10, 2)),
        StructField("product_color", StringType()),
        StructField("product_size", StringType()),
        StructField("product_brand", StringType()),
        StructField("product_material", StringType()),
        StructField("product_description", StringType()),
        StructField("product_rating", DecimalType(3, 1)),
        StructField("product_reviews", IntegerType()),
        StructField("product_release_date", StringType()),
        StructField("product_expiry_date", StringType()),
        StructField("supplier_name", StringType()),
        StructField("supplier_contact", StringType()),
        StructField("supplier_email", StringType()),
        StructField("supplier_phone", StringType()),
        StructField("supplier_address", StringType()),
        StructField("supplier_city", StringType()),
        StructField("supplier_country", StringType()),
    ]
)

SALE_COLUMNS = tuple(SALE_RECORD_SCHEMA.names)
TEXT_COLUMNS = tuple(
    field.name for field in SALE_RECORD_SCHEMA if isinstance(field.dataType, StringType)
)
DECIMAL_COLUMNS = tuple(
    field.name
    for field in SALE_RECORD_SCHEMA
    if isinstance(field.dataType, DecimalType)
)
INTEGER_COLUMNS = tuple(
    name for name in SALE_COLUMNS if name not in TEXT_COLUMNS + DECIMAL_COLUMNS
)

SALE_RECORD_DOUBLE_SCHEMA = StructType(
    [
        (
            StructField(field.name, DoubleType())
            if field.name in DECIMAL_COLUMNS
            else field
        )
        for field in SALE_RECORD_SCHEMA
    ]
)

# Lineage column in loaded staging tables that records each row's input file.
SOURCE_FILE = "source_file"

SALE_MESSAGE_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("sent_at", TimestampType()),
        *SALE_RECORD_SCHEMA,
    ]
)


@dataclass(frozen=True)
class Source:
    """One of the two source systems for sales.

    If ``by_name`` is set, file columns are mapped by name, and the data has no nulls and is stored sorted
    by ``id``. Otherwise, columns are mapped by position and nulls are distinct from empty strings.
    """

    name: str
    schema: StructType
    by_name: bool

    @property
    def table(self) -> str:
        """Name of the source's staging table."""
        return f"staging_{self.name}"


SOURCE_A = Source("a", SALE_RECORD_SCHEMA, by_name=False)
SOURCE_B = Source("b", SALE_RECORD_DOUBLE_SCHEMA, by_name=True)
SOURCES = (SOURCE_A, SOURCE_B)


class SchemaError(ValueError):
    """Raised when a table's columns or types don't match the expected schema."""


def validate_schema(
    df: DataFrame,
    expected_schema: StructType,
    label: str,
    also_allowed: Collection[str] = (),
) -> None:
    """Raise a single ``SchemaError`` listing any missing, mistyped or unknown columns. Column order is ignored."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    expected_types = {
        field.name: field.dataType.simpleString() for field in expected_schema
    }
    errors = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
    errors += [
        f"{name} is unknown"
        for name in actual_types
        if name not in expected_types and name not in also_allowed
    ]
    if errors:
        raise SchemaError(f"{label}: {'; '.join(errors)}")
