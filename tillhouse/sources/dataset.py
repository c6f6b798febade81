"""Read a data directory's Parquet tables: ``staging_a``, ``staging_b``, ``sale_arrivals``, ``csv_a`` and ``csv_b``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import SALE_MESSAGE_SCHEMA, SOURCES, Source, validate_schema
from tillhouse.session import run_concurrently

ARRIVALS_TABLE = "sale_arrivals"
RECORD_SCHEMA = "file_id bigint, record_no bigint, record_text string"


def get_table_path(data_dir: str, table: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_staging(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the staging tables of sources A and B, inferring their schemas from the files."""
    return run_concurrently(
        spark,
        lambda source: spark.read.parquet(get_table_path(data_dir, source.table)),
        SOURCES,
    )


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sale message deliveries that are not staged yet. A message may be delivered more than once."""
    arrivals = spark.read.parquet(get_table_path(data_dir, ARRIVALS_TABLE))
    validate_schema(arrivals, SALE_MESSAGE_SCHEMA, ARRIVALS_TABLE)
    return arrivals


def read_csv_archive(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read a source's pending CSV files, archived as one row per raw record. Record 0 is the header."""
    return spark.read.schema(RECORD_SCHEMA).parquet(
        get_table_path(data_dir, f"csv_{source.name}")
    )
