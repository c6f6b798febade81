"""Temporary stores built from a data directory for a single call, under the session's working directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from tillhouse.plans.build import replace_marts, replace_snowflake
from tillhouse.plans.load import clone_staging
from tillhouse.schemas import SOURCES, Source
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import land_archive
from tillhouse.sources.dataset import read_staging, get_table_path
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.marts import Mart
from tillhouse.warehouse.star import StagedStar


def create_warehouse_with_snowflake(spark: SparkSession, data_dir: str) -> TableStore:
    """Create a temporary warehouse containing the dimension and fact tables."""
    warehouse = TableStore.temporary(spark)
    replace_snowflake(*read_staging(spark, data_dir), warehouse)
    return warehouse


def create_warehouse_with_all_tables(spark: SparkSession, data_dir: str) -> TableStore:
    """Create a temporary warehouse containing the snowflake schema and all six marts."""
    warehouse = create_warehouse_with_snowflake(spark, data_dir)
    replace_marts(warehouse)
    return warehouse


def create_warehouse_with_mart(
    spark: SparkSession, data_dir: str, mart: Mart
) -> TableStore:
    """Create a temporary warehouse containing a single mart, built directly from staging."""
    warehouse = TableStore.temporary(spark)
    warehouse.replace(mart.table, mart.build(StagedStar.read(spark, data_dir)))
    return warehouse


def create_landing_and_staging(
    spark: SparkSession, data_dir: str
) -> tuple[dict[Source, str], TableStore]:
    """Create landing folders with the pending files, and shallow clones of the staging tables in ``data_dir``."""
    staging = TableStore.temporary(spark, "staging")
    landing_tasks = [
        partial(land_archive, spark, data_dir, source) for source in SOURCES
    ]
    clone_tasks = [
        partial(clone_staging, get_table_path(data_dir, source.table), staging, source)
        for source in SOURCES
    ]
    folders = run_concurrently(spark, lambda task: task(), landing_tasks + clone_tasks)[
        : len(landing_tasks)
    ]
    return dict(zip(SOURCES, folders, strict=True)), staging
