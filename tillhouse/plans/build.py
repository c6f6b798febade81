"""Jobs that rebuild the warehouse from staging.

A new dimension member shifts all surrogate keys after it, so dimensions and fact are only valid together.
Every job here therefore publishes its tables atomically, and publishes nothing if it fails.
Sales appended to the warehouse are treated as additional source A rows, so a rebuild preserves them.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.errors import ArithmeticException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import AMOUNT_LIMIT, PRICE_LIMIT
from tillhouse.plans.increments import (
    APPENDED_SALES_TABLE,
    APPENDED_THROUGH,
    with_appended_sales,
)
from tillhouse.plans.load import load_folders
from tillhouse.schemas import SOURCE_B, SOURCE_FILE, SOURCES, Source
from tillhouse.session import run_concurrently
from tillhouse.sources.store import Transaction, WriteConflictError, TableStore
from tillhouse.warehouse.dimensions import (
    build_date_dimension,
    build_dimension,
    summarize_date_strings,
)
from tillhouse.warehouse.fact import build_fact
from tillhouse.warehouse.feed import build_feed
from tillhouse.warehouse.marts import MART_TABLES, MARTS, RANKED_MARTS, Mart
from tillhouse.warehouse.model import (
    DATE,
    FACT_TABLE,
    FACT_DIMENSIONS,
    SNOWFLAKE_TABLES,
    Dimension,
)
from tillhouse.warehouse.star import (
    SUMMARY_TABLE_KEYS,
    SummarizedStarSchema,
    aggregate_sales,
)

log = logging.getLogger(__name__)

WAREHOUSE_TABLES = (*SNOWFLAKE_TABLES, *MART_TABLES)

# Every distinct sale_date string with its row count and, if it is invalid, the reason.
DATE_STRINGS_TABLE = "_date_spellings"
REBUILD_PROGRESS = "_rebuild"
DRAFT_PREFIX = "_draft_"

# Takes a table name and a function that builds the table, writes the result and returns the stored table.
TableWriter = Callable[[str, Callable[[], DataFrame]], DataFrame]


class AmountOverflowError(ArithmeticError):
    """A staged amount or price is too large to be summed exactly."""


def replace_dimensions(
    feed: DataFrame, warehouse: TableStore, dimensions: Sequence[Dimension]
) -> dict[str, DataFrame]:
    """Replace and return the given dimension tables and their parents. An existing fact table is not rekeyed."""
    with warehouse.change() as txn:
        return _write_dimensions(feed, _make_overwrite_writer(txn), dimensions)


def replace_snowflake(
    staging_a: DataFrame, staging_b: DataFrame, warehouse: TableStore
) -> None:
    """Replace the eight dimensions and the fact table, which takes its keys from the stored dimensions."""
    with warehouse.change() as txn:
        staging_a, watermark = with_appended_sales(staging_a, warehouse)
        feed = build_feed(staging_a, staging_b)
        txn.replace(
            FACT_TABLE,
            build_fact(feed, _write_dimensions(feed, _make_overwrite_writer(txn))),
            **watermark,
        )


def replace_marts(warehouse: TableStore, marts: Sequence[Mart] = MARTS) -> None:
    """Rebuild the given marts using only the stored snowflake tables."""
    with warehouse.change() as txn:
        tables = {name: txn[name] for name in SNOWFLAKE_TABLES}
        watermark = {APPENDED_THROUGH: txn.base[FACT_TABLE].notes.get(APPENDED_THROUGH)}
        _write_marts(tables, marts, _make_overwrite_writer(txn, **watermark))


def rebuild_warehouse(
    staging_a: DataFrame,
    staging_b: DataFrame,
    warehouse: TableStore,
    source_version: str | None = None,
    stop_after_dimensions: bool = False,
) -> None:
    """Replace all 15 tables, resuming any unfinished run over the same sources.

    Each table is committed as a draft once it is complete, with the number of the run that wrote it.
    A table without a committed draft is rewritten, regardless of leftover files. Readers keep seeing the
    previous warehouse until the last draft is done.

    ``source_version`` is any string that changes when the sources do; if omitted, the source rows are
    fingerprinted. ``stop_after_dimensions`` leaves the remaining tables for the next run.
    """
    staging_a, watermark = with_appended_sales(staging_a, warehouse)
    feed = build_feed(staging_a, staging_b)
    source_signature = f"{source_version or compute_fingerprint(feed)} {watermark}"
    progress = warehouse.notes(REBUILD_PROGRESS)
    if progress.get("sources") != source_signature:
        progress = {"sources": source_signature, "rebuild": uuid.uuid4().hex, "run": 0}
    run_metadata = {"rebuild": progress["rebuild"], "run": progress["run"] + 1}
    with warehouse.change() as txn:
        txn.note(REBUILD_PROGRESS, sources=source_signature, **run_metadata)

    def get_or_write_draft(
        name: str, build_table: Callable[[], DataFrame]
    ) -> DataFrame:
        if (
            warehouse.notes(DRAFT_PREFIX + name).get("rebuild")
            == run_metadata["rebuild"]
        ):
            log.info("Keeping %s from an earlier run", name)
            return warehouse[DRAFT_PREFIX + name]
        return warehouse.replace(
            DRAFT_PREFIX + name, build_table(), **run_metadata, **watermark
        )

    tables = _write_dimensions(feed, get_or_write_draft)
    if stop_after_dimensions:
        return
    tables[FACT_TABLE] = get_or_write_draft(
        FACT_TABLE, lambda: build_fact(feed, tables)
    )
    try:
        _write_marts(tables, MARTS, get_or_write_draft)
    except ArithmeticException as exc:
        raise AmountOverflowError(
            f"Money doesn't add up within its limits. {_describe_largest_amounts(staging_b)}"
        ) from exc
    with warehouse.change() as txn:
        if warehouse.notes(APPENDED_SALES_TABLE) != watermark:
            raise WriteConflictError(
                f"Sales were appended to {warehouse.root} during the rebuild; run it again"
            )
        for name in (*WAREHOUSE_TABLES, *SUMMARY_TABLE_KEYS, DATE_STRINGS_TABLE):
            txn.promote(DRAFT_PREFIX + name, name)
        txn.note(REBUILD_PROGRESS)


def refresh(
    folders: Mapping[Source, str], staging: TableStore, warehouse: TableStore
) -> DataFrame:
    """Run the full pipeline, from both sources' landing folders to the marts, and return the load report.

    Rerunning after an interruption skips files that were already loaded and reuses completed tables.
    """
    report = load_folders(folders, staging)
    current_versions = staging.versions()
    versions = [current_versions[source.table] for source in SOURCES]
    source_version = uuid.uuid5(
        uuid.NAMESPACE_URL, repr([version.folders for version in versions])
    ).hex
    rebuild_warehouse(*map(staging.read, versions), warehouse, source_version)
    return report


def compute_fingerprint(df: DataFrame) -> str:
    """Return an order-independent fingerprint of the rows, using one scan and without shuffling them."""
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in df.columns)
    row_count, checksum = df.selectExpr(
        "count(*)", f"sum(CAST(xxhash64({hash_args}) AS decimal(28,0)))"
    ).first()
    return f"{row_count}:{checksum}"


def _make_overwrite_writer(txn: Transaction, **metadata: object) -> TableWriter:
    return lambda name, build_table: txn.replace(name, build_table(), **metadata)


def _write_dimensions(
    feed: DataFrame, write: TableWriter, roots: Sequence[Dimension] = FACT_DIMENSIONS
) -> dict[str, DataFrame]:
    branches = run_concurrently(
        feed.sparkSession,
        lambda root: _write_dimension_branch(feed, root, write),
        roots,
    )
    return {name: table for branch in branches for name, table in branch.items()}


def _write_dimension_branch(
    feed: DataFrame, dimension: Dimension, write: TableWriter
) -> dict[str, DataFrame]:
    """Write a dimension, and its parent if it has one."""
    if dimension is DATE:
        date_strings = write(DATE_STRINGS_TABLE, lambda: summarize_date_strings(feed))
        _log_invalid_dates(date_strings)
        return {
            DATE.table: write(DATE.table, lambda: build_date_dimension(date_strings))
        }
    if not dimension.parent:
        return {
            dimension.table: write(
                dimension.table, lambda: build_dimension(feed, dimension)
            )
        }
    write_parent = cache(
        lambda: write(
            dimension.parent.table, lambda: build_dimension(feed, dimension.parent)
        )
    )
    table = write(
        dimension.table, lambda: build_dimension(feed, dimension, write_parent)
    )
    return {dimension.parent.table: write_parent(), dimension.table: table}


def _log_invalid_dates(date_strings: DataFrame) -> None:
    if counts := dict(
        date_strings.filter("reason IS NOT NULL")
        .groupBy("reason")
        .sum("row_count")
        .collect()
    ):
        log.warning(
            "%d rows have no valid sale_date and won't reach the fact table: %s",
            sum(counts.values()),
            counts,
        )


def _describe_largest_amounts(staging_b: DataFrame, num_rows: int = 5) -> str:
    """Describe the rows with the largest values relative to the limits. Only source B's doubles can overflow."""
    limit_ratio = F.greatest(
        F.abs("sale_total_price") / AMOUNT_LIMIT, F.abs("product_price") / PRICE_LIMIT
    )
    columns = [
        name
        for name in (SOURCE_FILE, "id", "sale_total_price", "product_price")
        if name in staging_b.columns
    ]
    rows = staging_b.select(*columns).orderBy(limit_ratio.desc()).take(num_rows)
    return f"The largest values are in these rows of {SOURCE_B.table}: {[row.asDict() for row in rows]}"


def _write_marts(
    tables: Mapping[str, DataFrame], marts: Sequence[Mart], write: TableWriter
) -> None:
    """Write the marts. Ranked marts are built from summary tables, which are also stored for later merges."""
    fact = tables[FACT_TABLE]

    def write_summary(name: str) -> tuple[str, DataFrame]:
        return name, write(
            name, lambda: aggregate_sales(fact, SUMMARY_TABLE_KEYS[name])
        )

    summaries = run_concurrently(
        fact.sparkSession,
        write_summary,
        SUMMARY_TABLE_KEYS if set(marts) & set(RANKED_MARTS) else [],
    )
    star = SummarizedStarSchema({**tables, **dict(summaries)})
    run_concurrently(
        fact.sparkSession,
        lambda mart: write(mart.table, lambda: mart.build(star)),
        marts,
    )
