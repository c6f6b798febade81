"""Load CSV files from a landing folder into a staging table, each atomically and exactly once.

A ledger table records each file's load status and is committed in the same transaction as the file's
rows. Files are identified by path. A loaded file is never read again, and a rejected file is retried
only after it changes. Identical content under a different path is loaded again.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.operators.numbering import add_row_numbers
from tillhouse.schemas import SALE_COLUMNS, SOURCE_FILE, Source, validate_schema
from tillhouse.session import (
    cached,
    run_concurrently,
    create_small_dataframe,
    materialize,
    new_temp_path,
)
from tillhouse.sources.csv_files import list_files, get_file_metadata, read_records
from tillhouse.sources.csv_records import parse_records
from tillhouse.sources.filesystem import SharedPath
from tillhouse.sources.store import Transaction, WriteConflictError, TableStore

log = logging.getLogger(__name__)

FILES_PER_COMMIT = 100_000
LOADED, REJECTED = "loaded", "rejected"

LEDGER_SCHEMA = (
    f"{SOURCE_FILE} string, file_bytes bigint, modified_millis bigint, status string, record_count bigint, "
    "first_bad_record bigint, reason string, bad_column string"
)
REPORT_SCHEMA = (
    "source string, rows_before bigint, files_loaded bigint, files_rejected bigint, "
    "rows_loaded bigint, row_count bigint"
)


def get_ledger_table_name(source: Source) -> str:
    """Return the name of the source's ledger table, which has one row per file load attempt."""
    return f"_files_{source.name}"


def ensure_staging_tables(staging: TableStore, source: Source) -> None:
    """Create the source's staging table and ledger if they are missing."""
    staging.ensure(
        source.table,
        StructType([*source.schema, StructField(SOURCE_FILE, StringType())]),
    )
    staging.ensure(get_ledger_table_name(source), StructType.fromDDL(LEDGER_SCHEMA))


def seed_staging(rows: DataFrame, staging: TableStore, source: Source) -> None:
    """Append rows that come from no file, such as an earlier system's staging table."""
    validate_schema(rows, source.schema, source.table)
    ensure_staging_tables(staging, source)
    with staging.change() as txn:
        txn.append(
            source.table, rows.withColumn(SOURCE_FILE, F.lit(None).cast("string"))
        )


def clone_staging(path: str, staging: TableStore, source: Source) -> None:
    """Shallow-clone a Parquet table into staging. Its files must remain in place as long as ``staging`` is used.

    Loads never modify the original. A partitioned table is copied instead, since its files lack the partition columns.
    """
    rows = staging.spark.read.parquet(path)
    if any("=" in name for name in SharedPath(staging.spark, path).children()):
        seed_staging(rows, staging, source)
        return
    validate_schema(rows, source.schema, source.table)
    ensure_staging_tables(staging, source)
    with staging.change() as txn:
        txn.link(source.table, path)


def load_folders(folders: Mapping[Source, str], staging: TableStore) -> DataFrame:
    """Load each source's pending files and return one row of load statistics per source."""

    def load_source(source: Source) -> tuple:
        ensure_staging_tables(staging, source)
        rows_before = staging[source.table].count()
        counts = load_files(list_files(staging.spark, folders[source]), staging, source)
        return (
            source.name,
            rows_before,
            counts[LOADED],
            counts[REJECTED],
            counts["rows"],
            staging[source.table].count(),
        )

    return create_small_dataframe(
        staging.spark,
        run_concurrently(staging.spark, load_source, folders),
        REPORT_SCHEMA,
    )


def load_files(
    listing: DataFrame,
    staging: TableStore,
    source: Source,
    files_per_commit: int = FILES_PER_COMMIT,
) -> Counter:
    """Load the pending files in ``listing``; return counts of 'loaded' and 'rejected' files and loaded 'rows'.

    Pending files are determined once. A large backlog is committed in batches, so an interruption loses at most
    one batch of work. Only the current batch's paths are collected to the driver, as Spark's reader needs them.
    """
    ensure_staging_tables(staging, source)
    ledger_version = staging.versions()[get_ledger_table_name(source)]
    counts = Counter()
    for batch in _split_into_batches(
        materialize(_get_pending_files(listing, staging.read(ledger_version))),
        files_per_commit,
    ):
        records = read_records(
            staging.spark, dict(batch.select(SOURCE_FILE, "file_bytes").collect())
        )
        parsed = parse_records(records, source).drop("record_text")
        with staging.change() as txn, cached(parsed):
            if txn.base[get_ledger_table_name(source)] != ledger_version:
                raise WriteConflictError(
                    f"Another job is loading files into {source.table}; run this one again"
                )
            counts += _load_batch(batch, parsed, txn, source)
        ledger_version = txn.written[get_ledger_table_name(source)]
    if counts[REJECTED]:
        log.warning(
            "Rejected %d files; the table %s tells why",
            counts[REJECTED],
            get_ledger_table_name(source),
        )
    return counts


def get_file_status_report(staging: TableStore, source: Source) -> DataFrame:
    """Return the latest ledger entry for each file, including the first bad record of rejected files."""
    ledger = staging[get_ledger_table_name(source)]
    attempt_order = F.struct(F.col("status") == LOADED, "modified_millis")
    return (
        ledger.groupBy(SOURCE_FILE)
        .agg(F.max_by(F.struct("*"), attempt_order).alias("entry"))
        .select("entry.*")
    )


def _get_pending_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    files = get_file_metadata(listing)
    is_unchanged = (files["file_bytes"] == ledger["file_bytes"]) & (
        files["modified_millis"] == ledger["modified_millis"]
    )
    is_processed = (files[SOURCE_FILE] == ledger[SOURCE_FILE]) & (
        (ledger["status"] == LOADED) | is_unchanged
    )
    return files.join(ledger, is_processed, "left_anti")


def _split_into_batches(files: DataFrame, size: int) -> list[DataFrame]:
    """Split files into batches of ``size``. Multiple batches are written to separate partitions to avoid full scans."""
    num_batches = math.ceil(files.count() / size)
    if num_batches <= 1:
        return [files] * num_batches
    temp_path = new_temp_path(files.sparkSession, "waiting")
    batched_files = add_row_numbers(files, "portion", after=-1).withColumn(
        "portion", F.expr(f"portion DIV {size}")
    )
    batched_files.write.partitionBy("portion").parquet(temp_path)
    return [
        files.sparkSession.read.schema(files.schema).parquet(f"{temp_path}/portion={n}")
        for n in range(num_batches)
    ]


def _load_batch(
    files: DataFrame, parsed: DataFrame, txn: Transaction, source: Source
) -> Counter:
    """Validate the parsed records in one pass and write them in a second, so no unvalidated row is stored."""
    ledger_entries = materialize(
        files.join(_validate_files(parsed, source), SOURCE_FILE)
    )
    totals = (
        ledger_entries.groupBy("status")
        .agg(F.count("*"), F.sum("record_count"))
        .collect()
    )

    counts = Counter({status: file_count for status, file_count, _ in totals})
    counts["rows"] = sum(
        record_count for status, _, record_count in totals if status == LOADED
    )
    if counts[REJECTED]:
        rejected_files = ledger_entries.filter(F.col("status") == REJECTED).select(
            SOURCE_FILE
        )
        # Safe to broadcast: this holds at most one batch of paths.
        parsed = parsed.join(F.broadcast(rejected_files), SOURCE_FILE, "left_anti")
    rows = parsed.filter("record_no > 0").selectExpr(*SALE_COLUMNS, SOURCE_FILE)
    txn.append(source.table, rows, sort_by=["id"] if source.by_name else [])
    txn.append(get_ledger_table_name(source), ledger_entries.coalesce(1))
    return counts


def _validate_files(parsed: DataFrame, source: Source) -> DataFrame:
    """Return each file's status, sale record count and first error. Headers are checked only when mapping by name."""
    is_sale = F.col("record_no") > 0
    is_invalid = is_sale & F.col("reason").isNotNull()
    if source.by_name:
        is_invalid |= F.col("layout").isNull()
    first_error = F.min(
        F.when(is_invalid, F.struct("record_no", "reason", "bad_column"))
    )
    file_stats = parsed.groupBy(SOURCE_FILE).agg(
        F.count_if(is_sale).alias("record_count"), first_error.alias("fault")
    )
    status = F.when(F.col("fault").isNull(), LOADED).otherwise(REJECTED).alias("status")
    results = file_stats.select(SOURCE_FILE, status, "record_count", "fault.*")
    return results.withColumnRenamed("record_no", "first_bad_record")
