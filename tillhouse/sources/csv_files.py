"""List CSV files in a landing directory, split them into records, and restore them from an archive.

Quoted fields may contain line breaks, so a file can't simply be split on newlines. A small file is
split by the task that reads it, with no shuffle. A large file is read in blocks by many tasks, which
use a summary of the preceding blocks to determine whether they start inside quotes. Both paths follow
the rules of ``split_records``, so file size never affects the records or the validation result.

A file that is too large for one writer may land as a directory of chunks, split on line boundaries and stored in
the subdirectories ``piece=0``, ``piece=1`` and so on. It is treated as one file whose path ends in a slash.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.csv_fields import (
    BREAKS,
    GOES_ON,
    count_separators,
    classify_line,
    split_records,
)
from tillhouse.operators.lookup import Lookup, lookup_join, lookup_all
from tillhouse.operators.sets import union_all
from tillhouse.schemas import SALE_COLUMNS, SOURCE_FILE, Source
from tillhouse.session import materialize, new_temp_path
from tillhouse.sources.csv_records import attach_layouts, with_layout
from tillhouse.sources.dataset import read_csv_archive

LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint"

# Files up to this size are read whole.
MAX_WHOLE_FILE_BYTES = 8 * 1024 * 1024
# Archived files with more records than this are restored in chunks.
RECORDS_PER_CHUNK = 10_000
CHUNK_PATH_PATTERN = r"(?<=/)piece=(\d+)/[^/]*\z"
# By default a file stream skips files over a week older than the newest, but a moved file keeps its modification time.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

BLOCK_KEY = (SOURCE_FILE, "block")
RECORD_KEY = (SOURCE_FILE, "record_no")
BLOCK_BOUNDARY_CONDITION = "index = 0 OR ends = 0"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list non-empty files as ``LISTING_SCHEMA`` rows, without reading their content."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
        .drop("content")
    )


def count_files(spark: SparkSession, directory: str) -> int:
    """Recursively count the non-empty files in a directory."""
    return list_files(spark, directory).count()


def stream_file_listing(
    spark: SparkSession, directory: str, files_per_batch: int
) -> DataFrame:
    """Return a streaming version of ``list_files`` that emits each file after it lands."""
    reader = spark.readStream.format("binaryFile").schema(
        f"{LISTING_SCHEMA}, content binary"
    )
    reader = reader.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        **NO_FILE_AGE_LIMIT_OPTIONS,
    )
    return reader.load(directory).drop("content")


def get_file_metadata(listing: DataFrame) -> DataFrame:
    """Return ``source_file``, ``file_bytes`` and ``modified_millis`` per file, aggregated over its chunks."""
    return listing.groupBy(
        F.regexp_replace("path", CHUNK_PATH_PATTERN, "").alias(SOURCE_FILE)
    ).agg(
        F.sum("length").alias("file_bytes"),
        F.unix_millis(F.max("modificationTime")).alias("modified_millis"),
    )


def read_records(
    spark: SparkSession,
    sizes: Mapping[str, int],
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Return ``source_file``, ``record_no``, ``record_text`` and ``layout`` for every record in the files.

    ``sizes`` maps each file path to its size in bytes. Records may end in LF or CRLF and be of any length.
    In a large file, a clearly malformed record is not assembled from its lines, and its text is null.
    """
    small_paths = {
        path
        for path, size in sizes.items()
        if size <= whole_file_bytes and not path.endswith("/")
    }
    record_dfs = []
    if small_paths:
        record_dfs.append(
            _split_files_into_records(_read_text(spark, small_paths, wholetext=True))
        )
    if large_paths := sizes.keys() - small_paths:
        record_dfs.append(
            _assemble_block_records(
                _read_text(spark, large_paths, lineSep="\n", recursiveFileLookup=True)
            )
        )
    return union_all(record_dfs)


def restore_files(
    archive: DataFrame, output_dir: str, records_per_piece: int = RECORDS_PER_CHUNK
) -> None:
    """Write archived records back out as CSV files, partitioned by ``file_id``.

    A long file is written in chunks by many tasks. A file that was archived without a header gets a
    blank first line, so that its first sale isn't mistaken for the header.
    """
    file_flags = archive.groupBy("file_id").agg(
        F.expr("NOT bool_or(record_no = 0) AS headless"),
        (F.count("*") > records_per_piece).alias("is_long"),
    )
    flagged_files = materialize(file_flags.filter("headless OR is_long"))
    lines = archive.unionByName(
        flagged_files.filter("headless").selectExpr(
            "file_id", "0L AS record_no", "'' AS record_text"
        )
    )
    chunk_id = F.expr(
        f"if(is_long, string(greatest(record_no, 0) DIV {records_per_piece}), 'all')"
    )
    partition_cols = ("file_id", "piece")
    flagged_lines = lookup_all(
        lines, [Lookup(flagged_files, ["file_id"], spread_by=["record_no"])], "left"
    )
    partitioned_lines = flagged_lines.withColumn("piece", chunk_id).repartition(
        *partition_cols
    )
    sorted_lines = partitioned_lines.sortWithinPartitions(
        *partition_cols, F.col("record_no") != 0, "record_no"
    )
    sorted_lines.select(*partition_cols, "record_text").write.partitionBy(
        *partition_cols
    ).text(output_dir, lineSep="\n")


def land_archive(spark: SparkSession, data_dir: str, source: Source) -> str:
    """Restore a source's archived files into a new landing directory and return its path."""
    landing_dir = new_temp_path(spark, f"landing-{source.name}")
    restore_files(read_csv_archive(spark, data_dir, source), landing_dir)
    return landing_dir


def extract_restored_file_id() -> Column:
    """Extract the ``file_id`` that ``restore_files`` encoded in a row's ``source_file`` path."""
    return F.regexp_extract(SOURCE_FILE, r".*/file_id=(-?\d+)/", 1).try_cast("bigint")


def _read_text(
    spark: SparkSession, paths: Collection[str], **options: str | bool
) -> DataFrame:
    """Read text as ``value``, ``source_file`` (as listed) and ``block`` (the input split's chunk and offset)."""
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in sorted(paths)
    ]
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    chunk_id = (
        F.regexp_extract(path, CHUNK_PATH_PATTERN, 1).try_cast("bigint").alias("piece")
    )
    return spark.read.text(escaped_paths, **options).select(
        "value",
        F.regexp_replace(path, CHUNK_PATH_PATTERN, "").alias(SOURCE_FILE),
        F.struct(chunk_id, "_metadata.file_block_start").alias("block"),
    )


def _split_files_into_records(files: DataFrame) -> DataFrame:
    text = F.expr(f"trim(LEADING '{BYTE_ORDER_MARK}' FROM value)")
    split_files = files.select(SOURCE_FILE, split_records(text).alias("records"))
    files_with_layout = with_layout(
        split_files.withColumn("header", _strip_carriage_return("get(records, 0)")),
        "header",
    )
    records = files_with_layout.select(
        SOURCE_FILE,
        "layout",
        F.posexplode_outer("records").alias("record_no", "record_text"),
    )
    return records.withColumns(
        {
            "record_no": F.col("record_no").cast("bigint"),
            "record_text": _strip_carriage_return("record_text"),
        }
    )


def _assemble_block_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into records within each block. Only boundary fragments are merged across blocks."""
    outcomes = {
        "outside": classify_line(F.col("value"), False),
        "inside": classify_line(F.col("value"), True),
    }
    # Materialize, because Spark may split a file into different blocks when it rereads it.
    lines = materialize(
        lines.withColumns({"place": F.monotonically_increasing_id(), **outcomes})
    )
    fragments, malformed_records = _build_record_fragments(lines)
    malformed_multiline_headers = malformed_records.filter(
        "record_no = 0 AND lines > 1"
    ).select(SOURCE_FILE, "first_line")
    if not malformed_multiline_headers.isEmpty():
        corrected_outcome = F.when(
            F.col("first_line.place") == F.col("place"), BREAKS
        ).otherwise(F.col("outside"))
        flagged_lines = lookup_join(
            lines, malformed_multiline_headers, [SOURCE_FILE], "left"
        )
        fragments, malformed_records = _build_record_fragments(
            flagged_lines.withColumn("outside", corrected_outcome)
        )

    valid_fragments = lookup_join(
        fragments, malformed_records.select(*RECORD_KEY), RECORD_KEY, "left_anti"
    )
    boundary_records = materialize(
        valid_fragments.filter(BLOCK_BOUNDARY_CONDITION)
        .groupBy(*RECORD_KEY)
        .agg(_concat_lines("value", "block").alias("value"))
    )
    interior_records = valid_fragments.filter(
        f"NOT ({BLOCK_BOUNDARY_CONDITION})"
    ).select(*RECORD_KEY, "value")
    records = boundary_records.union(interior_records).union(
        malformed_records.select(*RECORD_KEY, F.lit(None))
    )
    return attach_layouts(
        records.withColumn("record_text", _strip_carriage_return("value")).drop(
            "value"
        ),
        SOURCE_FILE,
    )


def _build_record_fragments(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the per-block record fragments, and the records known to be malformed without assembling them.

    A fragment has an ``index`` in its block, a ``value``, and ``ends`` = 1 if its record ends there. A record is malformed
    if its quoting is invalid or unterminated, or if it spans blocks and its field count matches neither source's format.
    """
    block_fragments = materialize(
        _with_quote_outcomes(lines)
        .withColumn("ends", (F.col("outcome") != GOES_ON).cast("int"))
        .withColumn("index", _aggregate_preceding(F.sum("ends"), BLOCK_KEY, "place"))
        .groupBy(*BLOCK_KEY, "index")
        .agg(
            _concat_lines("value", "place").alias("value"),
            F.max("ends").alias("ends"),
            F.bool_or(F.col("outcome") == BREAKS).alias("breaks"),
            F.count("*").alias("lines"),
            F.min("place").alias("place"),
            F.min_by("in_quotes", "place").alias("in_quotes"),
        )
    )
    block_counts = block_fragments.groupBy(*BLOCK_KEY).agg(F.sum("ends").alias("ends"))
    record_offsets = materialize(
        block_counts.select(
            *BLOCK_KEY,
            _aggregate_preceding(F.sum("ends"), [SOURCE_FILE], "block").alias(
                "first_record"
            ),
        )
    )
    fragments = lookup_join(block_fragments, record_offsets, BLOCK_KEY).withColumn(
        "record_no", F.col("first_record") + F.col("index")
    )
    suspect_records = (
        fragments.filter(f"breaks OR {BLOCK_BOUNDARY_CONDITION}")
        .groupBy(*RECORD_KEY)
        .agg(
            F.expr("bool_or(breaks) OR max(ends) = 0 AS is_broken"),
            F.sum("lines").alias("lines"),
            F.min(F.struct("block", "place")).alias("first_line"),
            F.count("*").alias("blocks"),
            (F.sum(count_separators(F.col("value"), F.col("in_quotes"))) + 1).alias(
                "fields"
            ),
        )
    )
    suspect_records = materialize(suspect_records)
    headers = suspect_records.filter("record_no = 0").selectExpr(
        SOURCE_FILE, "fields AS header_fields"
    )
    field_count_mismatch = (
        f"blocks > 1 AND fields NOT IN (header_fields, {len(SALE_COLUMNS)})"
    )
    return fragments, lookup_join(suspect_records, headers, [SOURCE_FILE]).filter(
        f"is_broken OR ({field_count_mismatch})"
    )


def _with_quote_outcomes(lines: DataFrame) -> DataFrame:
    """Add each line's ``outcome``: its ``inside`` value if it starts inside quotes, otherwise its ``outside`` value.

    A line either preserves the quote state, toggles it, or resets it to outside. So a line starts inside quotes if the
    state has been toggled an odd number of times since the last reset. Toggles are counted per block, then across blocks.
    """
    toggle_flag = (F.col("outside") == GOES_ON).cast("int")
    is_reset = (F.col("outside") != GOES_ON) & (F.col("inside") != GOES_ON)
    lines_with_counts = lines.withColumn(
        "flips", _aggregate_preceding(F.sum(toggle_flag), BLOCK_KEY, "place")
    )
    toggles_at_reset = F.max(F.when(is_reset, F.col("flips")))

    block_stats = lines_with_counts.groupBy(*BLOCK_KEY).agg(
        F.sum(toggle_flag).alias("total"), toggles_at_reset.alias("at_reset")
    )
    block_stats = block_stats.withColumn(
        "flips", _aggregate_preceding(F.sum("total"), [SOURCE_FILE], "block")
    )
    carryover = F.col("flips") - _aggregate_preceding(
        F.max(F.col("flips") + F.col("at_reset")), [SOURCE_FILE], "block"
    )
    lines_with_carryover = lookup_join(
        lines,
        materialize(block_stats.select(*BLOCK_KEY, carryover.alias("carried"))),
        BLOCK_KEY,
    )

    lines_with_counts = lines_with_carryover.withColumn(
        "flips",
        F.col("carried") + _aggregate_preceding(F.sum(toggle_flag), BLOCK_KEY, "place"),
    )
    in_quotes = (
        F.col("flips") - _aggregate_preceding(toggles_at_reset, BLOCK_KEY, "place")
    ) % 2 == 1
    return lines_with_counts.withColumn("in_quotes", in_quotes).withColumn(
        "outcome", F.expr("if(in_quotes, inside, outside)")
    )


def _aggregate_preceding(
    aggregate: Column, partition_cols: Sequence[str], order_col: str
) -> Column:
    """Aggregate over the preceding rows of the window partition, returning 0 if there are none."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(aggregate.over(window))


def _concat_lines(text_col: str, order_col: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text_col)))[text_col], "\n"
    )


def _strip_carriage_return(record_expr: str) -> Column:
    return F.expr(rf"trim(TRAILING '\r' FROM {record_expr})")
