"""Streaming sources: a Parquet landing directory, or a replay of a stored table."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.session import new_temp_path
from tillhouse.sources.csv_files import NO_FILE_AGE_LIMIT_OPTIONS, count_files

FILES_PER_BATCH = 10_000
REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .options(maxFilesPerTrigger=files_per_batch, **NO_FILE_AGE_LIMIT_OPTIONS)
        .parquet(path)
    )


def replay_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches, for backfills and test runs.

    A table with at least ``num_batches`` files is read in place. Otherwise it is first split into temporary files.
    """
    if count_files(spark, path) < num_batches:
        df = spark.read.schema(schema).parquet(path)
        path = new_temp_path(spark, "replay")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
    return read_parquet_stream(
        spark, path, schema, max(count_files(spark, path) // num_batches, 1)
    )


def deduplicate_messages(deliveries: DataFrame) -> DataFrame:
    """Deduplicate on ``message_id``. No watermark is used, since a duplicate may arrive at any time.

    Unlike a batch job, a streaming query shuffles all duplicates before dropping any. Each task therefore
    deduplicates locally first, so a producer that keeps resending one message can't overload a state partition.
    """

    def drop_local_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unique_ids = pc.unique(batch["message_id"])
            yield (
                batch
                if len(unique_ids) == len(batch)
                else batch.take(pc.index_in(unique_ids, batch["message_id"]))
            )

    return deliveries.mapInArrow(
        drop_local_duplicates, deliveries.schema
    ).dropDuplicates(["message_id"])
