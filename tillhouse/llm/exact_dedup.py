"""Exact deduplication using a Golomb-coded fingerprint exchange (Sanders, Schlag and Müller, 2013).

1. Each partition sorts short fingerprints of its texts and sends each range, Golomb-coded, to the bucket that owns it.
2. Each owner responds to every request with a bitmap marking the fingerprints it received more than once.
3. Each partition rescans its texts against its bitmaps. Only duplicate candidates are shuffled and compared bytewise.

A unique text costs about three bytes of network traffic and, barring a rare false positive, is never shuffled.
"""

from __future__ import annotations

import base64
import hashlib
import json
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import golomb
from tillhouse.llm.scratch import keeping_only_the_result, materialize
from tillhouse.llm.texts import map_batches, lengths_to_offsets, run_starts, to_utf8
from tillhouse.operators.lookup import Lookup, lookup_all
from tillhouse.session import get_shuffle_partitions

FINGERPRINTS_PER_BUCKET = 2_000_000
REQUEST_SCHEMA = "sender int, owner long, sender_rows long, code binary"
RESPONSE_SCHEMA = "sender int, owner long, bitmap binary"
CANDIDATE_SCHEMA = "doc_id long, text_sha256 string, suspect binary"


@keeping_only_the_result
def exact_duplicates(
    documents: DataFrame, false_alarm_rate: float = 1 / 1024
) -> DataFrame:
    """Group documents with byte-identical text and mark the highest ``doc_id`` in each group as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    ``false_alarm_rate`` is the false positive rate, the fraction of unique texts shuffled unnecessarily.
    It does not affect the result.

    Null text is treated as empty, and texts are compared without truncation. Duplicate rows are each counted
    and returned. A row with a null id counts toward its group but is never kept. Other columns are ignored,
    and empty input produces empty output.
    """
    flagged = materialize(flag_duplicate_candidates(documents, false_alarm_rate))
    candidates = flagged.filter("suspect IS NOT NULL")
    dedup_keys = ["text_sha256", "suspect"]
    aggregations = [F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    groups = materialize(candidates.groupBy(*dedup_keys).agg(*aggregations))
    verified = lookup_all(
        candidates, [Lookup(groups, dedup_keys, spread_by=["doc_id"])]
    )
    singletons = flagged.filter("suspect IS NULL").selectExpr(
        "*", "doc_id AS keep_id", "1L AS group_size"
    )
    is_kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False))
    return singletons.unionByName(verified).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def flag_duplicate_candidates(
    documents: DataFrame, false_alarm_rate: float
) -> DataFrame:
    """Return each document's digest, with its text in ``suspect`` if another document shares its fingerprint."""
    spark = documents.sparkSession
    num_documents = documents.count()
    if not num_documents:
        return spark.createDataFrame([], CANDIDATE_SCHEMA)
    num_buckets = max(
        get_shuffle_partitions(spark),
        math.ceil(num_documents / FINGERPRINTS_PER_BUCKET),
    )
    span = math.ceil(num_documents / num_buckets / false_alarm_rate)

    # Responses must be matched to their source partitions, and only RDDs can be zipped without a shuffle.
    # JSON strings are zipped directly; Row objects would pass through two extra Python workers per task.
    fingerprint = F.pmod(F.xxhash64(to_utf8("text")), F.lit(num_buckets * span)).alias(
        "fingerprint"
    )
    rows = documents.select(
        F.col("doc_id").cast("long"), to_utf8("text").alias("text"), fingerprint
    ).toJSON()
    requests = materialize(
        spark.createDataFrame(
            rows.mapPartitionsWithIndex(partial(_build_requests, span=span)),
            REQUEST_SCHEMA,
        )
    )
    responses = requests.groupBy("owner").applyInArrow(
        _build_responses, RESPONSE_SCHEMA
    )
    received = requests.join(responses, ["sender", "owner"]).repartitionById(
        rows.getNumPartitions(), "sender"
    )
    candidates = map_batches(
        received, partial(_decode_responses, span=span), "suspects array<long>"
    ).toJSON()
    return spark.createDataFrame(
        rows.zip(candidates).mapPartitions(_flag_candidates),
        CANDIDATE_SCHEMA,
        verifySchema=False,
    )


def _build_requests(sender: int, rows: Iterator[str], span: int) -> Iterator[tuple]:
    """Yield a partition's request to each owner, including each fingerprint at most twice."""
    fingerprints = np.fromiter(
        (json.loads(row)["fingerprint"] for row in rows), np.int64
    )
    distinct, counts = np.unique(fingerprints, return_counts=True)
    owners, values = np.divmod(np.repeat(distinct, np.minimum(counts, 2)), span)
    starts = np.flatnonzero(run_starts(owners))
    sender_rows = int(counts.sum())
    for owner, owner_values in zip(
        owners[starts].tolist(), np.split(values, starts)[1:], strict=True
    ):
        yield sender, owner, sender_rows, golomb.encode(owner_values)


def _build_responses(messages: pa.Table) -> pa.Table:
    """Build a bitmap per request, with one bit per fingerprint, set if the owner received it more than once in total."""
    values = [golomb.decode(encoded) for encoded in messages["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(values), return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        counts[inverse] > 1,
        lengths_to_offsets([len(request) for request in values])[1:-1],
    )
    bitmaps = pa.array(
        [np.packbits(mask).tobytes() for mask in duplicate_masks], pa.binary()
    )
    return messages.select(["sender", "owner"]).append_column("bitmap", bitmaps)


def _decode_responses(
    answers: Iterator[pa.RecordBatch], span: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's candidate fingerprints in one row, null-padded to its row count as ``RDD.zip`` requires."""
    candidates, sender_rows = [], 0
    for response in (response for batch in answers for response in batch.to_pylist()):
        values = golomb.decode(response["code"])
        is_duplicate = np.unpackbits(
            np.frombuffer(response["bitmap"], np.uint8), count=len(values)
        ).astype(bool)
        candidates.append(response["owner"] * span + values[is_duplicate])
        sender_rows = response["sender_rows"]
    if sender_rows:
        first_row = pa.array([np.concatenate(candidates)], pa.list_(pa.int64()))
        yield pa.record_batch(
            [pa.concat_arrays([first_row, pa.nulls(sender_rows - 1, first_row.type)])],
            ["suspects"],
        )


def _flag_candidates(paired: Iterator[tuple[str, str]]) -> Iterator[tuple]:
    candidates = None
    for row_json, candidates_json in paired:
        if candidates is None:
            candidates = set(json.loads(candidates_json)["suspects"])
        row = json.loads(row_json)
        text = base64.b64decode(row["text"])
        yield row.get("doc_id"), hashlib.sha256(text).hexdigest(), (
            text if row["fingerprint"] in candidates else None
        )
