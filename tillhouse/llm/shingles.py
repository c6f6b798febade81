"""Word shingle sets, with a prefilter that prunes sets with too many exclusive shingles to match any other.

Shingles are 64-bit hashes. There is about one per word in the corpus, so the prefilter shuffles them as packed
arrays rather than rows, and a shingle shared by several documents in a batch is emitted only once for that batch.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.scratch import materialize
from tillhouse.llm.texts import (
    MEBIBYTE,
    as_bytes,
    extend_hashes,
    map_batches,
    lengths_to_offsets,
    run_starts,
    sorted_distinct,
    split_words,
    text_batches,
    to_utf8,
)
from tillhouse.session import get_shuffle_partitions

TEXT_BYTES_PER_BUCKET = 4 * MEBIBYTE


def build_shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the distinct ``width``-word shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields an empty set.
    """
    words = split_words([text.lower() for text in texts])
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(words.vocabulary)), np.uint64
    )[words.entries]
    ngram_hashes = [word_hashes]
    for offset in range(1, width):
        ngram_hashes.append(extend_hashes(ngram_hashes[-1][:-1], word_hashes[offset:]))
    return [
        sorted_distinct(
            ngram_hashes[min(count, width) - 1][
                start : start + max(count - width + 1, min(count, 1))
            ]
        )
        for start, count in zip(
            lengths_to_offsets(words.per_text)[:-1].tolist(),
            words.per_text.tolist(),
            strict=True,
        )
    ]


def build_candidate_sets(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each document's ``doc_id`` and set ``size``, plus ``shingles`` and ``digest`` for match candidates.

    A set that is ``percent`` similar to another must share at least that percentage of its own shingles. The prefilter
    counts each set's exclusive shingles across the corpus; hash collisions can only add false positives.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), to_utf8("text").alias("text")
    )
    exclusive_counts = _count_exclusive_shingles(
        texts.filter("doc_id IS NOT NULL"), width
    )
    # The counts have a row per document, so never broadcast them. A shuffle hash join avoids sorting the texts.
    texts_with_counts = texts.join(
        exclusive_counts.hint("shuffle_hash"), "doc_id", "left"
    )
    build_sets = partial(_build_set_batches, width=width, percent=percent)
    return materialize(
        map_batches(
            texts_with_counts,
            build_sets,
            "doc_id long, size long, digest binary, shingles array<long>",
        )
    )


def _count_exclusive_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Count each document's shingles that occur in no other document. Documents with none are omitted."""
    text_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    num_buckets = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET),
    )

    def count_in_bucket(bucket: pa.Table) -> pa.Table:
        singletons = _flatten_to_numpy(bucket["lone"])
        is_exclusive = _occurs_once(
            np.concatenate([singletons, _flatten_to_numpy(bucket["shared"])])
        )[: len(singletons)]
        doc_ids, counts = np.unique(
            _flatten_to_numpy(bucket["holders"])[is_exclusive], return_counts=True
        )
        doc_buckets = sorted_distinct(doc_ids % num_buckets)
        return pa.table(
            [
                doc_buckets,
                *_group_by_target(doc_ids % num_buckets, doc_buckets, doc_ids, counts),
            ],
            ["home", "holders", "counts"],
        )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        counts = pa.table(
            [_flatten_to_numpy(bucket["holders"]), _flatten_to_numpy(bucket["counts"])],
            ["doc_id", "private"],
        )
        return counts.group_by("doc_id", use_threads=False).aggregate(
            [("private", "sum")]
        )

    postings_schema = (
        "owner long, lone array<int>, holders array<long>, shared array<int>"
    )
    postings = map_batches(
        texts,
        partial(_partition_shingles, width=width, owners=num_buckets),
        postings_schema,
    )
    partial_counts = postings.groupBy("owner").applyInArrow(
        count_in_bucket, "home long, holders array<long>, counts array<long>"
    )
    return materialize(
        partial_counts.groupBy("home").applyInArrow(
            merge_counts, "doc_id long, private_sum long"
        )
    )


def _iter_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        offset = 0
        for texts in text_batches(batch["text"]):
            yield batch.slice(offset, len(texts)), texts
            offset += len(texts)


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], width: int, owners: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition shingles into ``owners`` buckets.

    Shingles that occur once in a batch go to ``lone`` with their document ids; the rest are deduplicated into ``shared``.
    """

    def to_bucket_and_key(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (shingles >> np.uint64(32)).astype(np.int64) % owners, shingles.astype(
            np.int32
        )

    for batch, texts in _iter_text_batches(batches):
        shingle_sets = build_shingle_sets(texts, width)
        shingles = np.concatenate(shingle_sets)
        doc_ids = np.repeat(
            batch["doc_id"].to_numpy(),
            [len(shingle_set) for shingle_set in shingle_sets],
        )
        is_singleton = _occurs_once(shingles)
        singleton_buckets, singleton_keys = to_bucket_and_key(shingles[is_singleton])
        shared_buckets, shared_keys = to_bucket_and_key(
            sorted_distinct(shingles[~is_singleton])
        )
        buckets = sorted_distinct(np.concatenate([singleton_buckets, shared_buckets]))
        columns = [
            *_group_by_target(
                singleton_buckets, buckets, singleton_keys, doc_ids[is_singleton]
            ),
            *_group_by_target(shared_buckets, buckets, shared_keys),
        ]
        yield pa.record_batch(
            [buckets, *columns], ["owner", "lone", "holders", "shared"]
        )


def _build_set_batches(
    batches: Iterator[pa.RecordBatch], width: int, percent: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts in _iter_text_batches(batches):
        shingle_sets = build_shingle_sets(texts, width)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        shared_counts = sizes - batch["private_sum"].fill_null(0).to_numpy()
        is_candidate = (
            (sizes > 0)
            & (100 * shared_counts >= percent * sizes)
            & np.array(batch["doc_id"].is_valid())
        )
        candidates = [
            shingle_set.view(np.int64) if keep else None
            for shingle_set, keep in zip(shingle_sets, is_candidate, strict=True)
        ]
        digests = [
            None if shingle_set is None else hashlib.sha256(shingle_set).digest()[:16]
            for shingle_set in candidates
        ]
        columns = [
            batch["doc_id"],
            sizes,
            pa.array(digests, pa.binary()),
            pa.array(candidates, pa.list_(pa.int64())),
        ]
        yield pa.record_batch(columns, ["doc_id", "size", "digest", "shingles"])


def _occurs_once(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    is_run_start = run_starts(values[order])
    is_singleton = np.empty(len(values), bool)
    is_singleton[order] = is_run_start & np.roll(is_run_start, -1)
    return is_singleton


def _group_by_target(
    bucket_ids: np.ndarray, target_buckets: np.ndarray, *columns: np.ndarray
) -> list[pa.Array]:
    """Group each column's values into one list per target bucket, preserving input order."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    offsets = np.append(
        np.searchsorted(bucket_ids[order], target_buckets), len(order)
    ).astype(np.int32)
    return [pa.ListArray.from_arrays(offsets, column[order]) for column in columns]


def _flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_column).to_numpy()
