"""Remove duplicate substrings from a corpus using a distributed suffix array.

Only suffixes that share their first ``length`` bytes (their *window*) need to be compared, so the array is
partitioned by *anchor*: the window's minimizer, or the minimum hash of its shorter substrings. Consecutive suffixes
usually share an anchor and are shuffled as one *piece* of text. All pieces with the same anchor form a *bucket*.

1. Shuffle only the anchors and digests of the pieces. A piece whose anchor occurs once has no duplicate windows.
   Identical pieces are marked as duplicates and reduced to one representative, map-side where possible.
2. Shuffle the remaining pieces by anchor. Each task sorts the suffixes of its buckets with the difference-cover
   algorithm and compares adjacent prefixes.
3. Repartition oversized buckets using longer anchors. Such skew arises, for example, at the boundary of a passage
   found in a third of all documents. The longest anchor is the window itself, so this always terminates.

Word-level matching uses the same algorithm, with words instead of bytes as the symbols.
"""

from __future__ import annotations

import hashlib
import sys
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.scratch import keeping_only_the_result, materialize
from tillhouse.llm.suffix_array import mark_repeated_starts
from tillhouse.llm.texts import (
    BATCH_BYTES,
    HASH_FACTOR,
    MEBIBYTE,
    as_bytes,
    bounded_batches,
    extend_hashes,
    map_batches,
    lengths_to_offsets,
    run_starts,
    split_words,
    to_utf8,
    with_struct_fields,
)
from tillhouse.operators.lookup import Lookup, lookup_all
from tillhouse.operators.sets import union_all

# Most passages of just over 50 words are shorter than 400 bytes, so they need word-level matching.
PASSAGE_WORDS = 51

ROWS_PER_BATCH = 256
WINDOWS_PER_BATCH = 16_384
# Small buckets are sorted together, in blocks sized for the CPU cache.
BLOCK_BYTES = 96 * 1024
# Build a hash table from the small side (the offsets) to avoid sorting the texts for the join.
JOIN_HINT = "shuffle_hash"

# All offsets are in bytes from the start of the document. ``origin`` is the offset of the piece's source segment.
# A row with ``copies`` = 0 is a merged span of duplicate pieces that are already counted in other rows.
PIECE_SCHEMA = "doc_id long, origin long, start long, stop long, anchor long, recurs boolean, digest binary, copies long"
SEGMENT_SCHEMA = "doc_id long, origin long, anchor long, data binary"
SPAN_SCHEMA = "doc_id long, start long, stop long"
REMOVAL_SCHEMA = """n_bytes long, n_removed long, removed_spans array<struct<start: long, stop: long>>,
    kept_bytes binary, kept_text string"""


class MatchWindow(NamedTuple):
    """The minimum match length in symbols, and whether the symbols are words or bytes."""

    length: int
    in_words: bool = False


class Symbols(NamedTuple):
    """A segment's bytes or word hashes, with the start and stop byte offsets of each within the segment."""

    values: np.ndarray
    starts: np.ndarray | range
    stops: np.ndarray | range


def remove_duplicate_substrings(
    documents: DataFrame,
    length: int = 400,
    bucket_bytes: int = MEBIBYTE,
    words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that occurs more than once.

    If ``words`` is set, duplicate passages of that many words are also removed, regardless of byte length. Words are
    split on ASCII whitespace and compared by 64-bit hash. Both kinds of match are computed on the original input.

    All occurrences are removed, including those within one document; matches never span documents. Adds or replaces
    the columns ``n_bytes``, ``n_removed``, ``removed_spans`` (merged half-open ranges from ``start`` to ``stop``),
    ``kept_bytes`` and ``kept_text`` (the kept bytes decoded, with partial characters dropped).
    ``bucket_bytes`` limits how much is sorted at once and does not affect the result.

    Null text is treated as empty, texts too short to match are unchanged, and long texts are searched in full.
    ``doc_id`` identifies a text: duplicate rows match each other and have their text removed, while rows with a
    null id are left unchanged and excluded from matching. Empty input produces empty output.
    """
    windows = (
        [MatchWindow(length)]
        if words is None
        else [MatchWindow(length), MatchWindow(words, in_words=True)]
    )
    duplicate_spans = _spans_by_document(
        _documents_to_segments(documents), windows, bucket_bytes
    ).hint(JOIN_HINT)
    remove_spans_udf = F.udf(
        _remove_spans, REMOVAL_SCHEMA, useArrow=True
    ).asNondeterministic()
    joined = documents.drop("removed_spans").join(duplicate_spans, "doc_id", "left")
    return with_struct_fields(
        joined, remove_spans_udf(to_utf8("text"), "removed_spans")
    )


@keeping_only_the_result
def repeated_passages(
    documents: DataFrame, words: int = PASSAGE_WORDS, bucket_bytes: int = MEBIBYTE
) -> DataFrame:
    """Find duplicate passages of at least ``words`` words without removing them.

    Returns one row per merged span: ``doc_id`` and the UTF-8 byte offsets ``start`` and ``stop`` (exclusive).
    Word splitting, null texts and duplicate or null ids are handled as in ``remove_duplicate_substrings``.
    """
    spans = union_all(
        _find_duplicate_spans(
            _documents_to_segments(documents),
            MatchWindow(words, in_words=True),
            bucket_bytes,
        )
    )
    window_spec = "PARTITION BY doc_id ORDER BY start"
    prev_max_stop = f"max(stop) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach"
    merged_start = (
        f"max(if(start <= reach, NULL, start)) OVER ({window_spec}) AS opening"
    )
    span_groups = (
        spans.selectExpr("*", prev_max_stop)
        .selectExpr("*", merged_start)
        .groupBy("doc_id", "opening")
    )
    return span_groups.agg(F.max("stop").alias("stop")).withColumnRenamed(
        "opening", "start"
    )


def _documents_to_segments(documents: DataFrame) -> DataFrame:
    return documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"),
        F.lit(0).cast("long").alias("origin"),
        to_utf8("text").alias("data"),
    )


@keeping_only_the_result
def _spans_by_document(
    stretches: DataFrame, windows: list[MatchWindow], bucket_bytes: int
) -> DataFrame:
    spans = union_all(
        df
        for window in windows
        for df in _find_duplicate_spans(stretches, window, bucket_bytes)
    )
    return spans.groupBy("doc_id").agg(
        F.collect_list(F.array("start", "stop")).alias("removed_spans")
    )


def _find_duplicate_spans(
    stretches: DataFrame, window: MatchWindow, bucket_bytes: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of possibly overlapping spans whose union covers exactly the duplicate windows."""
    slack = 2 * window.length // 3
    while True:
        all_pieces = materialize(
            map_batches(
                stretches,
                partial(_split_segments, window=window, slack=slack),
                PIECE_SCHEMA,
            )
        )
        yield all_pieces.filter("copies = 0").select("doc_id", "start", "stop")

        pieces = _filter_shared_anchors(all_pieces.filter("copies > 0"))
        deduped = materialize(_deduplicate_pieces(pieces))
        duplicate_digests = Lookup(
            deduped.filter("copies > 1").select("digest"),
            ["digest"],
            spread_by=["doc_id"],
        )
        yield lookup_all(pieces, [duplicate_digests], "left_semi").select(
            "doc_id", "start", "stop"
        )

        candidates = materialize(
            lookup_all(
                deduped,
                [
                    Lookup(
                        _find_candidate_buckets(deduped),
                        ["anchor"],
                        spread_by=["doc_id"],
                    )
                ],
            )
        )
        is_oversized = (F.col("bucket_bytes") > bucket_bytes) & F.lit(slack > 0)
        sortable_segments = _fetch_piece_bytes(
            stretches, candidates.filter(~is_oversized)
        )
        buckets = sortable_segments.repartition("anchor").sortWithinPartitions("anchor")
        yield materialize(
            map_batches(
                buckets, partial(_search_anchor_buckets, window=window), SPAN_SCHEMA
            )
        )

        if candidates.filter(is_oversized).isEmpty():
            return
        # Sort by anchor so that a bucket's pieces are split together and their duplicates are aggregated map-side.
        skewed_segments = _fetch_piece_bytes(
            stretches, candidates.filter(is_oversized)
        ).sortWithinPartitions("anchor")
        stretches = materialize(skewed_segments.drop("anchor"))
        slack //= 8


def _filter_shared_anchors(pieces: DataFrame) -> DataFrame:
    counts = pieces.groupBy("anchor").agg(
        F.expr("sum(copies + int(recurs)) AS occurrences")
    )
    shared_anchors = Lookup(
        materialize(counts.filter("occurrences > 1").select("anchor")),
        ["anchor"],
        spread_by=["doc_id"],
    )
    return materialize(lookup_all(pieces, [shared_anchors], "left_semi"))


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct piece, with its total count in ``copies``."""
    first = F.min(F.struct("doc_id", "origin", "start", "stop", "recurs")).alias(
        "first"
    )
    piece_counts = pieces.groupBy("anchor", "digest").agg(
        first, F.sum("copies").alias("copies")
    )
    return piece_counts.select("anchor", "digest", "copies", "first.*")


def _find_candidate_buckets(distinct_pieces: DataFrame) -> DataFrame:
    """Return the anchor and size of each bucket where a unique piece may still contain a duplicate window."""
    is_candidate = (F.min("copies") == 1) & ((F.count("*") > 1) | F.max("recurs"))
    buckets = distinct_pieces.groupBy("anchor").agg(
        is_candidate.alias("is_open"), F.expr("sum(stop - start) AS bucket_bytes")
    )
    return materialize(buckets.filter("is_open").drop("is_open"))


def _fetch_piece_bytes(stretches: DataFrame, pieces: DataFrame) -> DataFrame:
    """Join pieces to their source segments and return each piece's bytes as a new segment."""
    ranges = pieces.groupBy("doc_id", "origin").agg(
        F.collect_list(F.array("anchor", "start", "stop")).alias("wanted")
    )
    return map_batches(
        stretches.join(ranges.hint(JOIN_HINT), ["doc_id", "origin"]),
        _extract_piece_bytes,
        SEGMENT_SCHEMA,
    )


def _iter_rows(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        for offset in range(0, len(batch), ROWS_PER_BATCH):
            yield from zip(
                *(
                    batch[name].slice(offset, ROWS_PER_BATCH).to_pylist()
                    for name in columns
                ),
                strict=True,
            )


def _split_segments(
    batches: Iterator[pa.RecordBatch], window: MatchWindow, slack: int
) -> Iterator[pa.RecordBatch]:
    """Split segments into pieces and yield their metadata. Every window belongs to exactly one piece."""
    to_symbols = _word_symbols if window.in_words else _byte_symbols
    pieces = (
        (doc_id, origin, *piece)
        for doc_id, origin, symbols in to_symbols(
            _iter_rows(batches, "doc_id", "origin", "data")
        )
        for piece in _pieces_with_offsets(symbols, origin, window, slack)
    )
    for rows in bounded_batches(pieces, MEBIBYTE, sys.getsizeof):
        yield _to_record_batch(_aggregate_pieces(rows), PIECE_SCHEMA)


def _aggregate_pieces(pieces: list[tuple]) -> list[tuple]:
    """Return the first piece per digest with its count, followed by the remaining duplicates merged into spans."""
    digest_counts = Counter(map(itemgetter(-1), pieces))
    distinct_pieces, spans = [], []
    for piece in sorted(pieces):
        doc_id, _, start, stop, _, _, digest = piece
        if count := digest_counts.pop(digest, 0):
            distinct_pieces.append((*piece, count))
        elif spans and spans[-1][0] == doc_id and spans[-1][1] <= start <= spans[-1][2]:
            spans[-1][2] = max(spans[-1][2], stop)
        else:
            spans.append([doc_id, start, stop])
    return distinct_pieces + [
        (doc_id, start, start, stop, 0, False, b"", 0) for doc_id, start, stop in spans
    ]


def _byte_symbols(stretches: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, origin, data in stretches:
        yield doc_id, origin, Symbols(
            np.frombuffer(data, np.uint8), range(len(data)), range(1, len(data) + 1)
        )


def _word_symbols(stretches: Iterator[tuple]) -> Iterator[tuple]:
    """Convert segments to word hashes in batches, so each distinct word is hashed once per batch."""
    for batch in bounded_batches(
        stretches, BATCH_BYTES, lambda segment: len(segment[-1])
    ):
        words = split_words([data for _, _, data in batch])
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(words.vocabulary)), np.uint64
        )[words.entries]
        for (doc_id, origin, _), (start, stop) in zip(
            batch, pairwise(lengths_to_offsets(words.per_text)), strict=True
        ):
            yield doc_id, origin, Symbols(
                hashes[start:stop], words.starts[start:stop], words.stops[start:stop]
            )


def _pieces_with_offsets(
    symbols: Symbols, origin: int, window: MatchWindow, slack: int
) -> Iterator[tuple]:
    """Yield the pieces of one segment with their byte offsets in the document."""
    values, starts, stops = symbols
    for offset in range(0, len(values) - window.length + 1, WINDOWS_PER_BATCH):
        chunk = values[offset : offset + WINDOWS_PER_BATCH + window.length - 1]
        for start, stop, *metadata in _split_by_anchor(
            chunk, offset, window.length, slack
        ):
            yield origin + int(starts[start]), origin + int(stops[stop - 1]), *metadata


def _split_by_anchor(
    symbols: np.ndarray, offset: int, length: int, slack: int
) -> Iterator[tuple]:
    """Yield runs of windows that share an anchor. An anchor covers ``slack`` fewer symbols than a window."""
    hashes = _rolling_reduce(
        (symbols + np.uint64(1)) * HASH_FACTOR, length - slack, extend_hashes
    )
    min_hashes = _rolling_reduce(hashes, slack + 1, np.minimum)
    # With no slack, emit one piece per window; otherwise single-byte runs of every length would fill one bucket.
    starts = (
        np.flatnonzero(run_starts(min_hashes)) if slack else np.arange(len(min_hashes))
    )
    anchors = min_hashes[starts]
    # Two windows in the same piece can be equal only if its anchor occurs more than once.
    sorted_hashes = np.sort(hashes[hashes <= anchors.max()])
    is_repeated = (
        np.searchsorted(sorted_hashes, anchors, "right")
        - np.searchsorted(sorted_hashes, anchors)
        > 1
    )
    columns = (
        starts,
        np.append(starts[1:], len(min_hashes)) + length - 1,
        anchors.view(np.int64),
        is_repeated,
    )
    for start, stop, anchor, recurs in zip(
        *(column.tolist() for column in columns), strict=True
    ):
        yield offset + start, offset + stop, anchor, recurs, hashlib.sha256(
            symbols[start:stop]
        ).digest()[:16]


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _extract_piece_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pieces = (
        (doc_id, start, anchor, data[start - origin : stop - origin])
        for doc_id, origin, data, ranges in _iter_rows(
            batches, "doc_id", "origin", "data", "wanted"
        )
        for anchor, start, stop in ranges
    )
    for rows in bounded_batches(pieces, MEBIBYTE, lambda piece: len(piece[-1])):
        yield _to_record_batch(rows, SEGMENT_SCHEMA)


def _to_record_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(",")]
    return pa.record_batch(
        [pa.array(column) for column in zip(*rows, strict=True)], names
    )


def _search_anchor_buckets(
    batches: Iterator[pa.RecordBatch], window: MatchWindow
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of duplicate windows. The input pieces must be sorted by anchor."""
    pieces = _iter_rows(batches, "anchor", "doc_id", "origin", "data")
    buckets = (list(bucket) for _, bucket in groupby(pieces, itemgetter(0)))
    for block in bounded_batches(
        buckets, BLOCK_BYTES, lambda bucket: sum(len(piece[-1]) for piece in bucket)
    ):
        # Deduplicate the pieces, since duplicate input rows emit the same piece more than once.
        _, doc_ids, origins, texts = zip(
            *dict.fromkeys(piece for bucket in block for piece in bucket), strict=True
        )
        if window.in_words:
            words = split_words(texts)
            piece_ids, first, last = _find_duplicate_runs(
                words.entries, lengths_to_offsets(words.per_text), window.length
            )
            starts = words.starts[first]
            stops = words.stops[last]
        else:
            offsets = lengths_to_offsets([len(text) for text in texts])
            piece_ids, first, last = _find_duplicate_runs(
                np.frombuffer(b"".join(texts), np.uint8), offsets, window.length
            )
            starts = first - offsets[piece_ids]
            stops = last + 1 - offsets[piece_ids]
        origin = np.array(origins)[piece_ids]
        yield pa.record_batch(
            [np.array(doc_ids)[piece_ids], origin + starts, origin + stops],
            ["doc_id", "start", "stop"],
        )


def _find_duplicate_runs(
    symbols: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the piece index and the first and last symbol indices of each run of duplicate windows."""
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])
    starts = np.flatnonzero(
        mark_repeated_starts(symbols, suffix_lengths >= length, length)
    )
    piece_ids = np.searchsorted(offsets, starts, "right") - 1
    is_run_start = run_starts(starts - np.arange(len(starts))) | run_starts(piece_ids)
    return (
        piece_ids[is_run_start],
        starts[is_run_start],
        starts[np.roll(is_run_start, -1)] + length - 1,
    )


def _remove_spans(text: bytes, spans: list[list[int]] | None) -> tuple:
    merged = []
    for start, stop in sorted(spans or []):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    boundaries = [0, *(offset for span in merged for offset in span), len(text)]
    parts = [
        text[start:stop]
        for start, stop in zip(boundaries[::2], boundaries[1::2], strict=True)
    ]
    kept_bytes = b"".join(parts)
    return (
        len(text),
        len(text) - len(kept_bytes),
        merged,
        kept_bytes,
        "".join(part.decode(errors="ignore") for part in parts),
    )
