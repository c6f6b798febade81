"""Byte-level BPE encoding and decoding using recursive DuckDB queries within each partition.

Encoding keeps one row per token position in each distinct word. Each iteration joins these rows to the merge
table and merges each word's leftmost lowest-ranked pair, until no mergeable pair remains. Decoding joins token ids
to their bytes and concatenates them in order. Neither requires a shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from tillhouse.llm.texts import (
    MEBIBYTE,
    as_bytes,
    binary_array,
    map_arrays,
    map_texts,
    lengths_to_offsets,
    run_starts,
)
from tillhouse.llm.tokens import ID_TYPE, PRETOKENIZE_PATTERN, WordCache

WORD_BYTES_PER_QUERY = 400_000
IDS_PER_QUERY = 250_000
# Each merge takes one iteration, so longer words are encoded in segments and the boundaries are then re-encoded.
SEGMENT_BYTES = 128
BOUNDARY_TOKENS = 4

# Each row stores the next token. Merging a pair keeps its right-hand row, which avoids a second join.
MERGE_PAIRS_SQL = """
WITH RECURSIVE state(word, start, stop, token, following, done) AS (
    SELECT word, start, start + 1, token, following, false FROM letters
    UNION ALL
    SELECT
        state.word,
        CASE WHEN state.start = best.middle THEN best.start ELSE state.start END,
        state.stop,
        CASE WHEN state.start = best.middle THEN best.merged ELSE state.token END,
        CASE WHEN state.stop = best.start THEN best.merged ELSE state.following END,
        best.word IS NULL
    FROM state
    LEFT JOIN (
        SELECT word, (pair >> 32)::INTEGER AS merged, ((pair >> 16) & 65535)::INTEGER AS start, pair & 65535 AS middle
        FROM (
            SELECT word, min((merged::BIGINT << 32) + (start << 16) + stop) AS pair
            FROM state JOIN merges USING (token, following)
            GROUP BY word
        )
    ) AS best ON best.word = state.word
    WHERE NOT state.done AND state.start IS DISTINCT FROM best.start
)
SELECT word, token FROM state WHERE done ORDER BY word, start
"""

# Enumerate every split of a token into two vocabulary tokens. A merge's rank is the id of the resulting token.
MERGE_TABLE_SQL = """
CREATE TABLE merges AS
SELECT head.token, tail.token AS following, whole.token AS merged
FROM (SELECT token, digits, unnest(range(2, length(digits), 2)) AS cut FROM vocabulary) AS whole
JOIN vocabulary AS head ON head.digits = whole.digits[:cut]
JOIN vocabulary AS tail ON tail.digits = whole.digits[cut + 1:]
"""

DECODE_TOKENS_SQL = "SELECT data FROM ids JOIN vocabulary USING (token) ORDER BY place"


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE codec that produces the same token ids as tiktoken. ``ranks`` maps token bytes to their rank.

    Special tokens are treated as ordinary text. Encoding and decoding are row-wise column expressions, so other
    columns, duplicate rows and empty tables are preserved. Long texts are not truncated.
    """

    ranks: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Read a local file with a base64 token and its rank on each line. Executors don't need the file."""
        with open(path, "rb") as vocab_file:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, vocab_file)
                }
            )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null or empty text yields an empty array; invalid UTF-8 is treated as U+FFFD."""

        def encode_partition(batches: Iterator[list[bytes]]) -> Iterator[pa.Array]:
            with closing(_connect(self.ranks)) as database:
                yield from map(
                    WordCache(WordEncoder(database, self.ranks).encode).encode, batches
                )

        return map_texts(text, encode_partition, "array<int>", 2 * MEBIBYTE)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null array yields empty bytes; an unknown or null id raises an error."""

        def decode_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with closing(_connect(self.ranks)) as database:
                yield from (_decode_ids(database, id_lists) for id_lists in batches)

        return map_arrays(ids, decode_partition, "binary")


def _connect(ranks: dict[bytes, int]) -> duckdb.DuckDBPyConnection:
    """Open a task-local in-memory database with the vocabulary as raw bytes (``data``) and hex (``digits``)."""
    database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    database.register(
        "tokens",
        pa.table({"token": pa.array(ranks.values(), pa.int32()), "data": list(ranks)}),
    )
    database.execute(
        "CREATE TABLE vocabulary AS SELECT token, data, hex(data) AS digits FROM tokens"
    )
    return database


def _decode_ids(
    database: duckdb.DuckDBPyConnection, id_lists: pa.ListArray
) -> pa.Array:
    token_ids = id_lists.flatten()
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    chunks = []
    byte_offsets = np.zeros_like(offsets)
    unknown_count = 0
    for start in range(0, len(token_ids), IDS_PER_QUERY):
        batch = token_ids.slice(start, IDS_PER_QUERY)
        database.register(
            "ids",
            pa.table({"place": np.arange(len(batch), dtype=np.int32), "token": batch}),
        )
        decoded = database.sql(DECODE_TOKENS_SQL).to_arrow_table()["data"]
        data, token_offsets = _get_bytes_and_offsets(
            decoded.cast(pa.large_binary()).combine_chunks()
        )
        chunks.append(data)
        byte_offsets += token_offsets[(offsets - start).clip(0, len(decoded))]
        unknown_count += len(batch) - len(decoded)
    if unknown_count:
        raise ValueError(f"{unknown_count} token ids are not in the vocabulary")
    return binary_array(np.frombuffer(b"".join(chunks), np.uint8), byte_offsets).cast(
        pa.binary()
    )


def _get_bytes_and_offsets(
    values: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the zero-based offsets into that buffer."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _concat_ranges(values: pa.LargeBinaryArray, bounds: np.ndarray) -> pa.Array:
    """Concatenate the values between each pair of consecutive bounds without copying their bytes."""
    data, offsets = _get_bytes_and_offsets(values)
    return binary_array(data, offsets[bounds])


def _pack_ids(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    return binary_array(
        ids.astype(ID_TYPE).view(np.uint8),
        lengths_to_offsets(counts) * ID_TYPE.itemsize,
    )


class WordEncoder:
    """Applies BPE merges to batches of words using a single DuckDB connection."""

    def __init__(
        self, database: duckdb.DuckDBPyConnection, ranks: dict[bytes, int]
    ) -> None:
        self._database = database
        self._vocabulary = pa.array(list(ranks), pa.large_binary())
        self._ids = np.array(list(ranks.values()))
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._split = regex.compile(PRETOKENIZE_PATTERN).findall
        database.execute(MERGE_TABLE_SQL)

    def encode(self, words: Sequence[bytes]) -> list[bytes]:
        """Return each word's packed ids. Pre-tokens are encoded independently; those in the vocabulary get one id."""
        # Unlike lists, tuples of strings are soon untracked by the garbage collector, which reduces GC overhead.
        pretokenized = [
            tuple(self._split(word.decode(errors="replace"))) for word in words
        ]
        pretokens = pa.array(pretokenized, pa.list_(pa.large_string()))
        dictionary_encoded = (
            pretokens.flatten().cast(pa.large_binary()).dictionary_encode()
        )
        packed = self._match_ids(dictionary_encoded.dictionary).take(
            dictionary_encoded.indices
        )
        return as_bytes(_concat_ranges(packed, pretokens.offsets.to_numpy()))

    def _match_ids(self, pretokens: pa.Array) -> pa.Array:
        """Return the packed token ids for each distinct pre-token."""
        vocab_idx = pc.index_in(pretokens, self._vocabulary).fill_null(-1).to_numpy()
        is_long = pc.binary_length(pretokens).to_numpy() > SEGMENT_BYTES
        exact_idx, short_idx, long_idx = map(
            np.flatnonzero,
            (vocab_idx >= 0, (vocab_idx < 0) & ~is_long, (vocab_idx < 0) & is_long),
        )
        packed = [
            _pack_ids(
                self._ids[vocab_idx[exact_idx]], np.ones(len(exact_idx), np.int64)
            ),
            self._merged(pretokens.take(short_idx)),
            pa.array(
                self._merged_in_parts(as_bytes(pretokens.take(long_idx))),
                pa.large_binary(),
            ),
        ]
        return pa.concat_arrays(packed).take(
            np.argsort(np.concatenate([exact_idx, short_idx, long_idx]), kind="stable")
        )

    def _merged(self, words: pa.Array) -> pa.Array:
        batch_ids = (
            lengths_to_offsets(pc.binary_length(words).to_numpy())[:-1]
            // WORD_BYTES_PER_QUERY
        )
        bounds = [*np.flatnonzero(run_starts(batch_ids)), len(words)]
        encoded_batches = [
            self._contracted(words[start:end]) for start, end in pairwise(bounds)
        ]
        return pa.chunked_array(encoded_batches, pa.large_binary()).combine_chunks()

    def _contracted(self, words: pa.Array) -> pa.Array:
        data, offsets = _get_bytes_and_offsets(words)
        word_idx = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
        token_ids = self._byte_ids[data]
        next_token_ids = np.roll(token_ids, -1)
        next_token_ids[offsets[1:] - 1] = -1
        positions = (np.arange(len(token_ids)) - offsets[word_idx]).astype(np.int32)
        byte_tokens = pa.table(
            {
                "word": word_idx,
                "start": positions,
                "token": token_ids,
                "following": next_token_ids,
            }
        )
        self._database.register("letters", byte_tokens)
        result = self._database.execute(MERGE_PAIRS_SQL).fetchnumpy()
        return _pack_ids(result["token"], np.bincount(result["word"]))

    def _merged_in_parts(self, words: list[bytes]) -> list[bytes]:
        """Encode long words in segments, producing the exact encoding in time proportional to their length.

        A token sequence is a word's encoding if and only if every adjacent pair is the encoding of its own bytes.
        Two encodings can therefore be joined by re-encoding a window around their boundary, provided the
        window's outermost tokens are unchanged.
        """
        cache: dict[bytes, list[int]] = {}

        def cache_encodings(texts: Iterable[bytes]) -> None:
            uncached = list({text for text in texts if text not in cache})
            if not uncached:
                return
            for text, packed in zip(
                uncached,
                as_bytes(self._merged(pa.array(uncached, pa.large_binary()))),
                strict=True,
            ):
                cache[text] = np.frombuffer(packed, ID_TYPE).tolist()

        def get_boundary_bytes(left: list[int], right: list[int], radius: int) -> bytes:
            return b"".join(
                self._tokens[token_id] for token_id in left[-radius:] + right[:radius]
            )

        def append_segment(
            left: list[int], right: list[int], radius: int = BOUNDARY_TOKENS
        ) -> None:
            cache_encodings([text := get_boundary_bytes(left, right, radius)])
            boundary_ids = cache[text]
            left_changed = radius < len(left) and boundary_ids[0] != left[-radius]
            if left_changed or (
                radius < len(right) and boundary_ids[-1] != right[radius - 1]
            ):
                append_segment(left, right, 2 * radius)
            else:
                left[-radius:] = boundary_ids + right[radius:]

        segments_by_word = {
            word: [
                word[start : start + SEGMENT_BYTES]
                for start in range(0, len(word), SEGMENT_BYTES)
            ]
            for word in words
        }
        cache_encodings(
            segment for segments in segments_by_word.values() for segment in segments
        )
        cache_encodings(
            get_boundary_bytes(cache[left], cache[right], BOUNDARY_TOKENS)
            for segments in segments_by_word.values()
            for left, right in pairwise(segments)
        )
        encoded_words = []
        for segments in segments_by_word.values():
            ids = list(cache[segments[0]])
            for segment in segments[1:]:
                append_segment(ids, cache[segment])
            encoded_words.append(np.array(ids, ID_TYPE).tobytes())
        return encoded_words
