"""Pack documents into training sequences by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Documents are split only if they exceed the sequence length. Pieces are hash-partitioned into shards with similar
length distributions, which are packed in parallel. Each sequence starts with the shard's longest remaining piece,
and a subset-sum search fills as much of the remaining capacity as possible. Bin packing shuffles lengths, not tokens.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tillhouse.llm.scratch import materialize
from tillhouse.llm.texts import as_bytes, binary_array, map_texts, lengths_to_offsets
from tillhouse.llm.tokens import ID_TYPE, PRETOKENIZE_PATTERN, WordCache

# tiktoken's runtime is quadratic in word length, so longer words fall back to the Hugging Face tokenizer.
LONG_WORD_BYTES = 1024
# A space followed by a byte that can't begin whitespace always starts a new regex match, so such words can be batched.
SAFE_SPLIT_PREFIXES = {
    bytes([0x20, byte])
    for byte in range(0x21, 0x100)
    if byte not in b"\xc2\xe1\xe2\xe3"
}
PIECES_TYPE = "array<struct<piece: int, start: long, length: long, ids: binary>>"


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into ``capacity``-token pieces; only the first can be shorter.

    Returns a materialized DataFrame of ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian 32-bit integers). Special token strings are encoded as ordinary text, and
    invalid UTF-8 is replaced with U+FFFD.

    Null or empty text produces one piece containing only ``eos_id``, and texts are not truncated. Duplicate rows
    produce duplicate pieces, a null ``doc_id`` is preserved, other columns are ignored, and empty input produces
    empty output.
    """
    tokenizer_json = Tokenizer.from_file(tokenizer_path).to_str()
    ranks = _extract_merge_ranks(tokenizer_json)

    def tokenize_batches(batches: Iterator[list[bytes]]) -> Iterator[pa.Array]:
        encode = _build_encoder(tokenizer_json, ranks)
        return (
            _split_into_pieces(encode(texts), capacity, eos_id) for texts in batches
        )

    pieces = map_texts(F.make_valid_utf8("text"), tokenize_batches, PIECES_TYPE)
    return materialize(
        documents.select("doc_id", pieces.alias("pieces")).select(
            "doc_id", F.inline("pieces")
        )
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, shard_pieces: int = 20_000
) -> DataFrame:
    """Assign each piece, keyed by ``doc_id`` and ``piece``, a ``sequence_id`` and an ``offset``, leaving no gaps.

    Existing columns with those names are overwritten; all others are preserved. Every row gets its own slot, even
    with a duplicate or null key. Ties are broken by key, so the result is independent of partitioning. A ``length``
    that is null or outside 1 to ``capacity`` raises an error. Empty input produces empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    keyed = pieces.select(
        F.struct("*").alias("row"), F.struct("length", "doc_id", "piece").alias("name")
    )
    num_rows, num_keys = keyed.agg(F.count("*"), F.count_distinct("name")).first()
    if num_keys < num_rows:
        keyed = materialize(
            keyed.withColumn(
                "name", F.col("name").withField("copy", F.monotonically_increasing_id())
            )
        )
    num_shards = max(math.ceil(num_rows / shard_pieces), 1)

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity, num_shards)

    sharded = keyed.select(
        "name", F.pmod(F.xxhash64("name"), F.lit(num_shards)).alias("shard")
    )
    schema = f"name {keyed.schema['name'].dataType.simpleString()}, sequence_id long, offset long"
    assignments = (
        sharded.repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack, schema)
    )
    return keyed.join(assignments, "name").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ordered ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    ).alias("ids")
    sequences = packed_pieces.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        ids,
        F.expr("parts.doc_id AS doc_ids"),
        F.expr("parts.offset AS offsets"),
    )


def minimum_slack_bins(lengths: list[int], capacity: int) -> Iterator[list[int]]:
    """Yield the lengths in each bin, choosing the fullest combination that includes the longest remaining piece."""
    available = dict(sorted(Counter(lengths).items(), reverse=True))
    while available:
        longest = next(iter(available))
        available[longest] -= 1
        bin_lengths = [
            longest,
            *max_subset_within_capacity(available, capacity - longest),
        ]
        available[longest] += 1
        # No better fit can appear later, so reuse this combination while enough pieces remain.
        required = Counter(bin_lengths)
        num_bins = min(available[length] // count for length, count in required.items())
        for length, count in required.items():
            available[length] -= num_bins * count
            if not available[length]:
                del available[length]
        yield from [bin_lengths] * num_bins


def max_subset_within_capacity(available: dict[int, int], capacity: int) -> list[int]:
    """Return the lengths with the largest sum not exceeding ``capacity``, given counts ordered by descending length.

    Bit ``n`` of ``reachable`` is set if some subset sums to ``n``. Long pieces are tried first and the search stops
    at an exact fit, which saves the short pieces for the bins that need them.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in available.items():
        if reachable >> capacity:
            break
        for _ in range(min(count, capacity // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
    selected, total = [], reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected[::-1]


def _pack_shard(pieces: pa.Table, capacity: int, num_shards: int) -> pa.Table:
    keys = pieces["name"].combine_chunks().sort()
    lengths = keys.field("length").fill_null(0).to_pylist()
    if not 0 < min(lengths) <= max(lengths) <= capacity:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    bins = list(minimum_slack_bins(lengths, capacity))
    slot_lengths = np.concatenate(bins)
    bin_ids = np.repeat(
        np.arange(len(bins)), [len(bin_lengths) for bin_lengths in bins]
    )
    offsets = (
        lengths_to_offsets(slot_lengths)[:-1]
        - lengths_to_offsets([sum(bin_lengths) for bin_lengths in bins])[bin_ids]
    )
    length_order = np.argsort(slot_lengths, kind="stable")
    sequence_ids = bin_ids[length_order] * num_shards + pieces["shard"][0].as_py()
    return pa.table(
        [keys, sequence_ids, offsets[length_order]], ["name", "sequence_id", "offset"]
    )


def _build_encoder(
    tokenizer_json: str, ranks: dict[bytes, int] | None
) -> Callable[[list[bytes]], pa.ListArray]:
    """Build a function that encodes texts as token ids. Given ``ranks``, it runs per-word BPE in the much faster tiktoken."""

    @cache
    def get_tokenizer() -> Tokenizer:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_with_hf(text: str) -> list[int]:
        return get_tokenizer().encode(text, add_special_tokens=False).ids

    if ranks is None:
        return lambda texts: pa.array(
            [encode_with_hf(text.decode()) for text in texts], pa.list_(pa.int32())
        )
    tiktoken_encoding = tiktoken.Encoding(
        "", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_lengths = np.array([len(token) for token in sorted(ranks, key=ranks.get)])

    def encode_batch(words: list[bytes]) -> list[bytes]:
        ids = tiktoken_encoding.encode_to_numpy(
            b"".join(words).decode(), disallowed_special=()
        ).astype(ID_TYPE)
        offsets = np.searchsorted(
            lengths_to_offsets(token_lengths[ids]),
            lengths_to_offsets(list(map(len, words))),
        )
        return as_bytes(binary_array(ids, offsets * ID_TYPE.itemsize))

    def encode_word(word: bytes) -> bytes:
        encode = (
            tiktoken_encoding.encode_ordinary
            if len(word) <= LONG_WORD_BYTES
            else encode_with_hf
        )
        return np.array(encode(word.decode()), ID_TYPE).tobytes()

    def encode_words(words: list[bytes]) -> list[bytes]:
        batch_mask = [
            word[:2] in SAFE_SPLIT_PREFIXES and len(word) <= LONG_WORD_BYTES
            for word in words
        ]
        batched = iter(
            encode_batch(list(compress(words, batch_mask))) if any(batch_mask) else ()
        )
        return [
            next(batched) if in_batch else encode_word(word)
            for word, in_batch in zip(words, batch_mask, strict=True)
        ]

    return WordCache(encode_words).encode


def _extract_merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless the tokenizer is plain byte-level BPE with ids in merge order."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = (
        (model["type"], config["normalizer"]) == ("BPE", None)
        and [
            pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")
        ]
        == ["ByteLevel", True, False]
        and all(token["special"] for token in config["added_tokens"])
    )
    merged = ["".join(pair) for pair in model.get("merges", [])]
    if not is_plain_bpe or [model["vocab"].get(token) for token in merged] != list(
        range(256, 256 + len(merged))
    ):
        return None
    # Byte-level BPE maps printable bytes to themselves, and the rest (including space) to code points from 256 upward.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    tokens = (*pre_tokenizers.ByteLevel.alphabet(), *merged)
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


def _split_into_pieces(
    encoded: pa.ListArray, capacity: int, eos_id: int
) -> pa.ListArray:
    token_offsets = encoded.offsets.to_numpy().astype(np.int64)
    ids = np.insert(
        encoded.values.to_numpy().astype(ID_TYPE), token_offsets[1:], eos_id
    )
    doc_lengths = np.diff(token_offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    piece_offsets = lengths_to_offsets(piece_counts)
    piece_indices = np.arange(piece_offsets[-1]) - np.repeat(
        piece_offsets[:-1], piece_counts
    )
    stops = (
        np.repeat(doc_lengths - (piece_counts - 1) * capacity, piece_counts)
        + piece_indices * capacity
    )
    lengths = np.minimum(stops, capacity)
    serialized_ids = binary_array(
        ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize
    ).cast(pa.binary())
    fields = {
        "piece": piece_indices.astype(np.int32),
        "start": stops - lengths,
        "length": lengths,
        "ids": serialized_ids,
    }
    return pa.ListArray.from_arrays(
        piece_offsets.astype(np.int32), pa.record_batch(fields).to_struct_array()
    )
