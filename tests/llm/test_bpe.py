"""Test byte-pair encoding against tiktoken and verify round-trip decoding."""

from __future__ import annotations

import cProfile
import pstats
import random
from contextlib import closing

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.bpe import BytePairCodec, WordEncoder, _connect, _decode_ids
from tillhouse.llm.tokens import PRETOKENIZE_PATTERN, WordCache, resolve_tokenizer_path
from tillhouse.session import create_small_dataframe


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )


def test_encoding_matches_tiktoken_and_round_trips(spark, codec):
    rng = random.Random(4)
    fragments = [
        *"  \n\t'stlv1é漢.\x85\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}\x1f",
        "'ll",
        "the",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            generate_text(0, 60_000),
            generate_text(1, 300, "öl"),
            generate_text(2, 300, "жу"),
        ],
        *["".join(rng.choices(fragments, k=30)) for _ in range(300)],
        *[
            "a" * 100_001,
            " x" + "ab" * 3000,
            " " * 5000,
            "=" * 777,
            "9" * 1000,
            "漢字" * 400,
        ],
        *[
            "".join(rng.choices(alphabet, k=5000))
            for alphabet in ("ab", "etaoin", "-=*", "0123456789")
        ],
    ]
    encoded_df = with_conflicting_columns(
        make_documents(spark, texts, [(3, "x")]), "ids"
    ).withColumn("ids", codec.encode("text"))
    rows = encoded_df.withColumn("decoded", codec.decode("ids")).collect()
    reference = tiktoken.Encoding(
        "test",
        pat_str=PRETOKENIZE_PATTERN,
        mergeable_ranks=codec.ranks,
        special_tokens={},
    )
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert row.ids == reference.encode_ordinary(row.text or ""), row.doc_id
        assert row.decoded == (row.text or "").encode()


def test_merges_leftmost_lowest_rank_pair_first_and_preserves_whole_tokens(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aa": 256,
        b"bc": 257,
        b"ab": 258,
        b"xyz": 259,
    }
    encoded_df = make_documents(spark, ["aaa", "abc", "xyz", "xyzx"]).select(
        "doc_id", BytePairCodec(ranks).encode("text")
    )
    assert [ids for _, ids in sorted(encoded_df.collect())] == [
        [256, 97],
        [97, 257],
        [259],
        [120, 121, 122, 120],
    ]


def test_decode_accepts_null_arrays_and_rejects_unknown_ids(spark, codec):
    def decode(ids):
        return (
            create_small_dataframe(spark, [(ids,)], "ids array<int>")
            .select(codec.decode("ids"))
            .first()[0]
        )

    assert decode(None) == b""
    with pytest.raises(Exception, match="2 token ids are not in the vocabulary"):
        decode([1, 99_999, None])


def test_encoding_makes_no_per_word_python_calls_beyond_splitting(codec):
    words = [f" {word}q,".encode() for word in set(generate_text(0, 60_000).split())]
    with closing(_connect(codec.ranks)) as connection:
        encoder = WordEncoder(connection, codec.ranks)
        assert encoder.encode([]) == [] and encoder.encode([b"", *words[:9]])[0] == b""
        with cProfile.Profile() as profile:
            encoder.encode(words)
    assert pstats.Stats(profile).total_calls < 4 * len(words)


def test_decodes_texts_across_query_batches(codec, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.bpe.IDS_PER_QUERY", 3)
    tokens_by_id = {rank: token for token, rank in codec.ranks.items()}
    id_lists = [[7], [], [900, 901], None, list(range(5000, 5007)), [], [1], None]
    with closing(_connect(codec.ranks)) as connection:
        decoded = _decode_ids(connection, pa.array(id_lists, pa.list_(pa.int32()))[1:])
        with pytest.raises(ValueError, match="4 token ids"):
            _decode_ids(
                connection, pa.array([[99_999] * 4 + [1]], pa.list_(pa.int32()))
            )
    assert decoded.to_pylist() == [
        b"".join(map(tokens_by_id.get, ids or [])) for ids in id_lists[1:]
    ]


def test_word_cache_resets_when_full():
    cache_misses = []

    def encode_lengths(words):
        cache_misses.append(words)
        return [len(word).to_bytes(4, "little") for word in words]

    cache = WordCache(encode_lengths, limit=300)
    encoded = [
        cache.encode([text, b""]).to_pylist() for text in (b"a bb bb", b"a ccc", b"a")
    ]
    assert encoded == [[[1, 3, 3], []], [[1, 4], []], [[1], []]]
    assert cache_misses == [[b"a", b" bb"], [b" ccc"], [b"a"]]


def test_empty_input(spark, codec):
    assert (
        make_documents(spark, [])
        .select(F.length(codec.decode(codec.encode("text"))))
        .collect()
        == []
    )
