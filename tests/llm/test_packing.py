"""Test sequence packing: check token IDs against the reference tokenizer and bin packing against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    minimum_slack_bins,
    pack_pieces,
)
from tillhouse.llm.tokens import ID_TYPE, resolve_tokenizer_path
from tillhouse.session import create_small_dataframe


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=10))
def test_each_bin_starts_with_longest_remaining_piece_and_minimizes_slack(lengths):
    remaining = sorted(lengths)
    for bin_lengths in minimum_slack_bins(lengths, 20):
        subset_sums = {
            remaining[-1] + sum(subset)
            for size in range(len(remaining))
            for subset in combinations(remaining[:-1], size)
        }
        assert (bin_lengths[0], sum(bin_lengths)) == (
            remaining[-1],
            max(total for total in subset_sums if total <= 20),
        )
        for length in bin_lengths:
            remaining.remove(length)
    assert not remaining


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packed_sequences_preserve_all_token_ids(spark, vocabulary):
    rng, capacity = random.Random(5), 64
    fragments = [*"  \n\t'stlv1é漢.\x85\N{NO-BREAK SPACE}\x1f", "'ll", "the"]
    texts = [
        *EDGE_CASE_TEXTS,
        *[" a" * count for count in (62, 63, 64, 127)],
        generate_text(0, 20_000),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    extra_rows = [(3, "x"), (None, "x")]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    tokenizer.encode_special_tokens = True
    expected = Counter()
    for doc_id, text in [*enumerate(texts), *extra_rows]:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        for piece_index, stop in enumerate(sorted(range(len(ids), 0, -capacity))):
            start = max(stop - capacity, 0)
            expected[
                doc_id, piece_index, start, stop - start, ids[start:stop].tobytes()
            ] += 1

    corpus_df = with_conflicting_columns(
        make_documents(spark, texts, extra_rows), "piece pieces ids"
    )
    pieces_df = with_conflicting_columns(
        tokenize_into_pieces(corpus_df, resolve_tokenizer_path(vocabulary), capacity),
        "offset name row shard",
    )
    packed_df = pack_pieces(pieces_df, capacity, shard_pieces=500)
    rows = packed_df.collect()
    assert Counter(row[:5] for row in rows) == expected
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) <= capacity * ID_TYPE.itemsize
    assert len({(row.sequence_id, row.offset) for row in rows}) == len(rows)
    assert all(
        sequences[row.sequence_id][row.offset * ID_TYPE.itemsize :].startswith(row.ids)
        for row in rows
    )


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    lengths = (
        np.random.default_rng(0)
        .lognormal(6, 0.9, 6000)
        .astype(int)
        .clip(1, 2048)
        .tolist()
    )
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    pieces_df = create_small_dataframe(
        spark, rows, "doc_id long, piece int, length long"
    )
    single_partition_rows, multi_partition_rows = (
        sorted(
            pack_pieces(
                pieces_df.repartition(num_partitions), shard_pieces=2000
            ).collect()
        )
        for num_partitions in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows
    assert (
        len({row.sequence_id for row in single_partition_rows})
        <= math.ceil(sum(lengths) / 2048) + 3
    )


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(Exception, match="needs a length from 1 to 2048"):
        pack_pieces(
            create_small_dataframe(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            )
        ).collect()


def test_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                make_documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json")
            )
        ).collect()
        == []
    )
