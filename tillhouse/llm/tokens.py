"""Per-task word cache for byte-level tokenizers that pre-tokenize with ``PRETOKENIZE_PATTERN``."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from tillhouse.llm.texts import MEBIBYTE, as_bytes, binary_array, lengths_to_offsets

# The pre-tokenization regex that the public byte-level BPE vocabularies apply before merges.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are packed as little-endian 32-bit integers.
ID_TYPE = np.dtype("<i4")
CACHE_BYTES = 64 * MEBIBYTE
ENTRY_OVERHEAD_BYTES = 130


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class WordCache:
    """Caches packed token ids per word, calling ``encode_words`` only for cache misses.

    A word starts at a space adjacent to a visible ASCII character. No pre-tokenizer match crosses such a boundary or
    depends on text beyond it, so the ids are the same as for the whole text. The cache is cleared when full.
    """

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], list[bytes]],
        limit: int = CACHE_BYTES,
    ) -> None:
        self._encode_words = encode_words
        self._limit = limit
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of each text."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        is_visible = np.concatenate([[False], (data > 0x20) & (data < 0x7F), [False]])
        is_boundary = np.append(
            (data == 0x20) & (is_visible[:-2] | is_visible[2:]), True
        )
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()

        packed = pa.array(
            self._packed_ids(as_bytes(words.dictionary)), pa.large_binary()
        ).take(words.indices)
        _, offsets, ids = packed.buffers()
        bounds = (
            np.frombuffer(offsets, np.int64)[
                np.searchsorted(word_offsets, text_offsets)
            ]
            // ID_TYPE.itemsize
        )
        return pa.ListArray.from_arrays(
            bounds.astype(np.int32), np.frombuffer(ids, ID_TYPE, count=bounds[-1])
        )

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        if self._bytes > self._limit:
            self._known, self._bytes = {}, 0
        cached_ids = list(map(self._known.get, words))
        misses = [
            word for word, ids in zip(words, cached_ids, strict=True) if ids is None
        ]
        encoded = self._encode_words(misses)
        self._known.update(zip(misses, encoded, strict=True))
        self._bytes += (
            ENTRY_OVERHEAD_BYTES * len(misses)
            + sum(map(len, misses))
            + sum(map(len, encoded))
        )
        encoded_iter = iter(encoded)
        return [next(encoded_iter) if ids is None else ids for ids in cached_ids]
