"""Suffix array construction with the DC3 (skew) algorithm (Kärkkäinen, Sanders and Burkhardt, 2006)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.texts import run_starts

# Three symbols or ranks must fit in one 64-bit sort key.
MAX_SYMBOLS = (1 << 21) - 2
PREFIXES_PER_BATCH = 4096


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start indices of all suffixes in lexicographic order. Symbols must be positive integers."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(
            f"A block of {size} symbols is too large to sort; the limit is {MAX_SYMBOLS}"
        )
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    base = int(text.max()) + 1
    sample = _sort_sample_suffixes(text, size, base)
    rank = np.zeros(len(text), np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    def one_symbol_key(starts: np.ndarray) -> np.ndarray:
        return text[starts] * (size + 1) + rank[1:][starts]

    def two_symbol_key(starts: np.ndarray) -> np.ndarray:
        return (text[starts] * base + text[1:][starts]) * (size + 1) + rank[2:][starts]

    # Within two symbols, any two suffixes both reach sample positions, whose ranks break the tie.
    non_sample = 3 * np.argsort(one_symbol_key(np.arange(0, size, 3)))
    sample = sample[sample < size]
    is_mod1 = sample % 3 == 1
    positions = np.arange(len(non_sample))
    positions += np.searchsorted(
        one_symbol_key(sample[is_mod1]), one_symbol_key(non_sample)
    )
    positions += np.searchsorted(
        two_symbol_key(sample[~is_mod1]), two_symbol_key(non_sample)
    )
    merged = np.full(size, -1)
    merged[positions] = non_sample
    merged[merged < 0] = sample
    return merged


def _sort_sample_suffixes(text: np.ndarray, size: int, base: int) -> np.ndarray:
    """Sort the suffixes at positions 1 and 2 modulo 3 by leading triple, recursing on the ranks to break ties."""
    # The first half must end in padding so that comparisons never cross into the second half.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = ((text[:-2] * base + text[1:-1]) * base + text[2:])[sample]
    order = np.argsort(triples)
    ranks = np.empty(len(sample), np.int64)
    ranks[order] = np.cumsum(run_starts(triples[order]))
    return sample[order if ranks.max() == len(sample) else suffix_array(ranks)]


def mark_repeated_starts(
    symbols: np.ndarray, eligible: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of ``eligible`` positions whose next ``length`` symbols also occur at another eligible position.

    Suffixes with a common prefix are adjacent in the suffix array, so only adjacent entries are compared.
    """
    order = suffix_array(symbols.astype(np.int64) + 1)
    order = order[eligible[order]]
    prefixes = sliding_window_view(symbols, length)
    is_repeated = np.zeros(len(symbols), bool)
    for offset in range(0, len(order) - 1, PREFIXES_PER_BATCH):
        starts = order[offset : offset + PREFIXES_PER_BATCH + 1]
        batch_prefixes = prefixes[starts]
        matches_next = (batch_prefixes[1:] == batch_prefixes[:-1]).all(axis=1)
        is_repeated[starts[1:][matches_next]] = is_repeated[
            starts[:-1][matches_next]
        ] = True
    return is_repeated
