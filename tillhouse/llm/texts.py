"""Helpers for batching text in Arrow UDFs and converting it to word and character arrays."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Item = TypeVar("Item")

MEBIBYTE = 1 << 20
# Tasks use a few dozen bytes of memory per byte of text in a batch.
BATCH_BYTES = MEBIBYTE
# The odd integer nearest to 2**64 divided by the golden ratio, for multiplicative hashing.
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def to_utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def bounded_batches(
    items: Iterable[Item], max_size: int, size_fn: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Batch consecutive items up to a total of ``max_size``. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        item_size = size_fn(item) + 1
        if batch and batch_size + item_size > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += item_size
    if batch:
        yield batch


def text_batches(
    texts: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[list[bytes]]:
    """Yield size-limited batches of byte strings, copying one batch at a time out of the Arrow array."""
    return bounded_batches((text.as_py() for text in texts), max_bytes)


def as_bytes(words: pa.Array) -> list[bytes]:
    """Convert a binary array to a list of bytes. Ten times as fast as ``to_pylist`` for short values."""
    return words.to_numpy(zero_copy_only=False).tolist()


def with_memory_release(
    func: Callable[[Iterator], Iterator[Item]],
) -> Callable[[Iterator], Iterator[Item]]:
    """Wrap ``func`` to release unused memory to the OS when the task ends.

    Spark reuses Python workers, and their allocators retain freed memory. Without this, a worker would stay at
    the peak memory usage of its earlier tasks, even those from other operators.
    """

    def wrapper(batches: Iterator) -> Iterator[Item]:
        # NumPy and the tokenizers also use the system allocator, so each can reuse memory freed by the others.
        previous_pool = pa.default_memory_pool()
        system_pool = pa.system_memory_pool()
        pa.set_memory_pool(system_pool)
        try:
            yield from func(batches)
        finally:
            # release_unused() acts on the current default pool, regardless of which pool it is called on.
            system_pool.release_unused()
            pa.set_memory_pool(previous_pool)

    return wrapper


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches, then release unused memory."""
    return df.mapInArrow(with_memory_release(func), schema)


def map_arrays(
    values: Column | str,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    result_type: str,
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF. It is called once per task, so setup can be shared across batches."""

    def task(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from with_memory_release(func)(arrays)

    # Marking the UDF nondeterministic stops Spark from duplicating the call in every filter on its result.
    return F.arrow_udf(task, result_type).asNondeterministic()(values)


def map_texts(
    text: Column | str,
    func: Callable[[Iterator[list[bytes]]], Iterator[pa.Array]],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Compute one result per text. ``func`` takes batches of whole texts as bytes and yields one array per batch."""

    def apply_batched(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(
            batch for array in arrays for batch in text_batches(array, batch_bytes)
        )

    return map_arrays(to_utf8(text), apply_batched, result_type)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    temp_name = "_" * max(map(len, df.columns)) + "fields"
    temp_df = df.withColumn(temp_name, struct_col)
    return temp_df.withColumns(
        {
            name: F.col(temp_name)[name]
            for name in temp_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times as fast as ``np.unique`` for hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Extend each 64-bit sequence hash by one value. The high bits are the best mixed."""
    mixed = hashes >> np.uint64(29)
    mixed ^= hashes
    mixed += values
    mixed *= HASH_FACTOR
    return mixed


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """A batch's dictionary-encoded words, in order. ``starts`` and ``stops`` are byte offsets within each text."""

    vocabulary: pa.Array
    entries: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    per_text: np.ndarray


def split_words(texts: Sequence[bytes]) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the words with a per-batch vocabulary."""
    data = np.frombuffer(b" ".join(texts), np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, stops = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    encoded = binary_array(
        data[in_word], lengths_to_offsets(stops - starts)
    ).dictionary_encode()
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    word_counts = np.diff(np.searchsorted(starts, text_starts))
    base_offsets = np.repeat(text_starts[:-1], word_counts)
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts - base_offsets,
        stops - base_offsets,
        word_counts,
    )


def lower_code_points(
    texts: Sequence[bytes], prefix: str, suffix: str
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each text, add ``prefix`` and ``suffix``, and return the code points with their text indices."""
    padded = [prefix + text.decode(errors="replace").lower() + suffix for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return code_points.astype(np.uint64), np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) for text in padded]
    )
