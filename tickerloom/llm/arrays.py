"""Executor-side helpers for processing Arrow columns as flat NumPy arrays."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and zero-based offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per segment of ``items``, delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concatenate_groups(values: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate adjacent binary values into one value per group, without copying the data."""
    data, offsets = to_bytes_and_offsets(values)
    return to_binary_array(data, offsets[group_offsets])


def iter_byte_views(values: pa.Array) -> Iterator[memoryview]:
    """Iterate over zero-copy byte views of an array of non-null values."""
    data, offsets = to_bytes_and_offsets(values)
    view = memoryview(data)
    return (view[start:stop] for start, stop in pairwise(offsets.tolist()))


def iter_bounded_slices(
    values: pa.Array, max_bytes: int, max_rows: int = 1 << 20
) -> Iterator[slice]:
    """Split a batch into row slices to limit task memory. An oversized value gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split non-null texts on ASCII whitespace and dictionary-encode the words.

    Returns the distinct words, the dictionary index of every word in order, and per-text offsets.
    """
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(trimmed)
    has_words = pc.binary_length(trimmed).to_numpy() > 0
    words = (
        (word_lists if has_words.all() else word_lists.filter(has_words))
        .flatten()
        .dictionary_encode()
    )
    lengths = word_lists.value_lengths().to_numpy() * has_words
    return words.dictionary, words.indices.to_numpy(), lengths_to_offsets(lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word by summing the hashes of its (position, byte) pairs."""
    data, offsets = to_bytes_and_offsets(words)
    byte_hashes = splitmix64(
        ((segment_positions(np.diff(offsets)) + 1) << 8 | data).view(np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(byte_hashes)])
    return np.diff(prefix_sums[offsets])


def count_unique_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts. Sorts ``keys`` in place."""
    keys.sort()
    is_first = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_first[1:])
    first_indices = np.flatnonzero(is_first)
    return keys[first_indices], np.diff(first_indices, append=len(keys))
