"""Vectorized HyperMinHash sketches of word shingles (Yu and Weber, 2017).

Each shingle is hashed to a bucket, and each bucket stores its minimum hash as a compact
floating-point number: the leading-zero count and the next ten bits. This takes two bytes instead of
MinHash's eight, at the cost of random collisions, which the Jaccard estimate corrects for.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm import arrays

BUCKET_BITS, MANTISSA_BITS = 8, 10
N_BUCKETS = 1 << BUCKET_BITS
REGISTER_DTYPE = np.dtype("<u2")

_FRACTION_BITS = 52
_MANTISSA_MASK = (1 << MANTISSA_BITS) - 1
_LOAD_FACTOR_GRID = np.geomspace(2.0**-8, 2.0**24, 129)


def shingle_words(
    texts: pa.Array, shingle_size: int
) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """Lowercase the texts (ASCII only) and split them into shingles of ``shingle_size`` words.

    Returns the vocabulary, one array of word ids per position within a shingle, and the shingle
    count of each text. A text with too few words yields a single shingle, padded with -1.
    """
    vocabulary, word_ids, offsets = arrays.split_words(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    n_padding = np.where(n_words > 0, np.maximum(shingle_size - n_words, 0), 0)
    padded_ids = np.insert(word_ids, np.repeat(offsets[1:], n_padding), -1)
    n_shingles = np.maximum(n_words + n_padding - shingle_size + 1, 0)
    starts = np.repeat(arrays.lengths_to_offsets(n_words + n_padding)[:-1], n_shingles)
    starts += arrays.segment_positions(n_shingles)
    return (
        vocabulary,
        [padded_ids[starts + position] for position in range(shingle_size)],
        n_shingles,
    )


def _assign_shingle_ids(columns: list[np.ndarray]) -> np.ndarray:
    """Assign ids so that two shingles share an id if and only if they have the same words."""
    shingle_ids = columns[0].astype(np.int64)
    for column in columns[1:]:
        shingle_ids, _ = pd.factorize(shingle_ids << 32 | column + 1)
    return shingle_ids


def _build_shingle_sets(
    columns: list[np.ndarray], n_shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, _ = arrays.count_unique_keys(
        arrays.segment_ids(n_shingles) << 32 | _assign_shingle_ids(columns)
    )
    return unique_keys.astype(np.int32), np.bincount(
        unique_keys >> 32, minlength=len(n_shingles)
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact shingle sets as concatenated ids (local to this call), and the set sizes."""
    _, columns, n_shingles = shingle_words(texts, shingle_size)
    return _build_shingle_sets(columns, n_shingles)


def compute_sketches(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's registers (0 for an empty bucket) and its exact shingle set size."""
    vocabulary, columns, n_shingles = shingle_words(texts, shingle_size)
    word_hashes = np.append(arrays.hash_words(vocabulary), np.uint64(1))
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = arrays.splitmix64(hashes + word_hashes[column])

    bucket = (hashes >> 64 - BUCKET_BITS).view(np.int64)
    fraction = (hashes.view(np.int64) & (1 << _FRACTION_BITS) - 1) | 1
    min_hashes = np.full(len(texts) * N_BUCKETS, 1 << _FRACTION_BITS)
    np.minimum.at(
        min_hashes, arrays.segment_ids(n_shingles) * N_BUCKETS + bucket, fraction
    )

    significand, bit_length = np.frexp(min_hashes)
    leading_one_pos = _FRACTION_BITS + 1 - bit_length
    mantissa = (
        np.ldexp(significand, MANTISSA_BITS + 1).astype(np.int32) & _MANTISSA_MASK
    )
    registers = (leading_one_pos << MANTISSA_BITS | mantissa).astype(REGISTER_DTYPE)
    return registers.reshape(-1, N_BUCKETS), _build_shingle_sets(columns, n_shingles)[1]


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own fixed probe sequence.

    This gives short texts the same per-bucket match rate as long ones (Shrivastava, ICML 2017).
    """
    buckets = np.arange(N_BUCKETS, dtype=np.uint64)
    probe_order = np.argsort(
        arrays.splitmix64(buckets[:, None] << 32 | buckets + 1), axis=0
    )
    dense = buckets << 16 | registers
    row, bucket = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probe in probe_order:
        if not len(row):
            break
        source_bucket = probe[bucket]
        found = registers[row, source_bucket] != 0
        dense[row[found], bucket[found]] = dense[row[found], source_bucket[found]]
        row, bucket = row[~found], bucket[~found]
    return dense


def choose_band_size(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band size with a false negative rate of at most ``miss_rate``."""
    sizes = range(1, N_BUCKETS + 1)
    valid_sizes = (
        size
        for size in sizes
        if (1 - similarity**size) ** (N_BUCKETS // size) <= miss_rate
    )
    return max(valid_sizes, default=1)


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Return one hash per text for each LSH band of ``band_size`` consecutive registers."""
    n_bands = N_BUCKETS // band_size
    dense = _densify(registers)
    keys = arrays.splitmix64(np.arange(n_bands, dtype=np.uint64) + 1)
    for offset in range(band_size):
        keys = arrays.splitmix64(
            keys + dense[:, offset : n_bands * band_size : band_size]
        )
    return keys.view(np.int64)


def expected_collisions(sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    With a and b hashes per bucket, both minimum hashes lie near x with density
    ``a b exp(-(a + b) x)``, and they collide if they fall within the same mantissa step.
    """
    exponent_scales = 0.5 ** np.arange(1, _FRACTION_BITS)
    decay = np.exp(-np.outer(_LOAD_FACTOR_GRID, exponent_scales))
    collision_rates = (decay - decay**2) @ exponent_scales / (1 << MANTISSA_BITS)
    total_sizes = sizes + other_sizes
    return (
        sizes
        * other_sizes
        / total_sizes
        * np.interp(total_sizes / N_BUCKETS, _LOAD_FACTOR_GRID, collision_rates)
    )


def estimate_jaccard(
    registers: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise Jaccard estimates of non-empty sets, and the number of buckets each uses."""
    is_empty = (registers == 0).astype(np.float32)
    n_both_empty = is_empty @ is_empty.T
    n_equal = np.stack(
        [np.count_nonzero(registers == row, axis=1) for row in registers]
    )
    n_filled = N_BUCKETS - n_both_empty
    return (
        n_equal - n_both_empty - expected_collisions(sizes[:, None], sizes)
    ) / n_filled, n_filled


def may_reach_threshold(
    registers: np.ndarray, sizes: np.ndarray, threshold: float
) -> np.ndarray:
    """Check whether each pair's estimate is above ``threshold`` or within five standard errors.

    The filled buckets sample the union without replacement, so small sets have small errors.
    """
    estimate, n_filled = estimate_jaccard(registers, sizes)
    union_size = (sizes[:, None] + sizes) / (1 + threshold)
    finite_population_correction = np.maximum(union_size - n_filled, 0) / np.maximum(
        union_size - 1, 1
    )
    std_error = np.sqrt(
        threshold * (1 - threshold) * finite_population_correction / n_filled
    )
    return estimate >= threshold - 5 * std_error - 0.5 / n_filled
