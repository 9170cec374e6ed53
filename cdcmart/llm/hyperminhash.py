"""HyperMinHash (Yu and Weber, 2020): MinHash with minima stored as low-precision floats.

The leading bits of a hash select a bucket. For the smallest hash in each bucket, a 16-bit register
stores only the leading-zero count and the mantissa bits after the first set bit. 0 marks an empty
bucket. Different minima can therefore collide, and the estimator corrects for this.
"""

from __future__ import annotations

import numpy as np

from cdcmart.operators.sparse import rehash

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

_FLOAT_BITS = 53


def sketch(set_idx: np.ndarray, hashes: np.ndarray, num_sets: int) -> np.ndarray:
    """Build one row of registers per set from each element's set index and 64-bit hash."""
    minima = np.full(num_sets * BUCKETS, np.inf)
    bucket = (hashes >> (64 - BUCKET_BITS)).astype(np.intp)
    fraction = (hashes << BUCKET_BITS >> (64 - _FLOAT_BITS) | 1) / 2.0**_FLOAT_BITS
    np.minimum.at(minima, set_idx * BUCKETS + bucket, fraction)
    is_filled = np.isfinite(minima)
    significand, exponent = np.frexp(minima[is_filled])
    mantissa = ((2 * significand - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(len(minima), np.uint16)
    registers[is_filled] = (1 - exponent) << MANTISSA_BITS | mantissa
    return registers.reshape(num_sets, BUCKETS)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its fixed probe sequence.

    Two sets then match at any position with probability equal to their similarity, however small
    they are (Shrivastava, 2017). Each value is tagged with its source bucket.
    """
    tagged = registers | np.arange(BUCKETS, dtype=np.uint64) << 16
    probe_hashes = rehash(np.arange(BUCKETS**2, dtype=np.uint64), 0).reshape(
        BUCKETS, BUCKETS
    )
    dense = tagged.copy()
    row, empty_idx = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probes in np.argsort(probe_hashes, axis=0):
        is_hit = registers[row, probes[empty_idx]] > 0
        dense[row[is_hit], empty_idx[is_hit]] = tagged[
            row[is_hit], probes[empty_idx[is_hit]]
        ]
        row, empty_idx = row[~is_hit], empty_idx[~is_hit]
    return dense


def band_width(similarity: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width that keeps false negatives within `max_miss_rate`.

    The rate applies to pairs with the given `similarity`. Falls back to 1 if no width qualifies.
    """
    widths = np.arange(1, BUCKETS + 1)
    miss_rates = (1 - similarity**widths) ** (BUCKETS // widths)
    return int(widths[miss_rates <= max_miss_rate].max(initial=1))


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each band of `width` registers into an LSH key, with one row of keys per set."""
    num_bands = BUCKETS // width
    bands = _densify(registers)[:, : num_bands * width].reshape(
        len(registers), num_bands, width
    )
    keys = rehash(np.arange(num_bands, dtype=np.uint64), 0)
    for position in range(width):
        keys = rehash(keys + bands[:, :, position], position)
    return keys.view(np.int64)


def expected_collisions(sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum is approximately exponentially distributed. For each leading-zero count, the
    product of the two densities is integrated and multiplied by the width of one mantissa step.
    """
    rate = sizes[:, None] / BUCKETS
    other_rate = other_sizes[:, None] / BUCKETS
    lower = 0.5 ** np.arange(1, _FLOAT_BITS)
    rate_sum = rate + other_rate
    overlap = (
        rate
        * other_rate
        / rate_sum
        * (np.exp(-rate_sum * lower) - np.exp(-rate_sum * 2 * lower))
    )
    return BUCKETS * (overlap * lower).sum(axis=1) / (1 << MANTISSA_BITS)


def estimate_jaccard(
    registers: np.ndarray,
    other_registers: np.ndarray,
    sizes: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard estimate and number of buckets used for each pair of non-empty sets."""
    num_used = np.count_nonzero(registers | other_registers, axis=1)
    num_matches = np.count_nonzero(
        (registers == other_registers) & (registers > 0), axis=1
    )
    return ((num_matches - expected_collisions(sizes, other_sizes)) / num_used).clip(
        0, 1
    ), num_used
