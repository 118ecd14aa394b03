"""Vectorized hash functions. Unsigned integer overflow wraps around by design."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so each output bit depends on every input bit."""
    values = values + np.uint64(GOLDEN_GAMMA)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def random_uint64(count: int, seed: int = 0) -> np.ndarray:
    """Generate pseudo-random 64-bit values that are reproducible across machines and versions."""
    return mix64(mix64(np.arange(count, dtype=np.uint64)) ^ np.uint64(seed))


def rolling_hashes(
    values: np.ndarray, width: int, base: int = GOLDEN_GAMMA
) -> np.ndarray:
    """Compute ``hash = hash * base + value`` over each sliding window of ``width`` values.

    The window length doubles on each pass, so this takes O(log width) passes.
    """
    scalar_type = values.dtype.type
    modulus = 1 << (8 * values.itemsize)
    hashes, length = values, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-length] * scalar_type(pow(base, length, modulus)) + hashes[length:]
        )
        length *= 2
        if bit == "1":
            hashes = hashes[:-1] * scalar_type(base % modulus) + values[length:]
            length += 1
    return hashes


def rolling_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    length = 1
    while length < width:
        step = min(length, width - length)
        values = np.minimum(values[:-step], values[step:])
        length += step
    return values
