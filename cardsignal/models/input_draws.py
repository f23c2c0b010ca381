"""Seeded feature subsampling: selects the inputs that each tree node may split on.

The samples match MLlib's for the same seed, so training can resume from trees built by MLlib and
any tree can be compared with MLlib's node by node.
"""

from collections.abc import Iterator, Sequence

import numpy as np

_MULTIPLIER = 0x5DEECE66D
_HASH_SEED = 0x3C074A61


def generate_node_seeds(seed: int) -> Iterator[int]:
    """Yield one 64-bit seed per node from a linear congruential generator."""
    state = seed ^ _MULTIPLIER
    while True:
        high = (state := (state * _MULTIPLIER + 11) % 2**48) >> 16
        low = (state := (state * _MULTIPLIER + 11) % 2**48) >> 16
        yield ((high - (low >> 31) << 32) + low) % 2**64


def sample_input_indices(
    seeds: Sequence[int], width: int, sample_size: int
) -> np.ndarray:
    """Reservoir-sample ``sample_size`` of ``width`` indices for each seed (Vitter, 1985)."""
    words = np.array(seeds, ">u8").view("<u4").reshape(-1, 2).T
    low = _murmur_hash(words, np.full(len(seeds), _HASH_SEED, np.uint32))
    state = _murmur_hash(words, low).astype(np.uint64) << 32 | low
    reservoir = np.tile(
        np.arange(sample_size, dtype=np.min_scalar_type(width)), (len(seeds), 1)
    )
    for input_idx in range(sample_size, width):
        uniform = 0.0
        for bits, scale in ((26, 2.0**-26), (27, 2.0**-53)):
            state ^= state << 21
            state ^= state >> 35
            state ^= state << 4
            uniform = uniform + (state & (2**bits - 1)) * scale
        slots = (uniform * (input_idx + 1)).astype(np.intp)
        reservoir[slots < sample_size, slots[slots < sample_size]] = input_idx
    return reservoir


def _murmur_hash(words: np.ndarray, state: np.ndarray) -> np.ndarray:
    for word in words * np.uint32(0xCC9E2D51):
        state = state ^ (word << 15 | word >> 17) * np.uint32(0x1B873593)
        state = (state << 13 | state >> 19) * 5 + np.uint32(0xE6546B64)
    state = state ^ 4 * len(words)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * np.uint32(factor)
    return state
