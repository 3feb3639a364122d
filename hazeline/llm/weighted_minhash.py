"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010).

Estimates the weighted Jaccard similarity of two sets: the sum of the element-wise minimum weights
divided by the sum of the element-wise maximum weights.
"""

import numpy as np

from hazeline.llm.texts import splitmix64
from hazeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Elements per batch, small enough to keep the working set in the CPU cache.
_ELEMENT_BATCH_SIZE = 128


def weighted_overlap(
    left: np.ndarray,
    left_weights: np.ndarray,
    right: np.ndarray,
    right_weights: np.ndarray,
) -> float:
    """Sum the minimum weights over the intersection of two sorted, non-empty sets."""
    right_idx = np.searchsorted(right, left).clip(max=len(right) - 1)
    return np.minimum(left_weights, right_weights[right_idx])[
        right[right_idx] == left
    ].sum(dtype=float)


def compute_minhash_signature(
    elements: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute a weighted set's signature. Each hash matches another set's with probability equal to their similarity."""
    seeds = splitmix64(np.arange(1, num_samples + 1, dtype=np.uint64))[:, None]
    log_weights = np.log(weights, dtype=np.float32)
    min_log_keys = np.full(num_samples, np.inf)
    signature = np.zeros(num_samples, np.uint64)
    sample_idx = np.arange(num_samples)
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        batch = slice(start, start + _ELEMENT_BATCH_SIZE)
        bits = splitmix64(elements[batch] ^ seeds)
        rate, scale, shift = _derive_variates(bits)
        level = np.floor(log_weights[batch] / rate + shift)
        log_keys = np.log(scale) - rate * (level - shift + 1)
        min_idx = sample_idx, log_keys.argmin(axis=1)
        is_new_min = log_keys[min_idx] < min_log_keys
        min_log_keys[is_new_min] = log_keys[min_idx][is_new_min]
        signature[is_new_min] = (
            bits[min_idx] + level[min_idx].astype(np.int64).view(np.uint64)
        )[is_new_min]
    return splitmix64(signature)


def compute_band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one signed 64-bit hash per LSH band of consecutive signature values."""
    return signature.reshape(num_bands, -1).sum(axis=1).view(np.int64)


def _derive_variates(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Derive two Gamma(2, 1) variates and one uniform variate, determined only by the element and sample index."""
    extra_bits = splitmix64(bits)
    rate = -np.log(_bits_to_uniform(bits, 0) * _bits_to_uniform(bits, 21))
    scale = -np.log(_bits_to_uniform(extra_bits, 0) * _bits_to_uniform(extra_bits, 21))
    return rate, scale, _bits_to_uniform(bits, 42)


def _bits_to_uniform(bits: np.ndarray, bit_offset: int) -> np.ndarray:
    return (
        ((bits >> bit_offset).astype(np.int32) & (2**21 - 1)).astype(np.float32) + 0.5
    ) / 2**21
