"""Weighted Jaccard similarity and MinHash by improved consistent weighted sampling (Ioffe, 2010)."""

import numpy as np

from perilbook.llm.arrays import GOLDEN_RATIO_64, mix64

_SHINGLE_BATCH_SIZE = 128


def weighted_minhash_signature(
    shingles: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute a signature in which each hash's collision probability is the weighted Jaccard similarity."""
    signature = np.zeros(num_samples, np.uint64)
    min_log_a = np.full(num_samples, np.inf, np.float32)
    sample_indices = np.arange(num_samples)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch_slice = slice(start, start + _SHINGLE_BATCH_SIZE)
        hashes = shingles[batch_slice].view(np.uint64)
        r, c, beta = _generate_variates(hashes, num_samples)
        level = np.floor(np.log(weights[batch_slice]).astype(np.float32) / r + beta)
        log_a = np.log(c) - r * (level - beta + 1)
        min_indices = log_a.argmin(axis=1)
        is_new_min = log_a[sample_indices, min_indices] < min_log_a
        samples = mix64(
            hashes[min_indices]
            + level[sample_indices, min_indices].astype(np.int64).view(np.uint64)
            * GOLDEN_RATIO_64
        )
        signature[is_new_min], min_log_a[is_new_min] = (
            samples[is_new_min],
            log_a[sample_indices, min_indices][is_new_min],
        )
    return signature


def band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band, salted by position so that different bands do not match."""
    salted_hashes = mix64(
        signature + np.arange(len(signature), dtype=np.uint64) * GOLDEN_RATIO_64
    )
    return salted_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)


def weighted_jaccard(
    intersection: np.ndarray | float, total: float, other_total: np.ndarray | float
) -> np.ndarray:
    """Compute weighted Jaccard similarity from the sum of element-wise minima and each vector's total weight."""
    return intersection / (total + other_total - intersection)


def _generate_variates(
    hashes: np.ndarray, num_samples: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deterministically generate two Gamma(2, 1) variates and one uniform variate per sample and shingle."""
    streams = (
        np.arange(1, 3 * num_samples + 1, dtype=np.uint64).reshape(3, num_samples, 1)
        * GOLDEN_RATIO_64
    )
    uniform = []
    for stream in streams:
        bits = mix64(hashes + stream).view(np.uint32) >> 9
        pairs = (bits.astype(np.float32) + 0.5) * np.float32(2**-23)
        uniform += [pairs[:, ::2], pairs[:, 1::2]]
    return (
        -np.log(uniform[0] * uniform[1]),
        -np.log(uniform[2] * uniform[3]),
        uniform[4],
    )
