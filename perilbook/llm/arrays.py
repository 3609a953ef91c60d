"""Executor-side NumPy helpers shared by the operators: ranges, runs, sliding windows and hashes."""

from collections.abc import Iterator

import numpy as np

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for each ``i``."""
    offsets = np.repeat(starts - np.cumsum(counts) + counts, counts)
    return offsets + np.arange(len(offsets))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element after flattening lists of the given lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the maximal runs in which all keys are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:] - bounds[:-1]


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. An oversized element gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    if not len(starts):
        return []
    starts, stops = np.sort(starts), np.sort(stops)
    has_gap = starts[1:] > stops[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            stops[np.append(has_gap, True)].tolist(),
        )
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def uint64_windows(data: bytes) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def ngram_hashes(
    hashes: np.ndarray, ngram_size: int, current_size: int = 1
) -> np.ndarray:
    """Hash every n-gram of length ``ngram_size``, given the hashes of those of length ``current_size``."""
    while current_size < ngram_size:
        step = min(current_size, ngram_size - current_size)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        current_size += step
    return hashes


def sliding_extreme(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Reduce each sliding window with ``reducer``, either ``np.minimum`` or ``np.maximum``."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = reducer(values[:-step], values[step:])
        current_size += step
    return values


def minimizer_positions(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each window's minimum hash, comparing the upper 32 bits. Ties go to the leftmost.

    The choice depends only on the window's contents, so identical windows select the same minimizer.
    """
    index_mask = np.uint64(2**32 - 1)
    indexed_hashes = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    return (
        sliding_extreme(np.minimum, indexed_hashes, window_size) & index_mask
    ).astype(np.int64)
