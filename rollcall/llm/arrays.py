"""NumPy utilities for runs, ranges, spans and word and n-gram hashing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_LONG_WORD_BYTES = 64


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return is_boundary.nonzero()[0]


def offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each segment's start offset, followed by the total."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    bounds[1:] = sizes
    return bounds.cumsum()


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + size - 1`` into one array."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices, each no larger than ``target_size`` plus its last item."""
    bounds = find_run_bounds(offsets(sizes)[:-1] // target_size).tolist()
    return map(slice, bounds, bounds[1:])


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans. ``starts`` and ``stops`` must be sorted ascending."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > stops[:-1]
    return starts[is_boundary[:-1]], stops[is_boundary[1:]]


def hash_words(
    texts: Sequence[bytes], translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word in ``texts`` and each text's offset into those hashes.

    ``translation_table`` folds case and maps all separators to spaces.
    """
    joined = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    is_space = np.frombuffer(joined, np.uint8) == 32
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    sizes = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))

    def update_hashes(
        hashes: np.ndarray, positions: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        excess_bits = np.maximum(8 - remaining, 0).view(np.uint64) << np.uint64(3)
        return mix64(mix64(hashes ^ uint64_view[positions] << excess_bits))

    hashes = update_hashes(sizes.view(np.uint64) * _GOLDEN_RATIO, starts, sizes)
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        hashes[pending] = update_hashes(
            hashes[pending], starts[pending] + offset, sizes[pending] - offset
        )
        pending = pending[sizes[pending] > offset + 8]
    for idx in pending:
        hashes[idx] = xxh3_64_intdigest(joined[starts[idx] : starts[idx] + sizes[idx]])
    return hashes, starts.searchsorted(offsets([len(text) + 1 for text in texts]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * _GOLDEN_RATIO
    values ^= values >> np.uint64(32)
    return values


def hash_ngrams(values: np.ndarray, ngram_size: int, step: int = 1) -> np.ndarray:
    """Hash every n-gram of values spaced ``step`` apart; empty if the input is too short."""
    count = max(len(values) - (ngram_size - 1) * step, 0)
    hashes = mix64(values[:count])
    for offset in range(step, ngram_size * step, step):
        hashes = mix64(hashes + values[offset : offset + count])
    return hashes


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the leftmost on ties.

    Identical windows select the same relative offset at any position, as winnowing requires.
    Hashes are compared by their upper 32 bits so that the lower 32 bits can store the index.
    """
    packed_min = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        packed_min = np.minimum(packed_min[:-step], packed_min[step:])
        current_size += step
    return (packed_min & _LOW_32_MASK).view(np.int64)


def label_components(num_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each vertex with the lowest id in its connected component, given edges ``(src, dst)``."""
    labels = np.arange(num_vertices)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
        src, dst = labels[src], labels[dst]
    return labels
