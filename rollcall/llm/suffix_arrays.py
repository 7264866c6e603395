"""Suffix array construction for a single shard, and merging of sorted runs across shards."""

from __future__ import annotations

import numpy as np

from rollcall.llm.arrays import offsets, find_run_bounds

# Two ranks and a position are packed into one 64-bit sort key, which limits the shard size.
_POSITION_BITS = 21
MAX_BYTES = (1 << _POSITION_BITS) - 1

_INITIAL_DEPTH = 5
_LANE_LENGTH = 64
_BYTE_PLACES = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def sliding_uint64_words(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian uint64, preserving their sort order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Build the suffix array using Larsson-Sadakane prefix doubling.

    Suffixes sharing a prefix of the current depth form a group, ranked by its first slot. Sorting
    a group by the ranks ``depth`` bytes ahead doubles the depth. Singleton groups are final and
    are skipped, so the cost of later passes depends only on the long repeats.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes")
    slots = np.arange(size)
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int64)
    depth = _INITIAL_DEPTH
    spare_bits = np.uint64(64 - 8 * _INITIAL_DEPTH)
    # The length distinguishes a suffix that ends from one that continues with zero bytes.
    low_bits = np.minimum(size - slots, depth) << _POSITION_BITS | slots
    keys = sliding_uint64_words(data) >> spare_bits << spare_bits | low_bits.view(
        np.uint64
    )
    while len(slots):
        keys.sort()
        starts = (keys & MAX_BYTES).view(np.int64)
        keys = keys >> _POSITION_BITS
        is_group_start = np.ones(len(slots) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        group_ranks = np.maximum.accumulate(slots * is_group_start[:-1]) + 1
        suffix_array[slots], rank[starts] = starts, group_ranks
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots, starts = slots[tied], starts[tied]
        keys = (
            group_ranks[tied] << _POSITION_BITS | rank[starts + depth]
        ) << _POSITION_BITS | starts
        depth *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor, up to ``limit``.

    Uses Kasai's algorithm: in text order, the LCP drops by at most one byte per suffix, so
    comparison resumes from there. The scan is vectorized across thousands of text segments.
    """
    size = len(data)
    words = sliding_uint64_words(data)
    predecessors = np.full(size, size)
    lcp = np.empty(size, np.int64)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    match_len = np.zeros(-(-size // _LANE_LENGTH), np.int64)
    for step in range(min(size, _LANE_LENGTH)):
        current = np.arange(step, size, _LANE_LENGTH)
        previous = predecessors[current]
        max_len = np.minimum(size - np.maximum(current, previous), limit)
        match_len = np.maximum(match_len[: len(current)] - 1, 0)
        active = np.flatnonzero(match_len < max_len)
        while len(active):
            offset = match_len[active]
            diff_bits = (
                words[current[active] + offset] ^ words[previous[active] + offset]
            )
            match_len[active] = offset = (
                offset + 8 - _BYTE_PLACES.searchsorted(diff_bits, "right")
            )
            active = active[(diff_bits == 0) & (offset < max_len[active])]
        lcp[current] = match_len = np.minimum(match_len, max_len)
    return lcp[suffix_array]


def find_repeats_across_runs(
    data: np.ndarray,
    starts: np.ndarray,
    run_sizes: np.ndarray,
    group_ids: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return the ``starts`` whose ``length`` bytes also occur in an earlier run of the same group.

    ``starts`` holds runs of the given ``run_sizes``, each deduplicated and in suffix order. A
    group's runs must be adjacent, earliest first. Adjacent runs are merged pairwise until one is
    left per group: a binary search in the earlier run finds either a match or the insertion point.
    """
    words = sliding_uint64_words(data)
    repeats = [starts[:0]]
    while len(run_sizes):
        bounds = find_run_bounds(group_ids)
        counts = np.diff(bounds)
        is_right = (np.arange(len(group_ids)) - np.repeat(bounds[:-1], counts)) % 2 == 1
        is_left = ~is_right & np.repeat(counts > 1, counts)
        left_starts = starts[np.repeat(is_left, run_sizes)]
        right_starts = starts[np.repeat(is_right, run_sizes)]
        target_run = np.repeat(is_left.cumsum()[is_right] - 1, run_sizes[is_right])
        run_sizes = run_sizes[is_left]
        group_ids = group_ids[is_left]
        run_offsets = offsets(run_sizes)
        insert_at, is_match = _binary_search(
            words,
            left_starts,
            right_starts,
            run_offsets[target_run],
            run_offsets[target_run + 1],
            length,
        )
        repeats.append(right_starts[is_match])
        starts = np.insert(left_starts, insert_at[~is_match], right_starts[~is_match])
        run_sizes = run_sizes + np.bincount(
            target_run[~is_match], minlength=len(run_sizes)
        )
    return np.sort(np.concatenate(repeats))


def _binary_search(
    words: np.ndarray,
    sorted_starts: np.ndarray,
    queries: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's insertion point in ``sorted_starts[low:high]`` and whether it matched."""
    is_match = np.zeros(len(queries), bool)
    active = np.arange(len(queries))
    while len(active):
        middle = (low[active] + high[active]) >> 1
        query_words, pivot_words = _find_first_mismatch(
            words, queries[active], sorted_starts[middle], length
        )
        is_match[active] = query_words == pivot_words
        low[active] = np.where(query_words >= pivot_words, middle + 1, low[active])
        high[active] = np.where(query_words <= pivot_words, middle, high[active])
        active = active[low[active] < high[active]]
    return low, is_match


def _find_first_mismatch(
    words: np.ndarray, left: np.ndarray, right: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first differing words of each string pair, or equal words if the strings match."""
    left_words = words[left]
    right_words = words[right]
    tied = np.flatnonzero(left_words == right_words)
    left, right = left[tied], right[tied]
    for offset in (*range(8, length - 8, 8), length - 8):
        next_left = words[offset:][left]
        next_right = words[offset:][right]
        if (mismatch := next_left != next_right).any():
            left_words[tied[mismatch]], right_words[tied[mismatch]] = (
                next_left[mismatch],
                next_right[mismatch],
            )
            tied = tied[~mismatch]
            left = left[~mismatch]
            right = right[~mismatch]
    return left_words, right_words
