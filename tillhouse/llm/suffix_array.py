"""Suffix array construction by two-stage sorting, for a text shard within a single task.

See Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays" (1999).
"""

import numpy as np

from tillhouse.llm.arrays import (
    sliding_uint64_view,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte string, in lexicographic order.

    Only S-type suffixes (those smaller than their successor) are sorted by comparing bytes. The
    order of the remaining L-type suffixes is induced from them. The last byte must not be zero.
    """
    starts, lengths = find_runs(text)
    run_bytes = text[starts]
    is_s_type = np.repeat(run_bytes < np.append(run_bytes[1:], 0), lengths)
    return _induced_sort(
        text, is_s_type, _radix_sort_suffixes(text, np.flatnonzero(is_s_type))
    )


def compute_lcp_array(text: np.ndarray, suffixes: np.ndarray, limit: int) -> np.ndarray:
    """Return each suffix's common prefix length with the previous entry, capped at ``limit``."""
    uint64_view = sliding_uint64_view(text)
    lcp = np.zeros(len(suffixes), np.int64)
    active = np.arange(1, len(suffixes))
    for depth in range(0, limit, 8):
        left = suffixes[active - 1] + depth
        right = suffixes[active] + depth
        diff_bits = uint64_view[left] ^ uint64_view[right]
        n_matched = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        n_matched = np.minimum(n_matched, len(text) - np.maximum(left, right))
        lcp[active] += n_matched
        active = active[n_matched == 8]
    return lcp.clip(max=limit)


def _radix_sort_suffixes(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Sort suffixes in place with an MSD radix sort. Each pass breaks ties on the next bytes."""
    uint64_view = sliding_uint64_view(text)
    tied = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.uint64)
    depth = 0
    while len(tied):
        step = (64 - int(group_ids[-1]).bit_length()) // 8
        unsorted = suffixes[tied]
        keys = uint64_view[np.minimum(unsorted + depth, len(text))].byteswap(
            inplace=True
        )
        keys = group_ids << 8 * step | keys >> 64 - 8 * step
        order = np.argsort(keys)
        suffixes[tied], keys = unsorted[order], keys[order]
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[still_tied]
        group_ids = np.cumsum(is_boundary[still_tied], dtype=np.uint64)
        depth = depth + step
    return suffixes


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_s_suffixes: np.ndarray
) -> np.ndarray:
    """Induce the full suffix array from the sorted S-type suffixes.

    Scans the first-byte buckets in ascending order, appending each suffix's L-type predecessor to
    that predecessor's bucket. Within a bucket, all L-type suffixes precede the S-type ones.
    """
    bucket_offsets = lengths_to_offsets(np.bincount(text, minlength=256))
    s_offsets = lengths_to_offsets(np.bincount(text[is_s_type], minlength=256))
    suffixes = np.empty(len(text), np.int32)
    next_free = bucket_offsets[:-1].copy()
    has_l_predecessor = np.append(False, ~is_s_type)

    def place_predecessors(successors: np.ndarray) -> None:
        l_suffixes = successors[np.flatnonzero(has_l_predecessor.take(successors))] - 1
        first_bytes = text.take(l_suffixes)
        counts = np.bincount(first_bytes, minlength=256)
        suffixes[concat_ranges(next_free, counts)] = l_suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        next_free[:] += counts

    place_predecessors(np.array([len(text)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        while cursor < next_free[byte]:
            start, cursor = cursor, next_free[byte]
            place_predecessors(suffixes[start:cursor])
        s_suffixes = sorted_s_suffixes[s_offsets[byte] : s_offsets[byte + 1]]
        suffixes[cursor : bucket_offsets[byte + 1]] = s_suffixes
        place_predecessors(s_suffixes)
    return suffixes
