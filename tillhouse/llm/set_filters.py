"""Candidate filters for an exact set-similarity join, applied to the postings within one task.

The prefix, length and positional filters follow Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection" (2008). A pair that fails any filter is guaranteed to be dissimilar.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    deduplicate_segments,
    lengths_to_offsets,
    concat_ranges,
    slices_by_weight,
)
from tillhouse.llm.words import hash_words

WORD_SLOTS = 1 << 21
BITMAP_WORDS = 4

# ``reach`` is an upper bound on a pair's overlap if this token is among its first shared tokens.
POSTING_DTYPE = np.dtype(
    [
        ("token", "u4"),
        ("size", "i4"),
        ("reach", "i4"),
        ("bitmap", "u8", BITMAP_WORDS),
        ("line", "i8"),
    ]
)

_LEVELS_PER_DOUBLING = 5
_PAIRS_PER_BATCH = 1 << 16
# At this set size and above, a 64-bit bitmap no longer distinguishes unrelated lines.
_WIDE_SIZE = 40


def word_slots(word_hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to slots in the frequency table."""
    return word_hashes.view(np.int64) & WORD_SLOTS - 1


def frequency_level(counts: np.ndarray | int) -> np.ndarray:
    """Quantize counts to a logarithmic scale that fits in one byte."""
    return (_LEVELS_PER_DOUBLING * np.log2(np.add(counts, 1))).astype(np.uint8)


class Prefixes(NamedTuple):
    """Concatenated prefix (rarest) tokens for a batch of lines, with per-line filter metadata.

    A token is a word hash with its frequency level in the top byte, so rare tokens sort first.
    A bitmap has one parity bit for each of 256 token buckets, set if the line has an odd number of
    tokens in that bucket. Its first 64-bit word is replaced by the XOR of all four, giving a folded
    64-bucket bitmap. That is enough for short lines, so their other words are zeroed and compress
    well.
    """

    tokens: np.ndarray
    lengths: np.ndarray
    sizes: np.ndarray
    bitmaps: np.ndarray


class JaccardFilters(NamedTuple):
    """Candidate filters for a Jaccard similarity of at least ``percent``."""

    percent: int

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes.astype(np.int64) * self.percent // 100)

    def hits_needed(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many prefix tokens two similar lines must share, given the smaller set size.

        Long lines saturate their bitmaps and share rare tokens by chance, so their prefixes are
        extended slightly and must match on several tokens.
        """
        return 1 + self.least_overlap(sizes) // 48

    def prefixes(
        self, lines: pa.Array | pa.ChunkedArray, levels: np.ndarray
    ) -> Prefixes:
        word_hashes, word_counts = hash_words(lines)
        word_levels = levels.take(word_slots(word_hashes)).astype(np.uint64)
        tokens, sizes = deduplicate_segments(
            word_levels << 56 | word_hashes >> 8, word_counts
        )
        offsets = lengths_to_offsets(sizes)
        lengths = np.minimum(
            sizes - self.least_overlap(sizes) + self.hits_needed(sizes), sizes
        )
        prefix_tokens = tokens[concat_ranges(offsets[:-1], lengths)]
        return Prefixes(prefix_tokens, lengths, sizes, _bitmaps(tokens, offsets))

    def postings(self, prefixes: Prefixes, line_ids: np.ndarray) -> np.ndarray:
        tokens, lengths, sizes, bitmaps = prefixes
        per_line = np.empty(len(line_ids), POSTING_DTYPE)
        per_line["size"], per_line["bitmap"], per_line["line"] = (
            sizes,
            bitmaps,
            line_ids,
        )
        per_line["reach"] = sizes + self.hits_needed(sizes) - 1
        postings = np.repeat(per_line, lengths)
        postings["token"] = tokens
        postings["reach"] -= concat_ranges(0, lengths)
        return postings


def _bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    bits = np.uint64(1) << (tokens >> 32 & 63)
    word_indices = tokens >> 38 & BITMAP_WORDS - 1
    bitmaps = np.empty((len(offsets) - 1, BITMAP_WORDS), np.uint64)
    for word in range(BITMAP_WORDS):
        word_bits = np.append(
            np.uint64(0), bits * (word_indices == word) if word else bits
        )
        parity = np.bitwise_xor.accumulate(word_bits)[offsets]
        bitmaps[:, word] = parity[:-1] ^ parity[1:]
    bitmaps[np.diff(offsets) < _WIDE_SIZE, 1:] = 0
    return bitmaps


class PostingIndex:
    """Inverted index sorted by token and set size, so each posting's candidates are contiguous."""

    def __init__(self, postings: np.ndarray, filters: JaccardFilters):
        self._percent = percent = filters.percent
        keys = postings["token"].astype(np.int64) << 32 | postings["size"]
        order = np.argsort(keys)
        keys, postings = keys[order], postings.take(order)
        self.line = postings["line"].copy()
        self._bitmaps = postings["bitmap"].T.copy()
        self.size, self._reach = (
            postings[field].astype(np.int64) for field in ("size", "reach")
        )
        positional_bound = self._reach * (100 + percent) // percent - self.size
        max_size = np.minimum(self.size * 100 // percent, positional_bound)
        self.low = np.searchsorted(
            keys, keys - self.size + filters.least_overlap(self.size)
        )
        self.high = np.searchsorted(keys, keys - self.size + max_size, "right")
        max_distance = (self.size + max_size) * (100 - percent) // (100 + percent)
        self._most_bits = max_distance.clip(0, 64).astype(np.uint8)

    def candidates(
        self, is_active: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate pairs: an active posting and a posting of an earlier line.

        Ranges are scanned in increasing steps. The caller may clear ``is_active`` for a posting
        that needs no more candidates, to avoid generating every pair in a cluster of similar lines.
        """
        for left, right in self._passing(
            is_active, np.arange(len(self.line)), self.low, self.high
        ):
            is_earlier = self.line[right] < self.line[left]
            yield left[is_earlier], right[is_earlier]

    def partners_of(self, probes: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the ``targets`` that are candidates for any probe. ``probes`` must be sorted."""
        is_active = np.zeros(len(self.line), bool)
        is_active[targets] = True
        low = np.searchsorted(probes, self.low)
        high = np.searchsorted(probes, self.high)
        for target, probe in self._passing(is_active, probes, low, high):
            is_active[target[self.line[target] < self.line[probe]]] = False
        return targets[~is_active[targets]]

    def _passing(
        self,
        is_active: np.ndarray,
        search_indices: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each active posting with the ``search_indices[low:high]`` that pass all filters."""
        active = np.flatnonzero(is_active)
        offset = 0
        step = 8
        folded_bitmaps = self._bitmaps[0][search_indices]
        while len(active := active[(low[active] + offset < high[active])]):
            counts = np.minimum(high[active] - low[active] - offset, step)
            for batch in slices_by_weight(counts, _PAIRS_PER_BATCH):
                probes = active[batch]
                pair_counts = counts[batch] * is_active[active[batch]]
                positions = concat_ranges(low[probes] + offset, pair_counts)
                folded_xor = np.repeat(
                    self._bitmaps[0][probes], pair_counts
                ) ^ folded_bitmaps.take(positions)
                max_distance = np.repeat(self._most_bits[probes], pair_counts)
                selected = np.flatnonzero(np.bitwise_count(folded_xor) <= max_distance)
                left = np.repeat(probes, pair_counts)[selected]
                right = search_indices[positions[selected]]
                is_candidate = self._may_be_similar(left, right, folded_xor[selected])
                yield left[is_candidate], right[is_candidate]
            active = active[is_active[active]]
            offset = offset + step
            step = 4 * step

    def _may_be_similar(
        self, left: np.ndarray, right: np.ndarray, folded_xor: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that pass the bitmap and positional filters.

        ``folded_xor`` is the XOR of each pair's first bitmap words.
        """
        percent = self._percent
        left_size = self.size[left]
        right_size = self.size[right]
        total_size = left_size + right_size
        is_wide = np.minimum(left_size, right_size) >= _WIDE_SIZE
        hamming_distance = np.zeros(len(left), np.int64)
        for bitmap_words in self._bitmaps[1:]:
            word_xor = (bitmap_words[left] ^ bitmap_words[right]) * is_wide
            hamming_distance += np.bitwise_count(word_xor)
            folded_xor = folded_xor ^ word_xor
        hamming_distance += np.bitwise_count(folded_xor)
        max_overlap = np.minimum(self._reach[left], self._reach[right])
        passes_bitmap_filter = (
            hamming_distance * (100 + percent) <= (100 - percent) * total_size
        )
        return passes_bitmap_filter & (
            (100 + percent) * max_overlap >= percent * total_size
        )
