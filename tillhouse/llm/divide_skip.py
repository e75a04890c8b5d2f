"""T-occurrence search: finding the records that appear in at least T of a query's posting lists.

See Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches"
(2008). Posting lists are stored as runs of consecutive record ids, so the heap skips a whole run of
near-duplicates in two steps.
"""

import heapq
import math

import numpy as np

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

# Coefficient from the paper that balances merge cost against probe cost.
MU = 0.0085


class InvertedIndex:
    """Maps each key to the ids of the records (sets of keys) that contain it."""

    def __init__(self, keys: np.ndarray, sizes: np.ndarray):
        self._offsets = lengths_to_offsets(sizes)
        self._stride = len(sizes) + 1
        _, self._lists, self._lengths = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        postings = np.sort(self._lists * self._stride + lengths_to_segment_ids(sizes))
        is_gap = np.diff(postings, prepend=-2, append=-2) != 1
        # Run starts and ends alternate, so a record is in a list if it sorts right after a start.
        self._edges = np.column_stack(
            [postings[is_gap[:-1]], postings[is_gap[1:]] + 1]
        ).ravel()
        self._first = np.searchsorted(
            self._edges, np.arange(len(self._lengths) + 1) * self._stride
        )
        self._events = self._edges % self._stride * 2
        self._events[::2] += 1

    def lists_of(self, record: int) -> np.ndarray:
        """Return the ids of the posting lists that contain the record."""
        return self._lists[self._offsets[record] : self._offsets[record + 1]]

    def probe(self, list_ids: np.ndarray, records: np.ndarray) -> np.ndarray:
        """Count how many of the given posting lists contain each record, using binary search."""
        positions = np.searchsorted(
            self._edges, list_ids[:, None] * self._stride + records, "right"
        )
        return (positions & 1).sum(axis=0)

    def search(
        self, list_ids: np.ndarray, min_count: int, is_eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the eligible records found in at least ``min_count`` lists, with their counts.

        DivideSkip excludes up to ``min_count - 1`` of the longest lists from the merge. A match
        must then occur often enough in the short lists, and only those candidates are probed in
        the long lists.
        """
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        num_long = min(
            min_count - 1,
            int(min_count / (MU * math.log2(self._lengths[list_ids[0]]) + 1)),
        )
        records, counts = self._merged(list_ids[num_long:], min_count - num_long)
        records, counts = records[is_eligible[records]], counts[is_eligible[records]]
        counts += self.probe(list_ids[:num_long], records)
        return records[counts >= min_count], counts[counts >= min_count]

    def _merged(
        self, list_ids: np.ndarray, min_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Heap-merge the run start and end events of the posting lists, counting the open runs."""
        bounds = zip(
            self._first[list_ids].tolist(),
            self._first[list_ids + 1].tolist(),
            strict=True,
        )
        merged = heapq.merge(
            *(self._events[start:end].tolist() for start, end in bounds)
        )
        events = np.fromiter(merged, np.int64)
        records = events >> 1
        open_runs = np.cumsum(2 * (events & 1) - 1)
        matches = np.flatnonzero(open_runs >= min_count)
        lengths = records[matches + 1] - records[matches]
        return concat_ranges(records[matches], lengths), np.repeat(
            open_runs[matches], lengths
        )
