"""A BM25 index that uses block-max WAND to find every item that meets its score threshold.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). This version is
vectorised: cursors for a whole batch of queries advance together, in one array operation per move.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from tillhouse.llm.arrays import lengths_to_segment_ids, find_runs

K1, B = 1.2, 0.75
BLOCK_ITEMS = 16

# Scores are compared as fractions of the item's threshold; allow for rounding error in their sums.
_THRESHOLD_SAFETY_FACTOR = 1 - 1e-6


@dataclass(frozen=True)
class CorpusStatistics:
    """Total ``items`` and ``words`` in a corpus, and document frequency (``holders``) by hash."""

    items: int
    words: int
    holders: pd.Series


class Bm25Index:
    """An inverted index over items given as concatenated word hashes.

    Call ``set_thresholds`` before searching. If the items are part of a larger corpus, its
    ``statistics`` must cover all their words.
    """

    def __init__(
        self,
        word_hashes: np.ndarray,
        lengths: np.ndarray,
        statistics: CorpusStatistics | None = None,
    ):
        self._end = len(lengths)
        self._shift = self._end.bit_length()
        self._terms, term_ids = np.unique(word_hashes, return_inverse=True)
        # Each posting list ends with a sentinel, where exhausted cursors stop.
        sentinels = np.arange(len(self._terms)) << self._shift | self._end
        postings = np.append(
            term_ids << self._shift | lengths_to_segment_ids(lengths), sentinels
        )
        self._keys, term_freq = np.unique(postings, return_counts=True)
        self._term, self._item = self._keys >> self._shift, self._keys % (
            1 << self._shift
        )
        self._first, sizes = find_runs(self._term)

        corpus = statistics or CorpusStatistics(
            self._end, len(word_hashes), pd.Series(sizes - 1, self._terms)
        )
        doc_freq = corpus.holders.loc[self._terms].to_numpy()
        idf = np.log1p((corpus.items - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_length = np.append(
            lengths * corpus.items / max(corpus.words, 1), np.inf
        )
        length_norm = K1 * (1 - B + B * relative_length[self._item])
        self._weight = (
            idf[self._term] * term_freq * (K1 + 1) / (term_freq + length_norm)
        )

    def terms_of(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the term id of each word hash, or -1 if it is not in the index."""
        return self._dictionary.get_indexer(word_hashes)

    def weights(self, terms: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Return the BM25 score contribution of each (term, item) pair."""
        positions = self._seek(terms, items)
        return self._weight[positions] * (self._item[positions] == items)

    def set_thresholds(self, thresholds: np.ndarray) -> None:
        """Set each item's positive score threshold and compute the list and block upper bounds."""
        self._thresholds = np.append(thresholds, np.inf)
        relative_weights = self._weight / self._thresholds[self._item]
        self._list_max = np.maximum.reduceat(relative_weights, self._first)[self._term]
        starts, sizes = find_runs(self._term << self._shift | self._item // BLOCK_ITEMS)
        self._block_max = np.repeat(
            np.maximum.reduceat(relative_weights, starts), sizes
        )

    def search(self, queries: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the query, item and score of every match, given distinct (query, term) pairs."""
        n_queries = queries.max(initial=0) + 1
        matches = [(queries[:0], queries[:0], np.zeros(0))]
        cursors = self._first[terms]
        while len(cursors):
            queries, cursors = self._sorted_by_item(queries, cursors)
            pivot, next_item = self._pivots(queries, cursors, n_queries)
            active = np.flatnonzero(
                np.maximum(pivot[queries], self._item[cursors]) < self._end
            )
            queries = queries[active]
            cursors = cursors[active]

            up_to_pivot = np.flatnonzero(self._item[cursors] <= pivot[queries])
            query = queries[up_to_pivot]
            term = self._term[cursors[up_to_pivot]]
            block_end = (pivot // BLOCK_ITEMS + 1) * BLOCK_ITEMS
            block_cursors = self._advanced(
                cursors[up_to_pivot], block_end[query] - BLOCK_ITEMS
            )
            upper_bounds = self._block_max[block_cursors] * (
                self._item[block_cursors] < block_end[query]
            )
            is_candidate = (
                np.bincount(query, upper_bounds, n_queries) >= _THRESHOLD_SAFETY_FACTOR
            )

            to_score = np.flatnonzero(is_candidate[query])
            weights = self.weights(term[to_score], pivot[query[to_score]])
            scores = np.bincount(query[to_score], weights, n_queries)
            hits = np.flatnonzero(
                scores >= _THRESHOLD_SAFETY_FACTOR * self._thresholds[pivot]
            )
            matches.append((hits, pivot[hits], scores[hits]))

            target = np.where(is_candidate, pivot + 1, np.minimum(block_end, next_item))
            cursors[up_to_pivot] = self._advanced(block_cursors, target[query])
        return tuple(map(np.concatenate, zip(*matches, strict=True)))

    def _pivots(
        self, queries: np.ndarray, cursors: np.ndarray, n_queries: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's pivot and the item at its first cursor past the pivot.

        The pivot is the first item at which the summed posting list maxima reach the threshold.
        """
        starts, sizes = find_runs(queries)
        ends = starts + sizes
        active_queries = queries[starts]
        items = np.append(self._item[cursors], self._end)
        cumulative_bounds = np.append(0, np.cumsum(self._list_max[cursors]))
        pivot = np.full(n_queries, self._end)
        next_item = np.full(n_queries, self._end)
        positions = (
            np.searchsorted(
                cumulative_bounds, cumulative_bounds[starts] + _THRESHOLD_SAFETY_FACTOR
            )
            - 1
        )
        pivot[active_queries] = np.where(positions < ends, items[positions], self._end)
        keys = queries << self._shift | items[:-1]
        positions = np.searchsorted(
            keys, active_queries << self._shift | pivot[active_queries], "right"
        )
        next_item[active_queries] = np.where(
            positions < ends, items[positions], self._end
        )
        return pivot, next_item

    def _sorted_by_item(
        self, queries: np.ndarray, cursors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        by_item, rank = self._item_order
        keys = np.sort(queries << 32 | rank[cursors])
        return keys >> 32, by_item[keys & 0xFFFFFFFF]

    def _advanced(self, cursors: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Advance each cursor to the first posting at or after its item, usually one step away."""
        cursors = cursors + (self._item[cursors] < items)
        to_seek = np.flatnonzero(self._item[cursors] < items)
        cursors[to_seek] = self._seek(self._term[cursors[to_seek]], items[to_seek])
        return cursors

    def _seek(self, terms: np.ndarray, items: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._keys, terms << self._shift | items)

    @cached_property
    def _item_order(self) -> tuple[np.ndarray, np.ndarray]:
        by_item = np.argsort(self._item)
        return by_item, np.argsort(by_item)

    @cached_property
    def _dictionary(self) -> pd.Index:
        return pd.Index(self._terms)
