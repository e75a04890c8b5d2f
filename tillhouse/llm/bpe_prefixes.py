"""BPE encoding by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that encoding the pair's bytes yields the same two tokens. Every prefix of a piece therefore
has one possible last token: among the tokens that end there, the one that is compatible with the
last token of the preceding prefix. A suffix-matching automaton lists the tokens that end at each
byte, and the last tokens serve as back-pointers. Merges are never applied explicitly.
"""

import numpy as np
import pandas as pd

from tillhouse.llm.arrays import GOLDEN_RATIO_64, find_runs
from tillhouse.llm.bpe_vocabulary import NO_MERGE_RANK, MergeRule, Vocabulary

_MAX_VECTORIZED_BYTES = 256
_MEMO_BITS = 21


class SuffixAutomaton:
    """An Aho-Corasick automaton that finds the tokens ending at each byte of a text.

    All transitions are precomputed and stored in pages of 16 byte values each. A state shares its
    unmodified pages with the target of its failure link. ``longest`` maps each state to its longest
    matching token, and ``shorter`` maps each token to the next shorter token that is its suffix.
    """

    def __init__(self, vocabulary: Vocabulary):
        ids = {vocabulary.tokens[token]: token for token in vocabulary.origins}
        prefixes = sorted(
            {text[:end] for text in ids for end in range(len(text) + 1)}, key=len
        )
        state_ids = {prefix: state for state, prefix in enumerate(prefixes)}
        trie_edges = [
            (state_ids[p[:-1]], p[-1], ids.get(p, -1), len(p)) for p in prefixes[1:]
        ]
        trie_edges = np.array([(0, 0, -1, 0), *trie_edges])

        self._pages_of, self._pages = np.zeros((2, len(prefixes), 16), np.int32)
        self.longest = np.full(len(prefixes), -1)
        self.shorter = np.full(len(vocabulary.tokens), -1)
        failure_links = np.zeros(len(prefixes), np.int32)
        for first, count in np.transpose(find_runs(trie_edges[:, 3]))[1:]:
            states = np.arange(first, first + count)
            parent, byte, token, _ = trie_edges[states].T
            failure_links[states] = self.step(failure_links[parent], byte)
            slot = parent, byte >> 4
            self._pages[states] = self._pages[self._pages_of[slot]]
            self._pages_of[slot] = states
            self._pages[self._pages_of[slot], byte & 15] = states
            self._pages_of[states] = self._pages_of[failure_links[states]]
            inherited = self.longest[failure_links[states]]
            self.longest[states] = np.where(token >= 0, token, inherited)
            self.shorter[token[token >= 0]] = inherited[token >= 0]

    def step(self, state: np.ndarray | int, byte: np.ndarray | int) -> np.ndarray:
        return self._pages[self._pages_of[state, byte >> 4], byte & 15]


class PrefixEncoder:
    """Vectorized encoder that advances all pieces one byte per step.

    The rare long pieces are encoded individually.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._automaton = SuffixAutomaton(vocabulary)
        self._sizes = np.array([len(text) for text in vocabulary.tokens])
        rules = [
            vocabulary.origins.get(token, MergeRule())
            for token in range(len(self._sizes))
        ]
        self._origins = MergeRule(*np.array(rules).T.copy())
        self._merges = pd.Index(
            [left << 32 | right for left, right in vocabulary.ranks]
        )
        self._memo = np.full(1 << _MEMO_BITS, -1)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty pieces, returning the concatenated ids and each piece's offset."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        last_tokens = np.zeros(len(data), np.int64)
        is_end = np.zeros(len(data), bool)
        is_short = lengths <= _MAX_VECTORIZED_BYTES
        self._solve_in_step(
            data, last_tokens, is_end, starts[is_short], lengths[is_short]
        )
        for piece in map(slice, starts[~is_short], offsets[1:][~is_short]):
            self._solve_alone(
                *(memoryview(array[piece]) for array in (data, last_tokens, is_end))
            )
        ends = np.flatnonzero(is_end)
        return last_tokens[ends].astype(np.int32), np.searchsorted(ends, offsets)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorized ``Vocabulary.compatible``, with recent results cached in a hash table."""
        pairs = left << 32 | right
        slots = (pairs.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - _MEMO_BITS).view(
            np.int64
        )
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        entries[misses] = pairs[misses] << 1 | self._test_pairs(
            left[misses], right[misses]
        )
        self._memo[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _solve_in_step(
        self,
        data: np.ndarray,
        last_tokens: np.ndarray,
        is_end: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        automaton = self._automaton
        piece_idx = np.arange(len(starts))
        state = np.zeros(len(starts), np.int64)
        for offset in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths[piece_idx] > offset)
            piece_idx, pos = piece_idx[active], starts[piece_idx[active]] + offset
            state = automaton.step(state[active], data[pos])
            last_tokens[pos] = token = automaton.longest[state]
            to_check = np.flatnonzero(self._sizes[token] <= offset)
            pos, token = pos[to_check], token[to_check]
            while len(pos):
                prev_token = last_tokens[pos - self._sizes[token]]
                incompatible = np.flatnonzero(~self.compatible(prev_token, token))
                pos = pos[incompatible]
                token = automaton.shorter[token[incompatible]]
                last_tokens[pos] = token
        pos = starts + lengths - 1
        while len(pos):
            is_end[pos] = True
            pos = pos - self._sizes[last_tokens[pos]]
            pos, starts = pos[pos >= starts], starts[pos >= starts]

    def _solve_alone(
        self, data: memoryview, last_tokens: memoryview, is_end: memoryview
    ) -> None:
        automaton = self._automaton
        is_compatible = self._vocabulary.compatible
        sizes, state = memoryview(self._sizes), 0
        for pos, byte in enumerate(data):
            state = automaton.step(state, byte)
            token = automaton.longest.item(state)
            while sizes[token] <= pos and not is_compatible(
                last_tokens[pos - sizes[token]], token
            ):
                token = automaton.shorter.item(token)
            last_tokens[pos] = token
        pos = len(data) - 1
        while pos >= 0:
            is_end[pos] = True
            pos -= sizes[last_tokens[pos]]

    def _test_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rules = self._origins
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limit = NO_MERGE_RANK
        while len(pair_idx):
            rank = self._merges.get_indexer(left << 32 | right)
            is_compatible[pair_idx] = (rank < 0) | (rank >= rank_limit)
            left_rank = rules.rank[left]
            right_rank = rules.rank[right]
            unmerge_left = left_rank > right_rank
            is_active = is_compatible[pair_idx] & (unmerge_left | (right_rank >= 0))
            left = np.where(unmerge_left, rules.right[left], left)[is_active]
            right = np.where(unmerge_left, right, rules.left[right])[is_active]
            rank_limit = np.where(unmerge_left, left_rank, right_rank + 1)[is_active]
            pair_idx = pair_idx[is_active]
        return is_compatible
