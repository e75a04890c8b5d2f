"""Vectorized word and word n-gram hashing for text batches, avoiding a Python object per word."""

import string
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_binary_column,
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a translation table that lowercases ASCII letters and maps separators to spaces."""
    replacements = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(), replacements.encode()
    )


WHITESPACE_SPLIT_TABLE = _build_translation_table(string.whitespace)
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    string.whitespace + string.punctuation
)


class CharacterClassTable:
    """A lazily populated lookup table from code point to the int8 class given by ``classify``."""

    def __init__(self, classify: Callable[[str], int]):
        self._kind_of = classify
        self._known = np.full(sys.maxunicode + 1, -1, np.int8)

    def of(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._known.take(code_points)
        cache_misses = np.flatnonzero(classes < 0)
        for code_point in np.unique(code_points[cache_misses]):
            self._known[code_point] = self._kind_of(chr(code_point))
        classes[cache_misses] = self._known[code_points[cache_misses]]
        return classes


def hash_words(
    texts: pa.Array | pa.ChunkedArray, split_table: bytes = WHITESPACE_SPLIT_TABLE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of each word, in order, and the word count of each text."""
    data, offsets = flatten_binary_column(texts)
    data = np.frombuffer(data.tobytes().translate(split_table), np.uint8)
    in_word = np.zeros(len(data) + 2, bool)
    np.not_equal(data, ord(" "), out=in_word[1:-1])
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    lengths = np.flatnonzero(is_boundary & in_word[:-1]) - starts

    blocks = sliding_uint64_view(data)
    head = blocks[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    hashes = mix64(head + lengths.view(np.uint64) * GOLDEN_RATIO_64)
    long_idx = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_idx] - 1) // 8
    word_idx = np.repeat(long_idx, tail_block_counts)
    tail_offsets = 8 * concat_ranges(1, tail_block_counts)
    tail = (
        blocks[starts[word_idx] + tail_offsets]
        & _LOW_BYTES[np.minimum(lengths[word_idx] - tail_offsets, 8)]
    )
    tail = mix64(tail - tail_offsets.view(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_idx] = mix64(
        hashes[long_idx]
        + np.add.reduceat(tail, lengths_to_offsets(tail_block_counts)[:-1])
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def hash_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ``width``-word shingle, in order, and the shingle count of each text.

    A text shorter than ``width`` yields one shingle of all its words, or none if it has no words.
    """
    offsets = lengths_to_offsets(word_counts)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    padded = np.concatenate([word_hashes, np.zeros(width, np.uint64)])
    rolling_hashes = np.zeros(len(word_hashes), np.uint64)
    text_hashes = np.zeros(len(word_counts), np.uint64)
    for step in range(width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[step : step + len(word_hashes)]
        completed_idx = np.flatnonzero(word_counts == step + 1)
        text_hashes[completed_idx] = rolling_hashes[offsets[completed_idx]]
    short_idx = np.flatnonzero(shingle_counts == 1)
    rolling_hashes[offsets[short_idx]] = text_hashes[short_idx]
    return (
        mix64(rolling_hashes[concat_ranges(offsets[:-1], shingle_counts)]),
        shingle_counts,
    )
