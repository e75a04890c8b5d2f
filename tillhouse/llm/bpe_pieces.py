"""Pre-tokenization: splitting texts into pieces that a byte-level tokenizer encodes independently.

A piece is a run of letters, digits or other non-whitespace characters, with an optional leading
space; a run of whitespace, excluding its last character if one of those runs follows; a
contraction; or one of the tokenizer's added tokens.
"""

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.arrays import concat_ranges
from tillhouse.llm.words import CharacterClassTable

# Suffixes that can follow the apostrophe in a contraction.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# One example per character class: whitespace, letter, digit and other.
_CHAR_CLASS_EXAMPLES = "\ta0!"
_WHITESPACE = 0


def _classify_char(char: str) -> int:
    """Classify with the library's pre-tokenizer, as the result depends on its Unicode version."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        char_class
        for char_class, example in enumerate(_CHAR_CLASS_EXAMPLES)
        if len(split(example + char)) == 1
    )


_CHAR_CLASSES = CharacterClassTable(_classify_char)


def find_piece_offsets(
    data: np.ndarray, offsets: np.ndarray, added_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the starting byte offset of each piece in the UTF-8 texts, plus the end offset."""
    content = data.tobytes()
    chars = np.frombuffer(f"{content.decode()}\0\0\0".encode("utf-32-le"), "<u4")
    char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    added_spans = np.searchsorted(
        char_offsets, _find_added_token_spans(added_tokens, content, offsets)
    )
    is_boundary = np.zeros(len(chars), bool)
    is_boundary[np.searchsorted(char_offsets, offsets)] = is_boundary[added_spans] = (
        True
    )

    char_classes = _CHAR_CLASSES.of(chars)
    is_split = is_boundary | (char_classes != np.roll(char_classes, 1))
    is_last_whitespace = (char_classes == _WHITESPACE) & np.roll(
        is_split & ~is_boundary, -1
    )
    is_split = (is_split | is_last_whitespace) & ~np.roll(
        is_last_whitespace & (chars == ord(" ")), 1
    )

    apostrophes = np.flatnonzero(is_split & (chars == ord("'")))
    for suffix in _CONTRACTIONS:
        pos = apostrophes
        for step, letter in enumerate(suffix, start=1):
            pos = pos[(chars[pos + step] == ord(letter)) & ~is_boundary[pos + step]]
        is_split[pos + 1], is_split[pos + 1 + len(suffix)] = False, True
    starts, ends = added_spans.T
    is_split[concat_ranges(starts + 1, ends - starts - 1)] = False
    return char_offsets[np.flatnonzero(is_split)]


def _find_added_token_spans(
    added_tokens: Collection[bytes], content: bytes, offsets: np.ndarray
) -> np.ndarray:
    longest_first = sorted(added_tokens, key=len, reverse=True)
    pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
    text_bounds = pairwise(offsets.tolist())
    spans = [
        match.span()
        for bounds in text_bounds
        for match in pattern.finditer(content, *bounds)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)
