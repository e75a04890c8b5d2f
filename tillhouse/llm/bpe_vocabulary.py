"""The tokens and merges of a byte-level BPE tokenizer, read from its ``tokenizer.json``."""

import json
import os
from pathlib import Path
from typing import NamedTuple

from tokenizers.pre_tokenizers import ByteLevel

DEFAULT_FILE = "byte_bpe_50k.json"

NO_MERGE_RANK = (1 << 31) - 1


class MergeRule(NamedTuple):
    """The merge that produces a token. Single-byte tokens precede all merges and have rank -1."""

    rank: int = -1
    left: int = 0
    right: int = 0


class Vocabulary:
    """A byte-level BPE vocabulary and its merge rules.

    ``tokens`` maps ids to bytes, and ``added`` maps added tokens such as ``<|endoftext|>`` to ids.
    ``origins`` maps each token that BPE can produce to its merge rule, and ``ranks`` maps each
    mergeable pair to its rank.
    """

    def __init__(self, path: str | None = None):
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        config = json.loads(file.read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        ids = config["model"]["vocab"]
        unicode_to_byte = _build_unicode_to_byte_map()
        self.added = {
            entry["content"].encode(): entry["id"] for entry in config["added_tokens"]
        }
        self.tokens = [b""] * (max([*ids.values(), *self.added.values()]) + 1)
        for token, token_id in ids.items():
            self.tokens[token_id] = token.translate(unicode_to_byte).encode(
                "latin-1", "replace"
            )
        for content, token_id in self.added.items():
            self.tokens[token_id] = content

        self.ranks: dict[tuple[int, int], int] = {}
        self.origins = {ids[token]: MergeRule() for token in ByteLevel.alphabet()}
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ids[left], ids[right]
            if not (self.origins.keys() >= set(pair) and self.compatible(*pair)):
                raise ValueError(
                    f"merge {rank} of {file} does not follow from the earlier ones"
                )
            self.ranks[pair] = rank
            self.origins[ids[left + right]] = MergeRule(rank, *pair)

    def compatible(self, left: int, right: int) -> bool:
        """Return whether encoding the two tokens' concatenated bytes yields the same two tokens.

        Merges along their boundary are undone in reverse rank order. The tokens are incompatible
        if, at any step, the pair spanning the boundary would have merged before the merge just
        undone. Ties in rank go to the leftmost merge.
        """
        rank_limit = NO_MERGE_RANK
        while self.ranks.get((left, right), NO_MERGE_RANK) >= rank_limit:
            left_rule = self.origins[left]
            right_rule = self.origins[right]
            if left_rule.rank > right_rule.rank:
                left, rank_limit = left_rule.right, left_rule.rank
            elif right_rule.rank >= 0:
                right = right_rule.left
                rank_limit = right_rule.rank + 1
            else:
                return True
        return False


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map the file's placeholder characters to the unprintable bytes they represent."""
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, start=256))


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(
            "only byte-level BPE without normalising or stripping is supported"
        )
