import json
import os
import struct
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_near_duplicates,
    with_conflicting_columns,
)
from tillhouse.llm import bpe
from tillhouse.llm.bpe_prefixes import PrefixEncoder
from tillhouse.llm.bpe_vocabulary import DEFAULT_FILE, Vocabulary
from tillhouse.operators.frames import create_literal_df

FOLDER = Path(os.environ["TOKENIZER_DIR"])
REFERENCE_TOKENIZER = Tokenizer.from_file(str(FOLDER / DEFAULT_FILE))
TOKENIZER = bpe.Tokenizer()

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x1c",
    "\x85",
    "'s",
    "'LL",
    "'",
    "'ll",
    "re",
]
FRAGMENTS += ["0", "42", "'d", "'ve", "'m", "'t", "½", "\u0558"]
FRAGMENTS += [
    "a",
    "aaa",
    "the",
    "ing",
    "é",
    "日本",
    "🙂",
    "=",
    "...",
    "<|endoftext|>",
    "<|end",
]


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
)
def test_token_ids_match_reference_tokenizer(texts):
    ids, counts = TOKENIZER.encode(pa.array(texts, pa.string()))
    expected = [
        REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_pair_is_compatible_iff_retokenization_preserves_it():
    token_strings = [
        REFERENCE_TOKENIZER.id_to_token(token_id) for token_id in range(0, 50_000, 397)
    ]
    token_strings += ["a", "aa", "aaaa", "=", "==", "===", "====", "0", "00", "000"]
    pairs = [
        [*map(REFERENCE_TOKENIZER.token_to_id, pair)]
        for pair in product(token_strings, repeat=2)
    ]
    retokenized = [
        REFERENCE_TOKENIZER.model.tokenize(left + right)
        for left, right in product(token_strings, repeat=2)
    ]
    expected = [
        [t.id for t in tokens] == pair
        for tokens, pair in zip(retokenized, pairs, strict=True)
    ]
    vocabulary = Vocabulary()
    assert [vocabulary.compatible(*pair) for pair in pairs] == expected
    assert PrefixEncoder(vocabulary).compatible(*np.array(pairs).T).tolist() == expected


def test_all_rows_round_trip_without_truncation(spark):
    texts = [
        *generate_near_duplicates(4, 20, 5, [5, 300]),
        *EDGE_CASE_TEXTS * 2,
        "ab" * 100_000,
        " " * 50_000,
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "ids"
    )
    decoded_rows = bpe.decode(bpe.encode(docs)).collect()
    for text, row, packed_row in zip(
        texts, decoded_rows, bpe.round_trip(docs).collect(), strict=True
    ):
        ids = REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids
        assert (row.text, row.ids, row.decoded, row["a.b"]) == (
            text,
            ids,
            text or "",
            "own",
        )
        assert packed_row[-3:] == (
            len(ids),
            struct.pack(f"<{len(ids)}I", *ids),
            text or "",
        )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    malformed_ids = REFERENCE_TOKENIZER.encode("a🙂").ids[:-1] + [50256, 99_999]
    ids_df = create_literal_df(
        spark, [(malformed_ids,), ([-1, None, 64],), (None,)], "ids array<int>"
    )
    expected = [
        REFERENCE_TOKENIZER.decode(malformed_ids, skip_special_tokens=False),
        "a",
        "",
    ]
    assert [row.decoded for row in bpe.decode(ids_df).collect()] == expected


def test_empty_table(spark):
    assert bpe.round_trip(documents(spark, [])).collect() == []


def test_rejects_incompatible_vocabularies(tmp_path):
    with pytest.raises(ValueError, match="only byte-level"):
        Vocabulary(str(FOLDER / "word_bpe_49k.json"))
    tokenizer_config = json.loads(REFERENCE_TOKENIZER.to_str())
    tokenizer_config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="does not follow"):
        Vocabulary(str(tmp_path / "reversed.json"))
