"""Byte-level BPE encoding and decoding, producing the same ids as the ``tokenizers`` library.

Every operator here is a row-wise map with no shuffle. Input columns are preserved unless an output
column has the same name. Null texts and token lists are treated as empty, texts are never
truncated, duplicate rows are kept and empty input gives empty output. The vocabulary file defaults
to ``byte_bpe_50k.json`` in the directory set by ``TOKENIZER_DIR``.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    to_binary_column,
    flatten_binary_column,
    to_list_column,
    lengths_to_offsets,
)
from tillhouse.llm.bpe_pieces import find_piece_offsets
from tillhouse.llm.bpe_prefixes import PrefixEncoder
from tillhouse.llm.bpe_vocabulary import Vocabulary
from tillhouse.llm.tasks import Columns, with_computed_columns

# Each distinct piece is encoded once per chunk, so larger chunks are more efficient.
_CHUNK_BYTES = 2 << 20


class Tokenizer:
    """Batch encoder and decoder. Large lookup tables are built lazily in the tasks that use it."""

    def __init__(self, vocabulary_file: str | None = None):
        self._vocabulary = Vocabulary(vocabulary_file)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        (data, offsets), added_tokens = (
            flatten_binary_column(texts),
            self._vocabulary.added,
        )
        piece_offsets = find_piece_offsets(data, offsets, added_tokens)
        # Prepend the added tokens so that they get the first dictionary indices.
        all_pieces = pa.concat_arrays(
            [
                pa.array(list(added_tokens), pa.binary()),
                to_binary_column(data, piece_offsets),
            ]
        )
        pieces = all_pieces.dictionary_encode()
        ids, starts = self._encoder.encode(
            *flatten_binary_column(pieces.dictionary[len(added_tokens) :])
        )
        ids = np.append(np.array(list(added_tokens.values()), np.int32), ids)
        encoded = to_binary_column(
            ids, np.append(np.arange(len(added_tokens)), len(added_tokens) + starts)
        )
        packed, ends = flatten_binary_column(
            encoded.take(pieces.indices[len(added_tokens) :])
        )
        return (
            packed.view(np.int32),
            np.diff(ends[np.searchsorted(piece_offsets, offsets)]) // 4,
        )

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Decode each id sequence. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        unknown_id = len(self._vocabulary.tokens)
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data, ends = flatten_binary_column(self._token_bytes.take(lookup_ids))
        texts = to_binary_column(data, ends[lengths_to_offsets(counts)]).to_pylist()
        return [text.decode(errors="replace") for text in texts]

    @cached_property
    def _encoder(self) -> PrefixEncoder:
        return PrefixEncoder(self._vocabulary)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        return pa.array([*self._vocabulary.tokens, b""], pa.large_binary())


def encode(
    docs: DataFrame, vocabulary_file: str | None = None, text: str = "text"
) -> DataFrame:
    """Add the token ``ids`` of each text, without truncating it or inserting special tokens.

    Special tokens that appear literally in the text are recognised.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(Tokenizer(vocabulary_file))

    def encode_batch(texts: pa.Array) -> Columns:
        return [to_list_column(*tokenizer.value.encode(texts))]

    return with_computed_columns(
        docs, text, encode_batch, "ids array<int>", _CHUNK_BYTES
    )


def decode(
    encoded: DataFrame, vocabulary_file: str | None = None, ids: str = "ids"
) -> DataFrame:
    """Add the ``decoded`` text of each id list, including special tokens. Null ids are skipped."""
    tokenizer = encoded.sparkSession.sparkContext.broadcast(Tokenizer(vocabulary_file))

    def decode_batch(id_lists: pa.Array) -> Columns:
        tokens = id_lists.flatten().fill_null(-1)
        counts = id_lists.value_lengths().fill_null(0)
        return [tokenizer.value.decode(tokens.to_numpy(), counts.to_numpy())]

    return with_computed_columns(encoded, ids, decode_batch, "decoded string")


def round_trip(
    docs: DataFrame, vocabulary_file: str | None = None, text: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, to validate training shards as they are built.

    Adds ``n_tokens``, the ``packed_ids`` as little-endian unsigned 32-bit integers, and the text
    ``decoded`` from them.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(Tokenizer(vocabulary_file))

    def round_trip_batch(texts: pa.Array) -> Columns:
        ids, counts = tokenizer.value.encode(texts)
        packed = to_binary_column(ids.astype("<u4"), lengths_to_offsets(counts))
        return [counts, packed, tokenizer.value.decode(ids, counts)]

    schema = "n_tokens long, packed_ids binary, decoded string"
    return with_computed_columns(docs, text, round_trip_batch, schema, _CHUNK_BYTES)
