"""Language identification with string kernels.

Texts are compared with the blended-spectrum presence kernel: the number of shared character n-grams
of length one to four, normalized so that self-similarity is 1. A one-vs-rest kernel ridge
regression is fitted per language. The Nyström method restricts the solutions to a few hundred
landmark texts, so fitting only sums small matrices over the training examples.

Text is lowercased, and each run of non-letters is collapsed to one space. A long text would contain
n-grams of every language, so it is split into windows whose scores are averaged by length.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit, pmod, regexp_substr, xxhash64

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from tillhouse.llm.tasks import Columns, map_groups, stored, with_computed_columns
from tillhouse.llm.words import CharacterClassTable

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
WINDOW_CHARS = 1024
FEATURE_BITS = 15
MAX_LANGUAGES = 1024

# Regression scores sum to about 1 for text in a known language, and to far less otherwise.
_MIN_EVIDENCE = 0.5
_WINDOWS_PER_BATCH = 32
_EXAMPLES_PER_TASK = 512
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_OTHER, _MARK, _LETTER = range(3)
_CATEGORY_TO_CHAR_CLASS = {"M": _MARK, "L": _LETTER}
_CHAR_CLASSES = CharacterClassTable(
    lambda char: _CATEGORY_TO_CHAR_CLASS.get(unicodedata.category(char)[0], _OTHER)
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` has one column per language: the landmark features times their coefficients.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's top language and its fraction of the total positive score."""
        scores = np.zeros((len(texts), len(self.languages)))
        for text_idx, window_weight, presence, norm in _iter_window_batches(texts):
            np.add.at(
                scores,
                text_idx,
                presence @ self.weights * (window_weight / norm)[:, None],
            )
        scores = np.column_stack([np.zeros(len(texts)), scores])
        has_letter = scores.any(axis=1)
        evidence = scores.clip(min=0)
        scores[has_letter, 0] = -np.inf
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        return [
            predictions,
            evidence.max(axis=1) / evidence.sum(axis=1).clip(min=_MIN_EVIDENCE),
        ]


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_examples: int = 4_000,
    landmarks: int = 384,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on at most ``max_examples`` labelled texts, roughly balanced across languages.

    Examples are sampled by text hash, so the model does not depend on row order and duplicates
    count once. Rows with a null label or no letters are ignored; if no rows remain, the model has
    no languages.
    """
    labelled_df = docs.select(
        col(label_col).cast("string").alias("label"), col(text_col).alias("text")
    )
    label_counts = dict(
        labelled_df.dropna(subset="label")
        .groupBy("label")
        .count()
        .take(MAX_LANGUAGES + 1)
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} has more than {MAX_LANGUAGES} values")
    empty_model = LanguageModel((), np.zeros((1 << FEATURE_BITS, 0), np.float32))
    if not label_counts:
        return empty_model
    train_df = _sample_by_language(labelled_df, label_counts, max_examples)
    languages = tuple(
        sorted(row.label for row in train_df.select("label").distinct().collect())
    )
    basis = _build_landmark_features(train_df, max(landmarks, 4 * len(languages)))
    if not len(basis):
        return empty_model

    feature_idx = np.flatnonzero(basis.any(axis=0))
    basis = basis[:, feature_idx] / np.sqrt(
        basis.sum(axis=1, keepdims=True), dtype=np.float32
    )
    moments = _compute_kernel_moments(
        train_df, languages, feature_idx, basis, max_examples
    )
    regularized = moments[:, : len(basis)] + ridge * (
        basis @ basis.T + 1e-3 * np.eye(len(basis))
    )
    weights = np.zeros((1 << FEATURE_BITS, len(languages)), np.float32)
    weights[feature_idx] = basis.T @ np.linalg.solve(
        regularized, moments[:, len(basis) :]
    ).astype("f4")
    return LanguageModel(languages, weights)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` (0 to 1) columns.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has
    no languages. Ties go to the language that sorts first, and text in an unknown script scores
    near 0. Texts are never truncated, duplicate rows are preserved, and empty input returns an
    empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return with_computed_columns(
        docs, text_col, lambda texts: broadcast_model.value.predict(texts), schema
    )


def _sample_by_language(
    labelled_df: DataFrame, label_counts: dict[str, int], max_examples: int
) -> DataFrame:
    """Return a stratified sample; ``turn`` is a row's approximate hash rank within its language."""
    label_count = create_map(
        *(lit(value) for pair in label_counts.items() for value in pair)
    )[col("label")]
    approx_rank = (xxhash64("text") / 2.0**64 + 0.5) * label_count
    sampled_df = labelled_df.withColumn("turn", approx_rank).filter(
        col("turn") <= max_examples / len(label_counts)
    )
    valid_df = sampled_df.filter(col("text").rlike(r"\p{L}")).distinct()
    return stored(valid_df.orderBy("turn", "label").limit(max_examples))


def _build_landmark_features(train_df: DataFrame, n_landmarks: int) -> np.ndarray:
    """Return n-gram presence features for one window of each of the lowest-ranked examples."""
    window = regexp_substr("text", lit(rf"(?s)\p{{L}}.{{0,{WINDOW_CHARS // 2}}}"))
    rows = (
        train_df.select("turn", window.alias("text"))
        .orderBy("turn", "text")
        .take(n_landmarks)
    )
    texts = pa.array([row.text for row in rows], pa.string())
    feature_batches = [
        presence > 0 for _, _, presence, _ in _iter_window_batches(texts)
    ]
    return np.concatenate([np.zeros((0, 1 << FEATURE_BITS), bool), *feature_batches])


def _compute_kernel_moments(
    train_df: DataFrame,
    languages: tuple[str, ...],
    feature_idx: np.ndarray,
    basis: np.ndarray,
    max_examples: int,
) -> np.ndarray:
    """Compute [K'K | K'Y] for the window-by-landmark kernel matrix K and one-hot targets Y."""
    broadcast_landmarks = train_df.sparkSession.sparkContext.broadcast(
        np.packbits(basis > 0, axis=1)
    )

    def sum_moments(group: pa.Table) -> Columns:
        features = np.unpackbits(
            broadcast_landmarks.value, axis=1, count=len(feature_idx)
        ).astype(np.float32)
        features /= np.sqrt(features.sum(axis=1, keepdims=True))
        group = group.sort_by([("turn", "ascending"), ("label", "ascending")])
        targets = np.array(group["label"].to_pylist())[:, None] == np.array(languages)
        total = np.zeros((len(features), len(features) + len(languages)))
        for text_idx, window_weight, presence, norm in _iter_window_batches(
            group["text"]
        ):
            kernel = presence.take(feature_idx, axis=1) @ features.T / norm[:, None]
            total += (kernel.T * window_weight) @ np.column_stack(
                [kernel, targets[text_idx]]
            )
        return [group["part"][:1], [total.tobytes()]]

    n_partitions = -(-max_examples // _EXAMPLES_PER_TASK)
    keyed_df = train_df.withColumn("part", pmod(xxhash64("text"), lit(n_partitions)))
    sums_df = map_groups(
        keyed_df.repartition(n_partitions, "part"),
        ["part"],
        sum_moments,
        "part long, sum binary",
    )
    return sum(np.frombuffer(row.sum) for row in sorted(sums_df.collect())).reshape(
        len(basis), -1
    )


def _iter_window_batches(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of per-window (text index, length fraction, n-gram presence row, L2 norm)."""
    chars, lengths = _to_normalized_code_points(texts)
    n_windows = -(-lengths // WINDOW_CHARS)
    text_idx = lengths_to_segment_ids(n_windows)
    starts = (
        lengths_to_offsets(lengths)[text_idx]
        + concat_ranges(0, n_windows) * lengths[text_idx] // n_windows[text_idx]
    )
    sizes = np.diff(starts, append=len(chars))
    for batch_start in range(0, len(text_idx), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        presence = _build_ngram_presence_matrix(
            chars[starts[batch_start] :][: sizes[batch].sum()], sizes[batch]
        )
        norm = np.sqrt(np.einsum("ij->i", presence))
        yield text_idx[batch], sizes[batch] / lengths[text_idx[batch]], presence, norm


def _build_ngram_presence_matrix(chars: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a binary matrix of hashed n-gram features with one row per window."""
    presence = np.zeros(len(sizes) << FEATURE_BITS, bool)
    row_starts = lengths_to_segment_ids(sizes) << FEATURE_BITS
    ngram_hashes = np.zeros(len(chars) + 1, np.uint32)
    for offset in range(min(MAX_NGRAM_LENGTH, len(chars))):
        ngram_hashes = (ngram_hashes[:-1] + chars[offset:]) * _NGRAM_HASH_MULTIPLIER
        flat_idx = row_starts[offset:] + (ngram_hashes >> (32 - FEATURE_BITS))
        presence[flat_idx[row_starts[offset:] == row_starts[: len(ngram_hashes)]]] = (
            True
        )
    return presence.view(np.uint8).astype(np.float32).reshape(len(sizes), -1)


def _to_normalized_code_points(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to lowercase, space-delimited words and return code points and lengths.

    A text with no letters has length 0.
    """
    padded = [f" {(text or '').lower()} " for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in padded], np.int64)
    offsets = lengths_to_offsets(lengths)
    chars = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    char_classes = _CHAR_CLASSES.of(chars)
    in_word = char_classes >= _MARK
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[offsets[:-1]] = True
    keep_mask &= np.repeat(
        np.maximum.reduceat(char_classes, offsets[:-1]) == _LETTER, lengths
    )
    keep_idx = np.flatnonzero(keep_mask)
    return np.where(in_word, chars, ord(" "))[keep_idx], np.diff(
        np.searchsorted(keep_idx, offsets)
    )
