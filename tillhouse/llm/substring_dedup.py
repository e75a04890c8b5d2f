"""Exact substring deduplication across documents, using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes within one document. Its *anchor* (minimizer) is
the minimum hash of its half-length substrings, so equal windows have equal anchors, and adjacent
windows usually share one. A *snippet* is the text covered by a run of windows with the same anchor.

1. Count the anchors. A snippet with a unique anchor cannot contain a duplicate.
2. Partition the remaining snippets by anchor, so that equal windows land in the same shard.
3. Build a suffix array over each shard's snippets. Equal windows are adjacent in it, and all except
   those of the earliest document are returned as spans to remove.

Each block deduplicates its snippets before the shuffle. Boilerplate appears in many distinct
snippets and causes skew, so when an anchor has too many for one shard, they are split into single
windows and partitioned by window hash.
Hashes are only used for partitioning; windows are compared byte for byte.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_column,
    flatten_binary_column,
    sliding_uint64_view,
    to_list_column,
    merge_spans,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)
from tillhouse.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    KeyedAggregation,
    unpack_cells,
    pack_cells,
)
from tillhouse.llm.documents import expand_by_row_count
from tillhouse.llm.suffix_array import compute_lcp_array, build_suffix_array
from tillhouse.llm.tasks import Columns, map_groups

MIN_BYTES = 50

_WINDOWS_PER_SNIPPET = 128
_WINDOWS_PER_PASS = 1 << 15
_MAX_COUNT = np.iinfo(np.uint16).max
# This byte never occurs in valid UTF-8.
_SEPARATOR = 0xFF

_SPAN_DTYPE = np.dtype([("start", np.uint32), ("length", np.uint32)])
_SNIPPET_DTYPE = np.dtype([("doc_id", np.int64), *_SPAN_DTYPE.descr])


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that occur in a document with a lower id.

    Returns each row's ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte offsets, the
    ``kept`` bytes, and those bytes decoded as ``text``, where a partially removed character
    becomes U+FFFD. Matches are computed on the original input and never cross document boundaries.

    Null text is treated as empty. Duplicates within a document, or between rows with the same id,
    are retained. Rows with a null id are excluded from matching and returned intact. Texts are
    never truncated, other columns are ignored, and empty input produces empty output.
    """
    blocks = DocumentBlocks(docs, block_bytes)
    anchor_counts = KeyedAggregation(
        np.dtype(np.uint16),
        partial(_extract_snippets, window=min_bytes),
        _saturating_sums,
    )
    skew_threshold = min(2 + block_bytes // (2 * min_bytes), _MAX_COUNT)
    snippets = blocks.map_with_totals(
        anchor_counts,
        partial(
            _route_snippets_to_shards,
            window=min_bytes,
            shards=blocks.count,
            crowd=skew_threshold,
        ),
        "shard long, block long, snippets binary, texts binary",
    )
    search = partial(_search_shard, window=min_bytes)
    spans = map_groups(snippets, ["shard"], search, "block long, spans binary")
    schema = "doc_id long, rows long, n_bytes long, spans array<struct<start: long, end: long>>"
    deduplicated = blocks.map_with(spans, _remove_spans, f"{schema}, kept binary")
    return expand_by_row_count(deduplicated).withColumn(
        "text", make_valid_utf8(col("kept").cast("string"))
    )


def _hash_substrings(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes."""
    uint64_view = sliding_uint64_view(data)
    hashes = np.full(max(len(data) - width + 1, 0), GOLDEN_RATIO_64)
    for offset in range(0, width, 8):
        chunk = uint64_view[offset:][: len(hashes)]
        excess_bytes = offset + 8 - width
        hashes += chunk << 8 * excess_bytes if excess_bytes > 0 else chunk
        hashes ^= hashes >> 32
        hashes *= GOLDEN_RATIO_64
    return hashes


def _find_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor of every window in a byte string."""
    width = max((window - 1) // 2, 1)
    hashes = _hash_substrings(data, width)
    covered, hashes_per_window = 1, window - width + 1
    while covered < hashes_per_window:
        shift = min(covered, hashes_per_window - covered)
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
        covered = covered + shift
    return hashes


def _extract_snippets(
    block: pa.Table, window: int
) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Return a block's snippet anchors, a count of one for each, and the state used for routing."""
    data, offsets = flatten_binary_column(block["text"])
    run_starts = [offsets[:0]]
    run_anchors = [np.zeros(0, np.uint64)]
    for first in range(0, len(data) - window + 1, _WINDOWS_PER_PASS):
        anchors = _find_anchors(
            data[first : first + _WINDOWS_PER_PASS + window - 1], window
        )
        starts, lengths = find_runs(anchors)
        n_splits = -(-lengths // _WINDOWS_PER_SNIPPET)
        starts = np.repeat(starts, n_splits) + _WINDOWS_PER_SNIPPET * concat_ranges(
            0, n_splits
        )
        run_starts.append(first + starts)
        run_anchors.append(anchors[starts])
    run_starts = np.concatenate(run_starts)
    run_anchors = np.concatenate(run_anchors)

    has_id = block["doc_id"].is_valid().to_numpy()
    eligible_docs = np.flatnonzero(has_id & (np.diff(offsets) >= window))
    low = offsets[eligible_docs]
    high = offsets[eligible_docs + 1] - window + 1
    first = np.searchsorted(run_starts, low, "right") - 1
    counts = np.searchsorted(run_starts, high) - first
    run_idx = concat_ranges(first, counts)
    doc_idx = lengths_to_segment_ids(counts)
    snippets = np.empty(len(run_idx), _SNIPPET_DTYPE)
    snippets["doc_id"] = block["doc_id"].take(eligible_docs).to_numpy()[doc_idx]
    snippets["start"] = np.maximum(run_starts[run_idx], low[doc_idx])
    ends = (
        np.minimum(np.append(run_starts[1:], len(data))[run_idx], high[doc_idx])
        + window
        - 1
    )
    snippets["length"] = ends - snippets["start"]
    anchors = mix64(run_anchors[run_idx])
    return anchors, np.ones(len(run_idx), np.uint16), (data, anchors, snippets)


def _saturating_sums(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    sums = np.diff(lengths_to_offsets(counts)[np.append(starts, len(counts))])
    return sums.clip(max=_MAX_COUNT).astype(counts.dtype)


def _split_into_windows(
    data: np.ndarray, snippets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split snippets into single-window snippets and return ``(hashes, windows)``."""
    lengths = snippets["length"].astype(np.int64)
    counts = lengths - window + 1
    windows = np.repeat(snippets, counts)
    windows["start"], windows["length"] = (
        concat_ranges(snippets["start"], counts),
        window,
    )
    hashes = _hash_substrings(data[concat_ranges(snippets["start"], lengths)], window)
    return (
        mix64(hashes[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)]),
        windows,
    )


def _route_snippets_to_shards(
    block: pa.Table,
    counts: np.ndarray,
    state: tuple,
    window: int,
    shards: int,
    crowd: int,
) -> Columns:
    """Route the block's first occurrence of each snippet with a non-unique anchor to its shard.

    Occurrences in later documents are known duplicates. They skip the search by going to a
    negative shard id reserved for the block.
    """
    data, anchors, snippets = state
    repeated = np.flatnonzero((counts > 1) & (counts < crowd))
    hashes, windows = _split_into_windows(data, snippets[counts >= crowd], window)
    shard_ids = (np.append(anchors[repeated], hashes) % np.uint64(shards)).astype(
        np.int64
    )
    snippets = np.append(snippets[repeated], windows)
    texts = _extract_slices(
        data, snippets["start"], snippets["length"]
    ).dictionary_encode()
    content_ids = texts.indices.to_numpy()
    is_duplicate = (
        snippets["doc_id"]
        > _min_doc_id_by_content(snippets["doc_id"], content_ids)[content_ids]
    )

    candidates = np.flatnonzero(~is_duplicate)
    candidates = candidates[np.argsort(shard_ids[candidates], kind="stable")]
    target_shards, cells = pack_cells(shard_ids[candidates], snippets[candidates])
    text_bytes, offsets = flatten_binary_column(
        texts.dictionary.take(content_ids[candidates])
    )
    text_cells = to_binary_column(
        text_bytes, np.append(offsets[find_runs(shard_ids[candidates])[0]], offsets[-1])
    )
    return [
        np.append(target_shards, ~block["block"][0].as_py()),
        pa.repeat(block["block"][0], len(cells) + 1),
        pa.concat_arrays([cells, pa.array([snippets[is_duplicate].tobytes()])]),
        pa.concat_arrays([text_cells, pa.array([b""])]),
    ]


def _search_shard(shard: pa.Table, window: int) -> Columns:
    """Return, per block, the snippet spans that also occur in a document with a lower id."""
    snippets, offsets = unpack_cells(shard["snippets"], _SNIPPET_DTYPE)
    block_ids = np.repeat(shard["block"].to_numpy(), np.diff(offsets))
    starts = snippets["start"].astype(np.int64)
    lengths = snippets["length"].astype(np.int64)
    if shard["shard"][0].as_py() < 0:
        return pack_cells(block_ids, _build_spans(starts, lengths))

    texts = to_binary_column(
        flatten_binary_column(shard["texts"])[0], lengths_to_offsets(lengths)
    ).dictionary_encode()
    content_ids = texts.indices.to_numpy()
    min_doc_ids = _min_doc_id_by_content(snippets["doc_id"], content_ids)
    first_doc_ids, window_offsets = _find_first_occurrences(
        texts.dictionary, min_doc_ids, window
    )
    counts = lengths - window + 1
    snippet_idx = lengths_to_segment_ids(counts)
    is_duplicate = (
        first_doc_ids[concat_ranges(window_offsets[content_ids], counts)]
        < snippets["doc_id"][snippet_idx]
    )
    run_starts, run_lengths = find_runs(2 * snippet_idx + is_duplicate)
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    span_starts = (
        run_starts + (starts - lengths_to_offsets(counts)[:-1])[snippet_idx[run_starts]]
    )
    return pack_cells(
        block_ids[snippet_idx[run_starts]],
        _build_spans(span_starts, run_lengths + window - 1),
    )


def _find_first_occurrences(
    texts: pa.Array, doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest document id containing each window, and each text's first window index."""
    data, offsets = flatten_binary_column(texts)
    joined = np.insert(data, offsets[1:], _SEPARATOR)
    counts = np.diff(offsets) - window + 1
    starts = concat_ranges(offsets[:-1] + np.arange(len(texts)), counts)
    window_by_offset = np.full(len(joined), -1, np.int32)
    window_by_offset[starts] = np.arange(len(starts))

    sorted_windows = window_by_offset.take(build_suffix_array(joined))
    sorted_windows = sorted_windows[np.flatnonzero(sorted_windows >= 0)]
    group_starts = np.flatnonzero(
        compute_lcp_array(joined, starts[sorted_windows], window) < window
    )
    group_min_ids = np.minimum.reduceat(
        np.repeat(doc_ids, counts)[sorted_windows], group_starts
    )
    first_doc_ids = np.empty(len(starts), np.int64)
    first_doc_ids[sorted_windows] = np.repeat(
        group_min_ids, np.diff(group_starts, append=len(starts))
    )
    return first_doc_ids, lengths_to_offsets(counts)


def _remove_spans(block: pa.Table, received: pa.Table) -> Columns:
    data, offsets = flatten_binary_column(block["text"])
    spans, _ = unpack_cells(received["spans"], _SPAN_DTYPE)
    # Pad documents and spans by one byte so that adjacent spans merge only within a document.
    padded_offsets = offsets + np.arange(len(offsets))
    starts = spans["start"] + np.searchsorted(offsets, spans["start"], "right") - 1
    starts, ends = merge_spans(starts, starts + spans["length"] + 1)
    span_offsets = np.searchsorted(starts, padded_offsets)
    doc_idx = lengths_to_segment_ids(np.diff(span_offsets))
    lengths = ends - 1 - starts

    retained_bytes = np.delete(data, concat_ranges(starts - doc_idx, lengths))
    relative_starts = starts - padded_offsets[doc_idx]
    removed_spans = pa.StructArray.from_arrays(
        [relative_starts, relative_starts + lengths], ["start", "end"]
    )
    return [
        block["doc_id"],
        block["rows"],
        np.diff(offsets),
        to_list_column(removed_spans, np.diff(span_offsets)),
        to_binary_column(
            retained_bytes, offsets - lengths_to_offsets(lengths)[span_offsets]
        ),
    ]


def _extract_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract short, possibly overlapping slices of a byte string."""
    max_length = int(lengths.max(initial=1))
    rows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, max_length)), max_length
    )[starts]
    in_slice = np.arange(max_length, dtype=lengths.dtype) < lengths[:, None]
    return to_binary_column(rows[in_slice], lengths_to_offsets(lengths))


def _min_doc_id_by_content(doc_ids: np.ndarray, content: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(content.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, content, doc_ids.copy())
    return min_doc_ids


def _build_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    spans = np.empty(len(starts), _SPAN_DTYPE)
    spans["start"], spans["length"] = starts, lengths
    return spans
