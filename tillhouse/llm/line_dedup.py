"""Near-duplicate line removal using an exact set-similarity join.

1. Count word frequencies across the corpus to order each line's tokens from rare to common.
2. Drop exact duplicates, keeping the first, so a line that appears in every document is one row.
3. Emit postings for each line's rarest tokens. All postings of a token go to one task, where the
   length, positional and bitmap filters (see ``set_filters``) leave few candidates.
4. Fetch text for the candidates only and verify them in *cells*: candidate groups built around one
   line. The search for each line stops at its first earlier match.

A cluster of similar lines becomes one cell rather than a list of pairs. Large cells are verified in
parts, and only lines with no match in their own part are compared with the other parts. Any step
that would shuffle more bytes than the distinct lines occupy runs in multiple passes, each of which
releases its shuffle files.
"""

from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillhouse.llm.arrays import (
    flatten_list_column,
    to_list_column,
    merge_spans,
    lengths_to_segment_ids,
    concat_ranges,
)
from tillhouse.llm.blocks import unpack_cells, pack_cells
from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    join_document_results,
    select_keyed_text,
)
from tillhouse.llm.expressions import let
from tillhouse.llm.parts import hash_bucket, replicate_for_salted_join
from tillhouse.llm.set_filters import (
    BITMAP_WORDS,
    POSTING_DTYPE,
    WORD_SLOTS,
    JaccardFilters,
    PostingIndex,
    Prefixes,
    frequency_level,
    word_slots,
)
from tillhouse.llm.tasks import (
    ROW_BYTES,
    Columns,
    split_batches,
    map_chunks,
    map_groups,
    map_packs,
    ship_package,
    stored,
)
from tillhouse.llm.words import hash_words
from tillhouse.operators.frames import union_all
from tillhouse.operators.skew import salted_join
from tillhouse.operators.versions import first_per_key

MIN_PERCENT = 80
TASK_POSTINGS = 400_000
PART_BYTES = 1 << 18

_CANDIDATE_LIMIT = 4
_LEAST_PASS_BYTES = 256 << 20
_SLOTS_PER_ROW = 1 << 14
_BITMAP_COLUMNS = tuple(f"bitmap_{word}" for word in range(BITMAP_WORDS))
_LINE_KEY = (*DOCUMENT_KEY, "line_no")
_DUPLICATE_SCHEMA = "line long, doc_id long, text_hash long, line_no int"


def remove_repeated_lines(
    docs: DataFrame,
    min_percent: int = MIN_PERCENT,
    task_postings: int = TASK_POSTINGS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Remove near-duplicate lines from each row's ``text`` and add ``n_lines`` and ``n_removed``.

    Each line is treated as a set of words, split on ASCII whitespace with A-Z lowercased. A line is
    removed if its Jaccard similarity to any earlier input line, ordered by ``doc_id`` and then by
    position, is at least ``min_percent``. Blank lines are always kept.

    Null text stays null and has zero lines. Null IDs sort first. Rows with the same ID and text get
    the same result, and different texts with the same ID are ordered by hash. Other columns are
    preserved unless they share a name with an output column. Texts and lines are never truncated,
    and empty input gives empty output. ``task_postings`` and ``part_bytes`` only affect how the
    work is partitioned.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    filters = JaccardFilters(min_percent)
    levels = docs.sparkSession.sparkContext.broadcast(_compute_frequency_levels(docs))
    lines = _get_distinct_lines(docs, filters, levels, task_postings)
    pass_bytes = max(_estimate_shuffle_bytes(lines), _LEAST_PASS_BYTES)
    candidates = _join_line_texts(
        _assign_candidate_cells(lines, filters, task_postings, pass_bytes), lines, docs
    )
    verify = partial(_verify_candidates, filters=filters, levels=levels)
    duplicates = _find_verified_duplicates(candidates, verify, part_bytes, pass_bytes)
    duplicates = duplicates.withColumnRenamed("line_no", "repeat")

    line_numbers = (
        union_all([lines, duplicates])
        .select(*_LINE_KEY, "repeat")
        .repartition(*DOCUMENT_KEY)
    )
    retained_line_numbers = array_except(
        collect_list("line_no"), collect_list("repeat")
    )
    retained_by_doc = stored(
        line_numbers.groupBy(*DOCUMENT_KEY).agg(retained_line_numbers.alias("kept"))
    )
    return _rebuild_text(join_document_results(docs, retained_by_doc, "left"))


def _compute_frequency_levels(docs: DataFrame) -> np.ndarray:
    """Compute the corpus-wide word frequency level for each of a fixed number of hash slots.

    Hash collisions inflate frequencies, which costs time but never causes a missed match.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(WORD_SLOTS, np.int64)
        for chunk in split_batches(batches):
            np.add.at(counts, word_slots(hash_words(chunk["text"])[0]), 1)
        yield _encode_counts(counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _encode_counts(_decode_counts(batches))

    ship_package(docs.sparkSession)
    schema = "stripe long, counts binary"
    partial_counts = docs.select("text").mapInArrow(count_words, schema)
    totals = partial_counts.repartition("stripe").mapInArrow(merge_counts, schema)
    return frequency_level(_decode_counts(totals.toArrow().to_batches()))


def _encode_counts(counts: np.ndarray) -> pa.RecordBatch:
    """Pack each non-zero count with its slot in the low bits, one row per stripe of slots."""
    slots = np.flatnonzero(counts)
    stripes = pack_cells(slots // _SLOTS_PER_ROW, counts[slots] * WORD_SLOTS + slots)
    return pa.record_batch(list(stripes), names=["stripe", "counts"])


def _decode_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros(WORD_SLOTS, np.int64)
    for batch in batches:
        for chunk in split_batches([batch], "counts"):
            packed, _ = unpack_cells(chunk["counts"], counts.dtype)
            np.add.at(counts, packed % WORD_SLOTS, packed // WORD_SLOTS)
    return counts


def _get_distinct_lines(
    docs: DataFrame, filters: JaccardFilters, levels: Broadcast, task_postings: int
) -> DataFrame:
    """Return the first occurrence of each non-blank line, with a ``line`` ID and its prefix.

    The prefix is split into ``rare`` and ``common`` tokens. The postings of a common token might
    not fit in one task.
    """
    common_level = frequency_level(task_postings)

    def extract_line_features(rows: pa.RecordBatch) -> Iterator[Columns]:
        doc_lines = pc.split_pattern(
            rows["text"].cast(pa.binary()).fill_null(b""), b"\n"
        )
        texts = doc_lines.flatten()
        line_counts = doc_lines.value_lengths().to_numpy()
        tokens, lengths, sizes, bitmaps = filters.prefixes(texts, levels.value)
        is_common = tokens >> 56 >= common_level
        common_counts = np.bincount(
            lengths_to_segment_ids(lengths)[is_common], minlength=len(texts)
        )
        columns = [
            pa.array(map(xxhash.xxh3_128_digest, texts.to_numpy(zero_copy_only=False))),
            *rows.select(DOCUMENT_KEY)
            .take(lengths_to_segment_ids(line_counts))
            .columns,
            pc.binary_length(texts),
            *map(
                pa.array,
                (concat_ranges(0, line_counts), sizes, *bitmaps.view(np.int64).T),
            ),
            to_list_column(
                tokens[~is_common].astype(np.int32), lengths - common_counts
            ),
            to_list_column(tokens[is_common].astype(np.int32), common_counts),
        ]
        yield [column.filter(sizes > 0) for column in columns]

    schema = (
        "digest binary, doc_id long, text_hash long, bytes int, line_no int, size int, "
        f"{' long, '.join(_BITMAP_COLUMNS)} long, rare array<int>, common array<int>"
    )
    lines = map_chunks(select_keyed_text(docs), extract_line_features, schema)
    distinct_lines = first_per_key(
        lines, ["digest"], [col(name) for name in _LINE_KEY]
    ).drop("digest")
    # Rows are sorted by digest, so a retried task assigns the same IDs.
    return stored(distinct_lines.withColumn("line", monotonically_increasing_id()))


def _estimate_shuffle_bytes(lines: DataFrame) -> int:
    """Estimate the shuffle size of these rows in bytes, including their text."""
    return lines.agg(F.sum(col("bytes").cast("long") + ROW_BYTES)).first()[0] or 0


def _materialize_in_passes(
    total_bytes: int, pass_bytes: int, build_pass: Callable[[int, int], DataFrame]
) -> DataFrame:
    """Materialize each ``build_pass(pass_index, num_passes)`` and union the results.

    Passes run sequentially, so only one shuffle is on disk at a time.
    """
    num_passes = max(-(-total_bytes // pass_bytes), 1)
    return union_all(
        [stored(build_pass(pass_index, num_passes)) for pass_index in range(num_passes)]
    )


def _assign_candidate_cells(
    lines: DataFrame, filters: JaccardFilters, task_postings: int, pass_bytes: int
) -> DataFrame:
    """Assign ``cells`` to each candidate ``line`` so that any two similar lines share a cell.

    Common words seldom appear in a prefix, so their actual postings are counted. Only hot tokens,
    with too many postings for one task, become cells without filtering. There are fewer hot tokens
    than buckets.
    """
    num_postings = lines.agg(F.sum(size("rare") + size("common"))).first()[0] or 1
    num_buckets = -(-num_postings // task_postings)
    token_counts = (
        lines.select(explode("common").alias("token")).groupBy("token").count()
    )
    hot_tokens = [
        row.token for row in token_counts.filter(col("count") > task_postings).collect()
    ]
    prefixes = lines.select(
        "line", "size", *_BITMAP_COLUMNS, concat("rare", "common").alias("tokens")
    )

    def find_pass_candidates(pass_index: int, num_passes: int) -> DataFrame:
        def emit_postings(rows: pa.RecordBatch) -> Iterator[Columns]:
            bitmaps = np.column_stack(
                [rows[name].to_numpy() for name in _BITMAP_COLUMNS]
            )
            batch_prefixes = Prefixes(
                *flatten_list_column(rows["tokens"]), rows["size"].to_numpy(), bitmaps
            )
            postings = filters.postings(batch_prefixes, rows["line"].to_numpy())
            bucket = postings["token"] % num_buckets
            selected = np.flatnonzero(
                (bucket % num_passes == pass_index)
                & ~np.isin(batch_prefixes.tokens, hot_tokens)
            )
            yield pack_cells(bucket[selected], postings.take(selected))

        postings = map_chunks(
            prefixes, emit_postings, "bucket long, postings binary", "tokens"
        )
        find_candidates = partial(_find_bucket_candidates, filters=filters)
        return map_groups(
            postings, ["bucket"], find_candidates, "cell long, line long, needed long"
        )

    hits = _materialize_in_passes(
        num_postings * POSTING_DTYPE.itemsize, pass_bytes, find_pass_candidates
    )
    has_enough_hits = (count("*") >= F.min("needed")).alias("is_met")
    candidates = hits.groupBy("cell", "line").agg(has_enough_hits).filter("is_met")
    line_cell_members = candidates.select(
        "cell", explode(array("cell", "line")).alias("line")
    )
    # Line IDs are non-negative, so the negative cell IDs of hot tokens cannot collide with them.
    tokens = lines.select(explode("common").alias("token"), "line")
    token_cell = (col("token").cast("long") - 2**31).alias("cell")
    token_cell_members = tokens.filter(col("token").isin(hot_tokens)).select(
        token_cell, "line"
    )
    members = line_cell_members.union(token_cell_members)
    return stored(members.groupBy("line").agg(collect_set("cell").alias("cells")))


def _find_bucket_candidates(bucket: pa.Table, filters: JaccardFilters) -> Columns:
    """Assign each line to the cell of each candidate match, with the required prefix hit count.

    A posting stops searching once it exceeds ``_CANDIDATE_LIMIT``. Overflowing postings whose
    ranges overlap are merged into one cell, along with their candidates. Lines that only share the
    token are excluded.
    """
    index = PostingIndex(unpack_cells(bucket["postings"], POSTING_DTYPE)[0], filters)
    is_active = np.ones(len(index.line), bool)
    candidate_counts = np.zeros(len(index.line), np.int64)
    pairs = [np.zeros((2, 0), np.int64)]
    for left, right in index.candidates(is_active):
        np.add.at(candidate_counts, left, 1)
        is_active[left] = candidate_counts[left] <= _CANDIDATE_LIMIT
        pairs.append(np.stack([left, right])[:, is_active[left]])
    pairs = np.concatenate(pairs, axis=1)
    left, right = pairs[:, is_active[pairs[0]]]
    required_hits = filters.hits_needed(np.minimum(index.size[left], index.size[right]))

    overflow = np.flatnonzero(~is_active)
    starts, ends = merge_spans(
        index.low[overflow], np.maximum(index.high[overflow], overflow + 1)
    )
    cell_ids = np.minimum.reduceat(
        index.line[overflow], np.searchsorted(overflow, starts)
    )
    span_indices = concat_ranges(starts, ends - starts)
    members = np.append(
        overflow, index.partners_of(overflow, span_indices[is_active[span_indices]])
    )
    return [
        np.append(
            index.line[right], cell_ids[np.searchsorted(starts, members, "right") - 1]
        ),
        index.line[np.append(left, members)],
        np.append(required_hits, np.ones_like(members)),
    ]


def _join_line_texts(
    candidates: DataFrame, lines: DataFrame, docs: DataFrame
) -> DataFrame:
    """Return one row per ``cell`` and ``line``, with the line's key, ``bytes`` and ``text``."""
    keyed_candidates = candidates.join(
        lines.select("line", *_LINE_KEY, "bytes"), "line"
    )
    line_refs = collect_list(struct("line", "line_no", "bytes", "cells")).alias(
        "wanted"
    )
    joined_docs = join_document_results(
        docs.select("doc_id", "text"),
        keyed_candidates.groupBy(*DOCUMENT_KEY).agg(line_refs),
        "inner",
    )

    def attach_text(texts: Column) -> Column:
        return transform(
            "wanted", lambda ref: ref.withField("text", texts[ref["line_no"]])
        )

    distinct_docs = joined_docs.dropDuplicates(["identity"])
    line_texts = distinct_docs.select(
        "identity.*", inline(let(split("row.text", "\n"), attach_text))
    )
    cell = explode("cells").alias("cell")
    return stored(line_texts).select(cell, "line", *_LINE_KEY, "bytes", "text")


def _find_verified_duplicates(
    candidates: DataFrame, verify: partial, part_bytes: int, pass_bytes: int
) -> DataFrame:
    """Return every ``line`` that is similar to an earlier line in any of its cells."""

    def verify_in_passes(
        rows: DataFrame, group_keys: list[str], pass_keys: list[str]
    ) -> DataFrame:
        def build_pass(pass_index: int, num_passes: int) -> DataFrame:
            in_pass = pmod(F.hash(*pass_keys), lit(num_passes)) == pass_index
            return map_packs(
                rows.filter(in_pass), group_keys, verify, _DUPLICATE_SCHEMA
            )

        return _materialize_in_passes(
            _estimate_shuffle_bytes(rows), pass_bytes, build_pass
        )

    def count_splits_per_cell(rows: DataFrame, output_col: str) -> DataFrame:
        num_splits = ceil(F.sum("bytes") / part_bytes)
        return rows.groupBy("cell").agg(least(num_splits, count("*")).alias(output_col))

    part_counts = stored(count_splits_per_cell(candidates, "parts").filter("parts > 1"))
    with_part_counts = salted_join(candidates, part_counts, ["cell"], "left").fillna(
        {"parts": 1}
    )
    partitioned = with_part_counts.withColumns(
        {"part": hash_bucket("parts", "line"), "is_open": lit(True)}
    )
    duplicates = verify_in_passes(partitioned, ["cell", "part"], pass_keys=["cell"])
    if part_counts.isEmpty():
        return duplicates

    large_cell_rows = partitioned.filter("parts > 1")
    unmatched = stored(large_cell_rows.join(duplicates, "line", "left_anti"))
    probe_split_counts = count_splits_per_cell(unmatched, "visits")
    build_df, probe_df = (
        salted_join(rows, probe_split_counts, ["cell"])
        for rows in (large_cell_rows, unmatched)
    )
    replicated = replicate_for_salted_join(build_df, probe_df, "line").withColumn(
        "is_open", col("is_visitor")
    )
    salted_keys = ["cell", "part", "visit"]
    return duplicates.union(
        verify_in_passes(replicated, salted_keys, pass_keys=salted_keys)
    )


def _verify_candidates(
    lines: pa.Table, filters: JaccardFilters, levels: Broadcast
) -> Columns:
    """Self-join ``lines`` and return those flagged ``is_open`` that match an earlier line."""
    is_active = pc.is_in(
        lines["line"], lines["line"].filter(lines["is_open"]).combine_chunks()
    )
    _, distinct_indices = np.unique(lines["line"].to_numpy(), return_index=True)
    lines = (
        lines.drop_columns("is_open")
        .append_column("is_open", is_active)
        .take(distinct_indices)
    )
    lines = lines.sort_by(
        [(name, "ascending") for name in _LINE_KEY], null_placement="at_start"
    )
    texts = lines["text"].cast(pa.binary()).to_numpy()

    @cache
    def get_word_set(line: int) -> frozenset[bytes]:
        return frozenset(texts[line].lower().split())

    prefixes = filters.prefixes(lines["text"], levels.value)
    index = PostingIndex(filters.postings(prefixes, np.arange(len(lines))), filters)
    is_active = lines["is_open"].to_numpy()[index.line]
    is_duplicate = np.zeros(len(lines), bool)
    for left, right in index.candidates(is_active):
        pairs = np.divmod(
            np.unique(index.line[left] * len(lines) + index.line[right]), len(lines)
        )
        for line, earlier_line in zip(*map(np.ndarray.tolist, pairs), strict=True):
            if not is_duplicate[line]:
                overlap = len(get_word_set(line) & get_word_set(earlier_line))
                union_size = (
                    len(get_word_set(line)) + len(get_word_set(earlier_line)) - overlap
                )
                is_duplicate[line] = 100 * overlap >= filters.percent * union_size
        is_active &= ~is_duplicate[index.line]
    return lines.select(["line", *_LINE_KEY]).filter(is_duplicate).columns


def _rebuild_text(rows: DataFrame) -> DataFrame:
    """Rebuild the text of each ``row`` from its ``kept`` line numbers and its blank lines."""

    def rebuild_row(lines: Column) -> Column:
        blank_indices = array_compact(
            transform(lines, lambda line, i: when(~line.rlike(r"\S"), i))
        )
        retained_indices = sort_array(concat(blank_indices, coalesce("kept", array())))
        num_lines = coalesce(array_size(lines), lit(0)).cast("long")
        return let(
            transform(retained_indices, lambda i: lines[i]),
            lambda retained_lines: col("row")
            .withField("text", array_join(retained_lines, "\n"))
            .withField("n_lines", num_lines)
            .withField(
                "n_removed", num_lines - coalesce(array_size(retained_lines), lit(0))
            ),
        )

    return rows.select(inline(transform(array(split("row.text", "\n")), rebuild_row)))
