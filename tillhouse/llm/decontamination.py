"""Benchmark decontamination: finding documents that leak test items.

Each document is split into overlapping passages, and each passage queries a BM25 index of the
items. An item's threshold is the minimum score over its runs of ``run_words`` words, or the score
of its whole question if that is shorter, so no passage quoting that much is missed. An edited or
fragmented copy can score far lower, so a prefix filter also matches documents on each question's
rarest n-grams, at least one of which occurs in any qualifying overlap. Candidate pairs from both
sources are then verified by counting the question and answer n-grams that the document contains.

Case and ASCII punctuation are ignored. The index is broadcast, so documents are not shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    slices_by_weight,
)
from tillhouse.llm.documents import select_keyed_text, exclude_documents
from tillhouse.llm.tasks import ROW_BYTES, Columns, map_chunks, stored
from tillhouse.llm.wand import Bm25Index, CorpusStatistics
from tillhouse.llm.words import PUNCTUATION_SPLIT_TABLE, hash_shingles, hash_words
from tillhouse.operators.frames import union_all

INDEX_BYTES = 8 << 20

_WORDS_PER_SEARCH = 1 << 17
_LEAK_SCHEMA = (
    "doc_id long, text_hash long, item_id long, score double, question_overlap double, "
    "answer_overlap double, shared_runs long"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging an item as leaked.

    A document leaks an item if it contains ``run_words`` consecutive words of the item, or at least
    ``min_overlap`` of the question's n-grams of ``gram_words`` words. The overlap check applies
    only to questions with at least ``min_question_words`` words.
    """

    run_words: int = 13
    gram_words: int = 3
    min_overlap: float = 0.6
    min_question_words: int = 5


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return one row for each pair of a ``docs`` row and an ``items`` row that it leaks.

    ``items`` has ``item_id``, ``question`` and, optionally, ``answer``. The result has ``doc_id``,
    ``item_id``, the best passage's BM25 ``score``, ``question_overlap`` and ``answer_overlap``
    (null if that field has no words), and the number of ``shared_runs``. Null texts match nothing,
    null ids are preserved, and other columns are ignored. Texts are never truncated, and the
    result is empty if either input is empty.

    Each index is limited to roughly ``index_bytes`` of text. A larger benchmark is partitioned, and
    the documents are scanned once per partition. Document frequencies and the average length are
    computed over the whole benchmark, so the result does not depend on the partitioning.
    """
    return _find_distinct_leaks(docs, items, rule, index_bytes).drop("text_hash")


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_leaks`` flags, preserving all columns."""
    return exclude_documents(docs, _find_distinct_leaks(docs, items, rule, index_bytes))


def _find_distinct_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule, index_bytes: int
) -> DataFrame:
    answer = col("answer") if "answer" in items.columns else lit("")
    items = items.select(
        col("item_id").cast("long"), "question", answer.alias("answer")
    )
    items = items.fillna("")
    total_bytes = items.agg(
        F.sum(octet_length(concat("question", "answer")) + ROW_BYTES)
    ).first()[0]
    num_partitions = -(-(total_bytes or 1) // index_bytes)
    items = items.withColumn(
        "part", pmod(xxhash64(*items.columns), lit(num_partitions))
    )

    def find_partition_leaks(
        partition_id: int, statistics: CorpusStatistics | None
    ) -> DataFrame:
        partition_items = items.where(col("part") == partition_id).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(partition_items, rule, statistics)
        )
        return map_chunks(
            select_keyed_text(docs),
            lambda batch: index.value.leaks(batch),
            _LEAK_SCHEMA,
        )

    if num_partitions == 1:
        return find_partition_leaks(0, None)
    return union_all(
        map(
            find_partition_leaks,
            range(num_partitions),
            _iter_partition_statistics(items, num_partitions),
        )
    )


def _iter_partition_statistics(
    items: DataFrame, num_partitions: int
) -> Iterator[CorpusStatistics]:
    """Yield benchmark-wide statistics for each partition, restricted to that partition's words."""

    def count_terms(batch: pa.RecordBatch) -> Iterator[Columns]:
        words, counts = _hash_words(batch["text"])
        occurrences = pa.table(
            {"item": lengths_to_segment_ids(counts), "word": words.view(np.int64)}
        )
        term_freqs = occurrences.group_by(
            ["item", "word"], use_threads=False
        ).aggregate([([], "count_all")])
        yield [
            batch["part"].take(term_freqs["item"]),
            term_freqs["word"],
            term_freqs["count_all"],
        ]

    texts = items.select("part", concat_ws(" ", "question", "answer").alias("text"))
    postings = map_chunks(texts, count_terms, "part long, word long, uses long")
    agg_exprs = count("*").alias("holders"), F.sum("uses").alias("uses")
    partition_counts = stored(postings.groupBy("part", "word").agg(*agg_exprs))
    global_counts = partition_counts.groupBy("word").agg(
        F.sum("holders").alias("holders")
    )
    vocabulary = stored(
        partition_counts.select("part", "word").join(global_counts, "word")
    )
    item_count = items.count()
    word_count = partition_counts.agg(F.sum("uses")).first()[0] or 0
    for partition_id in range(num_partitions):
        terms = vocabulary.where(col("part") == partition_id).toArrow()
        doc_freqs = pd.Series(
            terms["holders"].to_numpy(), terms["word"].to_numpy().view(np.uint64)
        )
        yield CorpusStatistics(item_count, word_count, doc_freqs)


class _BenchmarkIndex:
    """Test items, indexed for retrieval and hashed for verification."""

    def __init__(
        self, items: pa.Table, rule: LeakRule, statistics: CorpusStatistics | None
    ):
        self._rule = rule
        self._ids = items["item_id"].combine_chunks()
        question = _hash_words(items["question"])
        answer = _hash_words(items["answer"])
        full_text = _hash_words(
            pc.binary_join_element_wise(items["question"], items["answer"], " ")
        )
        self._question_words = question[1]
        self._item_words = full_text[1]
        self._grams = [
            hash_shingles(*question, rule.gram_words),
            hash_shingles(*answer, rule.gram_words),
            hash_shingles(*full_text, rule.run_words),
        ]
        ngram_widths = np.minimum(np.append(question[1], answer[1]), rule.gram_words)
        self._widths = {*ngram_widths.tolist(), rule.run_words} - {0}
        self._index = Bm25Index(*full_text, statistics)
        question_thresholds = self._weakest_runs(*question)
        question_thresholds[self._question_words < rule.min_question_words] = np.inf
        self._index.set_thresholds(
            np.minimum(question_thresholds, self._weakest_runs(*full_text))
        )
        weights = self._index.weights(
            self._index.terms_of(question[0]), lengths_to_segment_ids(question[1])
        )
        self._telltales = _NgramPrefixFilter(*question, weights, rule)

    def leaks(self, docs: pa.RecordBatch) -> Iterator[Columns]:
        words, counts = _hash_words(docs["text"])
        bm25_pairs, bm25_scores = self._retrieved(words, counts)
        candidates = np.union1d(bm25_pairs, self._telltales.pairs(words, counts))
        if not len(candidates):
            return
        doc_idx = candidates >> 32
        item_idx = candidates & 0xFFFFFFFF
        scores = np.zeros(len(candidates))
        scores[np.searchsorted(candidates, bm25_pairs)] = bm25_scores
        (
            (question_hits, question_totals),
            (answer_hits, answer_totals),
            (shared_runs, _),
        ) = self._shared(words, counts, doc_idx, item_idx)
        rule = self._rule
        shared_runs = shared_runs * (self._item_words[item_idx] >= rule.run_words)
        has_min_words = self._question_words[item_idx] >= rule.min_question_words
        is_leak = (shared_runs > 0) | has_min_words & (
            question_hits >= rule.min_overlap * question_totals
        )
        unscored = np.flatnonzero(is_leak & (scores == 0))
        scores[unscored] = self._best_scores(
            words, counts, doc_idx[unscored], item_idx[unscored]
        )
        columns = [
            docs["doc_id"].take(doc_idx),
            docs["text_hash"].take(doc_idx),
            self._ids.take(item_idx),
            pa.array(scores),
            pa.array(
                question_hits / question_totals.clip(min=1), mask=question_totals == 0
            ),
            pa.array(answer_hits / answer_totals.clip(min=1), mask=answer_totals == 0),
            pa.array(shared_runs),
        ]
        yield [column.filter(is_leak) for column in columns]

    def _retrieved(
        self, words: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the BM25 candidates, packed as ``document << 32 | item``, and their top scores."""
        pairs, scores = [counts[:0]], [np.zeros(0)]
        for doc_idx, passages, terms in self._queries(words, counts):
            passage_idx, item_idx, batch_scores = self._index.search(passages, terms)
            pairs.append(doc_idx[passage_idx] << 32 | item_idx)
            scores.append(batch_scores)
        distinct_pairs, inverse = np.unique(np.concatenate(pairs), return_inverse=True)
        max_scores = np.zeros(len(distinct_pairs))
        np.maximum.at(max_scores, inverse, np.concatenate(scores))
        return distinct_pairs, max_scores

    def _best_scores(
        self,
        words: np.ndarray,
        counts: np.ndarray,
        doc_idx: np.ndarray,
        item_idx: np.ndarray,
    ) -> np.ndarray:
        """Return each pair's highest passage score, ignoring the item's threshold."""
        max_scores = np.zeros(len(doc_idx))
        starts = lengths_to_offsets(counts)[doc_idx]
        sizes = counts[doc_idx]
        for batch in slices_by_weight(sizes, _WORDS_PER_SEARCH):
            batch_words = words[concat_ranges(starts[batch], sizes[batch])]
            for pair_idx, passages, terms in self._queries(batch_words, sizes[batch]):
                weights = self._index.weights(
                    terms, item_idx[batch][pair_idx[passages]]
                )
                np.maximum.at(
                    max_scores[batch],
                    pair_idx,
                    np.bincount(passages, weights, len(pair_idx)),
                )
        return max_scores

    def _shared(
        self,
        words: np.ndarray,
        counts: np.ndarray,
        doc_idx: np.ndarray,
        item_idx: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each pair's shared and total n-gram counts for questions, answers and runs."""
        candidate_docs = np.unique(doc_idx)
        words = words[
            concat_ranges(
                lengths_to_offsets(counts)[candidate_docs], counts[candidate_docs]
            )
        ]
        ngrams_by_width = [
            hash_shingles(words, counts[candidate_docs], width)
            for width in self._widths
        ]
        doc_hashes = np.sort(
            np.concatenate(
                [
                    _hash_ngrams_by_document(*ngrams, candidate_docs)
                    for ngrams in ngrams_by_width
                ]
            )
        )
        for ngrams, sizes in self._grams:
            starts = lengths_to_offsets(sizes)[item_idx]
            totals = sizes[item_idx]
            shared = np.zeros_like(item_idx)
            for batch in slices_by_weight(totals, _WORDS_PER_SEARCH):
                lengths = totals[batch]
                item_hashes = _hash_ngrams_by_document(
                    ngrams[concat_ranges(starts[batch], lengths)],
                    lengths,
                    doc_idx[batch],
                )
                is_found = (
                    doc_hashes.take(
                        np.searchsorted(doc_hashes, item_hashes), mode="clip"
                    )
                    == item_hashes
                )
                shared[batch] = np.bincount(
                    lengths_to_segment_ids(lengths)[is_found], minlength=len(lengths)
                )
            yield shared, totals

    def _weakest_runs(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each item's minimum score over runs of its own words; infinity if it has none."""
        min_scores = np.full(len(counts), np.inf)
        length = self._rule.run_words
        for items, passages, terms in self._passages(words, counts, length, length - 1):
            weights = self._index.weights(terms, items[passages])
            np.minimum.at(min_scores, items, np.bincount(passages, weights, len(items)))
        return min_scores

    def _queries(
        self, words: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Split documents into passages that overlap enough for every run to fit within one."""
        overlap = self._rule.run_words - 1
        return self._passages(words, counts, 2 * overlap + 1, overlap)

    def _passages(
        self, words: np.ndarray, counts: np.ndarray, length: int, overlap: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, in batches, each passage's text index and the distinct (passage, term) pairs."""
        terms = self._index.terms_of(words)
        stride = length - overlap
        passage_counts = np.where(
            counts > 0, np.maximum(-(-(counts - overlap) // stride), 1), 0
        )
        text_idx = lengths_to_segment_ids(passage_counts)
        offsets = stride * concat_ranges(0, passage_counts)
        starts = lengths_to_offsets(counts)[text_idx] + offsets
        sizes = (counts[text_idx] - offsets).clip(0, length)
        for batch in slices_by_weight(sizes, _WORDS_PER_SEARCH):
            pairs = (
                lengths_to_segment_ids(sizes[batch]) << 32
                | terms[concat_ranges(starts[batch], sizes[batch])]
            )
            pairs = np.sort(pairs[np.flatnonzero(pairs >= 0)])
            pairs = pairs[find_runs(pairs)[0]]
            yield text_idx[batch], pairs >> 32, pairs & 0xFFFFFFFF


class _NgramPrefixFilter:
    """Indexes enough of each question's n-grams that the rest cannot reach ``min_overlap``.

    Any subset of that size finds every qualifying overlap. To minimise false positives, it prefers
    n-grams that occur in the fewest questions, then those whose words have the highest ``weights``.
    """

    def __init__(
        self, words: np.ndarray, counts: np.ndarray, weights: np.ndarray, rule: LeakRule
    ):
        ngrams, sizes = hash_shingles(words, counts, rule.gram_words)
        item_idx = lengths_to_segment_ids(sizes)
        starts = concat_ranges(lengths_to_offsets(counts)[:-1], sizes)
        widths = np.minimum(counts, rule.gram_words)[item_idx]
        cum_weights = np.append(0, weights.cumsum())
        _, inverse, frequencies = np.unique(
            ngrams, return_inverse=True, return_counts=True
        )
        rarest_first = np.lexsort(
            (
                cum_weights[starts] - cum_weights[starts + widths],
                frequencies[inverse],
                item_idx,
            )
        )
        in_prefix = (
            sizes[item_idx] - concat_ranges(0, sizes)
            >= rule.min_overlap * sizes[item_idx]
        )
        selected = rarest_first[
            in_prefix & (counts[item_idx] >= rule.min_question_words)
        ]
        selected = selected[np.argsort(ngrams[selected])]
        self._first, self._sizes = find_runs(ngrams[selected])
        self._grams = ngrams[selected][self._first]
        self._items = item_idx[selected]
        self._widths = set(widths[selected].tolist())

    def pairs(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return ``document << 32 | item`` for each indexed item n-gram found in a document."""
        pairs = [counts[:0]]
        for width in self._widths:
            ngrams, sizes = hash_shingles(words, counts, width)
            hits = lengths_to_segment_ids(sizes) << 32 | self._dictionary.get_indexer(
                ngrams
            )
            hits = np.unique(hits[hits >= 0])
            doc_idx, ngram_idx = hits >> 32, hits & 0xFFFFFFFF
            items = self._items[
                concat_ranges(self._first[ngram_idx], self._sizes[ngram_idx])
            ]
            pairs.append(np.repeat(doc_idx, self._sizes[ngram_idx]) << 32 | items)
        return np.concatenate(pairs)

    @cached_property
    def _dictionary(self) -> pd.Index:
        return pd.Index(self._grams)


def _hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return hash_words(pc.utf8_lower(texts), PUNCTUATION_SPLIT_TABLE)


def _hash_ngrams_by_document(
    ngrams: np.ndarray, sizes: np.ndarray, doc_idx: np.ndarray
) -> np.ndarray:
    """Salt n-gram hashes with the document index so they match only within the same document."""
    return ngrams + np.repeat(doc_idx.astype(np.uint64) * GOLDEN_RATIO_64, sizes)
