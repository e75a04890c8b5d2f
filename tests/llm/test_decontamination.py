"""Decontamination tests using synthetic benchmark items and contaminated documents."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import to_multiset
from tillhouse.llm.decontamination import LeakRule, drop_leaks, find_leaks
from tillhouse.llm.wand import B, K1, Bm25Index
from tillhouse.operators.frames import create_literal_df

QUESTION = "Which river runs through the old town of Éstaly?"
ANSWER = "The Vorn"


def make_items_df(spark, rows):
    return create_literal_df(
        spark, rows, "item_id long, question string, answer string"
    )


def word_ngrams(text, width):
    words = text.lower().split()
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def is_leak(text, question, answer):
    question_ngrams = word_ngrams(question, 3)
    doc_ngrams = set(word_ngrams(text, 3))
    has_question = len(question_ngrams) >= 3 and sum(
        ngram in doc_ngrams for ngram in question_ngrams
    ) >= 0.6 * len(question_ngrams)
    return has_question or bool(
        set(word_ngrams(f"{question} {answer}", 13)) & set(word_ngrams(text, 13))
    )


@pytest.mark.parametrize("size", [15, 16, 64, 150])
def test_bm25_search_matches_brute_force(size):
    rng = random.Random(size)

    def random_terms(count):
        return [int(300 * rng.random() ** 3) for _ in range(count)]

    items = [random_terms(rng.randint(0, 30)) for _ in range(size)]
    queries = [set(random_terms(rng.randint(0, 40))) for _ in range(200)]
    thresholds = [rng.uniform(0.2, 9) for _ in items]
    doc_freq = Counter(term for item in items for term in set(item))
    avg_length = np.mean([*map(len, items)])

    def bm25_score(query, item):
        length_norm = K1 * (1 - B + B * len(item) / avg_length)
        return sum(
            math.log(1 + (len(items) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            * (term_freq * (K1 + 1) / (term_freq + length_norm))
            for term, term_freq in Counter(item).items()
            if term in query
        )

    index = Bm25Index(np.array(sum(items, []), np.uint64), np.array([*map(len, items)]))
    index.set_thresholds(np.array(thresholds))
    query_terms = np.array(
        [
            (query_id, term)
            for query_id, query in enumerate(queries)
            for term in query
            if term in doc_freq
        ]
    )
    query_ids, item_ids, actual_scores = index.search(
        query_terms[:, 0], index.terms_of(query_terms[:, 1].astype(np.uint64))
    )
    all_scores = {
        (q, i): bm25_score(query, item)
        for q, query in enumerate(queries)
        for i, item in enumerate(items)
    }
    expected = {
        pair: score
        for pair, score in all_scores.items()
        if score >= thresholds[pair[1]]
    }
    assert len(actual_scores) == len(expected) > 0
    assert dict(
        zip(zip(query_ids, item_ids), actual_scores, strict=True)
    ) == pytest.approx(expected)


@pytest.mark.parametrize("index_bytes", [8 << 20, 6_000])
def test_find_leaks_matches_brute_force(spark, index_bytes):
    rng = random.Random(7)
    vocabulary = corpora.generate_vocabulary(rng, 3_000)
    lengths = [
        (rng.choice([4, 6, 12, 40, 200]), rng.choice([0, 1, 20])) for _ in range(30)
    ]
    items = [
        (item_id, *(corpora.generate_text(rng, vocabulary, length) for length in pair))
        for item_id, pair in enumerate(lengths)
    ]

    def random_excerpt():
        full_text = " ".join(rng.choice(items)[1:])
        fragment = full_text.split()[rng.randrange(30) :][: rng.randint(11, 14)]
        edited_text = corpora.apply_random_edits(
            rng, vocabulary, full_text, full_text.count(" ") // 20
        )
        return rng.choice([full_text, " ".join(fragment), edited_text, ""])

    def random_filler():
        return corpora.generate_text(rng, vocabulary, rng.randrange(90))

    rows = [
        (doc_id, f"{random_filler()} {random_excerpt()} {random_filler()}")
        for doc_id in range(150)
    ]
    leaks_df = find_leaks(
        documents(spark, rows), make_items_df(spark, items), index_bytes=index_bytes
    )
    expected = [
        (doc_id, item[0])
        for doc_id, text in rows
        for item in items
        if is_leak(text, *item[1:])
    ]
    assert to_multiset(leaks_df.select("doc_id", "item_id")) == to_multiset(expected)
    assert 50 < len(expected) < 120


def test_detects_short_question_with_one_word_changed(spark):
    above_threshold = QUESTION.replace("Which", "What")
    below_threshold = QUESTION.replace("the", "an")
    docs = documents(spark, [(1, QUESTION), (2, above_threshold), (3, below_threshold)])
    items = make_items_df(spark, [(5, QUESTION, ANSWER)])
    leaks = {row.doc_id: row for row in find_leaks(docs, items).collect()}
    assert {doc_id: row.question_overlap for doc_id, row in leaks.items()} == {
        1: 1,
        2: 6 / 7,
    }
    assert leaks[2].score == pytest.approx(leaks[1].score - math.log(4 / 3))
    assert to_multiset(drop_leaks(docs, items)) == to_multiset([(3, below_threshold)])


@pytest.mark.parametrize(
    "rule",
    [LeakRule(), LeakRule(gram_words=2, min_overlap=0.3), LeakRule(gram_words=7)],
)
def test_detects_fragmented_questions_meeting_min_overlap(spark, rule):
    rng = random.Random(3)
    vocabulary = corpora.generate_vocabulary(rng, 3_000)
    questions = [
        corpora.generate_text(rng, vocabulary, rng.choice([0, 4, 5, 7, 12, 40]))
        for _ in range(40)
    ]

    def fragment_question(question):
        words = corpora.apply_random_edits(
            rng, vocabulary, question, rng.randrange(3)
        ).split()
        step = 5
        fragments = [
            " ".join(words[i : i + step + 2]) for i in range(0, len(words), step)
        ]
        return f" {corpora.generate_text(rng, vocabulary, 40)} ".join(fragments)

    def meets_min_overlap(text, question):
        num_words = len(question.split())
        if num_words < rule.min_question_words:
            return False
        width = min(num_words, rule.gram_words)
        question_ngrams = word_ngrams(question, width)
        doc_ngrams = set(word_ngrams(text, width))
        return sum(
            ngram in doc_ngrams for ngram in question_ngrams
        ) >= rule.min_overlap * len(question_ngrams)

    rows = [(doc_id, fragment_question(rng.choice(questions))) for doc_id in range(200)]
    items = [(item_id, question, None) for item_id, question in enumerate(questions)]
    expected = [
        (doc_id, item[0])
        for doc_id, text in rows
        for item in items
        if meets_min_overlap(text, item[1])
    ]
    leaks_df = find_leaks(documents(spark, rows), make_items_df(spark, items), rule)
    assert to_multiset(
        leaks_df.filter("score > 0").select("doc_id", "item_id")
    ) == to_multiset(expected)
    assert 10 < len(expected) < len(rows)


def test_scores_are_independent_of_benchmark_sharding(spark):
    rng = random.Random(5)
    vocabulary = corpora.generate_vocabulary(rng, 300)
    items = [
        (i, corpora.generate_text(rng, vocabulary, 6 + 3 * i), rng.choice(vocabulary))
        for i in range(20)
    ]
    rows = [
        (i, corpora.apply_random_edits(rng, vocabulary, question, i % 3))
        for i, question, _ in items
    ]
    docs, items = documents(spark, rows), make_items_df(
        spark, [*items, items[0], (None, None, None)]
    )
    unsharded_leaks = to_multiset(find_leaks(docs, items))
    assert to_multiset(find_leaks(docs, items, index_bytes=2_500)) == unsharded_leaks
    assert len(unsharded_leaks) > 15


def test_handles_empty_benchmark_shards(spark):
    docs = documents(spark, [(1, QUESTION)])
    items = make_items_df(spark, [(5, QUESTION, ANSWER)])
    assert to_multiset(find_leaks(docs, items, index_bytes=100)) == to_multiset(
        find_leaks(docs, items)
    )


def test_verifies_question_and_answer_separately_and_drops_only_leaks(spark):
    reordered_question = " ".join(sorted(QUESTION.split()))
    clean_rows = [
        *((9, text) for text in EDGE_CASE_TEXTS),
        (1, ANSWER),
        (None, f"{reordered_question} {ANSWER}"),
    ]
    contaminated_rows = [
        (1, f"{QUESTION.upper()} A: the vorn."),
        (None, "word " * 200_000 + QUESTION),
    ] * 2
    items = make_items_df(
        spark, [(5, QUESTION, ANSWER), (6, None, None), (None, "a", ""), (7, "", "b")]
    )
    docs = with_conflicting_columns(
        documents(spark, clean_rows + contaminated_rows), "item_id", "score"
    )
    overlaps_df = find_leaks(docs, items).drop("score", "shared_runs")
    assert to_multiset(overlaps_df) == to_multiset(
        [(1, 5, 1.0, 1.0), (None, 5, 1.0, 0.0)] * 2
    )
    assert to_multiset(drop_leaks(docs, items)) == to_multiset(
        docs.limit(len(clean_rows))
    )


def test_empty_tables(spark):
    docs = documents(spark, [(1, QUESTION)])
    items = make_items_df(spark, [(1, QUESTION, None)])
    assert find_leaks(docs, items.drop("answer")).first().answer_overlap is None
    assert find_leaks(docs.limit(0), items).collect() == []
    assert find_leaks(docs, items.limit(0)).collect() == []
