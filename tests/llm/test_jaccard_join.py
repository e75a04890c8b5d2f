import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_near_duplicates,
    with_conflicting_columns,
)
from tests.support import to_multiset
from tillhouse.llm.divide_skip import InvertedIndex
from tillhouse.llm.jaccard_join import drop_near_duplicates, link_documents


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(rows, width, percent):
    shingle_sets = [make_shingles(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    eligible_indices = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[i]
    ]
    for a, b in combinations(eligible_indices, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            merged_component = components[a] | components[b]
            for i in merged_component:
                components[i] = merged_component
    for i, (doc_id, _) in enumerate(rows):
        yield doc_id, len(shingle_sets[i]), min(
            rows[j][0] for j in components[i]
        ), link_counts[i]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=25),
    st.data(),
)
def test_search_returns_exactly_the_records_meeting_min_overlap(key_sets, data):
    keys = np.array([key for key_set in key_sets for key in key_set])
    index = InvertedIndex(keys, np.array([len(key_set) for key_set in key_sets]))
    min_overlap = data.draw(st.integers(1, len(key_sets[0])))
    matches = index.search(index.lists_of(0), min_overlap, np.ones(len(key_sets), bool))
    overlaps = [
        (record_id, len(key_sets[0] & key_set))
        for record_id, key_set in enumerate(key_sets)
    ]
    assert list(zip(*matches, strict=True)) == [
        pair for pair in overlaps if pair[1] >= min_overlap
    ]


@pytest.mark.parametrize(
    ("width", "percent", "block_bytes", "count_links"),
    [
        (3, 90, 12_000, True),
        (3, 90, 4_000, False),
        (5, 80, 1 << 21, True),
        (1, 50, 30_000, True),
    ],
)
def test_matches_brute_force(spark, width, percent, block_bytes, count_links):
    rng = random.Random(percent)
    vocabulary = corpora.generate_vocabulary(rng, 500)
    frequent_text = corpora.generate_text(rng, vocabulary, 120)
    long_text = corpora.generate_text(rng, vocabulary, 20_000)
    texts = (
        generate_near_duplicates(2, 70, 200, [1, 2, 4, 9, 30, 100, 300])
        + EDGE_CASE_TEXTS * 2
    )
    texts += [
        corpora.apply_random_edits(rng, vocabulary, frequent_text, rng.randint(0, 3))
        for _ in range(120)
    ]
    texts += [
        long_text,
        corpora.apply_random_edits(rng, vocabulary, long_text, 50),
        frequent_text.upper().replace(" ", "\n "),
    ]
    rows = list(zip(rng.sample(range(-900, 900), len(texts)), texts, strict=True))
    rows += [
        rows[0],
        rows[0],
        (rows[1][0], frequent_text),
        (None, frequent_text),
        (None, None),
    ]
    linked_df = link_documents(
        documents(spark, rows), width, percent, block_bytes, count_links
    )
    assert to_multiset(linked_df) == to_multiset(
        row[: 3 + count_links] for row in brute_force_components(rows, width, percent)
    )


def test_threshold_is_inclusive_and_one_row_per_component_is_kept(spark):
    def make_range_text(first, last):
        return " ".join(map(str, range(first, last + 1)))

    rows = [
        (5, make_range_text(1, 9)),
        (3, make_range_text(1, 10)),
        (4, make_range_text(2, 10)),
        (6, make_range_text(3, 9)),
    ]
    rows += [(7, "twice"), (7, "twice"), (8, None), (9, None), (None, "twice")]
    docs = with_conflicting_columns(documents(spark, rows), "root", "n_links")
    deduplicated_df = drop_near_duplicates(docs, width=1, min_percent=90)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        docs.filter("doc_id IS NULL OR doc_id NOT IN (4, 5)").distinct()
    )


def test_empty_table(spark):
    assert link_documents(documents(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="min_percent"):
        link_documents(documents(spark, []), min_percent=0)
