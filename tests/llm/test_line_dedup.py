import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_near_duplicates,
    with_conflicting_columns,
)
from tests.support import to_multiset
from tillhouse.llm import line_dedup
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.set_filters import WORD_SLOTS, JaccardFilters, word_slots
from tillhouse.llm.words import hash_words


def brute_force_line_dedup(rows, percent):
    seen, results = [], {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            words = set(line.encode().lower().split())
            overlaps = (
                (len(words & seen_words), len(words) + len(seen_words))
                for seen_words in seen
            )
            if not words or all(
                100 * overlap < percent * (total - overlap)
                for overlap, total in overlaps
            ):
                retained_lines.append(line)
            seen.append(words)
        results[doc_id] = (
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return [(doc_id, *results[doc_id]) for doc_id, _ in rows]


@pytest.mark.parametrize(
    ("percent", "sizes"),
    [(80, {}), (80, {"task_postings": 150, "part_bytes": 2_000}), (55, {})],
)
def test_matches_brute_force(spark, percent, sizes):
    rng = random.Random(percent)
    vocabulary = corpora.generate_vocabulary(rng, 5_000)
    frequent_line = corpora.generate_text(rng, vocabulary, 20)
    long_line = corpora.generate_text(rng, vocabulary, 20_000)
    lines = generate_near_duplicates(3, 250, 700, [1, 2, 4, 5, 9, 10, 30, 70, 150, 400])
    lines += [
        corpora.apply_random_edits(rng, vocabulary, frequent_line, rng.randint(0, 5))
        for _ in range(400)
    ]
    lines += [
        long_line,
        corpora.apply_random_edits(rng, vocabulary, long_line, 99),
        frequent_line.upper(),
        "",
        " \t",
        "",
        "\r",
    ]
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)
    ] + EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-900, 900), len(texts)), texts, strict=True))
    rows += [rows[0], rows[0], (None, texts[5])]
    cleaned_df = remove_repeated_lines(documents(spark, rows), percent, **sizes)
    assert to_multiset(cleaned_df) == to_multiset(brute_force_line_dedup(rows, percent))


def test_compares_against_original_lines_and_preserves_other_columns(spark):
    rows = [
        (1, "a b c d\n\nD C B A"),
        (2, "a b c d e\nb c d e\na b c x"),
        (3, "p q"),
        (3, "q p"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "n_lines")
    cleaned_df = remove_repeated_lines(docs)
    assert cleaned_df.columns == [*docs.columns, "n_removed"]
    results = sorted(
        cleaned_df.select("doc_id", "text", "n_lines", "n_removed", "kept").collect()
    )
    assert results[:3] == [
        (1, "a b c d\n", 3, 1, "own"),
        (2, "a b c x", 3, 2, "own"),
        (3, "", 1, 1, "own"),
    ]
    assert results[3].text in ("p q", "q p")


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_tables_without_lines(spark, rows):
    assert remove_repeated_lines(
        documents(spark, rows)
    ).collect() == brute_force_line_dedup(rows, 80)


def test_highly_replicated_texts_are_shuffled_in_multiple_passes(spark, monkeypatch):
    common_prefix = " ".join(f"w{n}" for n in range(30))
    rows = [(n, f"{common_prefix} own{n}") for n in range(60)]
    original_map_packs = line_dedup.map_packs
    shuffle_row_counts = []

    def map_packs_spy(members_df, *args):
        shuffle_row_counts.append(members_df.count())
        return original_map_packs(members_df, *args)

    monkeypatch.setattr(line_dedup, "map_packs", map_packs_spy)
    monkeypatch.setattr(line_dedup, "_LEAST_PASS_BYTES", 1)
    cleaned_df = remove_repeated_lines(documents(spark, rows), task_postings=50)
    assert to_multiset(cleaned_df) == to_multiset(brute_force_line_dedup(rows, 80))
    assert sum(shuffle_row_counts) == 6 * len(rows)
    assert max(shuffle_row_counts) <= sum(shuffle_row_counts) / 2


def get_candidate_lines(lines):
    """Return indices of lines whose text would be fetched, with ``shared`` as the rarest word."""
    filters = JaccardFilters(80)
    frequency_levels = np.ones(WORD_SLOTS, np.uint8)
    frequency_levels[word_slots(hash_words(pa.array(["shared"]))[0])] = 0
    postings = filters.postings(
        filters.prefixes(pa.array(lines), frequency_levels), np.arange(len(lines))
    )
    cells, members, _ = line_dedup._find_bucket_candidates(
        pa.table({"postings": [postings.tobytes()]}), filters
    )
    return {*cells.tolist(), *members.tolist()}


def test_lines_sharing_one_word_with_duplicate_cluster_are_not_candidates():
    near_duplicates = [
        " ".join(["shared", *(f"w{k}" for k in range(20)), f"own{n}"])
        for n in range(30)
    ]
    unrelated_lines = [
        " ".join(["shared", *(f"x{n}y{k}" for k in range(21))]) for n in range(300)
    ]
    assert get_candidate_lines(unrelated_lines + near_duplicates) == set(
        range(300, 330)
    )


def test_long_unrelated_lines_are_not_candidates():
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(2_000)]
    assert (
        get_candidate_lines([" ".join(rng.sample(vocabulary, 200)) for _ in range(200)])
        == set()
    )
