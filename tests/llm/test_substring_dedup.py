import random
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_near_duplicates,
    with_conflicting_columns,
)
from tests.support import to_multiset
from tillhouse.llm import substring_dedup
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.suffix_array import compute_lcp_array, build_suffix_array


def brute_force_substring_dedup(rows, window):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for offset in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[offset : offset + window], doc_id)
    for doc_id, data in encoded_docs:
        spans = []
        for offset in range(len(data) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[offset : offset + window]] < doc_id
            ):
                start = spans.pop()[0] if spans and spans[-1][1] >= offset else offset
                spans.append((start, offset + window))
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        retained_bytes = b"".join(
            data[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
        )
        yield doc_id, len(data), tuple(spans), retained_bytes


def collect_dedup_results(deduped_df):
    rows = deduped_df.collect()
    return to_multiset(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"ab" * 9, b"a" * 20, b"\xff"]), max_size=40
    )
)
def test_suffix_and_lcp_arrays_match_brute_force(fragments):
    data = b"".join(fragments) + b"a"
    text = np.frombuffer(data, np.uint8)
    suffixes = build_suffix_array(text)
    assert suffixes.tolist() == sorted(
        range(len(data)), key=lambda offset: data[offset:]
    )
    expected_lcp = [
        max(
            n
            for n in range(21)
            if max(a, b) + n <= len(data) and data[a:][:n] == data[b:][:n]
        )
        for a, b in zip(suffixes, suffixes[1:], strict=False)
    ]
    assert compute_lcp_array(text, suffixes, 20).tolist() == [0, *expected_lcp]


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(50, 8_000), (50, 1 << 21), (7, 20_000)]
)
def test_matches_brute_force(spark, window, block_bytes):
    rng = random.Random(window)
    texts = generate_near_duplicates(1, 60, 90, [3, 12, 40, 200])
    passage = " ".join(texts[:3])
    texts += [f"{text} {passage[: rng.randint(40, 60)]}" for text in texts[:80]]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "a" * 70_000,
        "a" * 50,
        "a" * 49,
        "ab" * 400,
        " ".join(texts),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    rows += [rows[0], rows[0], (rows[1][0], passage), (None, passage), (None, None)]
    rows += [(2**62, passage)]
    deduped_df = remove_repeated_passages(documents(spark, rows), window, block_bytes)
    assert collect_dedup_results(deduped_df) == to_multiset(
        brute_force_substring_dedup(rows, window)
    )


def test_adjacent_spans_merge_and_matches_do_not_cross_documents(spark):
    rows = [
        (1, "abcde"),
        (2, "vwxyz"),
        (3, "abcdevwxyz!"),
        (4, "cdevw"),
        (5, "1234512345"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows[:2], (0, "devwx"), *rows[2:]]), "spans"
    )
    actual = {
        r.doc_id: (r.text, len(r.spans))
        for r in remove_repeated_passages(docs_df, 5).collect()
    }
    assert actual == {
        0: ("devwx", 0),
        1: ("abcde", 0),
        2: ("vwxyz", 0),
        3: ("!", 1),
        4: ("", 1),
        5: ("1234512345", 0),
    }


def test_split_multibyte_character_becomes_replacement_character(spark):
    deduped_df = remove_repeated_passages(
        documents(spark, [(1, "abcé"), (2, "abcè")]), 4
    )
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(1, "abcé"), (2, "�")]
    )


def test_preserves_row_count_for_heavily_duplicated_rows(spark):
    duplicates_df = spark.range(30_000).selectExpr("7L AS doc_id", "'abcdefgh' AS text")
    deduped_df = remove_repeated_passages(
        duplicates_df.union(documents(spark, [(1, "abcde")])), 5
    )
    assert to_multiset(deduped_df.groupBy("doc_id", "text").count()) == to_multiset(
        [(1, "abcde", 1), (7, "fgh", 30_000)]
    )


def test_boilerplate_in_every_document_does_not_skew_shards(spark):
    rng = random.Random(2)
    phrase = "all rights reserved, and some others too, by"
    rows = [
        (n, f"{rng.randbytes(9).hex()} {phrase} {rng.randbytes(9).hex()}")
        for n in range(3000)
    ]
    with mock.patch.object(
        substring_dedup, "map_groups", wraps=substring_dedup.map_groups
    ) as spy:
        deduped_df = remove_repeated_passages(
            documents(spark, rows), block_bytes=20_000
        )
    by_shard = spy.call_args.args[0].filter("shard >= 0").groupBy("shard")
    shard_sizes = [size for _, size in by_shard.agg(F.sum(length("texts"))).collect()]
    assert len(shard_sizes) > 20 and max(shard_sizes) < 1.5 * min(shard_sizes)
    assert collect_dedup_results(deduped_df) == to_multiset(
        brute_force_substring_dedup(rows, 50)
    )


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
