"""Compare corpus queries with Python reference implementations on the smallest sample tables."""

import base64
import hashlib
import html
import re
import struct
import zlib

import pyarrow.parquet as pq
import pytest

from tests.llm import test_bpe, test_jaccard_join, test_line_dedup, test_substring_dedup
from tests.support import to_multiset
from tillhouse.llm import queries


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def read_rows(folder, table, *columns):
    rows = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns)).to_pylist()
    return [tuple(row.values()) for row in rows]


@pytest.fixture(scope="module")
def docs(folder):
    return read_rows(folder, "documents", "doc_id", "text")


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_token_digests(spark, folder, docs):
    def make_expected_row(doc_id, text):
        ids = test_bpe.REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids
        return (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(text.encode()),
        )

    assert to_multiset(queries.token_digests(spark, folder)) == to_multiset(
        make_expected_row(*row) for row in docs
    )


def test_benchmark_leaks(spark, folder, docs):
    items = read_rows(folder, "benchmark", "item_id", "text")
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item_text in items
        if item_text in text
    ]
    assert to_multiset(
        queries.benchmark_leaks(spark, folder).select("doc_id", "item_id")
    ) == to_multiset(expected)
    assert expected


def test_repeated_passages(spark, folder, docs):
    deduplicated_rows = test_substring_dedup.brute_force_substring_dedup(docs, 50)
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(removed_spans),
            sha256(retained_bytes),
        )
        for doc_id, size, removed_spans, retained_bytes in deduplicated_rows
    ]
    assert to_multiset(queries.repeated_passages(spark, folder)) == to_multiset(
        expected
    )


def test_near_copy_components(spark, folder, docs):
    expected = [
        row[:3] for row in test_jaccard_join.brute_force_components(docs, 3, 90)
    ]
    assert to_multiset(queries.near_copy_components(spark, folder)) == to_multiset(
        expected
    )


def test_deduplicated_lines(spark, folder, docs):
    expected = test_line_dedup.brute_force_line_dedup(docs, 80)
    assert to_multiset(queries.deduplicated_lines(spark, folder)) == to_multiset(
        expected
    )


def test_predicted_languages(spark, folder):
    labels = dict(read_rows(folder, "documents", "doc_id", "lang"))
    rows = queries.predicted_languages(spark, folder).collect()
    held_out = {row.doc_id: row.lang_pred for row in rows if row.held_out}
    assert len(rows) == len(labels)
    assert set(held_out) == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert sum(
        labels[doc_id] == language for doc_id, language in held_out.items()
    ) >= 0.97 * len(held_out)


def test_main_texts(spark, folder):
    def make_expected_row(page_id, url, markup):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(text).split())
            for text in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        return page_id, url, text, len(text)

    pages = read_rows(folder, "pages", "page_id", "url", "html")
    assert to_multiset(queries.main_texts(spark, folder)) == to_multiset(
        make_expected_row(*page) for page in pages
    )


def test_archived_pages(spark, folder):
    def make_expected_row(page_id, markup):
        digest = base64.b32encode(hashlib.sha1(markup.encode()).digest()).decode()
        return page_id, len(markup.encode()), digest, "response", None

    pages = read_rows(folder, "pages", "page_id", "html")
    assert to_multiset(queries.archived_pages(spark, folder)) == to_multiset(
        make_expected_row(*page) for page in pages
    )
