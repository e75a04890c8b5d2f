"""WARC tests on synthetic data, including record-like payloads and deliberately corrupt files."""

import base64
import gzip
import hashlib
import re
from itertools import accumulate

import pytest
from pyspark.errors import PySparkException

from tests.llm.corpora import with_conflicting_columns
from tests.support import to_multiset
from tillhouse.llm import warc_writer
from tillhouse.llm.warc_reader import read_pages, read_records
from tillhouse.llm.warc_writer import write_archives
from tillhouse.operators.frames import create_literal_df


def make_warc_record(block: bytes) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n" % len(
        block
    )
    return header + block + b"\r\n\r\n"


def make_pages_df(spark, rows):
    return create_literal_df(spark, rows, "page_id long, url string, html string")


@pytest.mark.parametrize("broadcast_rows", [1_000, 0])
def test_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(warc_writer, "MAX_BROADCAST_ROWS", broadcast_rows)
    embedded_records = (make_warc_record(b"inner") * 300).decode()
    duplicate_html = "<p>Käse\r\n\r\n\0🙂</p>"
    expected = [
        ((1, "https://a.example/1", embedded_records), None),
        ((2, "https://a.example/é", duplicate_html), 7),
        ((None, None, duplicate_html), 7),
        *[((7, "https://a.example/7", duplicate_html), None)] * 2,
        ((3, "https://a.example/3", "x" * 1_200_000), None),
        ((4, "https://a.example/4", None), None),
        ((5, "https://a.example/5", ""), None),
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [row for row, _ in expected]), "payload"
    )
    write_archives(
        pages_df.coalesce(2), str(tmp_path / "my crawl"), min_revisit_bytes=1
    )

    def make_expected_row(page_id, url, html, original_id):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        return (
            page_id,
            url,
            len(payload),
            digest,
            record_type,
            original_id,
            stored_payload,
        )

    actual_df = read_pages(spark, str(tmp_path / "my crawl"), split_bytes=400_000)
    assert to_multiset(actual_df) == to_multiset(
        make_expected_row(*row, original_id) for row, original_id in expected
    )


def test_revisit_references_response_and_url_cannot_inject_headers(spark, tmp_path):
    rows = [
        (1, "https://a.example/\r\nWARC-Type: forged", None),
        (2, "https://b.example", ""),
    ]
    write_archives(make_pages_df(spark, rows).coalesce(1), str(tmp_path / "out"))
    (text,) = (file.read_bytes().decode() for file in (tmp_path / "out").glob("part-*"))
    assert re.findall(r"\r\nWARC-Type: (\w+)", text) == ["revisit", "response"]
    assert (
        re.findall(r"WARC-Refers-To: (\S+)", text)
        == re.findall(r"Record-ID: (\S+)", text)[1:]
    )


@pytest.mark.parametrize(
    "stored", [bytes, lambda raw: gzip.compress(raw, 0)], ids=["plain", "gz"]
)
def test_ignores_records_embedded_in_payloads(spark, tmp_path, stored):
    # The last embedded record ends where its enclosing record does, so a real record follows it.
    embedded_records = (
        stored(make_warc_record(b"imitation")) * 30
        + make_warc_record(b"ends with its host")[:-4]
    )
    blocks = [
        b"",
        embedded_records,
        *(b"WARC/1.%d\r\n" % n for n in range(25)),
        embedded_records,
        b"last",
    ]
    records = [stored(make_warc_record(block)) for block in blocks]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "empty.warc").write_bytes(b"")
    actual_df = read_records(spark, str(tmp_path), split_bytes=700).select(
        "offset", "payload"
    )
    assert sorted(actual_df.collect()) == list(
        zip(accumulate(map(len, records), initial=0), blocks)
    )


def test_reports_corruption_at_first_invalid_record_offset(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"whole")
        + make_warc_record(make_warc_record(b"inner") * 2)[:-9]
    )
    (tmp_path / "other.txt").write_bytes(b"no archive " + make_warc_record(b"quoted"))
    actual_df = read_records(spark, str(tmp_path)).select("offset", "payload")
    assert to_multiset(actual_df) == to_multiset(
        [(0, b"whole"), (len(make_warc_record(b"whole")), None), (0, None)]
    )
    with pytest.raises(PySparkException, match="no WARC record at byte"):
        read_pages(spark, str(tmp_path)).collect()


def test_raises_on_payload_digest_mismatch(spark, tmp_path):
    write_archives(
        make_pages_df(spark, [(1, "u", "original")]).coalesce(1), str(tmp_path / "out")
    )
    (archive,) = (tmp_path / "out").glob("part-*")
    (tmp_path / "altered.warc").write_bytes(
        archive.read_bytes().replace(b"original", b"replaced")
    )
    with pytest.raises(PySparkException, match="wrong payload digest"):
        read_pages(spark, str(tmp_path / "altered.warc")).collect()


def test_empty_table(spark, tmp_path):
    write_archives(make_pages_df(spark, []), str(tmp_path / "out"))
    assert read_pages(spark, str(tmp_path / "out")).collect() == []
