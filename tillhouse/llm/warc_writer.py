"""Write web pages as WARC 1.1 archives with deduplicated payloads."""

import string
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    sha2,
    substring,
    translate,
    unhex,
    when,
)

from tillhouse.llm.expressions import let
from tillhouse.llm.tasks import MAX_BROADCAST_ROWS, stored
from tillhouse.operators.skew import salted_join

# Defined by the WARC standard, except for the two page id fields, which are extensions.
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"
ORIGINAL_PAGE_ID_FIELD = "Refers-To-Page-ID"
NO_URL = "about:blank"


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, the format used by WARC tools."""

    def hex_to_base32(hex_digest: Column) -> Column:
        hex_chunks = (substring(hex_digest, start, 10) for start in range(1, 40, 10))
        return concat(*(lpad(conv(chunk, 16, 32), 8, "0") for chunk in hex_chunks))

    digits = let(sha1(payload), hex_to_base32)
    letters = string.ascii_uppercase
    return translate(digits, (string.digits + letters)[:32], letters + "234567")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write each row's ``page_id``, ``url`` and ``html`` as a WARC record in a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is a
    ``response`` and the others are ``revisit`` records that refer to it. Rows that tie for the
    largest id are all responses, and null ids sort lowest. A null html becomes an empty payload,
    and a null url becomes ``about:blank``. Payloads are never truncated, other columns are
    ignored, and empty input produces an archive with no records.

    Each task writes one archive through Spark's committer, so a failed attempt leaves no file.
    """
    captures = pages.select(
        col("page_id").cast("long"),
        "url",
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    dedup_candidates = captures.filter(octet_length("payload") >= min_revisit_bytes)
    original_id = when(count("*") > 1, F.max("page_id")).alias("original")
    originals = stored(dedup_candidates.groupBy("content").agg(original_id).dropna())
    if originals.count() <= MAX_BROADCAST_ROWS:
        joined = captures.join(broadcast(originals), "content", "left")
    else:
        joined = salted_join(captures, originals, ["content"], "left")

    captured_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    # The text writer writes a string's bytes unchanged.
    records = joined.select(
        _format_record(f"{captured_utc:%Y-%m-%dT%H:%M:%SZ}").cast("string")
    )
    records.write.text(output_dir, compression="none", lineSep=RECORD_END)


def _format_record(date: str) -> Column:
    page_id = col("page_id")
    original_id = col("original")
    payload = col("payload")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(page_id)
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": octet_length(payload),
        },
    )
    body = when(is_revisit, b"").otherwise(payload)
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id(page_id),
            "WARC-Date": date,
            "WARC-Target-URI": coalesce(url, lit(NO_URL)),
            "WARC-Payload-Digest": concat(lit("sha1:"), payload_digest(payload)),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, _record_id(original_id)),
            PAGE_ID_FIELD: page_id,
            ORIGINAL_PAGE_ID_FIELD: when(is_revisit, original_id),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": octet_length(http_header) + octet_length(body),
        },
    )
    return concat(warc_header, http_header, body)


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block terminated by a blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), lit(v).cast("string")) for name, v in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive the record id of its original response."""
    digest = md5(concat_ws("/", page_id, F.hex("content")))
    return regexp_replace(
        digest, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
