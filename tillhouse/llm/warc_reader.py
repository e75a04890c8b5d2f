"""Read WARC archives in parallel splits with verified record boundaries.

A split may begin at any byte, and a payload may contain text that looks like a record, or even a
whole archive. Each match of the magic bytes is therefore only a *candidate* record, which points to
the offset of its successor. The real records are those reachable from the start of the file.

1. Each task applies pointer jumping within its split, until every candidate points to the offset at
   which its chain exits the split. Only the targets of these exits can be split entry points.
2. Spark applies pointer jumping to the entry points, marking those reachable from the start of the
   file in a logarithmic number of iterations.
3. Each task reads its split's records from the single verified entry point.

Archives may be uncompressed or gzip-compressed per record. Byte ranges are read through Arrow's
file systems, which cover shared mounts, HDFS and the common object stores.
"""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    format_string,
    greatest,
    lit,
    nullif,
    octet_length,
    raise_error,
    sequence,
    substring_index,
    when,
)

from tillhouse.llm.tasks import Columns, map_chunks, stored
from tillhouse.llm.warc_writer import (
    NO_URL,
    ORIGINAL_PAGE_ID_FIELD,
    PAGE_ID_FIELD,
    RECORD_END,
    payload_digest,
)
from tillhouse.session import get_shuffle_partitions

SPLIT_BYTES = 8 << 20
MAX_HEADER_BYTES = 1 << 20

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_END_BYTES = RECORD_END.encode()
_HEADER_PATTERN = re.compile(
    rb"WARC/1\.\d\r\n((?:(?:[\w-]+:|[ \t])[^\r\n]*\r\n){1,200})\r\n"
)
_FIELD_PATTERN = re.compile(r"([^:\r\n]+):[ \t]*([^\r\n]*(?:\r\n[ \t][^\r\n]*)*)")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,17})[ \t]*\r$", re.IGNORECASE | re.MULTILINE
)
_INFLATE_BYTES = 1 << 14
_RECORDS_PER_BATCH = 256
_RECORD_SCHEMA = (
    "path string, offset long, headers map<string, string>, http_headers map<string, string>, "
    "payload binary"
)


def read_records(
    spark: SparkSession, input_dir: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all WARC records in a directory, each with its ``path`` and ``offset``.

    ``headers`` and ``http_headers`` have lowercase keys, and ``payload`` holds the bytes after
    them. A truncated or corrupt archive ends with one row whose ``headers`` are null, because later
    records cannot be distinguished from payload. Empty files and directories produce no rows.
    """
    files = (
        spark.read.format("binaryFile")
        .load(input_dir)
        .select("_metadata.file_path", "length")
    )
    starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(split_bytes))
    splits = files.select(
        col("file_path").alias("path"), explode(starts).alias("offset")
    )

    def map_splits(split_offsets: DataFrame, read_split, schema: str) -> DataFrame:
        def read_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            for split in batch.to_pylist():
                fs, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", split["path"]))
                with fs.open_input_file(path) as file:
                    yield from read_split(
                        _ArchiveSplit(file, split["path"], split["offset"], split_bytes)
                    )

        repartitioned = split_offsets.repartition(
            get_shuffle_partitions(spark), "path", "offset"
        )
        return map_chunks(repartitioned, read_batch, schema, "path")

    exits = stored(
        map_splits(splits, _ArchiveSplit.exits, "path string, offset long, exit long")
    )
    max_splits = (files.agg(F.max("length")).first()[0] or 0) // split_bytes + 1
    return map_splits(
        _resolve_split_offsets(exits, max_splits), _ArchiveSplit.records, _RECORD_SCHEMA
    )


def read_pages(
    spark: SparkSession, input_dir: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read response and revisit records. A corrupt record or SHA-1 mismatch fails the job.

    ``payload_bytes`` and ``payload_digest`` always describe the full payload. For a revisit,
    ``payload`` is null and ``refers_to`` holds the ``page_id`` of the original response.
    """
    headers = col("headers")
    payload = col("payload")
    record_type = headers["warc-type"]
    digest = headers["warc-payload-digest"]
    is_response = record_type == "response"
    has_digest_mismatch = is_response & digest.rlike("^sha1:[A-Z2-7]{32}$")
    has_digest_mismatch &= ~digest.endswith(payload_digest(payload))

    def raise_record_error(message: str) -> Column:
        return raise_error(
            format_string(f"{message} at byte %d of %s", "offset", "path")
        )

    is_page = (
        when(headers.isNull(), raise_record_error("no WARC record"))
        .when(has_digest_mismatch, raise_record_error("wrong payload digest"))
        .otherwise(record_type.isin("response", "revisit"))
    )
    declared_bytes = col("http_headers")["content-length"].try_cast("long")
    size = when(is_response, octet_length(payload)).otherwise(declared_bytes)
    pages = read_records(spark, input_dir, split_bytes).filter(is_page)
    return pages.select(
        headers[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        nullif(headers["warc-target-uri"], lit(NO_URL)).alias("url"),
        size.alias("payload_bytes"),
        substring_index(digest, ":", -1).alias("payload_digest"),
        record_type.alias("record_type"),
        headers[ORIGINAL_PAGE_ID_FIELD.lower()].try_cast("long").alias("refers_to"),
        when(is_response, payload).alias("payload"),
    )


def _resolve_split_offsets(exits: DataFrame, max_splits: int) -> DataFrame:
    """Return each split's entry ``offset`` that is reachable from the start of its ``path``."""
    join_keys = ["path", "offset"]
    targets = exits.select("path", col("exit").alias("offset")).distinct()
    entries = exits.join(targets, join_keys, "left_semi").unionByName(
        exits.filter("offset = 0")
    )
    chain = entries.withColumn("is_reached", col("offset") == 0)
    for _ in range((max_splits - 1).bit_length()):
        chain = stored(chain)
        reached_exits = chain.filter("is_reached").select("path", "exit", "is_reached")
        next_hops = chain.select(*join_keys, "exit").toDF("path", "exit", "further")
        chain = (
            chain.join(reached_exits.toDF(*join_keys, "is_landing"), join_keys, "left")
            .join(next_hops, ["path", "exit"], "left")
            .withColumn("is_reached", coalesce("is_landing", "is_reached"))
            .select(*join_keys, col("further").alias("exit"), "is_reached")
        )
    return chain.filter("is_reached").select(*join_keys)


class _RecordFrame(NamedTuple):
    """A record's header lines, the byte range of its block, and the offset of the next record."""

    fields: bytes
    block_start: int
    block_bytes: int
    successor: int
    inflated: bytes | None = None


class _ArchiveSplit:
    """A byte range of an archive, from a start offset to the next multiple of the split size."""

    def __init__(self, file: pa.NativeFile, path: str, start: int, split_bytes: int):
        self._file = file
        self._path = path
        self._start = start
        self._size = file.size()
        self._end = min(self._size, (start // split_bytes + 1) * split_bytes)
        self._is_compressed = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._buffer = file.read_at(self._end - start + MAX_HEADER_BYTES, start)

    def exits(self) -> Iterator[Columns]:
        """Yield each candidate record with the offset where its chain exits the split, if any."""
        magic = re.compile(
            re.escape(_GZIP_MAGIC if self._is_compressed else _PLAIN_MAGIC)
        )
        match_offsets = (
            self._start + match.start() for match in magic.finditer(self._buffer)
        )
        offsets = np.unique(
            [self._start, *(pos for pos in match_offsets if pos < self._end)]
        )
        frames = map(self._frame_at, offsets.tolist())
        successors = np.array([frame.successor if frame else -1 for frame in frames])

        pointers = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
        pointers = np.where(
            offsets[pointers] == successors, pointers, np.arange(len(offsets))
        )
        for _ in range(len(offsets).bit_length()):
            pointers = pointers[pointers]
        is_candidate = (successors >= 0) | (offsets == 0)
        exits = successors[pointers[is_candidate]]
        yield [
            [self._path] * len(exits),
            offsets[is_candidate],
            pa.array(exits, mask=exits < self._end),
        ]

    def records(self) -> Iterator[Columns]:
        """Yield the records that begin in this split. Its start must be a verified entry point."""
        offset, rows = self._start, []
        while (frame := self._frame_at(offset)) and offset < self._end:
            rows.append((self._path, offset, *self._parsed(frame)))
            offset = frame.successor
            if len(rows) == _RECORDS_PER_BATCH:
                yield list(map(list, zip(*rows, strict=True)))
                rows = []
        if frame is None and offset < self._size:
            rows.append((self._path, offset, None, None, None))
        if rows:
            yield list(map(list, zip(*rows, strict=True)))

    def _parsed(self, frame: _RecordFrame) -> tuple[dict, dict | None, bytes]:
        if frame.inflated is None:
            block = self._read(frame.block_start, frame.block_bytes)
        else:
            block = frame.inflated[frame.block_start :][: frame.block_bytes]
        headers = _parse_header_fields(frame.fields)
        if not headers.get("content-type", "").startswith("application/http"):
            return headers, None, block
        http_header, _, payload = block.partition(_RECORD_END_BYTES)
        return headers, _parse_header_fields(http_header.partition(b"\r\n")[2]), payload

    def _frame_at(self, offset: int) -> _RecordFrame | None:
        """Return the frame at ``offset``, or None if no well-formed record begins there."""
        if self._is_compressed:
            return self._compressed_frame_at(offset)
        if offset < self._end:
            frame = _parse_frame(self._buffer, self._start, offset)
        else:
            frame = _parse_frame(self._read(offset, MAX_HEADER_BYTES), offset, offset)
        return (
            frame
            if frame and self._read(frame.successor - 4, 4) == _RECORD_END_BYTES
            else None
        )

    def _compressed_frame_at(self, offset: int) -> _RecordFrame | None:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        chunks = []
        try:
            while not decompressor.eof and (data := self._read(offset, _INFLATE_BYTES)):
                chunks.append(decompressor.decompress(data))
                offset += len(data)
        except zlib.error:
            return None
        inflated = b"".join(chunks)
        frame = _parse_frame(inflated, 0, 0)
        if not (decompressor.eof and frame and frame.successor == len(inflated)):
            return None
        return frame._replace(
            successor=offset - len(decompressor.unused_data), inflated=inflated
        )

    def _read(self, offset: int, num_bytes: int) -> bytes:
        pos = offset - self._start
        if pos + num_bytes <= len(self._buffer) or offset >= self._size:
            return self._buffer[pos : pos + num_bytes]
        return self._file.read_at(min(num_bytes, self._size - offset), offset)


def _parse_frame(buffer: bytes, buffer_start: int, offset: int) -> _RecordFrame | None:
    pos = offset - buffer_start
    header_match = _HEADER_PATTERN.match(buffer, pos, pos + MAX_HEADER_BYTES)
    length_match = header_match and _CONTENT_LENGTH_PATTERN.search(header_match[1])
    if not length_match:
        return None
    block_start = buffer_start + header_match.end()
    block_bytes = int(length_match[1])
    return _RecordFrame(
        header_match[1],
        block_start,
        block_bytes,
        block_start + block_bytes + len(_RECORD_END_BYTES),
    )


def _parse_header_fields(lines: bytes) -> dict[str, str]:
    fields = _FIELD_PATTERN.findall(lines.decode(errors="replace"))
    return {name.lower(): value.replace("\r\n", "") for name, value in fields}
