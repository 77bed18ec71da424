"""Write and read WARC 1.1 archives (ISO 28500).

All I/O goes through Spark's text writer and reader, so archives can use any storage that Spark
supports, failed tasks leave no files behind, and compressed files are streamed.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    md5,
    octet_length,
    regexp_extract,
    replace,
    sha2,
    struct,
    substring,
    to_json,
    when,
)

from hashpulse.llm.batches import SLICE_BYTES, map_batches
from hashpulse.operators.frames import broadcast_if_small, evaluate_once, join_skewed
from hashpulse.session import discard, materialize
from hashpulse.sinks.folders import Folder

# Payloads smaller than this are not deduplicated, because a revisit record would save no space.
MIN_REVISIT_BYTES = 100

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MAGIC, _BLANK_LINE = b"WARC/1.", b"\r\n\r\n"
_VERSION_LINE_RE = re.compile(rb"WARC/1\.\d\r\n")
_NON_REPEATABLE_FIELDS_RE = re.compile(
    rb"\r\n(warc-type|warc-record-id|content-length):"
)
_CONTENT_LENGTH_RE = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = 1,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as ``*.warc.gz`` files in the new directory ``path``.

    Each row becomes a response record with concurrent request and metadata records; the metadata
    holds the ``page-id``. The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the copy with the lowest page id is stored, and the others
    become revisit records that refer to it. Each record is a separate gzip member.

    A null URL is written as ``about:blank``, and line breaks in URLs are percent-encoded. Duplicate rows
    are written again with the same identifiers. ``captured_at`` defaults to the current time.
    """
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    captures = pages.select(
        col("page_id").cast("bigint"), _target_uri(col("url")).alias("uri"), payload
    )
    captures = evaluate_once(captures, digest=sha2("payload", 256))
    captures = evaluate_once(
        captures, capture=md5(to_json(struct("page_id", "uri", "digest")))
    )
    dedup_candidates = materialize(
        captures.filter(octet_length("payload") >= min_revisit_bytes).drop("payload")
    )
    revisits = materialize(_find_revisits(dedup_candidates))

    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = captures.join(broadcast_if_small(revisits), "capture", "left").select(
        explode(_build_transaction_records(date))
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [
                _gzip_without_trailing_zero(record.as_py(), compression_level)
                for record in batch[0]
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    members = map_batches(records, compress, "member binary")
    members.select(col("member").cast("string")).write.text(path, lineSep="\0")
    folder = Folder(pages.sparkSession, path)
    for name in folder.names("part-"):
        (folder / f"part-{name}").move_to(
            folder / f"part-{name.removesuffix('.txt')}.warc.gz"
        )
    discard(dedup_candidates, revisits)


def _gzip_without_trailing_zero(record: bytes, level: int) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the text writer restores as the line separator.

    A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MiB. If that
    byte is nonzero, an empty member is appended.
    """
    compressor = zlib.compressobj(level, wbits=31)
    member = compressor.compress(record) + compressor.flush()
    return (
        member[:-1]
        if member[-1] == 0
        else member + _gzip_without_trailing_zero(b"", level)
    )


def _target_uri(url: Column) -> Column:
    escaped_url = replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    return coalesce(escaped_url, lit("about:blank"))


def _find_revisits(candidates: DataFrame) -> DataFrame:
    """Return each ``capture`` with a duplicate payload, along with its ``original`` and ``original_uri``."""
    first_capture = F.min(struct(isnull("page_id"), "page_id", "capture", "uri")).alias(
        "first"
    )
    duplicates = (
        candidates.groupBy("digest")
        .agg(first_capture, count("*").alias("n"))
        .filter("n > 1")
    )
    originals = duplicates.select("digest", "first.capture", "first.uri").toDF(
        "digest", "original", "original_uri"
    )
    revisits = join_skewed(
        candidates.select("capture", "digest"), originals, ["digest"]
    ).filter("capture != original")
    return revisits.drop("digest").distinct()


def _build_transaction_records(date: str) -> Column:
    """Build an array of a row's request, response (or revisit) and metadata records."""
    is_revisit = col("original").isNotNull()
    response_id = _record_id(col("capture"), 0)
    common_fields = {"WARC-Date": lit(date), "WARC-Target-URI": col("uri")}

    def build_concurrent_record(
        record_type: str, record_index: int, content_type: str, block: Column
    ) -> Column:
        fields = {
            "WARC-Type": lit(record_type),
            "WARC-Record-ID": _record_id(col("capture"), record_index),
        }
        return _format_record(
            {**fields, **common_fields, "WARC-Concurrent-To": response_id},
            content_type,
            block.cast("binary"),
        )

    host, target = (
        regexp_extract("uri", r"^(?:[^:/?#]+://([^/?#]*))?/?([^#]*)", group)
        for group in (1, 2)
    )
    request = concat(
        lit("GET /"),
        target,
        lit(" HTTP/1.1\r\n"),
        _format_fields({"Host": host}),
        lit("\r\n"),
    )
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length("payload"),
    }
    http_header = concat(
        lit("HTTP/1.1 200 OK\r\n"), _format_fields(http_fields), lit("\r\n")
    ).cast("binary")
    response_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": response_id,
        **common_fields,
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(col("original"), 0),
        "WARC-Refers-To-Target-URI": col("original_uri"),
        "WARC-Refers-To-Date": when(is_revisit, date),
    }
    response = concat(http_header, when(is_revisit, lit(b"")).otherwise(col("payload")))
    return array(
        build_concurrent_record(
            "request", 1, "application/http; msgtype=request", request
        ),
        _format_record(response_fields, "application/http; msgtype=response", response),
        build_concurrent_record(
            "metadata",
            2,
            "application/warc-fields",
            _format_fields({"page-id": col("page_id")}),
        ),
    )


def _record_id(capture_hash: Column, record_index: int) -> Column:
    """Build a UUIDv8 from a capture hash, with the record's index in the transaction as the last digit."""
    groups = [
        ("<urn:uuid:", 1, 8),
        ("-", 9, 4),
        ("-8", 13, 3),
        ("-8", 16, 3),
        ("-", 19, 11),
    ]
    parts = (
        part
        for prefix, start, length in groups
        for part in (lit(prefix), substring(capture_hash, start, length))
    )
    return concat(*parts, lit(f"{record_index}>"))


def _format_fields(fields: dict[str, Column]) -> Column:
    """Format each non-null field as a ``name: value`` line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string"), lit("\r\n"))
        for name, value in fields.items()
    )
    return concat_ws("", *lines)


def _format_record(
    fields: dict[str, Column], content_type: str, block: Column
) -> Column:
    header = _format_fields(
        {
            **fields,
            "Content-Type": lit(content_type),
            "Content-Length": octet_length(block),
        }
    )
    return concat(
        lit(b"WARC/1.1\r\n"),
        header.cast("binary"),
        lit(b"\r\n"),
        block,
        lit(_BLANK_LINE),
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``*.warc.gz`` and ``*.warc`` files under ``path``, one row per record: ``file``, ``header``, ``block``.

    ``header`` is the text before the first blank line. Malformed data, such as a truncated record, is
    returned as a row with a null header, and parsing resumes at the next record. Compressed files are
    streamed one record at a time, while uncompressed files are loaded whole. A corrupt gzip stream fails
    the job unless ``spark.sql.files.ignoreCorruptFiles`` is set.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    compressed = reader.text(path, pathGlobFilter="*.warc.gz", lineSep=_MAGIC.decode())
    uncompressed = reader.text(path, pathGlobFilter="*.warc", wholetext=True)
    columns = col("_metadata.file_path").alias("file"), col("value").cast(
        "binary"
    ).alias("fragment")
    fragments = compressed.select(*columns).union(uncompressed.select(*columns))
    return map_batches(
        fragments, _parse_file_fragments, "file string, header string, block binary"
    )


def _parse_file_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Parse file fragments into batches of WARC records.

    Neither input format is splittable, so all fragments of a file reach the same task in order.
    """
    schema = pa.schema(
        {"file": pa.string(), "header": pa.string(), "block": pa.binary()}
    )
    fragments = (
        pair
        for batch in batches
        for pair in zip(batch["file"].to_pylist(), batch["fragment"].to_pylist())
    )
    rows, size = [], 0
    for file, file_fragments in groupby(fragments, itemgetter(0)):
        for header, block in split_records(
            _split_on_magic_bytes(fragment for _, fragment in file_fragments)
        ):
            rows.append((file, header, block))
            size += len(header or "") + len(block)
            if size >= SLICE_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows, size = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=schema)


def _split_on_magic_bytes(fragments: Iterable[bytes]) -> Iterator[bytes]:
    parts = (part for fragment in fragments for part in fragment.split(_MAGIC))
    yield next(parts)
    yield from (_MAGIC + part for part in parts)


def split_records(chunks: Iterator[bytes]) -> Iterator[tuple[str | None, bytes]]:
    """Yield each record's header and block, given a file's bytes split before every ``WARC/1.``.

    The magic bytes can also occur inside a block, so a record spans as many chunks as its
    ``Content-Length`` requires.
    """
    pushback: list[bytes] = []

    def read_chunk() -> bytes | None:
        return pushback.pop() if pushback else next(chunks, None)

    while (first_chunk := read_chunk()) is not None:
        buffer, start, end = [first_chunk], 0, None
        if _VERSION_LINE_RE.match(first_chunk):
            while _BLANK_LINE not in buffer[-1] and (chunk := read_chunk()) is not None:
                buffer.append(chunk)
            head = b"".join(buffer)
            start = head.find(_BLANK_LINE) + len(_BLANK_LINE)
            # A truncated header runs into the next one, which shows up as a duplicate field.
            fields = _NON_REPEATABLE_FIELDS_RE.findall(head[:start].lower())
            if (length_match := _CONTENT_LENGTH_RE.search(head, 0, start)) and len(
                fields
            ) == len(set(fields)):
                end = start + int(length_match[1])
                size = len(head)
                while (
                    size < end + len(_BLANK_LINE)
                    and (chunk := read_chunk()) is not None
                ):
                    buffer.append(chunk)
                    size += len(chunk)
        record = b"".join(buffer)
        if end is not None and record.startswith(_BLANK_LINE, end):
            yield record[: start - 2].decode(errors="replace"), record[start:end]
            unparsed = record[end + len(_BLANK_LINE) :]
        else:
            pushback += reversed(buffer[1:])
            unparsed = first_chunk
        if unparsed.strip():
            yield None, unparsed
