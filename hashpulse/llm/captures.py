"""Assemble WARC records into transactions, with one nested row per capture.

The primary record of a capture is a response, revisit or resource record. Request and metadata records are
joined to it through ``WARC-Concurrent-To`` when either references the other, or when both reference the
same third record. Records may appear in any file and in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    format_string,
    get,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    rtrim,
    sha2,
    sort_array,
    struct,
    substr,
    substring,
    substring_index,
    when,
    zeroifnull,
)

from hashpulse.operators.frames import evaluate_once, join_skewed
from hashpulse.session import materialize

_PRIMARY_RECORD_TYPES = ("response", "revisit", "resource")
_RELATED_RECORD_TYPES = ("request", "metadata")


def header_values(header: Column | str, name: str) -> Column:
    """Extract the values of all ``name: value`` header lines, matching the name case-insensitively."""
    return regexp_extract_all(header, lit(rf"(?i)(?:^|\n){name}:[ \t]*([^\r\n]*)"))


def header_value(header: Column | str, name: str) -> Column:
    """Return the first value of a header field, or null if it is missing."""
    return rtrim(get(header_values(header, name), 0))


def assemble_captures(records: DataFrame, keep_payloads: bool = True) -> DataFrame:
    """Group the output of ``warc.read_records`` into one row per capture.

    - ``capture_id``: the id of the primary record.
    - ``response``: the primary record's ``record_type``, ``target_uri``, ``date``, ``file``, ``http_head``,
      ``refers_to``, ``payload_bytes``, ``payload_digest`` (SHA-256) and ``payload``.
    - ``requests`` and ``metadata``: arrays of ``record_id`` and ``content`` structs, empty if there are none.
    - ``original``: for a revisit, the ``capture_id``, ``payload_bytes``, ``payload_digest`` and
      ``metadata`` of the referenced capture; null if that capture is not in the archives.

    A request or metadata record with no primary record produces a row with a null ``response``. A
    primary record stored twice produces two rows. Other record types and corrupt data are ignored.
    If ``keep_payloads`` is false, payloads are sized and hashed during the scan, and never stored or shuffled.
    """
    parsed = materialize(_parse_records(records, keep_payloads))
    is_primary = col("response").isNotNull()
    related_by_capture = materialize(
        _group_related_records(parsed.filter(is_primary), parsed.filter(~is_primary))
    )
    primary_records = parsed.filter(is_primary).select(
        col("record_id").alias("capture_id"), "response"
    )
    # Join the narrow tables first so that payloads are shuffled only once.
    context = related_by_capture.join(
        _resolve_revisits(primary_records, related_by_capture), "capture_id", "full"
    )
    array_columns = {name: coalesce(name, array()) for name in ("requests", "metadata")}
    return primary_records.join(context, "capture_id", "full").withColumns(
        array_columns
    )


def _parse_records(records: DataFrame, keep_payloads: bool) -> DataFrame:
    """Parse records into ``record_id``, ``record_type``, ``ties`` and either a ``response`` struct or ``content``."""
    df = evaluate_once(records, record_type=lower(header_value("header", "WARC-Type")))
    df = df.filter(
        col("record_type").isin(*_PRIMARY_RECORD_TYPES, *_RELATED_RECORD_TYPES)
    )
    is_primary = col("record_type").isin(*_PRIMARY_RECORD_TYPES)
    is_http = col("record_type").isin("response", "revisit") & (
        substring("block", 1, 5) == lit(b"HTTP/")
    )
    fallback_id = format_string(
        "<urn:sha256:%s>", sha2(concat(col("header").cast("binary"), "block"), 256)
    )
    df = evaluate_once(
        df,
        record_id=coalesce(header_value("header", "WARC-Record-ID"), fallback_id),
        http_head=when(
            is_http, substring_index(col("block").cast("string"), "\r\n\r\n", 1)
        ),
    )
    df = evaluate_once(
        df, payload=substr("block", zeroifnull(octet_length("http_head") + 4) + 1)
    )
    response = struct(
        "record_type",
        header_value("header", "WARC-Target-URI").alias("target_uri"),
        header_value("header", "WARC-Date").alias("date"),
        "file",
        make_valid_utf8("http_head").alias("http_head"),
        header_value("header", "WARC-Refers-To").alias("refers_to"),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        when(lit(keep_payloads), col("payload")).alias("payload"),
    )
    return df.select(
        "record_id",
        "record_type",
        array_append(
            header_values("header", "WARC-Concurrent-To"), col("record_id")
        ).alias("ties"),
        when(is_primary, response).alias("response"),
        when(~is_primary, make_valid_utf8(col("block").cast("string"))).alias(
            "content"
        ),
    )


def _group_related_records(
    primary_records: DataFrame, related_records: DataFrame
) -> DataFrame:
    """Collect the ``requests`` and ``metadata`` for each ``capture_id``.

    A record's join keys (``ties``) are its own id and its ``WARC-Concurrent-To`` ids. Each key has one owner:
    the primary record with that id, or else the one with the smallest id that references it. This avoids
    a many-to-many join on hot keys.
    """
    candidate_owners = primary_records.select("record_id", explode("ties").alias("tie"))
    best_owner = F.min(struct(col("tie") != col("record_id"), "record_id")).alias(
        "owner"
    )
    related_by_key = related_records.select(
        "record_id", "record_type", "content", explode("ties").alias("tie")
    )
    joined = join_skewed(
        related_by_key, candidate_owners.groupBy("tie").agg(best_owner), ["tie"], "left"
    )
    with_owner = joined.groupBy("record_id", "record_type", "content").agg(
        F.min("owner")["record_id"].alias("owner")
    )

    def collect_records(record_type: str) -> Column:
        record = when(col("record_type") == record_type, struct("record_id", "content"))
        return sort_array(collect_list(record))

    by_capture = with_owner.groupBy(coalesce("owner", "record_id").alias("capture_id"))
    return by_capture.agg(
        collect_records("request").alias("requests"),
        collect_records("metadata").alias("metadata"),
    )


def _resolve_revisits(
    primary_records: DataFrame, related_by_capture: DataFrame
) -> DataFrame:
    """Return the ``capture_id`` of each revisit with the ``original`` capture it references."""
    revisits = primary_records.select("capture_id", "response.refers_to").filter(
        col("refers_to").isNotNull()
    )
    payload_info = primary_records.select(
        "capture_id", "response.payload_bytes", "response.payload_digest"
    )
    with_metadata = payload_info.join(
        related_by_capture.select("capture_id", "metadata"), "capture_id", "left"
    )
    originals = with_metadata.select(
        col("capture_id").alias("refers_to"), struct("*").alias("original")
    )
    resolved = join_skewed(revisits, originals, ["refers_to"])
    return resolved.groupBy("capture_id").agg(F.min("original").alias("original"))
