"""DuckDB SQL equivalents of the predefined queries, where they can be expressed in plain SQL."""

EXACT_GROUPS_SQL = r"""
WITH collapsed AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size,
       doc_id = min(doc_id) OVER equals AS kept, sha256(text) AS text_sha256
FROM collapsed
WINDOW equals AS (PARTITION BY text)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
       coalesce(replace(replace(url, chr(13), '%0D'), chr(10), '%0A'), 'about:blank') AS target_uri, 1 AS n_requests
FROM referring
"""
