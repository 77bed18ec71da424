"""DuckDB reference SQL for the queries in ``feed``."""

from hashpulse.plans.common_sql import (
    DEDUPLICATED_MESSAGES,
    PARSED_DELIVERIES,
    build_lines_cte,
)

PARSE_MESSAGES = f"""
WITH {PARSED_DELIVERIES}
SELECT delivery_id,
       CASE WHEN NOT is_object THEN 'malformed' WHEN text IS NULL THEN 'no_text' ELSE 'ok' END AS status,
       text, CASE WHEN text IS NOT NULL THEN lang END AS lang
FROM parsed
"""

FRAME_LINES = f"""
WITH {DEDUPLICATED_MESSAGES}, {build_lines_cte("firsts")}
SELECT msg_id, line_no, line FROM framed
"""

ENGLISH_MESSAGES = f"""
WITH {DEDUPLICATED_MESSAGES}
SELECT msg_id, received_at, lang FROM firsts WHERE lang = 'en'
"""

SUBSCRIPTION_FILTER = f"""
WITH {DEDUPLICATED_MESSAGES}
SELECT msg_id, list(term ORDER BY term) AS terms, coalesce(bool_or(contains(lower(text), term)), false) AS in_text
FROM firsts
JOIN (SELECT DISTINCT lower(term) AS term FROM track_terms)
    ON contains(lower(text), term) OR contains(lower(full_text), term)
WHERE lang = 'en'
GROUP BY msg_id
"""

FEED_RELAY = f"""
WITH {PARSED_DELIVERIES},
subscriptions AS (
    SELECT 'trends' AS subscription, term FROM track_terms UNION ALL SELECT 'topics', term FROM topics
),
forwarded AS (
    SELECT DISTINCT subscription, delivery_id, text
    FROM parsed JOIN subscriptions ON contains(lower(text), lower(term))
    WHERE lang = 'en'
), {build_lines_cte("forwarded")}
SELECT subscription, delivery_id, line_no, line FROM framed
"""

_LOADABLE = f"""{PARSED_DELIVERIES},
loadable AS (SELECT * FROM parsed WHERE msg_id IS NOT NULL AND text IS NOT NULL AND created_at IS NOT NULL)"""

FEED_ARCHIVE_LOAD = f"""
WITH {_LOADABLE}
SELECT msg_id, created_at::DATE AS day, created_at, received_at, text, lang, author_id, full_text
FROM loadable
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY received_at, delivery_id) = 1
"""

FEED_ARCHIVE_MERGE = f"""
WITH {_LOADABLE},
versions AS (
    SELECT msg_id, received_at, lang, text, true AS is_archived, 0 AS delivery_id FROM messages
    UNION ALL
    SELECT msg_id, received_at, lang, text, false, delivery_id FROM loadable
)
SELECT msg_id, received_at, lang, text,
       CASE WHEN is_archived THEN 'kept'
            WHEN msg_id IN (SELECT msg_id FROM messages) THEN 'updated'
            ELSE 'inserted' END AS action
FROM versions
WHERE msg_id NOT IN (SELECT deleted_id FROM parsed WHERE deleted_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY received_at DESC, is_archived DESC, delivery_id DESC) = 1
"""

FEED_HEALTH_HOURLY = f"""
WITH {PARSED_DELIVERIES}
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS deliveries, count(text) AS good,
       count(*) FILTER (is_object AND text IS NULL) AS no_text, count(*) FILTER (NOT is_object) AS malformed,
       count(deleted_id) AS deletes, coalesce(sum(missed), 0)::BIGINT AS missed,
       count(text) FILTER (received_at > created_at + INTERVAL 60 SECONDS) AS late
FROM parsed
GROUP BY ALL
"""

FEED_OUTAGES = f"""
WITH {DEDUPLICATED_MESSAGES},
gaps AS (
    SELECT lag(received_at) OVER (ORDER BY received_at) AS gap_start, received_at AS gap_end
    FROM messages
    QUALIFY gap_end > gap_start + INTERVAL 60 SECONDS
)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
       count(msg_id) AS held_up
FROM gaps LEFT JOIN firsts ON created_at > gap_start AND created_at < gap_end AND received_at >= gap_end
GROUP BY ALL
"""
