"""DuckDB SQL equivalents of the queries in ``trends``."""

from hashpulse.plans.common_sql import (
    LINE_TAGS,
    MESSAGE_TAGS,
    PARSED_DELIVERIES,
    TRACKED_TAGS,
)

_USES = f"""{LINE_TAGS}, {TRACKED_TAGS},
uses AS (SELECT * FROM line_tags JOIN tracked USING (tag))"""

_INTERVAL_END = "time_bucket(INTERVAL 2 SECONDS, received_at) + INTERVAL 2 SECONDS"

_RUNNING_TOTALS = f"""{_USES},
intervals AS (SELECT DISTINCT {_INTERVAL_END} AS interval_end FROM feed_lines),
running AS (
    SELECT interval_end, tag, coalesce(n, 0) AS added,
           (sum(added) OVER (PARTITION BY tag ORDER BY interval_end))::BIGINT AS total
    FROM (SELECT interval_end, unnest((SELECT list(tag) FROM tracked)) AS tag FROM intervals)
    LEFT JOIN (SELECT {_INTERVAL_END} AS interval_end, tag, count(*) AS n FROM uses GROUP BY ALL)
        USING (interval_end, tag)
    QUALIFY total > 0
),
top AS (
    SELECT *, row_number() OVER (PARTITION BY interval_end ORDER BY total DESC, tag)::INT AS rank
    FROM running
    QUALIFY rank <= 10
)"""

TOKEN_COUNTS = """
SELECT token, count(*) AS total, count(DISTINCT line_id) AS n_lines, contains(token, '#') AS is_hashtag
FROM (SELECT line_id, unnest(string_split(line, ' ')) AS token FROM feed_lines)
GROUP BY token
"""

HASHTAG_TOTALS = f"""
WITH {LINE_TAGS}
SELECT tag, count(*) AS total FROM line_tags GROUP BY tag
"""

TOP_TRACKED_TAGS = f"""
WITH {_USES}
SELECT row_number() OVER (ORDER BY count(*) DESC, tag)::INT AS rank, tag, count(*) AS total
FROM uses
GROUP BY tag
QUALIFY rank <= 10
"""

TAG_TRENDS_LIVE = TOP_TRACKED_TAGS

TRACKED_TAG_COUNTS = f"""
WITH {MESSAGE_TAGS}, {TRACKED_TAGS},
placed AS (
    SELECT tag, CASE WHEN geo.lon IS NULL OR geo.lat IS NULL THEN 'unlocated'
                     WHEN geo.lon BETWEEN -130 AND 100 AND geo.lat BETWEEN -20 AND 50 THEN 'inside'
                     ELSE 'outside' END AS place
    FROM message_tags
    WHERE lang = 'en'
)
SELECT tag, count(place) AS total, count(*) FILTER (place = 'inside') AS inside,
       count(*) FILTER (place = 'outside') AS outside, count(*) FILTER (place = 'unlocated') AS unlocated
FROM tracked LEFT JOIN placed USING (tag)
GROUP BY tag
"""

MATCH_RULE_GAP = rf"""
WITH {LINE_TAGS}, {TRACKED_TAGS},
near AS (
    SELECT t.tag AS term, l.tag AS token, strpos(l.tag, t.tag) AS start, count(*) AS total
    FROM line_tags l JOIN tracked t ON contains(l.tag, t.tag) AND l.tag <> t.tag
    GROUP BY ALL
)
SELECT term, token,
       CASE WHEN token IN (SELECT tag FROM tracked) THEN 'tracked'
            WHEN NOT regexp_matches(left(token, start - 1) || substr(token, start + length(term)), '[\pL\p{{Nd}}]')
                THEN 'punctuation'
            WHEN starts_with(token, term) THEN 'longer'
            ELSE 'embedded' END AS kind,
       total
FROM near
"""

RUNNING_TAG_TOTALS = f"""
WITH {_RUNNING_TOTALS}
SELECT * FROM running
"""

TREND_SNAPSHOT_HISTORY = f"""
WITH {_RUNNING_TOTALS}
SELECT row_number() OVER (ORDER BY interval_end) - 1 AS batch_id, interval_end,
       coalesce(labels, []) AS labels, coalesce(counts, []) AS counts
FROM intervals
LEFT JOIN (
    SELECT interval_end, list(tag ORDER BY rank) AS labels, list(total ORDER BY rank) AS counts
    FROM top
    GROUP BY interval_end
) USING (interval_end)
"""

INTERVAL_REPORT = f"""
WITH {_RUNNING_TOTALS}
SELECT interval_end, 0 AS position,
       '----------- ' || strftime(interval_end, '%Y-%m-%d %H:%M:%S') || ' -----------' AS report_line
FROM intervals
UNION ALL
SELECT interval_end, rank, rpad(tag, greatest(40, length(tag))::INT, ' ') || ' ' || total FROM top
"""

TAG_TRENDS_RESTART = f"""
WITH {_USES}
SELECT tag,
       count(*) FILTER (
           2 * epoch_us(received_at) < (SELECT epoch_us(min(received_at)) + epoch_us(max(received_at)) FROM feed_lines)
       ) AS total_at_stop,
       count(*) AS total
FROM uses
GROUP BY tag
"""

_RAW_USES = rf"""{PARSED_DELIVERIES}, {TRACKED_TAGS},
uses AS (
    SELECT *
    FROM (SELECT msg_id, lower(unnest(regexp_split_to_array(text, '[ \r\n]'))) AS tag FROM parsed WHERE lang = 'en')
    JOIN tracked USING (tag)
)"""

FEED_TO_TREND_CHART = f"""
WITH {_RAW_USES}
SELECT coalesce(list(tag ORDER BY total DESC, tag), []) AS labels,
       coalesce(list(total ORDER BY total DESC, tag), []) AS counts,
       (SELECT count(*) FROM parsed WHERE text IS NULL) AS rejected
FROM (SELECT tag, count(*) AS total FROM uses GROUP BY tag ORDER BY total DESC, tag LIMIT 10)
"""

STREAM_TOTALS_WITHOUT_REDELIVERIES = f"""
WITH {_USES},
copies AS (
    SELECT line_id, row_number() OVER (PARTITION BY msg_id, line_no ORDER BY received_at, line_id) AS copy
    FROM feed_lines
)
SELECT tag, count(*) FILTER (copy = 1) AS total, count(*) FILTER (copy > 1) AS skipped
FROM uses JOIN copies USING (line_id)
GROUP BY tag
"""

STREAM_DELETE_RETRACTIONS = f"""
WITH {_RAW_USES}
SELECT tag, count(DISTINCT msg_id) - count(DISTINCT deleted_id) AS live, count(DISTINCT deleted_id) AS deleted
FROM uses LEFT JOIN (SELECT DISTINCT deleted_id FROM parsed) ON msg_id = deleted_id
WHERE msg_id IS NOT NULL
GROUP BY tag
"""
