"""DuckDB reference SQL for the queries in ``tags``."""

from hashpulse.plans.common_sql import DEDUPLICATED_MESSAGES, LINE_TAGS, MESSAGE_TAGS

TOP_HASHTAGS_DAILY = f"""
WITH {MESSAGE_TAGS},
totals AS (
    SELECT created_at::DATE AS day, coalesce(lang, 'und') AS lang, tag, count(*) AS total
    FROM message_tags
    GROUP BY 1, 2, 3
)
SELECT day, lang, row_number() OVER (PARTITION BY day, lang ORDER BY total DESC, tag)::INT AS rank, tag, total
FROM totals
QUALIFY rank <= 10
"""

LEADERBOARD_HISTORY = f"""
WITH {LINE_TAGS},
hours AS (
    SELECT hour_start, row_number() OVER (ORDER BY hour_start) AS number
    FROM (SELECT DISTINCT date_trunc('hour', received_at) AS hour_start FROM feed_lines)
),
boards AS (
    SELECT number, hour_start, tag, count(*) AS total,
           row_number() OVER (PARTITION BY number ORDER BY count(*) DESC, tag)::INT AS rank
    FROM hours JOIN line_tags ON received_at < hour_start + INTERVAL 1 HOUR
    GROUP BY number, hour_start, tag
    QUALIFY rank <= 10
)
SELECT b.hour_start, b.rank, b.tag, b.total, a.rank AS previous_rank
FROM boards b LEFT JOIN boards a ON a.tag = b.tag AND a.number = b.number - 1
"""

CUT_TEXT_TAG_LOSS = rf"""
WITH {DEDUPLICATED_MESSAGES},
texts AS (
    SELECT 'seen' AS kind, text FROM firsts UNION ALL SELECT 'whole', coalesce(full_text, text) FROM firsts
)
SELECT tag, count(*) FILTER (kind = 'seen') AS seen, count(*) FILTER (kind = 'whole') AS whole, whole - seen AS lost
FROM (SELECT kind, lower(unnest(regexp_split_to_array(text, '[ \r\n]'))) AS tag FROM texts)
WHERE contains(tag, '#')
GROUP BY tag
HAVING lost <> 0
"""

_HOURLY = f"""{MESSAGE_TAGS},
hourly AS (
    SELECT tag, date_trunc('hour', created_at) AS hour_start, count(*) AS uses FROM message_tags GROUP BY ALL
)"""

RISING_TAGS = f"""
WITH {_HOURLY},
rises AS (
    SELECT h.*, coalesce(p.uses, 0) AS previous, h.uses - previous AS rise
    FROM hourly h LEFT JOIN hourly p ON p.tag = h.tag AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
)
SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY rise DESC, tag)::INT AS rank,
       tag, uses, previous, rise
FROM rises
WHERE rise > 0
QUALIFY rank <= 10
"""

TAG_BURSTS = f"""
WITH {_HOURLY},
compared AS (
    SELECT h.*, coalesce(sum(p.uses), 0) AS day_before
    FROM hourly h
    LEFT JOIN hourly p
        ON p.tag = h.tag AND p.hour_start < h.hour_start AND p.hour_start >= h.hour_start - INTERVAL 24 HOURS
    GROUP BY ALL
)
SELECT tag, hour_start, uses, day_before / 24 AS baseline, (uses - baseline) / sqrt(baseline + 1) AS score
FROM compared
WHERE uses >= 5 AND uses * 24 >= 4 * day_before
  AND hour_start >= (SELECT date_trunc('hour', min(created_at)) FROM firsts) + INTERVAL 24 HOURS
"""

TAG_LIFECYCLE = f"""
WITH {MESSAGE_TAGS},
uses AS (SELECT DISTINCT tag, msg_id, created_at, author_id FROM message_tags),
lives AS (
    SELECT tag, count(*) AS n_messages, min(created_at) AS first_at,
           first(author_id ORDER BY created_at, msg_id) AS first_author_id,
           list(created_at ORDER BY created_at)[(count(*) + 1) // 2] AS half_at, max(created_at) AS last_at
    FROM uses
    GROUP BY tag
),
peaks AS (
    SELECT tag, date_trunc('hour', created_at) AS peak_hour, count(*) AS peak_messages
    FROM uses
    GROUP BY tag, peak_hour
    QUALIFY row_number() OVER (PARTITION BY tag ORDER BY peak_messages DESC, peak_hour) = 1
)
SELECT * FROM lives JOIN peaks USING (tag)
"""

TAG_AMPLIFICATION = f"""
WITH {MESSAGE_TAGS},
uses AS (SELECT DISTINCT tag, msg_id, author_id, repost_of FROM message_tags),
busiest AS (
    SELECT tag, author_id AS top_author_id, count(*) AS top_messages
    FROM uses
    WHERE author_id IS NOT NULL
    GROUP BY tag, author_id
    QUALIFY row_number() OVER (PARTITION BY tag ORDER BY top_messages DESC, author_id) = 1
)
SELECT tag, count(*) AS n_messages, count(DISTINCT author_id) AS authors,
       count(repost_of) / count(*) AS repost_share, top_author_id, top_messages / count(*) AS top_author_share
FROM uses LEFT JOIN busiest USING (tag)
GROUP BY tag, top_author_id, top_messages
"""

DAILY_TAG_COUNTS_UPSERT = f"""
WITH {MESSAGE_TAGS}
SELECT created_at::DATE AS day, tag, count(*) AS total, count(DISTINCT received_at::DATE)::INT AS loads,
       max(received_at::DATE) AS last_load
FROM message_tags
GROUP BY ALL
"""

STREAM_OPEN_TAG_TOTALS = f"""
WITH {LINE_TAGS}
SELECT tag, count(*) AS total, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM line_tags
GROUP BY tag
"""

STREAM_TAG_WINDOWS = r"""
SELECT window_start, tag, count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS late
FROM (
    SELECT time_bucket(INTERVAL 10 MINUTES, created_at) AS window_start,
           received_at > window_start + INTERVAL 20 MINUTES AS is_late,
           lower(unnest(regexp_split_to_array(text, '[ \r\n]'))) AS tag
    FROM messages
)
WHERE contains(tag, '#')
GROUP BY ALL
"""

STREAM_SLIDING_TOP_TAGS = f"""
WITH {LINE_TAGS},
windowed AS (
    SELECT tag, time_bucket(INTERVAL 15 MINUTES, received_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM line_tags
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, tag)::INT AS rank,
       tag, count(*) AS total
FROM windowed
GROUP BY window_start, tag
QUALIFY rank <= 10
"""

STREAM_DECAYED_TRENDS = f"""
WITH {LINE_TAGS}
SELECT tag,
       sum(pow(0.5, ((SELECT epoch_us(max(received_at)) FROM feed_lines) - epoch_us(received_at)) / 3.6e9)) AS score,
       max(received_at) AS last_seen
FROM line_tags
GROUP BY tag
HAVING score >= 0.01
"""

STREAM_TAG_EPISODES = f"""
WITH {LINE_TAGS},
moments AS (
    SELECT tag, received_at, count(*) AS n,
           received_at > lag(received_at) OVER (PARTITION BY tag ORDER BY received_at) + INTERVAL 30 MINUTES AS is_new
    FROM line_tags
    GROUP BY tag, received_at
)
SELECT tag, min(received_at) AS started_at, max(received_at) AS ended_at, sum(n)::BIGINT AS uses
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY tag ORDER BY received_at) AS episode FROM moments)
GROUP BY tag, episode
"""

STREAM_MILESTONE_ALERTS = f"""
WITH {LINE_TAGS},
climb AS (
    SELECT DISTINCT tag, line_id, received_at,
           count(*) OVER (PARTITION BY tag ORDER BY received_at, line_id) AS total
    FROM line_tags
)
SELECT tag, milestone, line_id, received_at AS reached_at, total
FROM climb JOIN (SELECT pow(10, range)::BIGINT AS milestone FROM range(1, 19)) ON total >= milestone
QUALIFY row_number() OVER (PARTITION BY tag, milestone ORDER BY total) = 1
"""
