"""DuckDB reference SQL for the queries in ``sentiment``."""

from hashpulse.plans.common_sql import (
    CLEANED_LINE,
    DEDUPLICATED_MESSAGES,
    LINE_TAGS,
    PARSED_DELIVERIES,
    build_classified_cte,
    build_lines_cte,
    build_scores_cte,
)

_SCORES = build_scores_cte("feed_lines")
_CLASSIFIED = build_classified_cte("feed_lines")
_POSITIVE = "count(*) FILTER (polarity = 'positive') AS positive"
_NEUTRAL = "count(*) FILTER (polarity = 'neutral') AS neutral"
_NEGATIVE = "count(*) FILTER (polarity = 'negative') AS negative"

CLEAN_TEXT = f"SELECT line_id, {CLEANED_LINE} AS cleaned FROM feed_lines"

SENTIMENT_SCORE = f"""
WITH {_SCORES}
SELECT line_id, hits, compound, polarity FROM scores
"""

TOPIC_POLARITY_COUNTS = f"""
WITH {DEDUPLICATED_MESSAGES},
english AS (SELECT text FROM firsts WHERE lang = 'en'), {build_lines_cte("english")},
records AS MATERIALIZED (
    SELECT row_number() OVER () AS line_id, *
    FROM (SELECT 'line' AS kind, line FROM framed UNION ALL SELECT 'message', text FROM english)
), {build_classified_cte("records")}
SELECT topic, polarity, count(*) FILTER (kind = 'line') AS n_lines, count(*) FILTER (kind = 'message') AS n_messages
FROM classified
GROUP BY ALL
"""

TOPIC_SENTIMENT_LIVE = f"""
WITH {_CLASSIFIED}
SELECT topic, polarity, topic || '-' || polarity AS label, count(*) AS total FROM classified GROUP BY ALL
"""

TOPIC_CHART = f"""
SELECT coalesce(list(label ORDER BY topic, polarity), []) AS labels,
       coalesce(list(total ORDER BY topic, polarity), []) AS counts
FROM ({TOPIC_SENTIMENT_LIVE})
"""

FEED_TO_SENTIMENT_CHART = f"""
WITH {PARSED_DELIVERIES},
english AS (SELECT text FROM parsed WHERE lang = 'en'), {build_lines_cte("english")},
records AS MATERIALIZED (SELECT row_number() OVER () AS line_id, line FROM framed), {build_classified_cte("records")}
SELECT topic || '-' || polarity AS label, count(*) AS total,
       (row_number() OVER (ORDER BY topic, polarity) - 1)::INT AS position
FROM classified
GROUP BY topic, polarity
"""

RUNNING_TOPIC_POLARITY = f"""
WITH {_CLASSIFIED},
hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(received_at)), max(received_at), INTERVAL 1 HOUR))
        AS hour_start
    FROM feed_lines
)
SELECT hour_start, topic, polarity, count(*) FILTER (received_at >= hour_start) AS added, count(*) AS total
FROM hours JOIN classified ON received_at < hour_start + INTERVAL 1 HOUR
GROUP BY ALL
"""

NET_SENTIMENT = f"""
WITH {_CLASSIFIED}
SELECT topic, received_at::DATE AS day, {_POSITIVE}, {_NEUTRAL}, {_NEGATIVE},
       positive - negative AS net, avg(compound) AS mean_compound
FROM classified
GROUP BY CUBE (topic, day)
HAVING count(*) > 0
"""

EXTREME_LINES = f"""
WITH {_CLASSIFIED},
entries AS (
    SELECT received_at::DATE AS day, topic, polarity, line, compound, min(line_id) AS line_id, count(*) AS copies
    FROM classified
    WHERE polarity <> 'neutral'
    GROUP BY ALL
)
SELECT day, topic, polarity,
       row_number() OVER (PARTITION BY day, topic, polarity ORDER BY abs(compound) DESC, line_id)::INT AS rank,
       line_id, line, compound, copies
FROM entries
QUALIFY rank <= 5
"""

SENTIMENT_QUANTILES = f"""
WITH {_CLASSIFIED},
sorted AS (
    SELECT topic, received_at::DATE AS day, list(compound ORDER BY compound) AS compounds, count(*) AS n_lines
    FROM classified
    GROUP BY ALL
)
SELECT topic, day, percentile, compounds[(percentile * n_lines + 99) // 100] AS compound, n_lines
FROM (SELECT *, unnest([5, 25, 50, 75, 95]) AS percentile FROM sorted)
"""

POLARITY_THRESHOLD_SWEEP = f"""
WITH {_CLASSIFIED}
SELECT topic, threshold_pct, count(*) FILTER (score > threshold_pct) AS positive,
       count(*) FILTER (abs(score) <= threshold_pct) AS neutral, count(*) FILTER (score < -threshold_pct) AS negative
FROM (
    SELECT topic, compound::DECIMAL(5, 4) * 100 AS score, unnest(range(0, 55, 5))::INT AS threshold_pct
    FROM classified
)
GROUP BY ALL
"""

WORD_CONTRIBUTIONS = f"""
WITH {_CLASSIFIED}
SELECT topic, word, count(*) AS uses, count(*) FILTER (n_negations > 0) AS negated,
       sum(greatest(value, 0)) AS raising, sum(least(value, 0)) AS lowering
FROM hits JOIN line_topics USING (line_id)
GROUP BY ALL
"""

TAG_SENTIMENT = f"""
WITH {_SCORES}, {LINE_TAGS}
SELECT tag, count(*) AS n_lines, {_POSITIVE}, {_NEUTRAL}, {_NEGATIVE}, avg(compound) AS mean_compound
FROM (SELECT DISTINCT line_id, tag FROM line_tags) JOIN scores USING (line_id)
GROUP BY tag
"""

MENTION_SENTIMENT = f"""
WITH {_SCORES},
mentions AS (
    SELECT DISTINCT line_id, polarity, lower(unnest(regexp_extract_all(line, '@([A-Za-z0-9_]+)', 1))) AS handle
    FROM scores
    WHERE NOT starts_with(line, 'RT @')
)
SELECT handle, count(*) AS n_lines, {_POSITIVE}, {_NEGATIVE}, positive - negative AS net
FROM mentions
GROUP BY handle
"""

LEXICON_GAPS = f"""
WITH {_SCORES}
SELECT word, count(*) AS n_lines, count(*) FILTER (hits = 0) AS unscored_lines, {_POSITIVE}, {_NEGATIVE},
       (positive - negative) / n_lines AS lean
FROM (SELECT DISTINCT line_id, word FROM word_roles) JOIN scores USING (line_id)
WHERE NOT regexp_full_match(word, '[0-9]+')
  AND word NOT IN (SELECT term FROM lexicon UNION SELECT term FROM modifiers UNION SELECT term FROM negations)
GROUP BY word
HAVING n_lines >= 5
"""

RATING_AGREEMENT = f"""
WITH rated AS (SELECT rating_id AS line_id, line, label FROM rated_lines), {build_scores_cte("rated")},
cells AS (
    SELECT label, unnest(['positive', 'neutral', 'negative']) AS polarity
    FROM (SELECT unnest(['positive', 'neutral', 'negative']) AS label)
)
SELECT label, polarity, count(line_id) AS ratings,
       ratings / nullif(sum(ratings) OVER (PARTITION BY label), 0) AS share_of_label,
       ratings / nullif(sum(ratings) OVER (PARTITION BY polarity), 0) AS share_of_polarity
FROM cells LEFT JOIN scores USING (label, polarity)
GROUP BY label, polarity
"""

TOPIC_COUNTS_COMPACTION = f"""
WITH {_CLASSIFIED}
SELECT time_bucket(if(is_finished, INTERVAL 1 DAY, INTERVAL 2 SECONDS), received_at) AS period_start,
       topic, polarity, if(is_finished, 'day', 'interval') AS grain, count(*) AS n_lines
FROM (SELECT *, received_at::DATE < (SELECT max(received_at)::DATE FROM feed_lines) AS is_finished FROM classified)
GROUP BY ALL
"""

TOPIC_SENTIMENT_RECOVERY = f"""
WITH {_CLASSIFIED}
SELECT *, (sum(added) OVER (PARTITION BY topic, polarity ORDER BY day))::BIGINT AS total
FROM (SELECT received_at::DATE AS day, topic, polarity, count(*) AS added FROM classified GROUP BY ALL)
"""

STREAM_MOOD_SHIFTS = f"""
WITH {_CLASSIFIED},
hours AS (
    SELECT topic, date_trunc('hour', received_at) AS hour_start, count(*) AS n, {_POSITIVE}, {_NEGATIVE},
           positive - negative AS net
    FROM classified
    GROUP BY topic, hour_start
)
SELECT h.topic, h.hour_start, h.n AS n_lines, h.net / h.n AS mood, h.net / h.n - p.net / p.n AS shift,
       coalesce(h.n >= 5 AND p.n >= 5 AND 4 * abs(h.net * p.n - p.net * h.n) >= h.n * p.n, false) AS alert
FROM hours h LEFT JOIN hours p ON p.topic = h.topic AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
"""
