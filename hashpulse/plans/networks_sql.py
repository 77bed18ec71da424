"""DuckDB reference SQL for the queries in ``networks``."""

from hashpulse.plans.common_sql import (
    DEDUPLICATED_MESSAGES,
    MESSAGE_TAGS,
    build_scores_cte,
    build_topics_cte,
)

_PAIRS = f"""{MESSAGE_TAGS},
uses AS (SELECT DISTINCT msg_id, tag FROM message_tags),
sizes AS (SELECT tag, count(*) AS n FROM uses GROUP BY tag),
pairs AS (
    SELECT a.tag AS tag_a, b.tag AS tag_b, a.n AS n_a, b.n AS n_b, count(*) AS together
    FROM (uses JOIN sizes USING (tag)) a JOIN (uses JOIN sizes USING (tag)) b
        ON a.msg_id = b.msg_id AND a.tag <> b.tag
    GROUP BY ALL
    HAVING together >= 2
)"""

TAG_COOCCURRENCE = f"""
WITH {_PAIRS}
SELECT tag_a, tag_b, together, together / (n_a + n_b - together) AS overlap,
       together * (SELECT count(DISTINCT msg_id) FROM uses) / (n_a * n_b) AS lift
FROM pairs
WHERE tag_a < tag_b
"""

TAG_CLUSTERS = f"""
WITH RECURSIVE {_PAIRS},
links AS MATERIALIZED (SELECT tag_a, tag_b FROM pairs WHERE together * 10 >= n_a + n_b - together),
connected (tag, other) AS (
    SELECT tag_a, tag_a FROM links UNION SELECT tag, tag_b FROM connected JOIN links ON tag_a = other
)
SELECT tag, min(other) AS cluster, count(DISTINCT other) AS cluster_size FROM connected GROUP BY tag
"""

TOPIC_SPREAD_OVER_TAGS = f"""
WITH RECURSIVE {_PAIRS},
reached (tag, source, hops) USING KEY (tag) AS (
    SELECT tag, min({{'priority': priority, 'topic': topic}}), 0
    FROM sizes JOIN topics ON tag = lower(term)
    GROUP BY tag
    UNION ALL
    SELECT tag_b, min(source), min(hops) + 1
    FROM reached JOIN pairs ON tag_a = tag
    WHERE tag_b NOT IN (SELECT tag FROM recurring.reached)
    GROUP BY tag_b
)
SELECT tag, source.topic AS topic, hops FROM reached
"""

_ANCESTORS = f"""{DEDUPLICATED_MESSAGES},
texts AS (SELECT msg_id AS line_id, text AS line, lang, created_at FROM firsts),
parents AS MATERIALIZED (
    SELECT c.msg_id AS child, p.msg_id AS parent
    FROM firsts c JOIN firsts p ON c.reply_to = p.msg_id AND p.created_at < c.created_at
),
ancestors (msg_id, ancestor, hops) AS (
    SELECT msg_id, msg_id, 0 FROM firsts
    UNION ALL
    SELECT msg_id, parent, hops + 1 FROM ancestors JOIN parents ON child = ancestor
)"""

REPLY_THREADS = f"""
WITH RECURSIVE {_ANCESTORS}, {build_scores_cte("texts")}
SELECT ancestor AS root_id, count(*) AS n_messages, max(hops) AS depth, max(created_at) AS last_at,
       count(*) FILTER (lang = 'en' AND polarity = 'positive')
           - count(*) FILTER (lang = 'en' AND polarity = 'negative') AS net
FROM ancestors JOIN scores ON line_id = msg_id
WHERE ancestor NOT IN (SELECT child FROM parents)
GROUP BY ancestor
HAVING n_messages >= 2
"""

REPLY_TOPIC_INHERITANCE = f"""
WITH RECURSIVE {_ANCESTORS}, {build_topics_cte("texts")}
SELECT msg_id, topic, ancestor AS source_id, hops
FROM ancestors JOIN line_topics ON line_id = ancestor
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY hops) = 1 AND hops > 0
"""

STREAM_EARLY_REPOSTS = f"""
WITH {DEDUPLICATED_MESSAGES}
SELECT o.msg_id, count(*) AS reposts, count(DISTINCT r.author_id) AS reposters,
       (min(epoch_us(r.created_at) - epoch_us(o.created_at)) // 1000000)::INT AS first_after_seconds
FROM firsts o JOIN firsts r ON r.repost_of = o.msg_id
WHERE o.repost_of IS NULL AND r.created_at BETWEEN o.created_at AND o.created_at + INTERVAL 1 HOUR
GROUP BY o.msg_id
"""
