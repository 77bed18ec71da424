"""DuckDB reference SQL for the queries in ``topics``."""

from hashpulse.plans.common_sql import LINE_TAGS, build_topics_cte

ANY_TERM_FILTER = """
SELECT line_id, line FROM feed_lines WHERE EXISTS (SELECT 1 FROM topics WHERE contains(lower(line), lower(term)))
"""

TOPIC_FIRST_MATCH = f"""
WITH {build_topics_cte("feed_lines")}
SELECT * FROM line_topics
"""

TOPIC_OVERLAP = f"""
WITH {build_topics_cte("feed_lines")},
matches AS (SELECT DISTINCT line_id, topic FROM feed_lines JOIN topics ON contains(lower(line), lower(term)))
SELECT m.topic, w.topic AS winner, count(*) AS n_lines, count(*) / sum(count(*)) OVER (PARTITION BY m.topic) AS share
FROM matches m JOIN line_topics w USING (line_id)
GROUP BY m.topic, w.topic
"""

TOPIC_TERM_AUDIT = """
WITH listed AS (SELECT topic, lower(term) AS term, count(*)::INT AS entries FROM topics GROUP BY 1, 2),
matches AS (
    SELECT term, count(*) OVER (PARTITION BY line_id) AS terms_in_line
    FROM feed_lines JOIN (SELECT DISTINCT term FROM listed) ON contains(lower(line), term)
)
SELECT topic, term, entries, contains(substr(term, 2), '#') AS glued,
       (SELECT min(o.term) FROM listed o WHERE o.topic = l.topic AND o.term <> l.term AND contains(l.term, o.term))
           AS covered_by,
       (SELECT count(*) FROM matches m WHERE m.term = l.term) AS n_lines,
       (SELECT count(*) FROM matches m WHERE m.term = l.term AND terms_in_line = 1) AS sole_lines
FROM listed l
"""

TAG_CANDIDATES = f"""
WITH {LINE_TAGS}, {build_topics_cte("feed_lines")},
counted AS (
    SELECT topic, tag, count(DISTINCT line_id) AS together
    FROM line_tags LEFT JOIN line_topics USING (line_id)
    WHERE NOT EXISTS (SELECT 1 FROM topics t WHERE contains(tag, lower(t.term)))
    GROUP BY ALL
),
measured AS (
    SELECT *, together / sum(together) FILTER (topic IS NOT NULL) OVER w AS affinity,
           coalesce(sum(together) FILTER (topic IS NULL) OVER w, 0)::BIGINT AS gain
    FROM counted
    WINDOW w AS (PARTITION BY tag)
)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY together DESC, tag)::INT AS rank,
       tag, together, affinity, gain
FROM measured
WHERE topic IS NOT NULL AND together >= 2 AND affinity > 0.5
QUALIFY rank <= 10
"""

TOPIC_RECLASSIFICATION = f"""
WITH repaired AS (
    SELECT priority, topic, unnest(regexp_extract_all(term, '^$|#[^#]*|[^#]+')) AS term FROM topics
), {build_topics_cte("feed_lines", name="stored")}, {build_topics_cte("feed_lines", "repaired", "backfilled")}
SELECT line_id, s.topic AS old_topic, b.topic AS new_topic
FROM backfilled b LEFT JOIN stored s USING (line_id)
WHERE s.topic IS DISTINCT FROM b.topic
"""
