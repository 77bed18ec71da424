"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The reference queries define the expected results as directly as possible and are not designed to scale.
"""

DEDUPLICATED_MESSAGES = """
firsts AS (
    SELECT * FROM messages QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY received_at) = 1
)"""

MESSAGE_TAGS = rf"""{DEDUPLICATED_MESSAGES},
message_tags AS (
    SELECT * FROM (SELECT *, lower(unnest(regexp_split_to_array(text, '[ \r\n]'))) AS tag FROM firsts)
    WHERE contains(tag, '#')
)"""

LINE_TAGS = """
line_tags AS (
    SELECT * FROM (SELECT *, lower(unnest(string_split(line, ' '))) AS tag FROM feed_lines)
    WHERE contains(tag, '#')
)"""

TRACKED_TAGS = """
tracked AS (SELECT DISTINCT lower(term) AS tag FROM track_terms WHERE contains(term, '#'))"""


def _json_string(path: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '$.{path}') = 'VARCHAR' THEN doc ->> '$.{path}' END"
    )


def _json_integer(path: str) -> str:
    is_integer = f"json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(doc ->> '$.{path}' AS BIGINT) END"


PARSED_DELIVERIES = rf"""
parsed AS (
    SELECT delivery_id, received_at,
           coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
           {_json_string("text")} AS text,
           {_json_string("lang")} AS lang,
           {_json_string("extended.full_text")} AS full_text,
           {_json_integer("id")} AS msg_id,
           {_json_integer("author.id")} AS author_id,
           {_json_integer("delete.id")} AS deleted_id,
           {_json_integer("limit.missed")} AS missed,
           CASE WHEN regexp_full_match(doc ->> '$.created_at', '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                THEN try_strptime(doc ->> '$.created_at', '%Y-%m-%dT%H:%M:%SZ') END AS created_at
    FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS doc FROM raw_messages)
)"""


def build_lines_cte(source: str) -> str:
    """Build the ``framed`` CTE, which splits the ``text`` of ``source`` into one row per ``line``."""
    return rf"""
framed AS (
    SELECT * EXCLUDE (pieces), (generate_subscripts(pieces, 1) - 1)::INT AS line_no, unnest(pieces) AS line
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(text, '(\r\n|\n|\r)$', ''), '\r\n|\n|\r') AS pieces
        FROM {source}
    )
)"""


def build_topics_cte(
    source: str, topics_table: str = "topics", name: str = "line_topics"
) -> str:
    """Build a CTE with the ``line_id`` and assigned ``topic`` of each line in ``source`` that matches a topic."""
    return f"""
{name} AS (
    SELECT line_id, first(topic ORDER BY priority, topic) AS topic
    FROM {source} JOIN {topics_table} ON contains(lower(line), lower(term))
    GROUP BY line_id
)"""


# DuckDB's \w and \S are ASCII-only, so use explicit Unicode character classes.
CLEANED_LINE = r"""trim(regexp_replace(regexp_replace(lower(line),
    '(@[A-Za-z0-9]+)|([^0-9A-Za-z \t])|([\pL\pN_]+://[^\s\pZ\x0B\x{85}]+)', ' ', 'g'),
    '[ \t]+', ' ', 'g'))"""


def build_scores_cte(source: str) -> str:
    """Build the CTEs ``hits`` (each lexicon match's value) and ``scores`` (``source`` rows with sentiment scores)."""
    return f"""
word_lists AS (
    SELECT line_id, list_filter(string_split({CLEANED_LINE}, ' '), lambda w: length(w) > 1) AS words
    FROM {source}
),
word_roles AS (
    SELECT *,
           (SELECT max(valence)::DOUBLE FROM lexicon WHERE term = word) AS valence,
           coalesce((SELECT max(weight)::DOUBLE FROM modifiers WHERE term = word), 0) AS weight,
           (word IN (SELECT term FROM negations))::INT AS negates
    FROM (
        SELECT line_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
               list_position(words, 'but') AS but
        FROM word_lists
    )
),
hits AS (
    SELECT line_id, word,
           lag(negates, 1, 0) OVER w + lag(negates, 2, 0) OVER w + lag(negates, 3, 0) OVER w AS n_negations,
           lag(weight, 1, 0) OVER w + lag(weight, 2, 0) OVER w * 0.95 + lag(weight, 3, 0) OVER w * 0.9 AS degree,
           (valence + sign(valence) * degree) * pow(-0.74, n_negations)
               * CASE WHEN place < but THEN 0.5 WHEN place > but THEN 1.5 ELSE 1 END AS value
    FROM word_roles
    WINDOW w AS (PARTITION BY line_id ORDER BY place)
    QUALIFY valence IS NOT NULL
),
scores AS (
    SELECT {source}.*, coalesce(n_hits, 0)::INT AS hits,
           coalesce(round(s / sqrt(s * s + 15), 4), 0) + 0.0 AS compound,
           CASE WHEN compound > 0.2 THEN 'positive' WHEN compound < -0.2 THEN 'negative' ELSE 'neutral' END
               AS polarity
    FROM {source}
    LEFT JOIN (SELECT line_id, count(*) AS n_hits, sum(value) AS s FROM hits GROUP BY line_id) USING (line_id)
)"""


def build_classified_cte(source: str) -> str:
    """Build the ``classified`` CTE: the rows of ``source`` that match a topic, with their topic and scores."""
    return f"""{build_topics_cte(source)}, {build_scores_cte(source)},
classified AS (SELECT * FROM scores JOIN line_topics USING (line_id))"""
