"""DuckDB reference SQL for the queries in ``dashboards``."""

from hashpulse.plans.common_sql import LINE_TAGS

_STRING_PATTERN = r"""(''[^''\\]*''|"[^"\\]*")"""
_INTEGER_PATTERN = "-?(0|[1-9][0-9]{0,17})"

_UPDATES = rf"""
requests AS (SELECT DISTINCT * FROM dashboard_requests),
updates AS (
    SELECT request_id, board_id, received_at,
           CASE WHEN label IS NULL OR data IS NULL THEN 400
                WHEN regexp_full_match(label, ' *\[ *({_STRING_PATTERN} *(, *{_STRING_PATTERN} *)*)?\] *')
                 AND regexp_full_match(data, ' *\[ *({_INTEGER_PATTERN} *(, *{_INTEGER_PATTERN} *)*)?\] *') THEN 201
                ELSE 500 END AS status,
           CASE WHEN status = 201
                THEN list_transform(regexp_extract_all(label, '{_STRING_PATTERN}'), lambda item: item[2:-2]) END AS labels,
           CASE WHEN status = 201 THEN regexp_extract_all(data, '-?[0-9]+')::BIGINT[] END AS counts,
           len(labels) = len(counts) AS aligned
    FROM requests
    WHERE method = 'POST' AND path = '/updateData'
)"""

_CHANGES = f"""{_UPDATES},
changes AS (
    SELECT board_id, received_at, request_id, true AS is_update, labels, counts FROM updates WHERE status = 201
    UNION ALL
    SELECT board_id, received_at, request_id, false, [], [] FROM requests WHERE method = 'GET' AND path = '/'
)"""

_READINGS = f"""{_UPDATES},
readings AS (
    SELECT board_id, received_at, request_id, label, arg_max(total, position) AS total
    FROM (
        SELECT *, unnest(labels) AS label, unnest(counts) AS total, generate_subscripts(labels, 1) AS position
        FROM updates
        WHERE aligned
    )
    GROUP BY ALL
)"""

DECODE_PAYLOADS = f"""
WITH {_UPDATES}
SELECT * EXCLUDE (received_at) FROM updates
"""

DASHBOARD_STATE = f"""
WITH {_CHANGES}
SELECT board_id, coalesce(labels, []) AS labels, coalesce(counts, []) AS counts, request_id AS changed_by
FROM (SELECT DISTINCT board_id FROM requests) LEFT JOIN changes USING (board_id)
QUALIFY row_number() OVER (PARTITION BY board_id ORDER BY received_at DESC, request_id DESC) = 1
"""

POLL_REPLIES = f"""
WITH {_CHANGES},
places AS (SELECT request_id, row_number() OVER (ORDER BY received_at, request_id) AS place FROM requests)
SELECT p.request_id, p.board_id, CASE WHEN is_update THEN c.request_id END AS update_id,
       CASE WHEN is_update THEN (epoch_us(p.received_at) - epoch_us(c.received_at)) // 1000000 END AS age_seconds,
       coalesce(labels, []) AS labels, coalesce(counts, []) AS counts
FROM (SELECT * FROM requests JOIN places USING (request_id) WHERE method = 'GET' AND path = '/refreshData') p
ASOF LEFT JOIN (SELECT * FROM changes JOIN places USING (request_id)) c
    ON p.board_id = c.board_id AND p.place > c.place
"""

LATEST_TOTAL_PER_LABEL = f"""
WITH {_READINGS}
SELECT board_id, label, total, received_at AS updated_at,
       request_id IN (
           SELECT last(request_id ORDER BY received_at, request_id) FROM updates WHERE aligned GROUP BY board_id
       ) AS in_latest
FROM readings
QUALIFY row_number() OVER (PARTITION BY board_id, label ORDER BY received_at DESC, request_id DESC) = 1
"""

TOTALS_ACROSS_RESTARTS = f"""
WITH {_READINGS}
SELECT board_id, label, count(*) AS readings, count(*) FILTER (next_total < total) AS resets,
       (sum(total) FILTER (next_total IS NULL OR next_total < total))::BIGINT AS lifetime_total
FROM (
    SELECT *, lead(total) OVER (PARTITION BY board_id, label ORDER BY received_at, request_id) AS next_total
    FROM readings
)
GROUP BY ALL
"""

PUBLISHER_AUDIT = f"""
WITH {_UPDATES},
paused AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER w AS pause
    FROM updates
    WINDOW w AS (PARTITION BY board_id ORDER BY received_at, request_id)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 60000000) OVER w AS session
    FROM paused
    WINDOW w AS (PARTITION BY board_id ORDER BY received_at, request_id)
),
compared AS (
    SELECT *, labels = lag(labels) OVER w AND counts = lag(counts) OVER w AS is_unchanged
    FROM numbered
    WINDOW w AS (PARTITION BY board_id, session, status ORDER BY received_at, request_id)
)
SELECT board_id, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS updates,
       count(*) FILTER (status <> 201) AS rejected, count(*) FILTER (NOT aligned) AS misaligned,
       count(*) FILTER (is_unchanged) AS unchanged,
       (coalesce(max(pause) FILTER (pause <= 60000000), 0) // 1000000)::INT AS longest_pause
FROM compared
GROUP BY board_id, session
"""

WATCHLIST_TOP_TAGS = f"""
WITH {LINE_TAGS},
covered AS (
    SELECT DISTINCT board_id, tag, line_id, uses
    FROM (SELECT tag, line_id, received_at, count(*) AS uses FROM line_tags GROUP BY ALL)
    JOIN watchlists ON lower(term) = tag
    WHERE added_at <= received_at AND (removed_at IS NULL OR removed_at > received_at)
)
SELECT board_id, row_number() OVER (PARTITION BY board_id ORDER BY sum(uses) DESC, tag)::INT AS rank,
       tag, sum(uses)::BIGINT AS total
FROM covered
GROUP BY board_id, tag
QUALIFY rank <= 10
"""

WATCHLIST_TERM_HITS = """
WITH terms AS (
    SELECT lower(term) AS term, count(DISTINCT board_id) AS boards FROM watchlists WHERE term <> '' GROUP BY 1
),
lowered AS MATERIALIZED (SELECT received_at, lower(line) AS line FROM feed_lines)
SELECT term, boards, count(line) AS n_lines, max(received_at) AS last_hit
FROM terms LEFT JOIN lowered ON contains(line, term)
GROUP BY ALL
"""
