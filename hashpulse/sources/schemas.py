"""Schemas for the standard tables, always explicit rather than inferred. All timestamps are in UTC."""

SCHEMAS = {
    # Message archive: one row per message delivery.
    "messages": """
        msg_id bigint, created_at timestamp_ntz, received_at timestamp_ntz, author_id bigint,
        author string, lang string, text string, full_text string, repost_of bigint, reply_to bigint,
        geo struct<lon double, lat double>""",
    # Raw feed: one JSON payload per delivery.
    "raw_messages": "delivery_id bigint, received_at timestamp_ntz, value string",
    # Feed input for the counting jobs: one row per line of text.
    "feed_lines": "line_id bigint, received_at timestamp_ntz, msg_id bigint, line_no int, line string",
    # Dashboard request log.
    "dashboard_requests": """
        request_id bigint, board_id bigint, received_at timestamp_ntz, method string, path string,
        label string, data string""",
    # Terms tracked by each dashboard, valid from added_at (inclusive) to removed_at (exclusive).
    "watchlists": "board_id bigint, term string, added_at timestamp_ntz, removed_at timestamp_ntz",
    # Lines with human-annotated sentiment labels.
    "rated_lines": "rating_id bigint, line string, label string, holdout boolean",
    # Additional corpora: informal lines, and posts on many niche topics.
    "casual_lines": "line_id bigint, line string",
    "tagged_posts": "post_id bigint, text string",
    # Reference lists that configure the analyses.
    "track_terms": "term string",
    "topics": "priority int, topic string, term string",
    "lexicon": "term string, valence decimal(6,3)",
    "modifiers": "term string, weight decimal(6,3)",
    "negations": "term string",
    "idioms": "term string, valence decimal(6,3)",
}
