"""Generate small random tables covering the edge cases that the schemas allow.

All data, including the malformed payloads, is synthetic. Values are drawn from small pools so that
ties, duplicates, nulls and boundary timestamps are common. Each table is a directory of multiple files.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

TAGS = [f"#t{n}" for n in range(14)]
TAGS += [
    "#T1",
    "#t1,",
    "x#t2",
    "#t10x",
    "#",
    "#a#b",
    "#a",
    "#b",
    "#É",
    "#r&b",
    "#😀",
    "#ﬀ",
]
WORDS = [
    "good",
    "GOOD!",
    "bad",
    "fine",
    "meh",
    "very",
    "hardly",
    "not",
    "never",
    "but",
    "a",
    "2024",
    "thing",
    "slang",
]
NOISE_TOKENS = [
    "",
    "@ann",
    "@Bob_1",
    "@cy",
    "https://x.example/good",
    "é://good",
    "don't",
]
NOISE_TOKENS += ["good\tbad", "good\u00a0#t3", "\u2028"]
LONG_TAG = "#" + "long" * 11
BOUNDARY_OFFSETS = [0, 0, 1, 2, 59, 60, 61, 120, 600, 1200, 1800, 3599]

TIMESTAMP_TYPE = pa.timestamp("us")
ID_TYPE = pa.int64()
STRING_TYPE = pa.string()
DECIMAL_TYPE = pa.decimal128(6, 3)
POINT_TYPE = pa.struct([("lon", pa.float64()), ("lat", pa.float64())])


class _FeedGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def time(self):
        hours = self.pick(0, 1, 23, 24, 25, 25, 26, 26, 27, 27, 28, 47, 48, 50)
        offset = timedelta(
            hours=hours,
            seconds=self.choice(BOUNDARY_OFFSETS),
            microseconds=self.pick(0, 0, 0, 1, 999_999),
        )
        return datetime(2024, 3, 9) + offset

    def line(self):
        if self.random() < 0.02:
            return " ".join(
                self.sample(TAGS, 22) + [f"#rare{self.randrange(60)}" for _ in range(9)]
            )
        pair_index = self.randrange(25)
        token_pool = self.pick(
            TAGS + WORDS * 3 + NOISE_TOKENS,
            WORDS + ["#t0", LONG_TAG],
            [f"#p{pair_index}", f"#p{pair_index + 1}"],
        )
        return self.pick("", "", "", "RT @ann: ") + " ".join(
            self.choices(token_pool, k=self.randrange(9))
        )

    def text(self):
        line_endings = ["\n", "\r\n", "\r", "\n\n"]
        extra_lines = "".join(
            self.choice(line_endings) + self.line()
            for _ in range(self.pick(0, 0, 1, 2))
        )
        return self.line() + extra_lines + self.pick("", "", "", *line_endings)

    def sometimes_null(self, value):
        return None if self.random() < 0.1 else value

    def lang(self):
        return self.pick("en", "en", "en", "en", "EN", "und", None)

    def message(self, size):
        msg_id = self.randrange(size)
        created_at = self.time()
        delay = timedelta(seconds=self.pick(0, 1, 60, 600, 1200, 1201, 90_000, -5))
        geo = {
            "lon": self.pick(-130.0, 100.0, 100.5, None),
            "lat": self.pick(-20.0, 50.0, 51.0, None),
        }
        return (
            msg_id,
            created_at,
            created_at + delay,
            self.sometimes_null(self.randrange(6)),
            self.pick("Ann", "ann", "bob_1", "dee", None),
            self.lang(),
            self.sometimes_null(self.text()),
            self.pick(None, None, None, self.text()),
            self.pick(None, self.randrange(20)),
            self.pick(None, msg_id, msg_id - 1, msg_id - 1, self.randrange(size)),
            self.sometimes_null(geo),
        )

    def payload(self, size):
        msg_id = self.randrange(size // 2, size + size // 4)
        created_at = self.time().strftime("%Y-%m-%dT%H:%M:%SZ")
        message = {
            "id": self.pick(*[msg_id] * 12, str(msg_id), float(msg_id), 2**63, None),
            "created_at": self.pick(
                *[created_at] * 12,
                "2024-02-30T00:00:00Z",
                created_at[:-1],
                created_at + "\n",
                7,
            ),
            "text": self.pick(*[self.text()] * 12, None, 5, ["#t1"], {"text": "#t1"}),
            "lang": self.pick(*[self.lang()] * 9, 1),
            "author": self.pick({"id": 3}, {"id": "3"}, "ann", [3], None),
            "extended": self.pick({"full_text": "whole"}, {"full_text": 1}, "", {}),
        }
        shuffled = dict(self.sample(list(message.items()), len(message)))
        encoded = json.dumps(shuffled, ensure_ascii=self.pick(True, False))
        notices = [
            {"delete": {"id": self.pick(msg_id, msg_id, str(msg_id))}},
            {"limit": {"missed": self.pick(3, 1.5)}},
        ]
        malformed = [
            None,
            "",
            " ",
            "busy",
            "[]",
            "null",
            f"[{encoded}]",
            encoded[:-9],
            encoded + "}",
            encoded * 2,
        ]
        return self.pick(
            *[encoded] * 8, *map(json.dumps, notices), self.choice(malformed)
        )

    def request(self, request_id):
        route = self.pick(
            *[("POST", "/updateData")] * 8,
            *[("GET", "/refreshData")] * 4,
            ("GET", "/"),
            ("POST", "/"),
        )
        labels = self.choices(
            ["#a", "#A", "b, ]", "it's", ""], k=self.pick(0, 1, 1, 2, 3)
        )
        counts = self.choices([0, 5, 5, 9, -2], k=self.pick(*[len(labels)] * 5, 1))
        label = self.pick(
            *[repr(labels)] * 12,
            json.dumps(labels),
            f" {labels} ",
            "['a',]",
            "['a\\'']",
            "['a'",
            None,
        )
        data = self.pick(
            *[repr(counts)] * 14,
            "[01]",
            "[1.5]",
            f"[{10**18}]",
            f"{counts}\n",
            "",
            None,
        )
        board_id = self.pick(1, 1, 1, 2, 3, 100 + request_id)
        return (
            request_id,
            board_id,
            self.time(),
            self.sometimes_null(route[0]),
            route[1],
            label,
            data,
        )

    def watch(self):
        term = self.pick(*TAGS, "#t1 ", "t1", "o", "good bad", "#unused", "", None)
        return (
            self.randrange(4),
            term,
            self.time(),
            self.pick(None, self.time(), self.time()),
        )


def write(output_dir, size=600, seed=0):
    """Write all standard tables to ``output_dir``, with about ``size`` rows in each variable-size table."""
    generator = _FeedGenerator(seed)

    def write_table(name, rows, **column_types):
        generator.shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            records = [
                dict(zip(column_types, row, strict=True)) for row in rows[part::2]
            ]
            path = output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(pa.Table.from_pylist(records, pa.schema(column_types)), path)

    messages = list(
        {
            (row[0], row[2]): row
            for row in (generator.message(size) for _ in range(size))
        }.values()
    )
    write_table(
        "messages",
        messages + messages[:20],
        msg_id=ID_TYPE,
        created_at=TIMESTAMP_TYPE,
        received_at=TIMESTAMP_TYPE,
        author_id=ID_TYPE,
        author=STRING_TYPE,
        lang=STRING_TYPE,
        text=STRING_TYPE,
        full_text=STRING_TYPE,
        repost_of=ID_TYPE,
        reply_to=ID_TYPE,
        geo=POINT_TYPE,
    )
    deliveries = [(n, generator.time(), generator.payload(size)) for n in range(size)]
    write_table(
        "raw_messages",
        deliveries,
        delivery_id=ID_TYPE,
        received_at=TIMESTAMP_TYPE,
        value=STRING_TYPE,
    )
    lines = [
        (
            n,
            generator.time(),
            generator.randrange(size),
            generator.randrange(2),
            generator.sometimes_null(generator.line()),
        )
        for n in range(2 * size)
    ]
    write_table(
        "feed_lines",
        lines,
        line_id=ID_TYPE,
        received_at=TIMESTAMP_TYPE,
        msg_id=ID_TYPE,
        line_no=pa.int32(),
        line=STRING_TYPE,
    )
    requests = [generator.request(n) for n in range(size)]
    request_types = dict(
        request_id=ID_TYPE,
        board_id=ID_TYPE,
        received_at=TIMESTAMP_TYPE,
        method=STRING_TYPE,
        path=STRING_TYPE,
        label=STRING_TYPE,
        data=STRING_TYPE,
    )
    write_table("dashboard_requests", requests + requests[:30], **request_types)
    watchlist_rows = [generator.watch() for _ in range(size // 2)]
    write_table(
        "watchlists",
        watchlist_rows,
        board_id=ID_TYPE,
        term=STRING_TYPE,
        added_at=TIMESTAMP_TYPE,
        removed_at=TIMESTAMP_TYPE,
    )
    labels = ["positive", "negative", "Positive", "unsure", None]
    ratings = [
        (
            n,
            generator.sometimes_null(generator.line()),
            generator.choice(labels),
            n % 5 == 0,
        )
        for n in range(size)
    ]
    write_table(
        "rated_lines",
        ratings,
        rating_id=ID_TYPE,
        line=STRING_TYPE,
        label=STRING_TYPE,
        holdout=pa.bool_(),
    )
    write_table(
        "casual_lines",
        [(line[0], line[-1]) for line in lines],
        line_id=ID_TYPE,
        line=STRING_TYPE,
    )
    write_table(
        "tagged_posts",
        [(line[0], line[-1]) for line in lines],
        post_id=ID_TYPE,
        text=STRING_TYPE,
    )

    tracked_terms = [
        *TAGS[:13],
        "#T1",
        "#é",
        "#😀",
        "#ﬀ",
        "#r&b",
        "thing",
        "#unused",
        LONG_TAG,
    ]
    write_table("track_terms", [(term,) for term in tracked_terms], term=STRING_TYPE)
    topics = [
        (2, "B", "#T1"),
        (2, "A", "#t2"),
        (1, "C", "#a#b"),
        (3, "A", "#t0"),
        (3, "D", "#t0"),
        (4, "D", "#r&b"),
    ]
    topics += [(2, "B", "#t1"), (2, "B", "#t10"), (5, "E", "#p0"), (0, "F", "#unused")]
    write_table(
        "topics", topics, priority=pa.int32(), topic=STRING_TYPE, term=STRING_TYPE
    )
    valences = [
        ("good", "1.9"),
        ("good", "1.2"),
        ("bad", "-2.5"),
        ("fine", "0.8"),
        ("meh", "0"),
        ("never", "-0.2"),
    ]
    valences += [("but", "0.1"), ("a", "3"), ("THING", "2"), (":)", "2")]
    write_table(
        "lexicon",
        [(term, Decimal(value)) for term, value in valences],
        term=STRING_TYPE,
        valence=DECIMAL_TYPE,
    )
    weights = [("very", "0.293"), ("very", "0.1"), ("hardly", "-0.293"), ("fine", "-2")]
    write_table(
        "modifiers",
        [(term, Decimal(value)) for term, value in weights],
        term=STRING_TYPE,
        weight=DECIMAL_TYPE,
    )
    write_table(
        "negations",
        [("not",), ("not",), ("never",), ("hardly",), ("don't",)],
        term=STRING_TYPE,
    )
    write_table(
        "idioms",
        [("very bad", Decimal("-1")), ("very bad", Decimal("2"))],
        term=STRING_TYPE,
        valence=DECIMAL_TYPE,
    )
    return str(output_dir)
