"""Test that conversations round-trip through formatting and parsing. All turns are synthetic."""

import random
import re
from hashlib import sha256

from hashpulse.llm import chat, queries
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import generate_long_text

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    chat.START,
    chat.END,
    chat.SEPARATOR,
    "<|",
    "<\\|",
    "<",
    "|",
    "\\",
    "\n",
    "$1",
    "😀",
    "﻿",
    "ok ",
]


def test_template_merges_consecutive_turns_with_same_role(spark):
    turns = [
        (1, 2, "assistant", "C"),
        (1, 0, "user", "A <|x"),
        (1, 1, "user", "B"),
        (1, 3, "assistant", "DD"),
    ]
    (row,) = chat.format_conversations(create_df(spark, TURN_SCHEMA, turns)).collect()
    assert row.formatted == (
        "<|im_start|>user\nA <\\|x<|im_sep|>B<|im_end|>\n<|im_start|>assistant\nC<|im_sep|>DD<|im_end|>\n"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["C", "DD"]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(3)
    roles = ["user", "assistant", "assistant", "", f"odd\n{chat.START} +%"]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(FRAGMENTS, k=rng.randrange(5))))
            for _ in range(turn_count)
        ]
        for conv_id, turn_count in enumerate([*range(1, 40), 127, 128, 129, 3000])
    }
    conversations[-5] = [("assistant", generate_long_text())]
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    rng.shuffle(rows)
    parsed_rows = chat.parse_conversations(
        chat.format_conversations(create_df(spark, TURN_SCHEMA, rows))
    ).collect()
    assert {
        row.conv_id: [tuple(turn) for turn in row.turns] for row in parsed_rows
    } == conversations
    assert all(
        row.loss_texts
        == [text for role, text in conversations[row.conv_id] if role == "assistant"]
        for row in parsed_rows
    )


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows.append((None, 0, None, None))
    turns_df = create_df(spark, TURN_SCHEMA, rows).selectExpr(
        "*", "1 AS turns", "2 AS part", "3 AS formatted"
    )
    parsed_turns = dict(
        chat.parse_conversations(chat.format_conversations(turns_df))
        .select("conv_id", "turns")
        .collect()
    )
    assert parsed_turns == {
        1: [("user", text) for text in ("a", "a", "b", "last")],
        None: [("", "")],
    }


def test_oversized_conversation_is_split_into_parts(spark):
    turns_df = create_df(
        spark, TURN_SCHEMA, [(1, turn, "assistant", str(turn)) for turn in range(5)]
    )
    parts_df = chat.parse_conversations(
        chat.format_conversations(turns_df, turns_per_part=2)
    )
    assert collect_sorted_rows(parts_df, "part", "loss_texts") == [
        (0, ["0", "1"]),
        (1, ["2", "3"]),
        (2, ["4"]),
    ]


def test_only_long_conversations_are_split_regardless_of_turn_numbering(spark):
    rows = [(None, 10**15 * turn, "user", str(turn)) for turn in range(-5, 5)] + [
        (None, None, "user", "last")
    ]
    rows += [(1, -(2**63), "user", "a"), (1, 2**63 - 1, "user", "b")] + [
        (2, None, "user", "tied")
    ] * 5
    parts_df = chat.parse_conversations(
        chat.format_conversations(create_df(spark, TURN_SCHEMA, rows), turns_per_part=4)
    )
    assert collect_sorted_rows(
        parts_df, "conv_id", "part", "is_split", "turns.text"
    ) == [
        (None, 0, True, ["-5", "-4", "-3", "-2"]),
        (None, 1, True, ["-1", "0", "1"]),
        (None, 2, True, ["2", "3", "4", "last"]),
        (1, 0, False, ["a", "b"]),
        (2, 0, True, ["tied"] * 5),
    ]


def test_digests_cover_all_parts_of_oversized_conversation(spark):
    messages = [
        (["user", "assistant"][turn % 3 > 0], f"<|{turn}")
        for turn in range(3 * chat.TURNS_PER_PART)
    ]
    conversations = {1: messages, 2: messages[:4]}
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    digests = queries.compute_conversation_digests(
        create_df(spark, TURN_SCHEMA, rows[::-1])
    ).collect()
    assert sorted(row.conv_id for row in digests) == [1, 2]
    for row in digests:
        turns = conversations[row.conv_id]
        transcript_bytes = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        loss_bytes = "".join(
            text for role, text in turns if role == "assistant"
        ).encode()
        assert row[1:5] == (
            len(turns),
            sha256(transcript_bytes).hexdigest(),
            len(loss_bytes),
            sha256(loss_bytes).hexdigest(),
        )


def test_concatenated_parts_match_unsplit_conversation(spark):
    rng = random.Random(4)
    roles = ["user", "assistant", "assistant", None, "odd\n+"]
    turn_numbers = [*range(20), *range(60, 80), None]
    rows = [
        (rng.choice([1, None]), *map(rng.choice, (turn_numbers, roles, FRAGMENTS)))
        for _ in range(120)
    ]
    rows += [(2, turn, "assistant", "") for turn in range(10)] + [
        (3, 0, "user", "short")
    ]

    def split_and_reassemble(turns_per_part):
        parts_df = chat.parse_conversations(
            chat.format_conversations(
                create_df(spark, TURN_SCHEMA, rows), turns_per_part=turns_per_part
            )
        )
        conversations = {}
        for row in parts_df.orderBy("part").collect():
            formatted, turns, loss_texts = conversations.get(row.conv_id, ("", [], []))
            conversations[row.conv_id] = (
                formatted + row.formatted,
                turns + row.turns,
                loss_texts + row.loss_texts,
            )
        return conversations

    assert split_and_reassemble(3) == split_and_reassemble(len(rows))


def test_oversized_single_role_conversation_counts_as_one_message(spark):
    turn_count = chat.TURNS_PER_PART + 1
    turns_df = create_df(
        spark, TURN_SCHEMA, [(1, turn, "assistant", "a") for turn in range(turn_count)]
    )
    formatted = (
        f"{chat.START}assistant\n{chat.SEPARATOR.join('a' * turn_count)}{chat.END}"
    )
    assert collect_sorted_rows(
        queries.compute_conversation_digests(turns_df), "loss_chars", "formatted_chars"
    ) == [(turn_count, len(formatted))]


def test_empty_input_returns_no_conversations(spark):
    assert (
        queries.compute_conversation_digests(
            create_df(spark, TURN_SCHEMA, [])
        ).collect()
        == []
    )


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, sample_dir, capsys):
    queries.compute_conversation_digests(
        queries.read_table(spark, sample_dir, "conversations")
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), re.search("Python|Arrow|Pandas", plan)) == (1, None)
