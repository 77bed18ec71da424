"""Tests for raw feed parsing. All payloads, including the malformed ones, are synthetic."""

from datetime import datetime

from hashpulse.operators.deliveries import explode_lines, parse
from tests.helpers import deliveries, payload, collect_sorted_rows


def parsed(spark, payloads, *fields):
    parsed_df = parse(
        deliveries(spark, *payloads), *(name for name in fields if name != "status")
    )
    return [row[1:] for row in collect_sorted_rows(parsed_df, "delivery_id", *fields)]


def test_payload_must_be_single_json_object(spark):
    valid = '{"text":"a"}'
    malformed = [
        None,
        "",
        " ",
        "busy",
        "7",
        "null",
        '"a"',
        f"[{valid}]",
        valid[:-1],
        valid + "x",
        valid + valid,
    ]
    malformed += [
        f"{valid},{valid}",
        f"{valid}]",
        "{'text':'a'}",
        '{"text":"a",}',
        '{"text":"a","n":NaN}',
    ]
    assert parsed(spark, malformed, "status", "text") == [("malformed", None)] * len(
        malformed
    )


def test_text_must_be_top_level_string(spark):
    payloads = [
        {},
        {"delete": {"id": 1}},
        {"text": None},
        {"text": 5},
        {"text": ["a"]},
        {"Text": "a"},
    ]
    payloads.append({"quoted": {"text": "a"}})
    assert parsed(spark, payloads, "status", "text") == [("no_text", None)] * len(
        payloads
    )


def test_text_is_decoded_and_otherwise_unchanged(spark):
    payloads = [
        ' {"text": "\\u00c9 \\ud83d\\ude00\\n&amp; "} ',
        {"text": ""},
        {"text": "5"},
    ]
    assert parsed(spark, payloads, "status", "text") == [
        ("ok", "É 😀\n&amp; "),
        ("ok", ""),
        ("ok", "5"),
    ]


def test_id_must_be_64_bit_json_integer(spark):
    ids = [7, -(2**63), 2**63, 7.0, "7", True]
    assert (
        parsed(spark, [payload(n, "a") for n in ids], "msg_id")
        == [(7,), (-(2**63),)] + [(None,)] * 4
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    mistyped_payload = {"author": "ann", "extended": [1], "text": "a", "id": 3}
    assert parsed(
        spark, [mistyped_payload], "text", "msg_id", "author_id", "full_text"
    ) == [("a", 3, None, None)]


def test_created_at_requires_strict_timestamp_format(spark):
    raw_times = [
        "2024-03-10T02:30:00Z",
        "2024-02-30T00:00:00Z",
        "2024-03-10T24:00:00Z",
        "2024-03-10T02:30:00",
    ]
    raw_times += [
        "2024-03-10 02:30:00Z",
        "2024-03-10T02:30:00.5Z",
        "2024-3-10T02:30:00Z",
        1710037800,
    ]
    parsed_times = parsed(
        spark, [payload(1, "a", created_at=time) for time in raw_times], "created_at"
    )
    assert parsed_times == [(datetime(2024, 3, 10, 2, 30),)] + [(None,)] * 7


def test_explode_lines_returns_one_row_per_line(spark):
    lines_df = explode_lines(
        parse(deliveries(spark, payload(1, "#a\r\n\n#b\n"), "busy"))
    )
    assert collect_sorted_rows(lines_df, "delivery_id", "line_no", "line") == [
        (0, 0, "#a"),
        (0, 1, ""),
        (0, 2, "#b"),
    ]
