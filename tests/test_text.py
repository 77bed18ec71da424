"""Tests for line splitting, tokenization, tag and mention extraction, and cleaning. All texts are synthetic."""

import random
import re

import pytest

from hashpulse.functions import text
from tests.helpers import evaluate

TEXT_FRAGMENTS = [
    *"aZ7_ #@:/.\t\n\r",
    "://",
    "http",
    " ",
    " ",
    "é",
    "É",
    "Σ",
    "İ",
    "я",
    "日",
    "😀",
    "\u00a0",
    "\u2028",
    "&amp;",
]


@pytest.fixture(scope="module")
def jumbles():
    rng = random.Random(1)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(16))) for _ in range(4000)
    ]


def test_line_splitting_drops_only_one_trailing_newline(spark):
    cases = {
        "one #a\n#b two\n": ["one #a", "#b two"],
        "x\n\ny": ["x", "", "y"],
        "x\r\ny\rz\r\n": ["x", "y", "z"],
        "x\n\n": ["x", ""],
        "x\u2028y": ["x\u2028y"],
        "": [""],
        None: None,
    }
    assert evaluate(spark, text.lines_of, cases) == list(cases.values())


def test_tokens_are_split_on_single_spaces(spark, jumbles):
    assert evaluate(spark, text.tokens, jumbles) == [
        sample.split(" ") for sample in jumbles
    ]


@pytest.mark.parametrize(
    "tags, separators", [(text.line_tags, " "), (text.message_tags, "[ \r\n]")]
)
def test_tags_are_lowercased_tokens_containing_hash(spark, jumbles, tags, separators):
    expected = [
        [token.lower() for token in re.split(separators, sample) if "#" in token]
        for sample in jumbles
    ]
    assert evaluate(spark, tags, jumbles) == expected


def test_removing_tags_preserves_other_tokens(spark, jumbles):
    expected = [
        " ".join("" if "#" in token else token for token in sample.split(" "))
        for sample in jumbles
    ]
    assert evaluate(spark, text.without_tags, jumbles) == expected


def test_mentions_are_deduplicated_and_lowercased(spark):
    assert evaluate(spark, text.mentions, ["@Ann x@bob_1! @ann @ @é"]) == [
        ["ann", "bob_1"]
    ]


def test_clean_text_matches_examples(spark):
    cases = {
        "@user_name hi": "name hi",
        "see https://x.example/a b c": "see b c",
        "https://x.example/a\u00a0next": "next",
        "#Word &amp; more!": "word amp more",
        "don't!!! :)": "don t",
        "a\tb  c": "a b c",
        "   ": "",
        None: None,
    }
    assert evaluate(spark, text.clean_text, cases) == list(cases.values())


def test_clean_text_matches_reference_regex_and_is_idempotent(spark, jumbles):
    # Cleaning removes mentions, special characters and URLs.
    noise_pattern = re.compile(r"(@[A-Za-z0-9]+)|([^0-9A-Za-z \t])|(\w+://\S+)")
    expected = [
        " ".join(noise_pattern.sub(" ", sample.lower()).split()) for sample in jumbles
    ]
    assert evaluate(spark, text.clean_text, jumbles) == expected
    assert evaluate(spark, text.clean_text, expected) == expected


def test_long_texts_are_parsed_without_truncation(spark):
    texts = ["a" * 300_000 + " #End", "b " * 150_000 + "#End", "a_" * 150_000 + " #End"]
    assert evaluate(spark, text.message_tags, texts) == [["#end"]] * 3
    assert [words[-1] for words in evaluate(spark, text.clean_words, texts)] == [
        "end"
    ] * 3


def test_contains_any_matches_terms_literally(spark):
    def contains_term(value):
        return text.contains_any(value, ["#c++", "a.b", "(", "\\d", "😀"])

    assert evaluate(
        spark, contains_term, ["#c++!", "#cc", "axb", "x(", "7", "\\d", "😀", "😁"]
    ) == [1, 0, 0, 1, 0, 1, 1, 0]
