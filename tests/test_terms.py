"""Check that term lists and topic rules give the same results under every size-based matching strategy."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import count

from hashpulse.operators.topics import split_concatenated_terms
from hashpulse.operators.trends import count_tracked_tags
from tests.helpers import create_df, lines, collect_sorted_rows, term_list, topic_rules

MATCH_STRATEGIES = {
    "expressions": {},
    "automaton": {"inline_limit": 0},
    "joins": {"inline_limit": 0, "automaton_limit": 0},
}
TERMS = ["#A", "#a", "#ab", "b a", "aa", "é", "😀#", "#abab#a", "bbbbb", "#unused"]


@pytest.mark.parametrize(
    "terms", [TERMS, ["", "ab"], []], ids=["mixed", "empty term", "no terms"]
)
@pytest.mark.parametrize("way", MATCH_STRATEGIES)
def test_contained_terms_match_naive_substring_search(spark, way, terms):
    rng = random.Random(2)
    texts = [
        None,
        "",
        "#abab#a",
        *("".join(rng.choices("aAb #É😀", k=rng.randrange(14))) for _ in range(300)),
    ]
    lowercase_terms = sorted({term.lower() for term in terms})
    expected = [
        [term for term in lowercase_terms if text is not None and term in text.lower()]
        for text in texts
    ]
    matcher = term_list(spark, *terms, **MATCH_STRATEGIES[way])
    df = lines(spark, *texts)

    assert collect_sorted_rows(
        matcher.with_contained(df, "line"), "line_id", "terms"
    ) == list(enumerate(expected))
    assert collect_sorted_rows(matcher.keep_containing(df, "line"), "line_id") == [
        (n,) for n, matches in enumerate(expected) if matches
    ]
    pairs = [(n, term) for n, matches in enumerate(expected) for term in matches]
    assert (
        collect_sorted_rows(matcher.occurrences(df, "line"), "line_id", "term") == pairs
    )
    assert dict(collect_sorted_rows(matcher.tally(df, "line", count("*")))) == Counter(
        term for _, term in pairs
    )


@pytest.mark.parametrize("way", MATCH_STRATEGIES)
def test_each_term_in_long_line_is_counted_once(spark, way):
    df = lines(spark, " ".join(f"#tag{n}" for n in range(60_000)))
    counts_df = term_list(
        spark, "#tag59999", "#tag1", "#tagx", **MATCH_STRATEGIES[way]
    ).tally(df, "line", count("*"))
    assert collect_sorted_rows(counts_df) == [("#tag1", 1), ("#tag59999", 1)]


@pytest.mark.parametrize("way", MATCH_STRATEGIES)
def test_tracked_tags_match_whole_tokens_only(spark, way):
    terms = term_list(
        spark, "#Cup", "#cup", "#cupfinal", "#goal", "match", **MATCH_STRATEGIES[way]
    )
    df = lines(
        spark,
        "x #cup y",
        "#CUP, #goal",
        "x#cup match",
        "#Goal #goal #cupfinal",
        "#cup\t",
        None,
    )
    assert collect_sorted_rows(count_tracked_tags(df, terms)) == [
        ("#cup", 1),
        ("#cupfinal", 1),
        ("#goal", 3),
    ]


@pytest.mark.parametrize("options", MATCH_STRATEGIES.values(), ids=MATCH_STRATEGIES)
def test_topics_are_matched_in_priority_order(spark, options):
    rule_rows = [(1, "Sport", "#Cup"), (2, "Tech", "#tech"), (2, "Gear", "#gear")]
    rule_rows += [(3, "Tech", "#a#b"), (4, "Sport", "#run")]
    cases = {
        "#tech about #cup": ["Sport", "Tech"],
        "#TechTalk today": ["Tech"],
        "#run #tech #gear": ["Gear", "Tech", "Sport"],
        "#a #b": [],
        "cup without the sign": [],
        None: [],
    }
    rules = topic_rules(spark, *rule_rows, **options)
    df = lines(spark, *cases)
    assert collect_sorted_rows(rules.with_all(df), "line_id", "topics") == list(
        enumerate(cases.values())
    )
    assert collect_sorted_rows(rules.matched(df), "line_id", "topic") == [
        (0, "Sport"),
        (1, "Tech"),
        (2, "Gear"),
    ]


def test_empty_topic_rules_match_no_lines(spark):
    assert topic_rules(spark).matched(lines(spark, "#a")).collect() == []


def test_concatenated_terms_are_split_before_each_non_leading_hash(spark):
    concatenated_df = create_df(
        spark, "topics", [(1, "A", "#a#b"), (2, "B", "x##y"), (3, "C", "#c")]
    )
    expected = [(1, "#a"), (1, "#b"), (2, "#"), (2, "#y"), (2, "x"), (3, "#c")]
    assert (
        collect_sorted_rows(
            split_concatenated_terms(concatenated_df), "priority", "term"
        )
        == expected
    )
