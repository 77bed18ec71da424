"""Check sentiment scoring against hand-computed values and a pure Python reference implementation."""

import math
import random
from decimal import Decimal

import pytest

from hashpulse.functions import valence
from hashpulse.functions.full_rules import HEDGES, IDIOMS
from hashpulse.operators.sentiment import (
    collect_idiom_valences,
    score,
    score_with_full_rules,
    explode_scored_words,
)
from tests.helpers import (
    assert_same_rows,
    evaluate,
    create_df,
    lines,
    collect_sorted_rows,
    vocabulary,
)

VALENCES = {
    "good": 1.9,
    "bad": -2.5,
    "meh": 0,
    "kind": 2.4,
    "bomb": -2.2,
    "death": -2.9,
    "no": -1.2,
    "yeah": 1.2,
}
MODIFIER_WEIGHTS = {"very": 0.293, "so": 0.293, "hardly": -0.293}
NEGATIONS = ["not", "never", "hardly", "no"]


@pytest.fixture(
    scope="module", params=[{}, {"inline_limit": 0}], ids=["looked up", "joined"]
)
def words(spark, request):
    return vocabulary(spark, VALENCES, MODIFIER_WEIGHTS, NEGATIONS, **request.param)


def squeezed(total):
    return round(total / math.sqrt(total * total + 15), 4) + 0.0


def test_basic_rules_match_hand_computed_scores(spark, words):
    valence_sums = {
        "GOOD!": 1.9,
        "very bad": -2.5 - 0.293,
        "very much too good": 1.9 + 0.293 * 0.9,
        "very much too far good": 1.9,
        "not a b c d good": 1.9 * -0.74,
        "not never good": 1.9 * 0.74**2,
        "hardly good": (1.9 - 0.293) * -0.74,
        "good but bad but bad": 1.9 * 0.5 - 2 * 2.5 * 1.5,
        "very meh": 0,
        "@good https://x.example/bad": 0,
        None: 0,
    }
    scores = collect_sorted_rows(
        score(lines(spark, *valence_sums), words), "line_id", "compound"
    )
    assert scores == list(enumerate(map(squeezed, valence_sums.values())))


def test_long_text_is_scored_without_truncation(spark, words):
    scored_df = score(lines(spark, "meh " * 200_000 + "but good"), words)
    assert collect_sorted_rows(scored_df, "hits", "compound") == [
        (200_001, squeezed(1.9 * 1.5))
    ]


def test_explode_scored_words_returns_per_word_contributions(spark, words):
    contributions = collect_sorted_rows(
        explode_scored_words(lines(spark, "not good but so very bad"), words),
        "word",
        "negated",
        "value",
    )
    assert_same_rows(
        contributions,
        [
            ("good", True, 1.9 * -0.74 * 0.5),
            ("bad", False, (-2.5 - 0.293 * 1.95) * 1.5),
        ],
    )


def test_neutral_polarity_bounds_are_inclusive(spark):
    actual = evaluate(
        spark, valence.polarity, [0.2001, 0.2, 0.0, -0.2, -0.2001], "double"
    )
    assert actual == ["positive", "neutral", "neutral", "neutral", "negative"]


def test_full_rules_match_hand_computed_scores(spark, words):
    valence_sums = {
        "it was really the bomb": 3.0,
        "what came was kiss of death": -1.5,
        "the bomb": -2.2,
        "the least good": 1.9 * -0.74,
        "at least good": 1.9,
        "never so good": (1.9 + 0.293) * 1.5,
        "never this much good": 1.9 * 1.25,
        "it is kind of good": 1.9 - 0.293,
        "not good and then it was good": 2 * 1.9 * -0.74,
        "good and then it was not good": 2 * 1.9,
    }
    scores = collect_sorted_rows(
        score_with_full_rules(lines(spark, *valence_sums), words), "line", "compound"
    )
    assert dict(scores) == {
        text: squeezed(total) for text, total in valence_sums.items()
    }


def test_idioms_can_be_loaded_from_table(spark, words):
    idioms = collect_idiom_valences(
        create_df(
            spark,
            "idioms",
            [("good grief", Decimal(-2)), ("good grief", Decimal("-1.5"))],
        )
    )
    df = lines(spark, "oh well then good grief", "it was really the bomb")
    scored_df = score_with_full_rules(df, words, idioms=idioms)
    assert collect_sorted_rows(scored_df, "line_id", "compound") == [
        (0, squeezed(-1.5)),
        (1, squeezed(-2.2)),
    ]


def compute_reference_valence(tokens, index):
    def get_token(offset):
        return tokens[index + offset] if 0 <= index + offset < len(tokens) else "?"

    def get_phrase(first, last):
        return " ".join(get_token(offset) for offset in range(first, last + 1))

    if (
        get_token(0) not in VALENCES
        or get_token(0) in MODIFIER_WEIGHTS
        or get_phrase(0, 1) == "kind of"
    ):
        return None
    value = VALENCES[get_token(0)]
    distances = [
        distance
        for distance in (1, 2, 3)
        if distance <= index and get_token(-distance) not in VALENCES
    ]
    for distance in distances:
        value += (
            MODIFIER_WEIGHTS.get(get_token(-distance), 0)
            * (1, 0.95, 0.9)[distance - 1]
            * (-1 if value < 0 else 1)
        )
        is_never_so = get_phrase(-distance, 1 - distance) in ("never so", "never this")
        if distance == 2 and is_never_so:
            value *= 1.5
        elif distance == 3 and (is_never_so or get_token(-1) in ("so", "this")):
            value *= 1.25
        elif get_token(-distance) in NEGATIONS:
            value *= -0.74
    if 3 in distances:
        nearby_phrases = [
            get_phrase(*span)
            for span in [(0, 2), (0, 1), (-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2)]
        ]
        value = next(
            (IDIOMS[phrase] for phrase in nearby_phrases if phrase in IDIOMS), value
        )
        value -= 0.293 * (get_phrase(-3, -2) in HEDGES or get_phrase(-2, -1) in HEDGES)
    return value * (
        -0.74 if get_token(-1) == "least" and get_token(-2) not in ("at", "very") else 1
    )


def compute_reference_scores(text):
    tokens = [token for token in (text or "").split() if len(token) > 1]
    values = []
    for index, token in enumerate(tokens):
        value = compute_reference_valence(tokens, tokens.index(token))
        if value is not None:
            values.append(
                value
                * (
                    1
                    if "but" not in tokens
                    else 0.5 if index < tokens.index("but") else 1.5
                )
            )
    neg = sum(1 - value for value in values if value < 0)
    pos = sum(1 + value for value in values if value > 0)
    neu = len(tokens) - sum(value != 0 for value in values)
    return (
        len(values),
        squeezed(sum(values)),
        *(part / max(neg + neu + pos, 1) for part in (neg, neu, pos)),
    )


def test_full_rules_match_reference_implementation(spark, words):
    rng = random.Random(3)
    pool = [*VALENCES, *MODIFIER_WEIGHTS, *NEGATIONS, *IDIOMS, *HEDGES]
    pool += ["never so", "this", "least", "at least", "but", "it", "a"]
    texts = [
        None,
        "",
        *(" ".join(rng.choices(pool, k=rng.randrange(9))) for _ in range(3000)),
    ]
    scored_df = score_with_full_rules(lines(spark, *texts), words)
    for line_id, hits, compound, *proportions in collect_sorted_rows(
        scored_df, "line_id", "hits", "compound", "neg", "neu", "pos"
    ):
        expected = compute_reference_scores(texts[line_id])
        assert (hits, compound) == expected[:2], texts[line_id]
        assert proportions == pytest.approx(expected[2:], abs=0.000501), texts[line_id]
