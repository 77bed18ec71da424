"""Rule-based sentiment scoring of tokenized lines, based on VADER (Hutto and Gilbert, ICWSM 2014)."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from operator import add, mul
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_position,
    coalesce,
    col,
    count_if,
    lit,
    nullifzero,
    rint,
    signum,
    sqrt,
    struct,
    transform,
    when,
)

# Constants from the published VADER method.
DEGREE_BY_DISTANCE = {1: 1.0, 2: 0.95, 3: 0.9}
NEGATION_FACTOR = -0.74
CONTRAST_WORD = "but"
BEFORE_CONTRAST = 0.5
AFTER_CONTRAST = 1.5
NORMALISATION = 15

# Fixed-point scale for compound scores, which have four decimal places.
SCORE_SCALE = 10_000

# A line is neutral if the absolute value of its compound score is at most this threshold.
NEUTRAL_BAND = 0.2
POLARITIES = ("positive", "neutral", "negative")


class TokenizedLine(NamedTuple):
    """The cleaned ``words`` of a line and their lexicon lookups.

    Positions are zero-based, and ``contrast`` comes from ``first_contrast_position``. ``valences`` has one
    element per word, null for words not in the lexicon. ``weight_at`` and ``negates_at`` take a position and
    return null if it holds no degree word or negation, respectively. These lookups are lazy, because most
    words do not precede a lexicon word and never need them.
    """

    words: Column
    contrast: Column
    valences: Column
    weight_at: Callable[[Column], Column]
    negates_at: Callable[[Column], Column]


def first_contrast_position(words: Column) -> Column:
    """Return the zero-based position of the first contrast word, or null if there is none."""
    return nullifzero(array_position(words, CONTRAST_WORD)) - 1


def contrast_factor(line: TokenizedLine, position: Column) -> Column:
    """Return the weight of the word at ``position``, based on whether it is before or after the first contrast word."""
    is_before = position < line.contrast
    is_after = position > line.contrast
    return (
        when(is_before, BEFORE_CONTRAST).when(is_after, AFTER_CONTRAST).otherwise(1.0)
    )


def _negation_factor(line: TokenizedLine, position: Column) -> Column:
    factors = (
        when(line.negates_at(position - d), NEGATION_FACTOR).otherwise(1.0)
        for d in DEGREE_BY_DISTANCE
    )
    return reduce(mul, factors)


def _adjusted_valence(line: TokenizedLine, valence: Column, position: Column) -> Column:
    boosts = (
        coalesce(line.weight_at(position - d) * decay, lit(0.0))
        for d, decay in DEGREE_BY_DISTANCE.items()
    )
    boosted_valence = valence + signum(valence) * reduce(add, boosts)
    return (
        boosted_valence
        * _negation_factor(line, position)
        * contrast_factor(line, position)
    )


def _map_lexicon_words(
    line: TokenizedLine, func: Callable[[Column, Column], Column]
) -> Column:
    def apply_if_in_lexicon(valence: Column, position: Column) -> Column:
        return when(valence.isNotNull(), func(valence, position))

    return array_compact(transform(line.valences, apply_if_in_lexicon))


def word_valences(line: TokenizedLine) -> Column:
    """Return the adjusted valence of each lexicon word in the line.

    Degree words in the three preceding positions increase or decrease the valence's magnitude, and each
    negation in those positions flips its sign and dampens it. A contrast word down-weights the words
    before it and up-weights those after it.
    """
    return _map_lexicon_words(line, partial(_adjusted_valence, line))


def scored_words(line: TokenizedLine) -> Column:
    """Return one struct of ``word``, ``value`` and ``negated`` per lexicon word in the line."""

    def score_word(valence: Column, position: Column) -> Column:
        return struct(
            line.words[position].alias("word"),
            _adjusted_valence(line, valence, position).alias("value"),
            (_negation_factor(line, position) != 1).alias("negated"),
        )

    return _map_lexicon_words(line, score_word)


def array_sum(
    values: Column, finish: Callable[[Column], Column] | None = None
) -> Column:
    """Sum an array of doubles from left to right, optionally applying ``finish`` to the result."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x, finish)


def compound(values: Column) -> Column:
    """Return the sum of a line's word valences, normalised to [-1, 1] and rounded to four decimal places."""

    def normalise(total: Column) -> Column:
        # Much cheaper than ``round``, which converts to decimal. Adding zero turns -0.0 into 0.0.
        return (
            rint(total / sqrt(total * total + NORMALISATION) * SCORE_SCALE)
            / SCORE_SCALE
            + 0.0
        )

    return array_sum(values, normalise)


def to_fixed_point(score: Column) -> Column:
    """Convert a compound score to a fixed-point integer for exact comparisons and sums."""
    return rint(score * SCORE_SCALE).cast("bigint")


def polarity(score: Column, band: Column | float = NEUTRAL_BAND) -> Column:
    """Label a score 'positive' above the neutral band, 'negative' below it, and 'neutral' otherwise."""
    return (
        when(score > band, "positive")
        .when(score < -band, "negative")
        .otherwise("neutral")
    )


def polarity_sign(label: Column) -> Column:
    """Return 1 for 'positive', -1 for 'negative' and 0 for anything else."""
    return when(label == "positive", 1).when(label == "negative", -1).otherwise(0)


def polarity_counts(*labels: str) -> list[Column]:
    """Return a row count aggregate for each given polarity, defaulting to all three."""
    return [
        count_if(col("polarity") == label).alias(label)
        for label in labels or POLARITIES
    ]
