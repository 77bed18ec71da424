"""The full VADER sentiment rules (Hutto and Gilbert) that apply to cleaned text.

Cleaning removes capitalization, punctuation and emoticons, so those rules are omitted. This module adds
the following to the rules in ``valence``:

* Degree modifiers, and "kind" in "kind of", have no valence of their own.
* A lexicon word never acts as a degree modifier or a negation.
* The three preceding tokens are applied in sequence, so a degree modifier intensifies a negation.
* "never so" and "never this" intensify instead of negating, and "least" negates except in "at least".
* Idioms override a word's valence, and two-word hedges lower it.
* A word repeated within a line always takes the valence of its first occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    bround,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    lit,
    size,
    struct,
    transform,
    when,
)

from hashpulse.functions.json_values import nested_literal
from hashpulse.functions.valence import (
    DEGREE_BY_DISTANCE,
    NEGATION_FACTOR,
    TokenizedLine,
    array_sum,
    contrast_factor,
)

# Phrases and constants from the published VADER method.
IDIOMS = {
    "the shit": 3.0,
    "the bomb": 3.0,
    "bad ass": 1.5,
    "yeah right": -2.0,
    "cut the mustard": 2.0,
    "kiss of death": -1.5,
    "hand to mouth": -2.0,
}
HEDGES = ["just enough", "kind of", "sort of"]
HEDGE_WEIGHT = -0.293
EMPHASIS_WORDS = ["so", "this"]
NEAR_EMPHASIS = 1.5
FAR_EMPHASIS = 1.25
NOT_NEGATING_BEFORE_LEAST = ["at", "very"]

# Candidate idiom spans as inclusive (start, end) token offsets. The first match takes precedence.
_IDIOM_OFFSETS = [(0, 2), (0, 1), (-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2)]


class _ContextWindow:
    """The tokens surrounding a given position in a line."""

    def __init__(self, line: TokenizedLine, position: Column):
        self.word = {
            offset: get(line.words, position + offset) for offset in range(-3, 3)
        }
        self.valence = {
            offset: get(line.valences, position + offset) for offset in range(-3, 1)
        }
        self.weight = {
            offset: line.weight_at(position + offset) for offset in range(-3, 1)
        }
        self.negates = {
            offset: line.negates_at(position + offset) for offset in range(-3, 0)
        }

    def phrase(self, start: int, end: int) -> Column:
        words = (self.word[offset] for offset in range(start, end + 1))
        return concat_ws(" ", *words)

    def can_modify(self, distance: int) -> Column:
        return self.word[-distance].isNotNull() & self.valence[-distance].isNull()

    def modification(self, distance: int) -> Column:
        """Return the additive ``degree`` and multiplicative ``factor`` of the word ``distance`` tokens back, or null."""
        factor = when(self.negates[-distance], NEGATION_FACTOR).otherwise(1.0)
        if distance > 1:
            is_emphatic_never = (self.word[-distance] == "never") & self.word[
                1 - distance
            ].isin(EMPHASIS_WORDS)
            if distance == 2:
                factor = when(is_emphatic_never, NEAR_EMPHASIS).otherwise(factor)
            else:
                factor = when(
                    is_emphatic_never | self.word[-1].isin(EMPHASIS_WORDS), FAR_EMPHASIS
                ).otherwise(factor)
        degree = coalesce(
            self.weight[-distance] * DEGREE_BY_DISTANCE[distance], lit(0.0)
        )
        return when(
            self.can_modify(distance),
            struct(degree.alias("degree"), factor.alias("factor")),
        )

    def value(self, idiom_valences: Mapping[str, float]) -> Column:
        """Return a lexicon word's valence before contrast weighting, or null if it has none."""

        def apply_modifier(acc: Column, modifier: Column) -> Column:
            signed_degree = when(acc < 0, -modifier["degree"]).otherwise(
                modifier["degree"]
            )
            return coalesce((acc + signed_degree) * modifier["factor"], acc)

        modifiers = array(
            *(self.modification(distance) for distance in DEGREE_BY_DISTANCE)
        )
        idiom_map = nested_literal(dict(idiom_valences), "map<string, double>")
        idiom_valence = coalesce(
            *(idiom_map[self.phrase(*span)] for span in _IDIOM_OFFSETS)
        )
        is_hedged = self.phrase(-3, -2).isin(HEDGES) | self.phrase(-2, -1).isin(HEDGES)
        phrase_rules_apply = self.can_modify(3)
        valence = coalesce(
            when(phrase_rules_apply, idiom_valence),
            aggregate(modifiers, self.valence[0], apply_modifier),
        )
        valence += when(phrase_rules_apply & is_hedged, HEDGE_WEIGHT).otherwise(0.0)
        valence *= (
            when(self.word[-2].isin(NOT_NEGATING_BEFORE_LEAST), 1.0)
            .when((self.word[-1] == "least") & self.can_modify(1), NEGATION_FACTOR)
            .otherwise(1.0)
        )
        return when(self.weight[0].isNull() & (self.phrase(0, 1) != "kind of"), valence)


def contextual_valences(
    line: TokenizedLine, idiom_valences: Mapping[str, float]
) -> Column:
    """Return each word's context-adjusted valence, or null for words that have none."""

    def adjust_for_context(valence: Column, position: Column) -> Column:
        return when(
            valence.isNotNull(), _ContextWindow(line, position).value(idiom_valences)
        )

    return transform(line.valences, adjust_for_context)


def final_valences(line: TokenizedLine, adjusted_valences: Column) -> Column:
    """Return the valences that sum to the line's score: each word's first-occurrence valence, weighted by contrast."""

    def finalize_valence(valence: Column, position: Column) -> Column:
        first_index = (array_position(line.words, line.words[position]) - 1).cast("int")
        return when(
            valence.isNotNull(),
            get(adjusted_valences, first_index) * contrast_factor(line, position),
        )

    return array_compact(transform(line.valences, finalize_valence))


def weights(words: Column, valences: Column) -> list[Column]:
    """Return the line's total ``neg``, ``neu`` and ``pos`` weights. Each word contributes ``1 + abs(valence)``."""

    def sum_weights(predicate: Callable[[Column], Column]) -> Column:
        return array_sum(
            transform(F.filter(valences, predicate), lambda valence: F.abs(valence) + 1)
        )

    return [
        sum_weights(lambda valence: valence < 0).alias("neg"),
        (size(words) - size(F.filter(valences, lambda valence: valence != 0))).alias(
            "neu"
        ),
        sum_weights(lambda valence: valence > 0).alias("pos"),
    ]


def sentiment_proportions() -> dict[str, Column]:
    """Normalize the ``weights`` columns to proportions of the line total, rounded to three decimals."""
    total_weight = greatest(col("pos") + col("neg") + col("neu"), lit(1.0))
    return {name: bround(col(name) / total_weight, 3) for name in ("neg", "neu", "pos")}
