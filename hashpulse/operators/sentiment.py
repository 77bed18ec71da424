"""Lexicon-based sentiment scoring for lines of text."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from hashpulse.functions import full_rules, valence
from hashpulse.functions.json_values import nested_literal
from hashpulse.functions.text import clean_words
from hashpulse.functions.valence import TokenizedLine
from hashpulse.operators.frames import evaluate_once, join_aggregate, collect_if_small
from hashpulse.operators.terms import text_digest
from hashpulse.operators.topics import TopicRules

# Word lists with up to this many rows in total are inlined in the query plan; larger ones are joined.
MAX_INLINE_WORDS = 20_000

# Shorter words are not scored and do not count toward the distance between two words.
MIN_WORD_LENGTH = 2

_ROLES = ("valence", "weight", "negates")
_WORDS_PER_MAP = 32


class Vocabulary:
    """The lexicon, modifier and negation lists used for scoring.

    ``lexicon`` has ``term`` and ``valence``, ``modifiers`` has ``term`` and ``weight``, and
    ``negations`` has ``term``. Terms are matched against cleaned words exactly as stored. Duplicate
    terms resolve to their maximum value, and a word may appear in several lists.

    Lists within ``inline_limit`` are inlined as literals, so scoring runs in the scan without a shuffle.
    Larger lists fall back to a join that produces the same scores. Expressions are built once and
    cached so that a streaming job does not spend its batch interval rebuilding them.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        modifiers: DataFrame,
        negations: DataFrame,
        inline_limit: int = MAX_INLINE_WORDS,
    ):
        def to_entries(terms_df: DataFrame, role: str, value: Column) -> DataFrame:
            return terms_df.select(
                "term", lit(role).alias("role"), value.cast("double").alias("number")
            )

        self._rows = (
            to_entries(lexicon, "valence", col("valence"))
            .union(to_entries(modifiers, "weight", col("weight")))
            .union(to_entries(negations, "negates", lit(1)))
            .dropna()
        )
        inline_rows = collect_if_small(
            self._rows.withColumn("hash", F.hash("term")), inline_limit
        )
        self._inline = (
            None
            if inline_rows is None
            else {role: _InlineWordLookup(inline_rows, role) for role in _ROLES}
        )

    def terms(self) -> DataFrame:
        """Return every ``term`` in the three lists, including duplicates."""
        return self._rows.select("term")

    def with_words(self, df: DataFrame, text_col: str) -> DataFrame:
        """Tokenize ``text_col`` into the cleaned ``words`` column required by ``line`` and ``measures``."""
        df = evaluate_once(
            df, words=coalesce(clean_words(text_col, MIN_WORD_LENGTH), array())
        )
        df = df.withColumn("_contrast", valence.first_contrast_position(col("words")))
        return self._joined(df) if self._inline is None else df

    @cached_property
    def line(self) -> TokenizedLine:
        """Vocabulary lookup expressions for a row's words."""
        words = col("words")
        contrast_position = col("_contrast")
        if self._inline is None:
            return TokenizedLine(
                words,
                contrast_position,
                valences=col("_entries.valence"),
                weight_at=lambda position: get("_entries", position)["weight"],
                negates_at=lambda position: get("_entries", position)["negates"] > 0,
            )
        lexicon, modifiers, negations = (self._inline[role] for role in _ROLES)
        return TokenizedLine(
            words,
            contrast_position,
            valences=transform(words, lambda word: lexicon.number_of(word)),
            weight_at=lambda position: modifiers.number_of(get(words, position)),
            negates_at=lambda position: negations.number_of(get(words, position)) > 0,
        )

    @cached_property
    def measures(self) -> Column:
        """Expression that generates the ``hits`` and ``compound`` columns from a row's words."""
        return _build_score_columns(valence.word_valences(self.line))

    def _joined(self, df: DataFrame) -> DataFrame:
        """Join each word's vocabulary values as ``_entries``. Duplicate texts are looked up only once."""
        role_aggs = (
            F.max(when(col("role") == role, col("number"))).alias(role)
            for role in _ROLES
        )
        entries_df = self._rows.groupBy("term").agg(struct(*role_aggs).alias("entry"))
        df = df.withColumn("_digest", text_digest(array_join("words", " ")))
        texts_df = df.select("_digest", "words").distinct()
        words_df = texts_df.select(
            "_digest", posexplode("words").alias("position", "term")
        )
        sorted_entries = sort_array(collect_list(struct("position", "entry")))[
            "entry"
        ].alias("_entries")
        text_entries_df = (
            join_aggregate(words_df, entries_df, "term", "left")
            .groupBy("_digest")
            .agg(sorted_entries)
        )
        annotated_df = join_aggregate(df, text_entries_df, "_digest", "left").drop(
            "_digest"
        )
        return annotated_df.withColumn("_entries", coalesce("_entries", array()))


class _InlineWordLookup:
    """A word list inlined as a literal. Spark map lookups are linear, so long lists are hashed into buckets."""

    def __init__(self, listed: Sequence[Row], role: str):
        entries = sorted(
            (value, term, term_hash)
            for term, term_role, value, term_hash in listed
            if term_role == role
        )
        buckets = [
            {} for _ in range(len(entries) if len(entries) > _WORDS_PER_MAP else 1)
        ]
        for value, term, term_hash in entries:
            buckets[term_hash % len(buckets)][term] = value
        self._size = len(buckets)
        self._buckets = nested_literal(
            [bucket or None for bucket in buckets], "array<map<string, double>>"
        )

    def number_of(self, word: Column) -> Column:
        return self._buckets[pmod(F.hash(word), self._size) if self._size > 1 else 0][
            word
        ]


def score(df: DataFrame, vocabulary: Vocabulary, text_col: str = "line") -> DataFrame:
    """Add the cleaned ``words``, the number of lexicon ``hits``, the ``compound`` score and the ``polarity``.

    Texts with no hits, including null texts, have a compound score of 0 and are neutral.
    """
    return _with_polarity(
        vocabulary.with_words(df, text_col).select("*", vocabulary.measures)
    )


def collect_idiom_valences(idioms: DataFrame) -> dict[str, float]:
    """Collect a curated idiom table into a ``term`` to ``valence`` dict. Duplicate terms keep their maximum."""
    idiom_rows = collect_if_small(
        idioms.select("term", "valence").dropna(), MAX_INLINE_WORDS
    )
    if idiom_rows is None:
        raise ValueError(f"a list of idioms may have {MAX_INLINE_WORDS} rows at most")
    return {term: float(value) for term, value in sorted(idiom_rows)}


def score_with_full_rules(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "line",
    idioms: Mapping[str, float] = full_rules.IDIOMS,
) -> DataFrame:
    """Score rows like ``score`` but using ``full_rules``, and add the ``neg``, ``neu`` and ``pos`` proportions."""
    line = vocabulary.line._replace(valences=col("_valences"))
    valences = full_rules.final_valences(line, col("_in_context"))
    df = evaluate_once(
        vocabulary.with_words(df, text_col), _valences=vocabulary.line.valences
    )
    df = evaluate_once(df, _in_context=full_rules.contextual_valences(line, idioms))
    scored_df = df.select(
        "*",
        _build_score_columns(
            valences, lambda values: full_rules.weights(line.words, values)
        ),
    )
    return _with_polarity(
        scored_df.withColumns(full_rules.sentiment_proportions()).drop(
            "_valences", "_in_context"
        )
    )


def _build_score_columns(
    valences: Column,
    extra_metrics: Callable[[Column], list[Column]] = lambda values: [],
) -> Column:
    """Build ``hits``, ``compound`` and any ``extra_metrics`` columns, evaluating ``valences`` only once."""

    def build_metrics(values: Column) -> Column:
        return struct(
            size(values).alias("hits"),
            valence.compound(values).alias("compound"),
            *extra_metrics(values),
        )

    return inline(transform(array(valences), build_metrics))


def _with_polarity(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn("polarity", valence.polarity(col("compound"))).drop(
        "_entries", "_contrast"
    )


def explode_scored_words(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "line"
) -> DataFrame:
    """Return one row per lexicon hit with the ``word``, its score contribution ``value`` and a ``negated`` flag."""
    return vocabulary.with_words(df, text_col).select(
        *df.columns, inline(valence.scored_words(vocabulary.line))
    )


def classify(
    df: DataFrame, rules: TopicRules, vocabulary: Vocabulary, text_col: str = "line"
) -> DataFrame:
    """Return rows that match a topic, with their ``topic`` and score. Unmatched rows are dropped before scoring."""
    return score(rules.matched(df, text_col), vocabulary, text_col)
