"""Assign each line the highest-priority topic whose terms it contains."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    lower,
    sort_array,
    split,
    struct,
    when,
)

from hashpulse.functions.text import contains_any
from hashpulse.operators.frames import (
    evaluate_once,
    is_small,
    join_aggregate,
    collect_if_small,
)
from hashpulse.operators.terms import (
    MAX_AUTOMATON_BYTES,
    MAX_INLINE_TERMS,
    TermList,
    build_automaton_matcher,
    text_digest,
)


class TopicRules:
    """A rule-based topic classifier built from a table of ``priority``, ``topic`` and ``term``.

    Terms match as case-insensitive substrings, including inside longer words. The matching rule with the
    lowest priority value wins, with ties broken by topic name. Small tables are inlined as expressions and
    medium tables are compiled into an automaton, so lines are not shuffled. Larger tables fall back to
    joins, with identical results.
    """

    def __init__(
        self,
        topics: DataFrame,
        inline_limit: int = MAX_INLINE_TERMS,
        automaton_limit: int = MAX_AUTOMATON_BYTES,
    ):
        self._automaton_limit = automaton_limit
        self.table = topics.select("priority", "topic", lower("term").alias("term"))
        self._inline: list[tuple[str, list[str]]] | None = None
        inline_rows = collect_if_small(self.table, inline_limit)
        if inline_rows is not None:
            grouped_terms = defaultdict(list)
            for priority, topic, term in sorted(set(inline_rows)):
                grouped_terms[priority, topic].append(term)
            self._inline = [
                (topic, terms) for (_, topic), terms in grouped_terms.items()
            ]

    def assign(self, df: DataFrame, text_col: str = "line") -> DataFrame:
        """Add a ``topic`` column, which is null where no term matches."""
        if self._inline is None:
            return (
                self.with_all(df, text_col)
                .withColumn("topic", get("topics", 0))
                .drop("topics")
            )
        topic = when(self._matches_any, coalesce(*self._candidates))
        return evaluate_once(
            evaluate_once(df, _lowered=lower(text_col)), topic=topic
        ).drop("_lowered")

    def matched(self, df: DataFrame, text_col: str = "line") -> DataFrame:
        """Return the rows that match a term, with their assigned ``topic``."""
        return self.assign(df, text_col).filter(col("topic").isNotNull())

    def with_all(self, df: DataFrame, text_col: str = "line") -> DataFrame:
        """Add a ``topics`` array of the distinct matching topics, in priority order."""
        if self._inline is not None:
            df = evaluate_once(df, _lowered=lower(text_col))
            topics = when(self._matches_any, array_compact(array(*self._candidates)))
        elif self._search is not None:
            topics = self._search(lower(text_col))
        else:
            df = df.withColumn("_digest", text_digest(col(text_col)))
            topics_by_digest = (
                TermList(self.table, inline_limit=0, automaton_limit=0)
                .occurrences(df.select("_digest", text_col), text_col)
                .join(self.table, "term")
                .groupBy("_digest")
                .agg(
                    sort_array(collect_set(struct("priority", "topic"))).alias(
                        "_ranked"
                    )
                )
            )
            df = join_aggregate(df, topics_by_digest, "_digest", "left")
            topics = col("_ranked.topic")
        topics = coalesce(array_distinct(topics), array())
        return evaluate_once(df, topics=topics).drop("_lowered", "_digest", "_ranked")

    @cached_property
    def _search(self) -> Callable[[Column], Column] | None:
        """A UDF that finds the topics of lowercased text, or None if the table is too large to broadcast."""
        if not is_small(self.table, self._automaton_limit):
            return None
        ranked_terms = [
            (term, topic) for _, topic, term in sorted(set(self.table.collect()))
        ]
        return build_automaton_matcher(self.table.sparkSession, ranked_terms)

    @cached_property
    def _matches_any(self) -> Column:
        return contains_any(
            col("_lowered"), {term for _, terms in self._inline for term in terms}
        )

    @cached_property
    def _candidates(self) -> list[Column]:
        """Expressions in priority order, each giving its topic's name on a match and null otherwise."""
        topic_exprs = [
            when(contains_any(col("_lowered"), terms), topic)
            for topic, terms in self._inline
        ]
        return topic_exprs or [lit(None).cast("string")]


def split_concatenated_terms(topics: DataFrame) -> DataFrame:
    """Split terms concatenated by a missing comma: '#a#b' becomes one row for '#a' and one for '#b'."""
    return topics.withColumn("term", explode(split("term", r"(?!\A)(?=#)")))
