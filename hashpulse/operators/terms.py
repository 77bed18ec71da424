"""Term lists with two matching modes: exact token match and substring match."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    length,
    lit,
    lower,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    substring,
    transform,
    unhex,
    when,
    zeroifnull,
)

from hashpulse.functions.json_values import nested_literal
from hashpulse.functions.text import contains_any
from hashpulse.operators.frames import (
    broadcast_if_small,
    evaluate_once,
    is_small,
    join_aggregate,
    collect_if_small,
    bind_once,
)

# Lists with at most this many rows are inlined into the query plan.
MAX_INLINE_TERMS = 500

# Longer lists up to this size are matched with an Aho-Corasick automaton, which needs about 20 times the
# list's size in memory per Python worker. Larger lists fall back to joins.
MAX_AUTOMATON_BYTES = 16 << 20

# Maximum length of the term prefix that is looked up at each position of a text.
_PREFIX_BYTES = 4

_TERMS_TYPE = pa.list_(pa.string())


class TermList:
    """The distinct lowercased values of a table's ``term`` column.

    Terms are matched literally and are not trimmed. Short lists are inlined as expressions and medium lists
    are compiled into an automaton, so matching needs no shuffle. Larger lists fall back to joins, with
    identical results.
    """

    def __init__(
        self,
        terms: DataFrame,
        inline_limit: int = MAX_INLINE_TERMS,
        automaton_limit: int = MAX_AUTOMATON_BYTES,
    ):
        normalized = terms.select(lower("term").alias("term")).dropna()
        inline_rows = collect_if_small(normalized, inline_limit)
        self.table = normalized.distinct()
        self._inline = (
            None if inline_rows is None else sorted({row.term for row in inline_rows})
        )
        self._automaton_limit = automaton_limit

    @property
    def is_short(self) -> bool:
        """Whether the list is short enough to inline into a query plan."""
        return self._inline is not None

    @cached_property
    def fits_executors(self) -> bool:
        """Whether the list is small enough to inline or broadcast, so ``keep_equal`` does not shuffle its input."""
        return self.is_short or is_small(self.table, self._automaton_limit)

    def hashtags(self) -> DataFrame:
        """Return the terms that contain '#', since only those can equal a tag."""
        return self.table.filter(col("term").contains("#"))

    def keep_equal(self, df: DataFrame, column: str = "tag") -> DataFrame:
        """Filter to rows whose ``column``, which must already be lowercase, equals a term. Supports streaming."""
        if self.is_short:
            return df.filter(col(column).isin(self._inline))
        terms = self.table.toDF(column)
        return df.join(
            broadcast(terms) if self.fits_executors else terms, column, "left_semi"
        )

    def may_equal(self, value: Column) -> Column:
        """Return a row-level prefilter that accepts every term. Always true if the list is not inlined."""
        return value.isin(self._inline) if self.is_short else lit(True)

    def keep_containing(self, df: DataFrame, text_col: str) -> DataFrame:
        """Filter to rows whose ``text_col`` contains a term, ignoring case."""
        if self.is_short:
            return df.filter(contains_any(lower(text_col), self._inline))
        return (
            self.with_contained(df, text_col, "_terms")
            .filter(size("_terms") > 0)
            .drop("_terms")
        )

    def with_contained(
        self, df: DataFrame, text_col: str, output_col: str = "terms"
    ) -> DataFrame:
        """Add a sorted array of the terms found in ``text_col``, ignoring case."""
        df = evaluate_once(df, _lowered=lower(text_col))
        lowered = col("_lowered")
        if self.is_short:
            matched_terms = F.filter(
                nested_literal(self._inline, "array<string>"),
                lambda term: lowered.contains(term),
            )
            df = df.withColumn(
                output_col, when(contains_any(lowered, self._inline), matched_terms)
            )
        elif self._search is not None:
            df = evaluate_once(df, **{output_col: self._search(lowered)})
        else:
            df = df.withColumn("_digest", text_digest(lowered))
            matches = find_term_occurrences(
                df.select("_digest", "_lowered"), "_lowered", self.table
            )
            terms_by_digest = matches.groupBy("_digest").agg(
                sort_array(collect_set("term")).alias(output_col)
            )
            df = join_aggregate(df, terms_by_digest, "_digest", "left").drop("_digest")
        return df.withColumn(output_col, coalesce(output_col, array())).drop("_lowered")

    def occurrences(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return one row per input row and ``term`` found in its ``text_col``, keeping the other columns."""
        if not self.is_short and self._search is None:
            return find_term_occurrences(
                df.withColumn(text_col, lower(text_col)), text_col, self.table
            )
        return (
            self.with_contained(df, text_col, "term")
            .withColumn("term", explode("term"))
            .drop(text_col)
        )

    def tally(self, df: DataFrame, text_col: str, *aggregates: Column) -> DataFrame:
        """Compute ``aggregates`` per matched ``term`` over the rows whose ``text_col`` contains it."""
        if self.is_short or self._search is not None:
            return self.occurrences(df, text_col).groupBy("term").agg(*aggregates)
        # Aggregate before joining to the term list, so equal substrings are combined map-side ahead of the shuffle.
        substrings = _extract_candidate_substrings(
            df.withColumn(text_col, lower(text_col)), text_col, self.table
        )
        return (
            _encode_terms(self.table)
            .join(substrings.groupBy("_piece").agg(*aggregates), "_piece")
            .drop("_piece")
        )

    @cached_property
    def _search(self) -> Callable[[Column], Column] | None:
        """A UDF that finds the terms in lowercased text, or None if the list is too large to broadcast."""
        if not self.fits_executors:
            return None
        terms = sorted(self.table.toArrow()["term"].to_pylist())
        return build_automaton_matcher(self.table.sparkSession, list(zip(terms, terms)))


def build_automaton_matcher(
    spark: SparkSession, labelled_terms: Sequence[tuple[str, str]]
) -> Callable[[Column], Column]:
    """Build a UDF that returns the distinct labels of the terms found in a text, in ``labelled_terms`` order.

    Scans each text once, regardless of the number of terms (Aho and Corasick, 1975). Spark has no built-in equivalent.
    """
    broadcast_state = spark.sparkContext.broadcast({"terms": labelled_terms})

    def build_matcher(terms: Sequence[tuple[str, str]]) -> Callable[[str], list[str]]:
        import ahocorasick

        indices_by_term = defaultdict(list)
        automaton = ahocorasick.Automaton()
        for index, (term, _) in enumerate(terms):
            indices_by_term[term].append(index)
            automaton.add_word(term, indices_by_term[term])
        automaton.make_automaton()
        # The automaton ignores the empty term, which matches every text.
        empty_term_indices = set(indices_by_term[""])

        def find_labels(text: str) -> list[str]:
            matches = (
                (indices for _, indices in automaton.iter(text))
                if len(automaton)
                else ()
            )
            return list(
                dict.fromkeys(
                    terms[index][1]
                    for index in sorted(empty_term_indices.union(*matches))
                )
            )

        return find_labels

    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Cache the automaton in the broadcast value, which workers reuse across tasks.
        if "labels_in" not in broadcast_state.value:
            broadcast_state.value["labels_in"] = build_matcher(
                broadcast_state.value["terms"]
            )
        find_labels = broadcast_state.value["labels_in"]
        for texts in batches:
            yield pa.array(
                [
                    None if text is None else find_labels(text)
                    for text in texts.to_pylist()
                ],
                _TERMS_TYPE,
            )

    return arrow_udf(match_batches, "array<string>")


def text_digest(text: Column) -> Column:
    """Hash a text into a compact join key, so its substring rows need not carry the full text."""
    return unhex(sha2(text, 256))


def find_term_occurrences(df: DataFrame, text_col: str, terms: DataFrame) -> DataFrame:
    """Return one row for each input row and each of the distinct ``terms`` found in its ``text_col``.

    The result has ``term`` and the other columns of ``df``. To avoid a cross join, the bytes at
    each position are looked up among the term prefixes. This gives the lengths of the terms that
    could start there, and only substrings of those lengths are joined to the term list.
    The cost per text therefore depends on its length rather than on the number of terms.
    """
    return (
        _extract_candidate_substrings(df, text_col, terms)
        .join(broadcast_if_small(_encode_terms(terms)), "_piece")
        .drop("_piece")
    )


def _encode_terms(terms: DataFrame) -> DataFrame:
    return terms.select("term", col("term").cast("binary").alias("_piece"))


def _extract_candidate_substrings(
    df: DataFrame, text_col: str, terms: DataFrame
) -> DataFrame:
    """Return each row's distinct substrings (``_piece``) that have the prefix and length of a term."""
    prefixes = _build_broadcast_prefixes(_encode_terms(terms))
    prefix_widths, max_term_length = prefixes.agg(
        collect_set(length("_anchor")), zeroifnull(F.max("_length"))
    ).first()

    def build_sorted_suffixes(text_bytes: Column) -> Column:
        """Return all suffixes, truncated to the maximum term length and sorted so equal prefixes are adjacent."""
        starts = sequence(lit(1), greatest(length(text_bytes), lit(1)))
        return sort_array(
            transform(
                starts, lambda start: substring(text_bytes, start, max_term_length)
            )
        )

    suffixes = bind_once(col(text_col).cast("binary"), build_sorted_suffixes)
    positions = (
        evaluate_once(df.filter(col(text_col).isNotNull()), _stretches=suffixes)
        .select("*", posexplode("_stretches").alias("_place", "_stretch"))
        .withColumn("_width", explode(nested_literal(prefix_widths, "array<int>")))
        .filter(length("_stretch") >= col("_width"))
        .withColumn("_anchor", substring("_stretch", 1, col("_width")))
    )
    previous_substring = substring(
        get("_stretches", col("_place") - 1), 1, col("_length")
    )
    passthrough_cols = [name for name in df.columns if name != text_col]
    return (
        positions.join(prefixes, "_anchor")
        .withColumn("_piece", substring("_stretch", 1, col("_length")))
        .filter(
            (length("_piece") == col("_length"))
            & ~col("_piece").eqNullSafe(previous_substring)
        )
        .select(*passthrough_cols, "_piece")
    )


def _build_broadcast_prefixes(terms: DataFrame) -> DataFrame:
    """Return distinct (prefix, term length) pairs, shortening the prefixes as needed to allow a broadcast."""
    for width in range(_PREFIX_BYTES, 0, -1):
        prefix = substring("_piece", 1, width).alias("_anchor")
        prefixes = terms.select(prefix, length("_piece").alias("_length")).distinct()
        if is_small(prefixes):
            return broadcast(prefixes)
    return prefixes
