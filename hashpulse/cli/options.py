"""The ``Command`` definition and shared CLI options."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hashpulse.operators.sentiment import Vocabulary
from hashpulse.operators.terms import TermList
from hashpulse.operators.topics import TopicRules
from hashpulse.sources.lists import read_list, starter_tags, starter_topics


def _parse_key_value(argument: str) -> tuple[str, str]:
    key, separator, value = argument.partition("=")
    if not (key and separator):
        raise ArgumentTypeError(f"{argument!r} is not of the form NAME=VALUE")
    return key, value


# Maps each flag to its keyword arguments for ``ArgumentParser.add_argument``.
Options = Mapping[str, Mapping[str, Any]]

READER_OPTIONS = {
    "--option": dict(
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="NAME=VALUE",
        help="an option for Spark's reader",
    )
}
OUTPUT_OPTIONS = {
    "--output": dict(
        required=True,
        metavar="FOLDER",
        help="where the job keeps its tables or its model",
    ),
    "--export": dict(
        metavar="FOLDER",
        help="a new folder for the job's result as plain Parquet, once it has ended",
    ),
}
TERM_OPTIONS = {
    "--terms": dict(
        metavar="FILE", help="the tracked hashtags: term (default: the starter list)"
    )
}
TOPIC_OPTIONS = {
    "--topics": dict(
        metavar="FILE",
        help="the topics: priority, topic, term (default: the starter list)",
    )
}
WORD_LIST_OPTIONS = {
    "--lexicon": dict(
        required=True, metavar="FILE", help="the sentiment words: term, valence"
    ),
    "--modifiers": dict(
        required=True, metavar="FILE", help="the degree words: term, weight"
    ),
    "--negations": dict(required=True, metavar="FILE", help="the negating words: term"),
}

# A command handler. Returns the DataFrame to write if the command supports ``--export``.
Action = Callable[[SparkSession, Namespace], DataFrame | None]


class Command(NamedTuple):
    name: str
    summary: str
    options: Options
    action: Action

    def declare(self, parser: ArgumentParser) -> None:
        for flag, kwargs in self.options.items():
            parser.add_argument(flag, **kwargs)
        parser.set_defaults(run=self.run, export=None)

    def run(self, spark: SparkSession, args: Namespace) -> None:
        result_df = self.action(spark, args)
        if args.export:
            result_df.write.parquet(args.export)


def tracked_terms(spark: SparkSession, args: Namespace) -> TermList:
    return TermList(
        read_list(spark, "track_terms", args.terms)
        if args.terms
        else starter_tags(spark)
    )


def load_topics(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        read_list(spark, "topics", args.topics)
        if args.topics
        else starter_topics(spark)
    )


def load_rules_and_vocabulary(
    spark: SparkSession, args: Namespace
) -> tuple[TopicRules, Vocabulary]:
    word_lists = (
        read_list(spark, name, getattr(args, name))
        for name in ("lexicon", "modifiers", "negations")
    )
    return TopicRules(load_topics(spark, args)), Vocabulary(*word_lists)
