"""Batch commands for reporting, data loading, table maintenance and model training."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hashpulse.cli.options import (
    OUTPUT_OPTIONS,
    READER_OPTIONS,
    TERM_OPTIONS,
    TOPIC_OPTIONS,
    Action,
    Command,
    Options,
    load_topics,
    tracked_terms,
)
from hashpulse.functions.payloads import format_poll_response
from hashpulse.functions.times import HOUR, INTERVAL
from hashpulse.jobs.archive import DailyArchive, MergedArchive, PayloadArchive
from hashpulse.jobs.backfill import backfill_snapshots, write_report
from hashpulse.jobs.daily_tag_counts import DailyTagCounts
from hashpulse.jobs.label_totals import LabelTotals
from hashpulse.jobs.line_topics import LineTopics
from hashpulse.jobs.summaries import AuthorReach
from hashpulse.jobs.topic_counts import TopicCounts
from hashpulse.models.classifiers import predict_held_out_polarity, predict_topics
from hashpulse.models.lexicon import write_lexicon
from hashpulse.operators.topics import TopicRules, split_concatenated_terms
from hashpulse.plans.catalog import QUERIES
from hashpulse.sinks.snapshots import SnapshotTable
from hashpulse.sinks.tables import DayTable, Table
from hashpulse.sources.schemas import SCHEMAS
from hashpulse.sources.streams import ROW_FORMATS, parse_payloads

_FILE_OPTIONS = {
    "--source": dict(required=True, metavar="PATH", help="the file or folder to read"),
    "--format": dict(
        choices=ROW_FORMATS,
        default="parquet",
        help="the format of the source (default: %(default)s)",
    ),
    **READER_OPTIONS,
    **OUTPUT_OPTIONS,
}
_FEED_FILE_OPTIONS = {
    **_FILE_OPTIONS,
    "--format": {**_FILE_OPTIONS["--format"], "choices": (*ROW_FORMATS, "text")},
}


def _read_source(spark: SparkSession, args: Namespace, table_name: str) -> DataFrame:
    options = {"recursiveFileLookup": "true", **dict(args.option)}
    if args.format == "text":
        payloads_df = spark.read.load(args.source, "text", **options)
        return parse_payloads(
            payloads_df, table_name, arrival=col("_metadata.file_modification_time")
        )
    return spark.read.load(args.source, args.format, SCHEMAS[table_name], **options)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of the standard tables."""
    result_df = QUERIES[args.name](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def chart(spark: SparkSession, args: Namespace) -> None:
    """Print the latest chart of a trend or sentiment job as JSON."""
    print(
        SnapshotTable(spark, args.snapshots)
        .latest(args.since_batch)
        .select(format_poll_response())
        .first()[0]
    )


def load_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load raw feed files into a message table that is stored by day."""
    archive = DailyArchive(spark, args.output)
    archive.load(_read_source(spark, args, "raw_messages"))
    return archive.messages.read()


def merge_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge raw feed files into the archive: inserts, updates and deletes."""
    archive = MergedArchive(spark, args.output)
    if args.start_from and not archive.table.exists():
        archive.start_from(
            spark.read.schema(SCHEMAS["messages"]).parquet(args.start_from)
        )
    archive.merge(_read_source(spark, args, "raw_messages"))
    return archive.read()


def load_payloads(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add one load of bare JSON payloads to the archive of all versions of each message."""
    archive = PayloadArchive(spark, args.output)
    archive.load(args.payloads, args.load)
    return archive.read()


def replaced(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of a stored table that were replaced long enough ago to be deleted."""
    for table_cls in (Table, DayTable):
        for path in table_cls(spark, args.table, schema="").retire(args.grace_seconds):
            print(path)


def load_tag_counts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the new days of a message table to the daily hashtag counts."""
    tag_counts = DailyTagCounts(spark, args.output)
    for load in tag_counts.apply(_read_source(spark, args, "messages")):
        print(f"applied {load}")
    return tag_counts.counts.read()


def load_label_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the latest published total of each label, from a request log."""
    totals = LabelTotals(spark, args.output)
    totals.apply(_read_source(spark, args, "dashboard_requests"))
    return totals.read()


def load_reach(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add messages to the estimates of how many accounts use each hashtag."""
    author_reach = AuthorReach(spark, args.output)
    author_reach.add(_read_source(spark, args, "messages"))
    return author_reach.read()


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the snapshots that the trend job would have published for stored lines."""
    lines_df = _read_source(spark, args, "feed_lines")
    terms = tracked_terms(spark, args)
    snapshots_df = backfill_snapshots(
        lines_df, terms, args.output, args.seconds, args.fill_empty
    )
    if args.report:
        write_report(snapshots_df, args.report)
    return snapshots_df


def classify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the topic of each line, or bring stored topics up to a changed list."""
    lines_df = _read_source(spark, args, "feed_lines")
    topic_terms_df = load_topics(spark, args)
    line_topics = LineTopics(spark, args.output)
    if args.split_glued:
        topic_terms_df = split_concatenated_terms(topic_terms_df)
    if line_topics.term_list.exists():
        print(
            f"lines with a new topic: {line_topics.backfill(lines_df, topic_terms_df).count()}"
        )
    else:
        line_topics.classify(lines_df, topic_terms_df)
    return line_topics.topics.read()


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sum up the finished days of a stopped topic-history job."""
    counts = TopicCounts(spark, f"{args.output}/counts")
    counts.compact(args.before)
    return counts.table.read()


def train_polarity(spark: SparkSession, args: Namespace) -> DataFrame:
    """Learn polarity from people's ratings, and predict the held-out ones."""
    return predict_held_out_polarity(
        _read_source(spark, args, "rated_lines"), args.output
    )


def train_topics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Learn the topics from the lines that have one, and predict the others."""
    return predict_topics(
        _read_source(spark, args, "feed_lines"),
        TopicRules(load_topics(spark, args)),
        args.output,
    )


def learn_lexicon(spark: SparkSession, args: Namespace) -> DataFrame:
    """Learn a lexicon for the sentiment job from people's ratings."""
    return write_lexicon(_read_source(spark, args, "rated_lines"), args.output)


def _build_command(action: Action, options: Options) -> Command:
    return Command(action.__name__.replace("_", "-"), action.__doc__, options, action)


COMMANDS = [
    _build_command(
        query,
        {
            "name": dict(
                choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
            ),
            "--tables": dict(
                required=True, metavar="FOLDER", help="holds each table as NAME.parquet"
            ),
            "--output": dict(
                metavar="FOLDER",
                help="a new folder for the result (default: show its first rows)",
            ),
        },
    ),
    _build_command(
        chart,
        {
            "snapshots": dict(
                help="the job's snapshot table, the folder 'snapshots' in its output"
            ),
            "--since-batch": dict(
                type=int,
                metavar="N",
                help="show nothing until a snapshot after this one",
            ),
        },
    ),
    _build_command(load_archive, _FEED_FILE_OPTIONS),
    _build_command(
        merge_archive,
        {
            **_FEED_FILE_OPTIONS,
            "--start-from": dict(metavar="PATH", help="the messages to begin with"),
        },
    ),
    _build_command(
        load_payloads,
        {
            "payloads": dict(help="a folder of text files with one payload per line"),
            "--load": dict(
                required=True,
                type=date.fromisoformat,
                metavar="DATE",
                help="the date of this load",
            ),
            **OUTPUT_OPTIONS,
        },
    ),
    _build_command(
        replaced,
        {
            "table": dict(help="the table's folder, such as 'messages' in an archive"),
            "--grace-seconds": dict(
                type=int,
                default=HOUR,
                help="how long a reader may take (default: %(default)s)",
            ),
        },
    ),
    _build_command(load_tag_counts, _FILE_OPTIONS),
    _build_command(load_label_totals, _FILE_OPTIONS),
    _build_command(load_reach, _FILE_OPTIONS),
    _build_command(
        backfill,
        {
            **_FILE_OPTIONS,
            **TERM_OPTIONS,
            "--seconds": dict(
                type=int,
                default=INTERVAL,
                help="the length of an interval (default: %(default)s)",
            ),
            "--fill-empty": dict(
                action="store_true",
                help="also write the intervals in which nothing arrived",
            ),
            "--report": dict(metavar="FOLDER", help="a new folder for a text report"),
        },
    ),
    _build_command(
        classify,
        {
            **_FILE_OPTIONS,
            **TOPIC_OPTIONS,
            "--split-glued": dict(action="store_true", help="read #a#b as #a and #b"),
        },
    ),
    _build_command(
        compact,
        {
            **OUTPUT_OPTIONS,
            "--before": dict(
                required=True,
                type=date.fromisoformat,
                help="the first day to leave as it is",
            ),
        },
    ),
    _build_command(train_polarity, _FILE_OPTIONS),
    _build_command(train_topics, _FILE_OPTIONS | TOPIC_OPTIONS),
    _build_command(learn_lexicon, _FILE_OPTIONS),
]
