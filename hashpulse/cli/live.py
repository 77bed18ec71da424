"""Commands that start or resume a streaming job."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hashpulse.cli.options import (
    OUTPUT_OPTIONS,
    READER_OPTIONS,
    TERM_OPTIONS,
    TOPIC_OPTIONS,
    WORD_LIST_OPTIONS,
    Command,
    Options,
    load_rules_and_vocabulary,
    load_topics,
    tracked_terms,
)
from hashpulse.operators.charts import DEFAULT_TOP_K
from hashpulse.operators.messages import ENGLISH
from hashpulse.operators.terms import TermList
from hashpulse.sinks.snapshots import DashboardPoster, Listener, print_report
from hashpulse.sources.streams import (
    PAYLOAD_FORMATS,
    RELAY_FORMAT,
    ROW_FORMATS,
    open_stream,
    with_heartbeat,
)
from hashpulse.streaming.charts import TagTrends, TopicSentiment
from hashpulse.streaming.corrections import (
    EarlyReposts,
    DeduplicatedTagTotals,
    RetractingTagTotals,
)
from hashpulse.streaming.dashboards import DashboardState
from hashpulse.streaming.flows import ChartFlow, sentiment_flow, trend_flow
from hashpulse.streaming.job import (
    DEFAULT_INTERVAL,
    GRACE_SECONDS,
    SMALL_STATE_CONF,
    ROCKSDB_STATE_CONF,
    JobGroup,
    StreamingJob,
)
from hashpulse.streaming.moods import MoodShifts, TopicHistory
from hashpulse.streaming.open_tags import (
    DecayedTrends,
    HeavyHitters,
    MilestoneAlerts,
    OpenTagTotals,
)
from hashpulse.streaming.publisher import SentimentPublisher
from hashpulse.streaming.relay import FeedRelay
from hashpulse.streaming.windows import SlidingTopTags, TagEpisodes, TagWindows

_STREAM_OPTIONS = {
    "--source": dict(
        required=True,
        help="a folder into which files arrive, host:port, or a Kafka topic",
    ),
    **READER_OPTIONS,
    **OUTPUT_OPTIONS,
    "--checkpoint": dict(
        required=True,
        metavar="FOLDER",
        help="the job's progress; give it again to resume",
    ),
    "--interval": dict(
        default=DEFAULT_INTERVAL, help="the time between batches (default: %(default)s)"
    ),
    "--once": dict(
        action="store_true", help="work through the input that is there, then stop"
    ),
}
_LANGUAGE_OPTIONS = {
    "--languages": dict(
        nargs="+", default=ENGLISH, metavar="CODE", help="what to keep (default: en)"
    )
}
_DASHBOARD_OPTIONS = {
    "--dashboard": dict(
        type=DashboardPoster, metavar="URL", help="also post each chart to this address"
    )
}
_TOP_K_OPTIONS = {
    "--top": dict(
        type=int,
        default=DEFAULT_TOP_K,
        help="the number of hashtags to publish (default: %(default)s)",
    )
}
_STATE_STORE_OPTIONS = {
    "--state-on-disk": dict(
        action="store_true", help="for very many terms: keep the totals in RocksDB"
    )
}
_GRACE_PERIOD_OPTIONS = {
    "--grace-seconds": dict(
        type=int,
        default=GRACE_SECONDS,
        help="how far behind a line may be and still count (default: %(default)s)",
    )
}
_SENTIMENT_OPTIONS = TOPIC_OPTIONS | WORD_LIST_OPTIONS

_ALL_FORMATS = (*ROW_FORMATS, *PAYLOAD_FORMATS, RELAY_FORMAT)

# Formats that two streaming queries can read concurrently, which rules out socket sources.
_SHARED_FORMATS = (*ROW_FORMATS, "text", "kafka")


def _build_streaming_command(
    name: str,
    summary: str,
    table_name: str,
    job_factory: Callable[[SparkSession, Namespace], StreamingJob | JobGroup],
    options: Options | None = None,
    formats: Sequence[str] = _ALL_FORMATS,
    heartbeat: bool = False,
) -> Command:
    """Build a command that streams rows of the standard table ``table_name`` into the job from ``job_factory``."""

    def run(spark: SparkSession, args: Namespace) -> DataFrame:
        job = job_factory(spark, args)
        stream_df = open_stream(
            spark, table_name, args.source, args.format, dict(args.option)
        )
        stream_df = with_heartbeat(stream_df) if heartbeat else stream_df
        if args.once:
            job.catch_up(stream_df, args.checkpoint)
        else:
            job.start(stream_df, args.checkpoint, args.interval)
            spark.streams.awaitAnyTermination()
        return job.result()

    choices = [
        fmt for fmt in formats if fmt != RELAY_FORMAT or table_name == "feed_lines"
    ]
    format_option = dict(
        choices=choices,
        default="parquet",
        help=f"how {table_name} arrive (default: %(default)s)",
    )
    return Command(
        name,
        summary,
        {**_STREAM_OPTIONS, "--format": format_option, **(options or {})},
        run,
    )


def _listeners(args: Namespace) -> list[Listener]:
    return [print_report, args.dashboard] if args.dashboard else [print_report]


def _build_relay(spark: SparkSession, args: Namespace) -> FeedRelay:
    subscriptions = {
        "trends": tracked_terms(spark, args),
        "topics": TermList(load_topics(spark, args)),
    }
    return FeedRelay(spark, args.output, subscriptions, args.languages)


def _build_tag_trends(spark: SparkSession, args: Namespace) -> TagTrends:
    state_conf = ROCKSDB_STATE_CONF if args.state_on_disk else SMALL_STATE_CONF
    return TagTrends(
        spark,
        args.output,
        tracked_terms(spark, args),
        args.top,
        _listeners(args),
        state_conf,
    )


def _build_trend_flow(spark: SparkSession, args: Namespace) -> ChartFlow:
    return trend_flow(
        spark,
        args.output,
        tracked_terms(spark, args),
        args.languages,
        _listeners(args),
        heartbeat=True,
    )


def _build_sentiment_flow(spark: SparkSession, args: Namespace) -> ChartFlow:
    rules_and_vocabulary = load_rules_and_vocabulary(spark, args)
    return sentiment_flow(
        spark,
        args.output,
        *rules_and_vocabulary,
        args.languages,
        _listeners(args),
        heartbeat=True,
    )


def _build_sentiment_shifts(spark: SparkSession, args: Namespace) -> MoodShifts:
    return MoodShifts(
        spark,
        args.output,
        *load_rules_and_vocabulary(spark, args),
        grace_seconds=args.grace_seconds,
    )


def _build_sentiment_publisher(
    spark: SparkSession, args: Namespace
) -> SentimentPublisher:
    return SentimentPublisher(
        spark, args.output, *load_rules_and_vocabulary(spark, args), _listeners(args)
    )


COMMANDS = [
    _build_streaming_command(
        "relay",
        "Parse the raw feed and forward its lines to both counting jobs.",
        "raw_messages",
        _build_relay,
        TERM_OPTIONS | TOPIC_OPTIONS | _LANGUAGE_OPTIONS,
    ),
    _build_streaming_command(
        "trends",
        "Count tracked hashtags in lines, and publish the largest totals.",
        "feed_lines",
        _build_tag_trends,
        TERM_OPTIONS | _TOP_K_OPTIONS | _STATE_STORE_OPTIONS | _DASHBOARD_OPTIONS,
        heartbeat=True,
    ),
    _build_streaming_command(
        "sentiment",
        "Count lines by topic and polarity, and publish the totals.",
        "feed_lines",
        lambda spark, args: TopicSentiment(
            spark,
            args.output,
            *load_rules_and_vocabulary(spark, args),
            _listeners(args),
        ),
        _SENTIMENT_OPTIONS | _DASHBOARD_OPTIONS,
        heartbeat=True,
    ),
    _build_streaming_command(
        "sentiment-runs",
        "Publish the sentiment totals for every interval of arrival time, run after run.",
        "feed_lines",
        _build_sentiment_publisher,
        _SENTIMENT_OPTIONS | _DASHBOARD_OPTIONS,
        heartbeat=True,
    ),
    _build_streaming_command(
        "trend-flow",
        "Take the raw feed straight to the trend chart.",
        "raw_messages",
        _build_trend_flow,
        TERM_OPTIONS | _LANGUAGE_OPTIONS | _DASHBOARD_OPTIONS,
        formats=_SHARED_FORMATS,
    ),
    _build_streaming_command(
        "sentiment-flow",
        "Take the raw feed straight to the sentiment chart.",
        "raw_messages",
        _build_sentiment_flow,
        _SENTIMENT_OPTIONS | _LANGUAGE_OPTIONS | _DASHBOARD_OPTIONS,
        formats=_SHARED_FORMATS,
    ),
    _build_streaming_command(
        "dashboard-state",
        "Keep what each dashboard shows, from the request log.",
        "dashboard_requests",
        lambda spark, args: DashboardState(spark, args.output),
        formats=ROW_FORMATS,
    ),
    _build_streaming_command(
        "original-totals",
        "Count tracked hashtags, leaving out redelivered lines.",
        "feed_lines",
        lambda spark, args: DeduplicatedTagTotals(
            spark, args.output, tracked_terms(spark, args)
        ),
        TERM_OPTIONS,
        formats=ROW_FORMATS,
    ),
    _build_streaming_command(
        "retracting-totals",
        "Count tracked hashtags, taking back deleted messages.",
        "raw_messages",
        lambda spark, args: RetractingTagTotals(
            spark, args.output, tracked_terms(spark, args), args.languages
        ),
        TERM_OPTIONS | _LANGUAGE_OPTIONS,
    ),
    _build_streaming_command(
        "open-totals",
        "Keep the total of every hashtag, tracked or not.",
        "feed_lines",
        lambda spark, args: OpenTagTotals(spark, args.output),
    ),
    _build_streaming_command(
        "tag-windows",
        "Count hashtags per ten minutes of writing time.",
        "messages",
        lambda spark, args: TagWindows(spark, args.output),
        formats=ROW_FORMATS,
    ),
    _build_streaming_command(
        "sliding-top",
        "Publish the most used hashtags of the past hour.",
        "feed_lines",
        lambda spark, args: SlidingTopTags(spark, args.output, k=args.top),
        _TOP_K_OPTIONS,
    ),
    _build_streaming_command(
        "decayed-trends",
        "Score hashtags so that old uses fade.",
        "feed_lines",
        lambda spark, args: DecayedTrends(spark, args.output),
    ),
    _build_streaming_command(
        "heavy-hitters",
        "Find the dominant hashtags with a fixed number of counters.",
        "feed_lines",
        lambda spark, args: HeavyHitters(spark, args.output),
    ),
    _build_streaming_command(
        "episodes",
        "Find each hashtag's episodes of activity.",
        "feed_lines",
        lambda spark, args: TagEpisodes(
            spark, args.output, grace_seconds=args.grace_seconds
        ),
        _GRACE_PERIOD_OPTIONS,
    ),
    _build_streaming_command(
        "milestones",
        "Raise an alert when a hashtag reaches 10, 100, 1,000 and more uses.",
        "feed_lines",
        lambda spark, args: MilestoneAlerts(spark, args.output),
        formats=(*ROW_FORMATS, "kafka"),
    ),
    _build_streaming_command(
        "early-reposts",
        "Find the messages that spread within their first hour.",
        "messages",
        lambda spark, args: EarlyReposts(spark, args.output),
        formats=ROW_FORMATS,
    ),
    _build_streaming_command(
        "topic-history",
        "Store the lines per interval, topic and polarity.",
        "feed_lines",
        lambda spark, args: TopicHistory(
            spark, args.output, *load_rules_and_vocabulary(spark, args)
        ),
        _SENTIMENT_OPTIONS,
    ),
    _build_streaming_command(
        "mood-shifts",
        "Follow each topic's hourly mood, and flag sharp swings.",
        "feed_lines",
        _build_sentiment_shifts,
        _SENTIMENT_OPTIONS | _GRACE_PERIOD_OPTIONS,
    ),
]
