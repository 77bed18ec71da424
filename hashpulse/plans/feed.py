"""Feed ingestion queries: parsing, relaying, archiving and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hashpulse.jobs.archive import DailyArchive, MergedArchive
from hashpulse.operators import deliveries, feed_health, messages
from hashpulse.operators.terms import TermList
from hashpulse.plans.runs import JobContext
from hashpulse.sources.tables import TableReader
from hashpulse.streaming.relay import FeedRelay


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw delivery and return its status, plus the text and language if it is valid."""
    parsed_df = deliveries.parse(
        TableReader(spark, data_dir).read("raw_messages"), "lang"
    )
    lang = when(col("status") == deliveries.STATUS_OK, col("lang")).alias("lang")
    return parsed_df.select("delivery_id", "status", "text", lang)


def frame_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate archived messages and split them into lines, the input records of the counting jobs."""
    deduped_df = messages.deduplicate_messages(
        TableReader(spark, data_dir).read("messages"), "text"
    )
    return deliveries.explode_lines(deduped_df.select("msg_id", "text"))


def english_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate archived messages and apply the subscription language filter."""
    deduped_df = messages.deduplicate_messages(
        TableReader(spark, data_dir).read("messages"), "lang"
    )
    return deduped_df.filter(messages.in_languages())


def subscription_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return English messages that contain a tracked term in either the truncated or the full text."""
    tables = TableReader(spark, data_dir)
    return messages.filter_by_subscription(
        tables.read("messages"), tables.tracked_terms()
    )


def feed_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that the streaming relay forwards to the trend and sentiment jobs."""
    ctx = JobContext(spark, data_dir)
    relay = FeedRelay(
        spark,
        ctx.output,
        {"trends": ctx.tracked_terms(), "topics": TermList(ctx.read("topics"))},
    )
    return ctx.over("raw_messages", relay).drop("received_at")


def feed_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw feed into the typed message table, partitioned by day, and return its rows."""
    ctx = JobContext(spark, data_dir)
    archive = DailyArchive(spark, ctx.output)
    archive.load(ctx.read("raw_messages"))
    return archive.messages.read().drop("delivery_id")


def feed_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge inserts, updates and deletes from the raw feed into the archive and return the result."""
    ctx = JobContext(spark, data_dir)
    archive = MergedArchive(spark, ctx.output)
    archive.start_from(ctx.read("messages"))
    archive.merge(ctx.read("raw_messages"))
    archive.table.retire(grace_seconds=0)
    return archive.read()


def feed_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, malformed, deleted, missed and late messages per hour of the raw feed."""
    return feed_health.compute_hourly_metrics(
        TableReader(spark, data_dir).read("raw_messages")
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivery gaps longer than one minute and count the messages delayed by each."""
    return feed_health.detect_outages(TableReader(spark, data_dir).read("messages"))
