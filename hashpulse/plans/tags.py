"""Queries on all hashtags, tracked or not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashpulse.jobs.daily_tag_counts import DailyTagCounts
from hashpulse.jobs.summaries import AuthorReach
from hashpulse.operators import tag_dynamics, trends
from hashpulse.plans.runs import JobContext
from hashpulse.sources.tables import TableReader
from hashpulse.streaming.open_tags import (
    DecayedTrends,
    HeavyHitters,
    MilestoneAlerts,
    OpenTagTotals,
)
from hashpulse.streaming.windows import SlidingTopTags, TagEpisodes, TagWindows


def top_hashtags_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent hashtags per day and language."""
    return trends.get_daily_top_tags(TableReader(spark, data_dir).read("messages"))


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly snapshots of the all-time top ten hashtags, with their previous ranks."""
    return trends.build_leaderboard_history(
        TableReader(spark, data_dir).read("feed_lines")
    )


def cut_text_tag_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashtags that are undercounted or spurious because long texts arrive truncated."""
    return trends.compute_truncation_loss(TableReader(spark, data_dir).read("messages"))


def rising_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top ten hashtags by hour-over-hour increase in count."""
    return tag_dynamics.find_rising_tags(TableReader(spark, data_dir).read("messages"))


def tag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a hashtag's count is at least four times its trailing 24-hour average."""
    return tag_dynamics.detect_bursts(TableReader(spark, data_dir).read("messages"))


def tag_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's first author, peak hour and median usage timestamp."""
    return tag_dynamics.compute_tag_lifecycle(
        TableReader(spark, data_dir).read("messages")
    )


def tag_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of each hashtag's messages that come from reposts and from its top author."""
    return tag_dynamics.compute_tag_amplification(
        TableReader(spark, data_dir).read("messages")
    )


def daily_tag_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily hashtag counts from the archive one day at a time and return the table."""
    ctx = JobContext(spark, data_dir)
    job = DailyTagCounts(spark, ctx.output)
    job.apply(ctx.read("messages"))
    return job.counts.read()


def tag_reach_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct authors per hashtag from stored daily sketches."""
    ctx = JobContext(spark, data_dir)
    job = AuthorReach(spark, ctx.output)
    job.add(ctx.read("messages"))
    return job.read()


def stream_open_tag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals for all hashtags over the stream and return the keyed table."""
    ctx = JobContext(spark, data_dir)
    return ctx.over("feed_lines", OpenTagTotals(spark, ctx.output))


def stream_tag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtags over the stream in ten-minute event-time windows, counting late arrivals separately."""
    ctx = JobContext(spark, data_dir)
    return ctx.over("messages", TagWindows(spark, ctx.output))


def stream_sliding_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten hashtags over the stream in one-hour windows that slide every 15 minutes."""
    ctx = JobContext(spark, data_dir)
    return ctx.over("feed_lines", SlidingTopTags(spark, ctx.output))


def stream_decayed_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially decayed trend scores over the stream, with a one-hour half-life."""
    ctx = JobContext(spark, data_dir)
    return ctx.over("feed_lines", DecayedTrends(spark, ctx.output))


def heavy_hitter_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashtags with at least 0.5% of all occurrences in the stream, using a fixed number of counters."""
    ctx = JobContext(spark, data_dir)
    return ctx.over("feed_lines", HeavyHitters(spark, ctx.output))


def stream_tag_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each hashtag's activity in the stream into sessions and return both closed and open ones."""
    ctx = JobContext(spark, data_dir)
    job = TagEpisodes(spark, ctx.output)
    job.play(ctx.replay("feed_lines"), ctx.checkpoint)
    return job.result()


def stream_milestone_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming alerts emitted when a hashtag's total reaches 10, 100, 1,000 and so on."""
    ctx = JobContext(spark, data_dir)
    job = MilestoneAlerts(spark, ctx.output)
    job.play(ctx.replay("feed_lines"), ctx.checkpoint)
    return job.result()
