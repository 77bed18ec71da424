"""Tracked hashtag queries: the trend job, its intermediate steps, and historical replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashpulse.jobs import backfill
from hashpulse.operators import charts, trends, upkeep
from hashpulse.operators.frames import count_per_key
from hashpulse.plans.runs import JobContext, report_to_stderr
from hashpulse.session import materialize
from hashpulse.sources.tables import TableReader
from hashpulse.streaming.charts import TagTrends
from hashpulse.streaming.corrections import DeduplicatedTagTotals, RetractingTagTotals
from hashpulse.streaming.flows import trend_flow


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in the feed, using the same tokenization as the trend job."""
    return trends.compute_token_counts(TableReader(spark, data_dir).read("feed_lines"))


def hashtag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of every hashtag in the feed lines, before filtering to tracked tags."""
    return count_per_key(
        trends.explode_line_tags(TableReader(spark, data_dir).read("feed_lines")),
        ["tag"],
        "total",
    )


def top_tracked_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tracked hashtags, as the batch equivalent of the trend job."""
    tables = TableReader(spark, data_dir)
    return charts.ranking(
        charts.build_top_k_chart(
            trends.count_tracked_tags(tables.read("feed_lines"), tables.tracked_terms())
        )
    )


def tracked_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each tracked hashtag in the archive by location relative to the area of interest."""
    tables = TableReader(spark, data_dir)
    return trends.count_tracked_tags_by_area(
        tables.read("messages"), tables.tracked_terms()
    )


def match_rule_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variants of tracked hashtags that the trend job's exact-match rule misses."""
    tables = TableReader(spark, data_dir)
    return upkeep.find_unmatched_tag_variants(
        tables.read("feed_lines"), tables.tracked_terms()
    )


def running_tag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tracked hashtag's running total for every historical two-second interval."""
    tables = TableReader(spark, data_dir)
    return trends.compute_running_tag_totals(
        tables.read("feed_lines"), tables.tracked_terms()
    )


def trend_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the snapshot table, with one trend chart per historical interval."""
    ctx = JobContext(spark, data_dir)
    return backfill.backfill_snapshots(
        ctx.read("feed_lines"), ctx.tracked_terms(), ctx.output
    )


def interval_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trend job's text report for every historical interval to files and return it."""
    snapshots = trend_snapshot_history(spark, data_dir)
    backfill.write_report(snapshots, JobContext(spark, data_dir).output)
    return charts.report(snapshots)


def tag_trends_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final top ten published by the streaming trend job."""
    ctx = JobContext(spark, data_dir)
    job = TagTrends(
        spark, ctx.output, ctx.tracked_terms(), listeners=[report_to_stderr]
    )
    return charts.ranking(ctx.over("feed_lines", job))


def tag_trends_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend job's totals when stopped halfway and its final totals after a restart."""
    ctx = JobContext(spark, data_dir)
    terms = ctx.tracked_terms()
    replayer = ctx.replay("feed_lines", stretches=2)

    def process_next_half() -> DataFrame:
        replayer.release()
        job = TagTrends(spark, ctx.output, terms, listeners=[report_to_stderr])
        job.catch_up(replayer.stream(), ctx.checkpoint)
        return job.totals(ctx.checkpoint)

    totals_at_stop = materialize(process_next_half().toDF("tag", "total_at_stop"))
    return totals_at_stop.join(process_next_half(), "tag", "right").fillna(0)


def feed_to_trend_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end streaming pipeline on raw deliveries and return the final trend chart."""
    ctx = JobContext(spark, data_dir)
    pipeline = trend_flow(
        spark, ctx.output, ctx.tracked_terms(), listeners=[report_to_stderr]
    )
    return ctx.over("raw_messages", pipeline).select("labels", "counts", "rejected")


def stream_totals_without_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming totals of tracked hashtags, deduplicating redelivered lines."""
    ctx = JobContext(spark, data_dir)
    return ctx.over(
        "feed_lines", DeduplicatedTagTotals(spark, ctx.output, ctx.tracked_terms())
    )


def stream_delete_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming totals of tracked hashtags, retracting counts for deleted messages."""
    ctx = JobContext(spark, data_dir)
    return ctx.over(
        "raw_messages", RetractingTagTotals(spark, ctx.output, ctx.tracked_terms())
    )
