"""Queries over the dashboard request log and watchlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashpulse.jobs.label_totals import LabelTotals
from hashpulse.jobs.summaries import TagUseSummary
from hashpulse.operators import dashboards, watchlists
from hashpulse.operators.terms import TermList
from hashpulse.plans.runs import JobContext
from hashpulse.sources.tables import TableReader
from hashpulse.streaming.dashboards import DashboardState


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posted update with its status, and its labels and counts parsed into arrays."""
    return dashboards.updates(
        TableReader(spark, data_dir).read("dashboard_requests")
    ).drop("received_at")


def dashboard_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each board's state after the streaming job has processed the full request log."""
    context = JobContext(spark, data_dir)
    return context.over("dashboard_requests", DashboardState(spark, context.output))


def poll_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart served for each poll request and its age at that time."""
    return dashboards.poll_replies(
        TableReader(spark, data_dir).read("dashboard_requests")
    )


def latest_total_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and return the latest published total for each board and label."""
    context = JobContext(spark, data_dir)
    totals = LabelTotals(spark, context.output)
    totals.apply(context.read("dashboard_requests"))
    return totals.read()


def totals_across_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's lifetime total, accounting for counter resets when its publisher restarts."""
    return dashboards.compute_lifetime_totals(
        TableReader(spark, data_dir).read("dashboard_requests")
    )


def publisher_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each board's publishing sessions, with their pauses and rejected, misaligned or unchanged updates."""
    return dashboards.sessionise_updates(
        TableReader(spark, data_dir).read("dashboard_requests")
    )


def watchlist_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each board's top ten hashtags, counting only occurrences while the board tracked them."""
    tables = TableReader(spark, data_dir)
    return watchlists.get_top_tags(tables.read("feed_lines"), tables.read("watchlists"))


def watchlist_term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that contain each watchlist term."""
    tables = TableReader(spark, data_dir)
    return watchlists.count_term_hits(
        tables.read("feed_lines"), tables.read("watchlists")
    )


def watchlist_count_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each watchlist hashtag's count from a persisted fixed-size sketch."""
    context = JobContext(spark, data_dir)
    sketch = TagUseSummary(spark, context.output)
    sketch.add(context.read("feed_lines"))
    return sketch.estimate(TermList(context.read("watchlists")))
