"""Topic queries: assigning topics to lines and maintaining the topic term list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashpulse.jobs.line_topics import LineTopics
from hashpulse.operators import upkeep
from hashpulse.operators.terms import TermList
from hashpulse.operators.topics import split_concatenated_terms
from hashpulse.plans.runs import JobContext
from hashpulse.sources.tables import TableReader


def any_term_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that contain any topic term. These are the lines the sentiment job scores."""
    tables = TableReader(spark, data_dir)
    return (
        TermList(tables.read("topics"))
        .keep_containing(tables.read("feed_lines"), "line")
        .select("line_id", "line")
    )


def topic_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priority matching topic for each line that contains a topic term."""
    tables = TableReader(spark, data_dir)
    return (
        tables.topic_rules()
        .matched(tables.read("feed_lines"))
        .select("line_id", "topic")
    )


def topic_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines matching each topic, broken down by the topic they are assigned to."""
    tables = TableReader(spark, data_dir)
    return upkeep.compute_topic_overlap(tables.read("feed_lines"), tables.topic_rules())


def topic_term_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per topic term and identify duplicate, concatenated, redundant and unused terms."""
    tables = TableReader(spark, data_dir)
    return upkeep.audit_topic_terms(tables.read("feed_lines"), tables.topic_rules())


def tag_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest hashtags that appear mostly in one topic's lines as new terms for that topic."""
    tables = TableReader(spark, data_dir)
    return upkeep.find_tag_candidates(tables.read("feed_lines"), tables.topic_rules())


def topic_reclassification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill stored topics after splitting concatenated terms and return the lines whose topic changed."""
    ctx = JobContext(spark, data_dir)
    lines_df = ctx.read("feed_lines")
    terms_df = ctx.read("topics")
    job = LineTopics(spark, ctx.output)
    job.classify(lines_df, terms_df)
    return job.backfill(lines_df, split_concatenated_terms(terms_df))
