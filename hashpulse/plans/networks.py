"""Graph queries over hashtags, accounts and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashpulse.operators import conversations, tag_network
from hashpulse.plans.runs import JobContext
from hashpulse.sources.tables import TableReader
from hashpulse.streaming.corrections import EarlyReposts


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count, Jaccard similarity and lift of hashtag pairs."""
    return tag_network.compute_cooccurrence(
        TableReader(spark, data_dir).read("messages")
    )


def tag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster strongly co-occurring hashtags into candidates for new topics."""
    return tag_network.cluster_tags(TableReader(spark, data_dir).read("messages"))


def topic_spread_over_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate topic labels to other hashtags through the co-occurrence graph."""
    tables = TableReader(spark, data_dir)
    return tag_network.propagate_topics(tables.read("messages"), tables.topic_rules())


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by their influence in the mention and repost graph."""
    return conversations.influence(TableReader(spark, data_dir).read("messages"))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, depth and net sentiment of each reply thread."""
    tables = TableReader(spark, data_dir)
    return conversations.summarise_threads(tables.read("messages"), tables.vocabulary())


def reply_topic_inheritance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reply without a topic term the topic of its nearest ancestor that has one."""
    tables = TableReader(spark, data_dir)
    return conversations.inherit_topics(tables.read("messages"), tables.topic_rules())


def stream_early_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages and return those reposted within an hour of creation."""
    ctx = JobContext(spark, data_dir)
    return ctx.over("messages", EarlyReposts(spark, ctx.output))
