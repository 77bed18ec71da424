"""Reply threads and mention graphs, built from the earliest delivery of each archived message."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnull, lit, lower, when

from hashpulse.functions.text import mentions
from hashpulse.functions.valence import polarity_sign
from hashpulse.operators import graphs
from hashpulse.operators.frames import count_per_key
from hashpulse.operators.messages import ENGLISH, deduplicate_messages, in_languages
from hashpulse.operators.sentiment import Vocabulary, score
from hashpulse.operators.topics import TopicRules
from hashpulse.session import materialize


def _get_parent_edges(replies: DataFrame, posts: DataFrame) -> DataFrame:
    """Return reply edges whose parent exists and is strictly older, which rules out cycles."""
    parents = posts.select(
        col("msg_id").alias("reply_to"), col("created_at").alias("answered_at")
    )
    valid_replies = replies.join(parents, "reply_to").filter(
        col("answered_at") < col("created_at")
    )
    return valid_replies.select(
        col("msg_id").alias("node"), col("reply_to").alias("parent")
    )


def summarise_threads(
    messages: DataFrame, vocabulary: Vocabulary, languages: Sequence[str] = ENGLISH
) -> DataFrame:
    """Return the size, depth, last activity and net sentiment of each thread with two or more messages."""
    posts = materialize(
        deduplicate_messages(messages, "created_at", "reply_to").drop("received_at")
    )
    replies = graphs.tree_tops(_get_parent_edges(posts, posts)).toDF(
        "msg_id", "root_id", "depth"
    )
    roots = replies.select("root_id").distinct().select("root_id", "root_id", lit(0))
    texts = deduplicate_messages(
        messages, "created_at", when(in_languages(languages), col("text")).alias("text")
    )
    return (
        score(texts.join(replies.union(roots), "msg_id"), vocabulary, "text")
        .groupBy("root_id")
        .agg(
            count("*").alias("n_messages"),
            F.max("depth").alias("depth"),
            F.max("created_at").alias("last_at"),
            F.sum(polarity_sign(col("polarity"))).alias("net"),
        )
    )


def inherit_topics(messages: DataFrame, rules: TopicRules) -> DataFrame:
    """Assign replies without a topic term the topic of their nearest ancestor (``source_id``) that has one."""
    posts = deduplicate_messages(
        rules.assign(messages, "text"), "created_at", "reply_to", "topic"
    )
    posts = materialize(posts.drop("received_at"))
    # Only follow edges from messages without a topic, so traversal stops at the first ancestor that has one.
    ancestors = graphs.tree_tops(
        _get_parent_edges(posts.filter(isnull("topic")), posts)
    ).toDF("msg_id", "source_id", "hops")
    sources = posts.filter(col("topic").isNotNull()).select(
        col("msg_id").alias("source_id"), "topic"
    )
    return ancestors.join(sources, "source_id").select(
        "msg_id", "topic", "source_id", "hops"
    )


def build_mention_edges(messages: DataFrame) -> DataFrame:
    """Count the messages (``weight``) in which one account (``source``) mentions another (``target``).

    A repost names the original author, so it counts as a mention.
    """
    deduplicated = deduplicate_messages(
        messages, lower("author").alias("source"), mentions("text").alias("targets")
    )
    mention_pairs = deduplicated.select(
        "source", explode("targets").alias("target")
    ).filter("source != target")
    return count_per_key(mention_pairs, ["source", "target"], "weight")


def influence(messages: DataFrame) -> DataFrame:
    """Compute the PageRank of each ``handle`` in the mention graph."""
    return graphs.page_rank(build_mention_edges(messages)).toDF("handle", "influence")
