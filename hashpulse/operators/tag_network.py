"""Hashtag co-occurrence analysis. Each tag counts once per message, using the message's earliest delivery."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from hashpulse.functions.text import message_tags
from hashpulse.operators import graphs
from hashpulse.operators.frames import (
    count_per_key,
    join_aggregate,
    repartition_across_cores,
    sum_per_key,
)
from hashpulse.operators.messages import deduplicate_messages
from hashpulse.operators.terms import text_digest
from hashpulse.operators.topics import TopicRules
from hashpulse.session import materialize

MIN_COOCCURRENCES = 2

# Sets with more tags than this are too large to expand from one row and are split before pairing.
_LARGE_SET_THRESHOLD = 24


def count_tag_sets(messages_df: DataFrame) -> DataFrame:
    """Return each distinct sorted set of ``tags`` with its message count, ``n``.

    Reposts and automated posts often repeat the same set; these are aggregated into a single row.
    """
    tags = sort_array(array_distinct(message_tags("text"))).alias("tags")
    return materialize(
        count_per_key(
            deduplicate_messages(messages_df, tags).filter(size("tags") > 0),
            ["tags"],
            "n",
        )
    )


def _count_messages_per_tag(tag_sets_df: DataFrame) -> DataFrame:
    return sum_per_key(tag_sets_df.select(explode("tags").alias("tag"), "n"), ["tag"])


def count_tag_pairs(
    tag_sets_df: DataFrame, min_cooccurrences: int = MIN_COOCCURRENCES
) -> DataFrame:
    """Return pairs ``tag_a < tag_b`` whose message count, ``together``, is at least ``min_cooccurrences``.

    Pairs are generated within each tag set row and partially aggregated before the shuffle. There is
    no self-join on messages, so a hot tag's cost is proportional to its row count.
    """
    return (
        tag_sets_df.filter(size("tags").between(2, _LARGE_SET_THRESHOLD))
        .unionByName(_split_large_sets(tag_sets_df, min_cooccurrences))
        .select(
            "*",
            posexplode(F.slice("tags", 1, _LARGE_SET_THRESHOLD)).alias(
                "position", "tag_a"
            ),
        )
        .select(
            "tag_a",
            explode(F.slice("tags", col("position") + 2, size("tags"))).alias("tag_b"),
            "n",
        )
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("n").alias("together"))
        .filter(col("together") >= min_cooccurrences)
    )


def _split_large_sets(tag_sets_df: DataFrame, min_cooccurrences: int) -> DataFrame:
    """Split large tag sets across tasks without losing any pair that could reach ``min_cooccurrences``.

    Tags below that threshold are pruned. Each output row is a suffix of the remaining tags and covers
    the pairs that start with one of its first ``_LARGE_SET_THRESHOLD`` tags.
    """
    frequent_tags_df = (
        _count_messages_per_tag(tag_sets_df)
        .filter(col("n") >= min_cooccurrences)
        .select("tag")
    )
    large_sets_df = tag_sets_df.filter(size("tags") > _LARGE_SET_THRESHOLD).withColumn(
        "set", text_digest(array_join("tags", " "))
    )
    return repartition_across_cores(
        join_aggregate(
            large_sets_df.select("set", "n", explode("tags").alias("tag")),
            frequent_tags_df,
            "tag",
            "left_semi",
        )
        .groupBy("set", "n")
        .agg(sort_array(collect_list("tag")).alias("tags"))
        .withColumn(
            "start", explode(sequence(lit(1), size("tags"), lit(_LARGE_SET_THRESHOLD)))
        )
        .select(F.slice("tags", col("start"), size("tags")).alias("tags"), "n")
    )


def _with_tag_counts(tag_sets_df: DataFrame, min_cooccurrences: int) -> DataFrame:
    pairs_df = count_tag_pairs(tag_sets_df, min_cooccurrences)
    for side in "ab":
        pairs_df = join_aggregate(
            pairs_df,
            _count_messages_per_tag(tag_sets_df).toDF(f"tag_{side}", f"n_{side}"),
            f"tag_{side}",
        )
    return pairs_df.withColumn("either", col("n_a") + col("n_b") - col("together"))


def compute_cooccurrence(
    messages_df: DataFrame, min_cooccurrences: int = MIN_COOCCURRENCES
) -> DataFrame:
    """Return co-occurring tag pairs with their Jaccard similarity (``overlap``) and ``lift``."""
    tag_sets_df = count_tag_sets(messages_df)
    pair_count = col("together")
    tagged_count = tag_sets_df.agg(F.sum("n")).scalar()
    return _with_tag_counts(tag_sets_df, min_cooccurrences).select(
        "tag_a",
        "tag_b",
        "together",
        (pair_count / col("either")).alias("overlap"),
        (
            pair_count.cast("double")
            * tagged_count
            / (col("n_a").cast("double") * col("n_b"))
        ).alias("lift"),
    )


def cluster_tags(
    messages_df: DataFrame,
    min_cooccurrences: int = MIN_COOCCURRENCES,
    min_jaccard: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Cluster tags into connected components of the Jaccard similarity graph, labeled by their smallest tag."""
    is_similar = (
        col("together") * min_jaccard.denominator
        >= col("either") * min_jaccard.numerator
    )
    edges_df = _with_tag_counts(count_tag_sets(messages_df), min_cooccurrences).filter(
        is_similar
    )
    clusters_df = graphs.connected_components(edges_df.select("tag_a", "tag_b")).toDF(
        "tag", "cluster"
    )
    with_size_df = join_aggregate(
        clusters_df, count_per_key(clusters_df, ["cluster"], "cluster_size"), "cluster"
    )
    return with_size_df.select("tag", "cluster", "cluster_size")


def propagate_topics(
    messages_df: DataFrame,
    rules: TopicRules,
    min_cooccurrences: int = MIN_COOCCURRENCES,
) -> DataFrame:
    """Assign each tag the topic of the nearest topic term in the co-occurrence graph, ``hops`` edges away."""
    tag_sets_df = count_tag_sets(messages_df)
    topic_terms_df = rules.table.select(
        col("term").alias("node"), struct("priority", "topic").alias("label")
    )
    sources_df = topic_terms_df.join(
        _count_messages_per_tag(tag_sets_df).select(col("tag").alias("node")), "node"
    )
    labeled_df = graphs.nearest_sources(
        count_tag_pairs(tag_sets_df, min_cooccurrences).select("tag_a", "tag_b"),
        sources_df,
    )
    return labeled_df.select(col("node").alias("tag"), "label.topic", "hops")
