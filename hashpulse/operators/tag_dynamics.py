"""Hashtag usage trends by event time, and the accounts that drive them.

All functions take the message archive and deduplicate it, keeping the earliest delivery of each message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    lit,
    min_by,
    sqrt,
    struct,
    when,
)

from hashpulse.functions.text import message_tags
from hashpulse.functions.times import HOUR, period_index, period_start
from hashpulse.operators.charts import DEFAULT_TOP_K
from hashpulse.operators.frames import count_per_key, top_k_per_group
from hashpulse.operators.messages import deduplicate_messages, explode_message_tags
from hashpulse.operators.running import cumulative_window, assign_range_blocks
from hashpulse.session import materialize


def _count_hourly_uses(messages_df: DataFrame) -> DataFrame:
    """Count ``uses`` per ``tag`` and ``hour`` index. Untagged messages are counted under a null tag."""
    hour = period_index("created_at", HOUR).alias("hour")
    deduped_df = deduplicate_messages(
        messages_df, hour, message_tags("text").alias("tags")
    )
    return count_per_key(
        deduped_df.select("hour", explode_outer("tags").alias("tag")),
        ["tag", "hour"],
        "uses",
    )


def _with_trailing_uses(
    hourly_df: DataFrame, lookback_hours: int, output_col: str
) -> DataFrame:
    window = Window.partitionBy("tag").orderBy("hour").rangeBetween(-lookback_hours, -1)
    return hourly_df.filter(col("tag").isNotNull()).withColumns(
        {
            output_col: coalesce(F.sum("uses").over(window), lit(0)),
            "hour_start": period_start("hour", HOUR),
        }
    )


def find_rising_tags(messages_df: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each hour's top ``k`` tags by hour-over-hour increase in uses."""
    rising_df = (
        _with_trailing_uses(_count_hourly_uses(messages_df), 1, "previous")
        .withColumn("rise", col("uses") - col("previous"))
        .filter(col("rise") > 0)
    )
    top_df = top_k_per_group(rising_df, ["hour_start"], [desc("rise"), "tag"], k)
    return top_df.select("hour_start", "rank", "tag", "uses", "previous", "rise")


def detect_bursts(
    messages_df: DataFrame, min_uses: int = 5, factor: int = 4, baseline_hours: int = 24
) -> DataFrame:
    """Find the hours in which a tag's usage is at least ``factor`` times its trailing average.

    The first ``baseline_hours`` of the archive are skipped because their baseline is incomplete.
    """
    hourly_df = materialize(_count_hourly_uses(messages_df))
    uses = col("uses")
    baseline = col("earlier") / baseline_hours
    return (
        _with_trailing_uses(hourly_df, baseline_hours, "earlier")
        .filter((uses >= min_uses) & (uses * baseline_hours >= col("earlier") * factor))
        .filter(col("hour") >= hourly_df.agg(F.min("hour") + baseline_hours).scalar())
        .select(
            "tag",
            "hour_start",
            "uses",
            baseline.alias("baseline"),
            ((uses - baseline) / sqrt(baseline + 1)).alias("score"),
        )
    )


def compute_tag_lifecycle(messages_df: DataFrame) -> DataFrame:
    """Compute each tag's first author, peak hour, and first, median and last message timestamps.

    The median is found without sorting all of a tag's messages in one task: counts per hour and block
    identify the bucket that contains it, and a running count is computed only within that bucket.
    """
    timestamp_counts_df = (
        explode_message_tags(
            messages_df, "created_at", "author_id", once_per_message=True
        )
        .groupBy("tag", "created_at")
        .agg(count("*").alias("n"), min_by("author_id", "msg_id").alias("author_id"))
        .withColumn("hour", period_index("created_at", HOUR))
    )
    timestamp_counts_df = materialize(
        assign_range_blocks(timestamp_counts_df, ["tag"], ["created_at"])
    )
    bucket_keys = ["tag", "hour", "block"]
    cumulative_count = col("reached")
    total_count = col("n_messages")
    return (
        timestamp_counts_df.join(
            _summarize_lifecycles(timestamp_counts_df), bucket_keys
        )
        .withColumn(
            "reached",
            col("passed")
            + F.sum("n").over(cumulative_window(bucket_keys, ["created_at"])),
        )
        .filter(
            (cumulative_count * 2 >= total_count)
            & ((cumulative_count - col("n")) * 2 < total_count)
        )
        .withColumnRenamed("created_at", "half_at")
        .select(
            "tag",
            "n_messages",
            "first_at",
            "first_author_id",
            "half_at",
            "last_at",
            "peak_hour",
            "peak_messages",
        )
    )


def _summarize_lifecycles(timestamp_counts_df: DataFrame) -> DataFrame:
    """Summarize each tag, with its median bucket (``hour``, ``block``) and the count preceding it (``passed``)."""
    buckets_df = timestamp_counts_df.groupBy("tag", "hour", "block").agg(
        F.sum("n").alias("n"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        min_by("author_id", "created_at").alias("author_id"),
    )
    window_sums = {
        "passed": F.sum("n").over(cumulative_window(["tag"], ["hour", "block"]))
        - col("n"),
        "in_hour": F.sum("n").over(
            Window.partitionBy("tag").orderBy("hour").rangeBetween(0, 0)
        ),
        "in_all": F.sum("n").over(Window.partitionBy("tag")),
    }
    starts_before_median = col("passed") * 2 < col("in_all")
    return (
        buckets_df.withColumns(window_sums)
        .groupBy("tag")
        .agg(
            *(
                F.max(when(starts_before_median, col(name))).alias(name)
                for name in ("hour", "block", "passed")
            ),
            F.sum("n").alias("n_messages"),
            F.min("first_at").alias("first_at"),
            min_by("author_id", "first_at").alias("first_author_id"),
            F.max("last_at").alias("last_at"),
            period_start(min_by("hour", struct(-col("in_hour"), "hour")), HOUR).alias(
                "peak_hour"
            ),
            F.max("in_hour").alias("peak_messages"),
        )
    )


def compute_tag_amplification(messages_df: DataFrame) -> DataFrame:
    """Compute each tag's distinct author count, repost share and top author's share of messages."""
    author_counts_df = (
        explode_message_tags(
            messages_df, "author_id", "repost_of", once_per_message=True
        )
        .groupBy("tag", "author_id")
        .agg(count("*").alias("n"), count("repost_of").alias("reposts"))
    )
    has_author = col("author_id").isNotNull()
    return author_counts_df.groupBy("tag").agg(
        F.sum("n").alias("n_messages"),
        count("author_id").alias("authors"),
        (F.sum("reposts") / F.sum("n")).alias("repost_share"),
        min_by("author_id", when(has_author, struct(-col("n"), "author_id"))).alias(
            "top_author_id"
        ),
        (F.max(when(has_author, col("n"))) / F.sum("n")).alias("top_author_share"),
    )
