"""Sentiment reports by topic, hashtag and account.

``classified_df`` is the output of ``sentiment.classify``: lines with a topic and a score.
Scoring needs no shuffle, so each report is a scan followed by a group-by with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from hashpulse.functions.text import line_tags, lines_of, mentions
from hashpulse.functions.times import DAY, HOUR, day_of, period_index, period_start
from hashpulse.functions.valence import (
    POLARITIES,
    SCORE_SCALE,
    to_fixed_point,
    polarity_counts,
)
from hashpulse.operators.frames import count_per_key, sum_per_key, top_k_per_group
from hashpulse.operators.messages import ENGLISH, deduplicate_messages, in_languages
from hashpulse.operators.running import (
    get_arrival_periods,
    compute_running_totals,
    cumulative_window,
)
from hashpulse.operators.sampling import sample_per_group
from hashpulse.operators.sentiment import (
    Vocabulary,
    classify,
    score,
    explode_scored_words,
)
from hashpulse.operators.topics import TopicRules

# Lines starting with this prefix are reposts of another account's text.
REPOST_PREFIX = "RT @"


def _score_sum() -> Column:
    return F.sum(to_fixed_point(col("compound")))


def _net_sentiment() -> Column:
    return (col("positive") - col("negative")).alias("net")


def count_by_topic_polarity(classified_df: DataFrame) -> DataFrame:
    """Count lines per topic and polarity as ``total``."""
    return count_per_key(classified_df, ["topic", "polarity"], "total")


def count_archive_polarities(
    messages_df: DataFrame,
    rules: TopicRules,
    vocabulary: Vocabulary,
    languages: Sequence[str] = ENGLISH,
) -> DataFrame:
    """Count archived records per topic and polarity, at both line and message granularity."""
    # If a text matches no topic, none of its lines do, so null it out to reduce shuffle size.
    with_topic_df = rules.assign(
        messages_df.withColumn("text", when(in_languages(languages), col("text"))),
        "text",
    )
    texts_df = deduplicate_messages(
        with_topic_df, when(col("topic").isNotNull(), col("text")).alias("text")
    )

    def build_record(line: Column, n_lines: int, n_messages: int) -> Column:
        return struct(
            line.alias("line"),
            lit(n_lines).alias("n_lines"),
            lit(n_messages).alias("n_messages"),
        )

    text = col("text")
    multiline_records = array_append(
        transform(lines_of(text), lambda line: build_record(line, 1, 0)),
        build_record(text, 0, 1),
    )
    records = when(text.rlike(r"[\r\n]"), multiline_records).otherwise(
        array(build_record(text, 1, 1))
    )
    classified_df = classify(
        texts_df.filter(text.isNotNull()).select(inline(records)), rules, vocabulary
    )
    return sum_per_key(
        classified_df.select("topic", "polarity", "n_lines", "n_messages"),
        ["topic", "polarity"],
    )


def compute_running_hourly_totals(
    lines_df: DataFrame, rules: TopicRules, vocabulary: Vocabulary
) -> DataFrame:
    """Compute the sentiment job's running totals for every hour of the feed, including empty hours."""
    hour = period_index("received_at", HOUR)
    hours_per_day = DAY // HOUR
    keys = ["topic", "polarity"]
    counts_df = count_per_key(
        classify(lines_df, rules, vocabulary), [hour.alias("period"), *keys], "added"
    )
    totals_df = compute_running_totals(
        counts_df,
        keys,
        get_arrival_periods(lines_df, HOUR, fill_empty=True),
        block_size=hours_per_day,
    )
    return totals_df.select(
        period_start("period", HOUR).alias("hour_start"), *keys, "added", "total"
    )


def net_sentiment(classified_df: DataFrame) -> DataFrame:
    """Compute positive minus negative line counts per topic and day. A null topic or day marks a subtotal."""
    daily_df = classified_df.groupBy("topic", day_of("received_at").alias("day")).agg(
        *polarity_counts(), _score_sum().alias("score_sum"), count("*").alias("n_lines")
    )
    mean = (F.sum("score_sum") / F.sum("n_lines") / SCORE_SCALE).alias("mean_compound")
    cube_df = daily_df.cube("topic", "day").agg(
        *(F.sum(name).alias(name) for name in POLARITIES), mean
    )
    return cube_df.select(
        "topic", "day", *POLARITIES, _net_sentiment(), "mean_compound"
    )


def aggregate_sentiment_by_tag(
    lines_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Compute polarity counts and the mean score of the lines containing each tag."""
    return (
        score(lines_df.filter(col("line").contains("#")), vocabulary)
        .select(
            "polarity",
            "compound",
            explode(array_distinct(line_tags("line"))).alias("tag"),
        )
        .groupBy("tag")
        .agg(
            count("*").alias("n_lines"),
            *polarity_counts(),
            (_score_sum() / count("*") / SCORE_SCALE).alias("mean_compound"),
        )
    )


def aggregate_sentiment_by_mention(
    lines_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Compute polarity counts for the lines mentioning each account, excluding reposts."""
    non_reposts_df = lines_df.filter(
        col("line").contains("@") & ~col("line").startswith(REPOST_PREFIX)
    )
    return (
        score(non_reposts_df, vocabulary)
        .select("polarity", explode(mentions("line")).alias("handle"))
        .groupBy("handle")
        .agg(count("*").alias("n_lines"), *polarity_counts("positive", "negative"))
        .select("*", _net_sentiment())
    )


def compute_word_contributions(
    lines_df: DataFrame, rules: TopicRules, vocabulary: Vocabulary
) -> DataFrame:
    """Sum each lexicon word's positive and negative score contributions per topic."""
    # Word values have at most 12 decimal places; summing them as decimals makes the result order-independent.
    contribution = col("value").cast("decimal(24,12)") * col("uses").cast(
        "decimal(13,0)"
    )
    hits_df = explode_scored_words(
        rules.matched(lines_df).select("topic", "line"), vocabulary
    )
    return (
        count_per_key(hits_df, ["topic", "word", "negated", "value"], "uses")
        .groupBy("topic", "word")
        .agg(
            F.sum("uses").alias("uses"),
            F.sum(when(col("negated"), col("uses")).otherwise(0)).alias("negated"),
            F.sum(greatest(contribution, lit(0))).cast("double").alias("raising"),
            F.sum(least(contribution, lit(0))).cast("double").alias("lowering"),
        )
    )


def get_extreme_lines(classified_df: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most positive and ``k`` most negative deduplicated texts per day and topic."""
    group_cols = ["day", "topic", "polarity"]
    texts_df = (
        classified_df.filter(col("polarity") != "neutral")
        .withColumn("day", day_of("received_at"))
        .groupBy(*group_cols, "line", "compound")
        .agg(F.min("line_id").alias("line_id"), count("*").alias("copies"))
    )
    top_df = top_k_per_group(
        texts_df, group_cols, [F.abs("compound").desc(), "line_id"], k
    )
    return top_df.select(*group_cols, "rank", "line_id", "line", "compound", "copies")


def compute_score_quantiles(
    classified_df: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute nearest-rank score percentiles per topic and day. ``percentiles`` must be greater than 0.

    There are only 20,001 possible scores, so each group's histogram stays small regardless of its
    line count and yields exact percentiles.
    """
    group_cols = ["topic", "day"]
    histogram_df = count_per_key(
        classified_df, ["topic", day_of("received_at").alias("day"), "compound"], "n"
    )
    cumulative_count = col("reached")
    scaled_rank = col("percentile") * col("n_lines")
    return (
        histogram_df.withColumn(
            "reached", F.sum("n").over(cumulative_window(group_cols, ["compound"]))
        )
        .withColumn("n_lines", F.sum("n").over(Window.partitionBy(*group_cols)))
        .withColumn("percentile", explode(lit(list(percentiles))))
        .filter(
            (cumulative_count * 100 >= scaled_rank)
            & ((cumulative_count - col("n")) * 100 < scaled_rank)
        )
        .select(*group_cols, "percentile", "compound", "n_lines")
    )


def estimate_polarity_shares(
    lines_df: DataFrame,
    rules: TopicRules,
    vocabulary: Vocabulary,
    sample_size: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Estimate each topic's polarity shares by scoring only a random sample of ``sample_size`` lines."""
    sample_df = sample_per_group(
        lines_df, rules.matched, "topic", xxhash64("line_id", lit(seed)), sample_size
    )
    counts_df = (
        score(sample_df, vocabulary)
        .groupBy("topic", col("group_size").alias("n_lines"))
        .agg(count("*").cast("int").alias("sampled"), *polarity_counts())
        .unpivot(["topic", "n_lines", "sampled"], list(POLARITIES), "polarity", "n")
    )
    return counts_df.select(
        "topic",
        "polarity",
        "n_lines",
        "sampled",
        (col("n") / col("sampled")).alias("share"),
    )
