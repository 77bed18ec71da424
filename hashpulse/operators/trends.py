"""Count hashtags and replay the trend job's running totals over historical data.

A tag is a lowercased token that contains '#', including any punctuation; it is tracked if it equals a
term. Functions that take ``lines`` count every row, as the streaming job does. Those that take
``messages`` deduplicate first, keeping the earliest delivery of each message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    isnull,
    lag,
    lead,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from hashpulse.functions.text import message_tags, tokens
from hashpulse.functions.times import HOUR, INTERVAL, day_of, period_index, period_start
from hashpulse.operators import charts
from hashpulse.operators.charts import DEFAULT_TOP_K
from hashpulse.operators.frames import (
    count_per_key,
    evaluate_once,
    sum_per_key,
    top_k_per_group,
)
from hashpulse.operators.messages import (
    AREA_OF_INTEREST,
    ENGLISH,
    BoundingBox,
    deduplicate_messages,
    in_languages,
    explode_message_tags,
)
from hashpulse.operators.running import (
    PERIODS_PER_BLOCK,
    get_arrival_periods,
    add_running_sum,
    compute_running_totals,
    cumulative_window,
)
from hashpulse.operators.terms import TermList
from hashpulse.session import materialize

UNKNOWN_LANGUAGE = "und"


def compute_token_counts(lines: DataFrame) -> DataFrame:
    """Count occurrences and lines per case-sensitive token, and flag tokens that contain '#'."""
    # Sorting a line's tokens makes duplicates adjacent, so they can be deduplicated without a shuffle.
    is_first_in_line = ~col("token").eqNullSafe(get("tokens", col("position") - 1))
    return (
        evaluate_once(lines, tokens=sort_array(tokens("line")))
        .select("tokens", posexplode("tokens").alias("position", "token"))
        .groupBy("token")
        .agg(count("*").alias("total"), count_if(is_first_in_line).alias("n_lines"))
        .withColumn("is_hashtag", col("token").contains("#"))
    )


def explode_line_tags(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per ``tag`` occurrence in a line, with the given columns. Supports streaming."""
    line_tokens = lines.filter(col("line").contains("#")).select(
        *columns, explode(tokens("line")).alias("tag")
    )
    return line_tokens.filter(col("tag").contains("#")).withColumn("tag", lower("tag"))


def count_tracked_tags(lines: DataFrame, terms: TermList) -> DataFrame:
    """Return the ``total`` for each tracked ``tag`` that occurs. On a stream, these are running totals.

    If the term list requires a shuffle join, tags are aggregated first to avoid skew from hot tags.
    """
    if terms.fits_executors:
        return count_per_key(
            terms.keep_equal(explode_line_tags(lines)), ["tag"], "total"
        )
    return terms.keep_equal(count_per_key(explode_line_tags(lines), ["tag"], "total"))


def count_tracked_tags_by_area(
    messages: DataFrame,
    terms: TermList,
    area: BoundingBox = AREA_OF_INTEREST,
    languages: Sequence[str] = ENGLISH,
) -> DataFrame:
    """Count each tracked tag inside ``area``, outside it and with no location. Unused tags get zero counts."""
    tags = when(in_languages(languages), message_tags("text")).alias("tags")
    deduplicated = deduplicate_messages(
        messages, area.holds(col("geo")).alias("is_inside"), tags
    )
    tag_counts = (
        deduplicated.select("is_inside", explode("tags").alias("tag"))
        .filter(terms.may_equal(col("tag")))
        .groupBy("tag")
        .agg(
            count("*").alias("total"),
            count_if("is_inside").alias("inside"),
            count_if(~col("is_inside")).alias("outside"),
            count_if(isnull("is_inside")).alias("unlocated"),
        )
    )
    return terms.hashtags().toDF("tag").join(tag_counts, "tag", "left").fillna(0)


def get_daily_top_tags(messages: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` tags per creation date and language, including untracked tags."""
    group_cols = [
        day_of("created_at").alias("day"),
        coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"),
    ]
    totals = count_per_key(
        explode_message_tags(messages, "created_at", "lang"),
        [*group_cols, "tag"],
        "total",
    )
    top_tags = top_k_per_group(totals, ["day", "lang"], [desc("total"), "tag"], k)
    return top_tags.select("day", "lang", "rank", "tag", "total")


def _compute_period_totals(
    lines: DataFrame, terms: TermList, periods: DataFrame, interval_seconds: int
) -> DataFrame:
    occurrences = terms.keep_equal(explode_line_tags(lines, "received_at"))
    counts = count_per_key(
        occurrences,
        [period_index("received_at", interval_seconds).alias("period"), "tag"],
        "added",
    )
    return compute_running_totals(counts, ["tag"], periods)


def _interval_end(interval_seconds: int) -> Column:
    return period_start(col("period") + 1, interval_seconds).alias("interval_end")


def compute_running_tag_totals(
    lines: DataFrame,
    terms: TermList,
    interval_seconds: int = INTERVAL,
    fill_empty: bool = False,
) -> DataFrame:
    """Return the count (``added``) and running ``total`` per interval for each tracked tag seen so far.

    Intervals in which no line arrived are omitted unless ``fill_empty`` is set.
    """
    totals = _compute_period_totals(
        lines,
        terms,
        get_arrival_periods(lines, interval_seconds, fill_empty),
        interval_seconds,
    )
    return totals.select(_interval_end(interval_seconds), "tag", "added", "total")


def build_snapshot_history(
    lines: DataFrame,
    terms: TermList,
    interval_seconds: int = INTERVAL,
    fill_empty: bool = False,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Build the snapshot the trend job would have published for each interval of ``compute_running_tag_totals``."""
    periods = materialize(get_arrival_periods(lines, interval_seconds, fill_empty))
    block = floor(col("period") / PERIODS_PER_BLOCK)
    numbered_periods = add_running_sum(
        periods.withColumn("block", block), [], ["period"], lit(1), "number"
    )
    period_charts = charts.build_top_k_chart(
        _compute_period_totals(lines, terms, periods, interval_seconds),
        k,
        per=["period"],
    )
    snapshots = charts.fill_missing_charts(
        numbered_periods.join(period_charts, "period", "left")
    )
    return snapshots.select(
        (col("number") - 1).alias("batch_id"),
        _interval_end(interval_seconds),
        "labels",
        "counts",
    )


def build_leaderboard_history(lines: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the all-time top ``k`` of all tags after each non-empty hour, with each tag's previous rank.

    Totals never decrease, so a leaderboard tag must have been in the top ``k`` of the tags used in the hour
    it last occurred. Only those candidates are forward-filled, which avoids a row for every tag and hour.
    """
    hours = materialize(get_arrival_periods(lines, HOUR))
    occurrences = explode_line_tags(
        lines, period_index("received_at", HOUR).alias("period")
    )
    totals = count_per_key(occurrences, ["period", "tag"], "added").select(
        "period",
        "tag",
        F.sum("added").over(cumulative_window(["tag"], ["period"])).alias("total"),
        (lead("period").over(Window.partitionBy("tag").orderBy("period")) - 1).alias(
            "holds_until"
        ),
    )
    order_by = [desc("total"), "tag"]
    candidates = (
        top_k_per_group(totals, ["period"], order_by, k)
        .withColumn(
            "holds_until", coalesce("holds_until", hours.agg(F.max("period")).scalar())
        )
        .select(
            "tag", "total", explode(sequence("period", "holds_until")).alias("period")
        )
    )
    # The leaderboard does not change during empty hours, so they can be ranked too and filtered out afterwards.
    previous = lag(struct("period", "rank")).over(
        Window.partitionBy("tag").orderBy("period")
    )
    return (
        top_k_per_group(candidates, ["period"], order_by, k)
        .withColumn(
            "previous_rank",
            when(previous["period"] == col("period") - 1, previous["rank"]),
        )
        .join(hours, "period", "left_semi")
        .select(
            period_start("period", HOUR).alias("hour_start"),
            "rank",
            "tag",
            "total",
            "previous_rank",
        )
    )


def compute_truncation_loss(messages: DataFrame) -> DataFrame:
    """Return the tags whose counts differ between truncated texts (``seen``) and full texts (``whole``)."""
    deduplicated = deduplicate_messages(
        messages,
        message_tags("text").alias("visible"),
        message_tags("full_text").alias("uncut"),
    )
    is_visible = col("position") < size("visible")
    occurrences = (
        deduplicated.withColumn("visible", coalesce("visible", array()))
        .select(
            "*",
            posexplode(concat("visible", coalesce("uncut", array()))).alias(
                "position", "tag"
            ),
        )
        .select(
            "tag",
            is_visible.cast("int").alias("seen"),
            (~is_visible | isnull("uncut")).cast("int").alias("whole"),
        )
    )
    return (
        sum_per_key(occurrences, ["tag"])
        .withColumn("lost", col("whole") - col("seen"))
        .filter("lost != 0")
    )
