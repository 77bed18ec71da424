"""Forecast hourly traffic per topic as a baseline for anomaly detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from hashpulse.functions.times import DAY, HOUR, period_index, period_start
from hashpulse.operators.frames import count_per_key
from hashpulse.operators.topics import TopicRules
from hashpulse.session import materialize

_HOURS_PER_DAY = DAY // HOUR


def forecast_last_day(
    lines: DataFrame, rules: TopicRules, max_shrinkage: float = 0.3
) -> DataFrame:
    """Return the last day's ``actual`` line count per topic and hour, with a ``forecast`` from earlier days.

    The forecast is the topic's hour-of-day mean, shrunk towards the daily seasonality pooled across all
    topics to dampen one-off spikes. The shrinkage factor is the fraction of the difference explained by
    day-to-day noise, capped at ``max_shrinkage``, so topic-specific seasonality is preserved.
    """
    day_range = lines.agg(
        period_index(F.min("received_at"), DAY), period_index(F.max("received_at"), DAY)
    ).first()
    first_day, last_day = (day or 0 for day in day_range)
    n_days = max(last_day - first_day, 1)

    def sum_over(value: Column, partition_col: str) -> Column:
        return F.sum(value).over(Window.partitionBy(partition_col))

    mean = col("past") / n_days
    pooled_mean = col("rhythm")
    sampling_variance = (col("squares") / n_days - mean**2) / max(n_days - 1, 1)
    noise_ratio = try_divide(
        sum_over(sampling_variance, "topic"),
        sum_over((mean - pooled_mean) ** 2, "topic"),
    )
    shrinkage = greatest(least(noise_ratio, lit(max_shrinkage)), lit(0))
    return (
        _aggregate_by_hour_of_day(rules.matched(lines), last_day)
        .withColumn("rhythm", sum_over(mean, "hour_of_day") * col("topic_share"))
        .select(
            "topic",
            period_start(col("hour_of_day") + last_day * _HOURS_PER_DAY, HOUR).alias(
                "hour_start"
            ),
            "actual",
            (mean + shrinkage * (pooled_mean - mean)).alias("forecast"),
        )
    )


def _aggregate_by_hour_of_day(matched_lines: DataFrame, last_day: int) -> DataFrame:
    """Aggregate line counts by topic and hour of day: historical sum, sum of squares and last-day count.

    Every topic with history gets all 24 hours, with gaps filled with zeros.
    """
    historical_count = when(col("hour") < last_day * _HOURS_PER_DAY, col("n"))
    counts = materialize(
        count_per_key(
            matched_lines,
            ["topic", period_index("received_at", HOUR).alias("hour")],
            "n",
        )
        .groupBy("topic", pmod("hour", lit(_HOURS_PER_DAY)).alias("hour_of_day"))
        .agg(
            F.sum(historical_count).alias("past"),
            F.sum(historical_count**2).alias("squares"),
            F.sum(when(historical_count.isNull(), col("n"))).alias("actual"),
        )
    )
    topic_totals = counts.groupBy("topic").agg(F.sum("past").alias("past")).dropna()
    return (
        topic_totals.select(
            "topic",
            (col("past") / counts.agg(F.sum("past")).scalar()).alias("topic_share"),
        )
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(_HOURS_PER_DAY - 1))))
        .join(counts, ["topic", "hour_of_day"], "left")
        .fillna(0)
    )
