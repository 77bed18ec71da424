"""Streaming jobs that track sentiment per topic over time from a stream of lines."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit

from hashpulse.functions.times import (
    HOUR,
    seconds_to_interval,
    period_index,
    period_start,
)
from hashpulse.functions.valence import polarity_sign
from hashpulse.jobs.topic_counts import TopicCounts
from hashpulse.operators.sentiment import Vocabulary, classify
from hashpulse.operators.topics import TopicRules
from hashpulse.session import cached
from hashpulse.sinks.folders import BatchLog
from hashpulse.sinks.tables import KeyedTable
from hashpulse.streaming.job import GRACE_SECONDS, StreamingJob

MOOD_SCHEMA = "topic string, hour_start timestamp_ntz, n_lines bigint, mood double, shift double, alert boolean"
_LATE_SCHEMA = "received_at timestamp_ntz, line string, topic string, polarity string"


class TopicHistory(StreamingJob):
    """Stores line counts per arrival interval, topic and polarity."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rules: TopicRules,
        vocabulary: Vocabulary,
    ):
        super().__init__(spark, output)
        self._rules = rules
        self._vocabulary = vocabulary
        self.counts = TopicCounts(spark, f"{output}/counts")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("received_at", "line")

    def process(self, rows: DataFrame, batch_id: int) -> None:
        self.counts.add(classify(rows, self._rules, self._vocabulary), batch_id)

    def result(self) -> DataFrame:
        return self.counts.daily_totals()


class MoodShifts(StreamingJob):
    """Tracks each topic's hourly ``mood``, defined as (positive lines - negative lines) / total lines.

    An alert is raised when the mood differs from the previous hour's by at least ``min_shift`` and both hours have
    at least ``min_lines``. An hour is finalized and written once when the watermark (the latest ``received_at`` minus
    ``grace_seconds``) reaches its end. Late data is written to ``late_lines``. Lines without a topic are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rules: TopicRules,
        vocabulary: Vocabulary,
        min_shift: Fraction = Fraction(1, 4),
        min_lines: int = 5,
        grace_seconds: int = GRACE_SECONDS,
    ):
        super().__init__(spark, output)
        self._rules = rules
        self._vocabulary = vocabulary
        self._min_shift = min_shift
        self._min_lines = min_lines
        self._grace = grace_seconds
        schema = "topic string, hour bigint, n_lines bigint, net bigint, received_at timestamp_ntz"
        self.counts = KeyedTable(
            spark,
            f"{output}/counts",
            schema,
            ["topic", "hour"],
            merge=_aggregate_hourly,
        )
        self.late_lines = BatchLog(spark, f"{output}/late", _LATE_SCHEMA)
        self.hours = BatchLog(spark, f"{output}/hours", MOOD_SCHEMA)
        self.alerts = BatchLog(spark, f"{output}/alerts", MOOD_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            period_index("received_at", HOUR).alias("hour"), "received_at", "line"
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        prev_open_hour = self._open_hour(before=batch_id)
        with cached(
            classify(rows, self._rules, self._vocabulary).select(
                "hour", *self.late_lines.columns
            )
        ) as lines:
            is_late = col("hour") < prev_open_hour
            on_time = lines.filter(~is_late).withColumns(
                {"n_lines": lit(1), "net": polarity_sign(col("polarity"))}
            )
            self.counts.upsert(_aggregate_hourly(on_time, self.counts.keys), batch_id)
            if not lines.filter(is_late).isEmpty():
                self.late_lines.append(lines.filter(is_late), batch_id)
        open_hour = self._open_hour()
        if open_hour > prev_open_hour:
            self.hours.append(self._moods(prev_open_hour, open_hour - 1), batch_id)
            self.alerts.append(self.hours.read([batch_id]).filter("alert"), batch_id)

    def result(self) -> DataFrame:
        """Return the finalized hours plus partial results for the hours still open."""
        open_hour = self._open_hour()
        return self.hours.read().union(
            self._moods(open_hour, open_hour + self._grace // HOUR + 1)
        )

    def _open_hour(self, before: int | None = None) -> int:
        """Return the index of the first hour that is not yet finalized."""
        watermark = F.max("received_at") - seconds_to_interval(self._grace)
        return (
            self.counts.read(before).agg(period_index(watermark, HOUR)).first()[0] or 0
        )

    def _moods(self, first_hour: int, last_hour: int) -> DataFrame:
        prev_hour_window = (
            Window.partitionBy("topic").orderBy("hour").rangeBetween(-1, -1)
        )
        # Compare the shift as an exact fraction. Use decimals, as the products can overflow bigint at high volume.
        count, net = (col(name).cast("decimal(15,0)") for name in ("n_lines", "net"))
        prev_count, prev_net = (
            F.max(value).over(prev_hour_window) for value in (count, net)
        )
        numerator = net * prev_count - prev_net * count
        denominator = count * prev_count
        is_large_shift = (
            F.abs(numerator) * self._min_shift.denominator
            >= denominator * self._min_shift.numerator
        )
        return (
            self.counts.read()
            .filter(col("hour").between(first_hour - 1, last_hour))
            .select(
                "topic",
                "hour",
                period_start("hour", HOUR).alias("hour_start"),
                "n_lines",
                (col("net") / col("n_lines")).alias("mood"),
                (numerator.cast("double") / denominator.cast("double")).alias("shift"),
                coalesce(
                    is_large_shift & (least(count, prev_count) >= self._min_lines),
                    lit(False),
                ).alias("alert"),
            )
            .filter(col("hour") >= first_hour)
            .drop("hour")
        )


def _aggregate_hourly(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_lines", "net"))
    return rows.groupBy(*keys).agg(*sums, F.max("received_at").alias("received_at"))
