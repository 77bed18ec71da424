"""Maintain historical line counts by topic and polarity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from hashpulse.functions.times import DAY, INTERVAL, day_of, floor_time
from hashpulse.operators.frames import count_per_key, sum_per_key
from hashpulse.operators.running import cumulative_window
from hashpulse.sinks.tables import KeyedTable

COUNT_SCHEMA = "period_start timestamp_ntz, topic string, polarity string, grain string, n_lines bigint"
_KEYS = ["period_start", "topic", "polarity", "grain"]


class TopicCounts:
    """Counts per arrival interval (``grain`` 'interval'), which can be rolled up to the 'day' grain."""

    def __init__(
        self, spark: SparkSession, path: str, interval_seconds: int = INTERVAL
    ):
        self.table = KeyedTable(spark, path, COUNT_SCHEMA, _KEYS, merge=sum_per_key)
        self._interval = interval_seconds

    def add(self, classified: DataFrame, batch_id: int | None = None) -> None:
        """Add counts for lines classified by topic and polarity. Idempotent when ``batch_id`` is given."""
        period_columns = {
            "period_start": floor_time("received_at", self._interval),
            "grain": lit("interval"),
        }
        self.table.upsert(
            count_per_key(classified.withColumns(period_columns), _KEYS, "n_lines"),
            batch_id,
        )

    def compact(self, before: date) -> bool:
        """Atomically roll up interval rows dated earlier than ``before`` into daily totals.

        Returns whether any rows were compacted. If a job is adding counts, run this between its batches.
        """
        counts = self.table.read()
        needs_rollup = (day_of("period_start") < before) & (col("grain") == "interval")
        if counts.filter(needs_rollup).isEmpty():
            return False
        rollup_columns = {
            "period_start": when(
                needs_rollup, floor_time("period_start", DAY)
            ).otherwise(col("period_start")),
            "grain": when(needs_rollup, "day").otherwise(col("grain")),
        }
        self.table.replace(sum_per_key(counts.withColumns(rollup_columns), _KEYS))
        return True

    def daily_totals(self) -> DataFrame:
        """Return the lines ``added`` and the running ``total`` for each day, topic and polarity that has data."""
        daily = (
            self.table.read()
            .groupBy(day_of("period_start").alias("day"), "topic", "polarity")
            .agg(F.sum("n_lines").alias("added"))
        )
        return daily.withColumn(
            "total",
            F.sum("added").over(cumulative_window(["topic", "polarity"], ["day"])),
        )
