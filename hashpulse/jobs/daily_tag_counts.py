"""Hashtag counts by message creation date, updated incrementally with one load per arrival date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from hashpulse.functions.text import message_tags
from hashpulse.functions.times import day_of
from hashpulse.operators.frames import count_per_key
from hashpulse.operators.messages import deduplicate_messages
from hashpulse.session import discard, materialize
from hashpulse.sinks.folders import BatchLog
from hashpulse.sinks.tables import KeyedTable

COUNT_SCHEMA = "day date, tag string, total bigint, loads int, last_load date"


def _aggregate_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("total").alias("total"),
        F.sum("loads").cast("int").alias("loads"),
        F.max("last_load").alias("last_load"),
    )


class DailyTagCounts:
    """Daily counts per tag, updated with late-arriving messages as they are loaded.

    Only the earliest delivery of a message is counted. Each load logs the messages first seen in it
    and commits its counts atomically, so an interrupted run can safely be retried.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.counts = KeyedTable(
            spark,
            f"{output}/counts",
            COUNT_SCHEMA,
            ["day", "tag"],
            merge=_aggregate_counts,
        )
        self._loaded_messages = BatchLog(spark, f"{output}/loads", "msg_id bigint")

    def applied_loads(self) -> list[date]:
        """Return the arrival dates already included in the counts."""
        next_batch_id = self.counts.next_batch()
        return sorted(
            date.fromordinal(batch_id)
            for batch_id in self._loaded_messages.newest_first()
            if batch_id < next_batch_id
        )

    def apply(self, messages: DataFrame) -> list[date]:
        """Apply the pending loads in ``messages``, oldest first, and return their dates.

        ``messages`` must contain the complete data for each arrival date. It is read and deduplicated
        once, regardless of how many loads it contains.
        """
        applied = self.applied_loads()
        incoming = messages.withColumn("load", day_of("received_at")).filter(
            ~col("load").isin(applied)
        )
        pending = sorted(
            row.load for row in incoming.select("load").distinct().collect()
        )
        if not pending:
            return []
        if applied and pending[0] < applied[-1]:
            raise ValueError(
                f"the load of {pending[0]} is older than that of {applied[-1]}, which is applied"
            )

        day = day_of("created_at").alias("day")
        tags = message_tags("text").alias("tags")
        deduplicated = deduplicate_messages(incoming, "load", day, tags)
        seen_ids = self._loaded_messages.read(
            [load_date.toordinal() for load_date in applied]
        )
        new_messages = materialize(
            deduplicated.join(seen_ids, "msg_id", "left_anti"), partition_by=["load"]
        )
        for load_date in pending:
            self._apply_load(new_messages.filter(col("load") == load_date), load_date)
        discard(new_messages)
        return pending

    def _apply_load(self, new_messages: DataFrame, load_date: date) -> None:
        self._loaded_messages.append(new_messages, load_date.toordinal())
        counts = count_per_key(
            new_messages.select("day", explode("tags").alias("tag")),
            ["day", "tag"],
            "total",
        )
        self.counts.upsert(
            counts.withColumns({"loads": lit(1), "last_load": lit(load_date)}),
            load_date.toordinal(),
        )
