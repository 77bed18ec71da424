"""Build and update message archives from the raw feed.

All archives are partitioned by creation date. A load atomically overwrites only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from hashpulse.functions.times import day_of
from hashpulse.operators.deliveries import STATUS_OK, QUARANTINE_SCHEMA, parse
from hashpulse.operators.frames import (
    broadcast_if_small,
    count_per_key,
    first_per_key,
    last_per_key,
)
from hashpulse.session import discard, materialize
from hashpulse.sinks.tables import DayTable, KeyedTable

LOADED_SCHEMA = """
    msg_id bigint, day date, created_at timestamp_ntz, received_at timestamp_ntz, text string,
    lang string, author_id bigint, full_text string, delivery_id bigint"""
MERGED_SCHEMA = """
    msg_id bigint, day date, received_at timestamp_ntz, lang string, text string, action string, merge_no bigint"""
VERSION_SCHEMA = "msg_id bigint, created_at timestamp_ntz, text string, deliveries bigint, load date, day date"


@contextmanager
def _materialized(rows: DataFrame) -> Iterator[DataFrame]:
    materialized = materialize(rows)
    try:
        yield materialized
    finally:
        discard(materialized)


def _validate_deliveries(deliveries: DataFrame, *fields: str) -> DataFrame:
    """Parse deliveries and add ``day``. Invalid rows keep their raw ``value`` and get a rejection ``reason``."""
    reason = (
        when(col("status") != STATUS_OK, col("status"))
        .when(isnull("msg_id"), "no_id")
        .when(isnull("created_at"), "no_creation_time")
    )
    parsed = (
        parse(deliveries, "msg_id", "created_at", *fields)
        .withColumn("reason", reason)
        .drop("status")
    )
    rejected_value = when(col("reason").isNotNull(), col("value"))
    return parsed.withColumns({"value": rejected_value, "day": day_of("created_at")})


def _collect_distinct_days(rows: DataFrame) -> list[date]:
    return [row.day for row in rows.select("day").distinct().collect()]


class _Quarantine(DayTable):
    """Rejected deliveries, deduplicated and partitioned by arrival date."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(
            spark, f"{output}/quarantine", f"{QUARANTINE_SCHEMA}, day date"
        )

    def add(self, rejected: DataFrame) -> None:
        rejected = rejected.withColumn("day", day_of("received_at"))
        existing = self.read(days := _collect_distinct_days(rejected))
        self.replace_days(
            existing.union(rejected.select(*existing.columns)).distinct(), days
        )


class DailyArchive:
    """A typed message table, partitioned by creation date so that reruns can select individual days."""

    def __init__(self, spark: SparkSession, output: str):
        self.messages = DayTable(spark, f"{output}/messages", LOADED_SCHEMA)
        self.quarantine = _Quarantine(spark, output)

    def load(self, deliveries: DataFrame) -> None:
        """Load the earliest valid delivery of each message. Loads are idempotent and order-independent.

        Deduplication only covers the partitions present in the load, so a message is stored
        twice if two loads disagree on its creation date.
        """
        with _materialized(
            _validate_deliveries(deliveries, "lang", "author_id", "full_text")
        ) as validated:
            self.quarantine.add(validated.filter(col("reason").isNotNull()))
            valid = validated.filter(isnull("reason"))
            existing = self.messages.read(days := _collect_distinct_days(valid))
            combined = existing.union(valid.select(*existing.columns))
            self.messages.replace_days(
                first_per_key(combined, ["msg_id"], ["received_at", "delivery_id"]),
                days,
            )


class MergedArchive:
    """The latest version of every message, maintained by merging in new batches of the feed.

    A merge rewrites the affected partitions and drops deleted messages. Their ids are stored separately as
    tombstones, so they stay deleted if a later batch redelivers them. Delete notices carry no date, so the
    affected partitions are found by scanning the archive's id column, without reading the text column.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.table = DayTable(spark, f"{output}/messages", MERGED_SCHEMA)
        self.quarantine = _Quarantine(spark, output)
        self._withdrawn = KeyedTable(
            spark, f"{output}/withdrawn", "msg_id bigint", ["msg_id"]
        )

    def start_from(self, messages: DataFrame) -> None:
        """Initialise a new archive with the latest delivery of each message."""
        with_day = messages.select(
            "msg_id", day_of("created_at").alias("day"), "received_at", "lang", "text"
        )
        latest = last_per_key(with_day, ["msg_id"], ["received_at"])
        self.table.replace_days(
            latest.withColumns({"action": lit("kept"), "merge_no": lit(0)}),
            _collect_distinct_days(with_day),
        )

    def merge(self, deliveries: DataFrame) -> None:
        """Insert new messages, update those with a later delivery, and apply delete notices."""
        with _materialized(
            _validate_deliveries(deliveries, "lang", "deleted_id")
        ) as validated:
            is_message = isnull("reason")
            is_delete = col("deleted_id").isNotNull()
            self.quarantine.add(validated.filter(~is_message & ~is_delete))
            deletes = (
                validated.filter(is_delete)
                .select(col("deleted_id").alias("msg_id"))
                .distinct()
            )
            self._withdrawn.upsert(deletes)
            versions = validated.filter(is_message).select(
                "msg_id", "day", "received_at", "delivery_id", "lang", "text"
            )
            with _materialized(
                self._changes(versions.unionByName(deletes, allowMissingColumns=True))
            ) as changes:
                upserts = changes.filter("action != 'deleted'").withColumn(
                    "merge_no", lit(self.table.writes() + 1)
                )
                days = _collect_distinct_days(
                    upserts.select("day").union(changes.select("stored_day").dropna())
                )
                unchanged = self.table.read(days).join(
                    broadcast_if_small(changes.select("msg_id")), "msg_id", "left_anti"
                )
                self.table.replace_days(
                    unchanged.union(upserts.select(*unchanged.columns)), days
                )

    def _changes(self, incoming: DataFrame) -> DataFrame:
        """Return the latest version of each changed message, with its ``action`` and ``stored_day``."""
        ids = incoming.select("msg_id")
        existing = (
            self.table.read()
            .select("msg_id", "day", "received_at")
            .toDF("msg_id", "stored_day", "stored_at")
        )
        action = (
            when(col("is_withdrawn"), "deleted")
            .when(isnull("stored_at"), "inserted")
            .when(col("received_at") > col("stored_at"), "updated")
        )
        return (
            last_per_key(incoming, ["msg_id"], ["received_at", "delivery_id", "text"])
            .join(
                existing.join(broadcast_if_small(ids), "msg_id", "left_semi"),
                "msg_id",
                "left",
            )
            .join(
                self._withdrawn.lookup(ids).withColumn("is_withdrawn", lit(True)),
                "msg_id",
                "left",
            )
            .withColumn("action", action)
            .dropna(subset="action")
        )

    def read(self) -> DataFrame:
        """Return each message with its ``action`` in the latest merge: 'inserted', 'updated' or 'kept'."""
        action = when(col("merge_no") == self.table.writes(), col("action")).otherwise(
            "kept"
        )
        return self.table.read().withColumn("action", action).drop("day", "merge_no")


class PayloadArchive:
    """Every version of every message, from text files of bare payloads that tell neither id nor time of delivery.

    Counts are stored per load, and a load replaces its own. So applying it again, also after a stop
    midway, changes nothing, and the order of loads does not matter.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.versions = DayTable(spark, f"{output}/versions", VERSION_SCHEMA)
        self._rejected = DayTable(
            spark, f"{output}/quarantine", "day date, value string, reason string"
        )

    def load(self, payload_dir: str, load: date) -> None:
        """Ingest the files in ``payload_dir``, one payload per line, under the given load date."""
        lines = self.versions.spark.read.text(payload_dir, recursiveFileLookup=True)
        with _materialized(_validate_deliveries(lines)) as validated:
            self._rejected.replace_days(
                validated.dropna(subset="reason").withColumn("day", lit(load)), [load]
            )
            valid = validated.filter(isnull("reason")).withColumn("load", lit(load))
            delivery_counts = count_per_key(
                valid, ["msg_id", "created_at", "text", "load", "day"], "deliveries"
            )
            other_loads = self.versions.read(
                days := _collect_distinct_days(valid)
            ).filter(col("load") != load)
            self.versions.replace_days(other_loads.unionByName(delivery_counts), days)

    def read(self) -> DataFrame:
        """Return each version with its total ``deliveries`` across loads and the ``first_load`` it appeared in."""
        by_version = self.versions.read().groupBy("msg_id", "created_at", "text")
        return by_version.agg(
            F.sum("deliveries").alias("deliveries"), F.min("load").alias("first_load")
        )

    def quarantine(self) -> DataFrame:
        """Return each rejected ``line`` with its ``load`` and rejection ``reason``."""
        return self._rejected.read().toDF("load", "line", "reason")
