"""Streaming job that maintains each dashboard's current state from its request log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hashpulse.operators.charts import fill_missing_charts
from hashpulse.operators.dashboards import (
    HTTP_CREATED,
    PAGE_LOAD_ROUTE,
    decode,
    matches_route,
)
from hashpulse.operators.frames import last_per_key
from hashpulse.session import cached
from hashpulse.sinks.folders import BatchLog
from hashpulse.sinks.tables import KeyedTable
from hashpulse.streaming.job import StreamingJob

STATE_SCHEMA = """
    board_id bigint, labels array<string>, counts array<bigint>, changed_by bigint, changed_at timestamp_ntz"""
REJECTED_SCHEMA = "request_id bigint, board_id bigint, received_at timestamp_ntz, status int, label string, data string"

# No-op requests have null ordering columns, so any state change takes precedence over them.
_get_latest_change = partial(last_per_key, order=["changed_at", "changed_by"])


class DashboardState(StreamingJob):
    """Maintains one row per board: its last accepted labels and counts, or empty arrays after a page load.

    Changes are applied last-write-wins by ``received_at``, regardless of processing order.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.boards = KeyedTable(
            spark,
            f"{output}/boards",
            STATE_SCHEMA,
            ["board_id"],
            merge=_get_latest_change,
        )
        self._rejected = BatchLog(spark, f"{output}/rejected", REJECTED_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        rejected_fields = {
            name: when(col("status") != HTTP_CREATED, col(name))
            for name in ("label", "data")
        }
        return decode(stream).withColumns(rejected_fields)

    def process(self, rows: DataFrame, batch_id: int) -> None:
        is_change = (col("status") == HTTP_CREATED) | matches_route(PAGE_LOAD_ROUTE)
        with cached(rows):
            self._rejected.append(rows.filter(col("status") != HTTP_CREATED), batch_id)
            changes = rows.select(
                "board_id",
                "labels",
                "counts",
                when(is_change, col("request_id")).alias("changed_by"),
                when(is_change, col("received_at")).alias("changed_at"),
            )
            self.boards.upsert(
                fill_missing_charts(_get_latest_change(changes, ["board_id"])), batch_id
            )

    def result(self) -> DataFrame:
        return self.boards.read().drop("changed_at")

    def rejected(self) -> DataFrame:
        """Return the distinct rejected updates with their status and posted fields."""
        return self._rejected.read().distinct()
