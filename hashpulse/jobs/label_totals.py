"""Track the latest published total for each dashboard label."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from hashpulse.operators.dashboards import REQUEST_ORDER, readings, updates
from hashpulse.operators.frames import join_aggregate, last_per_key
from hashpulse.sinks.tables import KeyedTable

TOTAL_SCHEMA = "board_id bigint, label string, received_at timestamp_ntz, request_id bigint, total bigint"

_get_latest_updates = partial(last_per_key, order=REQUEST_ORDER)


class LabelTotals:
    """A table keyed by board and label that retains labels even when later updates omit them.

    The most recently received update wins, so log batches can be replayed or applied in any order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, TOTAL_SCHEMA, ["board_id", "label"], merge=_get_latest_updates
        )

    def apply(self, requests: DataFrame) -> None:
        """Upsert the totals from accepted updates whose lists have matching lengths."""
        self.table.upsert(
            _get_latest_updates(readings(updates(requests)), self.table.keys)
        )

    def read(self) -> DataFrame:
        """Return each label's ``total``, when it was published, and whether it is in the board's latest update."""
        totals = self.table.read()
        sort_key = struct(*REQUEST_ORDER)
        last_updates = totals.groupBy("board_id").agg(
            F.max(sort_key).alias("last_update")
        )
        return join_aggregate(
            totals.filter(col("label").isNotNull()), last_updates, "board_id"
        ).select(
            "board_id",
            "label",
            "total",
            col("received_at").alias("updated_at"),
            (sort_key == col("last_update")).alias("in_latest"),
        )
