"""Publish each interval's chart to the snapshot table, the console and a dashboard."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from http.client import HTTPException
from typing import TextIO
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from hashpulse.functions.payloads import format_report_lines
from hashpulse.functions.times import floor_time, to_wall_clock
from hashpulse.operators import charts
from hashpulse.sinks.folders import BatchLog

SNAPSHOT_SCHEMA = "batch_id bigint, interval_end timestamp_ntz, labels array<string>, counts array<bigint>"

# A listener receives each published snapshot, with its formatted text lines in the ``report`` field.
Listener = Callable[[Row], None]

logger = logging.getLogger(__name__)


def print_report(snapshot: Row, file: TextIO | None = None) -> None:
    """Print the snapshot's interval timestamp and totals. Can be used as a listener."""
    print(*snapshot.report, sep="\n", file=file, flush=True)


class DashboardPoster:
    """A listener that posts labels and counts to a dashboard as the form fields ``label`` and ``data``.

    Failed requests are logged without failing the job, since the next snapshot contains the full totals.
    """

    def __init__(self, url: str, timeout_seconds: float = 5):
        self._url = url
        self._timeout = timeout_seconds

    def __call__(self, snapshot: Row) -> None:
        form = urlencode(
            {"label": repr(snapshot.labels), "data": repr(snapshot.counts)}
        )
        try:
            urlopen(
                Request(self._url, data=form.encode(), method="POST"),
                timeout=self._timeout,
            ).close()
        except (OSError, HTTPException) as error:
            logger.warning(
                "snapshot %s did not reach the dashboard: %s", snapshot.batch_id, error
            )


class SnapshotTable:
    """A table of charts published by a streaming job, with one row per interval."""

    def __init__(
        self, spark: SparkSession, path: str, listeners: Sequence[Listener] = ()
    ):
        self._log = BatchLog(spark, path, SNAPSHOT_SCHEMA)
        self._listeners = listeners

    def next_batch(self) -> int:
        return self._log.next_batch()

    def publish(self, chart: DataFrame, batch: int) -> None:
        """Validate and store a single-row chart of ``labels`` and ``counts``, then notify the listeners."""
        now = floor_time(to_wall_clock(current_timestamp()), 1)
        snapshot_df = chart.withColumns(
            {"batch_id": lit(batch).cast("bigint"), "interval_end": now}
        )
        self._log.append(charts.validate_charts(snapshot_df), batch)
        if self._listeners:
            snapshot = (
                self._log.read([batch])
                .withColumn("report", format_report_lines(col("interval_end")))
                .first()
            )
            for listener in self._listeners:
                listener(snapshot)

    def history(self) -> DataFrame:
        """Return all snapshots."""
        return self._log.read()

    def latest(self, since_batch: int | None = None) -> DataFrame:
        """Return the latest snapshot as a single row; see ``charts.get_latest_snapshot``."""
        return charts.get_latest_snapshot(
            self._log.read([self.next_batch() - 1]), since_batch
        )
