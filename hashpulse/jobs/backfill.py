"""Backfill the trend job's output for a historical period that it did not process."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hashpulse.functions.times import INTERVAL
from hashpulse.operators import charts, trends
from hashpulse.operators.terms import TermList
from hashpulse.sinks.snapshots import SNAPSHOT_SCHEMA
from hashpulse.sinks.tables import Table


def backfill_snapshots(
    lines: DataFrame,
    terms: TermList,
    path: str,
    interval_seconds: int = INTERVAL,
    fill_empty: bool = False,
) -> DataFrame:
    """Overwrite the table at ``path`` with one validated snapshot per interval and return its contents."""
    table = Table(lines.sparkSession, path, SNAPSHOT_SCHEMA)
    table.replace(
        charts.validate_charts(
            trends.build_snapshot_history(lines, terms, interval_seconds, fill_empty)
        )
    )
    return table.read()


def write_report(snapshots: DataFrame, path: str) -> None:
    """Write stored snapshots as a text report to a new directory. Read the part files in filename order."""
    sorted_snapshots = snapshots.repartitionByRange(
        "interval_end"
    ).sortWithinPartitions("interval_end")
    charts.report(sorted_snapshots).select("report_line").write.text(path)
