"""Helpers for queries that run a streaming job over historical data and return its final result."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, Row, SparkSession

from hashpulse.session import get_max_batch_bytes, new_scratch_path
from hashpulse.sinks.snapshots import print_report
from hashpulse.sources.replay import StreamReplayer
from hashpulse.sources.tables import TableReader
from hashpulse.streaming.job import JobGroup, StreamingJob


def report_to_stderr(snapshot: Row) -> None:
    """Listener that prints each interval's report to stderr, keeping it separate from the query result."""
    print_report(snapshot, sys.stderr)


class JobContext(TableReader):
    """Reader for the standard tables, with fresh output and checkpoint directories for one job."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir)
        self._root = new_scratch_path(spark, "run")
        self.output = f"{self._root}/output"
        self.checkpoint = f"{self._root}/checkpoint"

    def over(self, table_name: str, job: StreamingJob | JobGroup) -> DataFrame:
        """Stream a table through a job and return the result. The job must not depend on row order."""
        job.catch_up(self.stream(table_name), self.checkpoint)
        return job.result()

    def replay(self, table_name: str, stretches: int | None = None) -> StreamReplayer:
        """Return a replayer that splits a table into time slices, for jobs that need rows in arrival order."""
        return StreamReplayer(
            self.read(table_name),
            f"{self._root}/replay",
            stretches or self.stretches(table_name),
        )

    def stretches(self, table_name: str) -> int:
        """Return the number of time slices (at least three) needed to keep each near the maximum batch size."""
        return max(3, self.size(table_name) // get_max_batch_bytes(self.spark) + 1)
