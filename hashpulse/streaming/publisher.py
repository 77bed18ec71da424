"""Publish one sentiment chart snapshot per arrival-time interval, across multiple runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from hashpulse.functions.payloads import format_report_lines, topic_label
from hashpulse.functions.times import INTERVAL, period_index, period_start
from hashpulse.operators import charts
from hashpulse.operators.frames import last_per_key, sum_per_key
from hashpulse.operators.running import cumulative_window
from hashpulse.operators.sentiment import Vocabulary, classify
from hashpulse.operators.topics import TopicRules
from hashpulse.session import cached
from hashpulse.sinks.folders import BatchLog, Folder
from hashpulse.sinks.snapshots import SNAPSHOT_SCHEMA, Listener, print_report
from hashpulse.streaming.job import StreamingJob


class SentimentPublisher(StreamingJob):
    """Publishes running totals by topic and polarity for every interval, including empty ones.

    Time advances with incoming lines and with heartbeat rows that have ``is_tick`` set, such as those from
    ``with_heartbeat``. A run starts at its first heartbeat, or at its first line if there is none. Late lines
    are counted in the open interval. A new checkpoint on the same output starts the next ``run`` from zero;
    earlier snapshots are retained, and the latest snapshot always belongs to the most recent run.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rules: TopicRules,
        vocabulary: Vocabulary,
        listeners: Sequence[Listener] = (print_report,),
        interval_seconds: int = INTERVAL,
    ):
        super().__init__(spark, output)
        self._rules = rules
        self._vocabulary = vocabulary
        self._listeners = listeners
        self._seconds = interval_seconds
        self._log = BatchLog(
            spark, f"{output}/snapshots", f"{SNAPSHOT_SCHEMA}, run int, n_lines bigint"
        )
        self._runs = Folder(spark, f"{output}/runs")
        self._run = 0

    def first_batch_of_new_run(self) -> int:
        return max(self._log.next_batch(), max(self._first_batches(), default=-1) + 1)

    def begin_run(self, first_batch: int) -> None:
        (self._runs / f"first_batch={first_batch}").make()
        self._run = self._first_batches().index(first_batch) + 1

    def _first_batches(self) -> list[int]:
        return sorted(map(int, self._runs.names("first_batch=")))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_tick = (
            col("is_tick").isNotNull() if "is_tick" in stream_df.columns else lit(False)
        )
        return stream_df.select(
            period_index("received_at", self._seconds).alias("period"),
            "line",
            is_tick.alias("is_tick"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            self._counts(
                batch_df, self._newest(batch_id - 1).filter(col("run") == self._run)
            )
        ) as counts_df:
            open_period = coalesce(
                F.min(when(col("opens"), col("period"))), F.min("period")
            )
            first_period, last_period = counts_df.agg(
                zeroifnull(open_period), zeroifnull(F.max("period"))
            ).first()
            clamped_df = counts_df.select(
                greatest("period", lit(first_period)).alias("period"), "label", "added"
            )
            metadata_columns = {
                "run": lit(self._run),
                "batch_id": lit(batch_id).cast("bigint"),
            }
            self._log.append(
                charts.validate_charts(
                    self._charts(clamped_df, last_period)
                ).withColumns(metadata_columns),
                batch_id,
            )
        if self._listeners:
            for snapshot in (
                self._newest(batch_id)
                .withColumn("report", format_report_lines(col("interval_end")))
                .collect()
            ):
                for listener in self._listeners:
                    listener(snapshot)

    def _newest(self, batch_id: int) -> DataFrame:
        return self._log.read([batch_id]).orderBy(desc("interval_end")).limit(1)

    def _counts(self, batch_df: DataFrame, open_snapshot_df: DataFrame) -> DataFrame:
        """Sum ``added`` per ``period`` and ``label``, including the open snapshot. A null label counts all lines."""
        line_counts_df = batch_df.select(
            "period", lit(None), (~col("is_tick")).cast("bigint"), "is_tick"
        )
        labelled_df = classify(batch_df, self._rules, self._vocabulary).select(
            "period", topic_label(), lit(1), lit(False)
        )
        label_counts = arrays_zip(
            array_append("labels", None), array_append("counts", col("n_lines"))
        )
        previous_totals_df = open_snapshot_df.select(
            period_index("interval_end", self._seconds) - 1,
            inline(label_counts),
            lit(True),
        )
        combined_df = (
            labelled_df.union(line_counts_df)
            .union(previous_totals_df)
            .toDF("period", "label", "added", "opens")
        )
        return sum_per_key(combined_df, ["period", "label", "opens"])

    def _charts(self, counts_df: DataFrame, last_period: int) -> DataFrame:
        """Build a chart per period through ``last_period``. Totals are computed on change and forward-filled."""
        valid_until = (
            lead("period", default=last_period + 1).over(
                Window.partitionBy("label").orderBy("period")
            )
            - 1
        )
        running_total = F.sum("added").over(cumulative_window(["label"], ["period"]))
        changes_df = sum_per_key(counts_df, ["period", "label"]).withColumns(
            {"total": running_total, "until": valid_until}
        )
        filled_df = changes_df.withColumn("held", explode(sequence("period", "until")))
        n_lines = F.sum(
            when(
                isnull("label") & (col("held") == col("period")), col("added")
            ).otherwise(0)
        )
        label_totals = sort_array(
            collect_list(when(col("label").isNotNull(), struct("label", "total")))
        )
        by_interval = filled_df.groupBy(
            period_start(col("held") + 1, self._seconds).alias("interval_end")
        )
        return by_interval.agg(
            n_lines.alias("n_lines"),
            label_totals["label"].alias("labels"),
            label_totals["total"].alias("counts"),
        )

    def latest(self) -> DataFrame:
        """Return the most recent chart snapshot."""
        return self._newest(self._log.next_batch() - 1)

    def result(self) -> DataFrame:
        """Return the snapshots of all runs, keeping the latest version of intervals updated by multiple batches."""
        versions_df = self._log.read().select(
            "interval_end", "run", "n_lines", "labels", "counts", "batch_id"
        )
        return last_per_key(versions_df, ["run", "interval_end"], ["batch_id"]).drop(
            "batch_id"
        )
