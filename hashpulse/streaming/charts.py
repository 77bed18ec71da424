"""Streaming jobs that publish bar charts of tracked hashtags and sentiment by topic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from hashpulse.operators import charts, moods, trends
from hashpulse.operators.frames import sum_per_key
from hashpulse.operators.sentiment import Vocabulary, classify
from hashpulse.operators.terms import TermList
from hashpulse.operators.topics import TopicRules
from hashpulse.sinks.folders import Folder
from hashpulse.sinks.snapshots import Listener, SnapshotTable, print_report
from hashpulse.sinks.tables import KeyedTable
from hashpulse.streaming.job import SMALL_STATE_CONF, StreamingJob


class ChartJob(StreamingJob):
    """Base class for jobs that read lines and publish a chart per trigger to a snapshot table and listeners.

    A new checkpoint resets the totals to zero, while snapshot numbering continues from the last snapshot
    in the output. Wrap the input in ``with_heartbeat`` to keep publishing while the feed is idle.
    """

    def __init__(self, spark: SparkSession, output: str, listeners: Sequence[Listener]):
        super().__init__(spark, output)
        self.snapshots = SnapshotTable(spark, f"{output}/snapshots", listeners)

    def result(self) -> DataFrame:
        """Return the latest snapshot."""
        return self.snapshots.latest()

    def first_batch_of_new_run(self) -> int:
        return self.snapshots.next_batch()


class TagTrends(ChartJob):
    """Maintains a running total for each tracked tag and publishes the top ``k``.

    The totals are stored in the checkpoint and never expire. For very large tag lists, pass
    ``ROCKSDB_STATE_CONF`` as ``settings``.
    """

    state_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        terms: TermList,
        k: int = charts.DEFAULT_TOP_K,
        listeners: Sequence[Listener] = (print_report,),
        settings: Mapping[str, str] = SMALL_STATE_CONF,
    ):
        super().__init__(spark, output, listeners)
        self._terms = terms
        self._k = k
        self.settings = settings

    def prepare(self, stream: DataFrame) -> DataFrame:
        return trends.count_tracked_tags(stream, self._terms)

    def process(self, rows: DataFrame, batch_id: int) -> None:
        self.snapshots.publish(charts.build_top_k_chart(rows, self._k), batch_id)

    def totals(self, checkpoint: str) -> DataFrame:
        """Read the ``total`` of every ``tag``, not just the top ``k``, from the checkpoint's state store."""
        return self.read_state(checkpoint, "tag string, count bigint").toDF(
            "tag", "total"
        )


class TopicSentiment(ChartJob):
    """Maintains running line counts per topic and polarity, and publishes all of them."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rules: TopicRules,
        vocabulary: Vocabulary,
        listeners: Sequence[Listener] = (print_report,),
    ):
        super().__init__(spark, output, listeners)
        self._rules = rules
        self._vocabulary = vocabulary
        self._runs = Folder(spark, f"{output}/totals")
        self.totals = self._totals_of(self._newest_run())

    def _newest_run(self) -> int:
        return max(map(int, self._runs.names("first_batch=")), default=-1)

    def _totals_of(self, first_batch_id: int) -> KeyedTable:
        path = f"{self._runs.path}/first_batch={first_batch_id}"
        schema = "topic string, polarity string, total bigint"
        return KeyedTable(
            self.spark, path, schema, ["topic", "polarity"], merge=sum_per_key
        )

    def first_batch_of_new_run(self) -> int:
        return max(super().first_batch_of_new_run(), self._newest_run() + 1)

    def begin_run(self, first_batch_id: int) -> None:
        self.totals = self._totals_of(first_batch_id)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("line")

    def process(self, rows: DataFrame, batch_id: int) -> None:
        self.totals.upsert(
            moods.count_by_topic_polarity(
                classify(rows, self._rules, self._vocabulary)
            ),
            batch_id,
        )
        self.snapshots.publish(charts.build_topic_chart(self.totals.read()), batch_id)
