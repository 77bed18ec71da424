"""Streaming hashtag counts over tumbling, sliding and session windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit, sequence

from hashpulse.functions.text import message_tags
from hashpulse.functions.times import (
    HOUR,
    MINUTE,
    seconds_to_interval,
    floor_time,
    period_index,
    period_start,
)
from hashpulse.operators import charts
from hashpulse.operators.frames import count_per_key, sum_per_key
from hashpulse.operators.running import earlier
from hashpulse.operators.trends import explode_line_tags
from hashpulse.session import cached
from hashpulse.sinks.folders import BatchLog
from hashpulse.sinks.tables import KeyedTable, Table
from hashpulse.sources.schemas import SCHEMAS
from hashpulse.streaming.job import GRACE_SECONDS, StreamingJob


class TagWindows(StreamingJob):
    """Counts tags in a message stream over tumbling event-time windows, and stores late rows separately.

    A row is late if it arrived more than the grace period after its window ended, so lateness depends
    only on the row itself. A watermark would make it depend on other rows and on batch boundaries, and
    would drop late rows instead of keeping them.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window_seconds: int = 10 * MINUTE,
        grace_seconds: int = 10 * MINUTE,
    ):
        super().__init__(spark, output)
        self._window = window_seconds
        self._grace = grace_seconds
        schema = "window_start timestamp_ntz, tag string, on_time bigint"
        self.counts = KeyedTable(
            spark,
            f"{output}/counts",
            schema,
            ["window_start", "tag"],
            merge=sum_per_key,
        )
        self.late_rows = BatchLog(spark, f"{output}/late", SCHEMAS["messages"])

    def _uses(self, messages_df: DataFrame) -> DataFrame:
        window_start = floor_time("created_at", self._window).alias("window_start")
        return messages_df.select(
            window_start, explode(message_tags("text")).alias("tag")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = col("received_at") > floor_time(
            "created_at", self._window
        ) + seconds_to_interval(self._window + self._grace)
        self.counts.upsert(
            count_per_key(
                self._uses(batch_df.filter(~is_late)), self.counts.keys, "on_time"
            ),
            batch_id,
        )
        self.late_rows.append(batch_df.filter(is_late), batch_id)

    def result(self) -> DataFrame:
        """Return the ``on_time`` and ``late`` counts for each window and tag."""
        late_df = self._uses(self.late_rows.read()).withColumns(
            {"on_time": lit(0), "late": lit(1)}
        )
        return sum_per_key(
            self.counts.read().withColumn("late", lit(0)).unionByName(late_df),
            self.counts.keys,
        )


class SlidingTopTags(StreamingJob):
    """Publishes the top ``k`` tags for each sliding arrival-time window over a stream of lines.

    Occurrences are counted once, in panes the size of the slide interval. Each batch then re-ranks
    the affected windows from their panes and upserts their charts. Late lines are always
    counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window_seconds: int = HOUR,
        slide_seconds: int = 15 * MINUTE,
        k: int = charts.DEFAULT_TOP_K,
    ):
        if window_seconds % slide_seconds:
            raise ValueError("the window has to be a whole number of steps long")
        super().__init__(spark, output)
        self._step = slide_seconds
        self._overlap = window_seconds // slide_seconds - 1
        self._k = k
        pane_schema = "pane bigint, tag string, total bigint"
        chart_schema = (
            "window_start timestamp_ntz, labels array<string>, counts array<bigint>"
        )
        self.panes = KeyedTable(
            spark, f"{output}/panes", pane_schema, ["pane", "tag"], merge=sum_per_key
        )
        self.charts = KeyedTable(
            spark, f"{output}/charts", chart_schema, ["window_start"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return explode_line_tags(
            stream_df, period_index("received_at", self._step).alias("pane")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(count_per_key(batch_df, self.panes.keys, "total")) as counts_df:
            self.panes.upsert(counts_df, batch_id)
            window_index = explode(sequence(col("pane") - self._overlap, "pane")).alias(
                "window"
            )
            affected_windows_df = counts_df.select(window_index).distinct()
            pane_keys_df = affected_windows_df.select(
                explode(sequence("window", col("window") + self._overlap)).alias("pane")
            )
            pane_counts_df = (
                self.panes.lookup(pane_keys_df)
                .select(window_index, "tag", "total")
                .join(affected_windows_df, "window", "left_semi")
            )
            top_k_df = charts.build_top_k_chart(
                sum_per_key(pane_counts_df, ["window", "tag"]), self._k, per=["window"]
            )
            self.charts.upsert(
                top_k_df.withColumn("window_start", period_start("window", self._step)),
                batch_id,
            )

    def result(self) -> DataFrame:
        return charts.ranking(self.charts.read(), "window_start")


class TagEpisodes(StreamingJob):
    """Sessionizes each tag in a stream of lines into episodes, split at gaps longer than ``gap_seconds``.

    An occurrence is late if an earlier batch had one that arrived more than ``grace_seconds`` after it. It is
    stored in ``late_uses`` instead of being counted; a watermark would drop it silently. An episode is written
    to ``finished`` once, when no on-time occurrence can extend it, and only open episodes are kept in state.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        gap_seconds: int = 30 * MINUTE,
        grace_seconds: int = GRACE_SECONDS,
    ):
        super().__init__(spark, output)
        self._gap = gap_seconds
        self._grace = grace_seconds
        schema = (
            "tag string, started_at timestamp_ntz, ended_at timestamp_ntz, uses bigint"
        )
        self.finished = BatchLog(spark, f"{output}/episodes", schema)
        self.open = Table(spark, f"{output}/open", schema)
        self.late_uses = BatchLog(
            spark, f"{output}/late", "tag string, received_at timestamp_ntz"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return explode_line_tags(stream_df, "received_at")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_open_df = self.open.read(before=batch_id)
        is_late = coalesce(
            col("received_at") < self._oldest_in_time(previous_open_df), lit(False)
        )
        # Pre-aggregate into gap-sized buckets before the shuffle, so a hot tag yields only a few rows per task.
        partial_episodes_df = (
            batch_df.filter(~is_late)
            .groupBy("tag", period_index("received_at", self._gap).alias("period"))
            .agg(F.min("received_at"), F.max("received_at"), count("*"))
        )
        with cached(
            self._joined_up(previous_open_df.union(partial_episodes_df.drop("period")))
        ) as episodes_df:
            is_finished = col("ended_at") + seconds_to_interval(
                self._gap
            ) < self._oldest_in_time(episodes_df)
            if not batch_df.filter(is_late).isEmpty():
                self.late_uses.append(batch_df.filter(is_late), batch_id)
            self.finished.append(episodes_df.filter(is_finished), batch_id)
            self.open.replace(episodes_df.filter(~is_finished), batch_id)

    def _oldest_in_time(self, episodes_df: DataFrame) -> Column:
        lateness_cutoff = episodes_df.agg(
            (F.max("ended_at") - seconds_to_interval(self._grace)).cast("string")
        ).first()[0]
        return lit(lateness_cutoff).cast("timestamp_ntz")

    def _joined_up(self, partial_episodes_df: DataFrame) -> DataFrame:
        order_by = ["started_at", "ended_at"]
        is_new_episode = col("started_at") > F.max("ended_at").over(
            earlier(["tag"], order_by)
        ) + seconds_to_interval(self._gap)
        return (
            partial_episodes_df.withColumn("begins", is_new_episode)
            .withColumn(
                "episode",
                count_if("begins").over(Window.partitionBy("tag").orderBy(*order_by)),
            )
            .groupBy("tag", "episode")
            .agg(F.min("started_at"), F.max("ended_at"), F.sum("uses"))
            .drop("episode")
            .toDF(*partial_episodes_df.columns)
        )

    def result(self) -> DataFrame:
        """Return the finished episodes and the current state of the open ones."""
        return self.finished.read().union(self.open.read())
