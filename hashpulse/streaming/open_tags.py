"""Streaming metrics for all hashtags, not just tracked ones. Each job reads a stream of lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    explode_outer,
    isnull,
    length,
    lit,
    sequence,
    when,
)

from hashpulse.functions.text import line_tags
from hashpulse.functions.times import HOUR, exact_seconds_between, floor_time
from hashpulse.operators.frames import count_per_key, sum_per_key
from hashpulse.operators.running import cumulative_window, assign_range_blocks
from hashpulse.operators.trends import explode_line_tags
from hashpulse.session import cached
from hashpulse.sinks.folders import BatchLog
from hashpulse.sinks.tables import KeyedTable, Table
from hashpulse.streaming.job import ROCKSDB_STATE_CONF, StreamingJob


class OpenTagTotals(StreamingJob):
    """Maintains each tag's total and first and last seen timestamps. Each batch upserts only the tags it changed."""

    state_mode = "update"
    settings = ROCKSDB_STATE_CONF

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "tag string, total bigint, first_seen timestamp_ntz, last_seen timestamp_ntz"
        self.totals = KeyedTable(spark, f"{output}/totals", schema, ["tag"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            explode_line_tags(stream, "received_at")
            .groupBy("tag")
            .agg(
                count("*").alias("total"),
                F.min("received_at").alias("first_seen"),
                F.max("received_at").alias("last_seen"),
            )
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        self.totals.upsert(rows, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


class DecayedTrends(StreamingJob):
    """Scores tags by occurrence count, decayed exponentially with the given half-life.

    Scores are stored as of each tag's last occurrence and decayed on read, so a batch writes only the
    tags it contains. The reference time is the latest ``received_at`` of any line, so processing order
    does not matter. The row with a null tag represents untagged lines and only advances the reference time.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        half_life_seconds: int = HOUR,
        min_score: float = 0.01,
    ):
        super().__init__(spark, output)
        self._half_life = half_life_seconds
        self._min_score = min_score
        schema = "tag string, score double, last_seen timestamp_ntz"
        self.scores = KeyedTable(
            spark, f"{output}/scores", schema, ["tag"], merge=self._summed
        )

    def _weight(self, since: Column | str, until: Column | str) -> Column:
        return F.pow(
            0.5, exact_seconds_between(since, until).cast("double") / self._half_life
        )

    def _summed(self, partial_scores: DataFrame, keys: Sequence[str]) -> DataFrame:
        max_last_seen = F.max("last_seen").over(Window.partitionBy(*keys))
        decayed = partial_scores.withColumn(
            "score", col("score") * self._weight("last_seen", max_last_seen)
        )
        return decayed.groupBy(*keys).agg(
            F.sum("score").alias("score"), F.max("last_seen").alias("last_seen")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "received_at", explode_outer(line_tags("line")).alias("tag")
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        # Weight occurrences relative to their time bucket first, since a tag's ``last_seen`` is not known yet.
        partial_scores = (
            rows.withColumn("as_of", floor_time("received_at", self._half_life * 16))
            .groupBy("tag", "as_of")
            .agg(
                F.sum(self._weight("received_at", "as_of")).alias("score"),
                F.max("received_at").alias("last_seen"),
            )
            .withColumn("score", col("score") * self._weight("as_of", "last_seen"))
        )
        self.scores.upsert(self._summed(partial_scores, ["tag"]), batch_id)

    def result(self) -> DataFrame:
        scores = self.scores.read()
        reference_time = scores.agg(F.max("last_seen")).scalar()
        decayed = scores.withColumn(
            "score", col("score") * self._weight("last_seen", reference_time)
        )
        return decayed.filter(
            col("tag").isNotNull() & (col("score") >= self._min_score)
        )


class MilestoneAlerts(StreamingJob):
    """Emits one alert, identifying the triggering line, when a tag's total reaches 10, 100, 1,000 and so on.

    Lines are ordered by batch, then by ``received_at`` and ``line_id``. Each batch is range-partitioned
    into blocks, and a tag's lines are sorted only in the blocks where it crosses a milestone.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.totals = KeyedTable(
            spark,
            f"{output}/totals",
            "tag string, uses bigint",
            ["tag"],
            merge=sum_per_key,
        )
        schema = "tag string, milestone bigint, line_id bigint, reached_at timestamp_ntz, total bigint"
        self.alerts = BatchLog(spark, f"{output}/alerts", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return explode_line_tags(stream, "line_id", "received_at")

    def process(self, rows: DataFrame, batch_id: int) -> None:
        block_keys = ["tag", "block"]
        order = ["received_at", "line_id"]
        with cached(assign_range_blocks(rows, [], order)) as tags:
            self.totals.upsert(count_per_key(tags, ["tag"], "uses"), batch_id)
            prev_totals = self.totals.lookup(
                tags.select("tag").distinct(), before=batch_id
            ).toDF("tag", "opening")
            block_counts = (
                count_per_key(tags, block_keys, "uses")
                .join(prev_totals, "tag", "left")
                .fillna({"opening": 0})
            )
            milestone_blocks = _find_milestone_crossings(
                block_counts, ["tag"], ["block"]
            ).select(*block_keys, "opening")
            lines = count_per_key(
                tags.join(milestone_blocks, block_keys),
                [*block_keys, "opening", *order],
                "uses",
            )
            alerts = (
                _find_milestone_crossings(lines, block_keys, order)
                .withColumn(
                    "exponent",
                    explode(
                        sequence(_count_digits("opening"), _count_digits("total") - 1)
                    ),
                )
                .withColumns(
                    {
                        "milestone": F.pow(10.0, "exponent").cast("bigint"),
                        "reached_at": col("received_at"),
                    }
                )
            )
            self.alerts.append(alerts, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


def _count_digits(column: str) -> Column:
    return length(col(column).cast("string"))


def _find_milestone_crossings(
    counts: DataFrame, keys: list[str], order: list[str]
) -> DataFrame:
    """Return the rows where the running total crosses a power of ten between ``opening`` and ``total``."""
    return (
        counts.withColumn(
            "total", col("opening") + F.sum("uses").over(cumulative_window(keys, order))
        )
        .withColumn("opening", col("total") - col("uses"))
        .filter(_count_digits("total") > _count_digits("opening"))
    )


class HeavyHitters(StreamingJob):
    """Finds the tags with at least ``min_share`` of all occurrences, storing at most ``counters`` counts.

    Uses the mergeable Misra-Gries summary (Agarwal et al., PODS 2012). Estimates never overcount, and
    undercount by at most ``1 / (counters + 1)`` of all occurrences, regardless of input order.
    The row with a null tag holds the exact total number of occurrences.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        min_share: float = 0.005,
        counters: int = 2000,
    ):
        if min_share * counters < 1:
            raise ValueError(
                f"{counters} counters could miss a tag with a share of {min_share}"
            )
        super().__init__(spark, output)
        self._min_share = min_share
        self._counters = counters
        self.summary = Table(spark, f"{output}/summary", "tag string, estimate bigint")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return explode_line_tags(stream)

    def process(self, rows: DataFrame, batch_id: int) -> None:
        occurrences = rows.select(
            explode(array("tag", lit(None))).alias("tag"), lit(1).alias("estimate")
        )
        with cached(
            sum_per_key(occurrences.union(self.summary.read(before=batch_id)), ["tag"])
        ) as merged:
            top_tags = (
                merged.filter(col("tag").isNotNull())
                .orderBy(desc("estimate"))
                .limit(self._counters + 1)
            )
            num_tags, min_estimate = top_tags.agg(count("*"), F.min("estimate")).first()
            decrement = when(isnull("tag"), 0).otherwise(
                min_estimate if num_tags > self._counters else 0
            )
            pruned_summary = merged.withColumn(
                "estimate", col("estimate") - decrement
            ).filter("estimate > 0")
            self.summary.replace(pruned_summary.hint("rebalance"), batch_id)

    def result(self) -> DataFrame:
        summary = self.summary.read()
        total_count = summary.filter(isnull("tag")).agg(F.max("estimate")).scalar()
        share_threshold = self._min_share - 1 / self._counters
        tags = summary.filter(col("tag").isNotNull()).withColumn(
            "all_uses", total_count
        )
        return tags.filter(col("estimate") >= col("all_uses") * share_threshold)
