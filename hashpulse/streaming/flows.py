"""End-to-end pipelines from raw deliveries to charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hashpulse.operators.deliveries import explode_lines, parse
from hashpulse.operators.messages import ENGLISH, in_languages
from hashpulse.operators.sentiment import Vocabulary
from hashpulse.operators.terms import TermList
from hashpulse.operators.topics import TopicRules
from hashpulse.sinks.snapshots import Listener, print_report
from hashpulse.sources.streams import with_heartbeat
from hashpulse.streaming.charts import ChartJob, TagTrends, TopicSentiment
from hashpulse.streaming.job import JobGroup, StreamingJob
from hashpulse.streaming.relay import FeedRelay


class ChartFlow(JobGroup):
    """Runs one query that builds a chart from raw deliveries and another that quarantines those without text.

    No intermediate data is stored, since the chart job already filters lines by its terms. With ``heartbeat``
    the chart is also published while the feed is idle; this setting cannot change for an existing checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        chart: ChartJob,
        languages: Sequence[str],
        heartbeat: bool,
    ):
        self.relay = FeedRelay(spark, f"{output}/relay", subscriptions={})
        self.chart = chart
        self._languages = languages
        self._heartbeat = heartbeat
        super().__init__({"relay": self.relay, "chart": chart})

    def input_of(self, job: StreamingJob, stream: DataFrame) -> DataFrame:
        if job is self.relay:
            return stream
        lines = explode_lines(
            parse(stream, "lang").filter(in_languages(self._languages)).select("text")
        )
        return with_heartbeat(lines) if self._heartbeat else lines

    def result(self) -> DataFrame:
        """Return the latest snapshot with the number of deliveries ``rejected`` so far."""
        return self.chart.result().withColumn(
            "rejected", self.relay.quarantine.read().groupBy().count().scalar()
        )


def trend_flow(
    spark: SparkSession,
    output: str,
    terms: TermList,
    languages: Sequence[str] = ENGLISH,
    listeners: Sequence[Listener] = (print_report,),
    heartbeat: bool = False,
) -> ChartFlow:
    """Build a pipeline that charts the most frequent tracked tags in raw deliveries."""
    chart = TagTrends(spark, f"{output}/chart", terms, listeners=listeners)
    return ChartFlow(spark, output, chart, languages, heartbeat)


def sentiment_flow(
    spark: SparkSession,
    output: str,
    rules: TopicRules,
    vocabulary: Vocabulary,
    languages: Sequence[str] = ENGLISH,
    listeners: Sequence[Listener] = (print_report,),
    heartbeat: bool = False,
) -> ChartFlow:
    """Build a pipeline that charts line counts per topic and polarity from raw deliveries."""
    chart = TopicSentiment(spark, f"{output}/chart", rules, vocabulary, listeners)
    return ChartFlow(spark, output, chart, languages, heartbeat)
