"""Route the raw feed to the downstream aggregation jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from hashpulse.operators.deliveries import (
    STATUS_OK,
    QUARANTINE_SCHEMA,
    explode_lines,
    parse,
)
from hashpulse.operators.messages import ENGLISH, in_languages
from hashpulse.operators.terms import TermList
from hashpulse.session import cached
from hashpulse.sinks.folders import BatchLog
from hashpulse.streaming.job import StreamingJob

LINE_SCHEMA = "delivery_id bigint, received_at timestamp_ntz, line_no int, line string"


class FeedRelay(StreamingJob):
    """Parses raw deliveries and writes their text as lines to one directory per subscription.

    A message in one of ``languages`` is routed to every subscription with at least one matching term.
    Deliveries without text are quarantined with their payload and the rejection reason.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        subscriptions: Mapping[str, TermList],
        languages: Sequence[str] = ENGLISH,
    ):
        super().__init__(spark, output)
        self._subscriptions = subscriptions
        self._languages = languages
        self.quarantine = BatchLog(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)
        self.lines = {
            name: BatchLog(spark, f"{output}/lines/{name}", LINE_SCHEMA)
            for name in subscriptions
        }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_invalid = col("status") != STATUS_OK
        quarantine_columns = {
            "value": when(is_invalid, col("value")),
            "reason": when(is_invalid, col("status")),
        }
        filtered_df = parse(stream_df, "lang").filter(
            is_invalid | in_languages(self._languages)
        )
        return filtered_df.withColumns(quarantine_columns).drop("lang", "status")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.quarantine.append(batch_df.filter(col("reason").isNotNull()), batch_id)
            for name, terms in self._subscriptions.items():
                self.lines[name].append(
                    explode_lines(terms.keep_containing(batch_df, "text")), batch_id
                )

    def result(self) -> DataFrame:
        """Return the forwarded lines with their ``subscription`` name."""
        subscription_dfs = (
            log.read().select(lit(name).alias("subscription"), "*")
            for name, log in self.lines.items()
        )
        return reduce(DataFrame.union, subscription_dfs)
