"""Store the topic of each line and reclassify lines when the term list changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hashpulse.operators.terms import TermList
from hashpulse.operators.topics import TopicRules
from hashpulse.session import materialize
from hashpulse.sinks.tables import KeyedTable, Table
from hashpulse.sources.schemas import SCHEMAS


class LineTopics:
    """A table of ``line_id`` and ``topic`` (null if unmatched), stored with the term list used to build it."""

    def __init__(self, spark: SparkSession, output: str):
        self.topics = KeyedTable(
            spark, f"{output}/line_topics", "line_id bigint, topic string", ["line_id"]
        )
        self.term_list = Table(spark, f"{output}/term_list", SCHEMAS["topics"])

    def classify(self, lines: DataFrame, term_list: DataFrame) -> None:
        """Classify all lines and overwrite the stored topics and term list."""
        self.topics.replace(TopicRules(term_list).assign(lines))
        self.term_list.replace(term_list)

    def backfill(self, lines: DataFrame, term_list: DataFrame) -> DataFrame:
        """Apply a new term list and return the changed lines with their ``old_topic`` and ``new_topic``.

        Only lines containing a term that differs between the two lists can change, so only those are
        reclassified. The term list is written last; rerun the job if it fails before then.
        """
        old_term_list = self.term_list.read()
        changed_terms = TermList(
            term_list.subtract(old_term_list).union(old_term_list.subtract(term_list))
        )
        reclassified = TopicRules(term_list).assign(
            changed_terms.keep_containing(lines, "line")
        )
        new_topics = materialize(
            reclassified.select("line_id", col("topic").alias("new_topic"))
        )
        old_topics = self.topics.lookup(new_topics.select("line_id")).withColumnRenamed(
            "topic", "old_topic"
        )
        changed = materialize(
            old_topics.join(new_topics, "line_id", "right").filter(
                "old_topic IS DISTINCT FROM new_topic"
            )
        )
        if not changed.isEmpty():
            self.topics.upsert(changed.withColumnRenamed("new_topic", "topic"))
        self.term_list.replace(term_list)
        return changed
