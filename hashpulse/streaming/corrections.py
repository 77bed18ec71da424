"""Streaming aggregations that handle duplicate, out-of-order and deleted messages.

A redelivery or delete notice can arrive at any time, so these jobs keep every message in the RocksDB
state store with no TTL. A batch updates only the keys it contains. Records are tagged with the batch
timestamp, which is stable across retries and distinguishes new records from existing state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    exists,
    explode,
    inline,
    isnull,
    lit,
    min_by,
    now,
    pmod,
    posexplode,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from hashpulse.functions.text import line_tags, message_tags
from hashpulse.functions.times import HOUR, seconds_to_interval, whole_seconds_between
from hashpulse.operators.deliveries import parse
from hashpulse.operators.frames import join_aggregate, sum_per_key
from hashpulse.operators.messages import ENGLISH, in_languages
from hashpulse.operators.terms import TermList
from hashpulse.operators.trends import explode_line_tags
from hashpulse.session import cached
from hashpulse.sinks.tables import KeyedTable
from hashpulse.streaming.job import ROCKSDB_STATE_CONF, JobGroup, StreamingJob

# Tracking ``numRowsTotal`` would cost an extra state store lookup on every write.
_STATE_CONF_NO_ROW_TRACKING = {
    **ROCKSDB_STATE_CONF,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class DeduplicatedTagTotals(StreamingJob):
    """Counts tracked tags in a stream of lines, deduplicating redelivered lines.

    For each ``msg_id`` and ``line_no``, the earliest received row is the original. Tag occurrences in
    duplicates are counted as ``skipped``. A line is counted when it is first read. In the rare case that
    an earlier delivery with different tags is read later, the difference is recorded in ``corrections``.
    """

    state_mode = "update"
    settings = ROCKSDB_STATE_CONF

    def __init__(self, spark: SparkSession, output: str, terms: TermList):
        super().__init__(spark, output)
        self._terms = terms
        total_schema = "tag string, total bigint, skipped bigint"
        correction_schema = (
            "msg_id bigint, line_no int, counted array<string>, original array<string>"
        )
        self.totals = KeyedTable(
            spark, f"{output}/totals", total_schema, ["tag"], merge=sum_per_key
        )
        self.corrections = KeyedTable(
            spark, f"{output}/corrections", correction_schema, ["msg_id", "line_no"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        tagged_lines = stream.withColumns(
            {"tags": coalesce(line_tags("line"), array()), "read_at": now()}
        )
        state = tagged_lines.groupBy("msg_id", "line_no").agg(
            F.min(struct("read_at", "received_at", "line_id", "tags")).alias("counted"),
            F.min(struct("received_at", "line_id", "tags"))["tags"].alias("original"),
            (F.min(xxhash64("tags")) != F.max(xxhash64("tags"))).alias("is_edited"),
        )
        lines = state.withColumns(
            {"is_new": col("counted.read_at") == now(), "counted": col("counted.tags")}
        )
        return lines.unionByName(explode_line_tags(stream), allowMissingColumns=True)

    def process(self, rows: DataFrame, batch_id: int) -> None:
        with cached(rows):
            # Count every occurrence as skipped, then move those from first-seen lines to the total.
            skipped = rows.dropna(subset="tag").select(
                "tag", lit(0).alias("total"), lit(1).alias("skipped")
            )
            self.totals.upsert(
                self._tracked_sums(
                    skipped.union(
                        _build_tag_deltas(rows.filter("is_new"), "counted", 1)
                    )
                ),
                batch_id,
            )
            corrections = rows.filter("is_edited AND NOT is_new")
            if not corrections.isEmpty():
                self.corrections.upsert(corrections, batch_id)

    def _tracked_sums(self, deltas: DataFrame) -> DataFrame:
        return self._terms.keep_equal(sum_per_key(deltas, ["tag"]))

    def result(self) -> DataFrame:
        corrections = self.corrections.read()
        deltas = _build_tag_deltas(corrections, "original", 1).union(
            _build_tag_deltas(corrections, "counted", -1)
        )
        return self._tracked_sums(self.totals.read().union(deltas))


def _build_tag_deltas(lines: DataFrame, tags_column: str, sign: int) -> DataFrame:
    return lines.select(
        explode(tags_column).alias("tag"),
        lit(sign).alias("total"),
        lit(-sign).alias("skipped"),
    )


class RetractingTagTotals(StreamingJob):
    """Counts distinct ``live`` and ``deleted`` messages per tracked tag in the raw feed.

    A delete notice can arrive before or after its message. Tags are merged across a message's deliveries.
    """

    state_mode = "update"
    settings = ROCKSDB_STATE_CONF

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        terms: TermList,
        languages: Sequence[str] = ENGLISH,
    ):
        super().__init__(spark, output)
        self._terms = terms
        self._languages = languages
        schema = "tag string, live bigint, deleted bigint"
        self.totals = KeyedTable(
            spark, f"{output}/totals", schema, ["tag"], merge=sum_per_key
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Collect the tags of each message updated in the batch into ``facts``. A null tag marks a deletion."""

        def build_fact(id_column: str, tag: Column) -> Column:
            return struct(col(id_column).alias("msg_id"), tag.alias("tag"))

        tags = coalesce(
            when(in_languages(self._languages), message_tags("text")), array()
        )
        facts = array_append(
            transform(tags, lambda tag: build_fact("msg_id", tag)),
            build_fact("deleted_id", lit(None)),
        )
        return (
            parse(stream, "lang", "msg_id", "deleted_id")
            .select(inline(facts))
            .filter(
                col("msg_id").isNotNull()
                & (isnull("tag") | self._terms.may_equal(col("tag")))
            )
            .dropDuplicates()
            .groupBy("msg_id")
            .agg(collect_list(struct("tag", now().alias("read_at"))).alias("facts"))
            .withColumn(
                "known", F.filter("facts", lambda fact: fact["read_at"] != now())
            )
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        new_and_old_tags = rows.select(
            posexplode(array("facts.tag", "known.tag")).alias("is_old", "tags")
        )
        sign = 1 - 2 * col("is_old")
        deleted = exists("tags", isnull).cast("int")
        deltas = new_and_old_tags.select(
            explode("tags").alias("tag"),
            (sign * (1 - deleted)).alias("live"),
            (sign * deleted).alias("deleted"),
        )
        self.totals.upsert(
            self._terms.keep_equal(sum_per_key(deltas, ["tag"])), batch_id
        )

    def result(self) -> DataFrame:
        return self.totals.read()


def _version() -> Column:
    """Hash the fields used for repost matching to identify a message version."""
    return xxhash64(to_json(struct("repost_of", "author_id")), "created_at").alias(
        "version"
    )


class _RepostMatches(StreamingJob):
    """Joins every version of a repost to every version of its original, regardless of processing order."""

    state_mode = "append"
    settings = {
        **_STATE_CONF_NO_ROW_TRACKING,
        "spark.sql.streaming.join.stateFormatVersion": "3",
        # Every partition has five state stores, and each would preallocate megabytes of disk even when empty.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    }

    def __init__(
        self, spark: SparkSession, output: str, within_seconds: int, shards: int
    ):
        super().__init__(spark, output)
        self._within = within_seconds
        self._shards = shards
        keys = ["msg_id", "msg_version", "repost_id", "repost_version"]
        schema = ", ".join(f"{name} bigint" for name in (*keys, "author_id", "delay"))
        self._table = KeyedTable(spark, output, schema, keys)

    def prepare(self, stream: DataFrame) -> DataFrame:
        messages = stream.select(
            "msg_id", _version(), "created_at", "repost_of", "author_id"
        )
        originals = (
            messages.filter(isnull("repost_of"))
            .drop("repost_of", "author_id")
            .dropDuplicates()
        )
        originals = originals.toDF("msg_id", "msg_version", "posted_at")
        reposts = messages.dropna(subset="repost_of")
        reposts = reposts.toDF(
            "repost_id", "repost_version", "created_at", "msg_id", "author_id"
        )
        reposts = reposts.withColumn("shard", pmod(F.hash("repost_id"), self._shards))
        # Most originals are never reposted, so replicate each one only to the shards that contain its reposts.
        salted_originals = originals.join(
            reposts.select("msg_id", "shard").dropDuplicates(), "msg_id"
        )
        return (
            reposts.dropDuplicates()
            .join(salted_originals, ["msg_id", "shard"])
            .filter(
                (col("created_at") - col("posted_at")).between(
                    seconds_to_interval(0), seconds_to_interval(self._within)
                )
            )
            .withColumn("delay", whole_seconds_between("posted_at", "created_at"))
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        self._table.upsert(rows, batch_id)

    def result(self) -> DataFrame:
        return self._table.read()


class _FirstVersions(StreamingJob):
    """Stores the ``first`` received version of the few messages with conflicting deliveries."""

    state_mode = "update"
    settings = _STATE_CONF_NO_ROW_TRACKING

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._table = KeyedTable(
            spark, output, "msg_id bigint, first bigint", ["msg_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        versions = stream.select("msg_id", "received_at", _version()).groupBy("msg_id")
        has_conflict = (F.min("version") != F.max("version")).alias("differ")
        return versions.agg(
            min_by("version", "received_at").alias("first"), has_conflict
        ).filter("differ")

    def process(self, rows: DataFrame, batch_id: int) -> None:
        self._table.upsert(rows, batch_id)

    def result(self) -> DataFrame:
        return self._table.read()


class EarlyReposts(JobGroup):
    """Aggregates the reposts created within ``within_seconds`` of each original in a stream of messages.

    Only a message's earliest delivery counts, and originals and reposts can be read in any order.
    The join key is salted to spread an original's reposts over ``shards`` tasks, each with a copy of the original.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        within_seconds: int = HOUR,
        shards: int = 4,
    ):
        self._matches = _RepostMatches(
            spark, f"{output}/matches", within_seconds, shards
        )
        self._versions = _FirstVersions(spark, f"{output}/versions")
        super().__init__({"matches": self._matches, "versions": self._versions})

    def result(self) -> DataFrame:
        pairs = self._matches.result()
        for side in ("msg", "repost"):
            pairs = join_aggregate(
                pairs,
                self._versions.result().toDF(f"{side}_id", "first"),
                f"{side}_id",
                "left",
            )
            pairs = pairs.filter(
                isnull("first") | (col("first") == col(f"{side}_version"))
            ).drop("first")
        return pairs.groupBy("msg_id").agg(
            count("*").alias("reposts"),
            count_distinct("author_id").alias("reposters"),
            F.min("delay").cast("int").alias("first_after_seconds"),
        )
