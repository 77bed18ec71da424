"""Overwrite and upsert support for Parquet tables, which have no native MERGE.

Files are immutable. Each write atomically adds one commit directory, and readers scan only the
commits that have not been superseded. Readers therefore always see a consistent snapshot, and an
interrupted write leaves the table unchanged. A table supports one writer at a time.

Superseded data is retained for a grace period to protect in-flight readers, then deleted if this process
wrote it. Directories from previous runs are never deleted here; ``retire`` returns their paths instead.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import LongType, StructType

from hashpulse.operators.frames import BROADCAST_BYTES, empty, last_per_key, total_bytes
from hashpulse.sinks.folders import Folder

# Tiered compaction: every 16th upsert compacts the previous 15, every 256th the previous 255, and so on.
# This keeps both the directory count and write amplification low.
FOLD_EVERY = 16

GRACE_SECONDS = 60

_DAY_FOLDER = "of_day"

Merge = Callable[[DataFrame, Sequence[str]], DataFrame]


class _Commit(NamedTuple):
    number: int
    includes_from: int
    next_batch: int

    @property
    def name(self) -> str:
        return f"commit={self.number}-{self.includes_from}-{self.next_batch}"


class Table:
    """A table that is fully overwritten on each write.

    A write may specify its source batch ID. Batch IDs must increase; a write with an ID at or below
    the last committed one is treated as a retry and skipped.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return bool(self._commits())

    def next_batch(self) -> int:
        """Return the lowest batch ID that the table will accept."""
        return _next_batch_id(self._commits())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to the recent batch ID ``before``."""
        return self._scan(self._commits(before)).drop("_commit")

    def replace(self, df: DataFrame, batch: int | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        commits = self._commits()
        if batch is None or batch >= _next_batch_id(commits):
            self._write(df, commits, superseded=commits, batch=batch)

    def retire(self, grace_seconds: float | None = None) -> list[str]:
        """Delete superseded data past the grace period. Paths from previous runs are returned instead of deleted."""
        retention_seconds = GRACE_SECONDS if grace_seconds is None else grace_seconds
        commits = self._settling()
        cutoff = bisect_left(
            commits,
            retention_seconds,
            key=lambda commit: (self._folder / commit.name).age_seconds(),
        )
        return [
            folder.path
            for folder in self._replaced(commits[cutoff:])
            if not folder.remove_if_made_here()
        ]

    def _settling(self) -> list[_Commit]:
        """List stored commits except the latest batch's, since a retry of that batch reads the prior table state."""
        commits = self._stored()
        return (
            commits[1:]
            if len(commits) > 1 and commits[0].next_batch > commits[1].next_batch
            else commits
        )

    def _replaced(self, commits: Sequence[_Commit]) -> list[Folder]:
        return [
            self._folder / commit.name
            for commit in sorted(set(commits) - set(_get_active_commits(commits)))
        ]

    @cached_property
    def _struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _stored(self) -> list[_Commit]:
        """List all commits in the table directory, newest first."""
        return sorted(
            (
                _Commit(*map(int, name.split("-")))
                for name in self._folder.names("commit=")
            ),
            reverse=True,
        )

    def _commits(self, before: int | None = None) -> list[_Commit]:
        """List the active commits, oldest first."""
        return _get_active_commits(
            [
                commit
                for commit in self._stored()
                if before is None or commit.next_batch <= before
            ]
        )

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = f"{self.schema}, _commit bigint"
        if not commits:
            return empty(self.spark, schema)
        paths = [(self._folder / commit.name).path for commit in commits]
        return (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .select(*self._struct.names, "_commit")
        )

    def _stamped(self, df: DataFrame, commit_number: int) -> DataFrame:
        return df.to(self._struct).withColumn(
            "_commit", lit(commit_number).cast("bigint")
        )

    def _write(
        self,
        df: DataFrame,
        commits: Sequence[_Commit],
        superseded: Sequence[_Commit],
        batch: int | None,
    ) -> None:
        commit_number = _next_commit_number(commits)
        commit = _Commit(
            commit_number,
            includes_from=superseded[0].includes_from if superseded else commit_number,
            next_batch=_next_batch_id(commits) if batch is None else batch + 1,
        )
        self._folder.add(commit.name, self._stamped(df, commit_number).write.parquet)
        self.retire()


class DayTable(Table):
    """A table partitioned by ``day``, where each write overwrites only the specified partitions."""

    def replace_days(self, df: DataFrame, days: Sequence[date]) -> None:
        """Atomically overwrite the partitions for ``days`` with ``df``, which may be derived from the table."""
        commit_number = _next_commit_number(self._commits())
        # Rebalance to keep the file count per day low while still splitting skewed days across tasks.
        output_df = (
            df.to(self._struct)
            .withColumn(_DAY_FOLDER, col("day"))
            .hint("rebalance", "day")
        )

        def write_partitions(path: str) -> None:
            output_df.write.partitionBy(_DAY_FOLDER).parquet(path)
            for day in days:
                Folder(self.spark, f"{path}/{_DAY_FOLDER}={day}").make()

        self._folder.add(
            _Commit(commit_number, includes_from=commit_number, next_batch=0).name,
            write_partitions,
        )
        self.retire()

    def writes(self) -> int:
        """Return the total number of writes committed to the table."""
        return _next_commit_number(self._commits()) - 1

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the given day partitions (all by default)."""
        versions = self._versions(self._stored())
        selected_days = versions if days is None else versions.keys() & map(str, days)
        paths = [versions[day][0].path for day in selected_days]
        if not paths:
            return empty(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _replaced(self, commits: Sequence[_Commit]) -> list[Folder]:
        return [
            folder
            for folders in self._versions(commits).values()
            for folder in folders[1:]
        ]

    def _versions(self, commits: Sequence[_Commit]) -> dict[str, list[Folder]]:
        """Map each day to its partition directories, newest first."""
        versions = defaultdict(list)
        for commit in commits:
            for day in (self._folder / commit.name).names(f"{_DAY_FOLDER}="):
                versions[day].append(
                    self._folder / commit.name / f"{_DAY_FOLDER}={day}"
                )
        return versions


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where an upsert writes only the incoming rows.

    By default, the latest row for each key is kept. If ``merge`` is given, it aggregates all rows
    for a key instead, for example by summing them. It must produce the same result regardless of
    how the rows are grouped across calls.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Merge | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._merge = merge

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Insert or update the rows in ``df``, which must have unique keys. Other keys are unchanged."""
        commits = self._commits()
        if batch is not None and batch < _next_batch_id(commits):
            return
        commit_number, compaction_span = _next_commit_number(commits), 1
        while commit_number % (compaction_span * FOLD_EVERY) == 0:
            compaction_span *= FOLD_EVERY
        commits_to_compact = [
            commit
            for commit in commits
            if commit.includes_from > commit_number - compaction_span
        ]
        if commits_to_compact:
            # Sort by key to enable data skipping for key range scans.
            combined_df = self._scan(commits_to_compact).unionByName(
                self._stamped(df, commit_number)
            )
            df = self._combine(combined_df).sortWithinPartitions(self.keys[0])
        self._write(df, commits, superseded=commits_to_compact, batch=batch)

    def read(self, before: int | None = None) -> DataFrame:
        commits = self._commits(before)
        if len(commits) <= 1:
            return self._scan(commits).drop("_commit")
        if self._merge:
            return self._combine(self._scan(commits))
        # Avoid shuffling the oldest commit, which is usually by far the largest.
        base_df = self._scan(commits[:1]).drop("_commit")
        updates_df = self._scan(commits[1:])
        return self._combine(updates_df).unionByName(
            base_df.join(updates_df.select(*self.keys), self.keys, "left_anti")
        )

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows that match a row of ``keys_df`` on all of its columns.

        These must be key columns or columns that are immutable per key. A small ``keys_df`` is
        broadcast to filter the table during the scan, and files outside the requested ID range are skipped.
        """
        commits = self._commits(before)
        df = self._scan(commits)
        join_keys = keys_df.columns
        if not commits:
            return df.drop("_commit")
        is_long_key = isinstance(keys_df.schema[0].dataType, LongType)
        size_bytes, *id_range = keys_df.agg(
            total_bytes(keys_df),
            *([F.min(join_keys[0]), F.max(join_keys[0])] if is_long_key else []),
        ).first()
        if id_range:
            df = df.filter(col(join_keys[0]).between(*id_range))
        matched_df = df.join(
            broadcast(keys_df) if size_bytes <= BROADCAST_BYTES else keys_df,
            join_keys,
            "left_semi",
        )
        return (
            self._combine(matched_df)
            if len(commits) > 1
            else matched_df.select(*self._struct.names)
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        if self._merge:
            return self._merge(df.drop("_commit"), self.keys).select(
                *self._struct.names
            )
        return last_per_key(df, self.keys, ["_commit"]).select(*self._struct.names)


def _get_active_commits(commits_newest_first: Sequence[_Commit]) -> list[_Commit]:
    """Return the commits that have not been superseded, oldest first."""
    active_commits: list[_Commit] = []
    for commit in commits_newest_first:
        if not active_commits or commit.number < active_commits[-1].includes_from:
            active_commits.append(commit)
    return active_commits[::-1]


def _next_commit_number(commits: Sequence[_Commit]) -> int:
    return commits[-1].number + 1 if commits else 1


def _next_batch_id(commits: Sequence[_Commit]) -> int:
    return commits[-1].next_batch if commits else 0
