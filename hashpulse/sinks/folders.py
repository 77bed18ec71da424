"""Directory operations and batch logs on any file system that Spark can write to."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hashpulse.operators.frames import empty
from hashpulse.sources.batch_logs import PARTITION_LEVELS, batch_path, read_log_stream

# Directories created by this process through ``Folder.add``. Nothing outside them is ever deleted.
_made_here: set[str] = set()


class Folder:
    """A directory path with file system operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified_path(self) -> str:
        """Return the fully qualified URI, as required by libraries other than Spark."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def make(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def names(self, prefix: str = "") -> list[str]:
        """List the entry names that start with ``prefix``, with the prefix removed."""
        if not self.exists():
            return []
        # Fetch all paths as one string; a Py4J call per path would take many seconds for a large directory.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self.file_system.listStatus(self.hadoop_path)
        )
        listing = (
            self._java("scala.collection.mutable.ArraySeq").make(paths).mkString("\n")
        )
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def move_to(self, target: Folder) -> None:
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise FileExistsError(
                f"cannot move {self.path} to {target.path}; is there a second writer?"
            )

    def add(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` on a hidden staging directory, then atomically rename it to ``name``.

        Readers never see a partial write. Like Spark's own streaming checkpoints, this requires a
        file system with atomic rename.
        """
        staging = self / f"_staging-{uuid.uuid4().hex}"
        _made_here.add(staging.path)
        try:
            write_fn(staging.path)
            staging.move_to(self / name)
            _made_here.add((self / name).path)
        finally:
            staging.remove_if_made_here()

    def remove_if_made_here(self) -> bool:
        """Delete this directory if this process created it or its parent. Return whether it was deleted."""
        if _made_here.isdisjoint((self.path, self.path.rpartition("/")[0])):
            return False
        self.file_system.delete(self.hadoop_path, True)
        _made_here.discard(self.path)
        return True

    def age_seconds(self) -> float:
        return (
            time.time()
            - self.file_system.getFileStatus(self.hadoop_path).getModificationTime()
            / 1000
        )

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


class BatchLog:
    """An append-only sink with one directory per batch ID.

    Appends are idempotent, so a batch retried after a failure is stored once. The log is a regular
    partitioned Parquet table. Partitions are nested so that finding the latest batch and reading
    the log as a stream do not slow down as the log grows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)

    @cached_property
    def columns(self) -> Sequence[str]:
        return StructType.fromDDL(self.schema).names

    def newest_first(self) -> Iterator[int]:
        """Iterate over batch IDs in descending order, listing directories lazily."""
        return _iter_batch_ids(self._folder, list(PARTITION_LEVELS))

    def next_batch(self) -> int:
        """Return the latest batch ID plus one, or 0 if the log is empty."""
        return next(self.newest_first(), -1) + 1

    def has(self, batch: int) -> bool:
        return (self._folder / batch_path(batch)).exists()

    def append(self, df: DataFrame, batch: int) -> None:
        if not self.has(batch):
            parent, _, name = batch_path(batch).rpartition("/")
            (self._folder / parent).add(name, df.select(*self.columns).write.parquet)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), skipping any that do not exist."""
        folders = (
            [self._folder]
            if batch_ids is None
            else [self._folder / batch_path(batch) for batch in batch_ids]
        )
        paths = [folder.path for folder in folders if folder.exists()]
        if not paths:
            return empty(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all existing and future batches."""
        return read_log_stream(self.spark, self._folder.qualified_path(), self.schema)


def _iter_batch_ids(folder: Folder, levels: Sequence[str]) -> Iterator[int]:
    level, *sublevels = levels
    for value in sorted(map(int, folder.names(f"{level}=")), reverse=True):
        yield from (
            _iter_batch_ids(folder / f"{level}={value}", sublevels)
            if sublevels
            else [value]
        )
