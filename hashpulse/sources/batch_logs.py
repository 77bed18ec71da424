"""A streaming data source for batch logs.

Spark's file source lists every file in its directory on each trigger, so it slows down as the directory
grows. A log's batch IDs are contiguous, so this source only checks whether the next batch exists.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maps each partition level of a log to the number of batches per directory at that level.
PARTITION_LEVELS = {"ten_thousand": 10_000, "hundred": 100, "batch": 1}

# Target bytes per task when grouping a backlog's small files into input partitions.
_TASK_BYTES = 64 << 20

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def batch_path(batch_id: int) -> str:
    """Return a batch's partition path relative to the log root."""
    return "/".join(
        f"{level}={batch_id // size}" for level, size in PARTITION_LEVELS.items()
    )


def read_log_stream(spark: SparkSession, uri: str, schema: str) -> DataFrame:
    """Stream the log at ``uri``, which must be on a file system Arrow supports. Missing columns are read as null."""
    spark.dataSource.register(_BatchLogSource)
    return (
        spark.readStream.format(_BatchLogSource.name())
        .schema(schema)
        .option("uri", uri)
        .load()
    )


class _BatchLogSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "batch_log"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _BatchLogReader(self.options["uri"], to_arrow_schema(schema))


class _BatchLogReader(DataSourceStreamReader):
    """A stream reader whose offset is the ID of the first unread batch."""

    def __init__(self, uri: str, schema: pa.Schema):
        self._files, self._root = FileSystem.from_uri(uri)
        self._schema = schema
        self._next = 0

    def initialOffset(self) -> dict:
        return {"batch": 0}

    def latestOffset(self) -> dict:
        # Exponential search finds the end of a long log in few lookups, which matters after a restart.
        step = 1
        while step:
            if (
                self._files.get_file_info(self._folder(self._next + step - 1)).type
                == FileType.Directory
            ):
                self._next, step = self._next + step, 2 * step
            else:
                step //= 2
        return {"batch": self._next}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        file_groups, group_bytes = [[]], 0
        for batch_id in range(start["batch"], end["batch"]):
            for file in self._files.get_file_info(FileSelector(self._folder(batch_id))):
                if file.extension == "parquet":
                    if group_bytes >= _TASK_BYTES:
                        file_groups, group_bytes = [*file_groups, []], 0
                    file_groups[-1].append(file.path)
                    group_bytes += file.size
        return [InputPartition(paths) for paths in file_groups]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        dataset = ds.dataset(
            partition.value, self._schema, format="parquet", filesystem=self._files
        )
        yield from dataset.to_batches(batch_size=10_000, use_threads=False)

    def _folder(self, batch_id: int) -> str:
        return f"{self._root}/{batch_path(batch_id)}"
