"""Reader for the standard tables, each stored as a Parquet file or directory named ``NAME.parquet``."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from hashpulse.operators.sentiment import Vocabulary
from hashpulse.operators.terms import TermList
from hashpulse.operators.topics import TopicRules
from hashpulse.session import get_max_batch_bytes
from hashpulse.sinks.folders import Folder
from hashpulse.sources.schemas import SCHEMAS


class TableReader:
    """Reads the standard tables under ``data_dir`` with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._folder = Folder(spark, data_dir)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            (self._folder / f"{name}.parquet").path
        )

    def stream(self, name: str) -> DataFrame:
        """Stream the table's files without copying them. File order is not guaranteed."""
        # Unlike a plain path, a glob pattern can match either a single file or a directory.
        pattern = (
            re.sub(r"([\\*?\[\]{}])", r"\\\1", self._folder.path)
            + f"/{{{name}.parquet}}"
        )
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", get_max_batch_bytes(self.spark)
        )
        return reader.parquet(pattern)

    def size(self, name: str) -> int:
        """Return the table size in bytes."""
        table = self._folder / f"{name}.parquet"
        return table.file_system.getContentSummary(table.hadoop_path).getLength()

    def tracked_terms(self) -> TermList:
        return TermList(self.read("track_terms"))

    def topic_rules(self) -> TopicRules:
        return TopicRules(self.read("topics"))

    def vocabulary(self) -> Vocabulary:
        return Vocabulary(
            self.read("lexicon"), self.read("modifiers"), self.read("negations")
        )
