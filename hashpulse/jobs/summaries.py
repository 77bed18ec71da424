"""Persisted sketches of the feed, updated incrementally without rescanning historical data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hll_union_agg

from hashpulse.operators.frames import sum_per_key
from hashpulse.operators.sketches import CountMinSketch, build_author_sketches, reach
from hashpulse.operators.terms import TermList
from hashpulse.sinks.tables import KeyedTable


def _union_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sketches.groupBy(*keys).agg(hll_union_agg("authors").alias("authors"))


class AuthorReach:
    """Bounded-size HyperLogLog sketches of the distinct authors per tag and day."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark,
            path,
            "tag string, day date, authors binary",
            ["tag", "day"],
            merge=_union_sketches,
        )

    def add(self, messages: DataFrame) -> None:
        """Merge messages from any date into the sketches. Adding the same messages again has no effect."""
        self.table.upsert(build_author_sketches(messages))

    def read(self) -> DataFrame:
        """Return approximate daily and cumulative distinct author counts for each tag."""
        return reach(self.table.read())


class TagUseSummary:
    """A fixed-size count-min sketch of tag frequencies. Always reopen a stored summary with the same ``sketch``."""

    def __init__(
        self, spark: SparkSession, path: str, sketch: CountMinSketch = CountMinSketch()
    ):
        self.table = KeyedTable(
            spark, path, "cell bigint, uses bigint", ["cell"], merge=sum_per_key
        )
        self._sketch = sketch

    def add(self, lines: DataFrame, batch_id: int | None = None) -> None:
        """Add the tags in ``lines`` to the sketch. Idempotent when ``batch_id`` is given."""
        self.table.upsert(self._sketch.summarise(lines), batch_id)

    def estimate(self, terms: TermList) -> DataFrame:
        """Estimate the frequency of each hashtag in ``terms``. Estimates never undercount."""
        return self._sketch.estimate(self.table.read(), terms.hashtags())
