"""Bounded-size sketches that can be stored, merged and queried without rescanning the feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from hashpulse.functions.text import message_tags
from hashpulse.functions.times import day_of
from hashpulse.operators.frames import count_per_key, sum_per_key
from hashpulse.operators.running import cumulative_window
from hashpulse.operators.trends import explode_line_tags

# With 2**14 registers, HyperLogLog's standard error is 0.8% and a sketch takes at most 16 kB.
_REGISTER_BITS = 14


def build_author_sketches(messages_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of ``authors`` per tag and day. Duplicate rows do not affect the result."""
    return (
        messages_df.filter(col("author_id").isNotNull())
        .select(
            explode(message_tags("text")).alias("tag"),
            day_of("created_at").alias("day"),
            "author_id",
        )
        .groupBy("tag", "day")
        .agg(hll_sketch_agg("author_id", _REGISTER_BITS).alias("authors"))
    )


def reach(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct authors per tag from the output of ``build_author_sketches``."""
    cumulative_sketch = hll_union_agg("authors").over(
        cumulative_window(["tag"], ["day"])
    )
    return sketches_df.select(
        "tag",
        "day",
        hll_sketch_estimate("authors").alias("day_authors"),
        hll_sketch_estimate(cumulative_sketch).alias("authors_so_far"),
    )


@dataclass(frozen=True)
class CountMinSketch:
    """A Count-Min sketch (Cormode and Muthukrishnan, 2005) of tag frequencies, stored as a table of cells.

    The sketch never underestimates. It overestimates by more than ``e / width`` of the total count with
    probability at most ``e ** -depth``: by default 0.004% of the total, for under 0.3% of the tags.
    Sketches of different parts of the feed are merged by summing per cell.
    """

    width: int = 1 << 16
    depth: int = 6

    def _cells(self, tag_col: str) -> Column:
        cells = (
            pmod(xxhash64(lit(row), tag_col), self.width) + row * self.width
            for row in range(self.depth)
        )
        return explode(array(*cells)).alias("cell")

    def summarise(self, lines_df: DataFrame) -> DataFrame:
        """Build the sketch as a ``uses`` count per non-zero ``cell``, with at most ``width * depth`` rows."""
        tag_counts_df = count_per_key(explode_line_tags(lines_df), ["tag"], "uses")
        return sum_per_key(tag_counts_df.select(self._cells("tag"), "uses"), ["cell"])

    def estimate(self, sketch_df: DataFrame, terms_df: DataFrame) -> DataFrame:
        """Return an ``estimate`` of how often each ``term`` was used as a tag."""
        term_cells_df = terms_df.select("term", self._cells("term")).join(
            sketch_df, "cell", "left"
        )
        return term_cells_df.groupBy("term").agg(
            F.min(zeroifnull("uses")).alias("estimate")
        )
