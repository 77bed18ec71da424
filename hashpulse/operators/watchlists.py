"""Tag and term counts across many dashboards, each with its own watchlist that changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    lower,
    stack,
    when,
)

from hashpulse.operators.charts import DEFAULT_TOP_K
from hashpulse.operators.frames import (
    broadcast_if_small,
    count_per_key,
    sum_per_key,
    top_k_per_group,
)
from hashpulse.operators.running import add_running_sum, assign_range_blocks
from hashpulse.operators.terms import TermList
from hashpulse.operators.trends import explode_line_tags
from hashpulse.session import materialize

_MAX_TIMESTAMP = "TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'"


def get_tracking_events(watchlists: DataFrame) -> DataFrame:
    """Return the times (``at``) when a board starts (``sign`` -1) and stops (+1) tracking a ``tag``.

    Duplicate and overlapping periods are merged. Open-ended periods end at the maximum timestamp.
    """
    periods = watchlists.select(
        "board_id",
        lower("term").alias("tag"),
        "added_at",
        coalesce("removed_at", expr(_MAX_TIMESTAMP)).alias("removed_at"),
    ).filter(col("tag").contains("#") & (col("added_at") < col("removed_at")))
    endpoints = stack(lit(2), "added_at", lit(1), "removed_at", lit(-1)).alias(
        "at", "opened"
    )
    keys = ["board_id", "tag"]
    deltas = materialize(
        assign_range_blocks(
            sum_per_key(periods.select(*keys, endpoints), [*keys, "at"]), keys, ["at"]
        )
    )
    open_counts = add_running_sum(deltas, keys, ["at"], col("opened"), "open")
    was_tracked = col("open") > col("opened")
    is_tracked = col("open") > 0
    sign = when(is_tracked, -1).otherwise(1).alias("sign")
    return open_counts.filter(was_tracked != is_tracked).select(
        "board_id", "tag", "at", sign
    )


def get_top_tags(
    lines: DataFrame, watchlists: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each board's top ``k`` tags, counting only occurrences while the board tracked them.

    Popular tags are on many boards, so joining occurrences to boards would fan out. Instead, each tag's
    running count is evaluated whenever any board starts or stops tracking it, and a period's total is
    the count at its end minus the count at its start.
    """
    tracking_events = materialize(get_tracking_events(watchlists))
    tracked_tags = broadcast_if_small(tracking_events.select("tag").distinct())
    occurrences = explode_line_tags(lines, col("received_at").alias("at")).join(
        tracked_tags, "tag", "left_semi"
    )
    boundaries = tracking_events.select(
        "tag", "at", lit(0).alias("uses"), lit(1).alias("switches")
    )
    events = boundaries.unionByName(
        occurrences.withColumns({"uses": lit(1), "switches": lit(0)})
    )
    timeline = materialize(
        assign_range_blocks(sum_per_key(events, ["tag", "at"]), ["tag"], ["at"])
    )
    boundary_counts = (
        add_running_sum(timeline, ["tag"], ["at"], col("uses"), "count")
        .filter(col("switches") > 0)
        .select("tag", "at", (col("count") - col("uses")).alias("count_before"))
    )
    totals = (
        tracking_events.join(boundary_counts, ["tag", "at"])
        .groupBy("board_id", "tag")
        .agg(F.sum(col("sign") * col("count_before")).alias("total"))
        .filter(col("total") > 0)
    )
    top_tags = top_k_per_group(totals, ["board_id"], [desc("total"), "tag"], k)
    return top_tags.select("board_id", "rank", "tag", "total")


def count_term_hits(lines: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Count the boards that list each term and the lines that contain it as a substring, ignoring tracking periods."""
    board_terms = watchlists.select(lower("term").alias("term"), "board_id").filter(
        col("term") != ""
    )
    terms = materialize(count_per_key(board_terms.distinct(), ["term"], "boards"))
    aggregates = [count("*").alias("n_lines"), F.max("received_at").alias("last_hit")]
    hits = TermList(terms).tally(
        lines.select("received_at", "line"), "line", *aggregates
    )
    return terms.join(hits, "term", "left").fillna({"n_lines": 0})
