"""Bar chart data, represented as parallel ``labels`` and ``counts`` arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    max_by,
    posexplode,
    raise_error,
    sort_array,
    struct,
    when,
)

from hashpulse.functions.payloads import (
    is_valid_chart,
    format_report_lines,
    topic_label,
)
from hashpulse.operators.frames import top_k_per_group

# Default number of bars in a trend chart.
DEFAULT_TOP_K = 10


def build_top_k_chart(
    totals: DataFrame, k: int = DEFAULT_TOP_K, per: Sequence[str] = ()
) -> DataFrame:
    """Build a chart of the top ``k`` values of ``tag`` by ``total``, breaking ties by tag.

    Returns one chart for each group in ``per``. Without groups, returns exactly one chart, which may be empty.
    """
    order = [desc("total"), asc("tag")]
    top_tags = (
        top_k_per_group(totals, per, order, k)
        if per
        else totals.orderBy(*order).limit(k)
    )
    bars = sort_array(
        collect_list(struct((-col("total")).alias("place"), "tag", "total"))
    )
    return top_tags.groupBy(*per).agg(
        bars["tag"].alias("labels"), bars["total"].alias("counts")
    )


def build_topic_chart(totals: DataFrame) -> DataFrame:
    """Build a single chart of ``total`` by ``topic`` and ``polarity``, with at most three bars per topic.

    Bars are sorted by name so that their order is stable across intervals.
    """
    bars = sort_array(
        collect_list(struct("topic", topic_label().alias("label"), "total"))
    )
    return totals.agg(bars["label"].alias("labels"), bars["total"].alias("counts"))


def explode_bars(charts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per bar with ``passthrough_cols``, ``label``, ``total`` and a 0-based ``position``."""
    exploded = charts.select(
        *passthrough_cols, "counts", posexplode("labels").alias("position", "label")
    )
    return exploded.select(
        *passthrough_cols, "label", get("counts", "position").alias("total"), "position"
    )


def ranking(charts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode trend charts into rows with a 1-based ``rank``, ``tag`` and ``total``."""
    rank = (col("position") + 1).alias("rank")
    return explode_bars(charts, *passthrough_cols).select(
        *passthrough_cols, rank, col("label").alias("tag"), "total"
    )


def validate_charts(charts: DataFrame) -> DataFrame:
    """Pass valid charts through unchanged and fail the job on an invalid one."""
    validation_error = raise_error("a chart needs labels and counts of the same length")
    return charts.withColumn(
        "labels", when(is_valid_chart(), col("labels")).otherwise(validation_error)
    )


def get_latest_snapshot(
    snapshots: DataFrame, since_batch: Column | int | None = None
) -> DataFrame:
    """Return exactly one row: the snapshot with the highest ``batch_id``, or empty arrays if there is none.

    A newly opened page is empty until the next snapshot arrives. To reproduce what it shows, set
    ``since_batch`` to the batch ID of the last snapshot before the page was opened.
    """
    if since_batch is not None:
        snapshots = snapshots.filter(col("batch_id") > since_batch)
    latest = snapshots.agg(max_by(struct("*"), "batch_id").alias("_row")).select(
        "_row.*"
    )
    return fill_missing_charts(latest)


def fill_missing_charts(charts: DataFrame) -> DataFrame:
    """Replace null ``labels`` and ``counts`` with empty arrays."""
    return charts.withColumns(
        {name: coalesce(name, array()) for name in ("labels", "counts")}
    )


def report(snapshots: DataFrame) -> DataFrame:
    """Render snapshots as text rows with ``interval_end``, a 0-based ``position`` and ``report_line``."""
    lines = posexplode(format_report_lines(col("interval_end"))).alias(
        "position", "report_line"
    )
    return snapshots.select("interval_end", lines)
