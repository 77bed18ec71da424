"""Reconstruct published and displayed charts from the dashboard request log.

A publisher posts a chart, a page polls for the latest one, and a page load clears it. The log
may contain duplicate rows; each request is counted once. A board's requests are ordered by
``received_at``, then ``request_id``. The log can be heavily skewed towards one board, so requests
are pre-aggregated in blocks to avoid sorting a whole board.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    count_if,
    get,
    greatest,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    size,
    struct,
    when,
    zeroifnull,
)

from hashpulse.functions.payloads import decode_counts, decode_labels, is_valid_chart
from hashpulse.functions.times import (
    MINUTE,
    seconds_to_interval,
    period_index,
    whole_seconds_between,
)
from hashpulse.operators.charts import fill_missing_charts
from hashpulse.operators.frames import evaluate_once
from hashpulse.operators.running import (
    forward_fill,
    earlier,
    cumulative_window,
    assign_range_blocks,
)
from hashpulse.session import materialize

# Dashboard routes as (method, path).
PAGE_LOAD_ROUTE = ("GET", "/")
POLL_ROUTE = ("GET", "/refreshData")
UPDATE_ROUTE = ("POST", "/updateData")

# HTTP status codes returned for an update request.
HTTP_CREATED = 201
HTTP_BAD_REQUEST = 400
HTTP_INTERNAL_SERVER_ERROR = 500

REQUEST_ORDER = ["received_at", "request_id"]


def matches_route(route: tuple[str, str]) -> Column:
    method, path = route
    return (col("method") == method) & (col("path") == path)


def decode(requests: DataFrame) -> DataFrame:
    """Add each update's ``status`` and decoded ``labels`` and ``counts`` arrays. Supports streaming.

    The arrays are null unless the update is accepted. All three columns are null for other requests.
    """
    label = col("label")
    data = col("data")
    is_update = matches_route(UPDATE_ROUTE)
    decoded = evaluate_once(
        requests,
        labels=when(is_update, decode_labels(label)),
        counts=when(is_update, decode_counts(data)),
    )
    is_decoded = col("labels").isNotNull() & col("counts").isNotNull()
    status = (
        when(label.isNull() | data.isNull(), HTTP_BAD_REQUEST)
        .when(is_decoded, HTTP_CREATED)
        .otherwise(HTTP_INTERNAL_SERVER_ERROR)
    )
    array_cols = {name: when(is_decoded, col(name)) for name in ("labels", "counts")}
    return decoded.withColumns({"status": when(is_update, status), **array_cols})


def updates(requests: DataFrame, in_blocks: bool = False) -> DataFrame:
    """Deduplicate and decode update requests. ``aligned`` flags accepted updates whose arrays have equal length."""
    update_requests = requests.filter(matches_route(UPDATE_ROUTE)).distinct()
    decoded = decode(
        _with_request_blocks(update_requests) if in_blocks else update_requests
    )
    aligned = when(col("status") == HTTP_CREATED, is_valid_chart()).alias("aligned")
    block_cols = ["block"] if in_blocks else []
    return decoded.select(
        "request_id",
        "board_id",
        "received_at",
        "status",
        "labels",
        "counts",
        aligned,
        *block_cols,
    )


def _with_request_blocks(requests: DataFrame) -> DataFrame:
    return assign_range_blocks(requests, ["board_id"], REQUEST_ORDER)


def readings(updates_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the aligned rows of ``updates`` into one row per ``label`` with its ``total``.

    Duplicate labels keep their last occurrence. An update with empty arrays yields one row with a null label.
    """
    has_later_duplicate = array_contains(
        F.slice("labels", col("position") + 2, size("labels")), col("label")
    )
    return (
        updates_df.filter("aligned")
        .withColumn("has_repeats", size(array_distinct("labels")) < size("labels"))
        .select("*", posexplode_outer("labels").alias("position", "label"))
        .filter(~(col("has_repeats") & has_later_duplicate))
        .select(
            "board_id",
            "label",
            *REQUEST_ORDER,
            get("counts", "position").alias("total"),
            *passthrough_cols,
        )
    )


def poll_replies(requests: DataFrame) -> DataFrame:
    """Return the chart served to each poll, with the ID and age of the update it came from."""
    matched_requests = requests.filter(
        matches_route(POLL_ROUTE)
        | matches_route(UPDATE_ROUTE)
        | matches_route(PAGE_LOAD_ROUTE)
    )
    is_accepted = col("status") == HTTP_CREATED
    chart_state = struct(
        when(is_accepted, col("request_id")).alias("update_id"),
        when(is_accepted, col("received_at")).alias("updated_at"),
        "labels",
        "counts",
    )
    events = materialize(
        decode(_with_request_blocks(matched_requests.distinct()))
        .filter(isnull("status") | is_accepted)
        .withColumn("is_poll", matches_route(POLL_ROUTE))
        .select(
            "board_id",
            "block",
            *REQUEST_ORDER,
            "is_poll",
            when(~col("is_poll"), chart_state).alias("shown"),
        )
    )
    filled_events = forward_fill(events, ["board_id"], REQUEST_ORDER, "shown")
    age = whole_seconds_between("shown.updated_at", "received_at").alias("age_seconds")
    polls = filled_events.filter("is_poll")
    return fill_missing_charts(
        polls.select(
            "request_id",
            "board_id",
            "shown.update_id",
            age,
            "shown.labels",
            "shown.counts",
        )
    )


def compute_lifetime_totals(requests: DataFrame) -> DataFrame:
    """Compute each label's total across all publisher runs. A decrease is treated as a counter reset."""
    keys = ["board_id", "label"]
    total = col("total")

    def get_count_before_reset(count: Column, next_count: Column) -> Column:
        # Posted counts can be close to the bigint maximum, so sum them as decimals to avoid overflow.
        return when(next_count < count, count.cast("decimal(28,0)"))

    next_total = lead("total").over(
        Window.partitionBy(*keys, "block").orderBy(*REQUEST_ORDER)
    )
    blocks = (
        readings(updates(requests, in_blocks=True), "block")
        .filter(col("label").isNotNull())
        .withColumn("banked", get_count_before_reset(total, next_total))
        .groupBy(*keys, "block")
        .agg(
            F.count("*").alias("readings"),
            F.count("banked").alias("resets"),
            F.sum("banked").alias("banked"),
            min_by(total, struct(*REQUEST_ORDER)).alias("first"),
            max_by(total, struct(*REQUEST_ORDER)).alias("last"),
        )
    )
    next_block_first = lead("first").over(Window.partitionBy(*keys).orderBy("block"))
    lifetime_total = (
        zeroifnull(F.sum("banked"))
        + zeroifnull(F.sum("banked_at_end"))
        + max_by("last", "block")
    )
    return (
        blocks.withColumn(
            "banked_at_end", get_count_before_reset(col("last"), next_block_first)
        )
        .groupBy(*keys)
        .agg(
            F.sum("readings").alias("readings"),
            (F.sum("resets") + F.count("banked_at_end")).alias("resets"),
            lifetime_total.try_cast("bigint").alias("lifetime_total"),
        )
    )


def sessionise_updates(
    requests: DataFrame, max_pause_seconds: int = MINUTE
) -> DataFrame:
    """Split each board's updates into sessions by inactivity, counting rejected, misaligned and unchanged ones.

    Updates are pre-aggregated into blocks spanning at most ``max_pause_seconds``. A session boundary
    cannot fall inside such a block, so sessions are built from whole blocks.
    """
    blocks = _aggregate_update_blocks(
        updates(requests, in_blocks=True), max_pause_seconds
    )
    gap = col("started_at") - lag("ended_at").over(
        Window.partitionBy("board_id").orderBy("block")
    )
    session_keys = ["board_id", "session"]
    previous_chart = last("last_chart", ignorenulls=True).over(
        earlier(session_keys, ["block"])
    )
    return (
        blocks.withColumn(
            "pause_before",
            when(gap <= seconds_to_interval(max_pause_seconds), gap.cast("bigint")),
        )
        .withColumn(
            "session",
            count_if(isnull("pause_before")).over(
                cumulative_window(["board_id"], ["block"])
            ),
        )
        .withColumn("starts_unchanged", col("first_chart") == previous_chart)
        .groupBy(*session_keys)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(
                F.sum(name).alias(name)
                for name in ("updates", "rejected", "misaligned")
            ),
            (F.sum("unchanged") + count_if("starts_unchanged")).alias("unchanged"),
            F.max(greatest("longest_pause", "pause_before", lit(0)))
            .cast("int")
            .alias("longest_pause"),
        )
        .drop("session")
    )


def _aggregate_update_blocks(updates_df: DataFrame, period_seconds: int) -> DataFrame:
    """Aggregate updates by block and period. Both indexes are non-decreasing, so their sum identifies each pair."""
    block_keys = ["board_id", "block"]
    is_accepted = col("status") == HTTP_CREATED
    previous_time = lag("received_at").over(
        Window.partitionBy(*block_keys).orderBy(*REQUEST_ORDER)
    )
    previous_chart = last("chart", ignorenulls=True).over(
        earlier(block_keys, REQUEST_ORDER)
    )
    sort_key = when(is_accepted, struct(*REQUEST_ORDER))
    return (
        updates_df.withColumn(
            "block", col("block") + period_index("received_at", period_seconds)
        )
        .withColumn("chart", when(is_accepted, struct("labels", "counts")))
        .withColumns(
            {
                "pause": whole_seconds_between(previous_time, "received_at"),
                "same": col("chart") == previous_chart,
            }
        )
        .groupBy(*block_keys)
        .agg(
            F.min("received_at").alias("started_at"),
            F.max("received_at").alias("ended_at"),
            F.count("*").alias("updates"),
            count_if(~is_accepted).alias("rejected"),
            count_if(~col("aligned")).alias("misaligned"),
            count_if("same").alias("unchanged"),
            F.max("pause").alias("longest_pause"),
            min_by("chart", sort_key).alias("first_chart"),
            max_by("chart", sort_key).alias("last_chart"),
        )
    )
