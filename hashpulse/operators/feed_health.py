"""Feed health monitoring: malformed payloads, notices, late arrivals and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lag,
    min_by,
    sequence,
    try_sum,
    zeroifnull,
)

from hashpulse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    seconds_to_interval,
    period_index,
    period_start,
    whole_seconds_between,
)
from hashpulse.operators.deliveries import (
    STATUS_MALFORMED,
    STATUS_NO_TEXT,
    STATUS_OK,
    parse,
)
from hashpulse.operators.frames import count_per_key
from hashpulse.session import materialize


def compute_hourly_metrics(
    deliveries: DataFrame, late_after_seconds: int = MINUTE
) -> DataFrame:
    """Count deliveries by status, notices and late messages for each arrival hour."""
    status = col("status")
    is_late = col("received_at") - col("created_at") > seconds_to_interval(
        late_after_seconds
    )
    return (
        parse(deliveries, "created_at", "deleted_id", "missed")
        .groupBy(period_index("received_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("deliveries"),
            count_if(status == STATUS_OK).alias("good"),
            count_if(status == STATUS_NO_TEXT).alias("no_text"),
            count_if(status == STATUS_MALFORMED).alias("malformed"),
            count("deleted_id").alias("deletes"),
            try_sum(zeroifnull("missed")).alias("missed"),
            count_if((status == STATUS_OK) & is_late).alias("late"),
        )
        .withColumn("hour_start", period_start("hour_start", HOUR))
    )


def gaps(df: DataFrame, longer_than_seconds: int = MINUTE) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for each gap between arrivals that exceeds the threshold.

    Such a gap cannot fit inside a threshold-sized bucket, so only each bucket's first and last arrival
    are needed. Adjacent buckets are compared within each day, then adjacent days are compared.
    """
    bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
    arrivals = df.select(
        col("received_at").alias("first"), col("received_at").alias("last")
    )
    buckets = arrivals.groupBy(
        period_index("first", longer_than_seconds).alias("bucket")
    ).agg(*bounds)
    buckets = buckets.withColumn("day", period_index("first", DAY))

    def find_gaps_between(spans: DataFrame, partition_cols: list[str]) -> DataFrame:
        previous_end = lag("last").over(
            Window.partitionBy(*partition_cols).orderBy("first")
        )
        return spans.select(
            previous_end.alias("gap_start"), col("first").alias("gap_end")
        )

    candidate_gaps = find_gaps_between(buckets, ["day"]).union(
        find_gaps_between(buckets.groupBy("day").agg(*bounds), [])
    )
    return candidate_gaps.filter(
        col("gap_end") - col("gap_start") > seconds_to_interval(longer_than_seconds)
    )


def detect_outages(messages: DataFrame, longer_than_seconds: int = MINUTE) -> DataFrame:
    """Return each feed gap with the number of messages created during it and first delivered afterwards."""
    outages = materialize(gaps(messages, longer_than_seconds))
    hours = explode(
        sequence(period_index("gap_start", HOUR), period_index("gap_end", HOUR))
    )
    created_at = col("created_at")
    received_at = col("received_at")
    delayed_messages = (
        messages.groupBy("msg_id")
        .agg(
            min_by(created_at, received_at).alias("created_at"),
            F.min(received_at).alias("received_at"),
        )
        .withColumn("hour", period_index(created_at, HOUR))
        .join(outages.withColumn("hour", hours), "hour")
        .filter((created_at > col("gap_start")) & (created_at < col("gap_end")))
        .filter(received_at >= col("gap_end"))
    )
    return (
        outages.withColumn("gap_seconds", whole_seconds_between("gap_start", "gap_end"))
        .join(
            count_per_key(delayed_messages, ["gap_start"], "held_up"),
            "gap_start",
            "left",
        )
        .fillna({"held_up": 0})
    )
