"""Tests for time arithmetic. The session time zone has a DST gap from 02:00 to 03:00 on the test date."""

from datetime import datetime

from hashpulse.functions import times
from tests.helpers import at, evaluate


def test_floor_time_aligns_to_half_open_intervals(spark):
    timestamps = [
        at(0),
        at(1.999999),
        at(2),
        at(3, hours=2),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    starts = evaluate(
        spark, lambda ts: times.floor_time(ts, 2), timestamps, "timestamp_ntz"
    )
    assert starts == [
        at(0),
        at(0),
        at(2),
        at(2, hours=2),
        datetime(1969, 12, 31, 23, 59, 58),
    ]


def test_wall_clock_time_round_trips_through_instant(spark):
    timestamps = [
        at(0.000001, hours=2, minutes=30),
        datetime(1960, 1, 1, 0, 0, 0, 7),
        None,
    ]
    actual = evaluate(
        spark,
        lambda ts: times.to_wall_clock(times.to_instant(ts)),
        timestamps,
        "timestamp_ntz",
    )
    assert actual == timestamps
