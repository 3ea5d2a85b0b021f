"""Interval volumes with bounds inside an hour."""

from __future__ import annotations

from datetime import datetime

from shiftcast.operators.increments import interval_volume


def test_interval_may_start_and_end_within_an_hour(spark):
    at = lambda hour, minute: datetime(2024, 3, 14, hour, minute)
    rows = [("S1", at(6, 10), 1.0), ("S1", at(6, 40), 2.0), ("S1", at(13, 0), 4.0), ("S1", at(14, 30), 8.0), ("S1", at(14, 45), 16.0)]
    increments = spark.createDataFrame(rows, "site string, ts timestamp_ntz, increment double")
    bounds = [("S1", at(6, 30), at(14, 45)), ("S2", at(6, 0), at(7, 0))]
    intervals = spark.createDataFrame(bounds, "site string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    assert {r.site: r.volume for r in interval_volume(increments, intervals).collect()} == {"S1": 14.0, "S2": 0.0}
