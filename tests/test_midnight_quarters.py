"""The counter restarts at midnight, so a quarter that starts there counts from zero."""

from __future__ import annotations

from datetime import datetime, timedelta

from shiftcast.operators.shifts import quarter_volumes


def test_a_quarter_from_midnight_has_its_own_volume(spark):
    day = datetime(2024, 3, 15)
    curve = spark.createDataFrame(
        [("A", day - timedelta(hours=1), 900.0), ("A", day + timedelta(hours=2), 70.0), ("A", day + timedelta(hours=5), 100.0)],
        "site string, ts timestamp_ntz, value double",
    )
    quarters = spark.createDataFrame(
        [("A", 0, q, day + timedelta(hours=3 * q), day + timedelta(hours=3 * q + 3)) for q in (0, 1)],
        "site string, shift_no int, quarter int, start_ts timestamp_ntz, end_ts timestamp_ntz",
    )
    volumes = lambda **options: [r.volume for r in quarter_volumes(quarters, curve, **options).orderBy("quarter").collect()]
    assert volumes(restarts=True) == [70.0, 30.0]
    assert volumes() == [0.0, 30.0]
