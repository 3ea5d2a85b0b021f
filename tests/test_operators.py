"""Operator rules on small made-up rows: rounding modes, boundary rules, the backlog recurrence
and the scaling clamps."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiftcast.functions import half_even, half_up, round_half_up
from shiftcast.operators import increments as I
from shiftcast.operators import labour as LB
from shiftcast.operators import scaling as S
from shiftcast.operators import trends as T
from shiftcast.sources.ledger import ledger_long, day_targets
from shiftcast.sources.readings import clean_days, clean_readings


def test_rounding_modes(spark):
    row = spark.range(1).select(
        half_even(F.lit(2.5)).alias("even"),
        half_up(F.lit(-2.5)).alias("up"),
        round_half_up(F.lit(0.15), 1).alias("one"),
    ).first()
    assert row["even"] == 2.0 and row["up"] == -2.0 and abs(row["one"] - 0.2) < 1e-12


def test_first_reading_rules_differ(spark):
    rows = [("A", datetime(2024, 3, 1, h), v) for h, v in ((3, 50.0), (4, 80.0), (5, 70.0), (6, 90.0))]
    clean = spark.createDataFrame(rows, "site string, ts timestamp_ntz, workable double")
    counter = [r["increment"] for r in I.counter_increments(clean).orderBy("ts").collect()]
    curve = [r["increment"] for r in I.curve_increments(clean).orderBy("ts").collect()]
    assert counter == [0.0, 30.0, 0.0, 20.0]
    assert curve == [50.0, 30.0, -10.0, 20.0]
    assert sum(curve) == 90.0


def test_block_volumes_use_last_reading_before_each_boundary(spark):
    rows = [
        ("A", datetime(2024, 3, 1, 2, 59), 30.0),
        ("A", datetime(2024, 3, 1, 3, 0), 40.0),
        ("A", datetime(2024, 3, 1, 10, 0), 100.0),
        ("A", datetime(2024, 3, 1, 23, 30), 90.0),
    ]
    clean = spark.createDataFrame(rows, "site string, ts timestamp_ntz, workable double")
    volumes = {r["block"]: r["volume"] for r in T.block_volumes(clean).collect()}
    assert volumes == {0: 30.0, 1: 10.0, 2: 0.0, 3: 60.0, 4: 0.0, 5: 0.0, 6: 0.0, 7: 0.0}


@settings(max_examples=25, deadline=None)
@given(
    h0=st.floats(min_value=0, max_value=1e5, allow_nan=False),
    steps=st.lists(st.tuples(st.floats(0, 1e5), st.floats(0, 1e5)), min_size=3, max_size=3),
)
def test_backlog_closed_form_equals_the_loop(spark, h0, steps):
    rows = [("A", i + 1, datetime(2024, 3, 14, 18), v, c) for i, (v, c) in enumerate(steps)]
    sums = spark.createDataFrame(rows, "site string, shift_no int, shift_start timestamp_ntz, volume double, capacity double")
    start = spark.createDataFrame([("A", h0)], "site string, H0 double")
    got = [r["handoff_backlog"] for r in LB.backlog_handoff(sums, start).orderBy("shift_no").collect()]
    h, want = h0, []
    for v, c in steps:
        h = max(0.0, h + v - c)
        want.append(h)
    assert all(abs(a - b) <= 1e-6 * max(1.0, abs(b)) for a, b in zip(got, want))


def test_scaling_clamps_and_fallback(spark):
    targets = spark.createDataFrame(
        [("A", 100.0, 300.0), ("B", 0.0, 50.0), ("C", None, None)], "site string, target double, target_3day double"
    )
    plan = spark.createDataFrame([("A", date(2024, 3, 15), 60.0, 40.0)], "site string, plan_date date, day_volume double, night_volume double")
    fb = {r["site"]: r for r in S.fallback_scaling(targets).collect()}
    assert fb["A"]["next_scale"] == 1.6 and fb["B"]["ratio"] == 1.0 and fb["C"]["next_scale"] == 1.0
    soft = {r["site"]: r for r in S.soft_scaling(targets, plan).collect()}
    assert soft["A"]["method"] == "soft" and soft["B"]["method"] == "fallback"
    assert 0.8 <= soft["A"]["next_scale"] <= 1.3
    strong = {r["site"]: r for r in S.strong_scaling(targets, plan).collect()}
    assert strong["A"]["method"] == "strong" and len(strong["A"]["factors"]) == 24


def test_ledger_cells_are_cleaned(spark):
    # Cells made up for the test, in the delivered text forms.
    cells = [
        (1, "A", date(2024, 3, 14), "0", "target", " 1000 ", datetime(2024, 3, 14, 1)),
        (2, "A", date(2024, 3, 14), "07:00", "shipped", "1,234", datetime(2024, 3, 14, 1)),
        (3, "A", date(2024, 3, 14), "7:00", "new_work", "NaN", datetime(2024, 3, 14, 1)),
        (4, "A", date(2024, 3, 14), "8", "new_work", "", datetime(2024, 3, 14, 1)),
        (5, "A", date(2024, 3, 14), "8", "new_work", "12.345", datetime(2024, 3, 14, 1)),
        (6, "A", date(2024, 3, 14), "1", "target", "5", datetime(2024, 3, 13, 1)),
        (7, "A", date(2024, 3, 14), "25", "shipped", "9", datetime(2024, 3, 14, 1)),
    ]
    frame = spark.createDataFrame(
        cells, "cell_id long, site string, ledger_date date, hour_label string, metric string, cell string, delivered_at timestamp_ntz"
    )
    long = {(r["hour"], r["metric"]): (r["value"], r["raw_blank"]) for r in ledger_long(frame).collect()}
    assert long == {
        (0, "target"): (1000.0, False),
        (7, "shipped"): (0.0, False),
        (7, "new_work"): (0.0, False),
        (8, "new_work"): (12.34, False),
    }
    targets = day_targets(frame).first()
    assert targets["target"] == 1000.0 and targets["multi_target"] is None


def test_hours_come_from_one_shuffle_of_the_feed(spark):
    """Made-up readings with a re-sent row, a dip, an empty hour and a new day."""
    rows = [
        (1, "A", "2024-03-01 08:10:00", 5.0), (2, "A", "2024-03-01 08:40:00", 9.0), (3, "A", "2024-03-01 08:40:00", 8.0),
        (4, "A", "2024-03-01 09:00:00", 6.0), (5, "A", "2024-03-01 09:30:00", 10.0), (6, "A", "2024-03-01 11:00:00", 12.0),
        (7, "A", "2024-03-02 00:00:00", 1.0), (8, "B", "2024-03-01 08:00:00", 4.0), (9, "B", "2024-03-01 09:00:00", 4.5),
    ]
    raw = spark.createDataFrame(rows, "reading_id long, site string, ts string, workable double")
    raw = raw.withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    hours = I.hour_summaries(clean_days(raw))
    assert hours._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange") == 1
    want = I.resample_increments(I.counter_increments(clean_readings(raw)))
    assert sorted(I.every_hour(hours, "increment").collect()) == sorted(want.collect())


def test_increments_of_dealt_days_need_no_second_shuffle(spark):
    """Cleaning, increments and hours of a feed share one shuffle, with the results of the plain way."""
    t = datetime(2024, 3, 1, 5)
    hour = timedelta(hours=1)
    rows = [  # made up: a re-sent value, a copied row, an unusable value, a dip and a site without a name
        (1, "A", t, 10.0), (2, "A", t + hour, 30.0), (5, "A", t + hour, 25.0), (5, "A", t + hour, 25.0),
        (3, "A", t + 2 * hour, None), (4, "A", t + 3 * hour, 20.0), (6, "A", t + 4 * hour, 50.0),
        (7, None, t, 1.0), (8, None, t + hour, 4.0), (9, "A", t + 24 * hour, 7.0),
    ]
    raw = spark.createDataFrame(rows, "reading_id long, site string, ts timestamp_ntz, workable double")
    found = I.day_increments(clean_days(raw)).select("site", "date", "ts", "workable", "increment")
    want = I.counter_increments(clean_readings(raw))
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
    hours = I.hour_summaries(clean_days(raw)).select("site", "hour_ts", "increment")
    plan = hours._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_runs_hold_the_hourly_series_in_one_row_a_date(spark):
    """Made-up readings with an empty hour, a night and a whole day without any, and a site without a name."""
    times = [datetime(2024, 3, 1, 22), datetime(2024, 3, 1, 23, 30), datetime(2024, 3, 3, 2), datetime(2024, 3, 3, 5, 10), datetime(2024, 3, 4, 0)]
    rows = [(i, site, t, 10.0 * i) for site in ("A", None) for i, t in enumerate(times)]
    days = clean_days(spark.createDataFrame(rows, "reading_id long, site string, ts timestamp_ntz, workable double"))
    runs = I.hour_runs(I.day_increments(days), "increment")
    assert runs.count() == 6
    want = I.every_hour(I.hour_summaries(days), "increment")
    assert sorted(map(str, I.run_hours(runs, "increment").collect())) == sorted(map(str, want.collect()))
    levels = I.run_hours(I.hour_runs(days, "workable", carry=True), "workable").where("site = 'A'").orderBy("hour_ts").collect()
    assert [r["workable"] for r in levels] == [0.0] + [10.0] * 27 + [20.0] * 3 + [30.0] * 19 + [40.0]
