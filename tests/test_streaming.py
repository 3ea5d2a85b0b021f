"""Streams against their batch twins, with files arriving in several deliveries and a restart.

The readings below are made up for the test: they include a null and a NaN value, a re-sent
reading with a new value, an exact copy, a reading that arrives three days late, a dip in the
counter and an odd-minute reading.
"""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shiftcast.operators.increments import counter_increments
from shiftcast.operators.trends import block_volumes
from shiftcast.sources.readings import RAW_READINGS_SCHEMA, clean_readings
from shiftcast.streaming import readings as SR
from shiftcast.streaming import tables as ST

LOADED = datetime(2024, 3, 20)


def _row(rid, site, ts, value, loaded=None):
    return (rid, site, ts, value, loaded or ts, f"{site}_readings.csv")


DELIVERIES = [
    [
        _row(1, "A", datetime(2024, 3, 1, 0, 0), 0.0),
        _row(2, "A", datetime(2024, 3, 1, 1, 0), 100.0),
        _row(3, "A", datetime(2024, 3, 1, 2, 0), None),
        _row(4, "A", datetime(2024, 3, 1, 3, 0), float("nan")),
        _row(5, "A", datetime(2024, 3, 1, 4, 30), 250.0),
        _row(6, "B", datetime(2024, 3, 1, 5, 0), 40.0),
        _row(6, "B", datetime(2024, 3, 1, 5, 0), 40.0),
    ],
    [
        _row(7, "A", datetime(2024, 3, 1, 1, 0), 120.0),
        _row(8, "A", datetime(2024, 3, 1, 6, 0), 200.0),
        _row(9, "A", datetime(2024, 3, 2, 1, 0), 50.0),
        _row(10, "B", datetime(2024, 3, 1, 9, 0), 90.0),
    ],
    [
        _row(11, "A", datetime(2024, 3, 1, 7, 0), 300.0, LOADED),
        _row(12, "A", datetime(2024, 3, 4, 23, 0), 10.0),
        _row(13, "B", datetime(2024, 3, 2, 8, 0), 15.0),
    ],
]


def _land(spark, folder, index):
    frame = spark.createDataFrame(DELIVERIES[index], RAW_READINGS_SCHEMA)
    frame.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"staging_{index}"))
    staged = os.path.join(folder, f"staging_{index}")
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    os.replace(os.path.join(staged, part), os.path.join(folder, f"readings_{index:03d}.parquet"))


def _all_rows(spark):
    return spark.createDataFrame([r for d in DELIVERIES for r in d], RAW_READINGS_SCHEMA)


def _sorted(frame, keys):
    return sorted(tuple(r) for r in frame.select(*keys, *[c for c in frame.columns if c not in keys]).collect())


@pytest.fixture()
def landing():
    return tempfile.mkdtemp(prefix="landing-")


def _deliver_and_restart(spark, landing, job):
    """Two deliveries, a stop, the third delivery and a restart from the same checkpoint."""
    out = tempfile.mkdtemp(prefix="stream-out-")
    _land(spark, landing, 0)
    _land(spark, landing, 1)
    job(spark, landing, out=out, max_files=1)
    _land(spark, landing, 2)
    return job(spark, landing, out=out, max_files=1)


def test_stream_clean_readings_equals_batch_after_restart(spark, landing):
    got = _deliver_and_restart(spark, landing, SR.stream_clean_readings)
    want = clean_readings(_all_rows(spark))
    assert _sorted(got.select("site", "ts", "workable", "reading_id"), ["site", "ts"]) == _sorted(want, ["site", "ts"])


def test_stream_clean_readings_replay_is_idempotent(spark, landing):
    out = tempfile.mkdtemp(prefix="stream-out-")
    for i in range(3):
        _land(spark, landing, i)
    first = _sorted(SR.stream_clean_readings(spark, landing, out=out), ["site", "ts"])
    second = _sorted(SR.stream_clean_readings(spark, landing, out=out), ["site", "ts"])
    assert first == second


def test_stream_increments_equals_batch_after_restart(spark, landing):
    got = _deliver_and_restart(spark, landing, SR.stream_increments)
    want = counter_increments(clean_readings(_all_rows(spark)))
    assert _sorted(got, ["site", "ts"]) == _sorted(want, ["site", "ts"])
    assert got.where(F.col("increment") < 0).count() == 0


def test_stream_block_volumes_equals_batch_after_restart(spark, landing):
    got = _deliver_and_restart(spark, landing, SR.stream_block_volumes)
    want = block_volumes(clean_readings(_all_rows(spark))).select("site", "date", "block", "volume")
    assert _sorted(got, ["site", "date", "block"]) == _sorted(want, ["site", "date", "block"])


def test_stream_increments_keeps_rows_that_are_many_days_late(spark, landing):
    out = tempfile.mkdtemp(prefix="stream-out-")
    _land(spark, landing, 2)
    SR.stream_increments(spark, landing, out=out)
    late = [_row(20, "B", datetime(2024, 2, 20, h, 0), 10.0 * h) for h in (1, 3)]
    late += [_row(22, "B", datetime(2024, 3, 2, 7, 0), 5.0)]
    spark.createDataFrame(late, RAW_READINGS_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "readings_late.parquet"))
    got = SR.stream_increments(spark, landing, out=out).where("site = 'B'")
    assert {(r["ts"].month, r["ts"].day, r["ts"].hour): r["increment"] for r in got.collect()} == {
        (2, 20, 1): 0.0, (2, 20, 3): 20.0, (3, 2, 7): 0.0, (3, 2, 8): 10.0,
    }


RESUME = """
import json, sys
from shiftcast.session import local_session
from shiftcast.streaming import readings
spark = local_session(2, shuffle_partitions=2, checkpoint_dir=sys.argv[2])
rows = getattr(readings, sys.argv[3])(spark, sys.argv[1]).collect()
print("ROWS", json.dumps(sorted([r["site"], str(r["ts"]), r["workable"]] for r in rows)))
"""


@pytest.mark.parametrize("job", ["stream_clean_readings", "stream_increments"])
def test_streams_resume_in_a_new_session(spark, landing, job):
    """Each call is a Spark application of its own; the second one sees a delivery that the first did not."""
    shared = tempfile.mkdtemp(prefix="shared-")
    package_home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

    def run():
        env = {**os.environ, "PYTHONPATH": package_home}
        done = subprocess.run([sys.executable, "-c", RESUME, landing, shared, job], env=env, capture_output=True, text=True, timeout=180)
        assert done.returncode == 0, done.stderr[-2000:]
        return json.loads(done.stdout.split("ROWS ")[1])

    _land(spark, landing, 0)
    _land(spark, landing, 1)
    first = run()
    # Without its first files a stream that started anew could not return their rows.
    os.replace(os.path.join(landing, "readings_000.parquet"), os.path.join(landing, "seen_000.parquet"))
    _land(spark, landing, 2)
    second = run()
    want = clean_readings(_all_rows(spark)).collect()
    assert len(first) < len(second)
    assert second == sorted([r["site"], str(r["ts"]), r["workable"]] for r in want)


def test_a_crash_before_publishing_loses_nothing(spark, tmp_path):
    """New files alone change nothing; readers see them only once they are published, all at once."""
    table = str(tmp_path / "table")
    day = lambda d, value: (datetime(2024, 3, d).date(), value)
    rows = lambda *items: spark.createDataFrame(items, "date date, value long")
    both = lambda stored, batch: stored.unionByName(batch)
    read = lambda: sorted(tuple(r) for r in ST.published(spark, table, rows(day(1, 1)).schema).collect())
    ST.upsert(rows(day(1, 1), day(2, 2)), table, both)
    first = read()
    places = ST.write_version(rows(day(1, 9), day(3, 9)), table, ["date"])
    assert read() == first == [day(1, 1), day(2, 2)]
    ST.publish(places, table)
    assert read() == [day(1, 9), day(2, 2), day(3, 9)]
    ST.upsert(rows(day(1, 5)).limit(0), table, both)
    ST.upsert(rows(day(3, 4)), table, both)
    assert read() == [day(1, 9), day(2, 2), day(3, 4), day(3, 9)]


def test_blocks_are_emitted_when_they_close(spark, landing):
    out = tempfile.mkdtemp(prefix="stream-out-")

    def run(index, *readings):
        frame = spark.createDataFrame([_row(10 * index + i, *r) for i, r in enumerate(readings)], RAW_READINGS_SCHEMA)
        frame.coalesce(1).write.parquet(os.path.join(landing, f"readings_{index}.parquet"))
        found = SR.stream_block_volumes(spark, landing, out=out, complete=False).collect()
        assert len({(r.site, r.date, r.block) for r in found}) == len(found)
        return {(r.site, r.date.day, r.block): r.volume for r in found}

    at = lambda day, hour: datetime(2024, 3, day, hour)
    first = run(1, ("A", at(1, 1), 30.0), ("A", at(1, 4), 70.0), ("B", at(1, 2), 5.0))
    assert first == {("A", 1, 0): 30.0, ("B", 1, 0): 5.0}
    # B's reading closes A's second block as well; A's late one corrects its first.
    second = run(2, ("B", at(1, 6), 8.0), ("A", at(1, 2), 40.0))
    assert second == {("A", 1, 0): 40.0, ("A", 1, 1): 30.0, ("B", 1, 0): 5.0, ("B", 1, 1): 0.0}
    third = run(3, ("C", at(2, 0), 1.0))
    assert len(third) == 16 and third["B", 1, 2] == 3.0 and ("C", 2, 0) not in third
