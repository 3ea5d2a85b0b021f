"""The delivered CSV readers, on small files written by the test (contents made up)."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from shiftcast.sources.csv_feeds import read_ledger_csv, read_readings_csv, read_shift_plan_csv
from shiftcast.sources.ledger import day_targets, ledger_long
from shiftcast.sources.readings import clean_readings


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
        handle.write(text)


def test_readings_files_keep_the_first_two_columns(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    _write(folder, "S1_readings_20240301.csv", "Stamp,Units,Extra\n2024-03-01 00:00:00,0,x\n2024-03-01T01:00,15,y\n2024-03-01 02:00,abc,z\n2024-03-01 01:00:00,20,w\n")
    rows = read_readings_csv(spark, folder)
    assert rows.where(F.col("site") != "S1").count() == 0
    clean = {r["ts"]: r["workable"] for r in clean_readings(rows).collect()}
    assert clean == {datetime(2024, 3, 1, 0): 0.0, datetime(2024, 3, 1, 1): 20.0}


def test_ledger_files_become_text_cells(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    _write(folder, "S1_ledger_20240314.csv", "Hour,target,shipped,new_metric\n0,1000,,7\n01:00,,\"1,234\",8\n")
    cells = read_ledger_csv(spark, folder)
    assert cells.select("cell_id").distinct().count() == cells.count()
    long = {(r["hour"], r["metric"]): r["value"] for r in ledger_long(cells).collect()}
    assert long[(0, "target")] == 1000.0 and long[(1, "shipped")] == 0.0 and long[(1, "new_metric")] == 8.0
    assert day_targets(cells).first()["target"] == 1000.0


def test_shift_plan_files_keep_labels(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    _write(folder, "plan.csv", "Site,Shift,Value,Date\nS1,DAY_SHIFT,100,2024-03-15\nS1,Night_Shift,50,2024-03-15\n")
    plans = {r["shift"]: r["volume"] for r in read_shift_plan_csv(spark, folder).collect()}
    assert plans == {"DAY_SHIFT": 100.0, "Night_Shift": 50.0}


def test_the_later_file_wins_a_repeated_reading(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    _write(folder, "S1_readings_20240301_b.csv", "Time,Workable\r\n2024-03-01 01:00,30\r\n\r\n")
    _write(folder, "S1_readings_20240301.csv", "Time,Workable,Source\n2024-03-01 01:00,10,\"dock 1, lane 2\"\n2024-03-01 02:00,15,x\n")
    os.utime(os.path.join(folder, "S1_readings_20240301.csv"), (1_709_300_000, 1_709_300_000))
    os.utime(os.path.join(folder, "S1_readings_20240301_b.csv"), (1_709_400_000, 1_709_400_000))
    rows = {r["ts"].hour: r["workable"] for r in read_readings_csv(spark, folder).collect()}
    assert rows == {1: 30.0, 2: 15.0}


def test_each_ledger_file_is_read_by_its_own_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    _write(folder, "S1_ledger_20240313.csv", "Hour,target,shipped\n0,1000,5\n")
    _write(folder, "S2_ledger_20240313.csv", "Hour,shipped,extra,target\n0,7,9,2000\n")
    long = {(r["site"], r["metric"]): r["value"] for r in ledger_long(read_ledger_csv(spark, folder)).collect()}
    assert long == {
        ("S1", "target"): 1000.0, ("S1", "shipped"): 5.0,
        ("S2", "target"): 2000.0, ("S2", "shipped"): 7.0, ("S2", "extra"): 9.0,
    }
