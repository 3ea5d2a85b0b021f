"""Published snapshots are read back by the jobs that use the snapshot store."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shiftcast.plans import forecast_jobs, run_jobs, shift_jobs, snapshot_jobs, staffing_jobs
from shiftcast.plans.inputs import targets_for
from shiftcast.plans.common import RUN_AS_OF
from shiftcast.streaming.refresh import stream_refresh


@pytest.fixture(scope="module")
def published(spark, sf0001, tmp_path_factory):
    """A tables folder whose snapshot store holds only what the publishing job wrote."""
    folder = tmp_path_factory.mktemp("tables")
    for name in os.listdir(sf0001):
        if name != "snapshot_docs.parquet":
            os.symlink(os.path.join(sf0001, name), folder / name)
    run_jobs.publish_snapshots(spark, str(folder), out=str(folder / "snapshot_docs.parquet"))
    return str(folder)


def _by_site(frame, value):
    return {r["site"]: r[value] for r in frame.collect()}


def test_dashboard_figures_equal_the_published_curves(spark, published):
    figures = snapshot_jobs.dashboard_kpis(spark, published).cache()
    closes = _by_site(forecast_jobs.baseline_forecast(spark, published).where(F.hour("ts") == 23), "value")
    targets = _by_site(targets_for(spark, published, RUN_AS_OF), "target")
    assert figures.count() > 0 and figures.where("doc_id IS NULL").count() == 0
    for row in figures.collect():
        assert row["baseline_close"] == pytest.approx(closes[row["site"]])
        assert row["target"] == pytest.approx(1.0 if targets.get(row["site"]) is None else targets[row["site"]])


def test_labour_and_staffing_jobs_read_published_snapshots(spark, published):
    curve = {(r["site"], r["ts"]): r["value"] for r in forecast_jobs.rolling_forecast(spark, published).collect()}
    plan = shift_jobs.shift_labour_plan(spark, published).where(F.col("quarter_start") == F.lit(datetime(2024, 3, 15, 9)))
    volumes = _by_site(plan, "volume")
    assert volumes
    for site, volume in volumes.items():
        assert volume == pytest.approx(max(0.0, curve[site, datetime(2024, 3, 15, 11)] - curve[site, datetime(2024, 3, 15, 8)]))
    assert staffing_jobs.headcount_plan(spark, published).where("heads > 0").count() > 0


def test_document_has_one_value_an_hour_and_its_closing_figures(spark, published):
    for row in spark.read.parquet(f"{published}/snapshot_docs.parquet").collect():
        body = json.loads(row["body"])
        times = [e["Time"] for e in body["current_day"]["actuals"]]
        assert len(times) == len(set(times)) and times == sorted(times)
        assert body["end_of_day"]["nowcast_close"] == body["current_day"]["nowcast"][-1]["value"]
        for values in body["ledger"].get("metrics", {}).values():
            assert len(values) == len(body["ledger"]["time_points"])


def test_refresh_republishes_the_sites_that_ledger_rows_touch(spark, published, tmp_path):
    folder, out = tmp_path / "tables", str(tmp_path / "out")
    folder.mkdir()
    for name in os.listdir(published):
        os.symlink(os.path.join(published, name), folder / name)
    times = [datetime(2024, 3, 14, 14), datetime(2024, 3, 14, 15)]
    first = stream_refresh(spark, str(folder), lambda: times[0], out)
    everyone = {r["site"] for r in first.select("site").collect()}
    spark.createDataFrame([(sorted(everyone)[0],)], "site string").coalesce(1).write.parquet(str(tmp_path / "late"))
    part = next(f for f in os.listdir(tmp_path / "late") if f.endswith(".parquet"))
    os.symlink(tmp_path / "late" / part, folder / "ledger_cells_late.parquet")
    slots = stream_refresh(spark, str(folder), lambda: times[1], out).groupBy("run_hour").agg(F.collect_set("site").alias("sites"))
    assert {k: set(v) for k, v in slots.collect()} == {14: everyone, 15: {sorted(everyone)[0]}}
