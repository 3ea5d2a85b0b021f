"""Physical plans of the main jobs: no cartesian products, no row-at-a-time Python, and filters
reaching the Parquet scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from shiftcast.plans import forecast_jobs, ledger_jobs, reading_jobs, shift_jobs, snapshot_jobs, staffing_jobs, trend_jobs


def _plan(frame) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        frame.explain(mode="formatted")
    return buffer.getvalue()


JOBS = [
    reading_jobs.resample_increments,
    reading_jobs.interval_volume,
    trend_jobs.weekly_trend_report,
    ledger_jobs.ledger_today,
    forecast_jobs.rolling_forecast,
    forecast_jobs.weighted_nowcast,
    snapshot_jobs.comparison_curves,
    shift_jobs.shift_labour_plan,
    staffing_jobs.effective_rates,
    staffing_jobs.pick_headcount,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_product_or_row_python(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_lookback_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(trend_jobs.block_volumes(spark, sf0001))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(ts,2024-01-29" in plan


def test_projection_is_pruned(spark, sf0001):
    plan = _plan(reading_jobs.clean_readings(spark, sf0001))
    assert "loaded_at" not in plan.split("ReadSchema:")[1].splitlines()[0]


def test_ingest_counts_equal_a_per_key_count(spark, data_root, tmp_path):
    """Counts from per-site totals equal counting every (site, ts) key, on tables with copies and nulls."""
    import os

    from pyspark.sql import functions as F

    from shiftcast.sources.readings import usable

    root = os.path.join(data_root, "odd")
    out = str(tmp_path / "ingest")
    reading_jobs.ingest_readings(spark, root, out=out)
    got = {r["site"]: (r["input_rows"], r["rejected_rows"], r["duplicate_rows"]) for r in spark.read.parquet(f"{out}/counts").collect()}
    raw = spark.read.parquet(os.path.join(root, "readings.parquet"))
    per_key = raw.groupBy("site", "ts").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~usable()).alias("bad"), F.count_if(usable()).alias("good")
    )
    want = {
        r["site"]: (r["i"], r["r"], r["d"])
        for r in per_key.groupBy("site").agg(
            F.sum("rows").alias("i"), F.sum("bad").alias("r"), F.sum(F.greatest(F.col("good") - 1, F.lit(0))).alias("d")
        ).collect()
    }
    assert got == want
    assert sum(v[2] for v in got.values()) > 0


def test_documents_are_cut_to_the_slots_and_parsed_once(spark, sf0001):
    from shiftcast.plans.common import RUN_AS_OF
    from shiftcast.sources import snapshots as SN

    plan = _plan(SN.latest_documents(spark.read.parquet(f"{sf0001}/snapshot_docs.parquet"), RUN_AS_OF))
    assert plan.split("\n\n\n")[0].count("Generate") == 1 and "GreaterThanOrEqual(run_date" in plan
    assert max(line.count("parseJson") for line in plan.splitlines()) == 1
    assert all("parseJson" not in line for line in plan.splitlines() if line.startswith("Condition"))


def test_backlog_plan_reads_the_document_store_once(spark, sf0001):
    plan = _plan(shift_jobs.backlog_handoff_plan(spark, sf0001))
    assert "snapshot_docs" not in plan and "parseJson" not in plan
