"""The forecast runs compute what several steps need once."""

from __future__ import annotations

import pytest

from shiftcast.plans import run_jobs


@pytest.mark.parametrize("run", [run_jobs.increment_forecast_run, run_jobs.level_forecast_run])
def test_snapshots_are_published_from_the_stored_curves(spark, sf0001, tmp_path, monkeypatch, run):
    seen = {}
    assemble = run_jobs.SN.assemble_snapshots

    def watched(sites, curves, targets, ledger, history, as_of):
        seen.update(curves, history=history)
        return assemble(sites, curves, targets, ledger, history, as_of)

    monkeypatch.setattr(run_jobs.SN, "assemble_snapshots", watched)
    curves = run(spark, sf0001, out=str(tmp_path))
    assert len(seen) == 8
    assert not [name for name, frame in seen.items() if any("readings" in file for file in frame.inputFiles())]
    assert curves.count() == spark.read.parquet(f"{tmp_path}/curves").count() > 0
    assert spark.read.parquet(f"{tmp_path}/snapshots").count() == seen["baseline"].select("site").distinct().count()


def test_the_report_computes_the_trends_once(spark, sf0001, monkeypatch):
    seen = []
    notable = run_jobs.T.notable_trends
    monkeypatch.setattr(run_jobs.T, "notable_trends", lambda trends: seen.append(trends) or notable(trends))
    run_jobs.narrative_report(spark, sf0001)
    assert seen and not any("readings" in file for file in seen[0].inputFiles())
