"""Every deterministic job against its reference SQL, run by DuckDB over the same tables.

Runs on the smallest scale and on the ``odd`` tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import importlib
import os

import pytest

from tests.compare import mismatches

CASES = [
    ("reading", "clean_readings", "site,ts"),
    ("reading", "dedupe_readings", "site,ts"),
    ("reading", "profile_readings", "site"),
    ("reading", "counter_increments", "site,ts"),
    ("reading", "curve_increments", "site,ts"),
    ("reading", "resample_increments", "site,hour_ts"),
    ("reading", "resample_levels", "site,hour_ts"),
    ("reading", "day_actuals", "site,ts"),
    ("reading", "prior_year_curve", "site,horizon,ts"),
    ("reading", "interval_volume", "site,start_ts"),
    ("reading", "same_day_slope", "site"),
    ("reading", "calendar_features", "site,ts"),
    ("reading", "holiday_flags", "site,date"),
    ("reading", "encode_features", "site,ts"),
    ("reading", "reading_gaps", "site,gap_start"),
    ("file", "ingest_reading_files", "site,ts"),
    ("file", "ingest_ledger_files", "site,ledger_date,hour,metric"),
    ("file", "ingest_plan_files", "site,plan_date,shift"),
    ("trend", "value_before", "site,date,boundary_hour"),
    ("trend", "block_volumes", "site,date,block"),
    ("trend", "daily_totals", "site,date"),
    ("trend", "block_trends", "site,weekday,block"),
    ("trend", "weekday_trends", "site,weekday"),
    ("trend", "rolling_daily_mean", "site,date"),
    ("trend", "overall_summary", "site"),
    ("trend", "notable_trends", "site,weekday,block"),
    ("trend", "classify_trends", "site,weekday,block"),
    ("trend", "weekly_trend_report", "site,weekday,block"),
    ("ledger", "ingest_ledger", "site,ledger_date,hour,metric"),
    ("ledger", "ledger_today", "site,hour,metric"),
    ("ledger", "day_targets", "site,ledger_date"),
    ("ledger", "ingest_shift_plans", "site,plan_date,shift"),
    ("ledger", "latest_shift_plan", "site"),
    ("ledger", "validate_feed_deliveries", "delivery_id"),
    ("ledger", "backlog_series", "site,hour"),
    ("ledger", "processing_balance", "site"),
    ("ledger", "completion_pace", "site"),
    ("forecast", "fallback_scaling", "site"),
    ("forecast", "soft_scaling", "site"),
    ("forecast", "strong_scaling", "site"),
    ("forecast", "scaling_audit", "site"),
    ("forecast", "baseline_forecast", "site,ts"),
    ("forecast", "nowcast", "site,ts"),
    ("forecast", "next_day_forecast", "site,ts"),
    ("forecast", "rolling_forecast", "site,ts"),
    ("forecast", "anchor_to_actuals", "site,ts"),
    ("forecast", "actual_tracking", "site"),
    ("forecast", "yoy_day", "site"),
    ("forecast", "weighted_nowcast", "site,ts"),
    ("forecast", "weighted_baseline", "site,ts"),
    ("forecast", "rolling_level_forecast", "site,ts"),
    ("forecast", "rebased_next_day", "site,ts"),
    ("snapshot", "load_snapshots", "doc_id"),
    ("snapshot", "valid_snapshots", "doc_id"),
    ("snapshot", "latest_snapshot", "site"),
    ("snapshot", "snapshot_for_day", "site,run_date"),
    ("snapshot", "end_of_day_summary", "site"),
    ("snapshot", "target_deviation", "site"),
    ("snapshot", "dashboard_kpis", "site"),
    ("snapshot", "network_report", "level,region"),
    ("snapshot", "comparison_curves", "site,hour"),
    ("snapshot", "split_horizon", "site,ts"),
    ("snapshot", "horizon_summary", "site"),
    ("snapshot", "day_shift_metrics", "site,day"),
    ("snapshot", "night_shift_metrics", "site"),
    ("shift", "shift_calendar", "site,shift_no,quarter"),
    ("shift", "next_shift", "site,as_of"),
    ("shift", "upcoming_shifts", "site,rank"),
    ("shift", "quarter_context", "site,shift_no,quarter"),
    ("shift", "quarter_volumes", "site,shift_no,quarter"),
    ("shift", "dashboard_quarter_volumes", "site,shift_no,quarter"),
    ("shift", "shift_outlook", "site,position"),
    ("shift", "shift_extremes", "site"),
    ("shift", "yoy_shift", "site"),
    ("shift", "shift_labour_plan", "site,quarter_start"),
    ("shift", "shift_totals", "site,shift_no"),
    ("shift", "balance_hours", "site,quarter_start"),
    ("shift", "merge_labour", "site,quarter_start"),
    ("shift", "revise_labour_plan", "site,quarter_start"),
    ("shift", "backlog_handoff_plan", "site,shift_no"),
    ("staffing", "effective_rates", "site,department,station"),
    ("staffing", "half_shift_volumes", "site,period"),
    ("staffing", "pick_headcount", "site,period"),
    ("staffing", "multi_line_headcount", "site,period,line,station"),
    ("staffing", "singles_headcount", "site,period,station"),
    ("staffing", "headcount_plan", "site,period,line,station"),
    ("staffing", "multi_mix", "site"),
    ("staffing", "multi_split", "site"),
    ("model", "calendar_baseline", "site,ts"),
    ("model", "forecast_error_scores", "site"),
    ("model", "seasonal_autoregression", "site,ts"),
    ("accuracy", "published_forecast_accuracy", "site,kind,run_hour,lead_days"),
    ("accuracy", "nowcast_replay", "site,date,run_time"),
    ("accuracy", "external_plan_accuracy", "site,source"),
    ("accuracy", "late_data_effect", "site,date,run_time"),
    ("accuracy", "labour_plan_outcome", "site,quarter_start"),
    ("trend", "holiday_volume_effect", "site,holiday_date,day_offset"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("area,name,keys", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, area, name, keys):
    root = os.path.join(data_root, folder)
    jobs = importlib.import_module(f"shiftcast.plans.{area}_jobs")
    sql = getattr(importlib.import_module(f"shiftcast.plans.{area}_sql"), f"{name.upper()}_SQL")
    problems = mismatches(getattr(jobs, name)(spark, root), sql, root, keys.split(","))
    assert not problems, problems
