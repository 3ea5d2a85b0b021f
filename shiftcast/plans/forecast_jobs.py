"""Forecast curves for today, tomorrow and the next 48 hours, reconciled with targets.

The raw forecasts here are the stand-ins of ``shiftcast.plans.inputs`` (the same hour a week
earlier), so every curve can be checked exactly. The model-driven runs swap in a fitted model.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.functions import at_hour, ntz_lit
from shiftcast.operators import reconcile as RC
from shiftcast.operators import scaling as S
from shiftcast.plans import inputs as IN
from shiftcast.plans.common import RUN_AS_OF, clean, today
from shiftcast.plans.reading_jobs import prior_year_curve
from shiftcast.session import output_path
from shiftcast.sources.readings import day_actuals


def fallback_scaling(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    return S.fallback_scaling(IN.targets_for(spark, root, as_of))


def soft_scaling(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    return IN.soft(spark, root, as_of)


def strong_scaling(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    return IN.strong(spark, root, as_of)


def scaling_audit(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF, out: str | None = None) -> DataFrame:
    """The scale factors chosen for each site, appended to the audit table at ``out``."""
    audit = S.scaling_audit(IN.targets_for(spark, root, as_of), IN.latest_plan(spark, root), today(as_of).date())
    out = out or output_path(spark, root, "scaling_audit")
    audit.hint("rebalance", "run_date").write.mode("append").partitionBy("run_date").parquet(out)
    return audit


def _actuals(spark: SparkSession, root: str, as_of: datetime) -> DataFrame:
    return day_actuals(clean(spark, root), as_of)


def baseline_forecast(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Today's curve scaled to close at the day target, without actuals."""
    return RC.baseline_forecast(IN.raw_increments(spark, root, 0, as_of), IN.targets_for(spark, root, as_of))


def nowcast(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Today's actuals up to the last reading, then the target-scaled raw forecast on top."""
    return RC.nowcast(
        IN.raw_increments(spark, root, 0, as_of), IN.targets_for(spark, root, as_of), _actuals(spark, root, as_of)
    )


def _next_day(spark: SparkSession, root: str, as_of: datetime, days_ahead: int, sites: DataFrame | None = None) -> DataFrame:
    raw = IN.raw_increments(spark, root, days_ahead, as_of)
    if sites is not None:
        raw = _for_sites(raw, sites, (today(as_of) + timedelta(days=days_ahead)).date())
    return RC.next_day_forecast(raw, IN.targets_for(spark, root, as_of), IN.soft(spark, root, as_of))


def _for_sites(raw: DataFrame, sites: DataFrame, day) -> DataFrame:
    """The raw forecast for exactly ``sites``: missing sites get a zero day."""
    grid = sites.select("site", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")).select(
        "site", at_hour(F.lit(day), F.col("hour")).alias("ts")
    )
    return grid.join(raw, ["site", "ts"], "left").select("site", "ts", F.coalesce("y", F.lit(0.0)).alias("y"))


def next_day_forecast(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Tomorrow's curve: the raw shape scaled to ``0.7 B + 0.3 T n``."""
    return _next_day(spark, root, as_of, 1)


def rolling_forecast(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """48 hours from the run hour: the rest of today from the last actual plus unscaled raw
    increments, then tomorrow's forecast, then the day after on the same rule."""
    raw_today = IN.raw_increments(spark, root, 0, as_of)
    sites = raw_today.select("site").distinct()
    rest = RC.rest_of_day(raw_today, _actuals(spark, root, as_of), as_of)
    day1 = _next_day(spark, root, as_of, 1, sites)
    day2 = _next_day(spark, root, as_of, 2, sites)
    end = as_of.replace(minute=0, second=0, microsecond=0) + timedelta(hours=48)
    return rest.unionByName(day1).unionByName(day2.where(F.col("ts") < ntz_lit(end)))


def anchor_to_actuals(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """The baseline curve pulled onto today's actuals."""
    return RC.anchor_to_actuals(baseline_forecast(spark, root, as_of), _actuals(spark, root, as_of))


def _slopes(spark: SparkSession, root: str, as_of: datetime) -> DataFrame:
    readings = clean(spark, root)
    return RC.same_day_slope(day_actuals(readings, as_of), readings.select("site").distinct())


def weighted_nowcast(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    return RC.weighted_nowcast(
        IN.raw_levels(spark, root, 0, as_of),
        IN.targets_for(spark, root, as_of),
        _actuals(spark, root, as_of),
        _slopes(spark, root, as_of),
    )


def weighted_baseline(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    return RC.weighted_baseline(IN.raw_levels(spark, root, 0, as_of), IN.targets_for(spark, root, as_of))


def rolling_level_forecast(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    return RC.rolling_level_forecast(IN.raw_levels(spark, root, 0, as_of), IN.strong(spark, root, as_of), as_of)


def rebased_next_day(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Tomorrow's level curve, scaled by the strong profile and shifted to start at 0."""
    levels = IN.raw_levels(spark, root, 0, as_of).withColumn("ts", F.col("ts") + F.expr("INTERVAL 1 DAY"))
    return RC.rebased_next_day(levels, IN.strong(spark, root, as_of))


def actual_tracking(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Gap between each site's latest reading today and the baseline curve at that hour."""
    latest = _actuals(spark, root, as_of).groupBy("site").agg(
        F.max("ts").alias("ts"), F.max_by("workable", "ts").alias("actual")
    )
    base = baseline_forecast(spark, root, as_of).select("site", F.hour("ts").alias("hour"), F.col("value").alias("forecast"))
    joined = latest.join(base, (latest["site"] == base["site"]) & (F.hour(latest["ts"]) == base["hour"])).drop(base["site"])
    gap = F.when(F.col("forecast") > 0, F.lit(100.0) * (F.col("actual") - F.col("forecast")) / F.col("forecast"))
    return joined.select("site", "ts", "actual", "forecast", gap.alias("gap_pct"))


def yoy_day(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Today's forecast close against the last reading of the same date last year."""
    close = baseline_forecast(spark, root, as_of).where(F.hour("ts") == 23).select("site", F.col("value").alias("close"))
    prior = (
        prior_year_curve(spark, root, as_of)
        .where(F.col("horizon") == "today")
        .groupBy("site")
        .agg(F.max_by("workable", "ts").alias("prior"))
    )
    change = F.when(F.col("prior") > 0, F.lit(100.0) * (F.col("close") - F.col("prior")) / F.col("prior"))
    return close.join(prior, "site").select("site", "close", "prior", change.alias("change_pct"))
