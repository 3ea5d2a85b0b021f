"""Staffing jobs: tomorrow's volume split into half-shift periods and turned into headcount."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftcast.functions import half_up
from shiftcast.operators import staffing as ST
from shiftcast.plans.common import RUN_AS_OF
from shiftcast.plans.inputs import targets_for
from shiftcast.plans.ledger_jobs import ledger_today
from shiftcast.plans.snapshot_jobs import chosen
from shiftcast.session import output_path
from shiftcast.sources import snapshots as SN
from shiftcast.sources.tables import read_table


def effective_rates(spark: SparkSession, root: str) -> DataFrame:
    """The rate card in force at every site: defaults replaced by the site's valid overrides."""
    return ST.effective_rates(read_table(spark, root, "rate_card"), read_table(spark, root, "sites"))


def _next_day_increments(spark: SparkSession, root: str, as_of: datetime) -> DataFrame:
    """Hourly increments of tomorrow's curve in the staffing-valid document: the first entry by
    time keeps its value, later ones the difference to the previous entry."""
    curve = SN.curve(chosen(spark, root, as_of, "staffing"), "next_day")
    prev = F.lag("value").over(Window.partitionBy("site").orderBy("ts", "pos"))
    return curve.select("site", "ts", F.coalesce(F.col("value") - prev, F.col("value")).alias("increment"))


def half_shift_volumes(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Tomorrow's volume in the early, late, evening and night periods, and their total."""
    return ST.period_volumes(_next_day_increments(spark, root, as_of))


def _stations(spark: SparkSession, root: str, as_of: datetime, even_fast: bool = False) -> DataFrame:
    """Stations of every line; with ``even_fast`` the fast ones share their volume evenly."""
    params = ST.rate_params(effective_rates(spark, root))
    if even_fast:
        params = params.withColumns({f"singles_{s}_share": F.lit(1.0 / len(ST.FAST_STATIONS)) for s in ST.FAST_STATIONS})
    return ST.station_rows(half_shift_volumes(spark, root, as_of), params)


def pick_headcount(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    return _stations(spark, root, as_of).where(F.col("line") == "picking").select("site", "period", "volume", "heads")


def multi_line_headcount(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    rows = _stations(spark, root, as_of).where(F.col("line").isin(*ST.MULTI_LINES))
    return ST.with_line_totals(rows).select("site", "period", "line", "station", "heads")


def singles_headcount(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    rows = _stations(spark, root, as_of).where(F.col("line") == "singles")
    return ST.with_line_totals(rows).select("site", "period", "station", "heads")


def headcount_plan(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF, out: str | None = None) -> DataFrame:
    """Headcount per site, period, line and station; stored under the run date, so a rerun replaces
    that day's plan only."""
    out = out or output_path(spark, root, "headcount")
    plan = _stations(spark, root, as_of, even_fast=True).select("site", "period", "line", "station", "volume", "heads")
    (
        plan.withColumn("run_date", F.lit(as_of.date()))
        .hint("rebalance")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(out)
    )
    return spark.read.parquet(out).where(F.col("run_date") == F.lit(as_of.date())).drop("run_date")


def multi_mix(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Multi-unit share from the day targets, and tomorrow's volume split into multi and single units."""
    targets = targets_for(spark, root, as_of)
    t = F.col("target")
    share = F.when(t.isNull() | (t == 0) | F.col("multi_target").isNull(), F.lit(0.0)).otherwise(F.col("multi_target") / t)
    shares = targets.select("site", share.alias("share"))
    volume = SN.curve(chosen(spark, root, as_of, "staffing"), "next_day").groupBy("site").agg(
        F.max_by("value", "pos").alias("volume")
    )
    joined = volume.join(shares, "site", "left").withColumn("share", F.coalesce("share", F.lit(0.0)))
    multi = half_up(F.col("volume") * F.col("share"))
    return joined.select("site", "share", "volume", multi.alias("multi_volume"), (F.col("volume") - multi).alias("single_volume"))


def multi_split(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Today's volume split by the mean ledger backlog ratio, with a warning level against the
    share implied by the targets."""
    ledger = ledger_today(spark, root, as_of)
    shares = ledger.groupBy("site").agg(
        F.coalesce(F.lit(100.0) * F.avg(F.when(F.col("metric") == "backlog_ratio", F.col("value"))), F.lit(0.0)).alias("share")
    )
    volume = SN.curve(chosen(spark, root, as_of), "baseline").groupBy("site").agg(F.max_by("value", "pos").alias("volume"))
    targets = targets_for(spark, root, as_of)
    t = F.col("target")
    realised = targets.select(
        "site", F.when(t.isNull() | (t == 0), F.lit(None).cast("double")).otherwise(F.lit(100.0) * F.col("multi_target") / t).alias("realised")
    )
    joined = shares.join(volume, "site").join(realised, "site", "left")
    whole = half_up(F.col("volume"))
    multi = half_up(whole * F.col("share") / F.lit(100.0))
    gap = F.abs(F.col("realised") - F.col("share"))
    level = F.when(gap > 10, "critical").when(gap > 5, "warning").otherwise("ok")
    return joined.select(
        "site",
        "share",
        "volume",
        multi.alias("multi_volume"),
        (whole - multi).alias("single_volume"),
        "realised",
        F.coalesce(level, F.lit("ok")).alias("level"),
    )
