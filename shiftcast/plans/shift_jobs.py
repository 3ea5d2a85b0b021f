"""Shift, quarter, labour and backlog jobs, read from each site's newest valid snapshot."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftcast.functions import ntz_lit
from shiftcast.operators import labour as LB
from shiftcast.operators import shifts as SH
from shiftcast.plans.common import RUN_AS_OF, today
from shiftcast.plans.reading_jobs import interval_volumes, year_earlier
from shiftcast.plans.snapshot_jobs import chosen, extended_curve
from shiftcast.plans.trend_jobs import block_trends
from shiftcast.session import output_path
from shiftcast.sources import snapshots as SN
from shiftcast.sources.tables import read_table


def _sites(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sites")


def shift_calendar(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Five 12-hour shifts from 18:00 of the run date, four quarters each, for every site."""
    return SH.shift_calendar(_sites(spark, root).select("site"), as_of)


def next_shift(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """The next shift at three times of the run date: before the day shift, during it, in the evening."""
    day = today(as_of)
    times = [day + timedelta(hours=5), day + timedelta(hours=14), day + timedelta(hours=20)]
    return SH.next_shift(_sites(spark, root).select("site"), times)


def upcoming_shifts(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    return SH.upcoming_shifts(shift_calendar(spark, root, as_of), as_of)


def quarter_context(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Each quarter of the calendar with the block trend of its own weekday and block."""
    trends = block_trends(spark, root, as_of).select("site", "weekday", "block", "avg_long", "avg_short", "pct_change")
    return shift_calendar(spark, root, as_of).join(trends, ["site", "weekday", "block"], "left").select(
        "site", "shift_no", "quarter", "weekday", "block", "avg_long", "avg_short", "pct_change"
    )


def quarter_volumes(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Before-boundary volume of each quarter of the calendar on the 48-hour curve."""
    documents = chosen(spark, root, as_of)
    q = SH.quarter_volumes(SH.shift_calendar(documents.select("site"), as_of), extended_curve(documents))
    return q.select("site", "shift_no", "quarter", "start_ts", "volume", "complete")


def dashboard_quarter_volumes(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Volume of each quarter of the calendar on the curve that the dashboard shows for its date:
    the nowcast today, the next-day forecast tomorrow, the 48-hour curve after that."""
    documents = chosen(spark, root, as_of)
    tomorrow = (today(as_of) + timedelta(days=1)).date()
    days = F.datediff(F.to_date("start_ts"), F.lit(tomorrow))
    name = F.when(days < 0, "nowcast").when(days == 0, "next_day").otherwise("extended")
    quarters = SH.shift_calendar(documents.select("site"), as_of).withColumn("curve", name)
    curves = reduce(
        DataFrame.unionByName,
        [SN.curve(documents, c).withColumn("curve", F.lit(c)) for c in ("nowcast", "next_day", "extended")],
    )
    return SH.closing_volumes(quarters, curves)


def shift_outlook(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """The current shift and the next three with volume and percent of the largest."""
    documents = chosen(spark, root, as_of)
    return SH.shift_outlook(SH.outlook_shifts(documents.select("site"), as_of), extended_curve(documents))


def shift_extremes(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Busiest and slowest hour of the next shift on the 48-hour curve's increments."""
    _, start = SH.next_shift_start(as_of)
    increments = SH.hourly_increments(extended_curve(chosen(spark, root, as_of)))
    return SH.shift_extremes(increments, start, start + timedelta(hours=SH.SHIFT_HOURS))


def yoy_shift(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """The next shift's forecast volume against the same period a year earlier."""
    outlook = shift_outlook(spark, root, as_of).where(F.col("position") == 1).select("site", "volume", "start_ts")
    _, start = SH.next_shift_start(as_of)
    prior_day = year_earlier(start.date())
    prior_start = datetime(prior_day.year, prior_day.month, prior_day.day, start.hour)
    prior = interval_volumes(spark, root, [(prior_start, prior_start + timedelta(hours=SH.SHIFT_HOURS))]).select(
        "site", F.col("volume").alias("prior")
    )
    joined = outlook.join(prior, "site", "left")
    change = F.when(F.col("prior") > 0, F.lit(100.0) * (F.col("volume") - F.col("prior")) / F.col("prior"))
    return joined.select("site", "volume", "prior", change.alias("change_pct"))


def planned_quarters(documents: DataFrame, as_of: datetime, k: int = 3) -> DataFrame:
    """Quarters of the first ``k`` shifts starting after the run time, numbered 1..k, with their
    before-boundary volume on the 48-hour curve, which restarts at midnight."""
    calendar = SH.shift_calendar(documents.select("site"), as_of)
    starts = calendar.where(F.col("quarter") == 0)
    order = Window.partitionBy("site").orderBy("start_ts")
    chosen_shifts = (
        starts.where(F.col("start_ts") > ntz_lit(as_of))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("site", "shift_no", F.col("rank").alias("plan_shift"), F.col("start_ts").alias("shift_start"))
    )
    quarters = calendar.join(chosen_shifts, ["site", "shift_no"])
    volumes = SH.quarter_volumes(quarters, extended_curve(documents), restarts=True)
    return volumes.join(
        quarters.select("site", "shift_no", "quarter", "plan_shift", "shift_start"), ["site", "shift_no", "quarter"]
    ).select(
        "site",
        F.col("plan_shift").alias("shift_no"),
        "shift_start",
        F.col("start_ts").alias("quarter_start"),
        "volume",
    )


def shift_labour_plan(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF, out: str | None = None) -> DataFrame:
    """Per quarter of the next three shifts: forecast volume, planned and required hours,
    throughput and capacity. Writes the quarter plan and the per-shift totals."""
    out = out or output_path(spark, root, "labour_plan")
    labour = LB.saved_labour(read_table(spark, root, "labour_entries"))
    plan = LB.quarter_plan(planned_quarters(chosen(spark, root, as_of), as_of), labour, _sites(spark, root))
    plan.write.mode("overwrite").parquet(f"{out}/quarters")
    stored = spark.read.parquet(f"{out}/quarters")
    LB.shift_totals(stored).write.mode("overwrite").parquet(f"{out}/shifts")
    return stored


def shift_totals(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    labour = LB.saved_labour(read_table(spark, root, "labour_entries"))
    return LB.shift_totals(LB.quarter_plan(planned_quarters(chosen(spark, root, as_of), as_of), labour, _sites(spark, root)))


def balance_hours(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Proposed labour hours per quarter of the next three shifts from the target throughput."""
    return LB.balance_hours(planned_quarters(chosen(spark, root, as_of), as_of), _sites(spark, root))


def merge_labour(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF, out: str | None = None) -> DataFrame:
    """Saved labour entries with proposed hours filled into quarters that have none."""
    out = out or output_path(spark, root, "labour_merged")
    saved = LB.saved_labour(read_table(spark, root, "labour_entries"))
    merged = LB.merge_labour(saved, balance_hours(spark, root, as_of))
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def revise_labour_plan(
    spark: SparkSession,
    root: str,
    as_of: datetime = RUN_AS_OF,
    shifts: list[datetime] | None = None,
    edits: list[tuple[datetime, str, float]] | None = None,
    out: str | None = None,
) -> DataFrame:
    """The saved labour plan with the hours of chosen shifts rebalanced and single fields edited.

    ``shifts`` are start times; without any, the next two shifts are rebalanced. ``edits`` are
    ``(quarter, field, value)`` for every site; by default tomorrow's 09:00 quarter gets a rate of 70
    and its 18:00 quarter 40 hours. Writes the revised table; a rerun gives the same one.
    """
    out = out or output_path(spark, root, "labour_revised")
    day = today(as_of) + timedelta(days=1)
    if shifts is None:
        _, start = SH.next_shift_start(as_of)
        shifts = [start, start + timedelta(hours=SH.SHIFT_HOURS)]
    if edits is None:
        edits = [(day + timedelta(hours=9), "planned_rate", 70.0), (day + timedelta(hours=18), "planned_hours", 40.0)]
    inside = reduce(
        Column.__or__,
        [
            (F.col("quarter_start") >= ntz_lit(s)) & (F.col("quarter_start") < ntz_lit(s + timedelta(hours=SH.SHIFT_HOURS)))
            for s in shifts
        ],
        F.lit(False),
    )
    saved = LB.saved_labour(read_table(spark, root, "labour_entries")).withColumn("change", F.lit("saved"))
    plan = LB.rebalance_hours(saved, balance_hours(spark, root, as_of).where(inside))
    for quarter, field, value in edits:
        plan = LB.edit_field(plan, _sites(spark, root), quarter, field, value)
    plan.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def backlog_handoff_plan(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Backlog handed from each of the next three shifts to the next."""
    documents = chosen(spark, root, as_of)
    h0 = documents.select(
        "site",
        (SN.last_number("$.ledger.metrics.backlog_a", 0.0) + SN.last_number("$.ledger.metrics.backlog_b", 0.0)).alias("H0"),
    )
    labour = LB.saved_labour(read_table(spark, root, "labour_entries"))
    quarters = planned_quarters(documents, as_of)
    plan = LB.quarter_plan(quarters, labour, _sites(spark, root))
    starts = quarters.groupBy("site", "shift_no").agg(F.min("shift_start").alias("shift_start"))
    sums = plan.groupBy("site", "shift_no").agg(F.sum("volume").alias("volume"), F.sum("capacity").alias("capacity"))
    return LB.backlog_handoff(sums.join(starts, ["site", "shift_no"]), h0)
