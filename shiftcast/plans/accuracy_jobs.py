"""How good the forecasts and plans were: published curves, replayed runs and external plans, each
held against the readings that came."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.functions import at_hour, half_even, ntz_lit
from shiftcast.operators import labour as LB
from shiftcast.operators.increments import hour_summaries
from shiftcast.operators.trends import block_volumes
from shiftcast.plans.common import RUN_AS_OF, clean, clean_by_day, today
from shiftcast.sources import ledger as L
from shiftcast.sources import snapshots as SN
from shiftcast.sources.readings import usable
from shiftcast.sources.tables import read_table

#: Hours and minutes of the four daily runs.
RUN_TIMES = ((8, 30), (12, 15), (20, 30), (23, 15))
PUBLISHED = ("nowcast", "baseline", "next_day", "extended")


def errors(forecast: Column, actual: Column) -> list[Column]:
    """Mean absolute error, bias and, over non-zero actuals, mean absolute percentage error."""
    off = F.abs(forecast - actual)
    return [
        F.avg(off).alias("mae"),
        F.avg(forecast - actual).alias("bias"),
        (F.lit(100.0) * F.avg(F.when(actual != 0, off / F.abs(actual)))).alias("mape"),
    ]


def published_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Errors of every stored snapshot's curves against later readings, by site, curve, run hour and
    days ahead.

    The last valid document of each run slot counts, with its points after the run hour. Only
    readings from the first stored run date on are read.
    """
    docs = read_table(spark, root, "snapshot_docs")
    valid = SN.with_variant(docs).where(SN.passes("basic"))
    latest = valid.groupBy("site", "run_date", "run_hour").agg(
        F.max_by(F.struct("doc_id", "v"), F.struct("stored_at", "doc_id")).alias("last")
    ).select("site", "run_date", "run_hour", "last.*")
    slots = latest.select("doc_id", "run_date", "run_hour")
    curves = [SN.first_per_time(SN.curve(latest, name)).withColumn("kind", F.lit(name)) for name in PUBLISHED]
    points = reduce(DataFrame.unionByName, curves).join(slots, "doc_id")
    points = points.where(F.col("value").isNotNull() & (F.col("ts") > at_hour(F.col("run_date"), F.col("run_hour"))))
    first = docs.agg(F.min("run_date")).first()[0]
    readings = clean(spark, root)
    if first:
        readings = readings.where(F.col("ts") >= ntz_lit(datetime(first.year, first.month, first.day)))
    lead = F.datediff(F.to_date("ts"), "run_date").alias("lead_days")
    return (
        points.join(readings.select("site", "ts", "workable"), ["site", "ts"])
        .groupBy("site", "kind", "run_hour", lead)
        .agg(F.count("*").alias("pairs"), *errors(F.col("value"), F.col("workable")))
    )


def _day_summaries(days: DataFrame) -> DataFrame:
    """One row per site and date: each hour's increment and earliest reading, and the day's last value."""
    hours = hour_summaries(days).withColumn("hour", F.hour("hour_ts"))
    entries = F.sort_array(F.collect_list(F.struct("hour", "increment", "first_ts", "first")))
    return hours.groupBy("site", "date").agg(entries.alias("hours"), F.max_by("last", "hour").alias("actual_close"))


def nowcast_replay(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """The nowcast of every past day as its four daily runs would have made it, and the day's real close.

    A run continues from the last hour it had a reading in with the increments of the same hours a week
    earlier. All days and runs come from one row per site and day with at most 24 hours, so the feed is
    read once, and readings after a run cannot change its forecast.
    """
    days = _day_summaries(clean_by_day(spark, root).where(F.col("ts") < ntz_lit(today(as_of))))
    started = days.groupBy("site").agg(F.min("date").alias("started"))
    week_ago = days.select("site", F.date_add("date", 7).alias("date"), F.col("hours").alias("earlier"))
    runs = F.array(*[
        F.struct(F.lit(f"{h:02}:{m:02}").alias("run_time"), F.lit(60 * h + m).alias("minutes")) for h, m in RUN_TIMES
    ])
    replayed = (
        days.join(started, "site").where(F.date_sub("date", 7) >= F.col("started"))
        .join(week_ago, ["site", "date"], "left")
        .select("*", F.inline(runs))
    )
    end = at_hour(F.col("date"), F.lit(0)) + F.make_dt_interval(mins=F.col("minutes"))
    known = replayed.withColumn("known", F.try_element_at(F.filter("hours", lambda x: x["first_ts"] <= end), F.lit(-1)))
    last_hour = F.coalesce(F.col("known.hour"), F.lit(-1))
    ahead = F.filter(F.coalesce("earlier", F.array()), lambda x: (x["hour"] > last_hour) & (x["hour"] > 0))
    rest = F.aggregate(ahead, F.lit(0.0), lambda total, x: total + F.greatest(x["increment"], F.lit(0.0)))
    close = half_even(F.greatest(F.coalesce("known.first", F.lit(0.0)) + rest, F.lit(0.0)), 0)
    return known.select("site", "date", "run_time", close.alias("forecast_close"), "actual_close").withColumn(
        "error_pct", F.when(F.col("actual_close") != 0, F.lit(100.0) * (F.col("forecast_close") - F.col("actual_close")) / F.col("actual_close"))
    )


def external_plan_accuracy(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """How close day targets and shift plans came to the volume that arrived, per site and source."""
    end = ntz_lit(today(as_of))
    closes = clean(spark, root).where(F.col("ts") < end).groupBy("site", F.to_date("ts").alias("date")).agg(
        F.max_by("workable", "ts").alias("actual")
    )
    targets = L.day_targets(read_table(spark, root, "ledger_cells")).where("target > 0")
    targets = targets.select("site", F.col("ledger_date").alias("date"), F.lit("target").alias("source"), F.col("target").alias("value"))
    plans = read_table(spark, root, "shift_plans").where(F.col("shift").isin("DAY_SHIFT", "NIGHT_SHIFT"))
    shifts = plans.groupBy("site", F.col("plan_date").alias("date"), "shift").agg(F.min_by("volume", "plan_id").alias("volume"))
    planned = shifts.where("volume is not null").groupBy("site", "date").agg(F.sum("volume").alias("value"), F.count("*").alias("n"))
    planned = planned.where("n = 2").select("site", "date", F.lit("shift_plan").alias("source"), "value")
    pairs = targets.unionByName(planned).join(closes, ["site", "date"])
    scores = errors(F.col("value"), F.col("actual"))
    return pairs.groupBy("site", "source").agg(F.count("*").alias("days"), *scores).select("site", "source", "days", "bias", "mae", "mape")


def late_data_effect(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """What each past run could not see: the counter as loaded by its run time, and as known now.

    Among usable rows, the one with the latest time and then the latest arrival is the last clean
    reading, so one partial aggregation per site and day answers all runs, without cleaning the feed
    once for each.
    """
    rows = read_table(spark, root, "readings").where(usable() & (F.col("ts") < ntz_lit(today(as_of))))
    rows = rows.withColumn("date", F.to_date("ts"))
    reading, order = F.struct("ts", F.col("workable").alias("value")), F.struct("ts", "reading_id")
    runs = []
    for hour, minute in RUN_TIMES:
        end = at_hour(F.col("date"), F.lit(hour)) + F.make_dt_interval(mins=F.lit(minute))
        read = F.col("ts") <= end
        runs.append((f"{hour:02}:{minute:02}", read, read & (F.col("loaded_at") <= end)))
    days = rows.groupBy("site", "date").agg(*[
        F.max_by(reading, F.when(seen, order)).alias(f"{name} {time}")
        for time, *both in runs for name, seen in zip(("now", "then"), both)
    ])
    each = [
        F.struct(F.lit(time).alias("run_time"), *[F.col(f"{name} {time}").alias(name) for name in ("now", "then")])
        for time, *_ in runs
    ]
    return days.select("site", "date", F.inline(F.array(*each))).where("now is not null").select(
        "site", "date", "run_time", F.col("now.ts").alias("now_ts"), F.col("now.value").alias("now_value"),
        F.col("then.ts").alias("then_ts"), F.col("then.value").alias("then_value"),
        (F.col("now.value") - F.coalesce("then.value", F.lit(0.0))).alias("missed"),
    )


def labour_plan_outcome(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Whether the labour planned for each past quarter was enough for the volume that arrived.

    The plan is what had been saved when the quarter began; later edits don't count. Only readings
    of the planned dates are read. Without a reading on a date, its volume and all that follows from
    it are null.
    """
    entries = read_table(spark, root, "labour_entries").where(
        (F.col("quarter_start") <= ntz_lit(as_of - timedelta(hours=3))) & (F.col("entered_at") <= F.col("quarter_start"))
    )
    labour = LB.saved_labour(entries)
    readings = clean(spark, root).where(F.col("ts") < ntz_lit(today(as_of) + timedelta(days=1)))
    first = entries.agg(F.min("quarter_start")).first()[0]
    if first:
        readings = readings.where(F.col("ts") >= ntz_lit(today(first)))
    volumes = block_volumes(readings).select("site", at_hour(F.col("date"), 3 * F.col("block")).alias("quarter_start"), "volume")
    quarters = labour.select("site", "quarter_start", F.lit(None).cast("int").alias("shift_no"))
    quarters = quarters.join(volumes, ["site", "quarter_start"], "left")
    plan = LB.quarter_plan(quarters, labour, read_table(spark, root, "sites"))
    arrived = F.col("volume").isNotNull()
    return plan.select(
        "site", "quarter_start", F.col("volume").alias("actual_volume"), "planned_hours", "planned_rate",
        *[F.when(arrived, F.col(c)).alias(c) for c in ("required_hours", "throughput", "discrepancy")], "capacity",
        F.when(arrived, F.greatest(F.col("volume") - F.col("capacity"), F.lit(0.0))).alias("unmet"),
    )
