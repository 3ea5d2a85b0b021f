"""Jobs over published snapshots: loading, choosing the newest valid one, and the dashboard
figures read from it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftcast.operators import shifts as SH
from shiftcast.plans.common import RUN_AS_OF
from shiftcast.session import materialize
from shiftcast.sources import snapshots as SN
from shiftcast.sources.tables import read_table


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_docs")


def load_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document with defaults filled and its strict, basic and staffing validity."""
    return SN.load_snapshots(_docs(spark, root)).drop("stored_at")


def valid_snapshots(spark: SparkSession, root: str, level: str = "strict") -> DataFrame:
    return SN.valid_snapshots(_docs(spark, root), level)


def latest_snapshot(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF, level: str = "strict") -> DataFrame:
    """Per site, the newest valid document among the last 48 hourly slots."""
    return SN.latest_documents(_docs(spark, root), as_of, level).drop("v")


def snapshot_for_day(spark: SparkSession, root: str) -> DataFrame:
    return SN.snapshot_for_day(SN.load_snapshots(_docs(spark, root)))


def chosen(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF, level: str = "strict") -> DataFrame:
    """Each site's newest valid document, parsed: ``(site, doc_id, run_date, run_hour, v)``.

    One row per site, stored once: a job takes all its curves and figures from it, so the document
    store is read and parsed a single time.
    """
    return materialize(SN.latest_documents(_docs(spark, root), as_of, level))


def extended_curve(documents: DataFrame) -> DataFrame:
    """The 48-hour curve of each chosen document, one entry per time (first in array order)."""
    return SN.first_per_time(SN.curve(documents, "extended"))


def _closes(parsed: DataFrame) -> DataFrame:
    """Closing and opening values of the day curves, by their latest and earliest ``Time``."""
    def close(name: str, fn) -> DataFrame:
        entries = SN.curve(parsed, name)
        return entries.groupBy("site").agg(fn("value", "ts").alias(name))

    out = parsed.select("site", SN.number("$.current_day.target").alias("target"))
    for name in ("nowcast", "baseline", "next_day"):
        out = out.join(close(name, F.max_by).withColumnRenamed(name, f"{name}_close"), "site", "left")
    return out.join(close("next_day", F.min_by).withColumnRenamed("next_day", "next_open"), "site", "left")


def end_of_day_summary(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Closing values of today's nowcast and baseline and of tomorrow, the target, tomorrow's rise."""
    return _closes(chosen(spark, root, as_of)).select(
        "site",
        "nowcast_close",
        "baseline_close",
        F.col("next_day_close").alias("next_close"),
        "target",
        (F.col("next_day_close") - F.col("next_open")).alias("next_rise"),
    )


def _deviation(close: str) -> F.Column:
    t = F.col("target")
    return (
        F.when(F.col(close).isNull(), F.lit(None).cast("double"))
        .when(t.isNull() | (t <= 0), F.lit(0.0))
        .otherwise(F.lit(100.0) * (F.col(close) - t) / t)
    )


def target_deviation(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    summary = end_of_day_summary(spark, root, as_of)
    return summary.select(
        "site", "target", _deviation("baseline_close").alias("baseline_dev"), _deviation("nowcast_close").alias("nowcast_dev")
    )


def dashboard_kpis(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Target, baseline close, deviation, current backlog and multi-unit share per site."""
    parsed = chosen(spark, root, as_of)
    baseline = SN.curve(parsed, "baseline").groupBy("site").agg(F.max_by("value", "pos").alias("baseline_close"))
    target = F.coalesce(SN.number("$.current_day.target"), F.lit(1.0))
    base = parsed.select(
        "site",
        "doc_id",
        target.alias("target"),
        (
            SN.last_number("$.ledger.metrics.backlog_a", 0.0) + SN.last_number("$.ledger.metrics.backlog_b", 0.0)
        ).alias("backlog"),
        SN.last_number("$.ledger.metrics.multi_target", 0.0).alias("multi_last"),
    )
    t = F.col("target")
    joined = base.join(baseline, "site", "left")
    deviation = (
        F.when((t <= 0) | F.col("baseline_close").isNull(), F.lit(0.0))
        .otherwise(F.lit(100.0) * (F.col("baseline_close") - t) / t)
    )
    return joined.select(
        "site",
        "doc_id",
        "target",
        "baseline_close",
        deviation.alias("deviation_pct"),
        "backlog",
        F.when(t == 0, F.lit(0.0)).otherwise(F.col("multi_last") / t).alias("multi_share"),
    )


def network_report(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Dashboard figures summed over each region and over the network, with the silent sites counted.

    Targets and closes count only for sites that have a forecast close, so that the deviation
    compares like with like; it comes from the sums and is not a mean of the sites' deviations.
    """
    sites = read_table(spark, root, "sites").where("site IS NOT NULL").select("site", "region").distinct()
    figures = dashboard_kpis(spark, root, as_of).select("site", "doc_id", "target", "baseline_close", "backlog")
    closed = F.when(F.col("baseline_close").isNotNull(), F.col("target"))
    sums = (
        sites.join(figures, "site", "left")
        .rollup("region")
        .agg(
            F.when(F.grouping("region") == 1, "network").otherwise("region").alias("level"),
            F.count(F.lit(1)).alias("sites"),
            F.count_if(F.col("doc_id").isNull()).alias("silent"),
            F.coalesce(F.sum(closed), F.lit(0.0)).alias("target"),
            F.coalesce(F.sum("baseline_close"), F.lit(0.0)).alias("forecast_close"),
            F.coalesce(F.sum("backlog"), F.lit(0.0)).alias("backlog"),
        )
    )
    gap = F.lit(100.0) * (F.col("forecast_close") - F.col("target")) / F.col("target")
    deviation = F.when(F.col("target") > 0, gap).otherwise(F.lit(0.0))
    return sums.select(
        "level", "region", "sites", "silent", "target", "forecast_close", deviation.alias("deviation_pct"), "backlog"
    )


def comparison_curves(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Actual, nowcast, baseline, tomorrow, prior year and shipped by hour of the chosen day."""
    parsed = chosen(spark, root, as_of).withColumn("day", SN.text("$.current_day.date").try_cast("date"))
    hours = parsed.select("site", "doc_id", "day", "v", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    days = parsed.select("site", "day")

    def exact(name: str) -> DataFrame:
        entries = SN.curve(parsed, name).join(days, "site")
        return (
            entries.where(F.to_date("ts") == F.col("day"))
            .groupBy("site", F.hour("ts").alias("hour"))
            .agg(F.min_by("value", "pos").alias(name))
        )

    def by_hour(name: str, alias: str) -> DataFrame:
        entries = SN.curve(parsed, name)
        return entries.groupBy("site", F.hour("ts").alias("hour")).agg(F.min_by("value", "pos").alias(alias))

    out = hours
    for name in ("actuals", "nowcast", "baseline"):
        out = out.join(exact(name), ["site", "hour"], "left")
    out = out.join(by_hour("next_day", "next_day"), ["site", "hour"], "left")
    out = out.join(by_hour("prior_year", "prior_year"), ["site", "hour"], "left")
    labels = F.try_variant_get(F.col("v"), "$.ledger.time_points", "array<string>")
    shipped_all = SN.numbers("$.ledger.metrics.shipped")
    position = F.array_position(labels, F.format_string("%02d:00", F.col("hour")))
    shipped = F.when(position > 0, F.try_element_at(shipped_all, position.cast("int")))
    return out.select(
        "site",
        "hour",
        F.col("actuals").alias("actual"),
        "nowcast",
        "baseline",
        "next_day",
        "prior_year",
        F.when(shipped != 0, shipped).alias("shipped"),
    )


def split_horizon(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Each hour of the 48-hour curve labelled today, tomorrow or later against the run date."""
    documents = chosen(spark, root, as_of)
    curve, runs = extended_curve(documents), documents.select("site", "run_date")
    days = F.datediff(F.to_date("ts"), F.col("run_date"))
    return curve.join(runs, "site").select(
        "site",
        "ts",
        "value",
        F.when(days == 0, "today").when(days == 1, "tomorrow").otherwise("later").alias("horizon"),
    )


def horizon_summary(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """First and last time of the 48-hour curve, its last value and the sum of its increments.

    The counter resets daily, so an entry at midnight counts its own value.
    """
    curve = split_horizon(spark, root, as_of)
    w = Window.partitionBy("site").orderBy("ts")
    prev = F.lag("value").over(w)
    inc = F.when(prev.isNull(), F.lit(0.0)).when(F.hour("ts") == 0, F.col("value")).otherwise(F.col("value") - prev)
    return curve.withColumn("inc", inc).groupBy("site").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max_by("value", "ts").alias("last_value"),
        F.sum("inc").alias("increment_sum"),
    )


def day_shift_metrics(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Day-shift volumes at the 06, 12 and 18 boundaries for today and tomorrow, with progress."""
    parsed = chosen(spark, root, as_of)
    today_c = SN.curve(parsed, "baseline").groupBy("site").agg(*SH.at_hours(SN.curve(parsed, "baseline"), [6, 12, 18]))
    tomorrow_c = SN.curve(parsed, "next_day").groupBy("site").agg(*SH.at_hours(SN.curve(parsed, "next_day"), [6, 12, 18]))
    actual_last = SN.curve(parsed, "actuals").groupBy("site").agg(F.max_by("value", "pos").alias("last_actual"))
    sites = parsed.select("site")

    def metrics(frame: DataFrame, day: str, progress) -> DataFrame:
        c = {h: F.coalesce(F.col(f"c{h}"), F.lit(0.0)) for h in (6, 12, 18)}
        return frame.select(
            "site",
            F.lit(day).alias("day"),
            (c[12] - c[6]).alias("first_half"),
            (c[18] - c[12]).alias("second_half"),
            (c[18] - c[6]).alias("total"),
            progress.alias("progress"),
        )

    t = sites.join(today_c, "site", "left").join(actual_last, "site", "left")
    progress = F.when(
        F.col("last_actual").isNotNull(), F.col("last_actual") - F.coalesce(F.col("c6"), F.lit(0.0))
    ).otherwise(F.lit(0.0))
    m = sites.join(tomorrow_c, "site", "left")
    return metrics(t, "today", progress).unionByName(metrics(m, "tomorrow", F.lit(None).cast("double")))


def night_shift_metrics(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Tonight: ``C(23) - C(18)`` of today's nowcast plus ``C(6) - C(0)`` of tomorrow's forecast."""
    parsed = chosen(spark, root, as_of)
    now = SN.curve(parsed, "nowcast")
    nxt = SN.curve(parsed, "next_day")
    sites = parsed.select("site")
    a = now.groupBy("site").agg(*SH.at_hours(now, [18, 23]))
    b = nxt.groupBy("site").agg(*SH.at_hours(nxt, [0, 6]))
    joined = sites.join(a, "site", "left").join(b, "site", "left")

    def c(h):
        return F.coalesce(F.col(f"c{h}"), F.lit(0.0))

    evening = c(23) - c(18)
    early = c(6) - c(0)
    return joined.select("site", evening.alias("evening"), early.alias("early"), (evening + early).alias("total"))
