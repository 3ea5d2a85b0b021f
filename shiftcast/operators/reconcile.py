"""Reconciling hourly forecasts with day targets, scale factors and same-day actuals.

Every operator takes its base forecast as a table, so any forecaster can feed it:

* ``raw``: ``(site, ts, y)``, an hourly *increment* forecast, 24 rows per site and day.
* ``levels``: ``(site, ts, b)``, an hourly *level* (cumulative) forecast, 24 rows per site.
* ``targets``: ``(site, target)`` for the day; a null target means "no scaling".
* ``actuals``: the day's clean readings ``(site, ts, workable)`` up to the run time.

Windows are partitioned by ``(site, date)``: a forecast day is 24 rows, whatever the site.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.functions import half_even, half_up

WHOLE_DAY = (Window.unboundedPreceding, Window.unboundedFollowing)


def _day(running: bool = True) -> Window:
    w = Window.partitionBy("site", "date").orderBy("ts")
    if running:
        return w.rowsBetween(Window.unboundedPreceding, 0)
    return w.rowsBetween(*WHOLE_DAY)


def clipped(raw: DataFrame) -> DataFrame:
    """``p(h) = max(0, y(h))`` with ``p(0) = 0``, plus ``date`` and ``hour``; ``B`` is the day's sum."""
    hour = F.hour("ts")
    return (
        raw.withColumn("date", F.to_date("ts"))
        .withColumn("hour", hour)
        .withColumn("p", F.when(hour == 0, F.lit(0.0)).otherwise(F.greatest(F.col("y"), F.lit(0.0))))
        .withColumn("B", F.sum("p").over(_day(False)))
    )


def target_scale(target: Column, total: Column) -> Column:
    """``k = T / B``: 1 when the target is null or the raw day total is 0."""
    return F.when(target.isNull() | (total == 0), F.lit(1.0)).otherwise(target / total)


def hourly_actuals(actuals: DataFrame, pick: str = "first") -> DataFrame:
    """One actual per ``(site, hour_ts)``: the hour's first (or last) reading."""
    agg = F.min_by if pick == "first" else F.max_by
    return actuals.groupBy(
        "site", F.to_date("ts").alias("date"), F.hour("ts").alias("hour")
    ).agg(agg("workable", "ts").alias("actual"))


def baseline_forecast(raw: DataFrame, targets: DataFrame) -> DataFrame:
    """``C(h) = even(running sum of k * p)``, closing at the target when ``B > 0``; no actuals."""
    scaled = clipped(raw).join(targets.select("site", "target"), "site", "left")
    k = target_scale(F.col("target"), F.col("B"))
    return scaled.select(
        "site", "ts", half_even(F.sum(k * F.col("p")).over(_day()), 0).alias("value")
    )


def _with_actuals(frame: DataFrame, actuals: DataFrame, pick: str = "first") -> DataFrame:
    """Adds ``actual`` (this hour), ``carried`` (last actual so far, 0 before the first),
    ``L`` (last hour with an actual, -1 if none) and ``C_L`` (the actual at ``L``)."""
    acts = hourly_actuals(actuals, pick)
    joined = frame.join(acts, ["site", "date", "hour"], "left")
    return (
        joined.withColumn(
            "carried", F.coalesce(F.last("actual", ignorenulls=True).over(_day()), F.lit(0.0))
        )
        .withColumn("L", F.coalesce(F.max(F.when(F.col("actual").isNotNull(), F.col("hour"))).over(_day(False)), F.lit(-1)))
        .withColumn("C_L", F.coalesce(F.max_by("actual", F.when(F.col("actual").isNotNull(), F.col("hour"))).over(_day(False)), F.lit(0.0)))
    )


def nowcast(raw: DataFrame, targets: DataFrame, actuals: DataFrame) -> DataFrame:
    """Actuals up to the last reading hour ``L``, then ``C(L) + running sum of k * p`` after it.

    Clipped at 0 and rounded half to even. It need not close at the target.
    """
    scaled = clipped(raw).join(targets.select("site", "target"), "site", "left")
    scaled = scaled.withColumn("kp", target_scale(F.col("target"), F.col("B")) * F.col("p"))
    framed = _with_actuals(scaled, actuals, "first")
    after = F.col("hour") > F.col("L")
    ahead = F.sum(F.when(after, F.col("kp")).otherwise(F.lit(0.0))).over(_day())
    value = F.when(after, F.col("C_L") + ahead).otherwise(F.col("carried"))
    return framed.select(
        "site",
        "ts",
        half_even(F.greatest(value, F.lit(0.0)), 0).alias("value"),
        (~after).alias("actual"),
    )


def next_day_forecast(raw: DataFrame, targets: DataFrame, scaling: DataFrame) -> DataFrame:
    """Day total ``G = 0.7 B + 0.3 T n``; ``C(h) = even(running sum of p G / B)``; zeros if ``B = 0``.

    ``T`` is the run day's target (0 if missing) and ``n`` the next-day scale (1 if missing).
    """
    joined = (
        clipped(raw)
        .join(targets.select("site", "target"), "site", "left")
        .join(scaling.select("site", "next_scale"), "site", "left")
    )
    t = F.coalesce(F.col("target"), F.lit(0.0))
    n = F.coalesce(F.col("next_scale"), F.lit(1.0))
    g = F.lit(0.7) * F.col("B") + F.lit(0.3) * t * n
    step = F.when(F.col("B") == 0, F.lit(0.0)).otherwise(F.col("p") * g / F.col("B"))
    return joined.select("site", "ts", half_even(F.sum(step).over(_day()), 0).alias("value"))


def rest_of_day(raw: DataFrame, actuals: DataFrame, as_of: datetime) -> DataFrame:
    """Today from the run hour: the hour's last reading up to the last reading hour ``L``, then
    ``even(actual(L) + running sum of unscaled p)`` from ``L + 1``."""
    framed = _with_actuals(clipped(raw), actuals, "last")
    after = F.col("hour") > F.col("L")
    ahead = F.sum(F.when(after, F.col("p")).otherwise(F.lit(0.0))).over(_day())
    value = F.when(after, half_even(F.col("C_L") + ahead, 0)).otherwise(F.col("actual"))
    return framed.where(F.col("hour") >= as_of.hour).select("site", "ts", value.alias("value"))


def anchor_to_actuals(forecast: DataFrame, actuals: DataFrame) -> DataFrame:
    """Pull a cumulative forecast onto the actuals.

    Up to the last hour ``m`` with an actual: the actual where there is one, else the forecast.
    After it: ``half_up(forecast + d)`` with ``d = actual(m) - forecast(m)``; not clipped.
    """
    frame = forecast.withColumn("date", F.to_date("ts")).withColumn("hour", F.hour("ts"))
    framed = _with_actuals(frame, actuals, "last")
    d = F.max_by(F.col("actual") - F.col("value"), F.when(F.col("actual").isNotNull(), F.col("hour"))).over(_day(False))
    after = F.col("hour") > F.col("L")
    anchored = (
        F.when(after, half_up(F.col("value") + d))
        .otherwise(F.coalesce(F.col("actual"), F.col("value")))
    )
    return framed.select("site", "ts", F.when(F.col("L") < 0, F.col("value")).otherwise(anchored).alias("value"))


# Level blends ------------------------------------------------------------------------------


def _level_frame(levels: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds ``k = T / b(23)`` (1 if the target is null or ``b(23)`` is 0)."""
    frame = (
        levels.withColumn("date", F.to_date("ts"))
        .withColumn("hour", F.hour("ts"))
        .join(targets.select("site", "target"), "site", "left")
    )
    b23 = F.max(F.when(F.col("hour") == 23, F.col("b"))).over(_day(False))
    return frame.withColumn("k", target_scale(F.col("target"), b23))


def weighted_nowcast(levels: DataFrame, targets: DataFrame, actuals: DataFrame, slopes: DataFrame) -> DataFrame:
    """Actuals up to ``L``; then ``w1 b + w2 b k + w3 (b + slope (h - L))``.

    Weights are 0.5, 0.3, 0.2 before 18:00 and 0.4, 0.35, 0.25 after. Clipped at 0, rounded.
    """
    frame = _level_frame(levels, targets).join(slopes.select("site", "slope"), "site", "left")
    framed = _with_actuals(frame, actuals, "first")
    early = F.col("hour") < 18
    w1 = F.when(early, 0.5).otherwise(0.4)
    w2 = F.when(early, 0.3).otherwise(0.35)
    w3 = F.when(early, 0.2).otherwise(0.25)
    b = F.col("b")
    slope = F.coalesce(F.col("slope"), F.lit(0.0))
    blend = w1 * b + w2 * b * F.col("k") + w3 * (b + slope * (F.col("hour") - F.col("L")))
    value = F.when(F.col("hour") > F.col("L"), blend).otherwise(F.col("carried"))
    return framed.select("site", "ts", half_even(F.greatest(value, F.lit(0.0)), 0).alias("value"))


def weighted_baseline(levels: DataFrame, targets: DataFrame) -> DataFrame:
    """``(1 - w) b + w b k`` with ``w`` 0.3 before 12:00, 0.4 before 18:00, then 0.5."""
    frame = _level_frame(levels, targets)
    h = F.col("hour")
    w = F.when(h < 12, 0.3).when(h < 18, 0.4).otherwise(0.5)
    value = (F.lit(1.0) - w) * F.col("b") + w * F.col("b") * F.col("k")
    return frame.select("site", "ts", half_even(F.greatest(value, F.lit(0.0)), 0).alias("value"))


def _factor(hour: Column) -> Column:
    return F.coalesce(F.try_element_at(F.col("factors"), hour + F.lit(1)), F.lit(1.0))


def rolling_level_forecast(levels: DataFrame, scaling: DataFrame, as_of: datetime, hours: int = 48) -> DataFrame:
    """``hours`` rows from the run hour: ``max(0, even(b(h) f(h) d))``, 0 at midnight.

    ``b(h)`` repeats the same daily level curve; ``d`` is 1 on the run date and 0.95 after.
    """
    start = as_of.replace(minute=0, second=0, microsecond=0)
    by_hour = levels.select("site", F.hour("ts").alias("hour"), "b")
    per_site = by_hour.groupBy("site").agg(F.map_from_entries(F.collect_list(F.struct("hour", "b"))).alias("curve"))
    grid = per_site.select(
        "site",
        "curve",
        F.explode(
            F.sequence(F.lit(0), F.lit(hours - 1))
        ).alias("step"),
    ).withColumn("ts", F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("step")))
    framed = grid.join(scaling.select("site", "factors"), "site", "left")
    hour = F.hour("ts")
    damp = F.when(F.to_date("ts") == F.lit(start.date()), F.lit(1.0)).otherwise(F.lit(0.95))
    b = F.element_at(F.col("curve"), hour)
    value = F.when(hour == 0, F.lit(0.0)).otherwise(F.greatest(half_even(b * _factor(hour) * damp, 0), F.lit(0.0)))
    return framed.select("site", "ts", value.alias("value"))


def rebased_next_day(levels: DataFrame, scaling: DataFrame) -> DataFrame:
    """``a(h) = max(0, even(b(h) f(h)))``, then ``max(0, a(h) - a(0))`` so the day starts at 0."""
    frame = levels.withColumn("date", F.to_date("ts")).join(scaling.select("site", "factors"), "site", "left")
    a = F.greatest(half_even(F.col("b") * _factor(F.hour("ts")), 0), F.lit(0.0))
    framed = frame.withColumn("a", a)
    a0 = F.first("a").over(_day(False))
    return framed.select("site", "ts", F.greatest(F.col("a") - a0, F.lit(0.0)).alias("value"))


def same_day_slope(actuals: DataFrame, sites: DataFrame) -> DataFrame:
    """``(last - first) / (n - 1)`` of today's readings in time order; 0 with fewer than two."""
    stats = actuals.groupBy("site").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max_by("workable", "ts").alias("last"),
        F.min_by("workable", "ts").alias("first"),
    )
    return sites.join(stats, "site", "left").select(
        "site",
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        F.when(F.col("readings") >= 2, (F.col("last") - F.col("first")) / (F.col("readings") - 1))
        .otherwise(F.lit(0.0))
        .alias("slope"),
    )
