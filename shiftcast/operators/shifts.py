"""The shift calendar and volumes of shifts and quarters measured on forecast curves.

Shifts are 12 hours: day 06-18 and night 18-06, each cut into four 3-hour quarters. A curve is
``(site, ts, value)`` and is read only at exact hours through equi-joins, never by scanning.
Two boundary rules exist and both are kept:

* *before*: ``C(e - 1h) - C(s - 1h)``, the sum of hourly increments stamped ``s .. e - 1``;
* *at*: ``C(e) - C(s)``, read at the boundary hours themselves.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.functions import ntz_lit, plus_hours, weekday_name

SHIFT_HOURS = 12
QUARTER_HOURS = 3


def shift_name(start: Column) -> Column:
    return F.when(F.hour(start) == 18, "night").otherwise("day")


def shift_calendar(sites: DataFrame, as_of: datetime, shifts: int = 5) -> DataFrame:
    """``shifts`` shifts from 18:00 of the run date, four quarters each, generated per site.

    A quarter carries the date, weekday and 3-hour block of its start, so a night's last two
    quarters fall on the next date.
    """
    first = as_of.replace(hour=18, minute=0, second=0, microsecond=0)
    quarters = sites.select(
        "site", F.explode(F.sequence(F.lit(0), F.lit(shifts * 4 - 1))).alias("i")
    )
    shift_start = plus_hours(ntz_lit(first), (F.floor(F.col("i") / 4) * SHIFT_HOURS).cast("int"))
    start = plus_hours(ntz_lit(first), (F.col("i") * QUARTER_HOURS).cast("int"))
    return quarters.select(
        "site",
        F.floor(F.col("i") / 4).cast("int").alias("shift_no"),
        shift_name(shift_start).alias("shift"),
        (F.col("i") % 4).cast("int").alias("quarter"),
        start.alias("start_ts"),
        plus_hours(start, QUARTER_HOURS).alias("end_ts"),
        F.to_date(start).alias("date"),
        weekday_name(F.to_date(start)).alias("weekday"),
        F.floor(F.hour(start) / 3).cast("int").alias("block"),
    )


def next_shift_start(at: datetime) -> tuple[str, datetime]:
    """The shift that comes next at ``at``: today's day shift before 06:00, tonight before
    18:00, otherwise tomorrow's day shift."""
    day = at.replace(hour=0, minute=0, second=0, microsecond=0)
    if at.hour < 6:
        return "day", day + timedelta(hours=6)
    if at.hour < 18:
        return "night", day + timedelta(hours=18)
    return "day", day + timedelta(days=1, hours=6)


def next_shift(sites: DataFrame, times: list[datetime]) -> DataFrame:
    rows = []
    for at in times:
        name, start = next_shift_start(at)
        rows.append(
            F.struct(
                ntz_lit(at).alias("as_of"),
                F.lit(name).alias("shift"),
                ntz_lit(start).alias("start_ts"),
                ntz_lit(start + timedelta(hours=SHIFT_HOURS)).alias("end_ts"),
            )
        )
    return sites.select("site", F.inline(F.array(*rows)))


def upcoming_shifts(calendar: DataFrame, at: datetime, k: int = 3) -> DataFrame:
    """The first ``k`` shifts starting at or after ``at``; the last ``k`` when none do."""
    shifts = calendar.where(F.col("quarter") == 0).select("site", "shift_no", "shift", F.col("start_ts"))
    site_w = Window.partitionBy("site")
    later = F.col("start_ts") >= ntz_lit(at)
    ranked = (
        shifts.withColumn("any_later", F.max(later.cast("int")).over(site_w))
        .withColumn("fwd", F.row_number().over(Window.partitionBy("site", later).orderBy("start_ts")))
        .withColumn("back", F.row_number().over(site_w.orderBy(F.col("start_ts").desc())))
    )
    keep = F.when(F.col("any_later") == 1, later & (F.col("fwd") <= k)).otherwise(F.col("back") <= k)
    chosen = ranked.where(keep)
    return chosen.select(
        "site",
        F.row_number().over(site_w.orderBy("start_ts")).cast("int").alias("rank"),
        "shift_no",
        "shift",
        "start_ts",
    )


def value_at(points: DataFrame, curve: DataFrame, at_col: str, name: str) -> DataFrame:
    """Adds ``name`` (the curve at ``points[at_col]``, 0 if absent) and ``name_found``."""
    c = curve.select("site", F.col("ts").alias(at_col), F.col("value").alias(name))
    joined = points.join(c, ["site", at_col], "left")
    return joined.withColumn(f"{name}_found", F.col(name).isNotNull()).withColumn(
        name, F.coalesce(F.col(name), F.lit(0.0))
    )


def quarter_volumes(calendar: DataFrame, curve: DataFrame, restarts: bool = False) -> DataFrame:
    """Before-boundary volume of each quarter, clipped at 0, and whether both points exist.

    With ``restarts``, a quarter that starts at midnight counts from 0, as the counter does.
    """
    q = calendar.select(
        "site",
        "shift_no",
        "quarter",
        "start_ts",
        "end_ts",
        plus_hours("start_ts", -1).alias("s_at"),
        plus_hours("end_ts", -1).alias("e_at"),
    )
    q = value_at(value_at(q, curve, "s_at", "c_s"), curve, "e_at", "c_e")
    opening = F.when(F.lit(restarts) & (F.hour("start_ts") == 0), F.lit(0.0)).otherwise(F.col("c_s"))
    return q.select(
        "site",
        "shift_no",
        "quarter",
        "start_ts",
        "end_ts",
        F.greatest(F.col("c_e") - opening, F.lit(0.0)).alias("volume"),
        (F.col("c_s_found") & F.col("c_e_found")).alias("complete"),
    )


def closing_volumes(quarters: DataFrame, curves: DataFrame) -> DataFrame:
    """Volume of each quarter on the curve it names, read at whole hours of the quarter's own date.

    ``quarters`` has a ``curve`` name per row and ``curves`` the entries ``(site, curve, pos, ts,
    value)``. The volume is the last hour's value less that of the hour before the start, at least
    0; the counter restarts at midnight, so a quarter starting there counts from 0. A missing point
    counts 0 and makes the quarter incomplete.
    """
    keys = ["site", "curve", "date"]
    first_hour = F.hour("start_ts")
    points = curves.select("site", "curve", F.to_date("ts").alias("date"), "ts", "pos", "value").where(
        F.col("ts") == F.date_trunc("hour", "ts")
    )
    at = F.hour("ts")
    last = F.when(at == first_hour + QUARTER_HOURS - 1, F.col("pos"))
    before = F.when(at == first_hour - 1, F.col("pos"))
    read = quarters.join(points, keys, "left").groupBy("site", "shift_no", "quarter", "start_ts", "curve").agg(
        F.min_by("value", last).alias("close"), F.min_by("value", before).alias("open")
    )
    midnight = first_hour == 0
    opening = F.when(midnight, F.lit(0.0)).otherwise(F.coalesce("open", F.lit(0.0)))
    return read.select(
        "site",
        "shift_no",
        "quarter",
        "start_ts",
        "curve",
        F.greatest(F.coalesce("close", F.lit(0.0)) - opening, F.lit(0.0)).alias("volume"),
        (F.col("close").isNotNull() & (midnight | F.col("open").isNotNull())).alias("complete"),
    )


def outlook_shifts(sites: DataFrame, as_of: datetime, k: int = 4) -> DataFrame:
    """The current shift and the next ``k - 1``: ``(site, position, shift, start_ts)``."""
    day = as_of.replace(hour=0, minute=0, second=0, microsecond=0)
    if 6 <= as_of.hour < 18:
        current = day + timedelta(hours=6)
    elif as_of.hour >= 18:
        current = day + timedelta(hours=18)
    else:
        current = day - timedelta(hours=6)
    starts = [current + timedelta(hours=SHIFT_HOURS * i) for i in range(k)]
    return sites.select(
        "site",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("position"),
                        F.lit("day" if s.hour == 6 else "night").alias("shift"),
                        ntz_lit(s).alias("start_ts"),
                    )
                    for i, s in enumerate(starts)
                ]
            )
        ),
    )


def shift_outlook(shifts: DataFrame, curve: DataFrame) -> DataFrame:
    """Day volume ``C(d,18) - C(d,6)``; night volume ``C(d,23) - C(d,18) + C(d+1,6)``; each also as a
    percentage of the site's largest."""
    d = F.to_date("start_ts")
    pts = shifts.select(
        "*",
        plus_hours(d.cast("timestamp_ntz"), 6).alias("t6"),
        plus_hours(d.cast("timestamp_ntz"), 18).alias("t18"),
        plus_hours(d.cast("timestamp_ntz"), 23).alias("t23"),
        plus_hours(d.cast("timestamp_ntz"), 30).alias("t30"),
    )
    for at, name in (("t6", "c6"), ("t18", "c18"), ("t23", "c23"), ("t30", "c30")):
        pts = value_at(pts, curve, at, name)
    volume = F.when(
        F.col("shift") == "day", F.col("c18") - F.col("c6")
    ).otherwise(F.col("c23") - F.col("c18") + F.col("c30"))
    framed = pts.withColumn("volume", volume).withColumn("largest", F.max("volume").over(Window.partitionBy("site")))
    pct = F.when(F.col("largest") <= 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.col("volume") / F.col("largest"))
    return framed.select("site", "position", "shift", "start_ts", "volume", pct.alias("pct_of_max"))


def hourly_increments(curve: DataFrame) -> DataFrame:
    """Increments of a cumulative curve in time order: the first entry and any midnight entry
    keep their own value; later ones take the difference to the previous entry."""
    w = Window.partitionBy("site").orderBy("ts")
    prev = F.lag("value").over(w)
    inc = F.when(prev.isNull() | (F.hour("ts") == 0), F.col("value")).otherwise(F.col("value") - prev)
    return curve.select("site", "ts", "value", inc.alias("increment"))


def shift_extremes(increments: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Busiest hour (reported if above 0) and slowest hour (reported if below 100) in
    ``[start, end)``; the earliest hour wins ties."""
    inside = increments.where((F.col("ts") >= ntz_lit(start)) & (F.col("ts") < ntz_lit(end)))
    agg = inside.groupBy("site").agg(
        F.min_by(F.struct("ts", "increment"), F.struct(-F.col("increment"), F.col("ts"))).alias("hi"),
        F.min_by(F.struct("ts", "increment"), F.struct(F.col("increment"), F.col("ts"))).alias("lo"),
    )
    busy = F.col("hi.increment") > 0
    slow = F.col("lo.increment") < 100
    return agg.select(
        "site",
        F.when(busy, F.col("hi.ts")).alias("busiest_ts"),
        F.when(busy, F.col("hi.increment")).alias("busiest"),
        F.when(slow, F.col("lo.ts")).alias("slowest_ts"),
        F.when(slow, F.col("lo.increment")).alias("slowest"),
    )


def at_hours(curve: DataFrame, hours: list[int], prefix: str = "c") -> list[Column]:
    """Aggregates reading a curve at hours of day: the first entry in array order, 0 if absent."""
    return [
        F.coalesce(F.min_by("value", F.when(F.hour("ts") == h, F.col("pos"))), F.lit(0.0)).alias(f"{prefix}{h}")
        for h in hours
    ]
