"""From a cumulative daily counter to increments, hourly series and as-of levels.

The counter resets at local midnight. Windows over single readings span one hour of a site, or its day
where the readings are dealt by site and date; those over a site's history run on hourly rows, whose
number is bounded by the time span, not by the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.functions import at_hour, hour_floor, plus_hours


def with_previous(clean: DataFrame) -> DataFrame:
    """``clean`` with its ``date`` and ``previous``: the day's reading before, null for the first.

    One day of a dense feed can be too much for one task, so readings are ordered within their hour
    only. An hour's first reading looks back to the last one of the day's earlier hours, taken from
    one row per hour. Both sides read the same clean rows under a key that is never null, so Spark
    cleans the feed once and readings without a site keep their order too.
    """
    timed = clean.withColumns({"date": F.to_date("ts"), "hour_ts": hour_floor("ts"), "feed": F.coalesce("site", F.lit(""))})
    lasts = timed.groupBy("feed", "date", "hour_ts").agg(F.max_by("workable", "ts").alias("last"))
    earlier = lasts.select(
        "feed", "hour_ts", F.lag("last").over(Window.partitionBy("feed", "date").orderBy("hour_ts")).alias("earlier")
    )
    within = F.lag("workable").over(Window.partitionBy("feed", "hour_ts").orderBy("ts"))
    return (
        timed.join(earlier, ["feed", "hour_ts"], "left")
        .withColumn("previous", F.coalesce(within, F.col("earlier")))
        .drop("feed", "hour_ts", "earlier")
    )


def with_increments(clean: DataFrame) -> DataFrame:
    """``clean`` with its ``date`` and ``increment``, see ``counter_increments``."""
    # ``greatest`` skips nulls, so the day's first reading counts 0.
    rise = F.greatest(F.col("workable") - F.col("previous"), F.lit(0.0))
    return with_previous(clean).withColumn("increment", rise).drop("previous")


def counter_increments(clean: DataFrame) -> DataFrame:
    """``max(0, workable - previous workable)`` within each day; the day's first reading counts 0.

    After a gap the whole rise lands on the next reading; after a dip the rise counts from the dip.
    """
    return with_increments(clean).select("site", "date", "ts", "workable", "increment")


def curve_increments(clean: DataFrame) -> DataFrame:
    """``workable - previous workable`` within each day, unclipped; the first reading keeps its value.

    A day's increments sum to its last value, which is what period volumes need.
    """
    increment = F.col("workable") - F.coalesce("previous", F.lit(0.0))
    return with_previous(clean).select("site", "date", "ts", increment.alias("increment"))


def site_hour_grid(hourly: DataFrame) -> DataFrame:
    """Every whole hour from each site's first hour to its last, as ``(site, hour_ts)``.

    ``hourly`` is already reduced to ``(site, hour_ts)`` rows, so the span is taken from the
    same aggregation the series joins, and the feed is read once.
    """
    span = hourly.groupBy("site").agg(F.min("hour_ts").alias("first_hour"), F.max("hour_ts").alias("last_hour"))
    return span.select(
        "site",
        F.explode(F.sequence("first_hour", "last_hour", F.expr("INTERVAL 1 HOUR"))).alias("hour_ts"),
    )


def resample_increments(increments: DataFrame) -> DataFrame:
    """Hourly increment series on a full grid per site; an hour without readings is 0.

    Off-hour readings are summed into their hour, so the site total is preserved.
    """
    hourly = increments.groupBy("site", hour_floor("ts").alias("hour_ts")).agg(
        F.sum("increment").alias("increment")
    )
    return (
        site_hour_grid(hourly)
        .join(hourly, ["site", "hour_ts"], "left")
        .select("site", "hour_ts", F.coalesce("increment", F.lit(0.0)).alias("increment"))
    )


def day_increments(days: DataFrame) -> DataFrame:
    """``days``, clean readings dealt by site and ``date``, with their ``counter_increments``.

    A site's date lies in one task already, so its readings are ordered there without another shuffle.
    """
    before = F.lag("workable").over(Window.partitionBy("site", "date").orderBy("ts"))
    # ``greatest`` skips nulls, so the day's first reading counts 0.
    return days.withColumn("increment", F.greatest(F.col("workable") - before, F.lit(0.0)))


def hour_summaries(days: DataFrame) -> DataFrame:
    """One row per site and hour with readings: the sum of its ``counter_increments``, its earliest
    reading and its last value.

    ``days`` are clean readings with their ``date``. All of it stays within a site's date, so readings
    dealt by site and date are not shuffled again.
    """
    return day_increments(days).groupBy("site", "date", hour_floor("ts").alias("hour_ts")).agg(
        F.sum("increment").alias("increment"),
        F.min("ts").alias("first_ts"),
        F.min_by("workable", "ts").alias("first"),
        F.max_by("workable", "ts").alias("last"),
    )


def every_hour(hours: DataFrame, value: str, carry: bool = False) -> DataFrame:
    """``(site, hour_ts, value)`` for every whole hour from a site's first to its last. An hour that
    ``hours`` lacks has 0, or with ``carry`` the value before it.

    An hour is followed by the empty ones up to the next, so no grid is built and joined.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    following = F.lead("hour_ts").over(Window.partitionBy("site").orderBy("hour_ts"))
    until = F.coalesce(following - hour, F.col("hour_ts"))
    filled = hours.select("site", "hour_ts", value, until.alias("until")).select(
        "site", value, F.posexplode(F.sequence("hour_ts", "until", hour)).alias("place", "hour_ts")
    )
    kept = F.col(value) if carry else F.when(F.col("place") == 0, F.col(value)).otherwise(F.lit(0.0))
    return filled.select("site", "hour_ts", kept.alias(value))


def hour_runs(days: DataFrame, value: str, carry: bool = False) -> DataFrame:
    """The series of ``every_hour`` in runs, ``(site, hour_ts, value)``: the values of successive hours as an
    array that starts at ``hour_ts``.

    ``days`` are readings dealt by site and ``date``. An hour has the sum of ``value``, or with ``carry`` its
    mean. Each date with readings starts a run that lasts until the next one, so a site's history is
    put in order by its dates, not by its hours.
    """
    hour, total = F.hour("ts"), F.avg if carry else F.sum
    per_day = days.groupBy("site", "date").agg(
        F.min(hour).alias("first"), F.max(hour).alias("last"),
        *[total(F.when(hour == h, F.col(value))).alias(f"h{h}") for h in range(24)],
    )
    before = [[f"h{i}" for i in range(h, -1, -1)] if carry else [f"h{h}"] for h in range(24)]
    start = at_hour("date", F.col("first"))
    days_apart = per_day.select(
        "site", start.alias("hour_ts"), "first", "last", F.array(*[F.coalesce(*hours, F.lit(0.0)) for hours in before]).alias(value),
        F.lead(start).over(Window.partitionBy("site").orderBy("date")).alias("following"),
    )
    hours = F.coalesce(F.timestamp_diff("HOUR", "hour_ts", "following").cast("int"), F.col("last") - F.col("first") + 1)
    midnight = F.lit(24) - F.col("first")
    rest = F.array_repeat(F.element_at(value, 24) if carry else F.lit(0.0), F.greatest(hours - midnight, F.lit(0)))
    run = F.concat(F.slice(value, F.col("first") + 1, F.least(hours, midnight)), rest)
    return days_apart.select("site", "hour_ts", run.alias(value))


def run_hours(runs: DataFrame, value: str) -> DataFrame:
    """``hour_runs`` with a row for each hour."""
    hours = runs.select("site", F.col("hour_ts").alias("start"), F.posexplode(value).alias("place", value))
    return hours.select("site", plus_hours("start", F.col("place")).alias("hour_ts"), value)


def reading_gaps(clean: DataFrame) -> DataFrame:
    """Unbroken runs of hours without a reading between each site's first and last reading.

    ``caught_up`` is the increment of the first reading after the gap. The window runs over the
    hours that have readings, so its size is set by the time span, not by the feed.
    """
    hourly = counter_increments(clean).groupBy("site", hour_floor("ts").alias("gap_end")).agg(
        F.min_by("increment", "ts").alias("caught_up")
    )
    hour = F.expr("INTERVAL 1 HOUR")
    before = F.lag("gap_end").over(Window.partitionBy("site").orderBy("gap_end"))
    gaps = hourly.withColumn("gap_start", before + hour).where(F.col("gap_start") < F.col("gap_end"))
    hours = F.timestamp_diff("HOUR", F.col("gap_start"), F.col("gap_end"))
    return gaps.select("site", "gap_start", "gap_end", hours.cast("bigint").alias("hours"), "caught_up")


def resample_levels(clean: DataFrame) -> DataFrame:
    """Hourly mean level per site on a full grid; empty hours carry the previous level, across midnight.

    The fill window runs over the per-site hourly grid, whose size is set by the time span.
    """
    hourly = clean.groupBy("site", hour_floor("ts").alias("hour_ts")).agg(
        F.avg("workable").alias("mean_level")
    )
    fill = Window.partitionBy("site").orderBy("hour_ts").rowsBetween(Window.unboundedPreceding, 0)
    return (
        site_hour_grid(hourly)
        .join(hourly, ["site", "hour_ts"], "left")
        .select(
            "site",
            "hour_ts",
            F.last("mean_level", ignorenulls=True).over(fill).alias("level"),
            F.col("mean_level").isNull().alias("filled"),
        )
    )


def boundary_levels(clean: DataFrame, width: int = 1) -> DataFrame:
    """As-of levels at the day's boundaries ``0, width, 2*width, ... 24`` hours.

    ``level`` at boundary ``k`` is the last reading of the same date strictly before it, else 0.
    One aggregation per ``(site, date)`` keeps the last reading of every slot, then each boundary
    takes the nearest earlier slot that has one. Returns ``(site, date, boundary, level)`` with
    ``boundary`` counted in slots.
    """
    slots = 24 // width
    slot = F.floor(F.hour("ts") / F.lit(width))
    lasts = [
        F.max_by("workable", F.when(slot == i, F.col("ts"))).alias(f"s{i}") for i in range(slots)
    ]
    per_day = clean.groupBy("site", F.to_date("ts").alias("date")).agg(*lasts)
    levels = [F.lit(0.0)]
    for k in range(1, slots + 1):
        levels.append(F.coalesce(*[F.col(f"s{i}") for i in reversed(range(k))], F.lit(0.0)))
    return per_day.select(
        "site",
        "date",
        F.inline(
            F.array(*[F.struct(F.lit(k).alias("boundary"), lvl.alias("level")) for k, lvl in enumerate(levels)])
        ),
    )


def value_before(clean: DataFrame) -> DataFrame:
    """Last reading strictly before each hourly boundary 0..24 of each day, else 0."""
    return boundary_levels(clean, 1).select(
        "site", "date", F.col("boundary").alias("boundary_hour"), F.col("level").alias("value")
    )


def interval_volume(increments: DataFrame, intervals: DataFrame) -> DataFrame:
    """Volume of ``[start_ts, end_ts)`` intervals from per-reading increments.

    Interval join as an equi-join: each interval is expanded to the hours it touches and meets the
    increments on ``(site, hour_ts)``; the exact bounds then decide, so an interval may start or end
    within an hour. It may cross midnight. An interval with no increments has volume 0.
    """
    timed = increments.select(F.col("site").alias("of_site"), hour_floor("ts").alias("of_hour"), "ts", "increment")
    last = F.col("end_ts") - F.expr("INTERVAL 1 SECOND")
    hours = intervals.select(
        "site",
        "start_ts",
        "end_ts",
        F.explode(F.sequence(hour_floor("start_ts"), hour_floor(last), F.expr("INTERVAL 1 HOUR"))).alias("hour_ts"),
    )
    inside = (
        (F.col("site") == F.col("of_site")) & (F.col("hour_ts") == F.col("of_hour"))
        & (F.col("ts") >= F.col("start_ts")) & (F.col("ts") < F.col("end_ts"))
    )
    return (
        hours.join(timed, inside, "left")
        .groupBy("site", "start_ts", "end_ts")
        .agg(F.coalesce(F.sum("increment"), F.lit(0.0)).alias("volume"))
    )
