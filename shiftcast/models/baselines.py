"""Simple forecasters that need no fitting library.

* ``week_ago_increments``: the same hour one week earlier, the stand-in raw forecast.
* ``week_ago_levels``: the counter level of the same hour one week earlier.
* ``calendar_baseline``: mean of the (weekday, hour) and (month, hour) averages of history.
* ``seasonal_autoregression``: each hour regressed on the same hour a day earlier.
* ``rolling_origin_autoregression``: the same regression re-fitted at many origins at once.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.functions import at_hour, hour_floor, ntz_lit
from shiftcast.operators.increments import counter_increments
from shiftcast.sources.readings import usable


def _day_bounds(day: date):
    start = datetime(day.year, day.month, day.day)
    return start, start + timedelta(days=1)


def _hours_of(frame: DataFrame, day: date) -> DataFrame:
    """24 rows ``(site, hour, ts)`` of ``day`` for each site of ``frame``."""
    return frame.select(
        "site", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    ).withColumn("ts", at_hour(F.lit(day), F.col("hour")))


def week_ago_increments(raw: DataFrame, clean: DataFrame, day: date, lag_days: int = 7) -> DataFrame:
    """``y(h)`` for ``day``: the hourly increment at the same hour ``lag_days`` earlier.

    Sites are those whose hourly series covers the earlier date (first to last reading); an hour
    with no increment there is 0. Only the earlier date's readings are differenced.
    """
    source_day = day - timedelta(days=lag_days)
    start, end = _day_bounds(source_day)
    # The explicit non-null site keeps this span's plan identical wherever it is used, so a job
    # that needs several days shares one scan of the history.
    span = raw.where(usable() & F.col("site").isNotNull()).groupBy("site").agg(
        hour_floor(F.min("ts")).alias("first_hour"), hour_floor(F.max("ts")).alias("last_hour")
    )
    covering = span.where((F.col("first_hour") < ntz_lit(end)) & (F.col("last_hour") >= ntz_lit(start)))
    day_readings = clean.where((F.col("ts") >= ntz_lit(start)) & (F.col("ts") < ntz_lit(end)))
    hourly = counter_increments(day_readings).groupBy("site", F.hour("ts").alias("hour")).agg(
        F.sum("increment").alias("inc")
    )
    return (
        _hours_of(covering, day)
        .join(hourly, ["site", "hour"], "left")
        .select("site", "ts", F.coalesce("inc", F.lit(0.0)).alias("y"))
    )


def week_ago_levels(clean: DataFrame, day: date, lag_days: int = 7) -> DataFrame:
    """``b(h)`` for ``day``: the mean level of the same hour ``lag_days`` earlier, carried
    forward over empty hours and 0 before the first; sites with readings on that date."""
    source_day = day - timedelta(days=lag_days)
    start, end = _day_bounds(source_day)
    readings = clean.where((F.col("ts") >= ntz_lit(start)) & (F.col("ts") < ntz_lit(end)))
    hourly = readings.groupBy("site", F.hour("ts").alias("hour")).agg(F.avg("workable").alias("mean_level"))
    sites = hourly.select("site").distinct()
    fill = Window.partitionBy("site").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return (
        _hours_of(sites, day)
        .join(hourly, ["site", "hour"], "left")
        .select(
            "site",
            "ts",
            F.coalesce(F.last("mean_level", ignorenulls=True).over(fill), F.lit(0.0)).alias("b"),
        )
    )


def _calendar_means(history: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    hist = history.select(
        *keys,
        F.weekday("hour_ts").alias("weekday"),
        F.month("hour_ts").alias("month"),
        F.hour("hour_ts").alias("hour"),
        "increment",
    )
    weekday_avg = hist.groupBy(*keys, "weekday", "hour").agg(F.avg("increment").alias("weekday_avg"))
    month_avg = hist.groupBy(*keys, "month", "hour").agg(F.avg("increment").alias("month_avg"))
    return weekday_avg, month_avg


def _blend(weekday_avg, month_avg):
    both = weekday_avg.isNotNull() & month_avg.isNotNull()
    return F.when(both, (weekday_avg + month_avg) / F.lit(2.0)).otherwise(F.coalesce(weekday_avg, month_avg))


def calendar_baseline(hourly: DataFrame, days: list[date], origin: datetime) -> DataFrame:
    """Hourly increment forecast for ``days`` from history before ``origin``.

    ``y`` is the mean of the site's (weekday, hour) average and (month, hour) average, whichever
    exist; null if neither. One row per hour of each day for every site with history.
    """
    history = hourly.where(F.col("hour_ts") < ntz_lit(origin))
    weekday_avg, month_avg = _calendar_means(history, ["site"])
    sites = history.select("site").distinct()
    grid = sites.select("site", F.explode(F.array(*[F.lit(d) for d in days])).alias("day")).select(
        "site", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), "day"
    )
    grid = grid.select(
        "site",
        "hour",
        at_hour(F.col("day"), F.col("hour")).alias("ts"),
        F.weekday("day").alias("weekday"),
        F.month("day").alias("month"),
    )
    joined = grid.join(weekday_avg, ["site", "weekday", "hour"], "left").join(month_avg, ["site", "month", "hour"], "left")
    return joined.select(
        "site", "ts", "weekday_avg", "month_avg", _blend(F.col("weekday_avg"), F.col("month_avg")).alias("y")
    )


def _calendar_sums(history: DataFrame, keys: list[str], part: str) -> DataFrame:
    """``(keys, part, hour, total, n)``: sum and count of increments per calendar cell."""
    cell = F.weekday("hour_ts") if part == "weekday" else F.month("hour_ts")
    return history.groupBy(*keys, cell.alias(part), F.hour("hour_ts").alias("hour")).agg(
        F.sum("increment").alias("total"), F.count("increment").alias("n")
    )


def rolling_origin_baseline(hourly: DataFrame, origins: list[date]) -> DataFrame:
    """The calendar baseline re-fitted at each origin date ``D`` on history before ``D`` and
    used to forecast ``D`` itself; ``(site, origin, ts, y)``.

    Averages are sums over counts, so the history before the first origin is aggregated once
    per calendar cell and only those sums (sites x 168 or 288 cells) are copied to every origin;
    just the hours between the first and the last origin are copied to each later origin.
    The work is one pass over the history plus a few days, whatever the number of origins.
    """
    first_start = datetime(origins[0].year, origins[0].month, origins[0].day)
    last_end = datetime(origins[-1].year, origins[-1].month, origins[-1].day)
    origin_list = F.array(*[F.lit(d) for d in origins])
    early = hourly.where(F.col("hour_ts") < ntz_lit(first_start))
    recent = hourly.where((F.col("hour_ts") >= ntz_lit(first_start)) & (F.col("hour_ts") < ntz_lit(last_end))).select(
        "site", "hour_ts", "increment", F.explode(F.filter(origin_list, lambda d: d > F.to_date("hour_ts"))).alias("origin")
    )

    def means(part: str) -> DataFrame:
        before = _calendar_sums(early, ["site"], part).withColumn("origin", F.explode(origin_list))
        inside = _calendar_sums(recent, ["site", "origin"], part)
        return (
            before.unionByName(inside)
            .groupBy("site", "origin", part, "hour")
            .agg((F.sum("total") / F.sum("n")).alias(f"{part}_avg"))
        )

    weekday_avg, month_avg = means("weekday"), means("month")
    sites = early.select("site").distinct().select("site", F.explode(origin_list).alias("origin")).unionByName(
        recent.select("site", "origin")
    ).distinct()
    grid = sites.select(
        "site", "origin", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    ).select(
        "site",
        "origin",
        "hour",
        at_hour(F.col("origin"), F.col("hour")).alias("ts"),
        F.weekday("origin").alias("weekday"),
        F.month("origin").alias("month"),
    )
    joined = grid.join(weekday_avg, ["site", "origin", "weekday", "hour"], "left").join(
        month_avg, ["site", "origin", "month", "hour"], "left"
    )
    return joined.select("site", "origin", "ts", _blend(F.col("weekday_avg"), F.col("month_avg")).alias("y"))


def seasonal_autoregression(hourly: DataFrame, origin: datetime, min_pairs: int = 48) -> DataFrame:
    """Per site, least squares of each hour's increment on the same hour a day earlier.

    Pairs are built by an equi-join on the shifted hour, not a per-site window. The first
    forecast day uses the last history day as ``x``; the second uses the first day's forecast.
    With no variance in ``x`` the slope is 0 and the intercept is the mean of ``z``.
    """
    history = hourly.where(F.col("hour_ts") < ntz_lit(origin)).select("site", "hour_ts", "increment")
    earlier = history.select(
        "site",
        (F.col("hour_ts") + F.expr("INTERVAL 24 HOURS")).alias("hour_ts"),
        F.col("increment").alias("x"),
    )
    pairs = history.join(earlier, ["site", "hour_ts"]).select("site", "x", F.col("increment").alias("z"))
    fit = pairs.groupBy("site").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.var_pop("x").alias("x_var"),
        F.regr_slope("z", "x").alias("ols_slope"),
        F.regr_intercept("z", "x").alias("ols_intercept"),
        F.avg("z").alias("z_mean"),
    )
    flat = F.col("x_var").isNull() | (F.col("x_var") == 0) | F.col("ols_slope").isNull()
    coef = fit.where(F.col("pairs") >= min_pairs).select(
        "site",
        F.when(flat, F.lit(0.0)).otherwise(F.col("ols_slope")).alias("slope"),
        F.when(flat, F.col("z_mean")).otherwise(F.col("ols_intercept")).alias("intercept"),
    )
    last_day_start = origin - timedelta(days=1)
    last_day = history.where(F.col("hour_ts") >= ntz_lit(last_day_start)).select(
        "site", F.hour("hour_ts").alias("hour"), F.col("increment").alias("x")
    )
    grid = coef.select("site", "slope", "intercept", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    first = grid.join(last_day, ["site", "hour"], "left").withColumn(
        "y1", F.col("intercept") + F.col("slope") * F.coalesce("x", F.lit(0.0))
    )
    second = first.withColumn("y2", F.col("intercept") + F.col("slope") * F.col("y1"))
    day1 = origin.date()
    day2 = day1 + timedelta(days=1)
    return second.select(
        "site",
        F.inline(
            F.array(
                F.struct(at_hour(F.lit(day1), F.col("hour")).alias("ts"), F.col("y1").alias("y")),
                F.struct(at_hour(F.lit(day2), F.col("hour")).alias("ts"), F.col("y2").alias("y")),
            )
        ),
        "slope",
        "intercept",
    ).select("site", "ts", "slope", "intercept", "y")


def rolling_origin_autoregression(hourly: DataFrame, origins: list[date], min_pairs: int = 48) -> DataFrame:
    """``seasonal_autoregression`` fitted at each origin ``D`` on history before ``D`` and used to
    forecast ``D`` itself; ``(site, origin, ts, y)``.

    Least squares needs only ``n, sum x, sum z, sum x^2, sum xz``. Pairs before the first origin
    are summed once per site and those five numbers copied to every origin; only pairs between
    the first and the last origin are copied to each later origin. One join and one aggregation
    serve all origins. ``x`` counts as constant when its spread is below 1e-12 of its mean
    square, where the sums can no longer tell a slope.
    """
    first_start = datetime(origins[0].year, origins[0].month, origins[0].day)
    last_end = datetime(origins[-1].year, origins[-1].month, origins[-1].day)
    origin_list = F.array(*[F.lit(d) for d in origins])
    history = hourly.where(F.col("hour_ts") < ntz_lit(last_end)).select("site", "hour_ts", "increment")
    earlier = history.select(
        "site", (F.col("hour_ts") + F.expr("INTERVAL 24 HOURS")).alias("hour_ts"), F.col("increment").alias("x")
    )
    pairs = history.join(earlier, ["site", "hour_ts"]).select("site", "hour_ts", "x", F.col("increment").alias("z"))

    def sums():
        return [
            F.count(F.lit(1)).alias("n"),
            F.sum("x").alias("sx"),
            F.sum("z").alias("sz"),
            F.sum(F.col("x") * F.col("x")).alias("sxx"),
            F.sum(F.col("x") * F.col("z")).alias("sxz"),
        ]

    before = (
        pairs.where(F.col("hour_ts") < ntz_lit(first_start))
        .groupBy("site")
        .agg(*sums())
        .withColumn("origin", F.explode(origin_list))
    )
    inside = (
        pairs.where(F.col("hour_ts") >= ntz_lit(first_start))
        .withColumn("origin", F.explode(F.filter(origin_list, lambda d: d > F.to_date("hour_ts"))))
        .groupBy("site", "origin")
        .agg(*sums())
    )
    totals = before.unionByName(inside).groupBy("site", "origin").agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sz", "sxx", "sxz")]
    )
    n, sx, sz, sxx, sxz = (F.col(c) for c in ("n", "sx", "sz", "sxx", "sxz"))
    spread = n * sxx - sx * sx
    flat = spread <= F.lit(1e-12) * n * sxx
    slope = F.when(flat, F.lit(0.0)).otherwise((n * sxz - sx * sz) / spread)
    coef = totals.where(n >= min_pairs).select(
        "site", "origin", slope.alias("slope"), F.when(flat, sz / n).otherwise((sz - slope * sx) / n).alias("intercept")
    )
    last_days = history.where(F.col("hour_ts") >= ntz_lit(first_start - timedelta(days=1))).select(
        "site", F.date_add(F.to_date("hour_ts"), 1).alias("origin"), F.hour("hour_ts").alias("hour"), F.col("increment").alias("x")
    )
    grid = coef.select("site", "origin", "slope", "intercept", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return grid.join(last_days, ["site", "origin", "hour"], "left").select(
        "site",
        "origin",
        at_hour(F.col("origin"), F.col("hour")).alias("ts"),
        (F.col("intercept") + F.col("slope") * F.coalesce("x", F.lit(0.0))).alias("y"),
    )
