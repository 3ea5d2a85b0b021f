"""Block and weekday trends over a lookback window of readings.

A day is cut into eight 3-hour blocks. A block's volume is the rise of the as-of level across
it. Trends compare the mean of the latest six occurrences of a (weekday, block) cell with the
latest three.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.functions import WEEKDAYS, half_even, ntz_lit, round_half_up, weekday_name
from shiftcast.operators.increments import boundary_levels

BLOCK_HOURS = 3
BLOCKS = 24 // BLOCK_HOURS


def lookback(clean: DataFrame, as_of: datetime, days: int = 45) -> DataFrame:
    """Readings dated from ``days`` days before the run date up to the day before it.

    Expressed as a range on ``ts`` so that it reaches the Parquet scan as a pushed filter.
    """
    today = as_of.replace(hour=0, minute=0, second=0, microsecond=0)
    start = today - timedelta(days=days)
    return clean.where((F.col("ts") >= ntz_lit(start)) & (F.col("ts") < ntz_lit(today)))


def block_volumes(clean: DataFrame, width: int = BLOCK_HOURS) -> DataFrame:
    """Volume of each block of each day with readings: ``max(0, before(end) - before(start))``."""
    levels = boundary_levels(clean, width)
    w = Window.partitionBy("site", "date").orderBy("boundary")
    return (
        levels.withColumn("previous", F.lag("level").over(w))
        .where(F.col("boundary") > 0)
        .select(
            "site",
            "date",
            weekday_name("date").alias("weekday"),
            (F.col("boundary") - 1).cast("int").alias("block"),
            F.greatest(F.col("level") - F.col("previous"), F.lit(0.0)).alias("volume"),
        )
    )


def daily_totals(blocks: DataFrame) -> DataFrame:
    """Sum of a day's block volumes; it exceeds the closing value if the counter fell between blocks."""
    return blocks.groupBy("site", "date", "weekday").agg(F.sum("volume").alias("total"))


def _pct_change(long: Column, short: Column) -> Column:
    return (
        F.when(long == 0, F.when(short > 0, F.lit(9999.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(100.0) * (short - long) / long)
    )


def _recency_stats(values: DataFrame, keys: list[str], value: str, long: int, short: int) -> DataFrame:
    """Means of the newest ``long`` and ``short`` occurrences per key, and the newest value.

    The window and the aggregation share one exchange on ``keys``.
    """
    newest_first = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    ranked = values.withColumn("rn", F.row_number().over(newest_first))
    return ranked.groupBy(*keys).agg(
        F.avg(F.when(F.col("rn") <= long, F.col(value))).alias("avg_long"),
        F.avg(F.when(F.col("rn") <= short, F.col(value))).alias("avg_short"),
        F.max_by(value, "date").alias("last_volume"),
    )


def _finish_trends(grid: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    filled = grid.join(stats, keys, "left").select(
        *keys,
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("avg_long", "avg_short", "last_volume")],
    )
    return filled.select(
        *keys,
        half_even(F.col("avg_long"), 2).alias("avg_long"),
        half_even(F.col("avg_short"), 2).alias("avg_short"),
        half_even(F.col("last_volume"), 2).alias("last_volume"),
        half_even(_pct_change(F.col("avg_long"), F.col("avg_short")), 2).alias("pct_change"),
    )


def _weekday_grid(sites: DataFrame, with_blocks: bool) -> DataFrame:
    """Every weekday (and block) for each site, generated per site rather than joined."""
    grid = sites.select("site", F.explode(F.array(*[F.lit(d) for d in WEEKDAYS])).alias("weekday"))
    if with_blocks:
        grid = grid.select("site", "weekday", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block"))
    return grid


def block_trends(blocks: DataFrame, long: int = 6, short: int = 3) -> DataFrame:
    """56 cells per site: means of the newest ``long`` and ``short`` volumes, the newest, and % change."""
    keys = ["site", "weekday", "block"]
    stats = _recency_stats(blocks, keys, "volume", long, short)
    sites = stats.select("site").distinct()
    return _finish_trends(_weekday_grid(sites, True), stats, keys)


def weekday_trends(days: DataFrame, long: int = 6, short: int = 3) -> DataFrame:
    """Seven rows per site: the trend figures on daily totals."""
    keys = ["site", "weekday"]
    stats = _recency_stats(days, keys, "total", long, short)
    sites = stats.select("site").distinct()
    return _finish_trends(_weekday_grid(sites, False), stats, keys)


def rolling_daily_mean(days: DataFrame, rows: int = 7) -> DataFrame:
    """Mean of the latest ``rows`` daily totals, counted in rows with data, not calendar days."""
    w = Window.partitionBy("site").orderBy("date").rowsBetween(-(rows - 1), 0)
    return days.select(
        "site",
        "date",
        "total",
        F.avg("total").over(w).alias("rolling_mean"),
        F.count("total").over(w).cast("int").alias("rows_used"),
    )


def overall_summary(days: DataFrame, rows: int = 7) -> DataFrame:
    """Per site: number of days, mean daily total, and the rolling mean on the latest date."""
    rolled = rolling_daily_mean(days, rows)
    return rolled.groupBy("site").agg(
        F.count("date").alias("days"),
        F.avg("total").alias("mean_daily"),
        F.max_by("rolling_mean", "date").alias("latest_rolling"),
        F.max("date").alias("latest_date"),
    )


def notable_trends(trends: DataFrame, pct: float = 10.0) -> DataFrame:
    """Cells whose short-term mean moved more than ``pct`` percent from the long-term mean."""
    return trends.where(F.abs("pct_change") > pct).select(
        "site",
        "weekday",
        "block",
        "pct_change",
        F.when(F.col("pct_change") > 0, "up").otherwise("down").alias("direction"),
    )


def trend_label(pct: Column) -> Column:
    return (
        F.when(pct.isNull(), "unknown")
        .when(pct > 5, "strong_up")
        .when(pct > 1, "up")
        .when(pct < -5, "strong_down")
        .when(pct < -1, "down")
        .otherwise("stable")
    )


def trend_text(pct: Column) -> Column:
    """Signed percentage to one decimal, rounded half up: ``+5.0%``, ``-1.2%``, ``+0.0%``."""
    rounded = round_half_up(pct, 1) + F.lit(0.0)
    return F.when(pct.isNotNull(), F.format_string("%+.1f%%", rounded))


def classify_trends(trends: DataFrame) -> DataFrame:
    return trends.select(
        "site",
        "weekday",
        "block",
        "pct_change",
        trend_label(F.col("pct_change")).alias("label"),
        trend_text(F.col("pct_change")).alias("text"),
    )


def holiday_effect(totals: DataFrame, holidays: DataFrame, reach: int = 3, weeks: int = 6) -> DataFrame:
    """Volume of every date up to ``reach`` days from a holiday against the site's usual volume.

    Usual is the mean of the newest ``weeks`` earlier dates of that weekday that are near no holiday,
    null without any. A date near two holidays has a row for each.
    """
    near = holidays.select(
        "holiday_date", "holiday_name", F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("day_offset")
    ).withColumn("date", F.date_add("holiday_date", F.col("day_offset")))
    marked = totals.join(near.select("date", F.lit(True).alias("near")).distinct(), "date", "left")
    plain = F.col("near").isNull()
    newest = Window.partitionBy("site", "weekday", "near").orderBy("date").rowsBetween(1 - weeks, 0)
    earlier = Window.partitionBy("site", "weekday").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    compared = marked.withColumn("mean", F.when(plain, F.avg("total").over(newest))).withColumn(
        "usual", F.last("mean", ignorenulls=True).over(earlier)
    )
    change = F.when(F.col("usual") != 0, F.lit(100.0) * (F.col("total") - F.col("usual")) / F.col("usual"))
    return compared.where(~plain).join(near, "date").select(
        "site", "holiday_date", "day_offset", "holiday_name", "date", F.col("total").alias("volume"), "usual",
        change.alias("effect_pct"),
    )
