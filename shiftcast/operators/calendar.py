"""Calendar features, holiday flags and the forest's feature encoding.

Holidays are a small calendar (a few dozen dates a year); joins against it are left to adaptive
execution, which broadcasts it from its measured size. Everything else stays partitioned by site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcast.functions import WEEKDAYS, season, weekday_name

SEASONS = ["Winter", "Spring", "Summer", "Fall"]

# Feature columns of the forest, in vector order.
FEATURES = [
    "hour",
    "month",
    "iso_week",
    "is_weekend",
    "is_holiday",
    "near_holiday",
    "peak",
    "wd_mon",
    "wd_tue",
    "wd_wed",
    "wd_thu",
    "wd_fri",
    "wd_sat",
    "wd_sun",
    "s_winter",
    "s_spring",
    "s_summer",
    "s_fall",
]


def calendar_features(readings: DataFrame, peak_hours: tuple[int, int] = (6, 17)) -> DataFrame:
    """Hour, date, weekday, month, ISO week, weekend, season and peak-hour flag of each reading."""
    d = F.to_date("ts")
    return readings.select(
        "site",
        "ts",
        "workable",
        F.hour("ts").alias("hour"),
        d.alias("date"),
        weekday_name(d).alias("weekday"),
        F.weekday(d).alias("weekday_no"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("iso_week"),
        (F.weekday(d) >= 5).alias("weekend"),
        season(F.month(d)).alias("season"),
        F.hour("ts").between(peak_hours[0], peak_hours[1]).alias("peak"),
    )


def holiday_calendar(holidays: DataFrame, days: int = 3) -> DataFrame:
    """``(date, holiday_name)`` of every date within ``days`` of a holiday; the name is null beside it.

    A holiday is expanded to the ``2 * days + 1`` dates it is near, so that finding near dates is an
    equi-join. One row per date, whatever the number of sites.
    """
    on_date = holidays.groupBy(F.col("holiday_date").alias("date")).agg(
        F.min("holiday_name").alias("holiday_name")
    )
    near = (
        holidays.select(
            F.explode(
                F.sequence(F.date_sub("holiday_date", days), F.date_add("holiday_date", days))
            ).alias("date")
        )
        .distinct()
    )
    return near.join(on_date, "date", "left")


def with_holidays(dated: DataFrame, holidays: DataFrame) -> DataFrame:
    """Adds ``is_holiday``, ``near_holiday`` (a holiday within three days) and the holiday's name.

    The join is on ``date`` alone; adaptive execution broadcasts the calendar once it has measured
    how small it is.
    """
    near = holiday_calendar(holidays).withColumn("near_holiday", F.lit(True))
    return dated.join(near, "date", "left").withColumns(
        {"is_holiday": F.col("holiday_name").isNotNull(), "near_holiday": F.coalesce("near_holiday", F.lit(False))}
    )


def holiday_flags(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    return with_holidays(dates, holidays).select("site", "date", "is_holiday", "near_holiday", "holiday_name")


def _as_int(flag):
    return F.coalesce(flag, F.lit(False)).cast("int")


def encode_features(features: DataFrame, holidays: DataFrame) -> DataFrame:
    """Numeric features per reading: calendar parts, four 0/1 flags and one-hot weekday and season."""
    weekday_cols = [
        (F.col("weekday") == F.lit(day)).cast("int").alias(f"wd_{day[:3].lower()}") for day in WEEKDAYS
    ]
    season_cols = [(F.col("season") == F.lit(s)).cast("int").alias(f"s_{s.lower()}") for s in SEASONS]
    return with_holidays(features, holidays).select(
        "site",
        "ts",
        "hour",
        "month",
        "iso_week",
        _as_int(F.col("weekend")).alias("is_weekend"),
        _as_int(F.col("is_holiday")).alias("is_holiday"),
        _as_int(F.col("near_holiday")).alias("near_holiday"),
        _as_int(F.col("peak")).alias("peak"),
        *weekday_cols,
        *season_cols,
        F.col("workable").alias("label"),
    )
