"""Trend jobs: which weekday 3-hour blocks are getting busier, per site."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shiftcast.functions import ntz_lit
from shiftcast.operators import trends as T
from shiftcast.operators.increments import value_before as value_before_op
from shiftcast.plans.common import RUN_AS_OF, clean, today
from shiftcast.sources.tables import read_table


def lookback_readings(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF, days: int = 45) -> DataFrame:
    return T.lookback(clean(spark, root), as_of, days)


def block_volumes(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Volumes of the eight 3-hour blocks of every day in the 45-day lookback."""
    return T.block_volumes(lookback_readings(spark, root, as_of))


def daily_totals(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    return T.daily_totals(block_volumes(spark, root, as_of))


def block_trends(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    return T.block_trends(block_volumes(spark, root, as_of))


def weekday_trends(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    return T.weekday_trends(daily_totals(spark, root, as_of))


def rolling_daily_mean(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    return T.rolling_daily_mean(daily_totals(spark, root, as_of))


def overall_summary(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    return T.overall_summary(daily_totals(spark, root, as_of))


def notable_trends(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    return T.notable_trends(block_trends(spark, root, as_of))


def classify_trends(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    return T.classify_trends(block_trends(spark, root, as_of))


def weekly_trend_report(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Block trends of the last 45 days with a direction label, 56 rows per site."""
    trends = block_trends(spark, root, as_of)
    return trends.withColumn("label", T.trend_label(trends["pct_change"]))


def value_before(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """As-of lookup of the last reading before each hourly boundary of each lookback day."""
    return value_before_op(lookback_readings(spark, root, as_of))


def holiday_volume_effect(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """How far volumes around public holidays depart from each site's usual level, over all past days."""
    readings = clean(spark, root)
    past = readings.where(readings["ts"] < ntz_lit(today(as_of)))
    return T.holiday_effect(T.daily_totals(T.block_volumes(past)), read_table(spark, root, "holidays"))
