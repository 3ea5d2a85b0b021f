"""Inputs that several forecast jobs share: day targets, the latest plan, scale factors and
the stand-in forecasts of the same hour a week earlier."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.models.baselines import week_ago_increments, week_ago_levels
from shiftcast.operators import scaling as S
from shiftcast.plans.common import clean, raw_readings, today
from shiftcast.sources import ledger as L
from shiftcast.sources import shift_plans as P
from shiftcast.sources.tables import read_table


def targets_for(spark: SparkSession, root: str, as_of: datetime) -> DataFrame:
    """Day targets of the run date: ``(site, target, target_3day, multi_target)``."""
    cells = read_table(spark, root, "ledger_cells").where(F.col("ledger_date") == F.lit(today(as_of).date()))
    return L.day_targets(cells).drop("ledger_date")


def latest_plan(spark: SparkSession, root: str) -> DataFrame:
    return P.latest_shift_plan(read_table(spark, root, "shift_plans"))


def soft(spark: SparkSession, root: str, as_of: datetime) -> DataFrame:
    return S.soft_scaling(targets_for(spark, root, as_of), latest_plan(spark, root))


def strong(spark: SparkSession, root: str, as_of: datetime) -> DataFrame:
    return S.strong_scaling(targets_for(spark, root, as_of), latest_plan(spark, root))


def raw_increments(spark: SparkSession, root: str, days_ahead: int, as_of: datetime) -> DataFrame:
    """Stand-in raw increment forecast ``y`` for the run date plus ``days_ahead``."""
    day = (today(as_of) + timedelta(days=days_ahead)).date()
    return week_ago_increments(raw_readings(spark, root), clean(spark, root), day)


def raw_levels(spark: SparkSession, root: str, days_ahead: int, as_of: datetime) -> DataFrame:
    """Stand-in level forecast ``b`` for the run date plus ``days_ahead``."""
    day = (today(as_of) + timedelta(days=days_ahead)).date()
    return week_ago_levels(clean(spark, root), day)
