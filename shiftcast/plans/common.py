"""Shared inputs of the jobs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shiftcast.sources.readings import clean_days, clean_readings
from shiftcast.sources.tables import read_table

# Run time of the delivered data set; every job takes its own ``as_of``.
RUN_AS_OF = datetime(2024, 3, 14, 14, 0)


def today(as_of: datetime) -> datetime:
    return as_of.replace(hour=0, minute=0, second=0, microsecond=0)


def tomorrow(as_of: datetime) -> datetime:
    return today(as_of) + timedelta(days=1)


def raw_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "readings").select("reading_id", "site", "ts", "workable")


def clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_readings(raw_readings(spark, root))


def clean_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The clean readings with their date, dealt by site and date."""
    return clean_days(raw_readings(spark, root))
