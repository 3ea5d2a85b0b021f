"""Jobs over the counter readings: cleaning, profiling, increments, hourly series, calendars."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.functions import ntz_lit
from shiftcast.operators import calendar as C
from shiftcast.operators import increments as I
from shiftcast.operators.reconcile import same_day_slope as slope_op
from shiftcast.plans.common import RUN_AS_OF, clean, raw_readings, today, tomorrow
from shiftcast.session import output_path
from shiftcast.sources import readings as R
from shiftcast.sources.tables import read_table


def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """Usable readings, one per site and time, the latest arrival winning."""
    return clean(spark, root).select("site", "ts", "workable", "reading_id")


def dedupe_readings(spark: SparkSession, root: str) -> DataFrame:
    """One reading per site and time before any differencing, with the number of copies."""
    return R.dedupe_readings(raw_readings(spark, root))


def profile_readings(spark: SparkSession, root: str) -> DataFrame:
    return R.profile_readings(raw_readings(spark, root))


def ingest_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate, clean and publish the readings table that every forecast and trend job reads.

    Writes, under ``out`` (default: the shared work folder):

    * ``clean/``: the clean table partitioned by ``date``; a rerun replaces it;
    * ``quarantine/``: null and NaN rows with their reason;
    * ``counts/``: input, rejected and duplicate rows per site.

    Returns the clean table as read back from storage, which also cuts the lineage.
    """
    out = out or output_path(spark, root, "readings")
    raw = raw_readings(spark, root)
    cleaned = R.with_day_parts(R.clean_readings(raw)).select("site", "ts", "date", "hour", "workable", "reading_id")
    cleaned.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(f"{out}/clean")
    R.rejected_readings(read_table(spark, root, "readings")).write.mode("overwrite").parquet(f"{out}/quarantine")
    stored = spark.read.parquet(f"{out}/clean").select("site", "ts", "date", "hour", "workable", "reading_id")
    R.reading_counts(raw, stored).write.mode("overwrite").parquet(f"{out}/counts")
    return stored


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return C.calendar_features(clean(spark, root))


def holiday_flags(spark: SparkSession, root: str) -> DataFrame:
    """Holiday and near-holiday flags of every site-date with readings."""
    dates = clean(spark, root).select("site", F.to_date("ts").alias("date")).distinct()
    return C.holiday_flags(dates, read_table(spark, root, "holidays"))


def encode_features(spark: SparkSession, root: str) -> DataFrame:
    return C.encode_features(C.calendar_features(clean(spark, root)), read_table(spark, root, "holidays"))


def counter_increments(spark: SparkSession, root: str) -> DataFrame:
    return I.counter_increments(clean(spark, root))


def curve_increments(spark: SparkSession, root: str) -> DataFrame:
    return I.curve_increments(clean(spark, root))


def resample_increments(spark: SparkSession, root: str) -> DataFrame:
    return I.resample_increments(I.counter_increments(clean(spark, root)))


def reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """When each site's feed was silent, and the volume that landed on the first reading afterwards."""
    return I.reading_gaps(clean(spark, root))


def resample_levels(spark: SparkSession, root: str) -> DataFrame:
    return I.resample_levels(clean(spark, root))


def day_actuals(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """The run date's readings up to the run time."""
    return R.day_actuals(clean(spark, root), as_of).select("site", "ts", "workable")


def year_earlier(day: date) -> date:
    """Same month and day a year earlier; 29 February maps to 28 February."""
    if day.month == 2 and day.day == 29:
        return date(day.year - 1, 2, 28)
    return date(day.year - 1, day.month, day.day)


def prior_year_curve(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Readings of the same calendar date a year before today and tomorrow; no weekday alignment."""
    return prior_year_readings(clean(spark, root), as_of)


def prior_year_readings(readings: DataFrame, as_of: datetime) -> DataFrame:
    """``prior_year_curve`` from clean readings."""
    parts = []
    for horizon, day in (("today", today(as_of).date()), ("tomorrow", tomorrow(as_of).date())):
        prior = year_earlier(day)
        start = datetime(prior.year, prior.month, prior.day)
        rows = readings.where((F.col("ts") >= ntz_lit(start)) & (F.col("ts") < ntz_lit(start + timedelta(days=1))))
        parts.append(
            rows.select("site", F.lit(horizon).alias("horizon"), F.lit(day).alias("request_date"), "ts", "workable")
        )
    return parts[0].unionByName(parts[1])


def interval_volume(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Volume of last night's shift and of today's day shift so far, for every site.

    Only the dates the intervals touch are differenced, so the scan is pruned to them.
    """
    day = today(as_of)
    bounds = [(day - timedelta(hours=6), day + timedelta(hours=6)), (day + timedelta(hours=6), as_of)]
    return interval_volumes(spark, root, bounds)


def interval_volumes(spark: SparkSession, root: str, bounds: list[tuple[datetime, datetime]]) -> DataFrame:
    """Volumes of the given ``[start, end)`` intervals for every site with clean readings."""
    readings = clean(spark, root)
    lo = min(s for s, _ in bounds).replace(hour=0, minute=0, second=0, microsecond=0)
    hi = max(e for _, e in bounds)
    touched = readings.where((F.col("ts") >= ntz_lit(lo)) & (F.col("ts") < ntz_lit(hi)))
    sites = readings.select("site").distinct()
    intervals = sites.select(
        "site",
        F.inline(
            F.array(
                *[F.struct(ntz_lit(s).alias("start_ts"), ntz_lit(e).alias("end_ts")) for s, e in bounds]
            )
        ),
    )
    return I.interval_volume(I.curve_increments(touched), intervals)


def same_day_slope(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Mean of today's consecutive reading differences per site, up to the run time."""
    readings = clean(spark, root)
    sites = readings.select("site").distinct()
    return slope_op(R.day_actuals(readings, as_of), sites)

