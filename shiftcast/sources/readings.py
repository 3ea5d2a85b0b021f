"""Counter readings: validation, de-duplication and profiling.

A reading is ``(site, ts, workable)``: units received so far that day, read at local wall-clock
time ``ts``. Feeds re-send readings; the latest arrival (largest ``reading_id``) wins. Rows with a
null or NaN value are unusable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from shiftcast.functions import ntz_lit


# Columns of a delivered readings file.
RAW_READINGS_SCHEMA = StructType(
    [
        StructField("reading_id", LongType()),
        StructField("site", StringType()),
        StructField("ts", TimestampNTZType()),
        StructField("workable", DoubleType()),
        StructField("loaded_at", TimestampNTZType()),
        StructField("source_file", StringType()),
    ]
)


def usable(col: str = "workable"):
    """The value is present and a number."""
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def dedupe_readings(raw: DataFrame) -> DataFrame:
    """One row per ``(site, ts)``, the largest ``reading_id`` winning; null and NaN values kept.

    ``copies`` counts the input rows of the key, exact copies included. A single hash
    aggregation with map-side partial aggregation: a hot site costs no more than its row count.
    """
    return raw.groupBy("site", "ts").agg(
        F.max_by("workable", "reading_id").alias("workable"),
        F.max("reading_id").alias("reading_id"),
        F.count(F.lit(1)).alias("copies"),
    )


def clean_readings(raw: DataFrame) -> DataFrame:
    """Usable readings, one per ``(site, ts)``, the latest arrival winning.

    Unusable rows are dropped before de-duplication, so a re-sent null never hides a value.
    A filter on ``ts`` applied to the result is pushed below the aggregation into the scan.
    """
    return (
        raw.where(usable())
        .groupBy("site", "ts")
        .agg(
            F.max_by("workable", "reading_id").alias("workable"),
            F.max("reading_id").alias("reading_id"),
        )
    )


def clean_days(raw: DataFrame) -> DataFrame:
    """``clean_readings`` with their ``date``, dealt to tasks by site and date.

    Whatever is then grouped or ordered within a site's date needs no further shuffle of the feed.
    """
    dated = raw.where(usable()).withColumn("date", F.to_date("ts")).repartition("site", "date")
    later = F.lead("ts").over(Window.partitionBy("site", "date").orderBy("ts", "reading_id"))
    # The last row of a time is its latest arrival. The order serves windows over a day's times too.
    latest = dated.withColumn("later", later).where(F.col("later").isNull() | (F.col("later") > F.col("ts")))
    return latest.select("site", "date", "ts", "workable", "reading_id")


def with_day_parts(readings: DataFrame) -> DataFrame:
    return readings.withColumn("date", F.to_date("ts")).withColumn("hour", F.hour("ts"))


def rejected_readings(raw: DataFrame) -> DataFrame:
    """Rows that cannot be used, each with the reason."""
    return raw.where(~usable()).withColumn(
        "reason", F.when(F.col("workable").isNull(), "null_value").otherwise("nan_value")
    )


def reading_counts(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Per site: input rows, rejected rows and duplicate rows (re-sent or copied usable rows).

    Duplicates are usable rows beyond the first of each ``(site, ts)``, i.e. usable rows minus
    clean rows. Both sides are per-site counts with map-side partial aggregation, so the raw
    feed is not shuffled again by ``(site, ts)``; ``clean`` is the table already written.
    """
    per_site = raw.groupBy("site").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(~usable()).alias("rejected_rows"),
        F.count_if(usable()).alias("usable_rows"),
    )
    kept = clean.groupBy("site").agg(F.count(F.lit(1)).alias("clean_rows"))
    return per_site.join(kept, "site", "left").select(
        "site",
        "input_rows",
        "rejected_rows",
        (F.col("usable_rows") - F.coalesce("clean_rows", F.lit(0))).alias("duplicate_rows"),
    )


def profile_readings(raw: DataFrame) -> DataFrame:
    """Per site: raw rows, first and last time, rows left after cleaning, unusable rows."""
    per_key = raw.groupBy("site", "ts").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~usable()).alias("null_rows"),
        F.max(usable().cast("int")).alias("has_clean"),
    )
    return per_key.groupBy("site").agg(
        F.sum("rows").alias("raw_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("has_clean").cast("bigint").alias("clean_rows"),
        F.sum("null_rows").cast("bigint").alias("null_rows"),
    )


def day_actuals(clean: DataFrame, as_of) -> DataFrame:
    """Readings of the run date up to and including the run time."""
    day_start = as_of.replace(hour=0, minute=0, second=0, microsecond=0)
    return clean.where((F.col("ts") >= ntz_lit(day_start)) & (F.col("ts") <= ntz_lit(as_of)))
