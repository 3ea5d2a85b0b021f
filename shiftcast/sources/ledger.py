"""The hourly operational ledger, delivered as text cells and held in long form.

A ledger is ``(site, ledger_date, hour, metric, value)``. A day may be delivered more than once;
only the latest delivery counts. Unknown metrics pass through, so a new metric never changes a
schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.functions import half_even, plain_number

TARGET_METRICS = ("target", "target_3day", "multi_target")


def latest_delivery(cells: DataFrame) -> DataFrame:
    """Cells of the latest delivery of each ``(site, ledger_date)``."""
    w = Window.partitionBy("site", "ledger_date")
    return cells.withColumn("latest_at", F.max("delivered_at").over(w)).where(
        F.col("delivered_at") == F.col("latest_at")
    ).drop("latest_at")


def superseded_deliveries(cells: DataFrame) -> DataFrame:
    """Per ``(site, ledger_date)``: how many deliveries a later one replaced."""
    return (
        cells.groupBy("site", "ledger_date")
        .agg(F.count_distinct("delivered_at").alias("deliveries"), F.max("delivered_at").alias("kept_delivery"))
        .where(F.col("deliveries") > 1)
        .select("site", "ledger_date", "kept_delivery", (F.col("deliveries") - 1).alias("superseded"))
    )


def parse_hour(label) -> F.Column:
    """Hour of a label such as ``7``, ``07:00`` or ``7:00``; null when not 0-23."""
    hour = F.split(F.trim(label), ":").getItem(0).try_cast("int")
    return F.when(hour.between(0, 23), hour)


def _cells_by_hour(cells: DataFrame) -> DataFrame:
    """Latest delivery, hour parsed, one cell per (hour, metric): the larger ``cell_id`` wins."""
    return (
        latest_delivery(cells)
        .withColumn("hour", parse_hour(F.col("hour_label")))
        .where(F.col("hour").isNotNull())
        .groupBy("site", "ledger_date", "hour", "metric")
        .agg(F.max_by("cell", "cell_id").alias("cell"))
    )


def ledger_long(cells: DataFrame) -> DataFrame:
    """Clean long ledger: blank, ``NaN`` or non-decimal text is 0, numbers are rounded to 2 decimals."""
    by_hour = _cells_by_hour(cells)
    number = plain_number(F.col("cell"))
    return by_hour.select(
        "site",
        "ledger_date",
        "hour",
        "metric",
        F.coalesce(half_even(number, 2), F.lit(0.0)).alias("value"),
        (F.trim("cell") == "").alias("raw_blank"),
    )


def ledger_for_day(ledger: DataFrame, date, last_hour: int) -> DataFrame:
    """One day's ledger up to and including ``last_hour``."""
    return ledger.where((F.col("ledger_date") == F.lit(date)) & (F.col("hour") <= last_hour)).select(
        "site", "hour", "metric", "value"
    )


def day_targets(cells: DataFrame) -> DataFrame:
    """Target, three-day target and multi-unit target from the first hour that carries each.

    No zero-fill: a blank or unparsable target stays null, an explicit 0 stays 0.
    """
    firsts = [
        F.min_by(plain_number(F.col("cell")), F.when(F.col("metric") == m, F.col("hour"))).alias(m)
        for m in TARGET_METRICS
    ]
    return _cells_by_hour(cells).groupBy("site", "ledger_date").agg(*firsts)
