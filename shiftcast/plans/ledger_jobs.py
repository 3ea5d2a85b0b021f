"""Jobs over the ledger, the shift plan and the feed deliveries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shiftcast.functions import half_up
from shiftcast.plans.common import RUN_AS_OF, today
from shiftcast.session import output_path
from shiftcast.sources import feeds as FD
from shiftcast.sources import ledger as L
from shiftcast.sources import shift_plans as P
from shiftcast.sources.tables import read_table


def ingest_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean long ledger of the latest delivery of each day, published by ``ledger_date``.

    Also writes the superseded deliveries. Unknown metrics pass through unchanged.
    """
    out = out or output_path(spark, root, "ledger")
    cells = read_table(spark, root, "ledger_cells")
    L.ledger_long(cells).hint("rebalance", "ledger_date").write.mode("overwrite").partitionBy("ledger_date").parquet(f"{out}/long")
    L.superseded_deliveries(cells).write.mode("overwrite").parquet(f"{out}/superseded")
    return spark.read.parquet(f"{out}/long").select("site", "ledger_date", "hour", "metric", "value", "raw_blank")


def ledger_today(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """The run date's ledger up to the run hour, in long form."""
    day = today(as_of).date()
    cells = read_table(spark, root, "ledger_cells").where(F.col("ledger_date") == F.lit(day))
    return L.ledger_for_day(L.ledger_long(cells), day, as_of.hour)


def day_targets(spark: SparkSession, root: str) -> DataFrame:
    return L.day_targets(read_table(spark, root, "ledger_cells"))


def ingest_shift_plans(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean shift plan by site, date and shift; unknown labels quarantined, duplicates counted."""
    out = out or output_path(spark, root, "shift_plans")
    plans = read_table(spark, root, "shift_plans")
    P.clean_shift_plans(plans).write.mode("overwrite").parquet(f"{out}/clean")
    P.rejected_shift_plans(plans).write.mode("overwrite").parquet(f"{out}/quarantine")
    P.shift_plan_duplicates(plans).write.mode("overwrite").parquet(f"{out}/duplicates")
    return spark.read.parquet(f"{out}/clean").select("site", "plan_date", "shift", "volume", "plan_id")


def latest_shift_plan(spark: SparkSession, root: str) -> DataFrame:
    return P.latest_shift_plan(read_table(spark, root, "shift_plans"))


def validate_feed_deliveries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Accept a delivery only when both of its files pass; writes accepted files and rejections."""
    out = out or output_path(spark, root, "deliveries")
    files = read_table(spark, root, "feed_files")
    deliveries = FD.validate_deliveries(files)
    FD.accepted_files(files, deliveries).write.mode("overwrite").parquet(f"{out}/accepted_files")
    deliveries.where(~F.col("accepted")).write.mode("overwrite").parquet(f"{out}/rejected")
    return deliveries


def _metric(ledger: DataFrame, name: str, alias: str) -> DataFrame:
    return ledger.where(F.col("metric") == name).select("site", "hour", F.col("value").alias(alias))


def backlog_series(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Hourly backlog (sum of both parts, a missing part 0) and which hour is current."""
    ledger = ledger_today(spark, root, as_of)
    per_hour = ledger.groupBy("site", "hour").agg(
        F.coalesce(F.sum(F.when(F.col("metric") == "backlog_a", F.col("value"))), F.lit(0.0))
        + F.coalesce(F.sum(F.when(F.col("metric") == "backlog_b", F.col("value"))), F.lit(0.0)),
    ).toDF("site", "hour", "backlog")
    last = F.max("hour").over(Window.partitionBy("site"))
    return per_hour.select("site", "hour", "backlog", (F.col("hour") == last).alias("current"))


def processing_balance(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF, rows: int = 3) -> DataFrame:
    """Rounded mean of shipped minus new work over the last three hours that have both."""
    ledger = ledger_today(spark, root, as_of)
    both = _metric(ledger, "shipped", "shipped").join(_metric(ledger, "new_work", "new_work"), ["site", "hour"])
    newest = Window.partitionBy("site").orderBy(F.col("hour").desc())
    ranked = both.withColumn("rn", F.row_number().over(newest)).where(F.col("rn") <= rows)
    stats = ranked.groupBy("site").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("shipped") - F.col("new_work")).alias("mean_gap")
    )
    sites = ledger.select("site").distinct()
    joined = sites.join(stats, "site", "left")
    n = F.coalesce("n", F.lit(0))
    balance = F.when(n >= rows, half_up(F.col("mean_gap"))).otherwise(F.lit(0.0)).cast("bigint")
    return joined.select(
        "site",
        n.cast("int").alias("hours_used"),
        balance.alias("balance"),
        F.when(balance > 0, "over").otherwise("under").alias("state"),
    )


def completion_pace(spark: SparkSession, root: str, as_of: datetime = RUN_AS_OF) -> DataFrame:
    """Latest completion against the linear pace of the day, with attainment band."""
    ledger = ledger_today(spark, root, as_of)
    per_site = ledger.groupBy("site").agg(
        F.coalesce(
            F.max_by("value", F.when(F.col("metric") == "completion_pct", F.col("hour"))), F.lit(0.0)
        ).alias("completion")
    )
    pace = 100.0 * as_of.hour / 24.0
    c = F.col("completion")
    deviation = F.lit(100.0) * (c - F.lit(pace)) / F.lit(pace) if pace > 0 else F.lit(0.0)
    attainment = F.least(F.lit(100.0), F.lit(100.0) * c / F.lit(pace)) if pace > 0 else F.lit(100.0)
    return per_site.select(
        "site",
        "completion",
        F.lit(pace).alias("pace"),
        deviation.alias("deviation_pct"),
        (F.abs(deviation) <= 5).alias("on_target"),
        attainment.alias("attainment"),
        F.when(attainment < 90, "red").when(attainment < 95, "amber").otherwise("green").alias("band"),
        (c - F.lit(pace)).alias("points"),
    )
