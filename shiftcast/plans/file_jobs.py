"""Jobs that load delivered CSV files: readings, ledgers and network-wide shift plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.session import output_path
from shiftcast.sources import csv_feeds as C
from shiftcast.sources.tables import read_table


def ingest_reading_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load readings files into one clean reading per site and time, whatever headers they have.

    Writes ``clean/`` by date, ``rejected/`` (refused files with the reason) and ``quarantine/``
    (lines without a readable time and counter, with their file).
    """
    out = out or output_path(spark, root, "reading_files")
    files, reason = read_table(spark, root, "delivered_files"), C.refusal("readings", "Time")
    lines = C.file_readings(files.where(reason.isNull()))
    clean = C.latest_file_readings(lines).drop("received_at").withColumn("date", F.to_date("ts"))
    clean.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(f"{out}/clean")
    lines.where(~C.readable()).write.mode("overwrite").parquet(f"{out}/quarantine")
    C.rejected_files(files, "readings", reason).write.mode("overwrite").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/clean").select("site", "ts", "workable", "file_id")


def ingest_ledger_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load wide ledger files into a long ledger, each file by its own header.

    Writes ``long/`` by ``ledger_date`` and ``rejected/``: refused files, and good ones that a
    later file of the same site and date supersedes.
    """
    out = out or output_path(spark, root, "ledger_files")
    files, reason = read_table(spark, root, "delivered_files"), C.refusal("ledger", "Hour")
    good = files.where(reason.isNull())
    newest = C.newest_files(good)
    ledger = C.long_ledger(C.file_cells(good.join(newest, "file_id", "left_semi")))
    ledger.hint("rebalance", "ledger_date").write.mode("overwrite").partitionBy("ledger_date").parquet(f"{out}/long")
    superseded = good.join(newest, "file_id", "left_anti").drop("content").withColumn("reason", F.lit("superseded"))
    rejected = C.rejected_files(files, "ledger", reason).unionByName(superseded)
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/long").select("site", "ledger_date", "hour", "metric", "value")


def ingest_plan_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load network-wide shift plan files and keep each site's newest plan.

    Writes ``plans/``, ``rejected/`` (refused files) and ``unknown_shifts/`` (lines with a label
    other than the two shifts).
    """
    out = out or output_path(spark, root, "plan_files")
    files, reason = read_table(spark, root, "delivered_files"), C.plan_refusal()
    lines = C.file_plans(files.where(reason.isNull()))
    C.plans_in_force(lines).write.mode("overwrite").parquet(f"{out}/plans")
    unknown = ~F.coalesce(F.col("shift").isin(*C.SHIFTS), F.lit(False))
    lines.where(unknown).write.mode("overwrite").parquet(f"{out}/unknown_shifts")
    C.rejected_files(files, "plan", reason).write.mode("overwrite").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/plans").select("site", "plan_date", "shift", "volume", "file_id")
