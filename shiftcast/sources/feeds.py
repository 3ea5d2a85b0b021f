"""Delivery checks: a delivery lands only when both its readings file and its ledger file pass.

A file passes when its name ends in ``.csv`` and its header starts with ``Time`` (readings) or
``Hour`` (ledger). Comparisons are exact: case, a byte-order mark or a leading space fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def file_checks(files: DataFrame) -> DataFrame:
    name_ok = F.col("file_name").endswith(".csv")
    is_readings = F.col("file_name").contains("_readings_")
    is_ledger = F.col("file_name").contains("_ledger_")
    header = F.coalesce(F.col("first_line"), F.lit(""))
    header_ok = F.col("first_line").isNotNull() & (
        (is_readings & header.startswith("Time")) | (is_ledger & header.startswith("Hour"))
    )
    return files.select(
        "*",
        is_readings.alias("is_readings"),
        is_ledger.alias("is_ledger"),
        name_ok.alias("name_ok"),
        header_ok.alias("header_ok"),
        (name_ok & header_ok).alias("passes"),
    )


def validate_deliveries(files: DataFrame) -> DataFrame:
    """One row per delivery: file count, which kinds pass, acceptance and the first failed rule."""
    checked = file_checks(files)
    per_delivery = checked.groupBy("delivery_id").agg(
        F.min("site").alias("site"),
        F.count(F.lit(1)).alias("files"),
        F.bool_or(F.col("is_readings") & F.col("passes")).alias("readings_ok"),
        F.bool_or(F.col("is_ledger") & F.col("passes")).alias("ledger_ok"),
        F.bool_or("is_readings").alias("has_readings"),
        F.bool_or("is_ledger").alias("has_ledger"),
        F.bool_and("name_ok").alias("names_ok"),
    )
    accepted = F.col("readings_ok") & F.col("ledger_ok")
    reason = (
        F.when(accepted, F.lit(None).cast("string"))
        .when(~F.col("has_readings") | ~F.col("has_ledger"), "missing_file")
        .when(~F.col("names_ok"), "bad_name")
        .otherwise("bad_header")
    )
    return per_delivery.select(
        "delivery_id", "site", "files", "readings_ok", "ledger_ok", accepted.alias("accepted"), reason.alias("reason")
    )


def accepted_files(files: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Files of accepted deliveries (semi join on the delivery)."""
    ok = deliveries.where("accepted").select("delivery_id")
    return files.join(ok, "delivery_id", "left_semi")
