"""Loading delivered tables from a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "readings",
    "ledger_cells",
    "shift_plans",
    "labour_entries",
    "rate_card",
    "snapshot_docs",
    "feed_files",
    "delivered_files",
    "sites",
    "holidays",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``root`` as ``name.parquet``.

    Reads stay lazy: Catalyst prunes columns and pushes filters into the Parquet scan.
    """
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}")
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))
