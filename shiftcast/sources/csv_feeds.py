"""Delivered CSV files, held whole as one row each, and the readings, ledgers and plans in them.

A file is ``(file_id, site, file_date, file_name, received_at, content)``. Every file is read by
its own header, so files with other columns, or the same columns in another order, can be mixed.
Of two files that state the same thing the one received later wins, ties going to the larger
``file_id``; the order in which Spark reads them never matters.

Lines may end either way, blank lines do not count, and quoted cells may hold commas. A cell that
cannot be parsed becomes null instead of failing the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftcast.functions import half_even, plain_number

LINE_BREAK = r"\r\n|\r|\n"
NEXT_CELL = r',("(?:[^"]++|"")*+"|[^,]*)'
LOCAL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2})?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
SHIFTS = ("DAY_SHIFT", "NIGHT_SHIFT")
PLAN_COLUMNS = ("Site", "Shift", "Value", "Date")


def parse_time(text: Column) -> Column:
    """Local time, a space or ``T`` between date and time, with or without seconds; else null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(LOCAL_TIME), trimmed.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(ISO_DATE), trimmed.try_cast("date"))


def split_cells(line: Column) -> Column:
    """Cells of one CSV line, without their quotes."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(NEXT_CELL), F.lit(1))
    return F.transform(
        found,
        lambda c: F.when(c.startswith('"'), F.replace(F.regexp_replace(c, '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(c),
    )


def csv_rows(files: DataFrame) -> DataFrame:
    """One row per line below the header: the file's columns, its ``header``, ``line`` and ``cells``."""
    lines = F.filter(F.split("content", LINE_BREAK), lambda text: text.rlike(r"\S"))
    framed = files.withColumn("lines", lines).drop("content").withColumn("header", split_cells(F.get("lines", F.lit(0))))
    below = F.slice("lines", F.lit(2), F.size("lines"))
    return (
        framed.where(F.size("lines") > 1)
        .select(*[c for c in framed.columns if c != "lines"], F.posexplode(below).alias("line", "text"))
        .withColumn("cells", split_cells(F.col("text")))
        .drop("text")
    )


def cell(name: str) -> Column:
    """The row's cell under the first header cell that is exactly ``name``; null when there is none."""
    at = F.array_position("header", F.lit(name)).cast("int")
    return F.when(at > 0, F.get("cells", at - 1))


def refusal(kind: str, first_line: str) -> Column:
    """Why a site's ``kind`` file cannot be loaded; null for a good one."""
    return (
        F.when(F.col("site").isNull(), "no_site")
        .when(~(F.col("file_name").contains(f"_{kind}_") & F.col("file_name").endswith(".csv")), "file_name")
        .when(~F.coalesce(F.col("content").startswith(first_line), F.lit(False)), "header")
    )


def rejected_files(files: DataFrame, kind: str, reason: Column) -> DataFrame:
    """Files that name themselves ``kind`` in any spelling but are refused, with the reason."""
    named = files.where(F.lower("file_name").contains(f"_{kind}_")).withColumn("reason", reason)
    return named.where(F.col("reason").isNotNull()).drop("content")


# Readings ----------------------------------------------------------------------------------


def file_readings(files: DataFrame) -> DataFrame:
    """Every line of readings files: the first column is the time and the second the counter."""
    rows = csv_rows(files)
    return rows.select(
        "site",
        parse_time(F.get("cells", F.lit(0))).alias("ts"),
        plain_number(F.get("cells", F.lit(1))).alias("workable"),
        "file_id",
        "received_at",
        "line",
        "cells",
    )


def readable() -> Column:
    return F.col("ts").isNotNull() & F.col("workable").isNotNull()


def latest_file_readings(readings: DataFrame) -> DataFrame:
    """One usable reading per ``(site, ts)``: the latest file's, and within it the later line's."""
    newest = F.max_by(F.struct("workable", "file_id", "received_at"), F.struct("received_at", "file_id", "line"))
    return readings.where(readable()).groupBy("site", "ts").agg(newest.alias("r")).select("site", "ts", "r.*")


# Ledgers -----------------------------------------------------------------------------------


def newest_files(files: DataFrame) -> DataFrame:
    """``file_id`` of the newest file of every ``(site, file_date)``."""
    newest = F.max(F.struct("received_at", "file_id"))["file_id"]
    return files.groupBy("site", "file_date").agg(newest.alias("file_id")).select("file_id")


def file_cells(files: DataFrame) -> DataFrame:
    """Ledger files as one text cell per line and metric, the metrics named by each file's header."""
    hour_at = F.array_position(F.transform("header", lambda c: F.lower(F.trim(c))), F.lit("hour")).cast("int") - 1
    rows = csv_rows(files).withColumn("hour_at", hour_at).where("hour_at >= 0")
    wide = rows.withColumn("hour_label", F.get("cells", F.col("hour_at")))
    pairs = F.transform("header", lambda name, i: F.struct(name.alias("metric"), F.get("cells", i).alias("cell")))
    return (
        wide.select("file_id", "site", "file_date", "received_at", "line", "hour_at", "hour_label", F.posexplode(pairs).alias("pos", "c"))
        .where(F.col("pos") != F.col("hour_at"))
        .select("file_id", "site", F.col("file_date").alias("ledger_date"), "received_at", "line", "pos", "hour_label", "c.*")
    )


def long_ledger(cells: DataFrame) -> DataFrame:
    """``(site, ledger_date, hour, metric, value)``; what is not a plain number is 0.

    Of repeated hours the later line counts, and of equal column names the first column.
    """
    hour = F.trim(F.split_part("hour_label", F.lit(":"), F.lit(1))).try_cast("int")
    one = (
        cells.withColumn("hour", hour)
        .where(F.col("hour").between(0, 23))
        .groupBy("site", "ledger_date", "hour", "metric")
        .agg(F.max_by("cell", F.struct("line", -F.col("pos"))).alias("cell"))
    )
    value = F.coalesce(half_even(plain_number(F.col("cell")), 2), F.lit(0.0))
    return one.select("site", "ledger_date", "hour", "metric", value.alias("value"))


# Shift plans -------------------------------------------------------------------------------


def plan_refusal() -> Column:
    """Why a network-wide plan file cannot be loaded; null for a good one."""
    first_line = F.get(F.filter(F.split("content", LINE_BREAK), lambda text: text.rlike(r"\S")), F.lit(0))
    names = F.coalesce(split_cells(first_line), F.array().cast("array<string>"))
    complete = F.size(F.array_intersect(names, F.array(*[F.lit(c) for c in PLAN_COLUMNS]))) == len(PLAN_COLUMNS)
    return F.when(
        ~(F.col("file_name").contains("_plan_") & F.col("file_name").endswith(".csv")), "file_name"
    ).when(~complete, "missing_column")


def file_plans(files: DataFrame) -> DataFrame:
    """Every line of shift plan files; shift labels are kept as delivered."""
    return csv_rows(files).select(
        cell("Site").alias("site"),
        parse_date(cell("Date")).alias("plan_date"),
        cell("Shift").alias("shift"),
        plain_number(cell("Value")).alias("volume"),
        "file_id",
        "received_at",
        "line",
    )


def plans_in_force(plans: DataFrame) -> DataFrame:
    """Each site's newest plan, whole: ``(site, plan_date, shift, volume, file_id)``.

    Within the file the first line of a date and shift wins. The window runs over a site's plan
    cells, two per date and file.
    """
    cells = (
        plans.where(F.col("shift").isin(*SHIFTS) & F.col("plan_date").isNotNull())
        .groupBy("site", "file_id", "received_at", "plan_date", "shift")
        .agg(F.min_by("volume", "line").alias("volume"))
    )
    order = F.struct("received_at", "file_id")
    newest = F.max(order).over(Window.partitionBy("site"))
    return cells.withColumn("newest", newest).where(order == F.col("newest")).select(
        "site", "plan_date", "shift", "volume", "file_id"
    )


# Folders of files --------------------------------------------------------------------------


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Files below ``path`` as one row each.

    Site and date come from names such as ``<site>_readings_<yyyymmdd>.csv``, the time of receipt
    is the file's modification time, and ``file_id`` is its path.
    """
    name, named = F.col("_metadata.file_name"), r"^(.+)_(?:readings|ledger)_([0-9]{8})"
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.nullif(F.regexp_extract(name, named, 1), F.lit("")).alias("site"),
        F.try_to_timestamp(F.regexp_extract(name, named, 2), F.lit("yyyyMMdd")).cast("date").alias("file_date"),
        name.alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("content"),
    )


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Readings files as a readings table with one row per site and time, the latest file's."""
    return latest_file_readings(file_readings(read_files(spark, path))).select(
        F.monotonically_increasing_id().alias("reading_id"),
        "site",
        "ts",
        "workable",
        F.col("received_at").alias("loaded_at"),
        F.col("file_id").alias("source_file"),
    )


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ledger files as text cells ``(cell_id, site, ledger_date, hour_label, metric, cell, delivered_at)``.

    Only the newest file of a site and date is read. ``cell_id`` grows with the line.
    """
    files = read_files(spark, path)
    cells = file_cells(files.join(newest_files(files), "file_id", "left_semi"))
    first = F.min("pos").over(Window.partitionBy("file_id", "line", "metric"))
    return cells.withColumn("first", first).where("pos = first").select(
        (F.col("line").cast("long") * 100_000 + F.col("pos")).alias("cell_id"),
        "site",
        "ledger_date",
        "hour_label",
        "metric",
        F.coalesce("cell", F.lit("")).alias("cell"),
        F.col("received_at").alias("delivered_at"),
    )


def read_shift_plan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Shift plan files as ``(plan_id, site, plan_date, shift, volume)``; labels are kept as delivered."""
    return file_plans(read_files(spark, path)).select(
        F.monotonically_increasing_id().alias("plan_id"), "site", "plan_date", "shift", "volume"
    )
