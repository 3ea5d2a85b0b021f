"""Published forecast snapshots: one JSON document per site and run slot.

Documents are parsed once into Spark's semi-structured ``variant`` type, so a truncated body
becomes ``parsed = false`` instead of failing the job, and missing sections are told apart from
sections of the wrong shape. Curves are exploded into long rows ``(doc_id, pos, ts, value)``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcast.functions import at_hour, hour_floor, ntz_lit

CURVE_TYPE = "array<struct<Time:string,value:double>>"

# Curves of a document by name, with their JSON paths.
CURVES = {
    "nowcast": "$.current_day.nowcast",
    "baseline": "$.current_day.baseline",
    "prior_year": "$.current_day.prior_year",
    "actuals": "$.current_day.actuals",
    "next_day": "$.next_day.forecast",
    "extended": "$.extended",
}


def with_variant(docs: DataFrame) -> DataFrame:
    """Adds ``v``: the parsed body, null when it is not valid JSON.

    The optimizer copies a plain column's expression into everything that reads it, which would
    parse a document once per field. It never copies a generator, so here it is parsed once.
    """
    return docs.select("*", F.explode(F.array(F.try_parse_json("body"))).alias("v"))


def _node(path: str) -> Column:
    return F.try_variant_get(F.col("v"), path, "variant")


def present(path: str) -> Column:
    """The path exists and is not JSON null."""
    node = _node(path)
    return node.isNotNull() & ~F.is_variant_null(node)


def is_array(path: str) -> Column:
    node = _node(path)
    return present(path) & F.schema_of_variant(node).startswith("ARRAY")


def text(path: str) -> Column:
    return F.try_variant_get(F.col("v"), path, "string")


def number(path: str) -> Column:
    return F.try_variant_get(F.col("v"), path, "double")


def numbers(path: str) -> Column:
    return F.try_variant_get(F.col("v"), path, "array<double>")


def points(path: str) -> Column:
    """Entry count of a curve; 0 when missing or not an array."""
    return F.coalesce(F.size(F.try_variant_get(F.col("v"), path, "array<variant>")), F.lit(0))


def last_number(path: str, default: float | None = None) -> Column:
    """Last element of a numeric array; ``default`` when missing or empty."""
    arr = numbers(path)
    value = F.when(F.size(arr) > 0, F.element_at(arr, -1))
    return value if default is None else F.coalesce(value, F.lit(default))


def _flag(c: Column) -> Column:
    return F.coalesce(F.col("v").isNotNull() & c, F.lit(False))


def passes(level: str) -> Column:
    """Whether a parsed document passes a validity level.

    * strict: both dates set and not ``N/A``, ledger metrics present, ``extended`` an array;
    * basic: ``current_day``, ``next_day`` and ``ledger`` present;
    * staffing: ``next_day`` and ``ledger.metrics`` present.
    """
    if level == "strict":
        dates = [text("$.current_day.date"), text("$.next_day.date")]
        dated = dates[0].isNotNull() & (dates[0] != "N/A") & dates[1].isNotNull() & (dates[1] != "N/A")
        return _flag(dated & present("$.ledger.metrics") & is_array("$.extended"))
    if level == "basic":
        return _flag(present("$.current_day") & present("$.next_day") & present("$.ledger"))
    if level == "staffing":
        return _flag(present("$.next_day") & present("$.ledger.metrics"))
    raise ValueError(f"unknown validity level {level!r}")


def load_snapshots(docs: DataFrame) -> DataFrame:
    """One row per document with its defaults filled and its three validity levels."""
    parsed = with_variant(docs)
    ok = F.col("v").isNotNull()
    today_date = text("$.current_day.date")
    next_date = text("$.next_day.date")

    def when_ok(c: Column) -> Column:
        return F.when(ok, c)

    return parsed.select(
        "doc_id",
        "site",
        "run_date",
        "run_hour",
        "stored_at",
        ok.alias("parsed"),
        when_ok(today_date).alias("today_date"),
        when_ok(next_date).alias("next_date"),
        when_ok(F.coalesce(number("$.current_day.target"), F.lit(1.0))).alias("target"),
        when_ok(points(CURVES["nowcast"])).alias("nowcast_points"),
        when_ok(points(CURVES["baseline"])).alias("baseline_points"),
        when_ok(points(CURVES["next_day"])).alias("next_points"),
        when_ok(points(CURVES["extended"])).alias("extended_points"),
        *[passes(level).alias(level) for level in ("strict", "basic", "staffing")],
        _flag(today_date == F.date_format("run_date", "yyyy-MM-dd")).alias("date_matches"),
    )


def valid_snapshots(docs: DataFrame, level: str = "strict") -> DataFrame:
    return with_variant(docs).where(passes(level)).select("doc_id", "site", "run_date", "run_hour", "stored_at")


def latest_documents(docs: DataFrame, as_of: datetime, level: str = "strict", hours: int = 48) -> DataFrame:
    """Per site, the newest valid document among the last ``hours`` hourly slots, the current one
    included, with its parsed body ``v``; within a slot the latest ``stored_at``, then the larger
    ``doc_id``.

    The slots are cut before anything is parsed, by ``run_date`` first, so a date-partitioned store
    is pruned.
    """
    current = as_of.replace(minute=0, second=0, microsecond=0)
    first = current - timedelta(hours=hours - 1)
    slot = at_hour(F.col("run_date"), F.col("run_hour"))
    recent = docs.where(
        F.col("run_date").between(F.lit(first.date()), F.lit(current.date()))
        & (slot >= ntz_lit(first))
        & (slot <= ntz_lit(current))
    )
    order = F.struct(slot, F.col("stored_at"), F.col("doc_id"))
    return with_variant(recent).where(passes(level)).groupBy("site").agg(
        F.max_by(F.struct("doc_id", "run_date", "run_hour", "v"), order).alias("chosen")
    ).select("site", "chosen.*")


def snapshot_for_day(loaded: DataFrame) -> DataFrame:
    """Per site and stored date, the newest basic-valid document whose own date agrees."""
    ok = loaded.where(F.col("basic") & F.col("date_matches"))
    order = F.struct("run_hour", "stored_at", "doc_id")
    return ok.groupBy("site", "run_date").agg(
        F.max_by(F.struct("doc_id", "run_hour"), order).alias("chosen")
    ).select("site", "run_date", "chosen.doc_id", "chosen.run_hour")


def curve(parsed: DataFrame, name: str) -> DataFrame:
    """Entries of one curve in array order: ``(doc_id, site, pos, ts, value)``.

    ``ts`` is parsed from ``yyyy-MM-ddTHH:mm`` text without any time zone.
    """
    entries = parsed.select(
        "doc_id", "site", F.posexplode(F.try_variant_get(F.col("v"), CURVES[name], CURVE_TYPE)).alias("pos", "e")
    )
    return entries.select(
        "doc_id",
        "site",
        "pos",
        F.regexp_replace("e.Time", "T", " ").try_cast("timestamp_ntz").alias("ts"),
        F.col("e.value").alias("value"),
    )


def first_per_time(entries: DataFrame) -> DataFrame:
    """One entry per ``ts``: the first in array order."""
    return entries.groupBy("doc_id", "site", "ts").agg(F.min_by("value", "pos").alias("value"), F.min("pos").alias("pos"))


# Publishing ---------------------------------------------------------------------------------


def curve_entries(curve: DataFrame) -> DataFrame:
    """``(site, ts, value)`` rows gathered into one time-ordered array of ``{Time, value}`` per site.

    An hour carries its last value, however dense the feed, so a curve of two days has at most 48
    entries.
    """
    hourly = curve.groupBy("site", hour_floor("ts").alias("hour_ts")).agg(F.max_by("value", "ts").alias("value"))
    ordered = F.sort_array(F.collect_list(F.struct("hour_ts", "value")))
    entries = F.transform(
        ordered, lambda e: F.struct(F.date_format(e["hour_ts"], "yyyy-MM-dd'T'HH:00").alias("Time"), e["value"].alias("value"))
    )
    return hourly.groupBy("site").agg(entries.alias("entries"))


def assemble_snapshots(
    sites: DataFrame,
    curves: dict[str, DataFrame],
    targets: DataFrame,
    ledger: DataFrame,
    history: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """One nested document per site for the run slot of ``as_of``.

    ``curves`` holds ``nowcast``, ``baseline``, ``prior_year``, ``actuals``, ``next_day``,
    ``next_prior_year`` and ``extended`` as ``(site, ts, value)``; ``ledger`` is the day's long
    ledger ``(site, hour, metric, value)``; ``history`` is one row per site with a ``history``
    struct. A missing curve becomes an empty array and a metric's missing hour 0. ``doc_id`` follows
    from site and slot, so a rerun keeps it.
    """
    frame = sites.select("site").distinct()
    for name, curve in curves.items():
        frame = frame.join(curve_entries(curve).withColumnRenamed("entries", name), "site", "left")
    hours = ledger.select("site", "hour").distinct().groupBy("site").agg(F.sort_array(F.collect_list("hour")).alias("hours"))
    per_metric = ledger.groupBy("site", "metric").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "value"))).alias("values")
    )
    metrics = per_metric.groupBy("site").agg(F.map_from_entries(F.collect_list(F.struct("metric", "values"))).alias("metrics"))
    frame = (
        frame.join(targets.select("site", "target"), "site", "left")
        .join(hours, "site", "left")
        .join(metrics, "site", "left")
        .join(history, "site", "left")
    )

    def arr(name: str):
        return F.coalesce(F.col(name), F.array())

    def at(name: str, position: int):
        return F.coalesce(F.try_element_at(name, F.lit(position))["value"], F.lit(0.0))

    aligned = F.transform_values(
        "metrics", lambda _, values: F.transform("hours", lambda h: F.coalesce(F.try_element_at(values, h), F.lit(0.0)))
    )

    today = as_of.date()
    tomorrow = today + timedelta(days=1)
    body = F.struct(
        F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).alias("time"),
        F.struct(
            F.lit(today.isoformat()).alias("date"),
            F.col("target").alias("target"),
            arr("nowcast").alias("nowcast"),
            arr("baseline").alias("baseline"),
            arr("prior_year").alias("prior_year"),
            arr("actuals").alias("actuals"),
        ).alias("current_day"),
        F.struct(
            F.lit(tomorrow.isoformat()).alias("date"),
            arr("next_day").alias("forecast"),
            arr("next_prior_year").alias("prior_year"),
        ).alias("next_day"),
        arr("extended").alias("extended"),
        F.struct(
            F.transform(F.coalesce("hours", F.array().cast("array<int>")), lambda h: F.format_string("%02d:00", h)).alias("time_points"),
            aligned.alias("metrics"),
        ).alias("ledger"),
        F.struct(
            F.col("target").alias("target"),
            at("nowcast", -1).alias("nowcast_close"),
            at("next_day", -1).alias("next_close"),
            (at("next_day", -1) - at("next_day", 1)).alias("next_rise"),
        ).alias("end_of_day"),
        F.col("history").alias("history"),
    )
    return frame.select(
        F.xxhash64("site", F.lit(today), F.lit(as_of.hour)).alias("doc_id"),
        "site",
        F.lit(today).alias("run_date"),
        F.lit(as_of.hour).alias("run_hour"),
        ntz_lit(as_of).alias("stored_at"),
        F.to_json(body).alias("body"),
    )


def write_snapshots(snapshots: DataFrame, path: str) -> None:
    """Store documents under their run date and hour; rerunning a slot replaces that slot only."""
    (
        snapshots.hint("rebalance", "run_date", "run_hour")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date", "run_hour")
        .parquet(path)
    )
