"""Labour planning per 3-hour quarter and per shift, and the backlog handed between shifts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftcast.functions import ntz_lit, round_half_up

DEFAULT_RATE = 65.0
DEFAULT_TPH = 60.0


def saved_labour(entries: DataFrame) -> DataFrame:
    """The latest saved entry per ``(site, quarter_start)``; ties go to the larger ``entry_id``."""
    order = F.struct("entered_at", "entry_id")
    return entries.groupBy("site", "quarter_start").agg(
        F.max_by(F.struct("planned_hours", "planned_rate"), order).alias("e")
    ).select("site", "quarter_start", "e.planned_hours", "e.planned_rate")


def site_tph(sites: DataFrame) -> DataFrame:
    return sites.select("site", F.coalesce("target_tph", F.lit(DEFAULT_TPH)).alias("tph"))


def quarter_plan(quarters: DataFrame, labour: DataFrame, sites: DataFrame) -> DataFrame:
    """Required hours ``V / tph``, throughput ``V / hours``, discrepancy and capacity ``hours * rate``.

    Missing hours are 0 and a missing rate is 65; a divisor of 0 or less gives 0.
    """
    joined = quarters.join(labour, ["site", "quarter_start"], "left").join(site_tph(sites), "site", "left")
    hours = F.coalesce("planned_hours", F.lit(0.0))
    rate = F.coalesce("planned_rate", F.lit(DEFAULT_RATE))
    tph = F.coalesce("tph", F.lit(DEFAULT_TPH))
    v = F.col("volume")
    required = F.when(tph > 0, v / tph).otherwise(F.lit(0.0))
    return joined.select(
        "site",
        "shift_no",
        "quarter_start",
        "volume",
        hours.alias("planned_hours"),
        rate.alias("planned_rate"),
        required.alias("required_hours"),
        F.when(hours > 0, v / hours).otherwise(F.lit(0.0)).alias("throughput"),
        (hours - required).alias("discrepancy"),
        F.when(rate > 0, hours * rate).otherwise(F.lit(0.0)).alias("capacity"),
    )


def shift_totals(plan: DataFrame) -> DataFrame:
    """Sums per ``(site, shift_no)`` and per site (``shift_no`` null), in one grouping-sets pass."""
    rolled = plan.rollup("site", "shift_no").agg(
        F.grouping("site").alias("g_site"),
        F.sum("volume").alias("volume"),
        F.sum("planned_hours").alias("planned_hours"),
        F.sum("required_hours").alias("required_hours"),
        F.sum("capacity").alias("capacity"),
    )
    hours = F.col("planned_hours")
    return rolled.where(F.col("g_site") == 0).select(
        "site",
        "shift_no",
        "volume",
        "planned_hours",
        "required_hours",
        "capacity",
        F.when(hours > 0, F.col("volume") / hours).otherwise(F.lit(0.0)).alias("throughput"),
        (hours - F.col("required_hours")).alias("discrepancy"),
        (hours > F.col("required_hours")).alias("over_planned"),
    )


def balance_hours(quarters: DataFrame, sites: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """Proposed hours ``V / tph`` to one decimal (half up) when above 0.05, else 0."""
    joined = quarters.join(site_tph(sites), "site", "left")
    tph = F.coalesce("tph", F.lit(DEFAULT_TPH))
    q = F.col("volume") / tph
    return joined.select(
        "site",
        "quarter_start",
        "volume",
        F.when(q > 0.05, round_half_up(q, 1)).otherwise(F.lit(0.0)).alias("proposed_hours"),
        F.lit(rate).alias("proposed_rate"),
    )


def merge_labour(saved: DataFrame, proposed: DataFrame) -> DataFrame:
    """Adds the proposed quarters that have no saved entry; saved entries stay as they are."""
    keys = ["site", "quarter_start"]
    kept = saved.select(*keys, "planned_hours", "planned_rate", F.lit("saved").alias("source"))
    new = proposed.select(
        *keys,
        F.col("proposed_hours").alias("planned_hours"),
        F.col("proposed_rate").alias("planned_rate"),
        F.lit("proposed").alias("source"),
    )
    return kept.unionByName(new.join(saved.select(*keys), keys, "left_anti"))


def rebalance_hours(labour: DataFrame, proposed: DataFrame) -> DataFrame:
    """Proposed hours replace the planned ones; the planned rate stays, even a missing one.

    ``labour`` is ``(site, quarter_start, planned_hours, planned_rate, change)``. A quarter without
    an entry gets one at the proposed rate.
    """
    old = labour.withColumn("entered", F.lit(True))
    both = old.join(proposed.select("site", "quarter_start", "proposed_hours", "proposed_rate"), ["site", "quarter_start"], "full_outer")
    touched = F.col("proposed_hours").isNotNull()
    return both.select(
        "site",
        "quarter_start",
        F.when(touched, F.col("proposed_hours")).otherwise(F.col("planned_hours")).alias("planned_hours"),
        F.when(F.col("entered"), F.col("planned_rate")).otherwise(F.col("proposed_rate")).alias("planned_rate"),
        F.when(touched, "rebalanced").otherwise(F.col("change")).alias("change"),
    )


def edit_field(labour: DataFrame, sites: DataFrame, quarter: datetime, field: str, value: float) -> DataFrame:
    """Sets one field of one quarter at every site of ``sites``; the other field keeps its value.

    A site without an entry for the quarter gets one whose other field is null.
    """
    if field not in ("planned_hours", "planned_rate"):
        raise ValueError(f"unknown labour field {field!r}")
    edits = sites.where("site IS NOT NULL").select("site", ntz_lit(quarter).alias("quarter_start")).distinct()
    both = labour.join(edits.withColumn("edited", F.lit(True)), ["site", "quarter_start"], "full_outer")
    new = {
        field: F.when(F.col("edited"), F.lit(value)).otherwise(F.col(field)),
        "change": F.when(F.col("edited"), "edited").otherwise(F.col("change")),
    }
    return both.withColumns(new).select(*labour.columns)


def backlog_handoff(shift_sums: DataFrame, start_backlog: DataFrame) -> DataFrame:
    """``H(i) = max(0, H(i-1) + volume(i) - capacity(i))`` from the current backlog ``H0``.

    The clamped recurrence has a closed form: with ``S`` the running sum of volume - capacity,
    ``H(i) = S(i) - min(-H0, min over j <= i of S(j))``. Two windows over a site's few shifts,
    no loop.
    """
    w = Window.partitionBy("site").orderBy("shift_no").rowsBetween(Window.unboundedPreceding, 0)
    framed = shift_sums.join(start_backlog, "site").withColumn(
        "S", F.sum(F.col("volume") - F.col("capacity")).over(w)
    )
    handoff = F.col("S") - F.least(-F.col("H0"), F.min("S").over(w))
    framed = framed.withColumn("handoff_backlog", handoff)
    prev = F.lag("handoff_backlog").over(Window.partitionBy("site").orderBy("shift_no"))
    return framed.select(
        "site",
        "shift_no",
        "shift_start",
        F.coalesce(prev, F.col("H0")).alias("start_backlog"),
        "volume",
        "capacity",
        "handoff_backlog",
    )
