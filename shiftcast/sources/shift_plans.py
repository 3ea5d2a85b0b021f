"""The external shift plan: planned volume per site, date and shift.

Labels are compared exactly, as delivered: ``DAY_SHIFT`` and ``NIGHT_SHIFT``. The first row in
file order (smallest ``plan_id``) wins a repeated key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHIFT_LABELS = ("DAY_SHIFT", "NIGHT_SHIFT")


def known_label():
    return F.col("shift").isin(*SHIFT_LABELS)


def clean_shift_plans(plans: DataFrame) -> DataFrame:
    """One row per ``(site, plan_date, shift)`` with a known label; a null volume stays null."""
    return plans.where(known_label()).groupBy("site", "plan_date", "shift").agg(
        F.min_by("volume", "plan_id").alias("volume"), F.min("plan_id").alias("plan_id")
    )


def rejected_shift_plans(plans: DataFrame) -> DataFrame:
    return plans.where(~known_label()).withColumn("reason", F.lit("unknown_shift_label"))


def shift_plan_duplicates(plans: DataFrame) -> DataFrame:
    """Per site: rows that repeat a known ``(plan_date, shift)`` key."""
    return (
        plans.where(known_label())
        .groupBy("site", "plan_date", "shift")
        .agg((F.count(F.lit(1)) - 1).alias("extra"))
        .groupBy("site")
        .agg(F.sum("extra").alias("duplicate_rows"))
    )


def latest_shift_plan(plans: DataFrame) -> DataFrame:
    """Day and night volumes at each site's latest plan date; a missing shift or null volume is 0.

    One aggregation: the latest date and, per shift, the first row of that date are found
    together by ordering on ``(plan_date, -plan_id)``.
    """
    valid = plans.where(known_label())
    order = F.struct(F.col("plan_date"), -F.col("plan_id"))

    def first_of_latest(label: str):
        return F.max_by(
            F.struct(F.col("plan_date").alias("d"), F.col("volume").alias("v")),
            F.when(F.col("shift") == label, order),
        )

    per_site = valid.groupBy("site").agg(
        F.max("plan_date").alias("plan_date"),
        first_of_latest("DAY_SHIFT").alias("day"),
        first_of_latest("NIGHT_SHIFT").alias("night"),
    )

    def volume_at_latest(c: str):
        return F.coalesce(F.when(F.col(f"{c}.d") == F.col("plan_date"), F.col(f"{c}.v")), F.lit(0.0))

    return per_site.select(
        "site", "plan_date", volume_at_latest("day").alias("day_volume"), volume_at_latest("night").alias("night_volume")
    )
