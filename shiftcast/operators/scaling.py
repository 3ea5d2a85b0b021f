"""Next-day scale factors from the day targets and the external shift plan.

Three profiles share one ratio ``w`` of targets to plan: *fallback* for sites without a plan,
*soft* and *strong* for sites with one. Each yields a next-day scale and 24 hourly factors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcast.functions import clamp

# Hourly shape of the fallback profile, one factor per 3-hour block from midnight.
FALLBACK_BLOCK_FACTORS = [0.87, 1.0, 1.03, 1.07, 1.08, 1.06, 1.01, 0.95]


def time_of_day(hour: int) -> float:
    """Time-of-day factor: 0.99 for hours 0-5, 1.05 for 6-11, 1.03 for 12-23."""
    if hour < 6:
        return 0.99
    if hour < 12:
        return 1.05
    return 1.03


def _ratio(num: Column, target: Column) -> Column:
    """``num / target``; 1 when the target is 0 or null or the numerator is null."""
    return F.when(target.isNull() | (target == 0) | num.isNull(), F.lit(1.0)).otherwise(num / target)


def _mean(factors: Column) -> Column:
    return F.aggregate(factors, F.lit(0.0), lambda acc, x: acc + x) / F.lit(24.0)


def fallback_scaling(targets: DataFrame) -> DataFrame:
    """``r = T3/T``; ``base = 1 + 0.85(r - 1)``; next scale is base clamped to [0.65, 1.6]."""
    ratio = _ratio(F.col("target_3day"), F.col("target"))
    base = F.lit(1.0) + F.lit(0.85) * (F.col("ratio") - F.lit(1.0))
    factors = F.array(*[F.col("next_scale") * F.lit(FALLBACK_BLOCK_FACTORS[h // 3]) for h in range(24)])
    return (
        targets.select("site", ratio.alias("ratio"))
        .withColumn("base_scale", base)
        .withColumn("next_scale", clamp(F.col("base_scale"), 0.65, 1.6))
        .withColumn("factors", factors)
        .withColumn("avg_factor", _mean(F.col("factors")))
    )


def _with_plan_ratio(targets: DataFrame, plan: DataFrame) -> DataFrame:
    t = F.col("target")
    joined = targets.join(plan.select("site", "day_volume", "night_volume"), "site", "left")
    w = (
        F.lit(0.35) * _ratio(F.col("target_3day"), t)
        + F.lit(0.35) * _ratio(F.col("day_volume") + F.col("night_volume"), t)
        + F.lit(0.3)
    )
    return joined.withColumn("has_plan", F.col("day_volume").isNotNull()).withColumn("w", w)


def soft_scaling(targets: DataFrame, plan: DataFrame) -> DataFrame:
    """With a plan: ``base = 1 + 0.5(w - 1)`` clamped to [0.8, 1.3], times time-of-day. Else fallback."""
    fb = fallback_scaling(targets).select(
        "site",
        F.col("ratio").alias("fb_ratio"),
        F.col("base_scale").alias("fb_base"),
        F.col("next_scale").alias("fb_next"),
        F.col("factors").alias("fb_factors"),
    )
    planned = _with_plan_ratio(targets, plan).join(fb, "site")
    base = F.lit(1.0) + F.lit(0.5) * (F.col("w") - F.lit(1.0))
    next_scale = clamp(base, 0.8, 1.3)
    factors = F.array(*[next_scale * F.lit(time_of_day(h)) for h in range(24)])
    has = F.col("has_plan")
    out = planned.select(
        "site",
        F.when(has, "soft").otherwise("fallback").alias("method"),
        F.when(has, F.col("w")).otherwise(F.col("fb_ratio")).alias("w"),
        F.when(has, base).otherwise(F.col("fb_base")).alias("base_scale"),
        F.when(has, next_scale).otherwise(F.col("fb_next")).alias("next_scale"),
        F.when(has, factors).otherwise(F.col("fb_factors")).alias("factors"),
    )
    return out.withColumn("avg_factor", _mean(F.col("factors")))


def strong_scaling(targets: DataFrame, plan: DataFrame) -> DataFrame:
    """With a plan: ``base = 1 + 0.9(w - 1)`` clamped to [0.75, 1.65]; hours weighted by shift share.

    Without one: the fallback next-day scale times the time-of-day factor.
    """
    fb = fallback_scaling(targets).select(
        "site",
        F.col("ratio").alias("fb_ratio"),
        F.col("base_scale").alias("fb_base"),
        F.col("next_scale").alias("fb_next"),
    )
    planned = _with_plan_ratio(targets, plan).join(fb, "site")
    base = F.lit(1.0) + F.lit(0.9) * (F.col("w") - F.lit(1.0))
    next_scale = clamp(base, 0.75, 1.65)
    total = F.col("day_volume") + F.col("night_volume")
    s_day = F.when(total == 0, F.lit(0.5)).otherwise(F.col("day_volume") / total)
    s_night = F.when(total == 0, F.lit(0.5)).otherwise(F.col("night_volume") / total)
    has = F.col("has_plan")
    factors = F.array(
        *[
            F.when(
                has,
                next_scale
                * F.lit(time_of_day(h))
                * (F.lit(1.0) + F.lit(0.15) * (s_day if 6 <= h <= 17 else s_night)),
            ).otherwise(F.col("fb_next") * F.lit(time_of_day(h)))
            for h in range(24)
        ]
    )
    return planned.select(
        "site",
        F.when(has, "strong").otherwise("fallback").alias("method"),
        F.when(has, F.col("w")).otherwise(F.col("fb_ratio")).alias("w"),
        F.when(has, base).otherwise(F.col("fb_base")).alias("base_scale"),
        F.when(has, next_scale).otherwise(F.col("fb_next")).alias("next_scale"),
        factors.alias("factors"),
    )


def scaling_audit(targets: DataFrame, plan: DataFrame, run_date) -> DataFrame:
    """One record per site and run: which profile was chosen, its trend ratio and scales."""
    return soft_scaling(targets, plan).select(
        "site",
        F.lit(run_date).cast("date").alias("run_date"),
        "method",
        F.col("w").alias("trend"),
        "base_scale",
        "next_scale",
        "avg_factor",
    )
