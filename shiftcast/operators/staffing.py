"""Headcount per station from tomorrow's volume and the rate card in force at each site.

The rate card is long: ``(site, department, station, share, rate)``. Network defaults have a
null site; a site's override replaces a default field by field when the field is valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcast.functions import round6

# Half-shift periods of the next day: name, first hour, end hour (exclusive) and paid hours.
PERIODS = [("early", 6, 12, 6.0), ("late", 12, 18, 5.5), ("evening", 18, 23, 5.0), ("night", 0, 6, 6.0)]

MULTI_STATIONS = ["induct", "rebin", "pack"]
MULTI_LINES = ["line_1", "line_2"]
FAST_STATIONS = ["fast_a", "fast_b"]
PACK_STATIONS = ["pack_a", "pack_b", "pack_c"]


def effective_rates(card: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site, every default ``(department, station)`` with the site's latest valid override.

    The defaults are the network card, a fixed handful of rows. They are gathered by a scalar
    subquery into one array value that every site row carries, so there is no join between
    sites and defaults, and each site is handled on its own.
    """
    defaults = card.where(F.col("site").isNull()).agg(
        F.collect_list(F.struct("department", "station", "share", "rate"))
    ).scalar()
    grid = sites.select("site", F.inline(defaults))
    overrides = (
        card.where(F.col("site").isNotNull())
        .groupBy("site", "department", "station")
        .agg(F.max_by(F.struct("share", "rate"), F.struct("updated_at", "card_id")).alias("o"))
    )
    joined = grid.join(overrides, ["site", "department", "station"], "left")
    o_share = F.col("o.share")
    o_rate = F.col("o.rate")
    share_ok = o_share.isNotNull() & (o_share >= 0)
    rate_ok = o_rate.isNotNull() & (o_rate >= 0)
    share = F.when(share_ok, F.when(o_share > 1, o_share / 100.0).otherwise(o_share)).otherwise(F.col("share"))
    rate = F.when(rate_ok, o_rate).otherwise(F.col("rate"))
    return joined.select(
        "site",
        "department",
        "station",
        share.alias("share"),
        rate.alias("rate"),
        F.coalesce(share_ok | rate_ok, F.lit(False)).alias("overridden"),
    )


def rate_params(rates: DataFrame) -> DataFrame:
    """One row per site with every share and rate the formulas need, as columns."""
    def pick(dept: str, station: str, field: str) -> Column:
        cond = (F.col("department") == dept) & (F.col("station") == station)
        return F.max(F.when(cond, F.col(field))).alias(f"{dept}_{station}_{field}")

    wanted = [
        ("picking", "pick", "rate"),
        ("picking", "transfer", "rate"),
        ("picking", "productivity", "share"),
        ("multi", "mix", "share"),
        *[("multi", line, "share") for line in MULTI_LINES],
        *[("multi", s, "rate") for s in MULTI_STATIONS],
        ("singles", "fast_share", "share"),
        *[("singles", s, f) for s in FAST_STATIONS + PACK_STATIONS for f in ("share", "rate")],
    ]
    return rates.groupBy("site").agg(*[pick(d, s, f) for d, s, f in wanted])


def period_volumes(increments: DataFrame) -> DataFrame:
    """Sum of hourly increments in each half-shift period, plus the total of the four.

    ``increments`` is ``(site, ts, increment)`` for one day; hours outside every period (23)
    count in none.
    """
    h = F.hour("ts")
    sums = [
        F.coalesce(F.sum(F.when((h >= lo) & (h < hi), F.col("increment"))), F.lit(0.0)).alias(name)
        for name, lo, hi, _ in PERIODS
    ]
    per_site = increments.groupBy("site").agg(*sums)
    names = [p[0] for p in PERIODS]
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return per_site.select(
        "site",
        F.inline(
            F.array(
                *[F.struct(F.lit(n).alias("period"), F.col(n).alias("volume")) for n in names],
                F.struct(F.lit("total").alias("period"), total.alias("volume")),
            )
        ),
    )


def _with_hours(volumes: DataFrame) -> DataFrame:
    paid = F.create_map(*[x for name, _, _, hrs in PERIODS for x in (F.lit(name), F.lit(hrs))])
    return volumes.where(F.col("period") != "total").withColumn("hrs", F.element_at(paid, F.col("period")))


def _heads(volume: Column, productivity: Column, hrs: Column, rate: Column) -> Column:
    """``ceil(round6(volume / productivity / hrs / rate))``; null when a rate or productivity is 0 or less."""
    ok = (rate > 0) & (productivity > 0)
    return F.when(ok, F.ceil(round6(volume / productivity / hrs / rate))).cast("bigint")


def station_rows(volumes: DataFrame, params: DataFrame) -> DataFrame:
    """Volume and headcount per ``(site, period, line, station)`` for picking, both multi lines and singles."""
    p = _with_hours(volumes).join(params, "site", "left")
    v = F.col("volume")
    hrs = F.col("hrs")
    prod = F.col("picking_productivity_share")
    rows = [
        F.struct(
            F.lit("picking").alias("line"),
            F.lit("pick").alias("station"),
            v.alias("volume"),
            F.when(
                (F.col("picking_pick_rate") > 0) & (prod > 0),
                F.ceil(round6((v + F.col("picking_transfer_rate") * hrs) / prod / hrs / F.col("picking_pick_rate"))),
            ).cast("bigint").alias("heads"),
        )
    ]
    multi = v * F.col("multi_mix_share")
    for line in MULTI_LINES:
        line_volume = multi * F.col(f"multi_{line}_share")
        for station in MULTI_STATIONS:
            rows.append(
                F.struct(
                    F.lit(line).alias("line"),
                    F.lit(station).alias("station"),
                    line_volume.alias("volume"),
                    _heads(line_volume, prod, hrs, F.col(f"multi_{station}_rate")).alias("heads"),
                )
            )
    singles = v * (F.lit(1.0) - F.col("multi_mix_share"))
    fast = F.col("singles_fast_share_share")
    for station in FAST_STATIONS + PACK_STATIONS:
        part = fast if station in FAST_STATIONS else (F.lit(1.0) - fast)
        vol = singles * part * F.col(f"singles_{station}_share")
        rows.append(
            F.struct(
                F.lit("singles").alias("line"),
                F.lit(station).alias("station"),
                vol.alias("volume"),
                _heads(vol, prod, hrs, F.col(f"singles_{station}_rate")).alias("heads"),
            )
        )
    return p.select("site", "period", F.inline(F.array(*rows)))


def with_line_totals(stations: DataFrame) -> DataFrame:
    """Adds a ``total`` station per ``(site, period, line)`` summing the station ceilings."""
    totals = stations.groupBy("site", "period", "line").agg(F.sum("heads").alias("heads")).withColumn(
        "station", F.lit("total")
    )
    return stations.select("site", "period", "line", "station", "heads").unionByName(totals)
