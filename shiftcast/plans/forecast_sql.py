"""Reference SQL (DuckDB dialect) for the scaling and forecast-curve jobs, run time
2024-03-14 14:00. The raw forecast is the stand-in of the jobs: the hourly increment (or mean
level) of the same hour a week earlier."""

from shiftcast.plans.ledger_sql import DAY_TARGETS_SQL, LATEST_SHIFT_PLAN_SQL
from shiftcast.plans.reading_sql import CLEAN_READINGS_SQL, DAY_ACTUALS_SQL, RESAMPLE_INCREMENTS_SQL, SAME_DAY_SLOPE_SQL

TARGETS_TODAY_SQL = f"SELECT site, target, target_3day, multi_target FROM ({DAY_TARGETS_SQL}) WHERE ledger_date = DATE '2024-03-14'"

_TOD = "CASE WHEN {h} < 6 THEN 0.99 WHEN {h} < 12 THEN 1.05 ELSE 1.03 END"
_BLOCKS = "(CAST([0.87, 1.0, 1.03, 1.07, 1.08, 1.06, 1.01, 0.95] AS DOUBLE[]))"
_RATIO = "CASE WHEN target IS NULL OR target = 0 OR {num} IS NULL THEN 1.0 ELSE {num} / target END"

FALLBACK_SCALING_SQL = f"""
WITH t AS ({TARGETS_TODAY_SQL}),
r AS (SELECT site, {_RATIO.format(num="target_3day")} AS ratio FROM t),
b AS (SELECT site, ratio, 1.0 + 0.85 * (ratio - 1.0) AS base_scale FROM r),
n AS (SELECT *, least(greatest(base_scale, 0.65), 1.6) AS next_scale FROM b),
f AS (SELECT *, list_transform(range(0, 24), lambda h: next_scale * {_BLOCKS}[h // 3 + 1]) AS factors FROM n)
SELECT site, ratio, base_scale, next_scale, factors, list_sum(factors) / 24.0 AS avg_factor FROM f
"""

_PLAN_RATIO = f"""
WITH t AS ({TARGETS_TODAY_SQL}), pl AS ({LATEST_SHIFT_PLAN_SQL}), fb AS ({FALLBACK_SCALING_SQL}),
j AS (SELECT t.site, pl.site IS NOT NULL AS has_plan, pl.day_volume, pl.night_volume,
             0.35 * {_RATIO.format(num="t.target_3day").replace("target IS", "t.target IS").replace("target = 0", "t.target = 0").replace("/ target", "/ t.target")}
             + 0.35 * (CASE WHEN t.target IS NULL OR t.target = 0 OR pl.day_volume IS NULL THEN 1.0
                            ELSE (pl.day_volume + pl.night_volume) / t.target END) + 0.3 AS w,
             fb.ratio AS fb_ratio, fb.base_scale AS fb_base, fb.next_scale AS fb_next, fb.factors AS fb_factors
      FROM t LEFT JOIN pl USING (site) JOIN fb USING (site))
"""

SOFT_SCALING_SQL = f"""
{_PLAN_RATIO},
s AS (SELECT *, 1.0 + 0.5 * (w - 1.0) AS base FROM j),
n AS (SELECT *, least(greatest(base, 0.8), 1.3) AS nxt FROM s),
o AS (SELECT site,
             CASE WHEN has_plan THEN 'soft' ELSE 'fallback' END AS method,
             CASE WHEN has_plan THEN w ELSE fb_ratio END AS w,
             CASE WHEN has_plan THEN base ELSE fb_base END AS base_scale,
             CASE WHEN has_plan THEN nxt ELSE fb_next END AS next_scale,
             CASE WHEN has_plan THEN list_transform(range(0, 24), lambda h: nxt * ({_TOD.format(h="h")})) ELSE fb_factors END AS factors
      FROM n)
SELECT *, list_sum(factors) / 24.0 AS avg_factor FROM o
"""

STRONG_SCALING_SQL = f"""
{_PLAN_RATIO},
s AS (SELECT *, 1.0 + 0.9 * (w - 1.0) AS base,
             CASE WHEN day_volume + night_volume = 0 THEN 0.5 ELSE day_volume / (day_volume + night_volume) END AS s_day,
             CASE WHEN day_volume + night_volume = 0 THEN 0.5 ELSE night_volume / (day_volume + night_volume) END AS s_night
      FROM j),
n AS (SELECT *, least(greatest(base, 0.75), 1.65) AS nxt FROM s)
SELECT site,
       CASE WHEN has_plan THEN 'strong' ELSE 'fallback' END AS method,
       CASE WHEN has_plan THEN w ELSE fb_ratio END AS w,
       CASE WHEN has_plan THEN base ELSE fb_base END AS base_scale,
       CASE WHEN has_plan THEN nxt ELSE fb_next END AS next_scale,
       CASE WHEN has_plan
            THEN list_transform(range(0, 24), lambda h: nxt * ({_TOD.format(h="h")}) * (1.0 + 0.15 * (CASE WHEN h BETWEEN 6 AND 17 THEN s_day ELSE s_night END)))
            ELSE list_transform(range(0, 24), lambda h: fb_next * ({_TOD.format(h="h")})) END AS factors
FROM n
"""

SCALING_AUDIT_SQL = f"""
SELECT site, DATE '2024-03-14' AS run_date, method, w AS trend, base_scale, next_scale, avg_factor FROM ({SOFT_SCALING_SQL})
"""


def _raw(day: str, source_day: str, sites: str | None = None) -> str:
    """Stand-in raw increments for ``day``: the hourly increments of ``source_day``."""
    site_list = sites or "SELECT DISTINCT site FROM src"
    return f"""
WITH ri AS ({RESAMPLE_INCREMENTS_SQL}),
src AS (SELECT site, hour(hour_ts) AS hour, increment FROM ri WHERE CAST(hour_ts AS DATE) = DATE '{source_day}'),
g AS (SELECT site, unnest(range(0, 24)) AS hour FROM ({site_list}))
SELECT g.site, CAST(DATE '{day}' + to_hours(g.hour) AS TIMESTAMP) AS ts, g.hour, coalesce(src.increment, 0.0) AS y
FROM g LEFT JOIN src USING (site, hour)
"""


RAW_TODAY_SQL = _raw("2024-03-14", "2024-03-07")

_CLIPPED = """p AS (SELECT raw.*, CASE WHEN hour = 0 THEN 0.0 ELSE greatest(y, 0.0) END AS p FROM raw),
b AS (SELECT p.*, sum(p) OVER (PARTITION BY site) AS B FROM p)"""

_RUN = "OVER (PARTITION BY site, CAST(ts AS DATE) ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

BASELINE_FORECAST_SQL = f"""
WITH raw AS ({RAW_TODAY_SQL}), t AS ({TARGETS_TODAY_SQL}), {_CLIPPED},
k AS (SELECT b.*, CASE WHEN t.target IS NULL OR b.B = 0 THEN 1.0 ELSE t.target / b.B END AS k FROM b LEFT JOIN t USING (site))
SELECT site, ts, round_even(sum(k * p) {_RUN}, 0) AS value FROM k
"""

_ACTUAL_FRAME = """
L AS (SELECT site, coalesce(max(hour) FILTER (WHERE actual IS NOT NULL), -1) AS L,
             coalesce(arg_max(actual, hour) FILTER (WHERE actual IS NOT NULL), 0.0) AS CL FROM j GROUP BY site),
x AS (SELECT j.*, L.L, L.CL,
             coalesce(last_value(actual IGNORE NULLS) OVER (PARTITION BY j.site ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS carried
      FROM j JOIN L USING (site))"""

NOWCAST_SQL = f"""
WITH raw AS ({RAW_TODAY_SQL}), t AS ({TARGETS_TODAY_SQL}), {_CLIPPED},
k AS (SELECT b.*, (CASE WHEN t.target IS NULL OR b.B = 0 THEN 1.0 ELSE t.target / b.B END) * p AS kp FROM b LEFT JOIN t USING (site)),
a AS (SELECT site, hour(ts) AS hour, arg_min(workable, ts) AS actual FROM ({DAY_ACTUALS_SQL}) GROUP BY ALL),
j AS (SELECT k.*, a.actual FROM k LEFT JOIN a USING (site, hour)),
{_ACTUAL_FRAME},
z AS (SELECT x.*, sum(CASE WHEN hour > L THEN kp ELSE 0.0 END) {_RUN} AS ahead FROM x)
SELECT site, ts, round_even(greatest(CASE WHEN hour > L THEN CL + ahead ELSE carried END, 0.0), 0) AS value,
       hour <= L AS actual
FROM z
"""


def _next_day(day: str, source_day: str, sites: str | None = None) -> str:
    return f"""
WITH raw AS ({_raw(day, source_day, sites)}), t AS ({TARGETS_TODAY_SQL}), s AS ({SOFT_SCALING_SQL}), {_CLIPPED},
g AS (SELECT b.*, 0.7 * b.B + 0.3 * coalesce(t.target, 0.0) * coalesce(s.next_scale, 1.0) AS G
      FROM b LEFT JOIN t USING (site) LEFT JOIN s USING (site))
SELECT site, ts, round_even(sum(CASE WHEN B = 0 THEN 0.0 ELSE p * G / B END) {_RUN}, 0) AS value FROM g
"""


NEXT_DAY_FORECAST_SQL = _next_day("2024-03-15", "2024-03-08")

_BASE_SITES = f"SELECT DISTINCT site FROM ({RAW_TODAY_SQL})"

ROLLING_FORECAST_SQL = f"""
WITH raw AS ({RAW_TODAY_SQL}), {_CLIPPED},
a AS (SELECT site, hour(ts) AS hour, arg_max(workable, ts) AS actual FROM ({DAY_ACTUALS_SQL}) GROUP BY ALL),
j AS (SELECT b.*, a.actual FROM b LEFT JOIN a USING (site, hour)),
{_ACTUAL_FRAME},
z AS (SELECT x.*, sum(CASE WHEN hour > L THEN p ELSE 0.0 END) {_RUN} AS ahead FROM x),
today AS (SELECT site, ts, CASE WHEN hour > L THEN round_even(CL + ahead, 0) ELSE actual END AS value FROM z WHERE hour >= 14)
SELECT * FROM today
UNION ALL SELECT * FROM ({_next_day("2024-03-15", "2024-03-08", _BASE_SITES)})
UNION ALL SELECT * FROM ({_next_day("2024-03-16", "2024-03-09", _BASE_SITES)}) WHERE ts < TIMESTAMP '2024-03-16 14:00:00'
"""

ANCHOR_TO_ACTUALS_SQL = f"""
WITH f AS ({BASELINE_FORECAST_SQL}),
a AS (SELECT site, hour(ts) AS hour, arg_max(workable, ts) AS actual FROM ({DAY_ACTUALS_SQL}) GROUP BY ALL),
j AS (SELECT f.site, f.ts, hour(f.ts) AS hour, f.value, a.actual FROM f LEFT JOIN a ON a.site = f.site AND a.hour = hour(f.ts)),
m AS (SELECT site, max(hour) FILTER (WHERE actual IS NOT NULL) AS m,
             arg_max(actual - value, hour) FILTER (WHERE actual IS NOT NULL) AS d FROM j GROUP BY site)
SELECT j.site, j.ts,
       CASE WHEN m.m IS NULL THEN j.value WHEN j.hour > m.m THEN floor(j.value + m.d + 0.5)
            ELSE coalesce(j.actual, j.value) END AS value
FROM j JOIN m USING (site)
"""

ACTUAL_TRACKING_SQL = f"""
WITH a AS (SELECT site, max(ts) AS ts, arg_max(workable, ts) AS actual FROM ({DAY_ACTUALS_SQL}) GROUP BY site),
f AS ({BASELINE_FORECAST_SQL})
SELECT a.site, a.ts, a.actual, f.value AS forecast,
       CASE WHEN f.value > 0 THEN 100.0 * (a.actual - f.value) / f.value END AS gap_pct
FROM a JOIN f ON f.site = a.site AND hour(f.ts) = hour(a.ts)
"""

YOY_DAY_SQL = f"""
WITH f AS (SELECT site, value AS close FROM ({BASELINE_FORECAST_SQL}) WHERE hour(ts) = 23),
c AS ({CLEAN_READINGS_SQL}),
p AS (SELECT site, arg_max(workable, ts) AS prior FROM c WHERE CAST(ts AS DATE) = DATE '2023-03-14' GROUP BY site)
SELECT f.site, f.close, p.prior, CASE WHEN p.prior > 0 THEN 100.0 * (f.close - p.prior) / p.prior END AS change_pct
FROM f JOIN p USING (site)
"""


def _levels(day: str, source_day: str) -> str:
    return f"""
WITH c AS ({CLEAN_READINGS_SQL}),
src AS (SELECT site, hour(ts) AS hour, avg(workable) AS m FROM c WHERE CAST(ts AS DATE) = DATE '{source_day}' GROUP BY ALL),
g AS (SELECT site, unnest(range(0, 24)) AS hour FROM (SELECT DISTINCT site FROM src))
SELECT g.site, g.hour, CAST(DATE '{day}' + to_hours(g.hour) AS TIMESTAMP) AS ts,
       coalesce(last_value(src.m IGNORE NULLS) OVER (PARTITION BY g.site ORDER BY g.hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS b
FROM g LEFT JOIN src USING (site, hour)
"""


LEVELS_TODAY_SQL = _levels("2024-03-14", "2024-03-07")

_LEVEL_K = f"""lv AS ({LEVELS_TODAY_SQL}), t AS ({TARGETS_TODAY_SQL}),
b23 AS (SELECT site, max(b) FILTER (WHERE hour = 23) AS b23 FROM lv GROUP BY site),
k AS (SELECT lv.*, CASE WHEN t.target IS NULL OR b23.b23 = 0 THEN 1.0 ELSE t.target / b23.b23 END AS k
      FROM lv JOIN b23 USING (site) LEFT JOIN t USING (site))"""

WEIGHTED_NOWCAST_SQL = f"""
WITH {_LEVEL_K},
sl AS ({SAME_DAY_SLOPE_SQL}),
a AS (SELECT site, hour(ts) AS hour, arg_min(workable, ts) AS actual FROM ({DAY_ACTUALS_SQL}) GROUP BY ALL),
j AS (SELECT k.*, coalesce(sl.slope, 0.0) AS slope, a.actual FROM k LEFT JOIN sl USING (site) LEFT JOIN a USING (site, hour)),
{_ACTUAL_FRAME},
w AS (SELECT *, CASE WHEN hour < 18 THEN 0.5 ELSE 0.4 END AS w1, CASE WHEN hour < 18 THEN 0.3 ELSE 0.35 END AS w2,
             CASE WHEN hour < 18 THEN 0.2 ELSE 0.25 END AS w3 FROM x)
SELECT site, ts,
       round_even(greatest(CASE WHEN hour > L THEN w1 * b + w2 * b * k + w3 * (b + slope * (hour - L)) ELSE carried END, 0.0), 0) AS value
FROM w
"""

WEIGHTED_BASELINE_SQL = f"""
WITH {_LEVEL_K},
w AS (SELECT *, CASE WHEN hour < 12 THEN 0.3 WHEN hour < 18 THEN 0.4 ELSE 0.5 END AS w FROM k)
SELECT site, ts, round_even(greatest((1.0 - w) * b + w * b * k, 0.0), 0) AS value FROM w
"""

ROLLING_LEVEL_FORECAST_SQL = f"""
WITH lv AS ({LEVELS_TODAY_SQL}), s AS ({STRONG_SCALING_SQL}),
g AS (SELECT site, TIMESTAMP '2024-03-14 14:00:00' + to_hours(unnest(range(0, 48))) AS ts FROM (SELECT DISTINCT site FROM lv)),
j AS (SELECT g.site, g.ts, lv.b, coalesce(s.factors[hour(g.ts) + 1], 1.0) AS f,
             CASE WHEN CAST(g.ts AS DATE) = DATE '2024-03-14' THEN 1.0 ELSE 0.95 END AS d
      FROM g JOIN lv ON lv.site = g.site AND lv.hour = hour(g.ts) LEFT JOIN s ON s.site = g.site)
SELECT site, ts, CASE WHEN hour(ts) = 0 THEN 0.0 ELSE greatest(round_even(b * f * d, 0), 0.0) END AS value FROM j
"""

REBASED_NEXT_DAY_SQL = f"""
WITH lv AS ({_levels("2024-03-15", "2024-03-07")}), s AS ({STRONG_SCALING_SQL}),
a AS (SELECT lv.site, lv.ts, lv.hour, greatest(round_even(lv.b * coalesce(s.factors[lv.hour + 1], 1.0), 0), 0.0) AS a
      FROM lv LEFT JOIN s USING (site))
SELECT site, ts, greatest(a - first_value(a) OVER (PARTITION BY site ORDER BY ts), 0.0) AS value FROM a
"""
