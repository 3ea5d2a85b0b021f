"""Reference SQL (DuckDB dialect) for the deterministic model jobs at run time 2024-03-14 14:00."""

from shiftcast.plans.reading_sql import RESAMPLE_INCREMENTS_SQL

_BLEND = "CASE WHEN a IS NOT NULL AND m IS NOT NULL THEN (a + m) / 2.0 ELSE coalesce(a, m) END"

CALENDAR_BASELINE_SQL = f"""
WITH ri AS ({RESAMPLE_INCREMENTS_SQL}), h AS (SELECT * FROM ri WHERE hour_ts < TIMESTAMP '2024-03-14 00:00:00'),
wa AS (SELECT site, dayname(hour_ts) AS wd, hour(hour_ts) AS hr, avg(increment) AS a FROM h GROUP BY ALL),
ma AS (SELECT site, month(hour_ts) AS mo, hour(hour_ts) AS hr, avg(increment) AS m FROM h GROUP BY ALL),
g AS (SELECT s.site, v.d + to_hours(r.hr) AS ts FROM (SELECT DISTINCT site FROM h) s,
      (VALUES (DATE '2024-03-14'), (DATE '2024-03-15')) AS v(d), range(0, 24) AS r(hr)),
j AS (SELECT g.site, g.ts, wa.a, ma.m FROM g
      LEFT JOIN wa ON wa.site = g.site AND wa.wd = dayname(g.ts) AND wa.hr = hour(g.ts)
      LEFT JOIN ma ON ma.site = g.site AND ma.mo = month(g.ts) AND ma.hr = hour(g.ts))
SELECT site, ts, a AS weekday_avg, m AS month_avg, {_BLEND} AS y FROM j
"""

FORECAST_ERROR_SCORES_SQL = f"""
WITH ri AS ({RESAMPLE_INCREMENTS_SQL}),
o AS (SELECT CAST(unnest(generate_series(DATE '2024-03-07', DATE '2024-03-13', INTERVAL 1 DAY)) AS DATE) AS d),
wa AS (SELECT o.d, ri.site, dayname(ri.hour_ts) AS wd, hour(ri.hour_ts) AS hr, avg(ri.increment) AS a
       FROM ri JOIN o ON ri.hour_ts < o.d GROUP BY ALL),
ma AS (SELECT o.d, ri.site, month(ri.hour_ts) AS mo, hour(ri.hour_ts) AS hr, avg(ri.increment) AS m
       FROM ri JOIN o ON ri.hour_ts < o.d GROUP BY ALL),
p AS (SELECT ri.site, ri.increment AS actual, wa.a, ma.m FROM ri JOIN o ON CAST(ri.hour_ts AS DATE) = o.d
      LEFT JOIN wa ON wa.d = o.d AND wa.site = ri.site AND wa.wd = dayname(ri.hour_ts) AND wa.hr = hour(ri.hour_ts)
      LEFT JOIN ma ON ma.d = o.d AND ma.site = ri.site AND ma.mo = month(ri.hour_ts) AND ma.hr = hour(ri.hour_ts)),
q AS (SELECT site, actual, {_BLEND} AS y FROM p),
b AS (SELECT *, avg(actual) OVER (PARTITION BY site) AS mean_a FROM q WHERE y IS NOT NULL)
SELECT site, count(*) AS pairs, avg(abs(y - actual)) AS mae, sqrt(avg((y - actual) * (y - actual))) AS rmse,
       100.0 * avg(abs(y - actual) / abs(actual)) FILTER (WHERE actual <> 0) AS mape,
       CASE WHEN sum((actual - mean_a) * (actual - mean_a)) > 0
            THEN 1.0 - sum((y - actual) * (y - actual)) / sum((actual - mean_a) * (actual - mean_a)) END AS r2
FROM b GROUP BY site
"""

SEASONAL_AUTOREGRESSION_SQL = f"""
WITH ri AS ({RESAMPLE_INCREMENTS_SQL}), h AS (SELECT * FROM ri WHERE hour_ts < TIMESTAMP '2024-03-14 00:00:00'),
pr AS (SELECT z.site, x.increment AS x, z.increment AS z FROM h z JOIN h x ON x.site = z.site AND x.hour_ts = z.hour_ts - INTERVAL 24 HOUR),
fit AS (SELECT site, var_pop(x) AS vx, regr_slope(z, x) AS sl, regr_intercept(z, x) AS ic, avg(z) AS mz
        FROM pr GROUP BY site HAVING count(*) >= 48),
co AS (SELECT site, CASE WHEN vx IS NULL OR vx = 0 OR sl IS NULL THEN 0.0 ELSE sl END AS slope,
              CASE WHEN vx IS NULL OR vx = 0 OR sl IS NULL THEN mz ELSE ic END AS intercept FROM fit),
d1 AS (SELECT co.site, DATE '2024-03-14' + to_hours(r.hr) AS ts, co.slope, co.intercept,
              co.intercept + co.slope * coalesce(h.increment, 0.0) AS y
       FROM co CROSS JOIN range(0, 24) AS r(hr)
       LEFT JOIN h ON h.site = co.site AND h.hour_ts = DATE '2024-03-13' + to_hours(r.hr))
SELECT site, ts, slope, intercept, y FROM d1
UNION ALL SELECT site, ts + INTERVAL 1 DAY, slope, intercept, intercept + slope * y FROM d1
"""
