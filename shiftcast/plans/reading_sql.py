"""Reference SQL (DuckDB dialect) stating what the reading jobs return, over the delivered
tables registered as views under their own names. Tests compare each job with its statement."""

CLEAN_READINGS_SQL = """
SELECT site, ts, workable, reading_id FROM (
  SELECT site, ts, workable, reading_id,
         row_number() OVER (PARTITION BY site, ts ORDER BY reading_id DESC) AS rn
  FROM readings WHERE workable IS NOT NULL AND NOT isnan(workable)
) WHERE rn = 1
"""

DEDUPE_READINGS_SQL = """
SELECT site, ts, workable, reading_id, copies FROM (
  SELECT site, ts, workable, reading_id,
         row_number() OVER (PARTITION BY site, ts ORDER BY reading_id DESC) AS rn,
         count(*) OVER (PARTITION BY site, ts) AS copies
  FROM readings
) WHERE rn = 1
"""

PROFILE_READINGS_SQL = f"""
WITH c AS ({CLEAN_READINGS_SQL}), n AS (SELECT site, count(*) AS clean_rows FROM c GROUP BY site)
SELECT r.site, count(*) AS raw_rows, min(r.ts) AS first_ts, max(r.ts) AS last_ts,
       coalesce(any_value(n.clean_rows), 0) AS clean_rows,
       count(*) FILTER (WHERE r.workable IS NULL OR isnan(r.workable)) AS null_rows
FROM readings r LEFT JOIN n USING (site) GROUP BY r.site
"""

COUNTER_INCREMENTS_SQL = f"""
WITH c AS ({CLEAN_READINGS_SQL}),
d AS (SELECT site, CAST(ts AS DATE) AS date, ts, workable,
             lag(workable) OVER (PARTITION BY site, CAST(ts AS DATE) ORDER BY ts) AS prev FROM c)
SELECT site, date, ts, workable,
       CASE WHEN prev IS NULL THEN 0.0 ELSE greatest(workable - prev, 0.0) END AS increment FROM d
"""

CURVE_INCREMENTS_SQL = f"""
WITH c AS ({CLEAN_READINGS_SQL})
SELECT site, CAST(ts AS DATE) AS date, ts,
       workable - coalesce(lag(workable) OVER (PARTITION BY site, CAST(ts AS DATE) ORDER BY ts), 0.0) AS increment
FROM c
"""

RESAMPLE_INCREMENTS_SQL = f"""
WITH inc AS ({COUNTER_INCREMENTS_SQL}),
span AS (SELECT site, date_trunc('hour', min(ts)) AS f, date_trunc('hour', max(ts)) AS l FROM inc GROUP BY site),
grid AS (SELECT site, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS hour_ts FROM span),
h AS (SELECT site, date_trunc('hour', ts) AS hour_ts, sum(increment) AS s FROM inc GROUP BY ALL)
SELECT g.site, g.hour_ts, coalesce(h.s, 0.0) AS increment FROM grid g LEFT JOIN h USING (site, hour_ts)
"""

RESAMPLE_LEVELS_SQL = f"""
WITH c AS ({CLEAN_READINGS_SQL}),
span AS (SELECT site, date_trunc('hour', min(ts)) AS f, date_trunc('hour', max(ts)) AS l FROM c GROUP BY site),
grid AS (SELECT site, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS hour_ts FROM span),
h AS (SELECT site, date_trunc('hour', ts) AS hour_ts, avg(workable) AS m FROM c GROUP BY ALL)
SELECT g.site, g.hour_ts,
       last_value(h.m IGNORE NULLS) OVER (PARTITION BY g.site ORDER BY g.hour_ts
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level,
       h.m IS NULL AS filled
FROM grid g LEFT JOIN h USING (site, hour_ts)
"""

DAY_ACTUALS_SQL = f"""
WITH c AS ({CLEAN_READINGS_SQL})
SELECT site, ts, workable FROM c
WHERE CAST(ts AS DATE) = DATE '2024-03-14' AND ts <= TIMESTAMP '2024-03-14 14:00:00'
"""

PRIOR_YEAR_CURVE_SQL = f"""
WITH c AS ({CLEAN_READINGS_SQL}),
req AS (SELECT * FROM (VALUES ('today', DATE '2024-03-14'), ('tomorrow', DATE '2024-03-15')) AS t(horizon, request_date))
SELECT c.site, req.horizon, req.request_date, c.ts, c.workable
FROM c JOIN req ON CAST(c.ts AS DATE) = CAST(req.request_date - INTERVAL 1 YEAR AS DATE)
"""

INTERVAL_VOLUME_SQL = f"""
WITH inc AS ({CURVE_INCREMENTS_SQL}),
iv AS (SELECT * FROM (VALUES (TIMESTAMP '2024-03-13 18:00:00', TIMESTAMP '2024-03-14 06:00:00'),
                             (TIMESTAMP '2024-03-14 06:00:00', TIMESTAMP '2024-03-14 14:00:00')) AS t(start_ts, end_ts)),
s AS (SELECT DISTINCT site FROM inc)
SELECT s.site, iv.start_ts, iv.end_ts,
       coalesce((SELECT sum(increment) FROM inc WHERE inc.site = s.site AND inc.ts >= iv.start_ts AND inc.ts < iv.end_ts), 0.0) AS volume
FROM s, iv
"""

SAME_DAY_SLOPE_SQL = f"""
WITH c AS ({CLEAN_READINGS_SQL}), a AS ({DAY_ACTUALS_SQL}),
st AS (SELECT site, count(*) AS n, arg_max(workable, ts) AS last, arg_min(workable, ts) AS first FROM a GROUP BY site)
SELECT s.site, coalesce(st.n, 0) AS readings,
       CASE WHEN st.n >= 2 THEN (st.last - st.first) / (st.n - 1) ELSE 0.0 END AS slope
FROM (SELECT DISTINCT site FROM c) s LEFT JOIN st USING (site)
"""

CALENDAR_FEATURES_SQL = f"""
WITH c AS ({CLEAN_READINGS_SQL})
SELECT site, ts, workable, hour(ts) AS hour, CAST(ts AS DATE) AS date, dayname(ts) AS weekday,
       isodow(ts) - 1 AS weekday_no, month(ts) AS month, weekofyear(ts) AS iso_week,
       isodow(ts) >= 6 AS weekend,
       CASE WHEN month(ts) IN (12, 1, 2) THEN 'Winter' WHEN month(ts) IN (3, 4, 5) THEN 'Spring'
            WHEN month(ts) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
       hour(ts) BETWEEN 6 AND 17 AS peak
FROM c
"""

HOLIDAY_FLAGS_SQL = f"""
WITH c AS ({CLEAN_READINGS_SQL}), d AS (SELECT DISTINCT site, CAST(ts AS DATE) AS date FROM c)
SELECT d.site, d.date,
       EXISTS (SELECT 1 FROM holidays h WHERE h.holiday_date = d.date) AS is_holiday,
       EXISTS (SELECT 1 FROM holidays h WHERE abs(datediff('day', h.holiday_date, d.date)) <= 3) AS near_holiday,
       (SELECT min(holiday_name) FROM holidays h WHERE h.holiday_date = d.date) AS holiday_name
FROM d
"""


ENCODE_FEATURES_SQL = f"""
WITH f AS ({CALENDAR_FEATURES_SQL}), h AS ({HOLIDAY_FLAGS_SQL})
SELECT f.site, f.ts, f.hour, f.month, f.iso_week, CAST(f.weekend AS INTEGER) AS is_weekend,
       CAST(coalesce(h.is_holiday, false) AS INTEGER) AS is_holiday, CAST(coalesce(h.near_holiday, false) AS INTEGER) AS near_holiday,
       CAST(f.peak AS INTEGER) AS peak,
       CAST(f.weekday = 'Monday' AS INTEGER) AS wd_mon, CAST(f.weekday = 'Tuesday' AS INTEGER) AS wd_tue,
       CAST(f.weekday = 'Wednesday' AS INTEGER) AS wd_wed, CAST(f.weekday = 'Thursday' AS INTEGER) AS wd_thu,
       CAST(f.weekday = 'Friday' AS INTEGER) AS wd_fri, CAST(f.weekday = 'Saturday' AS INTEGER) AS wd_sat,
       CAST(f.weekday = 'Sunday' AS INTEGER) AS wd_sun,
       CAST(f.season = 'Winter' AS INTEGER) AS s_winter, CAST(f.season = 'Spring' AS INTEGER) AS s_spring,
       CAST(f.season = 'Summer' AS INTEGER) AS s_summer, CAST(f.season = 'Fall' AS INTEGER) AS s_fall,
       f.workable AS label
FROM f LEFT JOIN h ON h.site = f.site AND h.date = f.date
"""

READING_GAPS_SQL = f"""
WITH i AS ({COUNTER_INCREMENTS_SQL}),
n AS (SELECT site, ts, increment, date_trunc('hour', ts) AS gap_end,
             date_trunc('hour', lag(ts) OVER (PARTITION BY site ORDER BY ts)) + INTERVAL 1 HOUR AS gap_start FROM i)
SELECT site, gap_start, gap_end, CAST(date_diff('hour', gap_start, gap_end) AS BIGINT) AS hours, increment AS caught_up
FROM n WHERE gap_start < gap_end
"""
