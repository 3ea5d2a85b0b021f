"""Reference SQL (DuckDB dialect) for the trend jobs at the run time 2024-03-14 14:00, with
the 45-day lookback 2024-01-29 to 2024-03-13. Levels before a boundary are found by correlated
subqueries, a different route from the jobs' single aggregation per day."""

from shiftcast.plans.reading_sql import CLEAN_READINGS_SQL

LOOKBACK_SQL = f"""
SELECT * FROM ({CLEAN_READINGS_SQL})
WHERE ts >= TIMESTAMP '2024-01-29 00:00:00' AND ts < TIMESTAMP '2024-03-14 00:00:00'
"""

VALUE_BEFORE_SQL = f"""
WITH c AS ({LOOKBACK_SQL}),
d AS (SELECT DISTINCT site, CAST(ts AS DATE) AS date FROM c),
b AS (SELECT site, date, unnest(range(0, 25)) AS boundary_hour FROM d)
SELECT b.site, b.date, CAST(b.boundary_hour AS INTEGER) AS boundary_hour,
       coalesce((SELECT arg_max(c.workable, c.ts) FROM c
                 WHERE c.site = b.site AND CAST(c.ts AS DATE) = b.date
                   AND c.ts < b.date + to_hours(CAST(b.boundary_hour AS BIGINT))), 0.0) AS value
FROM b
"""

BLOCK_VOLUMES_SQL = f"""
WITH v AS ({VALUE_BEFORE_SQL}),
e AS (SELECT site, date, boundary_hour, value FROM v WHERE boundary_hour % 3 = 0)
SELECT a.site, a.date, dayname(a.date) AS weekday, CAST(a.boundary_hour / 3 AS INTEGER) AS block,
       greatest(b.value - a.value, 0.0) AS volume
FROM e a JOIN e b ON a.site = b.site AND a.date = b.date AND b.boundary_hour = a.boundary_hour + 3
"""

DAILY_TOTALS_SQL = f"""
SELECT site, date, weekday, sum(volume) AS total FROM ({BLOCK_VOLUMES_SQL}) GROUP BY ALL
"""

WEEKDAYS_SQL = "['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']"


def _trend_sql(source: str, keys: list[str], value: str, with_blocks: bool) -> str:
    key_list = ", ".join(keys)
    grid_blocks = ", unnest(range(0, 8)) AS block" if with_blocks else ""
    block_col = "CAST(g2.block AS INTEGER) AS block, " if with_blocks else ""
    return f"""
WITH src AS ({source}),
r AS (SELECT *, row_number() OVER (PARTITION BY {key_list} ORDER BY date DESC) AS rn FROM src),
s AS (SELECT {key_list}, avg({value}) FILTER (WHERE rn <= 6) AS al, avg({value}) FILTER (WHERE rn <= 3) AS ash,
             max({value}) FILTER (WHERE rn = 1) AS lv FROM r GROUP BY ALL),
g AS (SELECT site, unnest({WEEKDAYS_SQL}) AS weekday FROM (SELECT DISTINCT site FROM src)),
g2 AS (SELECT site, weekday{grid_blocks} FROM g),
f AS (SELECT g2.site, g2.weekday, {block_col}coalesce(s.al, 0.0) AS al, coalesce(s.ash, 0.0) AS ash,
             coalesce(s.lv, 0.0) AS lv
      FROM g2 LEFT JOIN s USING ({key_list}))
SELECT {key_list}, round_even(al, 2) AS avg_long, round_even(ash, 2) AS avg_short, round_even(lv, 2) AS last_volume,
       round_even(CASE WHEN al = 0 THEN CASE WHEN ash > 0 THEN 9999.0 ELSE 0.0 END
                       ELSE 100.0 * (ash - al) / al END, 2) AS pct_change
FROM f
"""


BLOCK_TRENDS_SQL = _trend_sql(BLOCK_VOLUMES_SQL, ["site", "weekday", "block"], "volume", True)

WEEKDAY_TRENDS_SQL = _trend_sql(DAILY_TOTALS_SQL, ["site", "weekday"], "total", False)

ROLLING_DAILY_MEAN_SQL = f"""
SELECT site, date, total,
       avg(total) OVER (PARTITION BY site ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_mean,
       CAST(count(total) OVER (PARTITION BY site ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS INTEGER) AS rows_used
FROM ({DAILY_TOTALS_SQL})
"""

OVERALL_SUMMARY_SQL = f"""
SELECT site, count(*) AS days, avg(total) AS mean_daily, arg_max(rolling_mean, date) AS latest_rolling,
       max(date) AS latest_date
FROM ({ROLLING_DAILY_MEAN_SQL}) GROUP BY site
"""

NOTABLE_TRENDS_SQL = f"""
SELECT site, weekday, block, pct_change, CASE WHEN pct_change > 0 THEN 'up' ELSE 'down' END AS direction
FROM ({BLOCK_TRENDS_SQL}) WHERE abs(pct_change) > 10
"""

_LABEL = """CASE WHEN pct_change IS NULL THEN 'unknown' WHEN pct_change > 5 THEN 'strong_up'
            WHEN pct_change > 1 THEN 'up' WHEN pct_change < -5 THEN 'strong_down'
            WHEN pct_change < -1 THEN 'down' ELSE 'stable' END"""

CLASSIFY_TRENDS_SQL = f"""
SELECT site, weekday, block, pct_change, {_LABEL} AS label,
       CASE WHEN floor(pct_change * 10 + 0.5) >= 0 THEN '+' ELSE '-' END
         || printf('%.1f', abs(floor(pct_change * 10 + 0.5) / 10)) || '%' AS text
FROM ({BLOCK_TRENDS_SQL})
"""

WEEKLY_TREND_REPORT_SQL = f"""
SELECT site, weekday, block, avg_long, avg_short, last_volume, pct_change, {_LABEL} AS label
FROM ({BLOCK_TRENDS_SQL})
"""

HOLIDAY_VOLUME_EFFECT_SQL = f"""
WITH c AS (SELECT site, CAST(ts AS DATE) AS date, hour(ts) // 3 AS block, arg_max(workable, ts) AS level
           FROM ({CLEAN_READINGS_SQL}) WHERE ts < TIMESTAMP '2024-03-14' GROUP BY ALL),
v AS (SELECT site, date, sum(greatest(level - previous, 0.0)) AS volume FROM (
        SELECT *, lag(level, 1, 0.0) OVER (PARTITION BY site, date ORDER BY block) AS previous FROM c) GROUP BY ALL),
plain AS (SELECT * FROM v WHERE NOT EXISTS (SELECT 1 FROM holidays h WHERE abs(date_diff('day', h.holiday_date, v.date)) <= 3)),
n AS (SELECT v.site, h.holiday_date, CAST(date_diff('day', h.holiday_date, v.date) AS INTEGER) AS day_offset, h.holiday_name, v.date, v.volume
      FROM v JOIN holidays h ON abs(date_diff('day', h.holiday_date, v.date)) <= 3),
p AS (SELECT n.site, n.date, plain.volume FROM (SELECT DISTINCT site, date FROM n) n
      JOIN plain ON plain.site = n.site AND plain.date < n.date AND date_diff('day', plain.date, n.date) % 7 = 0
      QUALIFY row_number() OVER (PARTITION BY n.site, n.date ORDER BY plain.date DESC) <= 6),
u AS (SELECT site, date, avg(volume) AS usual FROM p GROUP BY ALL)
SELECT n.site, holiday_date, day_offset, holiday_name, n.date, n.volume, usual,
       CASE WHEN usual <> 0 THEN 100.0 * (n.volume - usual) / usual END AS effect_pct
FROM n LEFT JOIN u ON u.site = n.site AND u.date = n.date
"""
