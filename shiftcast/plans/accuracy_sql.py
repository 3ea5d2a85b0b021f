"""Reference SQL (DuckDB dialect) for the accuracy jobs at run time 2024-03-14 14:00."""

from shiftcast.plans.ledger_sql import DAY_TARGETS_SQL
from shiftcast.plans.reading_sql import CLEAN_READINGS_SQL, RESAMPLE_INCREMENTS_SQL
from shiftcast.plans.snapshot_sql import LOADED_SQL

_USABLE = "workable IS NOT NULL AND NOT isnan(workable)"

_PATHS = {
    "nowcast": "$.current_day.nowcast", "baseline": "$.current_day.baseline",
    "next_day": "$.next_day.forecast", "extended": "$.extended",
}
_ERRORS = """avg(abs({f} - {a})) AS mae, avg({f} - {a}) AS bias,
       100.0 * avg(abs({f} - {a}) / abs({a})) FILTER (WHERE {a} <> 0) AS mape"""


def _points(kind: str, path: str) -> str:
    return f"""
SELECT site, run_date, run_hour, doc_id, '{kind}' AS kind, pos, strptime(lst[pos].Time, '%Y-%m-%dT%H:%M') AS ts, lst[pos].value AS value FROM (
  SELECT *, unnest(range(1, len(lst) + 1)) AS pos FROM (
    SELECT site, run_date, run_hour, doc_id, CASE WHEN json_type(body, '{path}') = 'ARRAY'
           THEN from_json(json_extract(body, '{path}'), '[{{"Time":"VARCHAR","value":"DOUBLE"}}]') END AS lst FROM d))"""


PUBLISHED_FORECAST_ACCURACY_SQL = f"""
WITH d AS (SELECT * FROM ({LOADED_SQL}) WHERE basic
           QUALIFY row_number() OVER (PARTITION BY site, run_date, run_hour ORDER BY stored_at DESC, doc_id DESC) = 1),
p AS (SELECT * FROM ({' UNION ALL '.join(_points(*item) for item in _PATHS.items())})
      QUALIFY row_number() OVER (PARTITION BY doc_id, kind, ts ORDER BY pos) = 1),
c AS ({CLEAN_READINGS_SQL})
SELECT p.site, kind, run_hour, CAST(date_diff('day', run_date, CAST(p.ts AS DATE)) AS INTEGER) AS lead_days, count(*) AS pairs,
       {_ERRORS.format(f='value', a='workable')}
FROM p JOIN c ON c.site = p.site AND c.ts = p.ts
WHERE value IS NOT NULL AND p.ts > run_date + to_hours(run_hour)
GROUP BY ALL
"""

NOWCAST_REPLAY_SQL = f"""
WITH c AS ({CLEAN_READINGS_SQL}), h AS ({RESAMPLE_INCREMENTS_SQL}),
days AS (SELECT site, CAST(ts AS DATE) AS date, arg_max(workable, ts) AS actual_close FROM c WHERE ts < TIMESTAMP '2024-03-14' GROUP BY ALL),
runs AS (SELECT * FROM days, (VALUES ('08:30'), ('12:15'), ('20:30'), ('23:15')) AS t(run_time)
         WHERE EXISTS (SELECT 1 FROM h WHERE h.site = days.site AND CAST(h.hour_ts AS DATE) = days.date - 7)),
known AS (SELECT r.site, r.date, r.run_time, hour(c.ts) AS hour, arg_min(c.workable, c.ts) AS first FROM runs r
          JOIN c ON c.site = r.site AND CAST(c.ts AS DATE) = r.date AND c.ts <= r.date + CAST(r.run_time || ':00' AS TIME) GROUP BY ALL),
last AS (SELECT site, date, run_time, max(hour) AS hour, arg_max(first, hour) AS value FROM known GROUP BY ALL),
f AS (SELECT r.site, r.date, r.run_time, r.actual_close, coalesce(any_value(l.value), 0.0) + coalesce(sum(greatest(h.increment, 0.0)
        ORDER BY h.hour_ts) FILTER (WHERE hour(h.hour_ts) > coalesce(l.hour, -1) AND hour(h.hour_ts) > 0), 0.0) AS raw
      FROM runs r LEFT JOIN last l USING (site, date, run_time)
      LEFT JOIN h ON h.site = r.site AND CAST(h.hour_ts AS DATE) = r.date - 7 GROUP BY ALL)
SELECT site, date, run_time, round_even(greatest(raw, 0.0), 0) AS forecast_close, actual_close,
       CASE WHEN actual_close <> 0 THEN 100.0 * (round_even(greatest(raw, 0.0), 0) - actual_close) / actual_close END AS error_pct
FROM f
"""

EXTERNAL_PLAN_ACCURACY_SQL = f"""
WITH a AS (SELECT site, CAST(ts AS DATE) AS date, arg_max(workable, ts) AS actual FROM ({CLEAN_READINGS_SQL})
           WHERE ts < TIMESTAMP '2024-03-14' GROUP BY ALL),
s AS (SELECT * FROM shift_plans WHERE shift IN ('DAY_SHIFT', 'NIGHT_SHIFT')
      QUALIFY row_number() OVER (PARTITION BY site, plan_date, shift ORDER BY plan_id) = 1),
v AS (SELECT site, ledger_date AS date, 'target' AS source, target AS value FROM ({DAY_TARGETS_SQL}) WHERE target > 0
      UNION ALL SELECT site, plan_date, 'shift_plan', sum(volume) FROM s GROUP BY site, plan_date HAVING count(volume) = 2)
SELECT site, source, count(*) AS days, avg(value - actual) AS bias, avg(abs(value - actual)) AS mae,
       100.0 * avg(abs(value - actual) / abs(actual)) FILTER (WHERE actual <> 0) AS mape
FROM v JOIN a USING (site, date) GROUP BY ALL
"""

LATE_DATA_EFFECT_SQL = f"""
WITH r AS (SELECT *, CAST(ts AS DATE) AS date FROM readings WHERE {_USABLE} AND ts < TIMESTAMP '2024-03-14'),
t AS (SELECT site, date, run_time, date + CAST(run_time || ':00' AS TIME) AS run_ts
      FROM (SELECT DISTINCT site, date FROM r), (VALUES ('08:30'), ('12:15'), ('20:30'), ('23:15')) AS v(run_time)),
n AS (SELECT t.*, ts, workable FROM t JOIN r USING (site, date) WHERE ts <= run_ts
      QUALIFY row_number() OVER (PARTITION BY site, date, run_time ORDER BY ts DESC, reading_id DESC) = 1),
p AS (SELECT t.*, ts, workable FROM t JOIN r USING (site, date) WHERE ts <= run_ts AND loaded_at <= run_ts
      QUALIFY row_number() OVER (PARTITION BY site, date, run_time ORDER BY ts DESC, reading_id DESC) = 1)
SELECT site, date, run_time, n.ts AS now_ts, n.workable AS now_value, p.ts AS then_ts, p.workable AS then_value,
       n.workable - coalesce(p.workable, 0.0) AS missed
FROM n LEFT JOIN p USING (site, date, run_time)
"""

LABOUR_PLAN_OUTCOME_SQL = f"""
WITH c AS (SELECT site, CAST(ts AS DATE) AS date, ts, workable FROM ({CLEAN_READINGS_SQL})),
l AS (SELECT * FROM labour_entries WHERE entered_at <= quarter_start AND quarter_start + INTERVAL 3 HOUR <= TIMESTAMP '2024-03-14 14:00:00'
      QUALIFY row_number() OVER (PARTITION BY site, quarter_start ORDER BY entered_at DESC, entry_id DESC) = 1),
v AS (SELECT l.site, l.quarter_start, CASE WHEN count(c.ts) > 0 THEN greatest(
        coalesce(arg_max(c.workable, c.ts) FILTER (WHERE c.ts < l.quarter_start + INTERVAL 3 HOUR), 0.0)
        - coalesce(arg_max(c.workable, c.ts) FILTER (WHERE c.ts < l.quarter_start), 0.0), 0.0) END AS volume
      FROM l LEFT JOIN c ON c.site = l.site AND c.date = CAST(l.quarter_start AS DATE) GROUP BY ALL),
j AS (SELECT site, quarter_start, volume, coalesce(planned_hours, 0.0) AS hours, coalesce(planned_rate, 65.0) AS rate,
             coalesce(target_tph, 60.0) AS tph
      FROM l JOIN v USING (site, quarter_start) LEFT JOIN sites USING (site)),
k AS (SELECT *, CASE WHEN volume IS NULL THEN NULL WHEN tph > 0 THEN volume / tph ELSE 0.0 END AS required,
             CASE WHEN rate > 0 THEN hours * rate ELSE 0.0 END AS capacity FROM j)
SELECT site, quarter_start, volume AS actual_volume, hours AS planned_hours, rate AS planned_rate, required AS required_hours,
       CASE WHEN volume IS NULL THEN NULL WHEN hours > 0 THEN volume / hours ELSE 0.0 END AS throughput,
       hours - required AS discrepancy, capacity,
       CASE WHEN volume IS NOT NULL THEN greatest(volume - capacity, 0.0) END AS unmet
FROM k
"""
