"""Reference SQL (DuckDB dialect) for the snapshot jobs at run time 2024-03-14 14:00.

Documents are parsed with DuckDB's JSON functions, an independent route from the jobs' variant
parsing."""

_PRESENT = "coalesce(json_type(body, '{p}'), 'NULL') <> 'NULL'"

LOADED_SQL = f"""
WITH d AS (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body), json_valid(body) AS ok FROM snapshot_docs),
e AS (SELECT *, CASE WHEN ok THEN json_extract_string(body, '$.current_day.date') END AS today_date,
             CASE WHEN ok THEN json_extract_string(body, '$.next_day.date') END AS next_date FROM d)
SELECT doc_id, site, run_date, run_hour, stored_at, ok AS parsed, today_date, next_date,
       CASE WHEN ok THEN coalesce(TRY_CAST(json_extract(body, '$.current_day.target') AS DOUBLE), 1.0) END AS target,
       {', '.join(f"CASE WHEN ok THEN CAST(coalesce(CASE WHEN json_type(body, '{p}') = 'ARRAY' THEN json_array_length(body, '{p}') END, 0) AS INTEGER) END AS {n}" for n, p in [('nowcast_points', '$.current_day.nowcast'), ('baseline_points', '$.current_day.baseline'), ('next_points', '$.next_day.forecast'), ('extended_points', '$.extended')])},
       coalesce(ok AND today_date IS NOT NULL AND today_date <> 'N/A' AND next_date IS NOT NULL AND next_date <> 'N/A'
                AND {_PRESENT.format(p='$.ledger.metrics')} AND json_type(body, '$.extended') = 'ARRAY', false) AS strict,
       coalesce(ok AND {_PRESENT.format(p='$.current_day')} AND {_PRESENT.format(p='$.next_day')} AND {_PRESENT.format(p='$.ledger')}, false) AS basic,
       coalesce(ok AND {_PRESENT.format(p='$.next_day')} AND {_PRESENT.format(p='$.ledger.metrics')}, false) AS staffing,
       coalesce(ok AND today_date = strftime(run_date, '%Y-%m-%d'), false) AS date_matches,
       body
FROM e
"""

LOAD_SNAPSHOTS_SQL = f"""
SELECT doc_id, site, run_date, run_hour, parsed, today_date, next_date, target, nowcast_points, baseline_points,
       next_points, extended_points, strict, basic, staffing, date_matches
FROM ({LOADED_SQL})
"""

VALID_SNAPSHOTS_SQL = f"SELECT doc_id, site, run_date, run_hour, stored_at FROM ({LOADED_SQL}) WHERE strict"


def latest_sql(level: str = "strict") -> str:
    return f"""
SELECT site, doc_id, run_date, run_hour FROM (
  SELECT *, row_number() OVER (PARTITION BY site ORDER BY run_date + to_hours(run_hour) DESC, stored_at DESC, doc_id DESC) AS rn
  FROM ({LOADED_SQL})
  WHERE {level} AND run_date + to_hours(run_hour) BETWEEN TIMESTAMP '2024-03-12 15:00:00' AND TIMESTAMP '2024-03-14 14:00:00'
) WHERE rn = 1
"""


LATEST_SNAPSHOT_SQL = latest_sql()

SNAPSHOT_FOR_DAY_SQL = f"""
SELECT site, run_date, doc_id, run_hour FROM (
  SELECT *, row_number() OVER (PARTITION BY site, run_date ORDER BY run_hour DESC, stored_at DESC, doc_id DESC) AS rn
  FROM ({LOADED_SQL}) WHERE basic AND date_matches
) WHERE rn = 1
"""


def chosen_sql(level: str = "strict") -> str:
    return f"""SELECT d.doc_id, d.site, d.run_date, CASE WHEN json_valid(d.body) THEN d.body END AS body
FROM snapshot_docs d JOIN ({latest_sql(level)}) l USING (doc_id)"""


def curve_sql(path: str, level: str = "strict") -> str:
    """Entries of one curve of each chosen document, with their 1-based array position."""
    return f"""
SELECT doc_id, site, pos, strptime(lst[pos].Time, '%Y-%m-%dT%H:%M') AS ts, lst[pos].value AS value FROM (
  SELECT doc_id, site, lst, unnest(range(1, len(lst) + 1)) AS pos FROM (
    SELECT doc_id, site,
           CASE WHEN json_type(body, '{path}') = 'ARRAY'
                THEN from_json(json_extract(body, '{path}'), '[{{"Time":"VARCHAR","value":"DOUBLE"}}]') END AS lst
    FROM ({chosen_sql(level)})))
"""


def _numbers(path: str) -> str:
    return f"from_json(json_extract(body, '{path}'), '[\"DOUBLE\"]')"


def _last(path: str) -> str:
    return f"coalesce(CASE WHEN len({_numbers(path)}) > 0 THEN {_numbers(path)}[-1] END, 0.0)"


END_OF_DAY_SUMMARY_SQL = f"""
WITH c AS ({chosen_sql()}),
n AS (SELECT site, arg_max(value, ts) AS v FROM ({curve_sql('$.current_day.nowcast')}) GROUP BY site),
b AS (SELECT site, arg_max(value, ts) AS v FROM ({curve_sql('$.current_day.baseline')}) GROUP BY site),
x AS (SELECT site, arg_max(value, ts) AS v, arg_min(value, ts) AS o FROM ({curve_sql('$.next_day.forecast')}) GROUP BY site)
SELECT c.site, n.v AS nowcast_close, b.v AS baseline_close, x.v AS next_close,
       TRY_CAST(json_extract(c.body, '$.current_day.target') AS DOUBLE) AS target, x.v - x.o AS next_rise
FROM c LEFT JOIN n USING (site) LEFT JOIN b USING (site) LEFT JOIN x USING (site)
"""

TARGET_DEVIATION_SQL = f"""
SELECT site, target,
       CASE WHEN baseline_close IS NULL THEN NULL WHEN target IS NULL OR target <= 0 THEN 0.0
            ELSE 100.0 * (baseline_close - target) / target END AS baseline_dev,
       CASE WHEN nowcast_close IS NULL THEN NULL WHEN target IS NULL OR target <= 0 THEN 0.0
            ELSE 100.0 * (nowcast_close - target) / target END AS nowcast_dev
FROM ({END_OF_DAY_SUMMARY_SQL})
"""

DASHBOARD_KPIS_SQL = f"""
WITH c AS ({chosen_sql()}),
b AS (SELECT site, arg_max(value, pos) AS baseline_close FROM ({curve_sql('$.current_day.baseline')}) GROUP BY site),
k AS (SELECT site, doc_id, coalesce(TRY_CAST(json_extract(body, '$.current_day.target') AS DOUBLE), 1.0) AS target,
             {_last('$.ledger.metrics.backlog_a')} + {_last('$.ledger.metrics.backlog_b')} AS backlog,
             {_last('$.ledger.metrics.multi_target')} AS multi_last FROM c)
SELECT k.site, k.doc_id, k.target, b.baseline_close,
       CASE WHEN k.target <= 0 OR b.baseline_close IS NULL THEN 0.0 ELSE 100.0 * (b.baseline_close - k.target) / k.target END AS deviation_pct,
       k.backlog, CASE WHEN k.target = 0 THEN 0.0 ELSE k.multi_last / k.target END AS multi_share
FROM k LEFT JOIN b USING (site)
"""

NETWORK_REPORT_SQL = f"""
WITH s AS (SELECT DISTINCT site, region FROM sites WHERE site IS NOT NULL),
j AS (SELECT s.site, s.region, k.* EXCLUDE (site) FROM s LEFT JOIN ({DASHBOARD_KPIS_SQL}) k ON k.site = s.site),
l AS (SELECT 'region' AS level, * FROM j UNION ALL SELECT 'network', * REPLACE (NULL AS region) FROM j),
t AS (SELECT level, region, count(*) AS sites, count(*) - count(doc_id) AS silent,
             coalesce(sum(target) FILTER (WHERE baseline_close IS NOT NULL), 0.0) AS target,
             coalesce(sum(baseline_close), 0.0) AS forecast_close, coalesce(sum(backlog), 0.0) AS backlog
      FROM l GROUP BY level, region)
SELECT level, region, sites, silent, target, forecast_close,
       CASE WHEN target > 0 THEN 100.0 * (forecast_close - target) / target ELSE 0.0 END AS deviation_pct, backlog FROM t
"""

COMPARISON_CURVES_SQL = f"""
WITH c AS (SELECT *, TRY_CAST(json_extract_string(body, '$.current_day.date') AS DATE) AS day FROM ({chosen_sql()})),
h AS (SELECT site, day, body, unnest(range(0, 24)) AS hour FROM c),
ex AS (SELECT name, e.site, hour(e.ts) AS hour, arg_min(e.value, e.pos) AS v FROM (
         SELECT 'actual' AS name, * FROM ({curve_sql('$.current_day.actuals')})
         UNION ALL SELECT 'nowcast', * FROM ({curve_sql('$.current_day.nowcast')})
         UNION ALL SELECT 'baseline', * FROM ({curve_sql('$.current_day.baseline')})) e
       JOIN c USING (site) WHERE CAST(e.ts AS DATE) = c.day GROUP BY ALL),
bh AS (SELECT name, site, hour(ts) AS hour, arg_min(value, pos) AS v FROM (
         SELECT 'next_day' AS name, * FROM ({curve_sql('$.next_day.forecast')})
         UNION ALL SELECT 'prior_year', * FROM ({curve_sql('$.current_day.prior_year')})) GROUP BY ALL),
sh AS (SELECT site, hour, body,
              list_position(from_json(json_extract(body, '$.ledger.time_points'), '["VARCHAR"]'), lpad(CAST(hour AS VARCHAR), 2, '0') || ':00') AS p
       FROM h)
SELECT h.site, CAST(h.hour AS INTEGER) AS hour,
       (SELECT v FROM ex WHERE ex.site = h.site AND ex.hour = h.hour AND name = 'actual') AS actual,
       (SELECT v FROM ex WHERE ex.site = h.site AND ex.hour = h.hour AND name = 'nowcast') AS nowcast,
       (SELECT v FROM ex WHERE ex.site = h.site AND ex.hour = h.hour AND name = 'baseline') AS baseline,
       (SELECT v FROM bh WHERE bh.site = h.site AND bh.hour = h.hour AND name = 'next_day') AS next_day,
       (SELECT v FROM bh WHERE bh.site = h.site AND bh.hour = h.hour AND name = 'prior_year') AS prior_year,
       (SELECT CASE WHEN p > 0 AND {_numbers('$.ledger.metrics.shipped')}[p] <> 0 THEN {_numbers('$.ledger.metrics.shipped')}[p] END
        FROM sh WHERE sh.site = h.site AND sh.hour = h.hour) AS shipped
FROM h
"""

SPLIT_HORIZON_SQL = f"""
WITH e AS ({curve_sql('$.extended')}),
f AS (SELECT site, ts, arg_min(value, pos) AS value FROM e GROUP BY site, ts),
r AS ({LATEST_SNAPSHOT_SQL})
SELECT f.site, f.ts, f.value,
       CASE datediff('day', r.run_date, CAST(f.ts AS DATE)) WHEN 0 THEN 'today' WHEN 1 THEN 'tomorrow' ELSE 'later' END AS horizon
FROM f JOIN r USING (site)
"""

HORIZON_SUMMARY_SQL = f"""
WITH s AS ({SPLIT_HORIZON_SQL}),
i AS (SELECT *, lag(value) OVER (PARTITION BY site ORDER BY ts) AS prev FROM s)
SELECT site, min(ts) AS first_ts, max(ts) AS last_ts, arg_max(value, ts) AS last_value,
       sum(CASE WHEN prev IS NULL THEN 0.0 WHEN hour(ts) = 0 THEN value ELSE value - prev END) AS increment_sum
FROM i GROUP BY site
"""


def _at_hour(curve: str, h: int) -> str:
    return f"coalesce((SELECT arg_min(value, pos) FROM ({curve}) q WHERE q.site = c.site AND hour(q.ts) = {h}), 0.0)"


_BASE = curve_sql('$.current_day.baseline')
_NEXT = curve_sql('$.next_day.forecast')
_NOW = curve_sql('$.current_day.nowcast')
_ACT = curve_sql('$.current_day.actuals')

DAY_SHIFT_METRICS_SQL = f"""
WITH c AS (SELECT site FROM ({chosen_sql()})),
t AS (SELECT site, {_at_hour(_BASE, 6)} AS c6, {_at_hour(_BASE, 12)} AS c12, {_at_hour(_BASE, 18)} AS c18,
             (SELECT arg_max(value, pos) FROM ({_ACT}) a WHERE a.site = c.site) AS last_actual FROM c),
m AS (SELECT site, {_at_hour(_NEXT, 6)} AS c6, {_at_hour(_NEXT, 12)} AS c12, {_at_hour(_NEXT, 18)} AS c18 FROM c)
SELECT site, 'today' AS day, c12 - c6 AS first_half, c18 - c12 AS second_half, c18 - c6 AS total,
       CASE WHEN last_actual IS NOT NULL THEN last_actual - c6 ELSE 0.0 END AS progress FROM t
UNION ALL
SELECT site, 'tomorrow', c12 - c6, c18 - c12, c18 - c6, CAST(NULL AS DOUBLE) FROM m
"""

NIGHT_SHIFT_METRICS_SQL = f"""
WITH c AS (SELECT site FROM ({chosen_sql()})),
v AS (SELECT site, {_at_hour(_NOW, 23)} - {_at_hour(_NOW, 18)} AS evening, {_at_hour(_NEXT, 6)} - {_at_hour(_NEXT, 0)} AS early FROM c)
SELECT site, evening, early, evening + early AS total FROM v
"""
