"""Reference SQL (DuckDB dialect) for the ledger, shift-plan and delivery jobs, run time
2024-03-14 14:00."""

PLAIN_DECIMAL = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"

LEDGER_CELLS_SQL = """
WITH latest AS (SELECT *, max(delivered_at) OVER (PARTITION BY site, ledger_date) AS newest FROM ledger_cells),
k AS (SELECT site, ledger_date, try_cast(split_part(trim(hour_label), ':', 1) AS INTEGER) AS hour, metric, cell, cell_id
      FROM latest WHERE delivered_at = newest)
SELECT site, ledger_date, hour, metric, arg_max(cell, cell_id) AS cell FROM k
WHERE hour BETWEEN 0 AND 23 GROUP BY ALL
"""

INGEST_LEDGER_SQL = f"""
SELECT site, ledger_date, hour, metric,
       CASE WHEN regexp_full_match(trim(cell), {PLAIN_DECIMAL}) THEN round_even(CAST(trim(cell) AS DOUBLE), 2) ELSE 0.0 END AS value,
       trim(cell) = '' AS raw_blank
FROM ({LEDGER_CELLS_SQL})
"""

LEDGER_TODAY_SQL = f"""
SELECT site, hour, metric, value FROM ({INGEST_LEDGER_SQL})
WHERE ledger_date = DATE '2024-03-14' AND hour <= 14
"""

DAY_TARGETS_SQL = f"""
WITH w AS ({LEDGER_CELLS_SQL}),
f AS (SELECT *, CASE WHEN regexp_full_match(trim(cell), {PLAIN_DECIMAL}) THEN CAST(trim(cell) AS DOUBLE) END AS num,
             row_number() OVER (PARTITION BY site, ledger_date, metric ORDER BY hour) AS rn FROM w)
SELECT site, ledger_date,
       max(CASE WHEN metric = 'target' AND rn = 1 THEN num END) AS target,
       max(CASE WHEN metric = 'target_3day' AND rn = 1 THEN num END) AS target_3day,
       max(CASE WHEN metric = 'multi_target' AND rn = 1 THEN num END) AS multi_target
FROM f GROUP BY site, ledger_date
"""

INGEST_SHIFT_PLANS_SQL = """
SELECT site, plan_date, shift, volume, plan_id FROM (
  SELECT *, row_number() OVER (PARTITION BY site, plan_date, shift ORDER BY plan_id) AS rn
  FROM shift_plans WHERE shift IN ('DAY_SHIFT', 'NIGHT_SHIFT')
) WHERE rn = 1
"""

LATEST_SHIFT_PLAN_SQL = f"""
WITH p AS ({INGEST_SHIFT_PLANS_SQL}),
l AS (SELECT site, max(plan_date) AS plan_date FROM p GROUP BY site)
SELECT l.site, l.plan_date,
       coalesce(max(p.volume) FILTER (WHERE p.shift = 'DAY_SHIFT'), 0.0) AS day_volume,
       coalesce(max(p.volume) FILTER (WHERE p.shift = 'NIGHT_SHIFT'), 0.0) AS night_volume
FROM l LEFT JOIN p ON p.site = l.site AND p.plan_date = l.plan_date
GROUP BY l.site, l.plan_date
"""

VALIDATE_FEED_DELIVERIES_SQL = """
WITH f AS (
  SELECT *, suffix(file_name, '.csv') AS name_ok,
         contains(file_name, '_readings_') AS is_r, contains(file_name, '_ledger_') AS is_l,
         first_line IS NOT NULL AND ((contains(file_name, '_readings_') AND starts_with(first_line, 'Time'))
                                 OR (contains(file_name, '_ledger_') AND starts_with(first_line, 'Hour'))) AS header_ok
  FROM feed_files),
d AS (SELECT delivery_id, min(site) AS site, count(*) AS files,
             bool_or(is_r AND name_ok AND header_ok) AS readings_ok, bool_or(is_l AND name_ok AND header_ok) AS ledger_ok,
             bool_or(is_r) AS has_r, bool_or(is_l) AS has_l, bool_and(name_ok) AS names_ok
      FROM f GROUP BY delivery_id)
SELECT delivery_id, site, files, readings_ok, ledger_ok, readings_ok AND ledger_ok AS accepted,
       CASE WHEN readings_ok AND ledger_ok THEN NULL WHEN NOT has_r OR NOT has_l THEN 'missing_file'
            WHEN NOT names_ok THEN 'bad_name' ELSE 'bad_header' END AS reason
FROM d
"""

BACKLOG_SERIES_SQL = f"""
WITH lt AS ({LEDGER_TODAY_SQL}),
h AS (SELECT site, hour,
             coalesce(sum(value) FILTER (WHERE metric = 'backlog_a'), 0.0) + coalesce(sum(value) FILTER (WHERE metric = 'backlog_b'), 0.0) AS backlog
      FROM lt GROUP BY site, hour)
SELECT site, hour, backlog, hour = max(hour) OVER (PARTITION BY site) AS current FROM h
"""

PROCESSING_BALANCE_SQL = f"""
WITH lt AS ({LEDGER_TODAY_SQL}),
b AS (SELECT s.site, s.hour, s.value - n.value AS gap FROM lt s JOIN lt n
      ON s.site = n.site AND s.hour = n.hour AND s.metric = 'shipped' AND n.metric = 'new_work'),
r AS (SELECT *, row_number() OVER (PARTITION BY site ORDER BY hour DESC) AS rn FROM b),
st AS (SELECT site, count(*) AS n, avg(gap) AS g FROM r WHERE rn <= 3 GROUP BY site),
o AS (SELECT s.site, coalesce(st.n, 0) AS n, CASE WHEN st.n >= 3 THEN floor(st.g + 0.5) ELSE 0 END AS balance
      FROM (SELECT DISTINCT site FROM lt) s LEFT JOIN st USING (site))
SELECT site, CAST(n AS INTEGER) AS hours_used, CAST(balance AS BIGINT) AS balance,
       CASE WHEN balance > 0 THEN 'over' ELSE 'under' END AS state FROM o
"""

COMPLETION_PACE_SQL = f"""
WITH lt AS ({LEDGER_TODAY_SQL}),
c AS (SELECT s.site, coalesce((SELECT arg_max(x.value, x.hour) FROM lt x WHERE x.site = s.site AND x.metric = 'completion_pct'), 0.0) AS completion
      FROM (SELECT DISTINCT site FROM lt) s),
p AS (SELECT site, completion, 100.0 * 14 / 24 AS pace FROM c),
q AS (SELECT *, 100.0 * (completion - pace) / pace AS deviation_pct, least(100.0, 100.0 * completion / pace) AS attainment FROM p)
SELECT site, completion, pace, deviation_pct, abs(deviation_pct) <= 5 AS on_target, attainment,
       CASE WHEN attainment < 90 THEN 'red' WHEN attainment < 95 THEN 'amber' ELSE 'green' END AS band,
       completion - pace AS points
FROM q
"""
