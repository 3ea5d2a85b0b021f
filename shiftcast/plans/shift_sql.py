"""Reference SQL (DuckDB dialect) for the shift, labour and backlog jobs at run time
2024-03-14 14:00. The backlog hand-off is computed by a recursive query, step by step."""

from shiftcast.plans.reading_sql import CURVE_INCREMENTS_SQL
from shiftcast.plans.snapshot_sql import chosen_sql, curve_sql
from shiftcast.plans.trend_sql import BLOCK_TRENDS_SQL


def _calendar(sites: str) -> str:
    return f"""
SELECT site, CAST(i // 4 AS INTEGER) AS shift_no,
       CASE WHEN (i // 4) % 2 = 0 THEN 'night' ELSE 'day' END AS shift, CAST(i % 4 AS INTEGER) AS quarter,
       TIMESTAMP '2024-03-14 18:00:00' + to_hours(i * 3) AS start_ts,
       TIMESTAMP '2024-03-14 18:00:00' + to_hours(i * 3 + 3) AS end_ts,
       CAST(TIMESTAMP '2024-03-14 18:00:00' + to_hours(i * 3) AS DATE) AS date,
       dayname(TIMESTAMP '2024-03-14 18:00:00' + to_hours(i * 3)) AS weekday,
       CAST(hour(TIMESTAMP '2024-03-14 18:00:00' + to_hours(i * 3)) // 3 AS INTEGER) AS block
FROM (SELECT site, unnest(range(0, 20)) AS i FROM ({sites}))
"""


SHIFT_CALENDAR_SQL = _calendar("SELECT site FROM sites")

NEXT_SHIFT_SQL = """
SELECT s.site, v.as_of, v.shift, v.start_ts, v.start_ts + INTERVAL 12 HOUR AS end_ts
FROM sites s, (VALUES (TIMESTAMP '2024-03-14 05:00:00', 'day', TIMESTAMP '2024-03-14 06:00:00'),
                      (TIMESTAMP '2024-03-14 14:00:00', 'night', TIMESTAMP '2024-03-14 18:00:00'),
                      (TIMESTAMP '2024-03-14 20:00:00', 'day', TIMESTAMP '2024-03-15 06:00:00')) AS v(as_of, shift, start_ts)
"""

UPCOMING_SHIFTS_SQL = f"""
WITH s AS (SELECT site, shift_no, shift, start_ts FROM ({SHIFT_CALENDAR_SQL}) WHERE quarter = 0),
f AS (SELECT *, row_number() OVER (PARTITION BY site ORDER BY start_ts) AS rn FROM s WHERE start_ts >= TIMESTAMP '2024-03-14 14:00:00'),
b AS (SELECT *, row_number() OVER (PARTITION BY site ORDER BY start_ts DESC) AS rn FROM s),
k AS (SELECT site, shift_no, shift, start_ts FROM f WHERE rn <= 3
      UNION ALL SELECT site, shift_no, shift, start_ts FROM b WHERE rn <= 3 AND site NOT IN (SELECT site FROM f))
SELECT site, CAST(row_number() OVER (PARTITION BY site ORDER BY start_ts) AS INTEGER) AS rank, shift_no, shift, start_ts FROM k
"""

QUARTER_CONTEXT_SQL = f"""
SELECT c.site, c.shift_no, c.quarter, c.weekday, c.block, t.avg_long, t.avg_short, t.pct_change
FROM ({SHIFT_CALENDAR_SQL}) c LEFT JOIN ({BLOCK_TRENDS_SQL}) t USING (site, weekday, block)
"""

EXTENDED_SQL = f"SELECT site, ts, arg_min(value, pos) AS value FROM ({curve_sql('$.extended')}) GROUP BY site, ts"

_DOC_SITES = f"SELECT site FROM ({chosen_sql()})"


def _c(at: str) -> str:
    return f"(SELECT e.value FROM ext e WHERE e.site = q.site AND e.ts = {at})"


QUARTER_VOLUMES_SQL = f"""
WITH ext AS ({EXTENDED_SQL}), q AS ({_calendar(_DOC_SITES)})
SELECT site, shift_no, quarter, start_ts,
       greatest(coalesce({_c('q.end_ts - INTERVAL 1 HOUR')}, 0.0) - coalesce({_c('q.start_ts - INTERVAL 1 HOUR')}, 0.0), 0.0) AS volume,
       {_c('q.end_ts - INTERVAL 1 HOUR')} IS NOT NULL AND {_c('q.start_ts - INTERVAL 1 HOUR')} IS NOT NULL AS complete
FROM q
"""

DASHBOARD_QUARTER_VOLUMES_SQL = f"""
WITH e AS (SELECT 'nowcast' AS curve, * FROM ({curve_sql('$.current_day.nowcast')})
           UNION ALL SELECT 'next_day', * FROM ({curve_sql('$.next_day.forecast')})
           UNION ALL SELECT 'extended', * FROM ({curve_sql('$.extended')})),
p AS (SELECT site, curve, ts, arg_min(value, pos) AS value FROM e GROUP BY site, curve, ts),
q AS (SELECT *, CASE CAST(start_ts AS DATE) WHEN DATE '2024-03-14' THEN 'nowcast' WHEN DATE '2024-03-15' THEN 'next_day'
                ELSE 'extended' END AS curve FROM ({_calendar(_DOC_SITES)}))
SELECT q.site, q.shift_no, q.quarter, q.start_ts, q.curve,
       greatest(coalesce(c.value, 0.0) - CASE WHEN hour(q.start_ts) = 0 THEN 0.0 ELSE coalesce(o.value, 0.0) END, 0.0) AS volume,
       c.value IS NOT NULL AND (hour(q.start_ts) = 0 OR o.value IS NOT NULL) AS complete
FROM q LEFT JOIN p c ON c.site = q.site AND c.curve = q.curve AND c.ts = q.end_ts - INTERVAL 1 HOUR
       LEFT JOIN p o ON o.site = q.site AND o.curve = q.curve AND o.ts = q.start_ts - INTERVAL 1 HOUR
"""

SHIFT_OUTLOOK_SQL = f"""
WITH ext AS ({EXTENDED_SQL}),
q AS (SELECT d.site, v.position, v.shift, v.start_ts FROM ({_DOC_SITES}) d,
      (VALUES (0, 'day', TIMESTAMP '2024-03-14 06:00:00'), (1, 'night', TIMESTAMP '2024-03-14 18:00:00'),
              (2, 'day', TIMESTAMP '2024-03-15 06:00:00'), (3, 'night', TIMESTAMP '2024-03-15 18:00:00')) AS v(position, shift, start_ts)),
x AS (SELECT q.*, CAST(CAST(q.start_ts AS DATE) AS TIMESTAMP) AS d0 FROM q),
v AS (SELECT site, position, shift, start_ts,
             CASE WHEN shift = 'day'
                  THEN coalesce((SELECT value FROM ext e WHERE e.site = x.site AND e.ts = d0 + INTERVAL 18 HOUR), 0.0)
                     - coalesce((SELECT value FROM ext e WHERE e.site = x.site AND e.ts = d0 + INTERVAL 6 HOUR), 0.0)
                  ELSE coalesce((SELECT value FROM ext e WHERE e.site = x.site AND e.ts = d0 + INTERVAL 23 HOUR), 0.0)
                     - coalesce((SELECT value FROM ext e WHERE e.site = x.site AND e.ts = d0 + INTERVAL 18 HOUR), 0.0)
                     + coalesce((SELECT value FROM ext e WHERE e.site = x.site AND e.ts = d0 + INTERVAL 30 HOUR), 0.0) END AS volume
      FROM x)
SELECT site, CAST(position AS INTEGER) AS position, shift, start_ts, volume,
       CASE WHEN max(volume) OVER (PARTITION BY site) <= 0 THEN 0.0 ELSE 100.0 * volume / max(volume) OVER (PARTITION BY site) END AS pct_of_max
FROM v
"""

SHIFT_EXTREMES_SQL = f"""
WITH ext AS ({EXTENDED_SQL}),
i AS (SELECT site, ts, CASE WHEN lag(value) OVER (PARTITION BY site ORDER BY ts) IS NULL OR hour(ts) = 0 THEN value
                            ELSE value - lag(value) OVER (PARTITION BY site ORDER BY ts) END AS inc FROM ext),
s AS (SELECT * FROM i WHERE ts >= TIMESTAMP '2024-03-14 18:00:00' AND ts < TIMESTAMP '2024-03-15 06:00:00'),
hi AS (SELECT site, ts, inc FROM (SELECT *, row_number() OVER (PARTITION BY site ORDER BY inc DESC, ts) AS rn FROM s) WHERE rn = 1),
lo AS (SELECT site, ts, inc FROM (SELECT *, row_number() OVER (PARTITION BY site ORDER BY inc, ts) AS rn FROM s) WHERE rn = 1)
SELECT hi.site, CASE WHEN hi.inc > 0 THEN hi.ts END AS busiest_ts, CASE WHEN hi.inc > 0 THEN hi.inc END AS busiest,
       CASE WHEN lo.inc < 100 THEN lo.ts END AS slowest_ts, CASE WHEN lo.inc < 100 THEN lo.inc END AS slowest
FROM hi JOIN lo USING (site)
"""

YOY_SHIFT_SQL = f"""
WITH o AS (SELECT site, volume FROM ({SHIFT_OUTLOOK_SQL}) WHERE position = 1),
inc AS ({CURVE_INCREMENTS_SQL}),
p AS (SELECT s.site, coalesce((SELECT sum(increment) FROM inc WHERE inc.site = s.site
        AND inc.ts >= TIMESTAMP '2023-03-14 18:00:00' AND inc.ts < TIMESTAMP '2023-03-15 06:00:00'), 0.0) AS prior
      FROM (SELECT DISTINCT site FROM inc) s)
SELECT o.site, o.volume, p.prior, CASE WHEN p.prior > 0 THEN 100.0 * (o.volume - p.prior) / p.prior END AS change_pct
FROM o LEFT JOIN p USING (site)
"""

PLANNED_QUARTERS_SQL = f"""
WITH ext AS ({EXTENDED_SQL}),
q AS (SELECT site, shift_no AS cal_shift, quarter, start_ts, end_ts FROM ({_calendar(_DOC_SITES)}) WHERE shift_no BETWEEN 0 AND 2)
SELECT site, CAST(cal_shift + 1 AS INTEGER) AS shift_no,
       TIMESTAMP '2024-03-14 18:00:00' + to_hours(cal_shift * 12) AS shift_start, start_ts AS quarter_start,
       greatest(coalesce({_c('q.end_ts - INTERVAL 1 HOUR')}, 0.0) - CASE WHEN hour(q.start_ts) = 0 THEN 0.0 ELSE coalesce({_c('q.start_ts - INTERVAL 1 HOUR')}, 0.0) END, 0.0) AS volume
FROM q
"""

SAVED_LABOUR_SQL = """
SELECT site, quarter_start, planned_hours, planned_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY site, quarter_start ORDER BY entered_at DESC, entry_id DESC) AS rn FROM labour_entries
) WHERE rn = 1
"""

SHIFT_LABOUR_PLAN_SQL = f"""
WITH q AS ({PLANNED_QUARTERS_SQL}), l AS ({SAVED_LABOUR_SQL}),
j AS (SELECT q.site, q.shift_no, q.quarter_start, q.volume, coalesce(l.planned_hours, 0.0) AS hours,
             coalesce(l.planned_rate, 65.0) AS rate, coalesce(s.target_tph, 60.0) AS tph
      FROM q LEFT JOIN l USING (site, quarter_start) LEFT JOIN sites s USING (site))
SELECT site, shift_no, quarter_start, volume, hours AS planned_hours, rate AS planned_rate,
       CASE WHEN tph > 0 THEN volume / tph ELSE 0.0 END AS required_hours,
       CASE WHEN hours > 0 THEN volume / hours ELSE 0.0 END AS throughput,
       hours - CASE WHEN tph > 0 THEN volume / tph ELSE 0.0 END AS discrepancy,
       CASE WHEN rate > 0 THEN hours * rate ELSE 0.0 END AS capacity
FROM j
"""

SHIFT_TOTALS_SQL = f"""
WITH g AS (SELECT site, shift_no, sum(volume) AS volume, sum(planned_hours) AS planned_hours,
                  sum(required_hours) AS required_hours, sum(capacity) AS capacity
           FROM ({SHIFT_LABOUR_PLAN_SQL}) GROUP BY GROUPING SETS ((site, shift_no), (site)))
SELECT site, shift_no, volume, planned_hours, required_hours, capacity,
       CASE WHEN planned_hours > 0 THEN volume / planned_hours ELSE 0.0 END AS throughput,
       planned_hours - required_hours AS discrepancy, planned_hours > required_hours AS over_planned
FROM g
"""

BALANCE_HOURS_SQL = f"""
WITH q AS ({PLANNED_QUARTERS_SQL}),
j AS (SELECT q.site, q.quarter_start, q.volume, q.volume / coalesce(s.target_tph, 60.0) AS r FROM q LEFT JOIN sites s USING (site))
SELECT site, quarter_start, volume, CASE WHEN r > 0.05 THEN floor(r * 10 + 0.5) / 10 ELSE 0.0 END AS proposed_hours,
       65.0 AS proposed_rate
FROM j
"""

MERGE_LABOUR_SQL = f"""
WITH l AS ({SAVED_LABOUR_SQL}), p AS ({BALANCE_HOURS_SQL})
SELECT site, quarter_start, planned_hours, planned_rate, 'saved' AS source FROM l
UNION ALL
SELECT p.site, p.quarter_start, p.proposed_hours, p.proposed_rate, 'proposed' FROM p
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.site = p.site AND l.quarter_start = p.quarter_start)
"""

BACKLOG_HANDOFF_PLAN_SQL = f"""
WITH RECURSIVE
c AS ({chosen_sql()}),
h0 AS (SELECT site,
              coalesce(CASE WHEN len(from_json(json_extract(body, '$.ledger.metrics.backlog_a'), '["DOUBLE"]')) > 0
                            THEN from_json(json_extract(body, '$.ledger.metrics.backlog_a'), '["DOUBLE"]')[-1] END, 0.0)
            + coalesce(CASE WHEN len(from_json(json_extract(body, '$.ledger.metrics.backlog_b'), '["DOUBLE"]')) > 0
                            THEN from_json(json_extract(body, '$.ledger.metrics.backlog_b'), '["DOUBLE"]')[-1] END, 0.0) AS h0
       FROM c),
s AS (SELECT site, shift_no, min(quarter_start) AS shift_start, sum(volume) AS volume, sum(capacity) AS capacity
      FROM ({SHIFT_LABOUR_PLAN_SQL}) GROUP BY site, shift_no),
r AS (SELECT s.site, s.shift_no, s.shift_start, h0.h0 AS start_backlog, s.volume, s.capacity,
             greatest(0.0, h0.h0 + s.volume - s.capacity) AS handoff_backlog
      FROM s JOIN h0 USING (site) WHERE s.shift_no = 1
      UNION ALL
      SELECT s.site, s.shift_no, s.shift_start, r.handoff_backlog, s.volume, s.capacity,
             greatest(0.0, r.handoff_backlog + s.volume - s.capacity)
      FROM r JOIN s ON s.site = r.site AND s.shift_no = r.shift_no + 1)
SELECT site, shift_no, shift_start, start_backlog, volume, capacity, handoff_backlog FROM r
"""

REVISE_LABOUR_PLAN_SQL = f"""
WITH l AS ({SAVED_LABOUR_SQL}), p AS ({BALANCE_HOURS_SQL}),
b AS (SELECT * FROM p WHERE quarter_start >= TIMESTAMP '2024-03-14 18:00:00' AND quarter_start < TIMESTAMP '2024-03-15 18:00:00'),
r AS (SELECT site, quarter_start, planned_hours, planned_rate, 'saved' AS change FROM l ANTI JOIN b USING (site, quarter_start)
      UNION ALL
      SELECT b.site, b.quarter_start, b.proposed_hours, CASE WHEN l.site IS NULL THEN 65.0 ELSE l.planned_rate END, 'rebalanced'
      FROM b LEFT JOIN l USING (site, quarter_start)),
e AS (SELECT DISTINCT site, v.quarter_start, v.hours, v.rate FROM sites,
      (VALUES (TIMESTAMP '2024-03-15 09:00:00', NULL, 70.0), (TIMESTAMP '2024-03-15 18:00:00', 40.0, NULL)) AS v(quarter_start, hours, rate)
      WHERE site IS NOT NULL)
SELECT site, quarter_start, planned_hours, planned_rate, change FROM r ANTI JOIN e USING (site, quarter_start)
UNION ALL
SELECT e.site, e.quarter_start, coalesce(e.hours, r.planned_hours), coalesce(e.rate, r.planned_rate), 'edited'
FROM e LEFT JOIN r USING (site, quarter_start)
"""
