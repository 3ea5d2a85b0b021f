"""Reference SQL (DuckDB dialect) for the staffing jobs at run time 2024-03-14 14:00."""

from shiftcast.plans.forecast_sql import TARGETS_TODAY_SQL
from shiftcast.plans.ledger_sql import LEDGER_TODAY_SQL
from shiftcast.plans.snapshot_sql import curve_sql

EFFECTIVE_RATES_SQL = """
WITH d AS (SELECT department, station, share, rate FROM rate_card WHERE site IS NULL),
o AS (SELECT site, department, station, share, rate FROM (
        SELECT *, row_number() OVER (PARTITION BY site, department, station ORDER BY updated_at DESC, card_id DESC) AS rn
        FROM rate_card WHERE site IS NOT NULL) WHERE rn = 1)
SELECT s.site, d.department, d.station,
       CASE WHEN o.share IS NOT NULL AND o.share >= 0 THEN CASE WHEN o.share > 1 THEN o.share / 100.0 ELSE o.share END
            ELSE d.share END AS share,
       CASE WHEN o.rate IS NOT NULL AND o.rate >= 0 THEN o.rate ELSE d.rate END AS rate,
       coalesce((o.share IS NOT NULL AND o.share >= 0) OR (o.rate IS NOT NULL AND o.rate >= 0), false) AS overridden
FROM sites s CROSS JOIN d
LEFT JOIN o ON o.site = s.site AND o.department = d.department AND o.station = d.station
"""

HALF_SHIFT_VOLUMES_SQL = f"""
WITH e AS ({curve_sql('$.next_day.forecast', 'staffing')}),
i AS (SELECT site, ts, value - coalesce(lag(value) OVER (PARTITION BY site ORDER BY ts, pos), 0.0) AS inc FROM e),
p AS (SELECT site,
             coalesce(sum(inc) FILTER (WHERE hour(ts) >= 6 AND hour(ts) < 12), 0.0) AS early,
             coalesce(sum(inc) FILTER (WHERE hour(ts) >= 12 AND hour(ts) < 18), 0.0) AS late,
             coalesce(sum(inc) FILTER (WHERE hour(ts) >= 18 AND hour(ts) < 23), 0.0) AS evening,
             coalesce(sum(inc) FILTER (WHERE hour(ts) < 6), 0.0) AS night
      FROM i GROUP BY site)
SELECT site, 'early' AS period, early AS volume FROM p
UNION ALL SELECT site, 'late', late FROM p
UNION ALL SELECT site, 'evening', evening FROM p
UNION ALL SELECT site, 'night', night FROM p
UNION ALL SELECT site, 'total', early + late + evening + night FROM p
"""

_PARAM = "max(CASE WHEN department = '{d}' AND station = '{s}' THEN {f} END)"

PARAMS_SQL = f"""
SELECT site,
       {_PARAM.format(d='picking', s='pick', f='rate')} AS pick_rate,
       {_PARAM.format(d='picking', s='transfer', f='rate')} AS transfer,
       {_PARAM.format(d='picking', s='productivity', f='share')} AS prod,
       {_PARAM.format(d='multi', s='mix', f='share')} AS mix,
       {_PARAM.format(d='singles', s='fast_share', f='share')} AS fast
FROM ({EFFECTIVE_RATES_SQL}) GROUP BY site
"""

_HEADS = "CAST(CASE WHEN {rate} > 0 AND prod > 0 THEN ceil(round({vol} / prod / hrs / {rate}, 6)) END AS BIGINT)"

STATIONS_SQL = f"""
WITH v AS (SELECT site, period, volume,
                  CASE period WHEN 'early' THEN 6.0 WHEN 'late' THEN 5.5 WHEN 'evening' THEN 5.0 ELSE 6.0 END AS hrs
           FROM ({HALF_SHIFT_VOLUMES_SQL}) WHERE period <> 'total'),
r AS ({EFFECTIVE_RATES_SQL}),
j AS (SELECT v.*, p.pick_rate, p.transfer, p.prod, p.mix, p.fast FROM v LEFT JOIN ({PARAMS_SQL}) p USING (site)),
m AS (SELECT j.*, l.station AS line, l.share AS line_share, st.station, st.rate
      FROM j JOIN r l ON l.site = j.site AND l.department = 'multi' AND l.station IN ('line_1', 'line_2')
             JOIN r st ON st.site = j.site AND st.department = 'multi' AND st.station IN ('induct', 'rebin', 'pack')),
s AS (SELECT j.*, st.station, st.share AS st_share, st.rate
      FROM j JOIN r st ON st.site = j.site AND st.department = 'singles'
                       AND st.station IN ('fast_a', 'fast_b', 'pack_a', 'pack_b', 'pack_c'))
SELECT site, period, 'picking' AS line, 'pick' AS station, volume,
       CAST(CASE WHEN pick_rate > 0 AND prod > 0 THEN ceil(round((volume + transfer * hrs) / prod / hrs / pick_rate, 6)) END AS BIGINT) AS heads
FROM j
UNION ALL
SELECT site, period, line, station, volume * mix * line_share, {_HEADS.format(rate='rate', vol='volume * mix * line_share')} FROM m
UNION ALL
SELECT site, period, 'singles', station,
       volume * (1.0 - mix) * (CASE WHEN station LIKE 'fast%' THEN fast ELSE 1.0 - fast END) * st_share,
       {_HEADS.format(rate='rate', vol="volume * (1.0 - mix) * (CASE WHEN station LIKE 'fast%' THEN fast ELSE 1.0 - fast END) * st_share")}
FROM s
"""

PICK_HEADCOUNT_SQL = f"SELECT site, period, volume, heads FROM ({STATIONS_SQL}) WHERE line = 'picking'"

MULTI_LINE_HEADCOUNT_SQL = f"""
WITH m AS (SELECT site, period, line, station, heads FROM ({STATIONS_SQL}) WHERE line IN ('line_1', 'line_2'))
SELECT * FROM m
UNION ALL SELECT site, period, line, 'total', sum(heads) FROM m GROUP BY site, period, line
"""

SINGLES_HEADCOUNT_SQL = f"""
WITH m AS (SELECT site, period, station, heads FROM ({STATIONS_SQL}) WHERE line = 'singles')
SELECT * FROM m
UNION ALL SELECT site, period, 'total', sum(heads) FROM m GROUP BY site, period
"""

# Both fast stations take half of the fast volume, whatever the site's card says.
HEADCOUNT_PLAN_SQL = STATIONS_SQL.replace(
    "st.share AS st_share", "CASE WHEN st.station LIKE 'fast%' THEN 0.5 ELSE st.share END AS st_share"
)

MULTI_MIX_SQL = f"""
WITH v AS (SELECT site, arg_max(value, pos) AS volume FROM ({curve_sql('$.next_day.forecast', 'staffing')}) GROUP BY site),
t AS ({TARGETS_TODAY_SQL}),
j AS (SELECT v.site, v.volume,
             coalesce(CASE WHEN t.target IS NULL OR t.target = 0 OR t.multi_target IS NULL THEN 0.0 ELSE t.multi_target / t.target END, 0.0) AS share
      FROM v LEFT JOIN t USING (site))
SELECT site, share, volume, floor(volume * share + 0.5) AS multi_volume, volume - floor(volume * share + 0.5) AS single_volume FROM j
"""

MULTI_SPLIT_SQL = f"""
WITH lt AS ({LEDGER_TODAY_SQL}),
sh AS (SELECT site, coalesce(100.0 * avg(value) FILTER (WHERE metric = 'backlog_ratio'), 0.0) AS share FROM lt GROUP BY site),
v AS (SELECT site, arg_max(value, pos) AS volume FROM ({curve_sql('$.current_day.baseline')}) GROUP BY site),
t AS (SELECT site, CASE WHEN target IS NULL OR target = 0 THEN NULL ELSE 100.0 * multi_target / target END AS realised FROM ({TARGETS_TODAY_SQL})),
j AS (SELECT sh.site, sh.share, v.volume, floor(v.volume + 0.5) AS whole, t.realised FROM sh JOIN v USING (site) LEFT JOIN t USING (site))
SELECT site, share, volume, floor(whole * share / 100.0 + 0.5) AS multi_volume, whole - floor(whole * share / 100.0 + 0.5) AS single_volume,
       realised,
       CASE WHEN abs(realised - share) > 10 THEN 'critical' WHEN abs(realised - share) > 5 THEN 'warning' ELSE 'ok' END AS level
FROM j
"""
