"""Reference SQL (DuckDB dialect) for the reading streams: once all input has arrived, each
stream's table equals these batch statements over the whole readings table."""

from shiftcast.plans.reading_sql import CLEAN_READINGS_SQL, COUNTER_INCREMENTS_SQL

STREAM_CLEAN_READINGS_SQL = f"""
SELECT site, ts, CAST(ts AS DATE) AS date, hour(ts) AS hour, workable, reading_id FROM ({CLEAN_READINGS_SQL})
"""

STREAM_INCREMENTS_SQL = COUNTER_INCREMENTS_SQL

STREAM_BLOCK_VOLUMES_SQL = f"""
WITH c AS ({CLEAN_READINGS_SQL}),
d AS (SELECT DISTINCT site, CAST(ts AS DATE) AS date FROM c),
b AS (SELECT site, date, unnest(range(0, 8)) AS block FROM d),
v AS (SELECT b.site, b.date, b.block,
             coalesce((SELECT arg_max(c.workable, c.ts) FROM c WHERE c.site = b.site AND CAST(c.ts AS DATE) = b.date
                        AND c.ts < b.date + to_hours(CAST(3 * b.block + 3 AS BIGINT))), 0.0) AS e,
             coalesce((SELECT arg_max(c.workable, c.ts) FROM c WHERE c.site = b.site AND CAST(c.ts AS DATE) = b.date
                        AND c.ts < b.date + to_hours(CAST(3 * b.block AS BIGINT))), 0.0) AS s
      FROM b)
SELECT site, date, CAST(block AS INTEGER) AS block, greatest(e - s, 0.0) AS volume FROM v
"""
